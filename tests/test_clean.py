import datetime as dt

from vitalflow.operators import clean

# All envelopes and payloads below are made up for the tests, including the malformed ones.
ENV = "key string, value string, topic string, partition long, offset long, timestamp long"


def envelopes(spark, rows):
    return spark.createDataFrame(rows, ENV)


def test_heart_rate_drops_non_positive_and_flags_range(spark):
    vals = [None, -1, 0, 39.9, 40, 220, 220.1]
    rows = [("1", '{"device_id":1,"time":1700000000,"heartrate":%s}' % ("null" if v is None else v), "bpm", 0, i, 1)
            for i, v in enumerate(vals)]
    out = clean.heart_rate(envelopes(spark, rows)).orderBy("heartrate").collect()
    assert [(r.heartrate, r.valid) for r in out] == [(39.9, False), (40.0, True), (220.0, True), (220.1, False)]


def test_payload_parsing_is_permissive(spark):
    rows = [
        ("1", '{"device_id":1,"time":17000', "bpm", 0, 0, 1),                       # truncated: all NULL
        ("1", '{"device_id":1,"time":"1700000000","heartrate":80.0}', "bpm", 0, 1, 1),  # quoted time
        ("1", '{"device_id":1,"time":1700000000.5,"heartrate":81.0}', "bpm", 0, 2, 1),  # fractional time
        ("1", '{"device_id":1,"time":1700000000,"heartrate":82.0}', "BPM", 0, 3, 1),    # other topic
    ]
    out = clean.heart_rate(envelopes(spark, rows)).orderBy("heartrate").collect()
    assert [(r.device_id, r.time, r.heartrate) for r in out] == [(1, None, 80.0), (1, None, 81.0)]


def test_workout_events_keep_repeats_and_milliseconds(spark):
    p = '{"user_id":7,"workout_id":2,"timestamp":1764570421.533,"action":"start","session_id":1}'
    rows = [("7", p, "workout", 0, 0, 1), ("7", p, "workout", 0, 0, 1), ("7", "not json", "workout", 0, 1, 1)]
    out = clean.workout_events(envelopes(spark, rows)).collect()
    assert len(out) == 3
    assert all(str(r.time).endswith(".533000") for r in out if r.time is not None)
    assert sum(r.user_id is None for r in out) == 1


def test_profile_changes_flatten_address_and_type_zip(spark):
    p = ('{"user_id":5,"update_type":"new","timestamp":1700000000.25,"dob":"01/02/1990","sex":"F",'
         '"gender":"female","first_name":" Ána ","last_name":"X","address":{"street_address":"1 Way",'
         '"city":"Town","state":"WA","zip":"123A4"}}')
    r = clean.profile_changes(envelopes(spark, [("5", p, "user_info", 3, 9, 1)])).first()
    assert (r.partition, r.offset, r.user_id, r.first_name, r.city, r.zip) == (3, 9, 5, " Ána ", "Town", None)
    assert r.updated == dt.datetime(2023, 11, 14, 22, 13, 20, 250000)


def test_unwrap_relay_uses_inner_fields_and_drops_null_topic(spark):
    inner = '{"topic":"bpm","value":"{\\"device_id\\":1}","timestamp":1678442400500}'
    rows = [("k", inner, "relay", 1, 5, 9), ("k", '{"topic":null,"value":"x","timestamp":1}', "relay", 1, 6, 9),
            ("k", '{"topic":"bpm","val', "relay", 1, 7, 9)]
    out = clean.unwrap_relay(envelopes(spark, rows)).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.topic, r.value, r.timestamp, r.offset) == ("bpm", '{"device_id":1}', 1678442400500, 5)
    assert r.event_time == dt.datetime(2023, 3, 10, 10, 0, 0, 500000)


def test_gym_visits_row_wise(spark):
    df = spark.createDataFrame(
        [("aa", 1, "1678438800", "1678444200"), ("aa", 1, "1678438800.9", "abc"), ("AA", 2, "200", "100"),
         ("aa", 1, "1678438800", None)],
        "mac_address string, gym long, login string, logout string",
    )
    out = clean.gym_visits(df).collect()
    assert [r.duration_minutes for r in out] == [90.0, None, -100 / 60, None]
    assert out[1].login == dt.datetime(2023, 3, 10, 9, 0, 0) and out[2].mac_address == "AA"


def test_clean_registrations(spark):
    df = spark.createDataFrame(
        [(" 1001 ", 5001, "AA:BB:CC:DD:EE:FF", "1678451681"), ("", 5002, None, "n/a"), ("x1", 5003, "aa", "1.5")],
        "user_id string, device_id long, mac_address string, registration_timestamp string",
    )
    out = clean.clean_registrations(df).collect()
    assert out[0].user_id == 1001 and out[0].mac_address == "aa:bb:cc:dd:ee:ff"
    assert out[0].registration_timestamp == dt.datetime(2023, 3, 10, 12, 34, 41)
    assert out[1].user_id is None and out[1].registration_timestamp is None and out[2].user_id is None


def test_date_lookup_types_and_keeps_repeats(spark):
    row = ("2025-11-01", "44", "2025", "11", "7", "1", "305", "2025-44")
    df = spark.createDataFrame([row, row], "date string, week string, year string, month string, "
                                           "dayofweek string, dayofmonth string, dayofyear string, week_part string")
    out = clean.date_lookup(df).collect()
    assert len(out) == 2 and out[0].date == dt.date(2025, 11, 1) and out[0].dayofyear == 305
