import datetime as dt

import pytest

from vitalflow.operators import reports, sessions

D = dt.datetime(2023, 3, 10)
W = "user_id int, workout_id int, time timestamp, action string, session_id int"
SESS = "user_id int, workout_id int, session_id int, start_time timestamp, end_time timestamp"
USERS = "user_id long, device_id long, mac_address string, registration_timestamp timestamp"
VISITS = "mac_address string, gym long, login timestamp, logout timestamp, duration_minutes double"


def at(h, m=0, s=0):
    return D.replace(hour=h, minute=m, second=s)


def test_pair_sessions_cases(spark):
    df = spark.createDataFrame([
        (1, 1, at(9), "start", 1),                                   # start only
        (2, 1, at(10), "start", 1), (2, 1, at(9), "stop", 1),         # stop before start
        (3, 1, at(9), "start", 1), (3, 1, at(9, 5), "start", 1), (3, 1, at(10), "stop", 1),
        (None, 1, at(9), "start", 1), (None, 1, at(10), "stop", 1),   # NULL keys never match
    ], W)
    out = sorted(tuple(r) for r in sessions.pair_sessions(df).collect())
    assert out == [(2, 1, 1, at(10), at(9)), (3, 1, 1, at(9), at(10)), (3, 1, 1, at(9, 5), at(10))]
    unpaired = sorted((r.user_id or 0, r.problem) for r in sessions.unpaired_events(df).collect())
    assert unpaired == [(0, "no_start"), (0, "no_stop"), (1, "no_stop")]


def test_readings_in_sessions_include_both_ends(spark):
    users = spark.createDataFrame([(1, 100, "aa", None), (2, 100, "bb", None)], USERS)   # device shared by two users
    sess = spark.createDataFrame([(1, 7, 1, at(9), at(10)), (1, 8, 2, at(9, 30), at(11)), (2, 7, 1, at(9), at(9))], SESS)
    readings = spark.createDataFrame(
        [(100, at(9), 60.0), (100, at(10), 61.0), (100, at(10, 0, 1), 62.0), (100, at(11, 0, 1), 63.0),
         (999, at(9, 30), 64.0), (None, at(9, 30), 65.0), (100, None, 66.0)],
        "device_id long, time timestamp, heartrate double",
    )
    got = sorted((r.user_id, r.workout_id, r.heartrate) for r in sessions.workout_readings(readings, users, sess).collect())
    assert got == [(1, 7, 60.0), (1, 7, 61.0), (1, 8, 61.0), (1, 8, 62.0), (2, 7, 60.0)]
    reasons = sorted((r.heartrate, r.reason) for r in sessions.readings_outside_workouts(readings, users, sess).collect())
    assert reasons == [(63.0, "outside_sessions"), (64.0, "unknown_device"), (65.0, "unknown_device"),
                       (66.0, "outside_sessions")]


def visits_fixture(spark):
    users = spark.createDataFrame([(1, 100, "aa:bb:cc:dd:ee:ff", None)], USERS)
    sess = spark.createDataFrame([(1, 101, 1, at(10), at(10, 30)), (1, 202, 2, at(12), at(12, 30)),
                                  (1, 303, 3, at(11), at(11, 40))], SESS)
    visits = spark.createDataFrame([
        ("aa:bb:cc:dd:ee:ff", 5, at(9), at(11), 120.0),        # holds 101 and, at logout, 303
        ("AA:BB:CC:DD:EE:FF", 6, at(11, 50), at(12, 10), 20.0),  # upper case: only with normalize_mac
        ("aa:bb:cc:dd:ee:ff", 7, at(13), at(14), 60.0),          # idle
        ("aa:bb:cc:dd:ee:ff", 7, at(13), at(14), 60.0),          # idle repeat
        ("aa:bb:cc:dd:ee:ff", 8, at(9), None, None),             # open visit: idle
    ], VISITS)
    return users, sess, visits


def test_workouts_in_visits(spark):
    users, sess, visits = visits_fixture(spark)
    got = sorted((r.gym, r.workout_id) for r in sessions.workouts_in_visits(visits, sess, users).collect())
    assert got == [(5, 101), (5, 303)]
    norm = sorted((r.gym, r.workout_id, r.mac_address)
                  for r in sessions.workouts_in_visits(visits, sess, users, normalize_mac=True).collect())
    mac = "aa:bb:cc:dd:ee:ff"
    assert norm == [(5, 101, mac), (5, 303, mac), (6, 202, mac)]
    idle = sorted(r.gym for r in sessions.idle_visits(visits, sess, users).collect())
    assert idle == [6, 7, 7, 8]


def test_start_equal_to_logout_matches(spark):
    users = spark.createDataFrame([(1, 100, "m", None)], USERS)
    sess = spark.createDataFrame([(1, 1, 1, at(11), at(11, 10))], SESS)
    visits = spark.createDataFrame([("m", 1, at(9), at(11), 120.0)], VISITS)
    assert sessions.workouts_in_visits(visits, sess, users).count() == 1


def test_gym_report_minutes_and_scale(spark):
    m = spark.createDataFrame(
        [("m", 1, at(9), at(10, 30), 1, 1, at(9, 30), at(10)), ("m", 1, at(9), at(10, 30), 2, 2, at(9, 30), at(9, 32, 30))],
        "mac_address string, gym long, login timestamp, logout timestamp, workout_id int, session_id int, "
        "start_time timestamp, end_time timestamp",
    )
    whole = reports.gym_report(m).collect()
    assert [(r.minutes_in_gym, r.minutes_exercising) for r in whole] == [(90.0, 30.0), (90.0, 3.0)]
    assert whole[0].date == dt.date(2023, 3, 10)
    two = reports.gym_report(m, scale=2).collect()
    assert [r.minutes_exercising for r in two] == [30.0, 2.5]


def test_workout_bpm_summary_cases(spark):
    wb = spark.createDataFrame(
        [(1, 101, 1, 120.0), (1, 101, 1, 145.0), (1, 101, 1, 155.0), (2, 202, 2, 100.0), (2, 202, 2, 110.0),
         (3, 303, 3, 90.0)],
        "user_id long, workout_id int, session_id int, heartrate double",
    )
    sess = spark.createDataFrame([(1, 101, 1, None, None), (2, 202, 2, None, None), (2, 202, 2, None, None),
                                  (3, 303, 3, None, None), (4, 404, 4, None, None)], SESS)
    bins = spark.createDataFrame([(1, "18-34", "f", "c", "s"), (2, "65+", "m", "c", "s")],
                                 "user_id int, age_group string, gender string, city string, state string")
    out = {r.user_id: r for r in reports.workout_bpm_summary(wb, sess, bins).collect()}
    assert set(out) == {1, 2}                      # user 3 has no live profile, session 4 no readings
    assert (out[1].min_bpm, out[1].avg_bpm, out[1].max_bpm, out[1].num_recordings) == (120.0, 140.0, 155.0, 3)
    assert (out[2].min_bpm, out[2].max_bpm, out[2].num_recordings) == (100.0, 110.0, 4)  # session listed twice
    assert out[2].avg_bpm == pytest.approx(105.0)


def test_repeated_start_quadruples_counts_unless_deduplicated(spark):
    from vitalflow.plans.layers import Layers

    # Made-up feeds for the test: one user, one session whose start message is delivered twice.
    regs = spark.createDataFrame([("1", 100, "aa", "1700000000")],
                                 "user_id string, device_id long, mac_address string, registration_timestamp string")
    gym = spark.createDataFrame([], "mac_address string, gym long, login string, logout string")
    start = '{"user_id":1,"workout_id":1,"timestamp":1764590400.0,"action":"start","session_id":1}'
    stop = '{"user_id":1,"workout_id":1,"timestamp":1764594000.0,"action":"stop","session_id":1}'
    prof = ('{"user_id":1,"update_type":"new","timestamp":1.0,"dob":"01/01/1990","gender":"f",'
            '"address":{"city":"c","state":"s"}}')
    env = spark.createDataFrame(
        [("1", start, "workout", 0, 0, 1), ("1", start, "workout", 0, 0, 1), ("1", stop, "workout", 0, 1, 1),
         ("1", prof, "user_info", 0, 2, 1)]
        + [("100", '{"device_id":100,"time":%d,"heartrate":%d.0}' % (1764590400 + 60 * i, 90 + i), "bpm", 1, i, 1)
           for i in range(3)],
        "key string, value string, topic string, partition long, offset long, timestamp long",
    )
    plain = Layers(regs, gym, env, as_of="2026-01-01").workout_bpm_summary.first()
    dedup = Layers(regs, gym, env, as_of="2026-01-01", dedup_events=True).workout_bpm_summary.first()
    assert plain.num_recordings == 12 and dedup.num_recordings == 3
    assert (plain.min_bpm, plain.max_bpm, plain.avg_bpm) == (dedup.min_bpm, dedup.max_bpm, dedup.avg_bpm) == (90.0, 92.0, 91.0)
