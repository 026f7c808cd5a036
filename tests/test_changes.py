import datetime as dt

from pyspark.sql import functions as F

from vitalflow.operators import changes, clean

ENV = "key string, value string, topic string, partition long, offset long, timestamp long"


def profile(uid, kind, ts, last="L", dob="01/01/1990"):
    # Made-up profile events for the tests.
    if kind == "delete":
        return (f'{{"user_id":{uid},"update_type":"delete","timestamp":{ts},"dob":null,"first_name":null,'
                f'"last_name":null,"gender":null,"address":{{"city":null,"state":null}}}}')
    kind_json = "null" if kind is None else f'"{kind}"'
    return (f'{{"user_id":{uid},"update_type":{kind_json},"timestamp":{ts},"dob":"{dob}","first_name":"F",'
            f'"last_name":"{last}","gender":"g","address":{{"city":"C","state":"S","zip":12345}}}}')


def current(spark, events):
    rows = [(str(i), v, "user_info", p, o, 1) for i, (v, p, o) in enumerate(events)]
    return changes.apply_changes(clean.profile_changes(spark.createDataFrame(rows, ENV)))


def test_new_update_delete(spark):
    out = current(spark, [
        (profile(1, "new", 100.0), 0, 0),
        (profile(2, "new", 100.0), 0, 1), (profile(2, "delete", 200.0), 0, 2),
        (profile(3, "new", 100.0), 0, 3), (profile(3, "update", 200.0, last="Smith"), 0, 4),
    ]).collect()
    assert sorted((r.user_id, r.last_name) for r in out) == [(1, "L"), (3, "Smith")]


def test_delete_then_new_revives_and_order_of_arrival_does_not_matter(spark):
    events = [(profile(4, "new", 300.0, last="Back"), 0, 9), (profile(4, "delete", 200.0), 0, 5),
              (profile(4, "new", 100.0), 0, 1)]
    out = current(spark, events).collect()
    assert [(r.user_id, r.last_name) for r in out] == [(4, "Back")]
    assert current(spark, list(reversed(events))).collect() == out


def test_ties_break_by_offset_and_null_type_removes(spark):
    out = current(spark, [
        (profile(5, "update", 100.0, last="Low"), 0, 1), (profile(5, "update", 100.0, last="High"), 0, 2),
        (profile(6, "new", 100.0), 0, 3), (profile(6, None, 200.0), 0, 4),
    ]).collect()
    assert [(r.user_id, r.last_name) for r in out] == [(5, "High")]


def test_one_registration_per_user_keeps_earliest_whole_row(spark):
    df = spark.createDataFrame(
        [("1", 20, "BB", "200"), ("1", 10, "AA", "100"), ("1", 5, None, None), ("2", 7, "CC", "50"),
         (None, 1, "x", "1"), (None, 2, "y", "2"), ("1", 10, "AA", "100")],
        "user_id string, device_id long, mac_address string, registration_timestamp string",
    )
    out = {r.user_id: r for r in changes.one_registration_per_user(clean.clean_registrations(df)).collect()}
    assert set(out) == {1, 2, None}
    assert (out[1].device_id, out[1].mac_address) == (10, "aa")
    assert out[1].registration_timestamp == dt.datetime(1970, 1, 1, 0, 1, 40)
    assert (out[None].device_id, out[None].mac_address) == (1, "x")


def test_latest_with_ties_keeps_ties_and_null_groups(spark):
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    df = spark.createDataFrame(
        [(1, 1, t1, "start", 1), (1, 1, t2, "stop", 1), (1, 1, t2, "stop", 1), (1, 1, t2, "start", 2),
         (1, 2, None, "start", 1), (1, 2, t1, "stop", 1), (None, 3, None, "a", 1), (None, 3, None, "b", 1)],
        "user_id int, workout_id int, time timestamp, action string, session_id int",
    )
    out = changes.latest_with_ties(df, ["user_id", "workout_id"], "time").collect()
    got = sorted((r.user_id or 0, r.workout_id, r.action, r.session_id) for r in out)
    assert got == [(0, 3, "a", 1), (0, 3, "b", 1), (1, 1, "start", 2), (1, 1, "stop", 1), (1, 1, "stop", 1),
                   (1, 2, "stop", 1)]


def test_insert_new_keys_never_updates_and_replay_adds_nothing(spark):
    target = spark.createDataFrame([(1, "old")], "user_id long, v string")
    batch = spark.createDataFrame([(1, "new"), (2, "b"), (None, "n")], "user_id long, v string")
    new = changes.insert_new_keys(target, batch, ["user_id"])
    assert new.collect() == [(2, "b")]
    merged = target.unionByName(new)
    assert changes.insert_new_keys(merged, batch, ["user_id"]).count() == 0
    assert sorted(merged.collect()) == [(1, "old"), (2, "b")]
    assert merged.filter(F.col("user_id") == 1).first().v == "old"
