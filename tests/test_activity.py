"""Gym occupancy, weekly activity, restated reports and unfitting values; all rows are made up for the tests."""

import datetime as dt
import json

from vitalflow.operators import activity, formats, restatements

VISITS = "mac_address string, gym long, login timestamp, logout timestamp"
SESSIONS = "user_id int, workout_id int, session_id int, start_time timestamp, end_time timestamp"
MESSAGES = "key string, value string, topic string, partition long, offset long, timestamp long, file_name string"


def at(day, hour, minute=0):
    return dt.datetime(2026, 1, day, hour, minute, tzinfo=dt.timezone.utc)


def test_peak_counts_each_device_once_and_those_from_earlier_days(spark):
    visits = [("AA", 1, at(5, 23), at(6, 2)), ("aa", 1, at(5, 23, 30), at(6, 1)), ("bb", 1, at(6, 1), at(6, 1, 30)),
              ("cc", 1, at(6, 2), at(6, 3)), ("cc", 1, at(6, 2), at(6, 3)), ("dd", 1, at(6, 9), None), ("ee", 1, at(6, 9), at(6, 8)),
              (None, 1, at(6, 1), at(6, 2)), ("ff", None, at(6, 1), at(6, 2)), ("gg", 2, at(6, 4), at(6, 4))]
    df = spark.createDataFrame(visits, VISITS)
    utc = "gym", "cast(date as string)", "visitors", "peak_devices", "cast(peak_at as string)"
    got = sorted(tuple(r) for r in activity.gym_peak_occupancy(df).selectExpr(*utc).collect())
    assert got == [(1, "2026-01-05", 1, 1, "2026-01-05 23:00:00"), (1, "2026-01-06", 2, 2, "2026-01-06 01:00:00"),
                   (2, "2026-01-06", 1, 1, "2026-01-06 04:00:00")]
    assert activity.gym_peak_occupancy(df.limit(0)).count() == 0


def test_weeks_count_shared_time_once(spark):
    sessions = spark.createDataFrame(
        [(1, 1, 1, at(4, 23), at(5, 1)), (1, 1, 2, at(5, 10), at(5, 12)), (1, 1, 3, at(5, 11), at(5, 11, 30)), (1, 1, 3, at(5, 11), at(5, 13)),
         (2, 1, 1, at(6, 10), at(6, 11)), (2, 1, 2, at(6, 12), at(6, 11)), (2, 1, 3, None, at(6, 11)), (3, 1, 1, at(6, 1), at(6, 1))], SESSIONS)
    bins = spark.createDataFrame([(1, "18-34", "F"), (2, "18-34", "F")], "user_id int, age_group string, gender string")
    got = {tuple(map(str, r)) for r in activity.weekly_activity(sessions, bins).collect()}
    assert got == {("2025-12-29", "18-34", "F", "1", "1", "120.0"), ("2026-01-05", "18-34", "F", "2", "3", "240.0"),
                   ("2026-01-05", "None", "None", "1", "1", "0.0")}


def test_late_and_deleted_data_restate_the_report(spark):
    log = []

    def send(topic, file, **payload):
        log.append(("k", json.dumps(payload), topic, 0, len(log), 5, file))

    for user in (1, 2, 3, 4):
        send("user_info", "old", user_id=user, update_type="new", timestamp=1.0)
        send("workout", "old", user_id=user, workout_id=1, session_id=1, timestamp=100.0, action="start")
        send("workout", "new" if user == 2 else "old", user_id=user, workout_id=1, session_id=1, timestamp=200.0, action="stop")
        send("bpm", "old", device_id=user, time=150, heartrate=100.0)
    send("bpm", "unlisted", device_id=1, time=160, heartrate=50.0)
    send("user_info", "new", user_id=3, update_type="delete", timestamp=2.0)
    users = spark.createDataFrame([(u, u) for u in (1, 2, 3, 4)], "user_id long, device_id long")
    listing = spark.createDataFrame([("landing/old", at(1, 0)), ("landing/new", at(20, 0))], "path string, modified timestamp")
    found = {r.user_id: tuple(r)[3:] for r in restatements.report_restatements(spark.createDataFrame(log, MESSAGES), users, listing).collect()}
    assert found == {1: ("changed", 100.0, 50.0, 100.0, 75.0, 100.0, 100.0, 1, 2), 2: ("added", None, 100.0, None, 100.0, None, 100.0, None, 1),
                     3: ("removed", 100.0, None, 100.0, None, 100.0, None, 1, None)}
    empty = restatements.report_restatements(spark.createDataFrame([], MESSAGES), users, listing.limit(0))
    assert empty.count() == 0


def test_values_that_do_not_fit_are_counted(spark):
    registrations = spark.createDataFrame([(" 7 ", "1e3"), ("", " "), ("7.0", "1e999"), ("99999999999999999999", "1d"), (None, "n/a"), ("+5", ".5")],
                                          "user_id string, registration_timestamp string")
    got = {r.field: (r.filled, r.failed) for r in formats.table_failures(registrations, "registrations").collect()}
    assert got == {"user_id": (4, 2), "registration_timestamp": (5, 3)}
    values = [("bpm", '{"device_id": "5", "time": 1.5, "heartrate": 70}'), ("bpm", '{"device_id": 5, "time": 1'), ("bpm", None), ("bpm", "[1]"),
              ("user_info", '{"user_id": 3000000000, "dob": "02/30/1990", "address": {"zip": "1"}}'),
              ("user_info", '{"user_id": 3, "timestamp": 2, "dob": "02/28/1990", "address": {"zip": 1}}'), ("other", '{"user_id": "x"}')]
    got = {(r.source, r.field): (r.filled, r.failed) for r in
           formats.payload_failures(spark.createDataFrame(values, "topic string, value string")).collect()}
    assert {k: v for k, v in got.items() if v != (0, 0)} == {
        ("bpm", "device_id"): (1, 1), ("bpm", "time"): (1, 1), ("bpm", "heartrate"): (1, 0), ("user_info", "user_id"): (2, 1),
        ("user_info", "timestamp"): (1, 0), ("user_info", "dob"): (2, 1), ("user_info", "zip"): (2, 1)}
    assert len(got) == 11
