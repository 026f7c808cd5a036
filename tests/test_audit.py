import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitalflow.operators import audit
from vitalflow.plans import queries
from vitalflow.sources.tables import refresh_table

import support

# Envelopes below are made up for the tests, the malformed payloads included.
ENV = "key string, value string, topic string, partition long, offset long, timestamp long, file_name string"


def test_table_counts_tell_missing_from_empty(spark, database):
    refresh_table(spark.createDataFrame([], "a int"), f"{database}.empty_t")
    refresh_table(spark.createDataFrame([(1,), (2,)], "a int"), f"{database}.full_t")
    out = {r.table_name: (r.exists, r.row_count)
           for r in audit.table_counts(spark, ["empty_t", "full_t", "absent_t"], database).collect()}
    assert out == {"empty_t": (True, 0), "full_t": (True, 2), "absent_t": (False, None)}


def test_expect_counts_reports_then_fails(spark, database):
    env = spark.createDataFrame([("k", "{}", "bpm", 0, 0, 1, "f"), ("k", "{}", None, 0, 1, 1, "f"),
                                 ("k", "{}", "workout", 0, 2, 1, "f")], ENV)
    refresh_table(env, f"{database}.kafka_multiplex_bz")
    refresh_table(spark.createDataFrame([(1,)], "a int"), f"{database}.registered_users_bz")
    refresh_table(spark.createDataFrame([(1,), (2,)], "a int"), f"{database}.gym_logins_bz")
    good = {"registrations": 1, "gym_logins": 2, "user_info": 0, "workout": 1, "bpm": 1}
    res = audit.expect_counts(spark, good, database)
    assert all(r.passed for r in res.collect())
    audit.assert_expected(res)
    bad = audit.expect_counts(spark, {**good, "bpm": 2}, database)
    assert [r.check_name for r in bad.collect() if not r.passed] == ["bpm"]
    with pytest.raises(AssertionError, match="bpm"):
        audit.assert_expected(bad)


def test_landing_census_feeds_and_formats(spark):
    paths = ["landing/a-registered_users-1.csv", "landing/x_gym_logins_2.csv", "landing/d_bpm.json",
             "landing/q4-date-lookup.json", "landing/c-relay.json", "landing/c_relay.json", "landing/notes.TXT",
             "landing/noext", "landing/20260105_bpm.json.tmp", "landing/registeredXusers.csv"]
    listing = spark.createDataFrame([(p, 10) for p in paths], "path string, size_bytes long")
    out = {(r.feed, r.format): (r.file_count, r.total_bytes) for r in audit.landing_census(listing).collect()}
    assert out == {
        ("registrations", "csv"): (1, 10), ("gym_logins", "csv"): (1, 10), ("envelopes", "json"): (2, 20),
        ("calendar", "json"): (1, 10), ("relay", "json"): (2, 20), ("other", "txt"): (1, 10),
        ("other", ""): (1, 10), ("other", "tmp"): (1, 10), ("other", "csv"): (1, 10),
    }


def test_replayed_envelopes(spark):
    env = spark.createDataFrame([
        ("k", "v", "bpm", 0, 1, 5, "f2"), ("k", "v", "bpm", 0, 1, 5, "f1"), ("k", "v", "bpm", 0, 1, 5, "f1"),
        (None, "v", "bpm", 0, 2, 5, "f1"), (None, "v", "bpm", 0, 2, 5, "f3"),
        ("k", "v", "bpm", 0, 3, 5, "f1"), ("k", "w", "bpm", 0, 3, 5, "f1"),
        ("k", "v", None, 0, 1, 5, "f1"), ("k", "v", None, 0, 1, 5, "f1"), ("k", "v", "bpm", 0, 4, 5, "f1"),
    ], ENV)
    out = {(r.topic, r.offset): (r.copies, r.files, r.same_value, r.first_file, r.last_file)
           for r in audit.replayed_envelopes(env).collect()}
    assert out == {("bpm", 1): (3, 2, True, "f1", "f2"), ("bpm", 2): (2, 2, True, "f1", "f3"),
                   ("bpm", 3): (2, 1, False, "f1", "f1"), (None, 1): (2, 1, True, "f1", "f1")}


def test_payload_rejects_reasons(spark):
    env = spark.createDataFrame([
        ("k", '{"device_id":1,"time":1,"heartrate":60.0}', "bpm", 0, 0, 1, "f"),
        ("k", '{"device_id":1,"time":"1","heartrate":60.0}', "bpm", 0, 1, 1, "f"),
        ("k", '{"device_id":1,"ti', "bpm", 0, 2, 1, "f"),
        ("k", '[1,2]', "workout", 0, 3, 1, "f"),
        ("k", '{"user_id":1,"timestamp":5.0}', "user_info", 0, 4, 1, "f"),
        ("k", 'garbage', "device_status", 0, 5, 1, "f"),
    ], ENV)
    out = sorted((r.offset, r.reason) for r in audit.payload_rejects(env).collect())
    assert out == [(1, "missing_field"), (2, "unparsable"), (3, "unparsable"), (4, "missing_field")]


def test_late_envelopes(spark):
    env = spark.createDataFrame([("k", "v", "bpm", 0, 0, 1_700_000_000, "a_bpm.json"),
                                 ("k", "v", "bpm", 0, 1, 1_700_000_000, "b_bpm.json"),
                                 ("k", "v", "bpm", 0, 2, 1_700_000_000, "unlisted.json")], ENV)
    base = dt.datetime(2023, 11, 14, 22, 13, 20)
    listing = spark.createDataFrame([("landing/a_bpm.json", 1, base + dt.timedelta(hours=30)),
                                     ("landing/b_bpm.json", 1, base + dt.timedelta(hours=2))],
                                    "path string, size_bytes long, modified timestamp")
    out = audit.late_envelopes(env, listing).collect()
    assert [(r.offset, r.lag_hours) for r in out] == [(0, 30.0)]


def test_shared_devices(spark):
    df = spark.createDataFrame([(2, 10), (1, 10), (1, 10), (3, 11), (None, 10), (4, None)],
                               "user_id long, device_id long")
    out = audit.shared_devices(df).collect()
    assert [(r.device_id, r.user_count, r.user_ids) for r in out] == [(10, 2, [1, 2])]


def test_approximate_counts_within_five_percent(spark):
    folder = support.data_dir("sf0.01")
    lay = queries.layers(spark, folder)
    exact = {r.date: r.n for r in lay.readings.filter(F.col("time").isNotNull() & F.col("device_id").isNotNull())
             .groupBy(F.to_date("time").alias("date")).agg(F.countDistinct("device_id").alias("n")).collect()}
    approx = {r.date: r.active_devices for r in queries.approx_active_devices_per_day(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    exact_v = {r.gym: r.n for r in lay.gym_logs.filter(F.col("gym").isNotNull()).groupBy("gym")
               .agg(F.countDistinct(F.lower("mac_address")).alias("n")).collect()}
    approx_v = {r.gym: r.visitors for r in queries.approx_visitors_per_gym(spark, folder).collect()}
    assert set(approx_v) == set(exact_v)
    assert all(abs(approx_v[g] - exact_v[g]) <= 0.05 * exact_v[g] for g in exact_v)
