"""Invariants: replays and exact repeats change nothing in keyed outputs; input order does not matter."""

import pytest
from pyspark.sql import functions as F

from vitalflow.plans.layers import Layers
from vitalflow.schemas import conform, conversion_losses, table_schema
from vitalflow.sources.snapshot import read_feed

import support


@pytest.fixture(scope="module")
def feeds(spark):
    folder = support.data_dir("odd")
    return {n: read_feed(spark, folder, n) for n in ("registrations", "gym_logins", "envelopes")}


def layers(feeds, **over):
    f = {**feeds, **over}
    return Layers(f["registrations"], f["gym_logins"], f["envelopes"], as_of="2026-02-01")


def test_repeats_change_nothing_in_keyed_outputs(feeds):
    base = layers(feeds)
    doubled = layers(feeds, registrations=feeds["registrations"].unionByName(feeds["registrations"]),
                     envelopes=feeds["envelopes"].unionByName(feeds["envelopes"]))
    for name in ("users", "user_profile", "user_bins"):
        assert support.rows_of_spark(getattr(doubled, name)) == support.rows_of_spark(getattr(base, name)), name
    # Row-level tables keep every repeat.
    assert doubled.workouts.count() == 2 * base.workouts.count()
    assert doubled.heart_rate.count() == 2 * base.heart_rate.count()


def test_input_order_does_not_matter(feeds):
    base = layers(feeds)
    shuffled = layers(
        feeds,
        registrations=feeds["registrations"].orderBy(F.rand(7)).repartition(5),
        envelopes=feeds["envelopes"].orderBy(F.rand(11)).repartition(7),
    )
    for name in ("users", "user_profile", "completed_workouts", "workout_bpm_summary"):
        assert support.rows_of_spark(getattr(shuffled, name)) == support.rows_of_spark(getattr(base, name)), name


def test_dedup_variants_never_exceed_the_originals(feeds):
    base, dedup = layers(feeds), Layers(feeds["registrations"], feeds["gym_logins"], feeds["envelopes"],
                                        as_of="2026-02-01", dedup_events=True)
    a = {(r.user_id, r.workout_id, r.session_id): r.num_recordings for r in base.workout_bpm_summary.collect()}
    b = {(r.user_id, r.workout_id, r.session_id): r.num_recordings for r in dedup.workout_bpm_summary.collect()}
    assert set(b) <= set(a) and all(b[k] <= a[k] for k in b)
    assert dedup.completed_workouts.subtract(base.completed_workouts).count() == 0


def test_valid_only_report_bounds(feeds):
    lay = Layers(feeds["registrations"], feeds["gym_logins"], feeds["envelopes"], valid_only=True)
    out = lay.workout_bpm_summary.agg(F.min("min_bpm").alias("lo"), F.max("max_bpm").alias("hi")).first()
    assert out.lo is None or (out.lo >= 40 and out.hi <= 220)


def test_conform_projects_casts_and_fails_on_missing(spark):
    df = spark.createDataFrame([("1", "5", "x", "extra")], "user_id string, device_id string, mac_address string, z string")
    with pytest.raises(ValueError, match="registration_timestamp"):
        conform(df, table_schema("users"))
    df2 = df.withColumn("registration_timestamp", F.lit("not a time"))
    out = conform(df2, table_schema("users"))
    assert out.columns == ["user_id", "device_id", "mac_address", "registration_timestamp"]
    row = out.first()
    assert (row.user_id, row.device_id, row.registration_timestamp) == (1, 5, None)


def test_conversion_losses_count_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(" 7 ", "2026-01-01", 1.0), ("x", None, 2.0), (None, "soon", 3.0), ("8", "2026-02-30", 4.0)],
                               "a string, b string, extra double")
    assert [tuple(r) for r in conversion_losses(df, "b date, a int").collect()] == [("b", "date", 3, 2), ("a", "int", 3, 1)]
    assert [tuple(r) for r in conversion_losses(df.limit(0), "a int").collect()] == [("a", "int", 0, 0)]
    with pytest.raises(ValueError, match="missing_one"):
        conversion_losses(df, "a int, missing_one int")
