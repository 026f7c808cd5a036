"""Streams over files arriving in two deliveries end equal to the batch results, and restarts add nothing."""

import os

import pytest

from vitalflow.operators import clean
from vitalflow.plans import jobs

import landing_files as lf
import support

FIRST = [n for n in lf.files() if n.startswith("20251201")]
SECOND = [n for n in lf.files() if not n.startswith("20251201")]
DATA_COLS = {
    "registrations": ["user_id", "device_id", "mac_address", "registration_timestamp"],
    "gym_logins": ["mac_address", "gym", "login", "logout"],
    "envelopes": ["key", "value", "topic", "partition", "offset", "timestamp", "date", "week_part"],
}
TABLE = {"registrations": "registered_users_bz", "gym_logins": "gym_logins_bz", "envelopes": "kafka_multiplex_bz"}


def test_incremental_refresh_equals_full_rebuild(spark, tmp_path, database):
    arrive = tmp_path / "arrive3"
    arrive.mkdir()
    ck = str(tmp_path / "ck_streamed")
    results = []
    for wave in ([], FIRST, SECOND, []):
        lf.write_all(str(arrive), wave)
        out = jobs.refresh_incremental(spark, str(arrive), database, ck)
        results.append({r.table_name: r.row_count for r in out.collect()})
    assert results[0]["heart_rate"] == 0 and results[0]["users"] == 0
    assert results[2] == results[3]
    assert results[3] == {"users": 3, "gym_logs": 3, "user_profile": 2, "user_bins": 2, "workouts": 2,
                          "completed_workouts": 1, "heart_rate": 41, "workout_bpm": 31, "date_lookup": 1,
                          "workout_bpm_summary": 1, "gym_summary": 1}
    with pytest.raises(ValueError, match="a stream keeps"):  # the streams' tables are not overwritten
        jobs.build_silver_gold(spark, database, str(arrive))
    jobs.load_bronze(spark, str(arrive), f"{database}_full", location=str(tmp_path / "full"))
    full = {r.table_name: r.row_count for r in jobs.build_silver_gold(spark, f"{database}_full", str(arrive)).collect()}
    assert spark.table(f"{database}_full.gym_summary_two_decimals").count() == full["gym_summary"]
    assert {k: v for k, v in full.items() if k != "users"} == {k: v for k, v in results[3].items() if k != "users"}
