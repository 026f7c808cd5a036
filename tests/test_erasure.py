"""Erasing users who deleted their profile; all people, devices and messages here are made up for the tests."""

import json

from pyspark.sql import functions as F

import landing_files as lf
import support
from vitalflow.operators import clean
from vitalflow.plans import jobs

REGISTRATIONS = "user_id string, device_id long, mac_address string, registration_timestamp string"
LOGINS = "mac_address string, gym long, login string, logout string"
MESSAGES = "key string, value string, topic string, partition long, offset long, timestamp long"


def test_the_job_rewrites_raw_tables_and_rebuilds_the_rest(spark, tmp_path, database):
    landing = tmp_path / "landing"
    landing.mkdir()
    lf.write_all(str(landing))
    gone = lf.env(str(lf.USER_A), "user_info", 7, 7, lf.T0, lf.profile(lf.USER_A, "delete", lf.T0 + 9e6, "First"))
    (landing / "20260102-c0_user_info.json").write_text(gone + "\n")
    jobs.load_bronze(spark, str(landing), database)
    before = {r.table_name: r.row_count for r in jobs.build_silver_gold(spark, database, str(landing)).collect()}
    report = {(r.table_name, r.topic): (r.rows_erased, r.rows_kept) for r in jobs.erase_deleted_users(spark, database, str(landing)).collect()}
    assert report["kafka_multiplex_bz", "bpm"] == (42, 0) and report["kafka_multiplex_bz", "user_info"][1] >= 1
    assert spark.table(f"{database}.registered_users_bz").where(F.trim("user_id") == str(lf.USER_A)).count() == 0
    after = {r.table_name: spark.table(f"{database}.{r.table_name}").count() for r in
             jobs.audit.table_counts(spark, jobs.SILVER_GOLD_OBJECTS, database).collect()}
    assert after["user_profile"] == before["user_profile"] and (before["workout_bpm"], after["workout_bpm"]) == (31, 0)
    again = jobs.erase_deleted_users(spark, database, str(landing)).collect()
    assert {r.rows_erased for r in again} == {0}


def test_export_gives_each_record_to_one_user_at_most(spark, tmp_path, database):
    spark.createDataFrame([(" 1 ", 10, "AA:1", "5"), ("1", 11, "aa:2", "5"), ("2", 11, "AA:2", "5"), (None, 10, "aa:1", "5"), ("1", 10, "aa:1", "5")],
                          REGISTRATIONS).write.saveAsTable(f"{database}.registered_users_bz")
    spark.createDataFrame([("Aa:1", 1, "1", "2"), ("aa:2", 1, "1", "2"), (None, 1, "1", "2"), ("zz", 1, "1", "2")],
                          LOGINS).write.saveAsTable(f"{database}.gym_logins_bz")
    log = [("9", '{"user_id": 2, "device_id": 10}', "bpm"), ("10", "broken {", "bpm"), ("11", '{"device_id": 11}', "bpm"),
           (" 1", None, "workout"), ("10", '{"device_id": 10}', None), ("12", '{"device_id": 12}', "bpm"), (None, "line\nbreak", "bpm")]
    spark.createDataFrame([(*row, 0, i, 5) for i, row in enumerate(log)], MESSAGES).write.saveAsTable(f"{database}.kafka_multiplex_bz")
    target = tmp_path / "export"
    got = {tuple(r) for r in jobs.export_user_data(spark, database, str(target)).collect()}
    raw, logins, messages = jobs.BRONZE_TABLES
    assert got == {(1, raw, None, 3), (2, raw, None, 1), (1, logins, None, 1), (2, messages, "bpm", 1), (1, messages, "bpm", 1),
                   (1, messages, "workout", 1), (1, messages, None, 1)}
    lines = [json.loads(line) for part in (target / "user_id=2").glob("*.txt") for line in part.read_text().splitlines()]
    assert sorted(line["table_name"] for line in lines) == [messages, raw]
    assert [line["value"] for line in lines if line["table_name"] == messages] == [log[0][1]]
    only = jobs.export_user_data(spark, database, str(tmp_path / "one"), [2])
    assert {r.user_id for r in only.collect()} == {2}
