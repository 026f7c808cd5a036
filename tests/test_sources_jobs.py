import os

from pyspark.sql import functions as F

from vitalflow.__main__ import main
from vitalflow.operators import reports
from vitalflow.plans import jobs
from vitalflow.plans.layers import Layers
from vitalflow.sources import landing as src

import landing_files as lf
import support


def test_readers_bind_columns_and_keep_values(spark, tmp_path):
    lf.write_all(str(tmp_path))
    regs = src.read_registrations(spark, str(tmp_path)).collect()
    assert len(regs) == 5                                  # the empty CSV adds nothing
    assert {r.user_id for r in regs} == {"101", " 102 ", None, "103"}
    assert all(r.source_file.endswith("registered_users-0.csv") or r.source_file.endswith("registered_users-1.csv")
               for r in regs)
    logins = src.read_gym_logins(spark, str(tmp_path)).collect()
    assert len(logins) == 3 and sum(r.logout is None for r in logins) == 1
    env = src.read_envelopes(spark, str(tmp_path))
    assert env.count() == 2 + 2 + 41 + 2 + 1               # the .tmp file is not an envelope file
    assert env.select("date", "week_part").distinct().count() >= 1
    assert src.read_calendar(spark, str(tmp_path)).count() == 1
    census = src.list_landing(spark, str(tmp_path))
    assert census.count() == sum(1 for v in lf.files().values() if v)   # zero-length files are not listed
    assert census.filter(F.col("path") == "landing/notes.txt").count() == 1


def test_batch_jobs_and_rerun(spark, tmp_path, database):
    landing = tmp_path / "landing"
    landing.mkdir()
    lf.write_all(str(landing))
    bronze = {r.table_name: r.row_count for r in jobs.load_bronze(spark, str(landing), database).collect()}
    assert bronze == {"registered_users_bz": 5, "gym_logins_bz": 3, "kafka_multiplex_bz": 48}
    counts = {r.table_name: r.row_count for r in jobs.build_silver_gold(spark, database, str(landing)).collect()}
    again = {r.table_name: r.row_count for r in jobs.build_silver_gold(spark, database, str(landing)).collect()}
    assert counts == again
    assert counts["users"] == 4 and counts["user_profile"] == 2 and counts["completed_workouts"] == 1
    assert counts["workout_bpm"] == 31 and counts["workout_bpm_summary"] == 1 and counts["gym_summary"] == 1
    # The published view equals the DataFrame report over the same stored tables.
    def t(name):
        return spark.table(f"{database}.{name}")

    lay_users, lay_sessions, lay_visits = t("users"), t("completed_workouts"), t("gym_logs")
    from vitalflow.operators import sessions

    frame = reports.gym_report(sessions.workouts_in_visits(lay_visits, lay_sessions, lay_users))
    assert support.rows_of_spark(t("gym_summary")) == support.rows_of_spark(frame)
    two = spark.sql(reports.gym_summary_view_sql(database, scale=2))
    assert support.rows_of_spark(two) == support.rows_of_spark(reports.gym_report(
        sessions.workouts_in_visits(lay_visits, lay_sessions, lay_users), scale=2))
    # The envelope table is laid out by topic, and a topic filter prunes partitions.
    assert t("kafka_multiplex_bz").where("topic = 'bpm'").select(F.input_file_name().contains("/topic=bpm/")).distinct().collect() == [(True,)]
    plan = t("kafka_multiplex_bz").filter(F.col("topic") == "workout")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(topic" in plan


def test_bronze_and_snapshot_paths_agree(spark, tmp_path, database):
    """Silver built from the loaded raw tables equals silver built from the raw rows directly."""
    landing = tmp_path / "landing"
    landing.mkdir()
    lf.write_all(str(landing))
    jobs.load_bronze(spark, str(landing), database).collect()
    a = Layers(spark.table(f"{database}.registered_users_bz"), spark.table(f"{database}.gym_logins_bz"),
               spark.table(f"{database}.kafka_multiplex_bz"))
    b = Layers(src.read_registrations(spark, str(landing)), src.read_gym_logins(spark, str(landing)),
               src.read_envelopes(spark, str(landing)))
    for name in ("users", "user_profile", "completed_workouts", "workout_bpm", "workout_bpm_summary"):
        assert support.rows_of_spark(getattr(a, name)) == support.rows_of_spark(getattr(b, name)), name


def test_command_line_runs_both_stages(spark, tmp_path, capsys):
    from vitalflow.__main__ import main

    landing = tmp_path / "landing_cli"
    landing.mkdir()
    lf.write_all(str(landing))
    rc = main(["run", "--landing", str(landing), "--catalog", "cli", "--env", f"t{os.getpid()}",
               "--location", str(tmp_path / "cli_db")])
    out = dict(line.split("\t") for line in capsys.readouterr().out.strip().splitlines())
    assert rc == 0 and out["workout_bpm_summary"] == "1" and out["users"] == "4"


def test_gym_view_sql_equals_report_on_odd_rows(spark, database):
    """The published view's SQL equals the DataFrame report over stored tables built from the odd rows."""
    from vitalflow.plans import queries
    from vitalflow.sources.tables import refresh_table

    lay = queries.layers(spark, support.data_dir("odd"))
    for name in ("users", "completed_workouts", "gym_logs"):
        refresh_table(getattr(lay, name), f"{database}.{name}")
    for scale in (0, 2):
        view = spark.sql(reports.gym_summary_view_sql(database, scale=scale, max_buckets=4))
        assert support.rows_of_spark(view) == support.rows_of_spark(lay.gym_summary(scale=scale))


def test_masked_views_show_no_whole_address(spark, tmp_path, database):
    landing = tmp_path / "landing"
    landing.mkdir()
    lf.write_all(str(landing))
    jobs.load_bronze(spark, str(landing), database)
    jobs.build_silver_gold(spark, database, str(landing))
    views = jobs.publish_masked_views(spark, database)
    for row in jobs.masked_view_counts(spark, database, views).collect():
        table = spark.table(f"{database}.{row.table_name}")
        assert row.exposed_rows == 0 and row.row_count == table.count() and row.masked_values > 0
        assert spark.table(f"{database}.{row.view_name}").columns == table.columns


def test_delivery_check_reports_every_file_before_it_fails(spark, tmp_path, database, capsys):
    landing = tmp_path / "landing"
    landing.mkdir()
    lf.write_all(str(landing))
    jobs.load_bronze(spark, str(landing), database)
    catalog, env = database.rsplit("_", 1)
    command = ["check", "--landing", str(landing), "--catalog", catalog, "--env", env]
    assert main(command) == 0
    (landing / "20260101_late gym_logins+1.csv").write_text("mac_address,gym,login,logout\naa:bb:cc:00:00:01,5,1,2\n")
    assert main(command) == 1
    assert "missing\t1" in capsys.readouterr().out
    report = {r.file_name: r.status for r in spark.table(f"{database}.delivery_report").collect()}
    assert report.pop("20260101_late gym_logins+1.csv") == "missing"
    assert len(report) > 3 and set(report.values()) == {"loaded"}
    jobs.load_bronze(spark, str(landing), database)
    assert main(command) == 0


def test_count_check_stores_its_report_before_it_fails(spark, tmp_path, database, capsys):
    landing = tmp_path / "landing"
    landing.mkdir()
    lf.write_all(str(landing))
    jobs.load_bronze(spark, str(landing), database)
    catalog, env = database.rsplit("_", 1)
    command = ["counts", "--landing", str(landing), "--catalog", catalog, "--env", env, "--expected",
               "registrations=5", "gym_logins=3", "user_info=4", "workout=2", "bpm=42"]
    actual = {r.check_name: r.actual for r in jobs.check_counts(spark, {}, database).collect()}
    command[-3] = f"user_info={actual['user_info']}"
    assert main(command) == 0
    assert main([*command[:-1], "bpm=40"]) == 1
    assert "bpm\t40\t42\tfailed" in capsys.readouterr().out
    assert {r.check_name for r in spark.table(f"{database}.count_report").where("not passed").collect()} == {"bpm"}
