"""End-to-end jobs: landing folder -> bronze -> silver -> gold, in batch or incrementally.

Jobs are the only code that writes.  Each table is written once per run and
later stages read the stored table, so a failed run can be resumed from the
last good stage and every stage starts from a short lineage.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions.mac import MASK_SUFFIX
from vitalflow.operators import audit, changes, clean, privacy, reports, sessions
from vitalflow.operators.clean import DAY, with_day
from vitalflow.operators.erasure import without_deleted_users
from vitalflow.operators.exports import user_records
from vitalflow.plans.by_day import refresh_workout_readings
from vitalflow.sources import landing as src
from vitalflow.schemas import TABLES
from vitalflow.sources.keyed import write_keyed
from vitalflow.sources.staging import stage
from vitalflow.sources.tables import (
    ensure_tagged_table,
    require_batch_tables,
    database_name,
    ensure_database,
    publish_view,
    qualified,
    read_table,
    refresh_table,
)
from vitalflow.streaming.common import drain
from vitalflow.streaming.ingest import FEED_TABLES, ingest_feed
from vitalflow.streaming.profiles import merge_profiles, run_profile_state, snapshot_profiles
from vitalflow.streaming.silver import stream_gym_logs, stream_heart_rate, stream_payload_rejects, stream_workouts
from vitalflow.streaming.users_cdc import run_users_cdc

log = logging.getLogger(__name__)

BRONZE_TABLES = ("registered_users_bz", "gym_logins_bz", "kafka_multiplex_bz")
SILVER_GOLD_OBJECTS = (
    "users", "gym_logs", "user_profile", "user_bins", "workouts", "completed_workouts", "heart_rate",
    "workout_bpm", "date_lookup", "workout_bpm_summary", "gym_summary",
)
# The envelope table is laid out by topic and week so a one-topic read skips the other files.
ENVELOPE_PARTITIONING = ("topic", "week_part")


def load_bronze(spark: SparkSession, landing: str, database: str, *, fmt: str = "parquet",
                location: str | None = None) -> DataFrame:
    """Load the landing folder's registration, gym login and envelope files into the raw tables.

    The three loads run in order and the first failure stops the job.  Each
    load replaces the table's rows; every data line becomes a row with
    ``load_time`` and ``source_file``.  Returns (table_name, row_count).
    """
    start = time.time()
    ensure_database(spark, database, location)
    loads = (
        ("registered_users_bz", lambda: src.read_registrations(spark, landing), None),
        ("gym_logins_bz", lambda: src.read_gym_logins(spark, landing), None),
        ("kafka_multiplex_bz", lambda: src.read_envelopes(spark, landing), ENVELOPE_PARTITIONING),
    )
    require_batch_tables(spark, [qualified(database, table) for table, _, _ in loads])
    for table, read, parts in loads:
        df = privacy.tag_columns(read(), table)
        refresh_table(df, qualified(database, table), fmt=fmt, partition_by=parts)
        log.info("loaded %s", table)
    log.info("bronze load finished in %.1f s", time.time() - start)
    return audit.table_counts(spark, BRONZE_TABLES, database).select("table_name", "row_count")


def build_silver_gold(spark: SparkSession, database: str, landing: str, *, as_of=None, fmt: str = "parquet") -> DataFrame:
    """Build every cleaned table and both reports from the raw tables, in dependency order.

    Each table replaces its earlier rows; later stages read the stored tables.
    ``gym_summary`` is published as a view recomputed on each read.  Returns
    (table_name, row_count) for every object built.
    """
    def t(name: str) -> str:
        return qualified(database, name)

    require_batch_tables(spark, [t(name) for name in SILVER_GOLD_OBJECTS if name != "gym_summary"])
    env = read_table(spark, t("kafka_multiplex_bz"))
    users = changes.one_registration_per_user(clean.clean_registrations(read_table(spark, t("registered_users_bz"))))
    write_keyed(privacy.tag_columns(users, "users"), t("users"), "user_id", fmt=fmt)
    visits = clean.gym_visits(read_table(spark, t("gym_logins_bz")))
    refresh_table(privacy.tag_columns(visits, "gym_logs"), t("gym_logs"), fmt=fmt)
    profile = changes.apply_changes(clean.profile_changes(env))
    refresh_table(privacy.tag_columns(profile, "user_profile"), t("user_profile"), fmt=fmt)
    refresh_table(clean.workout_events(env), t("workouts"), fmt=fmt)
    refresh_table(with_day(clean.heart_rate(env)), t("heart_rate"), fmt=fmt, partition_by=[DAY])
    quarantine_rejects(spark, env, t(QUARANTINE_TABLE), fmt=fmt)
    return build_joined(spark, database, landing, as_of=as_of, fmt=fmt)


def build_joined(spark: SparkSession, database: str, landing: str, *, as_of=None, fmt: str = "parquet") -> DataFrame:
    """Bring the tables that pair or join rows, and the reports, up to date with the cleaned tables.

    Readings are joined to workouts for changed days only; the report is put together
    from one stored row per day and session.  ``join_match_counts`` tells how many readings
    each of the report's joins keeps.
    """
    def t(name: str) -> str:
        return qualified(database, name)

    bins = clean.user_bins(read_table(spark, t("user_profile")), as_of=as_of)
    bins = refresh_table(privacy.tag_columns(bins, "user_bins"), t("user_bins"), fmt=fmt)
    completed = refresh_table(sessions.pair_sessions(read_table(spark, t("workouts"))), t("completed_workouts"), fmt=fmt)
    days = refresh_workout_readings(spark, t("heart_rate"), read_table(spark, t("users")), completed, t("workout_bpm"), fmt=fmt)
    log.info("computed %d days of workout readings", len(days))
    refresh_table(clean.date_lookup(src.read_calendar(spark, landing)), t("date_lookup"), fmt=fmt)

    heart_rates = stage(reports.merge_heart_rates(read_table(spark, t("workout_bpm_sessions"))))
    summary = reports.summarize_sessions(heart_rates, completed, bins)
    refresh_table(privacy.tag_columns(summary, "workout_bpm_summary"), t("workout_bpm_summary"), fmt=fmt)
    refresh_table(audit.session_match_counts(heart_rates, completed, bins), t("join_match_counts"), fmt=fmt)
    publish_view(spark, t("gym_summary"), reports.gym_summary_view_sql(database))
    publish_view(spark, t("gym_summary_two_decimals"), reports.gym_summary_view_sql(database, scale=2))
    publish_masked_views(spark, database)
    return audit.table_counts(spark, SILVER_GOLD_OBJECTS, database).select("table_name", "row_count")


QUARANTINE_TABLE = "payload_rejects"


def _table_ddl(table: str, partition_by=None) -> str:
    """Column list of a table with its partition columns moved last, as the stored layout has them."""
    cols = [c.strip() for c in TABLES[table].split(",")] + [f"{DAY} date"] * (partition_by == (DAY,))
    if partition_by:
        cols = [c for c in cols if c.split()[0] not in partition_by] + [
            c for p in partition_by for c in cols if c.split()[0] == p]
    return ", ".join(f"`{c.split()[0]}` {' '.join(c.split()[1:])}" for c in cols)


def quarantine_rejects(spark: SparkSession, envelopes: DataFrame, table: str, *, fmt: str = "parquet") -> DataFrame:
    """Write the raw messages whose payload is unusable, with the reason, to a quarantine table."""
    return refresh_table(audit.payload_rejects(audit.with_file_name(envelopes)), table, fmt=fmt)


def run(spark: SparkSession, landing: str, catalog: str, env: str, *, location: str | None = None,
        as_of=None) -> DataFrame:
    """Both scheduled stages for one catalog and environment: bronze load, then silver and gold."""
    db = database_name(catalog, env)
    load_bronze(spark, landing, db, location=location)
    return build_silver_gold(spark, db, landing, as_of=as_of)


def masked_table(spark: SparkSession, database: str, table: str, reader_groups=()) -> DataFrame:
    """A stored table as a reader with ``reader_groups`` sees it (MACs masked for the unprivileged)."""
    return privacy.masked(read_table(spark, qualified(database, table)), reader_groups)


MASKED_TABLES = ("registered_users_bz", "gym_logins_bz", "users", "gym_logs")


def publish_masked_views(spark: SparkSession, database: str) -> dict[str, str]:
    """Publish ``<table>_masked`` for each stored table that holds MACs; returns the view of each table.

    The views show all current rows and columns, with the MAC as an unprivileged reader sees it.
    """
    views = {table: f"{table}_masked" for table in MASKED_TABLES}
    for table, view in views.items():
        columns = ", ".join(f"concat(substring({c}, 1, 8), '{MASK_SUFFIX}') AS {c}" if c == "mac_address" else f"`{c}`"
                            for c in spark.table(qualified(database, table)).columns)
        publish_view(spark, qualified(database, view), f"SELECT {columns} FROM {qualified(database, table)}")
    return views


def masked_view_counts(spark: SparkSession, database: str, views: dict[str, str]) -> DataFrame:
    """Per masked view: its rows, distinct masked values, and rows that show a whole address (always 0)."""
    mac = F.col("mac_address")
    return reduce(DataFrame.unionAll, [
        spark.table(qualified(database, view)).agg(
            F.count(F.lit(1)).alias("row_count"), F.count_distinct(mac).alias("masked_values"),
            F.count_if(~mac.endswith(MASK_SUFFIX)).alias("exposed_rows"))
        .select(F.lit(table).alias("table_name"), F.lit(view).alias("view_name"), "row_count", "masked_values", "exposed_rows")
        for table, view in views.items()])


def check_delivery(spark: SparkSession, listing: DataFrame, database: str, *, fmt: str = "parquet") -> DataFrame:
    """Store which listed files reached the raw tables as table ``delivery_report``, and return it.

    ``listing`` holds ``path`` and ``size_bytes`` of the landing folder's files.
    """
    tables = {feed: read_table(spark, qualified(database, table))
              for feed, table in zip(("registrations", "gym_logins", "envelopes"), BRONZE_TABLES, strict=True)}
    return refresh_table(audit.delivered_files(listing, tables), qualified(database, "delivery_report"), fmt=fmt)


def check_counts(spark: SparkSession, expected, database: str, *, fmt: str = "parquet") -> DataFrame:
    """Store how the raw tables' row counts compare with the expected ones as table ``count_report``, and return it."""
    return refresh_table(audit.expect_counts(spark, expected, database), qualified(database, "count_report"), fmt=fmt)


def erase_deleted_users(spark: SparkSession, database: str, landing: str, *, as_of=None, fmt: str = "parquet") -> DataFrame:
    """Remove what is known of users who deleted their profile, and build all other tables again.

    Returns the rows erased and kept per raw table and, for messages, per topic.  A second run
    erases nothing.  The raw tables must have been loaded in batch.  Files of earlier table
    versions still hold the erased rows until the storage's retention rule removes them.
    """
    names = [qualified(database, table) for table in BRONZE_TABLES]
    require_batch_tables(spark, names)

    def counts(column: str) -> DataFrame:
        tables = [read_table(spark, name) for name in names]
        return stage(reduce(DataFrame.unionAll, [
            df.groupBy((F.col("topic") if "topic" in df.columns else F.lit(None).cast("string")).alias("topic"))
            .agg(F.count(F.lit(1)).alias(column)).select(F.lit(table).alias("table_name"), "topic", column)
            for table, df in zip(BRONZE_TABLES, tables, strict=True)]))

    before = counts("rows_before")
    kept = without_deleted_users(*(read_table(spark, name) for name in names))
    for table, name, df in zip(BRONZE_TABLES, names, kept, strict=True):
        parts = ENVELOPE_PARTITIONING if table == "kafka_multiplex_bz" else None
        refresh_table(privacy.tag_columns(df, table), name, fmt=fmt, partition_by=parts)
    after = counts("rows_kept").withColumnsRenamed({"table_name": "_table", "topic": "_topic"})
    build_silver_gold(spark, database, landing, as_of=as_of, fmt=fmt)
    same = (F.col("table_name") == F.col("_table")) & F.col("topic").eqNullSafe(F.col("_topic"))
    kept_rows = F.coalesce("rows_kept", F.lit(0))
    return before.join(after, same, "left").select(
        "table_name", "topic", (F.col("rows_before") - kept_rows).alias("rows_erased"), kept_rows.alias("rows_kept"))


def export_user_data(spark: SparkSession, database: str, target: str, user_ids: Iterable[int] | None = None) -> DataFrame:
    """Write each user's raw records to a folder of their own, ``<target>/user_id=<id>``, as JSON lines.

    ``user_ids`` names the users (default: all).  ``target`` must not exist yet, so an export
    never mixes with an earlier one.  Returns the written records per user, table and topic.
    They are counted from the raw tables, since listing a folder per user would fill the driver's memory.
    """
    tables = [read_table(spark, qualified(database, table)) for table in BRONZE_TABLES]
    records = user_records(dict(zip(BRONZE_TABLES, tables, strict=True)), user_ids)
    records.select("user_id", "value").hint("rebalance", F.col("user_id")).write.partitionBy("user_id").text(target)
    return stage(records.groupBy("user_id", "table_name", "topic").agg(F.count(F.lit(1)).alias("record_count")))


def delivery_counts(registrations: DataFrame, gym_logins: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Per-check row counts of a delivery as given by the sender: (check_name, expected).

    Lets :func:`vitalflow.operators.audit.expect_counts` compare a load with
    the counts of the delivered rows.
    """
    topics = envelopes.agg(*[F.count_if(F.col("topic") == F.lit(n)).alias(n) for n in ("user_info", "workout", "bpm")])
    reg = registrations.agg(F.count(F.lit(1)).alias("registrations"))
    gym = gym_logins.agg(F.count(F.lit(1)).alias("gym_logins"))
    parts = [
        reg.selectExpr("stack(1, 'registrations', registrations) as (check_name, expected)"),
        gym.selectExpr("stack(1, 'gym_logins', gym_logins) as (check_name, expected)"),
        topics.selectExpr("stack(3, 'user_info', user_info, 'workout', workout, 'bpm', bpm) as (check_name, expected)"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_incremental(spark: SparkSession, landing: str, database: str, checkpoints: str, *,
                        as_of=None, max_files_per_trigger: int = 1000, fmt: str = "parquet",
                        location: str | None = None, max_file_age: str = src.ANY_AGE) -> DataFrame:
    """One incremental run: ingest new files and bring every table up to date with them.

    Each feed's file stream appends only files it has not seen (tracked by its
    checkpoint under ``checkpoints``) and drains.  Further streams insert unknown user ids,
    merge profile changes, and parse the new visits, workout events, readings and rejects,
    so a run parses only newly landed rows.  Heart rates per workout are then
    computed again for the days that changed.  A run that finds no new file changes nothing.
    Returns (table_name, row_count) for every object.
    """
    def t(name: str) -> str:
        return qualified(database, name)

    ensure_database(spark, database, location)
    root = checkpoints.rstrip("/")
    for table in (*BRONZE_TABLES, "gym_logs", "workouts", "heart_rate"):
        parts = {"kafka_multiplex_bz": ENVELOPE_PARTITIONING, "heart_rate": (DAY,)}.get(table)
        ensure_tagged_table(spark, t(table), _table_ddl(table, parts), fmt=fmt, partition_by=parts)
    if not spark.catalog.tableExists(t("users")):
        write_keyed(privacy.tag_columns(spark.createDataFrame([], TABLES["users"]), "users"), t("users"), "user_id", fmt=fmt)
    if not spark.catalog.tableExists(t("user_profile_state")):
        none = clean.profile_changes(spark.createDataFrame([], TABLES["kafka_multiplex_bz"]))
        merge_profiles(spark, none, t("user_profile_state"), fmt=fmt)
    for feed, (table, _) in FEED_TABLES.items():
        drain(ingest_feed(spark, feed, landing, t(table), f"{root}/{feed}",
                          max_files_per_trigger=max_files_per_trigger, fmt=fmt, max_file_age=max_file_age))
    drain(run_users_cdc(spark, t("registered_users_bz"), t("users"), f"{root}/users"))
    drain(run_profile_state(spark, t("kafka_multiplex_bz"), t("user_profile_state"), f"{root}/user_profile", fmt=fmt))
    snapshot_profiles(spark, t("user_profile_state"), t("user_profile"), fmt=fmt)
    for stream, source, table in ((stream_gym_logs, "gym_logins_bz", "gym_logs"), (stream_workouts, "kafka_multiplex_bz", "workouts"),
                                  (stream_heart_rate, "kafka_multiplex_bz", "heart_rate"),
                                  (stream_payload_rejects, "kafka_multiplex_bz", QUARANTINE_TABLE)):
        drain(stream(spark, t(source), t(table), f"{root}/{table}", fmt=fmt))
    return build_joined(spark, database, landing, as_of=as_of, fmt=fmt)
