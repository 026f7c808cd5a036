"""Data-quality audits and feed monitors, all returned as DataFrames.

Each audit is one or a few aggregations; none collects table rows to the
Spark driver.  Only the small per-check results are ever read back, by the job that
decides to fail.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow import schemas
from vitalflow.functions import is_json_object, parse_json, utc_date, utc_date_of_seconds, week_part
from vitalflow.operators.sessions import SESSION_KEY
from vitalflow.sources.staging import stage

# ---------------------------------------------------------------- table counts

DEFAULT_OBJECTS = (
    "registered_users_bz", "gym_logins_bz", "kafka_multiplex_bz", "users", "gym_logs",
    "user_profile", "user_bins", "heart_rate", "workouts", "completed_workouts", "workout_bpm",
    "date_lookup", "workout_bpm_summary", "gym_summary",
)


def _qualified(database: str | None, name: str) -> str:
    return f"{database}.{name}" if database else name


def table_counts(spark: SparkSession, names=DEFAULT_OBJECTS, database: str | None = None) -> DataFrame:
    """Existence and row count of each named table or view; a missing object has a NULL count.

    An existing empty table gives (true, 0), so missing and empty are told
    apart.  Any error other than absence propagates.
    """
    parts = []
    for name in names:
        q = _qualified(database, name)
        if spark.catalog.tableExists(q):
            spark.catalog.refreshTable(q)
            parts.append(spark.table(q).agg(F.count(F.lit(1)).alias("row_count"))
                         .select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "row_count"))
        else:
            parts.append(spark.createDataFrame([(name, False, None)], "table_name string, exists boolean, row_count bigint"))
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- expected counts

# The five delivery checks: (check name, table, predicate on the table).
DELIVERY_CHECKS = (
    ("registrations", "registered_users_bz", "true"),
    ("gym_logins", "gym_logins_bz", "true"),
    ("user_info", "kafka_multiplex_bz", "topic = 'user_info'"),
    ("workout", "kafka_multiplex_bz", "topic = 'workout'"),
    ("bpm", "kafka_multiplex_bz", "topic = 'bpm'"),
)


def expect_counts(spark: SparkSession, expected, database: str | None = None,
                  checks=DELIVERY_CHECKS) -> DataFrame:
    """Compare row counts (optionally under a predicate) with expected values, one row per check.

    ``expected`` maps check names to counts, or is a frame of
    (check_name, expected).  Checks on the same table are computed in one
    aggregation.  A NULL predicate result (a NULL topic) satisfies no check.
    """
    by_table: dict[str, list] = {}
    for name, table, pred in checks:
        by_table.setdefault(table, []).append((name, pred))
    parts = []
    for table, items in by_table.items():
        aggs = [F.count_if(F.coalesce(F.expr(pred), F.lit(False))).alias(f"c{i}") for i, (_, pred) in enumerate(items)]
        spark.catalog.refreshTable(_qualified(database, table))
        counts = spark.table(_qualified(database, table)).agg(*aggs)
        stack = ", ".join(
            f"'{name}', '{table}', '{pred.replace(chr(39), chr(39) * 2)}', c{i}" for i, (name, pred) in enumerate(items)
        )
        parts.append(counts.selectExpr(
            f"stack({len(items)}, {stack}) as (check_name, table_name, predicate, actual)"
        ))
    if isinstance(expected, DataFrame):
        exp = expected.select("check_name", F.col("expected").cast("long"))
    else:
        exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()], "check_name string, expected bigint")
    out = reduce(DataFrame.unionByName, parts).join(exp, "check_name", "left")
    return out.select(
        "check_name", "table_name", "predicate", "expected", F.col("actual").cast("long").alias("actual"),
        F.coalesce(F.col("actual") == F.col("expected"), F.lit(False)).alias("passed"),
    )


def assert_expected(results: DataFrame) -> None:
    """Raise ``AssertionError`` listing every failed check of an :func:`expect_counts` result."""
    failed = results.filter(~F.col("passed")).collect()
    if failed:
        msg = "; ".join(f"{r.check_name}: expected {r.expected}, found {r.actual} in {r.table_name} where {r.predicate}"
                        for r in failed)
        raise AssertionError(f"row count checks failed: {msg}")


# ---------------------------------------------------------------- join diagnostics


def join_match_counts(workout_bpm: DataFrame, sessions: DataFrame, bins: DataFrame) -> DataFrame:
    """Rows surviving each link of the heart-rate report's joins.

    ``workout_bpm`` is reduced once to per-session-key counts (staged, small);
    its row count and both pair counts come from those, and pair counts are
    sums of per-key products, so a key with many rows on both sides never
    materialises its pairs.  Keys compare as bigint; NULL keys never match.
    """
    return session_match_counts(workout_bpm.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("readings")), sessions, bins)


def session_match_counts(per_session: DataFrame, sessions: DataFrame, bins: DataFrame) -> DataFrame:
    """The counts of :func:`join_match_counts` from the number of ``readings`` per session."""
    keys = SESSION_KEY
    as_long = [F.col(c).cast("long").alias(c) for c in keys]
    b_keys = stage(per_session.select(*as_long, F.col("readings").alias("n")))
    s_keys = sessions.select(*as_long).groupBy(*keys).agg(F.count(F.lit(1)).alias("m"))
    bx = b_keys.join(s_keys, list(keys)).agg(F.sum(F.col("n") * F.col("m")).alias("row_count"))
    b_users = b_keys.groupBy(F.col("user_id").alias("u")).agg(F.sum("n").alias("n"))
    u_users = bins.select(F.col("user_id").cast("long").alias("u")).groupBy("u").agg(F.count(F.lit(1)).alias("m"))
    bu = b_users.join(u_users, "u").agg(F.sum(F.col("n") * F.col("m")).alias("row_count"))

    def count(df, stage_name):
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(stage_name).alias("stage"), "row_count")

    def total(df, stage_name):
        return df.select(F.lit(stage_name).alias("stage"),
                         F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"))

    return reduce(DataFrame.unionByName, [
        total(b_keys.agg(F.sum("n").alias("row_count")), "workout_bpm"),
        count(sessions, "completed_workouts"),
        count(bins, "user_bins"),
        total(bx, "bpm_x_workouts"),
        total(bu, "bpm_x_user_bins"),
    ])


# ---------------------------------------------------------------- landing folder

# Feeds by file name; '*' matches any characters and matching is case-sensitive.
FEED_GLOBS = (
    ("registrations", "*registered_users*.csv"),
    ("gym_logins", "*gym_logins*.csv"),
    ("envelopes", "*_*.json"),
    ("calendar", "*date-lookup*.json"),
    ("relay", "*relay*.json"),
)


def glob_regex(glob: str) -> str:
    """Anchored regular expression for a file-name glob using only '*'."""
    return "^" + ".*".join(re.escape(p) for p in glob.split("*")) + "$"


def file_feeds(name_col) -> F.Column:
    """Array of the feeds a file name belongs to; ['other'] when none."""
    matched = F.array_compact(F.array(*[
        F.when(name_col.rlike(glob_regex(g)), F.lit(feed)) for feed, g in FEED_GLOBS
    ]))
    return F.when(F.size(matched) > 0, matched).otherwise(F.array(F.lit("other")))


def landing_census(listing: DataFrame) -> DataFrame:
    """Files and bytes per feed and file format of a landing-folder listing (path, size_bytes).

    A name matching several feeds counts under each; one matching none is
    'other'.  The format is the lower-cased text after the name's last '.'.
    """
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    fmt = F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))
    return (
        listing.select(F.explode(file_feeds(name)).alias("feed"), fmt.alias("format"), "size_bytes")
        .groupBy("feed", "format")
        .agg(F.count(F.lit(1)).alias("file_count"), F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("long").alias("total_bytes"))
    )


LINEAGE_OBJECTS = (
    ("raw", 1, "gym_logins_files"),
    ("raw", 1, "envelopes_files"),
    ("bronze", 2, "gym_logins_bz"),
    ("bronze", 2, "registered_users_bz"),
    ("silver", 3, "users"),
    ("silver", 3, "gym_logs"),
    ("silver", 3, "workout_bpm"),
    ("gold", 4, "workout_bpm_summary"),
    ("gold", 4, "gym_summary"),
)


def lineage_report(spark: SparkSession, listing: DataFrame, database: str | None = None) -> DataFrame:
    """File and row counts layer by layer, and the first layer holding an empty or missing object."""
    census = landing_census(listing)
    files = (
        census.filter(F.col("feed").isin("gym_logins", "envelopes"))
        .groupBy("feed").agg(F.sum("file_count").alias("row_count"))
        .select(F.concat(F.col("feed"), F.lit("_files")).alias("object_name"), F.col("row_count").cast("long"))
    )
    tables = [o for _, _, o in LINEAGE_OBJECTS if not o.endswith("_files")]
    counts = table_counts(spark, tables, database).select(F.col("table_name").alias("object_name"), "row_count")
    layers = spark.createDataFrame(list(LINEAGE_OBJECTS), "layer string, position int, object_name string")
    rows = layers.join(files.unionByName(counts), "object_name", "left")
    empty = F.coalesce(F.col("row_count"), F.lit(0)) == 0
    first = F.min(F.when(empty, F.struct("position", "layer"))).over(Window.partitionBy(F.lit(0)))
    return rows.select("layer", "position", "object_name", "row_count", first["layer"].alias("first_empty_layer"))


def late_envelopes(envelopes: DataFrame, listing: DataFrame, threshold_hours: float = 24.0,
                   prefix: str = "landing/") -> DataFrame:
    """Envelope rows whose landing file arrived more than ``threshold_hours`` after the row's time.

    The file listing is joined on path = prefix + file_name; rows whose file
    is not listed give nothing.  The listing has one row per file, so Spark's
    size-checked broadcast usually applies; otherwise it is a sort-merge join.
    """
    files = listing.select(F.col("path").alias("_path"), F.col("modified").alias("delivered"))
    e = envelopes.select("topic", "partition", "offset", "key", "timestamp", "file_name")
    j = e.join(files, F.concat(F.lit(prefix), F.col("file_name")) == F.col("_path"), "inner")
    lag = (F.unix_micros(F.col("delivered")) - F.col("timestamp") * F.lit(1_000_000)) / F.lit(3_600_000_000.0)
    return j.select(
        "topic", "partition", "offset", "key", "timestamp", "file_name", "delivered", lag.alias("lag_hours")
    ).filter(F.col("lag_hours") > F.lit(float(threshold_hours)))


# ---------------------------------------------------------------- envelope monitors


def envelope_daily_counts(envelopes: DataFrame) -> DataFrame:
    """Messages per (topic, UTC day): all rows, distinct (partition, offset) and distinct keys."""
    d = utc_date_of_seconds(F.col("timestamp"))
    return (
        envelopes.select("topic", d.alias("date"), "partition", "offset", "key")
        .groupBy("topic", "date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_distinct("partition", "offset").alias("distinct_messages"),
            F.count_distinct("key").alias("distinct_keys"),
        )
        .select("topic", "date", week_part(F.col("date")).alias("week_part"),
                "messages", "distinct_messages", "distinct_keys")
    )


def replayed_envelopes(envelopes: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Messages delivered more than once, by (topic, partition, offset).

    Rows are compared by a digest of key, value and timestamp taken in the scan,
    so no payload is shuffled.  One aggregate per (message, file) collapses the
    copies inside a file on the map side, the next one works per message.  NULL
    topics group together.
    """
    msg = ["topic", "partition", "offset"]
    # JSON leaves NULL fields out and escapes quotes, so different rows have different texts.
    digest = F.sha2(F.to_json(F.struct("key", "value", "timestamp")), 256)
    rows = envelopes.select(*msg, F.col(file_col).alias("_f"), F.unhex(digest).alias("_d"))
    s = F.col("_d")
    per_file = rows.groupBy(*msg, "_f").agg(
        F.count(F.lit(1)).alias("_n"), F.min(s).alias("_lo"), F.max(s).alias("_hi")
    )
    per_msg = per_file.groupBy(*msg).agg(
        F.sum("_n").alias("copies"),
        F.count("_f").alias("files"),
        F.min("_lo").alias("_lo"),
        F.max("_hi").alias("_hi"),
        F.min("_f").alias("first_file"),
        F.max("_f").alias("last_file"),
    ).filter(F.col("copies") > 1)
    return per_msg.select(
        *msg, F.col("copies").cast("long"), F.col("files").cast("long"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("same_value"), "first_file", "last_file",
    )


def with_file_name(rows: DataFrame) -> DataFrame:
    """Raw rows with the name of the file they came from, without its folders."""
    return rows.withColumn("file_name", F.regexp_extract("source_file", r"([^/]*)$", 1))


def payload_rejects(envelopes: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Heart-rate, workout and profile messages whose payload is unusable, with the reason.

    'unparsable' when the value is not a JSON object; otherwise 'missing_field'
    when a required field is NULL, absent or of the wrong type.  One scan
    serves all three topics: each row is decoded with its own topic's schema,
    and the JSON-object test runs only on rows already missing a field (a
    malformed payload always is).
    """
    topics = list(schemas.REQUIRED_FIELDS)
    parsed = F.struct(*[F.when(F.col("topic") == F.lit(t), parse_json("value", schemas.PAYLOADS[t])).alias(f"_p_{t}")
                        for t in topics])
    rows = envelopes.filter(F.col("topic").isin(*topics)).select(
        "topic", "partition", "offset", "key", "value", F.col(file_col).alias("file_name"),
        F.inline(F.array(parsed)),
    )
    missing = None
    for t in topics:
        lacks = reduce(lambda a, b: a | b, [F.col(f"_p_{t}.{f}").isNull() for f in schemas.REQUIRED_FIELDS[t]])
        missing = F.when(F.col("topic") == F.lit(t), lacks) if missing is None else missing.when(
            F.col("topic") == F.lit(t), lacks)
    reason = F.when(missing, F.when(F.coalesce(is_json_object("value"), F.lit(False)), F.lit("missing_field"))
                    .otherwise(F.lit("unparsable")))
    return (
        rows.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("topic", "partition", "offset", "key", "value", "file_name", "reason")
    )


def quarantine_counts(rejects: DataFrame) -> DataFrame:
    """Quarantined messages per (topic, reason, file_name): how many, and how many distinct messages.

    Grouping by the landing file shows which deliveries carried bad payloads;
    ``distinct_messages`` separates replayed copies from new bad messages.
    """
    return rejects.groupBy("topic", "reason", "file_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("partition", "offset").alias("distinct_messages"),
    )


# ---------------------------------------------------------------- registrations and visits


def shared_devices(users: DataFrame) -> DataFrame:
    """Devices registered by more than one distinct user, with the sorted user ids.

    Rows are made distinct on (device, user) first, so repeats never reach the
    per-device list.
    """
    pairs = users.filter(F.col("device_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "device_id", "user_id"
    ).distinct()
    return (
        pairs.groupBy("device_id")
        .agg(F.count(F.lit(1)).alias("user_count"), F.array_sort(F.collect_list("user_id")).alias("user_ids"))
        .filter(F.col("user_count") > 1)
    )


def approx_active_devices_per_day(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices with a reading per UTC day (HyperLogLog++, mergeable partials)."""
    r = readings.filter(F.col("time").isNotNull() & F.col("device_id").isNotNull())
    return r.groupBy(utc_date("time").alias("date")).agg(
        F.approx_count_distinct("device_id", rsd).cast("long").alias("active_devices")
    )


def approx_visitors_per_gym(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visiting devices (MACs compared lower-cased) per gym."""
    return visits.filter(F.col("gym").isNotNull()).groupBy("gym").agg(
        F.approx_count_distinct(F.lower(F.col("mac_address")), rsd).cast("long").alias("visitors")
    )


# ---------------------------------------------------------------- delivered files

FAILED_DELIVERY = ("missing", "unlisted")


def delivered_files(listing: DataFrame, tables: dict[str, DataFrame], folder: str = "landing/") -> DataFrame:
    """Per feed and file: its listed size, the raw rows that came from it and whether it arrived.

    ``tables`` holds the raw table of each feed.  A listed file without rows is
    'empty' when it holds no bytes and 'missing' otherwise; rows of a file that
    is not listed make it 'unlisted'.  Files of other feeds are ignored.
    """
    name = F.regexp_extract("path", f"^{re.escape(folder)}([^/]+)$", 1)
    listed = listing.select(F.explode(file_feeds(name)).alias("feed"), name.alias("file_name"), "size_bytes") \
        .filter(F.col("feed").isin(*tables) & (F.col("file_name") != "")).withColumn("listed", F.lit(True))
    # Spark reports file paths with URL escapes, in which a plus sign stands for itself.
    source = F.url_decode(F.replace(F.regexp_extract("source_file", "([^/]+)$", 1), F.lit("+"), F.lit("%2B")))
    loaded = reduce(DataFrame.unionAll, [
        table.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(feed).alias("feed"), source.alias("file_name"), "row_count") for feed, table in tables.items()])
    rows = F.coalesce("row_count", F.lit(0))
    status = F.when(F.col("listed").isNull(), "unlisted").when(rows > 0, "loaded").when(
        F.col("size_bytes") == 0, "empty").otherwise("missing")
    return listed.join(loaded, ["feed", "file_name"], "full").select(
        "feed", "file_name", "size_bytes", rows.alias("row_count"), status.alias("status"))
