"""Catalog tables and views: the sinks of the jobs.

Tables are Parquet by default (the format is an argument).  Every refresh writes the
new rows to a folder of their own, beside the old ones, and then switches the table's
name over in the catalog.  A write that fails half-way leaves the old table as it
was, and a query may read the table that its result replaces.  The folders of earlier
versions stay until the storage's retention rule removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators.privacy import tag_columns

SWITCHES_AT_ONCE = 8


def database_name(catalog: str, env: str) -> str:
    """The session-catalog database that stands for a (catalog, environment) pair."""
    return f"{catalog}_{env}".replace("-", "_")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist, optionally at a storage location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")


def qualified(database: str | None, name: str) -> str:
    return f"{database}.{name}" if database else name


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for rows of the table ``name``, in its database's storage location."""
    database, _, table = name.rpartition(".")
    root = spark.catalog.getDatabase(database or spark.catalog.currentDatabase()).locationUri
    return f"{root.rstrip('/')}/{table}-{uuid.uuid4().hex}"


def ensure_table(spark: SparkSession, name: str, schema: str, *, fmt: str = "parquet", partition_by=None) -> None:
    """Create an empty table with this schema (and partition columns, listed last) if it does not exist."""
    if spark.catalog.tableExists(name):
        return
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema}) USING {fmt}{parts} LOCATION '{new_folder(spark, name)}'")


def ensure_tagged_table(spark: SparkSession, name: str, schema: str, *, fmt: str = "parquet", partition_by=None) -> None:
    """As :func:`ensure_table`, with the personal-data tags of the table's columns."""
    if not spark.catalog.tableExists(name):
        empty = tag_columns(spark.createDataFrame([], schema), name.rpartition(".")[2])
        writer = empty.write.format(fmt).option("path", new_folder(spark, name))
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored table as of now.

    Tables appended by a streaming sink or inside ``foreachBatch`` run in
    another session, so this session's cached file listing is refreshed first.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def is_stream_written(spark: SparkSession, name: str) -> bool:
    """Whether a streaming sink keeps its log in the table's folder."""
    if not spark.catalog.tableExists(name):
        return False
    details = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if not details.get("Location"):
        return False
    log = spark._jvm.org.apache.hadoop.fs.Path(details["Location"], "_spark_metadata")
    return log.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(log)


def require_batch_tables(spark: SparkSession, names: Iterable[str]) -> None:
    """Stop before anything is overwritten if a stream keeps one of these tables.

    An overwrite would delete the sink's log while the stream's checkpoint goes on,
    and the table could no longer be read.
    """
    kept = [name for name in names if is_stream_written(spark, name)]
    if kept:
        raise ValueError(f"a stream keeps {', '.join(kept)}: refresh incrementally, or rebuild into a new database "
                         "with a new checkpoint folder")


def refresh_table(df: DataFrame, name: str, *, fmt: str = "parquet", partition_by=None,
                  properties: Mapping[str, object] | None = None) -> DataFrame:
    """Replace a table's rows and schema with ``df`` and return the table as written.

    Later stages read the returned table, not ``df``, so each stage starts
    from stored data (lineage is cut and a rerun of a later stage does not
    recompute earlier ones).
    """
    spark = df.sparkSession
    staged, previous = f"{name}__staged", f"{name}__previous"
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(previous):
        spark.sql(f"ALTER TABLE {previous} RENAME TO {name}")  # an earlier run stopped between the two renames
    require_batch_tables(spark, [name])
    if partition_by:  # rows of a partition meet in evenly sized tasks, so files do not multiply with tasks
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("overwrite").format(fmt).option("path", new_folder(spark, name))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(staged)
    if properties:
        listed = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
        spark.sql(f"ALTER TABLE {staged} SET TBLPROPERTIES ({listed})")
    spark.sql(f"DROP TABLE IF EXISTS {previous}")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {previous}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {previous}")
    return read_table(spark, name)


def replace_partitions(df: DataFrame, name: str, column: str, values: Iterable[object], *, fmt: str = "parquet") -> None:
    """Replace the partitions ``values`` of a table by the rows of ``df``, which holds rows of no other partition.

    Each partition is switched to its new folder in one step, so a reader sees it before or
    after, never half-way.  One that gets no row is taken off the table.
    """
    spark = df.sparkSession
    columns = spark.table(name).columns
    folder = new_folder(spark, name)
    df.select(*columns).hint("rebalance", F.col(column)).write.format(fmt).partitionBy(column).save(folder)
    written = spark.read.schema(df.select(*columns).schema).format(fmt).load(folder)
    filled = {file.split("/")[-2] for file in written.inputFiles()}  # the folders' names say which partitions have rows
    stored = {r.partition for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    parts = {f"{column}={value}": f"PARTITION ({column} = '{value}')" for value in values}
    moved = [f"ALTER TABLE {name} {part} SET LOCATION '{folder}/{at}'" for at, part in parts.items() if at in filled & stored]
    added = [f"{part} LOCATION '{folder}/{at}'" for at, part in parts.items() if at in filled - stored]
    emptied = [part for at, part in parts.items() if at in stored - filled]
    with ThreadPoolExecutor(SWITCHES_AT_ONCE) as pool:  # the catalog takes a statement for each stored partition
        list(pool.map(spark.sql, moved))
    if added:
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
    if emptied:
        spark.sql(f"ALTER TABLE {name} DROP {', '.join(emptied)}")
    spark.catalog.refreshTable(name)


def append_table(df: DataFrame, name: str, *, fmt: str = "parquet", partition_by=None) -> None:
    """Append rows to a table, creating it on first use."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
    df.sparkSession.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, select_sql: str) -> None:
    """Publish a named view whose query text is recomputed on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
