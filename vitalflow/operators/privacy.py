"""Column governance: MAC masking for unprivileged readers and column tags.

Masking is a projection applied after all joins, so reports still match on the
real addresses.  It hides values from readers of the outputs; anyone who can
read the stored files sees raw values, so it is not access control by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions.mac import MASK_SUFFIX, is_privileged, mask_mac

# Column tags: every tagged column is personal data (pii) with a sensitivity and a data class.
COLUMN_TAGS = {
    "registered_users_bz": {"mac_address": ("high", "device_identifier")},
    "gym_logins_bz": {"mac_address": ("high", "device_identifier")},
    "users": {"mac_address": ("high", "device_identifier")},
    "gym_logs": {"mac_address": ("high", "device_identifier")},
    "user_profile": {
        "dob": ("high", "date_of_birth"),
        "street_address": ("high", "home_address"),
        "first_name": ("medium", "personal_name"),
        "last_name": ("medium", "personal_name"),
        "sex": ("medium", "demographic"),
        "gender": ("medium", "demographic"),
        "city": ("low", "location"),
        "state": ("low", "location"),
        "zip": ("low", "location"),
    },
}
# Report columns that carry the same personal data as their sources.
REPORT_TAGS = {
    "gym_summary": {"mac_address": ("high", "device_identifier")},
    "workout_bpm_summary": {
        "gender": ("medium", "demographic"),
        "city": ("low", "location"),
        "state": ("low", "location"),
    },
    "user_bins": {
        "gender": ("medium", "demographic"),
        "city": ("low", "location"),
        "state": ("low", "location"),
    },
}


def masked(df: DataFrame, reader_groups=(), column: str = "mac_address") -> DataFrame:
    """The frame as a reader with ``reader_groups`` sees it.

    Members of a privileged group get the rows unchanged; others see each MAC
    as its first 8 characters plus ':XX:XX:XX'.  Rows are never added,
    removed or reordered.
    """
    if is_privileged(reader_groups):
        return df
    return df.withColumn(column, mask_mac(F.col(column)))


def tag_columns(df: DataFrame, table: str) -> DataFrame:
    """Attach ``pii``, ``sensitivity`` and ``data_class`` metadata to a table's tagged columns.

    Tags travel in the schema and persist when the frame is saved as a table.
    Apply them last: a derived column does not inherit metadata.
    """
    tags = {**COLUMN_TAGS.get(table, {}), **REPORT_TAGS.get(table, {})}
    if not tags:
        return df
    cols = []
    for name in df.columns:
        if name in tags:
            sens, cls = tags[name]
            meta = {"pii": True, "sensitivity": sens, "data_class": cls}
            cols.append(F.col(f"`{name}`").alias(name, metadata=meta))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def column_tags(spark: SparkSession, tables: dict[str, DataFrame], *, with_counts: bool = False) -> DataFrame:
    """List the tags carried by the frames' schemas: (table, column, pii, sensitivity, data_class).

    With ``with_counts`` each row also gets ``non_null_values``, how many
    personal values the column holds (one aggregation per table).
    """
    meta_schema = "table_name string, column_name string, pii boolean, sensitivity string, data_class string"
    parts = []
    for table, df in tables.items():
        rows = []
        for f in df.schema.fields:
            m = f.metadata or {}
            if "data_class" in m:
                rows.append((table, f.name, bool(m.get("pii")), m.get("sensitivity"), m.get("data_class")))
        if not rows:
            continue
        meta = spark.createDataFrame(rows, meta_schema)
        if with_counts:
            counts = df.agg(*[F.count(F.col(f"`{r[1]}`")).alias(r[1]) for r in rows])
            stacked = counts.selectExpr(
                f"stack({len(rows)}, " + ", ".join(f"'{r[1]}', `{r[1]}`" for r in rows)
                + ") as (column_name, non_null_values)"
            )
            meta = meta.join(stacked, "column_name").select(
                "table_name", "column_name", "pii", "sensitivity", "data_class", "non_null_values")
        parts.append(meta)
    if not parts:
        extra = ", non_null_values bigint" if with_counts else ""
        return spark.createDataFrame([], meta_schema + extra)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_mask_function(spark: SparkSession, reader_groups=(), name: str = "mask_mac_address") -> None:
    """Register a temporary SQL function that masks a MAC for this session's reader.

    Views and SQL queries can then call ``mask_mac_address(mac_address)``.
    """
    if is_privileged(reader_groups):
        body = "mac"
    else:
        body = f"concat(substring(mac, 1, 8), '{MASK_SUFFIX}')"
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(mac STRING) RETURNS STRING RETURN {body}")
