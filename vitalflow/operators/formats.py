"""How many delivered values don't fit the type of their field, and so become NULL when cleaned."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import is_json_object, parse_json, parse_us_date

TABLE_FIELDS = {
    "registrations": "user_id bigint, registration_timestamp double",
    "gym_logins": "login double, logout double",
    "calendar_days": "date date, week int, year int, month int, dayofweek int, dayofmonth int, dayofyear int",
}
# Typed fields of each topic's payload; the zip code is part of the address.
PAYLOAD_FIELDS = {
    "bpm": {"device_id": "bigint", "time": "bigint", "heartrate": "double"},
    "workout": {"user_id": "int", "workout_id": "int", "session_id": "int", "timestamp": "double"},
    "user_info": {"user_id": "int", "zip": "int", "timestamp": "double", "dob": "date"},
}
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _finite(number: Column) -> Column:
    return number.isNotNull() & ~F.isnan(number) & (F.abs(number) != float("inf"))


def fits(text: Column, data_type: str) -> Column:
    """Whether text states a value of the type: ``bigint``, ``int``, ``double`` (finite) or ``date`` (yyyy-MM-dd)."""
    if data_type == "double":
        return text.rlike(DECIMAL) & _finite(text.try_cast("double"))
    return text.rlike(ISO_DAY if data_type == "date" else WHOLE) & text.try_cast(data_type).isNotNull()


def _counts(rows: DataFrame, checks: list[tuple[str, str, str, Column, Column]]) -> DataFrame:
    """A row per (source, field, type, filled, fits), from one aggregation over ``rows``."""
    counted = F.array(*[F.struct(
        F.lit(source).alias("source"), F.lit(field).alias("field"), F.lit(data_type).alias("declared_type"),
        F.count_if(filled).alias("filled"), F.count_if(filled & ~F.coalesce(right, F.lit(False))).alias("failed"))
        for source, field, data_type, filled, right in checks])
    return rows.agg(counted.alias("counted")).select(F.inline("counted"))


def table_failures(table: DataFrame, source: str) -> DataFrame:
    """Filled and unfitting values per typed field of a feed that delivers text; spaces around a value don't matter."""
    checks = []
    for declared in TABLE_FIELDS[source].split(", "):
        field, data_type = declared.split(" ")
        text = F.trim(F.col(field).cast("string"))
        checks.append((source, field, data_type, F.coalesce(text != "", F.lit(False)), fits(text, data_type)))
    return _counts(table, checks)


def _schema(fields: dict[str, str], text: bool) -> str:
    top = [f"{name} {'string' if text or kind == 'date' else kind}" for name, kind in fields.items() if name != "zip"]
    return ", ".join(top + [f"address struct<zip: {'string' if text else 'int'}>"] * ("zip" in fields))


def payload_failures(envelopes: DataFrame) -> DataFrame:
    """Filled and unfitting values per typed payload field of the three topics; payloads that are no JSON object don't count.

    A payload is read with its own types first.  Only where a field comes out empty is it read
    again as text, to tell a value of another type (a quoted number, say) from no value.
    """
    columns, checks = [], []
    for topic, fields in PAYLOAD_FIELDS.items():
        own, typed, text = F.col("topic") == topic, F.col(f"_typed_{topic}"), F.col(f"_text_{topic}")
        at = {name: f"address.{name}" if name == "zip" else name for name in fields}
        values = {name: parse_us_date(typed[name]) if kind == "date" else
                  typed["address"]["zip"] if name == "zip" else typed[name] for name, kind in fields.items()}
        right = {name: _finite(values[name]) if kind == "double" else values[name].isNotNull() for name, kind in fields.items()}
        unclear = own & ~reduce(lambda a, b: a & b, right.values())
        again = F.when(unclear & F.coalesce(is_json_object("value"), F.lit(False)), parse_json("value", _schema(fields, True)))
        columns.append((f"_typed_{topic}", F.when(own, parse_json("value", _schema(fields, False))), f"_text_{topic}", again))
        for name, kind in fields.items():
            given = reduce(lambda c, part: c[part], at[name].split("."), text)
            checks.append((topic, name, kind, F.coalesce(right[name] | (given != ""), F.lit(False)), right[name]))
    rows = envelopes.filter(F.col("topic").isin(*PAYLOAD_FIELDS)).select("topic", "value")
    # Generators keep each payload from being read once per field.
    rows = rows.select("topic", "value", F.inline(F.array(F.struct(*[typed.alias(name) for name, typed, _, _ in columns]))))
    rows = rows.select("*", F.inline(F.array(F.struct(*[again.alias(name) for _, _, name, again in columns]))))
    return _counts(rows, checks)


def conversion_failures(registrations: DataFrame, gym_logins: DataFrame, calendar_days: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Filled and unfitting values of every typed field of all feeds, a row per field even without values."""
    tables = {"registrations": registrations, "gym_logins": gym_logins, "calendar_days": calendar_days}
    return reduce(DataFrame.unionAll, [*(table_failures(t, name) for name, t in tables.items()), payload_failures(envelopes)])
