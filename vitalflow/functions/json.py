"""Permissive JSON payload parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json(value: Column | str, schema: str) -> Column:
    """Parse JSON text into a struct with the given DDL schema.

    Malformed text gives all-NULL fields; a field of the wrong JSON type (a
    quoted or fractional number in an integer field) is NULL on its own.
    """
    v = F.col(value) if isinstance(value, str) else value
    return F.from_json(v, schema, {"mode": "PERMISSIVE"})


def is_json_object(value: Column | str) -> Column:
    """True when the text is a well-formed JSON object (not an array, scalar or truncated text)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.json_object_keys(v).isNotNull()
