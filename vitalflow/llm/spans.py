"""Cutting byte spans out of texts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType


@F.pandas_udf(BinaryType())
def _without_spans(text: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    def cut(data: bytes, starts, ends) -> bytes:
        if starts is None or data is None:
            return data or b""
        keep = [0, *ends], [*starts, len(data)]
        return b"".join(data[a:b] for a, b in zip(*keep, strict=True))

    return pd.Series([cut(*row) for row in zip(text, starts, ends, strict=True)], dtype=object)


def text_version(text: str) -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def cut_spans(docs: DataFrame, spans: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with ``__kept`` (binary: the bytes left), ``__removed`` and ``__spans`` (counts).

    ``spans`` holds one row per text that loses something: ``id``, ``version``
    (see :func:`text_version`) and the disjoint, sorted ``starts`` and ``ends``.
    """
    spans = spans.select(*[F.col(c).alias(f"__{c}") for c in ("id", "version", "starts", "ends")])
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (text_version(text_col) == F.col("__version"))
    lengths = F.zip_with("__starts", "__ends", lambda a, b: (b - a).cast("long"))
    return docs.join(spans.hint("merge"), same, "left").select(
        *[F.col(f"`{c}`") for c in docs.columns],
        _without_spans(F.col(text_col).cast("binary"), "__starts", "__ends").alias("__kept"),
        F.coalesce(F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0)).cast("long").alias("__removed"),
        F.coalesce(F.size("__starts"), F.lit(0)).cast("long").alias("__spans"))
