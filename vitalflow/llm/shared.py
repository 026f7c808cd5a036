"""Tables written between the steps of an operator, and small column helpers.

An intermediate result that several later steps read is written as Parquet
below the session's ``spark.checkpoint.dir``.  Every executor sees that folder,
so the loss of an executor costs only its running tasks, and a join over a
table read back from it is shuffled on both sides, which lets adaptive
execution split a hot key.  Tables that grow with the corpus are joined with a
``merge`` hint: they have no size bound, so they are never broadcast.  The files are scratch data: the cluster's retention
rule for the checkpoint folder removes them.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The characters \x20 and \x09-\x0D: the white space that separates words.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables; a local session without one gets a temporary folder."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        folder = tempfile.mkdtemp(prefix="vitalflow-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame, computed once, stored in the scratch folder and read back."""
    path = f"{scratch_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_white_space(text: Column) -> Column:
    return F.translate(text, WHITE_SPACE, "")


def digest128(value: Column) -> Column:
    """A 128-bit digest as a struct of two longs: two differently seeded 64-bit hashes."""
    return F.struct(F.xxhash64(value).alias("a"), F.xxhash64(F.lit(7919), value).alias("b"))


def map_texts(rows: DataFrame, results: str, function: Callable[[list[bytes]], list[pa.Array]],
              batch_rows: int = 512) -> DataFrame:
    """Apply a function to the texts (last column) of ``rows``, some hundred at a time.

    ``function`` gets UTF-8 texts (null: empty) and returns one Arrow array per
    column of the DDL schema ``results``, which take the place of the text.
    """
    keys = rows.columns[:-1]
    schema = StructType(rows.schema.fields[:-1] + StructType.fromDDL(results).fields)
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, batch_rows):
                batch = whole.slice(at, batch_rows)
                texts = [t or b"" for t in batch.column(len(keys)).cast(pa.binary()).to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *function(texts)], names=names)

    return rows.mapInArrow(run, schema)


def long_lists(values: list[np.ndarray]) -> pa.Array:
    """Arrow list<int64> from one 64-bit array per row."""
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate([np.asarray(v).view(np.int64) for v in values] or [np.zeros(0, np.int64)])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))
