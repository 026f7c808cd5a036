"""Near-duplicate documents by one-permutation MinHash.

A document is its set of hashed word shingles.  One pass over the set fills all
bins of its signature (the smallest hash of each bin); an empty bin copies one
that a fixed random order assigns to it, so that equal sets keep equal
signatures and unequal ones collide as rarely as their similarity says.
Overlapping runs of bins are hashed into banded buckets.

Documents with equal sets count once.  In each bucket a star of pairs is compared
first: one centre with every other member.  The centre is the member that
shares most buckets with others, which in a group of edited copies is the text
they derive from, so the star connects most of a bucket of n documents with
n - 1 comparisons, and buckets of one group name the same pairs.  Where members
stay apart, all pairs that the star left open are compared, so no link between
two members of a bucket is missed.  That costs the square of the members apart:
texts that are similar, but not enough to be linked, cannot be told from linked
ones by fewer comparisons.  Every comparison uses the full sets.

With the default bands a pair at the default threshold of 0.85 misses all 32
buckets with a probability below 1e-8.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .components import components
from .hashing import mixed, word_windows
from .shared import long_lists, map_texts, written

BINS, BAND_BINS, BANDS = 128, 5, 32
BLOCK_SHINGLES = 1_000_000  # a block of sets to compare takes about 8 MB
_BIN_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - 7)
# Where an empty bin looks, attempt by attempt.
_ORDER = np.random.Generator(np.random.PCG64(128)).integers(0, BINS, (64, BINS))


def shingle_set(text: bytes, size: int = 3) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles; a shorter text is one shingle, a blank one has none."""
    words = text.lower().split()
    hashes = np.sort(word_windows(words, max(1, min(size, len(words)))))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] if len(hashes) else hashes


def signature(hashes: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a non-empty sorted set."""
    first = np.searchsorted(hashes, _BIN_EDGES)
    filled = np.append(first[1:], len(hashes)) > first
    source = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    for order in _ORDER:
        if not len(empty):
            break
        found = filled[order[empty]]
        source[empty[found]] = order[empty[found]]
        empty = empty[~found]
    source[empty] = np.flatnonzero(filled)[0]
    return hashes[first[source]]


def bucket_keys(signatures: np.ndarray) -> np.ndarray:
    """One key per band for each signature (row)."""
    starts = np.arange(BANDS) * (BINS // BANDS)
    keys = np.broadcast_to(starts.astype(np.uint64), (len(signatures), BANDS))
    for k in range(BAND_BINS):
        keys = mixed(keys * np.uint64(0x100000001B3) + signatures[:, (starts + k) % BINS])
    return keys


def _sketches(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Per row: id, set size, a digest of the set, and the band buckets (none for an empty set)."""
    def sketch(texts: list[bytes]) -> list[pa.Array]:
        sets = [shingle_set(t, size) for t in texts]
        full = [s for s in sets if len(s)]
        keys = iter(bucket_keys(np.array([signature(s) for s in full])) if full else ())
        sums = np.array([[s.sum(), mixed(s ^ np.uint64(0x5851F42D4C957F2D)).sum()] for s in sets], np.uint64)
        sums = sums.reshape(-1, 2).view(np.int64)
        return [pa.array([len(s) for s in sets], pa.int64()), pa.array(sums[:, 0]), pa.array(sums[:, 1]),
                long_lists([next(keys) if len(s) else np.zeros(0, np.int64) for s in sets])]

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_texts(rows, "n_shingles long, set_a long, set_b long, buckets array<long>", sketch)


def _full_sets(docs: DataFrame, ids: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(ids.hint("merge"), "id", "left_semi")
    return map_texts(rows, "shingles array<long>", lambda texts: [long_lists([shingle_set(t, size) for t in texts])])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    side = lambda x: sets.select(F.col("id").alias(x), F.col("shingles").alias(f"set_{x}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    return pairs.join(side("b"), "b").join(side("a"), "a").where(100 * both >= percent * union).select("a", "b")


def _links_among(members: DataFrame, reached: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all similar members of each bucket which ``reached`` leaves apart.

    Every member outside a bucket's largest part is compared with every member.
    Both sides are dealt into blocks, and each pair of blocks is a group of its
    own, so that no task holds more than two blocks.
    """
    part = reached.select(F.col("high").alias("id"), F.col("low").alias("part"))
    placed = written(members.join(part, "id", "left").withColumn("part", F.coalesce("part", "id")), "placed")
    digest = [F.bit_xor(F.xxhash64(F.lit(seed), "id")).alias(name) for seed, name in ((1, "ids_a"), (2, "ids_b"))]
    parts = placed.groupBy("bucket", "part").agg(F.sum("n_shingles").alias("load"), *digest)
    blocks = lambda load: F.ceil(load / BLOCK_SHINGLES)
    apart = parts.groupBy("bucket").agg(F.max(F.struct("load", "part")).alias("top"), F.sum("load").alias("load"), F.count(F.lit(1)).alias("parts"),
                                        F.bit_xor("ids_a").alias("ids_a"), F.bit_xor("ids_b").alias("ids_b")).where("parts > 1")
    apart = written(apart.dropDuplicates(["ids_a", "ids_b"])  # buckets with the same members need one comparison
                    .select("bucket", F.col("top.part").alias("top"), blocks(F.col("load") - F.col("top.load")).alias("rest_blocks"),
                            blocks(F.col("top.load")).alias("top_blocks")), "apart")

    # Blocks of the largest part are numbered after the others and never meet each other.
    in_top, place = F.col("part") == F.col("top"), F.xxhash64(F.lit(3), "id")
    block = F.when(in_top, F.col("rest_blocks") + F.pmod(place, "top_blocks")).otherwise(F.pmod(place, "rest_blocks"))
    partners = F.col("rest_blocks") + F.when(in_top, 0).otherwise(F.col("top_blocks"))
    dealt = placed.join(apart, "bucket").select("bucket", "id", block.alias("block"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("other")) \
        .where("block != other").select("bucket", "id", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                                        (F.col("block") < F.col("other")).alias("is_low"))

    def link(group: pa.Table) -> pa.Table:
        group = group.sort_by([("is_low", "descending")])
        n_low = pc.sum(group["is_low"]).as_py() or 0
        # A block's own pairs are compared where it meets the next block.
        inner = group["high"][0].as_py() == group["low"][0].as_py() + 1
        least = linked_rows(group["shingles"].combine_chunks(), n_low, inner, percent)
        rows = np.flatnonzero(least != np.arange(len(least)))
        return pa.table({"a": group["id"].take(pa.array(least[rows])), "b": group["id"].take(pa.array(rows))})

    kind = members.schema["id"].dataType
    return dealt.join(sets, "id").groupBy("bucket", "low", "high").applyInArrow(link, StructType().add("a", kind).add("b", kind))


def linked_rows(sets: pa.ListArray, n_low: int, inner: bool, percent: int) -> np.ndarray:
    """For each set the first one that links reach; the first ``n_low`` are compared with the rest and, if ``inner``, one another."""
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    _, codes, times = np.unique(sets.flatten().to_numpy(), return_inverse=True, return_counts=True)
    shared = times[codes] > 1
    starts = np.append(0, np.cumsum(shared))[np.append(0, np.cumsum(sizes))]
    codes, present, least = codes[shared], np.zeros(len(times), bool), np.arange(len(sizes))
    for row in range(n_low):
        after = row + 1 if inner else n_low
        own = codes[starts[row]:starts[row + 1]]
        present[own] = True
        both = np.diff(np.append(0, np.cumsum(present[codes[starts[after]:]]))[starts[after:] - starts[after]])
        present[own] = False
        near = after + np.flatnonzero(100 * both >= percent * (sizes[row] + sizes[after:] - both))
        if len(near):
            joined = np.unique(least[np.append(near, row)])
            least[np.isin(least, joined)] = joined[0]
    return least


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * intersection >= percent * union`` of their
    shingle sets.  ``component_id`` is the smallest id that links reach; the
    document with that id is kept.  Null and blank texts are linked with
    nothing.  A row without an id is never another row's ``component_id``; it is
    kept only if no row with an id has an equal set.
    """
    rows = written(_sketches(docs, id_col, text_col, shingle_words), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = written(rows.where("n_shingles > 0 and id is not null").groupBy(*same_set)
                      .agg(F.min("id").alias("id"), F.first("buckets").alias("buckets")), "classes")
    entries = classes.select("id", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = written(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "buckets")
    members = written(entries.join(shared, "bucket"), "members")
    weight = written(members.groupBy("id").agg(F.sum("size").alias("weight")), "weights")
    members = written(members.drop("size").join(weight, "id"), "members")
    sets = written(_full_sets(docs, weight.select("id"), id_col, text_col, shingle_words).dropDuplicates(["id"]), "sets")

    rank = F.struct("weight", (F.lit(0) - F.xxhash64("id") % 1000003).alias("tie"), "id", "n_shingles")
    centres = written(members.groupBy("bucket").agg(F.max(rank).alias("centre")), "centres")
    others = members.join(centres, "bucket").where(F.col("id") != F.col("centre.id"))
    near_size = 100 * F.least("n_shingles", "centre.n_shingles") >= percent * F.greatest("n_shingles", "centre.n_shingles")
    pairs = written(others.where(near_size).select(F.greatest("id", "centre.id").alias("b"), F.least("id", "centre.id").alias("a"))
                    .distinct(), "pairs")
    reached = components(_confirmed(pairs, sets, percent))
    links = written(_links_among(others.select("bucket", "id", "n_shingles"), reached, sets, percent), "links-among-others")
    if not links.isEmpty():
        reached = components(links.unionByName(reached.select(F.col("high").alias("b"), F.col("low").alias("a"))))

    found = written(classes.select(*same_set, "id").join(reached.withColumnRenamed("high", "id"), "id", "left")
                    .select(*same_set, F.coalesce("low", "id").alias("component_id")), "found")
    component = F.coalesce("component_id", "id")
    return rows.drop("buckets").join(found, same_set, "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                         percent: int = 80) -> DataFrame:
    """The documents without those linked to a smaller id; rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, percent).where(F.col(id_col).isNotNull() & ~F.col("kept"))
    gone = written(found.select(F.col(id_col).alias("__gone")), "near-duplicates")
    return docs.join(gone.hint("merge"), F.col(id_col) == F.col("__gone"), "left_anti")
