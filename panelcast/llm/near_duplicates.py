"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes a set of word shingles.  Texts with equal sets collapse
   to one representative before anything is compared.
2. 192 minima per set give 38 bands of five and, from two bits of each
   minimum, a packed signature of six longs.  Two sets with a Jaccard
   similarity of 0.8 share a band with probability above 0.9999997.
3. Sets that share a band are candidates.  Bit counts on the signatures
   estimate their similarity, corrected for chance agreement of two-bit values.
   Clearly lower pairs (four standard errors) fall out.
4. The rest is decided on the full shingle sets.

A group of thousands of near copies would make millions of pairs, so links are
found in two steps.  First every set is compared with the most similar pivot of
its bands and the verified links are joined to components.  Then only pairs that lie in
different components are compared.  No link that could join two components is
skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.wordhash import shingle_sets
from panelcast.session import write_table

HASHES = 192
BAND_ROWS = 5
BANDS = HASHES // BAND_ROWS
PLANES = [f"{p}{i}" for p in ("low", "high") for i in range(HASHES // 64)]
# Share of equal two-bit values among unequal minima.
CHANCE = 0.25
# One parity bit per slot: how many shingles of the set fall there, odd or even.
PARITY = [f"odd{i}" for i in range(16)]

_SKETCH = "id long, n_shingles long, set_a long, set_b long, bands array<long>, " + ", ".join(
    f"{p} long" for p in PLANES + PARITY
)


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11).integers(0, 2**32, (2, HASHES, 1), dtype=np.uint32)
    return draw[0] | np.uint32(1), draw[1]


def _prints(found: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two sums that tell a shingle set from others."""
    spread = (found ^ (found >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return found.sum(dtype=np.uint64), spread.sum(dtype=np.uint64)


def _sketch(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    factor, shift = _permutations()
    weights = np.random.default_rng(12).integers(1, 2**63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
    for batch in batches:
        rows = len(batch)
        minima = np.zeros((rows, HASHES), np.uint32)
        count = np.zeros(rows, np.int64)
        prints = np.zeros((2, rows), np.uint64)
        odd = np.zeros((rows, 64 * len(PARITY)), bool)
        for i, found in enumerate(shingle_sets(batch.column(1), shingle_words)):
            count[i] = len(found)
            if len(found):
                short = (found >> np.uint64(32)).astype(np.uint32)
                low = np.full(HASHES, 2**32 - 1, np.uint32)
                for at in range(0, len(short), 4096):
                    np.minimum(low, (short[at : at + 4096] * factor + shift).min(axis=1), out=low)
                minima[i] = low
                odd[i] = np.bincount((found & np.uint64(odd.shape[1] - 1)).astype(np.int64), minlength=odd.shape[1]) & 1
                prints[:, i] = _prints(found)
        grouped = minima[:, : BANDS * BAND_ROWS].reshape(rows, BANDS, BAND_ROWS).astype(np.uint64)
        keys = (grouped * weights).sum(axis=2, dtype=np.uint64)
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + np.arange(BANDS, dtype=np.uint64)
        mixed = (minima ^ (minima >> np.uint32(15))) * np.uint32(0x9E3779B1)
        planes = [np.packbits((mixed >> np.uint32(s)) & np.uint32(1), axis=1).view(np.int64) for s in (30, 31)]
        parity = np.packbits(odd, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(count),
                *(pa.array(p.view(np.int64)) for p in prints),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(0, rows * BANDS + 1, BANDS, dtype=np.int32)), pa.array(keys.view(np.int64).ravel())
                ),
                *(pa.array(np.ascontiguousarray(p[:, i])) for p in planes for i in range(HASHES // 64)),
                *(pa.array(np.ascontiguousarray(parity[:, i])) for i in range(len(PARITY))),
            ],
            names=["id", "n_shingles", "set_a", "set_b", "bands", *PLANES, *PARITY],
        )


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = list(shingle_sets(batch.column(1), shingle_words))
        prints = np.array([_prints(x) for x in found], np.uint64).reshape(-1, 2).view(np.int64)
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        every = np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(every))
        yield pa.RecordBatch.from_arrays(
            [pa.array(prints[:, 0]), pa.array(prints[:, 1]), lists], names=["set_a", "set_b", "shingles"]
        )


def estimated_similarity(left: str, right: str) -> Column:
    """Jaccard similarity estimated from two packed signatures."""
    apart = F.lit(0)
    for i in range(HASHES // 64):
        low, high = (F.col(f"{left}.{p}{i}").bitwiseXOR(F.col(f"{right}.{p}{i}")) for p in ("low", "high"))
        apart = apart + F.bit_count(low.bitwiseOR(high))
    return ((1 - apart / HASHES) - CHANCE) / (1 - CHANCE)


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets reach the similarity."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.select("a", "b").join(left, "a").join(right, "b")
    both = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("shared"), (F.size("of_a") + F.size("of_b")).alias("sizes"))
    union = F.col("sizes") - F.col("shared")
    return both.where(100 * F.col("shared") >= round(100 * similarity) * union).select("a", "b")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    similarity: float = 0.8,
) -> DataFrame:
    """One row per document: (id_col, n_shingles, component_id, kept).

    `component_id` is the smallest id reachable over links of at least
    `similarity` (whole per cent), `kept` marks rows with that id.  Ids are longs.
    A text with fewer words than a shingle counts as one shingle; null, empty or
    blank texts have none and stay alone.  A row with a null id stays alone too
    and is kept.  Rows that repeat an id are returned as often as they occur, each
    with the links of its own text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketch = write_table(rows.mapInArrow(partial(_sketch, shingle_words=shingle_words), _SKETCH), "near-sketch")
    full = sketch.where("n_shingles > 0 and id is not null")
    firsts = full.groupBy("set_a", "set_b").agg(
        F.min_by(F.struct("n_shingles", "bands", *PLANES, *PARITY), "id").alias("s"), F.min("id").alias("doc")
    )
    # From here on `id` numbers the distinct sets, as texts that differ may share a document id.
    numbered = firsts.select("set_a", "set_b", "doc", F.monotonically_increasing_id().alias("id"), "s.*")
    firsts = write_table(numbered, "near-firsts")

    margin = similarity - 4 * float(np.sqrt(similarity * (1 - similarity) / HASHES)) / (1 - CHANCE)
    banded = firsts.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = write_table(banded.join(shared, "band"), "near-shared")
    # A set that meets many others lies in the middle of its group.
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    signed = company.join(firsts.select("id", "n_shingles", *PLANES), "id")
    members = write_table(shared.select("band", "id").join(signed, "id"), "near-members")

    def close(a: str, b: str) -> Column:
        small, large = (f(F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")) for f in (F.least, F.greatest))
        return (small >= similarity * large - 1e-6) & (estimated_similarity(a, b) >= margin)

    # A band's pivot is its most central set; each set takes the most similar of its pivots.
    whole = F.struct("company", "id", "n_shingles", *PLANES)
    pivots = members.groupBy("band").agg(F.max(whole).alias("p")).select("band", "p.*")
    near = (
        members.alias("m")
        .join(pivots.alias("p"), (F.col("m.band") == F.col("p.band")) & (F.col("m.id") != F.col("p.id")) & close("m", "p"))
        .groupBy(F.col("m.id").alias("a"))
        .agg(F.max(F.struct(estimated_similarity("m", "p").alias("e"), F.col("p.id").alias("b"))).alias("best"))
        .select("a", F.col("best.b").alias("b"))
    )
    near = write_table(near, "near-pairs")

    def shingles_of(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.col("a").alias("id")).union(pairs.select(F.col("b").alias("id"))).distinct()
        wanted = firsts.join(ids, "id", "left_semi").select("id", "doc", "set_a", "set_b")
        found = rows.join(wanted.select(F.col("doc").alias("id")), "id", "left_semi").mapInArrow(
            partial(_sets, shingle_words=shingle_words), "set_a long, set_b long, shingles array<long>"
        )
        return found.dropDuplicates(["set_a", "set_b"]).join(wanted, ["set_a", "set_b"]).select("id", "shingles")

    links = write_table(_verified(near, shingles_of(near), similarity), "near-links")
    found = connected_components(links)

    # Only pairs that could still join two components remain.  Where parities differ,
    # the sets differ by a shingle at least, so too many such slots rule a link out.
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id")
    )
    split = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    placed = placed.join(split.select("band"), "band").join(firsts.select("id", *PARITY), "id")
    placed = write_table(placed, "near-placed")
    x, y = placed.alias("x"), placed.alias("y")
    unlike = sum(F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITY)
    most = (F.col("x.n_shingles") + F.col("y.n_shingles")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    rest = (
        x.join(
            y,
            (F.col("x.band") == F.col("y.band"))
            & (F.col("x.component") < F.col("y.component"))
            & close("x", "y")
            & (unlike <= most),
        )
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .distinct()
    )
    rest = write_table(rest, "near-rest")
    more = _verified(rest, shingles_of(rest), similarity)
    joined = connected_components(links.unionByName(more)).withColumnRenamed("node", "id")

    lowest = joined.join(firsts.select("id", "doc"), "id").groupBy("component").agg(F.min("doc").alias("lowest"))
    named = joined.join(lowest, "component").select("id", "lowest")
    classes = firsts.join(named, "id", "left").select("set_a", "set_b", F.coalesce("lowest", "doc").alias("component"))
    alone = F.col("n_shingles").eqNullSafe(0) | F.col("id").isNull()
    return sketch.join(classes, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("component")).alias("component_id"),
        (alone | (F.col("id") == F.col("component"))).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents on two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=2)
