"""Hard negatives for contrastive training, mined by exact inner products.

Components become integers, floor(256 * x), and are stored as bit planes in two's
complement: one bit per component, eight components to a byte.  For every eight
components of an anchor, a table holds the sum of each of their 256 subsets (the method
of the Four Russians).  A stored byte is its own place in that table, so the inner
product is a sum of look-ups, doubled from one plane to the next.

Anchors and stored vectors meet in tiles of at most about `BLOCK` rows a side, dealt by
row number, so that neither a common label nor a repeated id makes a large task.  The
first pass scores only rows of the anchor's label and finds its positives.  The second
pass finds, per positive, the best rows of other labels within the allowed range.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.session import write_table

SCALE = 256
BLOCK = 4096
# Rows and anchors scored together: their sums and tables stay in the processor's cache.
ROWS_AT_ONCE = 512
ANCHORS_AT_ONCE = 128


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bytes of shape (row, plane, group of eight columns) for a matrix of integers.

    Plane 0 holds the signs, the last plane the units."""
    widest = max(int(values.max(initial=0)), ~int(values.min(initial=0)))
    places = range(widest.bit_length(), -1, -1)
    return np.stack([np.packbits((values >> p).astype(np.uint8) & 1, axis=1, bitorder="little") for p in places], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of shape (group, subset, anchor): bit j of a subset stands for the group's column j."""
    n, dims = anchors.shape
    groups = np.pad(anchors, ((0, 0), (0, -dims % 8))).T.reshape(-1, 8, n)
    sums = np.zeros((len(groups), 256, n), np.int64)
    for j in range(8):
        sums[:, 1 << j : 2 << j] = sums[:, : 1 << j] + groups[:, j, None]
    return sums


def inner_products(planes: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products, of shape (row, anchor), of rows stored as bit planes."""
    out = np.zeros((len(planes), len(anchors)), np.int64)
    for first in range(0, len(anchors), ANCHORS_AT_ONCE):
        sums = subset_sums(anchors[first : first + ANCHORS_AT_ONCE])
        for row in range(0, len(planes), ROWS_AT_ONCE):
            some = planes[row : row + ROWS_AT_ONCE]
            total = np.zeros((len(some), sums.shape[2]), np.int64)
            for place in range(some.shape[1]):
                total *= 2
                for group, table in enumerate(sums):
                    total += table[some[:, place, group]]
                if place == 0:
                    # The sign bit of a number in two's complement counts negatively.
                    np.negative(total, out=total)
            out[row : row + ROWS_AT_ONCE, first : first + ANCHORS_AT_ONCE] = total
    return out


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, lists of equal length within a run of rows, by bit planes."""
    for batch in batches:
        lists = batch.column(batch.num_columns - 1)
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy()
        planes: list[bytes] = []
        starts = np.flatnonzero(np.diff(sizes, prepend=-1))
        for a, b in zip(starts, [*starts[1:], len(sizes)]):
            at = int(sizes[:a].sum())
            part = bit_planes(values[at : at + int(sizes[a]) * (b - a)].reshape(b - a, -1))
            planes += [x.tobytes() for x in part]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(planes, pa.binary())], names=["row", "id", "dims", "label", "planes"])


def _unpacked(planes: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Stored planes as one array.  Rows with fewer planes repeat their signs."""
    groups = -(-dims // 8)
    rows = [np.frombuffer(x, np.uint8).reshape(-1, groups) if groups else np.zeros((1, 0), np.uint8) for x in planes.to_pylist()]
    most = max(map(len, rows))
    return np.stack([np.concatenate([np.repeat(x[:1], most - len(x), axis=0), x]) for x in rows])


class _Tile:
    """The stored rows and anchors of one tile, rows in order of their ids."""

    def __init__(self, stored: pa.Table, asked: pa.Table):
        stored = stored.sort_by([("id", "ascending"), ("row", "ascending")])
        self.ids = stored["id"].to_numpy()
        dims = asked["dims"][0].as_py()
        self.planes = _unpacked(stored["planes"], dims)
        self.anchors = asked["values"].combine_chunks().flatten().to_numpy().reshape(len(asked), dims)
        self.anchor_ids = asked["id"].to_numpy()
        self.anchor_rows = asked["row"].to_numpy()
        names = np.array(stored["label"].to_pylist() + asked["label"].to_pylist(), object)
        _, codes = np.unique(names, return_inverse=True)
        self.labels, self.anchor_labels = codes[: len(stored)], codes[len(stored) :]


def _best_positives(stored: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    found: list[tuple[int, int, int]] = []
    if len(stored) and len(asked):
        tile = _Tile(stored, asked)
        for label in np.unique(tile.anchor_labels):
            of_label = np.flatnonzero(tile.labels == label)
            anchors = np.flatnonzero(tile.anchor_labels == label)
            scores = inner_products(tile.planes[of_label], tile.anchors[anchors])
            ids = tile.ids[of_label]
            for column, anchor in enumerate(anchors):
                order = np.argsort(-scores[:, column], kind="stable")
                best = order[ids[order] != tile.anchor_ids[anchor]][:k]
                found += [(tile.anchor_rows[anchor], ids[i], scores[i, column]) for i in best]
    return pa.table([pa.array([row[i] for row in found], pa.int64()) for i in range(3)], names=["row", "positive_id", "positive_score"])


def _best_negatives(stored: pa.Table, asked: pa.Table, k: int, least: int, most: int) -> pa.Table:
    found: list[tuple[int, int, int, int]] = []
    if len(stored) and len(asked):
        tile = _Tile(stored, asked)
        scores = inner_products(tile.planes, tile.anchors)
        for column, positives in enumerate(asked["positives"].to_pylist()):
            other = np.flatnonzero((tile.labels != tile.anchor_labels[column]) & (tile.ids != tile.anchor_ids[column]))
            order = other[np.argsort(-scores[other, column], kind="stable")]
            falling = -scores[order, column]
            for p in positives:
                highest, lowest = most * p["positive_score"] // 100, -(-least * p["positive_score"] // 100)
                first, end = np.searchsorted(falling, -highest, "left"), np.searchsorted(falling, -lowest, "right")
                found += [(tile.anchor_rows[column], p["place"], tile.ids[i], scores[i, column]) for i in order[first : min(end, first + k)]]
    columns = [pa.array([row[i] for row in found], t) for i, t in enumerate([pa.int64(), pa.int32(), pa.int64(), pa.int64()])]
    return pa.table(columns, names=["row", "place", "negative_id", "negative_score"])


def _labelled(rows: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """(row, id, dims, label, values) of the rows that take part, values being integers."""
    x = F.transform(vector_col, lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    kept = rows.where(F.col(vector_col).isNotNull() & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).where(finite)
    return kept.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.size(vector_col).alias("dims"),
        F.col(label_col).cast("string").alias("label"),
        F.transform(x, lambda v: F.floor(v * SCALE)).alias("values"),
    )


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    least: int = 30,
    most: int = 90,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its best rows of the same label.  For each of them, the
    negatives are the best rows of other labels that score from `least` to `most` per cent of
    the positive's score; a positive with a negative score has none.  Scores are integer inner
    products, higher ones come first, ties go to the smaller id.

    Rows without an id, label or vector, or with a component that is null or not finite, take no
    part.  Vectors meet only those of as many dimensions, and never rows of their own id.
    A row that repeats an id counts as a row of its own, as anchor too."""
    stored = _labelled(vectors, id_col, vector_col, label_col).mapInArrow(_packed, "row long, id long, dims int, label string, planes binary")
    stored = write_table(stored, "negatives-index")
    asked = write_table(_labelled(anchors, id_col, vector_col, label_col), "negatives-anchors")

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("dims").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias(name))

    counts = write_table(blocks(stored, "row_blocks").join(blocks(asked, "anchor_blocks"), "dims"), "negatives-blocks")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once per block of the other side, keyed by the tile where the two meet."""
        numbered = rows.join(bounded_broadcast(counts), "dims").withColumn(own, F.pmod(F.xxhash64("row"), F.col(own)))
        numbered = numbered.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        return numbered.groupBy("dims", "row_blocks", "anchor_blocks")

    def best(found: DataFrame, keys: list[str], score: str, other_id: str, k: int, rank: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), other_id)
        return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= k)

    rows = dealt(stored, "row_blocks", "anchor_blocks")
    same = rows.cogroup(dealt(asked, "anchor_blocks", "row_blocks")).applyInArrow(
        partial(_best_positives, k=positives), "row long, positive_id long, positive_score long"
    )
    chosen = write_table(best(same, ["row"], "positive_score", "positive_id", positives, "place"), "negatives-positives")
    listed = chosen.groupBy("row").agg(F.collect_list(F.struct("place", "positive_score")).alias("positives"))
    other = rows.cogroup(dealt(asked.join(listed, "row"), "anchor_blocks", "row_blocks")).applyInArrow(
        partial(_best_negatives, k=negatives, least=least, most=most), "row long, place int, negative_id long, negative_score long"
    )
    ranked = best(other, ["row", "place"], "negative_score", "negative_id", negatives, "rank")
    named = ranked.join(chosen, ["row", "place"]).join(asked.select("row", F.col("id").alias("anchor_id")), "row")
    return named.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
