"""How text filters act on one another: what each removes in every order of applying them.

All files of a folder stream through as available-now micro-batches.  A state per distinct
text keeps the smallest document id seen with it.  Documents count as copies at first; the
holder of the smallest id is then counted as the original.  When a smaller id arrives in a
later file, the earlier original is taken back from the counters and counted as a copy.

The counters hold one row per part, set of failed filters and label, so the orders are
worked out on a small table and no document is read twice.

Filters, by letter:
A: under 200 words; B: less than half of the words are distinct; C: more than 2 % of the
characters are capitals A-Z; D: holds one of # $ % & * |; E: the same text as a document
with a smaller id.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from hashlib import sha256
from itertools import pairwise, permutations
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.utils import AnalysisException

from panelcast.llm.wordhash import chunks, words
from panelcast.session import work_dir

FILTERS = "ABCDE"
COPY = "E"
# Micro-batches that a folder's files are dealt into; it may have fewer files.
MICRO_BATCHES = 4
# Texts whose state is kept together: calling Python once per text would cost far more than the work.
TEXTS_PER_KEY = 64
# A missing id is no smaller than any other.
NO_ID = 2**63 - 1

_BYTES = np.arange(256)
_CODE_POINT = _BYTES & 0xC0 != 0x80
_CAPITAL = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_SPECIAL = np.isin(_BYTES, list(b"#$%&*|"))
_CHANGES = "part string, fails string, good boolean, toxic boolean, n long"
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Without this, every partition of the state reserves megabytes for its log.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def failed_filters(texts: pa.Array) -> Iterator[tuple[str, bytes]]:
    """For each text, the letters of the filters that it fails on its own (all but the last), and
    a digest of the text."""
    for _, raw, offsets in chunks(texts):
        hashes, first = words(raw, offsets, fold_case=False)
        # Sums over all bytes before a text and up to its end tell how many of its own count.
        points, capitals, special = (np.concatenate(([0], np.cumsum(of[raw])))[offsets] for of in (_CODE_POINT, _CAPITAL, _SPECIAL))
        data = raw.tobytes()
        for i, (a, b) in enumerate(pairwise(offsets.tolist())):
            own = np.sort(hashes[first[i] : first[i + 1]])
            n, distinct = len(own), len(own) and 1 + int((own[1:] != own[:-1]).sum())
            fails = "A" * (n < 200) + "B" * (100 * distinct < 50 * n)
            fails += "C" * bool(100 * (capitals[i + 1] - capitals[i]) > 2 * (points[i + 1] - points[i]))
            fails += "D" * bool(special[i + 1] > special[i])
            yield fails, sha256(data[a:b]).digest()


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fails, digests = zip(*failed_filters(batch.column(2))) if batch.num_rows else ((), ())
        columns = [batch.column(0), batch.column(1), pa.array(fails, pa.string()), pa.array(digests, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "part", "fails", "text"])


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text, part and label of a batch, so that a text with very many copies stays
    small: how many rows, the smallest id among them, and how many rows have it."""
    by = ["text", "fails", "part", "good", "toxic"]
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch.to_pandas()
        rows["low"] = rows.groupby(by)["id"].transform("min")
        rows["at_low"] = rows["id"] == rows["low"]
        found = rows.groupby(by, as_index=False).agg(n=("id", "size"), low=("low", "first"), at_low=("at_low", "sum"))
        yield pa.RecordBatch.from_pandas(found, preserve_index=False)


def _changes(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes of the counters that new rows bring about.

    The state maps each text to its smallest id and to the originals, the rows that have it."""
    known = pickle.loads(state.get[0]) if state.exists else {}
    out = []
    for frame in frames:
        for row in zip(*(frame[c].tolist() for c in ("text", "fails", "part", "good", "toxic", "n", "low", "at_low"))):
            text, fails, part, good, toxic, n, low, at_low = row
            out.append((part, fails + COPY, good, toxic, n))
            before, originals = known.get(text, (NO_ID + 1, []))
            if low > before:
                continue
            new = (part, good, toxic, at_low)
            for sign, some in ((1, [new]), (-1, originals if low < before else [])):
                for part, good, toxic, n in some:
                    out += [(part, fails, good, toxic, sign * n), (part, fails + COPY, good, toxic, -sign * n)]
            known[text] = (low, [new] if low < before else [*originals, new])
    state.update((pickle.dumps(known),))
    yield pd.DataFrame(out, columns=["part", "fails", "good", "toxic", "n"]).groupby(["part", "fails", "good", "toxic"], as_index=False).sum()


def _state_keys(table: DataFrame, path: str) -> int:
    """How many keys share the texts.  The first call decides, as states can't be dealt anew."""
    spark = table.sparkSession
    try:
        return spark.read.schema("keys long").parquet(path).first()["keys"]
    except AnalysisException:
        keys = table.count() // TEXTS_PER_KEY + 1
        spark.range(1).select(F.lit(keys).cast("long").alias("keys")).write.parquet(path)
        return keys


def _stream(table: DataFrame, path: str) -> DataFrame:
    """The Parquet file or folder at `path`, read as `table`, as a stream of a few micro-batches."""
    files = ceil(len(table.inputFiles()) / MICRO_BATCHES)
    # Written as a pattern, a path may also name a single file.
    return table.sparkSession.readStream.schema(table.schema).option("maxFilesPerTrigger", max(1, files)).parquet(f"{path[:-1]}[{path[-1]}]")


def filter_counts(
    spark: SparkSession,
    path: str,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
    state_dir: str | None = None,
) -> DataFrame:
    """(part, fails, good, toxic, n): documents by part, failed filters and label.

    `labels` has the id column, `quality` and `toxic`; a label counts if any of its rows says 1.
    With the same `state_dir`, a later call reads only files that have arrived since.  Null texts
    are empty, a null part is an empty name.  A row without an id counts as later than all others.
    Rows that share the smallest id of their text are all originals."""
    state_dir = (state_dir or work_dir(spark, "filter-audit")).rstrip("/")
    table = spark.read.parquet(path)
    known = labels.groupBy(F.col(id_col).cast("long").alias("id")).agg(
        F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic")
    )
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    docs = _stream(table, path).select(F.col(id_col).cast("long").alias("id"), part.alias("part"), F.col(text_col).cast("string").alias("text"))
    judged = docs.mapInArrow(_judged, "id long, part string, fails string, text binary")
    labelled = judged.join(known, "id", "left").select(
        F.coalesce("id", F.lit(NO_ID)).alias("id"), "part", "text", "fails",
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )
    small = labelled.mapInArrow(_combined, "text binary, fails string, part string, good boolean, toxic boolean, n long, low long, at_low long")
    key = F.pmod(F.xxhash64("text"), F.lit(_state_keys(table, f"{state_dir}/keys")))
    changes = small.withColumn("key", key).groupBy("key").applyInPandasWithState(
        _changes, _CHANGES, "texts binary", "update", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, number: int | str) -> None:
        batch.groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n")).write.mode("overwrite").parquet(f"{state_dir}/counts/batch={number}")

    write(spark.createDataFrame([], _CHANGES), "none")
    before = {name: spark.conf.get(name, None) for name in _STATE_STORE}
    try:
        for name, value in _STATE_STORE.items():
            spark.conf.set(name, value)
        query = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{state_dir}/progress").trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()
    counts = spark.read.parquet(f"{state_dir}/counts").groupBy("part", "fails", "good", "toxic").agg(F.sum("n").alias("n"))
    return counts.where("n <> 0")


def interactions(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, see `filter_interactions`."""
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    sums = counts.groupBy("part", "fails").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("good"), F.col("n")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("n")).otherwise(0)).alias("bad"),
    )
    steps = sums.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails = F.contains("fails", letter)
    passed = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') = fails")

    def total(column: str | Column, condition: Column) -> Column:
        return F.sum(F.when(condition, column).otherwise(0)).cast("long")

    # Of all orders, a text that fails k filters meets each of them first in one of k.
    turns = F.lit(len(list(permutations(FILTERS)))) / F.length("fails")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(F.col("n"), passed & ~fails).alias("kept"),
        total(F.col("n"), passed & fails).alias("removed"),
        total(F.col("n"), ~passed & fails).alias("redundant"),
        total(F.col("n"), F.col("fails") == letter).alias("unique_fails"),
        total(F.col("good"), passed & fails).alias("good_lost"),
        total(F.col("bad"), passed & fails).alias("toxic_lost"),
        total(F.col("n") * turns.cast("long"), fails).alias("shapley"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What every filter removes from each source, in all 120 orders.

    Per part, order and step (its filter is that letter): documents `kept` after it, `removed`
    by it, `redundant` (failing it, but removed earlier) and `unique_fails` (failing no other);
    good and toxic documents removed here; and `shapley`, what the filter removes over all orders."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return interactions(filter_counts(spark, f"{folder}/documents.parquet", labels))
