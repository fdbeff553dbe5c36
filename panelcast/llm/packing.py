"""Packing token sequences by shortest-pack-first over the length histogram.

Documents are tokenized, cut at the sequence length and counted by piece
length.  The plan places lengths from the longest to the shortest, always in the
packs with the most room.  It works on runs of equal packs, so its size depends
on the sequence length and not on the number of documents.  A plan rule says
where the pieces of one length with ranks from a to b go; a join on length and
rank then gives every piece its place.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.llm.tokens import WordEncoder
from panelcast.session import write_table

SEQUENCE_TOKENS = 2048
ROWS_AT_ONCE = 500

_PIECES = (
    "id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary, part long, rank_in_part long"
)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int, size: int, with_ids: bool):
    """Pieces of at most `size` tokens, each with its rank among this task's pieces of its length."""
    encoder = WordEncoder(tokenizer)
    part = TaskContext.get().partitionId()
    seen = np.zeros(size + 1, np.int64)
    for whole in batches:
        for at in range(0, len(whole), ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            flat, tokens = encoder.encode(batch.column(1).fill_null("").to_pylist(), end_id)
            flat = flat.astype("<u4")
            pieces = -(-tokens // size)
            row = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
            length = np.minimum(size, tokens[row] - start)
            data = memoryview(flat).cast("B")
            ends = np.cumsum(length)
            cuts = [data[4 * a : 4 * b] for a, b in zip((ends - length).tolist(), ends.tolist())]
            rank = np.empty(len(row), np.int64)
            order = np.argsort(length, kind="stable")
            lengths, first, count = np.unique(length[order], return_index=True, return_counts=True)
            rank[order] = np.arange(len(row)) - np.repeat(first, count) + np.repeat(seen[lengths], count)
            seen[lengths] += count
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)),
                    pa.array(start),
                    pa.array(length),
                    pa.array([crc32(c) for c in cuts], pa.int64()),
                    pa.array(tokens[row]),
                    pa.array([bytes(c) for c in cuts] if with_ids else [None] * len(cuts), pa.binary()),
                    pa.array(np.full(len(row), part)),
                    pa.array(rank),
                ],
                names=["id", "start", "length", "ids_crc32", "doc_tokens", "ids", "part", "rank_in_part"],
            )


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Rules (length, first rank, rank after the last, sequence of the first rank, offset).

    Runs of packs with equal room wait in a heap, the most room first."""
    rules, runs, opened = [], [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            if runs and -runs[0][0] >= length:
                room, sequence, packs = heapq.heappop(runs)
                room = -room
            else:
                room, sequence, packs = size, opened, left
                opened += left
            used = min(left, packs)
            rules.append((length, rank, rank + used, sequence, size - room))
            if room > length:
                heapq.heappush(runs, (length - room, sequence, used))
            if packs > used:
                heapq.heappush(runs, (-room, sequence + used, packs - used))
            rank, left = rank + used, left - used
    return rules


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    size: int = SEQUENCE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece: its document, place in the document, token ids
    (little-endian unsigned 32-bit), checksum, sequence and place in the sequence.

    Null and empty texts consist of the end token.  Longer documents are cut
    every `size` tokens.  Rows that repeat an id are separate documents.  The
    pieces of a sequence follow one another without gaps; only its end is padded.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    cut = partial(_cut, tokenizer=tokenizer, end_id=end_id, size=size, with_ids=with_ids)
    pieces = write_table(rows.mapInArrow(cut, _PIECES), "pack-pieces")

    counts = write_table(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "pack-counts")
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    before = counts.select("length", "part", F.coalesce(earlier, F.lit(0)).alias("before"))
    # At most `size` rows, however large the corpus.
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    rules = docs.sparkSession.createDataFrame(
        plan_packs(histogram, size), "length long, low long, high long, first_sequence long, offset long"
    )
    before = bounded_broadcast(write_table(before, "pack-ranks"))
    ranked = pieces.join(before, ["length", "part"]).withColumn("rank", F.col("before") + F.col("rank_in_part"))
    placed = ranked.join(
        F.broadcast(rules.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")),
    )
    return placed.select(
        F.col("id").alias(id_col),
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        (F.col("first_sequence") + F.col("rank") - F.col("low")).alias("sequence_id"),
        "offset",
        *(["ids"] if with_ids else []),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Places of all documents in training sequences of 2048 tokens, with checksums."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, end_id=1, with_ids=False)
