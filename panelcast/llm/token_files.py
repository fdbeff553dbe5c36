"""Token files coded by a static range asymmetric numeral system (rANS).

Format.  A folder holds two Parquet tables.

`symbols` (token, slots): the shared frequency table.  Slots add up to 2**18.

`blocks`: one row per block of whole documents, about 2**18 tokens each.
`doc_ids` and `doc_tokens` list its documents in order.  `payload` holds 32-bit
words.  Token i belongs to lane i mod `lanes`; every lane has its own coder state,
so a step codes one token of every lane at once.  `states` holds all lanes' states
at step 0 and again every 128 steps, and `words` the payload position of each of
these checkpoints: decoding can start at any of them.  `checksum` is the crc32 of
payload and states.  `part` orders blocks among tasks, then the first document does.

Blocks depend on the frequency table alone, so they are written and read in parallel.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.tokens import WordEncoder
from panelcast.session import work_dir, write_table

SLOT_BITS = 18
BLOCK_TOKENS = 1 << 18
LANES = 1024
CHECKPOINT_STEPS = 128
ROWS_AT_ONCE = 500

_LOW = np.uint64(1 << 31)
_BITS = np.uint64(SLOT_BITS)
_WORD = np.uint64(32)
_BLOCK = (
    "part long, doc_ids array<long>, doc_tokens array<long>, lanes int, payload binary, states binary, "
    "words array<long>, checksum long"
)


def frequency_slots(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Share 2**18 slots among the tokens by count, at least one each."""
    total = 1 << SLOT_BITS
    if not len(tokens):
        return np.zeros(0, np.int64)
    slots = 1 + np.floor(counts / counts.sum() * (total - len(tokens))).astype(np.int64)
    slots[np.argmax(counts)] += total - slots.sum()
    return slots


class Coder:
    """Encodes and decodes blocks under one frequency table."""

    def __init__(self, tokens: np.ndarray, slots: np.ndarray) -> None:
        size = int(tokens.max()) + 1 if len(tokens) else 0
        self._slots = np.zeros(size, np.uint64)
        self._slots[tokens] = slots
        self._below = np.cumsum(self._slots, dtype=np.uint64) - self._slots
        self._token = np.repeat(np.arange(size, dtype=np.uint32), self._slots.astype(np.int64))

    def encode(self, tokens: np.ndarray) -> tuple[int, bytes, bytes, list[int]]:
        """(lanes, payload, states, words) of one block."""
        lanes = max(1, min(LANES, len(tokens) // 64))
        steps = -(-len(tokens) // lanes)
        state = np.full(lanes, _LOW, np.uint64)
        out, saved, marks, written = [], [], [], 0
        for step in range(steps - 1, -1, -1):
            now = tokens[step * lanes : (step + 1) * lanes]
            x, slots = state[: len(now)], self._slots[now]
            full = x >= slots << np.uint64(63 - SLOT_BITS)
            words = x[full].astype(np.uint32)
            x[full] >>= _WORD
            quotient = x // slots
            x[:] = (quotient << _BITS) + (x - quotient * slots) + self._below[now]
            out.append(words)
            written += len(words)
            if step % CHECKPOINT_STEPS == 0:
                saved.append(state.copy())
                marks.append(written)
        payload = np.concatenate(out[::-1] or [np.zeros(0, np.uint32)]).astype("<u4").tobytes()
        states = np.concatenate(saved[::-1] or [state]).astype("<u8").tobytes()
        return lanes, payload, states, [written - m for m in marks[::-1]]

    def decode(self, count: int, lanes: int, payload: bytes, states: bytes, words: list[int], checkpoint: int = 0) -> np.ndarray:
        """Tokens of a block of `count` from a checkpoint on."""
        data = np.frombuffer(payload, "<u4").astype(np.uint64)
        state = np.frombuffer(states, "<u8")[checkpoint * lanes : (checkpoint + 1) * lanes].astype(np.uint64)
        at = words[checkpoint] if words else 0
        first = checkpoint * CHECKPOINT_STEPS * lanes
        out = np.empty(count - first, np.uint32)
        mask = np.uint64((1 << SLOT_BITS) - 1)
        for begin in range(0, len(out), lanes):
            x = state[: len(out) - begin]
            slot = x & mask
            now = self._token[slot]
            x[:] = self._slots[now] * (x >> _BITS) + slot - self._below[now]
            short = np.flatnonzero(x < _LOW)
            x[short] = x[short] << _WORD | data[at : at + len(short)]
            at += len(short)
            out[begin : begin + len(now)] = now
        return out


def _tokenize(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = WordEncoder(tokenizer)
    part = TaskContext.get().partitionId()
    for whole in batches:
        for at in range(0, len(whole), ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            flat, tokens = encoder.encode(batch.column(1).fill_null("").to_pylist(), end_id)
            data, width = (flat.astype("<u2"), 2) if flat.max(initial=0) < 1 << 16 else (flat.astype("<u4"), 4)
            ends = np.concatenate(([0], np.cumsum(tokens))) * width
            ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(batch), part)), batch.column(0), pa.array(tokens), ids.cast(pa.binary())],
                names=["part", "id", "n_tokens", "ids"],
            )


def _ids(row_ids: bytes, n_tokens: int) -> np.ndarray:
    return np.frombuffer(row_ids, f"<u{len(row_ids) // n_tokens}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for n, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = np.bincount(_ids(ids.as_py(), n))
            if len(found) > len(total):
                total = np.concatenate((total, np.zeros(len(found) - len(total), np.int64)))
            total[: len(found)] += found
    token = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(total[token])], names=["token", "n"])


def _encode(batches: Iterator[pa.RecordBatch], tokens: np.ndarray, slots: np.ndarray) -> Iterator[pa.RecordBatch]:
    coder = Coder(tokens, slots)
    rows = (r for b in batches for r in zip(*(c.to_pylist() if i != 3 else c for i, c in enumerate(b.columns))))
    block: list[tuple] = []
    size = 0

    def written() -> pa.RecordBatch:
        lanes, payload, states, words = coder.encode(np.concatenate([x[3] for x in block]).astype(np.int64))
        one = [[block[0][0]], [[x[1] for x in block]], [[x[2] for x in block]], [lanes], [payload], [states], [words]]
        one.append([crc32(states, crc32(payload))])
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.int64()]
        names = ["part", "doc_ids", "doc_tokens", "lanes", "payload", "states", "words", "checksum"]
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(one, kinds)], names=names)

    for part, doc, n, ids in rows:
        if block and (size + n > BLOCK_TOKENS or block[0][0] != part):
            yield written()
            block, size = [], 0
        block.append((part, doc, n, _ids(ids.as_py(), n)))
        size += n
    if block:
        yield written()


def _decode(batches: Iterator[pa.RecordBatch], tokens: np.ndarray, slots: np.ndarray, with_ids: bool):
    coder = Coder(tokens, slots)
    for batch in batches:
        for row in batch.to_pylist():
            if crc32(row["states"], crc32(row["payload"])) != row["checksum"]:
                raise ValueError(f"damaged block at document {row['doc_ids'][0]}")
            counts = np.array(row["doc_tokens"], np.int64)
            flat = coder.decode(int(counts.sum()), row["lanes"], row["payload"], row["states"], row["words"]).astype("<u4")
            ends = np.cumsum(counts)
            cuts = [flat[a:b].tobytes() for a, b in zip((ends - counts).tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["before"] + ends - counts),
                    pa.array(counts),
                    pa.array([crc32(c) for c in cuts], pa.int64()),
                    pa.array(cuts if with_ids else [None] * len(cuts), pa.binary()),
                ],
                names=["id", "start", "n_tokens", "ids_crc32", "ids"],
            )


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every whole text, in ascending id order, and write the token files to `path`.

    Null texts count as empty and consist of the end token.  Null ids come first;
    rows that repeat an id are separate documents next to one another."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    encoded = write_table(
        ordered.mapInArrow(partial(_tokenize, tokenizer=tokenizer, end_id=end_id), "part long, id long, n_tokens long, ids binary"),
        "token-ids",
    )
    counted = encoded.select("n_tokens", "ids").mapInArrow(_count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One row per token of the vocabulary, however large the corpus.
    table = counted.orderBy("token").toPandas()
    tokens, slots = table["token"].to_numpy(np.int64), frequency_slots(table["token"].to_numpy(), table["n"].to_numpy())
    symbols = docs.sparkSession.createDataFrame(list(zip(tokens.tolist(), slots.tolist())), "token long, slots long")
    symbols.coalesce(1).write.parquet(f"{path}/symbols")
    encoded.mapInArrow(partial(_encode, tokens=tokens, slots=slots), _BLOCK).write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per document of the files: id, start (ids before it), n_tokens,
    ids_crc32 and the ids as little-endian unsigned 32-bit integers."""
    table = spark.read.parquet(f"{path}/symbols").orderBy("token").toPandas()
    blocks = spark.read.parquet(f"{path}/blocks").withColumn("first", F.col("doc_ids")[0])
    size = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = write_table(blocks.select("part", "first", F.col("doc_ids")[F.size("doc_ids") - 1].alias("last"), size.alias("n"), "checksum"), "block-sizes")
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    running = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(running), F.lit(0)).alias("earlier"))
    inside = Window.partitionBy("part").orderBy("first", "last", "checksum").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, "part")
    starts = starts.select("part", F.col("first").alias("f"), F.col("last").alias("l"), F.col("checksum").alias("c"), (F.col("earlier") + F.col("inside")).alias("before"))
    placed = blocks.join(
        starts.withColumnRenamed("part", "p"),
        (F.col("part") == F.col("p")) & F.col("first").eqNullSafe(F.col("f")) & (F.col("checksum") == F.col("c")),
    ).select("doc_ids", "doc_tokens", "lanes", "payload", "states", "words", "checksum", "before")
    decode = partial(_decode, tokens=table["token"].to_numpy(np.int64), slots=table["slots"].to_numpy(np.int64), with_ids=with_ids)
    out = placed.mapInArrow(decode, "id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return out if with_ids else out.drop("ids")


def token_files_round_trip(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and report every document as read back from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end_id=2)
    return read_token_files(spark, path, with_ids=False).withColumnRenamed("id", "doc_id")
