"""Text quality from weak labels.

Simple heuristics object to a document or stay silent.  Expectation-maximisation over
the counts of objection patterns estimates how often each heuristic objects to good and
to bad texts, and with that how likely a document with given objections is good.  These
posteriors train a linear scorer on hashed triples of character classes and on repeated
words, which also judges texts that just escape the heuristics.  No hand-made label is
needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.fitting import fitted
from panelcast.llm.wordhash import chunks, words as word_hashes
from panelcast.session import write_table

# Texts that the scorer's fit reads; more are passed over in hash order.
FIT_TEXTS = 8_000
BUCKETS = 2048
KEEP_FROM = 0.5

# What makes a heuristic object.
HEURISTICS = {
    "symbols": "at least 0.03 of the characters are # $ % & * | ~ ^ = < > { } [ ] or a backslash",
    "capitals": "at least 0.4 of the letters are ASCII capitals",
    "shouting": "at least 0.03 of the characters are ! or ?",
    "loose_marks": "symbols that stand alone or double come to at least 0.2 for each word",
    "repeats": "at least 0.2 of the words equal the word before",
    "word_length": "words have less than 2 or more than 14 characters on average",
    "stops": "a text of 50 words or more has less than one full stop in 200 words",
}
# Scripts without spaces between words, by code point: two of their characters count as a
# word of six letters.  Thai and Lao, the first range, have no full stops either.
UNSPACED = ((0x0E00, 0x0EFF), (0x0F00, 0x109F), (0x1780, 0x17FF), (0x3000, 0x9FFF), (0xF900, 0xFAFF), (0xFF00, 0xFF9F))
# Full stops of Armenian, Urdu, Hindi, Tibetan, Burmese, Ethiopic, Khmer, Chinese and Japanese.
STOPS = [ord(c) for c in "\u0589\u06d4\u0964\u0f0d\u104b\u1362\u17d4\u3002\uff0e\uff61"]
MOST_FALSE_ALARMS = 0.002
LIMITS = (0.03, 0.4, 0.03, 0.2, 0.2)

_CLASS = np.zeros(256, np.int64)
_CLASS[65:91], _CLASS[97:123], _CLASS[48:58], _CLASS[128:] = 1, 2, 3, 2
for _i, _c in enumerate(b" \n.,;:!?'\"()-#$%&*|~^=<>{}[]_/@+\\`"):
    _CLASS[_c] = 4 + _i
_BUCKET = np.random.default_rng(3).permutation(64**3) % BUCKETS
_SYMBOL = np.isin(np.arange(256), list(b"#$%&*|~^=<>{}[]\\"))
_SHOUT = np.isin(np.arange(256), list(b"!?"))


def _buckets(raw: np.ndarray) -> np.ndarray:
    """Bucket of the three characters from each position on; the last two lie in blanks."""
    c = np.append(_CLASS[raw], [4, 4])
    return _BUCKET[(c[:-2] * 64 + c[1:-1]) * 64 + c[2:]]


def repeats(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each text's share of words that equal the word before."""
    hashes, first = word_hashes(raw, offsets)
    same = np.append(False, hashes[1:] == hashes[:-1]) if len(hashes) else np.zeros(0, bool)
    same[first[:-1][first[:-1] < len(hashes)]] = False
    return np.diff(np.concatenate(([0], np.cumsum(same)))[first]) / np.maximum(np.diff(first), 1)


def _other_scripts(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where characters of scripts without spaces, those of Thai and Lao, and full stops
    other than the ASCII one begin."""
    two, three = np.flatnonzero((raw >= 0xD6) & (raw < 0xE0)), np.flatnonzero((raw >= 0xE0) & (raw < 0xF0))
    code = (raw[three].astype(np.int64) & 15) << 12 | (raw[three + 1].astype(np.int64) & 63) << 6 | raw[three + 2] & 63
    inside = [(code >= low) & (code <= high) for low, high in UNSPACED]
    short = (raw[two].astype(np.int64) & 31) << 6 | raw[two + 1] & 63
    stops = np.concatenate((two[np.isin(short, STOPS)], three[np.isin(code, STOPS)]))
    return three[np.any(inside, axis=0)], three[inside[0]], np.sort(stops)


def objections(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """(text, heuristic): whether it objects.  Nothing objects to a text without a word."""

    def per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets]).astype(float)

    def at(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets)).astype(float)

    kind, size = _CLASS[raw], np.maximum(np.diff(offsets), 1)
    blank = (raw == 32) | ((raw >= 9) & (raw <= 13))
    last = np.append(blank[1:], True)
    last[offsets[1:] - 1] = True
    next_to = last | np.append((raw[1:] == raw[:-1]), False)
    ends = ~blank & last
    word_count = per_text(ends)
    unspaced, stopless, other_stops = map(at, _other_scripts(raw))
    words = np.maximum(word_count, 1) + unspaced / 2
    capitals = per_text(kind == 1)
    small = per_text((raw >= 97) & (raw <= 122))
    other = per_text(raw >= 0xC0)
    shares = [
        per_text(_SYMBOL[raw]) / size,
        capitals / np.maximum(capitals + small + other, 1),
        per_text(_SHOUT[raw]) / size,
        per_text((_SYMBOL | _SHOUT)[raw] & next_to) / words,
        repeats(raw, offsets),
    ]
    length = (per_text(~blank & (raw & 0xC0 != 0x80)) + 2 * unspaced) / words
    stopped = words - stopless / 2
    stops = (per_text(raw == 46) + other_stops) / stopped
    found = [x >= limit for x, limit in zip(shares, LIMITS)]
    found += [(length < 2) | (length > 14), (stops < 0.005) & (stopped >= 50)]
    return (np.stack(found) & (word_count > 0)).T


def posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of good for each objection pattern, by expectation-maximisation.

    Texts are good or bad in one of as many ways as there are heuristics, since a text of
    repeated words needn't have odd symbols too.  Each kind of text has its own rate of
    objections by each heuristic; to good texts, none objects more often than
    `MOST_FALSE_ALARMS`.  An objection first counts for its own way of being bad."""
    share_of = np.column_stack((~patterns.any(axis=1), patterns)) + 0.01
    kinds = share_of / share_of.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        weight = counts @ kinds
        rates = ((counts[:, None] * kinds).T @ patterns + 0.1) / (weight[:, None] + 1)
        rates = np.clip(rates, 1e-4, 1 - 1e-4)
        rates[0] = np.minimum(rates[0], MOST_FALSE_ALARMS)
        odds = np.log((weight + 0.1) / (weight + 0.1).sum()) + patterns @ np.log(rates).T + ~patterns @ np.log(1 - rates).T
        kinds = np.exp(odds - odds.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return kinds[:, 0]


def _object(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [objections(raw, offsets) for _, raw, offsets in chunks(batch.column(1))]
        every = np.concatenate(found or [np.zeros((0, len(HEURISTICS)), bool)])
        code = every @ 2 ** np.arange(len(HEURISTICS))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(code.astype(np.int64))], names=["id", "pattern"])


def fit(texts: list[str], good: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights by bucket and for repeats, and bias, of a logistic scorer for the probabilities `good`."""
    seen = np.zeros((len(texts), BUCKETS + 1), np.float32)
    for row, raw, offsets in chunks(pa.array(texts, pa.large_string())):
        bucket = _buckets(raw)
        seen[row : row + len(offsets) - 1, -1] = repeats(raw, offsets)
        for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
            if b > a:
                seen[row + i, :-1] = np.bincount(bucket[a:b], minlength=BUCKETS) / (b - a)
    scale = 1 / (seen.std(axis=0) + 1e-3)
    seen *= scale
    w, bias = np.zeros(BUCKETS + 1, np.float32), 0.0
    m, v = np.zeros(BUCKETS + 2), np.zeros(BUCKETS + 2)
    for step in range(1, 301 if len(texts) else 1):
        error = 1 / (1 + np.exp(-(seen @ w + bias))) - good
        slope = np.append(error @ seen / len(texts) + 1e-3 * w, error.mean())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        move = 0.03 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = (w - move[:-1]).astype(np.float32), bias - move[-1]
    return w * scale, float(bias)


def _score(batches: Iterator[pa.RecordBatch], weights: np.ndarray, bias: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        score = []
        for _, raw, offsets in chunks(batch.column(1)):
            total = np.concatenate(([0], np.cumsum(weights[_buckets(raw)], dtype=float)))
            mean = np.diff(total[offsets]) / np.maximum(np.diff(offsets), 1)
            mean += weights[-1] * repeats(raw, offsets)
            score.append(np.where(np.diff(offsets) > 0, 1 / (1 + np.exp(-(mean + bias))), 0.0))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate(score or [np.zeros(0)]))], names=["id", "score"])


def quality_scores(
    docs: DataFrame, keep_from: float = KEEP_FROM, fit_texts: int = FIT_TEXTS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (id_col, score, keep).

    The heuristics see all documents; the scorer learns from at most `fit_texts` of
    them and scores every whole text.  Null and empty texts score 0 and aren't kept."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = dict(rows.dtypes)["id"]
    judged = write_table(rows.mapInArrow(_object, f"id {kind}, pattern long"), "quality-objections")
    # At most 2 ** 7 patterns, however large the corpus.
    counted = judged.groupBy("pattern").count().orderBy("pattern").toPandas()
    code = counted["pattern"].to_numpy()
    patterns = code[:, None] // 2 ** np.arange(len(HEURISTICS)) % 2 == 1
    good = dict(zip(code.tolist(), posteriors(patterns, counted["count"].to_numpy(float)).tolist()))
    chosen = judged.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(fit_texts)
    sample = rows.join(F.broadcast(chosen), "id").where("length(text) > 0").select("text", "pattern")
    weights, bias = fitted(sample, lambda texts, patterns: fit(texts, np.array([good[p] for p in patterns])))
    scored = rows.mapInArrow(partial(_score, weights=weights, bias=bias), f"id {kind}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= keep_from).alias("keep"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents."""
    return quality_scores(spark.read.parquet(f"{folder}/documents.parquet"))
