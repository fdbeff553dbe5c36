"""Language identification by a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length; the largest
response of each filter in a window goes through a softmax layer.  Because the input is
bytes, a filter is a table lookup per position.  A text's windows vote by their mean
log-odds, so the whole text counts.  Training is plain numpy on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.fitting import fitted
from panelcast.llm.toxicity import held_out
from panelcast.llm.wordhash import chunks

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
# Texts that the fit reads; more are passed over in hash order.
FIT_TEXTS = 4_000
STEPS = 1_000
BATCH = 128
UNDETERMINED = "und"

# ASCII letters in lower case, all other ASCII as one blank, further bytes as they are.
_CODE = np.zeros(256, np.uint8)
_CODE[128:] = np.arange(128, 256)
_CODE[97:123] = _CODE[65:91] = np.arange(97, 123)


def windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' windows, with the bytes a filter needs beyond them, and each one's text."""
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    at = start[:, None] + np.arange(WINDOW + max(WIDTHS) - 1)
    padded = np.append(_CODE[raw], np.uint8(0))
    return padded[np.where(at < offsets[text + 1][:, None], at, len(raw))], text


class Network:
    """Filter tables, one per width: (byte in filter, byte value, filter), and a softmax layer."""

    def __init__(self, languages: list[str], tables: list[np.ndarray] | None = None, layer: np.ndarray | None = None) -> None:
        draw = np.random.default_rng(5)
        shape = FILTERS * len(WIDTHS) + 1, len(languages)
        self.languages = languages
        self.tables = tables or [draw.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.layer = layer if layer is not None else draw.normal(0, 0.1, shape).astype(np.float32)

    def fit(self, seen: np.ndarray, language: np.ndarray) -> Network:
        """Adam on cross-entropy, every language equally often in a batch."""
        draw = np.random.default_rng(6)
        of_language = [np.flatnonzero(language == k) for k in range(len(self.languages))]
        weights = [*self.tables, self.layer]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        for step in range(1, STEPS + 1):
            y = draw.integers(0, len(self.languages), BATCH)
            x = seen[[draw.choice(of_language[k]) for k in y]]
            best, pooled = [], [np.ones((BATCH, 1), np.float32)]
            for table in self.tables:
                response = sum(table[j][x[:, j : j + WINDOW]] for j in range(len(table)))
                best.append(response.argmax(axis=1))
                pooled.append(np.take_along_axis(response, best[-1][:, None], 1)[:, 0])
            hidden = np.concatenate(pooled, axis=1)
            odds = hidden @ self.layer
            share = np.exp(odds - odds.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            share[np.arange(BATCH), y] -= 1
            slopes = []
            back = (share @ self.layer.T)[:, 1:] / BATCH
            for i, table in enumerate(self.tables):
                slope = np.zeros_like(table)
                for j in range(len(table)):
                    byte = np.take_along_axis(x, best[i] + j, 1)
                    np.add.at(slope[j], (byte, np.arange(FILTERS)), back[:, i * FILTERS : (i + 1) * FILTERS])
                slopes.append(slope)
            slopes.append(hidden.T @ share / BATCH + 1e-4 * self.layer)
            for w, slope, (m, v) in zip(weights, slopes, moments):
                m += 0.1 * (slope - m)
                v += 0.01 * (slope**2 - v)
                w -= 0.02 * (1.02 - step / STEPS) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self

    def pairs(self) -> list[np.ndarray]:
        """Tables over two bytes at once: for widths 2 and 3, then both halves of width 4."""
        two, three, four = self.tables
        return [
            (t[a][:, None] + t[a + 1][None]).reshape(-1, FILTERS) for t, a in ((two, 0), (three, 0), (four, 0), (four, 2))
        ]

    def odds(self, seen: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        """Log-odds of every language for each window."""
        pair = seen[:, :-1].astype(np.int32) * 256 + seen[:, 1:]
        here = pair[:, :WINDOW]
        pooled = [
            pairs[0][here].max(axis=1),
            (pairs[1][here] + self.tables[1][2][seen[:, 2 : WINDOW + 2]]).max(axis=1),
            (pairs[2][here] + pairs[3][pair[:, 2 : WINDOW + 2]]).max(axis=1),
        ]
        return np.concatenate(pooled, axis=1) @ self.layer[1:] + self.layer[0]


def fit(texts: list[str], languages: list[str]) -> Network:
    """A network trained on all windows of the texts; without a text, one without languages."""
    names = sorted(set(languages))
    seen, labels = [], []
    of_text = np.array([names.index(x) for x in languages])
    for row, raw, offsets in chunks(pa.array(texts, pa.large_string())):
        found, text = windows(raw, offsets)
        seen.append(found)
        labels.append(of_text[row + text])
    if not seen or not sum(map(len, seen)):
        return Network([])
    label = np.concatenate(labels)
    names = [names[k] for k in np.unique(label)]
    return Network(names).fit(np.concatenate(seen), np.unique(label, return_inverse=True)[1])


def _predict(batches: Iterator[pa.RecordBatch], network: Network | None) -> Iterator[pa.RecordBatch]:
    pairs = network.pairs() if network else []
    for batch in batches:
        total = np.zeros((len(batch), len(network.languages) if network else 1))
        count = np.zeros(len(batch))
        lettered = np.zeros(len(batch), bool)
        for row, raw, offsets in chunks(batch.column(1)):
            code = np.concatenate(([0], np.cumsum(_CODE[raw] > 0)))
            ascii_letters = np.concatenate(([0], np.cumsum((_CODE[raw] > 0) & (raw < 128))))
            rows = slice(row, row + len(offsets) - 1)
            lettered[rows] = np.diff(ascii_letters[offsets]) > 0
            for i in row + np.flatnonzero((np.diff(code[offsets]) > 0) & ~lettered[rows]):
                lettered[i] = any(map(str.isalpha, batch.column(1)[int(i)].as_py()))
            seen, text = windows(raw, offsets)
            for at in range(0, len(seen) if network else 0, 512):
                np.add.at(total, row + text[at : at + 512], network.odds(seen[at : at + 512], pairs))
            count[rows] += np.bincount(text, minlength=len(offsets) - 1)
        mean = total / np.maximum(count, 1)[:, None]
        share = np.exp(mean - mean.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        names = np.array(network.languages if network else [UNDETERMINED], object)
        known = lettered & (network is not None)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(np.where(known, names[share.argmax(axis=1)], UNDETERMINED), pa.string()),
                pa.array(np.where(known, share.max(axis=1), 0.0)),
            ],
            names=["id", "lang_pred", "score"],
        )


def identify_languages(
    docs: DataFrame, fit_texts: int = FIT_TEXTS, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """One row per document: (id_col, held_out, lang_pred, score).

    Learns from at most `fit_texts` texts with a language that aren't held out.  A text
    that is null or has no letter is `und` with score 0, as all are if nothing can be
    learned."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).alias("lang"))
    known = rows.where("lang is not null and text is not null and id is not null").where(~held_out(F.col("id")))
    chosen = known.select("id").orderBy(F.xxhash64("id"), "id").limit(fit_texts)
    sample = known.join(F.broadcast(chosen), "id").select("text", "lang")
    weights = fitted(sample, lambda texts, languages: vars(fit(texts, languages)))
    network = Network(weights.pop("languages"), **weights) if weights["languages"] else None
    kind = dict(rows.dtypes)["id"]
    found = rows.select("id", "text").mapInArrow(partial(_predict, network=network), f"id {kind}, lang_pred string, score double")
    return found.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
