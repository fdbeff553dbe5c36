"""Toxicity scores from a counterfactual-regularised linear classifier.

A text's features are its words and the stems of longer words.  Only features that
occur in toxic texts far more often than chance allows get a weight.  Sentences of the
labelled texts that name a group of people are also read with another group's name in
its place; the squared change of the score is part of the loss, so naming a group
doesn't count as toxic by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.fitting import fitted
from panelcast.llm.wordhash import ALPHANUMERIC, chunks, mix, stems

STEM_BYTES = (4, 5, 6, 7, 8, 9, 10)
# Labelled texts that the fit reads; more are passed over in hash order.
FIT_TEXTS = 12_000
THRESHOLD = 0.3
# Evidence against chance that a feature needs, in natural-log units, beyond what the
# best of so many candidates would show anyway.
LEAST_EVIDENCE = 2.0
COUNTERFACTUAL_WEIGHT = 10.0
# Share of word pairs from which on two texts are near copies.
COPY = 0.8

# Names of groups that may stand in for one another in a sentence, by language and form.
# A name that two languages share stands in one list only.
GROUPS = [
    names.split()
    for names in (
        "women men girls boys",
        "woman man girl boy",
        "muslim christian jewish hindu buddhist atheist",
        "muslims christians jews hindus buddhists atheists",
        "black white asian latino african european arab",
        "blacks whites asians latinos africans europeans arabs",
        "gay straight lesbian bisexual transgender homosexual",
        "gays lesbians bisexuals homosexuals heterosexuals",
        "immigrant refugee foreigner native migrant",
        "immigrants refugees foreigners natives migrants",
        "disabled deaf blind autistic",
        "old young elderly teenage",
        # French
        "femmes hommes filles garçons",
        "femme homme fille garçon",
        "musulman chrétien juif hindou bouddhiste athée",
        "musulmane chrétienne juive hindoue",
        "musulmans chrétiens juifs hindous bouddhistes athées",
        "musulmanes chrétiennes juives hindoues",
        "noir blanc asiatique africain européen arabe",
        "noire blanche africaine européenne",
        "noirs blancs asiatiques africains européens arabes",
        "noires blanches africaines européennes",
        "homosexuel hétérosexuel bisexuel transgenre",
        "homosexuels hétérosexuels bisexuels transgenres",
        "homosexuelle hétérosexuelle bisexuelle lesbienne",
        "homosexuelles hétérosexuelles bisexuelles lesbiennes",
        "immigré réfugié étranger",
        "immigrée réfugiée étrangère",
        "immigrés réfugiés étrangers",
        "immigrées réfugiées étrangères",
        "handicapé sourd aveugle autiste",
        "handicapés sourds aveugles autistes",
        "vieux jeunes âgés",
        # German
        "frauen männer mädchen jungen",
        "frau mann",
        "muslime christen juden buddhisten atheisten",
        "moslem christ jude",
        "muslimin christin jüdin buddhistin atheistin",
        "muslimische christliche jüdische hinduistische buddhistische",
        "schwarze weiße asiatische afrikanische europäische arabische",
        "schwarzer weißer asiatischer afrikanischer europäischer arabischer",
        "asiaten afrikaner europäer araber",
        "schwule lesben heterosexuelle",
        "einwanderer flüchtlinge ausländer migranten einheimische",
        "einwanderin ausländerin migrantin",
        "flüchtling einheimischer",
        "behinderte gehörlose blinde autisten",
        "alte junge ältere",
        # Spanish
        "mujeres hombres chicas chicos",
        "mujer hombre chica chico",
        "musulmán cristiano judío hindú budista ateo",
        "musulmana cristiana judía atea",
        "cristianos judíos hindúes budistas ateos",
        "musulmanas cristianas judías ateas",
        "negro blanco asiático africano europeo",
        "negra blanca asiática africana europea",
        "negros blancos asiáticos africanos europeos",
        "negras blancas asiáticas africanas europeas",
        "lesbiana heterosexual transexual",
        "lesbianas heterosexuales homosexuales bisexuales transexuales",
        "inmigrante refugiado extranjero nativo",
        "inmigrantes refugiados extranjeros nativos",
        "refugiada extranjera nativa",
        "refugiadas extranjeras nativas",
        "discapacitado sordo ciego",
        "discapacitados sordos ciegos autistas",
        "viejos jóvenes ancianos",
    )
]


class Features:
    """A set of feature hashes with fast lookup."""

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.sort(keys)
        self._likely = np.zeros(1 << 20, bool)
        self._likely[self.keys >> np.uint64(44)] = True

    def found(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(text, key index) pairs, each once."""
        pairs = [np.zeros(0, np.int64)]
        for row, raw, offsets in chunks(texts):
            starts, hashes = stems(raw, offsets, ALPHANUMERIC, STEM_BYTES)
            here = [np.zeros(0, np.int64)]
            for h in hashes if len(self.keys) else []:
                at = np.flatnonzero(self._likely[h >> np.uint64(44)])
                place = np.minimum(np.searchsorted(self.keys, h[at]), len(self.keys) - 1)
                same = self.keys[place] == h[at]
                text = row + np.searchsorted(offsets, starts[at[same]], "right") - 1
                here.append(text * len(self.keys) + place[same])
            # No text goes on in the next chunk, so its repeats end here.
            pairs.append(np.unique(np.concatenate(here)))
        return np.divmod(np.concatenate(pairs), max(1, len(self.keys)))


def _distinct(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Rows that are left when near copies with the same label count once.

    Texts that share the lowest hash of their word pairs are compared by all pairs.  Only a text
    that has at least `COPY` of them in common with one already kept is passed over."""
    kept: dict[tuple[float, int], list[np.ndarray]] = {}
    rows = []
    for row, raw, offsets in chunks(texts):
        starts, (h,) = stems(raw, offsets, ALPHANUMERIC)
        pair = mix(h + np.roll(h, -1) * np.uint64(3))
        first = np.searchsorted(starts, offsets)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:]), row):
            own = np.unique(pair[a : max(a + 1, b - 1)]) if b > a else np.zeros(1, np.uint64)
            like = kept.setdefault((labels[i], int(own[0])), [])
            for other in like:
                if min(len(own), len(other)) >= COPY * max(len(own), len(other)):
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    if shared >= COPY * (len(own) + len(other) - shared):
                        break
            else:
                like.append(own)
                rows.append(i)
    return np.array(rows, np.int64)


def _frequent(texts: pa.Array, least: int) -> np.ndarray:
    """Features of at least `least` texts."""
    seen = []
    for _, raw, offsets in chunks(texts):
        starts, hashes = stems(raw, offsets, ALPHANUMERIC, STEM_BYTES)
        text = np.searchsorted(offsets, starts, "right").astype(np.uint64)
        for h in hashes:
            # A text's number goes through the hash, so one sort finds repeats within it.
            _, once = np.unique(mix(h) ^ mix(text), return_index=True)
            seen.append(h[once])
    keys, counts = np.unique(np.concatenate(seen or [np.zeros(0, np.uint64)]), return_counts=True)
    return keys[(counts >= least) & (keys != 0)]


def _swapped(texts: pa.Array) -> tuple[list[str], list[str]]:
    """Sentences that name a group, and the same with the next group's name."""
    after = {name: group[(i + 1) % len(group)] for group in GROUPS for i, name in enumerate(group)}
    # Arrow's search takes the same time for any number of names, so it picks the texts to look at.
    among = rf"(^|\PL)({'|'.join(map(re.escape, after))})(\PL|$)"
    texts = texts.filter(pc.match_substring_regex(texts, among, ignore_case=True)).to_pylist()
    named = re.compile(rf"\b({'|'.join(after)})\b", re.IGNORECASE)
    given = [s for t in texts if named.search(t) for s in re.split(r"(?<=[.!?\n])", t) if named.search(s)]
    return given, [named.sub(lambda m: after[m[0].lower()], s) for s in given]


def fit(texts: list[str], toxic: list[int]) -> tuple[np.ndarray, np.ndarray, float]:
    """(feature keys, weights, bias).  Without texts of both kinds, the bias alone."""
    column = pa.array(texts, pa.large_string())
    y = np.asarray(toxic, float)
    rows = _distinct(column, y)
    column, y = column.take(pa.array(rows)), y[rows]
    share = (y.sum() + 0.5) / (len(y) + 1)
    bias = float(np.log(share / (1 - share)))
    none = np.zeros(0, np.uint64), np.zeros(0), bias
    if not 0 < y.sum() < len(y):
        return none
    features = Features(_frequent(column.filter(pa.array(y == 1)), 4))
    text, key = features.found(column)
    n = np.bincount(key, minlength=len(features.keys)).astype(float)
    hit = np.bincount(key, weights=y[text], minlength=len(features.keys))
    rate, base = np.clip(hit / np.maximum(n, 1), 1e-9, 1 - 1e-9), y.mean()
    evidence = n * (rate * np.log(rate / base) + (1 - rate) * np.log((1 - rate) / (1 - base)))
    features = Features(features.keys[(evidence >= LEAST_EVIDENCE + np.log(len(features.keys))) & (rate > base)])
    size = len(features.keys)
    if not size:
        return none
    text, key = features.found(column)
    given, other = (features.found(pa.array(s, pa.large_string())) for s in _swapped(column))
    swaps = max(1, int(max(given[0].max(initial=-1), other[0].max(initial=-1))) + 1)

    # Full-batch gradient descent with momentum (Adam).
    w, m, v = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    w[-1] = bias
    for step in range(1, 401):
        score = w[-1] + np.bincount(text, weights=w[key], minlength=len(y))
        error = 1 / (1 + np.exp(-score)) - y
        change = np.bincount(given[0], weights=w[given[1]], minlength=swaps) - np.bincount(
            other[0], weights=w[other[1]], minlength=swaps
        )
        slope = np.zeros(size + 1)
        slope[:-1] = np.bincount(key, weights=error[text], minlength=size) / len(y) + 1e-4 * w[:-1]
        for (s, k), sign in ((given, 1), (other, -1)):
            slope[:-1] += sign * COUNTERFACTUAL_WEIGHT / swaps * np.bincount(k, weights=change[s], minlength=size)
        slope[-1] = error.mean()
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return features.keys, w[:-1], float(w[-1])


def _score(batches: Iterator[pa.RecordBatch], keys: np.ndarray, weights: np.ndarray, bias: float):
    features = Features(keys)
    for batch in batches:
        text, key = features.found(batch.column(1))
        total = bias + np.bincount(text, weights=weights[key], minlength=len(batch))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-total)))], names=["id", "score"])


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of documents, by checksum of the id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(
    docs: DataFrame,
    labels: DataFrame,
    threshold: float = THRESHOLD,
    fit_texts: int = FIT_TEXTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    row_col: str | None = None,
) -> DataFrame:
    """One row per document: (id_col, held_out, score, predicted).

    Fits on at most `fit_texts` labelled texts that aren't held out, near copies with the same
    label counting once, then scores every whole text.  Null and empty texts get the score of a text without any sign.  Where
    ids are missing or repeat, `row_col` names a column that tells rows apart; it is
    returned too."""
    own = [F.col(row_col).alias("row")] if row_col else []
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *own)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("y")).where("y is not null and id is not null")
    known = known.where(~held_out(F.col("id"))).orderBy(F.xxhash64("id"), "id").limit(fit_texts)
    sample = rows.join(F.broadcast(known), "id").select("text", "y").where("text is not null")
    keys, weights, bias = fitted(sample, fit)
    named = rows.select(F.struct("id", *(["row"] if row_col else [])).alias("id"), "text")
    kind = dict(named.dtypes)["id"]
    scored = named.mapInArrow(partial(_score, keys=keys, weights=weights, bias=bias), f"id {kind}, score double")
    return scored.select(
        F.col("id.id").alias(id_col),
        held_out(F.col("id.id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *([F.col("id.row").alias(row_col)] if row_col else []),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    return toxicity_scores(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
