"""Benchmark passages in training documents, found by winnowing.

Every run of `GRAM` words has a hash.  Of each `span - GRAM + 1` neighbouring
hashes the smallest one is a fingerprint, so two texts that share `span` words in a
row share a fingerprint.  Fingerprints of documents and benchmark items are joined;
each match fixes how the two texts lie beside one another, and the match is extended
to all windows of `span` words that agree in this position.  Items shorter than a
window count as one window and are looked up by the hash of their whole text.

Everything runs as column expressions, joins and aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.joins import bounded_broadcast
from panelcast.llm.wordlists import gram_hashes, let, letter_words, over_runs, positions
from panelcast.session import write_table

SPAN = 10
GRAM = 6


def fingerprints(words: Column, span: int) -> Column:
    """Distinct minima of each `span - GRAM + 1` neighbouring gram hashes."""
    return F.array_distinct(
        let(gram_hashes(words, GRAM), lambda grams: over_runs(grams, span - GRAM + 1, F.least))
    )


def passage_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    span: int = SPAN,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: (id_col, n_words, hits, items).

    `hits` lists the word positions (from 0) that lie in a window of an item,
    `items` the ids of the items met, as strings.  Texts that are null or have no
    word have no hits; both lists are then empty.  An item without an id counts under
    an empty one, and items that share an id count once.  Documents need distinct ids;
    one without an id is never matched.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(
        F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
        letter_words(F.col(item_text_col).cast("string")).alias("item_words"),
    ).where(F.size("item_words") > 0)
    items = write_table(items.distinct(), "benchmark-items")
    short = sorted(r[0] for r in items.where(F.size("item_words") < span).select(F.size("item_words")).distinct().collect())

    def keys(words: Column) -> Column:
        return reduce(F.concat, [gram_hashes(words, n) for n in short], fingerprints(words, span))

    marked = texts.select(
        "id",
        let(letter_words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), keys(w).alias("keys"))).alias("m"),
    )
    marked = write_table(marked.select("id", "m.n_words", "m.keys"), "document-fingerprints")

    def by_length(tokens: Column) -> Column:
        """Hashes of the runs of `tokens` that the item beside them is looked up by."""
        grams = gram_hashes(tokens, GRAM)
        for n in short:
            grams = F.when(F.size("item_words") == n, gram_hashes(tokens, n)).otherwise(grams)
        return grams

    item_words = F.col("item_words")
    item_keys = F.when(F.size(item_words) < span, by_length(item_words)).otherwise(fingerprints(item_words, span))
    item_keys = items.select("item", "item_words", F.explode(item_keys).alias("key"))
    met = (
        marked.select("id", F.explode("keys").alias("key"))
        .join(bounded_broadcast(item_keys.select("key").distinct()), "key", "left_semi")
        .groupBy("id")
        .agg(F.collect_set("key").alias("keys"))
    )
    met = write_table(met, "document-matches")

    # Lay each item beside the document wherever a shared key says so.
    known = texts.join(bounded_broadcast(met.select("id")), "id", "left_semi").join(met, "id")
    words = known.select("id", letter_words(F.col("text")).alias("words"), F.explode("keys").alias("key"))
    beside = words.join(bounded_broadcast(item_keys), "key")

    def places(tokens: str) -> Column:
        at = F.transform(by_length(F.col(tokens)), lambda g, i: F.when(g == F.col("key"), i))
        return F.filter(at, lambda i: i.isNotNull())

    window = F.least(F.size("item_words"), F.lit(span))
    shifts = F.flatten(F.transform(F.col("at"), lambda p: F.transform(F.col("item_at"), lambda q: p - q)))
    lines = beside.withColumn("at", places("words")).withColumn("item_at", places("item_words"))
    lines = lines.select("id", "item", "words", "item_words", window.alias("window"), F.explode(F.array_distinct(shifts)).alias("shift"))
    agreeing = F.filter(
        positions(F.size("item_words") - F.col("window") + 1),
        lambda i: (i + F.col("shift") >= 1)
        & (F.slice("words", F.greatest(i + F.col("shift"), F.lit(1)), F.col("window")) == F.slice("item_words", i, F.col("window"))),
    )
    found = lines.select("id", "item", "shift", "window", F.explode(agreeing).alias("start")).select(
        "id", "item", F.explode(F.sequence(F.lit(0), F.col("window") - 1)).alias("step"), (F.col("start") + F.col("shift") - 1).alias("first")
    )
    found = found.groupBy("id").agg(
        F.collect_set(F.col("first") + F.col("step")).alias("hits"), F.collect_set("item").alias("items")
    )
    none = F.array()
    return (
        marked.select("id", "n_words")
        .join(found, "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("n_words").cast("long").alias("n_words"),
            F.array_sort(F.coalesce("hits", none.cast("array<int>"))).alias("hits"),
            F.array_sort(F.coalesce("items", none.cast("array<string>"))).alias("items"),
        )
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages, and a digest of the items met."""
    found = passage_hits(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
    return found.select(
        "doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
