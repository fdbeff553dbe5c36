"""The corpus pipeline and what its filters learn from.  All texts are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import toxicity


def text(seed, words=150):
    rng = random.Random(seed)
    return " ".join(rng.choice("the of river stone walks under bright old house and tree sings to with".split()) + rng.choice(["", "s", "ing"]) for _ in range(words))


def test_texts_that_share_one_hash_all_reach_the_fit():
    # A common opening gives many texts the same lowest hash, although they differ otherwise.
    texts = [f"one common opening of several words {text(i)}" for i in range(300)]
    copies = [texts[0], texts[1], texts[2]]
    labels = np.array([0.0] * 300 + [0.0, 0.0, 1.0])
    assert toxicity._distinct(pa.array(texts + copies), labels).tolist() == [*range(300), 302]


def test_rows_keep_their_number(spark, tmp_path):
    docs = spark.range(1000).select(F.lit(None).cast("long").alias("doc_id"), F.col("id").alias("document_row"))
    docs.repartition(5).write.parquet(f"{tmp_path}/d")
    for some in (spark.read.parquet(f"{tmp_path}/d"), docs):
        rows = corpus_pipeline._numbered(some)
        assert rows.columns == ["doc_id", "document_row", corpus_pipeline.ROW]
        assert rows.select(corpus_pipeline.ROW).distinct().count() == 1000
        assert rows.join(rows.where("document_row < 400"), corpus_pipeline.ROW).count() == 400


def test_copies_and_clean_texts_by_row(spark):
    texts = [text(1), text(1), text(2), None, "", text(3), text(2)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in zip([5, 3, None, 9, 9, 5, 8], texts)], "doc_id long, text string, document_row string")
    kept = corpus_pipeline.distinct_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in kept.collect()) == sorted([(3, texts[1]), (8, texts[6]), (9, ""), (5, texts[5])])
