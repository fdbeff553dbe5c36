"""From raw documents to packed training sequences.

Every stage is a function of (spark, docs, folder).  Its result is written as Parquet and
read again as the next stage's documents, so a lost executor never costs more than the
stage at hand.  All stages but the last keep the columns of `documents`.

Filters judge and drop single rows, so a missing or repeated doc_id changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from panelcast.functions.joins import bounded_broadcast
from panelcast.llm.decontamination import passage_hits
from panelcast.llm.near_duplicates import near_duplicates
from panelcast.llm.packing import pack_documents
from panelcast.llm.quality import quality_scores
from panelcast.llm.toxicity import toxicity_scores
from panelcast.session import write_table

# Number of a row within a stage.
ROW = "__document_row__"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, by its file and its place there.

    It is the same whenever they are read again.  Documents that aren't read from Parquet files are
    written first."""
    try:
        place = docs.select("*", F.col("_metadata.file_path").alias("__file__"), F.col("_metadata.row_index").alias(ROW))
    except AnalysisException:
        return _numbered(write_table(docs, "documents"))
    files = place.select("__file__").distinct().select("__file__", (F.row_number().over(Window.orderBy("__file__"))).alias("__n__"))
    numbered = place.join(bounded_broadcast(write_table(files, "document-files")), "__file__")
    return numbered.withColumn(ROW, F.shiftleft(F.col("__n__").cast("long"), 32) + F.col(ROW)).select(*docs.columns, ROW)


def _without(rows: DataFrame, rejected: DataFrame, name: str) -> DataFrame:
    """Documents whose row isn't among the rejected ones."""
    found = write_table(rejected.select(ROW), name)
    return rows.join(bounded_broadcast(found), ROW, "left_anti").drop(ROW)


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the quality model rejects."""
    rows = _numbered(docs)
    return _without(rows, quality_scores(rows, id_col=ROW).where("not keep"), "low-quality")


def civil_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop what the toxicity model rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = _numbered(docs)
    return _without(rows, toxicity_scores(rows, labels, row_col=ROW).where("predicted = 1"), "toxic")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates.

    Texts without a word are alike only where they share an id."""
    rows = _numbered(docs)
    found = near_duplicates(rows, id_col=ROW).join(rows.select(ROW, "doc_id"), ROW)
    blank = F.col("n_shingles") == 0
    group = F.struct(
        F.when(~blank | F.col("doc_id").isNull(), F.col("component_id")).alias("texts"), F.when(blank, F.col("doc_id")).alias("blank")
    )
    found = write_table(found.select(ROW, "doc_id", group.alias("group")), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = found.groupBy("group").agg(first.alias(ROW))
    return _without(rows, found.join(kept, ROW, "left_anti"), "repeated-texts")


def unseen_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = _numbered(docs)
    return _without(rows, passage_hits(rows, benchmark, id_col=ROW).where("size(hits) > 0"), "contaminated")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near-duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
