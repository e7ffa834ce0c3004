"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before kept.  Stages are written as Parquet and read again, so a lost
executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.llm import decontamination, jaccard, lines, packing, quality
from brandlens.llm.common import stored, table

# Texts less likely to be good than this go; doubtful ones stay.
REJECT_BELOW = 0.2


def drop_poor_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(quality.labelled_sample(docs, table(spark, tables_dir, "labels")))
    scored = quality.with_scores(docs, model, score="quality score")
    return scored.where(F.col("quality score") >= REJECT_BELOW).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing else go."""
    cut = lines.without_repeats(docs, keep_emptied=False)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    copies = jaccard.similar_texts(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = decontamination.find_leaks(docs, table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 1024 tokens, ids included."""
    return packing.pack(docs, packing.read_ranks(), keep_ids=True)


STAGES = [
    ("quality", drop_poor_quality),
    ("line_dedup", drop_repeated_passages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed sequences."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
