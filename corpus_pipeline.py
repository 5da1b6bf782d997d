"""Turns a table of raw documents into training sequences.

Quality rules, line deduplication, near-duplicate removal and decontamination
each pass on the documents they keep, cleaned, with the columns they came in;
the last stage packs those into sequences. Every stage's result is written as
Parquet and read by the next, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import decontaminate, line_cleaning, line_templates, near_duplicates, packing
from cartcast.llm.words import SPACES
from cartcast.llm.workspace import mark, new_folder, release, store


def _with_text(judged: DataFrame, keep: Column, text: str, columns: list[str]) -> DataFrame:
    """The documents to keep, with a new text and its length.

    Rows are dropped by unfolding an empty array: a filter would move below the
    steps that judge a document and repeat them all.
    """
    changed: dict[str, Column] = {"text": F.col(text), "n_chars": F.length(text).cast("bigint")}
    document = F.struct(*[changed.get(c, F.col("document")[c]).alias(c) for c in columns])
    return judged.select(F.inline(F.when(keep, F.array(document))))


def clean_by_line(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that fail the quality rules go, and so do documents that fail as a whole."""
    return _with_text(line_cleaning.clean_lines(docs), F.col("kept"), "clean_text", docs.columns)


def _without_lines(kept: DataFrame, columns: list[str]) -> DataFrame:
    left = (F.col("n_dropped") == 0) | (F.btrim(F.col("kept_text"), F.lit(SPACES)) != "")
    return _with_text(kept, left, "kept_text", columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lines that recur in ten documents or more stay in the first one only.
    Documents left without a word by this go.

    Long lines of fewer documents wait until near-duplicates are gone: a copy
    that has lost its long lines no longer resembles its original.
    """
    return _without_lines(line_templates.drop_recurring_lines(docs, min_documents_long=10), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates the document with the smallest doc_id
    stays. Rows that share both doc_id and text count as one; those without doc_id stay.
    Of the documents left, only the first keeps a long line that several share."""
    groups = near_duplicates.near_duplicates(docs)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    rows = docs.join(dropped, "doc_id", "left_anti").select(
        F.struct(*docs.columns).alias("document"), F.struct("doc_id", F.sha2("text", 256), unnamed).alias("row"))
    left = store(rows.dropDuplicates(["row"]).select("document.*"), "distinct-documents")
    return _without_lines(line_templates.drop_recurring_lines(left), docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    return decontaminate.without_overlaps(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1,024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality_rules", clean_by_line),
    ("line_dedup", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        out, before = new_folder(spark, f"pipeline-{name}"), mark()
        result = stage(spark, docs, sf_dir)
        result.write.parquet(out)
        docs = spark.read.schema(result.schema).parquet(out)
        release(spark, before)
    return docs
