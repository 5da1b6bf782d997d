"""The corpus operators applied to whole tables.

Each function reads its table from a folder and returns one row per document,
page or piece, with short digests in place of long texts and id arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import (backoff_model, decontaminate, lexical_search, line_cleaning, line_templates, near_duplicates,
                          packing, personal_data, quality_model, secret_ledger, token_files, url_filter)
from cartcast.llm.workspace import new_folder, store


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the line-first quality rules per document."""
    judged = line_cleaning.clean_lines(_table(spark, folder, "documents"))
    return judged.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_lines", "n_removed")


def _span_digests(kinds: tuple[str, ...]) -> list[Column]:
    """Per base kind its number of spans, a hash of them all, and all spans as kind:start:end."""
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return [*map(count, kinds), F.sha2(named(base), 256).alias("base_sha256"), named(F.col("spans")).alias("spans")]


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found per document, with every span as kind:start:end. The
    ledger is a new one, so each call scans the whole table."""
    docs = _table(spark, folder, "documents").select(F.col("doc_id").alias("path"), "text")
    found = secret_ledger.scan_versions(docs, new_folder(spark, "secret-ledger"))
    return found.select(F.col("path").alias("doc_id"), *_span_digests(secret_ledger.BASE_KINDS))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict per page, aliases judged together."""
    return url_filter.filter_urls(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    placed = packing.pack_documents(_table(spark, folder, "documents"))
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and ids, read back from the token files written."""
    out = new_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), out)
    return token_files.read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 of 100 three-word shingles."""
    grouped = near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, min_similarity=85)
    return grouped.select("*", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the longest of each item."""
    return decontaminate.find_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def _held_out(parts: int) -> Column:
    """Rows set aside by their doc_id: those with remainder 2 of its checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 2


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; one in seven is not learned from."""
    return backoff_model.score_texts(_table(spark, folder, "documents").select("doc_id", "text", _held_out(7).alias("held_out")))


def recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per document, those dropped as recurring, and what is left."""
    kept = line_templates.drop_recurring_lines(_table(spark, folder, "documents"))
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.length("kept_text").cast("bigint").alias("kept_chars"),
                       F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that a document is good; one label in four is not learned from.
    Without documents there is nothing to learn and no row."""
    measured = store(quality_model.document_statistics(_table(spark, folder, "documents")), "document-statistics")
    labels = _table(spark, folder, "labels").where(~_held_out(4)).select("doc_id", F.col("quality").alias("label"))
    if measured.isEmpty():
        scored = measured.select("doc_id", F.lit(0.0).alias("score"))
    else:
        scored = quality_model.score(measured, quality_model.fit(measured.join(labels, "doc_id")))
    return scored.select("doc_id", _held_out(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found per document, with every span as kind:start:end."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    return found.select("doc_id", *_span_digests(personal_data.BASE_KINDS))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that score highest for each benchmark item."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
