"""Removes lines that recur across documents, told by their template.

Lines are sorted into a tree of fixed depth: by their number of words, then by
their two leading words. Below that a template stands for all lines that agree
but for variable fields. Words with a digit, addresses and the like always are
such fields; in lines of eight words or more, one quarter of the remaining
words may vary too. A line belongs to one template per quarter, so two lines
that differ within one quarter share a template without being compared.

Short lines may agree by chance, so their templates must occur in many
documents to count as recurring. A line of 50 words or more doesn't, and two
documents are enough. If over a quarter of its words are variable fields, as in
a table row, this holds for the line as a whole and not for its templates.

Only hashes of templates are grouped, never the lines, and a template that a
third of all lines share is counted before it is moved.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.words import SPACE_RUN, SPACES
from cartcast.llm.workspace import store

# What makes a word a variable field, and such words as a whole.
VARIABLE = "[\\d@]|://"
VARIABLE_WORD = f"(?<![^\\x20\\x09-\\x0D])[^\\x20\\x09-\\x0D]*?(?:{VARIABLE})[^\\x20\\x09-\\x0D]*"
LEADING = 2
QUARTERS = 4
SHORT_LINE = 8
LONG_LINE = 50
FIELD = "<*>"
LAST = (1 << 63) - 1  # stands for a missing doc_id


def _marked(template: Column, telling: Column) -> Column:
    """The hash with its lowest bit telling whether two documents are enough."""
    return template.bitwiseAND(F.lit(-2)).bitwiseOR(telling)


def templates(line: Column) -> Column:
    """Hashes of the templates a line belongs to; none for a blank line."""
    trimmed = F.btrim(line, F.lit(SPACES))
    masked = F.when(trimmed.rlike(VARIABLE), F.regexp_replace(trimmed, VARIABLE_WORD, FIELD)).otherwise(trimmed)
    words = F.split(masked, SPACE_RUN)

    def parts(w):
        """Number of words, leading words, and each quarter of the others; then
        0 for a line that isn't long, 1 for a long one and 2 if that has many fields."""
        n = F.size(w)
        step = F.ceil((n - LEADING) / F.lit(QUARTERS)).cast("int")
        quarters = [F.xxhash64(F.slice(w, step * i + LEADING + 1, step)) for i in range(QUARTERS)]
        kind = F.when(n < LONG_LINE, 0).when(F.size(F.array_remove(w, FIELD)) * 4 >= n * 3, 1).otherwise(2).cast("bigint")
        return F.when(n >= SHORT_LINE, F.array(F.xxhash64(n, F.slice(w, 1, LEADING)), *quarters, kind)).otherwise(
            F.array(F.xxhash64(n, w)))

    def combined(p):
        kind = F.get(p, F.lit(QUARTERS + 1))
        varying = [_marked(F.xxhash64(F.lit(i), *(F.get(p, F.lit(j)) for j in range(QUARTERS + 1) if j != i + 1)),
                           kind.bitwiseAND(F.lit(1))) for i in range(QUARTERS)]
        return (F.when(F.size(p) == 1, F.array(_marked(F.get(p, F.lit(0)), F.lit(0))))
                .when(kind == 2, F.array(*varying, _marked(F.xxhash64(trimmed), F.lit(1)))).otherwise(F.array(*varying)))

    # One-element arrays hold what several later steps use, so that it is computed once.
    found = F.transform(F.transform(F.array(words), parts), combined)
    return F.when(trimmed != "", F.get(found, F.lit(0))).otherwise(F.array().cast("array<bigint>"))


def _kept_classes(classes: DataFrame) -> DataFrame:
    """The classes whose first line stays, among ``classes`` (class, first_doc, templates).

    A line that comes first in all its templates stays, and those that share one with
    it go. What is left is decided the same way, without the lines that are gone, so
    no line goes that doesn't resemble one that stays."""
    waiting = store(classes.select("class", "first_doc", F.explode("templates").alias("template")), "undecided-lines")
    decided = []
    while not waiting.isEmpty():
        first = store(waiting.groupBy("template").agg(F.min("first_doc").alias("least")), "first-lines")
        judged = waiting.join(first, "template").groupBy("class").agg(F.bool_and(F.col("first_doc") == F.col("least")).alias("stays"))
        stays = store(judged.where("stays").select("class"), "lines-that-stay")
        decided.append(stays)
        taken = waiting.join(stays, "class").select("template", F.col("first_doc").alias("by")).distinct()
        gone = waiting.join(taken, "template").where(F.col("first_doc") != F.col("by")).select("class")
        waiting = store(waiting.join(stays.unionByName(gone).distinct(), "class", "left_anti"), "undecided-lines")
    return reduce(DataFrame.unionByName, decided, classes.select("class").where("false"))


def drop_recurring_lines(docs: DataFrame, *, min_documents: int = 10, min_documents_long: int = 2) -> DataFrame:
    """Remove lines whose template occurs in ``min_documents`` rows or more of
    ``docs`` (doc_id, text, any others), or in ``min_documents_long`` rows if
    they have 50 words or more.

    Of the lines that share a template, the one in the document with the smallest
    doc_id stays, and a line only goes if it shares a template with a line that
    stays. Returns per row ``document`` (its columns as they came), kept_text,
    n_lines (with a word) and n_dropped. A text without recurring lines stays as
    it is, blank lines included.

    Null texts stay null, with no lines. Repeated rows count as documents of
    their own, and those with the smallest doc_id all keep their lines. Documents
    without doc_id come last. An empty table gives no rows.
    """
    version = F.xxhash64("document.text")
    docs = docs.select(F.struct("*").alias("document"))
    lines = F.split("document.text", "\n")
    parsed = store(docs.select(F.coalesce("document.doc_id", F.lit(LAST)).alias("doc"), version.alias("version"),
                               F.transform(lines, templates).alias("lines")).where("lines IS NOT NULL"), "line-templates")
    recurring = store(parsed.select("doc", F.explode(F.array_distinct(F.flatten("lines"))).alias("template"))
                      .groupBy("template").agg(F.count("*").alias("n"))
                      .where(F.col("n") >= F.when(F.col("template").bitwiseAND(F.lit(1)) == 1, min_documents_long)
                             .otherwise(min_documents)).select("template"), "recurring-templates")
    placed = parsed.select("doc", "version", F.posexplode("lines").alias("line", "template")).select(
        "doc", "version", "line", F.explode("template").alias("template"))
    # Lines with the same recurring templates share one fate but for the first of them.
    found = placed.join(recurring, "template").groupBy("doc", "version", "line").agg(F.sort_array(F.collect_set("template")).alias("templates"))
    found = store(found.withColumn("class", F.xxhash64("templates")), "recurring-lines")
    classes = store(found.groupBy("class").agg(F.min("doc").alias("first_doc"), F.first("templates").alias("templates")), "line-classes")
    stays = classes.join(_kept_classes(classes), "class").select("class", "first_doc")
    dropped = (found.select("doc", "version", "line", "class").join(store(stays, "first-documents"), "class", "left")
               .where(~F.col("doc").eqNullSafe(F.col("first_doc"))).groupBy("doc", "version").agg(F.collect_set("line").alias("dropped")))

    counted = parsed.select("doc", "version", F.size(F.filter("lines", lambda t: F.size(t) > 0)).alias("n_lines"), F.lit(None).cast("array<int>").alias("dropped"))
    about = counted.unionByName(dropped.withColumn("n_lines", F.lit(0))).groupBy("doc", "version").agg(
        F.max("n_lines").cast("bigint").alias("n_lines"), F.first("dropped", ignorenulls=True).alias("dropped"))
    marked = docs.join(about, (about.doc == F.coalesce("document.doc_id", F.lit(LAST))) & (about.version == version), "left")
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"), lambda i: F.get(lines, i))
    return marked.select(
        "document", F.when(F.col("dropped").isNotNull(), F.array_join(kept, "\n")).otherwise(F.col("document.text")).alias("kept_text"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))
