"""Quality rules that clean a document line by line before they judge it.

Every line is tested by three rules. Lines that fail are removed, and a
document that loses too much of its text this way, or that is too short or
repeats itself too much as a whole, is rejected.

Everything is a column expression over one row, so a document is read once,
never shuffled and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.llm.words import SPACE_RUN, SPACES, count_chars, words

SYMBOLS = "#*$%&|<>"
MENU_MARKS = "|»›•·"
SENTENCE_END = "[.!?:;…。！？।؟۔][\"'”’»)\\]]*[\\x20\\x09-\\x0D]*$"
SHOUTED = "[!?]{2,}"
# Phrases of page furniture, in lower case.
BOILERPLATE = ("all rights reserved|privacy policy|cookie policy|terms of use|terms of service|"
               "accept cookies|uses cookies|enable javascript|skip to content|click here|"
               "sign up for|subscribe to|powered by|licensed under|released under the|lorem ipsum")


def line_passes(line: Column, n: Column, *, short_line: int = 10, boilerplate_words: int = 40) -> Column:
    """Whether a line of ``n`` words (at least one) is running text.

    Punctuation: at most one symbol per two words and one run of exclamation
    or question marks per four words; a line under ``short_line`` words must
    end like a sentence. Navigation: at most one menu mark per five words.
    Boilerplate: none of the known phrases in a line of up to
    ``boilerplate_words`` words.
    """
    marked = line.rlike(f"[{SYMBOLS}{MENU_MARKS}]|{SHOUTED}")
    punctuation = ((count_chars(line, SYMBOLS) * 2 <= n)
                   & (F.regexp_count(line, F.lit(SHOUTED)) * 4 <= n))
    navigation = count_chars(line, MENU_MARKS) * 5 <= n
    sentence = (n >= short_line) | F.right(line, F.lit(8)).rlike(SENTENCE_END)
    boilerplate = (n <= boilerplate_words) & F.lower(line).rlike(BOILERPLATE)
    return sentence & ~boilerplate & (~marked | (punctuation & navigation))


def repeated_words(grams: Column, by_gram: Column, places: Column) -> tuple[Column, Column, Column]:
    """Steps that count the words lying in a three-word window found twice or
    more: windows sorted with their places, the places of repeated ones, and
    the words those cover, each word once."""
    ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("gram"), i.alias("place"))))
    found = F.sort_array(F.filter(F.transform(by_gram, lambda x, i: F.when(
        (x["gram"] == F.get(by_gram, i + 1)["gram"])
        | ((i > 0) & (x["gram"] == F.get(by_gram, F.greatest(i - 1, F.lit(0)))["gram"])),
        x["place"])), lambda p: p.isNotNull()))
    covered = F.aggregate(
        F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
        F.lit(0).cast("bigint"), lambda total, n: total + n)
    return ordered, found, covered


def clean_lines(docs: DataFrame, *, min_words: int = 50, max_repeated: float = 0.5,
                max_lost: float = 0.5) -> DataFrame:
    """Clean and judge every row of ``docs`` (doc_id, text, any others).

    Returns per row ``document`` (its columns as they came), the counts
    n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier
    one), n_repeat_words (words in a three-word window found again), n_lines
    and n_removed (lines with a word, and those that failed), clean_text,
    base_failed (under ``min_words`` words, or over ``max_repeated`` of them
    repeated) and kept.

    A null text counts as empty, and a text without words fails the base rule.
    Repeated rows are judged alike, one result each. Windows are compared by
    64-bit hashes within one text.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    d = docs.select(F.struct("*").alias("document"))
    d = d.select("document", text.alias("body"), words(text).alias("word"),
                 F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("line"))
    d = d.select(
        "document",
        F.size("word").cast("bigint").alias("n_words"),
        F.length(F.array_join("word", "")).cast("bigint").alias("word_chars"),
        count_chars(F.col("body"), SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size("line") - F.size(F.array_distinct("line"))).cast("bigint").alias("n_dup_lines"),
        F.size("line").cast("bigint").alias("n_lines"),
        F.length(F.array_join("line", "")).alias("line_chars"),
        F.transform("line", lambda x: F.struct(
            x.alias("text"), F.size(F.split(F.btrim(x, F.lit(SPACES)), SPACE_RUN)).alias("n"))).alias("line"),
        F.when(F.size("word") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("word") - 3),
            lambda i: F.xxhash64(F.get("word", i), F.get("word", i + 1), F.get("word", i + 2)))).alias("grams"))
    ordered, found, covered = repeated_words(F.col("grams"), F.col("by_gram"), F.col("places"))
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    counts = ["document", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines", "line_chars"]
    d = d.select(*counts, F.when(repeats, ordered).alias("by_gram"),
                 F.filter("line", lambda x: line_passes(x["text"], x["n"]))["text"].alias("good"))
    d = d.select(*counts, "good", F.when(F.col("by_gram").isNotNull(), found).alias("places"))
    d = d.select(
        *counts[:-1], F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        (F.col("n_lines") - F.size("good")).alias("n_removed"),
        F.array_join("good", "\n").alias("clean_text"),
        (F.length(F.array_join("good", "")) >= (1 - max_lost) * F.col("line_chars")).alias("enough"))
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return d.select("*", base_failed.alias("base_failed"), (~base_failed & F.col("enough")).alias("kept")).drop("enough")
