"""Secret scanning with a ledger of what has been scanned before.

Every version of a file is addressed by the SHA-256 of its content. The ledger
holds the findings of each (content, rule version) pair; a scan reads only
contents it lacks, adds them, and joins the findings back to every path that
holds the content. Matching uses built-in string functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has at
    least ``min_length`` characters."""
    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Runs of the last character class can't overlap, so their least length may stand
# in the pattern. An assignment that is too short still uses up its text.
RULES = (
    Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code_host", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", "eyJ[A-Za-z0-9_-]{10,}\\.eyJ[A-Za-z0-9_-]{10,}\\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")
RULE_VERSION = "1"


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Array of (start, order, kind, end) of a rule's matches, in code points.

    The pieces between the matches and the matches themselves alternate, so
    running lengths give every match its place. Adding a span copies the list it
    joins; n matches are therefore taken in about sqrt(n) runs, each with a
    short list of its own, which keeps texts with very many matches fast.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    kept = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    lengths = F.transform(F.arrays_zip(F.split(text, rule.pattern).alias("gap"), found.alias("hit"), kept.alias("kept")),
                          lambda x: F.struct(F.length(x["gap"]).alias("gap"), F.length(x["hit"]).alias("hit"),
                                             F.length(x["kept"]).alias("kept")))
    kind = F.struct(F.lit(0).alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), F.lit(0).alias("end"))
    none = F.filter(F.array(kind), lambda _: F.lit(False))
    state = lambda at: F.struct(at.alias("at"), none.alias("spans"))

    def step(acc, x):
        start = acc["at"] + x["gap"]
        end = start + F.coalesce(x["hit"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(x["kept"] >= rule.min_length, F.concat(acc["spans"], F.array(span)))
                        .otherwise(acc["spans"]).alias("spans"))

    def in_runs(all_lengths):
        run = F.ceil(F.sqrt(F.size(all_lengths))).cast("int")
        return F.aggregate(
            F.sequence(F.lit(1), F.size(all_lengths), run), state(F.lit(0)),
            lambda acc, first: _with(F.aggregate(F.slice(all_lengths, first, run), state(acc["at"]), step), lambda part: F.struct(
                part["at"].alias("at"), F.concat(acc["spans"], part["spans"]).alias("spans"))),
            lambda acc: acc["spans"])

    return F.when(text.rlike(rule.pattern), _with(lengths, in_runs)).otherwise(none)


def scan(text: Column, rules=RULES) -> Column:
    """All spans of all rules, by start, then in the order of the rules."""
    return F.sort_array(F.concat(*[spans(text, rule, i) for i, rule in enumerate(rules)]))


def read_ledger(spark: SparkSession, ledger: str, version: str) -> DataFrame | None:
    """What the ledger holds for one rule version; None when it holds nothing."""
    try:
        return spark.read.parquet(f"{ledger}/rules={version}")
    except AnalysisException:
        return None


def scan_versions(versions: DataFrame, ledger: str, rules=RULES, version: str = RULE_VERSION) -> DataFrame:
    """Findings for every row of ``versions`` (path, text, any others).

    ``ledger`` is a folder that keeps the findings between runs, written by one
    run at a time; give changed rules a new ``version``. Returns path, blob
    (SHA-256 of the text) and spans (array of start, rank, kind, end; empty
    when there are none). A null text counts as empty, and a null path is a
    path like any other. Rows that repeat a path or a text each get their
    findings.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    named = versions.select("path", F.unhex(F.sha2(text, 256)).alias("blob"))
    known = read_ledger(spark, ledger, version)
    unseen = named if known is None else named.join(known, "blob", "left_anti")
    # One path speaks for every content, so each new text is moved and scanned once.
    chosen = unseen.groupBy("blob").agg(F.min("path").alias("chosen"))
    texts = versions.select("path", F.unhex(F.sha2(text, 256)).alias("blob"), text.alias("text"))
    fresh = (texts.join(chosen, (texts.blob == chosen.blob) & texts.path.eqNullSafe(chosen.chosen))
             .select(texts.blob, scan(F.col("text"), rules).alias("spans")))
    fresh.dropDuplicates(["blob"]).write.mode("append").parquet(f"{ledger}/rules={version}")
    return named.join(read_ledger(spark, ledger, version), "blob", "left")
