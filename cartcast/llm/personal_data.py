"""Personal data in texts: exact patterns, and a classifier taught by weak labels.

E-mail addresses, network addresses, card numbers and international phone
numbers have patterns of their own. Other numbers, names and street addresses do
not, so everything that could be one is a candidate. Three labelers vote on each
candidate or abstain: one by its form, one by lists of names and street words, one
by the words before it. Nobody tells which votes are right. Expectation-maximisation
estimates how reliable each labeler is from how often they agree, and with that how
likely each candidate is personal. These probabilities teach a naive Bayes
classifier over the candidates' form and surroundings, which has the last word.

Texts are read once. The vote counts and feature sums that training needs are
added up by Spark over all candidates and have a fixed size.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.workspace import store

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "name", "street")
LABELERS, BUCKETS = 3, 1024

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can't begin within a run of digits, as the whole run would match or fail alike.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = frozenset("""
anna barbara carlos carmen charles claire daniel david elena elizabeth emma francisco hans isabel jacques james jan jean
jennifer john jorge jose juan julia jürgen karen karl klaus laura linda luis manuel maria marie mark martin mary michael
michel miguel monika nicole olivia pablo patricia paul peter philippe pierre richard robert sarah sofia sophie stefan
susan thomas ursula william wolfgang""".split())
# Words that name a street, alone or at the end of one.
STREET_WORDS = ("street", "road", "avenue", "lane", "drive", "boulevard", "rue", "calle", "avenida", "plaza", "straße", "strasse", "weg", "platz", "allee")
# Capitalised words that belong to no person or address.
OTHER_NAMES = frozenset("""
monday tuesday wednesday thursday friday saturday sunday january february march april may june july august september
october november december new united university institute company north south east west page chapter section figure table
version volume part seite kapitel abschnitt page chapitre página capítulo the this that these""".split())
# Words that come before personal data, and before other numbers and names.
CUES = frozenset("""
call phone telephone tel mobile fax contact mr mrs ms dr name named dear lives address born ssn passport téléphone nom
adresse appelez madame monsieur teléfono llame nombre dirección señor señora telefon anrufen herr frau geboren wohnt""".split())
OTHER_CUES = frozenset("""
page chapter section version isbn issn order invoice item total volume figure table price article seite kapitel
bestellung artikel prix commande página capítulo pedido precio""".split())

_TITLE = "[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
CANDIDATES = (
    ("number", re.compile(r"(?<![\w+.-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![\w-])")),
    ("street", re.compile(rf"(?<![\w.])(?:[0-9]{{1,5}},? {_TITLE}(?: {_TITLE}){{1,3}}|{_TITLE}(?: {_TITLE})? [0-9]{{1,4}})(?![\w])")),
    # "Dear" and the like begin a sentence, not a name.
    ("name", re.compile(rf"(?<!\w)(?!(?:{'|'.join(sorted(w.capitalize() for w in CUES | OTHER_CUES))})\b){_TITLE}(?: {_TITLE}){{1,2}}(?!\w)")),
)
PHONE_FORM = re.compile(r"\(?[0-9]{2,5}\)?[\x20.-]{1,2}[0-9]{2,4}(?:[\x20.-][0-9]{2,4}){1,3}|[0-9]{3}-[0-9]{2}-[0-9]{4}")
DATE_FORM = re.compile(r"[0-9]{4}[.-][0-9]{1,2}[.-][0-9]{1,2}|[0-9]{1,2}[.-][0-9]{1,2}[.-][0-9]{4}")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdecimal, text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, found from their @ so that long runs of letters cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all matches of the exact patterns, kinds as places in KINDS."""
    found = [(0, *span) for span in emails(text)]
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append((3, *m.span()))
    return found


def votes(kind: str, found: str, before: list[str]) -> tuple[int, int, int]:
    """What the labelers say of a candidate: 1 personal, -1 not, 0 nothing."""
    words = found.lower().replace(",", "").split()
    form = listed = 0
    if kind == "number":
        form = -1 if len(_digits(found)) >= 13 or DATE_FORM.fullmatch(found) or found.isdecimal() else int(bool(PHONE_FORM.fullmatch(found)))
    elif kind == "street":
        listed = 1 if any(w.endswith(STREET_WORDS) for w in words) else -1
    else:
        listed = -1 if OTHER_NAMES.intersection(words) else int(words[0] in GIVEN_NAMES)
    context = int(bool(CUES.intersection(before))) - int(bool(OTHER_CUES.intersection(before)))
    return form, listed, context


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, list[int]]]:
    """(kind, start, end, votes, features) of what may be personal data besides
    the spans ``taken``. Candidates don't overlap; votes are digits to base 3."""
    taken = sorted((start, end) for _, start, end in taken)
    free, at = [], 0
    for start, end in taken:
        if start > at:
            free.append((at, start))
        at = max(at, end)
    free.append((at, len(text)))
    for start, end in free:
        last = start
        for m, kind in sorted(((m, kind) for kind, pattern in CANDIDATES for m in pattern.finditer(text, start, end)),
                              key=lambda x: (x[0].start(), -x[0].end())):
            if m.start() < last:
                continue
            last = m.end()
            before = re.findall(r"\w+", text[max(m.start() - 40, 0):m.start()].lower())[-3:]
            own = votes(kind, m[0], before)
            shape = re.sub(r"(.)\1+", r"\1+", re.sub("[a-zß-öø-ÿ]", "a", re.sub("[A-ZÀ-ÖØ-Þ]", "A", re.sub("[0-9]", "9", m[0]))))
            told = [f"{kind} {j} {v}" for j, v in enumerate(own) if v] + [f"{kind} form {shape}", f"{kind} after {' '.join(before[-1:])}"]
            yield (KINDS.index(kind), m.start(), m.end(), sum((v + 1) * 3 ** j for j, v in enumerate(own)),
                   [zlib.crc32(t.encode()) % BUCKETS for t in told])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = [("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]
    more = span + [("votes", pa.int32()), ("features", pa.list_(pa.int32()))]
    named = lambda rows, kind: [dict(zip((n for n, _ in kind), r)) for r in rows]
    for batch in batches:
        base, extra = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            found = base_spans(text)
            base.append(named(found, span))
            extra.append(named(candidates(text, found), more))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, pa.list_(pa.struct(span))), pa.array(extra, pa.list_(pa.struct(more)))],
                                         names=["doc_id", "base", "candidates"])


SPANS = "array<struct<kind:int,start:long,end:long>>"
SCANNED = f"doc_id long, base {SPANS}, candidates array<struct<kind:int,start:long,end:long,votes:int,features:array<int>>>"


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and how likely the
    candidates with each vote pattern are personal, by expectation-maximisation.

    Each labeler starts as if it had been right in 8 of 10 votes, so a small
    corpus changes little."""
    right, share = np.full(patterns.shape[1], 0.8), 0.3
    for _ in range(rounds):
        odds = np.log(share / (1 - share)) + patterns @ np.log(right / (1 - right))
        personal = 1 / (1 + np.exp(-odds))
        agreed = np.where(patterns > 0, personal[:, None], 1 - personal[:, None]) * (patterns != 0) * counts[:, None]
        right = np.clip((agreed.sum(0) + 8) / (((patterns != 0) * counts[:, None]).sum(0) + 10), 0.55, 0.99)
        share = (personal @ counts + 3) / (counts.sum() + 10)
    return right, personal


def train(scanned: DataFrame) -> np.ndarray:
    """Log odds of every feature bucket, and of being personal at all in the last place."""
    seen = scanned.select(F.inline("candidates")).select("votes", "features")
    counted = seen.groupBy("votes").count().toPandas().sort_values("votes")
    if counted.empty:
        return np.zeros(BUCKETS + 1)
    patterns = np.stack([counted["votes"].to_numpy() // 3 ** j % 3 - 1 for j in range(LABELERS)], 1)
    _, personal = reliabilities(patterns, counted["count"].to_numpy(float))
    chance = F.element_at(F.create_map(*[F.lit(x) for pair in zip(counted["votes"].tolist(), personal.tolist()) for x in pair]), F.col("votes"))
    sums = (seen.select(chance.alias("chance"), F.explode(F.concat("features", F.array(F.lit(BUCKETS)))).alias("feature"))
            .groupBy("feature").agg(F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no")).toPandas().set_index("feature")
            .reindex(range(BUCKETS + 1), fill_value=0.0))
    yes, no = sums["yes"].to_numpy() + 0.1, sums["no"].to_numpy() + 0.1
    odds = np.log(yes / no)
    odds[:-1] -= odds[-1]
    odds[:-1][(yes + no)[:-1] < 0.3] = 0
    return odds


def find_personal_data(docs: DataFrame, *, min_probability: float = 0.9) -> DataFrame:
    """Personal data in every row of ``docs`` (doc_id, text).

    Returns doc_id and spans, an array of kind, start and end (code points, end
    exclusive), ordered by kind as in KINDS and then by start. Matches of the exact
    patterns are always in it; candidates are if the classifier gives them
    ``min_probability``.

    Null and empty texts have no spans. Repeated rows give one result each, and
    count as often in training. An empty table gives no rows. Columns other than
    the two are not read.
    """
    scanned = store(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(_scan, SCANNED), "personal-data")
    odds = train(scanned)
    least = float(np.log(min_probability / (1 - min_probability)))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [[{k: c[k] for k in ("kind", "start", "end")} for c in row if odds[c["features"]].sum() + odds[-1] >= least]
                    for row in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(kept, batch.schema.field(1).type)], names=["doc_id", "base", "more"])

    decided = scanned.mapInArrow(decide, f"doc_id long, base {SPANS}, more {SPANS}")
    names = F.array(*map(F.lit, KINDS))
    return decided.select("doc_id", F.transform(F.array_sort(F.concat("base", "more")), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
