"""Scores texts with an n-gram model that runs as a weighted automaton.

Every n-gram seen in training is a state. Reading a word follows the state's
arc for it; without such an arc a failure arc leads, for a price, to the state
with the first word forgotten. One pass from left to right carries the state
and adds up log-probabilities.

With c(x) occurrences of x in training, an arc weighs

    p(word | context) = (c(context word) + prior * p(word | shorter)) / (c(context) + prior)

and a failure arc prior / (c(context) + prior); a word alone has probability
(c(word) + 1) / (N + V + 1) for N training tokens, V of them distinct. The
probabilities of all words after a context add up to one.

The counts of the corpus never stand in one place. Texts are dealt into blocks
of bounded size; each block sends its distinct n-grams, as hashes in ranges, to
be added up over all blocks, and gets back the totals that its own texts need.

Hashes have 16 bits more than the size of the corpus needs, so that at any size
fewer than one n-gram in 60,000 shares the hash of another. Sorted, they travel
as the differences between neighbours, in about half the space.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.shingles import word_hashes

BLOCK_BYTES = 8_000_000
START, END = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x5DEECE66D1234567)
_MIX = np.uint64(0x9E3779B97F4A7C15)
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
          "base_score double, score double")


def _pack(values: np.ndarray) -> bytes:
    """Compress 64-bit numbers, all first bytes together, then all second bytes
    and so on: the upper bytes of small numbers take next to no space."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return _pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data), dtype=np.uint64)


class Grams:
    """The n-grams of a block of texts.

    Texts are laid end to end, each behind start marks that serve as context
    but aren't tokens. ``keys`` are the distinct n-grams of all orders, as hashes of ``bits`` bits, sorted;
    ``at[k]`` gives the place among them of the k+1 words that end at a token.
    """

    def __init__(self, texts, order: int, bits: int):
        texts = [np.append(word_hashes(t), END) for t in texts]
        lengths = np.array([len(t) for t in texts])
        pad = np.full(max(order - 1, 1), START)
        stream = np.concatenate([part for t in texts for part in (pad, t)])
        self.first = np.cumsum(lengths + len(pad)) - lengths
        self.last = self.first + lengths
        used = stream != START
        used[self.first - 1] = True  # the context of the first token
        gram, grams = stream.copy(), []
        for k in range(order):
            if k:
                gram *= _MIX
                gram[k:] ^= stream[:-k]
                gram ^= gram >> np.uint64(29)
            # The lowest bit tells tokens from start marks and longer n-grams.
            grams.append((gram >> np.uint64(64 - bits) & ~np.uint64(1)) | ((stream != START) & (k == 0)).astype(np.uint64))
        places = np.flatnonzero(used)
        self.keys, inverse = np.unique(np.concatenate([g[places] for g in grams]), return_inverse=True)
        self.at = np.zeros((order, len(stream)), np.int64)
        self.at[:, places] = inverse.reshape(order, -1)

    def counts(self, training: np.ndarray) -> np.ndarray:
        """Occurrences of each key in the texts that ``training`` marks."""
        counted = np.zeros(self.at.shape[1], bool)
        for first, last in zip(self.first[training], self.last[training]):
            counted[first - 1:last] = True
        return np.bincount(self.at[:, counted].ravel(), minlength=len(self.keys))


def walk(arcs: list[list[float]], failures: list[list[float]], seen: list[list[bool]], first: int, last: int) -> float:
    """Read the tokens ``first`` to ``last`` and return their log10 probability.

    Per order and token: the weight of the arc, the price of failing, and
    whether the arc exists.
    """
    total, top = 0.0, len(arcs) - 1
    state = top  # words of context that the state remembers
    for i in range(first, last):
        while state and not seen[state][i]:
            total += failures[state][i]
            state -= 1
        total += arcs[state][i]
        state = min(state + seen[state][i], top)
    return total


def score_block(docs: pd.DataFrame, totals: pd.DataFrame, order: int, prior: float, bits: int) -> pd.DataFrame:
    """Build the part of the automaton that the texts of a block can reach, and
    run it over them."""
    grams = Grams(docs["text"], order, bits)
    totals = totals.sort_values("part")
    n, distinct = int(totals["n_tokens"].sum()), int(totals["n_words"].sum())
    count = np.concatenate([_unpack(t) for t in totals["totals"]]).astype(np.int64)[grams.at]
    known = count > 0
    probability = (count[0] + 1) / (n + distinct + 1)
    base = np.log10(probability)
    arcs, failures = [base.tolist()], [[]]
    for k in range(1, order):
        context = np.append(0, count[k - 1][:-1])
        probability = (count[k] + prior * probability) / (context + prior)
        arcs.append(np.log10(probability).tolist())
        failures.append(np.log10(prior / (context + prior)).tolist())
    seen = known.tolist()
    spans = list(zip(grams.first.tolist(), grams.last.tolist()))
    return pd.DataFrame({
        "doc_id": docs["doc_id"], "held_out": docs["held_out"], "n_tokens": grams.last - grams.first,
        "n_known": [int(known[0][a:b].sum()) for a, b in spans], "train_tokens": n,
        "base_score": [float(base[a:b].sum()) for a, b in spans],
        "score": [walk(arcs, failures, seen, a, b) for a, b in spans]})


def score_texts(docs: DataFrame, *, order: int = 3, prior: float = 2000.0, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, held_out) with a model of the
    rows that are not held out.

    Tokens are words, A to Z lower-cased, and an end per text. Returns per row
    doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens
    (all tokens of training), base_score (log10 probability by single words)
    and score (by the automaton of up to ``order`` words).

    A null or empty text is its end alone. Null marks count as not held out.
    Repeated rows are counted and scored like any others. With nothing to learn
    from, every word is unknown. An empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("held_out", F.lit(False)).alias("held_out"))
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks, bits = size // block_bytes + 1, min(size.bit_length() + 16, 64)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        grams = Grams(rows["text"], order, bits)
        counts = grams.counts(~rows["held_out"].to_numpy(bool))
        ends = np.searchsorted(grams.keys, np.array([(i << bits) // blocks for i in range(1, blocks)], np.uint64))
        return pd.DataFrame({"part": np.arange(blocks), "block": rows["block"].iloc[0],
                             "keys": list(map(_pack_sorted, np.split(grams.keys, ends))),
                             "counts": list(map(_pack, np.split(counts, ends)))})

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [_unpack_sorted(k) for k in rows["keys"]]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([_unpack(c) for c in rows["counts"]])
        totals = np.zeros(len(distinct), np.int64)
        np.add.at(totals, place, counts.astype(np.int64))
        words = totals[(distinct & np.uint64(1)).astype(bool)]
        own = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "totals": list(map(_pack, own)),
                             "n_words": int((words > 0).sum()), "n_tokens": int(words.sum())})

    sent = dealt.groupBy("block").applyInPandas(send, "part long, block long, keys binary, counts binary")
    totals = sent.groupBy("part").applyInPandas(add_up, "block long, part long, totals binary, n_words long, n_tokens long")
    return dealt.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        lambda texts, counts: score_block(texts, counts, order, prior, bits), SCORED)
