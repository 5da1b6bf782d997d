"""Finds passages of test items in a corpus, also where words were exchanged.

Spaced seeds: a mask over a window of words names the places that count. Two
windows with equal words there get the same hash whatever stands at the other
places. Every window of the corpus is looked up among the hashes of the test
items; a hit fixes how text and item lie against each other, and the words
around it decide.

The test items are taken in blocks of bounded size, one pass over the corpus
per block, so neither the items nor the corpus must fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.shingles import WordHashes

WORD = re.compile(r"\w+")
# In thirteen words, three may be exchanged anywhere and one mask still fits between them.
MASKS = ((0, 1, 2, 4), (0, 2, 3, 6))
# Items too short for those: of four to seven words, one may be exchanged anywhere but among four.
SHORT_MASK, SHORT_ITEM = (0, 1), 7
BLOCK_WORDS = 2_000_000
FOUND = "doc_id long, item_id long, doc_start long, item_start long, length long, matched long"


_hashes = WordHashes()


def folded_words(text: str | None) -> np.ndarray:
    """Hashes of the runs of letters, digits and underscores, in lower case."""
    return np.fromiter(map(_hashes.__getitem__, WORD.findall((text or "").lower())), np.uint64)


def seed_hashes(words: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of every window of ``words`` at the places that ``mask`` names."""
    n = max(len(words) - mask[-1], 0)
    out = np.full(n, len(mask), np.uint64)
    for place in mask:
        out = (out ^ words[place:place + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class ItemBlock:
    """Word hashes of some test items, and their seeds in sorted order."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.ids = np.array([i for i, _ in items], np.int64)
        self.starts = np.cumsum([0] + [len(w) for _, w in items])
        self.words = np.concatenate([w for _, w in items]) if items else np.array([], np.uint64)
        self.seeds = []
        short = [4 <= len(w) <= SHORT_ITEM for _, w in items]
        for mask in (*MASKS, SHORT_MASK) if any(short) else MASKS:
            seeds = [seed_hashes(w if mask != SHORT_MASK or s else w[:0], mask) for s, (_, w) in zip(short, items)]
            places = [start + np.arange(len(x)) for start, x in zip(self.starts, seeds)]
            seeds = np.concatenate(seeds) if seeds else np.array([], np.uint64)
            order = np.argsort(seeds, kind="stable")
            places = np.concatenate(places)[order] if len(seeds) else np.array([], np.int64)
            seeds = seeds[order]
            marked = np.zeros(1 << 24, bool)  # says at once for most windows that no item has them
            marked[seeds >> np.uint64(40)] = True
            self.seeds.append((mask, seeds, places, np.packbits(marked)))

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item, shift) of all seeds shared with ``words``; shift is
        the place in the text minus the place in the item."""
        found = []
        for mask, seeds, places, marked in self.seeds:
            own = seed_hashes(words, mask)
            top = own >> np.uint64(40)
            at = np.flatnonzero(marked[top >> np.uint64(3)] >> (np.uint64(7) - (top & np.uint64(7))).astype(np.uint8) & 1)
            first = np.searchsorted(seeds, own[at], "left")
            count = np.searchsorted(seeds, own[at], "right") - first
            if count.any():
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                place = places[np.repeat(first, count) + within]
                item = np.searchsorted(self.starts, place, "right") - 1
                found.append(np.stack([item, np.repeat(at, count) - (place - self.starts[item])], 1))
        return np.unique(np.concatenate(found), axis=0) if found else np.empty((0, 2), np.int64)


def best_overlap(same: np.ndarray, similarity: float) -> tuple[int, int]:
    """Start and length of the longest stretch of ``same`` that begins and ends
    with a match and in which at least ``similarity`` of the words match."""
    gain = np.concatenate([[0.0], np.cumsum(same - similarity)])
    # A stretch (a, b) qualifies when gain does not fall from a to b: the
    # first a with a gain that low is the smallest record of the running minimum.
    lows = np.minimum.accumulate(gain)
    first = len(gain) - np.searchsorted(lows[::-1], gain + 1e-9, "right")
    length = np.arange(len(gain)) - first
    end = int(np.argmax(length))
    if length[end] <= 0:
        return 0, 0
    inside = np.flatnonzero(same[first[end]:end])
    return int(first[end] + inside[0]), int(inside[-1] - inside[0] + 1)


def overlaps(words: np.ndarray, block: ItemBlock, min_words: int, similarity: float) -> list[tuple[int, ...]]:
    """The longest overlap of a text with each item of the block it shares one
    with: item_id, place in the text, place in the item, length, equal words."""
    best: dict[int, tuple[int, ...]] = {}
    for item, shift in block.hits(words).tolist():
        start, end = block.starts[item], block.starts[item + 1]
        skip = max(-shift, 0)
        theirs = block.words[start + skip:end]
        ours = words[shift + skip:shift + skip + len(theirs)]
        same = ours == theirs[:len(ours)]
        at, length = best_overlap(same, similarity)
        whole = len(same) == end - start < min_words and same.sum() >= similarity * len(same) - 1e-9
        if (length >= min_words or whole) and length > best.get(item, (0,) * 5)[3]:
            best[item] = (int(block.ids[item]), shift + skip + at, skip + at, length, int(same[at:at + length].sum()))
    return list(best.values())


def item_blocks(items: DataFrame, block_words: int) -> Iterator[ItemBlock]:
    """The test items in blocks of about ``block_words`` words, streamed to the
    driver one partition at a time."""
    held, size = [], 0
    for row in items.where("item_id IS NOT NULL").select("item_id", "text").toLocalIterator():
        words = folded_words(row.text)
        held.append((row.item_id, words))
        size += len(words)
        if size >= block_words:
            yield ItemBlock(held)
            held, size = [], 0
    if held:
        yield ItemBlock(held)


def find_overlaps(docs: DataFrame, items: DataFrame, *, min_words: int = 13, similarity: float = 0.8,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """Passages of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Words are runs of letters, digits and underscores in lower case, so case
    and punctuation don't matter. A passage counts when at least ``min_words``
    words in a row overlap, or the whole item if it is shorter, and at least
    ``similarity`` of them are equal. Returns one row per document and item
    with the longest overlap: doc_id, item_id, doc_start, item_start, length
    and matched, in words.

    Null and empty texts overlap with nothing, nor do items of under
    four words. Repeated documents or items each give their own rows. Without
    documents or items the result is empty.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    parts = []
    for block in item_blocks(items, block_words):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc_id.as_py(), *found) for doc_id, text in zip(batch.column(0), batch.column(1))
                        for found in overlaps(folded_words(text.as_py()), shared.value, min_words, similarity)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                     names=[f.split()[0] for f in FOUND.split(", ")])

        parts.append(texts.mapInArrow(search, FOUND))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], FOUND)


def without_overlaps(docs: DataFrame, items: DataFrame, *, min_words: int = 13, similarity: float = 0.8,
                     block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``, by the rules of
    ``find_overlaps``, with all their columns."""
    for block in item_blocks(items, block_words):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = [not overlaps(folded_words(text.as_py()), shared.value, min_words, similarity)
                         for text in batch.column("text")]
                yield batch.filter(pa.array(clean, pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
