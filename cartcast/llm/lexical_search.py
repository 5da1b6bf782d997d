"""Exact ranked search by words, with ball trees over sparse document vectors.

A document's score for a query is an inner product: the weights of the query's
terms times how much each term counts in the document. Each task reads documents
in groups and builds a ball tree over each group: a node knows the centroid of
its documents and the radius around it that holds them all, which bounds the
score of everything below. A query visits nodes in the order of their bounds and
stops when no bound reaches its worst result so far. Bounds are floating-point
numbers rounded up by more than their error; scores are exact integers.

Queries are taken in blocks of bounded size, with one pass over the documents for
each. Only terms of the block's queries are kept of a document, as no others
can add to a score.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.workspace import store

TREE_DOCS, LEAF_DOCS = 8192, 64
BLOCK_TERMS = 20_000
MEASURED = "doc_id long, n long, terms array<int>, counts array<int>"
FOUND = "query long, doc_id long, score long"

# Digits, letters (A to Z lower-cased) and everything beyond ASCII belong to terms.
_TERM_BYTES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, A to Z lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def _pieces(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of ``rows`` lie in a sparse matrix, and where each row
    begins among them. No row may be empty."""
    sizes = starts[rows + 1] - starts[rows]
    begins = np.cumsum(sizes) - sizes
    return np.repeat(starts[rows] - begins, sizes) + np.arange(sizes.sum()), begins


@dataclass
class Node:
    centroid: np.ndarray
    radius: float
    children: tuple[Node, ...] = ()
    ids: np.ndarray | None = None      # of a leaf: its documents, their terms and values
    terms: np.ndarray | None = None
    values: np.ndarray | None = None
    begins: np.ndarray | None = None


class BallTree:
    """A tree over documents given as a sparse matrix: document i has the entries
    ``starts[i]`` to ``starts[i + 1]`` of ``terms`` and ``values``, at least one."""

    def __init__(self, ids: np.ndarray, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int, leaf_docs: int):
        self.ids, self.starts, self.terms, self.values = ids, starts, terms, values
        self.n_terms, self.leaf_docs = n_terms, leaf_docs
        self.squares = np.add.reduceat(values.astype(float) ** 2, starts[:-1])
        self.root = self._node(np.arange(len(ids)))

    def _node(self, docs: np.ndarray) -> Node:
        at, begins = _pieces(self.starts, docs)
        terms, values, squares = self.terms[at], self.values[at], self.squares[docs]
        centroid = np.bincount(terms, values, self.n_terms) / len(docs)

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared distances to a point, never below the true ones."""
            size = (point ** 2).sum()
            return np.maximum(squares - 2 * np.add.reduceat(values * point[terms], begins) + size, 0) + 1e-10 * (squares + size)

        away = distances(centroid)
        node = Node(centroid, math.sqrt(away.max()) * (1 + 1e-9))
        if len(docs) <= self.leaf_docs:
            node.ids, node.terms, node.values, node.begins = self.ids[docs], terms, values, begins
            return node

        def point(i: int) -> np.ndarray:
            entries = slice(self.starts[docs[i]], self.starts[docs[i] + 1])
            return np.bincount(self.terms[entries], self.values[entries], self.n_terms)

        # Two documents far apart; each half of the others goes with the nearer one.
        from_first = distances(point(int(away.argmax())))
        order = np.argsort(from_first - distances(point(int(from_first.argmax()))), kind="stable")
        half = len(docs) // 2
        node.children = self._node(docs[order[:half]]), self._node(docs[order[half:]])
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Bring ``best``, a heap of up to ``k`` (score, -doc_id), up to date."""
        length = math.sqrt(float((weights.astype(float) ** 2).sum()))
        dense = np.zeros(self.n_terms, np.int64)
        dense[terms] = weights

        def bound(node: Node) -> float:
            return (float(node.centroid[terms] @ weights) + length * node.radius) * (1 + 1e-9)

        waiting, made = [(-bound(self.root), 0, self.root)], 0
        while waiting:
            reach, _, node = heapq.heappop(waiting)
            least = best[0][0] if len(best) == k else 1
            if -reach < least:
                return
            for child in node.children:
                made += 1
                heapq.heappush(waiting, (-bound(child), made, child))
            if node.ids is not None:
                scores = np.add.reduceat(node.values * dense[node.terms], node.begins)
                for i in np.flatnonzero(scores >= least).tolist():
                    found = int(scores[i]), -int(node.ids[i])
                    if len(best) < k:
                        heapq.heappush(best, found)
                    else:
                        heapq.heappushpop(best, found)


def _measure(vocabulary):
    """Number of terms of each document, and how often it has those of the vocabulary."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = vocabulary.value.get
        for batch in batches:
            sizes, starts, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = Counter(map(place, words))
                found.pop(None, None)
                sizes.append(len(words))
                terms += found.keys()
                counts += found.values()
                starts.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32())) for x in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])
    return measure


def term_values(counts: np.ndarray, sizes: np.ndarray, n_docs: int, all_terms: int) -> np.ndarray:
    """What a term adds to a score per unit of weight: it grows with its count
    and levels off, sooner in documents shorter than the average."""
    length = 75 + 25 * sizes * n_docs // all_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * length)


def _search(queries, n_docs: int, all_terms: int, n_terms: int, k: int, tree_docs: int, leaf_docs: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {query: [] for query, _, _ in queries.value}
        for batch in batches:
            for at in range(0, batch.num_rows, tree_docs):
                part = batch.slice(at, tree_docs)
                ids, sizes = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                terms, counts = (part.column(i).flatten().to_numpy() for i in (2, 3))
                starts = np.append(0, np.cumsum(part.column(2).value_lengths().to_numpy()))
                values = term_values(counts.astype(np.int64), np.repeat(sizes, np.diff(starts)), n_docs, all_terms)
                tree = BallTree(ids, starts, terms, values, n_terms, leaf_docs)
                for query, places, weights in queries.value:
                    tree.search(places, weights, best[query], k)
        rows = [(query, -doc, score) for query, found in best.items() for score, doc in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["query", "doc_id", "score"])
    return search


def _search_block(docs: DataFrame, block: dict[int, Counter], k: int, tree_docs: int, leaf_docs: int) -> DataFrame | None:
    """The best documents of every part of ``docs`` for the queries of a block."""
    context = docs.sparkSession.sparkContext
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in block.values() for t in terms}))}
    measured = store(docs.mapInArrow(_measure(context.broadcast(vocabulary)), MEASURED), "search-documents")
    n_docs, all_terms = measured.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not all_terms:
        return None
    holding = dict(measured.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().itertuples(index=False))
    weight = lambda place: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(place, 0) + 1)))
    queries = []
    for query, counted in block.items():
        places = np.array([vocabulary[t] for t in counted], np.int64)
        queries.append((query, places, np.array([weight(p) for p in places.tolist()], np.int64) * np.fromiter(counted.values(), np.int64)))
    return measured.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(
        _search(context.broadcast(queries), n_docs, all_terms, len(vocabulary), k, tree_docs, leaf_docs), FOUND)


def search(docs: DataFrame, items: DataFrame, *, k: int = 20, block_terms: int = BLOCK_TERMS,
           tree_docs: int = TREE_DOCS, leaf_docs: int = LEAF_DOCS) -> DataFrame:
    """The ``k`` documents that score highest for each item, best first.

    ``docs`` has doc_id and text, ``items`` item_id and text. A term that df of N
    documents hold weighs floor(1000 ln((2N + 2) / (2df + 1))), once for each time
    the item has it. Returns item_id, rank (from 1), doc_id and score; only scores
    above 0 count, and of equal scores the smaller doc_id comes first.

    A text that is null, empty or without terms matches nothing and doesn't count
    as a document. Repeated documents each take a rank. Items that repeat with
    their id and text count once; those without an id give no rows, nor do
    documents without one. Memory follows ``block_terms``, the number of terms
    in a block of items, and the terms of the longest item.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    items = items.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    items = store(items.select(F.monotonically_increasing_id().alias("query"), "item_id", "text"), "search-items")
    # A term has a byte at least, and another one between it and the next.
    size = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    blocks = int(size // block_terms) + 1
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).select("query", "text").toLocalIterator()
        counted = {row.query: terms for row in own if (terms := Counter(terms_of(row.text)))}
        if counted and (best := _search_block(docs, counted, k, tree_docs, leaf_docs)) is not None:
            found.append(best)
    if not found:
        return items.where("false").select("item_id", F.lit(0).alias("rank"), F.col("query").alias("doc_id"), F.col("query").alias("score"))
    ranked = reduce(DataFrame.unionAll, found).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    return ranked.join(items.drop("text"), "query").select("item_id", "rank", "doc_id", "score")
