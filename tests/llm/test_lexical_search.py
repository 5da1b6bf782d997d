"""Ranked search against a direct evaluation of its formula, on texts made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from cartcast.llm.lexical_search import search

rng = random.Random(3)
VOCABULARY = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4))) for _ in range(120)]
text = lambda n: " ".join(rng.choices(VOCABULARY, weights=range(1, 121), k=n))
TEXTS = [text(rng.choice([3, 20, 60, 200])) for _ in range(300)]
TEXTS += [TEXTS[0]] * 40 + [None, "", "  ...  ", "É é-Ab,ab\x00AB", text(9000)]
ITEMS = [text(12) for _ in range(15)] + [None, "", "!", "nowhere", "ab ab é AB", TEXTS[0]]


def terms(t):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", t or "")]


def by_hand(texts, items, k):
    counted = {i: Counter(terms(t)) for i, t in texts}
    sizes = {i: sum(c.values()) for i, c in counted.items()}
    n, total = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    holding = Counter(t for c in counted.values() for t in c)
    rows = set()
    for item, query in items:
        scores = []
        for doc, own in counted.items():
            m = 75 + 25 * sizes[doc] * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 12 * m)) for t in terms(query))
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)}
    return rows


@pytest.mark.parametrize("settings", [{}, {"k": 3, "block_terms": 40, "tree_docs": 50, "leaf_docs": 4}])
def test_results_are_the_exact_best(spark, settings):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, score int").repartition(4)
    items = spark.createDataFrame([(i, t, 1) for i, t in enumerate(ITEMS)] * 2, "item_id long, text string, rank int")
    found = [tuple(r) for r in search(docs, items, **settings).collect()]
    assert len(found) == len(set(found)) and set(found) == by_hand(list(enumerate(TEXTS)), list(enumerate(ITEMS)), settings.get("k", 20))


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (None, "b")], "item_id long, text string")
    assert [r[:3] for r in search(docs, items).collect()] == [(1, 1, 1)]
    assert search(docs.where("false"), items).count() == search(docs, items.where("false")).count() == search(docs.where("text IS NULL"), items).count() == 0
