"""The prefix trie against one built turn by turn, on conversations made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from cartcast.llm import prefix_trie

COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def by_hand(conversations):
    """conversations: {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = set()
    for node, own in members.items():
        below, leaves, saved = [node], 0, 0
        while below:
            x = below.pop()
            below += children[x]
            leaves += not children[x]
            saved += (len(members[x]) - 1) * (len(x[-1][1]) if x else 0)
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def found(trie):
    rows = trie.select(*COLUMNS).collect()
    assert len(rows) == len({tuple(r) for r in rows})
    return {tuple(r) for r in rows}


@pytest.mark.parametrize("id_bits,places", [(8, 256), (2, 3)])
def test_every_node_has_its_members_and_sums(spark, id_bits, places):
    rng = random.Random(places)
    turn = lambda d: (("user", "assistant")[d % 2], rng.choice(["", "yes", "no", "a longer turn 🙂"]))
    conversations = {c: [turn(d) for d in range(rng.choice([1, 2, 3, 6, 9]))] for c in range(60)}
    conversations |= {c: [("user", "copy")] * 6 for c in range(100, 130)} | {500: [("user", "copy")] * 40}
    rows = [(c, None if d == 0 else 3 * d, role or None, text or None, "x") for c, turns in conversations.items() for d, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)
    turns = prefix_trie.number_turns(frame.drop("place"), slot_turns=4)
    assert found(prefix_trie.prefix_trie(turns, id_bits=id_bits, places=places)) == by_hand(conversations)


def test_turnless_empty_and_repeated_rows(spark):
    rows = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (2, 0, "user", "hi"), (None, 0, "user", "lost")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    others = spark.createDataFrame([(7,), (1,), (None,)], "conv_id long")
    hi = ("user", "hi")
    assert found(prefix_trie.prefix_trie(prefix_trie.number_turns(frame), others)) == by_hand({1: [hi, hi], 2: [hi], 7: []})
    assert prefix_trie.prefix_trie(prefix_trie.number_turns(frame.where("false"))).count() == 0
