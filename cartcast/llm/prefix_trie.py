"""The prefix trie of conversations, from vertical bitmaps.

A node stands for a sequence of first turns. An index names, for every place
and turn there, the conversations that have it, as a bitset. The children of a
node are what is left when its own bitset is intersected with the bitsets of
the next place; the size of a bitset counts the conversations.

Conversations are cut into shards: a range of ids times a stretch of places, so
neither a first turn that most conversations share nor one endless conversation
fills a task. Every shard walks its part of the trie depth first. A node is
known in all shards by the combined hashes of its turns, and its parts are
added up there.

What lies below a node is counted without visiting it again. Let each node
belong to its smallest conversation. A conversation then owns its path from some
depth on and repeats a smaller one's before that, so sums over the members of a
node give the leaves and the repeated text of its whole subtree.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartcast.llm.workspace import store

NODES = ("node binary, parent binary, depth long, before long, chars long, conv_id long, n_convs long, "
         "from_id long, ends array<long>")
SUMS = "node binary, leaves long, repeated long"


def number_turns(conversations: DataFrame, *, slot_turns: int = 1024) -> DataFrame:
    """Add ``place``, 1 for the first turn of each conversation, to rows of
    conv_id, turn, role and text. Null turns come first; turns with equal
    numbers follow the hashes of what they say.

    Rows are ordered within slots of ``slot_turns`` turn numbers, and the sizes of the slots
    before them are added, so a long conversation is spread over many tasks.
    """
    slot = F.floor(F.col("turn") / slot_turns)
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("slot"))
    before = (conversations.groupBy("conv_id", slot.alias("slot")).agg(F.count("*").alias("n"))
              .select("conv_id", "slot", (F.sum("n").over(in_order) - F.col("n")).alias("before")).where("before > 0"))
    said = F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    own = F.row_number().over(Window.partitionBy("conv_id", "slot").orderBy(F.asc_nulls_first("turn"), "said"))
    numbered = conversations.withColumns({"slot": slot, "said": said}).withColumn("own", own).alias("t")
    same = (F.col("t.conv_id") == F.col("b.conv_id")) & F.col("t.slot").eqNullSafe(F.col("b.slot"))
    return numbered.join(before.alias("b"), same, "left").select(
        "t.conv_id", "turn", "role", "text", (F.col("own") + F.coalesce("before", F.lit(0))).alias("place"))


def _steps(turns: DataFrame, conversations: DataFrame, places: int) -> DataFrame:
    """Every turn as two hashes of its place and content, and a row without
    hashes for each stretch of a conversation that begins behind other turns."""
    content = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    place = F.col("place").cast("bigint")
    steps = turns.select(
        "conv_id", place.alias("place"), F.floor((place - 1) / places).alias("stretch"),
        F.xxhash64(place, *content).alias("high"), F.xxhash64(*content, place, F.lit(1)).alias("low"),
        F.length(content[1]).cast("bigint").alias("chars"), F.lit(False).alias("begins"))
    steps = store(steps, "trie-turns")
    sums = steps.groupBy("conv_id", "stretch").agg(
        F.count("*").alias("n"), F.bit_xor("high").alias("high"), F.bit_xor("low").alias("low"), F.sum("chars").alias("chars"))
    so_far = Window.partitionBy("conv_id").orderBy("stretch")
    # A full stretch is followed by another, be it one without turns.
    later = sums.select("conv_id", "n", (F.col("stretch") + 1).alias("stretch"), F.bit_xor("high").over(so_far).alias("high"),
                        F.bit_xor("low").over(so_far).alias("low"), F.sum("chars").over(so_far).alias("chars")).where(F.col("n") == places)
    first = conversations.select("conv_id").distinct().select(
        "conv_id", F.lit(0).alias("stretch"), *[F.lit(0).cast("bigint").alias(c) for c in ("high", "low", "chars")])
    begins = first.unionByName(later.drop("n")).select(
        "conv_id", (F.col("stretch") * places).cast("bigint").alias("place"), "stretch", "high", "low", "chars", F.lit(True).alias("begins"))
    return store(steps.unionByName(begins), "trie-steps")


class Shard:
    """The bitsets of one shard, whose conversations have up to ``places`` turns
    in it. Bit i stands for the i-th smallest conversation."""

    def __init__(self, rows: pd.DataFrame, places: int):
        self.places = places
        rows = rows.sort_values(["conv_id", "place"], kind="stable")
        self.ids = rows["conv_id"].drop_duplicates().tolist()
        at = {c: i for i, c in enumerate(self.ids)}
        self.posting: dict[int, int] = defaultdict(int)       # place and turn -> conversations
        self.begins: dict[tuple[int, int, int], int] = defaultdict(int)
        self.path: list[list[tuple[int, int]]] = [[] for _ in self.ids]
        for conv_id, place, high, low, chars, begins in zip(*(rows[c].tolist() for c in ("conv_id", "place", "high", "low", "chars", "begins"))):
            i, key = at[conv_id], (high & (1 << 64) - 1) << 64 | (low & (1 << 64) - 1)
            if begins:
                self.begins[key, place, chars] |= 1 << i
            else:
                self.posting[key] |= 1 << i
                self.path[i].append((key, chars))

    def members(self, bits: int) -> Iterator[int]:
        while bits:
            least = bits & -bits
            yield least.bit_length() - 1
            bits ^= least

    def walk(self) -> Iterator[tuple[int, int | None, int, int, int, int, list[int]]]:
        """Every node, depth first: name, parent, depth, characters before its
        last turn, characters of that, members and those that end here."""
        for (name, depth, chars), begin in self.begins.items():
            stack = [(name, None, depth, chars, 0, begin, 0)]
            while stack:
                name, parent, depth, before, chars, bits, read = stack.pop()
                ends, left = [], bits
                while left:
                    first = (left & -left).bit_length() - 1
                    if read == len(self.path[first]):
                        left ^= 1 << first
                        if read < self.places:
                            ends.append(first)
                        continue
                    key, size = self.path[first][read]
                    child = left & self.posting[key]
                    left ^= child
                    stack.append((name ^ key, name, depth + 1, before + chars, size, child, read + 1))
                yield name, parent, depth, before, chars, bits, ends


def _local_nodes(rows: pd.DataFrame, places: int) -> pd.DataFrame:
    shard, out = Shard(rows, places), []
    for name, parent, depth, before, chars, bits, ends in shard.walk():
        # Where a later stretch begins, the one before it has counted the members.
        again = parent is None and depth > 0
        out.append((name.to_bytes(16), None if parent is None else parent.to_bytes(16), depth, None if again else before, chars,
                    shard.ids[(bits & -bits).bit_length() - 1], 0 if again else bits.bit_count(), shard.ids[0], [shard.ids[i] for i in ends]))
    return pd.DataFrame(out, columns=[c.split()[0] for c in NODES.split(", ")]).astype({"before": "Int64"})


def _local_sums(rows: pd.DataFrame, places: int) -> pd.DataFrame:
    shard = Shard(rows, places)
    weights = rows.drop_duplicates("conv_id").sort_values("conv_id")
    leaf, repeated = weights["leaf"].tolist(), weights["repeated"].tolist()
    out = []
    for name, parent, depth, _, _, bits, _ in shard.walk():
        if parent is not None or depth == 0:
            members = list(shard.members(bits))
            out.append((name.to_bytes(16), sum(leaf[i] for i in members), sum(repeated[i] for i in members)))
    return pd.DataFrame(out, columns=[c.split()[0] for c in SUMS.split(", ")])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids that end at each node, read in order and never held."""
    node, digest, done = None, None, []
    for batch in batches:
        for name, ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            text = ",".join(map(str, ends)).encode()
            if name == node:
                digest.update(b"," + text)
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = name, hashlib.sha256(text)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
            done = []
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, *, id_bits: int = 8, places: int = 256) -> DataFrame:
    """One row per distinct sequence of first turns.

    ``turns`` holds conv_id, place (1, 2, ... without gaps, as ``number_turns``
    gives), role and text; ``conversations`` (conv_id) names conversations that
    may have no turns and so belong to the root alone. A shard holds a range of
    2 ** ``id_bits`` ids and ``places`` turns of each.

    Returns conv_id (smallest conversation that starts so), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (nodes below or here
    without children), saved_tokens (characters that storing the subtree's turns
    once saves) and ends_sha256 (of the ids of the conversations that end here,
    ascending and joined by commas).

    A null role or text is empty. Rows without conv_id are left out. Equal
    conversations share all their nodes. Without conversations there is no row.
    """
    turns = turns.where("conv_id IS NOT NULL")
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(
        conversations.where("conv_id IS NOT NULL").select("conv_id"))
    steps = _steps(turns, named, places)
    shard = [F.shiftright("conv_id", id_bits), F.col("stretch")]
    parts = store(steps.groupBy(*shard).applyInPandas(lambda rows: _local_nodes(rows, places), NODES), "trie-parts")

    nodes = parts.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.max("before").alias("before"),
        F.max("chars").alias("chars"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    nodes = store(nodes, "trie-nodes")
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = store(nodes.join(children, "node", "left").na.fill(0, ["n_children"]), "trie-counted-nodes")

    owned = nodes.groupBy("conv_id").agg(F.min("before").alias("own_from"), F.count_if(F.col("n_children") == 0).alias("leaf"))
    length = steps.groupBy("conv_id").agg(F.sum(F.when(~F.col("begins"), F.col("chars")).otherwise(0)).alias("length"))
    weights = store(length.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("own_from", "length").alias("repeated")), "trie-weights")
    sums = (steps.join(weights, "conv_id").groupBy(*shard).applyInPandas(lambda rows: _local_sums(rows, places), SUMS)
            .groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("repeated").alias("repeated")))

    ends = (parts.where(F.size("ends") > 0).select("node", "from_id", "ends").repartition("node")
            .sortWithinPartitions("node", "from_id").select("node", "ends").mapInArrow(_hash_ends, "node binary, ends_sha256 string"))
    own = weights.select("conv_id", F.col("repeated").alias("own"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # All members but the owner repeat their text from the node's last turn on.
    saved = F.col("repeated") - F.col("own") - (F.col("n_convs") - 1) * F.col("before")
    return (nodes.join(sums, "node").join(ends, "node", "left").join(own, "conv_id").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
