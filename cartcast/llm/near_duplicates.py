"""Near-duplicate documents by a Hamming join over MinHash signatures.

A signature has 72 values of 12 bits; two documents differ in a share of them
that tells how different their shingle sets are. The signature is split into
12 chunks of 6 values. If two signatures differ in at most 23 values, some
chunk differs in at most one (otherwise there would be 24), so each chunk is
looked up six times, each time without one of its values: every pair within
that distance meets under a common key. A pair at similarity 0.8 or more stays
within the distance with a probability above 0.99, and beyond it most pairs
still share a chunk.

No step lists the pairs of a group. Documents with equal sets count as one.
Every other document is compared with the smallest one under each of its keys,
on full shingle sets; only those that differ too much from it are compared
with the rest of that group, block by block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.components import connected_components
from cartcast.llm.shingles import MinHash, shingle_set
from cartcast.llm.workspace import store

CHUNKS, CHUNK, BITS = 12, 6, 12
BLOCK = 500
FILTER_BITS = 1 << 26
SIGNED = "doc_id long, n_shingles long, content binary, keys array<long>"
_minhash = MinHash(CHUNKS * CHUNK, BITS)


def lookup_keys(signatures: np.ndarray) -> np.ndarray:
    """For each signature the keys of all its chunks, each chunk once without
    each of its values."""
    chunks = signatures.reshape(-1, CHUNKS, CHUNK).astype(np.uint64)
    keys = []
    for left_out in range(CHUNK):
        key = np.broadcast_to(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK) + np.uint64(left_out), chunks.shape[:2])
        for value in range(CHUNK):
            if value != left_out:
                key = (key ^ chunks[:, :, value]) * np.uint64(0x9E3779B97F4A7C15)
                key = key ^ (key >> np.uint64(32))
        keys.append(key)
    return np.concatenate(keys, axis=1).astype(np.int64)


def _sign(size: int):
    def sign(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                sets = [shingle_set(text.as_py(), size) for text in part.column(1)]
                full = [s for s in sets if len(s)]
                keys = iter(lookup_keys(np.stack([_minhash(s) for s in full])) if full else ())
                yield pa.RecordBatch.from_arrays([
                    part.column(0), pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(keys) if len(s) else [] for s in sets], pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "content", "keys"])
    return sign


def common_counts(sets: list[np.ndarray], others: list[np.ndarray]):
    """For each of ``sets``, the sizes of its intersections with all ``others``."""
    values, places = np.unique(np.concatenate(others), return_inverse=True)
    starts = np.cumsum([0] + [len(s) for s in others[:-1]])
    for one in sets:
        at = np.searchsorted(values, one)
        at[at == len(values)] = 0
        marked = np.zeros(len(values), np.int64)
        marked[at[values[at] == one]] = 1
        yield np.add.reduceat(marked[places], starts)


def similar(common: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size + sizes - common)


def _compare_with_head(size: int, percent: int):
    """Per (head, block): whether each member is similar to the head, and
    whether it is near enough to be similar to something the head is similar to."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        is_head = rows["member"] == rows["head"]
        head = shingle_set(rows.loc[is_head, "text"].iloc[0], size)
        members = rows[~is_head]
        sets = [shingle_set(t, size) for t in members["text"]]
        if not sets:
            return pd.DataFrame({"head": [], "member": [], "linked": [], "near": []}).astype(
                {"head": "int64", "member": "int64", "linked": "bool", "near": "bool"})
        common, sizes = next(common_counts([head], sets)), np.array([len(s) for s in sets])
        # One minus this similarity is a metric, so a detour over the head is never shorter.
        return pd.DataFrame({"head": members["head"], "member": members["member"],
                             "linked": similar(common, len(head), sizes, percent),
                             "near": similar(common, len(head), sizes, 2 * percent - 100)})
    return compare


def _compare_blocks(size: int, percent: int):
    """Per pair of blocks: links from documents of one to those of the other, as
    few as connect what belongs together."""
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        left, right = rows[rows["searching"]], rows[~rows["searching"]]
        found = []
        if len(left) and len(right):
            sets, others = ([shingle_set(t, size) for t in side["text"]] for side in (left, right))
            sizes, names = np.array([len(s) for s in others]), right["member"].to_numpy()
            group = {name: name for name in [*left["member"], *names]}

            def root(name):
                while group[name] != name:
                    group[name] = name = group[group[name]]
                return name

            for name, one, common in zip(left["member"], sets, common_counts(sets, others)):
                for other in names[similar(common, len(one), sizes, percent)]:
                    a, b = root(name), root(other)
                    if a != b:
                        group[a] = b
                        found.append((name, other))
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")
    return compare


def _blocks(count) -> F.Column:
    return F.ceil(count / F.lit(BLOCK)).cast("int")


def similar_pairs(texts: DataFrame, candidates: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents among the groups of
    ``candidates`` (head, member), given their ``texts`` (member, text)."""
    block = F.pmod(F.xxhash64("member"), F.col("blocks")).cast("int")
    heads = candidates.groupBy("head").agg(_blocks(F.count("*")).alias("blocks"))
    dealt = candidates.join(heads, "head").select("head", "member", block.alias("block")).unionByName(
        heads.select("head", F.col("head").alias("member"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    first = store(dealt.join(texts, "member").groupBy("head", "block").applyInPandas(
        _compare_with_head(size, percent), "head long, member long, linked boolean, near boolean"), "compared-with-head")

    # What the head is not similar to may still be similar to other members.
    open_heads = first.groupBy("head").agg(
        F.count_if(~F.col("linked")).alias("apart"), F.count_if("linked").alias("linked_count"),
        F.bool_or(~F.col("linked") & F.col("near")).alias("any_near")).where("apart > 0")
    open_heads = open_heads.select("head", "any_near", _blocks(F.col("apart")).alias("left_blocks"), _blocks(
        F.col("apart") + F.when(F.col("any_near"), F.col("linked_count")).otherwise(0)).alias("right_blocks"))
    rest = store(first.join(open_heads, "head").where(~F.col("linked") | F.col("any_near")), "apart-from-head")
    own = lambda blocks: F.pmod(F.xxhash64("member"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    searching = rest.where(~F.col("linked")).select(
        "head", "member", F.lit(True).alias("searching"), own("left_blocks").alias("i"), every("right_blocks").alias("j"))
    searched = rest.select("head", "member", F.lit(False).alias("searching"), every("left_blocks").alias("i"), own("right_blocks").alias("j"))
    second = searching.unionByName(searched).join(texts, "member").groupBy("head", "i", "j").applyInPandas(
        _compare_blocks(size, percent), "a long, b long")
    return first.where("linked").select(F.col("head").alias("a"), F.col("member").alias("b")).unionByName(second)


def _possibly_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose member is among ``ids``, and few others, without moving any.

    Ids set bits in a bitmap of ``FILTER_BITS``, at most 8 MB for any number of
    ids, which every task gets. Rows that share a set bit by chance stay.
    """
    place = F.pmod(F.xxhash64("member"), F.lit(FILTER_BITS))
    bitmaps = ids.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place) == F.col("bucket")).where(is_set).select(*rows.columns)


def near_duplicates(docs: DataFrame, *, shingle_words: int = 5, min_similarity: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) that are nearly the same.

    Two documents are linked when the Jaccard similarity of their sets of
    ``shingle_words``-word shingles is at least ``min_similarity`` percent.
    Returns per row doc_id, n_shingles and component_id, the smallest doc_id
    that links reach.

    Texts that are null, empty or without words have no shingles and no links.
    Repeated rows give one result each and are copies of one another. Rows
    without doc_id are grouped with nothing and have a null component_id.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = store(docs.mapInArrow(_sign(shingle_words), SIGNED), "signatures")
    copies = store(signed.where("content IS NOT NULL AND doc_id IS NOT NULL")
                   .groupBy("content").agg(F.min("doc_id").alias("first_id")), "distinct-contents")
    keyed = signed.join(copies.select(F.col("first_id").alias("doc_id"), F.col("content")), ["doc_id", "content"])
    keyed = keyed.select(F.explode("keys").alias("key"), F.col("doc_id").alias("member"))
    shared = store(keyed.groupBy("key").agg(F.min("member").alias("head"), F.max("member").alias("last"))
                   .where("head < last").select("key", "head"), "shared-keys")
    candidates = store(keyed.join(shared, "key").where("member != head").select("head", "member").distinct(), "candidates")

    named = candidates.select(F.explode(F.array("head", "member")).alias("member")).distinct()
    texts = store(_possibly_among(docs.withColumnRenamed("doc_id", "member"), named).join(named, "member").dropDuplicates(["member"]), "candidate-texts")
    groups = connected_components(similar_pairs(texts, candidates, shingle_words, min_similarity))
    merged = store(copies.join(groups, F.col("first_id") == F.col("node"), "left")
                   .select("content", F.coalesce("component", "first_id").alias("group_id")), "content-groups")
    return signed.join(merged, "content", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("group_id", "doc_id")).alias("component_id"))
