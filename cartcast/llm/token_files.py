"""Token ids of a corpus as binary files with near-minimal document indexes.

A file holds the ids of many documents one after another. Where each document
ends is stored in Elias-Fano form: the low bits of every end are packed at
fixed width, and the high bits are a bit vector with one set bit per document.
That takes about two bits more per document than the low bits alone, and a
select sample every 512 documents finds any boundary without decoding the rest.

Layout, little-endian: magic ``EFTOKENS``; unsigned 64-bit documents, ids, low
bit width, bytes per id; then the doc_ids (signed 64-bit), the low bits, the
high bits, the select samples and the ids, each padded to eight bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.tokenization import default_tokenizer, encoder

MAGIC = b"EFTOKENS"
SAMPLE = 512
IDS_PER_FILE = 4_000_000
MOST_TASKS = 10_000
FILE_ROW = "name string, n_documents long, n_ids long"


def _address(folder: str) -> str:
    """``folder`` as Arrow's file systems take it."""
    return folder if "://" in folder or folder.startswith("/") else folder.replace("file:", "", 1)


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


class Boundaries:
    """A rising sequence of ends in Elias-Fano form."""

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.width, self.low, self.high, self.samples = n, width, low, high, samples

    @classmethod
    def build(cls, ends: np.ndarray) -> "Boundaries":
        ends = np.asarray(ends, np.uint64)
        n, top = len(ends), int(ends[-1]) if len(ends) else 0
        width = max((top // n).bit_length() - 1, 0) if n else 0
        bits = (ends[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (ends >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, width, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::SAMPLE].astype("<u8"))

    def select(self, i: int) -> int:
        """The end of document ``i``, read from a sample on."""
        at = int(self.samples[i // SAMPLE])
        left = i % SAMPLE
        byte, skip = at // 8, at % 8
        while True:
            ones = np.flatnonzero(np.unpackbits(self.high[byte:byte + 128], bitorder="little")[skip:])
            if left < len(ones):
                place = byte * 8 + skip + int(ones[left])
                break
            left, byte, skip = left - len(ones), byte + 128, 0
        first = i * self.width
        bits = np.unpackbits(self.low[first // 8:(first + self.width) // 8 + 1], bitorder="little")
        low = bits[first % 8:first % 8 + self.width].astype(np.int64)
        return ((place - i) << self.width) + int(low @ (1 << np.arange(self.width)))

    def all(self) -> np.ndarray:
        """Every end, decoded at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        bits = np.unpackbits(self.low, bitorder="little")[:self.n * self.width].reshape(self.n, self.width)
        return ((ones - np.arange(self.n)) << self.width) + bits.astype(np.int64) @ (1 << np.arange(self.width))


def write_file(doc_ids: list[int | None], documents: list[np.ndarray]) -> bytes:
    """The bytes of one token file. Ids take two bytes when all of them fit; a
    missing doc_id is stored as the smallest 64-bit number."""
    ids = np.concatenate(documents) if documents else np.array([], "<u4")
    size = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    ends = Boundaries.build(np.cumsum([len(d) for d in documents]))
    head = np.array([len(documents), len(ids), ends.width, size], "<u8").tobytes()
    names = np.array([-1 << 63 if d is None else d for d in doc_ids], "<i8")
    parts = names, ends.low, ends.high, ends.samples, ids.astype(f"<u{size}")
    lengths = np.array([p.nbytes for p in parts], "<u8").tobytes()
    return MAGIC + head + lengths + b"".join(_padded(p.tobytes()) for p in parts)


class TokenFile:
    """Reads a token file: its doc_ids, and any document by position."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token file")
        n, self.n_ids, width, size, *lengths = np.frombuffer(data, "<u8", 9, 8).tolist()
        at, parts = 80, []
        for length, kind in zip(lengths, ("<i8", "u1", "u1", "<u8", f"<u{size}")):
            parts.append(np.frombuffer(data, kind, length // np.dtype(kind).itemsize, at))
            at += length + -length % 8
        self.doc_ids, low, high, samples, self.ids = parts
        self.ends = Boundaries(n, width, low, high, samples)

    def document(self, i: int) -> np.ndarray:
        return self.ids[self.ends.select(i - 1) if i else 0:self.ends.select(i)]


def write_token_files(docs: DataFrame, folder: str, *, tokenizer: str | None = None,
                      ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Write ``docs`` (doc_id, text) as token files in ascending doc_id order.

    ``folder`` is a new folder that all executors share, as a path or an address
    that Arrow's file systems know. Returns a row per file, written when this
    function returns: name (names sort in document order), n_documents, n_ids.

    A null text is empty, so its end id is all it holds. Rows without doc_id
    come first, and rows with one doc_id follow each other. A repeated task
    writes under new names; only the files of the returned list count.
    """
    path = tokenizer or default_tokenizer()
    target = _address(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(f"{target}/tokens")
        fs.create_dir(root, recursive=True)
        part, attempt, number = TaskContext.get().partitionId(), uuid.uuid4().hex, 0
        doc_ids, documents, held = [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"{part:08d}-{number:08d}-{attempt}.tokens"
            with fs.open_output_stream(f"{root}/{name}") as out:
                out.write(write_file(doc_ids, documents))
            return pa.RecordBatch.from_pydict({"name": [name], "n_documents": [len(doc_ids)], "n_ids": [held]})

        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = batch.slice(at, 64)
                for doc_id, ids in zip(rows.column(0).to_pylist(), encoder(path).encode(rows.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    documents.append(ids.astype("<u2") if ids.max() < 1 << 16 else ids)
                    held += len(ids)
                if held >= ids_per_file:
                    yield flush()
                    doc_ids, documents, held, number = [], [], 0, number + 1
        if documents:
            yield flush()

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, FILE_ROW).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files: doc_id, start (ids of all
    documents before it) and ids (unsigned 32-bit, little-endian). Each task
    opens its files one after another."""
    files = spark.read.parquet(f"{folder}/files")
    target = _address(folder)
    # One row per few million ids, so the list is short enough for one place.
    starts, at = [], 0
    for row in files.orderBy("name").select("name", "n_ids").collect():
        starts.append((row.name, at))
        at += row.n_ids
    tasks = min(max(len(starts), 1), MOST_TASKS)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = pafs.FileSystem.from_uri(f"{target}/tokens")
        for name, first in ((n, f) for b in batches for n, f in zip(*(c.to_pylist() for c in b.columns))):
            with fs.open_input_file(f"{root}/{name}") as stored:
                file = TokenFile(stored.read())
            ends = file.ends.all()
            begins = np.concatenate([[0], ends[:-1]])
            for at in range(0, len(ends), 256):
                docs = range(at, min(at + 256, len(ends)))
                yield pa.RecordBatch.from_arrays([
                    pa.array([None if file.doc_ids[i] == -1 << 63 else int(file.doc_ids[i]) for i in docs], pa.int64()),
                    pa.array([first + int(begins[i]) for i in docs], pa.int64()),
                    pa.array([file.ids[begins[i]:ends[i]].astype("<u4").tobytes() for i in docs], pa.binary())],
                    names=["doc_id", "start", "ids"])

    listed = spark.createDataFrame(starts, "name string, first long").repartition(tasks)
    return listed.mapInArrow(decode, "doc_id long, start long, ids binary")
