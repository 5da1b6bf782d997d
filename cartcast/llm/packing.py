"""Packs tokenized documents into training sequences of a fixed length.

Each task packs its own rows as they stream by. It keeps a fixed number of
unfinished sequences, grouped by the tokens they still have room for; a bitset
with one bit per amount of room finds the fullest one that a document fits. A
sequence leaves when it is full, or as the fullest when too many are open, so
memory stays the same however many documents pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartcast.llm.tokenization import default_tokenizer, encoder

BATCH = 64
PLACED = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenSequences:
    """Best fit over at most ``limit`` unfinished sequences of ``size`` tokens."""

    def __init__(self, size: int, limit: int, first_id: int = 0):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.rooms = 0  # bit r is set while a sequence with room for r tokens is open
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = 0

    def _take(self, least: int) -> tuple[int, int]:
        """Remove the fullest open sequence with room for ``least``; (id, room)."""
        fitting = self.rooms >> least
        room = least + (fitting & -fitting).bit_length() - 1
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return sequence, room

    def place(self, length: int) -> tuple[int, int]:
        """Sequence id and offset for a piece of 1 to ``size`` tokens."""
        if self.rooms >> length:
            sequence, room = self._take(length)
        else:
            sequence, room = self.next_id, self.size
            self.next_id += 1
        left = room - length
        if left:
            if self.open == self.limit:
                self._take(1)
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.size - room


def pack_documents(docs: DataFrame, *, tokenizer: str | None = None, size: int = 1024,
                   open_sequences: int = 1024) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in sequences of ``size`` tokens.

    A document is its token ids and an end id. Only one that is longer than a
    sequence is cut: into full sequences, behind a first piece that takes the
    remainder. Returns a row per piece: doc_id, piece (from 0), start (tokens
    of the document before it), length, ids (unsigned 32-bit, little-endian),
    sequence_id and offset. The pieces of a sequence follow each other without
    gaps from offset 0.

    A null or empty text is its end id alone. Rows that repeat a doc_id, or
    lack one, are packed like any others. An empty table gives no rows.
    ``tokenizer`` is a vocabulary file present on every executor.
    """
    path = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 40)
        encode = encoder(path).encode
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    cuts = [0, *range((len(ids) - 1) % size + 1, len(ids) + 1, size)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        sequence, offset = bins.place(b - a)
                        rows.append((doc_id, piece, a, b - a, ids[a:b].tobytes(), sequence, offset))
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 names=[f.split()[0] for f in PLACED.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(pack, PLACED)
