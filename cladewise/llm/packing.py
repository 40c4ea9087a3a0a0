"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cladewise.llm.tokenizers import ByteEncoder
from cladewise.llm.words import whole_text

#: Tokens of unfinished documents that a task holds before it packs them.
POOL_TOKENS = 1 << 23
#: Tokens in one batch of results.
OUT_TOKENS = 1 << 20


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity.

    A node counts the windows below it, so the tightest window that still has room for a piece is
    found in a walk from the root to a leaf.
    """

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """The window with the least room of at least `length`, and that room."""
        node = length + self.leaves
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit(lengths: list[int], size: int) -> list[tuple[int, int]]:
    """The window and the offset in it for each piece, longest pieces placed first."""
    open_windows, placed, windows = OpenWindows(size), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = open_windows.take(lengths[i])
        if not found:
            found, windows = (windows, size), windows + 1
        window, room = found
        placed[i] = (window, size - room)
        if room > lengths[i]:
            open_windows.put(window, room - lengths[i])
    return placed


def pack(
    docs: DataFrame, vocabulary: bytes, size: int = 1024, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents, each followed by `end_id`, into sequences of at most `size` tokens.

    A document longer than a sequence is first cut into full windows, which need no packing. What
    is left of the documents in a partition is packed best-fit decreasing: the longest piece first,
    each into the fullest sequence with room for it. Nothing is shuffled, and no sequence crosses a
    partition. `vocabulary` is the content of a `tokenizers` JSON file.

    A null or empty text is one piece that holds only `end_id`. Rows with a null or repeated id are
    documents like any other. An empty table gives no rows. Other columns are not kept.

    Returns a row per piece: the id, `start` (its document's tokens before it), `length`,
    `token_ids` (little-endian unsigned 32-bit integers), `doc_tokens`, `sequence_id` and `offset`.
    """
    id_type = docs.schema[id_col].dataType
    schema = T.StructType([T.StructField("id", id_type)] + [T.StructField(n, T.LongType()) for n in ("start", "length")])
    schema = schema.add("token_ids", T.BinaryType())
    for name in ("doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, T.LongType())

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids_type = ByteEncoder(vocabulary), None  # held by this task alone, then freed
        sequence = TaskContext.get().partitionId() << 40
        out: list[tuple] = []
        pool: list[tuple] = []
        held = made = 0

        def batch(rows: list[tuple]) -> pa.RecordBatch:
            types = [ids_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], schema.names)

        def packed() -> Iterator[tuple]:
            for (doc, start, ids, total), (window, offset) in zip(pool, best_fit([len(p[2]) for p in pool], size), strict=True):
                yield doc, start, len(ids), ids.tobytes(), total, sequence + window, offset

        def emptied() -> Iterator[pa.RecordBatch]:
            nonlocal sequence, held
            rows = list(packed())
            for i in range(0, len(rows), 2048):
                yield batch(rows[i : i + 2048])
            sequence += len({r[5] for r in rows})
            pool.clear()
            held = 0

        for read in batches:
            ids_type = read.column(0).type
            for doc, text in zip(read.column(0), read.column(1), strict=True):
                doc, ids = doc.as_py(), np.append(encoder.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                full = len(ids) - len(ids) % size
                for start in range(0, full, size):
                    out.append((doc, start, size, ids[start : start + size].tobytes(), len(ids), sequence, 0))
                    sequence, made = sequence + 1, made + size
                    if made >= OUT_TOKENS:
                        yield batch(out)
                        out, made = [], 0
                if full < len(ids):
                    pool.append((doc, full, ids[full:].copy(), len(ids)))
                    held += len(ids) - full
                if held >= POOL_TOKENS:
                    yield from emptied()
        if ids_type is not None:
            yield batch(out)
            yield from emptied()

    return docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text")).mapInArrow(pieces, schema).withColumnRenamed("id", id_col)
