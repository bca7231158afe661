"""Pack tokenized texts into sequences of a fixed capacity, with little room left over."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entlens.llm.tokens import text_groups, token_ids


class OpenBins:
    """Open bins by the room they have left, in a segment tree over all capacities.

    A node counts the bins below it, so the tightest bin that still takes a
    piece is found in as many steps as the tree is deep.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        self._add(room, 1)

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, number) of the fullest bin with room for ``size``."""
        node, count = size + self.leaves, self.count
        while not count[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.bins[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece; longest pieces first, each into the tightest bin that takes it."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    room, made = OpenBins(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = room.take(size)
        if found is None:
            found, made = (capacity, made), made + 1
        left, number = found
        bins[i], offsets[i] = number, capacity - left
        room.put(left - size, number)
    return bins, offsets


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, piece, start, length, token_ids): each text's ids and ``end_id``, cut only where they exceed ``capacity``."""
    with open(tokenizer_file, "rb") as f:
        data = f.read()
    end, step = np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(data)
        for batch in batches:
            for at, texts in text_groups(batch.column(1)):
                rows = [
                    (i, k // step, k // 4, len(part) // 4, part)
                    for i, ids in zip(batch.column(0).slice(at, len(texts)).to_pylist(), encode(texts), strict=True)
                    for k in range(0, len(ids) + 4, step)
                    for part in [(ids + end)[k : k + step]]
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)], ["id", "piece", "start", "length", "token_ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pieces, "id long, piece int, start long, length long, token_ids binary")


def pack_texts(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1, group_texts: int = 8000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most ``capacity`` tokens.

    Texts are tokenized by a file of the ``tokenizers`` library that drops
    white space; ``end_id`` ends each.  Only longer texts are cut.  A null or
    empty text is ``end_id`` alone.  Other columns are ignored.

    Returns a row per piece: (``id_col``, piece, start, length, token_ids,
    sequence_id, offset), with token_ids as little-endian unsigned 32-bit
    numbers.  Pieces of a sequence lie side by side from offset 0.

    Pieces are dealt out at random in groups of about ``group_texts`` texts and
    each group is packed alone: a group leaves one sequence or so unfilled, and
    its size, and so a task's memory, does not grow with the corpus.
    """
    groups = max(1, math.ceil(docs.count() / group_texts))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema)
        if not len(table):
            return
        # In one order, a repeated task gives the same sequences.
        table = table.sort_by([("part", "ascending"), ("id", "ascending"), ("piece", "ascending")])
        part, lengths = table["part"].to_numpy(), table["length"].to_numpy()
        bins, offsets = np.empty_like(lengths), np.empty_like(lengths)
        for p in np.unique(part):
            bins[part == p], offsets[part == p] = best_fit(lengths[part == p], capacity)
        sequence = part.astype(np.int64) * (1 << 32) + bins
        yield from table.drop_columns("part").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offsets)).to_batches(1000)

    schema = pa.schema([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()), ("part", pa.int32())])
    pieces = token_pieces(docs, tokenizer_file, capacity, end_id, id_col, text_col)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).cast("int")).repartitionById(groups, F.col("part"))
    out = dealt.mapInArrow(packed, "id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long")
    return out.withColumnRenamed("id", id_col)
