"""Find the keys that occur more than once among the long key arrays of many rows.

Exploding every key to a row of its own would shuffle a row header with each
8-byte key.  Here each Arrow batch is cut into one packed row per partition of
the key space; Spark deals those rows out, and each task sorts the keys of its
own part.  A key that a batch holds several times is settled inside the batch
and travels once, so a key shared by a third of all rows stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entlens.llm.words import mix

#: Owner of a packed key whose owners have already been told.
_SETTLED = np.iinfo(np.int64).min

_PACKED = "part int, keys binary, owners binary, places binary"
_SCHEMA = pa.schema([("part", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary()), ("places", pa.binary())])


def _dealt(parts: np.ndarray, partitions: int, keys: np.ndarray, owners: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """One packed row per part; by owner inside, since equal owners side by side compress well.

    ``places`` is empty where the keys themselves are the places.
    """
    order = np.lexsort((owners, parts))
    cuts = np.searchsorted(parts[order], np.arange(partitions + 1))
    rows = []
    for part in np.flatnonzero(np.diff(cuts)):
        own = order[cuts[part] : cuts[part + 1]]
        rows.append({"part": int(part), "keys": keys[own].tobytes() if len(keys) else b"", "owners": owners[own].tobytes(), "places": places[own].tobytes() if len(places) else b""})
    return pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


def _unpacked(batches: Iterator[pa.RecordBatch], told: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, owners and places of the packed rows without keys (told) or of those with keys."""
    columns: tuple[list, list, list] = ([], [], [])
    for batch in batches:
        for row in batch.to_pylist():
            if told != bool(row["keys"]):
                for column, name in zip(columns, ("keys", "owners", "places"), strict=True):
                    column.append(np.frombuffer(row[name] or row["keys"], np.int64))
    return tuple(np.concatenate([np.zeros(0, np.int64), *c]) for c in columns)


def _parts(values: np.ndarray, partitions: int) -> np.ndarray:
    """Parts of equal share for evenly spread 64-bit values."""
    return (((values.view(np.uint64) >> np.uint64(32)) * np.uint64(partitions)) >> np.uint64(32)).astype(np.int32)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """For sorted keys: which of them have an equal neighbour."""
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[1:] == keys[:-1]
    return same[1:] | same[:-1]


def repeated_keys(rows: DataFrame, partitions: int, hashed: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter) -> DataFrame:
    """Rows (id, places): the places whose keys occur at least twice in all rows.

    ``hashed`` turns the Arrow batches of ``rows`` into batches of keys, in the
    task that packs them.  These have ``id long``, ``keys array<long>`` and,
    where wanted, ``places array<long>`` of the same length, with keys that are
    hashes; a place is whatever tells the caller which key it was, and the key
    itself where there are no places.  Equal keys inside one row count as
    repeated too.
    Each id with a repeated key comes back once.  Null arrays count as empty.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashed(batches):
            placed = batch.num_columns > 2
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            keys = lists.flatten().to_numpy(zero_copy_only=False)
            places = batch.column(2).flatten().to_numpy(zero_copy_only=False) if placed else keys
            owners = np.repeat(ids, lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            order = np.argsort(keys)
            keys, owners, places = keys[order], owners[order], places[order]
            many = _repeated(keys)
            once = many.copy()
            once[1:] &= keys[1:] != keys[:-1]
            yield by_owner(owners[many], places[many])
            owners = np.where(once, _SETTLED, owners)
            left = ~many | once
            yield _dealt(_parts(keys[left], partitions), partitions, keys[left], owners[left], places[left] if placed else places[:0])

    def by_owner(owners: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
        return _dealt(_parts(mix(owners.astype(np.uint64)), partitions), partitions, owners[:0], owners, places)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows = []
        for batch in batches:
            told = pc.equal(pc.binary_length(batch.column(1)), 0)
            yield batch.filter(told)
            open_rows.append(batch.filter(pc.invert(told)))
        keys, owners, places = _unpacked(open_rows, told=False)
        order = np.argsort(keys)
        found = order[_repeated(keys[order])]
        found = found[owners[found] != _SETTLED]
        yield by_owner(owners[found], places[found])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, owners, places = _unpacked(batches, told=True)
        order = np.argsort(owners, kind="stable")
        owners, places = owners[order], places[order]
        first = np.ones(len(owners), dtype=bool)
        first[1:] = owners[1:] != owners[:-1]
        start = np.flatnonzero(first)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[start, len(owners)].astype(np.int32)), pa.array(places))
        for at in range(0, len(start), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(owners[start[at : at + 10_000]]), lists.slice(at, 10_000)], ["id", "places"])

    packed = rows.mapInArrow(pack, _PACKED)
    matched = packed.repartitionById(partitions, F.col("part")).mapInArrow(match, _PACKED)
    return matched.repartitionById(partitions, F.col("part")).mapInArrow(gather, "id long, places array<long>")
