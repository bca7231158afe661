"""Remove long word sequences that occur more than once anywhere in a corpus.

Two equal windows of W words also share every shorter window inside them.  A
difference cover D of a period v holds, for any two positions, a common shift
below v that moves both onto positions that are in D modulo v.  So it is
enough to hash the windows of W - v + 1 words that start on cover positions
(a quarter of all for W = 35): any repeated window shares such an anchor.
Anchors that occur once are dropped; around the others the match is extended
to whole windows, and those that occur again are removed.

The texts are shuffled once, by document id, and that exchange serves all
three passes.  No group of equal passages is ever gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.llm.keys import repeated_keys
from entlens.llm.words import WordReader, Words, window_starts

#: Periods and their difference covers: every difference modulo the period occurs between two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The largest period that leaves anchors of at least two fifths of the window."""
    period = max(v for v in COVERS if v == 1 or window - v + 1 >= 0.4 * window)
    return period, COVERS[period]


def _lists(ids: np.ndarray, counts: np.ndarray, keys: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.view(np.int64))) for x in (keys, places.astype(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(ids), *lists], ["id", "keys", "places"])


def _groups(reader: WordReader, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    at = 0
    for words in reader.groups(batch.column(1)):
        yield batch.slice(at, len(words)), words
        at += len(words)


def _places_by_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), counts)


def _covered(size: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` places lie in a range of ``length`` from one of the starts."""
    change = np.zeros(size + length + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + length, -1)
    return np.cumsum(change)[:size] > 0


def repeated_windows(texts: DataFrame, window: int, partitions: int) -> DataFrame:
    """Rows (id, places): word positions where windows start that occur more than once.

    ``texts`` has ``id long`` and ``text string``.  One row per id with any.
    """
    period, cover = cover_for(window)
    anchor = window - period + 1
    in_cover = np.isin(np.arange(period), cover)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for part, words in _groups(reader, batch):
                at, owner = window_starts(words, anchor)
                place = at - words.first[owner]
                keep = in_cover[place % period] & (words.counts[owner] >= window)
                at, owner, place = at[keep], owner[keep], place[keep]
                yield _lists(part.column(0).to_numpy(zero_copy_only=False), np.bincount(owner, minlength=len(words)), reader.window_hashes(words, at, anchor), place)

    def extended(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            for part, words in _groups(reader, batch):
                place, text = _places_by_text(part.column(2))
                if not len(place):
                    continue
                at, owner = window_starts(words, window)
                # A window can start up to period - 1 words before an anchor, but not in the text before.
                hit = np.zeros(len(words.hash), dtype=bool)
                hit[words.first[text] + place] = True
                seen = np.r_[0, np.cumsum(hit)]
                keep = seen[at + period] > seen[at]
                at, owner = at[keep], owner[keep]
                yield _lists(part.column(0).to_numpy(zero_copy_only=False), np.bincount(owner, minlength=len(words)), reader.window_hashes(words, at, window), at - words.first[owner])

    hits = repeated_keys(texts, partitions, anchors)
    near = texts.join(hits, "id", "left").select("id", "text", "places")
    return repeated_keys(near, partitions, extended)


def remove_repeats(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Texts without the words that lie in a window of ``window`` words found more than once.

    Words are runs of characters other than ASCII white space, taken as they
    are.  Windows are judged on the input: all copies go, also inside one text.

    Returns (``id_col``, n_words, n_removed, kept_text, kept_sha256) for every
    row.  A text that loses words keeps the others joined by one space, any
    other stays as it is; the digest is that of the joined words in both cases.  Null and empty texts have no words and keep
    an empty text.  Ids must be unique and not null.  Other columns are ignored.
    Windows are compared by 64-bit hashes.
    """
    spark: SparkSession = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).repartition(partitions, "id")
    found = repeated_windows(texts, window, partitions)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_py() or "").encode().split()
                n, left = len(words), words
                if places.is_valid:
                    gone = _covered(n, places.values.to_numpy(zero_copy_only=False), window)
                    left = [w for w, g in zip(words, gone.tolist(), strict=True) if not g]
                joined = b" ".join(left)
                rows.append((n, n - len(left), joined.decode() if len(left) < n else text.as_py() or "", hashlib.sha256(joined).hexdigest()))
            n_words, n_removed, kept_text, digest = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept_text, pa.string()), pa.array(digest, pa.string())],
                ["id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    out = texts.join(found, "id", "left").select("id", "text", "places").mapInArrow(kept, "id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
    return out.withColumnRenamed("id", id_col)
