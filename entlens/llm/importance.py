"""Draw the texts of a corpus that look most like a target collection.

Both sides become counts of hashed word runs.  A text weighs as much as its
runs are commoner in the target than in the corpus; random noise from its id
then turns the order of weights into a draw without replacement in which each
text's chance follows its weight.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entlens.operators.consolidate import positions
from entlens.session import checkpoint_root

#: Texts are joined up to about so many bytes before the search for words; only a longer text goes alone.
BATCH_BYTES = 2_000_000

#: Stands between joined texts.  No byte of UTF-8 has this value.
SENTINEL = b"\xff"

#: ASCII digits and letters, all other characters beyond ASCII, or a sentinel.
WORD = re.compile(rb"[0-9a-z\x80-\xfe]+|\xff")


def _joined(column: pa.Array) -> Iterator[list[bytes]]:
    """Texts in order, as many at a time as BATCH_BYTES holds; null counts as empty."""
    texts, size = [], 0
    for text in column.cast(pa.large_binary()).fill_null(b""):
        text = text.as_py()
        if texts and size + len(text) > BATCH_BYTES:
            yield texts
            texts, size = [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield texts


def word_run_buckets(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and text of every run of 1 to ``longest`` words, and the number of words of each text.

    The texts are searched as one.  A run that holds a sentinel would reach
    from one text into the next and is left out.
    """
    words = WORD.findall(SENTINEL.join(texts).lower())
    breaks = np.array([i for i, w in enumerate(words) if w == SENTINEL], dtype=np.int64)
    spaced = [b" " + w for w in words] if longest > 1 else []
    hashes = list(map(zlib.crc32, words))
    found, owners = [], []
    for size in range(1, longest + 1):
        if size > 1:
            hashes = list(map(zlib.crc32, spaced[size - 1 :], hashes))
        at = np.arange(len(hashes))
        owner = np.searchsorted(breaks, at)
        whole = owner == np.searchsorted(breaks, at + size - 1, "right")
        found.append(np.array(hashes, dtype=np.int64)[whole] % buckets)
        owners.append(owner[whole])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owners[0], minlength=len(texts))


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many word runs of all texts (one column) fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for group in _joined(batch.column(0)):
                total += np.bincount(word_run_buckets(group, longest, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, smoothed by one."""
    of_corpus, of_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * of_corpus / ((s + 1) * of_target))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)])


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    min_words: int = 20,
    longest: int = 1,
    buckets: int = 10_000,
    seed: str = "2024",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` of the texts with ``min_words`` or more, by likeness to the texts of ``target``.

    Words are runs of ASCII digits and letters, lower-cased, and of characters
    beyond ASCII.  Returns (``id_col``, n_words, n_features, weight, score,
    rank) for every row; rank counts the drawn ones from 1 by score, ties by
    the smaller id, and is null for all others.  A null text is an empty one,
    with weight 0.  Rows that repeat an id each count; a null id draws its
    noise like any other.  An empty target makes every gain a matter of the
    corpus alone.  Other columns are ignored.

    Only the counts of ``buckets`` buckets reach the driver and the tasks.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), longest, buckets), bucket_counts(target.select(F.col(text_col).cast("string")), longest, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _joined(batch.column(1)):
                found, owner, words = word_run_buckets(group, longest, buckets)
                weight = np.zeros(len(group), dtype=np.int64)
                np.add.at(weight, owner, gains[found])
                features = np.bincount(owner, minlength=len(group))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(group)), *map(pa.array, (words, features, weight))], ["id", "n_words", "n_features", "weight"])
                at += len(group)

    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = texts.mapInArrow(weighed, "id long, n_words long, n_features long, weight long")
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))).withColumn("eligible", F.col("n_words") >= min_words).checkpoint()
    drawn = scored.filter("eligible").count() * percent // 100
    ranked = positions(scored, "eligible", [F.col("score").desc(), F.col("id").asc(), F.col("n_features").asc()], "place")
    rank = F.when(F.col("eligible") & (F.col("place") < drawn), F.col("place") + 1).cast("long")
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", rank.alias("rank"))
