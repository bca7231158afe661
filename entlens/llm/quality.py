"""Quality rules for texts: plain limits, and an isolation forest over what they measure.

The forest separates rows by random splits.  Texts unlike most others are cut
off after a few splits, so a short path marks an anomaly.  How short it must be
is calibrated on labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entlens.llm.words import WordReader, Words, window_starts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MORE = ("n_upper", "n_distinct")
WINDOW = 8
_SPACE = " \t\n\v\f\r"


def _flags(chars: str) -> np.ndarray:
    flags = np.zeros(256, dtype=bool)
    flags[list(chars.encode())] = True
    return flags


SYMBOLS, UPPER = _flags("#*$%&|<>"), _flags("ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _sums(flags: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    sums = np.r_[0, np.cumsum(flags, dtype=np.int64)]
    return sums[cuts[1:]] - sums[cuts[:-1]]


def _repeats(reader: WordReader, words: Words) -> np.ndarray:
    """Per text: words in windows of WINDOW words that it holds more than once."""
    at, owner = window_starts(words, WINDOW)
    hashes = reader.window_hashes(words, at, WINDOW)
    order = np.argsort(hashes)
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    same = (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    starts = np.zeros(len(words.hash) + WINDOW, dtype=np.int64)
    starts[at[order[1:][same]]] = 1
    starts[at[order[:-1][same]]] = 1
    seen = np.r_[0, np.cumsum(starts)]
    n = len(words.hash)
    covered = seen[1 : n + 1] > seen[np.maximum(np.arange(n) - WINDOW + 1, 0)]
    return _sums(covered, words.first)


def _distinct(words: Words) -> np.ndarray:
    owner = np.repeat(np.arange(len(words)), words.counts)
    order = np.argsort(words.hash)
    order = order[np.argsort(owner[order].astype(np.int32), kind="stable")]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (words.hash[order][1:] != words.hash[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    return np.bincount(owner[order][new], minlength=len(words))


def measure(reader: WordReader, words: Words, texts: list[str | None]) -> dict[str, np.ndarray]:
    """COUNTS and MORE of a group of texts."""
    data, cuts = words.data, words.text_start
    lines = [[line for line in (t or "").split("\n") if line.strip(_SPACE)] for t in texts]
    return {
        "n_words": words.counts,
        "word_chars": _sums(((data & 0xC0) != 0x80) & ~reader.space[data], cuts),
        "n_symbols": _sums(SYMBOLS[data], cuts),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], dtype=np.int64),
        "n_repeat_words": _repeats(reader, words),
        "n_upper": _sums(UPPER[data], cuts),
        "n_distinct": _distinct(words),
    }


def fails_limits(m: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 20 words, or more than 30 % of them in repeated windows."""
    return (m["n_words"] < 20) | (100 * m["n_repeat_words"] > 30 * m["n_words"])


def statistics(m: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: symbols a word, word length, capitals, and variety of words.

    None of them grows with the length of a text.  Repeats are left to the plain limits.
    """
    words, chars = np.maximum(m["n_words"], 1), np.maximum(m["word_chars"], 1)
    variety = np.log(np.maximum(m["n_distinct"], 1)) / np.log(words + 1)
    return np.column_stack([m["n_symbols"] / words, chars / words, m["n_upper"] / chars, variety])


@dataclass
class IsolationForest:
    """Random trees as arrays: a node's split, its children, and the path length at a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int
    usual: float
    threshold: float = np.inf

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; high for rows that few splits isolate."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for tree in range(len(self.feature)):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = self.child[tree][node, (x[rows, self.feature[tree][node]] >= self.cut[tree][node]).astype(np.int64)]
            total += self.path[tree][node]
        return 2.0 ** (-total / len(self.feature) / self.usual)


def _average_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a binary tree of n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(x: np.ndarray, trees: int = 500, sample: int = 24, seed: int = 7) -> IsolationForest:
    """A forest of the rows ``x``; each tree splits a random sample until rows are alone or the depth is used up.

    Small samples hold few anomalies, which then do not hide each other.
    """
    rng = np.random.default_rng(seed)
    sample = min(sample, len(x))
    depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
    size = 2 ** (depth + 1)
    feature, cut = np.zeros((trees, size), dtype=np.int64), np.full((trees, size), np.inf)
    child, path = np.zeros((trees, size, 2), dtype=np.int64), np.zeros((trees, size))
    for t in range(trees):
        todo, made = [(0, x[rng.choice(len(x), sample, replace=False)], 0)], 1
        while todo:
            node, rows, level = todo.pop()
            low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(x.shape[1]),) * 2
            usable = np.flatnonzero(high > low)
            if level == depth or not len(usable):
                child[t, node], path[t, node] = node, level + _average_path(len(rows))
                continue
            f = rng.choice(usable)
            feature[t, node], cut[t, node] = f, rng.uniform(low[f], high[f])
            right = rows[:, f] >= cut[t, node]
            for side in (0, 1):
                child[t, node, side] = made
                todo.append((made, rows[right == bool(side)], level + 1))
                made += 1
    return IsolationForest(feature, cut, child, path, depth, max(_average_path(sample), 1.0))


def calibrate(scores: np.ndarray, good: np.ndarray, most_lost: float) -> float:
    """A threshold that rejects a share ``most_lost`` of the good rows at most.

    If nearly all bad rows score higher than that asks for, it moves a quarter of the way to them.
    """
    if good.all() or not good.any():
        return np.inf
    least = np.nextafter(np.quantile(scores[good], 1 - most_lost, method="higher"), np.inf)
    return float(max(least, (3 * least + np.quantile(scores[~good], 0.01)) / 4))


def _measured(docs: DataFrame, id_col: str, text_col: str, forest: IsolationForest | None) -> DataFrame:
    names = [*COUNTS, *(() if forest else MORE)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = WordReader()
        for batch in batches:
            at = 0
            for words in reader.groups(batch.column(1)):
                part = batch.slice(at, len(words))
                at += len(words)
                m = measure(reader, words, part.column(1).to_pylist())
                columns = [part.column(0), *(pa.array(m[c].astype(np.int64)) for c in names)]
                if forest:
                    failed, score = fails_limits(m), forest.scores(statistics(m))
                    columns += [pa.array(failed), pa.array(~failed & (score < forest.threshold)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["id", *names, *(["base_failed", "kept", "anomaly"] if forest else [])])

    more = ", base_failed boolean, kept boolean, anomaly double" if forest else ""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(rows, "id long, " + ", ".join(f"{c} long" for c in names) + more)


def fit_quality_forest(docs: DataFrame, labels: DataFrame, rows: int = 4000, most_lost: float = 0.003, id_col: str = "doc_id", text_col: str = "text") -> IsolationForest:
    """Grow the forest on one half of the labelled texts and set its threshold on the other.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad).  At most ``rows``
    labelled texts are used, those whose id has the smallest hash.  Without
    good or without bad texts among them nothing is rejected.
    """
    picked = labels.filter("quality in (0, 1)").select(id_col, "quality").dropDuplicates([id_col]).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    known = {r[0]: r[1] for r in picked.collect()}
    texts = docs.join(F.broadcast(picked.select(id_col)), id_col, "left_semi")
    found = _measured(texts, id_col, text_col, None).orderBy("id").toPandas()
    m = {c: found[c].to_numpy() for c in (*COUNTS, *MORE)}
    judged = ~fails_limits(m)
    x, good = statistics(m)[judged], found["id"].map(known).to_numpy()[judged] == 1
    half = np.arange(len(x)) % 2 == 0
    forest = grow_forest(x[half] if half.any() else np.zeros((1, x.shape[1])))
    if len(x) > 1:
        forest.threshold = calibrate(forest.scores(x[~half]), good[~half], most_lost)
    return forest


def rate_quality(docs: DataFrame, forest: IsolationForest, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and verdict for every whole text.

    Returns (``id_col``, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, anomaly).  base_failed tells that a
    plain limit is broken; the forest judges the rest.  A null or empty text
    has no words and fails.  Other columns are ignored.
    """
    return _measured(docs, id_col, text_col, forest).withColumnRenamed("id", id_col)
