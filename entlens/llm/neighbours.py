"""Approximate nearest neighbours by learned partitions.

A sample's neighbour graph is cut into partitions of about equal size, so that
neighbours mostly lie together.  A small classifier learns which partition a
vector belongs to.  It places every vector of the index in its most probable
partition and sends every query to several; the vectors found there are
compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from entlens.session import checkpoint_root

#: Vectors on which partitions and classifier are fitted, at most.
SAMPLE = 8000

#: Share of true neighbours that held-out vectors of the sample must find.
RECALL = 0.96


def _padded(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists as rows of a matrix, with zeros after shorter ones."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1)[:, None]
    return x / np.linalg.norm(x, axis=1)[:, None]


def _closest(x: np.ndarray, among: np.ndarray, k: int, same: bool = False) -> np.ndarray:
    """The k closest rows of ``among`` to each row of ``x``; with ``same``, both are one set and a row is not its own."""
    out = []
    for at in range(0, len(x), 1000):
        near = x[at : at + 1000] @ among.T
        if same:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = -2
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def partition_graph(near: np.ndarray, start: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.1) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size that hold most of its edges.

    Each round, every node moves to the part where most of its neighbours are,
    the most decided first, or to the next best one once that part is full.
    """
    a, b = np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()
    a, b = np.r_[a, b], np.r_[b, a]
    part = start
    for _ in range(rounds):
        votes = np.bincount(a * parts + part[b], minlength=len(near) * parts).reshape(-1, parts)
        wishes = np.argsort(-votes, axis=1, kind="stable").tolist()
        room, moved = [int(np.ceil(slack * len(near) / parts))] * parts, part.copy()
        for node in np.argsort(-votes.max(axis=1), kind="stable").tolist():
            moved[node] = next(p for p in wishes[node] if room[p])
            room[moved[node]] -= 1
        if (moved == part).all():
            break
        part = moved
    return part


@dataclass
class Router:
    """A linear classifier from unit vectors to partitions, and how many of them a query visits."""

    weights: np.ndarray
    visits: int

    def order(self, x: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        return np.argsort(-(x @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def _fit_classifier(x: np.ndarray, part: np.ndarray, parts: int, rng: np.random.Generator, epochs: int = 25) -> np.ndarray:
    """Weights of a softmax regression, with the constant in the last row."""
    x = np.c_[x, np.ones(len(x))]
    weights = np.zeros((x.shape[1], parts))
    mean, square, step = np.zeros_like(weights), np.zeros_like(weights), 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 512)):
            odds = x[rows] @ weights
            odds = np.exp(odds - odds.max(axis=1)[:, None])
            odds /= odds.sum(axis=1)[:, None]
            odds[np.arange(len(rows)), part[rows]] -= 1
            slope, step = x[rows].T @ odds / len(rows), step + 1
            mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
            weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def fit_router(x: np.ndarray, parts: int = 32, k: int = 5, recall: float = RECALL, seed: int = 0) -> Router:
    """Learn partitions from a sample of unit vectors.

    A tenth of the sample is held out: queries visit as many partitions as
    those vectors need to find the share ``recall`` of their true neighbours
    in the rest.  A sample too small for several partitions gives one.
    """
    rng = np.random.default_rng(seed)
    x = x[rng.permutation(len(x))]
    asked, known = x[: len(x) // 10], x[len(x) // 10 :]
    parts = min(parts, len(known) // 30)
    if parts < 2:
        return Router(np.zeros((x.shape[1] + 1, 1)), 1)
    part = partition_graph(_closest(known, known, 10, same=True), (known @ known[:parts].T).argmax(axis=1), parts)
    router = Router(_fit_classifier(known, part, parts, rng), parts)
    home = router.order(known)[:, 0]
    turn = np.argsort(router.order(asked), axis=1)
    visit = np.sort(np.take_along_axis(turn, home[_closest(asked, known, k)], axis=1), axis=None)
    router.visits = int(visit[int(np.ceil(recall * len(visit))) - 1]) + 1
    return router


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, parts: int = 32, cell_size: int = 4000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query, the ``k`` vectors found with the largest cosine, without those of the query's own id.

    Both tables hold ``id_col`` and ``vector_col``.  Returns (query_id, rank,
    ``id_col``, score), nearest first from rank 1, ties by the smaller id; score
    is the cosine in double precision.  Rows whose id or vector is null, and
    vectors that are empty, zero or hold null or non-finite values, take no
    part.  A shorter vector counts as one with zeros at its end.  A repeated
    row is one more candidate.  Other columns are ignored.

    Every vector is in the index.  The model is fitted on SAMPLE of them, those
    whose id has the smallest hash.  Cells of a partition hold about
    ``cell_size`` vectors and as many queries, so no task holds more.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.filter(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))

    index, asked = usable(vectors), usable(queries)
    width = index.union(asked).agg(F.max(F.size("vector"))).first()[0] or 1
    sample = index.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    router = fit_router(_unit(_padded(sample["vector"], width)) if len(sample) else np.zeros((0, width)), parts, k)
    parts = router.weights.shape[1]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                home = router.order(_unit(_padded(batch.column(1), width)))[:, 0]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32))], ["id", "vector", "part"])

    homes = index.mapInArrow(placed, "id long, vector array<double>, part int").checkpoint()
    sizes = np.zeros(parts, dtype=np.int64)
    for part, n in homes.groupBy("part").count().collect():
        sizes[part] = n

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                order = router.order(_unit(_padded(batch.column(1), width)))
                # Beyond the usual visits only until there are k vectors besides the query itself.
                before = np.cumsum(sizes[order], axis=1) - sizes[order]
                who, turn = np.nonzero((np.arange(parts) < router.visits) | (before <= k))
                yield pa.RecordBatch.from_arrays([*batch.take(pa.array(who)).columns, pa.array(order[who, turn].astype(np.int32))], ["id", "vector", "part"])

    visits = asked.mapInArrow(routed, "id long, vector array<double>, part int").checkpoint()

    # Rows and columns of cells in every partition; the table has a row for each partition.
    shape = spark.createDataFrame([(p, max(1, -(-int(n) // cell_size))) for p, n in enumerate(sizes)], "part int, columns int")
    lines = visits.groupBy("part").agg(F.ceil(F.count("*") / cell_size).cast("int").alias("lines"))
    shape = F.broadcast(shape.join(lines, "part"))
    left = visits.join(shape, "part").select("part", F.pmod(F.xxhash64("id"), "lines").cast("int").alias("line"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), "id", "vector")
    right = homes.join(shape, "part").select("part", F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("line"), F.pmod(F.xxhash64("id"), "columns").cast("int").alias("column"), "id", "vector")
    cell = ["part", "line", "column"]
    nothing = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]).empty_table()

    def compared(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        """The best candidates of each query in a cell, of which either side may be empty."""
        if not len(queries) or not len(candidates):
            return nothing
        q, c = _padded(queries["vector"], width), _padded(candidates["vector"], width)
        asker, ids = queries["id"].to_numpy(), candidates["id"].to_numpy()
        length_q, length_c = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
        out: tuple[list, list, list] = ([], [], [])
        for at in range(0, len(q), 500):
            near = (q[at : at + 500] @ c.T) / length_q[at : at + 500, None] / length_c
            near[asker[at : at + 500, None] == ids] = -np.inf
            worst = np.partition(near, -min(k, len(c)), axis=1)[:, -min(k, len(c))]
            for i, row in enumerate(near):
                # The product rounds equal vectors differently, so near ties are computed again, all in one way.
                some = np.flatnonzero((row >= worst[i] - 1e-9) & (row > -np.inf))
                score = np.einsum("ij,j->i", c[some], q[at + i]) / (length_q[at + i] * length_c[some])
                best = np.lexsort((ids[some], -score))[:k]
                for column, values in zip(out, (np.full(len(best), asker[at + i]), ids[some][best], score[best]), strict=True):
                    column.append(values)
        return pa.table([pa.array(np.concatenate(c)) for c in out], ["query_id", "id", "score"])

    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(compared, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("id").asc())
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
