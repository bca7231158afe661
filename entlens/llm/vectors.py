"""Near copies among embedding vectors: all pairs within a distance, by metric partitioning.

Pivots divide the unit vectors of a label into cells.  A vector can only reach
a cell if it is nearly as close to that cell's pivot as to its own: by the
triangle inequality the two distances differ by twice the range at most.  It
is copied to those cells, and every cell is then joined alone.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entlens.llm.components import connected_components
from entlens.session import checkpoint_root

#: A cell is divided into about so many at a time.
BRANCHES = 64


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors from equally long lists."""
    flat = pa.concat_arrays(c.flatten() for c in column.chunks) if isinstance(column, pa.ChunkedArray) else column.flatten()
    m = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return m / np.linalg.norm(m, axis=1)[:, None]


def _lowest(match: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the two sides of a match table: the smallest id that each member reaches inside it."""
    top = np.iinfo(np.int64).max
    while True:
        new_rows = np.minimum(rows, np.where(match, columns[None, :], top).min(axis=1, initial=top))
        new_columns = np.minimum(columns, np.where(match, new_rows[:, None], top).min(axis=0, initial=top))
        if (new_rows == rows).all() and (new_columns == columns).all():
            return rows, columns
        rows, columns = new_rows, new_columns


def _divided(dealt: DataFrame, reach: float, cell_size: int) -> DataFrame:
    """Cells of more than ``cell_size`` rows divided among pivots from their midst; the others as they are.

    A row is at home in the new cell of its nearest pivot, and visits those in
    which a partner within ``reach`` can be at home.
    """
    cell = ["space", "cell"]
    large = dealt.groupBy(*cell).agg(F.count("*").alias("n")).filter(F.col("n") > cell_size).withColumn("tiles", F.ceil(F.col("n") / cell_size).cast("int"))
    sized = dealt.join(large, cell, "left")
    rest = sized.filter("tiles is not null")
    parts = F.least("tiles", F.lit(BRANCHES))
    some = rest.filter("home").filter(F.pmod(F.xxhash64("id", "cell"), F.col("n")) < parts).select(*cell, "tiles", "id", "vector")
    one = rest.filter("home").groupBy(*cell, "tiles").agg(F.min(F.struct("id", "vector")).alias("first")).select(*cell, "tiles", "first.*")
    pivots = some.union(one).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    pivots = pivots.toDF("in_space", "in_cell", "tiles", "pivot_id", "pivot", "in_tile")
    rows = rest.withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")).select(*dealt.columns, "tile")

    def divided(members: pa.Table, pivots: pa.Table) -> pa.Table:
        if not len(members) or not len(pivots):
            return members.slice(0, 0).drop_columns("tile")
        pivots = pivots.sort_by("pivot_id")
        far = np.sqrt(np.maximum(2 - 2 * _matrix(members["vector"]) @ _matrix(pivots["pivot"]).T, 0))
        nearest = far.argmin(axis=1)
        who, where = np.nonzero(far - far.min(axis=1)[:, None] <= 2 * reach)
        out = members.take(pa.array(who)).drop_columns("tile")
        home = out["home"].to_numpy() & (nearest[who] == where)
        path = members["cell"][0].as_py()
        out = out.set_column(1, "cell", pa.array([f"{path}/{c}" for c in where.tolist()], pa.string()))
        return out.set_column(2, "home", pa.array(home))

    split = rows.groupBy(*cell, "tile").cogroup(pivots.groupBy("in_space", "in_cell", "in_tile")).applyInArrow(divided, dealt.schema)
    return sized.filter("tiles is null").select(*dealt.columns).union(split)


def near_vectors(vectors: DataFrame, cosine: float = 0.98, cell_size: int = 4000, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``cosine``, and their groups.

    Returns (``id_col``, n_links, component_id, kept) for every row: the number
    of other vectors linked directly, the smallest id reachable by links, and
    whether that is the row itself.  Vectors that are null, empty or zero, or
    that hold null or non-finite values, and rows without a label, link with
    nothing; so do vectors of different length.  Ids must be unique.

    Other columns are ignored.

    Equal vectors are one member with a count.  Labels with more than
    ``cell_size`` members are divided level by level, and a cell is joined in
    tiles of about that many, so neither a large label nor a dense cell meets
    in one task.  Pivots travel only to the members that they divide.
    """
    checkpoint_root(vectors.sparkSession)
    reach = math.sqrt(2 - 2 * cosine) + 1e-9
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.filter(F.col("label").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    members = usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).select("id", F.struct("label", F.size("vector").alias("size")).alias("space"), "vector", "copies").checkpoint()

    dealt = members.select("space", F.lit("").alias("cell"), F.lit(True).alias("home"), "id", "copies", "vector")
    largest = members.groupBy("space").count().agg(F.max("count")).first()[0] or 0
    while largest > cell_size:
        dealt = _divided(dealt, reach, cell_size).checkpoint()
        largest /= BRANCHES

    # A vector alone in its cell has no partner.
    tiles = dealt.groupBy("space", "cell").agg(F.count("*").alias("n")).filter("n > 1").select("space", "cell", F.ceil(F.col("n") / cell_size).cast("int").alias("tiles"))
    tiled = dealt.join(tiles, ["space", "cell"]).withColumn("tile", F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    homes = tiled.filter("home").withColumn("other", every).select("space", "cell", F.col("tile").alias("row"), F.col("other").alias("col"), F.lit(True).alias("home"), "id", "copies", "vector")
    visits = tiled.withColumn("other", every).select("space", "cell", F.col("other").alias("row"), F.col("tile").alias("col"), F.lit(False).alias("home"), "id", "copies", "vector")

    def joined(table: pa.Table) -> pa.Table:
        side = table["home"].to_numpy()
        ids, copies, x = table["id"].to_numpy(), table["copies"].to_numpy(), _matrix(table["vector"])
        match = x[~side] @ x[side].T >= cosine
        match &= ids[~side][:, None] != ids[side][None, :]
        low_visit, low_home = _lowest(match, ids[~side], ids[side])
        links = match @ copies[side]
        return pa.table({"id": np.r_[ids[~side], ids[side]], "links": np.r_[links, np.zeros(side.sum(), dtype=np.int64)], "low": np.r_[low_visit, low_home]}).filter(pa.array(np.r_[links > 0, low_home < ids[side]]))

    found = homes.union(visits).groupBy("space", "cell", "row", "col").applyInArrow(joined, "id long, links long, low long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("low").alias("b")))
    judged = members.join(links, "id", "left").join(groups, "id", "left").select("space", "vector", F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.coalesce("component", "id"))
    judged = judged.toDF("space", "vector", "n_links", "component_id").select("space.label", "vector", "n_links", "component_id")
    # Unusable rows must not meet a null or a NaN in the join.
    known = usable.join(judged, ["label", "vector"]).select("id", "n_links", "component_id")
    out = rows.select("id").join(known, "id", "left").select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col("id") == F.col("component_id")).withColumnRenamed("id", id_col)

