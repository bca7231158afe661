"""Merkle trees over the rows of a table, with a proof for every row.

Each group of rows has a tree of its own, and the roots of all groups form one
more tree.  Only every second level is written.  The level between is computed
again from the one below it wherever a proof needs it, for 256 nodes at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entlens.operators.consolidate import positions
from entlens.session import checkpoint_root

#: Nodes that become one node of the next level.
RUN = 16

#: Nodes that become one node of the next written level.
BLOCK = RUN * RUN

_PATH = "array<struct<left: string, right: string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text, or a dash for null."""
    parts = []
    for column in columns:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def _combined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def _blocks(nodes: DataFrame, *more: str) -> DataFrame:
    """Rows (tree, block, members, low, high): BLOCK nodes each, their digests, and those of the level above.

    ``high`` is null where a single run is left, which only a first block can hold.
    """
    members = F.array_sort(F.collect_list(F.struct("at", "digest", *more)))
    blocks = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block")).agg(members.alias("members")).withColumn("low", F.col("members.digest"))
    runs = F.transform(F.sequence(F.lit(0), F.expr(f"cast((size(low) - 1) div {RUN} as int)")), lambda run: _combined(F.slice("low", run * RUN + 1, RUN)))
    return blocks.withColumn("high", F.when((F.col("block") > 0) | (F.size("low") > RUN), runs))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Every second level of all trees (tree, at, digest), from the leaves to the roots."""
    levels = [leaves]
    while levels[-1].agg(F.max("at")).first()[0]:
        above = F.when(F.col("high").isNotNull(), _combined(F.col("high"))).when(F.size("low") > 1, _combined(F.col("low"))).otherwise(F.col("low")[0])
        levels.append(_blocks(levels[-1]).select("tree", F.col("block").alias("at"), above.alias("digest")).checkpoint())
    return levels


def _siblings(digests: str, place: Column, start: Column) -> Column:
    """The other nodes of a run: those before the node and those after it."""
    before = F.array_join(F.slice(digests, start + 1, place), "")
    after = F.array_join(F.slice(digests, start + place + 2, RUN - 1 - place), "")
    return F.array(F.struct(before.alias("left"), after.alias("right")))


def _with_paths(nodes: DataFrame, above: DataFrame, *more: str) -> DataFrame:
    """The nodes with their ``path``: siblings on every level up to the root.

    ``above`` (tree, at, top, path) holds the paths of their blocks; ``top``, the root of the tree, is handed down.
    """
    blocks = _blocks(nodes, *more).join(above.select("tree", F.col("at").alias("block"), "top", F.col("path").alias("rest")), ["tree", "block"])
    place, none = F.col("at") % BLOCK, F.array().cast(_PATH)
    run, place = F.floor(place / RUN).cast("int"), (place % RUN).cast("int")
    low = F.when(F.col("high").isNotNull() | (F.size("low") > 1), _siblings("low", place, run * RUN)).otherwise(none)
    high = F.when(F.col("high").isNotNull(), _siblings("high", run, F.lit(0))).otherwise(none)
    members = blocks.select("tree", "low", "high", "top", "rest", F.inline("members"))
    return members.select("tree", "at", "digest", "top", *more, F.concat(low, high, "rest").alias("path"))


def _paths(levels: list[DataFrame], above: DataFrame, *more: str) -> DataFrame:
    """The leaves with their paths; ``above`` (tree, top, path) holds what follows the root of each tree."""
    above = above.withColumn("at", F.lit(0).cast("long"))
    for level in levels[:0:-1]:
        above = _with_paths(level, above)
    return _with_paths(levels[0], above, *more)


def prove_rows(rows: DataFrame, digest_col: str, group_col: str, id_col: str) -> DataFrame:
    """Put the digests of all rows into one tree and return each row's way to its root.

    The rows of a group are its leaves, by ascending id; every 16 consecutive
    nodes become one, level by level, until one is left.  These group roots,
    by ascending group, null first, become the root in the same way.

    Adds ``subroot``, ``root`` and ``proof`` to all columns of ``rows``; a proof
    lists, from the leaf up, the digests left and right of the node in its
    run.  Rows with equal or null ids are leaves too, in the order of their
    digests; a null id comes first.  A null digest is an error of the caller
    and counts as empty.  An empty table gives no rows.

    A group may hold any share of the rows: positions are counted across tasks,
    and no task holds more than 256 nodes of a tree at once.
    """
    checkpoint_root(rows.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), F.col(id_col).alias("id"), F.coalesce(digest_col, F.lit("")).alias("digest"), F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    leaves = positions(leaves, "tree", [F.col("id").asc_nulls_first(), F.col("digest").asc()], "at").select("tree", F.col("at").cast("long").alias("at"), "digest", "row").checkpoint()
    levels = _levels(leaves)

    subroots = levels[-1].select(F.lit("").alias("all"), F.col("tree").alias("of"), "digest")
    subroots = positions(subroots, "all", [F.col("of").asc()], "at").select(F.col("all").alias("tree"), F.col("at").cast("long").alias("at"), "digest", "of").checkpoint()
    top = _levels(subroots)
    root = F.lit(top[-1].agg(F.max("digest")).first()[0])
    end = top[-1].select("tree", F.col("digest").alias("top"), F.array().cast(_PATH).alias("path"))
    groups = _paths(top, end, "of").select(F.col("of").alias("tree"), F.col("digest").alias("top"), "path").checkpoint()
    return _paths(levels, groups, "row").select("row.*", F.col("top").alias("subroot"), root.alias("root"), F.col("path").alias("proof"))


def fold_proof(digest: Column | str, proof: Column | str) -> Column:
    """The root that a row's digest leads to along a proof; another one than the tree's if the row has changed."""
    return F.aggregate(proof, F.col(digest) if isinstance(digest, str) else digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 of all digests of a proof in their order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
