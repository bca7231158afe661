"""Joins, set operations and version merging."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from entlens.session import checkpoint_root
from entlens.functions.text import is_present, is_valid_key, oid, order_key

MASTER = "ent"


def canonical_entries(fields: Column | str = "fields") -> Column:
    """A map as its sorted entry array: equal maps give equal arrays, so the
    result can be grouped on (Spark cannot group on maps)."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return F.sort_array(F.map_entries(f))


def dedup_records(records: DataFrame, keys: Sequence[str] = ("tbl", "entId", "mongoId"), dt: str = "dt") -> DataFrame:
    """One row per record identical in ``keys`` and every field.

    The kept row carries the earliest export folder it appeared in and the
    number of copies.  Partial aggregation drops map-side repeats before the
    shuffle; the grouping key holds the whole record, so a hot company key
    spreads over many groups.
    """
    grouped = records.groupBy(*keys, canonical_entries("fields").alias("_entries")).agg(
        F.min(dt).alias(dt), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(*keys, F.map_from_entries("_entries").alias("fields"), dt, "copies")


def distinct_rows(df: DataFrame, ignore: Iterable[str] = ("dt",)) -> DataFrame:
    """Exact repeats of a typed table once, with the latest export folder."""
    left_out = [c for c in df.columns if c in set(ignore)]
    cols = [c for c in df.columns if c not in left_out]
    return df.groupBy(*cols).agg(*(F.max(c).alias(c) for c in left_out)).select(df.columns) if left_out else df.distinct()


def valid_rows(df: DataFrame, key: str = "entId") -> DataFrame:
    """Typed rows with a usable company key."""
    return df.filter(F.coalesce(is_valid_key(key), F.lit(False)))


def master_keys(records: DataFrame, master: str = MASTER) -> DataFrame:
    return records.filter(F.col("tbl") == master).select("entId").distinct()


def require_master(records: DataFrame, master: str = MASTER, masters: DataFrame | None = None) -> DataFrame:
    """Records of companies that have a master record.

    ``masters`` (distinct ``entId`` of the master records) can be given when
    it comes from a cheaper source than ``records`` itself, such as the
    master collection alone; otherwise it is derived from ``records``.
    """
    keys = master_keys(records, master) if masters is None else masters
    return records.join(keys, "entId", "left_semi")


def orphans(records: DataFrame, master: str = MASTER, masters: DataFrame | None = None) -> DataFrame:
    """Records of companies without any master record."""
    keys = master_keys(records, master) if masters is None else masters
    return records.join(keys, "entId", "left_anti")


def require_children(records: DataFrame, master: str = MASTER, masters: DataFrame | None = None) -> DataFrame:
    """Master companies with at least one record in another collection,
    with the number of such collections."""
    child = (
        records.filter(F.col("tbl") != master)
        .groupBy("entId")
        .agg(F.count_distinct("tbl").alias("child_tables"))
    )
    keys = master_keys(records, master) if masters is None else masters
    return keys.join(child, "entId", "inner")


def lookup(stored: DataFrame, probes: DataFrame, keys: Sequence[str], pick: Sequence[Column]) -> DataFrame:
    """For each probe, one stored row that matches all key fields.

    The choice among several matches is the smallest ``pick`` ordering.  A
    left join keeps probes without a match.  Catalyst broadcasts the probe
    side only when its estimated size is under the broadcast threshold.
    """
    order = F.struct(*pick)
    best = stored.groupBy(*keys).agg(F.min(order).alias("_best"))
    cols = [f"_best.{c.name}" for c in stored.select(*pick).schema.fields if not c.name.startswith("_")]
    return probes.join(best, list(keys), "left").select(*keys, *cols)


def union_snapshots(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union-all of dated loads, columns matched by name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def version_order(df: DataFrame) -> Column:
    """Order of master versions: last change time, then record id."""
    return order_key(F.coalesce(F.col("updatedAt"), F.col("createdAt")), oid("_id"))


def merge_versions(
    df: DataFrame,
    columns: Sequence[str],
    key: str = "entId",
    order: Column | None = None,
) -> DataFrame:
    """Per company and field, the value of the latest version where the
    field is present (not null, not blank).

    Each field is one ``max_by`` over ``(order, value)``, so the whole merge is
    one hash aggregate with partial aggregation: a company with many versions
    is combined map-side before the shuffle.
    """
    order = version_order(df) if order is None else order
    aggs = []
    for c in columns:
        col = F.col(c)
        present = is_present(col) if isinstance(df.schema[c].dataType, StringType) else col.isNotNull()
        aggs.append(F.max_by(col, F.when(present, F.struct(order.alias("o"), col.alias("v")))).alias(c))
    return df.groupBy(key).agg(*aggs)


def explode_bundle(bundles: DataFrame, col: str = "bundle") -> DataFrame:
    """One row per record of each collection in a bundle."""
    return (
        bundles.select("entId", F.explode(col).alias("tbl", "_recs"))
        .select("tbl", "entId", F.explode("_recs").alias("_rec"))
        .select(
            "tbl",
            "entId",
            F.col("_rec").getItem("_id").alias("mongoId"),
            F.map_filter("_rec", lambda k, v: k != "_id").alias("fields"),
        )
    )


def sortable_map(k1: Column, k2: Column, m: Column) -> Column:
    """A map with two sort keys, as an orderable struct (maps themselves
    cannot be compared, their sorted entry arrays can)."""
    return F.struct(k1.isNull().alias("n1"), k1.alias("k1"), k2.alias("k2"), F.sort_array(F.map_entries(m)).alias("e"))


def unsortable_map(e: Column) -> Column:
    return F.map_from_entries(e["e"])


def bundle(records: DataFrame) -> DataFrame:
    """One row per company, collection name to the array of its records.

    Each record is its ``fields`` with ``mongoId`` under ``_id``; arrays are
    ordered by id, then by the record's JSON text.  Built in two steps,
    per (company, collection) and then per company, so no step shuffles
    more than one collection's records of a company together with others.
    """
    rec = F.map_concat(F.create_map(F.lit("_id"), F.col("mongoId")), F.col("fields"))
    per_table = (
        records.select("entId", "tbl", sortable_map(F.col("mongoId"), F.to_json("fields"), rec).alias("_e"))
        .groupBy("entId", "tbl")
        .agg(F.sort_array(F.collect_list("_e")).alias("_es"))
        .select("entId", "tbl", F.transform("_es", unsortable_map).alias("_recs"))
    )
    return per_table.groupBy("entId").agg(F.map_from_entries(F.collect_list(F.struct("tbl", "_recs"))).alias("bundle"))


def positions(df: DataFrame, key: str, order: Sequence[Column], out: str = "_pos", parts: int | None = None) -> DataFrame:
    """Each row's 0-based position among the rows of its ``key`` group in
    ``order``, without putting a whole group in one task.

    Rows are range-partitioned on ``(key, order)``, so a very large group
    spans several partitions.  Each row is ranked inside its
    ``(group, partition)`` piece; a small table of piece sizes (one row per
    group and partition it touches) gives every piece its offset, which is
    joined back.  ``order`` must make rows distinct for positions to be
    repeatable.

    The ranged rows are written once to the checkpoint folder: ranges are cut
    from a sample, and cut anew they would leave pieces that do not match.
    """
    checkpoint_root(df.sparkSession)
    n = parts or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, F.col(key), *order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    w = Window.partitionBy(key, "_piece").orderBy(*order)
    local = ranged.withColumn("_local", F.row_number().over(w) - 1)
    sizes = local.groupBy(key, "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(key).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).select(key, "_piece", "_off")
    return local.join(offsets, [key, "_piece"], "inner").withColumn(out, F.col("_off") + F.col("_local")).drop(
        "_piece", "_local", "_off"
    )


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str, out: str) -> DataFrame:
    """Each row with the ``value`` of the row before it in its group, without putting a whole group in one task.

    Rows are cut into ranges as in :func:`positions`; the first row that a
    group has in a range looks the value up among the last ones of earlier
    ranges.
    """
    checkpoint_root(df.sparkSession)
    n = df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *keys, *order).withColumn("_piece", F.spark_partition_id()).checkpoint()
    piece = Window.partitionBy(*keys, "_piece").orderBy(*order)
    local = ranged.withColumn("_at", F.row_number().over(piece)).withColumn(out, F.lag(value).over(piece))
    last = local.groupBy(*keys, "_piece").agg(F.max_by(value, "_at").alias("_last"))
    earlier = last.withColumn("_before", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_piece"))).drop("_last")
    joined = local.join(earlier, [*keys, "_piece"])
    return joined.withColumn(out, F.when(F.col("_at") == 1, F.col("_before")).otherwise(F.col(out))).drop("_piece", "_at", "_before")


def bundle_parts(records: DataFrame, size: int = 200) -> DataFrame:
    """Company bundles in numbered parts of at most ``size`` records.

    A company's records are ordered by collection, record id (nulls first) and
    content, and cut at every ``size``-th position.  Positions are counted
    across tasks, so no row and no task ever holds a whole large company.
    """
    rows = records.select("entId", "tbl", "mongoId", canonical_entries("fields").alias("_entries"))
    order = [F.col("tbl").asc(), F.col("mongoId").asc_nulls_first(), F.col("_entries").asc()]
    placed = positions(rows, "entId", order).withColumn("part", F.floor(F.col("_pos") / size))
    record = F.struct("_pos", "tbl", "mongoId", "_entries")
    parts = placed.groupBy("entId", "part").agg(F.count(F.lit(1)).alias("records"), F.array_sort(F.collect_list(record)).alias("_rows"))
    as_map = lambda r: F.map_concat(F.create_map(F.lit("_id"), r["mongoId"]), F.map_from_entries(r["_entries"]))
    of_table = lambda t: F.struct(t, F.transform(F.filter("_rows", lambda r: r["tbl"] == t), as_map))
    tables = F.array_distinct(F.transform("_rows", lambda r: r["tbl"]))
    return parts.select("entId", "part", "records", F.map_from_entries(F.transform(tables, of_table)).alias("bundle"))


def merge_lists(rows: DataFrame, lists: Sequence[str], order: Sequence[Column], key: str = "entId") -> DataFrame:
    """Per company, the elements of its rows' lists in ``order``, each once, at its first place.

    Repeats are dropped before a company's elements are brought together, so
    only what the result holds is collected.
    """
    out = rows.select(key).distinct()
    placed = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    for name in lists:
        each = rows.select(key, placed.alias("_row"), F.posexplode(name).alias("_at", "_e")).filter("_e is not null")
        first = each.groupBy(key, "_e").agg(F.min(F.struct("_row", "_at")).alias("_first"))
        merged = first.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_first", "_e"))).alias("_l")).select(key, F.transform("_l", lambda x: x["_e"]).alias(name))
        out = out.join(merged, key, "left").withColumn(name, F.coalesce(name, F.array().cast(rows.schema[name].dataType)))
    return out
