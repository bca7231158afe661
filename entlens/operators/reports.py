"""Coverage, count and skew reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entlens.functions.dates import text_to_timestamp

MASTER = "ent"


def coverage(records: DataFrame, master: str = MASTER) -> DataFrame:
    """Long form: per company with a master record and per collection
    it has records in, the record count and the last change time
    (greatest ``updatedAt``, else greatest ``createdAt``).

    Long ``(entId, tbl, n, last_time)`` rows keep the shuffle narrow; a
    wide per-collection layout is a ``pivot`` of this on demand.

    The records are read once: the master test is a window over the
    aggregated rows (one per company and collection, so a company with many
    records is already combined map-side), not a semi-join that would make
    the optimizer aggregate the raw records a second time.
    """
    f = F.col("fields")
    agg = records.groupBy("entId", "tbl").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(f.getItem("updatedAt")).alias("_u"),
        F.max(f.getItem("createdAt")).alias("_c"),
    )
    has_master = F.max((F.col("tbl") == master).cast("int")).over(Window.partitionBy("entId"))
    return agg.withColumn("_m", has_master).filter(F.col("_m") == 1).select(
        "entId", "tbl", "n", text_to_timestamp(F.coalesce(F.col("_u"), F.col("_c"))).alias("last_time")
    )


def coverage_wide(long: DataFrame, tables: Sequence[str]) -> DataFrame:
    """Pivoted: one row per company, ``<table>`` count and ``<table>_time``
    columns for the listed collections (the list keeps the pivot one pass)."""
    return long.groupBy("entId").pivot("tbl", list(tables)).agg(F.first("n").alias("n"), F.first("last_time").alias("time"))


def table_counts(records: DataFrame, master: str = MASTER, order: Column | None = None) -> DataFrame:
    """Raw record counts per company and collection, and the number of
    filled fields of the company's first raw master record (record id,
    company id and the table tag counted as fields)."""
    counts = records.groupBy("entId", "tbl").agg(F.count(F.lit(1)).alias("n"))
    f = F.col("fields")
    order = order if order is not None else F.struct(f.getItem("createdAt").alias("c"), F.col("_oid").alias("oid"))
    masters = (
        records.filter(F.col("tbl") == master)
        .withColumn("_oid", F.get_json_object(f.getItem("_id"), "$['$oid']"))
        .groupBy("entId")
        .agg(F.min_by(F.size(F.map_filter("fields", lambda k, v: ~k.isin("_id", "entId"))) + 3, order).alias("ent_field_count"))
    )
    return counts.join(masters, "entId", "left").select("entId", "tbl", "n", F.col("ent_field_count").cast("int"))


def table_presence(records: DataFrame) -> DataFrame:
    """Number of collections each company appears in."""
    return records.groupBy("entId").agg(F.count_distinct("tbl").alias("tables"))


def stage_counts(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each named stage, as one union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_histogram(df: DataFrame, key: str = "block") -> DataFrame:
    """Rows per key and the number of distinct keys on every row."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("companies"))
    # One row per key: the histogram is as small as the key set, so the
    # global window over it is cheap.
    return counts.withColumn("blocks", F.count(F.lit(1)).over(Window.partitionBy()))


def sample_rows(table: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of a table as read from its Parquet files.

    A hash of the seed, the file name and the row's place in the file decides,
    so the same rows are chosen however the scan is split into tasks.
    """
    steps = 1 << 30
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return table.filter(F.pmod(place, F.lit(steps)) < F.lit(fraction * steps))


def hot_keys(sample: DataFrame, key: str, fraction: float, k: int = 10) -> DataFrame:
    """The ``k`` heaviest keys, estimated from a sample that holds ``fraction`` of the rows.

    The sample is counted with a partial aggregate; only the top ``k`` are ranked.
    """
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("_n"), F.asc(key))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), F.col(key).alias(key), (F.col("_n") / F.lit(fraction)).alias("est"))


def field_usage(records: DataFrame) -> DataFrame:
    """Per collection and field name, the number of records with it."""
    return records.select("tbl", F.explode(F.map_keys("fields")).alias("field")).groupBy("tbl", "field").agg(
        F.count(F.lit(1)).alias("records")
    )


def preview(df: DataFrame, key: str = "entId", n: int = 20) -> DataFrame:
    """The first ``n`` rows by key (a top-n sort, not a full sort)."""
    return df.orderBy(F.col(key).asc()).limit(n)
