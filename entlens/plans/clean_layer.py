"""The clean layer: every exported record parsed, cleaned, keyed and
deduplicated, as ``(tbl, dt, entId, mongoId, fields)``.

Reading is narrowed to the collections a caller needs: typed tables that are
not wanted are never scanned, and export lines of other collections are
dropped on their tag before any JSON is decoded.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.operators.clean import (
    clean_fields,
    filter_valid_key,
    key_reason,
    parse_tagged,
    to_clean_records,
    typed_to_records,
)
from entlens.operators.consolidate import dedup_records
from entlens.session import checkpoint_root
from entlens.sources.schemas import TYPED_TABLES
from entlens.sources.tables import read_table

CLEAN_COLUMNS = ("tbl", "dt", "entId", "mongoId", "fields")


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def raw_records(
    spark: SparkSession,
    root: str,
    tables: Iterable[str] | None = None,
    dts: Iterable[str] | None = None,
    keep_rejects: bool = False,
) -> DataFrame:
    """Typed rows and parsed export lines as ``(tbl, dt, fields)``, uncleaned.

    With ``keep_rejects`` the rows also carry ``reason`` (null when parsed)
    and ``line`` (null for typed rows).
    """
    wanted = None if tables is None else set(tables)
    parts = []
    for t in TYPED_TABLES:
        if wanted is None or t in wanted:
            recs = typed_to_records(read_table(spark, root, t, dts), t)
            if keep_rejects:
                recs = recs.withColumn("reason", F.lit(None).cast("string")).withColumn("line", F.lit(None).cast("string"))
            parts.append(recs)
    line_tables = None if wanted is None else sorted(wanted - set(TYPED_TABLES))
    if line_tables is None or line_tables:
        lines = read_table(spark, root, "export_lines", dts)
        parts.append(parse_tagged(lines, tables=line_tables, keep_rejects=keep_rejects))
    return _union(parts)


def clean_records_from(records: DataFrame) -> DataFrame:
    """Key filter, record split and cleaning, before deduplication.

    The keys need no cleaning and are split off first: a later filter or join
    on them would otherwise repeat the cleaning of every record.
    """
    return clean_fields(to_clean_records(filter_valid_key(records)))


def clean_layer_from(records: DataFrame) -> DataFrame:
    """The clean layer of raw ``(tbl, dt, fields)`` records."""
    return dedup_records(clean_records_from(records)).select(*CLEAN_COLUMNS)


def clean_layer(
    spark: SparkSession, root: str, tables: Iterable[str] | None = None, dts: Iterable[str] | None = None
) -> DataFrame:
    """One row per distinct clean record, with the earliest folder it is in."""
    return clean_layer_from(raw_records(spark, root, tables, dts))


# Groups of companies in a layer stored for recomputation.
COMPANY_GROUPS = 256


def _company_group() -> Column:
    return F.pmod(F.xxhash64("entId"), F.lit(COMPANY_GROUPS)).cast("int")


def store_by_company(records: DataFrame, path: str) -> None:
    """Write clean records into folders by group of companies, sorted by collection inside."""
    # A second key spreads a group that holds a very large company over several files.
    rows = records.select(*CLEAN_COLUMNS, _company_group().alias("group"))
    parts = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, "group", "tbl", F.xxhash64("mongoId")).sortWithinPartitions("group", "tbl")
    rows.write.mode("overwrite").partitionBy("group").parquet(path)


def read_companies(spark: SparkSession, path: str, companies: DataFrame) -> DataFrame:
    """Stored records of some companies (entId); only the folders of their groups are read."""
    groups = [r[0] for r in companies.select(_company_group()).distinct().collect()]
    return spark.read.parquet(path).filter(F.col("group").isin(groups)).join(companies.select("entId"), "entId", "left_semi").select(*CLEAN_COLUMNS)


def build_clean_layer(spark: SparkSession, root: str, out: str, quarantine: str) -> dict[str, str]:
    """Batch job: write the clean layer by ``tbl`` and ``dt``, and the
    quarantined lines and records with their reason.

    The parsed records are checkpointed once to the shared checkpoint folder,
    so the JSON decode runs a single time for both outputs and a lost
    executor re-reads the checkpoint rather than the raw exports.  Both
    outputs are overwritten, so a rerun over the same folders gives the same
    layer.
    """
    checkpoint_root(spark)
    raw = raw_records(spark, root, keep_rejects=True)
    raw = raw.withColumn("reason", F.coalesce(F.col("reason"), key_reason(raw)))
    staged = clean_fields(raw).checkpoint(eager=True)
    rejects = staged.filter(F.col("reason").isNotNull()).select(
        "tbl", "dt", "reason", F.coalesce(F.col("line"), F.to_json("fields")).alias("content")
    )
    rejects.write.mode("overwrite").partitionBy("reason").parquet(quarantine)
    accepted = staged.filter(F.col("reason").isNull()).select("tbl", "dt", "fields")
    layer = dedup_records(to_clean_records(accepted))
    layer.select(*CLEAN_COLUMNS).write.mode("overwrite").partitionBy("tbl", "dt").parquet(out)
    return {"clean": out, "quarantine": quarantine}


def materialize_clean_layer(spark: SparkSession, root: str, tables: Iterable[str] | None = None) -> DataFrame:
    """The clean layer written once to a new folder under the shared
    checkpoint root, partitioned by collection, and read back.

    Jobs that derive many per-collection results from one layer scan only
    the folder of each collection, and lineage is cut: a lost executor
    re-reads the written layer instead of re-parsing the exports.
    """
    from entlens.session import scratch_path

    path = scratch_path(spark, "clean-layer")
    clean_layer(spark, root, tables).write.mode("overwrite").partitionBy("tbl").parquet(path)
    return read_clean_layer(spark, path)


def read_clean_layer(spark: SparkSession, path: str) -> DataFrame:
    """A written clean layer; partition filters on ``tbl``/``dt`` prune folders."""
    return spark.read.parquet(path).select(*CLEAN_COLUMNS)
