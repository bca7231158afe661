"""Tables that are replaced as a whole or in part, without harm from a stopped run.

``write_version`` puts each new state of a table into a folder of its own and
then notes it as complete; readers only see complete versions.
``update_index`` changes a written search index in place, but only in the
groups of documents that really differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.session import checkpoint_root


def write_version(rows: DataFrame, path: str, version: str, by: Sequence[str] = ()) -> None:
    """Write one version of a table; written again, it replaces only itself."""
    rows.write.mode("overwrite").partitionBy(*by).parquet(f"{path}/versions/{version}")
    spark = rows.sparkSession
    spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").json(f"{path}/complete")


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Names of the complete versions, in ascending order."""
    try:
        return sorted({r.version for r in spark.read.schema("version string").json(f"{path}/complete").collect()})
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def read_version(spark: SparkSession, path: str, version: str | None = None) -> DataFrame:
    """A complete version, the greatest by name unless one is given."""
    known = complete_versions(spark, path)
    version = version or (known[-1] if known else None)
    if version not in known:
        raise ValueError(f"no complete version {version or ''} under {path}")
    return spark.read.parquet(f"{path}/versions/{version}")


# Groups of documents in each search index; a change rewrites the groups it falls into.
INDEX_GROUPS = 64


def _grouped(docs: DataFrame) -> DataFrame:
    return docs.select("index", "id", "entId", "doc", F.pmod(F.xxhash64("id"), F.lit(INDEX_GROUPS)).cast("int").alias("group"))


def write_index(docs: DataFrame, path: str) -> None:
    """Write search documents (index, id, entId, doc), one per index and id, in groups that can be replaced alone."""
    _grouped(docs).repartition("index", "group").write.mode("overwrite").partitionBy("index", "group").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a written index."""
    return spark.read.schema("id string, entId string, doc string, index string, group int").parquet(path)


def update_index(docs: DataFrame, path: str) -> int:
    """Insert documents into a written index or replace those with their id, and return how many differed.

    Documents that are stored already are left out first, so a second run
    writes nothing, and only the groups of the others are read and written
    again.  After a stop, a rerun completes the update.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    same = ["index", "group", "id", "entId", "doc"]
    changed = _grouped(docs).join(read_documents(spark, path).select(same), same, "left_anti").checkpoint()
    n = changed.count()
    if n:
        stored = read_documents(spark, path).join(F.broadcast(changed.select("index", "group").distinct()), ["index", "group"], "left_semi")
        kept = stored.join(changed.select("index", "group", "id"), ["index", "group", "id"], "left_anti")
        # Written aside before its own folders are replaced.
        merged = kept.unionByName(changed).checkpoint()
        merged.repartition("index", "group").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("index", "group").parquet(path)
    return n
