"""Reading the export tables from a folder of Parquet files."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, dts: Iterable[str] | None = None) -> DataFrame:
    """One export table, with its declared schema when it has one.

    ``dts`` keeps only the listed export folders; the filter reaches the
    Parquet scan, so row groups of other folders are skipped.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if dts is not None:
        df = df.filter(F.col("dt").isin([_dt.date.fromisoformat(str(d)) for d in dts]))
    return df
