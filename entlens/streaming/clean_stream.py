"""The clean layer as a stream: export folders are cleaned as they land.

Each collection is read as a file stream over its folder, one export folder
(file) per trigger in arrival order, so a record seen again in a later
folder is recognised as a repeat.  Repeats are dropped by streaming
deduplication whose state holds only a 256-bit digest per distinct record
(not the record), which keeps the state small at scale.  Progress and state
live in the checkpoint folder and the sink is Spark's exactly-once file
sink, so a stop and restart at any point loses or doubles nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from entlens.operators.clean import clean_fields, filter_valid_key, key_reason, parse_tagged, to_clean_records, typed_to_records
from entlens.plans.clean_layer import CLEAN_COLUMNS
from entlens.sources.schemas import SCHEMAS


def _stream(spark: SparkSession, path: str, name: str, files_per_trigger: int) -> DataFrame:
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_trigger).parquet(path)


def record_digest(df: DataFrame) -> DataFrame:
    """Adds ``_rid``: SHA-256 of a record's table, keys and sorted fields."""
    text = F.concat_ws(
        "\u0001",
        F.col("tbl"),
        F.coalesce(F.col("entId"), F.lit("\u0000")),
        F.coalesce(F.col("mongoId"), F.lit("\u0000")),
        F.to_json(F.sort_array(F.map_entries("fields"))),
    )
    return df.withColumn("_rid", F.sha2(text, 256))


def streaming_records(spark: SparkSession, typed_dirs: Mapping[str, str], lines_dir: str | None,
                      files_per_trigger: int = 1) -> DataFrame:
    """Raw ``(tbl, dt, fields)`` records of all collection streams, with
    ``reason`` and ``line`` for quarantine."""
    parts = []
    for name, path in typed_dirs.items():
        recs = typed_to_records(_stream(spark, path, name, files_per_trigger), name)
        parts.append(recs.withColumn("reason", F.lit(None).cast("string")).withColumn("line", F.lit(None).cast("string")))
    if lines_dir is not None:
        lines = _stream(spark, lines_dir, "export_lines", files_per_trigger)
        parts.append(parse_tagged(lines, keep_rejects=True, rebalance=False))
    raw = reduce(lambda a, b: a.unionByName(b), parts)
    return raw.withColumn("reason", F.coalesce(F.col("reason"), key_reason(raw)))


def start_clean_layer_stream(
    spark: SparkSession,
    typed_dirs: Mapping[str, str],
    lines_dir: str | None,
    out: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int = 1,
) -> list[StreamingQuery]:
    """Start the clean-layer stream and its quarantine stream.

    ``typed_dirs`` maps typed collection names to their folders;
    ``lines_dir`` holds the tagged export lines.  With ``available_now`` the
    streams process what has landed and stop, which suits scheduled runs.
    """
    raw = streaming_records(spark, typed_dirs, lines_dir, files_per_trigger)
    accepted = raw.filter(F.col("reason").isNull()).select("tbl", "dt", "fields")
    clean = record_digest(clean_fields(to_clean_records(accepted)))
    unique = clean.dropDuplicates(["tbl", "_rid"]).select(*CLEAN_COLUMNS)
    rejects = raw.filter(F.col("reason").isNotNull()).select(
        "tbl", "dt", "reason", F.coalesce(F.col("line"), F.to_json("fields")).alias("content")
    )

    def start(df: DataFrame, path: str, name: str, partitions: list[str]) -> StreamingQuery:
        w = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{checkpoint}/{name}")
        w = w.partitionBy(*partitions).outputMode("append")
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
        return w.start()

    return [start(unique, out, "clean", ["tbl", "dt"]), start(rejects, quarantine, "quarantine", ["reason"])]


def run_clean_layer_stream(spark: SparkSession, typed_dirs: Mapping[str, str], lines_dir: str | None, out: str,
                           quarantine: str, checkpoint: str, files_per_trigger: int = 1) -> None:
    """Process every landed folder and wait until both streams finish.

    A folder of several files can be taken in one go by ``files_per_trigger``,
    provided that no other folder has landed since the last run.
    """
    for q in start_clean_layer_stream(spark, typed_dirs, lines_dir, out, quarantine, checkpoint, True, files_per_trigger):
        q.awaitTermination()


def read_stream_output(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(*CLEAN_COLUMNS)
