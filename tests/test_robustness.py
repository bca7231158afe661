"""Cases in which a job must neither fail nor lose rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from entlens.functions.dates import epoch_text
from entlens.functions.json_record import parse_json_record
from entlens.functions.numbers import to_decimal2
from entlens.operators.consolidate import positions
from entlens.operators.reports import sample_rows
from entlens.plans import profile as P


def test_positions_keep_every_row(spark):
    # Enough rows that ranges are cut from a sample; one company holds a third.
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 1000)).alias("entId"), F.xxhash64("id").alias("k"), F.repeat(F.lit("x"), 20).alias("wide")
    )
    out = positions(rows, "entId", [F.col("k")], parts=16)
    got = out.groupBy("entId").agg(F.count("*").alias("n"), F.min("_pos").alias("a"), F.max("_pos").alias("b"), F.count_distinct("_pos").alias("d"))
    assert out.count() == 400_000
    assert got.filter("a <> 0 or b <> n - 1 or d <> n").count() == 0


def test_broken_surrogates_do_not_end_the_job(spark):
    half = "\\ud83d"  # half a character, made up for the test
    rows = [(f'{{"a":"x{half}"}}',), (f'{{"k{half}":1}}',), (f'{{"n":{{"b":["{half}"]}}}}',), ('{"ok":"\\ud83d\\ude00"}',)]
    got = [r[0] for r in spark.createDataFrame(rows, "line string").select(parse_json_record(F.col("line"))).collect()]
    assert got[0]["a"].startswith("x") and list(got[1].values()) == ["1"] and "b" in got[2]["n"]
    assert got[3] == {"ok": "\U0001f600"}


@pytest.mark.parametrize(("text", "want"), [("1605974400", "2020-11-22 00:00:00"), ("1.6059744e9", "2020-11-22 00:00:00"), ("1605974400d", None), ("1605974400000000", None)])
def test_epochs(spark, text, want):
    assert spark.range(1).select(epoch_text(F.lit(text))).first()[0] == want


def test_capital_is_rounded_once(spark):
    got = spark.range(1).select(to_decimal2(F.lit("0.004999999999999")), to_decimal2(F.lit("0.005")), to_decimal2(F.lit("1.5e3"))).first()
    assert [str(x) for x in got] == ["0.00", "0.01", "1500.00"]


def test_promotions_reach_the_profile(spark, sf0001):
    frame = [f for f in P.feature_frames(spark, sf0001) if "noPrmt" in f.columns]
    assert len(frame) == 1 and frame[0].filter("noPrmt <> 0 or prmtKeyCount < 1").count() == 0


def test_sample_does_not_depend_on_the_split_of_the_scan(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(20_000).selectExpr("id", "'same' as text").repartition(3).write.option("parquet.block.size", 20_000).parquet(path)
    before, picked = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    try:
        for size in ("128m", "10k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            picked.append(sorted(r[0] for r in sample_rows(spark.read.parquet(path), 0.1).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert picked[0] == picked[1] and 1_700 < len(picked[0]) < 2_300
