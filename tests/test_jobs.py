"""Batch jobs write their outputs and reruns give the same result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from entlens.plans import jobs as J
from entlens.plans import queries as Q


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_layer_job_writes_layer_and_quarantine_and_reruns_the_same(spark, sf0001):
    out = tempfile.mkdtemp(prefix="job-clean-")
    J.run_clean_layer(spark, sf0001, out)
    first = spark.read.parquet(f"{out}/clean")
    key = lambda df: df.select("tbl", "dt", "entId", "mongoId", F.to_json(F.sort_array(F.map_entries("fields"))).alias("f"))
    snap = key(first).collect()
    J.run_clean_layer(spark, sf0001, out)
    again = key(spark.read.parquet(f"{out}/clean"))
    assert sorted(snap) == sorted(again.collect())
    assert _same(again, key(Q.clean_layer_build(spark, sf0001)))
    q = spark.read.parquet(f"{out}/quarantine")
    assert q.count() > 0 and set(r["reason"] for r in q.select("reason").distinct().collect()) <= {
        "no_separator", "no_brace", "empty_table", "bad_json", "invalid_key", "missing_required_field"}
    assert os.path.isdir(f"{out}/clean/tbl=ent")


def test_similar_job_takes_the_threshold_as_argument(spark, sf0001):
    out = tempfile.mkdtemp(prefix="job-sim-")
    J.run_similar(spark, sf0001, out, threshold=90)
    rows = spark.read.parquet(out).collect()
    assert rows and all(float(n.split("|")[1]) > 90 for r in rows for n in r["similarId"])
    assert all(r["_id"] == r["entId"] for r in rows)
