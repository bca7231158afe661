"""The most alike text, against comparing every text with every target."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from entlens.operators import classify


def test_large_category_trees_give_the_same_category(spark, sf0001, monkeypatch):
    tax = spark.read.parquet(f"{sf0001}/taxonomy.parquet")
    companies = spark.read.parquet(f"{sf0001}/ent.parquet").select(F.col("_id").getField("$oid").alias("entId"), "opScope").distinct()
    small = {r.entId: (r.node_id, r.category) for r in classify.nearest_category(companies, tax).collect()}
    monkeypatch.setattr(classify, "MAX_BROADCAST_ROWS", 10)
    large = {r.entId: (r.node_id, r.category) for r in classify.nearest_category(companies, tax).collect()}
    assert large == small
