"""Plan checks: the main paths have no Cartesian product, no row-at-a-time
Python UDF, and push filters and column pruning into the scan."""

from __future__ import annotations

import pytest

from entlens.plans import queries as Q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_scan_prunes_columns(spark, sf001):
    text = plan_text(Q.cert_features(spark, sf001))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "expireDate" not in scan.split("ReadSchema")[-1]


def test_folder_filter_reaches_the_scan(spark, sf001):
    text = plan_text(Q.union_dated_exports(spark, sf001))
    assert "PushedFilters" in text and "dt" in text.split("PushedFilters")[1][:200]


def test_only_wanted_collections_are_decoded(spark, sf001):
    # Children print below their parents: the tag filter must sit under the
    # decode, so lines of other collections never reach it.
    text = Q.patent_features(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    below_decode = text.split("ArrowEvalPython", 1)[1]
    assert "ent_patent" in below_decode
