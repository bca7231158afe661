"""Daily jobs: independent SQL, laws, and small rows for the cases that exports rarely hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from entlens.operators import statistics as ST
from entlens.operators.consolidate import bundle_parts
from entlens.plans import  queries as Q

from compare import  norm

RECORDS = "tbl string, dt date, entId string, mongoId string, fields map<string,string>"


def records(spark, rows):
    return spark.createDataFrame([(t, d, e, i, f) for t, d, e, i, f in rows], RECORDS.replace("dt date", "dt string")).withColumn("dt", F.col("dt").cast("date"))


OLD, NEW = "2020-11-21", "2020-11-22"


def test_facts_can_be_taken_back(spark, sf0001):
    from entlens.plans.clean_layer import clean_layer
    from entlens.plans.profile import typed_rows

    apps = clean_layer(spark, sf0001, ["ent_apps", "ent_funding_event"])
    recruit, certs = typed_rows(spark, sf0001, "ent_recruit"), typed_rows(spark, sf0001, "ent_cert")
    part = lambda df, p: df.filter(F.pmod(F.xxhash64("entId", F.to_json(F.struct(*[c for c in df.columns if c != "dt"]))), F.lit(3)) == p)
    of = lambda p: ST.company_facts(part(apps, p), part(recruit, p), part(certs, p))
    everything = ST.company_facts(apps, recruit, certs)
    left = ST.add_facts(everything, ST.negated(of(0)))
    rest = ST.add_facts(of(1), of(2))
    show = lambda facts: sorted((norm(tuple(r)) for r in ST.features_of_facts(facts).collect()), key=repr)
    assert show(left) == show(rest) != show(everything)


def test_recomputed_profiles_equal_a_full_build(spark, sf0001):
    some = Q.recompute_profiles(spark, sf0001)
    got, touched = some.collect(), {r.entId for r in Q.touched_companies(spark, sf0001).collect()}
    want = [r for r in Q.full_profile_build(spark, sf0001).select(some.columns).collect() if r.entId in touched]
    show = lambda rows: sorted((norm(tuple(r)) for r in rows), key=repr)
    assert 0 < len(got) and show(got) == show(want)


def test_a_run_reads_the_folders_of_its_companies_only(spark, tmp_path):
    from entlens.plans.clean_layer import read_companies, store_by_company

    rows = records(spark, [("ent_a", OLD, f"c{i}", str(i), {"x": "1"}) for i in range(500)])
    store_by_company(rows, str(tmp_path / "layer"))
    got = read_companies(spark, str(tmp_path / "layer"), spark.createDataFrame([("c7",), ("c9",), ("none",)], "entId string"))
    assert sorted(r.entId for r in got.select("entId", F.input_file_name().alias("f")).collect()) == ["c7", "c9"]
    assert "PartitionFilters: []" not in got._jdf.queryExecution().executedPlan().toString()


def test_parts_of_records_without_fields(spark):
    got = bundle_parts(records(spark, [("ent", OLD, "c", None, {}), ("ent", OLD, "c", None, {})]), 1).collect()
    assert sorted((r.part, r.records, r.bundle) for r in got) == [(0, 1, {"ent": [{"_id": None}]}), (1, 1, {"ent": [{"_id": None}]})]


def test_index_update_writes_only_what_differs(spark, tmp_path):
    from entlens.sources.versions import read_documents, update_index, write_index

    path = str(tmp_path / "index")
    docs = spark.range(300).selectExpr("if(id % 2 = 0, 'even', 'odd') as index", "cast(id as string) as id", "'c' as entId", "concat('v', id) as doc")
    write_index(docs, path)
    files = lambda: set(spark.read.parquet(path).inputFiles())
    before = files()
    delta = spark.createDataFrame([("even", "4", "c", "changed"), ("even", "6", "c", "v6"), ("new", "4", "c", "added")], "index string, id string, entId string, doc string")
    assert update_index(delta, path) == 2
    after = files()
    assert len(before - after) == 1
    assert update_index(delta, path) == 0 and files() == after
    got = {(r["index"], r.id): r.doc for r in read_documents(spark, path).collect()}
    assert len(got) == 301 and (got["even", "4"], got["even", "6"], got["new", "4"]) == ("changed", "v6", "added")


def test_readers_see_complete_versions_only(spark, tmp_path):
    from entlens.sources.versions import complete_versions, read_version, write_version

    path = str(tmp_path / "table")
    assert complete_versions(spark, path) == []
    with pytest.raises(ValueError):
        read_version(spark, path)
    for n in (1, 1, 2):
        write_version(spark.range(n), path, f"2020-11-2{n}")
    spark.range(9).write.parquet(f"{path}/versions/2020-11-29")  # stopped before it was noted as complete
    assert (read_version(spark, path).count(), read_version(spark, path, "2020-11-21").count()) == (2, 1)


def test_odd_epochs_are_null(spark):
    from entlens.functions.dates import epoch_text, epoch_timestamp

    values = ["9223372036854775807", "-9223372036854775808", "1605974400000000", "1.6e18", "1605974400.9", "x", None]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(epoch_text("v").alias("text"), epoch_timestamp("v").cast("long").alias("time")).collect()
    assert [r.text for r in rows] == [None] * 4 + ["2020-11-22 00:00:00", None, None]
    assert [r.time for r in rows] == [None] * 4 + [1605974400, None, None]
