"""Features and classification on small made-up rows."""

from __future__ import annotations

import datetime as dt

from entlens.operators import classify, features as A
from entlens.operators.clean import filter_active
from entlens.operators.documents import app_docs, source_labels

D = dt.date(2020, 11, 21)
REC = "tbl string, dt date, entId string, mongoId string, fields map<string,string>"


def recs(spark, rows):
    return spark.createDataFrame([(t, D, e, m, f) for t, e, m, f in rows], REC)


def test_trademark_without_end_date_counts_in_neither(spark):
    r = recs(spark, [("ent_trademark", "e1", "1", {"name": "x"}), ("ent_trademark", "e1", "2", {"propertyEndDate": "2030-01-01"})])
    row = A.trademark_features(r).first()
    assert (row["noTrademark"], row["tmValidCount"], row["tmInvalidCount"]) == (0, 1, 0)


def test_wrapped_download_count_is_zero_in_features_and_null_in_documents(spark):
    r = recs(spark, [
        ("ent_apps", "e1", "1", {"appDownloadCount": '{"$numberDouble":"NaN"}', "appFraction": "4.5"}),
        ("ent_apps", "e1", "2", {"appDownloadCount": "3000000000", "appFraction": "bad"}),
    ])
    row = A.app_features(r).first()
    assert (row["appCount"], row["appDownloadCount"], row["appScoreAvg"]) == (2, 3000000000, 2.25)
    docs = sorted(app_docs(r).collect(), key=lambda x: x["mongoId"])
    assert [d["appDownloadCount"] for d in docs] == [None, None]
    assert [d["appFraction"] for d in docs] == [4.5, None]


def test_growth_flags_are_independent(spark):
    r = recs(spark, [("ent_growingup", "e1", "1", {"category": " 1"}), ("ent_growingup", "e1", "2", {"category": "3"}),
                     ("ent_growingup", "e1", "3", {"category": "x"})])
    row = A.growth_flags(r).first()
    assert (row["isGazelle"], row["isUnicorn"], row["isHighTech"]) == (1, 0, 1)


def test_funding_round_latest_date_ties_to_smaller_id(spark):
    r = recs(spark, [
        ("ent_funding_event", "e1", "b", {"stag": "B", "pubDate": "2019-01-01"}),
        ("ent_funding_event", "e1", "a", {"stag": "A", "pubDate": "2019-01-01"}),
        ("ent_funding_event", "e1", "c", {"stag": "C", "pubDate": "1969-01-01"}),
    ])
    row = A.funding_round(r).first()
    assert (row["financingCount"], row["stag"]) == (3, "A")


def test_same_id_with_changed_sources_counts_twice(spark):
    rows = [("01", "e1", 1, "a", [("x", "u")]), ("01", "e1", 1, "a", [("x", "u"), ("y", "v")]), ("02", "e1", 6, "f", None)]
    df = spark.createDataFrame([({"$oid": o}, e, t, c, s) for o, e, t, c, s in rows],
                               "_id struct<`$oid`:string>, entId string, type int, content string, source array<struct<name:string,url:string>>")
    row = A.contact_features(df).first()
    assert (row["noMobile"], row["noTel"], row["contactCount"]) == (0, 1, 2)


def test_defaults_for_a_company_without_children(spark):
    df = spark.createDataFrame([("e1",)], "entId string")
    row = A.apply_defaults(df).first()
    assert row["isTop500"] == 0 and row["noPatent"] == 1 and row["patentCount"] is None


def test_org_type_rules_first_list_wins(spark, sf001):
    from entlens.sources.tables import read_table

    rules = read_table(spark, sf001, "rule_terms")
    df = spark.createDataFrame(
        [("e1", None, "农民专业合作经济组织"), ("e2", None, "非法人分支机构"), ("e3", "外资", "个体工商户"), ("e4", None, None),
         ("e5", None, "某某组织")],
        "entId string, agentType string, entTypeCN string",
    )
    out = {r["entId"]: r["agentType"] for r in classify.classify_org_type(df, rules).collect()}
    assert out == {"e1": "农资", "e2": "国营", "e3": "外资", "e4": None, "e5": "其他类型"}


def test_status_and_activity(spark):
    df = spark.createDataFrame([("e1", "123注销", "x"), ("e2", "存续（在营）", "x"), ("e3", "注销", "x"), ("e4", None, "x"),
                                ("e5", "存续", " ")], "entId string, corpStatusString string, opScope string")
    status = {r["entId"]: r["s"] for r in df.select("entId", classify.normalize_status("corpStatusString").alias("s")).collect()}
    assert status == {"e1": None, "e2": "存续", "e3": "注销", "e4": None, "e5": "存续"}
    assert sorted(r["entId"] for r in filter_active(df).collect()) == ["e1", "e2", "e4"]


def test_taxonomy_paths_and_industry(spark):
    tax = spark.createDataFrame(
        [("A", None, "农业", 1), ("01", "A", "种植", 2), ("011", "01", "谷物", 3), ("B", None, "谷物", 4),
         ("99", "Z", "孤儿", 5), ("02", None, "坏根", 6)],
        "id string, pid string, name string, ord int",
    )
    paths = {r["id"]: r["path"] for r in classify.taxonomy_paths(tax).collect()}
    assert paths == {"A": "农业", "01": "农业,种植", "011": "农业,种植,谷物", "B": "谷物", "99": None, "02": None}
    lookup = classify.name_lookup(classify.taxonomy_paths(tax))
    df = spark.createDataFrame([("e1", " 种植 ", "谷物"), ("e2", None, "x，谷物；种植"), ("e3", "无", "无")], "entId string, category string, opScope string")
    out = {r["entId"]: (r["industryCategory"], r["level1"]) for r in classify.classify_industry(df, lookup).collect()}
    assert out == {"e1": ("农业,种植", "农业"), "e2": ("农业,种植,谷物", "农业"), "e3": (None, None)}


def test_fill_products_skips_placeholders(spark):
    sites = spark.createDataFrame(
        [({"$oid": "1"}, "e1", "a-b★,c,d", 1.0, None), ({"$oid": "2"}, "e1", "请填写站点关键词", 9.0, None),
         ({"$oid": "3"}, "e2", "---", 1.0, None)],
        "_id struct<`$oid`:string>, entId string, domainKeyword string, createdAt double, updatedAt double",
    )
    df = spark.createDataFrame([("e1", None), ("e2", " "), ("e3", "p")], "entId string, products string")
    out = {r["entId"]: r["products"] for r in classify.fill_products(df, sites).collect()}
    assert out == {"e1": "ab,c", "e2": None, "e3": "p"}


def test_scope_terms(spark):
    df = spark.createDataFrame([("许可项目：食品销售（凭许可证经营）；一般项目：服装、鞋帽. 日用品 ,,",)], "s string")
    assert df.select(classify.scope_terms("s").alias("t")).first()["t"] == "食品销售,服装,鞋帽,日用品"


def test_source_labels_order_and_plain_annual_report(spark):
    classes = {"B2B": ["商贸通"], "年报": ["年报", "企业年报公示"], "其他": ["官网"]}
    df = spark.createDataFrame([([("商贸", "u"), ("年报", "u"), ("未知", "u"), ("年报公示", "u"), (None, "u"), ("商贸", "u")],)],
                               "source array<struct<name:string,url:string>>")
    out = df.select(source_labels(df["source"], classes).alias("l")).first()["l"]
    assert out == "B2B-商贸#年报#年报-年报公示#B2B-商贸"


def test_positions_match_a_window_even_for_one_huge_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from entlens.operators.consolidate import positions

    rows = [("hot", i) for i in range(500)] + [("k%d" % (i % 7), i) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {(r["g"], r["v"]): r["_pos"] for r in positions(df, "g", [F.col("v")], parts=8).collect()}
    w = Window.partitionBy("g").orderBy("v")
    want = {(r["g"], r["v"]): r["p"] for r in df.withColumn("p", F.row_number().over(w) - 1).collect()}
    assert got == want


def test_features_are_combined_as_one_value_per_frame(spark):
    a = spark.createDataFrame([("x", 1, 0, "A"), ("y", 2, 1, None)], "entId string, n int, noInvest int, stag string")
    b = spark.createDataFrame([("x", 1, ["t"]), ("z", 0, None)], "entId string, noInvest int, titles array<string>")
    combined = A.combine_features([a, b])
    assert {r.entId: tuple(r)[1:] for r in combined.collect()} == {
        "x": (1, 0, "A", ["t"]), "y": (2, 1, None, None), "z": (None, 0, None, None),
    }
    aggregate = next(x for x in combined._jdf.queryExecution().analyzed().toString().splitlines() if "Aggregate" in x)
    assert aggregate.count("first(") == 2 and "min(" not in aggregate
