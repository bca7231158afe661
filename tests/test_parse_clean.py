"""Parsing and field cleaning on small made-up records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from entlens.functions.dates import epoch_text
from entlens.functions.json_record import parse_record
from entlens.functions.text import is_absent
from entlens.operators.clean import (
    clean_fields,
    drop_blank_fields,
    filter_valid_key,
    normalize_dates,
    normalize_epochs,
    parse_tagged,
)
from entlens.operators.consolidate import dedup_records
from entlens.plans.clean_layer import clean_layer_from

D = dt.date(2020, 11, 21)


def records(spark, rows):
    return spark.createDataFrame([(t, D, m) for t, m in rows], "tbl string, dt date, fields map<string,string>")


def test_parse_record_keeps_numbers_as_written():
    out = parse_record('{"a":1.5492758340E+09,"b":"x|y","c":{"$numberDouble":"NaN"},"d":null,"e":[1, 2.50],"f":true}')
    assert out == {"a": "1.5492758340E+09", "b": "x|y", "c": '{"$numberDouble":"NaN"}', "d": None, "e": "[1,2.50]", "f": "true"}


def test_parse_record_rejects_anything_but_one_object():
    for bad in ['{"a":1', '{"a":1} trailing', '{"a":1}{"b":2}', "[1,2]", '{"a":NaN}', "", "not json"]:
        assert parse_record(bad) is None, bad
    assert parse_record('{"a": 1 }  ') == {"a": "1"}
    assert parse_record("{}") == {}


def test_parse_tagged_splits_on_first_bar_and_rejects_bad_lines(spark):
    # Made-up export lines, including junk and a cut-off record.
    lines = [
        ' ent_news |{"_id":{"$oid":"01"},"entId":"e1","title":"a|b"}',
        "no separator here",
        "ent_news|no brace",
        ' |{"entId":"e1"}',
        'ent_news|{"entId":"e1","title":"cut',
    ]
    df = spark.createDataFrame([(x, D) for x in lines], "line string, dt date")
    ok = parse_tagged(df).collect()
    assert len(ok) == 1
    assert ok[0]["tbl"] == "ent_news" and ok[0]["fields"]["title"] == "a|b"
    reasons = sorted(r["reason"] for r in parse_tagged(df, keep_rejects=True).collect() if r["reason"])
    assert reasons == ["bad_json", "empty_table", "no_brace", "no_separator"]


def test_drop_blank_fields_uses_unicode_white_space(spark):
    df = records(spark, [("t", {"a": "", "b": "  ", "c": "　", "d": None, "e": "x ", "f": "\t\n"})])
    assert drop_blank_fields(df).first()["fields"] == {"e": "x "}


def test_normalize_epochs_cuts_fractions_at_utc_plus_8(spark):
    df = records(spark, [("t", {"createdAt": "1.5360147004E9", "updatedAt": "1605974400.99", "checkedAt": "abc", "x": "1"})])
    out = normalize_epochs(df).first()["fields"]
    assert out == {"createdAt": "2018-09-04 06:45:00", "updatedAt": "2020-11-22 00:00:00", "x": "1"}


def test_normalize_dates_keeps_only_real_dates_from_1800(spark):
    f = {
        "pubDate": "2019-05-0312:00:00",
        "appDate": "2019-02-30",
        "regDate": "0001-01-01",
        "aDate": "2002-09-0",
        "bDate": "20190512",
        "checkTime": "1605974400000",
        "valTo": "2021-01-01",
        "opFrom": "junk",
        "createdAt": "2020-01-01 00:00:00",
        "name": "2019-02-30",
        "cDate": "1800-01-01",
    }
    out = normalize_dates(records(spark, [("t", f)])).first()["fields"]
    assert out == {
        "pubDate": "2019-05-03",
        "valTo": "2021-01-01",
        "opFrom": "junk",
        "createdAt": "2020-01-01 00:00:00",
        "name": "2019-02-30",
        "cDate": "1800-01-01",
    }


def test_lenient_dates_remove_only_dates_up_to_1800(spark):
    f = {"aDate": "1800-01-01", "bDate": "1799-12-31", "cDate": "1800-01-02x", "dDate": "  ", "eDate": "2019-02-30", "fDate": None}
    out = normalize_dates(records(spark, [("t", f)]), keep_invalid=True).first()["fields"]
    assert out == {"cDate": "1800-01-02", "dDate": "  ", "eDate": "2019-02-30", "fDate": None}


def test_key_filter_drops_junk_and_missing_keys(spark):
    rows = [
        ("ent_news", {"entId": "e1"}),
        ("ent_news", {"entId": "empty"}),
        ("ent_news", {"entId": ""}),
        ("ent_news", {"entId": " "}),
        ("ent_news", {"title": "x"}),
        ("ent_invest_company", {"entId": "e1", "brunch": "b"}),
        ("ent_invest_company", {"entId": "e1", "brunch": "b", "isBrunch": "1"}),
        ("ent_news", {"entId": "Empty"}),
    ]
    kept = filter_valid_key(records(spark, rows)).collect()
    assert sorted((r["tbl"], r["entId"]) for r in kept) == [("ent_invest_company", "e1"), ("ent_news", "Empty"), ("ent_news", "e1")]


def test_dedup_keeps_changed_copies_and_the_earliest_folder(spark):
    schema = "tbl string, dt date, entId string, mongoId string, fields map<string,string>"
    rows = [
        ("ent_contacts", dt.date(2020, 11, 22), "e1", "01", {"content": "a", "source": "[1]"}),
        ("ent_contacts", dt.date(2020, 11, 21), "e1", "01", {"content": "a", "source": "[1]"}),
        ("ent_contacts", dt.date(2020, 11, 22), "e1", "01", {"source": "[1,2]", "content": "a"}),
    ]
    out = sorted(dedup_records(spark.createDataFrame(rows, schema)).collect(), key=lambda r: r["copies"])
    assert [(r["dt"], r["copies"], r["fields"]["source"]) for r in out] == [
        (dt.date(2020, 11, 22), 1, "[1,2]"),
        (dt.date(2020, 11, 21), 2, "[1]"),
    ]


def test_clean_fields_runs_blank_epoch_and_date_steps_in_order(spark):
    df = records(spark, [("t", {"createdAt": " ", "pubDate": "2019-01-01", "title": ""})])
    assert clean_fields(df).first()["fields"] == {"pubDate": "2019-01-01"}


def test_cleaning_in_one_pass_equals_the_single_steps(spark):
    values = ["", "　", "x", "1549275834.9", "1e3", "-62135596801", "99999999999999999999", "2019-02-30", "2019-02-28 10:00", "1799-12-31", "1800-01-01"]
    keys = ["createdAt", "updatedAt", "pubDate", "valFrom", "opFrom", "name"]
    df = records(spark, [("t", {k: v for k in keys}) for v in values])
    steps = normalize_dates(normalize_epochs(drop_blank_fields(df)))
    assert [r["fields"] for r in clean_fields(df).collect()] == [r["fields"] for r in steps.collect()]


def test_a_filter_on_the_company_does_not_repeat_the_cleaning(spark):
    def passes(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("transform_values(")

    df = records(spark, [("t", {"entId": "c1", "name": "x"})])
    layer = clean_layer_from(df)
    assert passes(layer.filter("entId > 'a'")) == passes(layer) == 1
    assert layer.filter("entId > 'a'").first()["fields"] == {"name": "x"}


def test_epochs_in_any_notation_and_blank_texts(spark):
    rows = [("1.546300800E9",), ("1546300800.9",), (" 1546300800 ",), ("",), ("x",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in df.select(epoch_text("t")).collect()] == ["2019-01-01 08:00:00"] * 3 + [None] * 3
    texts = [("a",), (" \n a",), ("",), (" 　\n",), (None,)]
    assert [r[0] for r in spark.createDataFrame(texts, "t string").select(is_absent("t")).collect()] == [False, False, True, True, True]
