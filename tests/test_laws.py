"""Laws the queries without an SQL statement must keep, checked on sf0.01."""

from __future__ import annotations

import json
import math
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from entlens.functions.json_record import parse_record
from entlens.plans import queries as Q


def _key(df):
    return df.select("tbl", "entId", "mongoId", F.to_json(F.sort_array(F.map_entries("fields"))).alias("f"))


def test_unbundle_gives_back_the_clean_records_of_masters(spark, sf001):
    layer = Q.clean_layer_build(spark, sf001)
    masters = layer.filter("tbl = 'ent'").select("entId").distinct()
    want = _key(layer.join(masters, "entId", "left_semi")).distinct()
    got = _key(Q.unbundle_companies(spark, sf001)).distinct()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_hot_key_estimates_hold_their_error_bound(spark, sf001):
    f = 0.1
    est = Q.hot_key_sample(spark, sf001).collect()
    assert [r["rank"] for r in est] == list(range(1, len(est) + 1))
    counts = Counter()
    for line in pq.read_table(os.path.join(sf001, "export_lines.parquet")).column("line").to_pylist():
        if line is None or "|" not in line or "{" not in line or not line.split("|", 1)[0].strip():
            continue
        rec = parse_record(line[line.index("{"):])
        if rec is not None and rec.get("entId") is not None:
            counts[rec["entId"]] += 1
    total = sum(counts.values())
    for r in est:
        t = counts[r["entId"]]
        assert abs(r["est"] - t) <= 4 * math.sqrt(t * (1 - f) / f) + 1 / f
    heavy = {k for k, n in counts.items() if n >= 0.05 * total}
    assert heavy <= {r["entId"] for r in est}
    again = Q.hot_key_sample(spark, sf001).collect()
    assert [tuple(r) for r in again] == [tuple(r) for r in est]


def test_exact_copies_add_up_to_the_keyed_records(spark, sf001):
    copies = Q.exact_duplicate_records(spark, sf001).agg(F.sum("copies")).first()[0]
    keyed = Q.drop_invalid_keys(spark, sf001).count()
    contacts = spark.read.parquet(os.path.join(sf001, "ent_contacts.parquet"))
    from entlens.functions.text import is_valid_key

    valid_contacts = contacts.filter(F.coalesce(is_valid_key("entId"), F.lit(False))).count()
    assert copies == keyed + valid_contacts


def test_recomputed_profiles_equal_the_full_build(spark, sf001):
    touched = Q.recompute_profiles(spark, sf001)
    full = Q.full_profile_build(spark, sf001).join(touched.select("entId"), "entId", "left_semi")
    cols = [c for c in touched.columns if c not in ("location",)]
    assert touched.select(*cols).exceptAll(full.select(*cols)).count() == 0


def test_system_tags_follow_their_parts(spark, sf001):
    from decimal import Decimal, InvalidOperation, ROUND_HALF_UP

    def by_id(df):
        return {r["entId"]: r for r in df.collect()}

    merged = by_id(Q.merge_master_versions(spark, sf001))
    status = by_id(Q.normalize_status(spark, sf001))
    abnormal = by_id(Q.abnormal_features(spark, sf001))
    presence = by_id(Q.presence_flags(spark, sf001))
    growth = by_id(Q.growth_flags(spark, sf001))
    funding = by_id(Q.funding_round(spark, sf001))
    org = by_id(Q.classify_org_type(spark, sf001))
    certs = by_id(Q.cert_features(spark, sf001))
    industry = by_id(Q.classify_industry(spark, sf001))
    products = by_id(Q.fill_products(spark, sf001))
    got = by_id(Q.system_tags(spark, sf001))

    def flag(table, ent, name, default):
        row = table.get(ent)
        return default if row is None or row[name] is None else row[name]

    def num(text, integer=False):
        if text is None:
            return None
        t = text.strip()
        try:
            if integer:
                return int(t) if t.lstrip("+-").isdigit() else None
            return Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        except (InvalidOperation, ValueError):
            return None

    assert set(got) == set(merged)
    for ent, m in merged.items():
        parts = [status[ent]["status"]]
        for table, name, tag in ((abnormal, "isAbnormally", "经营异常"), (presence, "isTop500", "500强企业"),
                                 (growth, "isGazelle", "瞪羚企业"), (growth, "isUnicorn", "独角兽企业"),
                                 (growth, "isHighTech", "高新企业"), (presence, "isStock", "上市企业")):
            parts.append(tag if flag(table, ent, name, 0) == 1 else None)
        parts.append(funding[ent]["stag"] if ent in funding else None)
        parts.append("A级纳税人" if flag(presence, ent, "isTaxARate", 0) == 1 else None)
        parts.append(org[ent]["agentType"])
        cap, cur = num(m["regCaption"]), m["regCapCurCN"]
        if cap is not None and cur is not None and cur.strip() and abs(cap) < Decimal(10) ** 18:
            parts.append(f"注册资本{cap}" + ("万元" if cur == "人民币" else "万" + cur))
        lo, hi = num(m["employeesMin"], True), num(m["employeesMax"], True)
        if hi is not None and hi != 0 and abs(hi) < 2**31:
            lo_text = "" if lo is None or abs(lo) >= 2**31 else str(lo)
            parts.append(f"公司人数{lo_text}-{hi}人")
        parts += list((certs.get(ent) or {"certType": None})["certType"] or [])
        parts += [industry[ent]["industryCategory"], products[ent]["products"]]
        kept = [p for p in parts if p is not None and p.strip()]
        assert got[ent]["systemTags"] == (",".join(kept) if kept else None), ent
