"""Search documents, bundles, profile views and loads against plain Python over the clean layer."""

from __future__ import annotations

import json
from collections import Counter, defaultdict

import pytest

from entlens.functions.text import oid
from entlens.operators import documents as X, features as A
from entlens.plans import profile as P, queries as Q
from entlens.plans.clean_layer import clean_layer
from entlens.sources.tables import read_table


@pytest.fixture(scope="module")
def layer(spark, sf0001):
    return clean_layer(spark, sf0001).collect()


@pytest.fixture(scope="module")
def profiles(spark, sf0001):
    return {r.entId: r.asDict() for r in Q.full_profile_build(spark, sf0001).collect()}


@pytest.mark.parametrize("table", sorted(X.RENAMED_DOCS))
def test_documents_rename_the_fields_of_each_record(spark, sf0001, layer, table):
    pairs = X.RENAMED_DOCS[table]
    want = Counter((r.mongoId, r.entId, *(r.fields.get(source) for source, _ in pairs)) for r in layer if r.tbl == table)
    got = X.renamed_docs(spark.createDataFrame(layer, "tbl string, dt date, entId string, mongoId string, fields map<string,string>"), table)
    assert got.columns == ["mongoId", "entId", *(name for _, name in pairs)] and want == Counter(map(tuple, got.collect()))


def test_plain_documents_of_all_collections(spark, sf0001, layer):
    want = Counter()
    for r in layer:
        if r.tbl in X.RENAMED_DOCS:
            doc = {name: r.fields[source] for source, name in X.RENAMED_DOCS[r.tbl] if source in r.fields}
            want[r.tbl, r.mongoId, r.entId, json.dumps(doc, sort_keys=True)] += 1
    got = Q.renamed_child_docs(spark, sf0001).collect()
    assert want == Counter((r["index"], r.mongoId, r.entId, json.dumps(json.loads(r.doc), sort_keys=True)) for r in got)


def test_master_documents_show_profile_fields(spark, sf0001, profiles):
    rows = Q.master_search_docs(spark, sf0001).collect()
    assert len(rows) == len(profiles) and not set(P.HELPER_COLUMNS) & set(rows[0].asDict())
    for r in rows:
        p = profiles[r.entId]
        assert r.mongoId == r.entId and r.entName == (p["entName"] if (p["entName"] or "").strip() else None)
        assert r.salaryAvg == (None if p["salaryAvg"] is None else pytest.approx(p["salaryAvg"], abs=0.005))
        assert r.location == (None if p["location"] is None else p["location"]["coordinates"])


def test_profile_views_fill_in_defaults(spark, sf0001, layer, profiles):
    having = defaultdict(set)
    for r in layer:
        having[r.tbl].add(r.entId)
    rows = {r.entId: r for r in Q.profile_defaults(spark, sf0001).collect()}
    stats = {r.entId: r for r in Q.profile_stats_view(spark, sf0001).collect()}
    assert rows.keys() == stats.keys() == profiles.keys() and (len(A.IS_FLAGS), len(A.NO_FLAGS)) == (7, 30)
    for company, r in rows.items():
        assert all(r[c] in (0, 1) and stats[company][c] == r[c] for c in (*A.IS_FLAGS, *A.NO_FLAGS))
        for table, flag in (("ent_apps", "noApp"), ("ent_news", "noNews"), ("ent_patent", "noPatent"), ("ent_cert", "noCert"), ("ent_brand", "noBrand")):
            assert r[flag] == (company not in having[table])
        assert r.patentCount is None if company not in having["ent_patent"] else r.patentCount > 0


def test_bundles_hold_all_records_of_known_companies(spark, sf0001, layer):
    known = {r.entId for r in layer if r.tbl == "ent"}
    want = Counter((r.entId, r.tbl) for r in layer if r.entId in known)
    got = {r.entId: r.bundle for r in Q.company_bundles(spark, sf0001).collect()}
    assert {(e, t): len(recs) for e, b in got.items() for t, recs in b.items()} == want
    content = lambda i, f: (i, *sorted((k, v) for k, v in f.items() if k != "_id"))
    assert Counter(content(x["_id"], x) for b in got.values() for recs in b.values() for x in recs) == Counter(content(r.mongoId, r.fields) for r in layer if r.entId in known)


def test_pruned_bundles_keep_present_fields(spark, odd):
    bundles = Q.prune_bundles(spark, odd).collect()
    fields = [v for r in bundles for recs in r.bundle.values() for x in recs for v in x.values()]
    assert fields and all(v is not None and v.strip() for v in fields)
    assert sum(len(r.bundle.get("ent", [])) for r in bundles) == read_table(spark, odd, "ent").filter("entId is not null").count()


def test_lines_are_accepted_or_rejected_with_a_reason(spark, odd):
    rejects = Q.parse_rejects(spark, odd).collect()
    assert rejects and all(r.reason for r in rejects)
    assert len(rejects) + Q.parse_tagged_lines(spark, odd).count() == read_table(spark, odd, "export_lines").count()


def test_a_loaded_collection_and_its_rejects_are_all_its_lines(spark, odd):
    lines = [r.fields for r in Q.parse_tagged_lines(spark, odd).filter("tbl = 'ent_patent'").collect()]
    rows, rejects = Q.load_collection_export(spark, odd).collect(), Q.load_collection_rejects(spark, odd).collect()
    named = [json.loads(f["_id"])["$oid"] for f in lines if (f.get("_id") or "").startswith("{")]
    assert Counter(named) == Counter(r.mongoId for r in rows) and len(rows) + len(rejects) == len(lines)
    assert Counter(f.get("pubNo") for f in lines if (f.get("pubNo") or "").strip()) == Counter(r.pubNo for r in [*rows, *rejects] if r.pubNo)


def test_wide_coverage_equals_the_long_form(spark, sf0001):
    wide = {r.entId: r.asDict() for r in Q.coverage_by_collection(spark, sf0001).collect()}
    long = Q.coverage_count_job(spark, sf0001).collect()
    assert wide.keys() == {r.entId for r in long}
    assert all(r.n in wide[r.entId].values() and r.last_time in wide[r.entId].values() for r in long)


def test_counts_without_filters(spark, sf0001, layer):
    contacts = Counter(r.entId for r in P.typed_rows(spark, sf0001, "ent_contacts").collect())
    invested = {r.entId for r in layer if r.tbl == "ent_invest_company"}
    for r in Q.unfiltered_contact_invest_counts(spark, sf0001).collect():
        assert (r.contactCount or 0) == contacts[r.entId] and (r.noInvest == 0) == (r.entId in invested)
