"""Named queries over one export folder.

Each function takes a session and the folder holding the export tables and
returns a DataFrame.  They compose the operators of :mod:`entlens.operators`
and read only the tables and collections they need: typed tables are
pruned by column, export lines by collection tag before any JSON decode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.functions.dates import clean_date, day_start_epoch, epoch_timestamp, is_date_key
from entlens.functions.json_record import parse_json_record
from entlens.functions.numbers import to_decimal2, to_int32
from entlens.functions.text import is_present, nullif_blank, oid, order_key
from entlens.operators import classify, documents as X, features as A, reports as C
from entlens.operators.clean import (
    clean_fields,
    coerce_numbers,
    drop_blank_fields,
    filter_active,
    filter_region,
    filter_valid_key,
    key_reason,
    normalize_dates,
    normalize_epochs,
    parse_tagged,
    prune_bundle,
    split_tagged,
    typed_to_records,
    value_text,
)
from entlens.operators.consolidate import (
    bundle,
    canonical_entries,
    dedup_records,
    distinct_rows,
    explode_bundle,
    MASTER,
    lookup,
    master_keys,
    orphans,
    require_children,
    require_master,
    sortable_map,
    union_snapshots,
    unsortable_map,
    valid_rows,
)
from entlens.operators.rules import load_rules
from entlens.plans import profile as P
from entlens.plans.clean_layer import clean_layer, materialize_clean_layer, raw_records, read_companies, store_by_company
from entlens.session import checkpoint_root, scratch_path
from entlens.sources.tables import read_table

AS_OF = P.AS_OF
FULL_DT = P.FULL_DT
DELTA_DTS = P.DELTA_DTS

# The full export's cutoff, 2020-11-22 00:00 at UTC+8, and the first delta day.
FULL_CUTOFF = 1605974400
DAY_SECONDS = 86400


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "export_lines")


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parse_tagged(_lines(spark, root))


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rule_terms")


def _merged(spark: SparkSession, root: str, dts=None) -> DataFrame:
    return P.merged_master(spark, root, dts)


# ---------------------------------------------------------------------------
# Batch jobs
# ---------------------------------------------------------------------------


def clean_layer_build(spark: SparkSession, root: str) -> DataFrame:
    """Every record of every collection parsed, cleaned, keyed and kept once,
    with the earliest export folder it appeared in."""
    return clean_layer(spark, root)


def full_profile_build(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per company: merged master fields, classifications,
    all child-table features with defaults, and system tags."""
    return P.build_profiles(spark, root)


def coverage_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Per company with a master record and per collection: clean record
    count and last change time."""
    return C.coverage(clean_layer(spark, root))


def _similarity_companies(spark: SparkSession, root: str) -> DataFrame:
    """Scoring inputs, checkpointed once to the shared checkpoint folder:
    block-size checks and the pair scoring then read the materialized
    companies instead of re-running the merge and classification."""
    checkpoint_root(spark)
    return P.similarity_companies(spark, root).checkpoint(eager=True)


# ---------------------------------------------------------------------------
# Sources, extracts and sinks
# ---------------------------------------------------------------------------


# Declared schema of patent records loaded from their export.
PATENT_FIELDS = ("name", "appNo", "pubNo", "type")
PATENT_DATES = ("pubDate", "appDate")


def _patent_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = parse_tagged(_lines(spark, root), tables=["ent_patent"])
    f = F.col("fields")
    return rows.select(
        F.get_json_object(f.getItem("_id"), "$['$oid']").alias("mongoId"),
        f.getItem("entId").alias("entId"),
        *[nullif_blank(f.getItem(c)).alias(c) for c in PATENT_FIELDS],
        *[clean_date(f.getItem(c)).alias(c) for c in PATENT_DATES],
        epoch_timestamp(f.getItem("createdAt")).alias("createdAt"),
    )


def load_collection_export(spark: SparkSession, root: str) -> DataFrame:
    """Patent export lines as a typed table; records without a record id are
    rejected (see :func:`load_collection_rejects`)."""
    return _patent_rows(spark, root).filter(F.col("mongoId").isNotNull())


def load_collection_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The patent records that do not fit the declared schema."""
    return _patent_rows(spark, root).filter(F.col("mongoId").isNull()).withColumn("reason", F.lit("missing _id"))


def coverage_by_collection(spark: SparkSession, root: str) -> DataFrame:
    """Coverage pivoted to one row per company: a count and a last-change
    column per collection, for wide exports."""
    long = C.coverage(clean_layer(spark, root))
    tables = sorted(set(P.CLEAN_FEATURE_TABLES) | {"ent", "ent_contacts", "ent_recruit", "ent_website", "ent_cert",
                                                   "ent_alterinfo", "ent_key_person", "ent_shareholder"})
    return C.coverage_wide(long, tables)


def union_dated_exports(spark: SparkSession, root: str) -> DataFrame:
    """The full and two daily certificate loads as one table."""
    cols = [oid("_id").alias("mongoId"), "entId", "certNo", "pubDate", "dt"]
    loads = [read_table(spark, root, "ent_cert", [d]).select(*cols) for d in (FULL_DT, *DELTA_DTS)]
    return union_snapshots(loads)


def unwrap_object_ids(spark: SparkSession, root: str) -> DataFrame:
    """Contacts with the wrapped record id as plain ``mongoId`` text."""
    return read_table(spark, root, "ent_contacts").select(oid("_id").alias("mongoId"), "entId", "type", "content")


# ---------------------------------------------------------------------------
# Cleaning stages
# ---------------------------------------------------------------------------


def parse_tagged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Accepted export lines as ``(tbl, dt, fields)``."""
    return _parsed(spark, root)


def parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected export lines with their reason."""
    return parse_tagged(_lines(spark, root), keep_rejects=True).filter(F.col("reason").isNotNull())


def drop_blank_fields_query(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records without absent fields."""
    return drop_blank_fields(_parsed(spark, root))


def normalize_epochs_query(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records with epoch times as UTC+8 wall-clock text."""
    return normalize_epochs(drop_blank_fields(_parsed(spark, root)))


def normalize_dates_query(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records with date fields as real ``yyyy-MM-dd`` dates."""
    return normalize_dates(normalize_epochs(drop_blank_fields(_parsed(spark, root))))


def normalize_dates_lenient(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records with only pre-1800 dates removed, other dates kept."""
    return normalize_dates(_parsed(spark, root), keep_invalid=True)


def drop_invalid_keys(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned records with a usable company key (and investment rows with
    the branch flag)."""
    return clean_fields(filter_valid_key(_parsed(spark, root))).select("tbl", "dt", "entId", "fields")


def coerce_master_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Master rows with capital and head-count bounds typed."""
    ent = read_table(spark, root, "ent")
    return coerce_numbers(ent).select(oid("_id").alias("mongoId"), "entId", "regCaption", "employeesMin", "employeesMax")


def exact_duplicate_records(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned, keyed records of the export lines and contacts, one row per
    distinct content with its earliest folder and number of copies."""
    contacts = typed_to_records(read_table(spark, root, "ent_contacts"), "ent_contacts")
    recs = clean_fields(filter_valid_key(_parsed(spark, root).unionByName(contacts))).select("tbl", "dt", "entId", "fields")
    grouped = recs.groupBy("tbl", "entId", canonical_entries("fields").alias("_e")).agg(
        F.min("dt").alias("dt"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select("tbl", "entId", F.map_from_entries("_e").alias("fields"), "dt", "copies")


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and folder: lines read, rejected, dropped for their
    key, date fields removed, and exact copies.

    One scan and decode: a first aggregate groups kept records by content
    within (collection, folder) and sums the other counts alongside; a
    second, small aggregate rolls those groups up per (collection, folder).
    """
    s = split_tagged(_lines(spark, root))
    parsed = s.withColumn("fields", F.when(F.col("reason").isNull(), parse_json_record(F.col("payload"))))
    parsed = parsed.withColumn("rejected", F.col("fields").isNull())
    blank = drop_blank_fields(parsed.withColumn("fields", F.coalesce("fields", F.create_map().cast("map<string,string>"))))
    epochs = normalize_epochs(blank)
    before = F.size(F.map_filter("fields", lambda k, v: is_date_key(k)))
    dated = normalize_dates(epochs.withColumn("_before", before))
    dated = dated.withColumn("_bad", F.col("_before") - F.size(F.map_filter("fields", lambda k, v: is_date_key(k))))
    keyed = dated.withColumn("_junk", ~F.col("rejected") & key_reason(dated).isNotNull())
    kept = ~F.col("rejected") & ~F.col("_junk")
    groups = keyed.groupBy("tbl", "dt", F.when(kept, canonical_entries("fields")).alias("_e")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if("rejected").alias("_rej"),
        F.count_if("_junk").alias("_junk"),
        F.sum(F.when(~F.col("rejected"), F.col("_bad")).otherwise(0)).alias("_bad"),
    )
    return groups.groupBy("tbl", "dt").agg(
        F.sum("_n").alias("lines"),
        F.sum("_rej").alias("rejected"),
        F.sum("_junk").alias("junk_key"),
        F.sum("_bad").cast("bigint").alias("bad_dates"),
        F.coalesce(F.sum(F.when(F.col("_e").isNotNull(), F.col("_n") - 1)), F.lit(0)).cast("bigint").alias("duplicates"),
    )


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the export-line cleaning stages, from one scan: kept
    records are grouped by content, then every stage is a sum over groups."""
    s = split_tagged(_lines(spark, root))
    parsed = s.withColumn("fields", F.when(F.col("reason").isNull(), parse_json_record(F.col("payload"))))
    parsed = parsed.withColumn("_ok", F.col("fields").isNotNull())
    ok = F.col("_ok")
    keyed = parsed.withColumn("_kept", ok & F.coalesce(key_reason(parsed).isNull(), F.lit(False)))
    keyed = keyed.withColumn("fields", F.when(F.col("_kept"), F.col("fields")))
    cleaned = clean_fields(keyed.withColumn("fields", F.coalesce("fields", F.create_map().cast("map<string,string>"))))
    groups = cleaned.groupBy(
        "tbl",
        F.when(F.col("_kept"), F.col("fields").getItem("entId")).alias("entId"),
        F.when(F.col("_kept"), canonical_entries("fields")).alias("_e"),
        F.col("_kept"),
    ).agg(F.count(F.lit(1)).alias("_n"), F.count_if(ok).alias("_parsed"))
    totals = groups.agg(
        F.sum("_n").alias("read"),
        F.sum("_parsed").alias("parsed"),
        F.sum(F.when(F.col("_kept"), F.col("_n")).otherwise(0)).alias("valid_key"),
        F.count_if(F.col("_kept")).alias("distinct"),
        F.count_distinct(F.when(F.col("_kept"), F.col("entId"))).alias("companies"),
    )
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("stage"), F.col(n).cast("bigint").alias("rows")) for n in ("read", "parsed", "valid_key", "distinct", "companies")])
        ).alias("_s")
    ).select("_s.*")


def record_field_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and field name: records carrying the field."""
    return C.field_usage(drop_blank_fields(_parsed(spark, root)))


def hot_key_sample(spark: SparkSession, root: str, fraction: float = 0.1, k: int = 10, seed: int = 42) -> DataFrame:
    """The heaviest company keys of the export lines, estimated from a
    seeded sample that is taken before any line is decoded."""
    lines = C.sample_rows(_lines(spark, root), fraction, seed)
    keys = parse_tagged(lines).select(F.col("fields").getItem("entId").alias("entId")).filter(F.col("entId").isNotNull())
    return C.hot_keys(keys, "entId", fraction, k)


# ---------------------------------------------------------------------------
# Consolidation
# ---------------------------------------------------------------------------


def merge_master_versions(spark: SparkSession, root: str) -> DataFrame:
    """One merged master row per company."""
    return P.merged_view(_merged(spark, root))


def _master_ids(spark: SparkSession, root: str) -> DataFrame:
    """Companies with a master record.  Master records come from the typed
    master table only (export lines carry the other collections), so this
    reads that table and decodes no export line."""
    return master_keys(clean_layer(spark, root, [MASTER]))


def company_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Per company with a master record: collection -> its clean records."""
    return bundle(require_master(clean_layer(spark, root), masters=_master_ids(spark, root)))


def unbundle_companies(spark: SparkSession, root: str) -> DataFrame:
    """Company bundles split back into rows per collection."""
    return explode_bundle(company_bundles(spark, root))


def orphan_records(spark: SparkSession, root: str) -> DataFrame:
    """Companies with child records but no master record, counted per
    collection."""
    return orphans(clean_layer(spark, root), masters=_master_ids(spark, root)).groupBy("entId", "tbl").agg(F.count(F.lit(1)).alias("n"))


def companies_with_children(spark: SparkSession, root: str) -> DataFrame:
    """Master companies with records in other collections."""
    return require_children(clean_layer(spark, root), masters=_master_ids(spark, root))


def lookup_records(spark: SparkSession, root: str) -> DataFrame:
    """Bulk lookup of contacts by (company, content) probes: every stored
    pair and its reversed-content twin."""
    contacts = read_table(spark, root, "ent_contacts")
    both = contacts.filter(is_present("entId") & is_present("content"))
    pairs = both.select("entId", "content").distinct()
    probes = pairs.unionByName(pairs.select("entId", F.reverse("content").alias("content"))).distinct()
    stored = contacts.select("entId", "content", oid("_id").alias("mongoId"), "type")
    return lookup(stored, probes, ["entId", "content"], [F.col("mongoId"), F.col("type").isNull().alias("_no_type"), F.col("type")])


def prune_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Raw bundles of master, contact and certificate rows with absent
    fields removed from every record."""
    parts = []
    for t in ("ent", "ent_contacts", "ent_cert"):
        df = read_table(spark, root, t)
        pairs = []
        for c in df.columns:
            pairs += [F.lit(c), value_text(df, c)]
        parts.append(df.select(F.lit(t).alias("tbl"), "entId", oid("_id").alias("_oid"), F.create_map(*pairs).alias("rec")))
    rows = union_snapshots(parts).filter(F.col("entId").isNotNull())
    per = rows.groupBy("entId", "tbl").agg(
        F.sort_array(F.collect_list(sortable_map(F.col("_oid"), F.to_json("rec"), F.col("rec")))).alias("_l")
    )
    bundles = per.groupBy("entId").agg(
        F.map_from_entries(F.collect_list(F.struct("tbl", F.transform("_l", unsortable_map).alias("recs")))).alias("bundle")
    )
    return prune_bundle(bundles)


def table_presence(spark: SparkSession, root: str) -> DataFrame:
    """Number of collections each company appears in."""
    return C.table_presence(clean_layer(spark, root))


def raw_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw record counts per company and collection, with the filled fields
    of the company's first master record."""
    recs = clean_fields(filter_valid_key(raw_records(spark, root)))
    master_recs = clean_fields(filter_valid_key(raw_records(spark, root, [MASTER])))
    f = F.col("fields")
    oid_ = F.get_json_object(f.getItem("_id"), "$['$oid']")
    rest = F.to_json(F.sort_array(F.map_entries(F.map_filter("fields", lambda k, v: ~k.isin("_id", "entId")))))
    order = order_key(f.getItem("createdAt"), oid_, rest)
    counts = recs.groupBy("entId", "tbl").agg(F.count(F.lit(1)).alias("n"))
    first = master_recs.groupBy("entId").agg(F.min_by(F.size("fields") + 1, order).alias("ent_field_count"))
    return counts.join(first, "entId", "left").select("entId", "tbl", "n", F.col("ent_field_count").cast("int"))


# ---------------------------------------------------------------------------
# Classification
# ---------------------------------------------------------------------------


def taxonomy_paths(spark: SparkSession, root: str) -> DataFrame:
    """Each taxonomy node's level and root-to-node name path."""
    return classify.taxonomy_paths(read_table(spark, root, "taxonomy")).select("id", "level", "path")


def category_name_match(spark: SparkSession, root: str) -> DataFrame:
    """Companies' stated category matched exactly to a taxonomy node."""
    merged = _merged(spark, root).filter(is_present("category")).select("entId", "category")
    _, lk = P.taxonomy_lookup(spark, root)
    return classify.match_taxonomy(merged, "category", lk).select("entId", "node_id", "path")


def classify_industry(spark: SparkSession, root: str) -> DataFrame:
    """Industry path and level-one industry of every company."""
    merged = _merged(spark, root).select("entId", "category", "opScope")
    return P.classified(spark, root, merged).select("entId", "industryCategory", "level1")


def fill_products(spark: SparkSession, root: str) -> DataFrame:
    """Company products, filled from web-site keywords when empty."""
    merged = _merged(spark, root).select("entId", "products")
    return classify.fill_products(merged, read_table(spark, root, "ent_website")).select("entId", "products")


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    """Two-character registration state of every company."""
    return _merged(spark, root).select("entId", classify.normalize_status(F.col("corpStatusString")).alias("status"))


def classify_org_type(spark: SparkSession, root: str) -> DataFrame:
    """Organisation type of every company."""
    merged = _merged(spark, root).select("entId", "agentType", "entTypeCN")
    return classify.classify_org_type(merged, _rules(spark, root)).select("entId", "agentType")


def nearest_category(spark: SparkSession, root: str) -> DataFrame:
    """Taxonomy node nearest to each company's business scope."""
    merged = _merged(spark, root).select("entId", "opScope")
    return classify.nearest_category(merged, read_table(spark, root, "taxonomy")).select("entId", "node_id", "category", "cosine")


def scope_terms(spark: SparkSession, root: str) -> DataFrame:
    """Business scopes as clean comma lists of terms."""
    merged = _merged(spark, root).filter(is_present("opScope"))
    return merged.select("entId", classify.scope_terms(F.col("opScope")).alias("terms"))


def industry_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Companies per level-one industry, in total and still active."""
    merged = _merged(spark, root).select("entId", "category", "opScope", "corpStatusString")
    cls = P.classified(spark, root, merged)
    active = filter_active(cls).select("entId").withColumn("_active", F.lit(1))
    return cls.join(active, "entId", "left").groupBy("level1").agg(
        F.count(F.lit(1)).alias("companies"), F.count("_active").alias("active")
    )


def active_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies with a business scope that are not deregistered or revoked."""
    return filter_active(_merged(spark, root)).select("entId", "corpStatusString")


def region_companies(spark: SparkSession, root: str, prefix: str = "浙江") -> DataFrame:
    """Companies registered in a province, by prefix of the province text."""
    return filter_region(_merged(spark, root), prefix).select("entId", "regProv")


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """The first twenty merged companies by company id."""
    return C.preview(_merged(spark, root).select("entId", "entName", "corpStatusString"), "entId", 20)


# ---------------------------------------------------------------------------
# Features
# ---------------------------------------------------------------------------


def _recs(spark: SparkSession, root: str, *tables: str) -> DataFrame:
    return clean_layer(spark, root, tables)


def presence_flags(spark: SparkSession, root: str) -> DataFrame:
    """Presence flags of taxpayer-grade, report, bid, court, pledge, listing
    and top-500 records."""
    return A.presence_flags(_recs(spark, root, *[t for t, _, _ in A.PRESENCE_FLAGS]))


def simple_counts(spark: SparkSession, root: str) -> DataFrame:
    """Record counts and "has none" flags of six counted collections."""
    return A.simple_counts(_recs(spark, root, *[t for t, _, _ in A.SIMPLE_COUNTS]))


def abnormal_features(spark: SparkSession, root: str) -> DataFrame:
    """Abnormal-operation listings and whether one is unresolved."""
    return A.abnormal_features(_recs(spark, root, "ent_abnormal_opt"))


def app_features(spark: SparkSession, root: str) -> DataFrame:
    """App count, average rating over all apps, total downloads."""
    return A.app_features(_recs(spark, root, "ent_apps"))


def app_rated_average(spark: SparkSession, root: str) -> DataFrame:
    """Average app rating over rated apps only."""
    return A.app_rated_average(_recs(spark, root, "ent_apps"))


def cert_features(spark: SparkSession, root: str) -> DataFrame:
    """Certificate counts, types and recent categories."""
    return A.cert_features(P.typed_rows(spark, root, "ent_cert"), AS_OF)


def contact_features(spark: SparkSession, root: str) -> DataFrame:
    """Contact channel flags and non-fax contact count."""
    return A.contact_features(P.typed_rows(spark, root, "ent_contacts"))


def funding_round(spark: SparkSession, root: str) -> DataFrame:
    """Funding events and the round of the latest dated one."""
    return A.funding_round(_recs(spark, root, "ent_funding_event"))


def growth_flags(spark: SparkSession, root: str) -> DataFrame:
    """Gazelle, unicorn and high-tech flags."""
    return A.growth_flags(_recs(spark, root, "ent_growingup"))


def invest_features(spark: SparkSession, root: str) -> DataFrame:
    """Branch offices and whether the company invests elsewhere."""
    return A.invest_features(_recs(spark, root, "ent_invest_company"))


def media_features(spark: SparkSession, root: str) -> DataFrame:
    """Social media presence and per-type account counts."""
    return A.media_features(_recs(spark, root, "ent_new_media"))


def news_features(spark: SparkSession, root: str) -> DataFrame:
    """News presence and news of the last 30 days."""
    return A.news_features(_recs(spark, root, "ent_news"), AS_OF)


def patent_features(spark: SparkSession, root: str) -> DataFrame:
    """Patents, and those applied for and published in the last year."""
    return A.patent_features(_recs(spark, root, "ent_patent"), AS_OF)


def punishment_features(spark: SparkSession, root: str) -> DataFrame:
    """Penalties and whether any states illegal conduct."""
    return A.punishment_features(_recs(spark, root, "ent_punishment"))


def recruit_features(spark: SparkSession, root: str) -> DataFrame:
    """Hiring activity overall and recently."""
    return A.recruit_features(P.typed_rows(spark, root, "ent_recruit"), AS_OF)


def recruit_distinct_features(spark: SparkSession, root: str) -> DataFrame:
    """Hiring activity with postings as distinct titles."""
    return A.recruit_distinct_features(P.typed_rows(spark, root, "ent_recruit"), AS_OF)


def trademark_features(spark: SparkSession, root: str) -> DataFrame:
    """Trademarks valid and expired at the run date."""
    return A.trademark_features(_recs(spark, root, "ent_trademark"), AS_OF)


def website_features(spark: SparkSession, root: str) -> DataFrame:
    """Web presence: domain, service and HTTPS flags, ICP filings, age."""
    master_domain = _merged(spark, root).select("entId", "domain")
    return A.website_features(P.typed_rows(spark, root, "ent_website"), master_domain, AS_OF)


def website_first_site_features(spark: SparkSession, root: str) -> DataFrame:
    """ICP count and domain age of the first web site only."""
    return A.website_first_site_features(P.typed_rows(spark, root, "ent_website"), AS_OF)


def licence_valid_flag(spark: SparkSession, root: str) -> DataFrame:
    """Licensed only if some licence is valid at the run date."""
    return A.licence_valid_flag(_recs(spark, root, "ent_licence"), AS_OF)


def promotion_features(spark: SparkSession, root: str) -> DataFrame:
    """Promotion presence and counts."""
    return A.promotion_features(_recs(spark, root, "ent_promotion"))


def ecommerce_distinct_shops(spark: SparkSession, root: str) -> DataFrame:
    """Online shops as distinct shop names."""
    return A.ecommerce_distinct_shops(_recs(spark, root, "ent_ecommerce"))


def unfiltered_contact_invest_counts(spark: SparkSession, root: str) -> DataFrame:
    """Contacts of any type, and whether any investment record exists."""
    return A.unfiltered_contact_invest_counts(P.typed_rows(spark, root, "ent_contacts"), _recs(spark, root, "ent_invest_company"))


def profile_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Profiles fitted to the fixed schema with flag defaults."""
    prof = P.build_profiles(spark, root)
    cols = ["entId", *A.IS_FLAGS, *A.NO_FLAGS, *[c for c, _ in A.STAT_COLUMNS], *A.ARRAY_COLUMNS, *A.TEXT_FEATURES]
    return prof.select(*cols)


def system_tags(spark: SparkSession, root: str) -> DataFrame:
    """Ordered search tags of every company."""
    return P.tags(spark, root)


def profile_stats_view(spark: SparkSession, root: str) -> DataFrame:
    """Profiles narrowed to id, counts and flags."""
    prof = P.build_profiles(spark, root)
    return prof.select("entId", *[c for c, _ in A.STAT_COLUMNS], *A.IS_FLAGS, *A.NO_FLAGS)


# ---------------------------------------------------------------------------
# Search documents
# ---------------------------------------------------------------------------


def master_search_docs(spark: SparkSession, root: str) -> DataFrame:
    """One search document per company from its profile."""
    return X.master_docs(P.build_profiles(spark, root).drop(*P.HELPER_COLUMNS))


def app_search_docs(spark: SparkSession, root: str) -> DataFrame:
    """App documents with typed rating and downloads."""
    return X.app_docs(_recs(spark, root, "ent_apps"))


def bid_search_docs(spark: SparkSession, root: str) -> DataFrame:
    """Tender documents with the category reduced to known kinds."""
    return X.bid_docs(_recs(spark, root, "ent_bids"), X.bid_categories(_rules(spark, root)))


def contact_source_labels(spark: SparkSession, root: str) -> DataFrame:
    """Source class labels of every contact's sightings."""
    return X.contact_source_labels(P.typed_rows(spark, root, "ent_contacts"), _rules(spark, root))


def contact_channel_docs(spark: SparkSession, root: str) -> DataFrame:
    """Contact documents with channel source fields and numbered labels."""
    return X.contact_channel_docs(P.typed_rows(spark, root, "ent_contacts"), _rules(spark, root))


def court_notice_docs(spark: SparkSession, root: str) -> DataFrame:
    """Court notice documents with compacted descriptions."""
    return X.court_notice_docs(_recs(spark, root, "ent_court_notice"))


def recruit_search_docs(spark: SparkSession, root: str) -> DataFrame:
    """Job posting documents."""
    return X.recruit_docs(P.typed_rows(spark, root, "ent_recruit"))


def website_search_docs(spark: SparkSession, root: str) -> DataFrame:
    """Web site documents with their page features."""
    return X.website_docs(P.typed_rows(spark, root, "ent_website"))


def renamed_child_docs(spark: SparkSession, root: str) -> DataFrame:
    """Documents of the plainly renamed collections."""
    return X.renamed_child_docs(_recs(spark, root, *X.RENAMED_DOCS))


# ---------------------------------------------------------------------------
# Similarity
# ---------------------------------------------------------------------------


def _block_companies(spark: SparkSession, root: str) -> DataFrame:
    merged = _merged(spark, root).select("entId", "category", "opScope", "corpStatusString")
    cls = P.classified(spark, root, filter_active(merged))
    return cls.filter(F.col("level1").isNotNull()).withColumn("block", F.col("level1"))


def block_key_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Companies per similarity block and the number of blocks."""
    return C.key_histogram(_block_companies(spark, root), "block")


# ---------------------------------------------------------------------------
# Incremental merges
# ---------------------------------------------------------------------------


def _contacts_side(spark: SparkSession, root: str, dts) -> DataFrame:
    return P.typed_rows(spark, root, "ent_contacts", dts).withColumn("mongoId", oid("_id"))


PATCH_COLUMNS = ("entName", "corpStatusString", "entTypeCN", "opScope", "category", "products", "regCaption", "employeesMin", "employeesMax", "domain")


SIMPLE_COUNTERS = tuple(c for _, c, _ in A.SIMPLE_COUNTS)
SIMPLE_FLAGS = tuple(f for _, _, f in A.SIMPLE_COUNTS if f)


def touched_companies(spark: SparkSession, root: str) -> DataFrame:
    """Companies with a record in the delta folders, of which only the keys are kept."""
    keys = filter_valid_key(raw_records(spark, root, dts=DELTA_DTS)).select(F.col("fields").getItem("entId").alias("entId"))
    checkpoint_root(spark)
    return keys.distinct().checkpoint()


def recompute_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of the companies that the deltas touch, rebuilt from all their
    records, which are read from a layer stored by company."""
    path = scratch_path(spark, "layer-by-company")
    store_by_company(clean_layer(spark, root, P.CLEAN_FEATURE_TABLES), path)
    companies = touched_companies(spark, root)
    return P.build_profiles(spark, root, read_companies(spark, path, companies).checkpoint(), companies=companies)


def daily_change_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per collection and folder: rows, new records, changed older records
    and late arrivals."""
    parts = []
    for t in ("ent", "ent_contacts", "ent_recruit", "ent_website", "ent_cert"):
        parts.append(read_table(spark, root, t).select(F.lit(t).alias("tbl"), "dt", "createdAt", "updatedAt"))
    rows = union_snapshots(parts)
    cut = F.lit(float(FULL_CUTOFF))
    start = day_start_epoch(F.col("dt")).cast("double")
    late = (F.col("dt") != F.lit(FULL_DT).cast("date")) & (F.coalesce(F.col("updatedAt"), F.col("createdAt")) < start)
    return rows.groupBy("tbl", "dt").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(F.col("createdAt") >= cut, F.lit(False))).alias("created"),
        F.count_if(F.coalesce((F.col("createdAt") < cut) & (F.col("updatedAt") >= cut), F.lit(False))).alias("changed"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"),
    )
