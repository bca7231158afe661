"""Company profiles: merged master rows, classifications, child-table
features, defaults and system tags."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entlens.functions.dates import epoch_timestamp
from entlens.functions.numbers import to_decimal2, to_int32
from entlens.functions.text import is_present, nullif_blank
from entlens.operators import classify, features as A
from entlens.operators.clean import filter_active
from entlens.operators.consolidate import distinct_rows, merge_versions, valid_rows
from entlens.plans.clean_layer import clean_layer, materialize_clean_layer
from entlens.sources.tables import read_table

AS_OF = A.AS_OF
FULL_DT = "2020-11-21"
DELTA_DTS = ("2020-11-22", "2020-11-23")

# Source fields of the master that the profile keeps, merged per company.
MASTER_FIELDS = (
    "entName", "uniscId", "regNo", "legalName", "dom", "regProv", "regCity", "regDistrict", "corpStatus",
    "corpStatusString", "entType", "entTypeCN", "agentType", "opScope", "industryPhy", "category", "products",
    "domain", "regCaption", "regCap", "regCapCurCN", "employeesMin", "employeesMax", "estDate", "apprDate",
    "opFrom", "opTo", "checkTime", "location", "createdAt", "updatedAt", "checkedAt",
)

# Columns of the merged master view.
MERGED_COLUMNS = (
    "entId", "entName", "regProv", "corpStatusString", "entTypeCN", "opScope", "category", "products",
    "regCaption", "regCapCurCN", "employeesMin", "employeesMax", "estDate", "domain", "createdAt", "updatedAt",
)

# Typed forms of text fields, for computing with profiles; search documents leave them out.
HELPER_COLUMNS = ("regCaptionValue", "employeesMinValue", "employeesMaxValue")

EPOCH_COLUMNS = ("createdAt", "updatedAt", "checkedAt")

# Child collections of the clean layer that feed profile features.
CLEAN_FEATURE_TABLES = (
    "ent_a_taxpayer", "ent_abnormal_opt", "ent_annual_report", "ent_apps", "ent_bids", "ent_brand",
    "ent_copyrights", "ent_court_notice", "ent_court_paper", "ent_ecommerce", "ent_equity_pledged",
    "ent_funding_event", "ent_goods", "ent_growingup", "ent_invest_company", "ent_licence", "ent_listed",
    "ent_new_media", "ent_news", "ent_patent", "ent_promotion", "ent_punishment", "ent_software",
    "ent_top500", "ent_trademark",
)


def of_companies(df: DataFrame, companies: DataFrame | None) -> DataFrame:
    """The rows of the given companies (entId), or all rows."""
    return df if companies is None else df.join(companies.select("entId"), "entId", "left_semi")


def typed_rows(spark: SparkSession, root: str, name: str, dts: Iterable[str] | None = None, companies: DataFrame | None = None) -> DataFrame:
    """Distinct rows of a typed table with a usable company key."""
    return distinct_rows(of_companies(valid_rows(read_table(spark, root, name, dts)), companies))


def merged_master(spark: SparkSession, root: str, dts: Iterable[str] | None = None, fields=MASTER_FIELDS, companies: DataFrame | None = None) -> DataFrame:
    """One row per company, each field from the
    latest version where it is present; times as timestamps."""
    # Exact repeats cannot change a per-field maximum, so no distinct
    # (and no extra shuffle) is needed before the merge.
    rows = of_companies(valid_rows(read_table(spark, root, "ent", dts)), companies)
    merged = merge_versions(rows, list(fields))
    for c in EPOCH_COLUMNS:
        if c in fields:
            merged = merged.withColumn(c, epoch_timestamp(F.col(c)))
    return merged


def merged_view(merged: DataFrame) -> DataFrame:
    return merged.select(*MERGED_COLUMNS)


def taxonomy_lookup(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(paths, name lookup)`` of the taxonomy table."""
    paths = classify.taxonomy_paths(read_table(spark, root, "taxonomy"))
    return paths, classify.name_lookup(paths)


def classified(spark: SparkSession, root: str, merged: DataFrame) -> DataFrame:
    """Merged master with ``industryCategory`` and ``level1``."""
    _, lookup = taxonomy_lookup(spark, root)
    return classify.classify_industry(merged, lookup)


def with_products(spark: SparkSession, root: str, merged: DataFrame) -> DataFrame:
    sites = read_table(spark, root, "ent_website")
    return classify.fill_products(merged, sites)


def feature_frames(spark: SparkSession, root: str, records: DataFrame | None = None, as_of: str = AS_OF, companies: DataFrame | None = None) -> list[DataFrame]:
    """Every live per-company feature frame of the profile."""
    recs = records if records is not None else materialize_clean_layer(spark, root, CLEAN_FEATURE_TABLES)
    contacts, recruit, sites, certs = (typed_rows(spark, root, t, companies=companies) for t in ("ent_contacts", "ent_recruit", "ent_website", "ent_cert"))
    return [
        A.presence_flags(recs),
        A.simple_counts(recs),
        A.abnormal_features(recs),
        A.app_features(recs),
        A.funding_round(recs),
        A.growth_flags(recs),
        A.invest_features(recs),
        A.media_features(recs),
        A.news_features(recs, as_of),
        A.patent_features(recs, as_of),
        A.promotion_features(recs),
        A.punishment_features(recs),
        A.trademark_features(recs, as_of),
        A.contact_features(contacts),
        A.cert_features(certs, as_of),
        A.recruit_features(recruit, as_of),
        A.website_features(sites, None, as_of).withColumnRenamed("domain", "_site_domain").drop("noDomain"),
    ]


# Child collections that the search tags need, besides certificates and web sites.
TAG_TABLES = ("ent_a_taxpayer", "ent_abnormal_opt", "ent_funding_event", "ent_growingup", "ent_listed", "ent_top500")


def tag_frames(records: DataFrame, certs: DataFrame) -> list[DataFrame]:
    """The feature frames that the search tags need."""
    return [
        A.presence_flags(records).select("entId", "isTaxARate", "isStock", "isTop500"),
        A.abnormal_features(records).select("entId", "isAbnormally"),
        A.funding_round(records).select("entId", "stag"),
        A.growth_flags(records),
        A.cert_features(certs).select("entId", "certType"),
    ]


def tags(spark: SparkSession, root: str, records: DataFrame | None = None, dts: Iterable[str] | None = None, companies: DataFrame | None = None) -> DataFrame:
    """Search tags (entId, systemTags) of all or some companies, from all or some export folders.

    ``records`` are the clean records of TAG_TABLES, already narrowed to the
    same companies and folders.
    """
    records = materialize_clean_layer(spark, root, TAG_TABLES) if records is None else records
    frames = tag_frames(records, typed_rows(spark, root, "ent_cert", dts, companies))
    return build_profiles(spark, root, frames=frames, dts=dts, companies=companies).select("entId", "systemTags")


def flag_features(spark: SparkSession, root: str, records: DataFrame | None = None) -> DataFrame:
    """The flags the similarity score compares, with their defaults."""
    recs = records if records is not None else clean_layer(
        spark, root, ("ent_growingup", "ent_a_taxpayer", "ent_listed", "ent_top500", "ent_abnormal_opt")
    )
    frames = [
        A.growth_flags(recs),
        A.presence_flags(recs).select("entId", "isTaxARate", "isStock", "isTop500"),
        A.abnormal_features(recs).select("entId", "isAbnormally"),
        A.cert_features(typed_rows(spark, root, "ent_cert")).select("entId", "noCert"),
    ]
    return A.combine_features(frames)


def system_tags(p: DataFrame) -> Column:
    """Ordered comma list of search tags; null when no part is present."""
    cap = p["regCaptionValue"] if "regCaptionValue" in p.columns else to_decimal2(F.col("regCaption"))
    cur = F.col("regCapCurCN")
    capital = F.when(
        cap.isNotNull() & is_present(cur),
        F.concat(
            F.lit("注册资本"), cap.cast("decimal(20,2)").cast("string"),
            F.when(cur == "人民币", F.lit("万元")).otherwise(F.concat(F.lit("万"), cur)),
        ),
    )
    lo, hi = (p[f"{c}Value"] if f"{c}Value" in p.columns else to_int32(F.col(c)) for c in ("employeesMin", "employeesMax"))
    head = F.when(
        hi.isNotNull() & (hi != 0),
        F.concat(F.lit("公司人数"), F.coalesce(lo.cast("string"), F.lit("")), F.lit("-"), hi.cast("string"), F.lit("人")),
    )
    flag_tags = (
        ("isAbnormally", "经营异常"), ("isTop500", "500强企业"), ("isGazelle", "瞪羚企业"),
        ("isUnicorn", "独角兽企业"), ("isHighTech", "高新企业"), ("isStock", "上市企业"),
    )
    parts = [classify.normalize_status(F.col("corpStatusString"))]
    parts += [F.when(F.col(c) == 1, F.lit(t)) for c, t in flag_tags]
    parts += [nullif_blank("stag"), F.when(F.col("isTaxARate") == 1, F.lit("A级纳税人")), nullif_blank("agentType"), capital, head]
    # Absent parts are left out by the join itself: testing the parts once more would work each of them out many times.
    parts += [F.col("certType"), nullif_blank("industryCategory"), nullif_blank("products")]
    return F.nullif(F.concat_ws(",", *parts), F.lit(""))


def build_profiles(
    spark: SparkSession,
    root: str,
    records: DataFrame | None = None,
    as_of: str = AS_OF,
    frames: list[DataFrame] | None = None,
    dts: Iterable[str] | None = None,
    companies: DataFrame | None = None,
) -> DataFrame:
    """The full profile: merged master fields, industry, state, type,
    products, typed numbers, every live feature with defaults, and tags.

    Features are combined by one union and aggregate (no join chain), then
    joined once to the master; the master side keeps its ``entId``
    partitioning from the merge, so the join shuffles only the features.

    ``companies`` narrows every input before anything is merged or counted,
    ``dts`` the master and the web sites; ``frames`` replaces the features.
    """
    merged = merged_master(spark, root, dts, companies=companies)
    prof = classified(spark, root, merged)
    prof = classify.fill_products(prof, of_companies(read_table(spark, root, "ent_website", dts), companies))
    prof = classify.classify_org_type(prof, read_table(spark, root, "rule_terms"))
    feats = A.combine_features(frames or feature_frames(spark, root, records, as_of, companies))
    prof = prof.join(feats, "entId", "left")
    prof = A.apply_defaults(prof)
    site_domain = F.col("_site_domain") if "_site_domain" in prof.columns else F.lit(None).cast("string")
    prof = prof.withColumn("domain", F.coalesce(site_domain, F.col("domain")))
    prof = prof.withColumn("noDomain", F.when(F.col("domain").isNotNull(), 0).otherwise(1).cast("int"))
    prof = prof.drop("_site_domain")
    prof = prof.withColumn("status", classify.normalize_status(F.col("corpStatusString")))
    prof = prof.withColumn("regCaptionValue", to_decimal2(F.col("regCaption")))
    prof = prof.withColumn("employeesMinValue", to_int32(F.col("employeesMin")))
    prof = prof.withColumn("employeesMaxValue", to_int32(F.col("employeesMax")))
    prof = prof.withColumn("systemTags", system_tags(prof))
    return prof


def similarity_companies(spark: SparkSession, root: str) -> DataFrame:
    """Active, classified companies with every input of the pair score."""
    merged = merged_master(spark, root)
    comp = classified(spark, root, filter_active(merged))
    comp = comp.filter(F.col("level1").isNotNull()).withColumn("block", F.col("level1"))
    comp = classify.fill_products(comp, read_table(spark, root, "ent_website"))
    flags = flag_features(spark, root)
    comp = comp.join(flags, "entId", "left").select(
        "entId", "block", "opScope", "products", "regCaption", "employeesMin", "employeesMax", "entTypeCN",
        *[F.coalesce(F.col(c), F.lit(1 if c.startswith("no") else 0)).cast("int").alias(c) for c in flags.columns if c != "entId"],
    )
    return comp.withColumn("regCaption", to_decimal2(F.col("regCaption"))).withColumn(
        "employeesMin", to_int32(F.col("employeesMin"))
    ).withColumn("employeesMax", to_int32(F.col("employeesMax")))
