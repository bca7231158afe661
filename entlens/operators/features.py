"""Per-company profile features.

Each function takes child records and returns one row per company that has
at least one of them.  All are single ``groupBy('entId')`` aggregates built
from algebraic functions (count, sum, max, bool_or), so Spark computes them
as partial aggregates before the shuffle: a company that holds a large share
of all records is combined map-side and never lands whole in one task.

Clean-layer features take ``(tbl, dt, entId, mongoId, fields)`` records and
read values from ``fields``; typed-table features take typed rows.  Dates
count only when they are real dates on or after 1800-01-01; "within N days"
means ``as_of - date < N``, so future dates count.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entlens.functions.dates import clean_date, days_before, within_days
from entlens.functions.numbers import to_double, to_int32, to_int64
from entlens.functions.text import is_present, nullif_blank, oid, order_key, strip_ws

AS_OF = "2020-11-22"

AsOf = str | _dt.date


def fld(name: str) -> Column:
    """A field of a clean record."""
    return F.col("fields").getItem(name)


def has(name: str) -> Column:
    return F.map_contains_key("fields", name)


def flag_any(cond: Column) -> Column:
    """1 if some row meets ``cond``, else 0."""
    return F.max(F.when(cond, 1).otherwise(0)).cast("int")


def flag_none(cond: Column) -> Column:
    """0 if some row meets ``cond``, else 1 (the ``noX`` polarity)."""
    return (F.lit(1) - F.max(F.when(cond, 1).otherwise(0))).cast("int")


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _of(records: DataFrame, table: str) -> DataFrame:
    return records.filter(F.col("tbl") == table)


def zero() -> Column:
    return F.lit(0).cast("int")


# ---------------------------------------------------------------------------
# Presence and plain counts
# ---------------------------------------------------------------------------

# Presence flags: table -> (flag name, value when present); absent gives the
# other value.
PRESENCE_FLAGS = (
    ("ent_a_taxpayer", "isTaxARate", 1),
    ("ent_listed", "isStock", 1),
    ("ent_top500", "isTop500", 1),
    ("ent_annual_report", "noAnnualReport", 0),
    ("ent_bids", "noBidding", 0),
    ("ent_court_notice", "noCourtNotice", 0),
    ("ent_court_paper", "noJudicialPaper", 0),
    ("ent_equity_pledged", "noEquityPledge", 0),
)

# Counted collections: table -> (count name, "has none" flag name or None).
SIMPLE_COUNTS = (
    ("ent_brand", "brandCount", "noBrand"),
    ("ent_copyrights", "crCount", "noCr"),
    ("ent_goods", "goodsCount", "noGoods"),
    ("ent_licence", "licCount", "noLicence"),
    ("ent_software", "srCount", "noSr"),
    ("ent_ecommerce", "ecShopCount", None),
)


def presence_flags(records: DataFrame) -> DataFrame:
    """Whether a company has any record
    of each listed collection."""
    tables = [t for t, _, _ in PRESENCE_FLAGS]
    aggs = []
    for t, name, when_present in PRESENCE_FLAGS:
        hit = F.col("tbl") == t
        aggs.append((flag_any(hit) if when_present == 1 else flag_none(hit)).alias(name))
    return records.filter(F.col("tbl").isin(tables)).groupBy("entId").agg(*aggs)


def simple_counts(records: DataFrame) -> DataFrame:
    """Record counts per collection, null (not 0)
    when the company has none there, and the matching ``noX`` flags."""
    tables = [t for t, _, _ in SIMPLE_COUNTS]
    counts = []
    flags = []
    for t, name, flag in SIMPLE_COUNTS:
        n = F.count_if(F.col("tbl") == t)
        counts.append(F.when(n > 0, n).alias(name))
        if flag:
            flags.append(F.when(n > 0, 0).otherwise(1).cast("int").alias(flag))
    return records.filter(F.col("tbl").isin(tables)).groupBy("entId").agg(*counts, *flags)


# ---------------------------------------------------------------------------
# Clean-layer features
# ---------------------------------------------------------------------------


def abnormal_features(records: DataFrame) -> DataFrame:
    """Listings count; a listing is open when it has ``abntime`` and no
    ``remDate``."""
    open_ = has("abntime") & ~has("remDate")
    return (
        _of(records, "ent_abnormal_opt")
        .groupBy("entId")
        .agg(F.count(F.lit(1)).alias("abnormalCount"), flag_any(open_).alias("isAbnormally"), flag_none(open_).alias("noAbnomalyOpt"))
    )


def app_features(records: DataFrame, score_field: str = "appFraction") -> DataFrame:
    """App count, rating sum over all apps divided by the app count (bad
    or missing ratings count 0), and total downloads as a 64-bit sum."""
    n = F.count(F.lit(1))
    return (
        _of(records, "ent_apps")
        .groupBy("entId")
        .agg(
            zero().alias("noApp"),
            n.alias("appCount"),
            (F.sum(F.coalesce(to_double(fld(score_field)), F.lit(0.0))) / n).alias("appScoreAvg"),
            F.sum(F.coalesce(to_int64(fld("appDownloadCount")), F.lit(0))).cast("bigint").alias("appDownloadCount"),
        )
    )


def app_rated_average(records: DataFrame, score_field: str = "appScore") -> DataFrame:
    """Mean rating over the apps whose rating parses."""
    return _of(records, "ent_apps").groupBy("entId").agg(F.avg(to_double(fld(score_field))).alias("appScoreAvg"))


def funding_round(records: DataFrame, after: str = "1970-01-01") -> DataFrame:
    """Number of funding events and the round of the latest dated one;
    ties go to the smaller record id."""
    d = clean_date(fld("pubDate"))
    dated = d.isNotNull() & (d > F.lit(after).cast("date"))
    order = F.when(dated, F.struct((-F.unix_date(d)).alias("neg_day"), F.col("mongoId").alias("id")))
    return (
        _of(records, "ent_funding_event")
        .groupBy("entId")
        .agg(F.count(F.lit(1)).alias("financingCount"), F.min_by(fld("stag"), order).alias("stag"))
    )


# Growth listing categories.
GROWTH_CATEGORIES = (("isGazelle", "1"), ("isUnicorn", "2"), ("isHighTech", "3"))


def growth_flags(records: DataFrame) -> DataFrame:
    """Three independent flags from the listing categories."""
    cat = strip_ws(fld("category"))
    return (
        _of(records, "ent_growingup")
        .groupBy("entId")
        .agg(*[flag_any(cat == v).alias(name) for name, v in GROWTH_CATEGORIES])
    )


def invest_features(records: DataFrame) -> DataFrame:
    """Among rows naming a branch, how many are branch offices
    (``isBrunch`` 1) and whether one is an investment (``isBrunch`` 0)."""
    named = has("brunch")
    return (
        _of(records, "ent_invest_company")
        .groupBy("entId")
        .agg(
            count_where(named & (fld("isBrunch") == "1")).alias("branchCount"),
            flag_none(named & (fld("isBrunch") == "0")).alias("noInvest"),
        )
    )


def media_features(records: DataFrame) -> DataFrame:
    """Social media presence and per-type account counts."""
    t = strip_ws(fld("type"))
    wechat = count_where(t == "1")
    weibo = count_where(t == "2")
    return (
        _of(records, "ent_new_media")
        .groupBy("entId")
        .agg(
            zero().alias("noWeMedia"),
            wechat.alias("wechatCount"),
            F.when(wechat > 0, 0).otherwise(1).cast("int").alias("noWechat"),
            weibo.alias("weiboOrgCount"),
            F.when(weibo > 0, 0).otherwise(1).cast("int").alias("noWeibo"),
        )
    )


def news_features(records: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """News presence and news of the last 30 days."""
    return (
        _of(records, "ent_news")
        .groupBy("entId")
        .agg(zero().alias("noNews"), count_where(within_days(as_of, clean_date(fld("pubDate")), 30)).alias("lMNewsCount"))
    )


def patent_features(records: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """Patents, and those applied for / published in the last year."""
    return (
        _of(records, "ent_patent")
        .groupBy("entId")
        .agg(
            zero().alias("noPatent"),
            F.count(F.lit(1)).alias("patentCount"),
            count_where(within_days(as_of, clean_date(fld("appDate")), 365)).alias("lYPatentCount"),
            count_where(within_days(as_of, clean_date(fld("pubDate")), 365)).alias("lYPatentPublicCount"),
        )
    )


def punishment_features(records: DataFrame) -> DataFrame:
    """Penalties and whether any states illegal conduct."""
    return (
        _of(records, "ent_punishment")
        .groupBy("entId")
        .agg(
            zero().alias("noPunishment"),
            F.count(F.lit(1)).alias("punishmentCount"),
            flag_none(has("illegaContent")).alias("noIllegal"),
        )
    )


def trademark_features(records: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """Trademarks valid / expired at ``as_of``; undated ones in neither."""
    end = clean_date(fld("propertyEndDate"))
    ref = F.lit(str(as_of)).cast("date")
    return (
        _of(records, "ent_trademark")
        .groupBy("entId")
        .agg(zero().alias("noTrademark"), count_where(end > ref).alias("tmValidCount"), count_where(end <= ref).alias("tmInvalidCount"))
    )


def licence_valid_flag(records: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """Licensed only if some licence is valid after ``as_of``."""
    end = clean_date(fld("valTo"))
    return _of(records, "ent_licence").groupBy("entId").agg(flag_none(end > F.lit(str(as_of)).cast("date")).alias("noLicence"))


def promotion_features(records: DataFrame) -> DataFrame:
    """Promotion presence and counts."""
    n = F.count(F.lit(1))
    return _of(records, "ent_promotion").groupBy("entId").agg(zero().alias("noPrmt"), n.alias("prmtKeyCount"), n.alias("prmtLinksCount"))


def ecommerce_distinct_shops(records: DataFrame) -> DataFrame:
    """Online shops counted as distinct shop names."""
    return _of(records, "ent_ecommerce").groupBy("entId").agg(F.count_distinct(nullif_blank(fld("shopName"))).alias("ecShopCount"))


# ---------------------------------------------------------------------------
# Typed-table features
# ---------------------------------------------------------------------------

# Contact channel types.
MOBILE, PHONE, EMAIL, FAX = 1, 2, 3, 6


def contact_features(contacts: DataFrame) -> DataFrame:
    """Channel flags and the number of non-fax contacts (null type counts)."""
    t = F.col("type")
    return contacts.groupBy("entId").agg(
        flag_none(t == MOBILE).alias("noMobile"),
        flag_none(t == PHONE).alias("noTel"),
        flag_none(t == EMAIL).alias("noEmail"),
        count_where(~t.eqNullSafe(FAX)).alias("contactCount"),
    )


def cert_features(certs: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """Certificate count, distinct types, categories published in the
    last 90 / 180 days, and certificates of the last 365 days."""
    d = clean_date("pubDate")
    cat = nullif_blank("certCategory")
    return certs.groupBy("entId").agg(
        zero().alias("noCert"),
        F.count(F.lit(1)).alias("certCount"),
        F.sort_array(F.collect_set(nullif_blank("certType"))).alias("certType"),
        F.sort_array(F.collect_set(F.when(within_days(as_of, d, 90), cat))).alias("certTypeLTM"),
        F.sort_array(F.collect_set(F.when(within_days(as_of, d, 180), cat))).alias("certTypeLSM"),
        count_where(within_days(as_of, d, 365)).alias("certThisYearCount"),
    )


def _head_count(c: Column) -> Column:
    return F.coalesce(to_int64(c), F.lit(1))


def recruit_features(recruit: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """Hiring activity overall and over the last 90 days, titles of the
    last 30 days, and days since the latest posting."""
    d = clean_date("rdate")
    lo, hi = F.col("salaryFrom"), F.col("salaryTo")
    salary = F.coalesce((lo + hi) / 2, lo.cast("double"), hi.cast("double"))
    n = _head_count(F.col("num"))
    recent90 = within_days(as_of, d, 90)
    return recruit.groupBy("entId").agg(
        F.avg(salary).alias("salaryAvg"),
        F.count(F.lit(1)).alias("postCount"),
        F.sum(n).cast("bigint").alias("recruitCount"),
        count_where(recent90).alias("lTMPostCount"),
        F.coalesce(F.sum(F.when(recent90, n)), F.lit(0)).cast("bigint").alias("lTMJobCount"),
        F.sort_array(F.collect_list(F.when(within_days(as_of, d, 30), nullif_blank("title")))).alias("recruitTitleLM"),
        days_before(as_of, F.max(d)).cast("int").alias("postUpdateTimeAvg"),
    )


def recruit_distinct_features(recruit: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """Postings as distinct titles, salary only from rows with both
    bounds (integer halving), and the latest posting date."""
    d = clean_date("rdate")
    lo, hi = F.col("salaryFrom"), F.col("salaryTo")
    title = nullif_blank("title")
    recent90 = within_days(as_of, d, 90)
    return recruit.groupBy("entId").agg(
        F.count_distinct(title).alias("postCount"),
        F.count_distinct(F.when(recent90, title)).alias("lTMPostCount"),
        F.count(F.lit(1)).alias("recruitCount"),
        count_where(recent90).alias("lTMJobCount"),
        F.avg(F.floor((lo + hi) / 2)).alias("salaryAvg"),
        F.max(d).alias("lastRdate"),
    )


def _site_order() -> Column:
    return order_key(F.coalesce(F.col("updatedAt"), F.col("createdAt")), oid("_id"))


def _age_years(as_of: AsOf, dates: Column) -> Column:
    """Largest ``ceil(days / 365)`` over an array of dirty date texts."""
    return F.array_max(F.transform(dates, lambda x: F.ceil(days_before(as_of, clean_date(x)) / 365)))


def website_features(sites: DataFrame, master_domain: DataFrame | None = None, as_of: AsOf = AS_OF) -> DataFrame:
    """Current domain (last site that has one, else the master's),
    online-service and HTTPS flags, ICP filings and domain age in years.

    ``master_domain`` is ``(entId, domain)`` of the merged master rows.
    """
    order = _site_order()
    icp = F.coalesce(F.col("icpList"), F.array())
    age = _age_years(as_of, F.transform(icp, lambda e: e["regDate"]))
    agg = sites.groupBy("entId").agg(
        F.max_by(F.col("domain"), F.when(is_present("domain"), order)).alias("_site_domain"),
        flag_none(F.col("mCc") == 1).alias("noOnlineService"),
        flag_none(F.col("mHttps") == 1).alias("noHttps"),
        F.sum(F.size(icp)).cast("bigint").alias("iCPCount"),
        F.max(age).alias("_age"),
    )
    if master_domain is not None:
        agg = agg.join(master_domain.select("entId", F.col("domain").alias("_master_domain")), "entId", "left")
        domain = F.coalesce(F.col("_site_domain"), F.col("_master_domain"))
    else:
        domain = F.col("_site_domain")
    return agg.select(
        "entId",
        domain.alias("domain"),
        F.when(domain.isNotNull(), 0).otherwise(1).cast("int").alias("noDomain"),
        "noOnlineService",
        "noHttps",
        "iCPCount",
        F.when(F.col("iCPCount") > 0, 0).otherwise(1).cast("int").alias("noICP"),
        F.when(F.col("_age") > 0, F.col("_age")).cast("int").alias("domainAgeCount"),
    )


def website_first_site_features(sites: DataFrame, as_of: AsOf = AS_OF) -> DataFrame:
    """ICP count and domain age of the first site only, age from its IP
    registration list."""
    ips = F.coalesce(F.col("ipList"), F.array())
    first = F.min_by(
        F.struct(
            F.size(F.coalesce(F.col("icpList"), F.array())).alias("n"),
            _age_years(as_of, F.transform(ips, lambda e: e["regDate"])).alias("age"),
        ),
        _site_order(),
    )
    return (
        sites.groupBy("entId")
        .agg(first.alias("_f"))
        .select(
            "entId",
            F.col("_f.n").cast("bigint").alias("iCPCount"),
            F.when(F.col("_f.age") > 0, F.col("_f.age")).cast("int").alias("domainAgeCount"),
        )
    )


def unfiltered_contact_invest_counts(contacts: DataFrame, records: DataFrame) -> DataFrame:
    """Contacts of any type, and any investment record clears
    ``noInvest``.  One union and one aggregate instead of a join."""
    c = contacts.select("entId", F.lit(1).alias("_c"), F.lit(0).alias("_i"))
    i = _of(records, "ent_invest_company").select("entId", F.lit(0).alias("_c"), F.lit(1).alias("_i"))
    return (
        c.unionByName(i)
        .groupBy("entId")
        .agg(F.sum("_c").alias("_n"), F.max("_i").alias("_inv"))
        .select(
            "entId",
            F.when(F.col("_n") > 0, F.col("_n")).cast("bigint").alias("contactCount"),
            (F.lit(1) - F.col("_inv")).cast("int").alias("noInvest"),
        )
    )


# ---------------------------------------------------------------------------
# Profile schema and defaults
# ---------------------------------------------------------------------------

# Flags set to 0 when no child rows exist.
IS_FLAGS = ("isTaxARate", "isAbnormally", "isGazelle", "isUnicorn", "isHighTech", "isStock", "isTop500")

# Flags set to 1 when no child rows exist.
NO_FLAGS = (
    "noAbnomalyOpt", "noAnnualReport", "noApp", "noBidding", "noBrand", "noCert", "noCr", "noMobile",
    "noTel", "noEmail", "noCourtNotice", "noJudicialPaper", "noEquityPledge", "noGoods", "noInvest",
    "noLicence", "noWeMedia", "noWechat", "noWeibo", "noNews", "noPatent", "noPunishment", "noIllegal",
    "noSr", "noTrademark", "noDomain", "noOnlineService", "noHttps", "noICP",
    "noFiscalAgent",
)

# Counts, sums and averages of the profile; null when no child rows exist.
STAT_COLUMNS = (
    ("abnormalCount", "bigint"), ("appCount", "bigint"), ("appScoreAvg", "double"), ("appDownloadCount", "bigint"),
    ("brandCount", "bigint"), ("certCount", "bigint"), ("certThisYearCount", "bigint"), ("crCount", "bigint"),
    ("contactCount", "bigint"), ("ecShopCount", "bigint"), ("financingCount", "bigint"), ("goodsCount", "bigint"),
    ("branchCount", "bigint"), ("licCount", "bigint"), ("wechatCount", "bigint"), ("weiboOrgCount", "bigint"),
    ("lMNewsCount", "bigint"), ("patentCount", "bigint"), ("lYPatentCount", "bigint"),
    ("lYPatentPublicCount", "bigint"), ("punishmentCount", "bigint"), ("salaryAvg", "double"),
    ("postCount", "bigint"), ("recruitCount", "bigint"), ("lTMPostCount", "bigint"), ("lTMJobCount", "bigint"),
    ("postUpdateTimeAvg", "int"), ("srCount", "bigint"), ("tmValidCount", "bigint"), ("tmInvalidCount", "bigint"),
    ("iCPCount", "bigint"), ("domainAgeCount", "int"), ("prmtKeyCount", "bigint"), ("prmtLinksCount", "bigint"),
)

# Array features of the profile.
ARRAY_COLUMNS = ("certType", "certTypeLTM", "certTypeLSM", "recruitTitleLM")

# Text features of the profile.
TEXT_FEATURES = ("stag",)


def apply_defaults(profile: DataFrame) -> DataFrame:
    """Every flag, count and array column present; ``is`` flags default
    to 0 and ``no`` flags to 1, counts stay null without child rows."""
    cols = set(profile.columns)
    out = profile
    for c in IS_FLAGS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)).cast("int") if c in cols else F.lit(0).cast("int"))
    for c in NO_FLAGS:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(1)).cast("int") if c in cols else F.lit(1).cast("int"))
    for c, t in STAT_COLUMNS:
        if c not in cols:
            out = out.withColumn(c, F.lit(None).cast(t))
    for c in ARRAY_COLUMNS:
        if c not in cols:
            out = out.withColumn(c, F.lit(None).cast("array<string>"))
    for c in TEXT_FEATURES:
        if c not in cols:
            out = out.withColumn(c, F.lit(None).cast("string"))
    return out


def combine_features(frames: Sequence[DataFrame], key: str = "entId") -> DataFrame:
    """Many per-company feature frames as one row per company.

    A union and one aggregate replace a chain of joins.  Every frame has at
    most one row per company, which travels as one value: an aggregate of
    every single column would handle all columns of the profile again for
    each row of each frame.  Of flags that appear in several frames
    (``noInvest``, ``noLicence``) the smallest value counts, i.e. "has some"
    wins.
    """
    sources: dict[str, list[Column]] = {}
    for i, f in enumerate(frames):
        for c in f.columns:
            if c != key:
                sources.setdefault(c, []).append(F.col(f"_{i}")[c])
    rows = [f.select(key, F.struct(*[c for c in f.columns if c != key]).alias(f"_{i}")) for i, f in enumerate(frames)]
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    whole = u.groupBy(key).agg(*[F.first(f"_{i}", ignorenulls=True).alias(f"_{i}") for i in range(len(frames))])

    def value(name: str, found: list[Column]) -> Column:
        if len(found) == 1:
            return found[0]
        return F.least(*found) if name.startswith("no") else F.greatest(*found) if name.startswith("is") else F.coalesce(*found)

    return whole.select(key, *[value(c, found).alias(c) for c, found in sources.items()])
