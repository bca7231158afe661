"""Search-document projections.

Each function shapes one collection into the documents of its search index:
a fixed selection and renaming of fields plus ``mongoId`` and ``entId``.
They are narrow ``select``s, so they pipeline inside whole-stage code
generation right after the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entlens.functions.numbers import to_double, to_int32
from entlens.functions.text import is_present, oid
from entlens.operators.consolidate import positions
from entlens.operators.rules import BID_CATEGORIES, OTHER_BID_CATEGORY, load_rules


def fld(name: str) -> Column:
    return F.col("fields").getItem(name)


# Plain child documents: collection -> (source field, document field) pairs.
RENAMED_DOCS: dict[str, tuple[tuple[str, str], ...]] = {
    "ent_a_taxpayer": (("year", "taxAYear"),),
    "ent_abnormal_opt": (("speCauseCN", "speCauseCN"), ("abntime", "abntime"), ("remDate", "remDate")),
    "ent_brand": (("name", "brandName"),),
    "ent_cert": (("certType", "certType"), ("certNo", "certNo"), ("pubDate", "pubDate"), ("expireDate", "expireDate")),
    "ent_copyrights": (("name", "crName"),),
    "ent_ecommerce": (("entName", "entName"), ("shopName", "shopName"), ("shopRate", "shopRate"), ("itemCategories", "itemCategories")),
    "ent_funding_event": (("stag", "stag"), ("pubDate", "pubDate")),
    "ent_goods": (("goodsName", "goodsName"),),
    "ent_licence": (("licAnth", "licAnth"), ("licNameCN", "licNameCN")),
    "ent_new_media": (("name", "mediaTitle"),),
    "ent_news": (("title", "newsTitles"),),
    "ent_patent": (("name", "patentName"),),
    "ent_punishment": (("issueDate", "issueDate"), ("illegalType", "illegalType")),
    "ent_software": (("name", "appNames"), ("pubDate", "appUpgradeTime"), ("summary", "summary")),
    "ent_trademark": (("name", "tmName"), ("propertyEndDate", "propertyEndDate")),
}

# The indexes written by the full export: every plain collection above plus
# the shaped ones below and the master.
SEARCH_INDEXES = tuple(sorted(set(RENAMED_DOCS) | {
    "ent", "ent_apps", "ent_bids", "ent_contacts", "ent_court_notice", "ent_recruit", "ent_website",
}))


def renamed_docs(records: DataFrame, table: str) -> DataFrame:
    """One document per clean record
    of ``table``."""
    pairs = RENAMED_DOCS[table]
    return records.filter(F.col("tbl") == table).select("mongoId", "entId", *[fld(s).alias(d) for s, d in pairs])


def renamed_child_docs(records: DataFrame) -> DataFrame:
    """All plain child documents in one frame: ``(index, mongoId, entId,
    doc)`` with ``doc`` the JSON text of the document fields."""
    parts = []
    for t, pairs in RENAMED_DOCS.items():
        parts.append(F.when(F.col("tbl") == t, F.to_json(F.struct(*[fld(s).alias(d) for s, d in pairs]))))
    return records.filter(F.col("tbl").isin(list(RENAMED_DOCS))).select(
        F.col("tbl").alias("index"), "mongoId", "entId", F.coalesce(*parts).alias("doc")
    )


def app_docs(records: DataFrame) -> DataFrame:
    """Apps with renamed fields, typed rating and 32-bit downloads."""
    return records.filter(F.col("tbl") == "ent_apps").select(
        "mongoId",
        "entId",
        fld("appName").alias("appNames"),
        fld("appDesc").alias("summary"),
        fld("appCategory").alias("appCategory"),
        fld("appStores").alias("appStores"),
        fld("appUpgradeTime").alias("appUpgradeTime"),
        to_double(fld("appFraction")).alias("appFraction"),
        to_int32(fld("appDownloadCount")).alias("appDownloadCount"),
    )


BID_FIELDS = ("entName", "regProv", "regCity", "regDistrict", "pName", "pubTime", "agentName", "category", "sourceUrl")


def bid_docs(records: DataFrame, categories: Sequence[str] = BID_CATEGORIES, other: str = OTHER_BID_CATEGORY) -> DataFrame:
    """Tenders, with the category reduced to the allowed kinds or
    ``other``; a missing category stays null."""
    cat = fld("category")
    return records.filter(F.col("tbl") == "ent_bids").select(
        "mongoId",
        "entId",
        *[fld(f).alias(f) for f in BID_FIELDS],
        F.when(cat.isNull(), None).when(cat.isin(*categories), cat).otherwise(F.lit(other)).alias("bidsCategory"),
    )


def bid_categories(rule_terms: DataFrame) -> list[str]:
    return [t for terms in load_rules(rule_terms, "bid_category").values() for t in terms]


def court_notice_docs(records: DataFrame) -> DataFrame:
    """Court notices with ASCII spaces and the literal four characters
    ``\\r\\n`` removed from the description."""
    desc = F.replace(F.replace(fld("caseDesc"), F.lit(" "), F.lit("")), F.lit("\\r\\n"), F.lit(""))
    return records.filter(F.col("tbl") == "ent_court_notice").select("mongoId", "entId", desc.alias("caseDesc"))


def recruit_docs(recruit: DataFrame) -> DataFrame:
    """Job postings with renamed fields and a compacted description
    (newline-comma pairs, then newlines, then spaces removed)."""
    desc = F.col("jobDesc")
    for s in ("\n,", "\n", " "):
        desc = F.replace(desc, F.lit(s), F.lit(""))
    return recruit.select(
        oid("_id").alias("mongoId"),
        "entId",
        F.col("title").alias("recruitTitle"),
        F.col("prov").alias("province"),
        F.col("category").alias("postType"),
        "salary",
        "salaryFrom",
        "salaryTo",
        "address",
        "city",
        "welfare",
        "rdate",
        desc.alias("jobDesc"),
    )


# Page features of a web site: flag column and label, in output order.
PAGE_FEATURES = (
    ("mUser", "注册登录"),
    ("mEnglish", "英文版本"),
    ("m400", "400电话"),
    ("mCase", "案例"),
    ("mApps", "app下载"),
    ("mJionus", "加入我们"),
    ("mProducts", "产品介绍"),
    ("mMerchants", "招商信息"),
    ("mSolution", "解决方案"),
)


def website_docs(sites: DataFrame) -> DataFrame:
    """Web sites with the labels of the page features present."""
    layout = F.concat_ws(",", *[F.when(F.col(c) == 1, F.lit(label)) for c, label in PAGE_FEATURES])
    return sites.select(
        oid("_id").alias("mongoId"),
        "entId",
        "domainTitle",
        F.col("ip").alias("ipAddress"),
        "soWeight",
        "baiduIndex",
        "soIndex",
        "domainDesc",
        "domainKeyword",
        F.when(layout != "", layout).alias("indexLayout"),
    )


# Contact channels: type -> (source column, channel word).  Types 4 and
# 5 are the two messaging apps, in the order the exports use.
CHANNELS = (
    (1, "mobileSrc", "手机"),
    (2, "telSrc", "固话"),
    (3, "emailSrc", "邮箱"),
    (4, "wxSrc", "微信"),
    (5, "qqSrc", "QQ"),
    (6, "faxSrc", "传真"),
)

# Source class whose plain name carries no class prefix.
PLAIN_SOURCE_CLASS = "年报"


def source_labels(source: Column, classes: "dict[str, list[str]]") -> Column:
    """Each sighting's class label by the first dictionary (in order)
    with a term containing the name; unknown names dropped; order and
    repeats kept; joined by ``#``; null when none."""

    def label(e: Column) -> Column:
        name = e["name"]
        expr = None
        for cls, terms in classes.items():
            cond = F.lit(False)
            for t in terms:
                cond = cond | F.lit(t).contains(name)
            lab = F.lit(PLAIN_SOURCE_CLASS) if cls == PLAIN_SOURCE_CLASS else None
            value = F.concat(F.lit(cls + "-"), name)
            if lab is not None:
                value = F.when(name == F.lit(PLAIN_SOURCE_CLASS), lab).otherwise(value)
            expr = F.when(cond, value) if expr is None else expr.when(cond, value)
        return F.when(is_present(name), expr) if expr is not None else F.lit(None).cast("string")

    labels = F.filter(F.transform(F.coalesce(source, F.array()), label), lambda x: x.isNotNull())
    joined = F.array_join(labels, "#")
    return F.when(F.size(labels) > 0, joined)


def contact_source_labels(contacts: DataFrame, rule_terms: DataFrame) -> DataFrame:
    classes = load_rules(rule_terms, "contact_source")
    return contacts.select(oid("_id").alias("mongoId"), "entId", source_labels(F.col("source"), classes).alias("labels"))


def contact_channel_docs(contacts: DataFrame, rule_terms: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Channel-specific source column and a numbered channel label, plus the contact columns in ``keep``.

    The number is the row's 0-based position among all the company's
    contacts by ``(mongoId, content, type)`` (then the sighting list, so
    positions are repeatable).  Positions come from a distributed rank, so
    a company with a large share of all contacts is spread over many tasks.
    """
    classes = load_rules(rule_terms, "contact_source")
    labels = source_labels(F.col("source"), classes)
    t = F.col("type")
    order = [
        F.col("mongoId").asc_nulls_last(), F.col("content").asc_nulls_last(), F.col("type").asc_nulls_last(),
        F.col("_src").asc_nulls_last(),
    ]
    word = F.lit(None).cast("string")
    for code, _, w_ in reversed(CHANNELS):
        word = F.when(t == code, F.lit(w_)).otherwise(word)
    keyed = contacts.withColumn("mongoId", oid("_id")).withColumn("_src", F.to_json(F.col("source")))
    base = positions(keyed, "entId", order)
    return base.select(
        "mongoId",
        "entId",
        "content",
        t.cast("string").alias("type"),
        F.when(word.isNotNull(), F.concat(word, F.col("_pos").cast("string"))).alias("entName"),
        *[F.when(t == code, labels).alias(col) for code, col, _ in CHANNELS],
        *keep,
    )


def master_docs(profile: DataFrame, location: str = "location") -> DataFrame:
    """Every non-empty profile field; ``salaryAvg`` rounded half-up to 2
    places; ``location`` as ``[lon, lat]``.  Null fields are left out when
    the documents are written as JSON."""
    out = profile
    if "salaryAvg" in out.columns:
        out = out.withColumn("salaryAvg", F.round("salaryAvg", 2))
    if location in out.columns:
        loc = F.col(location)
        if dict(out.dtypes)[location] == "string":
            loc = F.from_json(loc, "struct<coordinates:array<double>>")
        out = out.withColumn(location, loc["coordinates"])
    for c, dtype in out.dtypes:
        if dtype == "string":
            out = out.withColumn(c, F.when(is_present(c), F.col(c)))
    return out.withColumn("mongoId", F.col("entId"))
