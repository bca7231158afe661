"""Per-company statistics that can be added up and taken back.

Sums, means, value lists and "latest event" features are kept as counted
facts: one row per company, statistic and distinct value.  Two sets of facts
are merged by adding them, and records are taken back by subtracting theirs,
so a daily run touches only the companies whose records changed and still gets
what a recount over all records would give.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entlens.functions.dates import clean_date
from entlens.functions.numbers import to_double, to_int64
from entlens.functions.text import nullif_blank

APPS, SALARIES, CERTIFICATES, FUNDING = "apps", "salaries", "certificates", "funding"

# What tells two facts of a company apart, and what is added up.
FACT_KEYS = ("entId", "stat", "value", "day", "id")
FACT_SUMS = ("whole", "total", "n")


def _facts(rows: DataFrame, stat: str, value: Column | None = None, day: Column | None = None, id: Column | None = None,
           whole: Column | None = None, total: Column | None = None) -> DataFrame:
    none = F.lit(None)
    return rows.select(
        "entId",
        F.lit(stat).alias("stat"),
        (none if value is None else value).cast("string").alias("value"),
        (none if day is None else day).cast("int").alias("day"),
        (none if id is None else id).cast("string").alias("id"),
        (F.lit(0) if whole is None else F.coalesce(whole, F.lit(0))).cast("bigint").alias("whole"),
        (F.lit(0) if total is None else F.coalesce(total, F.lit(0))).cast("double").alias("total"),
        F.lit(1).cast("bigint").alias("n"),
    )


def company_facts(records: DataFrame, recruit: DataFrame, certs: DataFrame) -> DataFrame:
    """The facts of app and funding records, job postings and certificates."""
    field = lambda name: F.col("fields").getItem(name)
    lo, hi = F.col("salaryFrom"), F.col("salaryTo")
    salary = F.coalesce((lo + hi) / 2, lo.cast("double"), hi.cast("double"))
    parts = [
        _facts(records.filter(F.col("tbl") == "ent_apps"), APPS, whole=to_int64(field("appDownloadCount")), total=to_double(field("appFraction"))),
        _facts(records.filter(F.col("tbl") == "ent_funding_event"), FUNDING, value=field("stag"), day=F.unix_date(clean_date(field("pubDate"))), id=F.col("mongoId")),
        _facts(recruit.filter(salary.isNotNull()), SALARIES, total=salary),
        _facts(certs, CERTIFICATES, value=nullif_blank("certType")),
    ]
    return add_facts(*parts)


def add_facts(*facts: DataFrame) -> DataFrame:
    """One set of facts from several; those that add up to nothing disappear."""
    rows = reduce(lambda a, b: a.unionByName(b), facts)
    return rows.groupBy(*FACT_KEYS).agg(*[F.sum(c).alias(c) for c in FACT_SUMS]).filter("n <> 0")


def negated(facts: DataFrame) -> DataFrame:
    """Facts that take the given ones back when added."""
    return facts.select(*FACT_KEYS, *[(-F.col(c)).alias(c) for c in FACT_SUMS])


def features_of_facts(facts: DataFrame) -> DataFrame:
    """Download sum, mean app score, mean salary, certificate types and latest funding round per company.

    A feature is null where the company has no such record; a company whose
    certificates have no type gets an empty list.
    """
    of = lambda stat, c: F.sum(F.when(F.col("stat") == stat, F.col(c)))
    event = (F.col("stat") == FUNDING) & (F.col("day") > 0)
    certified = F.col("stat") == CERTIFICATES
    return facts.groupBy("entId").agg(
        of(APPS, "whole").alias("appDownloadCount"),
        (of(APPS, "total") / of(APPS, "n")).alias("appScoreAvg"),
        (of(SALARIES, "total") / of(SALARIES, "n")).alias("salaryAvg"),
        F.when(F.max(certified), F.sort_array(F.collect_set(F.when(certified, F.col("value"))))).alias("certType"),
        F.min_by("value", F.when(event, F.struct((-F.col("day")).alias("d"), F.col("id").alias("i")))).alias("stag"),
    )
