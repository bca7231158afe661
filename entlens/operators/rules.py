"""Rule dictionaries: ordered ``(dict, label, ord, term)`` data.

Rule tables are small, fixed lookups.  They are read once on the driver,
after a size check, and turned into literals of the plan, so matching runs
row-locally inside whole-stage code generation with no join.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest rule table that is turned into plan literals.
MAX_RULE_ROWS = 50_000

# Registration-status prefixes, in order.
STATUS_PREFIXES = ("存续", "在业", "吊销", "注销", "迁入", "迁出", "停业", "清算")

# Allowed tender categories; others become OTHER_BID_CATEGORY.
BID_CATEGORIES = ("工程建设", "政府采购", "土地", "药品采购", "国有产权", "矿业")
OTHER_BID_CATEGORY = "其他"

# Organisation type when no rule matches.
OTHER_ORG_TYPE = "其他类型"


class RuleTooLarge(ValueError):
    """A rule table exceeds the size that may be folded into the plan."""


def load_rules(rule_terms: DataFrame, dict_name: str) -> "OrderedDict[str, list[str]]":
    """label -> terms of one dictionary, labels by ascending ``ord``.

    Raises :class:`RuleTooLarge` above :data:`MAX_RULE_ROWS` rows, so a
    caller can switch to a join instead of plan literals.
    """
    rows = (
        rule_terms.filter(F.col("dict") == dict_name)
        .select("label", "ord", "term", "rule_id")
        .limit(MAX_RULE_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_RULE_ROWS:
        raise RuleTooLarge(f"dictionary {dict_name} has more than {MAX_RULE_ROWS} terms")
    rows.sort(key=lambda r: (r["ord"], r["rule_id"]))
    out: OrderedDict[str, list[str]] = OrderedDict()
    for r in rows:
        out.setdefault(r["label"], []).append(r["term"])
    return out


def rule_terms_list(rule_terms: DataFrame, dict_name: str) -> list[str]:
    """All terms of one dictionary, in ``ord`` order."""
    return [t for terms in load_rules(rule_terms, dict_name).values() for t in terms]
