"""Classification of master rows: industry from a taxonomy, state,
organisation type, products and business-scope terms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from entlens.functions.cosine import cjk_alphabet, char_counts
from entlens.functions.text import is_present, oid, order_key, strip_ws
from entlens.operators.closest import closest_texts
from entlens.operators.rules import OTHER_ORG_TYPE, STATUS_PREFIXES, load_rules

# Largest lookup table that is broadcast to every task.  The taxonomy is a
# fixed tree of a few thousand nodes; above this size the plan falls back to
# a shuffle join.
MAX_BROADCAST_ROWS = 200_000

# Separators between business-scope terms.
SCOPE_SEPARATORS = ",，;；、。:：（）^#"

# Placeholder keyword of an unconfigured web site, and characters
# removed from site keywords.
KEYWORD_PLACEHOLDER = "请填写站点关键词"
KEYWORD_STRIP_CHARS = "-★"

# Licence labels removed from business scopes.
SCOPE_LABELS = ("许可项目：", "一般项目：")


def _class_of(chars: str) -> str:
    """A regex character class matching each of ``chars`` literally."""
    return "[" + "".join("\\" + c if c in "\\^-[]" else c for c in chars) + "]"


def maybe_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# ---------------------------------------------------------------------------
# Taxonomy paths
# ---------------------------------------------------------------------------


def taxonomy_paths(tax: DataFrame, max_depth: int = 4) -> DataFrame:
    """Each node's root-to-node path of names joined by ``,``.

    Follows ``pid`` up to ``max_depth`` levels with self-joins on the (small)
    tree.  A chain that does not end in a level-1 node without parent gives
    a null path.
    """
    nodes = tax.select("id", "pid", "name", "ord")
    parents = nodes.select(F.col("id").alias("_pid"), F.col("pid").alias("_ppid"), F.col("name").alias("_pname"))
    cur = nodes.select(
        "id", "name", "ord", F.col("pid").alias("_at_pid"), F.array(F.col("name")).alias("_names"),
        F.col("id").alias("_top"),
    )
    for _ in range(max_depth - 1):
        step = cur.join(F.broadcast(parents), cur["_at_pid"] == parents["_pid"], "left")
        cur = step.select(
            "id", "name", "ord",
            F.when(F.col("_at_pid").isNull(), None).otherwise(F.col("_ppid")).alias("_at_pid"),
            F.when(F.col("_at_pid").isNull(), F.col("_names"))
            .when(F.col("_pid").isNotNull(), F.concat(F.array(F.col("_pname")), F.col("_names")))
            .alias("_names"),
            F.when(F.col("_at_pid").isNull(), F.col("_top")).otherwise(F.col("_pid")).alias("_top"),
        )
    reached = F.col("_at_pid").isNull() & F.col("_names").isNotNull() & (F.length(F.col("_top")) == 1)
    return cur.select(
        "id",
        F.length("id").cast("int").alias("level"),
        F.when(reached, F.array_join("_names", ",")).alias("path"),
        "name",
        "ord",
    )


def name_lookup(paths: DataFrame) -> DataFrame:
    """Node name -> the node with the smallest ``ord`` of that name."""
    return paths.groupBy(F.col("name").alias("_name")).agg(
        F.min_by(F.struct(F.col("id").alias("node_id"), F.col("path")), F.col("ord")).alias("_node")
    )


# ---------------------------------------------------------------------------
# Taxonomy matching
# ---------------------------------------------------------------------------


def match_taxonomy(df: DataFrame, col: str, lookup: DataFrame) -> DataFrame:
    """Exact match of the stripped text of ``col`` to a node name; adds
    ``node_id`` and ``path`` (null when no node has that name)."""
    lk = maybe_broadcast(lookup)
    keyed = df.withColumn("_text", strip_ws(col))
    out = keyed.join(lk, keyed["_text"] == lk["_name"], "left")
    return out.select(*[keyed[c] for c in df.columns], F.col("_node.node_id").alias("node_id"), F.col("_node.path").alias("path"))


def scope_pieces(c: Column) -> Column:
    """Business scope split at its separators, pieces stripped."""
    return F.transform(F.split(c, _class_of(SCOPE_SEPARATORS)), lambda x: strip_ws(x))


def classify_industry(df: DataFrame, lookup: DataFrame, category: str = "category", scope: str = "opScope") -> DataFrame:
    """``industryCategory`` from the category text, else from the first
    business-scope piece that names a node; ``level1`` is its first level.

    The candidate texts are exploded with their position (category first),
    matched by a broadcast hash join against the name lookup, and the best
    position kept per company.  Explode and broadcast join keep the input's
    partitioning, so when ``df`` comes out of a ``groupBy('entId')`` the
    final aggregate and join need no further shuffle.
    """
    cands = F.concat(
        F.array(F.struct(F.lit(-1).alias("pos"), strip_ws(category).alias("piece"))),
        F.transform(scope_pieces(F.col(scope)), lambda x, i: F.struct(i.alias("pos"), x.alias("piece"))),
    )
    exploded = (
        df.select("entId", F.explode(F.coalesce(cands, F.array(F.struct(F.lit(-1).alias("pos"), strip_ws(category).alias("piece"))))).alias("_c"))
        .select("entId", F.col("_c.pos").alias("pos"), F.col("_c.piece").alias("piece"))
        .filter(F.col("piece").isNotNull() & (F.col("piece") != ""))
    )
    lk = maybe_broadcast(lookup)
    best = (
        exploded.join(lk, exploded["piece"] == lk["_name"], "inner")
        .groupBy("entId")
        .agg(F.min_by(F.col("_node.path"), F.col("pos")).alias("industryCategory"))
    )
    out = df.join(best, "entId", "left")
    return out.withColumn("level1", F.substring_index(F.col("industryCategory"), ",", 1))


# ---------------------------------------------------------------------------
# Master-row rules
# ---------------------------------------------------------------------------


def site_keywords(sites: DataFrame) -> DataFrame:
    """Usable products text per company from its latest usable web site."""
    kw = F.col("domainKeyword")
    cleaned = F.translate(kw, KEYWORD_STRIP_CHARS, "")
    usable = is_present(kw) & (kw != KEYWORD_PLACEHOLDER) & is_present(cleaned)
    order = order_key(F.coalesce(F.col("updatedAt"), F.col("createdAt")), oid("_id"), cleaned)
    return (
        sites.filter(usable)
        .groupBy("entId")
        .agg(F.max_by(cleaned, order).alias("_kw"))
        .select("entId", F.array_join(F.slice(F.split("_kw", ","), 1, 2), ",").alias("_site_products"))
    )


def fill_products(df: DataFrame, sites: DataFrame, col: str = "products") -> DataFrame:
    """Empty products filled from the latest usable site keywords: the
    placeholder skipped, ``-`` and ``★`` removed, first two terms kept."""
    kw = site_keywords(sites)
    out = df.join(kw, "entId", "left")
    return out.withColumn(col, F.when(is_present(col), F.col(col)).otherwise(F.col("_site_products"))).drop("_site_products")


def normalize_status(c: Column | str, prefixes: Sequence[str] = STATUS_PREFIXES) -> Column:
    """The first two characters when the status starts with one of the
    state prefixes, else null (no trimming)."""
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring(c, 1, 2)
    return F.when(head.isin(*prefixes), head)


def org_type_expr(ent_type: Column, rules: "dict[str, list[str]]", fallback: "dict[str, list[str]]") -> Column:
    """One ``when`` chain: first rule label (by order) with a term in
    the text, then the keyword fallbacks, then the catch-all."""
    expr = None
    for table in (rules, fallback):
        for label, terms in table.items():
            cond = F.lit(False)
            for t in terms:
                cond = cond | ent_type.contains(t)
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(OTHER_ORG_TYPE) if expr is None else expr.otherwise(F.lit(OTHER_ORG_TYPE))
    return expr


def classify_org_type(df: DataFrame, rule_terms: DataFrame, out: str = "agentType", ent_type: str = "entTypeCN") -> DataFrame:
    """Keep a present ``agentType``; otherwise classify ``entTypeCN`` by
    ordered substring rules and keyword fallbacks; absent text stays null."""
    rules = load_rules(rule_terms, "org_type")
    fallback = load_rules(rule_terms, "org_type_keyword")
    t = F.col(ent_type)
    derived = F.when(is_present(t), org_type_expr(t, rules, fallback))
    keep = F.col(out) if out in df.columns else F.lit(None).cast("string")
    return df.withColumn(out, F.when(is_present(keep), keep).otherwise(derived))


def scope_terms(c: Column | str) -> Column:
    """Bracketed clauses and licence labels removed, split at the scope
    separators and ``.``, pieces stripped, empties dropped, joined by ``,``."""
    c = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(c, r"[（(][^）)]*[）)]", "")
    for label in SCOPE_LABELS:
        s = F.replace(s, F.lit(label), F.lit(""))
    pieces = F.transform(F.split(s, _class_of(SCOPE_SEPARATORS + ".")), lambda x: strip_ws(x))
    return F.array_join(F.filter(pieces, lambda x: x != ""), ",")


# ---------------------------------------------------------------------------
# Nearest category by character cosine
# ---------------------------------------------------------------------------

NEAREST_SCHEMA = T.StructType(
    [T.StructField("node_id", T.StringType()), T.StructField("category", T.StringType()), T.StructField("cosine", T.DoubleType())]
)


def nearest_category(df: DataFrame, tax: DataFrame, col: str = "opScope", alphabet: str | None = None) -> DataFrame:
    """The node whose name has the highest character cosine with the text
    (above 0; ties to the smallest ``ord``).

    The node vectors of a usual tree form one small matrix that ships with
    the task; each Arrow batch of companies becomes a count matrix and one
    matrix product scores it against every node, so no company-by-node rows
    are ever materialised.  Above ``MAX_BROADCAST_ROWS`` nodes, companies and
    nodes meet by their rare characters instead, with the same result.
    """
    n = tax.limit(MAX_BROADCAST_ROWS + 1).count()
    if n > MAX_BROADCAST_ROWS:
        found = closest_texts(df, tax, col, "name", F.struct("ord", "id", "name")).withColumnRenamed(col, "_text")
        joined = df.join(found, F.col(col).eqNullSafe(F.col("_text")), "left")
        return joined.select(*df.columns, F.col("target.id").alias("node_id"), F.col("target.name").alias("category"), F.col("similarity").alias("cosine"))
    nodes = sorted(tax.select("id", "name", "ord").collect(), key=lambda r: (r["ord"], r["id"]))
    alpha = alphabet or cjk_alphabet()
    node_counts = [char_counts(r["name"], alpha) for r in nodes]
    vocab = sorted({ch for cnt in node_counts for ch in cnt})
    index = {ch: i for i, ch in enumerate(vocab)}
    mat = np.zeros((len(nodes), max(len(vocab), 1)))
    for i, cnt in enumerate(node_counts):
        for ch, k in cnt.items():
            mat[i, index[ch]] = k
    norms = np.sqrt((mat * mat).sum(axis=1))
    ids = [r["id"] for r in nodes]
    names = [r["name"] for r in nodes]

    @F.pandas_udf(NEAREST_SCHEMA)
    def _nearest(texts: pd.Series) -> pd.DataFrame:
        counts = [char_counts(t, alpha) for t in texts]
        batch = np.zeros((len(counts), mat.shape[1]))
        text_norm = np.zeros(len(counts))
        for r, cnt in enumerate(counts):
            text_norm[r] = np.sqrt(sum(k * k for k in cnt.values()))
            for ch, k in cnt.items():
                col_ = index.get(ch)
                if col_ is not None:
                    batch[r, col_] = k
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = (batch @ mat.T) / (text_norm[:, None] * norms[None, :])
        scores = np.nan_to_num(scores, nan=0.0, posinf=0.0, neginf=0.0)
        out_id, out_name, out_cos = [], [], []
        for r in range(len(counts)):
            best = int(np.argmax(scores[r])) if scores.shape[1] else 0
            if scores.shape[1] and scores[r, best] > 0:
                out_id.append(ids[best])
                out_name.append(names[best])
                out_cos.append(float(scores[r, best]))
            else:
                out_id.append(None)
                out_name.append(None)
                out_cos.append(None)
        return pd.DataFrame({"node_id": out_id, "category": out_name, "cosine": out_cos})

    return df.withColumn("_nearest", _nearest(F.col(col))).select(*df.columns, "_nearest.*")
