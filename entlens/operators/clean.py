"""Projections, filters and cleaning of exported records.

Every record travels as ``(tbl, dt, fields)`` where ``fields`` is a
``map<string,string>`` of the record's top-level keys, so the 33 collections
share one scan and one set of cleaning rules.  All map work uses Spark's
higher-order functions; no row leaves the JVM except for the JSON decode in
:func:`parse_tagged`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from entlens.functions.dates import EPOCH_KEYS, MIN_DATE, calendar_date, clean_date_text, epoch_text, is_date_key
from entlens.functions.json_record import parse_json_record
from entlens.functions.numbers import to_decimal2, to_int32
from entlens.functions.text import JUNK_KEY, PRESENT_PATTERN, is_present, is_valid_key, oid

# Reasons a line or record is quarantined.
NO_SEPARATOR = "no_separator"
NO_BRACE = "no_brace"
EMPTY_TABLE = "empty_table"
BAD_JSON = "bad_json"
INVALID_KEY = "invalid_key"
MISSING_FIELD = "missing_required_field"

# Collection whose rows need the branch flag to be usable.
INVEST_TABLE = "ent_invest_company"
INVEST_REQUIRED_FIELD = "isBrunch"


# ---------------------------------------------------------------------------
# Tagged lines
# ---------------------------------------------------------------------------


def tag_of(line: Column) -> Column:
    """Collection tag of a line: text before the first ``|``, spaces trimmed;
    empty when the line has no ``|``."""
    return F.when(F.instr(line, "|") > 0, F.trim(F.substring_index(line, "|", 1))).otherwise(F.lit(""))


def split_tagged(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``tbl``, ``payload`` and a ``reason`` for lines that cannot be split.

    Only cheap string functions run here, so a filter on ``tbl`` placed after
    this step keeps the JSON decode off the lines of other collections.
    """
    line = F.col(line_col)
    bar = F.instr(line, "|")
    brace = F.instr(line, "{")
    tbl = tag_of(line)
    reason = (
        F.when(line.isNull() | (bar == 0), F.lit(NO_SEPARATOR))
        .when(brace == 0, F.lit(NO_BRACE))
        .when(tbl == "", F.lit(EMPTY_TABLE))
    )
    return df.withColumn("tbl", tbl).withColumn("reason", reason).withColumn(
        "payload", F.when(reason.isNull(), F.expr(f"substring({line_col}, instr({line_col}, '{{'))"))
    )


def parse_tagged(df: DataFrame, tables: Iterable[str] | None = None, keep_rejects: bool = False,
                 rebalance: bool = True) -> DataFrame:
    """Tagged lines to ``(tbl, dt, fields)``.

    Lines without ``|`` or ``{``, with an empty tag, or whose payload is not
    exactly one JSON object are rejected.  With ``keep_rejects`` the rejected
    lines stay in the result with a ``reason`` and null ``fields``; otherwise
    only accepted rows are returned.  ``tables`` keeps only those collections,
    before any JSON is decoded.  ``rebalance`` spreads a scan with too few
    splits over all cores first (batch inputs only).
    """
    s = split_tagged(df)
    if tables is not None:
        s = s.filter(F.col("tbl").isin(list(tables)))
    if rebalance and not df.isStreaming:
        s = spread(s)
    parsed = s.withColumn("fields", F.when(F.col("reason").isNull(), parse_json_record(F.col("payload"))))
    parsed = parsed.withColumn(
        "reason", F.when(F.col("reason").isNull() & F.col("fields").isNull(), F.lit(BAD_JSON)).otherwise(F.col("reason"))
    )
    cols = ["tbl", "dt", "fields"]
    if keep_rejects:
        return parsed.select(*cols, "reason", F.col("line"))
    return parsed.filter(F.col("reason").isNull()).select(*cols)


def spread(df: DataFrame) -> DataFrame:
    """Rebalance rows over all cores when the scan yields fewer splits than
    there are cores (small or unsplittable files), so the decode that
    follows runs in parallel.  Large inputs already have many more splits
    than cores and pass through without a shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def rejected_lines(df: DataFrame) -> DataFrame:
    """The quarantine view of :func:`parse_tagged` with ``keep_rejects``."""
    return df.filter(F.col("reason").isNotNull()).select("tbl", "dt", "reason", "line")


# ---------------------------------------------------------------------------
# Typed tables to the record shape
# ---------------------------------------------------------------------------


def value_text(df: DataFrame, name: str) -> Column:
    """A column's value as text: strings as they are, numbers cast, nested
    values as JSON text with keys in schema order (null members kept)."""
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (StructType, ArrayType, MapType)):
        return F.to_json(c, {"ignoreNullFields": "false"})
    return c.cast("string")


def typed_to_records(df: DataFrame, tbl: str, exclude: Iterable[str] = ("dt",)) -> DataFrame:
    """A typed export table as ``(tbl, dt, fields)`` rows, one per input row.

    ``fields`` holds every column except ``dt`` as text; absent values are
    removed later by :func:`drop_blank_fields`.
    """
    skip = set(exclude)
    pairs = []
    for name in df.columns:
        if name in skip:
            continue
        pairs += [F.lit(name), value_text(df, name)]
    return df.select(F.lit(tbl).alias("tbl"), F.col("dt"), F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull()).alias("fields"))


# ---------------------------------------------------------------------------
# Field cleaning on the map
# ---------------------------------------------------------------------------


def drop_blank_fields(df: DataFrame, col: str = "fields") -> DataFrame:
    """Remove entries that are null, empty or only (Unicode) white space."""
    return df.withColumn(col, F.map_filter(col, lambda k, v: v.isNotNull() & v.rlike(PRESENT_PATTERN)))


def normalize_epochs(df: DataFrame, col: str = "fields") -> DataFrame:
    """``createdAt``, ``updatedAt``, ``checkedAt`` epoch seconds to
    ``yyyy-MM-dd HH:mm:ss`` text at UTC+8; a value that is not a number drops
    that key only."""
    keys = list(EPOCH_KEYS)
    m = F.transform_values(col, lambda k, v: F.when(k.isin(*keys), epoch_text(v)).otherwise(v))
    return df.withColumn(col, F.map_filter(m, lambda k, v: ~k.isin(*keys) | v.isNotNull()))


def normalize_dates(df: DataFrame, col: str = "fields", keep_invalid: bool = False) -> DataFrame:
    """Date-like keys reduced to ``yyyy-MM-dd``.

    Strict: a date key survives only when its first 10 characters form a
    real date on or after 1800-01-01.  Lenient (``keep_invalid``): badly
    shaped or blank values stay as they are, and only real dates on or before
    1800-01-01 are removed.
    """
    if not keep_invalid:
        m = F.transform_values(col, lambda k, v: F.when(is_date_key(k), clean_date_text(v)).otherwise(v))
        return df.withColumn(col, F.map_filter(m, lambda k, v: ~is_date_key(k) | v.isNotNull()))
    floor = F.lit(MIN_DATE).cast("date")
    kept = F.map_filter(
        col, lambda k, v: ~is_date_key(k) | calendar_date(v).isNull() | (calendar_date(v) > floor)
    )
    m = F.transform_values(
        kept,
        lambda k, v: F.when(is_date_key(k) & calendar_date(v).isNotNull(), F.substring(v, 1, 10)).otherwise(v),
    )
    return df.withColumn(col, m)


def clean_fields(df: DataFrame, col: str = "fields") -> DataFrame:
    """Drop blanks and clean epochs and dates, all in one pass over the map.

    The same as :func:`drop_blank_fields`, :func:`normalize_epochs` and
    :func:`normalize_dates` one after the other.
    """

    def cleaned(k: Column, v: Column) -> Column:
        return F.when(k.isin(*EPOCH_KEYS), epoch_text(v)).when(is_date_key(k), clean_date_text(v)).when(v.rlike(PRESENT_PATTERN), v)

    return df.withColumn(col, F.map_filter(F.transform_values(col, cleaned), lambda k, v: v.isNotNull()))


# ---------------------------------------------------------------------------
# Keys and ids
# ---------------------------------------------------------------------------


def key_reason(df: DataFrame) -> Column:
    """Why a record is unusable, or null when it is kept.

    Blank values count as absent, so the result is the same before and after
    :func:`drop_blank_fields`; neither key is a date or epoch key, so the
    filter can run on raw records, ahead of the costly field cleaning.
    """
    ent_id = F.col("fields").getItem("entId")
    flag = F.col("fields").getItem(INVEST_REQUIRED_FIELD)
    invest_missing = (F.col("tbl") == F.lit(INVEST_TABLE)) & ~F.coalesce(is_present(flag), F.lit(False))
    return F.when(~F.coalesce(is_valid_key(ent_id), F.lit(False)), F.lit(INVALID_KEY)).when(
        invest_missing, F.lit(MISSING_FIELD)
    )


def filter_valid_key(df: DataFrame) -> DataFrame:
    """Keep records with a usable ``entId`` (not null, blank or the
    junk key ``empty``) and investment rows that carry ``isBrunch``; adds
    ``entId`` as a column.  Runs before any shuffle, so the junk key, which
    can hold a large share of all lines, never reaches a partition."""
    return df.filter(key_reason(df).isNull()).withColumn("entId", F.col("fields").getItem("entId"))


def require_field(df: DataFrame, table: str, field: str) -> DataFrame:
    """General form: rows of ``table`` must carry ``field``."""
    return df.filter((F.col("tbl") != F.lit(table)) | F.map_contains_key("fields", field))


def mongo_id(fields: Column | str = "fields") -> Column:
    """``_id.$oid`` from the record's ``_id`` JSON text."""
    f = F.col(fields) if isinstance(fields, str) else fields
    return F.get_json_object(f.getItem("_id"), "$['$oid']")


def unwrap_object_id(df: DataFrame, col: str = "_id", out: str = "mongoId") -> DataFrame:
    """On a typed table: the ``$oid`` text of ``_id`` as ``mongoId``."""
    return df.withColumn(out, oid(col)).drop(col)


def to_clean_records(df: DataFrame) -> DataFrame:
    """Split ``_id`` and ``entId`` out of ``fields``:
    ``(tbl, dt, entId, mongoId, fields)``."""
    return df.select(
        "tbl",
        "dt",
        F.col("fields").getItem("entId").alias("entId"),
        mongo_id("fields").alias("mongoId"),
        F.map_filter("fields", lambda k, v: ~k.isin("_id", "entId")).alias("fields"),
    )


# ---------------------------------------------------------------------------
# Master-row typing and profile filters
# ---------------------------------------------------------------------------


def coerce_numbers(df: DataFrame) -> DataFrame:
    """Capital to ``decimal(20,2)`` half-up, head-count bounds to int."""
    return (
        df.withColumn("regCaption", to_decimal2("regCaption"))
        .withColumn("employeesMin", to_int32("employeesMin"))
        .withColumn("employeesMax", to_int32("employeesMax"))
    )


# Registration states that end a company's activity.
INACTIVE_STATUS_PREFIXES = ("注销", "吊销")


def filter_active(df: DataFrame, scope: str = "opScope", status: str = "corpStatusString") -> DataFrame:
    """Companies with a business scope whose status is unknown or does
    not start with a deregistered / revoked prefix."""
    st = F.col(status)
    inactive = F.lit(False)
    for p in INACTIVE_STATUS_PREFIXES:
        inactive = inactive | st.startswith(p)
    return df.filter(is_present(scope) & (st.isNull() | ~inactive))


def filter_region(df: DataFrame, prefix: str, col: str = "regProv") -> DataFrame:
    """Companies whose province text starts with ``prefix``."""
    return df.filter(F.col(col).startswith(prefix))


def prune_bundle(df: DataFrame, col: str = "bundle") -> DataFrame:
    """Applied to every record inside a company bundle."""
    return df.withColumn(
        col,
        F.transform_values(
            col,
            lambda k, arr: F.transform(arr, lambda m: F.map_filter(m, lambda kk, vv: vv.isNotNull() & vv.rlike(PRESENT_PATTERN))),
        ),
    )


__all__ = [
    "JUNK_KEY",
    "split_tagged",
    "parse_tagged",
    "rejected_lines",
    "typed_to_records",
    "drop_blank_fields",
    "normalize_epochs",
    "normalize_dates",
    "clean_fields",
    "key_reason",
    "filter_valid_key",
    "require_field",
    "mongo_id",
    "unwrap_object_id",
    "to_clean_records",
    "coerce_numbers",
    "filter_active",
    "filter_region",
    "prune_bundle",
]
