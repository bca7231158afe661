"""Independent SQL statements of what some queries return.

Each statement runs on DuckDB over the export tables registered as views
under their own names (``ent``, ``ent_contacts``, ...); tests compare the
Spark result with it.  Absent text means null or only white space, where
white space is Unicode white space.
"""

from __future__ import annotations

# A text value that is present: not null and not only white space.
_WS = r"[\s\p{Z}\x{85}]"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT regexp_full_match({c}, '{_WS}*'))"


def _valid(c: str = "entId") -> str:
    return f"({_present(c)} AND {c} <> 'empty')"


def _date(c: str) -> str:
    """A real yyyy-MM-dd date from the first 10 characters, on or after 1800-01-01."""
    head = f"substr({c}, 1, 10)"
    d = f"try_strptime({head}, '%Y-%m-%d')"
    return (
        f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {d} IS NOT NULL AND strftime({d}, '%Y-%m-%d') = {head} AND {d} >= DATE '1800-01-01' "
        f"THEN CAST({d} AS DATE) END)"
    )


def _within(c: str, n: int, as_of: str = "2020-11-22") -> str:
    return f"coalesce(DATE '{as_of}' - {_date(c)} < {n}, false)"


def _distinct(table: str) -> str:
    return f"(SELECT DISTINCT * EXCLUDE (dt) FROM {table} WHERE {_valid()})"


MERGED_FIELDS = (
    "entName", "regProv", "corpStatusString", "entTypeCN", "opScope", "category", "products", "regCaption",
    "regCapCurCN", "employeesMin", "employeesMax", "estDate", "domain",
)


def _merged(where: str = "true") -> str:
    order = "(coalesce(updatedAt, createdAt) IS NULL, coalesce(updatedAt, createdAt), _id['$oid'] IS NULL, _id['$oid'])"
    cols = ",\n  ".join(f"arg_max({c}, ({order}, {c})) FILTER (WHERE {_present(c)}) AS {c}" for c in MERGED_FIELDS)
    times = ",\n  ".join(
        f"make_timestamp(CAST(trunc(arg_max({c}, ({order}, {c})) FILTER (WHERE {c} IS NOT NULL)) AS BIGINT) * 1000000) AS {c}"
        for c in ("createdAt", "updatedAt")
    )
    return f"""SELECT entId,
  {cols},
  {times}
FROM (SELECT DISTINCT * EXCLUDE (dt) FROM ent WHERE {_valid()} AND {where}) v
GROUP BY entId"""


MERGE_MASTER_VERSIONS_SQL = _merged()

ACTIVE_COMPANIES_SQL = f"""
SELECT entId, corpStatusString FROM ({MERGE_MASTER_VERSIONS_SQL}) m
WHERE {_present('opScope')} AND (corpStatusString IS NULL
      OR NOT (starts_with(corpStatusString, '注销') OR starts_with(corpStatusString, '吊销')))
"""

NORMALIZE_STATUS_SQL = f"""
SELECT entId, CASE WHEN substr(corpStatusString, 1, 2) IN ('存续','在业','吊销','注销','迁入','迁出','停业','清算')
                   THEN substr(corpStatusString, 1, 2) END AS status
FROM ({MERGE_MASTER_VERSIONS_SQL}) m
"""

REGION_COMPANIES_SQL = f"""
SELECT entId, regProv FROM ({MERGE_MASTER_VERSIONS_SQL}) m WHERE starts_with(regProv, '浙江')
"""

PREVIEW_ROWS_SQL = f"""
SELECT entId, entName, corpStatusString FROM ({MERGE_MASTER_VERSIONS_SQL}) m ORDER BY entId LIMIT 20
"""

INCREMENTAL_UPDATE_SQL = f"""
WITH cur AS ({_merged("dt = DATE '2020-11-21'")}),
     delta AS ({_merged("dt IN (DATE '2020-11-22', DATE '2020-11-23')")})
SELECT * FROM delta
UNION ALL
SELECT * FROM cur WHERE entId NOT IN (SELECT entId FROM delta)
"""

COERCE_MASTER_NUMBERS_SQL = r"""
SELECT _id['$oid'] AS mongoId, entId,
  CASE WHEN regexp_full_match(trim(regCaption, ' \t\n\r'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN TRY_CAST(round(TRY_CAST(trim(regCaption, ' \t\n\r') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END AS regCaption,
  CASE WHEN regexp_full_match(trim(employeesMin, ' \t\n\r'), '[+-]?[0-9]+') THEN TRY_CAST(trim(employeesMin, ' \t\n\r') AS INTEGER) END AS employeesMin,
  CASE WHEN regexp_full_match(trim(employeesMax, ' \t\n\r'), '[+-]?[0-9]+') THEN TRY_CAST(trim(employeesMax, ' \t\n\r') AS INTEGER) END AS employeesMax
FROM ent
"""

SNAPSHOT_EXTRACT_SQL = """
SELECT _id['$oid'] AS mongoId, entId, certNo, pubDate FROM ent_cert WHERE createdAt < 1605974400
"""

DELTA_EXTRACT_SQL = """
SELECT _id['$oid'] AS mongoId, entId, type, content, createdAt, updatedAt FROM ent_contacts
WHERE (createdAt > 1605974400 AND createdAt < 1606060800) OR (updatedAt > 1605974400 AND updatedAt < 1606060800)
"""

UNION_DATED_EXPORTS_SQL = """
SELECT _id['$oid'] AS mongoId, entId, certNo, pubDate, dt FROM ent_cert WHERE dt = DATE '2020-11-21'
UNION ALL SELECT _id['$oid'], entId, certNo, pubDate, dt FROM ent_cert WHERE dt = DATE '2020-11-22'
UNION ALL SELECT _id['$oid'], entId, certNo, pubDate, dt FROM ent_cert WHERE dt = DATE '2020-11-23'
"""

UNWRAP_OBJECT_IDS_SQL = """
SELECT _id['$oid'] AS mongoId, entId, type, content FROM ent_contacts
"""

CONTACT_FEATURES_SQL = f"""
SELECT entId,
  CASE WHEN bool_or(type = 1) THEN 0 ELSE 1 END AS noMobile,
  CASE WHEN bool_or(type = 2) THEN 0 ELSE 1 END AS noTel,
  CASE WHEN bool_or(type = 3) THEN 0 ELSE 1 END AS noEmail,
  count(*) FILTER (WHERE type IS DISTINCT FROM 6) AS contactCount
FROM {_distinct('ent_contacts')} c GROUP BY entId
"""

CERT_FEATURES_SQL = f"""
SELECT entId, 0 AS noCert, count(*) AS certCount,
  coalesce(list_sort(list_distinct(list(certType) FILTER (WHERE {_present('certType')}))), []) AS certType,
  coalesce(list_sort(list_distinct(list(certCategory) FILTER (WHERE {_present('certCategory')} AND {_within('pubDate', 90)}))), []) AS certTypeLTM,
  coalesce(list_sort(list_distinct(list(certCategory) FILTER (WHERE {_present('certCategory')} AND {_within('pubDate', 180)}))), []) AS certTypeLSM,
  count(*) FILTER (WHERE {_within('pubDate', 365)}) AS certThisYearCount
FROM {_distinct('ent_cert')} c GROUP BY entId
"""

_NUM = r"CASE WHEN regexp_full_match(trim(num, ' \t\n\r'), '[+-]?[0-9]+') THEN TRY_CAST(trim(num, ' \t\n\r') AS BIGINT) END"

RECRUIT_FEATURES_SQL = f"""
SELECT entId,
  avg(coalesce((salaryFrom + salaryTo) / 2, salaryFrom, salaryTo)) AS salaryAvg,
  count(*) AS postCount,
  sum(coalesce({_NUM}, 1)) AS recruitCount,
  count(*) FILTER (WHERE {_within('rdate', 90)}) AS lTMPostCount,
  coalesce(sum(coalesce({_NUM}, 1)) FILTER (WHERE {_within('rdate', 90)}), 0) AS lTMJobCount,
  coalesce(list_sort(list(title) FILTER (WHERE {_present('title')} AND {_within('rdate', 30)})), []) AS recruitTitleLM,
  CAST(DATE '2020-11-22' - max({_date('rdate')}) AS INTEGER) AS postUpdateTimeAvg
FROM {_distinct('ent_recruit')} r GROUP BY entId
"""

RECRUIT_DISTINCT_FEATURES_SQL = f"""
SELECT entId,
  count(DISTINCT title) FILTER (WHERE {_present('title')}) AS postCount,
  count(DISTINCT title) FILTER (WHERE {_present('title')} AND {_within('rdate', 90)}) AS lTMPostCount,
  count(*) AS recruitCount,
  count(*) FILTER (WHERE {_within('rdate', 90)}) AS lTMJobCount,
  avg(floor((salaryFrom + salaryTo) / 2)) AS salaryAvg,
  max({_date('rdate')}) AS lastRdate
FROM {_distinct('ent_recruit')} r GROUP BY entId
"""

LOOKUP_RECORDS_SQL = f"""
WITH pairs AS (SELECT DISTINCT entId, content FROM ent_contacts WHERE {_present('entId')} AND {_present('content')}),
probes AS (SELECT entId, content FROM pairs UNION SELECT entId, reverse(content) FROM pairs),
best AS (SELECT entId, content, min(_id['$oid']) AS mongoId FROM ent_contacts GROUP BY entId, content)
SELECT p.entId, p.content, b.mongoId,
  (SELECT min(c.type) FROM ent_contacts c WHERE c.entId = p.entId AND c.content = p.content AND c._id['$oid'] = b.mongoId) AS type
FROM probes p LEFT JOIN best b ON p.entId = b.entId AND p.content = b.content
"""

DAILY_CHANGE_SUMMARY_SQL = """
WITH rows AS (
  SELECT 'ent' AS tbl, dt, createdAt, updatedAt FROM ent
  UNION ALL SELECT 'ent_contacts', dt, createdAt, updatedAt FROM ent_contacts
  UNION ALL SELECT 'ent_recruit', dt, createdAt, updatedAt FROM ent_recruit
  UNION ALL SELECT 'ent_website', dt, createdAt, updatedAt FROM ent_website
  UNION ALL SELECT 'ent_cert', dt, createdAt, updatedAt FROM ent_cert)
SELECT tbl, dt, count(*) AS rows,
  count(*) FILTER (WHERE createdAt >= 1605974400) AS created,
  count(*) FILTER (WHERE createdAt < 1605974400 AND updatedAt >= 1605974400) AS changed,
  count(*) FILTER (WHERE dt <> DATE '2020-11-21'
                   AND coalesce(updatedAt, createdAt) < (dt - DATE '1970-01-01') * 86400 - 28800) AS late
FROM rows GROUP BY tbl, dt
"""

TAXONOMY_PATHS_SQL = """
WITH RECURSIVE up(id, at_id, pid, names, depth) AS (
  SELECT id, id, pid, [name], 1 FROM taxonomy
  UNION ALL
  SELECT u.id, t.id, t.pid, list_prepend(t.name, u.names), u.depth + 1
  FROM up u JOIN taxonomy t ON t.id = u.pid WHERE u.depth < 4)
SELECT t.id, length(t.id) AS level,
  (SELECT array_to_string(names, ',') FROM up WHERE up.id = t.id AND up.pid IS NULL AND length(up.at_id) = 1
   ORDER BY depth LIMIT 1) AS path
FROM taxonomy t
"""

SCOPE_TERMS_SQL = f"""
WITH m AS ({MERGE_MASTER_VERSIONS_SQL}),
s AS (SELECT entId, replace(replace(regexp_replace(opScope, '[（(][^）)]*[）)]', '', 'g'), '许可项目：', ''), '一般项目：', '') AS t
      FROM m WHERE {_present('opScope')})
SELECT entId, array_to_string(list_filter(list_transform(regexp_split_to_array(t, '[,，;；、。:：（）^#.]'),
         lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> ''), ',') AS terms
FROM s
"""

ORACLE_SQL: dict[str, str] = {
    "merge_master_versions": MERGE_MASTER_VERSIONS_SQL,
    "active_companies": ACTIVE_COMPANIES_SQL,
    "normalize_status": NORMALIZE_STATUS_SQL,
    "region_companies": REGION_COMPANIES_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "coerce_master_numbers": COERCE_MASTER_NUMBERS_SQL,
    "union_dated_exports": UNION_DATED_EXPORTS_SQL,
    "unwrap_object_ids": UNWRAP_OBJECT_IDS_SQL,
    "contact_features": CONTACT_FEATURES_SQL,
    "cert_features": CERT_FEATURES_SQL,
    "recruit_features": RECRUIT_FEATURES_SQL,
    "recruit_distinct_features": RECRUIT_DISTINCT_FEATURES_SQL,
    "lookup_records": LOOKUP_RECORDS_SQL,
    "daily_change_summary": DAILY_CHANGE_SUMMARY_SQL,
    "taxonomy_paths": TAXONOMY_PATHS_SQL,
    "scope_terms": SCOPE_TERMS_SQL,
}


# ---------------------------------------------------------------------------
# The clean layer and the queries built on it
# ---------------------------------------------------------------------------

_EPOCH_KEYS = "('createdAt', 'updatedAt', 'checkedAt')"
_DATE_KEY = (
    "((regexp_matches(k, '(Date|date|Time|time|At)$') OR k IN ('lastActive', 'valFrom', 'valTo')) "
    "AND k NOT IN ('createdAt', 'updatedAt', 'checkedAt', 'opFrom', 'opTo'))"
)
_SECONDS = (
    r"(CASE WHEN regexp_full_match(v, '\s*[+-]?[0-9]+(\.[0-9]*)?\s*') "
    r"THEN TRY_CAST(regexp_extract(v, '^\s*([+-]?[0-9]+)', 1) AS BIGINT) "
    r"ELSE TRY_CAST(trunc(TRY_CAST(trim(v) AS DOUBLE)) AS BIGINT) END)"
)
_TYPED = ("ent", "ent_contacts", "ent_recruit", "ent_website", "ent_cert")


def _records(dts: str = "true") -> str:
    """Raw records of every collection as (rid, tbl, dt, k, v) rows."""
    typed = "\n  UNION ALL ".join(
        f"SELECT '{t}' AS tbl, dt, to_json(struct_pack(*COLUMNS(lambda c: c <> 'dt'))) AS j FROM {t} WHERE {dts}" for t in _TYPED
    )
    return f"""
lines AS (SELECT line, dt, instr(line, '|') AS bar, instr(line, '{{') AS br FROM export_lines WHERE {dts}),
parsed AS (SELECT trim(substr(line, 1, bar - 1), ' ') AS tbl, dt, substr(line, br) AS payload FROM lines WHERE bar > 0 AND br > 0),
objs AS (
  SELECT tbl, dt, payload AS j FROM parsed WHERE tbl <> '' AND json_valid(payload) AND json_type(payload) = 'OBJECT'
  UNION ALL {typed}),
numbered AS (SELECT row_number() OVER () AS rid, tbl, dt, j::JSON AS j FROM objs),
kv AS (
  SELECT rid, tbl, dt, e.key AS k,
         CASE e.type WHEN 'VARCHAR' THEN e.value ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END AS v
  FROM numbered, json_each(numbered.j) e)"""


def clean_layer_sql(dts: str = "true") -> str:
    """WITH-chain ending in ``clean(tbl, dt, entId, mongoId, fields)``."""
    return f"""WITH {_records(dts)},
present AS (SELECT * FROM kv WHERE {_present('v')}),
keys AS (
  SELECT rid, max(CASE WHEN k = 'entId' THEN v END) AS entId, bool_or(k = 'isBrunch') AS brunch, any_value(tbl) AS tbl
  FROM present GROUP BY rid),
good AS (SELECT rid, entId FROM keys WHERE entId IS NOT NULL AND entId <> 'empty' AND (tbl <> 'ent_invest_company' OR brunch)),
epoch AS (
  SELECT p.rid, p.tbl, p.dt, p.k,
         CASE WHEN p.k IN {_EPOCH_KEYS} THEN
              CASE WHEN {_SECONDS} IS NOT NULL THEN strftime(make_timestamp(({_SECONDS} + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') END
              WHEN {_DATE_KEY.replace('k', 'p.k').replace('p.p.k', 'p.k')} THEN strftime({_date('p.v')}, '%Y-%m-%d')
              ELSE p.v END AS v
  FROM present p JOIN good g ON p.rid = g.rid),
rec AS (
  SELECT rid, any_value(tbl) AS tbl, any_value(dt) AS dt,
         max(CASE WHEN k = 'entId' THEN v END) AS entId,
         max(CASE WHEN k = '_id' THEN json_extract_string(v, '$."$oid"') END) AS mongoId,
         list({{'key': k, 'value': v}} ORDER BY k) FILTER (WHERE k NOT IN ('_id', 'entId')) AS entries,
         count(*) AS nkeys, max(CASE WHEN k = 'createdAt' THEN v END) AS created
  FROM epoch WHERE v IS NOT NULL GROUP BY rid),
clean AS (
  SELECT tbl, min(dt) AS dt, entId, mongoId, map_from_entries(coalesce(entries, [])) AS fields
  FROM rec GROUP BY tbl, entId, mongoId, entries)"""


CLEAN_LAYER_SQL = clean_layer_sql() + "\nSELECT tbl, dt, entId, mongoId, fields FROM clean"

COVERAGE_SQL = clean_layer_sql() + """
, agg AS (SELECT entId, tbl, count(*) AS n, max(fields['updatedAt']) AS u, max(fields['createdAt']) AS c FROM clean GROUP BY entId, tbl)
SELECT entId, tbl, n, CAST(strptime(coalesce(u, c), '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR AS TIMESTAMP) AS last_time
FROM agg WHERE entId IN (SELECT entId FROM clean WHERE tbl = 'ent')
"""

TABLE_PRESENCE_SQL = clean_layer_sql() + "\nSELECT entId, count(DISTINCT tbl) AS tables FROM clean GROUP BY entId"

ORPHAN_RECORDS_SQL = clean_layer_sql() + """
SELECT entId, tbl, count(*) AS n FROM clean
WHERE entId NOT IN (SELECT entId FROM clean WHERE tbl = 'ent') GROUP BY entId, tbl
"""

COMPANIES_WITH_CHILDREN_SQL = clean_layer_sql() + """
SELECT entId, count(DISTINCT tbl) AS child_tables FROM clean
WHERE tbl <> 'ent' AND entId IN (SELECT entId FROM clean WHERE tbl = 'ent') GROUP BY entId
"""


def _f(k: str) -> str:
    return f"fields['{k}']"


def _feature(table: str, select: str) -> str:
    return clean_layer_sql() + f"\nSELECT entId, {select} FROM clean WHERE tbl = '{table}' GROUP BY entId"


ABNORMAL_FEATURES_SQL = _feature(
    "ent_abnormal_opt",
    f"count(*) AS abnormalCount, CASE WHEN bool_or({_f('abntime')} IS NOT NULL AND {_f('remDate')} IS NULL) THEN 1 ELSE 0 END AS isAbnormally, "
    f"CASE WHEN bool_or({_f('abntime')} IS NOT NULL AND {_f('remDate')} IS NULL) THEN 0 ELSE 1 END AS noAbnomalyOpt",
)

_DEC = r"TRY_CAST(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN trim({x}) END AS DOUBLE)"
_INT64 = r"TRY_CAST(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN trim({x}) END AS BIGINT)"

APP_FEATURES_SQL = _feature(
    "ent_apps",
    f"0 AS noApp, count(*) AS appCount, sum(coalesce({_DEC.format(x=_f('appFraction'))}, 0)) / count(*) AS appScoreAvg, "
    f"sum(coalesce({_INT64.format(x=_f('appDownloadCount'))}, 0)) AS appDownloadCount",
)

APP_RATED_AVERAGE_SQL = _feature("ent_apps", f"avg({_DEC.format(x=_f('appScore'))}) AS appScoreAvg")

NEWS_FEATURES_SQL = _feature("ent_news", f"0 AS noNews, count(*) FILTER (WHERE {_within(_f('pubDate'), 30)}) AS lMNewsCount")

PATENT_FEATURES_SQL = _feature(
    "ent_patent",
    f"0 AS noPatent, count(*) AS patentCount, count(*) FILTER (WHERE {_within(_f('appDate'), 365)}) AS lYPatentCount, "
    f"count(*) FILTER (WHERE {_within(_f('pubDate'), 365)}) AS lYPatentPublicCount",
)

TRADEMARK_FEATURES_SQL = _feature(
    "ent_trademark",
    f"0 AS noTrademark, count(*) FILTER (WHERE {_date(_f('propertyEndDate'))} > DATE '2020-11-22') AS tmValidCount, "
    f"count(*) FILTER (WHERE {_date(_f('propertyEndDate'))} <= DATE '2020-11-22') AS tmInvalidCount",
)

PUNISHMENT_FEATURES_SQL = _feature(
    "ent_punishment",
    f"0 AS noPunishment, count(*) AS punishmentCount, CASE WHEN bool_or({_f('illegaContent')} IS NOT NULL) THEN 0 ELSE 1 END AS noIllegal",
)

PROMOTION_FEATURES_SQL = _feature("ent_promotion", "0 AS noPrmt, count(*) AS prmtKeyCount, count(*) AS prmtLinksCount")

ECOMMERCE_DISTINCT_SHOPS_SQL = _feature("ent_ecommerce", f"count(DISTINCT {_f('shopName')}) AS ecShopCount")

LICENCE_VALID_FLAG_SQL = _feature(
    "ent_licence", f"CASE WHEN bool_or({_date(_f('valTo'))} > DATE '2020-11-22') THEN 0 ELSE 1 END AS noLicence"
)

_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')"

GROWTH_FLAGS_SQL = _feature(
    "ent_growingup",
    ", ".join(
        f"CASE WHEN bool_or({_TRIM.format(x=_f('category'))} = '{v}') THEN 1 ELSE 0 END AS {n}"
        for n, v in (("isGazelle", "1"), ("isUnicorn", "2"), ("isHighTech", "3"))
    ),
)

MEDIA_FEATURES_SQL = _feature(
    "ent_new_media",
    f"0 AS noWeMedia, count(*) FILTER (WHERE {_TRIM.format(x=_f('type'))} = '1') AS wechatCount, "
    f"CASE WHEN count(*) FILTER (WHERE {_TRIM.format(x=_f('type'))} = '1') > 0 THEN 0 ELSE 1 END AS noWechat, "
    f"count(*) FILTER (WHERE {_TRIM.format(x=_f('type'))} = '2') AS weiboOrgCount, "
    f"CASE WHEN count(*) FILTER (WHERE {_TRIM.format(x=_f('type'))} = '2') > 0 THEN 0 ELSE 1 END AS noWeibo",
)

INVEST_FEATURES_SQL = _feature(
    "ent_invest_company",
    f"count(*) FILTER (WHERE {_f('brunch')} IS NOT NULL AND {_f('isBrunch')} = '1') AS branchCount, "
    f"CASE WHEN bool_or({_f('brunch')} IS NOT NULL AND {_f('isBrunch')} = '0') THEN 0 ELSE 1 END AS noInvest",
)

FUNDING_ROUND_SQL = _feature(
    "ent_funding_event",
    f"count(*) AS financingCount, arg_min({_f('stag')}, (-(({_date(_f('pubDate'))}) - DATE '1970-01-01'), mongoId)) "
    f"FILTER (WHERE {_date(_f('pubDate'))} > DATE '1970-01-01') AS stag",
)

_PRESENCE = (
    ("ent_a_taxpayer", "isTaxARate", 1), ("ent_listed", "isStock", 1), ("ent_top500", "isTop500", 1),
    ("ent_annual_report", "noAnnualReport", 0), ("ent_bids", "noBidding", 0), ("ent_court_notice", "noCourtNotice", 0),
    ("ent_court_paper", "noJudicialPaper", 0), ("ent_equity_pledged", "noEquityPledge", 0),
)

PRESENCE_FLAGS_SQL = clean_layer_sql() + "\nSELECT entId, " + ", ".join(
    f"CASE WHEN bool_or(tbl = '{t}') THEN {v} ELSE {1 - v} END AS {n}" for t, n, v in _PRESENCE
) + " FROM clean WHERE tbl IN (" + ", ".join(f"'{t}'" for t, _, _ in _PRESENCE) + ") GROUP BY entId"

_COUNTS = (
    ("ent_brand", "brandCount", "noBrand"), ("ent_copyrights", "crCount", "noCr"), ("ent_goods", "goodsCount", "noGoods"),
    ("ent_licence", "licCount", "noLicence"), ("ent_software", "srCount", "noSr"), ("ent_ecommerce", "ecShopCount", None),
)

SIMPLE_COUNTS_SQL = clean_layer_sql() + "\nSELECT entId, " + ", ".join(
    f"nullif(count(*) FILTER (WHERE tbl = '{t}'), 0) AS {c}" for t, c, _ in _COUNTS
) + ", " + ", ".join(
    f"CASE WHEN count(*) FILTER (WHERE tbl = '{t}') > 0 THEN 0 ELSE 1 END AS {f}" for t, _, f in _COUNTS if f
) + " FROM clean WHERE tbl IN (" + ", ".join(f"'{t}'" for t, _, _ in _COUNTS) + ") GROUP BY entId"

COURT_NOTICE_DOCS_SQL = clean_layer_sql() + r"""
SELECT mongoId, entId, replace(replace(fields['caseDesc'], ' ', ''), '\r\n', '') AS caseDesc FROM clean WHERE tbl = 'ent_court_notice'
"""

BID_SEARCH_DOCS_SQL = clean_layer_sql() + """
SELECT mongoId, entId, fields['entName'], fields['regProv'], fields['regCity'], fields['regDistrict'], fields['pName'],
  fields['pubTime'], fields['agentName'], fields['category'], fields['sourceUrl'],
  CASE WHEN fields['category'] IS NULL THEN NULL
       WHEN fields['category'] IN (SELECT term FROM rule_terms WHERE dict = 'bid_category') THEN fields['category']
       ELSE '其他' END AS bidsCategory
FROM clean WHERE tbl = 'ent_bids'
"""

ORACLE_SQL.update({
    "clean_layer_build": CLEAN_LAYER_SQL,
    "coverage_count_job": COVERAGE_SQL,
    "table_presence": TABLE_PRESENCE_SQL,
    "orphan_records": ORPHAN_RECORDS_SQL,
    "companies_with_children": COMPANIES_WITH_CHILDREN_SQL,
    "abnormal_features": ABNORMAL_FEATURES_SQL,
    "app_features": APP_FEATURES_SQL,
    "app_rated_average": APP_RATED_AVERAGE_SQL,
    "news_features": NEWS_FEATURES_SQL,
    "patent_features": PATENT_FEATURES_SQL,
    "trademark_features": TRADEMARK_FEATURES_SQL,
    "punishment_features": PUNISHMENT_FEATURES_SQL,
    "promotion_features": PROMOTION_FEATURES_SQL,
    "ecommerce_distinct_shops": ECOMMERCE_DISTINCT_SHOPS_SQL,
    "licence_valid_flag": LICENCE_VALID_FLAG_SQL,
    "growth_flags": GROWTH_FLAGS_SQL,
    "media_features": MEDIA_FEATURES_SQL,
    "invest_features": INVEST_FEATURES_SQL,
    "funding_round": FUNDING_ROUND_SQL,
    "presence_flags": PRESENCE_FLAGS_SQL,
    "simple_counts": SIMPLE_COUNTS_SQL,
    "court_notice_docs": COURT_NOTICE_DOCS_SQL,
    "bid_search_docs": BID_SEARCH_DOCS_SQL,
})


# ---------------------------------------------------------------------------
# Master-side classification, web sites, documents and merges
# ---------------------------------------------------------------------------

_ORD = "(coalesce(updatedAt, createdAt) IS NULL, coalesce(updatedAt, createdAt), _id['$oid'] IS NULL, _id['$oid'])"


def _age(list_expr: str) -> str:
    return f"list_max(list_transform({list_expr}, lambda e: ceil((DATE '2020-11-22' - {_date('e.regDate')}) / 365)))"


WEBSITE_FEATURES_SQL = f"""
WITH m AS ({_merged()}),
s AS (SELECT *, {_ORD} AS ord FROM {_distinct('ent_website')} x),
a AS (
  SELECT entId,
    arg_max(domain, (ord, domain)) FILTER (WHERE {_present('domain')}) AS sd,
    CASE WHEN bool_or(mCc = 1) THEN 0 ELSE 1 END AS noOnlineService,
    CASE WHEN bool_or(mHttps = 1) THEN 0 ELSE 1 END AS noHttps,
    sum(coalesce(len(icpList), 0)) AS iCPCount,
    max({_age('icpList')}) AS age
  FROM s GROUP BY entId)
SELECT a.entId, coalesce(a.sd, m.domain) AS domain,
  CASE WHEN coalesce(a.sd, m.domain) IS NULL THEN 1 ELSE 0 END AS noDomain,
  noOnlineService, noHttps, iCPCount, CASE WHEN iCPCount > 0 THEN 0 ELSE 1 END AS noICP,
  CASE WHEN age > 0 THEN CAST(age AS INTEGER) END AS domainAgeCount
FROM a LEFT JOIN m ON a.entId = m.entId
"""

WEBSITE_FIRST_SITE_SQL = f"""
WITH s AS (SELECT *, {_ORD} AS ord FROM {_distinct('ent_website')} x),
a AS (SELECT entId, arg_min({{'n': coalesce(len(icpList), 0), 'age': {_age('coalesce(ipList, [])')}}}, ord) AS f FROM s GROUP BY entId)
SELECT entId, f.n AS iCPCount, CASE WHEN f.age > 0 THEN CAST(f.age AS INTEGER) END AS domainAgeCount FROM a
"""

FILL_PRODUCTS_SQL = f"""
WITH m AS ({_merged()}),
w AS (SELECT entId, replace(replace(domainKeyword, '-', ''), '★', '') AS kw, {_ORD} AS ord FROM ent_website
      WHERE {_present('domainKeyword')} AND domainKeyword <> '请填写站点关键词'),
best AS (SELECT entId, arg_max(kw, (ord, kw)) AS kw FROM w WHERE {_present('kw')} GROUP BY entId)
SELECT m.entId, CASE WHEN {_present('m.products')} THEN m.products
                     ELSE array_to_string(list_slice(string_split(best.kw, ','), 1, 2), ',') END AS products
FROM m LEFT JOIN best ON m.entId = best.entId
"""

_TAX_CTES = """up(id, at_id, pid, names, depth) AS (
  SELECT id, id, pid, [name], 1 FROM taxonomy
  UNION ALL
  SELECT u.id, t.id, t.pid, list_prepend(t.name, u.names), u.depth + 1
  FROM up u JOIN taxonomy t ON t.id = u.pid WHERE u.depth < 4),
paths AS (
  SELECT t.id, t.name, t.ord,
    (SELECT array_to_string(names, ',') FROM up WHERE up.id = t.id AND up.pid IS NULL AND length(up.at_id) = 1
     ORDER BY depth LIMIT 1) AS path
  FROM taxonomy t),
lookup AS (SELECT name, arg_min({'id': id, 'path': path}, ord) AS node FROM paths GROUP BY name)"""
_STRIP = r"regexp_replace({x}, '^[\s\p{{Z}}\x{{85}}]+|[\s\p{{Z}}\x{{85}}]+$', '', 'g')"

CATEGORY_NAME_MATCH_SQL = f"""
WITH RECURSIVE {_TAX_CTES},
m AS ({_merged()})
SELECT m.entId, l.node.id AS node_id, l.node.path AS path
FROM m LEFT JOIN lookup l ON l.name = {_STRIP.format(x='m.category')}
WHERE {_present('m.category')}
"""


def _industry(merged: str = _merged()) -> str:
    return f"""WITH RECURSIVE {_TAX_CTES},
m AS ({merged}),
pieces AS (
  SELECT entId, -1 AS pos, {_STRIP.format(x='category')} AS piece FROM m
  UNION ALL
  SELECT entId, i - 1 AS pos, {_STRIP.format(x='p[i]')} AS piece
  FROM (SELECT entId, regexp_split_to_array(opScope, '[,，;；、。:：（）^#]') AS p FROM m WHERE opScope IS NOT NULL) s,
       generate_series(1, len(p)) g(i)),
best AS (SELECT p.entId, arg_min_null(l.node.path, p.pos) AS industryCategory FROM pieces p JOIN lookup l ON l.name = p.piece
         WHERE p.piece IS NOT NULL AND p.piece <> '' GROUP BY p.entId),
cls AS (SELECT m.*, best.industryCategory, split_part(best.industryCategory, ',', 1) AS level1
        FROM m LEFT JOIN best ON m.entId = best.entId)"""


CLASSIFY_INDUSTRY_SQL = _industry() + "\nSELECT entId, industryCategory, CASE WHEN industryCategory IS NOT NULL THEN level1 END FROM cls"

_ACTIVE = (f"{_present('opScope')} AND (corpStatusString IS NULL OR NOT (starts_with(corpStatusString, '注销') "
           "OR starts_with(corpStatusString, '吊销')))")

INDUSTRY_DISTRIBUTION_SQL = _industry() + f"""
SELECT CASE WHEN industryCategory IS NOT NULL THEN level1 END AS level1, count(*) AS companies,
       count(*) FILTER (WHERE {_ACTIVE}) AS active
FROM cls GROUP BY 1
"""

BLOCK_KEY_HISTOGRAM_SQL = _industry() + f"""
, b AS (SELECT level1 AS block, count(*) AS companies FROM cls WHERE industryCategory IS NOT NULL AND {_ACTIVE} GROUP BY 1)
SELECT block, companies, (SELECT count(*) FROM b) AS blocks FROM b
"""

CANDIDATE_PAIR_COUNTS_SQL = _industry() + f"""
SELECT level1 AS block, count(*) AS companies, count(*) * (count(*) - 1) // 2 AS pairs
FROM cls WHERE industryCategory IS NOT NULL AND {_ACTIVE} GROUP BY 1
"""

_MERGED_WITH_TYPE = _merged().replace("GROUP BY entId", "GROUP BY entId").replace(
    "SELECT entId,\n",
    f"SELECT entId,\n  arg_max(agentType, (({_ORD}), agentType)) FILTER (WHERE {_present('agentType')}) AS agentType,\n", 1)

CLASSIFY_ORG_TYPE_SQL = f"""
WITH m AS ({_MERGED_WITH_TYPE}),
hit AS (
  SELECT m.entId, r.dict, r.label, r.ord FROM m JOIN rule_terms r
  ON r.dict IN ('org_type', 'org_type_keyword') AND contains(m.entTypeCN, r.term)),
best AS (SELECT entId, arg_min(label, (dict <> 'org_type', ord)) AS label FROM hit GROUP BY entId)
SELECT m.entId,
  CASE WHEN {_present('m.agentType')} THEN m.agentType
       WHEN NOT {_present('m.entTypeCN')} THEN NULL
       ELSE coalesce(best.label, '其他类型') END AS agentType
FROM m LEFT JOIN best ON m.entId = best.entId
"""

CONTACT_SOURCE_LABELS_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, * FROM {_distinct('ent_contacts')} x),
e AS (SELECT rid, i, source[i].name AS name FROM c, generate_series(1, len(coalesce(source, []))) g(i)),
hit AS (
  SELECT e.rid, e.i, e.name, arg_min(r.label, r.ord) AS cls FROM e JOIN rule_terms r
  ON r.dict = 'contact_source' AND contains(r.term, e.name)
  WHERE {_present('e.name')} GROUP BY e.rid, e.i, e.name),
lab AS (SELECT rid, string_agg(CASE WHEN cls = '年报' AND name = '年报' THEN '年报' ELSE cls || '-' || name END, '#' ORDER BY i) AS labels
        FROM hit GROUP BY rid)
SELECT c._id['$oid'] AS mongoId, c.entId, lab.labels FROM c LEFT JOIN lab ON c.rid = lab.rid
"""

RECRUIT_SEARCH_DOCS_SQL = f"""
SELECT _id['$oid'] AS mongoId, entId, title AS recruitTitle, prov AS province, category AS postType, salary, salaryFrom,
  salaryTo, address, city, welfare, rdate, replace(replace(replace(jobDesc, chr(10) || ',', ''), chr(10), ''), ' ', '') AS jobDesc
FROM {_distinct('ent_recruit')} r
"""

_LAYOUT = (("mUser", "注册登录"), ("mEnglish", "英文版本"), ("m400", "400电话"), ("mCase", "案例"), ("mApps", "app下载"),
           ("mJionus", "加入我们"), ("mProducts", "产品介绍"), ("mMerchants", "招商信息"), ("mSolution", "解决方案"))

WEBSITE_SEARCH_DOCS_SQL = f"""
SELECT _id['$oid'] AS mongoId, entId, domainTitle, ip AS ipAddress, soWeight, baiduIndex, soIndex, domainDesc, domainKeyword,
  nullif(concat_ws(',', {', '.join(f"CASE WHEN {c} = 1 THEN '{l}' END" for c, l in _LAYOUT)}), '') AS indexLayout
FROM {_distinct('ent_website')} w
"""

_INT32 = r"TRY_CAST(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN trim({x}) END AS INTEGER)"

APP_SEARCH_DOCS_SQL = clean_layer_sql() + f"""
SELECT mongoId, entId, fields['appName'] AS appNames, fields['appDesc'] AS summary, fields['appCategory'], fields['appStores'],
  fields['appUpgradeTime'], {_DEC.format(x="fields['appFraction']")} AS appFraction,
  {_INT32.format(x="fields['appDownloadCount']")} AS appDownloadCount
FROM clean WHERE tbl = 'ent_apps'
"""

UPSERT_BY_NATURAL_KEY_SQL = f"""
WITH cur AS (SELECT * FROM {_distinct('ent_cert').replace('WHERE', "WHERE dt = DATE '2020-11-21' AND")} c),
d AS (SELECT * FROM {_distinct('ent_cert').replace('WHERE', "WHERE dt IN (DATE '2020-11-22', DATE '2020-11-23') AND")} x
      WHERE {_present('certNo')}),
latest AS (SELECT arg_max(d, ({_ORD}, to_json(d))) AS r FROM d GROUP BY entId, certNo),
snap AS (
  SELECT _id, entId, certNo, certType, certCategory, pubDate, expireDate FROM cur
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.r.entId = cur.entId AND l.r.certNo = cur.certNo)
  UNION ALL
  SELECT r._id, r.entId, r.certNo, r.certType, r.certCategory, r.pubDate, r.expireDate FROM latest)
SELECT _id['$oid'] AS mongoId, entId, certNo, certType, certCategory, pubDate, expireDate FROM snap
"""

_PATCH = ("entName", "corpStatusString", "entTypeCN", "opScope", "category", "products", "regCaption", "employeesMin",
          "employeesMax", "domain")

PATCH_MASTER_SQL = f"""
WITH cur AS ({_merged("dt = DATE '2020-11-21'")}),
delta AS ({_merged("dt IN (DATE '2020-11-22', DATE '2020-11-23')")})
SELECT coalesce(d.entId, c.entId) AS entId,
  {', '.join(f"CASE WHEN {_present('d.' + f)} THEN d.{f} ELSE c.{f} END AS {f}" for f in _PATCH)}
FROM cur c FULL OUTER JOIN delta d ON c.entId = d.entId
"""

ORACLE_SQL.update({
    "website_features": WEBSITE_FEATURES_SQL,
    "website_first_site_features": WEBSITE_FIRST_SITE_SQL,
    "fill_products": FILL_PRODUCTS_SQL,
    "category_name_match": CATEGORY_NAME_MATCH_SQL,
    "classify_industry": CLASSIFY_INDUSTRY_SQL,
    "industry_distribution": INDUSTRY_DISTRIBUTION_SQL,
    "block_key_histogram": BLOCK_KEY_HISTOGRAM_SQL,
    "classify_org_type": CLASSIFY_ORG_TYPE_SQL,
    "contact_source_labels": CONTACT_SOURCE_LABELS_SQL,
    "recruit_search_docs": RECRUIT_SEARCH_DOCS_SQL,
    "website_search_docs": WEBSITE_SEARCH_DOCS_SQL,
    "app_search_docs": APP_SEARCH_DOCS_SQL,
})


# ---------------------------------------------------------------------------
# Stages of the export-line cleaning and their reports
# ---------------------------------------------------------------------------


def _line_kv(dts: str = "true") -> str:
    return f"""
lines AS (SELECT line, dt, instr(line, '|') AS bar, instr(line, '{{') AS br FROM export_lines WHERE {dts}),
parsed AS (SELECT trim(substr(line, 1, bar - 1), ' ') AS tbl, dt, substr(line, br) AS payload FROM lines WHERE bar > 0 AND br > 0),
numbered AS (SELECT row_number() OVER () AS rid, tbl, dt, payload::JSON AS j FROM parsed
             WHERE tbl <> '' AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
kv AS (
  SELECT n.rid, n.tbl, n.dt, e.key AS k,
         CASE e.type WHEN 'VARCHAR' THEN e.value ->> '$' WHEN 'NULL' THEN NULL ELSE CAST(e.value AS VARCHAR) END AS v
  FROM numbered n LEFT JOIN LATERAL json_each(n.j) e ON true)"""


def _as_maps(src: str) -> str:
    return f"""SELECT any_value(tbl) AS tbl, any_value(dt) AS dt,
  coalesce(map_from_entries(list({{'key': k, 'value': v}}) FILTER (WHERE k IS NOT NULL)), MAP {{}}) AS fields
FROM {src} GROUP BY rid"""


_EPOCH_V = (f"CASE WHEN k IN {_EPOCH_KEYS} THEN CASE WHEN {_SECONDS} IS NOT NULL THEN "
            f"strftime(make_timestamp(({_SECONDS} + 28800) * 1000000), '%Y-%m-%d %H:%M:%S') END ELSE v END")
_DATE_V = f"CASE WHEN {_DATE_KEY} THEN strftime({_date('v')}, '%Y-%m-%d') ELSE v END"

_STAGES = f"""WITH {_line_kv()},
blank AS (SELECT rid, tbl, dt, k, CASE WHEN k IS NULL OR {_present('v')} THEN v END AS v,
                 k IS NOT NULL AND NOT {_present('v')} AS drop_me FROM kv),
blank2 AS (SELECT rid, tbl, dt, CASE WHEN drop_me THEN NULL ELSE k END AS k, v FROM blank),
epoch AS (SELECT rid, tbl, dt, k, CASE WHEN k IS NULL THEN NULL ELSE {_EPOCH_V} END AS v FROM blank2),
epoch2 AS (SELECT rid, tbl, dt, CASE WHEN k IN {_EPOCH_KEYS} AND v IS NULL THEN NULL ELSE k END AS k, v FROM epoch),
dated AS (SELECT rid, tbl, dt, k, CASE WHEN k IS NULL THEN NULL ELSE {_DATE_V} END AS v,
                 k IS NOT NULL AND {_DATE_KEY} AS is_date FROM epoch2),
dated2 AS (SELECT rid, tbl, dt, CASE WHEN is_date AND v IS NULL THEN NULL ELSE k END AS k, v, is_date FROM dated),
keyinfo AS (SELECT rid, max(CASE WHEN k = 'entId' THEN v END) AS entId, bool_or(k = 'isBrunch') AS brunch,
                   any_value(tbl) AS tbl FROM dated2 GROUP BY rid),
good AS (SELECT rid, entId FROM keyinfo WHERE entId IS NOT NULL AND entId <> 'empty' AND (tbl <> 'ent_invest_company' OR brunch))"""

PARSE_TAGGED_LINES_SQL = f"WITH {_line_kv()}\n" + _as_maps("kv")
DROP_BLANK_FIELDS_SQL = _STAGES + "\n" + _as_maps("blank2")
NORMALIZE_EPOCHS_SQL = _STAGES + "\n" + _as_maps("epoch2")
NORMALIZE_DATES_SQL = _STAGES + "\n" + _as_maps("dated2")
DROP_INVALID_KEYS_SQL = _STAGES + """
SELECT any_value(d.tbl) AS tbl, any_value(d.dt) AS dt, any_value(g.entId) AS entId,
  coalesce(map_from_entries(list({'key': d.k, 'value': d.v}) FILTER (WHERE d.k IS NOT NULL)), MAP {}) AS fields
FROM dated2 d JOIN good g ON d.rid = g.rid GROUP BY d.rid
"""

RECORD_FIELD_USAGE_SQL = _STAGES + "\nSELECT tbl, k AS field, count(*) AS records FROM blank2 WHERE k IS NOT NULL GROUP BY tbl, k"

_KEPT_RECORDS = """kept AS (
  SELECT d.rid, any_value(d.tbl) AS tbl, any_value(d.dt) AS dt, any_value(g.entId) AS entId,
         list({'key': d.k, 'value': d.v} ORDER BY d.k) FILTER (WHERE d.k IS NOT NULL) AS entries
  FROM dated2 d JOIN good g ON d.rid = g.rid GROUP BY d.rid)"""

STAGE_COUNTS_SQL = _STAGES + f""", {_KEPT_RECORDS}
SELECT 'read' AS stage, count(*) AS rows FROM export_lines
UNION ALL SELECT 'parsed', count(*) FROM numbered
UNION ALL SELECT 'valid_key', count(*) FROM kept
UNION ALL SELECT 'distinct', count(*) FROM (SELECT DISTINCT tbl, entId, entries FROM kept)
UNION ALL SELECT 'companies', count(DISTINCT entId) FROM kept
"""

DATA_QUALITY_REPORT_SQL = _STAGES + f""", {_KEPT_RECORDS},
tagged AS (SELECT dt, CASE WHEN instr(line, '|') > 0 THEN trim(substr(line, 1, instr(line, '|') - 1), ' ') ELSE '' END AS tbl FROM export_lines),
lines_n AS (SELECT tbl, dt, count(*) AS lines FROM tagged GROUP BY tbl, dt),
parsed_n AS (SELECT tbl, dt, count(*) AS n FROM numbered GROUP BY tbl, dt),
kept_n AS (SELECT tbl, dt, count(*) AS n, count(DISTINCT entries) AS d FROM kept GROUP BY tbl, dt),
bad AS (SELECT tbl, dt, count(*) FILTER (WHERE is_date AND v IS NULL) AS bad_dates FROM dated GROUP BY tbl, dt)
SELECT l.tbl, l.dt, l.lines, l.lines - coalesce(p.n, 0) AS rejected, coalesce(p.n, 0) - coalesce(k.n, 0) AS junk_key,
       coalesce(b.bad_dates, 0) AS bad_dates, coalesce(k.n, 0) - coalesce(k.d, 0) AS duplicates
FROM lines_n l LEFT JOIN parsed_n p ON l.tbl = p.tbl AND l.dt = p.dt LEFT JOIN kept_n k ON l.tbl = k.tbl AND l.dt = k.dt
LEFT JOIN bad b ON l.tbl = b.tbl AND l.dt = b.dt
"""

ORACLE_SQL.update({
    "parse_tagged_lines": PARSE_TAGGED_LINES_SQL,
    "drop_blank_fields": DROP_BLANK_FIELDS_SQL,
    "normalize_epochs": NORMALIZE_EPOCHS_SQL,
    "normalize_dates": NORMALIZE_DATES_SQL,
    "drop_invalid_keys": DROP_INVALID_KEYS_SQL,
    "record_field_usage": RECORD_FIELD_USAGE_SQL,
    "stage_counts": STAGE_COUNTS_SQL,
    "data_quality_report": DATA_QUALITY_REPORT_SQL,
})


RAW_TABLE_COUNTS_SQL = clean_layer_sql() + """
, firsts AS (SELECT entId, arg_min(nkeys + 1, (created IS NULL, created, mongoId IS NULL, mongoId, to_json(entries))) AS ent_field_count
             FROM rec WHERE tbl = 'ent' GROUP BY entId)
SELECT r.entId, r.tbl, count(*) AS n, any_value(f.ent_field_count) AS ent_field_count
FROM rec r LEFT JOIN firsts f ON r.entId = f.entId GROUP BY r.entId, r.tbl
"""

_CHANNELS = ((1, "mobileSrc", "手机"), (2, "telSrc", "固话"), (3, "emailSrc", "邮箱"), (4, "wxSrc", "微信"), (5, "qqSrc", "QQ"),
             (6, "faxSrc", "传真"))

CONTACT_CHANNEL_DOCS_SQL = CONTACT_SOURCE_LABELS_SQL.replace(
    "SELECT c._id['$oid'] AS mongoId, c.entId, lab.labels FROM c LEFT JOIN lab ON c.rid = lab.rid",
    ", pos AS (SELECT rid, row_number() OVER (PARTITION BY entId ORDER BY _id['$oid'] NULLS LAST, content NULLS LAST, "
    "type NULLS LAST, to_json(source) NULLS LAST) - 1 AS i FROM c)\n"
    "SELECT c._id['$oid'] AS mongoId, c.entId, c.content, CAST(c.type AS VARCHAR) AS type, "
    "CASE c.type " + " ".join(f"WHEN {t} THEN '{w}' || pos.i" for t, _, w in _CHANNELS) + " END AS entName, "
    + ", ".join(f"CASE WHEN c.type = {t} THEN lab.labels END AS {col}" for t, col, _ in _CHANNELS)
    + "\nFROM c JOIN pos ON c.rid = pos.rid LEFT JOIN lab ON c.rid = lab.rid",
)

def _contacts_side(where: str) -> str:
    return f"(SELECT * FROM (SELECT DISTINCT * FROM (SELECT * EXCLUDE (dt), dt FROM ent_contacts WHERE {_valid()} AND {where})))"


UPSERT_CHILDREN_SQL = f"""
WITH known AS (SELECT entId FROM ({_merged()})),
c0 AS {_contacts_side("dt = DATE '2020-11-21'")},
d0 AS {_contacts_side("dt IN (DATE '2020-11-22', DATE '2020-11-23')")},
cur AS (SELECT _id['$oid'] AS mongoId, arg_max(c0, (coalesce(updatedAt, createdAt) IS NULL, coalesce(updatedAt, createdAt),
                dt IS NULL, dt, content IS NULL, content, type IS NULL, type, to_json(source))) AS r FROM c0 GROUP BY 1),
del AS (SELECT _id['$oid'] AS mongoId, arg_max(d0, (coalesce(updatedAt, createdAt) IS NULL, coalesce(updatedAt, createdAt),
                dt IS NULL, dt, content IS NULL, content, type IS NULL, type, to_json(source))) AS r FROM d0 GROUP BY 1),
d AS (SELECT * FROM del WHERE r.entId IN (SELECT entId FROM known))
SELECT coalesce(c.mongoId, d.mongoId) AS mongoId,
  CASE WHEN c.mongoId IS NOT NULL THEN c.r.entId ELSE d.r.entId END AS entId,
  CASE WHEN d.r.type IS NOT NULL THEN d.r.type ELSE c.r.type END AS type,
  CASE WHEN {_present('d.r.content')} THEN d.r.content ELSE c.r.content END AS content,
  CASE WHEN d.r.source IS NOT NULL AND len(d.r.source) > 0 THEN d.r.source ELSE c.r.source END AS source
FROM cur c FULL OUTER JOIN d ON c.mongoId = d.mongoId
"""

MERGE_NESTED_SQL = f"""
WITH rows AS (
  SELECT _id['$oid'] AS mongoId, CASE WHEN dt = DATE '2020-11-21' THEN 0 ELSE 1 END AS side,
         coalesce(updatedAt, createdAt) AS t, content, coalesce(source, []) AS s
  FROM {_contacts_side("dt IN (DATE '2020-11-21', DATE '2020-11-22', DATE '2020-11-23')")} x),
both_sides AS (SELECT mongoId FROM rows GROUP BY mongoId HAVING count(DISTINCT side) = 2),
ranked AS (SELECT mongoId, row_number() OVER (PARTITION BY mongoId ORDER BY side, t IS NULL, t, content IS NULL, content) AS rn, s
           FROM rows WHERE mongoId IN (SELECT mongoId FROM both_sides)),
elems AS (SELECT mongoId, rn, i, s[i] AS e FROM ranked, generate_series(1, len(s)) g(i)),
firsts AS (SELECT mongoId, to_json(e) AS key, min((rn, i)) AS p, any_value(e) AS e FROM elems GROUP BY mongoId, to_json(e))
SELECT b.mongoId, coalesce(list(f.e ORDER BY f.p) FILTER (WHERE f.mongoId IS NOT NULL), []) AS source
FROM both_sides b LEFT JOIN firsts f ON b.mongoId = f.mongoId GROUP BY b.mongoId
"""

ORACLE_SQL.update({
    "raw_table_counts": RAW_TABLE_COUNTS_SQL,
    "contact_channel_docs": CONTACT_CHANNEL_DOCS_SQL,
})


def _calendar(c: str) -> str:
    """A real yyyy-MM-dd date from the first 10 characters (any year)."""
    head = f"substr({c}, 1, 10)"
    d = f"try_strptime({head}, '%Y-%m-%d')"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {d} IS NOT NULL "
            f"AND strftime({d}, '%Y-%m-%d') = {head} THEN CAST({d} AS DATE) END)")


NORMALIZE_DATES_LENIENT_SQL = f"""WITH {_line_kv()},
len AS (
  SELECT rid, tbl, dt,
    CASE WHEN k IS NOT NULL AND {_DATE_KEY} AND {_calendar('v')} IS NOT NULL AND {_calendar('v')} <= DATE '1800-01-01' THEN NULL ELSE k END AS k,
    CASE WHEN k IS NOT NULL AND {_DATE_KEY} AND {_calendar('v')} IS NOT NULL THEN substr(v, 1, 10) ELSE v END AS v
  FROM kv)
""" + _as_maps("len")

ORACLE_SQL["normalize_dates_lenient"] = NORMALIZE_DATES_LENIENT_SQL
