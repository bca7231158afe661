"""Independent SQL statements of what the daily jobs return, for DuckDB over the export tables."""

from __future__ import annotations

from entlens.operators.incremental import BUSINESS_KEYS, REQUIRED_FIELDS
from entlens.plans import oracles as O
from entlens.plans.daily import CHILD_INDEXES, FLAG_COLLECTIONS

_FULL = "DATE '2020-11-21'"


def _names(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _distinct_rows(table: str) -> str:
    return f"SELECT * EXCLUDE (dt), min(dt) AS dt FROM {table} WHERE {O._valid()} GROUP BY ALL"


def _five_features(where: str) -> str:
    day = O._date(O._f("pubDate"))
    return f"""
  SELECT * FROM (SELECT DISTINCT entId FROM ent WHERE {O._valid()}) e
  LEFT JOIN (SELECT entId, CAST(sum(coalesce({O._INT64.format(x=O._f('appDownloadCount'))}, 0)) AS BIGINT) AS downloads,
                    sum(coalesce({O._DEC.format(x=O._f('appFraction'))}, 0)) / count(*) AS score
             FROM clean WHERE tbl = 'ent_apps' AND {where} GROUP BY entId) USING (entId)
  LEFT JOIN (SELECT entId, avg(coalesce((salaryFrom + salaryTo) / 2, salaryFrom, salaryTo)) AS salary FROM postings WHERE {where} GROUP BY entId) USING (entId)
  LEFT JOIN (SELECT entId, coalesce(list_sort(list_distinct(list(certType) FILTER (WHERE {O._present('certType')}))), []) AS types
             FROM certs WHERE {where} GROUP BY entId) USING (entId)
  LEFT JOIN (SELECT entId, arg_min({O._f('stag')}, (-(({day}) - DATE '1970-01-01'), mongoId)) FILTER (WHERE {day} > DATE '1970-01-01') AS stag
             FROM clean WHERE tbl = 'ent_funding_event' AND {where} GROUP BY entId) USING (entId)"""


def _mean_moved(c: str) -> str:
    return f"(o.{c} IS DISTINCT FROM n.{c} AND NOT coalesce(abs(o.{c} - n.{c}) <= 1e-9 * greatest(abs(o.{c}), abs(n.{c})), false))"


DAILY_FEATURE_CHANGES_SQL = O.clean_layer_sql() + f""",
postings AS ({_distinct_rows('ent_recruit')}),
certs AS ({_distinct_rows('ent_cert')}),
o AS ({_five_features(f'dt = {_FULL}')}),
n AS ({_five_features('true')})
SELECT entId, o.downloads, n.downloads, o.score, n.score, o.salary, n.salary, o.types, n.types, o.stag, n.stag
FROM o JOIN n USING (entId)
WHERE o.downloads IS DISTINCT FROM n.downloads OR {_mean_moved('score')} OR {_mean_moved('salary')}
   OR o.types IS DISTINCT FROM n.types OR o.stag IS DISTINCT FROM n.stag
"""

_TIME = "coalesce(fields['updatedAt'], fields['createdAt'])"
_KEY = "CASE tbl " + " ".join(f"WHEN '{t}' THEN [{', '.join(O._f(k) for k in keys)}]" for t, keys in BUSINESS_KEYS.items()) + " END"
_REQUIRED = "CASE tbl " + " ".join(f"WHEN '{t}' THEN {O._f(REQUIRED_FIELDS.get(t, keys[0]))}" for t, keys in BUSINESS_KEYS.items()) + " END"

#: All collections but contacts, whose sightings are merged as well.
COLLECTION_UPSERT_SQL = O.clean_layer_sql() + f""",
keyed AS (SELECT *, CAST({_KEY} AS VARCHAR) AS k, {_REQUIRED} AS required FROM clean WHERE tbl IN ({_names(BUSINESS_KEYS)}) AND tbl <> 'ent_contacts'),
latest AS (
  SELECT tbl, entId, k, arg_max({{'id': mongoId, 'f': fields}}, ({_TIME} IS NULL, {_TIME}, mongoId IS NULL, mongoId)) AS r
  FROM keyed WHERE dt > {_FULL} AND required IS NOT NULL GROUP BY tbl, entId, k)
SELECT tbl, entId, r.id AS mongoId, r.f AS fields FROM latest
UNION ALL
SELECT tbl, entId, mongoId, fields FROM keyed c
WHERE dt = {_FULL} AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.tbl = c.tbl AND l.entId = c.entId AND l.k = c.k)
"""

RECORD_UPSERT_SQL = O.clean_layer_sql() + f""",
picked AS (
  SELECT tbl, mongoId, dt > {_FULL} AS late, arg_max({{'e': entId, 'f': fields}}, ({_TIME} IS NULL, {_TIME}, dt, CAST(to_json(map_entries(fields)) AS VARCHAR))) AS r
  FROM clean WHERE tbl NOT IN ('ent', 'ent_contacts') AND mongoId IS NOT NULL
    AND (dt = {_FULL} OR entId IN (SELECT entId FROM ent WHERE {O._valid()}))
  GROUP BY ALL)
SELECT coalesce(c.tbl, d.tbl) AS tbl, coalesce(c.r.e, d.r.e) AS entId, coalesce(c.mongoId, d.mongoId) AS mongoId,
  CASE WHEN c.tbl IS NULL THEN d.r.f WHEN d.tbl IS NULL THEN c.r.f ELSE map_concat(c.r.f, d.r.f) END AS fields
FROM (SELECT * FROM picked WHERE NOT late) c FULL JOIN (SELECT * FROM picked WHERE late) d ON c.tbl = d.tbl AND c.mongoId = d.mongoId
"""

SEARCH_INDEX_UPDATE_SQL = O.clean_layer_sql() + f""",
company AS (
  SELECT entId, bool_or(tbl = 'ent' AND dt = {_FULL}) AS was, bool_or(dt > {_FULL}) AS moved
  FROM clean GROUP BY entId HAVING bool_or(tbl = 'ent')),
later AS (SELECT tbl, mongoId, entId, fields FROM clean JOIN company USING (entId) WHERE mongoId IS NOT NULL AND tbl IN ({_names(CHILD_INDEXES)})),
earlier AS (SELECT tbl, mongoId, entId, fields FROM clean JOIN company USING (entId)
            WHERE dt = {_FULL} AND was AND mongoId IS NOT NULL AND tbl IN ({_names(CHILD_INDEXES)})),
added AS (SELECT DISTINCT tbl, mongoId FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier))
SELECT 'ent' AS index, entId AS id, CASE WHEN was THEN 'update' ELSE 'insert' END AS action FROM company WHERE NOT was OR moved
UNION ALL
SELECT tbl, mongoId, CASE WHEN (tbl, mongoId) IN (SELECT (tbl, mongoId) FROM earlier) THEN 'update' ELSE 'insert' END FROM added
"""

_TAG = "trim(substr(line, 1, instr(line, '|') - 1))"

TAGGED_FOLDER_SCAN_SQL = f"""
SELECT {_TAG} AS tbl, dt, line FROM export_lines WHERE dt = {_FULL} AND {_TAG} IN ({_names(FLAG_COLLECTIONS)})
"""

_SITES = "(SELECT * FROM ent_website WHERE entId IS NOT NULL AND entId NOT IN ('', 'empty'))"


def _merged_list(name: str) -> str:
    return f"""SELECT entId, list(e ORDER BY p) AS {name} FROM (
    SELECT entId, e, min(p) AS p FROM (
      SELECT entId, e, row_number() OVER (PARTITION BY entId ORDER BY late, t NULLS FIRST, id NULLS FIRST, k) AS p FROM (
        SELECT entId, dt > {_FULL} AS late, coalesce(updatedAt, createdAt) AS t, _id['$oid'] AS id, unnest({name}) AS e, generate_subscripts({name}, 1) AS k
        FROM {_SITES})
      WHERE e IS NOT NULL)
    GROUP BY entId, e) GROUP BY entId"""


MERGE_SITE_LISTS_SQL = f"""
SELECT entId, coalesce(ipList, []) AS ipList, coalesce(icpList, []) AS icpList
FROM (SELECT DISTINCT entId FROM {_SITES}) LEFT JOIN ({_merged_list('ipList')}) USING (entId) LEFT JOIN ({_merged_list('icpList')}) USING (entId)
"""

CONTACT_POSITION_RANKS_SQL = """
SELECT entId, row_number() OVER (PARTITION BY entId ORDER BY _id['$oid'] NULLS FIRST, content NULLS FIRST, type NULLS FIRST) - 1 AS position,
  _id['$oid'] AS mongoId, content, type
FROM (SELECT DISTINCT * FROM ent_contacts) WHERE entId IS NOT NULL AND entId NOT IN ('', 'empty')
"""

DAILY_SQL: dict[str, str] = {
    "daily_feature_changes": DAILY_FEATURE_CHANGES_SQL,
    "record_upsert_job": RECORD_UPSERT_SQL,
    "search_index_update_job": SEARCH_INDEX_UPDATE_SQL,
    "tagged_folder_scan": TAGGED_FOLDER_SCAN_SQL,
    "merge_site_lists": MERGE_SITE_LISTS_SQL,
    "contact_position_ranks": CONTACT_POSITION_RANKS_SQL,
}
