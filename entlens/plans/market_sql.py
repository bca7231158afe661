"""Independent SQL statements of what the market and risk reports return, for DuckDB over the export tables."""

from __future__ import annotations

from entlens.plans import oracles as O
from entlens.plans.market import ALERTS, HISTORY_FIELDS, RIGHTS, USED_NAMES

_FULL = "DATE '2020-11-21'"
_STATES = "('存续','在业','吊销','注销','迁入','迁出','停业','清算')"


def _trim(c: str) -> str:
    return O._TRIM.format(x=c)


def _status(where: str) -> str:
    return f"""SELECT entId, entName, CASE WHEN substr(corpStatusString, 1, 2) IN {_STATES} THEN substr(corpStatusString, 1, 2) END AS status
  FROM ({O._merged(where)}) m"""


RISK_ALERT_SQL = O.clean_layer_sql() + f""",
fresh AS (
  SELECT * FROM clean c WHERE dt > {_FULL} AND NOT EXISTS (SELECT 1 FROM clean o WHERE o.dt = {_FULL} AND o.tbl = c.tbl AND o.mongoId = c.mongoId)
    AND (tbl <> 'ent_abnormal_opt' OR (fields['abntime'] IS NOT NULL AND fields['remDate'] IS NULL))),
counts AS (
  SELECT entId, {', '.join(f"count(DISTINCT mongoId) FILTER (WHERE tbl = '{t}') + count(*) FILTER (WHERE tbl = '{t}' AND mongoId IS NULL) AS {c}" for t, c in ALERTS.items())}
  FROM fresh GROUP BY entId),
now AS ({_status('true')}), before AS ({_status(f'dt = {_FULL}')})
SELECT now.entId, now.entName, {', '.join(f'coalesce({c}, 0) AS {c}' for c in ALERTS.values())}, before.status AS oldStatus, now.status AS newStatus
FROM now LEFT JOIN before USING (entId) LEFT JOIN counts USING (entId)
WHERE {' + '.join(f'coalesce({c}, 0)' for c in ALERTS.values())} > 0 OR (now.status IN ('吊销', '注销') AND now.status IS DISTINCT FROM before.status)
"""

MASTER_CHANGE_HISTORY_SQL = f"""
WITH versions AS (SELECT DISTINCT * EXCLUDE (dt) FROM ent WHERE {O._valid()}),
told AS ({' UNION ALL '.join(f"SELECT entId, '{f}' AS field, _id['$oid'] AS mongoId, coalesce(updatedAt, createdAt) AS t, {_trim(f)} AS v FROM versions WHERE {O._present(f)}" for f in HISTORY_FIELDS)}),
steps AS (SELECT *, lag(v) OVER (PARTITION BY entId, field ORDER BY t NULLS LAST, mongoId NULLS LAST, v) AS old FROM told)
SELECT entId, field, mongoId, make_timestamp(CAST(trunc(t) AS BIGINT) * 1000000) AS changedAt, old AS oldValue, v AS newValue FROM steps WHERE old <> v
"""

_COMPANIES = f"""
merged AS ({O.MERGE_MASTER_VERSIONS_SQL}),
active AS (
  SELECT m.entId, m.regProv, c.l1 AS level1,
    CASE WHEN regCapCurCN = '人民币' AND regexp_full_match(trim(regCaption, ' \\t\\n\\r'), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(trim(regCaption, ' \\t\\n\\r') AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) END AS capital
  FROM merged m JOIN industry c USING (entId)
  WHERE {O._present('m.opScope')} AND (corpStatusString IS NULL OR NOT (starts_with(corpStatusString, '注销') OR starts_with(corpStatusString, '吊销')))),
counted AS (
  SELECT a.*, coalesce(p.n, 0) AS patents, coalesce(r.lTMPostCount, 0) AS postings, coalesce(q.n, 0) AS penalties FROM active a
  LEFT JOIN (SELECT entId, count(*) AS n FROM clean WHERE tbl = 'ent_patent' GROUP BY entId) p USING (entId)
  LEFT JOIN (SELECT entId, count(*) AS n FROM clean WHERE tbl = 'ent_punishment' GROUP BY entId) q USING (entId)
  LEFT JOIN ({O.RECRUIT_FEATURES_SQL}) r USING (entId))"""

_BASE = O.clean_layer_sql() + f", industry AS (SELECT entId, l1 FROM ({O.CLASSIFY_INDUSTRY_SQL}) c(entId, path, l1)), " + _COMPANIES


def _rank(c: str) -> str:
    return f"CASE WHEN {c} IS NOT NULL THEN rank() OVER (PARTITION BY level1 ORDER BY {c} DESC NULLS LAST) END"


PEER_RANKINGS_SQL = _BASE + f"""
SELECT entId, level1, count(*) OVER (PARTITION BY level1) AS peers, capital, patents, postings, {_rank('capital')}, {_rank('patents')}, {_rank('postings')}
FROM counted WHERE level1 IS NOT NULL
"""

REGIONAL_MARKET_REPORT_SQL = _BASE + f"""
SELECT {_trim('regProv')} AS p, level1, count(*), CAST(sum(capital) AS DECIMAL(30,2)), sum(patents), sum(postings), sum(penalties) FROM counted GROUP BY ALL
"""

COMPANY_TIMELINE_SQL = O.clean_layer_sql() + f""",
entry AS (SELECT entId, tbl, unnest(map_entries(fields)) AS e FROM clean),
dated AS (SELECT entId, tbl, e.key AS k, CAST(e.value AS DATE) AS day FROM entry WHERE {O._DATE_KEY.replace('(k,', '(e.key,').replace('k IN', 'e.key IN').replace('k NOT', 'e.key NOT')}),
days AS (SELECT entId, day, day - lag(day) OVER (PARTITION BY entId ORDER BY day) AS quiet FROM (SELECT DISTINCT entId, day FROM dated))
SELECT entId, day, tbl, k, count(*), any_value(CAST(quiet AS INTEGER)) FROM dated JOIN days USING (entId, day) GROUP BY entId, day, tbl, k
"""

RENEWAL_LEADS_SQL = O.clean_layer_sql() + f""",
rights AS ({' UNION ALL '.join(f"SELECT entId, tbl, {_trim(O._f(n))} AS name, {O._date(O._f(e))} AS d FROM clean WHERE tbl = '{t}'" for t, (n, e) in RIGHTS.items())}),
phones AS (
  SELECT entId, first(fields['content'] ORDER BY fields['type'], coalesce(fields['updatedAt'], fields['createdAt']) DESC NULLS LAST, fields['content']) AS phone
  FROM clean WHERE tbl = 'ent_contacts' AND fields['type'] IN ('1', '2') AND fields['content'] IS NOT NULL GROUP BY entId)
SELECT r.entId, m.entName, tbl, name, max(d) AS endDate, any_value(phone)
FROM rights r JOIN ({O.MERGE_MASTER_VERSIONS_SQL}) m USING (entId) LEFT JOIN phones USING (entId)
WHERE name IS NOT NULL AND d IS NOT NULL AND entId IN (SELECT entId FROM ({O.ACTIVE_COMPANIES_SQL}))
GROUP BY r.entId, m.entName, tbl, name HAVING max(d) BETWEEN DATE '2020-11-22' AND DATE '2021-02-20'
"""


def _plain(c: str) -> str:
    return f"translate({_trim(c)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


TRADEMARK_USES_SQL = O.clean_layer_sql() + f""",
marks AS (SELECT DISTINCT entId, {_plain(O._f('name'))} AS mark FROM clean
          WHERE tbl = 'ent_trademark' AND fields['name'] IS NOT NULL AND {O._date(O._f('propertyEndDate'))} > DATE '2020-11-22'),
used AS ({' UNION '.join(f"SELECT entId, {_plain(O._f(c))} AS name FROM clean WHERE tbl = '{t}' AND {O._f(c)} IS NOT NULL" for t, c in USED_NAMES.items())})
SELECT m.entId, mark, count(DISTINCT u.entId) FROM marks m JOIN used u ON u.entId <> m.entId AND contains(u.name, m.mark) GROUP BY m.entId, mark
"""

MARKET_SQL: dict[str, str] = {
    "risk_alert_job": RISK_ALERT_SQL,
    "master_change_history": MASTER_CHANGE_HISTORY_SQL,
    "peer_rankings": PEER_RANKINGS_SQL,
    "regional_market_report": REGIONAL_MARKET_REPORT_SQL,
    "company_timeline_job": COMPANY_TIMELINE_SQL,
    "renewal_leads_job": RENEWAL_LEADS_SQL,
    "trademark_uses": TRADEMARK_USES_SQL,
}
