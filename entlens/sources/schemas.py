"""Declared schemas of the export tables.

Reading with a declared schema means no inference pass over the data, a stable
column order, and early failure when an export changes shape.  Schemas are DDL strings, so
the module imports without a running session.
"""

from __future__ import annotations

OID = "struct<`$oid`:string>"

ENT = (
    f"""_id {OID}, entId string, entName string, uniscId string, regNo string, legalName string,
    dom string, regProv string, regCity string, regDistrict string, corpStatus int,
    corpStatusString string, entType int, entTypeCN string, agentType string, opScope string,
    industryPhy string, category string, products string, domain string, regCaption string,
    regCap string, regCapCurCN string, employeesMin string, employeesMax string, estDate string,
    apprDate string, opFrom string, opTo string, checkTime bigint,
    location struct<type:string, coordinates:array<double>>,
    shareholder array<struct<inv:string, invTypeCN:string, liSubConAm:double>>,
    createdAt double, updatedAt double, dt date, checkedAt double"""
)

ENT_CONTACTS = (
    f"""_id {OID}, entId string, type int, content string,
    source array<struct<name:string, url:string>>, createdAt double, updatedAt double, dt date"""
)

ENT_RECRUIT = (
    f"""_id {OID}, entId string, title string, prov string, city string, category string,
    welfare string, salaryFrom bigint, salaryTo bigint, salary bigint, num string, rdate string,
    address string, jobDesc string, createdAt double, updatedAt double, dt date"""
)

ENT_WEBSITE = (
    f"""_id {OID}, entId string, domain string, domainTitle string, domainKeyword string,
    domainDesc string, ip string, soWeight string, baiduIndex string, soIndex string,
    mUser int, mEnglish int, m400 int, mCase int, mApps int, mJionus int, mProducts int,
    mMerchants int, mSolution int, mCc int, mHttps int,
    ipList array<struct<domain:string, regDate:string, ips:array<struct<ip:string, loc:string, idc:string>>>>,
    icpList array<struct<regDate:string>>, createdAt double, updatedAt double, dt date"""
)

ENT_CERT = (
    f"""_id {OID}, entId string, certNo string, certType string, certCategory string,
    pubDate string, expireDate string, createdAt double, updatedAt double, dt date"""
)

EXPORT_LINES = "line string, dt date"

TAXONOMY = "id string, pid string, name string, ord int"

RULE_TERMS = "rule_id bigint, dict string, label string, ord int, term string"

SCHEMAS: dict[str, str] = {
    "ent": ENT,
    "ent_contacts": ENT_CONTACTS,
    "ent_recruit": ENT_RECRUIT,
    "ent_website": ENT_WEBSITE,
    "ent_cert": ENT_CERT,
    "export_lines": EXPORT_LINES,
    "taxonomy": TAXONOMY,
    "rule_terms": RULE_TERMS,
}

# Collections exported as typed tables; every other collection arrives as
# tagged lines.
TYPED_TABLES = ("ent", "ent_contacts", "ent_recruit", "ent_website", "ent_cert")

MASTER_TABLE = "ent"
