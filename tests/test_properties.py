"""Parsing functions against plain-Python statements of the same rules, on generated text."""

from __future__ import annotations

import calendar
import datetime
import re
from decimal import Decimal

import duckdb
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import oracle
from readership.functions import epoch_month_start, holds_token, month_key, parse_int, parse_report_date
from readership.plans import catalog, citations, downloads
from readership.plans import sql as reference_sql
from readership.schemas import TITLE_REPORT_COLUMNS, TITLE_REPORT_TEXT

# Characters that make report and event fields dirty: digits, signs, separators, spaces.
DIRTY = st.text(alphabet="0123456789+-./: eE١x", max_size=14)
NUMERIC = st.one_of(DIRTY, st.integers(-(2**33), 2**33).map(str), st.integers(-(2**33), 2**33).map(lambda i: f" {i} "))
DATES = st.one_of(
    DIRTY,
    st.dates(datetime.date(1990, 1, 1), datetime.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.tuples(st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 33)).map(lambda t: f"{t[0]:04d}-{t[1]:02d}-{t[2]:02d}"),
)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr).collect()]


def expected_int(text, default):
    if text is None:
        return default
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return default
    value = int(t)
    return value if -(2**31) <= value < 2**31 else default


def expected_month_key(text):
    if text is None:
        return None
    head = text.replace("-", "").strip(" ")[:6]
    return int(head) if re.fullmatch(r"[0-9]{6}", head) else None


def expected_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])", text):
        return None
    year, month, day = int(text[:4]), int(text[5:7]), int(text[8:10])
    return datetime.date(year, month, min(day, calendar.monthrange(year, month)[1]))


def expected_month_start(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]*)?", text):
        return None
    secs = int(re.match(r"[+-]?[0-9]+", text).group(0))
    day = datetime.date(1970, 1, 1) + datetime.timedelta(days=secs // 86400)
    return day.replace(day=1)


@SETTINGS
@given(st.lists(st.one_of(st.none(), NUMERIC), min_size=1, max_size=300))
def test_parse_int_matches_rule(spark, values):
    assert _spark_values(spark, values, parse_int("s", 0)) == [expected_int(v, 0) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), DATES), min_size=1, max_size=300))
def test_month_key_matches_rule(spark, values):
    assert _spark_values(spark, values, month_key("s")) == [expected_month_key(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), DATES), min_size=1, max_size=300))
def test_report_date_matches_rule(spark, values):
    assert _spark_values(spark, values, parse_report_date("s")) == [expected_date(v) for v in values]


@SETTINGS
@given(
    st.lists(
        st.one_of(
            st.none(),
            DIRTY,
            st.integers(0, 2_000_000_000).map(str),
            st.tuples(st.integers(0, 2_000_000_000), st.integers(0, 999)).map(lambda t: f"{t[0]}.{t[1]:03d}"),
        ),
        min_size=1,
        max_size=300,
    )
)
def test_epoch_month_matches_rule(spark, values):
    assert _spark_values(spark, values, epoch_month_start("s")) == [expected_month_start(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="abP,RO D{}", max_size=12)), min_size=1, max_size=300))
def test_token_list_matches_rule(spark, values):
    def expected(text, strip):
        if text is None:
            return None
        t = text.upper()
        for ch in strip:
            t = t.replace(ch, "")
        return "PROD" in t.split(",")

    assert _spark_values(spark, values, holds_token("s", "PROD")) == [expected(v, "") for v in values]
    assert _spark_values(spark, values, holds_token("s", "PROD", strip="{}")) == [expected(v, "{}") for v in values]


# --- whole reports on generated tables -------------------------------------------------

TEXT_NUMBERS = st.sampled_from(["0", "1", " 2 ", "+5", "-3", "007", "1.5", "n/a", "", "2147483648", "12", None])
DATE_TEXTS = st.sampled_from(
    ["2023-08-01", "2023-03-01", "2022-08-15", "2020-09-30", "2023-11-01", "2019-01-01", "2018-12-01",
     "202308", "2023-08", " 2023-07-01 ", "2023/08/01", "2023-8-1", "2023-02-30", "", None]
)
REPORT_ROWS = st.lists(
    st.fixed_dictionaries(
        {
            "date_month": DATE_TEXTS,
            "account_id": st.sampled_from(["1", " 1 ", "2", "+2", "bad", None]),
            "report_platform_id": st.sampled_from(["1", "10", " 10 ", "x", None]),
            "issn": st.sampled_from(["1234-5678", "12345678", "", None]),
            "data_type": st.sampled_from(["Journal", "JOURNAL", "journal ", "Book", None]),
            "access_method": st.sampled_from(["Regular", "regular", "TDM", None]),
            "limit_exceeded": TEXT_NUMBERS,
            "no_license": TEXT_NUMBERS,
            "total_item_requests": TEXT_NUMBERS,
        }
    ),
    min_size=1,
    max_size=120,
)


def _report_frames(spark, rows):
    full = [tuple(r.get(c, "0") for c in TITLE_REPORT_COLUMNS) for r in rows]
    df = spark.createDataFrame(full, TITLE_REPORT_TEXT)
    con = duckdb.connect()
    con.register("title_report", df.toPandas())
    return df, con


EVENT_ROWS = st.lists(
    st.fixed_dictionaries(
        {
            "timestamp": st.sampled_from(["1692145917.320", "1675209599", "1675209600", "-", "abc", "", None, "1548182596"]),
            "pii": st.sampled_from(["S1", "S2", "", None]),
            "primary_account_id": st.sampled_from(["900001", "1000000", "", None]),
            "return_code": st.sampled_from(["200", "301", "404", "0301", " 404", "abc", None]),
            "key_event": st.sampled_from(["ArticleURL", "MiamiImageURLdownloadPDF", "ArticleURLabstractView", None]),
            "article_format": st.sampled_from(["pdf", "html", "PDF", "xml", None]),
            "object": st.sampled_from(["ArticleURL", "MiamiImageURL", "Other", None]),
            "activity": st.sampled_from(["requestPDF", "chapterView", "abstractView", None]),
        }
    ),
    min_size=1,
    max_size=120,
)


PUBLICATION_SCHEMA = (
    "Eid bigint, PII string, pub_year string, openaccess string, "
    "source struct<srcid:bigint,publishername:string,type:string>, "
    "Af array<struct<afid:bigint,affiliation_country:string>>, citations array<bigint>"
)
AFFILIATION_ELEMENT = st.one_of(
    st.none(),
    st.tuples(st.sampled_from([101, 102, 103, None]), st.sampled_from(["US", "us", "FR", None])),
)
PUBLICATION = st.fixed_dictionaries(
    {
        "PII": st.sampled_from(["P1", None]),
        "pub_year": st.sampled_from(["2021", "2021 ", "2020", "", None, "x"]),
        "openaccess": st.sampled_from(["None", "Full", "Repository", "full", None]),
        "source": st.one_of(st.none(), st.tuples(st.sampled_from([1, 2, None]), st.just("Pub"), st.just("J"))),
        "Af": st.one_of(st.none(), st.lists(AFFILIATION_ELEMENT, max_size=4)),
        "citations": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(1, 25)), max_size=6)),
    }
)
# Made-up entitlement tables: customers, their product lists and their affiliations.
AFFILIATIONS_ROWS = [
    ("H1", "C1", "101", "a"), ("H1", "C1", "102", "b"), ("H2", "C2", "101", "c"),
    ("", "C3", "103", "d"), ("H3", "C3", " 102", "e"), ("H1", "C1", "101", "a"),
]
ACCOUNT_PRODUCTS = st.sampled_from(["x,citedb", "CITEDB", "x, citedb", None, ""])


FACT_ROWS = st.lists(
    st.tuples(
        st.sampled_from([201812, 201901, 201902, 201904, 202312, 202401]),
        st.sampled_from([1, 2, 3, 900001]),
        st.sampled_from(["i1", "i2", ""]),
        st.sampled_from(["Author", "author", "Subscription", "", None, "Other"]),
        st.sampled_from([1, 2, None]),
        st.sampled_from([0, 1, 5, None]),
    ),
    min_size=1,
    max_size=80,
)
READ_ROWS = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3, 900001, None]),
        st.sampled_from(["DE", "de", " DE", "FR", None]),
        st.sampled_from(["all", "all_notoa", "fc", "fc_notoa", "ALL", None]),
    ),
    min_size=1,
    max_size=80,
)
# Made-up account map and account view: institutions, padded and invalid ids, two parents for account 1.
ACCOUNT_MAP = [
    ("1", "n", "-866", "C1", "s", "c", "active", "d", "p"), (" 2", "n", " -866 ", "C2", "s", "c", "active", "d", "p"),
    ("3", "n", "x", "C3", "s", "c", "active", "d", "p"), ("900001", "n", "7", "C4", "s", "c", "active", "d", "p"),
    ("1", "n", "-866", "C1", "s", "c", "active", "d", "p"),
]


ISSN_LISTS = st.one_of(st.none(), st.lists(st.sampled_from(["1111-1111", "2222-222X", None]), max_size=3))
SOURCE_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["T1", "T2", "t1", None]),
        ISSN_LISTS,
        ISSN_LISTS,
        st.one_of(st.none(), st.lists(st.sampled_from([10, 20, None]), max_size=2)),
    ),
    min_size=1,
    max_size=15,
)
FAMILY_ROWS = st.lists(
    st.tuples(
        st.sampled_from(["Title"]),
        st.sampled_from(["Clinics", "clinics", " Seminars", "Seminars", "Annals", "Atlas", None]),
        st.sampled_from(["2190-4417", "21904417", "1234-5678", None, "1187-302x"]),
    ),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(SOURCE_ROWS, FAMILY_ROWS)
def test_catalogue_reports_match_sql_on_generated_tables(spark, source_rows, family_rows):
    sources = spark.createDataFrame(
        [(i + 1, *row) for i, row in enumerate(source_rows)],
        "id bigint, sourcetitle string, issn array<string>, eissn array<string>, asjc array<int>",
    )
    families = spark.createDataFrame(
        [(f"P{i}", *row) for i, row in enumerate(family_rows)],
        "Product_ID string, Title string, PL3 string, issn string",
    )
    con = duckdb.connect()
    con.register("serial_sources", sources.toArrow())
    con.register("journal_families", families.toArrow())
    checks = {
        "issn_title_lookup": catalog.issn_title_lookup(sources),
        "flatten_sources": catalog.flatten_sources(sources),
        "clean_journal_families": catalog.clean_journal_families(families),
    }
    for name, df in checks.items():
        assert oracle.diff(df, con, reference_sql.load(name)) is None, name
