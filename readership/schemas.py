"""Declared layouts of the files the jobs receive and write."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


def all_strings(names: list[str]) -> StructType:
    """A schema of nullable text columns, in the given order."""
    return StructType([StructField(n, StringType(), True) for n in names])


# The 18 columns of the headerless monthly title report, in file order.
TITLE_REPORT_COLUMNS = [
    "date_month", "account_id", "report_platform_id", "issn", "isbn", "yop",
    "section_type", "data_type", "access_type", "access_method",
    "limit_exceeded", "no_license", "total_item_investigations",
    "unique_item_investigations", "unique_title_investigations",
    "total_item_requests", "unique_item_requests", "unique_title_requests",
]
TITLE_REPORT_TEXT = all_strings(TITLE_REPORT_COLUMNS)

# The eight turnaway and usage counts of the title report.
TITLE_REPORT_COUNTS = TITLE_REPORT_COLUMNS[10:]

# The 21 columns of the headerless platform event log, in file order.
USAGE_EVENT_COLUMNS = [
    "timestamp", "pii", "primary_user_id", "primary_account_id", "referrer",
    "entitlement_reason", "article_format", "ip_location_id", "browser_type",
    "primary_department_id", "zone", "origin", "issn", "isbn", "node",
    "return_code", "entitlement_account_id", "key_event", "activity", "object",
    "recommended_by",
]
USAGE_EVENT_TEXT = all_strings(USAGE_EVENT_COLUMNS)
USAGE_EVENT_MONTHLY = StructType(
    USAGE_EVENT_TEXT.fields + [StructField("date_month", DateType(), True)]
)

# Flat account-to-platform rows as extracted from the database view and loaded
# back into a table: 25 columns, the five ids as 32-bit integers.
ACCOUNT_PLATFORM_FLAT = StructType(
    [
        StructField("acct_id", IntegerType(), True),
        StructField("acct_sis", StringType(), True),
        StructField("acct_cust_id", StringType(), True),
        StructField("acct_name", StringType(), True),
        StructField("account_sector", StringType(), True),
        StructField("account_country", StringType(), True),
        StructField("super_account_id", IntegerType(), True),
        StructField("super_account_sis_id", StringType(), True),
        StructField("super_account_customer_id", StringType(), True),
        StructField("super_account_name", StringType(), True),
        StructField("super_account_sector", StringType(), True),
        StructField("super_account_country", StringType(), True),
        StructField("parent_super_account_id", IntegerType(), True),
        StructField("parent_super_account_sis_id", StringType(), True),
        StructField("parent_sa_customer_id", StringType(), True),
        StructField("parent_super_account_name", StringType(), True),
        StructField("parent_super_account_sector", StringType(), True),
        StructField("parent_super_account_country", StringType(), True),
        StructField("product_id", IntegerType(), True),
        StructField("product_name", StringType(), True),
        StructField("site_name", StringType(), True),
        StructField("platform_id", IntegerType(), True),
        StructField("platform_name", StringType(), True),
        StructField("site_primary_flag", StringType(), True),
        StructField("platform_primary_flag", StringType(), True),
    ]
)

# Affiliation file: which customer and institution an affiliation id belongs to.
AFFILIATIONS = all_strings(["sis_hq", "customer_id", "affil_id", "affil_name"])

# The wide yearly platform-usage file, one column per month.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
PLATFORM_USAGE_WIDE = StructType(
    [
        StructField("Dept_ID", LongType(), True),
        StructField("Account_ID", DoubleType(), True),
        StructField("Account_Number", StringType(), True),
        StructField("Department_Name", StringType(), True),
        StructField("SIS_ID", StringType(), True),
        StructField("Customer_ID", StringType(), True),
        StructField("Country", StringType(), True),
        StructField("Platform", StringType(), True),
        StructField("Year", LongType(), True),
        StructField("Type", StringType(), True),
    ]
    + [StructField(m, DoubleType(), True) for m in MONTHS]
)
