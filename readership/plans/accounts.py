"""Account-to-platform extracts between the account database view, files and tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.operators import project_cast
from readership.schemas import ACCOUNT_PLATFORM_FLAT
from readership.sources import scan_csv_gzip, scan_jdbc, sink_csv, sink_jdbc_truncate

# Output columns whose view column has another name; all others share the name, ignoring case.
VIEW_RENAMES = {
    "acct_id": "ACCOUNT_ID",
    "acct_sis": "ACCOUNT_SIS_ID",
    "acct_cust_id": "ACCOUNT_CUSTOMER_ID",
    "acct_name": "ACCOUNT_NAME",
    "account_country": "ACCOUNT_COUNTRY_NAME",
}


# Rows the extract keeps, as SQL text over the view's columns.
CUSTOMER_ROWS = "ACCOUNT_TYPE = 'Customer'"


def account_extract(view: DataFrame, predicate: str = CUSTOMER_ROWS) -> DataFrame:
    """Rows of the account view matching ``predicate`` in the flat 25-column layout.

    The SQL predicate is on a column that is not output; it is applied before
    the projection so it reaches the source (a JDBC ``WHERE`` or a Parquet
    scan). Ids become 32-bit integers, null when out of range; platform names
    lose every space.
    """
    kept = view.where(predicate)
    platform = next(c for c in kept.columns if c.upper() == "PLATFORM_NAME")
    kept = kept.withColumn(platform, F.translate(F.col(platform), " ", ""))
    return project_cast(kept, ACCOUNT_PLATFORM_FLAT, VIEW_RENAMES)


def account_extract_job(
    spark: SparkSession,
    url: str,
    view: str,
    target: str,
    properties: Mapping[str, str] | None = None,
    fetchsize: int = 100,
) -> DataFrame:
    """Reads the account view over JDBC and writes headerless CSV; fails if the target exists."""
    rows = account_extract(scan_jdbc(spark, url, view, properties, fetchsize=fetchsize))
    sink_csv(rows, target, header=False, mode="errorifexists")
    return rows


def read_account_files(spark: SparkSession, folder: str) -> DataFrame:
    """Gzip CSV files of flat account rows under the declared 25-column schema."""
    return scan_csv_gzip(spark, folder, ACCOUNT_PLATFORM_FLAT)


def account_load(
    spark: SparkSession,
    folder: str,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batchsize: int = 10000,
) -> DataFrame:
    """Full refresh of a database table from gzip CSV files; returns the table as loaded.

    The table keeps its definition: it is truncated, then rows are inserted in
    batches. Loading the same files twice gives the same contents.
    """
    rows = read_account_files(spark, folder)
    sink_jdbc_truncate(rows, url, table, properties, batchsize=batchsize)
    return scan_jdbc(spark, url, table, properties)


def super_account_extract(view: DataFrame, super_account_id: int = 700001) -> DataFrame:
    """All rows of one super account, every column unchanged; null ids never match."""
    return view.where(F.col("SUPER_ACCOUNT_ID") == F.lit(super_account_id).cast("decimal(38,0)"))


def super_account_extract_job(
    spark: SparkSession, snapshot: str, target: str, super_account_id: int = 700001, single_file: bool = False
) -> DataFrame:
    """Appends one super account's rows from a Parquet snapshot as CSV with a header, no marker.

    One super account may own a large share of all rows, so the rows are
    written by parallel tasks; ``single_file=True`` merges them into one
    file written by one task, for accounts known to be small.
    """
    rows = super_account_extract(spark.read.parquet(snapshot), super_account_id)
    sink_csv(rows, target, header=True, mode="append", single_file=single_file, marker=False)
    return rows


def account_reconciliation(accounts: DataFrame, view: DataFrame) -> DataFrame:
    """Where the account mapping and the account view differ, one row per account of either.

    ``found_in`` is ``both``, ``mapping`` or ``view``. For accounts in both,
    two flags tell whether the sets of customers and of institutions agree;
    null and empty values belong to no set. Each value is first reduced to one
    row per account, so repeated rows neither matter nor pile up.
    """
    mapped = accounts.select(F.trim("account_id").alias("account_id"), "customer_id", "sis_hq", F.lit(True).alias("mapped"))
    viewed = view.select(F.col("ACCOUNT_ID").cast("string"), "ACCOUNT_CUSTOMER_ID", "ACCOUNT_SIS_ID", F.lit(False))
    kinds = {"account": F.lit("-"), "customer": F.col("customer_id"), "institution": F.col("sis_hq")}
    values = F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), c.alias("value")) for k, c in kinds.items())))
    found = (
        mapped.unionAll(viewed)
        .select("account_id", "mapped", values)
        .where("value != ''")
        .groupBy("account_id", "kind", "value")
        .agg(F.bool_or("mapped").alias("in_mapping"), F.bool_or(~F.col("mapped")).alias("in_view"))
    )
    both = F.col("in_mapping") & F.col("in_view")
    agrees = lambda kind: F.bool_and((F.col("kind") != kind) | both).alias(kind)
    per_account = found.groupBy("account_id").agg(
        F.bool_or("in_mapping").alias("in_mapping"), F.bool_or("in_view").alias("in_view"), agrees("customer"), agrees("institution")
    )
    return per_account.select(
        "account_id",
        F.when(both, "both").when(F.col("in_mapping"), "mapping").otherwise("view").alias("found_in"),
        F.when(both, F.col("customer")).alias("customer_agrees"),
        F.when(both, F.col("institution")).alias("institution_agrees"),
    )
