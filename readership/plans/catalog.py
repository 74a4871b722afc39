"""Journal catalogue jobs: ISSN-to-title lookup, flattened source arrays, journal families."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.sources import scan_csv_header, sink_csv, sink_parquet

# Journal families kept by default, exact text.
DEFAULT_FAMILIES = ("Clinics", "Seminars", "Societies", "Reviews", "Letters", "Annals", "Proceedings")

# ISSNs (hyphens removed) excluded from the Clinics family only.
CLINICS_EXCLUDED_ISSNS = (
    "21904417", "30512286", "1187302X", "44029915",
    "25681130", "39170048", "16307752", "2794563X",
)


def issn_title_lookup(sources: DataFrame) -> DataFrame:
    """ISSN-to-title pairs: distinct print pairs followed by distinct electronic pairs.

    A pair found in both lists appears twice; null or empty arrays add
    nothing and a null title still forms a pair.
    """
    def pairs(array_col: str) -> DataFrame:
        return sources.select(
            F.explode(array_col).alias("issn"), F.col("sourcetitle").alias("title")
        ).distinct()

    return pairs("issn").unionAll(pairs("eissn"))


def flatten_sources(sources: DataFrame) -> DataFrame:
    """One row per source and combination of print ISSN, electronic ISSN and subject code.

    A source with any of the three arrays null or empty yields no row; null
    elements are kept. Each source yields ``size(issn) * size(eissn) * size(asjc)`` rows.
    """
    return (
        sources.select("id", "sourcetitle", F.explode("issn").alias("sc_issn"), "eissn", "asjc")
        .select("id", "sourcetitle", "sc_issn", F.explode("eissn").alias("eissn"), "asjc")
        .select("id", "sourcetitle", "sc_issn", "eissn", F.explode("asjc").alias("asjc"))
    )


def flatten_sources_job(spark: SparkSession, source_path: str, target: str, mode: str = "overwrite") -> DataFrame:
    """Reads the source catalogue, flattens it and writes Parquet; ``mode="overwrite"`` replaces earlier output."""
    sink_parquet(flatten_sources(spark.read.parquet(source_path)), target, mode=mode)
    return spark.read.parquet(target)


def clean_journal_families(
    families: DataFrame,
    keep: Sequence[str] = DEFAULT_FAMILIES,
    excluded_issns: Sequence[str] = CLINICS_EXCLUDED_ISSNS,
    excluded_family: str = "Clinics",
) -> DataFrame:
    """Keeps listed families, strips ISSN hyphens and drops excluded ISSNs from one family.

    Family names match exactly (``clinics`` and `` Seminars`` drop). The
    exclusion behaves like an anti-join on (family, ISSN): the same ISSNs in
    other families stay, and a row with a null ISSN always stays. It is a
    null-safe filter, so no join or shuffle is needed.
    """
    cleaned = families.where(F.col("PL3").isin(list(keep))).select(
        "Product_ID", "Title", "PL3", F.translate("issn", "-", "").alias("ISSN")
    )
    excluded = (F.col("PL3") == excluded_family) & F.col("ISSN").isin(list(excluded_issns))
    return cleaned.where(~F.coalesce(excluded, F.lit(False)))


def clean_journal_families_job(spark: SparkSession, source_csv: str, target: str, single_file: bool = True) -> DataFrame:
    """Reads the UTF-8 family CSV (header, all text) and appends the cleaned rows as CSV.

    The mapping is a reference table, so by default the output gets a single
    part file (written by one task) with a header and no success marker;
    ``single_file=False`` writes part files in parallel.
    """
    raw = scan_csv_header(spark, source_csv, sep=",", encoding="UTF-8")
    cleaned = clean_journal_families(raw)
    sink_csv(cleaned, target, header=True, mode="append", single_file=single_file, marker=False)
    return cleaned
