"""How much weight sources carry, measured by the corpus's own citations.

Citations are counted per cited document before they meet the corpus, so a
much-cited document is a few rows in the join, however often it is cited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readership.functions import parse_int
from readership.session import discard, materialize


def source_impact_factors(raw: DataFrame) -> DataFrame:
    """The two-year impact factor of every source and year.

    The factor of year Y is the number of citations that documents of Y make to
    the source's documents of the two years before, divided by the number of
    those documents. Records without a source or an integer year neither cite
    nor are cited. A year has rows only if some document was published in it.
    """
    docs = raw.select(
        "Eid", F.col("source.srcid").cast("string").alias("source_id"), parse_int("pub_year", None).cast("long").alias("year"), "citations"
    ).where("source_id is not null and year is not null")
    years = docs.select("year").distinct()
    published = docs.groupBy("source_id", "year").agg(F.count(F.lit(1)).alias("n"))
    documents = (
        published.select("source_id", F.explode(F.array(F.col("year") + 1, F.col("year") + 2)).alias("year"), "n")
        .groupBy("source_id", "year")
        .agg(F.sum("n").alias("documents"))
        .join(years, "year", "left_semi")
    )
    made = docs.select("year", F.explode("citations").alias("Eid")).groupBy("year", "Eid").agg(F.count(F.lit(1)).alias("n"))
    cited = docs.select("Eid", "source_id", F.col("year").alias("cited_year"))
    received = (
        made.join(cited, "Eid")
        .where("year - cited_year in (1, 2)")
        .groupBy("source_id", "year")
        .agg(F.sum("n").alias("citations"))
    )
    citations = F.coalesce("citations", F.lit(0))
    return documents.join(received, ["source_id", "year"], "left").select(
        "source_id",
        F.col("year").cast("int").alias("year"),
        "documents",
        citations.alias("citations"),
        (citations / F.col("documents")).alias("impact_factor"),
    )


def source_citation_flows(raw: DataFrame) -> DataFrame:
    """Citations between sources, as (citing, cited, citations), those of a source to itself included."""
    docs = raw.select("Eid", F.col("source.srcid").alias("source"), "citations").where("source is not null")
    made = (
        docs.select(F.col("source").alias("citing"), F.explode("citations").alias("Eid"))
        .groupBy("citing", "Eid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        made.join(docs.select("Eid", F.col("source").alias("cited")), "Eid")
        .groupBy("citing", "cited")
        .agg(F.sum("n").alias("citations"))
    )


def source_prestige(raw: DataFrame, follow: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Every source's share of prestige, where citations from prestigious sources weigh more.

    A source hands on the share ``follow`` of its prestige to the other sources
    it cites, in proportion to its citations of them; whatever is not handed on
    is spread evenly over all sources. Steps are repeated until no source
    changes by more than ``tolerance`` of its value, which leaves results well
    within a thousandth of the exact ones. Each step is one join and one sum
    over the pairs of sources, stored so that a lost executor repeats only it.
    """
    flows = source_citation_flows(raw).where("citing != cited")
    # A link without weight from each source to itself keeps uncited sources in every sum.
    own = raw.select(F.col("source.srcid").alias("citing")).where("citing is not null").distinct()
    links = materialize(flows.unionByName(own.select("citing", F.col("citing").alias("cited"), F.lit(0).cast("long").alias("citations"))))
    out = links.groupBy("citing").agg(F.sum("citations").alias("made"))
    shares = materialize(
        links.join(out, "citing").select("citing", "cited", F.coalesce(F.try_divide("citations", "made"), F.lit(0.0)).alias("share"))
    )
    n = out.count()
    prestige = out.select(F.col("citing").alias("source"), F.lit(1 / max(n, 1)).alias("prestige"))
    change, stored = 1.0, None
    while n and change > tolerance:
        handed = materialize(
            shares.join(prestige.withColumnRenamed("source", "citing"), "citing")
            .groupBy(F.col("cited").alias("source"))
            .agg(
                (F.sum(F.col("prestige") * F.col("share")) * follow).alias("handed"),
                F.sum(F.when(F.col("citing") == F.col("cited"), F.col("prestige"))).alias("before"),
            )
        )
        if stored is not None:
            discard(stored)
        stored = handed
        rest = (1 - handed.agg(F.sum("handed")).first()[0]) / n
        now = F.col("handed") + rest
        change = handed.agg(F.max(F.abs(now / F.col("before") - 1))).first()[0]
        prestige = handed.select("source", now.alias("prestige"))
    discard(shares)
    received = links.groupBy(F.col("cited").alias("source")).agg(F.sum("citations").alias("citations"))
    return received.join(prestige, "source").select(F.col("source").cast("string").alias("source_id"), "citations", "prestige")
