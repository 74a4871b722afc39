"""How far the influence of documents reaches, and what it adds up to for institutions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readership.functions import parse_int
from readership.operators import join_lookup
from readership.plans.profiles import affiliated_documents
from readership.session import discard, materialize, new_folder


def citation_generations(publications: DataFrame, start: Sequence[int]) -> DataFrame:
    """The fewest citation steps from each document back to one of the ``start`` documents.

    A start document has 0 steps, a document citing it 1, and so on, until no
    further document cites one found before; documents may cite one another in
    circles. Documents from which no citations lead to the start have no row.
    Every step is stored in a folder of its own, so a lost executor repeats only
    the step at hand. A step is one join of the citations with the documents
    found last.
    """
    spark = publications.sparkSession
    links = publications.select(F.col("Eid").alias("eid"), F.explode("citations").alias("cited")).where("cited is not null")
    links = materialize(links, "citations")
    found = new_folder(spark, "generations")
    generation, steps = publications.where(F.col("Eid").isin(list(start))).select(F.col("Eid").alias("eid")).distinct(), 0
    while True:
        generation.write.parquet(f"{found}/steps={steps}")
        last = spark.read.schema("eid long").parquet(f"{found}/steps={steps}")
        reached = spark.read.schema("eid long, steps int").parquet(found)
        if last.isEmpty():
            discard(links)
            return reached
        citing = join_lookup(links, last.withColumnRenamed("eid", "cited"), "cited").select("eid").distinct()
        generation, steps = citing.join(reached, "eid", "left_anti"), steps + 1


def citations_received(publications: DataFrame) -> DataFrame:
    """How many other documents cite each cited document, as (Eid, citations)."""
    cited = publications.select(F.col("Eid").alias("citing"), F.explode(F.array_distinct("citations")).alias("Eid"))
    return cited.where("Eid != citing").groupBy("Eid").agg(F.count(F.lit(1)).alias("citations"))


def subject_factors(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """What one citation is worth for a document of each source and year, relative to its subjects.

    A document's relative impact is the mean, over the subjects of its source,
    of its citations divided by the mean citations of that subject and year.
    It is therefore the document's citations times a factor that all documents
    of one source and year share. Subjects without any citation do not count.
    """
    subjects = sources.select(F.col("id").try_cast("long").alias("srcid"), F.explode("asjc").alias("subject")).where("subject is not null")
    by_source = documents.groupBy("srcid", "year").agg(F.sum("citations").alias("citations"), F.count(F.lit(1)).alias("documents"))
    by_source = by_source.join(subjects.distinct(), "srcid")
    worth = by_source.groupBy("year", "subject").agg(F.try_divide(F.sum("documents"), F.sum("citations")).alias("worth"))
    return by_source.join(worth, ["year", "subject"]).groupBy("srcid", "year").agg(F.avg("worth").alias("factor"))


def institution_impact_report(publications: DataFrame, affiliations: DataFrame, sources: DataFrame) -> DataFrame:
    """Documents, citations received, h-index and relative impact of every institution.

    Documents need an integer publication year. ``relative_impact`` is 1 where
    an institution's documents are cited as often as others of the same subject
    and year. The h-index is found from the number of documents per citation
    count, so a large institution is a few rows in the window, not all its documents.
    """
    year = parse_int("pub_year", None).alias("year")
    dated = publications.select("Eid", year, F.col("source.srcid").cast("long").alias("srcid"), "Af").where("year is not null")
    documents = dated.drop("Af").join(citations_received(publications), "Eid", "left").fillna(0, ["citations"])
    documents = materialize(documents, "cited-documents")
    factors = subject_factors(documents, sources).withColumn("source_year", F.struct("srcid", "year")).drop("srcid", "year")
    rated = join_lookup(documents.withColumn("source_year", F.struct("srcid", "year")), factors, "source_year", how="left")
    rated = rated.select("Eid", "citations", (F.col("citations") * F.col("factor")).alias("relative"))
    by_count = (
        affiliated_documents(affiliations, dated)
        .join(rated, "Eid")
        .groupBy("sis_hq", "citations")
        .agg(F.count(F.lit(1)).alias("documents"), F.sum("relative").alias("relative"), F.count("relative").alias("rated"))
    )
    most_cited = Window.partitionBy("sis_hq").orderBy(F.desc("citations")).rowsBetween(Window.unboundedPreceding, 0)
    return by_count.withColumn("h", F.least("citations", F.sum("documents").over(most_cited))).groupBy("sis_hq").agg(
        F.sum("documents").alias("documents"),
        F.sum(F.col("documents") * F.col("citations")).alias("citations"),
        F.max("h").alias("h_index"),
        F.try_divide(F.sum("relative"), F.sum("rated")).alias("relative_impact"),
    )
