"""Related documents and titles, found by how much they have in common."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.operators import join_lookup
from readership.operators.similarity import similar_sets
from readership.session import materialize


def similar_documents(publications: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Pairs of documents of whose references at least ``threshold`` are common to both.

    Repeats and null elements of ``citations`` are ignored; documents without
    references are in no pair. Documents with the very same references are
    compared with others once, and the pairs found are then given for each of
    them, so a popular reference list costs no more than the pairs it returns.
    Most lists belong to one document, whose ``Eid`` is then the list's id; only
    the other lists are looked up.
    """
    references = F.array_sort(F.array_compact(F.array_distinct("citations"))).alias("elements")
    documents = publications.select("Eid", references).where(F.size("elements") > 0)
    lists = materialize(documents.groupBy("elements").agg(F.min("Eid").alias("id"), F.count(F.lit(1)).alias("documents")), "reference-lists")
    several = lists.groupBy("id").agg(F.sum("documents").alias("documents")).where("documents > 1").select("id")
    common = join_lookup(lists.select("id", "elements"), several.hint("merge"), "id")
    members = materialize(
        join_lookup(documents, common.hint("merge"), "elements").select("id", "Eid", F.size("elements").cast("long").alias("shared")), "list-members"
    )
    pairs = similar_sets(lists.select("id", "elements", F.lit(None).cast("string").alias("side")), threshold)
    for side in ("a", "b"):
        own = members.select(F.col("id").alias(f"id_{side}"), F.col("Eid").alias(side), F.col("shared").alias(f"size_{side}"))
        pairs = join_lookup(pairs, own.hint("merge"), f"id_{side}", "left")
    document = lambda side: F.when(F.col(f"size_{side}").isNull(), F.col(f"id_{side}")).otherwise(F.col(side)).alias(side)
    across = pairs.select(document("a"), document("b"), "shared", "similarity")
    others = members.select("id", F.col("Eid").alias("b"))
    within = join_lookup(members.withColumnRenamed("Eid", "a"), others.hint("merge"), "id").where("a < b").select("a", "b", "shared", F.lit(1.0).alias("similarity"))
    pairs = across.union(within)
    return pairs.select(F.least("a", "b").alias("eid_a"), F.greatest("a", "b").alias("eid_b"), "shared", "similarity")


def compared_title(title: Column) -> Column:
    """A title in lower case, with one space for every run of other characters than letters and digits."""
    return F.trim(F.regexp_replace(F.lower(title), r"[^\p{L}\p{N}]+", " "))


def _stretches(text: Column, length: int = 3) -> Column:
    """The distinct runs of ``length`` characters in a text that has at least as many."""
    starts = F.sequence(F.lit(1), F.length(text) - length + 1)
    return F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(length))))


def title_matches(families: DataFrame, sources: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The most similar catalogue title for each journal family whose ISSN is not in the catalogue.

    Titles are compared by their distinct three-character stretches. Of equally
    similar titles the first in code-point order is taken; ``sources`` counts the
    catalogue rows that have it.
    """
    plain = lambda issn: F.upper(F.regexp_replace(issn, "-", ""))
    none = F.array().cast("array<string>")
    listed = F.explode(F.concat(F.coalesce("issn", none), F.coalesce("eissn", none)))
    known = sources.select(listed.alias("issn")).select(plain("issn").alias("key")).distinct()
    unmatched = families.withColumn("key", plain("issn")).join(known, "key", "left_anti")
    unmatched = unmatched.select("Product_ID", "Title", compared_title(F.col("Title")).alias("title_key"))
    catalogue = sources.select(compared_title(F.col("sourcetitle")).alias("title_key")).groupBy("title_key").agg(F.count(F.lit(1)).alias("sources"))

    def sets(titles: DataFrame, side: str) -> DataFrame:
        long_enough = titles.select("title_key").distinct().where(F.length("title_key") >= 3)
        return long_enough.select(F.concat(F.lit(side), "title_key").alias("id"), _stretches(F.col("title_key")).alias("elements"), F.lit(side).alias("side"))

    pairs = similar_sets(sets(unmatched, "f").union(sets(catalogue, "s")), threshold)
    family_first = F.col("id_a").startswith("f")
    own, other = (F.substring(F.when(c, F.col("id_a")).otherwise(F.col("id_b")), 2, 1_000_000_000) for c in (family_first, ~family_first))
    closest = pairs.groupBy(own.alias("title_key")).agg(F.min(F.struct(-F.col("similarity"), other.alias("title"))).alias("best"))
    closest = closest.select("title_key", F.col("best.title").alias("matched_title"), (-F.col("best.col1")).alias("similarity"))
    counted = closest.join(catalogue.withColumnRenamed("title_key", "matched_title"), "matched_title")
    return unmatched.join(counted, "title_key").select("Product_ID", "Title", "matched_title", "similarity", "sources")
