"""Exact similarity join of sets, by prefix and position filters.

The similarity of two sets is the share of their elements that both have. With
elements in one global order, rarest first, two similar sets must share one of
their first few: as many as may be missing from both, plus one. Only these
prefixes meet in a join, so a frequent element brings sets together only where
nearly nothing else is in them. The smaller set of a pair needs a shorter prefix
than the larger one. From the first element that two sets share, they can have
in common only what is left of both; where that is too little, as in sets of
very different sizes, the join leaves the pair out. Candidates are then compared
whole. The frequencies in a set's prefix add up to the most sets that it can
meet, so the joins know which keys may be hot.

Every table here grows with the sets, and most are made by taking arrays apart,
which Spark's size estimates leave out. So all joins sort and merge: none sends
a whole side to every machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.operators.relational import join_lookup
from readership.session import materialize


def _at_least(share: float, size: Column) -> Column:
    """The smallest whole number that is ``share`` of ``size`` or more."""
    return F.ceil(size * share - 1e-9)


def similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of different sets with a similarity of at least ``threshold``, each once.

    ``sets`` has a unique ``id``, ``elements`` (an array of distinct non-null
    values) and ``side``; where a ``side`` is not null, only pairs from
    different sides are returned. Empty sets are in no pair. Returns id_a (the
    smaller set, of equally large ones the smaller id), id_b, shared and
    similarity.
    """
    elements = sets.select("id", "side", F.explode("elements").alias("element"))
    frequency = elements.groupBy("element").agg(F.count(F.lit(1)).alias("frequency"))
    repeated = frequency.where("frequency > 1")
    counted = join_lookup(elements.where("element is not null"), repeated.hint("merge"), "element", "left").fillna(1, "frequency")
    ordered = counted.groupBy("id", "side").agg(F.array_sort(F.collect_list(F.struct("frequency", "element"))).alias("ordered"))

    def prefix(needed: Column) -> Column:
        """The elements to look up: all but the last ``needed - 1``, which cannot make up the overlap alone."""
        return F.slice("ordered", F.lit(1), (F.col("size") - needed + 1).cast("int"))

    needed_of_larger, needed_of_smaller = (_at_least(share, F.col("size")) for share in (threshold, 2 * threshold / (1 + threshold)))
    most_met = F.aggregate(prefix(needed_of_larger)["frequency"], F.lit(0).cast("long"), lambda total, frequency: total + frequency)
    ranked = materialize(ordered.withColumn("size", F.size("ordered")).withColumn("most_met", most_met), "ranked-sets")

    def prefixes(suffix: str, needed: Column) -> DataFrame:
        """One row per element to look up that other sets have; ``left`` counts the set's elements from that one on."""
        exploded = ranked.select("id", "side", "size", "most_met", F.posexplode(prefix(needed)).alias("position", "entry"))
        exploded = exploded.where("entry.frequency > 1").withColumn("left", F.col("size") - F.col("position"))
        return exploded.select(*(F.col(c).alias(c + suffix) for c in ("id", "side", "size", "most_met", "left")), "entry.frequency", "entry.element")

    larger, smaller = prefixes("_b", needed_of_larger), prefixes("_a", needed_of_smaller)
    in_order = F.struct("size_a", "id_a") < F.struct("size_b", "id_b")
    other_side = F.coalesce(F.col("side_a") != F.col("side_b"), F.lit(True))
    met = join_lookup(larger, smaller.hint("merge"), "element", rows="frequency")
    most_shared = F.least("left_a", "left_b")
    met = met.where(in_order & other_side & (most_shared / (F.col("size_a") + F.col("size_b") - most_shared) >= threshold - 1e-9))
    candidates = met.select("id_a", "most_met_a", "id_b", "most_met_b").distinct()
    for side in ("a", "b"):
        whole = ranked.select(F.col("id").alias(f"id_{side}"), F.col("most_met").alias(f"most_met_{side}"), F.col("ordered.element").alias(side))
        candidates = join_lookup(candidates, whole.hint("merge"), f"id_{side}", rows=f"most_met_{side}")
    shared = F.size(F.array_intersect("a", "b")).cast("long")
    compared = candidates.select("id_a", "id_b", shared.alias("shared"), (F.size("a") + F.size("b") - shared).alias("either"))
    similarity = F.col("shared") / F.col("either")
    return compared.where(similarity >= threshold - 1e-9).select("id_a", "id_b", "shared", similarity.alias("similarity"))
