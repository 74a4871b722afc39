"""Reading sessions per user.

A session is a run of a user's events, each at most half an hour after the one
before. Events of one user in the same half hour of the clock always belong
together, so events are first reduced to one row per user, half hour and item,
with the first and last time. That needs no order, and such rows can be put
together from any parts of the log; half hours that are close enough then make
up the sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readership.functions import epoch_seconds

PAUSE = 1800  # the longest time between two events of a session, in seconds
NO_USER = ("", "-1")


def item_visits(events: DataFrame) -> DataFrame:
    """One row per user, half hour and item (null for events without one), with its first and last time."""
    timed = events.select("primary_user_id", F.nullif("pii", F.lit("")).alias("pii"), epoch_seconds("timestamp").alias("at"))
    known = timed.where(F.col("at").isNotNull() & ~F.col("primary_user_id").isin(*NO_USER))
    visits = known.groupBy("primary_user_id", F.floor(F.col("at") / PAUSE).alias("half_hour"), "pii")
    return visits.agg(F.min("at").alias("first"), F.max("at").alias("last"))


def reading_sessions(visits: DataFrame) -> DataFrame:
    """Sessions from item visits, which may repeat: primary_user_id, session_start, session_end, items.

    The window sees one row per half hour in which a user was active, however
    many events there were.
    """
    active = visits.groupBy("primary_user_id", "half_hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("primary_user_id").orderBy("half_hour")
    goes_on = F.col("first") - F.lag("last").over(in_order) <= PAUSE
    numbered = active.withColumn("begins", F.when(goes_on, None).otherwise(F.col("first")))
    started = numbered.withColumn("session_start", F.last("begins", ignorenulls=True).over(in_order))
    ends = started.groupBy("primary_user_id", "session_start").agg(F.max("last").alias("session_end"))
    items = visits.join(started.select("primary_user_id", "half_hour", "session_start"), ["primary_user_id", "half_hour"])
    items = items.groupBy("primary_user_id", "session_start").agg(F.count_distinct("pii").alias("items"))
    return ends.join(items, ["primary_user_id", "session_start"]).select("primary_user_id", "session_start", "session_end", "items")
