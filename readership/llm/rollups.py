"""Token totals kept by adding signed changes.

Totals are additive: an inserted document adds its count to its group, a
deleted one takes it away, a revised one does both. So a batch of changes is
summed per group and appended to the store, and totals are the sum over all
batches; nothing is ever read, changed and written back.

A batch is committed once, whatever is retried. Each attempt writes a folder of
its own named for the batch and counts only when its success marker is there;
later attempts of a committed batch are skipped, and should two run side by
side, readers take the first by name.

Defined results: null sources and languages are groups of their own; a null
count adds a document without tokens; groups that are back to no documents and
no tokens are left out of the totals; an empty batch commits and changes nothing.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.sources.filesystem import child_folders, exists

GROUP = ["source", "lang", "tokenizer"]
SCHEMA = "source string, lang string, tokenizer string, documents long, tokens long"
ATTEMPT = re.compile(r"batch-(.+)\.[0-9a-f]{32}")


def _signed(counts: DataFrame, sign: int) -> DataFrame:
    tokens = F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))
    return counts.select(*GROUP, F.lit(sign).cast("long").alias("documents"), (tokens * sign).alias("tokens"))


def inserts(counts: DataFrame) -> DataFrame:
    """Changes that add documents, from rows of source, lang, tokenizer and n_tokens."""
    return _signed(counts, 1)


def deletes(counts: DataFrame) -> DataFrame:
    """Changes that take documents away again, from the rows they were inserted with."""
    return _signed(counts, -1)


def revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace what documents were counted as before."""
    return deletes(before).unionAll(inserts(after))


def committed_batches(spark: SparkSession, store: str) -> dict[str, str]:
    """The folder that counts for each committed batch."""
    if not exists(spark, store):
        return {}
    found: dict[str, str] = {}
    for name, folder in sorted(child_folders(spark, store)):
        attempt = ATTEMPT.fullmatch(name)
        if attempt and exists(spark, folder, "_SUCCESS"):
            found.setdefault(attempt[1], folder)
    return found


def commit(changes: DataFrame, store: str, batch: str) -> bool:
    """Adds a batch of changes to the store; returns False if the batch was committed before."""
    if not re.fullmatch(r"[\w-]+", batch):
        raise ValueError("a batch is named by letters, digits, _ and -")
    if batch in committed_batches(changes.sparkSession, store):
        return False
    sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    sums.write.parquet(f"{store}/batch-{batch}.{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens per source, language and tokenizer version over all committed batches."""
    folders = list(committed_batches(spark, store).values())
    changes = spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)
    sums = changes.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")
