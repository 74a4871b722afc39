"""Cleans a corpus for training, stage by stage.

Each stage takes (spark, docs, root), with ``docs`` the documents that its
predecessor kept and ``root`` the folder of tables, and returns documents with
the same columns; the last one adds their token ids. ``run`` writes each
stage's result as Parquet in the shared folder and hands the copy on.

Defined results: documents whose text is null, empty or without letters have no
language and go in the first stage; rows that share an id stay or go together;
extra columns are carried along unread.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm import bpe, containment, language_id, queries, secrets, simhash
from readership.session import materialize
from readership.sources.tables import read_table

# Python workers still hold memory of earlier stages when they encode, so they remember fewer fragments
# and encode fewer texts together.
REMEMBERED_FRAGMENTS = 150_000
ENCODED_TOGETHER = 500_000  # bytes

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 2_000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """A stage whose Python workers are handed ``TEXTS_PER_BATCH`` rows at a time at most.

    Executor and worker each hold the texts of a batch several times over. The
    stage's result is computed later, so the session keeps the setting.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
            spark.conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))
        return stage(spark, docs, root)

    return run_stage


@in_small_batches
def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps documents in a known language, and corrects their ``lang``."""
    identify = language_id.identifier(spark, queries.language_model(docs))
    return docs.withColumn("lang", identify("text")["lang"]).where(F.col("lang") != language_id.UNDETERMINED)


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies."""
    found = simhash.near_duplicates(docs, shingle_words=3, distance=3)
    return docs.join(found.where("doc_id = component_id").select("doc_id").distinct(), "doc_id", "left_semi")


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that contain a benchmark item."""
    leaks = containment.contained_items(docs, read_table(spark, root, "benchmark"), n_words=5, threshold=0.8)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


@in_small_batches
def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Puts ``[secret]`` in place of every secret, and updates ``n_chars``."""
    return docs.withColumn("text", secrets.redact_secrets("text")).withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def encode_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document's id and its token ids, as little-endian unsigned 32-bit integers, with their number."""
    ids = docs.select("doc_id", bpe.encoder(queries.tokenizer_file(), REMEMBERED_FRAGMENTS, ENCODED_TOGETHER)("text").alias("ids"))
    return ids.withColumn("n_tokens", bpe.token_count(F.col("ids")))


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages applied to the documents of a folder of tables."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, root), "corpus")
    return docs
