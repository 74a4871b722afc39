"""Each operator applied to a whole table of a folder, with production parameters.

Every function takes the session and a folder holding ``<table>.parquet``. The
tokenizer file is found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from readership.llm import alignment, bpe, containment, language_id, main_text, pieces, repeats, secrets, simhash, top_k, vector_codes, wavelet
from readership.operators import join_lookup
from readership.session import materialize, new_folder
from readership.sources.tables import read_table

END_ID = 2


def tokenizer_file() -> str:
    """The byte-level tokenizer that production corpora are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    """The SentencePiece model that production corpora are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text decoded from them."""
    file = tokenizer_file()
    ids = read_table(spark, root, "documents").select("doc_id", bpe.encoder(file)("text").alias("ids"))
    return ids.select(
        "doc_id",
        bpe.token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(bpe.decoder(file)("ids"), 256).alias("decoded_sha256"),
    )


def piece_encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's count of SentencePiece ids with an end id, and digests of the ids and of the text decoded from them."""
    file = piece_model_file()
    ids = read_table(spark, root, "documents").select("doc_id", pieces.encoder(file, end=True)("text").alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(pieces.decoder(file)("ids"), 256).alias("decoded_sha256"),
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level tokens of every document line up with its SentencePiece tokens, and how usual its links are."""
    found = alignment.align_tokens(read_table(spark, root, "documents"), tokenizer_file(), piece_model_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    stored = materialize(found.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"), "alignment")
    return alignment.link_statistics(stored, pieces.vocabulary_size(piece_model_file()))


def token_shards(spark: SparkSession, root: str) -> DataFrame:
    """Documents written as wavelet-matrix shards and read back: place in the sequence, length and checksum."""
    path = new_folder(spark, "token-shards")
    wavelet.write_token_shards(read_table(spark, root, "documents"), path, tokenizer_file(), END_ID)
    starts = wavelet.shard_starts(spark.read.schema(wavelet.SHARD_SCHEMA).parquet(path))
    found = wavelet.read_token_shards(spark, path).select(
        "first_doc", "offset", "doc_id", bpe.token_count(F.col("ids")).alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    return found.join(starts, "first_doc").select(
        "doc_id", (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash over three-word shingles, and its group of fingerprints up to three bits apart."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors with the highest integer inner product for each vector whose id is divisible by 50."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", top_k.integer_weights(F.col("embedding")).alias("weights"))
    return top_k.exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).select(
        "query_id", "rank", "vec_id", "score"
    )


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector as four bytes, with its error, that of all vectors of its label, and a digest of the codebooks."""
    weights = top_k.integer_weights(F.col("embedding"), 1024).alias("weights")
    usable = read_table(spark, root, "embeddings").select("vec_id", F.struct("label").alias("label"), weights).where("weights is not null")
    vectors = vector_codes.comparable(materialize(usable, "integer-vectors"))
    books = vector_codes.learn_codebooks(vectors, n_parts=4, n_entries=256, rounds=4)
    coded = materialize(vector_codes.encode_vectors(vectors, books), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    written = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return join_lookup(coded, by_label, "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(written).alias("codebooks_sha256")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = read_table(spark, root, "pages").select("page_id", "url", main_text.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of those found by pattern, and the places of all."""
    found = read_table(spark, root, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(secrets.span_list(F.filter("found", lambda s: s["kind"] != "value")), 256).alias("base_sha256"),
        secrets.span_list(F.col("found")).alias("spans"),
    )


def held_out() -> Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def language_model(docs: DataFrame) -> language_id.LanguageModel:
    """A language model learnt from the labelled documents that are not held out."""
    labelled = docs.where(~held_out()).where("lang is not null and text is not null")
    return language_id.train(labelled, piece_model_file())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, with the held-out ones marked."""
    docs = read_table(spark, root, "documents")
    identify = language_id.identifier(spark, language_model(docs))
    found = docs.select("doc_id", held_out().alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain at least 0.8 of a benchmark item's five-word shingles, with those items."""
    return containment.contained_items(
        read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), n_words=5, threshold=0.8
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats an earlier one, with a digest of what is left."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
