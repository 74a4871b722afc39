"""Benchmark decontamination by size-partitioned MinHash containment search.

A short test item inside a long document shares few of the document's word
shingles, but most of its own; what counts is containment, the share of the
item's distinct shingles that the document has. The signature of an item is
its smallest shingle hashes. How many are needed depends on its size: if at
least the share ``t`` of ``n`` shingles must be there, at most ``n - ceil(t*n)``
can be missing, so one more than that always holds a hit. Items are
partitioned by size, and each partition keeps the signature length that its
largest items need. Candidates that share a signature hash are then verified
by counting the item's shingles in the document, compared as text.

Documents are scanned once. A bit table of fixed size, set for every item
shingle, leaves only the few document shingles that may belong to an item, so
the joins see matches rather than the corpus; a full table lets more through
and loses nothing.

Defined results: words are runs of letters and digits of any script, lower-cased,
so copies with other capitals, quotation marks or dashes match; repeated shingles count once; items
of fewer words than a shingle are too short to tell and match nothing, as do
null and empty ones; items that share an id are one item with all their shingles.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readership.llm.fragments import grouped
from readership.llm.windows import BASE, mix, span_hashes
from readership.operators import join_lookup
from readership.session import materialize

TABLE_BITS = 24  # the bit table has 2**24 places, 2 MB
GROUP_BYTES = 1_000_000  # texts scanned at a time
SIGNS = re.compile(r"[^\x00-\x7f\w]+")  # beyond ASCII

# Each byte's place in a word: letters, digits and bytes of longer characters kept, others 0.
LETTERS = np.zeros(256, dtype=np.uint8)
for _b in (*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(0x80, 0x100)):
    LETTERS[_b] = _b


def plain(text: str | None) -> bytes:
    """A text in lower case, with signs beyond ASCII as spaces."""
    text = (text or "").lower()
    return (text if text.isascii() else SIGNS.sub(" ", unicodedata.normalize("NFC", text))).encode()


def shingle_hashes(texts: list[bytes], n_words: int) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of some ``plain`` texts, and for each shingle the text it is in, its hash, and its span in the letters."""
    letters = LETTERS[np.frombuffer(b"\0".join([*texts, b""]), dtype=np.uint8)]
    edges = np.diff(np.r_[False, letters != 0, False].astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(text_ends, starts, side="right")
    n = max(0, len(starts) - n_words + 1)
    words = span_hashes(letters, starts, ends)
    hashes = reduce(lambda h, i: h * np.uint64(BASE) + words[i : i + n], range(n_words), np.zeros(n, dtype=np.uint64))
    whole = text[:n] == text[n_words - 1 :] if n else np.zeros(0, dtype=bool)
    return letters.tobytes(), text[:n][whole], mix(hashes[whole]), starts[:n][whole], ends[n_words - 1 :][whole]


def _shingles(n_words: int, key: str, table: np.ndarray | None):
    """A function from (key, text) rows to their distinct shingles, as far as ``table`` has them."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in grouped(map(plain, batch["text"]), GROUP_BYTES):
                keys = batch[key].to_numpy()[done : done + len(texts)]
                done += len(texts)
                letters, text, hashes, starts, ends = shingle_hashes(texts, n_words)
                if table is not None:
                    place = hashes >> np.uint64(64 - TABLE_BITS)
                    kept = (table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 != 0
                    text, hashes, starts, ends = text[kept], hashes[kept], starts[kept], ends[kept]
                words = [b" ".join(letters[a:b].replace(b"\0", b" ").split()).decode() for a, b in zip(starts, ends)]
                yield pd.DataFrame({key: keys[text], "shingle": pd.Series(words, dtype=object), "hash": hashes.view(np.int64)}).drop_duplicates()

    return scan


def _bit_table(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The places of some hashes in the bit table, as bytes with their bits."""
    table = np.zeros(1 << TABLE_BITS >> 3, dtype=np.uint8)
    for batch in batches:
        place = batch["hash"].to_numpy().view(np.uint64) >> np.uint64(64 - TABLE_BITS)
        np.bitwise_or.at(table, place >> np.uint64(3), np.uint8(1) << (place & np.uint64(7)).astype(np.uint8))
    used = np.flatnonzero(table)
    yield pd.DataFrame({"at": used, "bits": table[used].astype(np.int64)})


def signature_length(n: Column, threshold: float) -> Column:
    """How many of ``n`` shingles must be looked up so that one is found wherever ``threshold`` of them are."""
    return (n - F.ceil(n * threshold - 1e-9) + 1).cast("int")


def contained_items(docs: DataFrame, items: DataFrame, n_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """Pairs of a document and an item of which it contains at least ``threshold``.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns doc_id,
    item_id and containment.
    """
    spark = docs.sparkSession
    of_items = materialize(
        items.select("item_id", "text").mapInPandas(_shingles(n_words, "item_id", None), "item_id long, shingle string, hash long").distinct(),
        "item-shingles",
    )
    table = np.zeros(1 << TABLE_BITS >> 3, dtype=np.uint8)
    used = of_items.select("hash").mapInPandas(_bit_table, "at long, bits long").groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    table[used["at"]] = used["bits"]
    shared = spark.sparkContext.broadcast(table)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from _shingles(n_words, "doc_id", shared.value)(batches)

    hits = materialize(docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, shingle string, hash long"), "shingle-hits")
    sizes = of_items.groupBy("item_id").agg(F.count_distinct("shingle").alias("n"))
    partition_top = F.pow(F.lit(2.0), F.ceil(F.log2("n")))  # partitions by size: powers of two
    sized = sizes.select("item_id", signature_length(partition_top, threshold).alias("needed"))
    smallest = of_items.groupBy("item_id").agg(F.sort_array(F.collect_set("hash")).alias("hashes"))
    signatures = smallest.join(sized, "item_id").select("item_id", F.explode(F.slice("hashes", F.lit(1), F.col("needed"))).alias("hash"))
    candidates = join_lookup(hits.select("doc_id", "hash"), signatures, "hash").select("doc_id", "item_id").distinct()
    # Each hit of a document with candidates is counted for those of its shingle's items that are among them.
    wanted = candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("wanted"))
    having = of_items.groupBy("shingle").agg(F.collect_set("item_id").alias("having"))
    matched = join_lookup(hits.select("doc_id", "shingle").join(wanted, "doc_id"), having, "shingle")
    common = (
        matched.select("doc_id", "shingle", F.explode(F.array_intersect("having", "wanted")).alias("item_id"))
        .groupBy("doc_id", "item_id")
        .agg(F.count_distinct("shingle").alias("common"))
    )
    share = F.col("common") / F.col("n")
    return common.join(sizes, "item_id").where(share >= threshold - 1e-9).select("doc_id", "item_id", share.alias("containment"))
