"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most three bits have a half that
differs in at most one. Every distinct fingerprint is therefore filed under
both of its halves, and looks up each half and the 32 neighbours of that half
one bit away. Whatever meets there is verified by the full distance.

Rows with equal fingerprints are one node, however many they are. A half shared
by very many fingerprints is split into chunks that each hold at most
``CHUNK`` of them in memory and see all the lookups in turn. A chunk returns
links that connect what lies within reach, not all pairs, so its output grows
with its input.

Defined results: words are separated by ASCII white space and A-Z lower-cased;
a text with fewer words than a shingle is one shingle; null, empty and blank
texts have fingerprint zero and are linked like any others; repeated shingles
count each time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from readership.llm.components import connected_components
from readership.session import materialize

SEED = 42
CHUNK = 4_096


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text: each bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter((xxh64_intdigest(b" ".join(words[i : i + shingle_words]), SEED) for i in range(n)), np.uint64, n)
    set_in = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 4096):
        set_in += np.unpackbits(hashes[i : i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * set_in > n).tobytes(), "big", signed=True)


def fingerprints(shingle_words: int):
    """A column function from text to its fingerprint, as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of


def link_chunk(filed: np.ndarray, seen: np.ndarray, distance: int) -> list[np.ndarray]:
    """Links that connect all of ``filed`` and ``seen`` within reach of each other, as (a, b) arrays."""
    out = []
    group = np.arange(len(filed))  # filed fingerprints already known to be connected
    for i in range(0, len(seen), 1024):
        some = seen[i : i + 1024]
        near = np.bitwise_count(some[:, None] ^ filed[None, :]) <= distance
        first = near.argmax(axis=1)
        linked = near.any(axis=1)
        out.append(np.stack([some[linked], filed[first[linked]]], axis=1))
        for row in np.flatnonzero(near.sum(axis=1) > 1):
            met = np.unique(group[near[row]])
            if len(met) > 1:
                out.append(np.stack([filed[met[1:]], np.full(len(met) - 1, filed[met[0]])], axis=1))
                group[np.isin(group, met)] = met[0]
    return out


def _lookups(half: Column, which: int) -> Column:
    """A half and its neighbours one bit away, as keys of the table for that half."""
    keys = [F.struct((half + (which << 32)).alias("key"), F.lit(True).alias("own"))]
    keys += [F.struct((half.bitwiseXOR(F.lit(1 << b)) + (which << 32)).alias("key"), F.lit(False).alias("own")) for b in range(32)]
    return F.array(*keys)


def near_links(nodes: DataFrame, distance: int = 3) -> DataFrame:
    """Links (a, b) that connect distinct fingerprints ``fp`` wherever two differ in at most ``distance`` bits."""
    if not 0 <= distance <= 3:
        raise ValueError("halves with at most one differing bit find distances up to 3")
    halves = [F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF))]
    looked = nodes.select("fp", F.explode(F.concat(*(_lookups(h, i) for i, h in enumerate(halves)))).alias("at")).select("fp", "at.*")
    filed = nodes.select(F.explode(F.array(*(h + (i << 32) for i, h in enumerate(halves)))).alias("key"))
    sizes = filed.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    chunks = F.ceil(F.col("n") / CHUNK).cast("int")
    # Each fingerprint stands in dozens of lookups, which Spark's size estimates leave out: neither side may be broadcast.
    met = looked.join(sizes.hint("merge"), "key").select(
        "key", "fp", "own", F.pmod(F.xxhash64("fp"), chunks).alias("home"), F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk")
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            key = rows["key"].to_numpy() * 1_000_003 + rows["chunk"].to_numpy()
            fp, filed_here = rows["fp"].to_numpy().view(np.uint64), (rows["own"] & (rows["home"] == rows["chunk"])).to_numpy()
            starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            ends = np.r_[starts[1:], len(key)]
            links = []
            for a, b in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                links += link_chunk(fp[a:b][filed_here[a:b]], fp[a:b], distance)
            if links:
                pairs = np.concatenate(links).view(np.int64)
                pairs = np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)
                yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})

    return met.repartition("key", "chunk").sortWithinPartitions("key", "chunk").mapInPandas(link, "a long, b long")


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by (key, chunk), moved so that no group is cut in two."""
    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = (batch["key"] == batch["key"].iat[-1]) & (batch["chunk"] == batch["chunk"].iat[-1])
        rest = batch[last]
        if not last.all():
            yield batch[~last]
    if rest is not None:
        yield rest


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """Each document's fingerprint and group: doc_id, fp and component_id, the smallest id reachable."""
    prints = materialize(docs.select("doc_id", fingerprints(shingle_words)("text").alias("fp")), "fingerprints")
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    found = connected_components(near_links(nodes.select("fp"), distance)).withColumnRenamed("node", "fp")
    rooted = nodes.join(found, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = rooted.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    groups = rooted.join(first, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")
