"""Token ids in compressed shards that answer queries: one wavelet matrix per file.

A wavelet matrix keeps a sequence of ids as bit planes, the highest bit first;
each plane holds one bit per token, in the order that sorting by the planes
above has left. With a running count of set bits it gives any token (access),
the number of times an id occurs before a position (rank) and the position of
its k-th occurrence (select), each in as many steps as an id has bits.

``write_token_shards`` encodes a table of texts and writes the ids in
ascending document order; ``read_token_shards`` returns each document's ids
and its place in the whole sequence. A shard holds whole documents and closes
at ``shard_tokens``, so memory per task is bounded by a shard or the longest
document. Null and empty texts consist of the end id alone. A repeated
document id keeps one entry per row, in no fixed order among its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from readership.llm.bpe import ID_TYPE, codec

RANK_BITS = 4096  # bits between two stored running counts

SHARD_SCHEMA = (
    "first_doc long, n_tokens long, n_bits int, doc_ids array<long>, doc_ends array<long>, "
    "zeros array<long>, planes array<binary>, ranks array<binary>"
)


class WaveletMatrix:
    """Bit planes over ``n`` ids, with random access, counting and occurrence lookup."""

    def __init__(self, n: int, planes: list[bytes], zeros: list[int], ranks: list[bytes]):
        self.n, self.zeros = n, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, dtype="<u4") for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, n_bits: int) -> WaveletMatrix:
        planes, zeros, ranks = [], [], []
        rest = ids.astype(np.uint16 if n_bits <= 16 else np.uint32)
        for level in reversed(range(n_bits)):
            ones = (rest >> level & 1).astype(bool)
            packed = np.packbits(ones)
            per_block = np.bitwise_count(np.pad(packed, (0, -len(packed) % (RANK_BITS // 8)))).reshape(-1, RANK_BITS // 8)
            before = np.concatenate([[0], np.cumsum(per_block.sum(axis=1, dtype=np.uint32))])
            planes.append(packed.tobytes())
            ranks.append(before.astype("<u4").tobytes())
            low = rest[~ones]
            zeros.append(len(low))
            rest = np.concatenate([low, rest[ones]])
        return cls(len(ids), planes, zeros, ranks)

    def _ones_before(self, plane: int, i: int) -> int:
        block, byte = i // RANK_BITS, i // 8
        bits = self.planes[plane]
        count = int(self.ranks[plane][block]) + int(np.bitwise_count(bits[block * RANK_BITS // 8 : byte]).sum())
        return count + (int(bits[byte]) >> (8 - i % 8)).bit_count() if i % 8 else count

    def _step(self, plane: int, i: int, bit: int) -> int:
        ones = self._ones_before(plane, i)
        return self.zeros[plane] + ones if bit else i - ones

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        found = 0
        for k in range(len(self.planes)):
            bit = int(self.planes[k][i // 8]) >> (7 - i % 8) & 1
            found = found << 1 | bit
            i = self._step(k, i, bit)
        return found

    def _interval(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        lo, hi = 0, end
        for k in range(len(self.planes)):
            bit = token >> (len(self.planes) - 1 - k) & 1
            lo, hi = self._step(k, lo, bit), self._step(k, hi, bit)
        return lo, hi

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before position ``end``."""
        if token >> len(self.planes):
            return 0
        lo, hi = self._interval(token, end)
        return hi - lo

    def select(self, token: int, k: int) -> int:
        """The position of the ``k``-th occurrence of ``token``, counted from 0."""
        if not 0 <= k < self.rank(token, self.n):
            raise IndexError(f"token {token} has no occurrence {k}")
        lo, hi = k, self.n - 1
        while lo < hi:  # the first position with more than k occurrences up to it
            mid = (lo + hi) // 2
            if self.rank(token, mid + 1) > k:
                hi = mid
            else:
                lo = mid + 1
        return lo

    def to_array(self) -> np.ndarray:
        """All ids in their first order, rebuilt plane by plane from the lowest."""
        ids = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.n).astype(bool)
            ids[self.zeros[k] :] |= ids.dtype.type(1 << (len(self.planes) - 1 - k))
            before = np.empty_like(ids)
            before[~ones], before[ones] = ids[: self.zeros[k]], ids[self.zeros[k] :]
            ids = before
        return ids


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_tokens: int = 2_000_000) -> None:
    """Encodes ``text`` of (doc_id, text) rows and writes one file per shard to the new folder ``path``."""

    def shard(doc_ids: list[int], found: list[np.ndarray], n_bits: int) -> pd.DataFrame:
        ids = np.concatenate(found)
        matrix = WaveletMatrix.build(ids, n_bits)
        ends = np.cumsum([len(x) for x in found])
        row = [doc_ids[0], len(ids), n_bits, doc_ids, ends, matrix.zeros, [p.tobytes() for p in matrix.planes], [r.tobytes() for r in matrix.ranks]]
        return pd.DataFrame({c.split()[0]: [v] for c, v in zip(SHARD_SCHEMA.split(", "), row)})

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = codec(tokenizer_file)
        n_bits = max(end_id, *bpe.token_bytes).bit_length()
        end = np.array([end_id], dtype=ID_TYPE)
        doc_ids, found, size = [], [], 0
        for batch in batches:
            for start in range(0, len(batch), 1024):
                some = batch.iloc[start : start + 1024]
                for doc_id, ids in zip(some["doc_id"].tolist(), bpe.encode(some["text"])):
                    doc_ids.append(doc_id)
                    found.append(np.concatenate([np.frombuffer(ids, dtype=ID_TYPE), end]).astype(np.uint16 if n_bits <= 16 else ID_TYPE))
                    size += len(found[-1])
                    if size >= shard_tokens:
                        yield shard(doc_ids, found, n_bits)
                        doc_ids, found, size = [], [], 0
        if doc_ids:
            yield shard(doc_ids, found, n_bits)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(build, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def shard_starts(shards: DataFrame) -> DataFrame:
    """The number of tokens before each shard. One row per shard is all that the running sum sees."""
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return shards.select("first_doc", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start"))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the shards in ``path``: first_doc (its shard), offset in the shard, doc_id and binary ids."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for s in batch.itertuples():
                ids = WaveletMatrix(s.n_tokens, s.planes, s.zeros, s.ranks).to_array()
                ends = s.doc_ends.tolist()
                starts = [0, *ends[:-1]]
                for i in range(0, len(ends), 256):
                    spans = list(zip(starts[i : i + 256], ends[i : i + 256]))
                    yield pd.DataFrame(
                        {
                            "first_doc": s.first_doc,
                            "offset": [a for a, _ in spans],
                            "doc_id": s.doc_ids[i : i + 256],
                            "ids": [ids[a:b].astype(ID_TYPE).tobytes() for a, b in spans],
                        }
                    )

    return spark.read.schema(SHARD_SCHEMA).parquet(path).mapInPandas(read, "first_doc long, offset long, doc_id long, ids binary")
