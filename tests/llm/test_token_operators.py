"""Piece encoding, token alignment and vector codes against libraries and brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from readership.llm import alignment, bpe, pieces, top_k, vector_codes

BPE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id long, text string, ids string, links string"  # the last two clash with names the operators use
ODD_TEXTS = [None, "", " ", "a\0b", "▁x  y", "\n\n a", "ﬁ Ａ", "<s> </s><unk> <0x0A>", "日本 é\r\n", " " * 37 + "x", "é" * 9000, "it's  it's", "it's  it's"]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(5)
    model = SentencePieceProcessor(model_file=PIECE_FILE)
    tokens = [model.id_to_piece(i).replace("▁", " ") for i in range(259, model.vocab_size())]
    letters = " abcdefghijklmnopqrstuvwxyzaaeee  .,'é€日ßñ\n0123\t▁ＡABC"
    return ["".join(rng.choice(tokens) for _ in range(rng.randint(1, 8))) for _ in range(n)] + [
        "".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)
    ]


# --- pieces


def test_backtracking_equals_the_library():
    texts, model, codec = made_up_texts(15_000), SentencePieceProcessor(model_file=PIECE_FILE), pieces.codec(PIECE_FILE)
    ids, stops = codec.encode_group([t.encode() for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(stops, stops[1:])] == model.encode(texts)
    assert codec.decode_group(ids, stops) == model.decode(model.encode(texts))


def test_any_ids_decode_as_in_the_library():
    rng, model = np.random.default_rng(1), SentencePieceProcessor(model_file=PIECE_FILE)
    rows = [rng.integers(3, 400, rng.integers(0, 9)) for _ in range(300)]  # many single bytes
    stops = np.cumsum([0, *map(len, rows)])
    assert pieces.codec(PIECE_FILE).decode_group(np.concatenate(rows), stops) == [model.decode(r.tolist()) for r in rows]


def test_odd_texts_in_a_table(spark):
    model = SentencePieceProcessor(model_file=PIECE_FILE)
    ids = documents(spark, ODD_TEXTS).select("doc_id", pieces.encoder(PIECE_FILE, end=True)("text").alias("ids"))
    found = ids.withColumn("text", pieces.decoder(PIECE_FILE)("ids")).orderBy("doc_id").collect()
    assert [r.ids for r in found] == [model.encode(t or "", add_eos=True) for t in ODD_TEXTS]
    assert [r.text for r in found] == [model.decode(r.ids) for r in found]
    assert ids.limit(0).collect() == []


# --- byte-level fragments


def test_fragments_with_equal_hashes_keep_their_own_ids():
    """Thue-Morse strings and their complements have equal polynomial hashes, whatever the base."""
    word = "a"
    for _ in range(10):
        word += word.translate({97: "b", 98: "a"})
    texts = [word, word.translate({97: "b", 98: "a"}), word + word]
    codec, library = bpe.ForcedBoundaryCodec(BPE_FILE), Tokenizer.from_file(BPE_FILE)
    assert [np.frombuffer(x, "<u4").tolist() for x in codec.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


# --- alignment


def aligned_by_brute_force(texts):
    """Per text: its groups as lists of a and b ids, from the sets of their ends."""
    library, model = Tokenizer.from_file(BPE_FILE), SentencePieceProcessor(model_file=PIECE_FILE)
    library.encode_special_tokens = True
    a_bytes, b_bytes = bpe.codec(BPE_FILE).token_bytes, pieces.codec(PIECE_FILE).token_bytes
    for text in texts:
        if not text or "▁" in text:
            yield []
            continue
        sides = []
        for ids, tokens in ((library.encode(" " + text, add_special_tokens=False).ids, a_bytes), (model.encode(text), b_bytes)):
            sides.append(dict(zip(np.cumsum([len(tokens[i]) for i in ids]).tolist(), ids)))
        groups, start = [], 0
        for end in sorted(sides[0].keys() & sides[1].keys()):
            groups.append([[i for e, i in side.items() if start < e <= end] for side in sides])
            start = end
        yield groups


def test_alignment_and_its_counts_match_brute_force(spark):
    texts = [*ODD_TEXTS, "<|endoftext|> stays text", *made_up_texts(150)]
    expected = list(aligned_by_brute_force(texts))
    pairs = Counter((a[-1], b[-1]) for groups in expected for a, b in groups)
    highest = Counter()
    for (_, b), n in pairs.items():
        highest[b] = max(highest[b], n)
    stored = alignment.align_tokens(documents(spark, texts), BPE_FILE, PIECE_FILE).cache()
    for row, groups in zip(alignment.link_statistics(stored, pieces.vocabulary_size(PIECE_FILE)).orderBy("doc_id").collect(), expected, strict=True):
        links = [(a[-1], b[-1]) for a, b in groups]
        assert row.groups == ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert (row.n_a, row.n_b) == tuple(sum(len(g[k]) for g in groups) for k in (0, 1))
        assert (row.n_links, row.count_sum) == (len(links), sum(pairs[x] for x in links))
        assert row.n_best == sum(pairs[x] == highest[x[1]] for x in links)
    assert alignment.link_statistics(stored.limit(0), 10).collect() == []


def test_long_stretches_on_a_diagonal():
    rng = random.Random(2)
    for _ in range(300):
        a = sorted(rng.sample(range(400), rng.randint(0, 350))) + [400]
        b = sorted({x for x in a if rng.random() < 0.97} | set(rng.sample(range(400), rng.randint(0, 4))) | {400})
        shared = sorted(set(a) & set(b))
        in_a, in_b = alignment.shared_ends(a, b)
        assert [a[i] for i in in_a] == [b[j] for j in in_b] == shared


# --- vector codes


def test_partial_distances_find_the_nearest_entry():
    rng = np.random.default_rng(3)
    for width in (1, 3, 8, 16):
        rows, entries = rng.integers(-3, 4, (2500, width)), rng.integers(-3, 4, (40, width))  # small values, so many ties
        distances = ((rows[:, None] - entries[None]) ** 2).sum(axis=2)
        place, distance = vector_codes.nearest_entries(rows, entries)
        assert (place == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def codebooks_by_brute_force(vectors, n_entries, rounds):
    parts = np.stack(np.split(vectors, 4, axis=1))
    books = parts[:, :n_entries].copy()
    for _ in range(rounds):
        for part, book in zip(parts, books):
            nearest = ((part[:, None] - book[None]) ** 2).sum(axis=2).argmin(axis=1)
            for entry in set(nearest):
                book[entry] = part[nearest == entry].sum(axis=0) // (nearest == entry).sum()
    return books


def test_codebooks_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = np.round(rng.normal(size=(400, 12)), 3)
    vectors[50:90] = vectors[3]  # repeated rows
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, "x"), (1001, [None] * 12, "x"), (1002, [float("nan")] * 12, None), (1003, [1.0], "x"), (1004, [], "x")]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, code string").repartition(5)
    usable = vector_codes.comparable(table.select("vec_id", top_k.integer_weights(F.col("v"), 1024).alias("weights")))
    books = vector_codes.learn_codebooks(usable, n_entries=16)
    whole = np.floor(vectors * 1024).astype(np.int64)
    assert (books == codebooks_by_brute_force(whole, 16, 4)).all()
    found = vector_codes.encode_vectors(usable, books).orderBy("vec_id").collect()
    assert [r.vec_id for r in found] == list(range(400))
    decoded = np.array([np.concatenate([book[c] for book, c in zip(books, r.code)]) for r in found])
    assert [r.error for r in found] == ((whole - decoded) ** 2).sum(axis=1).tolist()
    empty = vector_codes.comparable(usable.limit(0))
    assert vector_codes.encode_vectors(empty, vector_codes.learn_codebooks(empty)).count() == 0


def test_distances_beyond_64_bits_are_refused():
    try:
        vector_codes.coefficients(np.array([[2**40, 0]]))
    except OverflowError:
        return
    raise AssertionError("a distance of 2**80 was accepted")


def test_groups_close_at_their_size():
    batch = pa.array(["ab", "c", "def"]).to_pylist()
    assert list(alignment.grouped([t.encode() for t in batch], 3)) == [[b"ab", b"c"], [b"def"]]


def test_long_batches_are_worked_on_in_parts():
    batch = pa.record_batch({"links": [np.array([i % 7, 3], dtype="<u4").tobytes() for i in range(2_500)]})
    assert [len(b) for b in alignment._in_parts(iter([batch]))] == [1_000, 1_000, 500]
    (counted,) = alignment._count_links(iter([batch]))
    expected = Counter([i % 7 for i in range(2_500)] + [3] * 2_500)
    assert dict(zip(*(c.to_pylist() for c in counted.columns))) == expected


def test_texts_encoded_in_small_groups_have_the_same_ids():
    texts = ["some words, and more words", None, "", "words again", "Ünïcode  text's end"] * 3
    codec = bpe.codec(BPE_FILE)
    assert codec.encode(texts, group_bytes=10) == codec.encode(texts)
