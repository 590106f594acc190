"""Encodings of texts and vectors against plain loops, the tiktoken library and exact round trips."""

import hashlib
import os
import random
import struct

import numpy as np
import pytest

from rivulet.llm import byte_pairs, infilling, queries
from rivulet.llm.vector_codes import SCALE, Codebooks, compress


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: several scripts, odd white space, long words, marks, an empty and a null text."""
    draw = random.Random(4)
    out = ["".join(draw.choices("abcdeé漢 \n'st😀1ß,\x85", k=draw.randrange(400))) for _ in range(300)]
    odd = [None, "", " ", "é", "x" * 3000, "漢字" * 40_000, "don't  stop\n\n now", "a <P> b", "<<S>", "< P>S><M", "ab" * 100_000 + "é", "࢏ b࢏1"]
    return out + odd + odd[:4]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 7 else i - 5, t, "other", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, form string").repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_byte_pairs_equal_the_library_and_decode_to_the_text(docs, texts, ranks):
    import tiktoken

    exact = tiktoken.Encoding("exact", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={})
    want = sorted((t or "", exact.encode_ordinary(t or "")) for t in texts)
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()
    assert want == sorted((r.text.decode(), list(struct.unpack(f"<{r.n_tokens}I", r.ids))) for r in rows)
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0


def test_parts_are_split_as_the_library_splits_every_character(ranks):
    """With pairs such as "a" and the first byte of a character as tokens, the library shows its classes."""
    import tiktoken

    tokens = [bytes([b]) for b in range(256)] + [a + bytes([b]) for a in (b"a", b"1", b"!") for b in range(256)]
    ranks = {t: i for i, t in enumerate(tokens)}
    exact = tiktoken.Encoding("classes", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = byte_pairs.Encoder(ranks)
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(letters), 1000):
        text = "".join(f"a{c}\n1{c}\n!{c}\n" for c in letters[i : i + 1000])
        assert encoder.encode([text])[0] == struct.pack("<%dI" % len(ids := exact.encode_ordinary(text)), *ids)


def test_merges_by_row_and_one_by_one_agree(ranks):
    table = byte_pairs.read_ranks(ranks)
    draw = random.Random(1)
    parts = ["".join(draw.choices("aeinrstéü漢 ", k=draw.randrange(1, 20))).encode() for _ in range(2000)]
    one_by_one = [struct.pack(f"<{len(ids)}I", *ids) for ids in (byte_pairs.merge(p, table) for p in parts)]
    assert byte_pairs.Merger(table).merge(parts) == one_by_one


def test_infilling_cuts_characters_and_restores_the_text(docs, texts):
    rows = infilling.fill_in_middle(docs).withColumn("text", infilling.restored()).collect()
    assert len(rows) == len(texts)
    text = {None if i == 7 else i - 5: t or "" for i, t in enumerate(texts)}
    forms = set()
    for r in rows:
        t = text[r.doc_id]
        assert r.text == t and r.n == len(t)
        h = hashlib.sha256(f"1:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(t) + 1) for x in h[:2])
        pieces = {"psm": f"<P>{t[:a]}<S>{t[b:]}<M>{t[a:b]}", "spm": f"<S>{t[b:]}<P>{t[:a]}<M>{t[a:b]}", "plain": t}
        form = "plain" if not t or any(m in t for m in infilling.MARKS) or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        assert (r.form, r.output) == (form, pieces[form])
        assert (r.prefix_chars, r.middle_chars) == ((None, None) if form == "plain" else (a, b - a))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        infilling.fill_in_middle(docs, marks=("ab", "bc", "x"))


def plain_codes(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    """Codes and codebooks by comparing every part with every entry in each round."""
    cut = vectors.reshape(len(vectors), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()
    for i in range(rounds + 1):
        far = ((cut[:, :, None] - books) ** 2).sum(axis=3)
        code = far.argmin(axis=2)
        if i < rounds:
            for p, e in np.ndindex(books.shape[:2]):
                if (code[:, p] == e).any():
                    books[p, e] = cut[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()
    return code, far.min(axis=2).sum(axis=1), books


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: clusters, equal ones and some that lie between entries."""
    draw = np.random.default_rng(2)
    out = draw.normal(size=(30, 16))[draw.integers(0, 30, 700)] + draw.normal(size=(700, 16)) / 5
    out[600:] = np.round(out[500:600])
    return out.astype(np.float32)


def test_vector_codes_equal_plain_comparisons(spark, vectors):
    rows = [(i, v.tolist(), None if i % 3 else i % 2, "x") for i, v in enumerate(vectors)]
    # Made-up vectors that take no part.
    rows += [(-1, None, 1, "x"), (-2, [None] * 16, 1, "x"), (-3, [float("nan")] * 16, 1, "x"), (-4, [float("inf")] * 16, None, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, code string").repartition(4)
    codes, books = compress(table, parts=4, entries=16, rounds=6)
    code, error, want = plain_codes(np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64), 4, 16, 6)
    assert (books == want).all()
    got = sorted((r.vec_id, list(r.code), r.error) for r in codes.collect())
    assert got == [(i, c, e) for i, (c, e) in enumerate(zip(code.tolist(), error.tolist(), strict=True))]


def test_bounds_spare_comparisons(vectors):
    own = np.floor(vectors.astype(np.float64) * SCALE).astype(np.int64).reshape(len(vectors), 4, 4)
    state = [np.zeros(own.shape[:2], kind) for kind in (np.int32, float, np.int32, float, np.int32)]
    books = [plain_codes(own.reshape(len(own), -1), 4, 16, i)[2] for i in range(7)]
    compared = []
    for i in range(7):
        compared.append(Codebooks(books[: i + 1]).assign(own, *state))
        assert (state[0] == ((own[:, :, None] - books[i]) ** 2).sum(axis=3).argmin(axis=2)).all()
    assert compared[0] == own.shape[0] * 4 and compared[-1] < compared[0] / 2


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, label string"
    codes, books = compress(spark.createDataFrame([], schema))
    assert codes.count() == 0 and books.size == 0
    rows = [(None, [1.0, 2.0, 3.0], "a"), (5, [1.0], None), (5, [1.0], None), (9, [], "b"), (7, [1e300, -1e300], "b")]
    codes, books = compress(spark.createDataFrame(rows, schema), parts=2, entries=16, rounds=2)
    assert codes.count() == len(rows) and books.shape == (2, 5, 2)
    assert {r.error for r in codes.where("vec_id = 5").collect()} == {0}


@pytest.mark.parametrize("query", [queries.vector_codes, queries.byte_pair_ids, queries.middle_infilling])
def test_queries_return_every_row(spark, sf001, odd_root, query):
    name = "embeddings" if query is queries.vector_codes else "documents"
    for root in (sf001, odd_root):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        kept = table if name == "documents" else table.where("embedding is not null and forall(embedding, x -> x is not null and not isnan(x))")
        assert query(spark, root).count() == kept.count()
