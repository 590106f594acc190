"""Stages of the corpus pipeline over small tables with nulls, repeated rows, repeated ids and clashing columns."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_hash string, carried int, kept string"


def _table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "other", 1, None) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def made_up():
    """Texts of random made-up words; no two are alike."""
    rng = np.random.default_rng(5)
    vocab = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(2000)]
    return [" ".join(rng.choice(vocab, 80)) for _ in range(12)]


def test_one_document_of_each_group_stays(spark, made_up):
    a, b, c, d, e = made_up[:5]
    rows = [(7, a, "x"), (3, a, "x"), (None, a, "x"), (3, b, "x"), (9, b, "x"), (None, c, None), (None, d, "x"), (4, e, "x"), (4, e, "x"), (5, None, "x"), (6, "", "x")]
    kept = pipeline.drop_near_copies(spark, _table(spark, rows), "")
    assert kept.columns == pipeline.COLUMNS
    want = [(3, a), (3, b), (4, e), (5, None), (None, c), (None, d)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(want, key=str)


def test_cutting_keeps_every_row_once(spark, made_up):
    a, b, c = made_up[:3]
    shared = made_up[3][:300] + "é"
    rows = [(1, a + shared, "x"), (1, a + shared, "x"), (2, b + shared, None), (None, c, "y"), (None, None, "y")]
    out = pipeline.cut_repeats(spark, _table(spark, rows), "")
    assert out.columns == pipeline.COLUMNS
    got = sorted(((r.doc_id, r.text, r.source, r.n_chars) for r in out.collect()), key=str)
    assert got == sorted([(1, "", "x", 0), (1, "", "x", 0), (2, b, None, len(b)), (None, c, "y", len(c)), (None, "", "y", 0)], key=str)


def test_mix_repeats_documents_to_the_target(spark, made_up):
    rows = [(i, t, "a" if i < 2 else "b" if i < 6 else None) for i, t in enumerate(made_up)]
    out = pipeline.mix_sources(spark, _table(spark, rows + [(20, None, "a"), (None, made_up[0][:40], "b")]), "")
    assert out.columns == pipeline.COLUMNS
    words = {}
    for r in out.collect():
        words[r.source] = words.get(r.source, 0) + len((r.text or "").split())
    total = 12 * 80 + len(made_up[0][:40].split())
    assert words["a"] == 3 * 160  # its share is larger, but no text stands more than three times
    assert abs(words["b"] - (total - 480) * 2 / 3) <= 1 and abs(words[None] - (total - 480) / 3) <= 1


def test_equal_rows_are_taken_alike(spark, made_up):
    rows = [(1, made_up[0], "a")] * 3 + [(2, made_up[1], "a")]
    got = [r.doc_id for r in pipeline.mix_sources(spark, _table(spark, rows), "").collect()]
    assert sorted(got) == [1, 1, 1, 2]


def test_stages_take_empty_tables(spark):
    for stage in (pipeline.drop_near_copies, pipeline.cut_repeats, pipeline.mix_sources):
        assert stage(spark, _table(spark, []), "").count() == 0
