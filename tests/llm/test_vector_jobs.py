"""Jobs on embeddings against all pairs."""

import numpy as np
import pytest

from rivulet.llm.itq_dedup import learn_rotation, near_vectors, unit
from rivulet.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, label int, node string, list string"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: near copies, exact copies of one vector, and unusable ones."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 32))
    x[300:400] = x[:100] + 0.05 * rng.normal(size=(100, 32))
    x[400:] = x[7]
    out = [(i, [float(v) for v in np.float32(x[i])], int(i % 100) % 3, None, "x") for i in range(500)]
    odd = [None, [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] * 32]
    out += [(500 + i, v, 1, None, None) for i, v in enumerate(odd)] + [(505, out[7][1], None, None, None)]
    return out


def _usable(rows):
    return [r for r in rows if r[0] < 500 or r[0] == 505]


def test_scaled_copies_link(spark):
    """Made-up vectors off the origin, each with a copy of half its length: the cosine of both is 1."""
    x = np.float32(np.random.default_rng(3).normal(size=(300, 64)) / 8 + np.eye(64)[0] / 2)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(np.vstack([x, x / 2]))]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: r.component_id for r in got} == {i: i % 300 for i in range(600)}
    assert all(r.n_links == 1 for r in got)


def test_pairs_found_by_a_table_are_decided_by_cosine(spark):
    """Made-up pairs just above the limit, off the origin: many codes differ in 8 bits or more."""
    rng = np.random.default_rng(1)
    a = unit(rng.normal(size=(1000, 64)) / 8 + 2 * np.eye(64)[0])
    side = rng.normal(size=a.shape)
    side = unit(side - (side * a).sum(axis=1, keepdims=True) * a)
    x = np.vstack([a, 0.9801 * a + np.sqrt(1 - 0.9801**2) * side])
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    # What the tables find, from the same codes.
    mean, axes = learn_rotation(x, 64)
    differ = ((x[:1000] - mean) @ axes >= 0) != ((x[1000:] - mean) @ axes >= 0)
    found = differ.reshape(1000, 4, 16).sum(axis=2).min(axis=1) <= 1
    assert (found & (differ.sum(axis=1) >= 8)).sum() > 20
    component = {r.vec_id: r.component_id for r in got}
    assert np.mean([component[i + 1000] == i for i in np.flatnonzero(found)]) > 0.995


def test_links_and_components_match_all_pairs(spark, rows):
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    some = [r for r in rows if r[0] < 500]
    x = np.array([r[1] for r in some])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in some])
    near = (x @ x.T >= 0.98) & (label[:, None] == label)
    group = np.arange(500)
    for _ in range(20):
        group = np.array([group[n].min() for n in near])
    links = near.sum(axis=1) - 1
    assert all(got[i].n_links <= links[i] for i in range(500))
    assert sum(got[i].n_links for i in range(500)) >= 0.97 * links.sum()
    assert np.mean([got[i].component_id == group[i] for i in range(500)]) >= 0.97
    for i in range(500, 506):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)


def test_nearest_finds_most_true_neighbours(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = {}
    for r in nearest(df, df.where("vec_id % 9 = 0"), lists=16, visit=11).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    some = _usable(rows)
    x, ids = np.array([r[1] for r in some]), np.array([r[0] for r in some])
    hits = []
    assert set(got) == {i for i in ids.tolist() if i % 9 == 0}
    for query, found in got.items():
        far = np.sqrt(((x - x[ids == query]) ** 2).sum(axis=1))
        far[ids == query] = np.inf
        want = ids[np.lexsort((ids, far))[:10]].tolist()
        assert [r[0] for r in sorted(found)] == list(range(1, 11)) and query not in {r[1] for r in found}
        assert all(score == pytest.approx(far[ids == i][0]) for _, i, score in found)
        hits.append(len(set(want) & {r[1] for r in found}) / 10)
    assert np.mean(hits) >= 0.9


def test_few_or_no_vectors(spark, rows):
    few = spark.createDataFrame(rows[:4], SCHEMA)
    assert nearest(few, few.where("vec_id = 0")).count() == 3
    none = spark.createDataFrame([], SCHEMA)
    assert nearest(none, none).count() == 0 and near_vectors(none).count() == 0
    odd = spark.createDataFrame(rows[500:505], SCHEMA)
    assert nearest(odd, odd).count() == 0 and near_vectors(odd).count() == 5
