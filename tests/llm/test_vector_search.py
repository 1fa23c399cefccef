"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyglow.llm import exact_search, nearest_neighbours


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 12)) + 2 * rng.normal(size=(8, 12))[rng.integers(0, 8, 2000)]
    vectors[50:60] = vectors[40]  # equal vectors tie
    return vectors


@pytest.fixture(scope="module")
def vectors(spark, table):
    odd = [(9000, None), (9100, []), (9200, [None] * 12), (9300, [float("nan")] * 12), (9400, [float("inf")] * 12)]
    rows = [(i, row) for i, row in enumerate(table.tolist())] + odd
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def best(scores, own, k):
    order = np.lexsort((np.arange(len(scores)), -scores))
    return [(int(i), scores[i]) for i in order if i != own][:k]


def test_exact_search_equals_brute_force(vectors, table):
    found = exact_search.exact_top_k(vectors, F.col("vec_id") % 100 == 0).toPandas().sort_values(["query_id", "rank"])
    whole = np.floor(1024 * table).astype(np.int64)
    assert set(found.query_id) == set(range(0, 2000, 100))
    for query, rows in found.groupby("query_id"):
        assert list(zip(rows.vec_id, rows.score)) == best(whole @ whole[query], query, 10)


def test_large_components_stay_exact(spark):
    rows = [(0, [1e9, 3.0]), (1, [1e3, 1.0]), (2, [1e3, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_search.exact_top_k(vectors, F.col("vec_id") == 0).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [
        (2, 1024**2 * (10**12 + 6)),
        (1, 1024**2 * (10**12 + 3)),
    ]


def test_approximate_search_finds_most_neighbours(vectors, table):
    found = nearest_neighbours.nearest(vectors, F.col("vec_id") % 20 == 0).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        wanted = dict(best(table @ table[query], query, 20))
        hits += len(wanted.keys() & set(rows.vec_id))
        assert sorted(rows["rank"]) == list(range(1, 21))
    assert hits / (20 * found.query_id.nunique()) >= 0.9


def test_one_very_long_vector_hides_no_neighbours(spark):
    rng = np.random.default_rng(5)
    table = rng.normal(size=(8000, 64))
    table /= np.linalg.norm(table, axis=1)[:, None]
    table[7] *= 10
    vectors = spark.createDataFrame(list(enumerate(table.tolist())), "vec_id long, embedding array<double>")
    found = nearest_neighbours.nearest(vectors, F.col("vec_id") % 40 == 0).toPandas()
    hits = [len({i for i, _ in best(table @ table[query], query, 20)} & set(rows.vec_id)) for query, rows in found.groupby("query_id")]
    assert len(hits) == 200 and np.mean(hits) / 20 >= 0.93


def test_repeated_rows_take_no_places(spark, table):
    rows = list(enumerate(table[:200].tolist()))
    vectors = spark.createDataFrame(rows + rows[:1] * 2 + rows[1:100] * 3, "vec_id long, embedding array<double>")
    whole = np.floor(1024 * table[:200]).astype(np.int64)
    exact = exact_search.exact_top_k(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(row.vec_id, row.score) for row in exact] == best(whole @ whole[0], 0, 10)
    near = nearest_neighbours.nearest(vectors, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [row.vec_id for row in near] == [i for i, _ in best(table[:200] @ table[0], 0, 20)]


def test_hilbert_neighbours_touch():
    cells = np.array(list(np.ndindex(8, 8, 8)))
    walk = cells[np.argsort(nearest_neighbours.hilbert_keys(cells, 3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_no_vectors_no_results(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert exact_search.exact_top_k(none, F.lit(True)).count() == 0
    assert nearest_neighbours.nearest(none, F.lit(True)).count() == 0
