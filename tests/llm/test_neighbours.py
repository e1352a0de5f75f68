"""Nearest neighbours against a search of all pairs."""

import numpy as np

from macroseries.llm import neighbours


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1_500, 16)).astype(np.float32)
    vectors[5:60] = 3 * vectors[5]  # a group of copies, nearest to one another
    odd = [(9_000, None), (9_001, [0.0] * 16), (9_002, [float("nan")] * 16), (9_003, [None] * 16), (9_004, [1.0, 2.0])]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    out = neighbours.nearest(frame, frame.where("vec_id % 20 = 0"), k=20).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, rows in out.groupby("query_id"):
        rows, score = rows.sort_values("rank"), exact[query].copy()
        score[query] = -np.inf
        best = np.lexsort((np.arange(len(score)), -score))[:20]
        hits += len(set(best) & set(rows["id"]))
        assert len(rows) == 20 and np.allclose(rows["score"], score[rows["id"]], rtol=1e-12)
    assert out["query_id"].nunique() == 75 and hits / (75 * 20) > 0.9
    copies = out[out["query_id"] == 20].sort_values("rank")["id"].tolist()
    assert copies == [i for i in range(5, 26) if i != 20]  # ties go to smaller ids


def _graph_recall(vectors: np.ndarray) -> float:
    points = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    graph = neighbours.build_graph(neighbours.even_norms(points))
    queries = points[::20]
    found, _ = graph.search(np.pad(queries, ((0, 0), (0, 1))).astype(np.float32), 96)
    best = np.argsort(-(queries @ points.T), axis=1)[:, :20]
    return np.mean([len(set(b) & set(f[:20])) / 20 for b, f in zip(best, found)])


def test_recall_with_uneven_lengths_and_tight_clusters():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3_000, 48))
    uneven = vectors * np.exp(rng.uniform(0, np.log(15), size=(3_000, 1)))
    centres = rng.normal(size=(20, 48)) * np.arange(1, 21)[:, None]
    assert _graph_recall(uneven) > 0.9
    assert _graph_recall(centres[rng.integers(0, 20, 3_000)] + 0.05 * vectors) > 0.9


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(empty, empty).count() == 0
