import logging
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import read_table_rows, with_conflicting_columns
from txrisk.llm.hilbert import hilbert_keys
from txrisk.llm.neighbours import CurveSearchConfig, nearest_neighbours
from txrisk.llm.queries import similar_embeddings

SCHEMA = "vec_id long, embedding array<double>"


def recall(result, points, query_ids, k):
    """Validate ranks and scores, then return recall@k against the exact nearest neighbours."""
    neighbours = result.toPandas().sort_values(["query_id", "rank"])
    assert neighbours["query_id"].unique().tolist() == list(query_ids)
    hits = 0
    for query_id, rows in neighbours.groupby("query_id"):
        scores = (points * points[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows["score"].tolist() == scores[rows["vec_id"]].tolist()
        assert rows.equals(
            rows.sort_values(["score", "vec_id"], ascending=[False, True])
        )
        hits += len(set(np.argsort(-scores, kind="stable")[:k]) & set(rows["vec_id"]))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells.astype(np.uint16), bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sample_embeddings_meet_recall_target(spark, sample_dir):
    rows = sorted(
        read_table_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    points = np.array([row["embedding"] for row in rows])
    result = similar_embeddings(spark, sample_dir)
    assert recall(result, points, range(0, len(rows), 20), 20) >= 0.93


def test_clustered_vectors_with_duplicate_skew_need_only_small_windows(spark, caplog):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 24)).repeat(60, axis=0) + rng.normal(
        0, 0.1, (3_600, 24)
    )
    points *= rng.uniform(0.95, 1, (3_600, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points = rng.permutation(np.vstack([points, [np.eye(24)[0]] * 1_800]))
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    config = CurveSearchConfig(sample_queries=60, block_vectors=300, block_queries=40)
    with caplog.at_level(logging.INFO, "txrisk.llm.neighbours"):
        result = nearest_neighbours(
            vectors, vectors.where("vec_id % 10 = 0"), 10, config
        )
    assert recall(result, points, range(0, len(points), 10), 10) >= 0.9
    window, vector_count = caplog.records[-1].args
    assert window < vector_count / 50


def test_unclustered_vectors_meet_recall_target_over_multiple_small_window_passes(
    spark, caplog
):
    points = np.random.default_rng(0).normal(size=(3_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        pa.table({"vec_id": range(3_000), "embedding": list(points)})
    )
    config = CurveSearchConfig(window_step=32, sample_queries=100)
    with caplog.at_level(logging.INFO, "txrisk.llm.neighbours"):
        result = nearest_neighbours(
            vectors, vectors.where("vec_id % 10 = 0"), 10, config
        )
    assert recall(result, points, range(0, len(points), 10), 10) >= 0.93
    windows = [record.args[0] for record in caplog.records]
    assert len(windows) > 1
    assert all(
        window <= 32 * pass_number
        for pass_number, window in enumerate(windows, start=1)
    )


@pytest.mark.parametrize(
    "setting", [{"recall": 0}, {"recall": 1.1}, {"window_step": 0}]
)
def test_rejects_invalid_search_config(setting):
    with pytest.raises(ValueError):
        CurveSearchConfig(**setting)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, -1.0]),
        (1, [-1e30, 0.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, -0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0], [1.0]], 4
    )
    vectors = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, [1.0, 1.0])], SCHEMA)
    )
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id > 3"))
    assert sorted(result.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1e30),
    ]


def test_returns_empty_result_without_queries_or_candidates(spark):
    single_df, empty_df = (
        spark.createDataFrame(rows, SCHEMA) for rows in ([(0, [1.0])], [])
    )
    for vectors, queries in (
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        result = nearest_neighbours(vectors, queries)
        assert result.collect() == [] and result.columns == [
            "query_id",
            "rank",
            "vec_id",
            "score",
        ]
