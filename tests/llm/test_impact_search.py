from importlib.resources import files

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import create_df, with_conflicting_columns
from threadlens.llm import impact_search
from threadlens.llm.impact_search import build_index, quantise, search_index
from threadlens.llm.queries import nearest_embeddings

SCHEMA = "vec_id long, vector array<long>"


def brute_force_search(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        dot_products = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        top_k_ids = sorted(
            dot_products.keys() - {query_id}, key=lambda i: (-dot_products[i], i)
        )[:k]
        rows += [
            (query_id, rank, i, dot_products[i]) for rank, i in enumerate(top_k_ids, 1)
        ]
    return rows


def collect_search_results(index, queries_df, k, **options):
    return sorted(map(tuple, search_index(index, queries_df, k, **options).collect()))


@pytest.mark.parametrize(("spread", "dimensions"), [(30, 24), (0.6, 4), (1e8, 3)])
def test_results_match_brute_force(spark, spread, dimensions):
    matrix = (
        np.random.default_rng(1)
        .normal(0, spread, (900, dimensions))
        .round()
        .astype(int)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), -100))
    vectors_df = with_conflicting_columns(
        create_df(spark, SCHEMA, vectors.items()), "part score rank tile"
    )
    actual = collect_search_results(
        build_index(vectors_df, 300),
        vectors_df.filter("vec_id % 10 = 0"),
        5,
        block_queries=25,
    )
    assert actual == brute_force_search(vectors, range(-100, 800, 10), 5)


def test_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid_vectors = {1: [3, -4, 5], 2: [-1], 3: [], 4: [0, 0, 0, 9]}
    invalid_rows = [
        (5, None),
        (6, [1, None]),
        (7, [2**40]),
        (None, [1]),
        (2, [-1]),
        (2, [-7]),
    ]
    vectors_df = create_df(spark, SCHEMA, [*valid_vectors.items(), *invalid_rows])
    assert collect_search_results(
        build_index(vectors_df, 3), vectors_df, 5
    ) == brute_force_search(valid_vectors, valid_vectors, 5)


def test_empty_tables(spark):
    empty_df = create_df(spark, SCHEMA, [])
    single_row_df = create_df(spark, SCHEMA, [(1, [1])])
    assert (
        collect_search_results(build_index(empty_df), single_row_df, 5)
        == collect_search_results(build_index(single_row_df), empty_df, 5)
        == []
    )
    assert collect_search_results(build_index(single_row_df), single_row_df, 5) == []


def test_early_termination_skips_lowest_impact_postings():
    matrix = np.random.default_rng(2).normal(0, 30, (3_000, 16)).astype(int)
    group = pa.table(
        {"part": [0] * 3_000, "vec_id": range(3_000), "vector": matrix.tolist()}
    )
    shard_row = impact_search._build_index_shard(group)
    shard = {
        name: np.array(column.values)
        for name, column in shard_row.items()
        if name != "part"
    }
    impacts = np.abs(shard["impacts"])
    assert (np.diff(impacts) <= 0).all()
    # Set the lowest-impact postings out of range so that reading one raises an IndexError.
    shard["postings"][np.repeat(impacts == impacts[-1], shard["segment_sizes"])] = 10**6
    expected = brute_force_search(dict(enumerate(matrix.tolist())), range(20), 5)
    top_k = impact_search._search_shard(shard, np.arange(20), matrix[:20], 5)
    assert top_k["vec_id"].tolist() == [row[2] for row in expected]


def test_quantise(spark):
    vectors = [
        [0.5, -0.001, 0.999],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
    ]
    quantised_df = create_df(spark, "x array<float>", zip(vectors)).select(
        quantise(col("x"), 256)
    )
    assert [row[0] for row in quantised_df.collect()] == [
        [128, -1, 255],
        [],
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'")
        sql = (files("threadlens.llm") / "sql/nearest_embeddings.sql").read_text()
        expected = conn.execute(sql).fetchall()
    assert sorted(map(tuple, nearest_embeddings(spark, data_dir).collect())) == sorted(
        expected
    )
