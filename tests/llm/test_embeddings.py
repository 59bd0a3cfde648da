import numpy as np
import pytest

from tests.llm.corpus import reference_components, table, with_clashing_columns
from tests.support import assert_same_rows, connect_duckdb, sorted_tuples
from wardgate.llm.binary_codes import BinaryQuantizer, bands_needed
from wardgate.llm.check_sql import NEAR_DUPLICATE_EMBEDDINGS
from wardgate.llm.embeddings import CosineSearch, near_duplicate_vectors
from wardgate.llm.queries import near_duplicate_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def clustered_rows() -> list[tuple]:
    """Generate clustered embeddings with cosine similarities above and below 0.98.

    One cluster holds a third of the rows, and some vectors are exact duplicates.
    """
    rng = np.random.default_rng(0)
    centroids = unit(rng.standard_normal((150, 48)))
    cluster_ids = np.where(np.arange(600) % 3 == 0, 0, rng.integers(150, size=600))
    vectors = centroids[cluster_ids] + rng.uniform(0.08, 0.2, (600, 1)) * unit(
        rng.standard_normal((600, 48))
    )
    vectors[550:] = vectors[rng.integers(10, size=50)]
    return [
        (n, vector.astype(np.float32).tolist(), n % 7 // 5)
        for n, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    "search", [CosineSearch(), CosineSearch(bucket_nodes=16, block_nodes=40)]
)
def test_neighbor_counts_and_components_match_brute_force(
    spark, many_partitions, search
):
    rows = clustered_rows()
    ids, vectors, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (
        (unit(vectors) @ unit(vectors).T >= 0.98)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_components(ids.tolist(), np.argwhere(adjacency).tolist())
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in ids.tolist()
    ]
    assert (
        sorted_tuples(near_duplicate_vectors(table(spark, rows, SCHEMA), search))
        == expected
    )


def test_query_matches_reference_sql(spark, medium_data, out):
    synthetic_df = table(
        spark,
        [(-1 - n, vector, label) for n, vector, label in clustered_rows()],
        SCHEMA,
    )
    spark.read.parquet(f"{medium_data}/embeddings.parquet").union(
        synthetic_df
    ).write.parquet(f"{out}/embeddings.parquet")
    expected = connect_duckdb(out).sql(NEAR_DUPLICATE_EMBEDDINGS).to_arrow_table()
    assert_same_rows(near_duplicate_embeddings(spark, out), expected)


def test_invalid_or_incompatible_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (20, [1.0], None),
        (21, [1.0], None),
    ]
    rows += [
        (22, [1.0, 0.0], 1),
        (23, [1.0, 0.0, 0.0], 1),
        (24, [-1.0, 0.0], 1),
        (25, [1.0, 0.0], 2),
    ]
    assert sorted_tuples(near_duplicate_vectors(table(spark, rows, SCHEMA))) == [
        (row[0], 0, row[0], True) for row in rows
    ]


def test_handles_duplicate_rows_null_ids_extreme_magnitudes_and_empty_input(spark):
    rows = [
        (4, [3e38, 3e38], 1),
        (4, [3e38, 3e38], 1),
        (None, [1e-44, 1e-44], 1),
        (8, [2.0], 1),
        (9, [5.0], 1),
    ]
    result_df = near_duplicate_vectors(
        with_clashing_columns(table(spark, rows, SCHEMA), "node", "vector", "kept")
    )
    assert sorted_tuples(result_df) == [
        (None, 2, 4, False),
        (4, 2, 4, True),
        (4, 2, 4, True),
        (8, 1, 8, True),
        (9, 1, 8, False),
    ]
    assert near_duplicate_vectors(table(spark, [], SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("dimensions", "cosine"), [(3, 0.98), (64, 0.98), (64, 0.3), (160, 0.98)]
)
def test_cosine_estimates_are_unbiased_and_within_error_bound(dimensions, cosine):
    pair = np.zeros((2, dimensions))
    pair[0, 0], pair[1, :2] = 1, (cosine, np.sqrt(1 - cosine**2))
    errors, bound_violations = [], 0
    for seed in range(300):
        quantizer = BinaryQuantizer(dimensions, seed)
        codes, factors = quantizer.encode(pair)
        bits = np.unpackbits(codes, axis=1)
        errors.append(
            quantizer.decode(bits, factors, 0)[0]
            @ quantizer.decode(bits, factors, 1)[1]
            - cosine
        )
        bound_violations += (
            errors[-1]
            < -quantizer.shortfall(factors[:1], factors[1:], cosine, risk=0.05)[0, 0]
        )
    assert abs(np.mean(errors)) < 4 * np.std(errors) / np.sqrt(len(errors))
    assert bound_violations <= 0.05 * len(errors)


def test_longer_bands_and_lower_false_negative_rates_need_more_bands():
    assert (
        bands_needed(0.98, 4, 1e-3)
        < bands_needed(0.98, 4, 1e-6)
        < bands_needed(0.98, 20, 1e-6)
        < 100
    )
