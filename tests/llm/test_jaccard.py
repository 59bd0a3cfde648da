import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    reference_components,
    table,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_same_rows, connect_duckdb, sorted_tuples
from wardgate.llm import jaccard
from wardgate.llm.check_sql import NEAR_DUPLICATE_DOCUMENTS
from wardgate.llm.jaccard import (
    JaccardConfig,
    drop_near_duplicates,
    near_duplicate_clusters,
    similar_pairs,
)
from wardgate.llm.queries import near_duplicate_documents


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[n : n + shingle_size])
        for n in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def brute_force_links(
    shingle_sets: dict[int, frozenset], threshold_percent: int
) -> dict[tuple[int, int], float]:
    return {
        (left_id, right_id): len(a & b) / len(a | b)
        for (left_id, a), (right_id, b) in combinations(shingle_sets.items(), 2)
        if a and b and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def overlapping_texts() -> list[str | None]:
    """Generate texts with varying degrees of shingle overlap.

    Includes clusters near the similarity threshold, a chain of sliding windows, texts with a shared passage,
    and texts drawn from a two-letter vocabulary.
    """
    rng = random.Random(0)
    texts = [
        apply_random_edits(generate_text(n % 4, 40 + 30 * (n % 4)), n, n % 7)
        for n in range(160)
    ]
    chain_words = generate_text("chain", 200).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 140, 4)]
    texts += [
        f"{generate_text('shared', 60)} {generate_text(n, n % 14)}"
        for n in range(100, 140)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(100)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        texts[3].replace(" ", "\t\n"),
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [JaccardConfig(), JaccardConfig(percent=55, shingle_words=3)]
)
def test_clusters_match_brute_force(spark, many_partitions, setting, similarity):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    texts = overlapping_texts()
    shingle_sets = {
        n: shingle_set(text, similarity.shingle_words) for n, text in enumerate(texts)
    }
    component_ids = reference_components(
        shingle_sets, brute_force_links(shingle_sets, similarity.percent)
    )
    clusters_df = near_duplicate_clusters(documents(spark, texts), similarity)
    assert sorted_tuples(clusters_df) == [
        (n, len(shingles), component_ids[n]) for n, shingles in shingle_sets.items()
    ]


@pytest.mark.parametrize("tile_groups", [jaccard.TILE_GROUPS, 3])
def test_similar_pairs_match_brute_force(spark, monkeypatch, tile_groups):
    monkeypatch.setattr(jaccard, "TILE_GROUPS", tile_groups)
    shingle_sets = [shingle_set(text, 5) for text in overlapping_texts()]
    representatives = [
        shingle_sets.index(shingles) if shingles else n
        for n, shingles in enumerate(shingle_sets)
    ]
    expected = brute_force_links(
        {n: shingle_sets[n] for n in sorted(set(representatives))}, 80
    )
    pairs_df, membership_df = similar_pairs(documents(spark, overlapping_texts()))
    assert sorted_tuples(pairs_df) == [
        (*pair, similarity) for pair, similarity in expected.items()
    ]
    assert sorted_tuples(membership_df) == list(enumerate(representatives))
    assert 0.8 in expected.values()


def test_corpus_clusters_match_reference_sql(spark, medium_data):
    expected = (
        connect_duckdb(medium_data).sql(NEAR_DUPLICATE_DOCUMENTS).to_arrow_table()
    )
    assert_same_rows(near_duplicate_documents(spark, medium_data), expected)


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verified = jaccard._verified

    def count_and_verify(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verified(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    texts = [
        f"{apply_random_edits(generate_text(0, 200), n, 2)} page{n}"
        for n in range(1500)
    ]
    assert {
        row.component_id
        for row in near_duplicate_clusters(documents(spark, texts)).collect()
    } == {0}
    assert sum(candidate_counts) < 20 * len(texts)


def test_groups_sharing_a_hot_shingle_are_split_across_tiles(spark, monkeypatch):
    tile_sizes = []
    posting_counts = []
    original_tiled = jaccard._tiled

    def tile_and_measure(postings):
        join_sides = original_tiled(postings)
        posting_counts.extend(
            size for _, size in sorted_tuples(postings.groupBy("shingle").count())
        )
        tile_sizes.extend(
            size
            for side in join_sides
            for *_, size in sorted_tuples(side.groupBy("shingle", "tile").count())
        )
        return join_sides

    monkeypatch.setattr(jaccard, "TILE_GROUPS", 10)
    monkeypatch.setattr(jaccard, "_tiled", tile_and_measure)
    texts = [
        f"{generate_text('template', 1000)} {generate_text(n, n)}"
        for n in range(1, 101)
    ]
    pairs_df, _ = similar_pairs(documents(spark, texts))
    assert pairs_df.count() == 100 * 99 // 2
    assert max(posting_counts) == 100 and max(tile_sizes) <= 25


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    expected_rows = [
        (2, text + " more", "a"),
        (5, other_text, None),
        (None, generate_text(2, 9), "c"),
        (7, None, "d"),
        (8, None, "d"),
    ]
    duplicate_rows = [
        expected_rows[0],
        expected_rows[3],
        (None, text, "b"),
        (5, text, "b"),
    ]
    clashing_columns = "set_key", "class", "keeper"
    docs = with_clashing_columns(
        table(spark, duplicate_rows + expected_rows), *clashing_columns
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        with_clashing_columns(table(spark, expected_rows), *clashing_columns),
    )


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_clusters(table(spark, [])).isEmpty()
