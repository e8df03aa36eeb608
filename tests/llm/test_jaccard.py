import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.components import connected_components, local_components
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.support import (
    CLASHING_COLUMNS,
    documents,
    make_edge_case_rows,
    reference_tokenize,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows, create_df, collect_sorted


def make_shingles(text: str | None) -> frozenset:
    words = reference_tokenize(text)
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [
        {hash(shingle) for shingle in make_shingles(text)} for _, text in rows
    ]
    groups = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if not left.isdisjoint(right) and 100 * len(left & right) >= 75 * len(
            left | right
        ):
            link_counts[a], link_counts[b], merged_group = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                groups[a] | groups[b],
            )
            for member in merged_group:
                groups[member] = merged_group
    min_doc_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), *result)
        for (doc_id, _), shingles, *result in zip(
            rows, shingle_sets, min_doc_ids, link_counts
        )
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Return rows with near-duplicates around the threshold, a similarity chain, exact duplicates and shared passages."""
    rng = random.Random(1)
    base_words = generate_text(1, 110).split()
    chain_words = generate_text(2, 400).split()
    texts = [
        " ".join(
            f"edit{rng.randrange(3)}" if rng.random() < 0.02 else w for w in base_words
        )
        for _ in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 90]) for start in range(0, 300, 10)]
    texts += [
        generate_text(3, 30),
        generate_text(3, 30).upper(),
        generate_text(3, 30).replace(" ", "\n"),
        "one",
        "TWO words",
    ] * 3
    texts += [f"{generate_text(4, 60)} {generate_text(100 + i, i)}" for i in range(40)]
    # Texts with a shared prefix and unique suffixes: linked directly, only transitively, or not at all.
    for prefix_seed, suffix_length in ((4, 3), (5, 15), (6, 15)):
        suffixes = [
            " ".join(f"{prefix_seed}/{variant}/{i}" for i in range(suffix_length))
            for variant in range(3)
        ]
        texts += [f"{generate_text(prefix_seed, 60)} {suffix}" for suffix in suffixes]
    texts.append(generate_text(5, 60))
    rng.shuffle(texts)
    return [
        *enumerate(texts, 100),
        *make_edge_case_rows(),
        (None, generate_text(3, 30)),
        (41, generate_text(40, 29_000)),
    ]


@pytest.mark.parametrize("tile_rows", [4, 1024])
def test_groups_and_link_counts_match_brute_force(spark, any_corpus_size, tile_rows):
    groups_df = near_duplicate_groups(
        documents(spark, make_near_duplicate_rows()), tile_rows=tile_rows
    )
    assert_same_rows(
        groups_df.collect(), brute_force_groups(make_near_duplicate_rows())
    )


def test_similar_pairs_returns_each_pair_of_distinct_shingle_sets_once(spark):
    rows = [row for row in make_near_duplicate_rows() if row[0] is not None]
    min_id_by_shingles = {
        make_shingles(text): doc_id
        for doc_id, text in sorted(rows, key=lambda row: -row[0])
    }
    pairs = [
        (
            *sorted([min_id_by_shingles[a], min_id_by_shingles[b]]),
            len(a & b),
            len(a & b) / len(a | b),
        )
        for a, b in combinations(min_id_by_shingles, 2)
    ]
    result_df = similar_pairs(documents(spark, rows), threshold=0.6, tile_rows=7)
    assert_same_rows(result_df.collect(), [pair for pair in pairs if pair[3] >= 0.6])


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "p q r s t u"),
        (4, "p q r s t u v"),
    ]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert collect_sorted(groups_df) == [
        (1, 3, 1, 1),
        (2, 4, 1, 1),
        (3, 2, 3, 0),
        (4, 3, 4, 0),
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(1, 80)
    other_text = generate_text(2, 80)
    expected_rows = [
        (None, generate_text(3, 9)),
        (2, f"{text} more"),
        (2, other_text),
        (7, None),
        (8, ""),
    ]
    duplicate_rows = [(None, text), (5, text), (2, other_text), (9, other_text)]
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected_rows + duplicate_rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert_same_rows(
        deduplicated_df.collect(), [(*row, *CLASHING_COLUMNS) for row in expected_rows]
    )


@pytest.mark.parametrize("tile_rows", [1, 6])
def test_skipping_already_connected_sets_preserves_groups(spark, tile_rows):
    rows = [row for row in make_near_duplicate_rows() if (row[0] or 0) >= 100]
    deduplicated_df = drop_near_duplicates(documents(spark, rows), tile_rows=tile_rows)
    assert collect_sorted(deduplicated_df, "doc_id") == sorted(
        {(group_id,) for _, _, group_id, _ in brute_force_groups(rows)}
    )


def test_connected_components_on_path_and_star_graphs(spark, as_if_large):
    path_nodes = random.Random(0).sample(range(60), 60)
    edges = [*zip(path_nodes, path_nodes[1:]), *[(99, leaf) for leaf in range(70, 99)]]
    expected = [(node, 0) for node in range(1, 60)] + [
        (node, 70) for node in range(71, 100)
    ]
    assert (
        collect_sorted(
            connected_components(create_df(spark, "node long, root long", *edges))
        )
        == expected
    )
    roots = local_components(100, *np.array(edges).T)
    assert [(node, root) for node, root in enumerate(roots) if node != root] == expected


def test_job_matches_brute_force(spark, corpus_dir):
    expected = brute_force_groups(read_rows(corpus_dir, "documents", "doc_id", "text"))
    assert_same_rows(jobs.near_duplicates(spark, corpus_dir).collect(), expected)
