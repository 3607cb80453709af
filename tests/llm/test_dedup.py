"""Tests for near-duplicate detection, checked against a brute-force reference."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from countinghouse.llm.dedup import buckets, groups
from countinghouse.llm.dedup.groups import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_groups,
)
from countinghouse.llm.dedup.hamming import HammingIndex
from countinghouse.llm.dedup.shingles import (
    compute_parity_bitmaps,
    compute_shingle_sets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    collect_sorted,
    ascii_lower,
    prose,
    words_of,
)


def shingles_of(text):
    words = words_of(ascii_lower(text))
    return (
        {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_duplicate_groups(texts, similarity):
    shingle_sets, component_ids = [shingles_of(text) for text in texts], list(
        range(len(texts))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= Fraction(str(similarity)) * len(left | right):
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (i, len(shingle_sets[i]), label, i == label)
        for i, label in enumerate(component_ids)
    ]


def make_adversarial_corpus():
    """Build groups with many borderline matches, a transitive chain and boilerplate-heavy texts."""
    texts = [
        replace_random_words(prose(n % 3, 150), n % 7, n) for n in range(90)
    ] + EDGE_CASE_TEXTS * 2
    chain_words = prose(9, 900).split()
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 600, 14)]
    texts += [f"{prose(10, 100)} {prose(100 + n, 2 + n)}" for n in range(40)]
    Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("similarity, block_rows", [(0.8, 1_000), (0.85, 3)])
def test_duplicate_groups_match_brute_force(spark, monkeypatch, similarity, block_rows):
    monkeypatch.setattr(buckets, "BLOCK_ROWS", block_rows)
    texts = make_adversarial_corpus()
    groups_df = find_duplicate_groups(
        documents(spark, texts), SimilarityConfig(similarity)
    )
    assert collect_sorted(groups_df) == brute_force_duplicate_groups(texts, similarity)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(24)]
    prefix = prose(1, 150_000)
    texts = [" ".join(words), " ".join(words[:21]), " ".join(words[4:])]
    texts += [f"{prefix} {prose(2, 60_000)}", f"{prefix} {prose(3, 60_000)}"]
    groups_df = find_duplicate_groups(
        documents(spark, [*texts, texts[-1] + " more"]), SimilarityConfig(0.85)
    )
    assert [row.component_id for row in collect_sorted(groups_df)] == [0, 0, 2, 3, 4, 4]


def test_candidate_pair_count_is_linear_for_large_duplicate_group(spark, monkeypatch):
    original_confirmed = groups._confirmed
    pair_counts = []

    def confirmed_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirmed(pairs_df, *args)

    monkeypatch.setattr(groups, "_confirmed", confirmed_spy)
    texts = [
        replace_random_words(prose(0, 200), 1 + n % 8, n) for n in range(3_000)
    ] + [prose(0, 200)] * 500
    rows = collect_sorted(find_duplicate_groups(documents(spark, texts)))
    base_shingles = shingles_of(texts[-1])
    for row, shingles in zip(rows, map(shingles_of, texts)):
        if len(shingles & base_shingles) >= 0.8 * len(shingles | base_shingles):
            assert row.component_id == 0
    assert sum(pair_counts) < 3 * len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    text_a, text_b = prose(1), prose(2)
    rows = [
        (5, text_a),
        (3, text_a.upper().replace("É", "é")),
        (7, text_b),
        (7, text_b),
        (None, text_b),
    ]
    ids, texts = zip(*rows, (None, None), (8, ""), (9, ""))
    docs_df = documents(spark, texts, ids).withColumns(
        {"kept": lit("mine"), "count": lit(0)}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [(r.doc_id, r.kept) for r in collect_sorted(deduplicated_df)] == [
        (doc_id, "mine") for doc_id in (3, 7, 8, 9, None, None)
    ]


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_hamming_radius_share_a_key(chunk_errors):
    index = HammingIndex(n_symbols=14, radius=5, chunk_errors=chunk_errors)
    error_positions = np.array(list(combinations(range(14), 5)))
    signatures = np.zeros((len(error_positions) + 2, 14), np.uint8)
    np.put_along_axis(signatures[2:], error_positions, 255, axis=1)
    signatures[1] = 7
    base_keys, distant_keys, *neighbor_keys = index.keys(signatures)
    assert (
        all((keys == base_keys).any() for keys in neighbor_keys)
        and not (distant_keys == base_keys).any()
    )


def test_signature_distances_follow_binomial_distribution():
    rng = np.random.default_rng(0)
    index = SimilarityConfig().index
    unions = rng.integers(1 << 63, size=(2_000, 100), dtype=np.uint64)
    left_sigs = index.signatures(list(unions[:, :90]))
    right_sigs = index.signatures(list(unions[:, 10:]))
    distances = (left_sigs != right_sigs).sum(axis=1)
    assert distances.mean() == pytest.approx(128 * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(128 * 0.2 * 0.8, rel=0.1)
    assert index.are_close(left_sigs, right_sigs).all()


def test_parity_distance_is_lower_bound_on_symmetric_difference():
    shingle_sets = compute_shingle_sets(
        pa.array(
            [replace_random_words(prose(0, 900), n, n) for n in range(0, 300, 30)]
        ),
        5,
    )
    for (set_a, bitmap_a), (set_b, bitmap_b) in combinations(
        zip(shingle_sets, compute_parity_bitmaps(shingle_sets)), 2
    ):
        assert (
            0
            < np.unpackbits(bitmap_a ^ bitmap_b).sum()
            <= len(np.setxor1d(set_a, set_b))
        )


@pytest.mark.parametrize(
    "settings", [{"similarity": 0}, {"similarity": 0.01}, {"shingle_words": 0}]
)
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings).index
