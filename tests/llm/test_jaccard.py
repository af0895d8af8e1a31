from __future__ import annotations

import itertools
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jaccard
from tallyhouse.llm.cliques import find_cliques, count_intra_clique_links
from tallyhouse.llm.divide_skip import InvertedIndex, merge_skip
from tallyhouse.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    shingle_sets,
)
from tallyhouse.storage.scratch import Scratch
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.samples import collect_sorted

SETS = st.lists(st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=30)


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width, 0) + 1)
    } - {()}


def brute_force(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    sets = [shingles(row[1], width) for row in rows]
    components = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            link_counts.update((i, j))
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        (row[0], len(sets[i]), component_ids[i], link_counts[i])
        for i, row in enumerate(rows)
    )


def build_corpus() -> list[tuple]:
    """Build large near- and exact-duplicate clusters, a chain, a shared passage, threshold ties and edge cases."""
    rng = random.Random(1)
    base_tokens = words(generate_text("base", 100))
    chain_tokens = words(generate_text("chain", 300))

    def generate_variant(num_edits: int) -> str:
        positions = set(rng.sample(range(100), num_edits))
        return " ".join(
            f"edit{rng.randrange(3)}" if i in positions else token
            for i, token in enumerate(base_tokens)
        )

    texts = [generate_variant(rng.randint(0, 4)) for _ in range(120)] + [
        generate_text("copied")
    ] * 150
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 200, 4)]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(length, length)}"
        for length in range(1, 40)
    ]
    texts += [
        " ".join(words(generate_text("tie"))[:length])
        for length in (2, 3, 4, 8, 9, 11, 12, 14)
    ]
    texts += [
        "ONE",
        "One  TWO",
        "É",
        "é",
        generate_text("long", 29_000),
        generate_text("no id"),
    ]
    return [*zip(rng.sample(range(100, 10_000), len(texts)), texts), *edge_case_rows()]


@settings(deadline=None)
@given(SETS, st.integers(1, 10))
def test_merge_skip_finds_values_meeting_occurrence_threshold(sets, threshold):
    counts = Counter(itertools.chain.from_iterable(sets))
    expected = sorted(entry for entry in counts.items() if entry[1] >= threshold)
    assert list(merge_skip([sorted(values) for values in sets], threshold)) == expected


@settings(deadline=None)
@given(
    SETS,
    st.sets(st.integers(-5, 45), min_size=1),
    st.integers(1, 12),
    st.integers(0, 30),
    st.integers(0, 30),
)
def test_divide_skip_finds_sets_meeting_min_overlap(
    sets, query, min_overlap, start, stop
):
    start, stop = min(start, len(sets)), min(stop, len(sets))
    index = InvertedIndex([np.array(sorted(values)) for values in sets])
    expected = [
        (i, len(sets[i] & query))
        for i in range(start, stop)
        if len(sets[i] & query) >= min_overlap
    ]
    assert (
        list(zip(*index.search(np.array(sorted(query)), min_overlap, start, stop)))
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\x00\u00a0 \n\x0b", max_size=40),
        min_size=2,
        max_size=4,
    ),
    st.integers(1, 4),
)
def test_hashing_preserves_shingle_overlap(texts, width):
    hashed_sets = [
        set(hashes) for hashes in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    raw_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@pytest.mark.parametrize(
    ("width", "percent", "shard_shingles"), [(3, 90, 100_000), (5, 80, 3_000)]
)
def test_components_and_link_counts_match_brute_force(
    spark, width, percent, shard_shingles
):
    df = with_clashing_columns(
        documents(spark, build_corpus()), "key size node component_id"
    )
    result_df = jaccard_components(df, width, percent / 100, shard_shingles)
    assert collect_sorted(result_df) == brute_force(build_corpus(), width, percent)


def generate_near_duplicates(seed: str, count: int, num_edits: int) -> list[str]:
    rng = random.Random(f"{seed} {num_edits}")
    base_tokens = words(generate_text(seed, 120))
    edit_positions = (
        set(rng.sample(range(len(base_tokens)), num_edits)) for _ in range(count)
    )
    return [
        " ".join(
            f"edit{variant_id}" if i in positions else token
            for i, token in enumerate(base_tokens)
        )
        for variant_id, positions in enumerate(edit_positions)
    ]


def test_cliques_preserve_links_to_duplicates_and_less_similar_neighbours(spark):
    near_duplicates = generate_near_duplicates("crowd", 150, 1)
    extended_texts = [
        f"{text} {generate_text('appendix', 14)}" for text in near_duplicates[:60]
    ]
    texts = (
        near_duplicates
        + near_duplicates[:10]
        + extended_texts
        + generate_near_duplicates("crowd", 30, 2)
        + generate_near_duplicates("other crowd", 60, 1)
    )
    rows = list(enumerate(texts))
    assert collect_sorted(
        jaccard_components(documents(spark, rows), shard_shingles=2_000)
    ) == brute_force(rows, 5, 80)


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    route_counts = []
    original_search = jaccard._search

    def search_spy(sets, members, routes, *args):
        route_counts.append(routes.count())
        return original_search(sets, members, routes, *args)

    monkeypatch.setattr(jaccard, "_search", search_spy)
    result_df = jaccard_components(
        documents(spark, enumerate(generate_near_duplicates("crowd", 3000, 1))),
        shard_shingles=2_000,
    )
    assert set(collect_sorted(result_df, "component_id", "n_links")) == {
        (0, 2999)
    } and route_counts == [0]


def test_clique_radius_is_half_the_distance_threshold(spark):
    rows = [
        (node, size, 2, list(range(size)))
        for node, size in enumerate([100, 100, 100, 90, 89])
    ]
    sets_df = spark.createDataFrame(
        rows, "node long, size long, copies long, shingles array<long>"
    )
    with Scratch(spark) as scratch:
        cliques = find_cliques(sets_df, Fraction(4, 5), 100, scratch)
        assert collect_sorted(count_intra_clique_links(cliques)) == [
            (node, 0, 6) for node in range(4)
        ]


def test_deduplication_keeps_one_document_per_component_with_all_columns(spark):
    text = generate_text(1, 200)
    duplicate_rows = [
        (9, text),
        (None, text),
        (8, f"{text} more"),
        (4, generate_text("repeated"), "en", "books"),
    ]
    expected_rows = [(7, text.upper(), "en", "web"), *dict.fromkeys(edge_case_rows())]
    result_df = drop_near_duplicates(
        with_clashing_columns(
            documents(spark, duplicate_rows + expected_rows), "key component"
        )
    )
    assert collect_sorted(result_df.drop("n_chars")) == sort_rows(
        (*row, "mine", "mine") for row in expected_rows
    )


def test_empty_input_has_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
