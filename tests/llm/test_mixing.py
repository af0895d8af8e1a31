from __future__ import annotations

import random

import numpy as np
import pytest

from tallyhouse.llm.mixing import (
    DEFAULT_MIX_CONFIG,
    compute_capped_targets,
    mix_documents,
    plan_mix,
    source_mix,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    with_clashing_columns,
    words,
)
from tests.samples import collect_sorted


def redistribute_iteratively(
    sizes: list[int], weights: list[int], total: float
) -> list[float]:
    capped: set[int] = set()
    while True:
        remaining = total - sum(2 * sizes[i] for i in capped)
        uncapped_weight = sum(weights) - sum(weights[i] for i in capped)
        targets = [
            2 * size if i in capped else remaining * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 2 * size}
        ):
            return targets
        capped |= over_cap


@pytest.mark.parametrize("seed", range(20))
def test_capped_targets_match_iterative_redistribution(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 50, 900, 5000]) for _ in range(7)]
    weights = [3, 1, 2, 3, 1, 2, 3]
    total = 1.5 * sum(sizes)
    assert compute_capped_targets(sizes, weights, total, 2) == pytest.approx(
        redistribute_iteratively(sizes, weights, total)
    )


def test_exponentially_tilted_rates_meet_source_targets_and_preserve_language_shares(
    spark,
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "a", "b"], [3, 1, 1], k=4000)
    german_share = {"hot": 0.2, "a": 0.6, "b": 0.6}
    rows = [
        (
            doc_id,
            "w " * int(rng.lognormvariate(3, 1)),
            "de" if rng.random() < german_share[source] else "en",
            source,
        )
        for doc_id, source in enumerate(sources)
    ]
    plan = plan_mix(
        documents(spark, rows),
        {"hot": 2, "a": 1, "b": 1},
        max_copies=4,
        balance=["lang"],
    ).toPandas()
    plan = plan.assign(
        expected=plan.rate * plan["size"], taken=plan.copies * plan["size"]
    )
    by_source = plan.groupby("source").agg(
        {"target": "first", "expected": "sum", "taken": "sum"}
    )
    assert list(by_source.target / plan["size"].sum()) == pytest.approx(
        [0.25, 0.25, 0.5]
    )
    assert list(by_source.expected) == pytest.approx(list(by_source.target), rel=1e-4)
    assert list(by_source.taken) == pytest.approx(list(by_source.target), abs=10)
    by_language = plan.groupby("lang")[["size", "expected"]].sum()
    assert list(by_language.expected) == pytest.approx(
        list(by_language["size"]), rel=0.01
    )

    log_rates = np.log(plan.pivot_table("rate", "source", "lang"))
    language_tilts = log_rates.de - log_rates.en
    assert language_tilts.max() < -0.1 and np.ptp(language_tilts) < 1e-9
    assert ((plan.copies - plan.rate).abs() < 1).all()


def test_source_targets_take_precedence_over_language_shares(spark):
    rows = [
        (doc_id, "w " * 10, name, name)
        for doc_id, name in enumerate(["a", "b", "unweighted"] * 100)
    ]
    plan_df = plan_mix(
        documents(spark, rows), {"a": 1, "b": 3}, total_share=0.8, balance=["lang"]
    )
    assert collect_sorted(plan_df.groupBy("source").sum("copies")) == [
        ("a", 60),
        ("b", 180),
        ("unweighted", 0),
    ]


def test_edge_case_mix_matches_plan_across_runs_and_partitionings(spark):
    df = with_clashing_columns(
        documents(spark, edge_case_rows()), "row size tilt copies constraints"
    )
    plan = plan_mix(df, **DEFAULT_MIX_CONFIG).collect()
    expected_sizes = sort_rows((row[0], len(words(row[1]))) for row in edge_case_rows())
    assert sort_rows((row.doc_id, row["size"]) for row in plan) == expected_sizes
    assert all(0 <= row.copies <= 2 and row.tilt == "mine" for row in plan)
    mixed_df = mix_documents(df.repartition(3), **DEFAULT_MIX_CONFIG)
    assert mixed_df.columns == df.columns
    expected_rows = sort_rows(
        (row.doc_id, row.text) for row in plan for _ in range(row.copies)
    )
    assert collect_sorted(mixed_df, "doc_id", "text") == expected_rows


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["no rows", "no words"]
)
def test_corpus_without_words_yields_empty_mix(spark, rows):
    assert mix_documents(documents(spark, rows), **DEFAULT_MIX_CONFIG).isEmpty()


def test_default_mix_assigns_source_weights_in_code_point_order_with_nulls_last(
    spark, tmp_path
):
    sources = ["B", "a", "b", "～", "🎉", None]
    documents(
        spark,
        [
            (doc_id, "w " * (doc_id % 17), "en", source)
            for source in sources
            for doc_id in range(170)
        ],
    ).write.parquet(str(tmp_path / "documents.parquet"))
    source_totals_df = (
        source_mix(spark, str(tmp_path))
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    _, sizes, targets, sampled_sizes = zip(*collect_sorted(source_totals_df))
    assert targets == pytest.approx(
        redistribute_iteratively(sizes, [3, 1, 2, 3, 1, 2], 1.5 * sum(sizes))
    )
    assert sampled_sizes == pytest.approx(targets, abs=2)
