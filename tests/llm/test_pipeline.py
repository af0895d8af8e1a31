from __future__ import annotations

import pytest

import corpus_pipeline
from tallyhouse.sources.constants import create_literal_df
from tallyhouse.storage import materialize
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.samples import collect_sorted

BENCHMARK_ITEM = generate_text("benchmark", 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = create_literal_df(
        spark, [(1, BENCHMARK_ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_transforms_corpus_and_preserves_input_columns(spark, data_dir):
    valid_rows = [
        (
            doc_id,
            generate_text(doc_id, 60 + doc_id % 50),
            "en",
            ("books", "news", "web")[doc_id % 3],
        )
        for doc_id in range(100, 250)
    ]
    low_quality_row = (10, " | ".join(generate_text(10).split()))
    contaminated_row = (11, f"{generate_text(11)} {BENCHMARK_ITEM}")
    duplicate_after_cleaning = (
        300,
        f"Home | News | {' | '.join(generate_text(1, 20).split())}\n{valid_rows[0][1]}",
    )
    docs_df = documents(
        spark,
        [
            *valid_rows,
            low_quality_row,
            contaminated_row,
            duplicate_after_cleaning,
            *edge_case_rows(),
        ],
    )
    stage_dfs = [with_clashing_columns(docs_df, "kept key row size copies")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    ids = [{doc_id for (doc_id,) in collect_sorted(df, "doc_id")} for df in stage_dfs]
    assert ids[0] - ids[1] == {1, 2, 3, 6, 7, 10, -(2**63), 2**63 - 1}
    assert (ids[1] - ids[2], ids[2] - ids[3]) == ({300}, {11})
    words_before_mix, words_after_mix = (
        sum(len(text.split()) for (text,) in collect_sorted(df, "text"))
        for df in stage_dfs[3:5]
    )
    assert (
        ids[4] <= ids[3] and words_before_mix < words_after_mix <= 2 * words_before_mix
    )
    assert collect_sorted(stage_dfs[5], *stage_dfs[4].columns) == collect_sorted(
        stage_dfs[4]
    )
    assert collect_sorted(stage_dfs[5].select("shard").distinct()) == [
        (shard,) for shard in range(8)
    ]


def test_empty_corpus_produces_empty_output(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
