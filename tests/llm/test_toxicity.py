"""Tests for toxicity classification. Nonsense words stand in for offensive terms."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import toxicity
from tallyhouse.llm.toxicity import (
    CategoryClassifier,
    ToxicityChain,
    document_toxicity,
    fit_classifiers,
    extract_terms,
)
from tallyhouse.sources.constants import create_literal_df
from tests.llm.samples import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.samples import collect_sorted

CATEGORIES = ("insult", "threat", "severe")
LABEL_SCHEMA = "doc_id long, insult boolean, threat boolean, severe boolean"
TRAINING_ROWS = 600


@pytest.fixture(scope="module")
def corpus():
    """Return synthetic texts and labels. A text is severe if it contains both an insult and a threat."""
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.3
        is_threat = rng.random() < 0.3
        toxic_terms = [rng.choice(["Grubnik", "grubniks", "snorf"])] * is_insult + [
            rng.choice(["zap", "whomp"])
        ] * is_threat
        texts.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, 20),
                        *toxic_terms,
                        generate_text(-doc_id, 20),
                    ]
                ),
            )
        )
        labels.append((doc_id, is_insult, is_threat, is_insult and is_threat))
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark, corpus):
    texts, labels = corpus
    sample_sizes = []
    original_fit = toxicity._fit_in_task

    def fit_spy(sample_df, vocabularies):
        sample_sizes.append(sample_df.count())
        return original_fit(sample_df, vocabularies)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(toxicity, "_fit_in_task", fit_spy)
        train_labels_df = create_literal_df(spark, labels[:TRAINING_ROWS], LABEL_SCHEMA)
        trained_chain = ToxicityChain.train(
            documents(spark, texts), train_labels_df, CATEGORIES, max_rows=500, folds=2
        )
    assert sample_sizes == [500]
    return trained_chain


def test_reloaded_chain_classifies_held_out_texts(spark, corpus, chain, tmp_path):
    texts, labels = corpus
    chain.save(spark, str(tmp_path))
    scored_df = ToxicityChain.load(spark, str(tmp_path)).score(
        documents(spark, texts[TRAINING_ROWS:])
    )
    assert collect_sorted(scored_df, "doc_id", *CATEGORIES) == labels[TRAINING_ROWS:]


def test_downstream_classifiers_train_on_out_of_fold_probabilities(
    corpus, chain, monkeypatch
):
    texts, labels = (rows[:500] for rows in corpus)
    terms = extract_terms(pa.array(text for _, text in texts))
    fit_calls = []
    original_fit = CategoryClassifier.fit

    def fit_spy(vocabulary, terms, upstream_probs, targets):
        fit_calls.append(
            (
                original_fit(vocabulary, terms, upstream_probs, targets),
                terms,
                upstream_probs,
            )
        )
        return fit_calls[-1][0]

    monkeypatch.setattr(CategoryClassifier, "fit", fit_spy)
    sample = pa.table(
        {
            "terms": terms,
            "labels": [list(map(int, row[1:3])) for row in labels],
            "fold": [0, 1] * 250,
        }
    )
    fit_classifiers(
        sample,
        dict.fromkeys(
            [(0, None), (0, 0), (0, 1), (1, None)], terms.flatten().unique().to_pylist()
        ),
    )
    (
        (full_model, all_terms, _),
        (first_model, first_terms, _),
        (second_model, second_terms, _),
        (_, _, chain_features),
    ) = fit_calls

    def predict_probabilities(classifier: CategoryClassifier, terms) -> list[float]:
        return classifier.predict(terms, np.empty((len(terms), 0))).tolist()

    assert len(all_terms) == len(first_terms) + len(second_terms) == 500
    assert sorted(chain_features[:, 0]) == sorted(
        predict_probabilities(first_model, second_terms)
        + predict_probabilities(second_model, first_terms)
    )
    assert sorted(chain_features[:, 0]) != sorted(
        predict_probabilities(full_model, all_terms)
    )
    assert min(chain.links["severe"].weights[-3:-1]) > 1


def test_scores_edge_case_rows_and_detects_insult_in_long_text(spark, chain):
    docs_df = documents(
        spark, [*edge_case_rows(), (0, f"{generate_text(1, 30_000)} SNORF!")]
    )
    scored_rows = chain.score(
        with_clashing_columns(docs_df, "row terms features probability insult")
    ).collect()
    assert len(scored_rows) == len(edge_case_rows()) + 1 and {
        row.features for row in scored_rows
    } == {"mine"}
    assert [
        row.doc_id for row in scored_rows if row.insult or row.threat or row.severe
    ] == [0]


@pytest.mark.parametrize(
    ("labels", "probability"),
    [
        ([], 0),
        ([(4, False), (4, True), (1, True), (None, False), (2, None), (99, False)], 1),
    ],
    ids=["no labels", "one class among the usable labels"],
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, probability):
    docs_df = documents(spark, edge_case_rows())
    chain = ToxicityChain.train(
        docs_df,
        create_literal_df(spark, labels, "doc_id long, toxic boolean"),
        ["toxic"],
    )
    assert set(collect_sorted(chain.score(docs_df), "toxic_probability")) == {
        (probability,)
    }
    assert chain.score(docs_df.limit(0)).isEmpty()


def test_held_out_recall_and_false_positive_rate_meet_thresholds(
    spark, data_root, tmp_path
):
    labels_df = spark.read.parquet(str(data_root / "sf0.1/labels.parquet"))
    labels_df.where("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_root / "sf0.1/documents.parquet")
    held_out_df = labels_df.where("doc_id % 4 = 0").selectExpr(
        "doc_id", "toxic = 1 as labelled"
    )
    scored_pdf = (
        document_toxicity(spark, str(tmp_path))
        .where("doc_id % 4 = 0")
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    assert (
        scored_pdf.toxic[scored_pdf.labelled].mean() > 0.88
        and scored_pdf.toxic[~scored_pdf.labelled].mean() < 0.005
    )
