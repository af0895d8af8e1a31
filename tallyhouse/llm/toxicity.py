"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression whose features are the terms of a text and the predicted
probabilities of the preceding categories. Training uses out-of-fold probabilities, so later
classifiers (the links of the chain) learn how reliable they are on unseen text.

Sampling, term counting and feature selection are distributed. A single task then fits the classifiers
on the bounded sample, using only the selected terms. Scoring takes one pass and needs no shuffle.
"""

from __future__ import annotations

import dataclasses
import functools
import json
import math
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    forall,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.concurrency import run_concurrently
from tallyhouse.llm.arrow_text import (
    TokenizedTexts,
    distinct,
    hash_spans,
    is_letter_or_digit,
    is_space,
    make_text_udf,
    get_utf8_buffers,
)
from tallyhouse.llm.corpus import bounded_sample, read_documents, read_table, unpack_row
from tallyhouse.llm.solvers import conjugate_gradients
from tallyhouse.operators.keyed import first_per_key
from tallyhouse.storage.folders import Folder
from tallyhouse.storage.scratch import Scratch

_TERMS_TYPE = pa.list_(pa.int64())
_STEM_BYTES = (4, 6, 8)
# Term hashes are even. Setting this bit gives a separate feature: the term occurs more than once in the text.
_REPEAT_MARKER = 1
# Terms in fewer rows are unlikely to be significant, so they are excluded from the multiple-testing correction.
_MIN_TESTABLE_ROWS = 5
# The ridge penalty, in units of one row's loss.
_L2_PENALTY = 0.1
_MAX_NEWTON_STEPS = 50
_BLOCK_ROWS = 256


def extract_terms(texts: pa.Array) -> pa.ListArray:
    """Return the hashes of each text's words, stems and symbol sequences, including duplicates."""
    data, offsets = get_utf8_buffers(pc.utf8_lower(texts))
    word_mask = is_letter_or_digit(data)
    words = TokenizedTexts.split(data, offsets, word_mask)
    symbols = TokenizedTexts.split(
        data,
        offsets,
        ~(word_mask | is_space(data) | (data == ord(".")) | (data == ord(","))),
    )
    stem_starts = [
        words.starts[words.ends - words.starts > length] for length in _STEM_BYTES
    ]
    stems = (
        ~hash_spans(data, starts, starts + length)
        for starts, length in zip(stem_starts, _STEM_BYTES)
    )
    starts = np.concatenate([words.starts, *stem_starts, symbols.starts])
    sort_indices = np.argsort(starts, kind="stable")
    hashes = (
        np.concatenate([words.hashes, *stems, symbols.hashes])[sort_indices].view(
            np.int64
        )
        & ~_REPEAT_MARKER
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts[sort_indices], offsets), hashes
    )


def _add_repeat_markers(terms: pa.ListArray) -> pa.ListArray:
    """Deduplicate each text's terms and add a marker for each repeated term, since repeats are less likely to be noise."""

    def mark_repeats(row_terms: np.ndarray) -> np.ndarray:
        row_terms = np.sort(row_terms)
        row_terms[1:] |= row_terms[1:] == row_terms[:-1]
        return distinct(row_terms)

    return pa.array(
        map(mark_repeats, terms.to_numpy(zero_copy_only=False)), _TERMS_TYPE
    )


def _filter_to_vocabulary(
    terms: pa.ListArray, vocabulary: Iterable[int]
) -> pa.ListArray:
    in_vocabulary = pc.is_in(terms.values, pa.array(vocabulary, pa.int64()))
    offsets = np.append(0, np.cumsum(in_vocabulary))[terms.offsets]
    return pa.ListArray.from_arrays(offsets, terms.values.filter(in_vocabulary))


class _FeatureMatrix:
    """A sparse matrix with one row per text: term indicators, preceding categories' probabilities and an intercept.

    Terms are stored in row blocks so that the intermediate arrays of a matrix-vector product fit in the CPU cache.
    """

    def __init__(
        self, vocabulary: Sequence[int], terms: pa.ListArray, previous_probs: np.ndarray
    ):
        self._width, self._blocks = len(vocabulary), []
        self._dense = np.column_stack([previous_probs, np.ones(len(terms))])
        vocabulary_array = pa.array(vocabulary, terms.type.value_type)
        for block_start in range(0, len(terms), _BLOCK_ROWS):
            block = terms.slice(block_start, _BLOCK_ROWS)
            columns = pc.index_in(block.flatten(), vocabulary_array)
            row_indices = (
                pc.list_parent_indices(block).filter(columns.is_valid()).to_numpy()
            )
            rows, starts, lengths = np.unique(
                block_start + row_indices, return_index=True, return_counts=True
            )
            columns = (
                columns.drop_null().to_numpy().astype(np.min_scalar_type(self._width))
            )
            self._blocks.append((rows, starts, lengths, columns))

    def times(self, weights: np.ndarray) -> np.ndarray:
        product = self._dense @ weights[self._width :]
        for rows, starts, _, columns in self._blocks:
            product[rows] += np.add.reduceat(weights.take(columns), starts)
        return product

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        term_sums = np.zeros(self._width)
        for rows, _, lengths, columns in self._blocks:
            term_sums += np.bincount(
                columns, np.repeat(row_values[rows], lengths), self._width
            )
        return np.append(term_sums, row_values @ self._dense)


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _newton_step(
    features: _FeatureMatrix, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    predicted = _probability(features.times(weights))
    gradient = features.transposed_times(predicted - labels) + _L2_PENALTY * weights
    curvature = predicted * (1 - predicted)

    def hessian_vector_product(vector: np.ndarray) -> np.ndarray:
        return (
            features.transposed_times(curvature * features.times(vector))
            + _L2_PENALTY * vector
        )

    return conjugate_gradients(
        hessian_vector_product,
        features.transposed_times(curvature) + _L2_PENALTY,
        -gradient,
        accuracy=0.03,
    )


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category: a weight per vocabulary term, one per preceding category, and an intercept."""

    vocabulary: list[int]
    weights: list[float]

    @classmethod
    def constant(cls, num_previous_links: int, label: bool) -> CategoryClassifier:
        return cls([], [0.0] * num_previous_links + [math.inf if label else -math.inf])

    @classmethod
    def fit(
        cls,
        vocabulary: list[int],
        terms: pa.ListArray,
        previous_probs: np.ndarray,
        labels: np.ndarray,
    ) -> CategoryClassifier:
        """Fit with Newton's method. With only one class, always predict that class; with no rows, predict 0."""
        if labels.all() or not labels.any():
            return cls.constant(previous_probs.shape[1], labels.any())
        features = _FeatureMatrix(vocabulary, terms, previous_probs)

        def loss(weights: np.ndarray) -> float:
            return (
                np.logaddexp(0, (1 - 2 * labels) * features.times(weights)).sum()
                + _L2_PENALTY * weights @ weights / 2
            )

        weights = np.zeros(len(vocabulary) + previous_probs.shape[1] + 1)
        for _ in range(_MAX_NEWTON_STEPS):
            step = _newton_step(features, labels, weights)
            previous_loss = loss(weights)
            while (new_loss := loss(weights + step)) > previous_loss:
                step /= 2
            weights += step
            if previous_loss - new_loss < 1e-4 * previous_loss:
                break
        return cls(vocabulary, weights.tolist())

    def predict(self, terms: pa.ListArray, previous_probs: np.ndarray) -> np.ndarray:
        return _probability(
            _FeatureMatrix(self.vocabulary, terms, previous_probs).times(
                np.array(self.weights)
            )
        )


def _predict_chain(
    links: Sequence[CategoryClassifier], texts: pa.Array
) -> pa.ListArray:
    vocabulary = {term & ~_REPEAT_MARKER for link in links for term in link.vocabulary}
    terms = _add_repeat_markers(_filter_to_vocabulary(extract_terms(texts), vocabulary))
    probabilities = np.empty((len(texts), 0))
    for link in links:
        probabilities = np.column_stack(
            [probabilities, link.predict(terms, probabilities)]
        )
    return pa.array(probabilities.tolist())


def _build_training_sample(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    flags = (F.max((col(name).cast("int") != 0).cast("int")) for name in categories)
    doc_labels = (
        labels.where(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(array(*flags).alias("labels"))
    )
    complete_labels = doc_labels.where(forall("labels", lambda flag: flag.isNotNull()))
    sampled_labels = bounded_sample(complete_labels, max_rows, col("doc_id"))
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    terms = make_text_udf(
        lambda batch: _add_repeat_markers(extract_terms(batch)), _TERMS_TYPE
    )("text").alias("terms")
    return first_per_key(texts, ["doc_id"], [xxhash64("text")]).select(
        "doc_id", "labels", terms
    )


def _term_counts(sample: DataFrame, links: int) -> DataFrame:
    """Count rows and each category's positive labels by term and fold. The null term holds the fold's totals."""
    positives = (F.sum(col("labels")[link]) for link in range(links))
    occurrences = sample.select(
        "fold", "labels", explode(array_append("terms", lit(None))).alias("term")
    )
    return occurrences.groupBy("term", "fold").agg(
        F.count("*").alias("rows"), array(*positives).alias("positives")
    )


def _select_significant_terms(
    counts: DataFrame, max_terms: int, link: int, held_out: int | None
) -> list[int]:
    """Select terms associated with the label by a G-test with multiple-testing correction, excluding fold `held_out`."""
    totals = counts.where(~col("fold").eqNullSafe(held_out)).groupBy("term")
    totals = totals.agg(
        F.sum("rows").alias("rows"), F.sum(col("positives")[link]).alias("positives")
    )
    testable_count = count_if(col("rows") >= _MIN_TESTABLE_ROWS)
    num_tests, num_rows, num_positives = totals.agg(
        testable_count, F.max("rows"), F.max("positives")
    ).first()

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0)
            for count in (successes, trials - successes)
        )

    split_log_likelihood = log_likelihood(col("positives"), col("rows"))
    split_log_likelihood += log_likelihood(
        lit(num_positives) - col("positives"), lit(num_rows) - col("rows")
    )
    gain = split_log_likelihood - log_likelihood(lit(num_positives), lit(num_rows))
    significant_terms = totals.where(gain > math.log(num_tests + 1)).orderBy(
        gain.desc(), "term"
    )
    return [row["term"] for row in significant_terms.limit(max_terms).collect()]


def _index_terms(sample: DataFrame, vocabulary: Sequence[int]) -> DataFrame:
    """Drop out-of-vocabulary terms and encode the rest as vocabulary indices, which are much smaller than hashes."""
    vocabulary_array = pa.array(vocabulary, pa.int64())
    indices_type = pa.list_(pa.int16() if len(vocabulary) < 2**15 else pa.int32())

    def encode_terms(terms: pa.Array) -> pa.Array:
        known_terms = _filter_to_vocabulary(terms, vocabulary)
        return pa.ListArray.from_arrays(
            known_terms.offsets, pc.index_in(known_terms.values, vocabulary_array)
        ).cast(indices_type)

    return sample.withColumn(
        "terms", arrow_udf(encode_terms, from_arrow_type(indices_type))("terms")
    )


def fit_classifiers(
    sample: pa.Table, vocabularies: Mapping[tuple[int, int | None], list[int]]
) -> list[CategoryClassifier]:
    """Fit the chain on rows of `terms`, `labels` and `fold`, given a vocabulary per (link index, held-out fold)."""
    terms = sample["terms"].combine_chunks()
    fold_ids = sample["fold"].to_numpy()
    labels = pc.list_flatten(sample["labels"]).to_numpy().reshape(len(sample), -1)
    out_of_fold_probs = np.zeros(labels.shape)
    links = []
    for (link, fold), vocabulary in vocabularies.items():
        train_mask = fold_ids != fold
        classifier = CategoryClassifier.fit(
            vocabulary,
            terms.filter(train_mask),
            out_of_fold_probs[train_mask, :link],
            labels[train_mask, link],
        )
        if fold is None:
            links.append(classifier)
        else:
            out_of_fold_probs[~train_mask, link] = classifier.predict(
                terms.filter(~train_mask), out_of_fold_probs[~train_mask, :link]
            )
    return links


def _fit_in_task(
    sample: DataFrame, vocabularies: Mapping[tuple[int, int | None], list[int]]
) -> list[CategoryClassifier]:
    terms = sorted(set().union(*vocabularies.values()))
    indexed_vocabularies = {
        fit_key: [bisect_left(terms, term) for term in vocabulary]
        for fit_key, vocabulary in vocabularies.items()
    }

    def fit(rows: pa.Table) -> pa.Table:
        return pa.table(
            {
                "weights": [
                    link.weights
                    for link in fit_classifiers(
                        rows.sort_by("doc_id"), indexed_vocabularies
                    )
                ]
            }
        )

    weights_df = (
        _index_terms(sample, terms).groupBy().applyInArrow(fit, "weights array<double>")
    )
    return [
        CategoryClassifier(vocabularies[link, None], row["weights"])
        for link, row in enumerate(weights_df.collect())
    ]


@dataclass(frozen=True)
class ToxicityChain:
    # The classifier for each category, in chain order.
    links: dict[str, CategoryClassifier]

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_rows: int = 30_000,
        folds: int = 3,
        max_terms: int = 2000,
    ) -> ToxicityChain:
        """Fit one classifier per category, with up to `max_terms` terms, on a sample of up to `max_rows` labelled documents.

        `labels` has `doc_id` and a 0/1 or boolean column per category. Multiple label rows for a
        document are combined with a logical OR. Documents with a null id, or with no value for some
        category, are dropped. Texts are deduplicated by id.
        """
        if folds < 2 or not categories:
            raise ValueError("need two or more folds, and a category")
        # The last classifier's output is never used as a feature, so it needs no out-of-fold predictions.
        last_link = len(categories) - 1
        fit_keys = [
            (link, fold) for link in range(last_link) for fold in (None, *range(folds))
        ] + [(last_link, None)]
        with Scratch(documents.sparkSession) as scratch:
            sample = _build_training_sample(documents, labels, categories, max_rows)
            sample = scratch.materialize(
                sample.withColumn("fold", pmod(F.hash("doc_id"), lit(folds)))
            )
            counts = scratch.materialize(_term_counts(sample, len(categories)))
            selection_jobs = (
                functools.partial(
                    _select_significant_terms, counts, max_terms, *fit_key
                )
                for fit_key in fit_keys
            )
            links = _fit_in_task(
                sample,
                dict(
                    zip(
                        fit_keys,
                        run_concurrently(documents.sparkSession, *selection_jobs),
                    )
                ),
            )
        return cls(
            dict(
                zip(
                    categories,
                    links
                    or [
                        CategoryClassifier.constant(link, False)
                        for link in range(len(categories))
                    ],
                )
            )
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `<category>_probability` for each category, and a `<category>` flag that is true above `threshold`.

        Null or empty text is scored as having no vocabulary terms. Term counts are capped at two, regardless
        of text length. Rows are scored independently, so duplicate rows and null ids need no special handling.
        """
        predict = functools.partial(_predict_chain, list(self.links.values()))
        probabilities = make_text_udf(predict, pa.list_(pa.float64()))("text")
        scored = documents.select(
            struct("*").alias("row"), probabilities.alias("probabilities")
        )
        score_columns = {}
        for index, category in enumerate(self.links):
            probability = col("probabilities")[index]
            score_columns |= {
                category: probability > threshold,
                f"{category}_probability": probability,
            }
        return unpack_row(scored, score_columns)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the chain to a new folder."""
        Folder(spark, path).create_once(
            "chain.json", json.dumps(dataclasses.asdict(self))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityChain:
        model_data = json.loads(Folder(spark, path).read_text("chain.json"))
        return cls(
            {
                category: CategoryClassifier(**link)
                for category, link in model_data["links"].items()
            }
        )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxic flag and its toxicity and spam probabilities. Low quality is used as the spam label."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", (col("quality") == 0).alias("spam"), "toxic"
    )
    chain = ToxicityChain.train(
        read_table(spark, data_dir, "documents"), labels, ["spam", "toxic"]
    )
    scored = chain.score(read_documents(spark, data_dir))
    return scored.select("doc_id", "toxic", "toxic_probability", "spam_probability")
