"""Resample sources to target mixture weights using entropy balancing (Hainmueller, 2012).

Entropy balancing finds the document sampling rates that satisfy the token constraints while minimizing
per-token relative entropy to the original corpus. The solution is an exponential tilt: a document's rate is
exp(sum of its constraints' Lagrange multipliers), capped at the maximum number of copies. Newton's method
solves the convex dual for the multipliers, with Spark aggregating the objective, gradient and Hessian.

Document text is scanned twice and never shuffled. All intermediate steps use a narrow four-column projection.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    broadcast,
    col,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    read_documents,
    row_key,
    unpack_row,
    text_or_empty,
    word_count,
)
from tallyhouse.llm.solvers import conjugate_gradients
from tallyhouse.storage.scratch import Scratch, materialize

# A mapping from source to weight, or a callable that builds one from the sorted list of all source names.
Weights = (
    Mapping[str | None, float]
    | Callable[[Sequence[str | None]], Mapping[str | None, float]]
)

# The solver stores one Hessian entry per pair of constraints that share a document. Inputs with more pairs are rejected.
MAX_CONSTRAINT_PAIRS = 500_000
_MAX_EVALUATIONS = 200
_TOLERANCE = 1e-5
# Balance constraints are soft: they relax by this fraction of the target per unit of multiplier. Source constraints are hard.
_SOFTNESS = 0.05
# A multiplier of this magnitude pins a source at zero or maximum copies, regardless of the other multipliers.
_SATURATED = 100.0
_PRIORITY_STEPS = 1024


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_copies: int
) -> list[float]:
    """Allocate `budget` by weight, capping each target at `max_copies` times its size and redistributing the excess."""
    targets = [0.0] * len(sizes)
    remaining_weight = sum(weights)
    weighted_indices = (idx for idx, weight in enumerate(weights) if weight > 0)
    for idx in sorted(weighted_indices, key=lambda idx: sizes[idx] / weights[idx]):
        targets[idx] = min(
            budget * weights[idx] / remaining_weight, float(max_copies * sizes[idx])
        )
        budget -= targets[idx]
        remaining_weight -= weights[idx]
    return targets


def _exact_sum(value: Column) -> Column:
    """Sum as decimals so the result is order-independent and solver iterations are reproducible."""
    return F.sum(value.cast("decimal(38,10)")).cast("double")


def _with_log_rate(
    df: DataFrame, num_margins: int, constraint_ids: np.ndarray, multipliers: np.ndarray
) -> DataFrame:
    """Add `tilt`, the uncapped log sampling rate: the sum of the multipliers for a row's `constraints` (one per margin)."""
    lookup_df = broadcast(
        df.sparkSession.createDataFrame(
            pa.table({"id": constraint_ids, "multiplier": multipliers})
        )
    )
    df = df.withColumn("tilt", lit(0.0))
    for margin in range(num_margins):
        df = df.withColumn("id", col("constraints")[margin]).join(lookup_df, "id")
        df = df.withColumn("tilt", col("tilt") + col("multiplier")).drop(
            "id", "multiplier"
        )
    return df


def _sampling_rate(max_copies: int) -> Column:
    return least(exp("tilt"), lit(float(max_copies)))


def _constraint_pairs(cells_df: DataFrame) -> DataFrame:
    return cells_df.withColumn("first", explode("constraints")).withColumn(
        "second", explode("constraints")
    )


@dataclass(frozen=True)
class _DualProblem:
    """Entropy balancing dual problem over `cells`, the token counts for each distinct combination of constraints."""

    cells: DataFrame
    margins: int
    max_copies: int
    # One entry per constraint, sorted by constraint ID.
    constraints: np.ndarray
    targets: np.ndarray
    softness: np.ndarray

    def _evaluate(
        self, multipliers: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the objective, gradient and Newton step from a single aggregation over the cells."""
        rate = _sampling_rate(self.max_copies)
        excess_tilt = greatest(col("tilt") - math.log(self.max_copies), lit(0.0))
        expected_tokens = col("tokens") * rate
        pair_sums = (
            _constraint_pairs(
                _with_log_rate(self.cells, self.margins, self.constraints, multipliers)
            )
            .groupBy("first", "second")
            .agg(
                _exact_sum(expected_tokens * (1 + excess_tilt)).alias("integral"),
                _exact_sum(expected_tokens).alias("taken"),
                _exact_sum(when(excess_tilt == 0, expected_tokens).otherwise(0)).alias(
                    "slope"
                ),
            )
        )
        pair_sums = pair_sums.toArrow().to_pandas().sort_values(["first", "second"])
        row_idx, col_idx = (
            np.searchsorted(self.constraints, pair_sums[name])
            for name in ("first", "second")
        )
        diagonal = pair_sums[row_idx == col_idx]
        hessian_values = pair_sums["slope"].to_numpy()

        penalty = self.softness * self.targets
        objective = diagonal["integral"].sum() / self.margins - multipliers @ (
            self.targets - penalty * multipliers / 2
        )
        gradient = diagonal["taken"].to_numpy() - self.targets + penalty * multipliers
        # The gradient magnitude term limits the step size where capped rates flatten the dual, and vanishes at convergence.
        damping = penalty + np.abs(gradient) + 1e-9 * (1 + self.targets)

        def hessian_matvec(vector: np.ndarray) -> np.ndarray:
            return (
                np.bincount(row_idx, hessian_values * vector[col_idx], len(vector))
                + damping * vector
            )

        return (
            objective,
            gradient,
            conjugate_gradients(
                hessian_matvec, diagonal["slope"].to_numpy() + damping, -gradient
            ),
        )

    def solve(self, multipliers: np.ndarray) -> np.ndarray:
        """Run Newton's method from the initial multipliers, halving any step that fails to reduce the objective."""
        objective, gradient, step = self._evaluate(multipliers)
        for _ in range(_MAX_EVALUATIONS):
            if np.all(np.abs(gradient) <= _TOLERANCE * (1 + self.targets)):
                return multipliers
            trial = self._evaluate(multipliers + step)
            if trial[0] <= objective + 1e-12 * self.targets.sum():
                multipliers, (objective, gradient, step) = multipliers + step, trial
            else:
                step = step / 2
        raise RuntimeError("entropy balancing did not converge")


def _build_constraint_table(
    cells_df: DataFrame, weights: Weights, total_share: float, max_copies: int
) -> pd.DataFrame:
    """Return one row per constraint `id` with its token count, `target` and initial multiplier (`start`)."""
    if (
        _constraint_pairs(cells_df).select("first", "second").distinct().count()
        > MAX_CONSTRAINT_PAIRS
    ):
        raise ValueError(
            "the sources and balanced columns have too many values; group the rare ones"
        )
    table = (
        cells_df.select(
            "source", "tokens", posexplode("constraints").alias("margin", "id")
        )
        .groupBy("id", (col("margin") == 0).alias("is_source"))
        .agg(F.min("source").alias("source"), F.sum("tokens").alias("tokens"))
    )
    table = table.toArrow().to_pandas().sort_values("id", ignore_index=True)
    sources = table[table["is_source"]].sort_values("source", na_position="last")
    names = [None if pd.isna(name) else name for name in sources["source"]]
    source_weights = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in source_weights.values()):
        raise ValueError("weights must not be negative")

    sizes = sources["tokens"].tolist()
    targets = compute_capped_targets(
        sizes,
        [source_weights.get(name, 0) for name in names],
        total_share * sum(sizes),
        max_copies,
    )
    table["target"] = table["tokens"] * (sum(targets) / max(sum(sizes), 1))
    table["start"] = 0.0
    table.loc[sources.index, "target"] = targets
    table.loc[sources.index, "start"] = [
        (
            -_SATURATED
            if target == 0
            else _SATURATED if target >= max_copies * size else math.log(target / size)
        )
        for size, target in zip(sizes, targets)
    ]
    return table


def _with_rounding_keys(df: DataFrame, max_copies: int) -> DataFrame:
    """Add the sampling `rate`, plus the size `band` and random `priority` that determine whether it is rounded up.

    The priority (Rosén's Pareto order sampling) is in the lower half of its range with probability frac(rate).
    """
    df = df.withColumn("rate", _sampling_rate(max_copies)).withColumn(
        "fraction", col("rate") - floor("rate")
    )
    reject_weight = col("draw") * (1 - col("fraction"))
    accept_weight = col("fraction") * (1 - col("draw"))
    priority = when(
        col("fraction") > 1e-9,
        floor(_PRIORITY_STEPS * reject_weight / (reject_weight + accept_weight)),
    )
    keys = {
        "source_id": col("constraints")[0],
        "band": length(F.bin("size")),
        "priority": priority,
    }
    return df.withColumns(keys)


def _compute_priority_cutoffs(steps: pd.DataFrame) -> pd.DataFrame:
    """Compute the priority cutoff for each size band, below which documents get an extra copy.

    Each band matches its token quota as closely as possible. The rounding error carries over to the next
    band of shorter documents, so a source's total error is at most the length of one short document.
    """
    cutoffs, quota = [], 0.0
    for band, group in steps.sort_values(
        ["band", "priority"], ascending=[False, True]
    ).groupby("band", sort=False):
        quota += group["owed"].sum()
        cumulative_tokens = np.concatenate([[0], group["tokens"].cumsum()])
        num_selected = np.abs(cumulative_tokens - quota).argmin()
        quota -= cumulative_tokens[num_selected]
        cutoffs.append(
            (
                group["source_id"].iloc[0],
                band,
                group["priority"].iloc[num_selected - 1] + 1 if num_selected else 0,
            )
        )
    return pd.DataFrame(cutoffs, columns=["source_id", "band", "cut"])


def _cuts(keyed_df: DataFrame) -> DataFrame:
    """Compute priority cutoffs per source. Groups have at most `_PRIORITY_STEPS` rows per band at any corpus size."""
    steps = keyed_df.where(col("priority").isNotNull()).groupBy(
        "source_id", "band", "priority"
    )
    steps = steps.agg(
        F.sum("size").alias("tokens"),
        _exact_sum(col("size") * col("fraction")).alias("owed"),
    )
    return steps.groupBy("source_id").applyInPandas(
        _compute_priority_cutoffs, "source_id long, band int, cut long"
    )


def _build_mix_plan(
    documents: DataFrame,
    weights: Weights,
    total_share: float,
    max_copies: int,
    balance: Sequence[str],
    seed: int,
) -> DataFrame:
    """Return the columns that `plan_mix` adds, with the original document packed into a `row` struct."""
    if max_copies < 1 or total_share < 0:
        raise ValueError(
            "max_copies must be 1 or more, and total_share must not be negative"
        )
    spark = documents.sparkSession
    margin_cols = ["source", *balance]
    annotated_df = documents.select(
        struct("*").alias("row"),
        col("source").cast("string"),
        array(
            *(xxhash64(lit(idx), name) for idx, name in enumerate(margin_cols))
        ).alias("constraints"),
        word_count(text_or_empty()).alias("size"),
        (shiftrightunsigned(xxhash64(lit(seed), row_key()), 11) / 2.0**53).alias(
            "draw"
        ),
    )
    with Scratch(spark) as scratch:
        metadata_df = scratch.materialize(annotated_df.drop("row"))
        cells_df = scratch.materialize(
            metadata_df.groupBy("source", "constraints").agg(
                F.sum("size").alias("tokens")
            )
        )
        table = _build_constraint_table(cells_df, weights, total_share, max_copies)
        constraint_ids = table["id"].to_numpy()
        softness = np.where(table["is_source"], 0.0, _SOFTNESS)
        dual = _DualProblem(
            cells_df,
            len(margin_cols),
            max_copies,
            constraint_ids,
            table["target"].to_numpy(),
            softness,
        )
        multipliers = dual.solve(table["start"].to_numpy())

        def with_sampling_columns(df: DataFrame) -> DataFrame:
            return _with_rounding_keys(
                _with_log_rate(df, len(margin_cols), constraint_ids, multipliers),
                max_copies,
            )

        cutoffs_df = materialize(_cuts(with_sampling_columns(metadata_df)))

    sources = pa.table(
        {
            "source_id": constraint_ids,
            "source_size": table["tokens"],
            "target": table["target"],
        }
    )
    plan_df = with_sampling_columns(annotated_df).join(
        broadcast(spark.createDataFrame(sources)), "source_id"
    )
    plan_df = plan_df.join(broadcast(cutoffs_df), ["source_id", "band"], "left")
    copies = (floor("rate") + when(col("priority") < col("cut"), 1).otherwise(0)).cast(
        "int"
    )
    return plan_df.select(
        "row", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    balance: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` in words, sampling `rate` and `copies`, plus its source's `source_size` and `target`.

    A budget of `total_share` times the corpus word count is allocated across `source` values by `weights`,
    capped at `max_copies` times each source's word count. For each column in `balance` (e.g. language),
    the distribution of words across its values is preserved as far as the source targets allow.

    Null is treated as a regular value in `source` and the balance columns. Sources with no weight or
    no words get zero copies. Null or empty text has size 0 and gets floor(rate) copies. Identical rows
    get the same number of copies, and results are deterministic for a given `seed`.
    """
    plan_df = _build_mix_plan(
        documents, weights, total_share, max_copies, balance, seed
    )
    return unpack_row(
        plan_df, {name: col(name) for name in plan_df.drop("row").columns}
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_copies: int = 2,
    balance: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Resample documents according to `plan_mix`, emitting each one `copies` times with its original columns."""
    plan_df = _build_mix_plan(
        documents, weights, total_share, max_copies, balance, seed
    )
    return plan_df.select(inline(array_repeat("row", col("copies"))))


def cycling_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
    """Assign the weights 3, 1, 2 to sources in round-robin order."""
    return {source: (3, 1, 2)[idx % 3] for idx, source in enumerate(sources)}


# Upsample to 1.5x the corpus word count, with at most two copies per document, preserving the language distribution.
DEFAULT_MIX_CONFIG = {
    "weights": cycling_weights,
    "total_share": 1.5,
    "max_copies": 2,
    "balance": ("lang",),
}


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, source size, source target and sampled word count under the default mix."""
    plan_df = plan_mix(read_documents(spark, data_dir), **DEFAULT_MIX_CONFIG)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )
