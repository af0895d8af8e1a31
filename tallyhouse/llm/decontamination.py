"""Detect benchmark items in documents, including variants with different numbers, names or units.

Both sides are normalized to templates that replace those tokens with typed placeholders, then joined
on the hashes of short template windows. The placeholder (slot) values must be substituted consistently,
which distinguishes a re-parameterised item from unrelated text with the same structure.
Documents are scanned once, and only their matching windows are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    lag,
    lit,
    lower,
    min_by,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.corpus import (
    let,
    read_documents,
    read_table,
    row_key,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    extract_words,
)
from tallyhouse.operators.skew import skew_join
from tallyhouse.storage.scratch import Scratch, materialize

# English number words.
NUMBER_WORDS = """
zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, money, speed and proportion.
UNITS = """
mm cm km millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre kilometres
inch inches foot feet yard yards mile miles
mg kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons
ml milliliters liter liters litre litres gallon gallons cup cups pint pints
second seconds minute minutes hour hours day days week weeks month months year years
$ € £ ¥ dollar dollars euro euros cent cents yen
mph kph % percent ° degree degrees celsius fahrenheit
""".split()
# English words that are capitalized at the start of a sentence but are not names.
SENTENCE_OPENERS = """
after all an and as at before but by calculate each every find for from given he her his how if in it its of on
she so suppose that the their then there these they this to we what when where which while who why with you
""".split()

# Benchmarks with more distinct windows than this (8 bytes each) fall back to a shuffle join.
MAX_BROADCAST_WINDOWS = 5_000_000

_TOKEN_PATTERN = r"[\p{L}\p{M}]+|\p{Nd}(?:[\p{Nd}.,]*\p{Nd})?|[$€£¥%°]"
_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"
# Maximum token shift, caused by insertions and deletions, for grouping matching windows into one occurrence.
_MAX_DRIFT = 4


@dataclass(frozen=True)
class ContaminationRules:
    window: int = 6
    # Occurrences with fewer non-placeholder tokens than this are judged on verbatim matches only.
    min_fixed_tokens: int = 3
    # This many verbatim tokens count as contamination, regardless of item length.
    min_verbatim_tokens: int = 13
    # Otherwise, both template coverage and slot substitution consistency must meet these thresholds.
    min_coverage: float = 0.8
    min_consistency: float = 0.9


def _templates(text: Column) -> Column:
    """Build a struct of the lowercased `tokens`, their `template`, and a `caseless` template with names unmasked.

    Names are detected by capitalization. The caseless template still matches when the casing has changed.
    """

    def mask_number_or_unit(token: Column) -> Column:
        is_number = token.isin(NUMBER_WORDS) | (
            ~F.ascii(token).between(97, 591) & token.rlike(r"^\p{Nd}")
        )
        return when(is_number, _NUMBER).when(token.isin(UNITS), _UNIT).otherwise(token)

    def mask_name(raw_token: Column, token: Column) -> Column:
        is_name = (
            (raw_token != token)
            & ~token.isin(_NUMBER, _UNIT, *SENTENCE_OPENERS)
            & raw_token.rlike(r"^\p{Lu}\p{Ll}")
        )
        return when(is_name, _NAME).otherwise(token)

    def build_templates(raw_tokens: Column) -> Column:
        def mask_tokens(tokens: Column) -> Column:
            def build_struct(caseless: Column) -> Column:
                template = zip_with(raw_tokens, caseless, mask_name)
                return struct(
                    tokens.alias("tokens"),
                    template.alias("template"),
                    caseless.alias("caseless"),
                )

            return let(transform(tokens, mask_number_or_unit), build_struct)

        return let(transform(raw_tokens, lambda token: lower(token)), mask_tokens)

    return let(extract_words(text, _TOKEN_PATTERN), build_templates)


def _extract_token_windows(texts: DataFrame, key: str, width: int) -> DataFrame:
    """Return each sliding window of both templates with its `hash`, offset (`at`), `tokens`, `shape` and text length."""
    tokenized = (
        with_struct_fields(texts, _templates(text_or_empty()))
        .drop("text")
        .filter(size("tokens") >= width)
    )
    window_starts = tokenized.withColumn(
        "at", explode(sequence(lit(0), size("tokens") - width))
    )

    def slice_window(column_name: str) -> list[Column]:
        return [col(column_name)[col("at") + offset] for offset in range(width)]

    hashes = array(
        xxhash64(*slice_window("template")), xxhash64(*slice_window("caseless"))
    )
    return window_starts.select("*", posexplode(hashes).alias("view", "hash")).select(
        *(key, "hash", "at"),
        array(*slice_window("tokens")).alias("tokens"),
        when(col("view") == 0, array(*slice_window("template")))
        .otherwise(array(*slice_window("caseless")))
        .alias("shape"),
        size("tokens").alias("length"),
    )


def _align_tokens(matches: DataFrame) -> DataFrame:
    """Align item tokens with document tokens (`became`), returning one row per item token and `occurrence`.

    A run of placeholders, such as a list of numbers, can match at several nearby shifts. Each token
    is therefore aligned at the shift with the most matching tokens, with ties broken by smallest shift.
    """
    shift_window = Window.partitionBy("key", "item_id").orderBy("shift")
    start_flag = when(
        col("shift") - lag("shift").over(shift_window) <= _MAX_DRIFT, 0
    ).otherwise(1)
    with_shifts = matches.withColumn("shift", col("at") - col("item_at")).withColumn(
        "begins", start_flag
    )
    is_verbatim = col("tokens") == col("item_tokens")
    with_occurrences = with_shifts.withColumns(
        {"occurrence": F.sum("begins").over(shift_window), "verbatim": is_verbatim}
    )

    offset = col("offset")
    occurrence_keys = ("key", "item_id", "item_length", "occurrence")
    slot = when(col("shape")[offset].isin(_NUMBER, _UNIT, _NAME), col("shape")[offset])
    candidate_pairs = (
        with_occurrences.select("*", posexplode("tokens").alias("offset", "became"))
        .groupBy(
            *(*occurrence_keys, "shift", "became"),
            (col("item_at") + offset).alias("place"),
            col("item_tokens")[offset].alias("was"),
        )
        .agg(
            F.max(slot).alias("slot"),
            F.max(slot.isNull()).alias("fixed"),
            F.max("verbatim").alias("verbatim"),
        )
        .withColumn(
            "support", count("*").over(Window.partitionBy(*occurrence_keys, "shift"))
        )
    )
    pair = struct(
        (col("place") + col("shift")).alias("at"), "slot", "fixed", "was", "became"
    )
    best_pair = min_by(pair, struct(-col("support"), "shift")).alias("pair")
    aligned = candidate_pairs.groupBy(*occurrence_keys, "place").agg(
        best_pair, F.max("verbatim").alias("verbatim")
    )
    return aligned.select(*occurrence_keys, "place", "pair.*", "verbatim")


def _score_occurrences(aligned: DataFrame, rules: ContaminationRules) -> DataFrame:
    """Score each occurrence and keep those that count as contamination under `rules`.

    Each collected group is bounded: it has at most one row per token of a single benchmark item.
    """
    token_rows = collect_list(
        struct("place", "at", "slot", "fixed", "was", "became", "verbatim")
    ).alias("rows")
    occurrences = aligned.groupBy("key", "item_id", "item_length", "occurrence").agg(
        token_rows
    )

    def count_distinct(tokens: Column, *fields: str) -> Column:
        values = transform(
            tokens, lambda token: concat_ws(" ", *(token[field] for field in fields))
        )
        return size(array_distinct(values))

    def filter_slots(*slot_types: str) -> Column:
        return F.filter("rows", lambda token: token["slot"].isin(*slot_types))

    def count_conflicts(slots: Column, field: str) -> Column:
        return count_distinct(slots, "was", "became") - count_distinct(slots, field)

    # Each value must always map to the same replacement, and distinct names must stay distinct. Two
    # numbers in an item may be equal by coincidence, so number conflicts get half the weight.
    conflicts = count_conflicts(filter_slots(_NAME, _UNIT), "was") + count_conflicts(
        filter_slots(_NAME), "became"
    )
    conflicts += count_conflicts(filter_slots(_NUMBER), "was") / 2
    slots = filter_slots(_NUMBER, _UNIT, _NAME)
    scored = occurrences.select(
        *("key", "item_id", "item_length"),
        # Count each document token at most once, so a short list can't cover a longer one in the item.
        (count_distinct(col("rows"), "at") / col("item_length")).alias("coverage"),
        size(F.filter("rows", lambda token: token["fixed"])).alias("fixed_tokens"),
        count_distinct(
            F.filter("rows", lambda token: token["verbatim"]), "place"
        ).alias("verbatim_tokens"),
        count_distinct(
            F.filter(slots, lambda token: token["was"] != token["became"]), "place"
        ).alias("changed_slots"),
        greatest(
            1 - conflicts / greatest(count_distinct(slots, "was"), lit(1)), lit(0.0)
        ).alias("consistency"),
    )
    is_template_match = (col("coverage") >= rules.min_coverage) & (
        col("consistency") >= rules.min_consistency
    )
    is_near_verbatim = col("verbatim_tokens") / col("item_length") >= rules.min_coverage
    is_distinctive = is_near_verbatim | (col("fixed_tokens") >= rules.min_fixed_tokens)
    return scored.filter(
        (is_template_match & is_distinctive)
        | (col("verbatim_tokens") >= rules.min_verbatim_tokens)
    )


def _match_benchmark_items(
    documents: DataFrame, benchmark: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return each contaminated document's `key`, `n_items` and the metrics of its highest-coverage match (`best`)."""
    with Scratch(documents.sparkSession) as scratch:
        item_windows = _extract_token_windows(
            benchmark.select("item_id", "text"), "item_id", rules.window
        ).distinct()
        rename_map = {name: f"item_{name}" for name in ("at", "tokens", "length")}
        item_windows = scratch.materialize(item_windows.withColumnsRenamed(rename_map))
        item_hashes = item_windows.select("hash")
        if item_hashes.count() <= MAX_BROADCAST_WINDOWS:
            item_hashes = broadcast(item_hashes)

        doc_windows = _extract_token_windows(
            documents.select(row_key().alias("key"), "text"), "key", rules.window
        )
        matched_windows = scratch.materialize(
            doc_windows.drop("shape", "length")
            .join(item_hashes, "hash", "left_semi")
            .distinct()
        )
        matches = skew_join(matched_windows, item_windows, ["hash"], spread_by="key")
        occurrences = _score_occurrences(_align_tokens(matches), rules)
        best_match = F.max(
            struct(
                "coverage", "verbatim_tokens", "consistency", "changed_slots", "item_id"
            )
        ).alias("best")
        best_per_item = occurrences.groupBy("key", "item_id").agg(best_match)
        return materialize(
            best_per_item.groupBy("key").agg(
                count("*").alias("n_items"), F.max("best").alias("best")
            )
        )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Annotate each document with a `contaminated` flag, its matched item count and evidence for its best match.

    `benchmark` must have `item_id` and `text`. The evidence columns are `item_id`, `coverage` (the
    fraction of the item's template matched), `verbatim_tokens`, `changed_slots` and `consistency`.
    They are all null for clean documents. Ties between items are broken by highest ID.

    Matching ignores case, punctuation and whitespace. Documents and items that are null or shorter
    than one window never match. Duplicate items count once, and all items with a null ID count as one.
    """
    key_col = temp_column_name("key")
    match_col = temp_column_name("leak")
    matches = _match_benchmark_items(documents, benchmark, rules).select(
        col("key").alias(key_col), struct("n_items", "best").alias(match_col)
    )
    evidence_fields = (
        "item_id",
        "coverage",
        "verbatim_tokens",
        "changed_slots",
        "consistency",
    )
    new_columns = {
        "contaminated": col(match_col).isNotNull(),
        "n_items": coalesce(col(match_col)["n_items"], lit(0)),
        **{name: col(match_col)["best"][name] for name in evidence_fields},
    }
    return (
        documents.withColumn(key_col, row_key())
        .join(matches, key_col, "left")
        .withColumns(new_columns)
        .drop(key_col, match_col)
    )


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Drop the documents that `detect_contamination` would flag and return the rest unchanged."""
    key_col = temp_column_name("key")
    contaminated_keys = _match_benchmark_items(documents, benchmark, rules).select(
        col("key").alias(key_col)
    )
    return (
        documents.withColumn(key_col, row_key())
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: whether it holds a benchmark item, as written or re-parameterised, and the evidence."""
    documents = read_documents(spark, data_dir).select("doc_id", "text")
    return detect_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).drop("text")
