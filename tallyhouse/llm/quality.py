"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too much text.

Implemented entirely as per-row column expressions, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    let,
    read_documents,
    struct_of,
    temp_column_name,
    text_or_empty,
    with_struct_fields,
    word_count,
    extract_words,
)

# Common web page boilerplate.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use of cookies",
    "uses cookies",
)
# Common link and button labels.
NAVIGATION_LABELS = (
    "add to cart",
    "back to top",
    "click here",
    "contact us",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# The next two patterns start with a single character class so the regex engine can skip ordinary text quickly.
_NOISE_PATTERN = r"[#*$%&|<>{}^~\\!?](?:(?<![!?])|(?=[!?]))"
_MENU_SEPARATOR_PATTERN = r"[|>»›•·/](?:(?<=\|)|(?<=\s.)(?=\s))"
_SENTENCE_END_PATTERN = r"""[.!?…:;؟।]["'”’»)\]]*(?!\S)|[。！？]"""
_RULES = ("navigation", "boilerplate", "punctuation")
_POSITION_BITS = 31


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    # Maximum percentage of words covered by trigrams that occur more than once in the text.
    max_repeated_word_percent: int = 50
    # Maximum fraction of characters that line filtering may remove.
    max_lost_share: float = 0.4
    # Maximum number of symbols and repeated punctuation marks ("!!") per word in a line.
    max_noise_per_word: float = 0.4
    # A line is classified as a menu if its delimited entries average at most this many words.
    max_menu_entry_words: int = 3
    # Longer lines are exempt, since ordinary prose can mention a boilerplate phrase.
    max_boilerplate_words: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return f"(?iu:{'|'.join(map(re.escape, phrases))})" if phrases else "(?!)"


def _first_violated_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line violates, or null if it passes. Blank lines always pass."""

    # Most lines have no separators, noise or boilerplate phrases, so short-circuiting skips their word count.
    def is_menu(separator_count: Column) -> Column:
        return (separator_count > 0) & (
            word_count(line) - separator_count
            <= rules.max_menu_entry_words * (separator_count + 1)
        )

    def is_noisy(noise_count: Column) -> Column:
        return (noise_count > 0) & (
            noise_count > rules.max_noise_per_word * word_count(line)
        )

    has_boilerplate = line.rlike(
        rf"(?<!\w){_build_phrase_pattern(rules.boilerplate_phrases)}"
    )
    is_nav_label = line.rlike(
        rf"^\P{{L}}*{_build_phrase_pattern(rules.navigation_labels)}\P{{L}}*$"
    )
    return (
        when(~line.rlike(WORD_PATTERN), None)
        .when(
            let(regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)), is_menu)
            | is_nav_label,
            "navigation",
        )
        .when(
            has_boilerplate & (word_count(line) <= rules.max_boilerplate_words),
            "boilerplate",
        )
        .when(
            let(regexp_count(line, lit(_NOISE_PATTERN)), is_noisy)
            | ~line.rlike(_SENTENCE_END_PATTERN),
            "punctuation",
        )
    )


def _deduplicate_lines(lines: Column) -> Column:
    """Keep the first occurrence of each line. Blank lines get a temporary newline and index suffix so all are kept."""
    tagged = transform(
        lines,
        lambda line, pos: when(line.rlike(WORD_PATTERN), line).otherwise(
            concat_ws("\n", line, pos)
        ),
    )
    return transform(
        array_distinct(tagged), lambda line: substring_index(line, "\n", 1)
    )


def _clean_text(text: Column, rules: QualityRules) -> Column:
    def summarize(classified_lines: Column) -> Column:
        valid_lines = F.filter(classified_lines, lambda line: line["rule"].isNull())[
            "text"
        ]
        violation_counts = (
            size(
                F.filter(classified_lines["rule"], lambda violation: violation == rule)
            )
            .cast("long")
            .alias(f"n_{rule}_lines")
            for rule in _RULES
        )
        return struct(
            array_join(_deduplicate_lines(valid_lines), "\n").alias("clean_text"),
            *violation_counts,
        )

    def classify_line(line: Column) -> Column:
        return struct(
            line.alias("text"), _first_violated_rule(line, rules).alias("rule")
        )

    return let(transform(split(text, "\n"), classify_line), summarize)


def _filter_to_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return elements whose key occurs more than once. Values must sort by key first so duplicates are adjacent."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_key(value: Column, pos: Column) -> Column:
            return (key(value) == key(get(sorted_values, pos - 1))) | (
                key(value) == key(get(sorted_values, pos + 1))
            )

        return F.filter(sorted_values, has_duplicate_key)

    return let(sort_array(values), keep_duplicates)


def _repeated_word_count(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Each trigram's hash and position are packed into one long. Text is compared only where hashes match.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_trigram(_: Column, pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def build_trigram_struct(pos: Column) -> Column:
        return struct_of(text=concat_ws(" ", *get_trigram(pos)), at=pos)

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    candidates = _filter_to_duplicate_keys(
        transform(first_words, pack_trigram),
        lambda packed: shiftright(packed, _POSITION_BITS),
    )
    positions = transform(
        candidates, lambda packed: packed.bitwiseAND(2**_POSITION_BITS - 1)
    )
    duplicates = _filter_to_duplicate_keys(
        transform(positions, build_trigram_struct), lambda trigram: trigram["text"]
    )
    return size(
        array_distinct(
            flatten(
                transform(duplicates["at"], lambda pos: array(pos, pos + 1, pos + 2))
            )
        )
    )


def _compute_text_stats(text: Column) -> Column:
    def build_stats(words: Column) -> Column:
        non_blank_lines = F.filter(
            split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": _repeated_word_count(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    return let(extract_words(text), build_stats)


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `clean_text`, the pass/fail flag `kept` and the underlying quality metrics to each document.

    A line is removed if it is navigation (a menu, breadcrumb trail or button label), boilerplate
    (a short notice), badly punctuated (no sentence terminator, or too many symbols), or a duplicate
    of an earlier line. A document is rejected if too much of its text is removed (`lost_share`), or
    if its original text is too short or too repetitive (`base_failed`).

    Null or empty text has all counts set to 0 and is rejected as too short. Rows are evaluated independently,
    so duplicate rows and null IDs need no special handling. Runs in O(n log n) for a text of n words.
    """
    text = text_or_empty()
    metrics_df = with_struct_fields(
        with_struct_fields(documents, _compute_text_stats(text)),
        _clean_text(text, rules),
    )
    lost_share = coalesce(1 - try_divide(length("clean_text"), length(text)), lit(0.0))
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_word_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    is_valid = ~base_failed & (lost_share <= rules.max_lost_share)
    return metrics_df.withColumns(
        {"lost_share": lost_share, "base_failed": base_failed, "kept": is_valid}
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass `evaluate_quality`, keeping the input columns with `text` cleaned and `n_chars` updated."""
    row_col = temp_column_name("row")
    valid_df = evaluate_quality(
        documents.select("text", struct("*").alias(row_col)), rules
    ).filter("kept")
    cleaned_cols = {
        "text": col("clean_text"),
        "n_chars": length("clean_text").cast("long"),
    }
    return valid_df.select(
        *(
            cleaned_cols.get(name, col(row_col)[name]).alias(name)
            for name in documents.columns
        )
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, number of lines removed per rule, and pass/fail flag."""
    return evaluate_quality(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(f"n_{rule}_lines" for rule in _RULES),
        "lost_share",
    )
