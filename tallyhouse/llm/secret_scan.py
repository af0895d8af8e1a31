"""Detect secrets in text using known patterns and a randomness score.

Two character-level Markov chains are trained on labelled samples, one on random strings and one
on ordinary identifiers. A long token is flagged as a secret if it is much more likely under the
first than the second. The scan is a single expression per document and requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    base64,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    initcap,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import (
    bounded_sample,
    let,
    array_literal,
    read_documents,
    read_table,
    struct_of,
    text_or_empty,
    with_struct_fields,
    extract_words,
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for detecting one kind of secret.

    Capture group `group` holds the secret and must end where the match ends. Candidates below
    `min_length` or `min_score_per_character` are dropped.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    min_score_per_character: float = -math.inf


# Password or token assignments, cloud access key ids, and long hexadecimal strings.
KNOWN_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"

_ALPHABET = string.ascii_letters + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
# A state is a character's 1-based index in the alphabet. State 0 is the start state or any other character.
_NUM_STATES = len(_ALPHABET) + 1
_SMOOTHING = 0.5
_TRAINING_TASKS = 8
# Alphabets of generated keys: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)
_BASE64 = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"


def _transitions(token: Column) -> Column:
    """Return one transition index per character, encoding its (previous state, current state) pair."""
    state_lookup = array_literal(
        (_ALPHABET.find(chr(code)) + 1 for code in range(128)), "int"
    )
    states = transform(
        split(token, ""),
        lambda char: coalesce(get(state_lookup, F.ascii(char)), lit(0)),
    )

    def encode_transitions(path: Column) -> Column:
        return transform(
            path,
            lambda state, i: coalesce(get(path, i - 1), lit(0)) * _NUM_STATES + state,
        )

    return let(states, encode_transitions)


def _log_probabilities(counts: Mapping[int, int]) -> Iterator[float]:
    """Yield the smoothed log probability of each transition, conditioned on its source state."""
    for state in range(_NUM_STATES):
        smoothed = [
            counts.get(state * _NUM_STATES + next_state, 0) + _SMOOTHING
            for next_state in range(_NUM_STATES)
        ]
        total = sum(smoothed)
        yield from (math.log(count / total) for count in smoothed)


@dataclass(frozen=True)
class RandomnessModel:
    """Per-transition log-likelihood ratios of random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Fit the model to the transition counts of `samples`, which has `token` and `is_random` columns.

        Rows with a null in either column are skipped. If either class has no samples, every token scores 0.
        """
        valid_samples = samples.filter(
            col("is_random").isNotNull() & (length("token") > 0)
        )
        transitions = valid_samples.select(
            col("is_random").cast("int"),
            explode(_transitions(col("token"))).alias("step"),
        )
        counts = transitions.groupBy("is_random", "step").count().collect()
        ordinary_counts, random_counts = (
            {
                transition: count
                for label, transition, count in counts
                if label == target
            }
            for target in (0, 1)
        )
        if not (ordinary_counts and random_counts):
            return cls((0.0,) * _NUM_STATES**2)
        pairs = zip(
            _log_probabilities(random_counts), _log_probabilities(ordinary_counts)
        )
        return cls(
            tuple(
                round(log_p_random - log_p_ordinary, 4)
                for log_p_random, log_p_ordinary in pairs
            )
        )

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio, which is positive if it looks more random than ordinary."""
        log_ratios = array_literal(self.log_ratios, "double")
        return aggregate(
            _transitions(token),
            lit(0.0),
            lambda acc, transition: acc + log_ratios[transition],
        )


def _generate_random_samples(spark: SparkSession, count: int) -> DataFrame:
    random_base64 = substring(base64(unhex(sha2(col("id").cast("string"), 256))), 1, 32)
    variants = array(
        *(
            translate(random_base64, _BASE64, (alphabet * 4)[:64])
            for alphabet in _KEY_ALPHABETS
        )
    )
    return spark.range(count).select(
        variants[col("id") % len(_KEY_ALPHABETS)].alias("token")
    )


def _build_identifier(words: Column, seed: Column) -> Column:
    """Join the words into an identifier in a naming style chosen by `seed`. Some styles include a number."""
    lower = F.lower(array_join(words, " "))
    joined = {
        separator: translate(lower, " ", separator) for separator in ("", "_", "-", "/")
    }
    pascal_case = translate(initcap(lower), " ", "")
    number = pmod(F.hash(seed), lit(100_000))
    styles = array(
        *joined.values(),
        pascal_case,
        upper(joined["_"]),
        concat_ws("_", joined["_"], number),
        concat_ws("-", number, joined["-"]),
        concat_ws("/", joined["/"], number % 100, pascal_case),
        concat(pascal_case, number % 100),
    )
    return styles[pmod(seed, size(styles))]


def generate_labelled_samples(
    documents: DataFrame, max_documents: int = 500, random_strings: int = 20_000
) -> DataFrame:
    """Generate synthetic samples for `RandomnessModel.train` when no labelled data is available.

    Random strings use the alphabets of generated keys. Ordinary identifiers are built from the
    words of at most `max_documents` documents, so the model learns the languages in the corpus.
    """
    sampled = bounded_sample(
        documents.select("doc_id", "text"), max_documents, struct("doc_id", "text")
    )
    word_groups = extract_words(
        text_or_empty(),
        r"(?<![A-Za-z0-9])[A-Za-z]+(?:[.,]? [A-Za-z]+){0,2}(?![A-Za-z0-9])",
    )
    phrases = sampled.repartition(_TRAINING_TASKS).select(
        posexplode(word_groups).alias("at", "phrase")
    )
    identifiers = phrases.select(
        _build_identifier(split("phrase", "[.,]? "), F.hash("at", "phrase")).alias(
            "token"
        )
    )
    random_samples = _generate_random_samples(documents.sparkSession, random_strings)
    return identifiers.withColumn("is_random", lit(False)).unionByName(
        random_samples.withColumn("is_random", lit(True))
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending element by element would take quadratic time."""

    def add_shifted(totals: Column, power: Column) -> Column:
        stride = F.pow(lit(2), power).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), length(F.bin(size(values))) - 1), values, add_shifted
        )

    return let(numbers.cast("array<int>"), scan)


def _score_match(match: Column, rule: SecretPattern, model: RandomnessModel) -> Column:
    """Return a struct of the full match length (`reach`) and the candidate's `length`, `score` and `is_secret` flag."""
    secret = regexp_extract(match, rule.pattern, rule.group) if rule.group else match

    def build_result(score: Column) -> Column:
        is_secret = (length(secret) >= rule.min_length) & (
            score >= rule.min_score_per_character * length(secret)
        )
        return struct_of(
            reach=length(match), length=length(secret), score=score, is_secret=is_secret
        )

    return let(model.score(secret), build_result)


def _find_secret_spans(
    text: Column, rule: SecretPattern, rank: int, model: RandomnessModel
) -> Column:
    """Find the secret spans for one pattern. End offsets are the cumulative sum of gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - match["length"]
        match_start = end - match["reach"]
        span = struct_of(
            start=start,
            rank=lit(rank),
            end=end,
            kind=lit(rule.kind),
            score=match["score"],
            match_start=match_start,
        )
        return when(match["is_secret"], span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + match["reach"])
        )
        spans = array_compact(zip_with(matches, ends, build_span))
        return when(array_contains(matches["is_secret"], True), spans).otherwise(
            array()
        )

    return let(
        transform(
            extract_words(text, rule.pattern),
            lambda match: _score_match(match, rule, model),
        ),
        locate_matches,
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Drop `random` spans that duplicate a known-pattern span, and remove the `rank` field. Expects sorted spans."""

    def should_keep(span: Column, i: Column) -> Column:
        previous_spans = (
            get(spans, i - lag) for lag in range(1, len(KNOWN_SECRET_PATTERNS) + 1)
        )
        previous_ranges = array(
            *(array(other["start"], other["end"]) for other in previous_spans)
        )
        return (span["kind"] != RANDOM_KIND) | ~array_contains(
            previous_ranges, array(span["start"], span["end"])
        )

    def select_output_fields(span: Column) -> Column:
        return struct_of(
            **{
                name: span[name]
                for name in ("kind", "start", "end", "score", "match_start")
            }
        )

    return transform(F.filter(spans, should_keep), select_output_fields)


def find_secrets(
    documents: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score_per_character: float = 0.5,
) -> DataFrame:
    """Add a `secrets` column of (kind, start, end, score, match_start) spans, sorted by start, then pattern order.

    The secret runs from `start` to `end`. The full match begins at `match_start`, which is the
    key name for an assignment and equals `start` for all other kinds.

    Offsets are 0-based code points with an exclusive end. Every match of `KNOWN_SECRET_PATTERNS` is
    reported. Other tokens of at least `min_length` characters are reported as kind `random` if their
    log-likelihood ratio (`score`) averages at least `min_score_per_character`.

    Null or empty text has no spans. Rows are scanned independently, so duplicate rows and null ids
    need no special handling. The cost is linear in text length and O(n log n) in the number of matches.
    """
    random_rule = SecretPattern(
        RANDOM_KIND,
        f"{_TOKEN_CHARACTER}{{{min_length},}}",
        0,
        min_length,
        min_score_per_character,
    )
    spans = concat(
        *(
            _find_secret_spans(text_or_empty(), rule, rank, model)
            for rank, rule in enumerate([*KNOWN_SECRET_PATTERNS, random_rule])
        )
    )
    return with_struct_fields(
        documents, struct_of(secrets=let(sort_array(spans), _deduplicate_spans))
    )


def _format_spans(spans: Column) -> Column:
    """Format the full matches as comma-separated kind:start:end entries, sorted by start, then pattern order."""
    kinds = lit([*(rule.kind for rule in KNOWN_SECRET_PATTERNS), RANDOM_KIND])

    def build_entry(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct_of(
            start=span["match_start"],
            rank=array_position(kinds, span["kind"]),
            spelled=formatted,
        )

    return array_join(sort_array(transform(spans, build_entry))["spelled"], ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its known-pattern spans, and all its spans.

    The digest and spans cover full matches, so an assignment runs from its key name to the end of its value.
    """
    model = RandomnessModel.train(
        generate_labelled_samples(read_table(spark, data_dir, "documents"))
    )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_documents(spark, data_dir), model).select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in KNOWN_SECRET_PATTERNS),
        sha2(
            _format_spans(
                F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
            ),
            256,
        ).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
        count_secrets(RANDOM_KIND),
    )
