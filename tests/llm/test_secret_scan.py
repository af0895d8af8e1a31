"""Tests for secret scanning. All keys, tokens and passwords are fake."""

from __future__ import annotations

import hashlib
import random
import re
import string

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.secret_scan import (
    RandomnessModel,
    document_secrets,
    find_secrets,
    generate_labelled_samples,
)
from tallyhouse.sources.constants import create_literal_df
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    has_no_python_operators,
    with_clashing_columns,
    words,
)

SAMPLE_SCHEMA = "token string, is_random boolean"
SECRET_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (
        sum(span[1] == pattern_index for span in spans)
        for pattern_index in range(len(SECRET_PATTERNS))
    )
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(
        spark, [(doc_id, generate_text(doc_id, 300)) for doc_id in range(40)]
    )
    return RandomnessModel.train(
        generate_labelled_samples(corpus_df, random_strings=5000)
    )


def test_known_patterns_match_brute_force_scan(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["Token", "API_KEY", "apikey", "paſſwd", "secret'", " = ", ":", '"']
    fragments += ["abc12", "0f" * 6, "AKIA", "X9" * 8, "🎉", " ", "\n"]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(10, 150)
    ]
    rows += [
        (200, "token=token: abcdefg"),
        (201, "é🎉 token=" + "ab" * 12),
        (202, f"{'c0ffee' * 4} " * 3000),
    ]
    with_clashing_columns(documents(spark, rows), "secrets spans").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = document_secrets(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in results) == sort_rows(
        brute_force(*row[:2]) for row in rows
    )
    assert all(
        len(re.findall(r"\w+:\d+:\d+", row.spans)) == sum(row[1:4]) + row.n_random
        for row in results
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # Fake credentials.
    expected_spans = {
        "🎉 Token = 'abcdef'": "assign:2:17",
        "password=abcde": "",
        f"api_key: AKIA{'X9' * 8}": "assign:0:29,access:9:29",
        f'secret="{"0f" * 12}"': "assign:0:32,hex:8:32",
        f"{'0f' * 12}apikey=abcdef": "hex:0:25,assign:24:37",
        f"AKIA{'X9' * 8}TOKEN=abcdef": "access:0:25,assign:20:32",
    }
    documents(spark, enumerate(expected_spans)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    results = document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    pattern_spans = [
        ",".join(span for span in row.spans.split(",") if not span.startswith("random"))
        for row in results
    ]
    assert pattern_spans == list(expected_spans.values())
    assert [row.base_sha256 for row in results] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in pattern_spans
    ]


def test_span_separates_secret_value_from_match_prefix(spark, model):
    # Fake password.
    row = find_secrets(
        documents(spark, [(1, "é passwd: 'hunter22' ok")]), model
    ).first()
    parts = [
        (row.text[span.match_start : span.start], row.text[span.start : span.end])
        for span in row.secrets
    ]
    assert parts == [("passwd: '", "hunter22")]


def test_detects_unseen_random_strings_but_not_identifiers(spark, model):
    rng = random.Random(2)
    vocabulary = [word.strip(".") for word in words(generate_text("held out", 500))]
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        "0123456789ABCDEF",
    ]
    random_keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(20, 40)))
        for _ in range(200)
    ]
    naming_styles = ["_".join, "/".join]
    naming_styles += [
        lambda parts: "".join(map(str.title, parts)),
        lambda parts: "-".join([*parts, "2024"]),
    ]
    identifiers = [
        rng.choice(naming_styles)(rng.sample(vocabulary, 4)) for _ in range(200)
    ]
    docs_df = documents(
        spark,
        enumerate(f"🎉 see {token}, then go" for token in random_keys + identifiers),
    )
    results = find_secrets(docs_df, model).orderBy("doc_id").collect()
    detections = [
        [row.text[span.start : span.end] for span in row.secrets] for row in results
    ]
    assert sum(secrets == [key] for secrets, key in zip(detections, random_keys)) >= 196
    assert sum(map(bool, detections[200:])) <= 1


def test_model_learns_from_labels_and_requires_both_classes(spark):
    def train_and_score(*samples: tuple) -> list[float]:
        model = RandomnessModel.train(create_literal_df(spark, samples, SAMPLE_SCHEMA))
        return list(
            spark.range(1)
            .select(*(model.score(lit(token)) for token in ("abab", "aabb")))
            .first()
        )

    invalid_samples = [(None, True), ("é", None)]
    random_score, non_random_score = train_and_score(
        ("ab" * 200, True), ("aa" * 100 + "bb" * 100, False), *invalid_samples
    )
    assert random_score > 0 > non_random_score
    assert train_and_score(("abab", True)) == train_and_score() == [0, 0]


def test_pattern_match_is_not_also_reported_as_random(spark, model, capsys):
    secrets_df = find_secrets(
        documents(spark, [(1, "password: q8Zt3Lw0xKp7Rn2VbY5m")]), model
    )
    assert [span[:3] for span in secrets_df.first().secrets] == [
        ("assign", 10, 30)
    ] and has_no_python_operators(secrets_df, capsys)


def test_empty_input_returns_no_secrets(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_secrets(spark, str(tmp_path)).isEmpty()
