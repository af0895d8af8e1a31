from __future__ import annotations

import random
from collections import Counter

from tallyhouse.llm.quality import (
    QualityRules,
    document_quality,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    has_no_python_operators,
    with_clashing_columns,
    words,
)
from tests.samples import collect_sorted

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_counts(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    trigrams = list(zip(doc_words, doc_words[1:], doc_words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(doc_words) < 50 or 2 * n_repeat_words > len(doc_words)
    return (
        doc_id,
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "é ", "#\t", "a\n", "\n", " \n", "🎉|\r\n"]
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(10, 120)
    ]
    rows += [
        (200, generate_text(1, 49)),
        (201, generate_text(1, 50)),
        (202, f"{generate_text(2, 15)} {generate_text(3, 30)} {generate_text(2, 15)}"),
    ]
    expected = sort_rows(brute_force_counts(*row[:2]) for row in rows)
    assert (
        collect_sorted(evaluate_quality(documents(spark, rows)), *COUNT_COLUMNS)
        == expected
    )


def test_rules_remove_matching_lines_and_preserve_prose_and_blank_lines(spark):
    prose_with_symbols = (
        "It costs $5 and/or 10% more, as table 3 > table 2 shows for all the years."
    )
    valid_lines = [
        generate_text(1, 30),
        "",
        prose_with_symbols,
        "",
        generate_text(2, 60),
    ]
    navigation = ["Home | News | About us", "Shop > Shoes > Sale.", "» Read more..."]
    boilerplate = ["This site uses cookies.", "© 2020 Example. All Rights Reserved."]
    # Synthetic low-quality lines.
    punctuation = [
        "a heading without an end",
        "BUY!! NOW!! CHEAP!!",
        "win### big$$$ today***.",
    ]
    text = "\n".join(
        [*navigation, *valid_lines, valid_lines[0], *boilerplate, *punctuation]
    )
    result = evaluate_quality(
        documents(spark, [(1, text)]), QualityRules(max_lost_share=0.5)
    ).first()
    assert result.clean_text == "\n".join(valid_lines) and result.kept
    assert (
        result.n_navigation_lines,
        result.n_boilerplate_lines,
        result.n_punctuation_lines,
    ) == (3, 2, 3)


def test_boilerplate_and_navigation_rules_use_word_count_not_character_count(spark):
    # Synthetic web page lines.
    cookie_notice = " ".join(
        ["This website uses cookies for", *["personalization"] * 19, "purposes."]
    )
    prose = " ".join(["She uses cookies", *["a"] * 22, "lot."])
    navigation_label = f"Read more {'.' * 200}"
    assert (
        len(words(cookie_notice)) == 25
        and len(words(prose)) == 26
        and len(prose) < 160 < len(cookie_notice)
    )
    quality_df = evaluate_quality(
        documents(spark, [(1, cookie_notice), (2, prose), (3, navigation_label)])
    )
    metrics = collect_sorted(
        quality_df,
        "doc_id",
        "clean_text",
        "n_boilerplate_lines",
        "n_navigation_lines",
        "lost_share",
    )
    assert metrics == [(1, "", 1, 0, 1), (2, prose, 0, 0, 0), (3, "", 0, 1, 1)]


def test_filter_rejects_documents_over_loss_threshold_and_preserves_columns(spark):
    menu = " | ".join(words(generate_text("menu")))
    docs_df = documents(
        spark,
        [
            (1, f"{generate_text(1, 300)}\n{menu}"),
            (2, f"{generate_text(2, 60)}\n{menu}"),
            (3, None),
        ],
    )
    filtered_df = filter_by_quality(
        with_clashing_columns(docs_df, "kept n_words clean_text")
    )
    assert collect_sorted(filtered_df) == [
        (
            1,
            generate_text(1, 300),
            "en",
            "web",
            len(generate_text(1, 300)),
            "mine",
            "mine",
            "mine",
        )
    ]


def test_overwrites_clashing_columns_and_handles_empty_input(spark, capsys):
    quality_df = evaluate_quality(
        with_clashing_columns(documents(spark, [(1, generate_text(1))]), "kept n_words")
    )
    assert collect_sorted(quality_df, "kept", "n_words") == [
        (True, 80)
    ] and has_no_python_operators(quality_df, capsys)
    assert (
        evaluate_quality(documents(spark, [])).isEmpty()
        and filter_by_quality(documents(spark, [])).isEmpty()
    )


def test_filter_decisions_match_quality_labels(spark, data_root):
    labels_df = spark.read.parquet(str(data_root / "sf0.01/labels.parquet"))
    quality_pdf = (
        document_quality(spark, str(data_root / "sf0.01"))
        .where("n_words >= 50")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (quality_pdf.kept == (quality_pdf.quality == 1)).mean() > 0.99
