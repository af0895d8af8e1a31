from __future__ import annotations

import pytest

from tallyhouse.llm import decontamination
from tallyhouse.llm.decontamination import (
    drop_contaminated_documents,
    detect_contamination,
)
from tallyhouse.sources.constants import create_literal_df
from tests.llm.samples import (
    documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words,
)
from tests.samples import collect_sorted

# Synthetic benchmark questions written for these tests.
QUESTION_TEMPLATE = "{0} buys {2} {4} of rice and {1} buys {3} {4} of it. {0} gives {5} {4} to {1}. How much rice has {6} now?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Mia", 12, 7, "kg", 3, "Mia")
SHORT_QUESTION = "Which river runs through the oldest town of the land?"
PASSAGE = generate_text("benchmark", 40)
EDGE_CASE_ITEMS = [
    (2, PASSAGE),
    (4, None),
    (5, ""),
    (6, "one two"),
    (None, generate_text("nameless")),
]
INTEREST_TEMPLATE = "Find the simple interest on ${} at {}% for {} years."
TRIANGLE_TEMPLATE = "Find the area of a triangle with sides {}, {} and {}."
SPEED_TEMPLATE = (
    "{} drives {} miles in {} hours and {} drives {} miles in {} hours. Who is faster?"
)
MEAN_TEMPLATE = "Find the mean of {}."
SLOT_DENSE_ITEMS = [
    (7, INTEREST_TEMPLATE.format(5000, 8, 3)),
    (8, TRIANGLE_TEMPLATE.format("13 cm", "14 cm", "15 cm")),
    (9, SPEED_TEMPLATE.format("Tom", 120, 2, "Mia", 90, 3)),
    (10, MEAN_TEMPLATE.format(list(range(10, 24)))),
    (11, "Add 2 kg, 3 kg, 4 kg, 5 kg."),
]
ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, SHORT_QUESTION),
    *EDGE_CASE_ITEMS,
    *SLOT_DENSE_ITEMS,
]
EDITED_PASSAGE = " ".join(
    [*words(PASSAGE)[:9], "so", *words(PASSAGE)[9:18], "x", *words(PASSAGE)[19:27]]
)

CASES = {
    "as written": (ORIGINAL_QUESTION, 1),
    "re-parameterised": (
        QUESTION_TEMPLATE.format(
            "Élise", "Omar", "4.5", "twenty", "pounds", "1,000", "Omar"
        ),
        1,
    ),
    "re-parameterised in lower case": (
        QUESTION_TEMPLATE.format("Tom", "Mia", 1, 2, "grams", 8, "Mia").lower(),
        1,
    ),
    "a name that changes midway": (
        QUESTION_TEMPLATE.format("Ann", "Bob", 4, 9, "grams", 2, "Ann"),
        None,
    ),
    "two names that become one": (
        QUESTION_TEMPLATE.format("Ann", "Ann", 4, 9, "grams", 2, "Ann"),
        None,
    ),
    "in capitals": (PASSAGE.upper(), 2),
    "in title case without stops": (PASSAGE.title().replace(".", " \n "), 2),
    "with a word put in and one changed": (EDITED_PASSAGE, 2),
    "thirteen of its words": (" ".join(words(PASSAGE)[10:23]), 2),
    "twelve of its words": (" ".join(words(PASSAGE)[10:22]), None),
    "two far apart phrases": (
        " ".join(
            [*words(PASSAGE)[:8], generate_text("between"), *words(PASSAGE)[20:28]]
        ),
        None,
    ),
    "a whole short item": (SHORT_QUESTION, 3),
    "only placeholders": ("Ann Bob 3 kg 4 kg Carl 5 6 7 Dora 8 miles", None),
    "dense in numbers": (INTEREST_TEMPLATE.format(720, 5, 4), 7),
    "dense in units": (TRIANGLE_TEMPLATE.format("5 cm", "12 cm", "13 cm"), 8),
    "dense in names and numbers": (
        SPEED_TEMPLATE.format("Ann", 200, 4, "Bob", 75, 5),
        9,
    ),
    "dense in units that part": (
        TRIANGLE_TEMPLATE.format("5 cm", "12 kg", "13 miles"),
        None,
    ),
    "a list of other numbers": (MEAN_TEMPLATE.format(list(range(50, 64))), 10),
    "a far shorter list": (MEAN_TEMPLATE.format(list(range(50, 56))), None),
    "a list without its question": (str(list(range(50, 90))), None),
    "too few plain words": ("Add 6 kg, 7 kg, 8 kg, 9 kg.", None),
    "too few plain words, as written": ("Add 2 kg, 3 kg, 4 kg, 5 kg.", 11),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_clashing_columns(
        create_literal_df(spark, ITEMS, "item_id long, text string"), "hash at"
    )


@pytest.fixture(scope="module")
def verdicts(spark, benchmark):
    rows = [
        (doc_id, f"{generate_text(doc_id)} {text} {generate_text(-doc_id - 1)}")
        for doc_id, (text, _) in enumerate(CASES.values())
    ]
    return dict(
        zip(
            CASES,
            detect_contamination(documents(spark, rows), benchmark)
            .orderBy("doc_id")
            .collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_contamination_without_false_positives(verdicts, case):
    item_id = CASES[case][1]
    assert (verdicts[case].contaminated, verdicts[case].item_id) == (
        item_id is not None,
        item_id,
    )


def test_match_metrics_distinguish_verbatim_from_reparameterised_items(verdicts):
    verbatim = verdicts["as written"]
    variant = verdicts["re-parameterised"]
    assert (
        verbatim.coverage,
        verbatim.verbatim_tokens,
        verbatim.changed_slots,
        verbatim.consistency,
    ) == (1, 25, 0, 1)
    assert (
        variant.coverage,
        variant.verbatim_tokens,
        variant.changed_slots,
        variant.consistency,
    ) == (1, 0, 11, 1)


@pytest.mark.parametrize(
    ("case", "changed_slots"),
    [
        ("dense in numbers", 3),
        ("dense in units", 3),
        ("dense in names and numbers", 6),
        ("a list of other numbers", 14),
        ("too few plain words, as written", 0),
    ],
)
def test_slot_dense_items_have_full_coverage_and_consistency(
    verdicts, case, changed_slots
):
    assert (
        verdicts[case].coverage,
        verdicts[case].changed_slots,
        verdicts[case].consistency,
    ) == (1, changed_slots, 1)


def test_drops_contaminated_rows_and_keeps_edge_cases_without_broadcast(
    spark, benchmark, monkeypatch
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", 0)
    contaminated_rows = [
        (4, PASSAGE),
        (None, PASSAGE),
        (None, PASSAGE),
        (8, generate_text("nameless")),
    ]
    contaminated_rows += [(9, f"{generate_text(9, 20_000)} {SHORT_QUESTION}")]
    contaminated_rows += [(doc_id, ORIGINAL_QUESTION) for doc_id in range(100, 400)]
    df = with_clashing_columns(
        documents(spark, edge_case_rows() + contaminated_rows),
        "key hash tokens contaminated",
    )
    assert collect_sorted(
        drop_contaminated_documents(df, benchmark).drop("n_chars")
    ) == sort_rows((*row, *["mine"] * 4) for row in edge_case_rows())


def test_empty_corpus_or_benchmark_yields_no_contamination(spark, benchmark):
    assert detect_contamination(documents(spark, []), benchmark).isEmpty()
    result_df = detect_contamination(
        documents(spark, [(1, PASSAGE)]), benchmark.limit(0)
    )
    assert collect_sorted(result_df, "contaminated", "n_items") == [(False, 0)]
