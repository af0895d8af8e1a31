"""Sample documents for tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.sources.constants import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba ko ri tu men sol va dre ni lo ash pe qui zo fa ler".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: object, num_words: int = 80) -> str:
    """Generate deterministic text with ten words per sentence and three sentences per line."""
    rng = random.Random(str(seed))
    tokens = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    separators = (
        ".\n" if i % 30 == 0 else ". " if i % 10 == 0 else " "
        for i in range(1, num_words + 1)
    )
    return (
        "".join(
            token + separator for token, separator in zip(tokens, separators)
        ).rstrip(". \n")
        + "."
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, optionally followed by language and source."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    return create_literal_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in padded_rows],
        DOCUMENT_SCHEMA,
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, empty and long texts, special characters, and duplicate IDs and rows."""
    return [
        (1, None, None, None),
        (2, "", "en", "web"),
        (3, " \t\n\r\x0b\x0c", "en", ""),
        (None, generate_text("no id"), "de", "web"),
        (None, generate_text("no id either"), None, "books"),
        (4, generate_text("repeated"), "en", "books"),
        (4, generate_text("repeated"), "en", "books"),
        (4, generate_text("same id"), "en", None),
        (5, generate_text("long", 30_000), "en", "web"),
        (6, "x" * 200_000, "en", "web"),
        (7, "Ünï 🎉 a\u00a0b \u2003 c\x00d\u3000\n\n一二三。 İ ß\r\né  ", "fr", "Web"),
        (-(2**63), "one", "en", "web"),
        (2**63 - 1, "one two", "en", "web"),
    ]


def with_clashing_columns(df: DataFrame, column_names: str) -> DataFrame:
    return df.withColumns(dict.fromkeys(column_names.split(), lit("mine")))


def has_no_python_operators(df: DataFrame, capsys) -> bool:
    capsys.readouterr()
    df.explain()
    return not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted`, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
