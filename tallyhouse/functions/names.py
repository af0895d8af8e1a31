"""Name normalization for comparisons that ignore case, whitespace and Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim


def normalize_name(name: Column | str) -> Column:
    """Normalize a name to lowercase NFC, collapsing and trimming whitespace.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF. Apply it to distinct
    names rather than to every order.
    """

    @pandas_udf("string")
    def to_nfc_lowercase(names: pd.Series) -> pd.Series:
        return names.map(
            lambda text: unicodedata.normalize("NFC", text).lower(), na_action="ignore"
        )

    return trim(regexp_replace(to_nfc_lowercase(name), r"[ \t\r\n]+", " "))
