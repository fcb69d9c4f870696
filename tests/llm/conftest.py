"""Documents that every text operator must handle; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, score string, doc string"

ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "One two three.", "one two three four five six seven eight nine ten",
    "tab\tand\x0bvertical\x0cfeed\rreturn", "é 漢字 😀 naïve", "12 34 56", "--- *** ###",
    "same line of words here\nsame line of words here\n\nother line", "word " * 30_000, "x" * 200_000, " " * 50_000 + "end",
    "Licensed under the Apache License, Version 2.0. MIT License; mit-license CC BY 4.0",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, repeated rows, null ids, and extra columns whose names the operators use too."""
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", 7, "a", "b", "c") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[6], rows[6], (None, "one two three", None, None, None, None, None, None),
             (None, None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)
