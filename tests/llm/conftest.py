from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Invented rows: nulls, blanks, repeats, a clashing extra column and one very long text."""
    words = "one two three four five six seven eight nine ten".split()
    rows = [
        (None, "no id at all but a text", "en", None, "x"),
        (1, None, None, "a", "x"),
        (2, "", "en", "a", None),
        (3, " \t\n ", "en", "b", "x"),
        (4, "the same words stand here twice", "en", "a", "x"),
        (5, "the same words stand here twice", "en", None, "x"),
        (5, "the same words stand here twice", "en", None, "x"),
        (6, " ".join(words * 5_000), "en", "b", "x"),
        (7, "12345 67890 !!!", "en", "c", "x"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, Tokens string")
