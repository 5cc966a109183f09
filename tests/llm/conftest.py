"""Documents with odd rows, built for the tests."""

from __future__ import annotations

import pytest

ODD_TEXTS = [None, "", " \n\t ", "One.", "***", "word " * 3000, "x" * 5000, "Zwei Wörter\n\nÜber die Straße 😀 'll"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, blank, very long and repeated texts; null ids aside, every column holds nulls; extra columns."""
    rows = [(i, t, None if i % 3 == 0 else f"src{i % 2}", None if i % 2 else "en", "x", 1) for i, t in enumerate(ODD_TEXTS * 2)]
    rows += rows[3:5]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size string, n long")
