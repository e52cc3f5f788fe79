"""Small frames for the text-corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """Make documents from (id, text) pairs, with an extra column named like a result's."""

    def make(rows):
        return spark.createDataFrame(
            [(i, text, "en", f"src{(i or 0) % 3}", 7) for i, text in rows],
            "doc_id long, text string, lang string, source string, size int",
        )

    return make
