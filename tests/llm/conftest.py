from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

# Python workers import the library by this path.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])
sys.path.insert(0, str(Path(__file__).resolve().parents[2]))


@pytest.fixture(scope="session")
def documents(spark):
    """Rows made up for the tests: nulls, empty texts, repeats, a long text, a clashing column name."""
    long = " ".join(f"word{i % 977} runs{i % 13}" for i in range(30_000))
    base = " ".join(f"alpha{i} beta{i}" for i in range(40))
    rows = [(1, base, "en", "a"), (2, base, "en", "a"), (3, base + " tail", "en", "b"), (4, None, None, None), (5, "", "en", "a"), (6, " \n\t ", "en", "a"), (7, long, "en", "b"), (8, "Two words", "en", "c"), (9, "two WORDS", None, "c")]
    return spark.createDataFrame([(*row, "x", False) for row in rows], "doc_id long, text string, lang string, source string, n_words string, kept boolean")
