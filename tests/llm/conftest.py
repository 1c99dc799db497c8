"""Small corpora for the operators' tests.  All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(words)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows and keys, and columns named like results."""
    base = invented(1, 200)
    near = [*base]
    near[17] = "changed"
    rows = [
        (1, " ".join(base), "en", "a", 1),
        (2, " ".join(near), "en", "a", 1),
        (3, " ".join(base).upper() + "\n", None, "b", None),
        (4, None, "en", None, None),
        (5, "", "de", "b", 0),
        (6, " \n\t ", "de", "b", 0),
        (7, "one two", "en", "a", 1),
        (7, "one two", "en", "a", 1),
        (8, " ".join(invented(2, 30_000)), "en", "a", 1),
        (None, "a row without a key", "en", "a", 1),
        (9, "12 34 !? ½", "fr", "c", 1),
        (10, "naïve façade – <|endoftext|> déjà vu  日本語 😀", "fr", "c", 1),
        (7, "the same key with another text", "en", "a", 1),
    ]
    return spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 as n_tokens", "'x' as kept", "2 as size", "3 as node", "4 as id", "5 as whole", "6 as epoch", "7 as document")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
