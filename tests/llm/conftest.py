import os

import pytest


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_rows(spark):
    """Invented documents with nulls, empty and long texts, ties, repeated rows and extra
    columns whose names clash with result or internal names."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    texts = [
        (1, "The quick brown fox jumps over the lazy dog while ten more words follow here."),
        (2, "the QUICK brown fox jumps over the lazy dog while ten more words follow here."),
        (3, None), (4, ""), (5, "   \n\t \n"), (6, long), (7, long + " tail"), (8, "12345 67"),
        (9, "A shared line of text\nand one of its own, number nine\n\nA SHARED line of text  "),
        (10, "  a shared line of text\nshort\nshort"), (11, "short"), (11, "short"),
        (None, "a shared line of text\nno id here"), (12, "é à ü ñ▁▁ x  y\x00z"),
    ]
    rows = [(i, t, "en", f"src{n % 3}", n, n, str(n), n) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, Shard int, hit_words int, `a.b` string, __id int")


@pytest.fixture(scope="session")
def no_rows(odd_rows):
    return odd_rows.limit(0)
