import pytest

#: Made-up texts with the odd cases that every corpus operator has to take.
ODD_TEXTS = [None, "", " \n\t ", "...", "a", "Grüße, 日本 👍   end", "word " * 3000, "x" * 9000, "the same text", "the same text"]


@pytest.fixture
def odd_docs(spark):
    """Odd texts, a repeated row, a NULL key, and extra columns whose names operators also use."""
    rows = [(k, text, None if k % 2 else "en", k) for k, text in enumerate(ODD_TEXTS)]
    rows += [rows[-1], (None, "no key here", "en", 0)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score int")


@pytest.fixture
def no_docs(odd_docs):
    return odd_docs.limit(0)
