import pytest

LONG = "word " * 3000


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: NULLs, empty and very long texts, repeated rows, and columns
    named like those that operators use themselves."""
    rows = [
        (1, "The same text, twice.", "en"), (2, "The  same\ntext, twice.", "en"), (2, "The  same\ntext, twice.", "en"),
        (3, None, None), (4, "", "de"), (None, "A text without an id.", "en"), (None, None, None),
        (5, LONG, "en"), (6, LONG + "end", None), (7, "x" * 9000, "xx"), (8, "\t \n", "en"), (9, "1234 5678", "en"),
    ]
    rows = [(i, t, lang, "tag", 1.5, 7, "kept") for i, t, lang in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, tag string, score double, id int, row_id_0 string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
