import random

import pytest

SCHEMA = "doc_id long, text string, source string, code long, digest string, size int, shard int, kinds string, target double"

# Invented texts: empty, blank and null ones, copies, other letter case, and odd characters.
PROSE = " ".join(f"word{i} of the plain text" for i in range(40)) + "."
TEXTS = [
    PROSE, PROSE, PROSE.upper(), PROSE.replace("word7 ", "other "), "", None, " \t\n ", "one", "one two", "One Two",
    "é ü 日本語 😀\x00\x0b end", "x" * 30_000, ("long text " * 9_000).strip(), f"before {PROSE} after", PROSE + " " + PROSE,
    "a\u00a0b\u2028c d e f", "\r\nlines\r\n\r\nwith breaks\n", "▁ marks ▁▁ and  spaces   ",
]


def prose(topic, sentences=12):
    """Lines of made-up words, the same ones for the same topic."""
    rng = random.Random(topic)
    return "\n".join(" ".join("".join(rng.choices("abdeilmnorst", k=rng.randint(3, 8))) for _ in range(9)).capitalize() + "." for _ in range(sentences))


def build(spark, texts, ids=None):
    rows = [(i, t, None if i % 5 == 4 else f"s{i % 3}", 1, "x", 2, 3, "k", 0.5) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def write():
    return prose


@pytest.fixture(scope="session")
def documents(spark):
    """Odd texts in a table whose other columns are named like ones that operators use inside."""
    return build(spark, TEXTS)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def nameless(spark):
    """Rows without ids, one of them twice."""
    return spark.createDataFrame(
        [(None, "same text here"), (None, "same text here"), (None, None), (7, "same text here")], "doc_id long, text string"
    )
