"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "size",
    "chunk",
    "score",
    "fingerprint",
    "start",
    "ids",
    "twin",
    "a.b",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  words",
    "tab\tand\x0bvertical\x0cfeed\r\nlines\n\n\nend \n",
    "no  break  　spaces\u0085 here",
    "Größe ÉTÉ 日本語 😀😀 it's we'll\x00nul",
    "before \n\n <|endoftext|> after<|endoftext|>",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate lines of random synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "un", "sé", "pra", "vo", "nix", "da"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        + rng.choice(" " * 14 + "\n")
        for _ in range(num_words)
    ).strip()


def edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Return (id, text) rows with nulls, extreme and duplicate ids, a duplicate row and a very long text."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *((100 + 7 * i, random_text(i, 3 * i)) for i in range(40)),
        (None, random_text(50, 20)),
        (-(2**63), random_text(51, 20)),
        (2**63 - 1, random_text(52, 20)),
        (50, random_text(53, 30)),
        (50, random_text(53, 30)),
        (50, random_text(54, 30)),
        (60, random_text(55, long_text_words)),
    ]


def sort_by_id(rows: list[tuple]) -> list[tuple]:
    """Sort by id (nulls first) and then by text, replacing null texts with empty strings."""
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    return sorted(
        filled_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1].encode())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(rows, f"doc_id long, text string{extra_schema}")
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
