"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from biblake.statements import statement
from tests.comparison import assert_same_rows

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "doc",
    "doc_key",
    "text_key",
    "spans",
    "count",
    "anchor",
    "leader",
    "copy",
    "a.b",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def random_text(rng: random.Random, num_words: int) -> str:
    syllables = ["ka", "Lo", "mi", "né", "pu", "ra", "ß", "te", "語", "vo"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


def repetitive_texts(seed: int = 1) -> list[str | None]:
    """Return shuffled exact and near duplicates, shared passages, periodic texts and edge cases."""
    rng = random.Random(seed)
    base = random_text(rng, 200)
    passage = random_text(rng, 40)
    texts = [random_text(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [base] * 4 + [
        apply_random_edits(rng, base, rng.randint(1, 4)) for _ in range(12)
    ]
    texts += [
        f"{random_text(rng, rng.randint(0, 30))} {passage}\n{random_text(rng, 9)}"
        for _ in range(15)
    ]
    texts += [
        f"{random_text(rng, 25)} " * 3,
        passage.replace(" ", " \t\n"),
        passage.upper(),
    ]
    texts += [
        "a" * 99,
        "a" * 101,
        "b" * 100,
        "ab" * 400,
        "c " * 12,
        "c " * 13,
        "c " * 300,
    ]
    texts += [
        "".join(rng.choices(["x", "\0 "], weights=[30, 1], k=600)) for _ in range(4)
    ]
    texts += [" ".join(rng.choices("yz", k=300)) for _ in range(4)]
    texts += [None, None, "", " \n ", "  ", "😀" * 40]
    rng.shuffle(texts)
    return texts


def make_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, list(enumerate(texts)))


def table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def write_edge_case_corpus(data_dir: Path) -> str:
    """Write ``repetitive_texts`` as documents and a subset as the benchmark; return the directory."""
    texts = repetitive_texts()
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(5, 25), "text": texts[:20]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*CLASHING_COLUMNS, *extra_columns])
    )


def assert_clashing_columns_kept(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CLASHING_COLUMNS
    )


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    starts = sorted(position for position in positions if position - 1 not in positions)
    ends = sorted(
        position + 1 for position in positions if position + 1 not in positions
    )
    return list(zip(starts, ends))


def assert_matches_statement(
    actual: DataFrame, statement_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {view} AS FROM '{data_dir}/{view}.parquet'"
            )
        assert_same_rows(
            actual, connection.sql(statement(statement_name)).to_arrow_table()
        )
