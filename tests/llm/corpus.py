"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "block",
    "score",
    "digest",
    "node",
    "cell",
    "key",
    "position",
    "tokens",
    "words",
    "spans",
    "scan",
    "label",
    "lot",
    "counts",
    "guess",
    "rows",
    "stays",
    "weight",
    "value",
    "component_id",
    "item_id",
    "_salt",
)

Document = tuple[int | None, str | None]


def documents(rows: Iterable[Document]) -> DataFrame:
    """Build a ``documents`` DataFrame with partly null metadata and extra columns that collide with internal names."""
    df = SparkSession.active().createDataFrame(list(rows), "doc_id bigint, text string")
    metadata_columns = {
        "lang": when(col("doc_id") % 7 != 0, "en"),
        "source": when(col("doc_id") % 5 != 0, "web"),
        "n_chars": length("text").cast("bigint"),
    }
    return df.coalesce(3).withColumns(
        metadata_columns | dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )


def generate_text(
    rng: Random, n_words: int, syllables: str = "ka lo mi ren tu sha vi do pel or"
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_edge_case_documents(first_id: int = 9000) -> list[Document]:
    """Return null, empty, blank, non-ASCII and very long texts, duplicate rows, and duplicate, null and extreme ids."""
    rng = Random(99)
    duplicate_text = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "é" * 70,
        "日本語のテキスト 🙂 " * 9,
        "a\0b " * 30,
        "a" * 20_000,
        long_text,
        long_text[5000:],
    ]
    unique_docs = list(enumerate(texts, first_id))
    duplicate_docs = [
        (first_id + 50, duplicate_text),
        (first_id + 50, duplicate_text),
        (first_id + 50, generate_text(rng, 30)),
    ]
    return [
        *unique_docs,
        *duplicate_docs,
        (None, duplicate_text),
        (None, None),
        (-(2**63), "a" * 60),
        (2**63 - 2, duplicate_text.upper()),
    ]
