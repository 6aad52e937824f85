"""Small test corpora. All texts are synthetic, generated from the syllables of artificial languages."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "pa", "ri", "so", "tu", "ve", "wo"],
    "bb": ["sch", "ein", "ung", "ach", "ber", "ö", "tz", "ge", "ver", "ß"],
    "cc": ["eau", "oi", "é", "que", "ment", "ç", "ou", "ier", "aux", "le"],
    "dd": ["жа", "ще", "ло", "ви", "ст", "ны", "ко", "ря", "бу", "це"],
}

SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = [
    "row_key",
    "_own_0",
    "_salt",
    "_key_0",
    "rank_no",
    "size",
    "start",
    "lot",
    "guess",
    "cut",
    "stem",
    "a.b",
]


def words(rng: random.Random, num_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate `num_words` random words, grouped into sentences of up to ten words."""
    tokens = words(rng, num_words, lang)
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def table(rows) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples. Omitted values are null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark, rows) -> DataFrame:
    return spark.createDataFrame(table(rows)).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row, and an ID with two texts."""
    rng = random.Random(0)
    duplicate_row = (-5, generate_text(rng, 60), "aa", "odd")
    return [
        (-1, None, "aa", "odd"),
        (-2, "", None, None),
        (-3, " \t\n", "aa", "odd"),
        (-4, generate_text(rng, 60_000), "aa", "odd"),
        duplicate_row,
        duplicate_row,
        (-6, generate_text(rng, 50), None, "odd"),
        (-6, generate_text(rng, 50), "aa", None),
        (None, generate_text(rng, 50), "aa", "odd"),
        (None, None, None, None),
        (2**63 - 1, "𠁌 é\x00 " * 3, None, "odd"),
    ]


def with_clashing_columns(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return docs.selectExpr(
        "*",
        *[
            f"map('mine', '{name}') AS `{name}`"
            for name in (*CLASHING_COLUMNS, *extra_columns)
        ],
    )


def assert_clashing_columns_kept(rows, *extra_columns: str) -> None:
    assert rows and all(
        row[name] == {"mine": name}
        for row in rows
        for name in (*CLASHING_COLUMNS, *extra_columns)
    )
