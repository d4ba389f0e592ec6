"""Helpers for building small test corpora. All languages and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": ["ka", "ki", "to", "ta", "mi", "no", "ra"],
    "bb": ["sch", "ung", "ber", "eit", "ö", "er", "ra"],
    "cc": ["eau", "ou", "é", "lle", "que", "oi", "no"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two WORDS",
    "12 34 !?",
    "ÉÀ İß ǅ e\N{COMBINING ACUTE ACCENT} 😀𠮷 \N{NO-BREAK SPACE} x\x85y\x1cz\0",
    "\N{ZERO WIDTH NO-BREAK SPACE}  leading and trailing  \n\n",
    "x" * 50_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame coalesced to three partitions, padding short rows with nulls."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_local_dataframe(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)


def with_extra_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names could collide with an operator's internal columns."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def write_tables(output_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def assert_no_python_udfs(df: DataFrame) -> None:
    """Assert that the physical plan runs no Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
