"""Small corpora for tests. All text built with these helpers is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, length, lit

from tests.rows import make_df

DOCUMENTS = {"doc_id": "bigint", "text": "string", "lang": "string", "source": "string"}
BENCHMARK = {"item_id": "bigint", "text": "string"}
LABELS = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\x00",
    "123 !?",
    "a",
    "ÉA é İ ΑΣ 😀 日本語",
    "x" * 3000,
]

# The syllables of three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "mi", "to", "ra", "su", "ne", "ko", "ya"],
    "br": ["bred", "strum", "olt", "wick", "ash", "urd", "fen", "gly"],
    "ès": ["lè", "oui", "ça", "vê", "pau", "qué", "zé", "joi"],
}


def make_documents(*texts: str | None) -> DataFrame:
    """Build a documents DataFrame with sequential ids starting at 0."""
    return make_df(DOCUMENTS, list(enumerate(texts)))


def prose(seed: int, words: int = 60, lang: str = "ka") -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    tokens = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)
    )
    return " ".join(token + "." * (n % 9 == 8) for n, token in enumerate(tokens))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add map columns whose names collide with output or internal columns, or need quoting."""
    names = """score count key words word at start label margin fingerprint component_id secrets
        rank rejected token_ids n_words word_count unit rare doc file directory place block first
        next_text license Parity a.b"""
    return df.select("*", *(create_map(lit(1), lit(2)).alias(n) for n in names.split()))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_corpus(folder: Path, docs=(), benchmark=(), labels=()) -> str:
    tables = {
        "documents": make_df(DOCUMENTS, docs).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "benchmark": make_df(BENCHMARK, benchmark),
        "labels": make_df(LABELS, labels),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
