"""Synthetic documents for testing the corpus operators."""

import random
import re

import duckdb

from tallyhouse.llm.tables import SCHEMAS
from tallyhouse.sources.tables import table_path

TEXT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "size",
    "id",
    "node",
    "count",
    "_salt",
    "_range",
    "label",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate synthetic words grouped into sentences and lines."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 11]).capitalize() + "." for i in range(0, n_words, 11)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 4]) for i in range(0, len(sentences), 4)
    )


def generate_corrupted_text(seed: int, n_words: int) -> str:
    """Generate prose corrupted in one of four ways, selected by ``seed``."""
    words = generate_prose(seed, n_words).split()
    return [
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words[: n_words // 2]),
        " ".join(word + "###" for word in words),
        " ".join(word for word in words[: n_words // 6] for _ in range(6)),
    ][seed % 4]


def with_conflicting_columns(df):
    """Add a column for each conflicting name, with that name as its value."""
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def preserves_conflicting_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)


def run_duckdb_query(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the corpus tables in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.sql(sql).fetchall()
