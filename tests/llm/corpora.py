"""Helpers for building small test corpora. All text, including any PII, is synthetic."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
LABELS_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)
BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])

_SYLLABLES = "ka lo mi ne su ra ti vo pe du zé ña"


def generate_text(seed: int, n_words: int, syllables: str = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=3)) for _ in range(n_words)
    )


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def to_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def documents(spark, rows, partitions: int = 3):
    """Build a repartitioned documents DataFrame from tuples or a dict of texts keyed by ID."""
    rows = rows.items() if isinstance(rows, dict) else rows
    return spark.createDataFrame(to_arrow_table(DOCUMENTS_SCHEMA, rows)).repartition(
        partitions
    )


def collect_by_id(df, *columns: str) -> dict:
    """Collect the given columns into a dict of tuples keyed by ``doc_id``."""
    return {row[0]: tuple(row[1:]) for row in df.select("doc_id", *columns).collect()}
