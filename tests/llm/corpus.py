"""Builders for small corpus tables. All texts are synthetic test data."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from quartermill.sources.scratch import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string"


def documents(spark, texts, partitions=3):
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from plain texts with IDs assigned from 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(partitions)


def generate_text(seed, n_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def with_conflicting_columns(df, *names):
    """Add string columns whose names collide with an operator's own columns, plus one that needs quoting."""
    return df.selectExpr(
        "*", *(f"'clutter' AS `{name}`" for name in (*names, "row", "a.b"))
    )


def read_parquet_rows(data_dir, name):
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def get_scaled_data_dir(data_dir, scale="sf0.01"):
    return str(Path(data_dir).with_name(scale))
