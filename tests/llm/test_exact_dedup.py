import hashlib
from collections import Counter

import pyarrow as pa
import pytest

from quartermill.crosscheck import build_duckdb_sql
from quartermill.llm import exact_dedup, queries
from quartermill.llm.columns import ascii_lower
from quartermill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        (1, "Ab"),
        (9, "aB"),
        (9, "aB"),
        (None, "AB"),
        (2, None),
        (3, ""),
        (4, "É"),
        (5, "é"),
        (None, "ab "),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (6, long_text), (7, long_text), (8, f"{long_text}.")]),
        "content",
        "record",
        "kept",
    )
    assert_rows_equal(
        find_exact_duplicates(docs_df, ascii_lower("text")),
        [
            (9, 9, 4, True, sha256("ab")),
            *((doc_id, 9, 4, False, sha256("ab")) for doc_id in (1, 9, None)),
            (2, 3, 2, False, sha256("")),
            (3, 3, 2, True, sha256("")),
            (4, 4, 1, True, sha256("É")),
            (5, 5, 1, True, sha256("é")),
            (None, None, 1, True, sha256("ab ")),
            (6, 7, 2, False, sha256(long_text)),
            (7, 7, 2, True, sha256(long_text)),
            (8, 8, 1, True, sha256(f"{long_text}.")),
        ],
    )
    assert_rows_equal(
        drop_exact_duplicates(docs_df, ascii_lower("text")).select("doc_id"),
        zip([3, 4, 5, 7, 8, 9]),
    )
    assert find_exact_duplicates(docs_df.limit(0)).collect() == []


def test_repartitions_oversized_buckets_until_hash_tables_fit(strained, monkeypatch):
    texts = ["the same" if i % 3 == 0 else f"text {i % 400}" for i in range(1_200)]
    original_probe_table = exact_dedup._probe_table
    original_partition = exact_dedup._partition
    levels = []

    def probe_with_size_check(records):
        assert "bucket" not in records.column_names or len(records) <= 24
        return original_probe_table(records)

    def partition_spy(merged, budget, level):
        levels.append(level)
        return original_partition(merged, budget, level)

    monkeypatch.setattr(exact_dedup, "_probe_table", probe_with_size_check)
    monkeypatch.setattr(exact_dedup, "_partition", partition_spy)
    actual_df = find_exact_duplicates(
        documents(strained, texts, partitions=30), bucket_bytes=1_024
    )
    max_ids = {text: doc_id for doc_id, text in enumerate(texts)}
    counts = Counter(texts)
    assert_rows_equal(
        actual_df,
        [
            (n, max_ids[text], counts[text], n == max_ids[text], sha256(text))
            for n, text in enumerate(texts)
        ],
    )
    assert len(levels) > 1


def test_hash_table_distinguishes_texts_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(exact_dedup, "hash", lambda content: 7, raising=False)
    records = {
        "record": range(4),
        "doc_id": [1, 2, 3, 0],
        "copies": [1, 1, 5, 1],
        "content": [b"a", b"b", b"a", b"c"],
    }
    canonical_records, group_sizes = exact_dedup._probe_table(pa.table(records))
    assert (canonical_records.tolist(), group_sizes.tolist()) == (
        [2, 1, 2, 3],
        [6, 1, 6, 1],
    )


def test_rejects_bucket_bytes_below_minimum(spark):
    with pytest.raises(ValueError, match="bucket_bytes"):
        find_exact_duplicates(documents(spark, []), bucket_bytes=0)


def test_exact_copies_matches_duckdb(spark, data_dir):
    assert_matches_sql(
        queries.exact_copies(spark, data_dir),
        data_dir,
        build_duckdb_sql(queries.exact_copies),
    )
