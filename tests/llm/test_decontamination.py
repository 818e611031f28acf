import hashlib
import random
import re

import pytest

from quartermill.llm import queries
from quartermill.llm.decontamination import drop_contaminated, find_contamination
from quartermill.llm.inverted_index import PositionalIndex
from quartermill.sources.scratch import create_small_dataframe
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(text, items, ngram_size):
    """Return the word count, matched word count and matched item IDs by checking every n-gram at every position."""
    item_ids_by_ngram = {}
    for item_id, item_text in items:
        terms = words(item_text)
        for start in range(max(1, len(terms) - ngram_size + 1) if terms else 0):
            item_ids_by_ngram.setdefault(
                tuple(terms[start : start + ngram_size]), set()
            ).add(item_id)
    terms = words(text)
    matched_positions = set()
    matched_ids = set()
    for size in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(terms) - size + 1):
            if ids := item_ids_by_ngram.get(tuple(terms[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= ids - {None}
    return len(terms), len(matched_positions), sorted(matched_ids)


@pytest.mark.parametrize("slack", [0, 2])
def test_index_search_matches_brute_force(strained, tmp_path, slack):
    rng = random.Random(slack)
    texts = [rng.choices("aaabbcd", k=rng.randrange(30)) for _ in range(25)]
    phrases = [rng.choices("aabcd", k=rng.randrange(1, 5)) for _ in range(20)] + [
        ["a", "unseen"],
        [],
    ]
    expected = []
    for phrase_id, phrase in enumerate(phrases[:-1]):
        for doc_id, text in enumerate(texts):
            for start in (
                position for position, term in enumerate(text) if term == phrase[0]
            ):
                remaining = iter(
                    enumerate(text[start : start + len(phrase) + slack], start + 1)
                )
                ends = [
                    next((end for end, term in remaining if term == query_term), None)
                    for query_term in phrase
                ]
                if all(ends):
                    expected.append(
                        (
                            phrase_id,
                            doc_id,
                            start,
                            ends[-1],
                            ends[-1] - start - len(phrase),
                        )
                    )

    PositionalIndex.build(
        documents(strained, map(" ".join, texts)), str(tmp_path / "index")
    )
    index = PositionalIndex.open(strained, str(tmp_path / "index"))
    phrases_df = create_small_dataframe(
        strained, enumerate(phrases), "phrase_id long, terms array<string>"
    )
    assert_rows_equal(index.search(phrases_df, slack), expected)


@pytest.mark.parametrize("bitmap_words, most", [(1, 1_500), (2**20, 50)])
def test_bitmap_filter_has_no_false_negatives_at_any_fill_ratio(
    strained, bitmap_words, most
):
    index = PositionalIndex(
        strained.range(-1_000, 1_000).selectExpr(
            "id AS doc_id", "0 AS position", "'a' AS term"
        )
    )
    filtered_index = index.narrowed_to(
        strained.range(-1_000, 1_000, 40).toDF("doc_id"), bitmap_words
    )
    doc_ids = [doc_id for doc_id, _, _ in rows_of(filtered_index.postings)]
    assert (
        set(doc_ids) >= set(range(-1_000, 1_000, 40))
        and len(set(doc_ids)) == len(doc_ids) <= most
    )


def test_handles_edge_case_rows(spark):
    items = [
        (1, "One two three four five"),
        (1, "two three four"),
        (2, "É x"),
        (None, "lone"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (1, "ONE, two; three_four. zero two three four"),
        (2, "É X, but not é x"),
        (2, "É X, but not é x"),
        (3, None),
        (4, ""),
        (5, "one two"),
        (6, f"{generate_text(0, 150_000)} three four five lone"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, "two three four")]), "term", "position", "start"
    )
    benchmark_df = with_conflicting_columns(
        create_small_dataframe(spark, items, ITEM_SCHEMA), "words", "terms", "doc_id"
    )
    actual = find_contamination(docs_df, benchmark_df, window=3).toArrow()
    assert_rows_equal(
        actual.drop_columns("spans"),
        [(doc_id, *brute_force_overlap(text, items, 3)) for doc_id, text in rows],
    )
    assert dict(rows_of(actual.select(["doc_id", "spans"])))[1] == [
        {"start": 0, "end": 4},
        {"start": 5, "end": 8},
    ]

    clean_df = drop_contaminated(docs_df, benchmark_df, window=3)
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(clean_df.select("doc_id"), [(3,), (4,), (5,)])


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), create_small_dataframe(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    assert_rows_equal(
        find_contamination(
            documents(spark, ["a b"]), create_small_dataframe(spark, [], ITEM_SCHEMA)
        ),
        [(0, 2, 0, [], [])],
    )


def test_benchmark_overlap_matches_brute_force(spark, data_dir):
    items = [
        (item["item_id"], item["text"])
        for item in read_parquet_rows(data_dir, "benchmark")
    ]
    expected = []
    for doc in read_parquet_rows(data_dir, "documents"):
        n_words, n_matched, matched_ids = brute_force_overlap(doc["text"], items, 10)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc["doc_id"], n_words, n_matched, len(matched_ids), digest, n_matched > 0)
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_overlap(spark, data_dir), expected)
