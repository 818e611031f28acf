"""Detect benchmark contamination in training documents using a positional index of the documents.

Each benchmark item is split into word n-grams of length ``window``. A shorter item yields a single n-gram,
and an item without words yields none. A document word counts as a hit if it lies inside any n-gram match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from quartermill.functions.columns import evaluate_once
from quartermill.llm.columns import pack_row
from quartermill.llm.inverted_index import PositionalIndex, index_terms
from quartermill.operators.skew import skew_join_with_size_check
from quartermill.sources.scratch import stage


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slack: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Report the overlap of each row of ``docs`` with a benchmark that has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` with matching n-grams, and ``spans``:
    the ``start`` and exclusive ``end`` word offsets of each run of hits. A match may contain up to ``slack``
    intervening words. Pass a stored ``index`` of ``docs`` to check another benchmark without rescanning
    the texts.

    Null or empty text has no words. Duplicate rows get identical results, and rows with a null ``doc_id`` are
    dropped. Items that share an id count once; an item with a null id produces hits but is not listed.
    """
    index = index or PositionalIndex.build(docs)
    phrases = _build_benchmark_ngrams(benchmark, window)
    matches = stage(index.search(phrases, slack), "matches")

    phrase_items = phrases.select("phrase_id", explode("item_ids").alias("item_id"))
    items_by_doc = skew_join_with_size_check(
        matches, phrase_items, ["phrase_id"], "inner"
    ).groupBy("doc_id")
    return (
        docs.select("doc_id")
        .dropna()
        .join(index.word_counts(), "doc_id", "left")
        .join(_merge_spans(matches), "doc_id", "left")
        .join(
            items_by_doc.agg(sort_array(collect_set("item_id")).alias("item_ids")),
            "doc_id",
            "left",
        )
        .select(
            "doc_id",
            *(coalesce(name, lit(0)).alias(name) for name in ("n_words", "n_hit")),
            *(coalesce(name, array()).alias(name) for name in ("item_ids", "spans")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slack: int = 0
) -> DataFrame:
    """Drop rows that match a benchmark n-gram, and rows with a null ``doc_id``, which cannot be checked."""
    phrases = _build_benchmark_ngrams(benchmark, window)
    index = PositionalIndex.build(
        docs, terms=phrases.select(explode("terms").alias("term"))
    )
    contaminated_ids = stage(
        index.search(phrases, slack).select("doc_id").distinct(), "contaminated"
    )
    keyed_docs = pack_row(docs, doc_id=col("doc_id")).where(col("doc_id").isNotNull())
    return skew_join_with_size_check(
        keyed_docs, contaminated_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram as a search phrase, with the ``item_ids`` that contain it."""
    if ngram_size < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", evaluate_once(words=index_terms("text"))).where(
        size("words") > 0
    )
    start_positions = sequence(lit(1), greatest(lit(1), size("words") - ngram_size + 1))
    terms = explode(
        transform(start_positions, lambda start: F.slice("words", start, ngram_size))
    )
    items_by_ngram = items.select("item_id", terms.alias("terms")).groupBy("terms")
    phrases = items_by_ngram.agg(collect_set("item_id").alias("item_ids"))
    return stage(
        phrases.withColumn("phrase_id", monotonically_increasing_id()), "windows"
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent match spans within each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn("opens", col("start") > prev_max_end)
        .withColumn("span", count_if("opens").over(doc_window))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
