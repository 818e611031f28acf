"""Filter documents using the results of a deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count

from quartermill.llm.columns import pack_row
from quartermill.operators.relational import top_per_group
from quartermill.operators.skew import skew_join_with_size_check
from quartermill.sources.scratch import stage


def select_retained_docs(
    docs: DataFrame, dedup_results: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return one unchanged row of ``docs`` for each ``doc_id`` that meets ``keep_condition`` in ``dedup_results``.

    ``dedup_results`` must have one row per row of ``docs``. Rows that share an id are treated as one document,
    and the row whose text sorts first is kept. Rows with a null id are dropped.
    """
    id_stats = dedup_results.groupBy("doc_id").agg(
        bool_or(keep_condition).alias("stays"), count("*").alias("rows")
    )
    dropped_or_duplicate_ids = stage(
        id_stats.where(~col("stays") | (col("rows") > 1)), "exceptions"
    )

    packed = pack_row(docs, doc_id=col("doc_id")).where(col("doc_id").isNotNull())
    retained = skew_join_with_size_check(
        packed, dropped_or_duplicate_ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select("row")
    duplicate_ids = dropped_or_duplicate_ids.where("stays").select("doc_id")
    if not duplicate_ids.isEmpty():
        duplicate_rows = skew_join_with_size_check(
            packed, duplicate_ids, ["doc_id"], "left_semi"
        )
        retained = retained.union(
            top_per_group(duplicate_rows, ["doc_id"], ["row.text"]).select("row")
        )
    return retained.select("row.*")
