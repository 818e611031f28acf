import pytest

from quartermill.sources import batches
from quartermill.sources.batches import BatchedTable, MergedTable
from quartermill.sources.scratch import create_small_dataframe, stage
from quartermill.sources.warehouse import Table
from tests.compare import assert_rows_equal

LOG = BatchedTable("log", "numbers", most_partitions=3)
MERGED = MergedTable.of(
    Table("merged", "latest rows", {"quality": "silver"}), ["k"], ["t"]
)


def test_merge_keeps_latest_row_per_key_and_compaction_drops_superseded_rows(
    spark, warehouse, reopen, monkeypatch
):
    initial_rows = [
        ("a", 1, "old"),
        ("b", 5, "kept"),
        ("c", 1, "kept"),
        (None, 1, "old"),
    ]
    changes = [("a", 2, None), ("b", 4, "late"), ("d", 0, "new"), (None, 2, "new")] * 2
    expected = [
        ("a", 2, None),
        ("b", 5, "kept"),
        ("c", 1, "kept"),
        ("d", 0, "new"),
        (None, 2, "new"),
    ]
    for batch in (initial_rows, changes, [("c", 0, "late")]):
        MERGED.merge(
            warehouse, create_small_dataframe(spark, batch, "k string, t int, v string")
        )
    assert_rows_equal(spark.table(warehouse.name_of(MERGED)), expected)
    assert warehouse.properties(MERGED) == MERGED.properties

    MERGED.changes.compact(warehouse)
    assert warehouse.read(MERGED.changes).count() == len(expected) + 1
    assert_rows_equal(reopen().read(MERGED), expected)
    for max_filter_keys in (1, 2):
        monkeypatch.setattr(batches, "_KEYS_IN_FILTER", max_filter_keys)
        assert_rows_equal(
            MERGED.rows_of(
                warehouse, create_small_dataframe(spark, ["a", "b"], "k string")
            ),
            expected[:2],
        )


def test_large_key_lookup_joins_without_collecting_keys(spark, warehouse, monkeypatch):
    MERGED.merge(
        warehouse,
        create_small_dataframe(
            spark, [("7", 1), ("other", 1), (None, 1)], "k string, t int"
        ),
    )
    keys_df = stage(
        spark.range(100_000).selectExpr("string(nullif(id, 0)) AS k"), "test"
    )
    monkeypatch.setattr(
        type(keys_df), "take", lambda *_: pytest.fail("the list was read beforehand")
    )
    assert_rows_equal(MERGED.rows_of(warehouse, keys_df), [("7", 1)])


def test_partition_count_is_bounded_and_interrupted_compaction_adds_no_duplicates(
    spark, warehouse, reopen, monkeypatch
):
    for batch_id in range(8):
        if batch_id == 3:
            with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
                patch.setattr(warehouse, "_require_external", lambda _: 1 / 0)
                LOG.add(warehouse, spark.range(99), batch_id)
            assert_rows_equal(LOG.read(warehouse), [(0,), (1,), (2,)])
            LOG.add(warehouse, spark.range(99), batch_id)
        LOG.add(warehouse, spark.range(batch_id, batch_id + 1), batch_id)
        assert len(warehouse.partitions(LOG)) <= LOG.most_partitions
    assert_rows_equal(
        reopen().read(LOG).select("id", "batch_id"),
        [(batch_id, batch_id) for batch_id in range(8)],
    )
    assert_rows_equal(LOG.read(warehouse, before=2), [(0,), (1,)])
    with pytest.raises(ValueError, match="after 2"):
        LOG.add(warehouse, spark.range(1), 2)


def test_compaction_write_amplification_is_bounded():
    generations, batches_rewritten = [], 0
    for batch_id in range(100_000):
        if len(generations) >= BatchedTable.most_partitions:
            to_compact = batches._select_generations_to_compact(generations)
            generations[-len(to_compact) :] = to_compact[-1:]
            batches_rewritten += to_compact[-1] - [-1, *generations][-2]
        generations.append(batch_id)
    assert batches_rewritten < 7 * 100_000
