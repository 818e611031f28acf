import json
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import array_join, col, expr, lit, spark_partition_id

from quartermill.operators import kmeans, records, relational, rules
from quartermill.operators.asof import as_of_join
from quartermill.operators.ordered import OrderedGroups
from quartermill.operators.skew import skew_join
from quartermill.sources.scratch import create_small_dataframe, stage
from tests.compare import assert_rows_equal, rows_of

RULES = {"positive": "x > 0", "small": "x < 10"}


@pytest.fixture
def numbers(spark):
    return stage(
        create_small_dataframe(spark, [(1,), (1,), (-1,), (20,), (None,)], "x int"),
        "test",
    )


def test_null_rule_result_counts_as_violation(numbers):
    assert_rows_equal(rules.expect_or_drop(numbers, RULES), [(1,), (1,)])
    assert_rows_equal(
        rules.rule_metrics(numbers, RULES), [("positive", 2, 5), ("small", 2, 5)]
    )
    violations_df = numbers.where(rules.any_rule_violated(RULES)).select(
        "x", rules.broken_rules(RULES)
    )
    assert_rows_equal(
        violations_df, [(-1, "positive"), (20, "small"), (None, "positive,small")]
    )


def test_expect_or_fail_reports_rule_even_if_column_is_unused(numbers):
    with pytest.raises(rules.RuleViolation) as exc_info, rules.naming_violations():
        rules.expect_or_fail(numbers.where("x > 0"), RULES).count()
    assert exc_info.value.rule == "small"


def test_unrelated_errors_are_not_reported_as_rule_violations(numbers):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), rules.naming_violations():
        numbers.selectExpr("1 / (x - 1)").collect()


def test_upsert_replaces_all_rows_with_matching_key(spark):
    target_df = create_small_dataframe(
        spark, [("a", 1), ("a", 2), ("b", 3)], "k string, v int"
    )
    changes_df = create_small_dataframe(
        spark, [("a", 4), ("c", 5), ("c", 5)], "k string, v int"
    )
    assert_rows_equal(
        relational.upsert(target_df, changes_df, ["k"]),
        [("a", 4), ("b", 3), ("c", 5), ("c", 5)],
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join_and_spreads_hot_key_across_partitions(
    strained, how
):
    key = expr("CASE WHEN id % 9 < 6 THEN 0 WHEN id % 9 = 6 THEN id END")
    fact_df = strained.range(900, numPartitions=10).select(key.alias("k"))
    dimension_df = create_small_dataframe(
        strained,
        [(0, "x"), (0, "y"), (6, "z"), (None, "never")],
        "k long, label string",
    )
    joined_df = skew_join(fact_df, dimension_df, ["k"], how)
    assert_rows_equal(joined_df, rows_of(fact_df.join(dimension_df, "k", how)))
    partition_ids = {
        partition_id
        for key, partition_id in rows_of(joined_df.select("k", spark_partition_id()))
        if key == 0
    }
    assert len(partition_ids) > 1


def test_as_of_join_matches_latest_record_at_or_before_timestamp(strained):
    history_df = create_small_dataframe(
        strained,
        [("a", 2, "x"), ("a", 5, "y"), (None, 0, "never")],
        "k string, t int, v string",
    )
    expected = [
        ("a", 1, None),
        ("a", 2, "x"),
        ("a", 9, "y"),
        ("b", 9, None),
        (None, 9, None),
    ] + [("a", 4, "x")] * 9
    left_df = create_small_dataframe(
        strained, [item[:2] for item in expected], "k string, t int"
    )
    assert_rows_equal(as_of_join(left_df, history_df, ["k"], "t"), expected)


@pytest.mark.parametrize("build", [OrderedGroups.of, OrderedGroups.of_large])
def test_sliced_windows_match_python_reference(strained, build):
    rng = random.Random(1)
    keys = ["heavy"] * 150 + ["medium"] * 20 + list("aabcc")
    rows = sorted(
        (key, t, rng.randrange(3), t if t % 70 == 5 else None)
        for t, key in enumerate(keys)
    )
    expected = []
    for _, group in groupby(rows, lambda item: item[0]):
        group = list(group)
        for index, item in enumerate(group):
            values = [other[2] for other in group[:index]]
            preceding = [
                other[3] for other in group[:index] if other[3] is not None
            ] or [None]
            following = [
                other[3] for other in group[index + 1 :] if other[3] is not None
            ] or [None]
            expected.append(
                (
                    *item,
                    index + 1,
                    sum(values) + item[2],
                    preceding[-1],
                    following[0],
                    values[-50:],
                )
            )

    rng.shuffle(rows)
    groups = build(
        create_small_dataframe(
            strained, rows, "k string, t int, v int, rare int"
        ).repartition(3),
        ["k"],
        ["t"],
    )
    assert groups.sliced.where("k = 'heavy'").select("_slice").distinct().count() > 2
    running_sums = groups.with_running_sums(position=lit(1), total=col("v"))
    assert_rows_equal(running_sums.rows(), [item[:6] for item in expected])
    neighbours = groups.with_previous(before=col("rare")).with_next(after=col("rare"))
    assert_rows_equal(neighbours.rows(), [item[:4] + item[6:8] for item in expected])
    assert_rows_equal(
        groups.with_recent(50, recent=col("v")).rows(),
        [item[:4] + item[8:] for item in expected],
    )


def test_inferred_schema_includes_every_field(spark):
    nested = {"o": {"p": {"q": True}}, "list": [{"hidden": 1}]}
    items = [
        {"n": 1, "x": 1, "big": 2**63, "mix": "1", "void": None, "N": "", **nested},
        {"n": -(2**63), "x": 0.5, "mix": {"inner": 2}, "o": None, "hollow": {}},
    ]
    json_df = create_small_dataframe(
        spark,
        [(json.dumps(item, separators=(",", ":")),) for item in items],
        "record string",
    )
    type_counts = records.count_field_types(json_df)
    expected = {
        "n": ("long", 2),
        "N": ("string", 1),
        "x": ("double", 2),
        "big": ("double", 1),
        "mix": ("string", 2),
        "mix.inner": ("long", 1),
        "o": ("struct", 1),
        "o.p": ("struct", 1),
        "o.p.q": ("boolean", 1),
        "list": ("array", 1),
        "void": ("string", 0),
        "hollow": ("struct", 1),
    }
    assert_rows_equal(
        records.infer_types(type_counts, array_join("path", ".")),
        [(k, *v) for k, v in expected.items()],
    )
    typed_df = stage(
        records.expand_records(json_df, records.infer_record_schema(type_counts), []),
        "test",
    )
    assert len(typed_df.columns) == 9
    assert_rows_equal(
        typed_df.select("n", "x", "mix", "o.p.q", "list", "hollow"),
        [
            (1, 1.0, "1", True, ['{"hidden":1}'], None),
            (-(2**63), 0.5, '{"inner":2}', None, None, "{}"),
        ],
    )


def points(spark, vectors):
    return create_small_dataframe(
        spark,
        enumerate(np.asarray(vectors, float).tolist()),
        "id int, vector array<double>",
    )


def test_kmeans_converges_and_is_independent_of_partitioning(spark):
    vectors = np.random.default_rng(0).normal(size=(6_000, 8))
    result = sorted(rows_of(kmeans.cluster(points(spark, vectors), "id", 6)))
    labels = np.array([item[1] for item in result])
    distances = np.array([item[2] for item in result])
    centroids = np.array([vectors[labels == label].mean(axis=0) for label in range(6)])
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(labels)), labels], abs=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.995
    assert (
        sorted(rows_of(kmeans.cluster(points(spark, vectors).repartition(5), "id", 6)))
        == result
    )


def test_kmeans_has_no_more_clusters_than_distinct_points(spark):
    result = rows_of(kmeans.cluster(points(spark, [[0, 1]] * 5 + [[1, 0]]), "id", 6))
    assert {item[1:] for item in result} == {(0, 0.0), (1, 0.0)}


def test_kmeans_reinitializes_empty_clusters(spark, monkeypatch):
    monkeypatch.setattr(
        kmeans, "_starting_centers", lambda points, k: np.array([[0.0], [50.0], [60.0]])
    )
    assert {
        item[1]
        for item in rows_of(
            kmeans.cluster(points(spark, [[0], [1], [3], [4]]), "id", 3)
        )
    } == {0, 1, 2}


def test_kmeans_initialization_considers_all_points_and_selects_outlier(spark):
    vectors = np.vstack(
        [np.random.default_rng(0).normal(size=(20_000, 2)), [[1e5, 1e5]]]
    )
    assert [1e5, 1e5] in kmeans._starting_centers(points(spark, vectors), 2).tolist()
