import itertools
import random

import numpy as np
import pytest

from quartermill.llm import mixing, queries
from quartermill.llm.mixing import (
    FixedShares,
    TemperedShares,
    calibrate,
    keyword_topic,
    word_count,
)
from quartermill.sources.scratch import create_small_dataframe, stage
from tests.compare import assert_rows_equal, rows_of
from tests.llm.corpus import (
    documents,
    get_scaled_data_dir,
    generate_text,
    with_conflicting_columns,
)

PROFILE_SCHEMA = "doc_id long, source string, lang string, topic string, tokens long"
SHARES = {
    "source": {"web": 0.4, "books": 0.35, None: 0.25},
    "lang": {"en": 0.5, "de": 0.5},
    "topic": {"news": 0.7, "law": 0.3},
}
TARGETS = {name: FixedShares(name, shares) for name, shares in SHARES.items()}


def profiles(count=6_000):
    rng = random.Random(0)
    cells = list(itertools.product(*SHARES.values()))
    sampled_cells = rng.choices(cells, [rng.randint(2, 9) for _ in cells], k=count)
    return [
        (doc_id, *cell, rng.randint(50, 150))
        for doc_id, cell in enumerate(sampled_cells)
    ]


def compute_reference_raking(rows, sweeps):
    """Return per-cell sampling probabilities for a 20% token sample after ``sweeps`` raking iterations in NumPy."""
    cells = list(itertools.product(*SHARES.values()))
    tokens = np.array(
        [sum(row[4] for row in rows if row[1:4] == cell) for cell in cells], float
    ).reshape(3, 2, 2)
    raked = tokens.copy()
    for axis, shares in sweeps * list(enumerate(SHARES.values())):
        margin = raked.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        raked *= (
            0.2
            * tokens.sum()
            * np.reshape(list(shares.values()), margin.shape)
            / margin
        )
    return dict(zip(cells, (raked / tokens).ravel()))


def compute_cell_probabilities(spark, rows, **options):
    mixture = calibrate(
        create_small_dataframe(spark, rows, PROFILE_SCHEMA),
        TARGETS,
        "tokens",
        keep_share=0.2,
        **options,
    )
    return {tuple(row.cell): row.probability for row in mixture.cells.collect()}


@pytest.mark.parametrize("task_cells", [100, 0])
def test_probabilities_match_reference_raking(spark, task_cells):
    actual = compute_cell_probabilities(
        spark, profiles(), tolerance=1e-6, task_cells=task_cells
    )
    assert actual == pytest.approx(
        compute_reference_raking(profiles(), sweeps=50), rel=1e-5
    )


def test_salted_join_iteration_matches_reference_raking(strained):
    actual = compute_cell_probabilities(
        strained, profiles(), max_sweeps=1, task_cells=0
    )
    assert actual == pytest.approx(
        compute_reference_raking(profiles(), sweeps=1), rel=1e-9
    )


def test_high_cardinality_raking_avoids_windows_and_single_partition(
    spark, monkeypatch
):
    plans = []

    def stage_spy(df, label):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stage(df, label)

    monkeypatch.setattr(mixing, "stage", stage_spy)
    docs_df = spark.range(3_000).selectExpr(
        "id AS host", "if(id % 3 = 0, NULL, 'en') AS lang", "10 AS tokens"
    )
    targets = {
        "host": TemperedShares("host", exponent=1.0),
        "lang": TemperedShares("lang", exponent=1.0),
    }
    mixture = calibrate(docs_df, targets, "tokens", max_sweeps=1, task_cells=1_000)
    assert_rows_equal(mixture.cells.groupBy("probability").count(), [(0.5, 3_000)])
    assert not any("Window" in plan or "Repartition 1," in plan for plan in plans)


def test_capped_sample_meets_targets_and_is_independent_of_partitioning(spark):
    docs_df = create_small_dataframe(spark, profiles(), PROFILE_SCHEMA)
    mixture = calibrate(docs_df, TARGETS, "tokens", keep_share=0.45)
    result_pdf = mixture.draw(docs_df).toPandas().fillna({"source": "null"})
    assert result_pdf["probability"].max() == 1 and mixture.gap <= 1e-4
    for weight_col, tolerance in (("probability", 1e-3), ("sampled", 0.04)):
        token_shares = (
            result_pdf["tokens"]
            * result_pdf[weight_col]
            / (0.45 * result_pdf["tokens"].sum())
        )
        for name, shares in SHARES.items():
            expected = {value or "null": share for value, share in shares.items()}
            assert token_shares.groupby(
                result_pdf[name]
            ).sum().to_dict() == pytest.approx(expected, rel=tolerance)
    sampled_ids = {
        doc_id
        for (doc_id,) in rows_of(
            mixture.sample(docs_df.repartition(7)).select("doc_id")
        )
    }
    assert sampled_ids == set(result_pdf["doc_id"][result_pdf["sampled"]])


def test_reports_infeasible_targets(spark, caplog):
    docs_df = create_small_dataframe(
        spark, [("web", 90), ("books", 10), ("spam", 0)], "source string, tokens long"
    )
    mixture = calibrate(
        docs_df,
        {"source": FixedShares("source", {"web": 1, "books": 1, "absent": 5})},
        "tokens",
    )
    assert_rows_equal(
        mixture.cells.select("cell.source", "probability"),
        [("web", 25 / 90), ("books", 1.0), ("spam", 0.0)],
    )
    assert mixture.gap == pytest.approx(0.6) and "cannot meet" in caplog.text


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b c"),
        (3, "a@b"),
        (3, "a@b"),
        (4, generate_text(0, 100_000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "cell", "draw", "probability", "tokens"
    )
    targets = {
        "topic": TemperedShares(
            keyword_topic("text", {"contact": ("@",)}), exponent=1.0
        )
    }
    mixture = calibrate(docs_df, targets, word_count("text"), keep_share=1.0)
    assert_rows_equal(
        mixture.cells.select("cell.topic", "n_docs", "tokens"),
        [("contact", 3, 4), ("general", 3, 100_000)],
    )
    assert_rows_equal(mixture.sample(docs_df), rows_of(docs_df))
    assert_rows_equal(
        mixture.draw(docs_df).select("probability", "sampled"), [(1.0, True)] * 6
    )
    assert (
        calibrate(docs_df.limit(0), targets, word_count("text"))
        .sample(docs_df)
        .collect()
        == []
    )


def test_mixed_documents_samples_half_of_tokens_and_rebalances_languages(
    spark, data_dir
):
    result_pdf = queries.mixed_documents(
        spark, get_scaled_data_dir(data_dir)
    ).toPandas()
    input_shares = (
        result_pdf.groupby("lang")["n_tokens"].sum() / result_pdf["n_tokens"].sum()
    )
    output_shares = (result_pdf["n_tokens"] * result_pdf["probability"]).groupby(
        result_pdf["lang"]
    ).sum() / result_pdf["n_tokens"].sum()
    target_weights = input_shares * np.minimum(input_shares**-0.3, 2.0)
    assert len(result_pdf) == 1_000 and output_shares.to_list() == pytest.approx(
        (0.5 * target_weights / target_weights.sum()).to_list(), rel=1e-3
    )
