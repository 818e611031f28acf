from pathlib import Path

import numpy as np
import pytest

from quartermill.plans.forecasting import queries
from quartermill.plans.forecasting.preparation import build_forecast_input
from quartermill.plans.forecasting.projection import backtest, project_forecasts
from quartermill.plans.forecasting.selection import fit_models
from tests.compare import assert_rows_equal
from tests.feeds import row, table, make_usable_df


def test_selects_suitable_model_for_each_series(spark):
    start = 2010 * 4
    noise = np.random.default_rng(5).normal(0, 0.1, 64)
    signals = {
        "level": lambda t: 5,
        "trend": lambda t: 100 + 2 * t,
        "seasonal": lambda t: 20 + [3, -1, 0, -2][t % 4],
        "broken": lambda t: 1 if t < 40 else 9,
        "spiked": lambda t: 5,
        "gappy trend": lambda t: 50 - t,
    }
    panel = {
        name: {start + t: signal(t) + noise[t] for t in range(60)}
        for name, signal in signals.items()
    }
    panel["spiked"] |= {start + 30: 50, start + 59: 50}
    panel["gappy trend"] = {
        q: value for q, value in panel["gappy trend"].items() if (q - start) % 7 != 2
    }
    panel |= {
        "constant": dict.fromkeys(range(start, start + 60), 2.5),
        "single": {start + 59: 7.0},
    }
    signals |= {"constant": lambda t: 2.5, "single": lambda t: 7, "yearly": lambda t: 3}
    annual_rows = [row("yearly", year, "Q05", 3) for year in range(2020, 2025)] + [
        row("level", 2030, "Q05", 99)
    ]

    input_df = build_forecast_input(
        make_usable_df(spark, panel, annual_rows), table(spark, "series_catalog", [])
    )
    forecasts = project_forecasts(fit_models(input_df)).collect()
    expected = [
        (name, 2025, f"Q0{horizon}", horizon)
        for name in signals
        for horizon in range(1, 5)
    ]
    assert sorted(item[:4] for item in forecasts) == sorted(expected)
    for item in forecasts:
        assert item.forecast == pytest.approx(
            signals[item.series_id](59 + item.horizon), abs=0.35
        ), item
        assert (
            item.lower_95
            < item.lower_80
            < item.forecast
            < item.upper_80
            < item.upper_95
            < item.forecast + 2
        ), item
    assert {item.series_id for item in forecasts if item.is_seasonal} == {"seasonal"}
    assert {
        (item.series_id, item.break_year) for item in forecasts if item.break_year
    } == {("broken", 2020)}


def test_forecasts_beat_naive_baseline_on_held_out_quarters(spark, data_dir):
    scores = queries.forecast_backtest(
        spark, str(Path(data_dir).with_name("sf0.01"))
    ).toPandas()

    def weighted_mean(metric):
        return np.average(scores[metric], weights=scores["forecast_count"])

    assert scores["forecast_count"].sum() > 1_500
    assert weighted_mean("mean_error") < 0.9 * weighted_mean("naive_error")
    assert weighted_mean("coverage_80") == pytest.approx(0.8, abs=0.07)
    assert weighted_mean("coverage_95") == pytest.approx(0.95, abs=0.04)


def test_gap_at_backtest_cutoff_does_not_shift_scored_quarters(spark):
    series = {2010 * 4 + t: 10.0 * t for t in range(60) if t not in (54, 55)}
    scores_df = backtest(
        build_forecast_input(
            make_usable_df(spark, {"line": series}), table(spark, "series_catalog", [])
        ),
        origins=1,
    )
    assert_rows_equal(
        scores_df.select("horizon", "mean_error", "coverage_95"),
        [(n, 0.0, 1.0) for n in range(1, 5)],
        1e-6,
    )


def test_forecasts_follow_recent_level_shift_and_ignore_transient_shock(spark):
    noise = np.random.default_rng(1).normal(0, 0.1, 60)
    shift_spans = {f"since {start}": range(start, 60) for start in range(53, 59)} | {
        "passing": range(55, 57)
    }
    panel = {
        name: {8040 + t: (9 if t in span else 1) + noise[t] for t in range(60)}
        for name, span in shift_spans.items()
    }
    forecasts = project_forecasts(
        fit_models(
            build_forecast_input(
                make_usable_df(spark, panel), table(spark, "series_catalog", [])
            )
        )
    ).collect()
    for item in forecasts:
        level = 1 if item.series_id == "passing" else 9
        assert item.lower_95 < level < item.upper_95 and item.forecast == pytest.approx(
            level, abs=0.5
        ), item
    assert len(forecasts) == 4 * len(panel)
