"""Test each model against a reference computation on a small synthetic panel with gaps and edge cases."""

import statistics
from collections import defaultdict

import numpy as np
import pytest

from quartermill.plans.models import (
    clipping,
    regressions,
    sector_effects,
    shapes,
    trend,
)
from quartermill.plans.revisions import current
from tests.compare import assert_rows_equal, rows_of
from tests.feeds import label, row, table, make_usable_df


def make_panel():
    rng = np.random.default_rng(7)
    panel = {}
    for i in range(30):
        quarters = range(2010 * 4 + rng.integers(12), 2025 * 4 - rng.integers(12))
        values = i + rng.standard_t(2, len(quarters)).round(3)
        panel[f"S{i}"] = {
            q: float(v) for q, v in zip(quarters, values) if i % 2 or rng.random() > 0.1
        }
    panel["constant"] = dict.fromkeys(range(2013 * 4, 2019 * 4), 0.1)
    panel["rescaled"] = {
        quarter: 3 * value + 100 for quarter, value in panel["S1"].items()
    }
    panel["far apart"] = {
        1950 * 4: 1.0,
        **{2020 * 4 + n: float(n * n) for n in range(7)},
    }
    panel["single"] = {2024 * 4: 5.0}
    return panel


PANEL = make_panel()
GROUPS = {
    name: None if name == "S0" else "late" if name == "single" else str(len(name) % 2)
    for name in PANEL
}


@pytest.fixture(scope="module")
def values(strained):
    superseded = row("S1", 2015, "Q01", 999, "2023-01-01")
    unusable = row("S1", 2015, "Q02", "NaN", "2025-01-01")
    ignored_rows = [superseded, unusable, row("S1", 2015, "Q05", 9)]
    return current.get_current_values(make_usable_df(strained, PANEL, ignored_rows))


@pytest.fixture(scope="module")
def catalog(strained):
    rows = [
        {"series_id": name, "sector_code": group, "duration_code": group}
        for name, group in GROUPS.items()
    ]
    return table(strained, "series_catalog", rows)


@pytest.mark.parametrize(
    "years_per_block", [100_000, 10], ids=["in tasks", "across tasks"]
)
def test_sigma_clipping(values, years_per_block):
    expected = []
    for name, series in PANEL.items():
        retained, passes = list(series.values()), 0
        while True:
            mean, stddev = statistics.fmean(retained), (
                statistics.stdev(retained) if len(retained) > 1 else None
            )
            inliers = [
                value
                for value in retained
                if abs(value - mean) <= 3 * (stddev or 0) + 1e-9
            ]
            if inliers == retained:
                break
            retained, passes = inliers, passes + 1
        expected.append(
            (name, len(retained), len(series) - len(retained), passes, mean, stddev)
        )
    assert max(item[3] for item in expected) > 2
    assert_rows_equal(
        clipping.compute_clipped_stats(values, years_per_block=years_per_block),
        expected,
    )


def test_trend_cycle_decomposition(values):
    expected = []
    for name, series in PANEL.items():
        if len(series) >= 8:
            span = range(min(series), max(series) + 1)
            penalty = 40 * np.diff(np.eye(len(span)), 2, axis=0)
            design = np.vstack(
                [np.eye(len(span))[[quarter - span[0] for quarter in series]], penalty]
            )
            fitted = np.linalg.lstsq(design, [*series.values(), *[0] * len(penalty)])[
                0
            ].tolist()
            for quarter, level in zip(span, fitted):
                value = series.get(quarter)
                expected.append(
                    (
                        name,
                        *label(quarter),
                        value,
                        level,
                        None if value is None else value - level,
                    )
                )
    assert_rows_equal(
        trend.decompose_trend_cycle(current.to_calendar_quarters(values)),
        expected,
        tolerance=1e-5,
    )


def test_sector_effects(values, catalog):
    members = defaultdict(list)
    for name, series in PANEL.items():
        for quarter in series if GROUPS[name] else ():
            members[GROUPS[name], quarter].append(name)
    effects = dict.fromkeys(members, 0.0)
    for _ in range(10):
        levels = {
            name: statistics.fmean(
                value - effects[GROUPS[name], quarter]
                for quarter, value in series.items()
            )
            for name, series in PANEL.items()
            if GROUPS[name]
        }
        effects = {
            key: statistics.fmean(PANEL[n][key[1]] - levels[n] for n in names)
            for key, names in members.items()
        }
    actual_df = sector_effects.estimate_quarter_effects(
        current.to_calendar_quarters(values).join(catalog, "series_id")
    )
    assert_rows_equal(
        actual_df,
        [
            (key[0], *label(key[1]), len(members[key]), effect)
            for key, effect in effects.items()
        ],
    )


def test_next_quarter_models(values, catalog):
    expected = []
    for group in ("0", "1"):
        examples = np.array(
            [
                [
                    quarter // 4,
                    value,
                    1,
                    *(series[quarter - lag] for lag in range(1, 5)),
                ]
                for name, series in PANEL.items()
                for quarter, value in series.items()
                if GROUPS[name] == group
                and all(quarter - lag in series for lag in range(1, 5))
            ]
        )
        train = examples[examples[:, 0] <= 2022]
        test = examples[examples[:, 0] > 2022]
        weights = np.linalg.lstsq(
            np.vstack([train[:, 2:], np.eye(5)[1:]]), [*train[:, 1], 0, 0, 0, 0]
        )[0]
        rmse = np.sqrt(np.mean((test[:, 2:] @ weights - test[:, 1]) ** 2))
        expected.append((group, len(train), len(test), *weights.tolist(), float(rmse)))
    quarterly_df = current.to_calendar_quarters(values)
    assert_rows_equal(
        regressions.fit_next_quarter_models(quarterly_df, catalog),
        expected,
        tolerance=1e-7,
    )
    no_holdout_df = regressions.fit_next_quarter_models(quarterly_df, catalog, 2100)
    assert_rows_equal(no_holdout_df.select("test_count", "test_rmse"), [(0, None)] * 2)
    assert_rows_equal(
        regressions.fit_next_quarter_models(quarterly_df, catalog, 1900), []
    )


def test_shape_clusters(values):
    span = range(2013 * 4, 2019 * 4)
    complete_series = {
        n: np.array([s[q] for q in span])
        for n, s in PANEL.items()
        if s.keys() >= set(span) and n != "constant"
    }
    vectors = {
        name: (series - series.mean()) / series.std(ddof=1)
        for name, series in complete_series.items()
    }
    actual = {
        name: rest
        for name, *rest in rows_of(
            shapes.cluster_shapes(current.to_calendar_quarters(values), 2013, 2018)
        )
    }
    assert actual.keys() == vectors.keys() and actual["rescaled"] == pytest.approx(
        actual["S1"]
    )
    centroids = [
        np.mean(
            [vectors[name] for name in actual if actual[name][0] == cluster], axis=0
        )
        for cluster in range(6)
    ]
    for name, (cluster, distance) in actual.items():
        distances = np.linalg.norm(vectors[name] - centroids, axis=1)
        assert (cluster, distance) == (
            distances.argmin(),
            pytest.approx(distances.min(), abs=1e-9),
        )


def test_revision_risk_model_minimizes_regularized_loss(spark):
    rng = np.random.default_rng(3)
    features = np.column_stack([np.ones(600), rng.integers(2, size=(600, 3))])
    revised = rng.random(600) < 1 / (1 + np.exp(-features @ [-2, 9, 1, -1]))
    rows = []
    for i, ((_, preliminary, recent, annual), is_revised) in enumerate(
        zip(features, revised)
    ):
        key = f"S{i}", 2022 + int(recent), "Q05" if annual else "Q01"
        footnotes = "R,P" if preliminary else [None, "p"][i % 2]
        rows.append(row(*key, 1, "2024-01-01", "2025-09-01", footnote_codes=footnotes))
        rows += [
            row(*key, 2 if is_revised else "1.0", "2025-01-01", footnote_codes="P"),
            row(*key, 1, "2025-06-01"),
        ]

    usable_df = current.usable_rows(table(spark, "series_rows", rows))
    model = {
        term: rest
        for term, *rest in rows_of(regressions.fit_revision_risk_model(usable_df))
    }
    weights = np.array(
        [model[term][0] for term in ("intercept", "preliminary", "recent", "annual")]
    )
    gradient = features.T @ (
        1 / (1 + np.exp(-features @ weights)) - revised
    ) / 600 + 0.001 * weights * [0, 1, 1, 1]
    assert np.abs(gradient).max() < 1e-10 and model["intercept"][1] == 600
    assert_rows_equal(
        regressions.fit_revision_risk_model(
            current.usable_rows(table(spark, "series_rows", rows[::3]))
        ),
        [],
    )
