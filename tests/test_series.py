"""Sales-series jobs: the worked example, long series, and comparison with reference SQL."""

from __future__ import annotations

import random

import pytest

from playlens.jobs import series as jobs
from playlens.plans import series as plan
from playlens.plans import series_sql as sql
from playlens.session import scratch_path
from tests.conftest import rows_of, sql_rows

EXAMPLE = [10, 20, 30, 20, 14, 26, 38, 24, 18, 32, 46, 28]


@pytest.fixture(scope="module")
def example(spark):
    return spark.createDataFrame([(1, t + 1, float(x)) for t, x in enumerate(EXAMPLE)], "outlet_id bigint, t int, x double")


def _col(df, name):
    return [round(getattr(r, name), 6) if getattr(r, name) is not None else None for r in df.orderBy("outlet_id", "t").collect()]


def test_moving_average_and_ratio(example):
    ratios = plan.detrend_ratio(example)
    assert _col(ratios, "ma")[:4] == [None, 20.0, 23.333333, 21.333333]
    assert _col(ratios, "ma")[-1] is None
    assert _col(ratios, "ratio")[1:4] == [1.0, 1.285714, 0.9375]


def test_seasonal_index_both_bases(example):
    summary = plan.season_summary(plan.detrend_ratio(example), period=4)
    by_sum = [round(r["index"], 6) for r in plan.seasonal_index(summary, "sum").orderBy("season").collect()]
    assert by_sum == [0.563424, 1.182233, 1.530225, 0.724118]
    by_mean = [round(r["index"], 6) for r in plan.seasonal_index(summary, "mean").orderBy("season").collect()]
    assert by_mean == [0.727974, 1.018339, 1.318088, 0.935599]
    assert abs(sum(by_mean) / 4 - 1) < 1e-6


def test_season_pivot_pads_missing_cycles(spark):
    df = spark.createDataFrame([(5, t, float(t % 4 + 1)) for t in range(1, 11)], "outlet_id bigint, t int, x double")
    got = {r.season: r.ratios for r in plan.season_pivot(plan.detrend_ratio(df), period=4).collect()}
    assert len(got[1]) == 3 and len(got[4]) == 3 and got[4][2] is None and got[1][0] is None


def test_smoothing_example(example):
    smoothed = plan.double_exp_smooth(example)
    assert _col(smoothed, "s1")[:4] == [10.0, 17.0, 26.1, 21.83]
    assert _col(smoothed, "s2")[:4] == [10.0, 14.9, 22.74, 22.103]
    assert round(plan.smoothing_mse(smoothed).first().mse, 6) == 11.836416
    coef = {r.t: r for r in plan.trend_coefficients(smoothed).collect()}
    assert (round(coef[10].a, 6), round(coef[10].b, 6)) == (30.337595, 0.74582)
    fc = plan.trend_forecast(plan.trend_coefficients(smoothed), plan.series_lengths(example))
    assert [round(r.yhat, 6) for r in fc.where("h between 3 and 6").orderBy("h").collect()] == [
        32.575056, 33.320876, 34.066696, 34.812516]
    brown = plan.trend_forecast(plan.trend_coefficients(smoothed, 7 / 3), plan.series_lengths(example), 14, 0)
    assert [round(r.yhat, 6) for r in brown.where("h <= 4").orderBy("h").collect()] == [
        27.064949, 23.726781, 20.388612, 17.050444]


def test_constant_series_forecasts_the_constant(spark):
    df = spark.createDataFrame([(2, t, 7.5) for t in range(1, 40)], "outlet_id bigint, t int, x double")
    coef = plan.trend_coefficients(plan.double_exp_smooth(df))
    assert {round(r.y, 9) for r in plan.one_step_forecast(coef).collect()} == {7.5}


def test_holdout_error_is_zero_for_a_constant_and_counts_points(spark):
    rows = [(2, t, 7.5) for t in range(1, 40)] + [(3, t, float(t % 5)) for t in range(1, 13)] + [(4, 1, 1.0)]
    df = spark.createDataFrame(rows, "outlet_id bigint, t int, x double")
    got = {(r.outlet_id, r.method): r for r in plan.forecast_holdout_error(plan.double_exp_smooth(df), plan.series_lengths(df), holdback=3).collect()}
    assert sorted(got) == [(2, "brown"), (2, "default"), (3, "brown"), (3, "default")]
    assert got[(2, "default")].mae == pytest.approx(0.0, abs=1e-9) and got[(2, "brown")].rmse == pytest.approx(0.0, abs=1e-9)
    assert all(r.n_points == 3 for r in got.values()) and got[(3, "brown")].mae > 0


def _loop(xs, d):
    out, s = [], 0.0
    for i, x in enumerate(xs):
        s = x if i == 0 else (1 - d) * x + d * s
        out.append(s)
    return out


@pytest.mark.parametrize("decay", [0.3, 0.95, 0.01])
def test_long_series_match_a_sequential_loop(spark, decay):
    import math

    n = 10_000
    xs = [100 + 50 * math.sin(t / 7.0) + (t % 13) for t in range(n)]
    rows = [(1, t + 1, x) for t, x in enumerate(xs)] + [(2, t + 1, -x) for t, x in enumerate(xs[:500])]
    df = spark.createDataFrame(rows, "outlet_id bigint, t int, x double")
    got = {(r.outlet_id, r.t): r.s1 for r in plan.exp_smooth(df, decay).collect()}
    want = _loop(xs, decay)
    assert len(got) == n + 500
    assert max(abs(got[(1, t + 1)] - want[t]) for t in range(n)) < 1e-7
    want2 = _loop([-x for x in xs[:500]], decay)
    assert max(abs(got[(2, t + 1)] - want2[t]) for t in range(500)) < 1e-7


@pytest.mark.parametrize("decay", [0.3, 0.99, 0.0])
def test_second_smoothing_of_long_series(spark, decay):
    rng = random.Random(1)
    series = {1: 1000, 2: 128, 3: 129, 4: 1, 5: 256}
    values = {k: [rng.uniform(-5, 50) for _ in range(n)] for k, n in series.items()}
    df = spark.createDataFrame([(k, t + 1, x) for k, xs in values.items() for t, x in enumerate(xs)], "outlet_id bigint, t int, x double")
    got = {(r.outlet_id, r.t): (r.x, r.s1, r.s2) for r in plan.double_exp_smooth(df, decay).collect()}
    for k, xs in values.items():
        once = _loop(xs, decay)
        for t, want in enumerate(zip(xs, once, _loop(once, decay))):
            assert got.pop((k, t + 1)) == pytest.approx(want, abs=1e-9)
    assert not got


@pytest.mark.parametrize("order", [2, 3, 12])
def test_moving_averages_across_blocks(spark, order, monkeypatch):
    monkeypatch.setattr(plan, "BLOCK", 16)
    xs = [float(t * t % 37) for t in range(100)]
    df = spark.createDataFrame([(1, t + 1, x) for t, x in enumerate(xs)] + [(2, 1, 5.0)], "outlet_id bigint, t int, x double")
    got = {(r.outlet_id, r.t): r.ma for r in plan.moving_average(df, order).collect()}
    reach, weights = order // 2, [1.0] * (2 * (order // 2) + 1)
    if order % 2 == 0:
        weights[0] = weights[-1] = 0.5
    assert len(got) == 101 and got[2, 1] is None
    for t in range(100):
        whole = reach <= t < 100 - reach
        want = sum(w * x for w, x in zip(weights, xs[t - reach :])) / order if whole else None
        assert got[1, t + 1] == (pytest.approx(want) if whole else None)


def _forecast(xs, decay=0.3, slope=3 / 7, back=2):
    once = _loop(xs, decay)
    twice = _loop(once, decay)
    a, b = 2 * once[-1 - back] - twice[-1 - back], slope * (once[-1 - back] - twice[-1 - back])
    return lambda h: a + b * h


def _seasonal(xs):
    n, of = len(xs), [[] for _ in range(12)]
    for t in range(6, n - 6):
        mean = (xs[t - 6] / 2 + sum(xs[t - 5 : t + 6]) + xs[t + 6] / 2) / 12
        if mean:
            of[t % 12].append(xs[t] / mean)
    if n < 3:
        return {}
    means = [sum(r) / len(r) if r else 0 for r in of]
    if not all(means) or not sum(means):
        return {n + k: (None, None) for k in range(1, 13)}
    index = [12 * m / sum(means) for m in means]
    ahead = _forecast([x / index[t % 12] for t, x in enumerate(xs)])
    return {n + k: (index[(n + k - 1) % 12], index[(n + k - 1) % 12] * ahead(k + 2)) for k in range(1, 13)}


def _tuned(xs):
    equal = 1e-9 * sum(x * x for x in xs) / len(xs)
    errors = {}
    for d in plan.DECAYS:
        ahead = [_forecast(xs[:t], d, (1 - d) / d, 0)(1) for t in range(1, len(xs))]
        errors[d] = sum((x - y) ** 2 for x, y in zip(xs[1:], ahead)) / len(ahead) if ahead else None
    if len(xs) == 1:
        return 0.3, None, xs[0]
    d = min(d for d, e in errors.items() if e <= min(errors.values()) + equal)
    return d, errors[d] if errors[d] > equal else 0.0, _forecast(xs, d, (1 - d) / d, 0)(1)


def _by_outlet(rows):
    out = {}
    for r in sorted(rows):
        out.setdefault(r.outlet_id, []).append(r.x)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_seasonal_and_tuned_forecasts_match_plain_loops(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    series = _by_outlet(jobs.load_sales_series(spark, tables).collect())
    got = {(r.outlet_id, r.t): (r["index"], r.yhat) for r in jobs.seasonal_forecast(spark, tables).collect()}
    want = {(k, t): v for k, xs in series.items() for t, v in _seasonal(xs).items()}
    assert got.keys() == want.keys() and any(v[0] for v in want.values())
    assert all(got[k] == (pytest.approx(v, rel=1e-6) if v[0] is not None else v) for k, v in want.items())
    first = {r.outlet_id: (r.decay, r.mse, r.yhat) for r in jobs.tuned_forecast(spark, tables).where("h = 1").collect()}
    assert first.keys() == series.keys()
    for k, xs in series.items():
        want = _tuned(xs)
        assert first[k][0] == want[0] and first[k][1:] == (pytest.approx(want[1:], rel=1e-6, abs=1e-9) if want[1] is not None else want[1:])


def test_yearly_pattern_is_forecast_to_repeat(spark):
    year = [float(x) for x in (5, 3, 8, 9, 12, 20, 25, 22, 14, 9, 6, 30)]
    df = spark.createDataFrame([(1, t + 1, year[t % 12]) for t in range(30)], "outlet_id bigint, t int, x double")
    got = [(r.t, round(r.yhat, 9)) for r in plan.seasonal_forecast(df).orderBy("t").collect()]
    assert got == [(t, year[(t - 1) % 12]) for t in range(31, 43)]


def test_tuned_forecast_example(example):
    r = plan.tuned_forecast(example).where("h = 1").first()
    assert (r.t, r.decay, round(r.mse, 6), round(r.yhat, 6)) == (13, 0.8, 112.835269, 35.270918)


def test_quarantine_is_written_beside_the_forecast(spark, data_root):
    folder = scratch_path(spark, "forecast-test")
    jobs.labeled_forecast(spark, f"{data_root}/odd", folder)
    written = spark.read.parquet(f"{folder}/quarantine")
    assert rows_of(written) == rows_of(jobs.quarantined_series(spark, f"{data_root}/odd")) != []


def test_validation_reasons(spark):
    rows = [
        (1, 1, 1.0), (1, 2, 2.0), (1, 2, 2.0), (1, 3, 3.0),  # valid, with an exact repeat
        (2, 1, 1.0), (2, 2, None),  # null value
        (3, 1, 1.0), (3, 1, 2.0), (3, 3, 1.0),  # conflicting month (before the gap)
        (4, 1, 1.0), (4, 3, 1.0),  # gap
        (5, 2, 1.0),  # does not start at 1
        (6, 1, 4.0),  # a one-month series is valid
    ]
    df = spark.createDataFrame(rows, "outlet_id bigint, t int, x double")
    q = {r.outlet_id: (r.reason, r.n_rows) for r in plan.quarantined_series(df).collect()}
    assert q == {2: ("null_value", 2), 3: ("conflicting_month", 3), 4: ("gap", 2), 5: ("gap", 1)}
    valid = sorted((r.outlet_id, r.t) for r in plan.valid_series(df).collect())
    assert valid == [(1, 1), (1, 2), (1, 3), (6, 1)]
    one = plan.smoothing_mse(plan.exp_smooth(plan.valid_series(df))).where("outlet_id = 6").first()
    assert one.n == 1 and one.mse is None


CASES = [
    ("quarantined_series", jobs.quarantined_series, sql.QUARANTINED_SERIES_SQL),
    ("centered_moving_average", jobs.centered_moving_average, sql.CENTERED_MOVING_AVERAGE_SQL),
    ("detrend_ratio", jobs.detrend_ratio, sql.DETREND_RATIO_SQL),
    ("season_pivot", jobs.season_pivot, sql.SEASON_PIVOT_SQL),
    ("season_summary", jobs.season_summary, sql.SEASON_SUMMARY_SQL),
    ("seasonal_index", jobs.seasonal_index, sql.SEASONAL_INDEX_SQL),
    ("seasonal_index_mean", jobs.seasonal_index_mean, sql.SEASONAL_INDEX_MEAN_SQL),
    ("seasonal_report", jobs.seasonal_report, sql.SEASONAL_REPORT_SQL),
    ("exp_smooth", jobs.exp_smooth, sql.EXP_SMOOTH_SQL),
    ("double_exp_smooth", jobs.double_exp_smooth, sql.DOUBLE_EXP_SMOOTH_SQL),
    ("smoothing_mse", jobs.smoothing_mse, sql.SMOOTHING_MSE_SQL),
    ("trend_coefficients", jobs.trend_coefficients, sql.TREND_COEFFICIENTS_SQL),
    ("one_step_forecast", jobs.one_step_forecast, sql.ONE_STEP_FORECAST_SQL),
    ("trend_forecast", jobs.trend_forecast, sql.TREND_FORECAST_SQL),
    ("labeled_forecast", jobs.labeled_forecast, sql.LABELED_FORECAST_SQL),
    ("brown_forecast", jobs.brown_forecast, sql.BROWN_FORECAST_SQL),
    ("forecast_holdout_error", jobs.forecast_holdout_error, sql.FORECAST_HOLDOUT_ERROR_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, query, scale):
    folder = f"{data_root}/{scale}"
    assert rows_of(job(spark, folder)) == sql_rows(folder, query)


def test_load_sales_series_writes_and_rereads(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert rows_of(jobs.load_sales_series(spark, folder)) == sql_rows(folder, sql.LOAD_SALES_SERIES_SQL)
