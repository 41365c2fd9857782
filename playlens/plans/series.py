"""Seasonal analysis and trend forecasting of many monthly sales series at once.

Series are keyed by ``outlet_id`` with months ``t = 1..n``.  Every step is expressed over
the long table ``(outlet_id, t, ...)`` so that thousands of outlets are one plan:

* validation quarantines series with null values, conflicting repeats or gaps;
* moving averages are window frames over blocks of months that overlap at their edges, so
  no task sorts a whole series and the average needs no join back;
* seasonal tables group by ``(outlet_id, season)``;
* exponential smoothing is the recurrence of :mod:`playlens.operators.recurrence`, folded per
  ``(outlet_id, block)``: a very long series is spread over many tasks.

The defaults keep the report's long-standing settings (sum-basis seasonal index, ``decay = 0.3``
weighting the previous smoothed value, slope factor 3/7, forecast origin two months
before the end); parameters give the textbook forms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.operators.recurrence import smooth_twice

KEY = "outlet_id"
BLOCK = 1024  # months that a task sorts together

# English month names, January first.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _months(sales: DataFrame) -> DataFrame:
    """Per ``(outlet_id, t)``: distinct values, nulls, input copies and the (single, when
    valid) value.  Exact repeats collapse in the first, partially aggregated, level."""
    rows = sales.groupBy(KEY, "t", "x").agg(F.count(F.lit(1)).alias("copies"))
    return rows.groupBy(KEY, "t").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(F.col("x").isNull()).alias("nulls"),
        F.sum("copies").alias("copies"),
        F.max("x").alias("x"),
    )


def _status(months: DataFrame) -> DataFrame:
    outlets = months.groupBy(KEY).agg(
        F.sum("nulls").alias("nulls"),
        F.max("values").alias("values"),
        F.min("t").alias("lo"),
        F.max("t").alias("hi"),
        F.count(F.lit(1)).alias("n_months"),
        F.sum("copies").alias("n_rows"),
    )
    reason = (
        F.when(F.col("nulls") > 0, F.lit("null_value"))
        .when(F.col("values") > 1, F.lit("conflicting_month"))
        .when((F.col("lo") != 1) | (F.col("hi") != F.col("n_months")), F.lit("gap"))
    )
    return outlets.select(KEY, reason.alias("reason"), F.col("n_rows").cast("bigint"), F.col("n_months").alias("n"))


def series_status(sales: DataFrame) -> DataFrame:
    """Per outlet: its input row count and, for invalid series, the first failing reason
    in the order ``null_value``, ``conflicting_month``, ``gap``.

    Three aggregations of decreasing size: distinct rows with their multiplicity, then
    months, then outlets.  Each is partially aggregated before its shuffle, and the month
    level is keyed by ``(outlet_id, t)``, so a huge outlet is spread over many tasks.
    """
    return _status(_months(sales)).drop("n")


def quarantined_series(sales: DataFrame) -> DataFrame:
    """Outlets whose series is invalid, with the reason and their input row count."""
    return series_status(sales).where(F.col("reason").isNotNull()).select(KEY, "reason", "n_rows")


def valid_series(sales: DataFrame) -> DataFrame:
    """The months of every valid series (exact repeats collapsed), ``(outlet_id, t, x)``.

    Built from the same month table as the status, so the plan scans the input once.
    """
    months = _months(sales)
    good = _status(months).where(F.col("reason").isNull()).select(KEY)
    return months.join(good, on=KEY, how="left_semi").select(KEY, "t", "x")


def sized_series(sales: DataFrame) -> DataFrame:
    """:func:`valid_series` with ``n``, the number of months of the series, in each row."""
    months = _months(sales)
    good = _status(months).where(F.col("reason").isNull()).select(KEY, "n")
    return months.join(good, on=KEY).select(KEY, "t", "x", "n")


def _edges(series: DataFrame, keys: list[str], reach: int) -> DataFrame:
    """Months with the ``__block`` they are looked at in, and ``__own``: months within ``reach`` of a block's edge
    are also copied, not as their own, into the block beyond it."""
    at, block = F.pmod(F.col("t") - 1, F.lit(BLOCK)), F.floor((F.col("t") - 1) / F.lit(BLOCK))
    before = F.when((at < reach) & (block > 0), block - 1)
    after = F.when(at >= BLOCK - reach, block + 1)
    copies = series.withColumn("__home", block).withColumn("__block", F.explode(F.array_compact(F.array(block, before, after))))
    return copies.withColumn("__own", F.col("__block") == F.col("__home")).drop("__home")


def moving_average(series: DataFrame, order: int = 3) -> DataFrame:
    """``ma``: the mean of ``order`` months around each month, null where the series does not have them all.

    An even order has no middle month, so it covers ``order + 1`` months of which the first and last count half; over a
    year of months, each season then has the same weight.
    """
    reach = order // 2
    if order < 2 or 2 * reach >= BLOCK:
        raise ValueError(f"the order must lie between 2 and {BLOCK - 1}")
    months = Window.partitionBy(KEY, "__block").orderBy("t")
    around = months.rowsBetween(-reach, reach)
    total = F.sum("x").over(around)
    if order % 2 == 0:
        total = total - (F.lag("x", reach).over(months) + F.lead("x", reach).over(months)) / 2.0
    mean = F.when(F.count("x").over(around) == 2 * reach + 1, total / F.lit(float(order)))
    return _edges(series, [KEY], reach).withColumn("ma", mean).where("__own").select(KEY, "t", "x", "ma")


def centered_moving_average(series: DataFrame) -> DataFrame:
    """``ma[t] = (x[t-1] + x[t] + x[t+1]) / 3``; null at both ends of each series."""
    return moving_average(series, 3)


def detrend_ratio(series: DataFrame) -> DataFrame:
    """``ratio = x / ma``; null when ``ma`` is null or 0."""
    return centered_moving_average(series).select(KEY, "t", "x", "ma", F.try_divide("x", "ma").alias("ratio"))


def _season(period: int) -> list[Column]:
    t0 = F.col("t") - 1
    return [
        (F.pmod(t0, F.lit(period)) + 1).cast("int").alias("season"),
        (F.floor(t0 / F.lit(period)) + 1).cast("int").alias("cycle"),
    ]


def season_summary(ratios: DataFrame, period: int = 12) -> DataFrame:
    """Per outlet and season: count, sum and mean of the non-null ratios."""
    return ratios.select(KEY, *_season(period), "ratio").groupBy(KEY, "season").agg(
        F.count("ratio").alias("n_ratios"), F.sum("ratio").alias("ratio_sum"), F.avg("ratio").alias("ratio_mean")
    )


def seasonal_index(summary: DataFrame, basis: str = "sum") -> DataFrame:
    """Each season's ratio sum (or mean) over the mean of the outlet's non-null sums
    (or means).

    The default uses the sum, which makes the months at the series ends -
    with one ratio fewer - come out low; ``basis="mean"`` is the unbiased form.  The
    window runs over the summary table: ``period`` rows per outlet.
    """
    if basis not in ("sum", "mean"):
        raise ValueError("basis must be 'sum' or 'mean'")
    value = F.col("ratio_sum" if basis == "sum" else "ratio_mean")
    mean = F.avg(value).over(Window.partitionBy(KEY))
    return summary.select(KEY, "season", F.try_divide(value, mean).alias("index"))


def season_pivot(ratios: DataFrame, period: int = 12) -> DataFrame:
    """Per outlet and season, the ratios as an array indexed by cycle (element i is
    cycle i+1), up to the series' last cycle, null where a month is missing."""
    staged = ratios.select(KEY, *_season(period), "ratio")
    per_season = staged.groupBy(KEY, "season").agg(
        F.map_from_entries(F.collect_list(F.struct("cycle", "ratio"))).alias("by_cycle"),
        F.max("cycle").alias("last"),
    )
    last = F.max("last").over(Window.partitionBy(KEY))
    return per_season.withColumn("cycles", last).select(
        KEY,
        "season",
        F.transform(F.sequence(F.lit(1), F.col("cycles")), lambda c: F.try_element_at("by_cycle", c)).alias("ratios"),
    )


def seasonal_report(series: DataFrame, period: int = 12, basis: str = "sum") -> DataFrame:
    """Month-by-cycle ratios, their count, sum and mean, and the seasonal index: one aggregation per outlet and
    season, then the outlet's last cycle and mean over its ``period`` rows."""
    if basis not in ("sum", "mean"):
        raise ValueError("basis must be 'sum' or 'mean'")
    staged = detrend_ratio(series).select(KEY, *_season(period), "ratio")
    seasons = staged.groupBy(KEY, "season").agg(
        F.map_from_entries(F.collect_list(F.struct("cycle", "ratio"))).alias("by_cycle"),
        F.max("cycle").alias("last"),
        F.count("ratio").alias("n_ratios"),
        F.sum("ratio").alias("ratio_sum"),
        F.avg("ratio").alias("ratio_mean"),
    )
    outlet, value = Window.partitionBy(KEY), F.col("ratio_sum" if basis == "sum" else "ratio_mean")
    whole = seasons.withColumn("cycles", F.max("last").over(outlet)).withColumn("index", F.try_divide(value, F.avg(value).over(outlet)))
    ratios = F.transform(F.sequence(F.lit(1), F.col("cycles")), lambda c: F.try_element_at("by_cycle", c))
    return whole.select(KEY, "season", ratios.alias("ratios"), "n_ratios", "ratio_sum", "ratio_mean", "index")


def exp_smooth(series: DataFrame, decay: float = 0.3) -> DataFrame:
    """``s1[1] = x[1]``; ``s1[t] = (1 - decay) * x[t] + decay * s1[t-1]``.

    ``decay`` weights the previous smoothed value, so the textbook smoothing constant is
    ``1 - decay``.
    """
    return double_exp_smooth(series, decay).drop("s2")


def double_exp_smooth(series: DataFrame, decay: float = 0.3) -> DataFrame:
    """``s1`` as in :func:`exp_smooth`, then the same smoothing applied to ``s1`` gives ``s2``."""
    return smooth_twice(series, [KEY], "t", "x", decay)


def smoothing_mse(smoothed: DataFrame) -> DataFrame:
    """``sum((x - s1)^2) / (n - 1)`` per series; null for a one-month series.

    This compares each month with a smoothed value that already includes it, so it is an
    in-sample fit measure, not a forecast error.
    """
    return smoothed.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.col("x") - F.col("s1"), 2)).alias("sse")
    ).select(KEY, F.col("n").cast("bigint"), F.try_divide("sse", F.col("n") - 1).alias("mse"))


def trend_coefficients(smoothed: DataFrame, slope_factor: float = 3.0 / 7.0) -> DataFrame:
    """Level ``a = 2*s1 - s2`` and slope ``b = slope_factor * (s1 - s2)`` at every month.

    Brown's linear method uses ``slope_factor = (1 - decay) / decay`` under this
    parameterisation; the default is 3/7.
    """
    return smoothed.select(
        KEY,
        "t",
        (F.lit(2.0) * F.col("s1") - F.col("s2")).alias("a"),
        (F.lit(float(slope_factor)) * (F.col("s1") - F.col("s2"))).alias("b"),
    )


def one_step_forecast(coefficients: DataFrame) -> DataFrame:
    """The forecast of month ``t + 1`` from month ``t``'s trend: ``y = a + b``."""
    return coefficients.select(KEY, "t", (F.col("t") + 1).cast("int").alias("target_t"), (F.col("a") + F.col("b")).alias("y"))


def trend_forecast(coefficients: DataFrame, lengths: DataFrame, horizon: int = 14, holdback: int = 2) -> DataFrame:
    """``yhat = a[o] + b[o] * h`` for ``h = 1..horizon`` from origin ``o = n - holdback``.

    ``lengths`` holds ``(outlet_id, n)``.  Series with ``o < 1`` give no rows.
    """
    origins = lengths.select(KEY, (F.col("n") - holdback).cast("int").alias("t")).where(F.col("t") >= 1)
    at_origin = coefficients.join(origins, on=[KEY, "t"], how="inner")
    return at_origin.select(KEY, "t", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")).select(
        KEY,
        F.col("h").cast("int"),
        (F.col("t") + F.col("h")).cast("int").alias("t"),
        (F.col("a") + F.col("b") * F.col("h")).alias("yhat"),
    )


def labeled_forecast(forecast: DataFrame, first_step: int = 3, last_step: int = 14) -> DataFrame:
    """Forecast steps ``first_step..last_step`` with the calendar month of their target."""
    month_no = (F.pmod(F.col("t") - 1, F.lit(12)) + 1).cast("int")
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    return forecast.where(F.col("h").between(first_step, last_step)).select(
        KEY, "h", "t", month_no.alias("month_no"), F.element_at(names, month_no).alias("month"), "yhat"
    )


def series_lengths(series: DataFrame) -> DataFrame:
    """``(outlet_id, n)`` for valid series."""
    return series.groupBy(KEY).agg(F.max("t").cast("bigint").alias("n"))


def holdout_error(smoothed: DataFrame, decay: float = 0.3, holdback: int = 2) -> DataFrame:
    """How well the trend forecast predicts each series' last ``holdback`` months.

    From origin ``o = n - holdback`` the forecast ``a[o] + b[o] * h`` (``h = 1..holdback``)
    is compared with the observed ``x[o + h]``, for the default slope factor 3/7 and for
    Brown's ``(1 - decay) / decay``.  Smoothing at ``o`` uses months up to ``o`` only, so
    this is a true out-of-sample error.  Per outlet and method: points, mean absolute
    error, root mean squared error and mean bias (forecast minus observed).

    ``smoothed`` has the length ``n`` of its series in each row, so that only the months from the origin on are ever grouped.
    """
    if holdback < 1:
        raise ValueError("holdback must be at least 1")
    methods = F.array(
        F.struct(F.lit("default").alias("method"), F.lit(3.0 / 7.0).alias("slope")),
        F.struct(F.lit("brown").alias("method"), F.lit((1.0 - decay) / decay).alias("slope")),
    )
    h = F.col("t") - (F.col("n") - holdback)
    recent = smoothed.where((h >= 0) & (F.col("n") > holdback)).select(KEY, h.alias("h"), "x", "s1", "s2")
    outlets = recent.groupBy(KEY).agg(
        F.max(F.when(F.col("h") == 0, F.struct("s1", "s2"))).alias("o"), F.collect_list(F.struct("h", "x")).alias("months")
    )
    steps = outlets.select(KEY, "o", F.inline("months")).where("h > 0").select("*", F.explode(methods).alias("m"))
    s1, s2 = F.col("o.s1"), F.col("o.s2")
    err = F.lit(2.0) * s1 - s2 + F.col("m.slope") * (s1 - s2) * F.col("h") - F.col("x")
    return steps.groupBy(KEY, F.col("m.method").alias("method")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def forecast_holdout_error(
    smoothed: DataFrame, lengths: DataFrame, decay: float = 0.3, holdback: int = 2
) -> DataFrame:
    """:func:`holdout_error` with the lengths ``(outlet_id, n)`` in a table of their own."""
    return holdout_error(smoothed.join(lengths, KEY), decay, holdback)


def seasonal_factors(series: DataFrame, period: int = 12) -> DataFrame:
    """``(outlet_id, index)``: an array with the index of each season, by which its months lie above or below the
    yearly average.  Null if a season has no month with such an average, or if an index would be 0 or undefined."""
    ratios = moving_average(series, period).withColumn("ratio", F.try_divide("x", "ma"))
    means = season_summary(ratios, period).groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("season", "ratio_mean"))).alias("of"),  # an entry per season
        F.count("ratio_mean").alias("known"),
        F.min(F.abs("ratio_mean")).alias("least"),
        F.avg("ratio_mean").alias("mean"),
    )
    usable = (F.col("known") == period) & (F.col("least") > 0) & (F.col("mean") != 0)
    index = F.transform(F.sequence(F.lit(1), F.lit(period)), lambda s: F.try_divide(F.try_element_at("of", s), "mean"))
    return means.select(KEY, F.when(usable, index).alias("index"))


def seasonal_forecast(series: DataFrame, decay: float = 0.3, slope_factor: float = 3.0 / 7.0) -> DataFrame:
    """The months of :func:`labeled_forecast` with their season: the trend is forecast from sales without the season, and each
    month's ``index`` puts the season back.  Both columns are null for outlets without usable seasons."""
    factors = seasonal_factors(series)
    season = F.pmod(F.col("t") - 1, F.lit(12)).cast("int")
    plain = series.join(factors, KEY).select(KEY, "t", (F.col("x") / F.coalesce(F.col("index")[season], F.lit(1.0))).alias("x"))
    coefficients = trend_coefficients(double_exp_smooth(plain, decay), slope_factor)
    trend = labeled_forecast(trend_forecast(coefficients, series_lengths(series)))
    index = F.col("index")[season]
    return trend.join(factors, KEY).select(KEY, "t", "month", index.alias("index"), (index * F.col("yhat")).alias("yhat"))


DECAYS = [i / 10 for i in range(1, 10)]


def tuned_forecast(series: DataFrame, horizon: int = 14, default: float = 0.3) -> DataFrame:
    """Brown's forecast with the decay that would have forecast each outlet's own months best.

    Every decay in ``DECAYS`` forecasts each month from the one before it, and ``mse`` is the mean squared error.  Errors that
    differ by a billionth of the mean squared sales are equal, and the smallest of equal ones' decays is taken; errors
    up to that size are 0.  A series of one month has nothing to compare: ``default``, and a null ``mse``.
    """
    keys = [KEY, "decay"]
    each = series.withColumn("decay", F.explode(F.array(*map(F.lit, DECAYS))))
    smoothed = smooth_twice(each, keys, "t", "x", F.col("decay"))
    slope = (1.0 - F.col("decay")) / F.col("decay") * (F.col("s1") - F.col("s2"))
    trend = smoothed.select(*keys, "t", "x", (2.0 * F.col("s1") - F.col("s2")).alias("a"), slope.alias("b"))
    before = F.lag(F.col("a") + F.col("b")).over(Window.partitionBy(*keys, "__block").orderBy("t"))
    errors = _edges(trend, keys, 1).withColumn("error", F.col("x") - before).where("__own")
    tried = errors.groupBy(*keys).agg(
        F.avg(F.col("error") * F.col("error")).alias("mse"),
        (F.avg(F.col("x") * F.col("x")) * 1e-9).alias("equal"),
        F.max(F.struct("t", "a", "b")).alias("last"),
    )
    outlets = tried.groupBy(KEY).agg(
        F.array_sort(F.collect_list(F.struct("decay", "mse", "last"))).alias("tried"), F.min("mse").alias("least"), F.first("equal").alias("equal")
    )
    good = F.filter("tried", lambda r: F.when(F.col("least").isNull(), r["decay"] == default).otherwise(r["mse"] <= F.col("least") + F.col("equal")))
    best = outlets.select(KEY, good[0].alias("best"), "equal").withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    last, mse = F.col("best.last"), F.col("best.mse")
    return best.select(
        KEY,
        "h",
        (last["t"] + F.col("h")).alias("t"),
        "best.decay",
        F.when(mse <= F.col("equal"), F.lit(0.0)).otherwise(mse).alias("mse"),
        (last["a"] + last["b"] * F.col("h")).alias("yhat"),
    )
