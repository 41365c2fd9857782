"""Sales-series jobs over ``outlet_sales``: validation, seasonal analysis, smoothing, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.plans import series as plan
from playlens.session import scratch_path
from playlens.sources.tables import read_table


def _sales(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "outlet_sales")


def _valid(spark: SparkSession, tables: str) -> DataFrame:
    return plan.valid_series(_sales(spark, tables))


def write_series_tables(valid: DataFrame, quarantine: DataFrame, folder: str) -> tuple[str, str]:
    """Write the valid series and the quarantine as parquet tables under ``folder``."""
    valid_path, quarantine_path = f"{folder}/valid", f"{folder}/quarantine"
    valid.write.parquet(valid_path)
    quarantine.write.parquet(quarantine_path)
    return valid_path, quarantine_path


def load_sales_series(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Validate every series, write the valid months and the quarantine, and return the
    valid months as read back from the written table."""
    sales = _sales(spark, tables)
    folder = output or scratch_path(spark, "sales-series")
    valid_path, _ = write_series_tables(plan.valid_series(sales), plan.quarantined_series(sales), folder)
    return spark.read.parquet(valid_path)


def quarantined_series(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected series with their reason and input row count."""
    return plan.quarantined_series(_sales(spark, tables))


def centered_moving_average(spark: SparkSession, tables: str) -> DataFrame:
    return plan.centered_moving_average(_valid(spark, tables))


def detrend_ratio(spark: SparkSession, tables: str) -> DataFrame:
    return plan.detrend_ratio(_valid(spark, tables)).select("outlet_id", "t", "ma", "ratio")


def season_pivot(spark: SparkSession, tables: str, period: int = 12) -> DataFrame:
    return plan.season_pivot(plan.detrend_ratio(_valid(spark, tables)), period)


def season_summary(spark: SparkSession, tables: str, period: int = 12) -> DataFrame:
    return plan.season_summary(plan.detrend_ratio(_valid(spark, tables)), period)


def seasonal_index(spark: SparkSession, tables: str, period: int = 12) -> DataFrame:
    return plan.seasonal_index(season_summary(spark, tables, period), "sum")


def seasonal_index_mean(spark: SparkSession, tables: str, period: int = 12) -> DataFrame:
    return plan.seasonal_index(season_summary(spark, tables, period), "mean")


def seasonal_report(spark: SparkSession, tables: str, period: int = 12) -> DataFrame:
    """The whole seasonal analysis of the valid series; the others go to the written quarantine."""
    return plan.seasonal_report(load_sales_series(spark, tables), period, "sum")


def exp_smooth(spark: SparkSession, tables: str, decay: float = 0.3) -> DataFrame:
    return plan.exp_smooth(_valid(spark, tables), decay).select("outlet_id", "t", "x", "s1")


def smoothing_mse(spark: SparkSession, tables: str, decay: float = 0.3) -> DataFrame:
    return plan.smoothing_mse(plan.exp_smooth(_valid(spark, tables), decay))


def double_exp_smooth(spark: SparkSession, tables: str, decay: float = 0.3) -> DataFrame:
    return plan.double_exp_smooth(_valid(spark, tables), decay).select("outlet_id", "t", "x", "s1", "s2")


def trend_coefficients(spark: SparkSession, tables: str, decay: float = 0.3, slope_factor: float = 3.0 / 7.0) -> DataFrame:
    return plan.trend_coefficients(plan.double_exp_smooth(_valid(spark, tables), decay), slope_factor)


def one_step_forecast(spark: SparkSession, tables: str, decay: float = 0.3, slope_factor: float = 3.0 / 7.0) -> DataFrame:
    return plan.one_step_forecast(trend_coefficients(spark, tables, decay, slope_factor))


def trend_forecast(
    spark: SparkSession,
    tables: str,
    decay: float = 0.3,
    slope_factor: float = 3.0 / 7.0,
    horizon: int = 14,
    holdback: int = 2,
) -> DataFrame:
    valid = _valid(spark, tables)
    coefficients = plan.trend_coefficients(plan.double_exp_smooth(valid, decay), slope_factor)
    return plan.trend_forecast(coefficients, plan.series_lengths(valid), horizon, holdback)


def labeled_forecast(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The default forecast report: steps 3 to 14 from two months before the end, by month name.  Series that can't
    be forecast are written to the quarantine under ``output``."""
    valid = load_sales_series(spark, tables, output)
    coefficients = plan.trend_coefficients(plan.double_exp_smooth(valid))
    return plan.labeled_forecast(plan.trend_forecast(coefficients, plan.series_lengths(valid)))


def seasonal_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """The forecast report with each month's season."""
    return plan.seasonal_forecast(load_sales_series(spark, tables))


def tuned_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Fourteen months ahead, smoothed as suited each outlet best so far."""
    return plan.tuned_forecast(load_sales_series(spark, tables))


def brown_forecast(spark: SparkSession, tables: str, decay: float = 0.3, horizon: int = 14) -> DataFrame:
    """Brown's linear forecast from the last observed month."""
    return trend_forecast(spark, tables, decay, (1.0 - decay) / decay, horizon, 0)


def forecast_holdout_error(spark: SparkSession, tables: str, decay: float = 0.3, holdback: int = 2) -> DataFrame:
    """Out-of-sample error of the trend forecast on each series' last months, for the
    default and Brown's slope factors."""
    return plan.holdout_error(plan.double_exp_smooth(plan.sized_series(_sales(spark, tables)), decay), decay, holdback)
