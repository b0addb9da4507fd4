"""Forecast daily visits per specialty to estimate spare doctor capacity."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulebatch.functions.dates import explode_date_range, month_end, month_start
from rulebatch.process_date import dated
from rulebatch.sources.extracts import Extracts
from rulebatch.sources.scratch import materialize

# Periods are whole weeks so that day-of-week seasonality cancels out.
YEAR_DAYS = 364
SEASON_WEEKS = 4
# Weight of the clinic-wide prior. Above this many visits, a specialty's own ratio outweighs it.
PRIOR_VISITS = 20_000


def forecast_visits(
    daily_visits: DataFrame, specialties: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Forecast daily ``visits`` from all earlier history. The horizon must be under one year.

    The forecast is the product of the trailing year's visits, the weekly share of annual visits
    around the same date, the day-of-week share and the year-over-year growth factor.
    """
    days_ago = F.datediff(F.lit(start_date), "visited_on")
    visits = F.col("visits")
    history = daily_visits.where(days_ago > 0).withColumn(
        "years_ago", F.ceil(days_ago / YEAR_DAYS)
    )
    (history_days,) = history.agg(F.coalesce(F.max(days_ago), F.lit(0))).first()
    # Growth compares the last half year with the same weeks a year earlier, as history allows.
    growth_days = min(YEAR_DAYS // 2, (history_days - YEAR_DAYS) // 7 * 7)
    specialty_totals = history.groupBy("specialty_code").agg(
        F.sum(visits).alias("ever"),
        F.sum(F.when(days_ago <= YEAR_DAYS, visits)).alias("year"),
        F.sum(F.when(days_ago <= growth_days, visits)).alias("lately"),
        F.sum(F.when((days_ago - YEAR_DAYS).between(1, growth_days), visits)).alias(
            "a_year_earlier"
        ),
    )
    weekday_totals = history.groupBy(
        "specialty_code", F.dayofweek("visited_on").alias("weekday")
    ).agg(F.sum(visits).alias("on_weekday"))
    date_spine = specialties.select(
        "specialty_code", explode_date_range(start_date, end_date).alias("forecast_on")
    )
    features = (
        date_spine.withColumn("weekday", F.dayofweek("forecast_on"))
        .join(specialty_totals, "specialty_code", "left")
        .join(weekday_totals, ["specialty_code", "weekday"], "left")
        .join(
            _count_seasonal_visits(history, date_spine, start_date, history_days),
            date_spine.columns,
            "left",
        )
        .fillna(0)
    )
    week_share = (
        _smoothed_ratio("in_season", "in_years", SEASON_WEEKS * 7 / YEAR_DAYS)
        / SEASON_WEEKS
    )
    growth = _smoothed_ratio("lately", "a_year_earlier", 1.0)
    forecast = (
        F.col("year") * week_share * _smoothed_ratio("on_weekday", "ever", 0.0) * growth
    )
    return features.select(
        "specialty_code", "forecast_on", forecast.alias("forecast_visits")
    )


@dated
def visit_demand_forecast(
    spark: SparkSession,
    source: str,
    as_of: date | None = None,
    held_out_months: int = 2,
) -> DataFrame:
    """Backtest on the latest complete months, returning actual and forecast visit counts."""
    extracts = Extracts(spark, source)
    specialties = extracts.codes("specialty")
    start_date = month_start(as_of, -held_out_months)
    daily_visits = materialize(
        extracts["visits"]
        .where(F.col("visited_on") < month_start(as_of))
        .dropDuplicates(["visit_id"])
        .groupBy("specialty_code", "visited_on")
        .agg(F.count("*").alias("visits"))
        .join(specialties, "specialty_code", "left_semi")
    )
    keys = ["specialty_code", "forecast_on"]
    forecast = forecast_visits(
        daily_visits, specialties, start_date, month_end(as_of, -1)
    )
    backtest = forecast.join(
        daily_visits.toDF(*keys, "actual_visits"), keys, "left"
    ).fillna(0)
    return backtest.select(*keys, "actual_visits", "forecast_visits")


def _count_seasonal_visits(
    history: DataFrame, date_spine: DataFrame, start_date: date, history_days: int
) -> DataFrame:
    """Count seasonal and annual visits for each specialty and forecast date.

    ``in_season`` counts visits around the same date in prior years, and ``in_years`` is the total
    for those years. The trailing year is always included. An earlier year is included only if the
    history covers both the full year and its seasonal window.
    """
    half_window = SEASON_WEEKS * 7 // 2
    years_ago = F.col("years_ago")
    window_dates = F.sequence(
        F.date_sub("visited_on", half_window), F.date_add("visited_on", half_window - 1)
    )
    seasonal_totals = (
        history.withColumn("anniversary", F.explode(window_dates))
        .withColumn(
            "years_ago",
            F.ceil(F.datediff(F.lit(start_date), "anniversary") / YEAR_DAYS),
        )
        .withColumn(
            "forecast_on",
            F.date_add("anniversary", (years_ago * YEAR_DAYS).cast("int")),
        )
        .groupBy(*date_spine.columns, "years_ago")
        .agg(F.sum("visits").alias("in_season"))
    )
    annual_totals = history.groupBy("specialty_code", "years_ago").agg(
        F.sum("visits").alias("in_years")
    )
    extra_lookback = F.greatest(
        half_window - F.datediff("forecast_on", F.lit(start_date)), F.lit(0)
    )
    return (
        date_spine.join(annual_totals, "specialty_code")
        .where(
            (years_ago == 1) | (years_ago * YEAR_DAYS + extra_lookback <= history_days)
        )
        .join(seasonal_totals, [*date_spine.columns, "years_ago"], "left")
        .groupBy(*date_spine.columns)
        .agg(F.sum("in_season").alias("in_season"), F.sum("in_years").alias("in_years"))
    )


def _smoothed_ratio(numerator: str, denominator: str, default: float) -> Column:
    """Shrink a specialty's ratio toward the clinic-wide ratio.

    Fall back to ``default`` if the clinic-wide ratio is zero or undefined.
    """
    clinic_window = Window.partitionBy("forecast_on")
    pooled = F.try_divide(
        F.sum(numerator).over(clinic_window), F.sum(denominator).over(clinic_window)
    )
    smoothed = (F.col(numerator) + PRIOR_VISITS * pooled) / (
        F.col(denominator) + PRIOR_VISITS
    )
    return F.when(pooled > 0, smoothed).otherwise(default)
