"""The course of each city's temperature: steady periods, significant trends, forecasts and normals.

A city has one value a month at most, so a task that takes one city holds the length of the calendar,
however many readings the city has.
"""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from isotherm.plans.climate import monthly_anomalies, monthly_values
from isotherm.plans.typed import readings
from isotherm.schema import KEYS

#: Cost of a further period, in squared degrees.
PENALTY = 30.0
#: Costs and values closer than this are equal.
SAME = 1e-9
#: Score beyond which a trend is no chance, with 95% confidence.
SIGNIFICANT = 1.96
#: Squared years of readings with which the trend of all cities counts in that of each city. A city
#: with readings of all months for 200 years has about 8 million.
SHARED_WEIGHT = 3_000_000.0
#: Entries of a stored summary: its quantiles are off by about a thousandth of the values.
SUMMARY_SIZE = 2000
#: Years of a normal period, and years between the starts of two.
PERIOD, PERIOD_STEP = 30, 10


def _by_city(months: DataFrame) -> GroupedData:
    """Months grouped by city, the cities spread over all tasks, however few bytes they have."""
    return months.repartition(int(months.sparkSession.conf.get("spark.sql.shuffle.partitions")), *KEYS).groupBy(*KEYS)


def steady_periods(values: np.ndarray, penalty: float) -> list[int]:
    """Ends, exclusive, of the periods into which ``values`` divide at the lowest cost.

    The cost is the squared distance from each period's mean plus ``penalty`` per period. Of equally
    cheap divisions, that with fewer periods counts, then that with longer first periods. Solves each
    rest of the series once, from its end; an end that a later start beats stays beaten and is dropped.
    """
    n = len(values)
    total, squares = np.r_[0.0, np.cumsum(values)], np.r_[0.0, np.cumsum(values**2)]
    cheapest, periods, end = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    ends = np.array([n])
    for start in range(n - 1, -1, -1):
        spread = squares[ends] - squares[start] - (total[ends] - total[start]) ** 2 / (ends - start)
        cost = spread + cheapest[ends] + penalty
        tied = ends[cost <= cost.min() + SAME]
        tied = tied[periods[tied] == periods[tied].min()]
        end[start] = tied.max()
        cheapest[start] = cost[ends == end[start]][0]
        periods[start] = periods[end[start]] + 1
        ends = np.r_[ends[cost - penalty <= cheapest[start] + SAME], start]
    found, at = [], 0
    while at < n:
        at = int(end[at])
        found.append(at)
    return found


def temperature_regimes(spark: SparkSession, tables_dir: str, penalty: float = PENALTY) -> DataFrame:
    """Periods of steady temperature in each city's history, with the mean anomaly of each.

    A higher ``penalty`` gives fewer periods. Months without a reading are skipped.
    """

    def divide(city: pd.DataFrame) -> pd.DataFrame:
        city = city.sort_values("month")
        anomalies = city["anomaly"].to_numpy()
        ends = np.array(steady_periods(anomalies, penalty))
        starts = np.r_[0, ends[:-1]]
        return pd.DataFrame({
            "City": city["City"].iloc[0], "Country": city["Country"].iloc[0],
            "first_month": city["month"].to_numpy()[starts], "last_month": city["month"].to_numpy()[ends - 1],
            "anomaly": [anomalies[a:b].mean() for a, b in zip(starts, ends, strict=True)], "months": ends - starts,
        })

    months = monthly_anomalies(readings(spark, tables_dir)).where("month is not null").select(*KEYS, "month", "anomaly")
    schema = "City string, Country string, first_month date, last_month date, anomaly double, months long"
    return _by_city(months).applyInPandas(divide, schema)


def rank_trend(years: np.ndarray, months: np.ndarray, values: np.ndarray) -> tuple[float | None, float]:
    """(change per decade, score) of a series with one value per year and month of the year.

    The change is the median over all pairs of values of the same month in different years; the
    score is the seasonal Mann-Kendall score.
    """
    slopes, rising, variance = [], 0, 0.0
    for month in np.unique(months):
        order = np.flatnonzero(months == month)
        order = order[np.argsort(years[order])]
        earlier, later = np.triu_indices(len(order), 1)
        change = values[order][later] - values[order][earlier]
        slopes.append(change / (years[order][later] - years[order][earlier]))
        rising += int((change > SAME).sum()) - int((change < -SAME).sum())
        ordered = np.sort(values[order])
        equal = np.diff(np.flatnonzero(np.r_[True, np.diff(ordered) > SAME, True])).astype(float)
        n = float(len(order))
        variance += (n * (n - 1) * (2 * n + 5) - (equal * (equal - 1) * (2 * equal + 5)).sum()) / 18
    slopes = np.concatenate(slopes)
    score = (rising - np.sign(rising)) / np.sqrt(variance) if rising else 0.0
    return float(np.median(slopes)) * 10 if len(slopes) else None, float(score)


def significant_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's trend in degrees per decade, its score, and whether the trend is beyond chance.

    Both rest on the order and the median of pairs, which single wild readings hardly move.
    """

    def trend(city: pd.DataFrame) -> pd.DataFrame:
        change, score = rank_trend(*(city[name].to_numpy() for name in ("year", "month", "value")))
        row = (city["City"].iloc[0], city["Country"].iloc[0], change, score, abs(score) > SIGNIFICANT)
        return pd.DataFrame([row], columns=["City", "Country", "trend_per_decade", "z", "significant"])

    values = monthly_values(readings(spark, tables_dir)).where("month is not null")
    values = values.select(*KEYS, F.year("month").alias("year"), F.month("month").alias("month"), "value")
    return _by_city(values).applyInPandas(trend, "City string, Country string, trend_per_decade double, z double, significant boolean")


def temperature_forecast(spark: SparkSession, tables_dir: str, start: date = date(2011, 1, 1), months: int = 120) -> DataFrame:
    """Forecast of the ``months`` months from ``start`` on for every city with earlier values of all twelve months.

    A month's forecast is the city's mean for that month of the year, moved along the city's trend
    from the mean year of its readings. Trends are measured within the same months of the year, and
    each city's is drawn towards that of all cities, the more the shorter its series is.
    """
    values = monthly_values(readings(spark, tables_dir)).where(F.col("month") < F.lit(start))
    values = values.select(*KEYS, F.year("month").cast("double").alias("year"), F.month("month").alias("month"), "value")
    sums = values.groupBy(*KEYS, "month").agg(
        F.avg("year").alias("mean_year"), F.avg("value").alias("mean_value"),
        (F.covar_pop("year", "value") * F.count("*")).alias("together"), (F.var_pop("year") * F.count("*")).alias("spread"),
    )
    season = F.struct("month", "mean_year", "mean_value")
    cities = sums.groupBy(*KEYS).agg(F.collect_list(season).alias("seasons"), F.sum("together").alias("together"), F.sum("spread").alias("spread"))
    cities = cities.where(F.size("seasons") == 12)
    shared = cities.agg((F.sum("together") / F.nullif(F.sum("spread"), F.lit(0.0))).alias("shared"))
    slope = (F.col("together") + SHARED_WEIGHT * F.coalesce("shared", F.lit(0.0))) / (F.col("spread") + SHARED_WEIGHT)
    # One row with the trend of all cities goes to every city.
    cities = cities.join(F.broadcast(shared)).select(*KEYS, slope.alias("slope"), F.explode("seasons").alias("season"))
    ahead = F.explode(F.sequence(F.lit(start), F.add_months(F.lit(start), months - 1), F.expr("interval 1 month"))).alias("month")
    ahead = cities.select(*KEYS, "slope", "season", ahead).where(F.month("month") == F.col("season.month"))
    temperature = F.col("season.mean_value") + F.col("slope") * (F.year("month") - F.col("season.mean_year"))
    return ahead.select(*KEYS, "month", temperature.alias("temperature"))


def yearly_summaries(rows: DataFrame) -> DataFrame:
    """One row per country, month of the year and year: number of values and a mergeable summary of them."""
    values = monthly_values(rows).where("month is not null")
    groups = values.groupBy("Country", F.year("month").alias("year"), F.month("month").alias("month"))
    return groups.agg(F.count("*").alias("readings"), F.kll_sketch_agg_double("value", F.lit(SUMMARY_SIZE)).alias("summary"))


def climate_normals(spark: SparkSession, summaries_path: str) -> DataFrame:
    """Usual and extreme temperatures per country, month of the year and thirty-year period.

    ``summaries_path`` holds ``yearly_summaries``; no reading is needed. Periods begin in years that
    end in 1 and overlap, so each year counts in three. ``p10``, ``p50`` and ``p90`` are close to the
    temperatures below which a tenth, half and nine tenths of the values lie.
    """
    first = F.floor((F.col("year") - 1) / PERIOD_STEP) * PERIOD_STEP + 1
    firsts = F.array(*[(first - back).cast("int") for back in range(0, PERIOD, PERIOD_STEP)])
    years = spark.read.parquet(summaries_path).withColumn("first_year", F.explode(firsts))
    periods = years.groupBy("Country", "month", "first_year").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("summary", F.lit(SUMMARY_SIZE)).alias("summary")
    )
    quantiles = [F.kll_sketch_get_quantile_double("summary", F.lit(share / 100)).alias(f"p{share}") for share in (10, 50, 90)]
    return periods.select("Country", "month", "first_year", "readings", *quantiles)
