"""Forecast each topic's hourly message counts one week ahead.

The forecast is weekly seasonality times a growth factor, fitted on all earlier weeks with weights
that decay with age. Messages are aggregated to hourly counts before any shuffle, and all topics are
fitted in parallel, each on 8,760 rows per year of history.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicmill.functions.columns import HOUR, to_micros, time_bucket
from topicmill.sources.scratch import materialize

WEEK_HOURS = 168
# An hour is an outlier (outage or spike) if it deviates more than noise and normal growth explain:
# this many Poisson standard deviations, plus this fraction of the expected count.
_OUTLIER_DEVIATIONS = 4
_OUTLIER_SHARE = 0.3
# A week this much older than the latest gets half weight; older weights decay as the fourth power.
HALF_LIFE_WEEKS = 4


def forecast_week(
    messages: DataFrame, start: datetime, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Forecast the 168 hours from ``start`` for each topic that has earlier messages.

    ``start`` must be on the hour, and ``forecast`` uses only messages before it. For evaluation,
    ``actual`` is the observed count and ``baseline`` is the count one week earlier.
    """
    counts = materialize(_hourly_counts(messages, start))
    history = _hourly_grid(counts, _weighted_weeks(counts, half_life_weeks))
    fitted = _with_seasonality(_average_week(_replace_outliers(history)))
    hour_start = F.unix_micros(F.lit(start)) + F.col("slot") * F.lit(to_micros(HOUR))
    return fitted.select(
        "topic",
        F.timestamp_micros(hour_start).alias("hour_start"),
        "actual",
        "baseline",
        F.round(F.greatest(F.col("rhythm") * F.col("growth"), F.lit(0.0)), 6).alias(
            "forecast"
        ),
    )


def _over_topic_window(aggregate: Column, *extra_keys: Column | str) -> Column:
    return aggregate.over(Window.partitionBy("topic", *extra_keys))


def _hourly_counts(messages: DataFrame, start: datetime) -> DataFrame:
    """Count messages as ``seen`` per topic, ``week`` (0 is the forecast week) and hourly ``slot``."""
    hour = time_bucket("timestamp", HOUR) - time_bucket(F.lit(start), HOUR)
    week = F.floor(hour / WEEK_HOURS).alias("week")
    slot = F.pmod(hour, WEEK_HOURS).alias("slot")
    before_cutoff = messages.filter(F.col("timestamp") < start + WEEK_HOURS * HOUR)
    return before_cutoff.groupBy("topic", week, slot).agg(F.count("*").alias("seen"))


def _weighted_weeks(counts: DataFrame, half_life_weeks: float) -> DataFrame:
    """Assign each week a recency ``weight``, reduced for sparse weeks before the topic was active.

    Empty weeks in that period would have zero weight and are omitted, so a single message dated
    1970 adds only one week.
    """
    weeks = counts.filter("week < 0").groupBy("topic", "week").count()
    activity = weeks.withColumn(
        "use", F.col("count") / _over_topic_window(F.max("count"))
    )
    activity = activity.withColumn(
        "since", _over_topic_window(F.min(F.when(F.col("use") >= 0.5, F.col("week"))))
    )
    exploded = activity.filter("week <= since").selectExpr(
        "topic",
        "explode(sequence(week, if(week = since, 0, week))) AS each",
        "if(week = since, 1, pow(use, 4)) AS share",
    )
    recency = 1 / (1 + ((-1 - F.col("each")) / half_life_weeks) ** 4)
    return exploded.select("topic", "each", F.col("share") * recency).toDF(
        "topic", "week", "weight"
    )


def _hourly_grid(counts: DataFrame, weeks: DataFrame) -> DataFrame:
    """Build a zero-filled hourly grid of past weeks, with each slot's actual and baseline count."""
    slots = weeks.selectExpr("*", f"explode(sequence(0, {WEEK_HOURS - 1})) AS slot")
    grid = slots.join(counts, ["topic", "week", "slot"], "left").fillna(0, "seen")
    evaluation_cols = {
        name: _over_topic_window(
            F.max(F.when(F.col("week") == week, F.col("seen"))), "slot"
        )
        for name, week in (("actual", 0), ("baseline", -1))
    }
    return grid.repartition("topic").withColumns(evaluation_cols).filter("week < 0")


def _replace_outliers(grid: DataFrame) -> DataFrame:
    """Replace outages and spikes with the slot's weighted median, scaled to that week's level."""
    slot_window = Window.partitionBy("topic", "slot").orderBy("seen")
    is_upper_half = 2 * F.sum("weight").over(slot_window) >= _over_topic_window(
        F.sum("weight"), "slot"
    )
    median = _over_topic_window(F.min(F.when(F.col("upper"), F.col("seen"))), "slot")
    grid = grid.withColumn("upper", is_upper_half).withColumn("median", median)
    scale = _over_topic_window(
        F.median((F.col("seen") + 1) / (F.col("median") + 1)), "week"
    )
    expected = scale * F.col("median")
    tolerance = _OUTLIER_DEVIATIONS * F.sqrt(expected + 1) + _OUTLIER_SHARE * expected
    cleaned = F.when(F.abs(F.col("seen") - expected) > tolerance, expected).otherwise(
        F.col("seen")
    )
    return grid.withColumn("seen", cleaned)


def _average_week(grid: DataFrame) -> DataFrame:
    """Compute each slot's ``mean``, the variance of that mean (``noise``) and topic ``growth``.

    Growth extrapolates a linear trend in the weekly totals, with the slope shrunk to account for
    noise. It starts from the last week and is capped at that week's change, so an earlier level
    shift is not mistaken for a trend.
    """
    observed, week, level, weight = map(F.col, ("seen", "week", "level", "weight"))

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    def weighted_cov(a: Column, b: Column) -> Column:
        return weighted_mean(a * b) - weighted_mean(a) * weighted_mean(b)

    effective_weeks = F.sum(weight) ** 2 / F.sum(weight**2)
    week_variance = F.when(effective_weeks > 1.001, weighted_cov(week, week))
    slope = weighted_cov(week, level) / week_variance
    slope = _shrink_estimate(
        slope, weighted_mean(level) / (week_variance * effective_weeks)
    )
    last_level, prior_level = (
        F.max(F.when(week == offset, level)) for offset in (-1, -2)
    )
    trend_level = weighted_mean(level) + slope * (-1 - weighted_mean(week))
    step = F.sort_array(
        F.array(F.lit(0.0), slope, F.zeroifnull(last_level - prior_level))
    )[1]
    next_level = (
        trend_level
        + _shrink_estimate(last_level - trend_level, weighted_mean(level))
        + step
    )
    share = F.zeroifnull(F.try_divide(observed, level))
    share_variance = F.when(
        effective_weeks > 1.5, weighted_cov(share, share) / (effective_weeks - 1)
    )
    with_level = grid.withColumn("level", _over_topic_window(F.sum(observed), "week"))
    return with_level.groupBy("topic", "slot", "actual", "baseline").agg(
        weighted_mean(observed).alias("mean"),
        F.coalesce(
            share_variance * weighted_mean(level) ** 2, weighted_mean(observed)
        ).alias("noise"),
        F.zeroifnull(F.try_divide(next_level, weighted_mean(level))).alias("growth"),
    )


def _shrink_estimate(estimate: Column, variance: Column) -> Column:
    """Shrink an estimate towards zero by the fraction attributable to noise."""
    return F.zeroifnull(F.try_divide(estimate**3, estimate**2 + variance))


def _with_seasonality(slots: DataFrame) -> DataFrame:
    """Add seasonality (``rhythm``): a weekday factor times an hour factor, plus a shrunk residual."""
    total = F.sum("mean")
    product = _over_topic_window(total, F.expr("slot div 24")) * _over_topic_window(
        total, F.col("slot") % 24
    )
    smoothed = slots.withColumn(
        "smooth", F.zeroifnull(F.try_divide(product, _over_topic_window(total)))
    )
    residual = F.col("mean") - F.col("smooth")
    noise_share = F.try_divide(
        _over_topic_window(F.avg("noise")), _over_topic_window(F.avg(residual**2))
    )
    residual_weight = F.greatest(1 - noise_share, F.lit(0))
    return smoothed.withColumn("rhythm", F.col("smooth") + residual_weight * residual)
