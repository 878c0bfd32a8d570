"""Percentile bounds per sensor type and the readings that fall outside them.

Bounds are the 1st and 99th percentile of each sensor type's clean values. The approximate
bounds use Spark's quantile sketch (one partial sketch per task and group, merged after the
shuffle), so a sensor type that holds a third of all rows never lands in one task. The exact
bounds refine the sketch: the sketch brackets each target position, and only the distinct
values inside the bracket are ranked, starting from a count of the values below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.values import percentage
from sensorflow.layout import DEFAULT_LAYOUT, Layout
from sensorflow.operators.joins import join_lookup, key_join, materialize
from sensorflow.operators.reports import sort_by_metric


def percentile_thresholds(
    clean: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    lower: float = 0.01,
    upper: float = 0.99,
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate ``lower`` and ``upper`` percentiles per sensor as ``low`` and ``high``.

    Bounds are observed values; a group under 100 rows gets its minimum and maximum.
    Both percentiles come from one sketch per group.
    """
    q = F.percentile_approx(F.col(layout.value), [lower, upper], accuracy)
    return clean.groupBy(layout.sensor).agg(q.alias("_q")).select(
        layout.sensor, F.col("_q")[0].alias("low"), F.col("_q")[1].alias("high")
    )


def flag_outliers(df: DataFrame, value: str, low: str = "low", high: str = "high") -> DataFrame:
    """``is_outlier`` is 1 when the value is strictly below ``low`` or above ``high``, else 0.

    NULL bounds give 0.
    """
    v = F.col(value)
    outside = (v < F.col(low)) | (v > F.col(high))
    return df.withColumn("is_outlier", F.when(outside, 1).otherwise(0).cast("int"))


def attach_thresholds(clean: DataFrame, thresholds: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Left join of readings to their sensor's bounds; the row count is unchanged.

    Sensors match by plain equality, so a NULL sensor gets NULL bounds.
    """
    joined = join_lookup(clean, thresholds, [layout.sensor], how="left")
    return joined.select(*clean.columns, "low", "high")


def outlier_flags(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, accuracy: int = 10000) -> DataFrame:
    """Every clean row with its sensor's bounds and the outlier flag."""
    bounds = percentile_thresholds(clean, layout, accuracy=accuracy)
    return flag_outliers(attach_thresholds(clean, bounds, layout), layout.value)


def outlier_rows(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, accuracy: int = 10000) -> DataFrame:
    """Clean rows outside their sensor's bounds, with the bounds."""
    flagged = outlier_flags(clean, layout, accuracy)
    return flagged.filter(F.col("is_outlier") == 1).drop("is_outlier")


def _rates(flagged: DataFrame, keys: list[str]) -> DataFrame:
    return flagged.groupBy(*keys).agg(
        F.sum("is_outlier").cast("bigint").alias("outliers"), F.count(F.lit(1)).alias("readings")
    ).withColumn("outlier_pct", percentage(F.col("outliers"), F.col("readings")))


def outlier_rates(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, accuracy: int = 10000) -> DataFrame:
    """Per sensor: outliers, readings and outlier percentage, highest percentage first."""
    flagged = outlier_flags(clean.select(layout.sensor, layout.value), layout, accuracy)
    return sort_by_metric(_rates(flagged, [layout.sensor]), "outlier_pct", [layout.sensor])


def outlier_rates_by_department(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, accuracy: int = 10000) -> DataFrame:
    """Per (department, sensor), using each sensor's global bounds."""
    flagged = outlier_flags(clean.select(layout.region, layout.sensor, layout.value), layout, accuracy)
    return _rates(flagged, [layout.region, layout.sensor])


def station_outlier_rates(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT, accuracy: int = 10000) -> DataFrame:
    """Per (station, sensor): outlier share against the sensor type's global bounds.

    A station whose readings fall outside the range most stations report points to a
    faulty or drifting sensor rather than to a sensor type with a wide range. Highest share
    first, ties by station and sensor.
    """
    flagged = outlier_flags(clean.select(layout.station, layout.sensor, layout.value), layout, accuracy)
    rates = _rates(flagged, [layout.station, layout.sensor])
    return sort_by_metric(rates, "outlier_pct", [layout.station, layout.sensor])


def exact_percentile_thresholds(
    clean: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    lower: float = 0.01,
    upper: float = 0.99,
    accuracy: int = 100_000,
) -> DataFrame:
    """Exact ``lower`` and ``upper`` percentiles per sensor (NULL sensor a group).

    With the group's n values sorted ascending and numbered from 1, ``low`` is the value at
    position ceil(lower * n) and ``high`` the one at ceil(upper * n).

    Three passes, none of which gathers a whole group in one task:

    1. a quantile sketch per group brackets each target position between two values whose
       positions are at most ``2 n / accuracy`` away on either side;
    2. one scan, joined to the broadcast brackets, counts the values below each bracket and
       builds a histogram (value, count) of the distinct values inside it;
    3. a running sum over each bracket's histogram finds the first value whose cumulative
       position reaches the target.

    A group whose bracket misses its target (the sketch's guarantee makes this a safeguard)
    is redone with the bracket widened to its whole range.
    """
    s, v = layout.sensor, layout.value
    eps = 2.0 / accuracy
    fractions = [max(0.0, lower - eps), min(1.0, lower + eps), max(0.0, upper - eps), min(1.0, upper + eps)]
    brackets = clean.groupBy(s).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(v), fractions, accuracy).alias("_q"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    )
    brackets = materialize(
        brackets.select(
            s,
            "n",
            "_min",
            "_max",
            F.ceil(F.col("n") * F.lit(lower)).cast("long").alias("r0"),
            F.ceil(F.col("n") * F.lit(upper)).cast("long").alias("r1"),
            F.col("_q")[0].alias("lo0"),
            F.col("_q")[1].alias("hi0"),
            F.col("_q")[2].alias("lo1"),
            F.col("_q")[3].alias("hi1"),
        )
    )
    groups = brackets.count()
    result = materialize(_rank_in_brackets(clean, brackets, groups, layout))
    missed = result.filter(F.col("low").isNull() | F.col("high").isNull()).select(s)
    if missed.limit(1).count() > 0:
        widened = key_join(brackets, missed.withColumn("_miss", F.lit(True)), [s], how="left", null_safe=True)
        widened = widened.select(
            s, "n", "_min", "_max", "r0", "r1",
            *[
                F.when(F.col("_miss"), F.col("_min" if c.startswith("lo") else "_max")).otherwise(F.col(c)).alias(c)
                for c in ("lo0", "hi0", "lo1", "hi1")
            ],
        )
        result = _rank_in_brackets(clean, materialize(widened), groups, layout)
    return result


def _rank_in_brackets(clean: DataFrame, brackets: DataFrame, groups: int, layout: Layout) -> DataFrame:
    s, v = layout.sensor, layout.value
    joined = join_lookup(
        clean.select(s, v), brackets.drop("n", "_min", "_max"), [s], how="inner", null_safe=True, small_rows=groups
    )
    val = F.col(v)
    below = joined.groupBy(s).agg(
        F.sum(F.when(val < F.col("lo0"), 1).otherwise(0)).alias("below0"),
        F.sum(F.when(val < F.col("lo1"), 1).otherwise(0)).alias("below1"),
    )
    in_band = F.filter(
        F.array(F.lit(0), F.lit(1)),
        lambda i: F.when(i == 0, (val >= F.col("lo0")) & (val <= F.col("hi0"))).otherwise(
            (val >= F.col("lo1")) & (val <= F.col("hi1"))
        ),
    )
    histogram = (
        joined.select(s, val.alias("v"), F.explode(in_band).alias("bound"))
        .groupBy(s, "bound", "v")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ordered = Window.partitionBy(s, "bound").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    histogram = histogram.withColumn("cum", F.sum("cnt").over(ordered))
    # The histogram, the counts below and the brackets are all small (per group and bracket),
    # so these joins are left to adaptive execution.
    ranked = key_join(histogram, below, [s], how="inner", null_safe=True)
    ranked = key_join(ranked, brackets.select(s, "n", "r0", "r1"), [s], how="inner", null_safe=True)
    position = F.when(F.col("bound") == 0, F.col("below0")).otherwise(F.col("below1")) + F.col("cum")
    target = F.when(F.col("bound") == 0, F.col("r0")).otherwise(F.col("r1"))
    start = position - F.col("cnt")
    hits = ranked.filter((start < target) & (position >= target))
    picked = hits.groupBy(s).agg(
        F.max(F.when(F.col("bound") == 0, F.col("v"))).alias("low"),
        F.max(F.when(F.col("bound") == 1, F.col("v"))).alias("high"),
    )
    out = key_join(brackets.select(s, "n"), picked, [s], how="left", null_safe=True)
    return out.select(s, "low", "high", F.col("n").alias("readings"))
