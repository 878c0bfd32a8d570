"""Hourly air temperatures a day ahead, learnt from the history of the stations.

A forecast is the station's usual temperature plus how far the hour of the day usually lies from
it at all stations. "Usual" is a median, which single faulty measurements hardly move.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.values import finite_or_null
from sensorflow.layout import DEFAULT_LAYOUT, Layout
from sensorflow.operators.stations import MISSING

AIR_TEMPERATURE = "0068"


def hourly_temperatures(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """(station, hour_start, actual): each station's mean air temperature by hour."""
    value = F.col(layout.value)
    kept = clean.where((F.col(layout.sensor_code) == AIR_TEMPERATURE) & F.col(layout.station).isNotNull() & finite_or_null(value).isNotNull() & (value != MISSING))
    return kept.groupBy(layout.station, F.date_trunc("hour", layout.time).alias("hour_start")).agg(F.avg(value).alias("actual"))


def learn_temperatures(hours: DataFrame, first: date, last: date, prior_hours: int = 5, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """(date, station, hour, forecast) for each date from ``first`` to ``last``, from earlier dates only.

    Rows without a station hold for stations that have no history on that date. A station with few
    hours of history is drawn to the median of all stations, which counts like ``prior_hours`` hours.

    Hours are first counted by station, hour of the day and tenth of a degree. All dates before
    ``first`` share these counts, and each date's medians come from the same rows: a count that is not
    earlier than the date has no weight. So the rows are not repeated for every date.
    """
    dates = [first + timedelta(days=i) for i in range((last - first).days + 1)]
    day = F.greatest(F.to_date("hour_start"), F.lit(first - timedelta(days=1)))
    counted = hours.where(F.to_date("hour_start") < F.lit(last)).groupBy(
        layout.station, day.alias("day"), F.hour("hour_start").alias("hour"), F.round("actual", 1).alias("value")
    ).agg(F.count(F.lit(1)).alias("n"))
    earlier = lambda d: F.when(F.col("day") < F.lit(d), F.col("n")).otherwise(F.lit(0))
    median = lambda value, d: F.percentile(value, F.lit(0.5), earlier(d))

    def by_date(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select(*keys, F.inline(F.array(*(F.struct(F.lit(d).alias("date"), f"d{i}.*") for i, d in enumerate(dates)))))

    general = [F.struct(median("value", d).alias("general")).alias(f"d{i}") for i, d in enumerate(dates)]
    everywhere = by_date(counted.agg(*general)).where("general is not null")
    usual = [F.struct(median("value", d).alias("usual"), F.sum(earlier(d)).alias("hours")).alias(f"d{i}") for i, d in enumerate(dates)]
    wide = counted.groupBy(layout.station).agg(*usual)
    stations = by_date(wide, layout.station).where("usual is not null")
    above = [F.struct(median(F.round(F.col("value") - F.col(f"d{i}.usual"), 1), d).alias("above")).alias(f"d{i}") for i, d in enumerate(dates)]
    by_hour = by_date(counted.join(wide, layout.station).groupBy("hour").agg(*above), "hour")
    drawn = (F.col("usual") * F.col("hours") + F.col("general") * prior_hours) / (F.col("hours") + prior_hours)
    levels = stations.join(everywhere, "date").select("date", layout.station, drawn.alias("level"))
    levels = levels.unionByName(everywhere.select("date", F.lit(None).cast("string").alias(layout.station), F.col("general").alias("level")))
    times = levels.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23))))
    return times.join(by_hour, ["date", "hour"], "left").select("date", layout.station, "hour", (F.col("level") + F.coalesce("above", F.lit(0.0))).alias("forecast"))


def with_forecast(hours: DataFrame, model: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Add the forecast of a learnt model to rows with a station and an hour; NULL where no date came before."""
    when = ["date", "hour"]
    general = model.where(F.col(layout.station).isNull()).select(*when, F.col("forecast").alias("general"))
    dated = hours.withColumns({"date": F.to_date("hour_start"), "hour": F.hour("hour_start")})
    joined = dated.join(model, [*when, layout.station], "left").join(general, when, "left")
    return joined.select(*hours.columns, F.coalesce("forecast", "general").alias("forecast"))


def coming_day(model: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """(station, hour_start, forecast) for every known station and hour of the model's last date."""
    last = model.agg(F.max("date").alias("date"))
    start = F.timestamp_seconds(F.unix_date("date") * 86400 + F.col("hour") * 3600)
    return model.where(F.col(layout.station).isNotNull()).join(last, "date").select(layout.station, start.alias("hour_start"), "forecast")
