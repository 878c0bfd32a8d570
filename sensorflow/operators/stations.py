"""Reports about stations, derived from the clean table: register, rainfall, neighbours, hourly table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.functions.values import finite_or_null
from sensorflow.layout import DEFAULT_LAYOUT, Layout

EARTH_RADIUS_KM = 6371.0

#: Value that marks a missing measurement.
MISSING = -9999.0

#: Column of the hourly table for each sensor code; wind direction is an angle and never averaged.
SENSOR_COLUMNS = {
    "0240": "precipitation",
    "0068": "air_temperature",
    "0069": "minimum_temperature",
    "0070": "humidity",
    "0255": "pressure",
    "0103": "wind_speed",
    "0104": "wind_direction",
    "0230": "river_level",
    "0239": "radiation",
}
ANGLES = ("wind_direction",)
RIVER_LEVEL = "0230"


def full_station_code(code: Column) -> Column:
    """Station codes sent as numbers lost their leading zeros: 1 to 9 digits are filled up to 10."""
    return F.when(code.rlike(r"^[0-9]{1,9}\z"), F.lpad(code, 10, "0")).otherwise(code)


def station_registry(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per station: its most frequent name, places and position, and its reporting period.

    Equally frequent texts are settled by code-point order, equally frequent positions by the
    lowest latitude, then longitude. Latitude and longitude go together and have to lie on the
    globe. Rows are first counted per combination of attributes, of which a station has few, so
    a station with a large share of the readings is counted inside every task.
    """
    texts = [layout.station_name, layout.region, layout.municipality, layout.zone, layout.entity]
    lat, lon = F.col(layout.latitude), F.col(layout.longitude)
    counted = clean.where(F.col(layout.station).isNotNull()).groupBy(layout.station, layout.sensor_code, *texts, layout.latitude, layout.longitude).agg(
        F.count(F.lit(1)).alias("n"), F.min(layout.time).alias("first"), F.max(layout.time).alias("last")
    )
    none = F.lit(None)
    fact = lambda kind, text=none, lat=none, lon=none: F.struct(F.lit(kind).alias("kind"), text.cast("string").alias("text"), lat.cast("double").alias("lat"), lon.cast("double").alias("lon"))
    facts = F.array(
        fact("all"), F.when(F.col(layout.sensor_code).isNotNull(), fact("sensor", F.col(layout.sensor_code))),
        F.when(lat.between(-90, 90) & lon.between(-180, 180), fact("position", none, lat, lon)),
        *(F.when(F.col(c).isNotNull(), fact(c, F.col(c))) for c in texts),
    )
    exploded = counted.select(layout.station, "n", "first", "last", F.explode(F.filter(facts, lambda f: f.isNotNull())).alias("fact"))
    found = exploded.select(layout.station, "n", "first", "last", "fact.*").groupBy(layout.station, "kind", "text", "lat", "lon").agg(
        F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    best = lambda kind, *order: F.min(F.when(F.col("kind") == kind, F.struct((-F.col("n")).alias("rarity"), *order)))
    registry = found.groupBy(layout.station).agg(
        *(best(c, "text").alias(c) for c in texts), best("position", "lat", "lon").alias("position"),
        F.min("first").alias("first_reading"), F.max("last").alias("last_reading"),
        F.count_if(F.col("kind") == "sensor").alias("sensors"), F.sum(F.when(F.col("kind") == "all", F.col("n"))).alias("readings"),
    )
    return registry.select(
        layout.station, *(F.col(f"{c}.text").alias(c) for c in texts),
        F.col("position.lat").alias(layout.latitude), F.col("position.lon").alias(layout.longitude), "first_reading", "last_reading", "sensors", "readings",
    )


def daily_rainfall(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """(station, date, total): each station's precipitation by date; negative and infinite values never count."""
    value = finite_or_null(F.col(layout.value))
    rain = clean.where(F.col(layout.sensor).contains(layout.precipitation_token) & (value >= 0))
    return rain.groupBy(layout.station, F.to_date(layout.time).alias("date")).agg(F.sum(layout.value).alias("total"))


def _half(a: Column, b: Column) -> Column:
    return F.pow(F.sin((a - b) / 2), 2)


def distance_km(lat: Column, lon: Column, lat2: Column, lon2: Column) -> Column:
    """Distance along the globe's surface between two positions in radians."""
    chord = _half(lat, lat2) + F.cos(lat) * F.cos(lat2) * _half(lon, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def nearby_stations(registry: DataFrame, km: float = 50.0, layout: Layout = DEFAULT_LAYOUT, totals: DataFrame | None = None) -> DataFrame:
    """(station, neighbour): all ordered pairs of stations at most ``km`` apart on the globe.

    Positions become points on a unit sphere inside cubes as wide as the distance, so a station
    meets only those of its own and the adjoining cubes, also at the poles and the date line.

    With ``totals`` a pair comes once for each date on which both stations have a total, with both
    totals and the first station's cube: (station, neighbour, date, total, other, x, y, z). Each total
    is sent to the cubes around its station, so the pairs, which are many more, are never shuffled.
    """
    lat, lon = F.radians(layout.latitude), F.radians(layout.longitude)
    width = km / EARTH_RADIUS_KM
    cell = lambda x: F.floor(x / width).cast("int")
    cube = ["x", "y", "z"]
    placed = registry.where(F.col(layout.latitude).isNotNull() & F.col(layout.station).isNotNull()).select(
        F.col(layout.station).alias("station"), lat.alias("lat"), lon.alias("lon"),
        cell(F.cos(lat) * F.cos(lon)).alias("x"), cell(F.cos(lat) * F.sin(lon)).alias("y"), cell(F.sin(lat)).alias("z"),
    )
    around = placed
    for c in cube:
        around = around.withColumn(c, F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)))
    around = around.withColumnsRenamed({"station": "neighbour", "lat": "lat2", "lon": "lon2"})
    near = (F.col("station") != F.col("neighbour")) & (distance_km(*map(F.col, ("lat", "lon", "lat2", "lon2"))) <= km)
    if totals is None:
        return placed.join(around, cube).where(near).select("station", "neighbour")
    daily = lambda station, total: totals.select(F.col(layout.station).alias(station), "date", F.col("total").alias(total))
    around = around.join(placed.select(*cube).distinct(), cube, "left_semi").join(daily("neighbour", "other"), "neighbour")
    pairs = placed.join(daily("station", "total"), "station").join(around.hint("merge"), ["date", *cube])
    return pairs.where(near).select("station", "neighbour", "date", "total", "other", *cube)


def neighbour_rainfall(pairs: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each station's daily total beside the number, mean, least and greatest of its neighbours' totals.

    ``pairs`` are those of :func:`nearby_stations` with totals. They are grouped where they were
    joined, by date and cube; a station lies in one cube.
    """
    return pairs.groupBy("date", "x", "y", "z", F.col("station").alias(layout.station)).agg(
        F.first("total").alias("total"), F.count(F.lit(1)).alias("neighbours"), F.avg("other").alias("neighbour_mean"),
        F.min("other").alias("neighbour_min"), F.max("other").alias("neighbour_max"),
    ).select(layout.station, "date", "total", "neighbours", "neighbour_mean", "neighbour_min", "neighbour_max")


def nearby_grid_points(registry: DataFrame, km: float = 50.0, per_degree: int = 4, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """(station, latitude, longitude, km): the points of a regular grid at most ``km`` from each station.

    Longitudes run from -180 to below 180. For every latitude in reach the spherical distance gives
    the span of longitudes, so a station lists its own surroundings only, also near the poles, where
    the span is the whole circle.
    """
    reach = km / EARTH_RADIUS_KM
    degrees = lambda c: F.degrees(c) * per_degree
    lat, lon, row, other = F.radians(layout.latitude), F.radians(layout.longitude), F.radians(F.col("row") / per_degree), F.radians(F.col("column") / per_degree)
    placed = registry.where(F.col(layout.station).isNotNull() & F.col(layout.latitude).isNotNull())
    first, last = F.ceil(degrees(lat - reach)), F.floor(degrees(lat + reach))
    rows = placed.withColumn("row", F.explode(F.sequence(F.greatest(first, F.lit(-90 * per_degree)), F.least(last, F.lit(90 * per_degree)))))
    share = (F.pow(F.sin(F.lit(reach / 2)), 2) - _half(lat, row)) / (F.cos(lat) * F.cos(row))
    # A hair wider than the exact span, which the distance then decides.
    span = 2 * F.asin(F.sqrt(F.greatest(share, F.lit(0.0)))) + 1e-9
    around = F.sequence(F.ceil(degrees(lon - span)), F.floor(degrees(lon + span)))
    circle = F.sequence(F.lit(-180 * per_degree).cast("long"), F.lit(180 * per_degree - 1).cast("long"))
    points = rows.withColumn("column", F.explode(F.when(share < 0.999, around).otherwise(circle)))
    points = points.withColumn("column", F.pmod(F.col("column") + 180 * per_degree, F.lit(360 * per_degree)) - 180 * per_degree)
    found = points.select(layout.station, (F.col("row") / per_degree).alias("latitude"), (F.col("column") / per_degree).alias("longitude"), distance_km(lat, lon, row, other).alias("km"))
    return found.where(F.col("km") <= km)


def rainfall_map(totals: DataFrame, points: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Each date's rainfall at grid points: the mean of the stations around, weighted by 1 / distance squared.

    Stations on the point itself, within a millimetre, replace all others.
    """
    there, weight = F.col("km") < 1e-6, 1 / F.greatest(F.pow("km", 2), F.lit(1e-12))
    around = totals.join(points, layout.station).groupBy("date", "latitude", "longitude").agg(
        F.avg(F.when(there, F.col("total"))).alias("own"), (F.sum(F.when(~there, F.col("total") * weight)) / F.sum(F.when(~there, weight))).alias("mean"),
        F.min("total").alias("least"), F.max("total").alias("most"), F.count(F.lit(1)).alias("stations"),
    )
    # Rounding must not carry a mean beyond the totals it is made of.
    rainfall = F.greatest("least", F.least("most", F.coalesce("own", "mean")))
    return around.select("date", "latitude", "longitude", rainfall.alias("rainfall"), "stations")


def river_response(clean: DataFrame, lags: int = 48, least_hours: int = 30, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Correlation of each zone's hourly rain with its river levels 0 to ``lags`` hours later.

    Levels count from their station's mean, since stations measure from different zero points.
    Readings are summed by station and hour before anything else, so that a station's mean comes
    from a window over its hours. Hourly figures are rounded to nine places: a constant level
    then stays constant.
    """
    value, zone = F.col(layout.value), F.col(layout.zone)
    hour = F.floor(F.unix_seconds(layout.time) / 3600).alias("hour")
    kept = clean.where(zone.isNotNull() & finite_or_null(value).isNotNull() & (value != MISSING))
    rain = kept.where(F.col(layout.sensor).contains(layout.precipitation_token) & (value >= 0)).groupBy(layout.zone, hour).agg(F.round(F.avg(value), 9).alias("rain"))
    levels = kept.where((F.col(layout.sensor_code) == RIVER_LEVEL) & F.col(layout.station).isNotNull())
    levels = levels.groupBy(layout.zone, layout.station, hour).agg(F.sum(value).alias("level"), F.count(value).alias("n"))
    station = Window.partitionBy(layout.zone, layout.station)
    above = F.col("level") - F.col("n") * F.sum("level").over(station) / F.sum("n").over(station)
    river = levels.withColumn("above", above).groupBy(layout.zone, "hour").agg(F.round(F.sum("above") / F.sum("n"), 9).alias("river"))
    later = rain.join(river.select(layout.zone).distinct(), layout.zone, "left_semi").withColumn("lag_hours", F.explode(F.sequence(F.lit(0), F.lit(lags))))
    both = later.withColumn("hour", F.col("hour") + F.col("lag_hours")).join(river, [layout.zone, "hour"], "left")
    seen = F.when(F.col("river").isNotNull(), F.col("rain"))
    varied = (F.min(seen) < F.max(seen)) & (F.min("river") < F.max("river"))
    correlation = F.try_divide(F.covar_pop(seen, F.col("river")), F.stddev_pop(seen) * F.stddev_pop("river"))
    return both.groupBy(layout.zone, "lag_hours").agg(
        F.count("river").alias("hours"), F.when((F.count("river") >= least_hours) & varied, correlation).alias("correlation")
    )


def rainfall_indices(totals: DataFrame, wet: float = 1.0, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Yearly rainfall indices per station from its daily totals, which are rounded to 0.01.

    A spell is a run of consecutive dates, all reported, on the same side of ``wet``; spells and
    five-day sums end with the year. The windows hold one station's dates of one year.
    """
    keys = [layout.station, "year"]
    days = totals.select(
        layout.station, F.year("date").alias("year"), F.unix_date("date").alias("day"), F.round("total", 2).alias("total"), (F.round("total", 2) >= wet).alias("wet")
    )
    last_five = Window.partitionBy(*keys).orderBy("day").rangeBetween(-4, 0)
    place = F.row_number().over(Window.partitionBy(*keys, "wet").orderBy("day"))
    # Within a spell the date and its place among equal days rise together.
    runs = days.withColumn("five", F.sum("total").over(last_five)).withColumn("spell", F.col("day") - place)
    spells = runs.groupBy(*keys, "wet", "spell").agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.sum("total").alias("total"), F.max("total").alias("most"), F.max("five").alias("five")
    )
    longest = lambda side: F.coalesce(F.max(F.when(side, F.col("days"))), F.lit(0))
    return spells.groupBy(*keys).agg(
        F.sum("days").cast("int").alias("reported_days"), F.round(F.sum("total"), 2).alias("total"),
        F.coalesce(F.sum(F.when(F.col("wet"), F.col("days"))), F.lit(0)).cast("int").alias("wet_days"), F.max("most").alias("max_day"),
        F.round(F.max("five"), 2).alias("max_five_days"), longest(~F.col("wet")).alias("longest_dry_spell"), longest(F.col("wet")).alias("longest_wet_spell"),
    )


def station_hours(clean: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """One row per station and hour with a column for each sensor of :data:`SENSOR_COLUMNS`.

    A column is the mean of the hour's values; an angle is the latest value, the greatest of
    several at that time. Missing and infinite measurements don't count.
    """
    value, code = F.col(layout.value), F.col(layout.sensor_code)
    kept = clean.where(code.isin(*SENSOR_COLUMNS) & F.col(layout.station).isNotNull() & finite_or_null(value).isNotNull() & (value != MISSING))
    latest = lambda own: F.max(F.when(own, F.struct(layout.time, layout.value)))[layout.value]
    return kept.groupBy(layout.station, F.date_trunc("hour", layout.time).alias("hour_start")).agg(
        *((latest(code == c) if name in ANGLES else F.avg(F.when(code == c, value))).alias(name) for c, name in SENSOR_COLUMNS.items())
    )
