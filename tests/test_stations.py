"""Station reports against plain Python over the same clean rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import correlation

import pytest

from sensorflow.layout import READING_COLUMNS
from sensorflow.operators import stations as ops
from sensorflow.operators.cleaning import clean_observations
from sensorflow.plans import batch, stations


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def clean(spark, folder):
    return batch.clean_table(spark, folder).collect()


def plain_registry(clean):
    groups = defaultdict(list)
    for r in clean:
        if r.CodigoEstacion is not None:
            groups[r.CodigoEstacion].append(r)
    out = {}
    for station, rows in groups.items():
        texts = []
        for c in ("NombreEstacion", "Departamento", "Municipio", "ZonaHidrografica", "Entidad"):
            counts = Counter(r[c] for r in rows if r[c] is not None)
            texts.append(min(counts, key=lambda t: (-counts[t], t)) if counts else None)
        places = Counter((r.Latitud, r.Longitud) for r in rows if r.Latitud is not None and r.Longitud is not None and abs(r.Latitud) <= 90 and abs(r.Longitud) <= 180)
        place = min(places, key=lambda p: (-places[p], p)) if places else (None, None)
        times = [r.FechaObservacion for r in rows]
        out[station] = (*texts, *place, min(times), max(times), len({r.CodigoSensor for r in rows} - {None}), len(rows))
    return out


def plain_totals(clean):
    totals = defaultdict(float)
    for r in clean:
        if "PRECIPITACI" in (r.DescripcionSensor or "") and 0 <= r.ValorObservado < math.inf:
            totals[r.CodigoEstacion, r.FechaObservacion.date()] += r.ValorObservado
    return totals


def kilometres(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2))


def test_registry(spark, folder, clean):
    got = {r.CodigoEstacion: tuple(r)[1:] for r in stations.station_registry(spark, folder).collect()}
    assert got == plain_registry(clean) and got


def test_neighbours(spark, folder, clean):
    places = {s: r[5:7] for s, r in plain_registry(clean).items() if r[5] is not None}
    near = {a: [b for b in places if a != b and kilometres(places[a], places[b]) <= 50] for a in places}
    totals, want = plain_totals(clean), {}
    for (station, day), total in totals.items():
        others = [totals[b, day] for b in near.get(station, ()) if (b, day) in totals]
        if others:
            want[station, day] = (total, len(others), sum(others) / len(others), min(others), max(others))
    got = {(r.CodigoEstacion, r.date): tuple(r)[2:] for r in stations.neighbour_rainfall_check(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_neighbours_across_the_date_line_and_the_poles(spark):
    places = {"a": (0.0, 179.9), "b": (0.0, -179.9), "c": (89.9, 0.0), "d": (89.9, 180.0), "e": (-90.0, 5.0), "f": (-90.0, -120.0), "g": (0.0, 179.4), "h": (45.0, 10.0), "i": (45.0, 10.63), "j": (45.0, 10.64), "k": (None, None)}
    rows = spark.createDataFrame([(k, *v) for k, v in places.items()], "CodigoEstacion string, Latitud double, Longitud double")
    got = {tuple(r) for r in ops.nearby_stations(rows).collect()}
    want = {(a, b) for a in places for b in places if a != b and "k" not in (a, b) and kilometres(places[a], places[b]) <= 50}
    assert got == want and {("a", "b"), ("c", "d"), ("e", "f"), ("h", "i")} <= got and ("h", "j") not in got


def longest(days, side):
    best = run = 0
    last = None
    for day in sorted(days):
        run = run + 1 if side(days[day]) and last == day - timedelta(1) and run else int(side(days[day]))
        best, last = max(best, run), day
    return best


def plain_indices(totals):
    years = defaultdict(dict)
    for (station, day), total in totals.items():
        years[station, day.year][day] = round(total, 2)
    out = {}
    for key, days in years.items():
        five = max(sum(days.get(d - timedelta(i), 0) for i in range(5)) for d in days)
        out[key] = (len(days), sum(days.values()), sum(t >= 1 for t in days.values()), max(days.values()), five, longest(days, lambda t: t < 1), longest(days, lambda t: t >= 1))
    return out


def test_rainfall_indices(spark, folder, clean):
    got = {(r.CodigoEstacion, r.year): tuple(r)[2:] for r in stations.rainfall_indices(spark, folder).collect()}
    want = plain_indices(plain_totals(clean))
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_spells_end_with_the_year_and_at_gaps(spark):
    days = {date(2024, 12, 29) + timedelta(i): t for i, t in enumerate([0.0, 2.0, 3.0, 4.0, 5.0, 0.5, None, 0.2, 0.1, 0.99, 1.0])}
    totals = {(s, d): t for s in ("x", None) for d, t in days.items() if t is not None}
    rows = spark.createDataFrame([(s, d, t) for (s, d), t in totals.items()], "CodigoEstacion string, date date, total double")
    got = {(r.CodigoEstacion, r.year): tuple(r)[2:] for r in ops.rainfall_indices(rows).collect()}
    assert got == {k: pytest.approx(v) for k, v in plain_indices(totals).items()}
    assert got["x", 2024][4:] == (5.0, 1, 2) and got["x", 2025][5:] == (3, 2)


def test_station_hours(spark, folder, clean):
    cells = defaultdict(list)
    for r in clean:
        if r.CodigoEstacion is not None and r.CodigoSensor in ops.SENSOR_COLUMNS and math.isfinite(r.ValorObservado) and r.ValorObservado != -9999:
            hour = r.FechaObservacion.replace(minute=0, second=0)
            cells[r.CodigoEstacion, hour, ops.SENSOR_COLUMNS[r.CodigoSensor]].append((r.FechaObservacion, r.ValorObservado))
    got = {(r.CodigoEstacion, r.hour_start, c): r[c] for r in stations.station_hour_table(spark, folder).collect() for c in ops.SENSOR_COLUMNS.values() if r[c] is not None}
    want = {k: max(v)[1] if k[2] == "wind_direction" else sum(x for _, x in v) / len(v) for k, v in cells.items()}
    assert got == pytest.approx(want) and want


def test_registry_ties_and_missing_attributes(spark):
    base = dict.fromkeys(READING_COLUMNS) | {"FechaObservacion": "2025 Jan 05 02:37:00 PM"}
    rows = [base | {"CodigoEstacion": "1", "ValorObservado": str(i), "NombreEstacion": n, "Latitud": la, "Longitud": lo} for i, (n, la, lo) in enumerate([("b", "1", "200"), ("a", "2", "3"), ("a", "1", "9"), ("b", "N/D", "3"), (None, "1", None), (None, None, None), (None, "95", "1")])]
    rows.append(base | {"CodigoEstacion": None, "ValorObservado": "1"})
    raw = spark.createDataFrame([tuple(r[c] for c in READING_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in READING_COLUMNS))
    time = datetime(2025, 1, 5, 14, 37)
    assert [tuple(r) for r in ops.station_registry(clean_observations(raw)).collect()] == [("1", "a", None, None, None, None, 1.0, 9.0, time, time, 0, 7)]


def test_rainfall_map(spark, folder, clean):
    places, totals = {s: r[5:7] for s, r in plain_registry(clean).items() if r[5] is not None}, plain_totals(clean)
    columns = {p: [x / 4 for x in range(-720, 720) if abs(x / 4 - p[1]) < 1 or abs(p[0]) > 60 or abs(p[1]) > 178] for p in set(places.values())}
    near = defaultdict(list)
    for s, p in places.items():
        for y in (x / 4 for x in range(-360, 361) if abs(x / 4 - p[0]) < 0.5):
            for x in columns[p]:
                if kilometres(p, (y, x)) <= 50:
                    near[s].append((y, x, kilometres(p, (y, x))))
    cells = defaultdict(list)
    for (s, day), total in totals.items():
        for y, x, km in near.get(s, ()):
            cells[day, y, x].append((km, total))
    want = {}
    for key, around in cells.items():
        own = [t for km, t in around if km < 1e-6]
        want[key] = (sum(own) / len(own) if own else sum(t / km**2 for km, t in around) / sum(1 / km**2 for km, _ in around), len(around))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in stations.rainfall_map(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_grid_points_at_the_poles_and_the_date_line(spark):
    places = {"a": (0.1, 179.9), "b": (0.0, -180.0), "c": (0.0, 180.0), "d": (89.9, 10.0), "e": (-90.0, 5.0), "f": (88.0, -33.3)}
    rows = spark.createDataFrame([(k, *v) for k, v in places.items()], "CodigoEstacion string, Latitud double, Longitud double")
    got = [tuple(r)[:3] for r in ops.nearby_grid_points(rows).collect()]
    want = {(k, y / 4, x / 4) for k, p in places.items() for y in range(-360, 361) if abs(y / 4 - p[0]) < 0.5 for x in range(-720, 720) if kilometres(p, (y / 4, x / 4)) <= 50}
    assert len(got) == len(set(got)) and set(got) == want
    total = spark.createDataFrame([(k, date(2025, 1, 5), float(i)) for i, k in enumerate("bca")], "CodigoEstacion string, date date, total double")
    point = ops.rainfall_map(total, ops.nearby_grid_points(rows)).where("latitude = 0 and longitude = -180").collect()
    assert [(r.rainfall, r.stations) for r in point] == [(0.5, 3)]


def plain_response(clean):
    rain, levels = defaultdict(list), defaultdict(list)
    for r in clean:
        if r.ZonaHidrografica is None or not math.isfinite(r.ValorObservado) or r.ValorObservado == -9999:
            continue
        at = r.FechaObservacion.replace(minute=0, second=0)
        if "PRECIPITACI" in (r.DescripcionSensor or "") and r.ValorObservado >= 0:
            rain[r.ZonaHidrografica, at].append(r.ValorObservado)
        if r.CodigoSensor == "0230" and r.CodigoEstacion is not None:
            levels[r.ZonaHidrografica, r.CodigoEstacion].append((at, r.ValorObservado))
    river, out = defaultdict(list), {}
    for (zone, _), found in levels.items():
        for at, v in found:
            river[zone, at].append(v - sum(x for _, x in found) / len(found))
    for zone in {z for z, _ in rain} & {z for z, _ in river}:
        for lag in range(49):
            pairs = [(sum(v) / len(v), sum(w) / len(w)) for (z, at), v in rain.items() if z == zone and (w := river.get((zone, at + timedelta(hours=lag))))]
            x, y = zip(*pairs) if pairs else ((), ())
            constant = not pairs or max(x) - min(x) < 1e-9 or max(y) - min(y) < 1e-9
            out[zone, lag] = (len(pairs), None if constant or len(pairs) < 30 else correlation(x, y))
    return out


def test_river_response(spark, folder, clean):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in stations.rain_river_response(spark, folder).collect()}
    want = plain_response(clean)
    assert got.keys() == want.keys() and want
    assert all(got[k] == (want[k][0], pytest.approx(want[k][1], abs=1e-6)) for k in want)


def test_a_river_that_rises_three_hours_after_rain(spark):
    """Made-up readings: two stations with other zero points follow the rain, a third never moves."""
    rows, start = [], datetime(2025, 1, 1)
    for h in range(100):
        fell = float(h**3 % 101 % 8)
        rows += [("Z", "r", "0240", "PRECIPITACIÓN", start + timedelta(hours=h), fell), ("Still", "r", "0240", "PRECIPITACIÓN", start + timedelta(hours=h), fell)]
        rows += [("Z", s, "0230", "NIVEL", start + timedelta(hours=h + 3), zero + fell) for s, zero in (("a", 2.1), ("b", 250.3)) if s == "a" or h % 2]
        rows += [("Still", "c", "0230", "NIVEL", start + timedelta(hours=h), 2.1)] * (1 + h % 3)
    table = spark.createDataFrame(rows, "ZonaHidrografica string, CodigoEstacion string, CodigoSensor string, DescripcionSensor string, FechaObservacion timestamp, ValorObservado double")
    got = {(r.ZonaHidrografica, r.lag_hours): r for r in ops.river_response(table).collect()}
    assert max(range(49), key=lambda lag: got["Z", lag].correlation) == 3 and got["Z", 3].correlation > 0.98
    assert got["Still", 0].hours == 100 and all(got["Still", lag].correlation is None for lag in range(49))


def test_neighbours_totals_are_never_shuffled(spark):
    """Pairs of stations are many more than stations, so they are summed up where they are joined."""
    registry = spark.createDataFrame([("a", 4.0, -75.0), ("b", 4.1, -75.0), ("c", 9.0, -75.0)], "CodigoEstacion string, Latitud double, Longitud double")
    totals = spark.createDataFrame([("a", 1, 5.0), ("b", 1, 7.0), ("c", 1, 9.0), ("a", 2, 1.0)], "CodigoEstacion string, date int, total double")
    found = ops.neighbour_rainfall(ops.nearby_stations(registry, totals=totals))
    assert {tuple(r) for r in found.collect()} == {("a", 1, 5.0, 1, 7.0, 7.0, 7.0), ("b", 1, 7.0, 1, 5.0, 5.0, 5.0)}
    plan = ops.neighbour_rainfall(ops.nearby_stations(registry, totals=totals))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "Exchange" not in plan[: plan.index("SortMergeJoin")]
