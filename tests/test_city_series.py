"""City series compared with plain Python over made-up readings: periods, trends, normals, twins, zones and gaps."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from isotherm.plans import places, profiles, series
from isotherm.schema import HEADER
from isotherm.streaming import live_monthly_means

from rows_and_files import write_file

SCHEMA = "dt string, AverageTemperature double, AverageTemperatureUncertainty string, City string, Country string, Latitude string, Longitude string"
#: Made-up cities, some of them close together across the date line, at the pole, or without a place.
PLACES = {
    ("A", "L"): ("10.00N", "179.90E"), ("B", "L"): ("10.00N", "179.90W"), ("C", "M"): ("12.00N", "178.00W"), ("A", "M"): ("11.00N", "179.00E"),
    ("D", "M"): ("89.90N", "0.00E"), ("E", "N"): ("89.90N", "170.00W"), ("F", "N"): ("90N", "180E"), ("G", "N"): ("x", "1.00E"),
    ("H", "L"): ("10.50N", "179.90W"), ("I", "L"): ("9.00N", "179.00W"), ("J", "L"): ("10.00N", "179.90E"), ("K", "M"): ("95.00N", "1.00E"),
}


def made_up_readings():
    rng = random.Random(5)
    for n, ((city, country), (north, east)) in enumerate(PLACES.items()):
        for year, month in itertools.product(range(1991, 2003), range(1, 13)):
            if rng.random() < 0.7:
                value = round(10 * math.cos(month / 2) + n + rng.gauss(0, 1) + (3 if year > 1996 and n % 2 else 0), 3)
                yield (f"{year}-{month:02}-01", value, "u", city, country, north, east)


READINGS = [*made_up_readings()]
ODD = [("2001-13-01", 50.0, "u", "A", "L", "1N", "1E"), (None, 50.0, "u", "A", "L", None, None), ("2001-01-01", float("nan"), "u", "B", "L", "", ""), ("2001-01-01", None, None, "Z", "L", "1N", "1E")]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("readings"))
    spark.createDataFrame([*READINGS, *READINGS[:50], *ODD], SCHEMA).write.parquet(os.path.join(folder, "city_readings.parquet"))
    return folder


def anomalies():
    """{city: {(year, month): (value, anomaly)}} of the made-up readings."""
    values = defaultdict(dict)
    for dt, value, _, city, country, *_ in READINGS:
        values[city, country][int(dt[:4]), int(dt[5:7])] = value
    normal = {(city, m): np.mean([v for (_, month), v in found.items() if month == m]) for city, found in values.items() for m in range(1, 13)}
    return {city: {at: (v, v - normal[city, at[1]]) for at, v in found.items()} for city, found in values.items()}


def cheapest_division(values, penalty):
    """All divisions tried one by one."""
    def cost(cuts):
        parts = [values[a:b] for a, b in itertools.pairwise([0, *cuts, len(values)])]
        return round(sum(((np.array(p) - np.mean(p)) ** 2).sum() for p in parts) + penalty * len(parts), 7)

    divisions = [cuts for n in range(len(values)) for cuts in itertools.combinations(range(1, len(values)), n)]
    return [*min(divisions, key=lambda cuts: (cost(cuts), len(cuts), [-cut for cut in cuts])), len(values)]


def test_steady_periods_are_the_cheapest_division():
    rng = random.Random(1)
    for _ in range(150):
        values = [float(rng.choice([0, 0, 1, 4])) for _ in range(rng.randint(1, 9))]
        penalty = rng.choice([0.5, 1.0, 2.0, 8.0])
        assert series.steady_periods(np.array(values), penalty) == cheapest_division(values, penalty), (values, penalty)


def test_temperature_regimes_cover_each_series(spark, tables):
    found = defaultdict(list)
    for row in series.temperature_regimes(spark, tables, penalty=20).collect():
        found[row.City, row.Country].append(row)
    expected = anomalies()
    assert found.keys() == expected.keys()
    for city, rows in found.items():
        rows.sort(key=lambda row: row.first_month)
        months = sorted(expected[city])
        assert sum(row.months for row in rows) == len(months)
        assert (rows[0].first_month, rows[-1].last_month) == (date(*months[0], 1), date(*months[-1], 1))
        shifted = [row for row in rows if row.months > 40]
        assert (len(shifted) == 2 and shifted[1].anomaly - shifted[0].anomaly > 2) == ([*PLACES].index(city) % 2 == 1)


def test_significant_trends_match_all_pairs(spark, tables):
    for row in series.significant_trends(spark, tables).collect():
        values, slopes, rising, variance = anomalies()[row.City, row.Country], [], 0, 0
        for month in range(1, 13):
            found = sorted((year, v) for (year, m), (v, _) in values.items() if m == month)
            for (a, x), (b, y) in itertools.combinations(found, 2):
                slopes.append((y - x) / (b - a))
                rising += (y > x) - (y < x)
            n, equal = len(found), [sum(v == w for _, w in found) for v in {v for _, v in found}]
            variance += (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in equal)) / 18
        z = (rising - (rising > 0) + (rising < 0)) / math.sqrt(variance)
        assert (row.trend_per_decade, row.z, row.significant) == (pytest.approx(np.median(slopes) * 10), pytest.approx(z), abs(z) > 1.96)


def test_trend_of_short_and_constant_series():
    assert series.rank_trend(np.array([2000]), np.array([1]), np.array([5.0])) == (None, 0.0)
    assert series.rank_trend(np.array([2000, 2001]), np.array([1, 1]), np.array([5.0, 5.0])) == (0.0, 0.0)


def test_climate_normals_from_stored_summaries(spark, workdir):
    rng = random.Random(3)
    values = {(year, city): round(rng.gauss(0, 10), 3) for year in range(1961, 1992) for city in range(300)}
    rows = [(f"{year}-07-01", value, "u", f"c{city}", "L", "1N", "1E") for (year, city), value in values.items()]
    series.yearly_summaries(spark.createDataFrame(rows, SCHEMA)).write.parquet(f"{workdir}/summaries")
    found = {row.first_year: row for row in series.climate_normals(spark, f"{workdir}/summaries").collect()}
    assert sorted(found) == [1941, 1951, 1961, 1971, 1981, 1991]
    for first, row in found.items():
        within = np.array([value for (year, _), value in values.items() if first <= year < first + 30])
        assert row.readings == len(within)
        for share in (0.1, 0.5, 0.9):
            quantile = row[f"p{share * 100:.0f}"]
            assert (within < quantile).mean() <= share + 0.01 and (within <= quantile).mean() >= share - 0.01


def city_profiles():
    found = {}
    for city, values in anomalies().items():
        found[city] = np.array([np.mean([v for (_, m), (v, _) in values.items() if m == month]) for month in range(1, 13)])
    return found


def test_climate_twins_match_all_pairs(spark, tables, workdir):
    known = city_profiles()
    rows = profiles.climate_twins(spark, tables, f"{workdir}/work").collect()
    assert len(rows) == len(known)
    for row in rows:
        own = known[row.City, row.Country]
        nearest = min(np.linalg.norm(own - other) for city, other in known.items() if city[1] != row.Country)
        assert row.twin_country != row.Country and row.distance == pytest.approx(nearest, abs=1e-9)
        assert np.linalg.norm(own - known[row.twin_city, row.twin_country]) == pytest.approx(nearest, abs=1e-9)


def _store(spark, folder, cities):
    rows = [(f"2000-{month:02}-01", value * month, "u", city, country, "1N", "1E") for city, country, value in cities for month in range(1, 13)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "city_readings.parquet"))
    return folder


def test_no_twin_without_another_country_and_no_more_zones_than_profiles(spark, workdir):
    folder = _store(spark, workdir, [("A", "L", 1.0), ("B", "L", 1.0), ("C", "L", 900.0)])
    assert {tuple(row)[2:] for row in profiles.climate_twins(spark, folder, f"{workdir}/twins").collect()} == {(None, None, None)}
    zones = {row.City: row.zone for row in profiles.climate_zones(spark, folder, f"{workdir}/zones").collect()}
    assert zones["A"] == zones["B"] != zones["C"]


def test_climate_zones_hold_the_nearest_cities(spark, tables, workdir):
    known = city_profiles()
    zone = {(row.City, row.Country): row.zone for row in profiles.climate_zones(spark, tables, f"{workdir}/work").collect()}
    assert zone.keys() == known.keys() and len(set(zone.values())) == 5
    centres = {number: np.mean([known[city] for city in known if zone[city] == number], axis=0) for number in set(zone.values())}
    for city, own in known.items():
        assert np.linalg.norm(own - centres[zone[city]]) <= 1.001 * min(np.linalg.norm(own - centre) for centre in centres.values())


def place(city):
    north, east = PLACES[city]
    if city in {("G", "N"), ("K", "M")}:
        return None
    return float(north[:-1]) * (1 if north[-1] == "N" else -1), float(east[:-1]) * (1 if east[-1] == "E" else -1)


def test_global_temperature_weighs_cells_by_area(spark, tables):
    cells = defaultdict(list)
    for city, values in anomalies().items():
        if place(city):
            north, east = place(city)
            cell = min(int((north + 90) // 5), 35), int((east + 180) // 5) % 72
            for at, (_, anomaly) in values.items():
                cells[at, cell].append(anomaly)
    months = defaultdict(list)
    for (at, cell), found in cells.items():
        months[at].append((np.mean(found), math.cos(math.radians(cell[0] * 5 - 87.5))))
    years = defaultdict(list)
    for (year, _), found in months.items():
        years[year].append(sum(a * w for a, w in found) / sum(w for _, w in found))
    got = {row.year: (row.anomaly, row.months) for row in places.global_temperature(spark, tables).collect()}
    assert got == {year: (pytest.approx(np.mean(found), abs=1e-9), len(found)) for year, found in years.items()}


def test_nearby_cities_are_joined_without_the_driver(spark):
    cities = spark.range(9).selectExpr("string(id) City", "'L' Country", "date'2000-01-01' month", "1D latitude", "double(id) longitude", "1D anomaly")
    known = places._with_point(cities)
    missing = known.drop("anomaly")
    plan = places._nearest(missing, known, 150.0)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_filled_readings_take_the_nearest_cities(spark, workdir):
    lines = [HEADER, *(f"{dt},{value},{u},{city},{country},{north},{east}" for dt, value, u, city, country, north, east in READINGS)]
    stored = [(i, "a.csv", i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(stored, "line_id long, file_name string, line_no long, value string").write.parquet(f"{workdir}/reading_lines.parquet")

    def km(a, b):
        (n1, e1), (n2, e2) = (map(math.radians, place(c)) for c in (a, b))
        return 6371 * math.acos(min(1, math.sin(n1) * math.sin(n2) + math.cos(n1) * math.cos(n2) * math.cos(e1 - e2)))

    known, expected = anomalies(), {}
    for city, values in known.items():
        near = sorted((round(km(city, other), 4), other) for other in known if other != city and place(city) and place(other))
        for year, month in itertools.product(range(1991, 2003), range(1, 13)):
            if (year, month) in values:
                expected[*city, date(year, month, 1)] = (pytest.approx(values[year, month][0]), False)
            elif min(values) < (year, month) < max(values):
                found = [known[other][year, month][1] for distance, other in near if distance <= 1200 and (year, month) in known[other]][:5]
                normal = np.mean([v for (_, m), (v, _) in values.items() if m == month])
                expected[*city, date(year, month, 1)] = (pytest.approx(normal + np.mean(found)) if found else None, True)
    got = {(row.City, row.Country, row.month): (row.temperature, row.estimated) for row in places.filled_readings(spark, workdir, f"{workdir}/work").collect()}
    assert got == expected


def test_forecast_uses_earlier_readings_alone_and_follows_the_trend(spark, workdir):
    rows = [(f"{year}-{month:02}-01", month + year / 20 + random.Random(year * 12 + month).gauss(0, 0.1), "u", city, "L", "1N", "1E") for city in "AB" for year in range(1800, 2021) for month in range(1, 13)]
    rows.append(("2000-01-01", 5.0, "u", "C", "L", "1N", "1E"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{workdir}/all/city_readings.parquet")
    spark.createDataFrame([row for row in rows if row[0] < "2011"], SCHEMA).write.parquet(f"{workdir}/early/city_readings.parquet")
    found = [{(row.City, str(row.month)): row.temperature for row in series.temperature_forecast(spark, f"{workdir}/{name}").collect()} for name in ("all", "early")]
    assert found[0] == pytest.approx(found[1]) and len(found[0]) == 240
    later = {(city, dt): value for dt, value, _, city, *_ in rows if dt >= "2011"}
    assert np.mean([abs(found[0][at] - value) for at, value in later.items()]) < 0.5


def test_live_means_do_not_depend_on_arrival(spark, workdir):
    # Made-up files: b.csv corrects a reading of a.csv, whichever arrives first; c.csv corrects itself.
    files = {
        "a.csv": [HEADER, "2000-01-01,1.0,u,A,L,1N,1E", "2001-01-01,3.0,u,A,L,1N,1E", "2001-02-01,5.0,u,A,L,1N,1E"],
        "b.csv": [HEADER, "2001-01-01,9.0,u,A,L,1N,1E", "2000-01-01,,u,A,L,1N,1E", "no date,7.0,u,A,L,1N,1E"],
        "c.csv": [HEADER, "2000-01-01,8.0,u,B,L,1N,1E", "2000-01-01,2.0,u,B,L,1N,1E"],
    }
    expected = {("A", "L", 1): (5.0, 2), ("A", "L", 2): (5.0, 1), ("B", "L", 1): (2.0, 1)}
    for run, order in enumerate((["a.csv", "b.csv", "c.csv"], ["c.csv", "b.csv", "a.csv"])):
        arrivals, table, checkpoint = (f"{workdir}/{run}-{name}" for name in ("in", "table", "checkpoint"))
        for name in order:
            write_file(arrivals, name, files[name])
            result = live_monthly_means(spark, arrivals, table, checkpoint)
        assert {tuple(row)[:3]: tuple(row)[3:] for row in result.collect()} == expected
    write_file(arrivals, "d.csv", [HEADER, "2001-01-01,hot,u,A,L,1N,1E"])
    with pytest.raises(Exception, match="Malformed"):
        live_monthly_means(spark, arrivals, table, checkpoint)
    assert {tuple(row)[:3]: tuple(row)[3:] for row in spark.read.parquet(f"{table}/snapshots/*2-*").collect()} == expected


def test_live_means_keep_32_bytes_for_each_reading_that_counts(spark, workdir):
    # Made-up readings: each file corrects one of the first, and the last one all of them.
    for n in range(4):
        lines = [f"200{year}-01-01,{n}.5,u,A,L,1N,1E" for year in (range(5) if n in (0, 3) else [n])]
        write_file(f"{workdir}/in", f"{n}.csv", [HEADER, *lines])
        result = live_monthly_means(spark, f"{workdir}/in", f"{workdir}/table", f"{workdir}/checkpoint")
    assert [tuple(row) for row in result.collect()] == [("A", "L", 1, 3.5, 5)]
    state = spark.read.format("statestore").load(f"{workdir}/checkpoint").select("value.groupState.*").collect()
    assert [(row.file_names, len(row.readings)) for row in state] == [(["3.csv"], 5 * 32)]
