"""Validate sketches against exact counts, fitted models against brute force, and forecasts against holdout data."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.models import breaks, clusters, forecasts, network_index, return_levels
from skyledger.operators.sketches import find_frequent_stations
from skyledger.plans.coverage import CoverageStore
from skyledger.queries import estimates
from skyledger.queries.inputs_sql import DECADE, THRESHOLD, NON_NULL_READINGS, extreme
from skyledger.sources.tables import read_table
from tests.awkward import write_tables
from tests.building import (
    NOON,
    collect_by_date,
    day,
    make_df,
    log,
    readings,
    rows,
    make_series,
)
from tests.comparing import open_tables

ANNUAL_SCHEMA = "station_id string, datatype string, year int, mean double"


def run_reference_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with open_tables(data_dir) as conn:
        return conn.sql(sql).to_arrow_table().to_pandas()


def test_approx_quantiles_are_within_rank_error(spark, larger_sample_dir):
    values_pdf = run_reference_sql(
        larger_sample_dir,
        f"SELECT datatype, {DECADE} AS decade, value FROM {NON_NULL_READINGS}",
    )
    groups = {
        key: np.sort(group["value"])
        for key, group in values_pdf.groupby(["datatype", "decade"])
    }
    for row in estimates.approx_value_quantiles(spark, larger_sample_dir).collect():
        sorted_values = groups.pop((row.datatype, row.decade))
        assert row.value_count == len(sorted_values)
        for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(sorted_values)).min()
                <= 0.001 * len(sorted_values) + 1
            )
    assert not groups


def test_coverage_from_overlapping_loads_approximates_exact_counts(
    spark, larger_sample_dir, tmp_path
):
    counts_sql = "count(DISTINCT station_id), count(DISTINCT (station_id, date))"
    from_sql = "FROM readings WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL"
    sql = f"SELECT 'year', year(date), {counts_sql} {from_sql} UNION SELECT 'decade', {DECADE}, {counts_sql} {from_sql}"
    expected = [
        (
            grain,
            period,
            *[pytest.approx(count, rel=0.05, abs=2) for count in exact_counts],
        )
        for grain, period, *exact_counts in sorted(
            run_reference_sql(larger_sample_dir, sql).itertuples(index=False)
        )
    ]
    store = CoverageStore(spark, tmp_path / "coverage")
    readings_df = read_table(spark, larger_sample_dir, "readings")
    store.extend(readings_df.where("month(date) <= 8"))
    store.extend(readings_df.where("month(date) >= 5"))
    assert rows(store.estimates()) == expected
    assert rows(estimates.approx_coverage(spark, larger_sample_dir)) == expected


def test_finds_frequent_stations_when_cardinality_exceeds_sketch_capacity(spark):
    station_case_sql = "CASE WHEN id % 3 = 0 THEN 'flood' WHEN id % 600 IN (1, 2, 4) THEN 'busy' WHEN id % 300 = 5 THEN 'lively'"
    readings_df = spark.range(0, 300_000, 1, 5).selectExpr(
        f"{station_case_sql} ELSE string(id) END AS station_id"
    )
    expected = [
        ("busy", pytest.approx(1500, abs=300), 300_000),
        ("flood", pytest.approx(100_000, abs=300), 300_000),
    ]
    assert rows(find_frequent_stations(readings_df)) == expected
    assert rows(find_frequent_stations(log())) == []


def test_network_index_matches_dense_least_squares_fit():
    rng = random.Random(3)
    spans = [
        range(1950, 1960),
        range(1958, 1970),
        [1969, 1975],
        [1955],
        range(1990, 1995),
        [1991, 1994],
        [2020],
    ]
    annual_rows = [
        (f"S{n}", "TMAX", year, rng.gauss(10 * n, 1))
        for n, span in enumerate(spans)
        for year in span
    ]
    annual_pdf = pd.DataFrame(
        annual_rows, columns=["station", "datatype", "year", "mean"]
    )
    year_dummies = pd.get_dummies(annual_pdf["year"])
    design = np.hstack([year_dummies, pd.get_dummies(annual_pdf["station"])]).astype(
        float
    )
    effects = pd.Series(
        np.linalg.lstsq(design, annual_pdf["mean"])[0][: year_dummies.shape[1]],
        year_dummies.columns,
    )
    components = effects.index.map(
        lambda year: max(start for start in (1950, 1990, 2020) if start <= year)
    )
    centred = effects - effects.groupby(components).transform("mean")
    expected = [
        (
            "TMAX",
            year,
            year_dummies[year].sum(),
            component,
            pytest.approx(centred[year], abs=1e-6),
        )
        for year, component in zip(effects.index, components)
    ]
    fitted_df = network_index.fit_year_effects(
        make_df(ANNUAL_SCHEMA, *annual_rows, ("S0", "TMIN", 1950, 1.0)).repartition(
            3, "station_id"
        )
    )
    assert rows(fitted_df) == [*expected, ("TMIN", 1950, 1, 1950, 0.0)]


def test_gumbel_fit_maximises_likelihood():
    maxima = {
        "long": np.random.default_rng(1).gumbel(40, 12, 80).round(1),
        "spike": [1, 1, 1.1, 9999.9],
    }
    maxima |= {"equal": [5, 5, 5], "short": [1, 2]}
    maxima_df = make_df(
        "station_id string, maximum double",
        *[(station, float(x)) for station in maxima for x in maxima[station]],
    )
    fits = {
        row.station_id: row
        for row in return_levels.fit_gumbel_return_levels(maxima_df).collect()
    }
    assert fits["equal"][1:] == (3, None, None, None, None) and fits["short"][1:] == (
        2,
        None,
        None,
        None,
        None,
    )
    for station in ("long", "spike"):
        fit = fits[station]
        standardised = (
            np.array(maxima[station]) - fit.gumbel_location
        ) / fit.gumbel_scale
        gradient = [
            np.mean(1 - np.exp(-standardised)),
            np.mean(standardised * (1 - np.exp(-standardised)) - 1),
        ]
        assert gradient == pytest.approx([0, 0], abs=1e-6)
        for level, probability in ((fit.level_10y, 0.9), (fit.level_100y, 0.99)):
            assert math.exp(
                -math.exp((fit.gumbel_location - level) / fit.gumbel_scale)
            ) == pytest.approx(probability)


def build_consecutive_days_sql(source_sql: str) -> str:
    return f"""
        SELECT *, date >= DATE '2015-01-01' AS held_out, {extreme()} AS is_extreme FROM {source_sql}
        QUALIFY date - lag(date) OVER (PARTITION BY station_id, datatype ORDER BY date) = 1"""


def test_temperature_forecast_beats_persistence_baseline_on_holdout(
    spark, larger_sample_dir
):
    plausible_sql = f"(SELECT * FROM {NON_NULL_READINGS} WHERE datatype = 'TMAX' AND value BETWEEN -90 AND 60)"
    forecast_pdf = (
        estimates.next_day_tmax_forecast(spark, larger_sample_dir).toArrow().to_pandas()
    )
    assert (
        len(forecast_pdf)
        == run_reference_sql(
            larger_sample_dir, build_consecutive_days_sql(plausible_sql)
        )["held_out"].sum()
    )
    assert np.isfinite(forecast_pdf["predicted"]).all()
    mae = (
        forecast_pdf[["predicted", "previous"]]
        .sub(forecast_pdf["actual"], axis=0)
        .abs()
        .mean()
    )
    assert mae["predicted"] < mae["previous"]


def test_extreme_model_beats_base_rate_on_holdout(spark, larger_sample_dir):
    examples_pdf = run_reference_sql(
        larger_sample_dir,
        build_consecutive_days_sql(
            f"(SELECT * FROM {NON_NULL_READINGS} WHERE {THRESHOLD} IS NOT NULL)"
        ),
    )
    scored_pdf = (
        estimates.next_day_extreme_model(spark, larger_sample_dir).toArrow().to_pandas()
    )
    base_rate = scored_pdf["datatype"].map(
        examples_pdf[~examples_pdf["held_out"]].groupby("datatype")["is_extreme"].mean()
    )
    assert (
        len(scored_pdf) == examples_pdf["held_out"].sum()
        and scored_pdf["probability"].between(0, 1).all()
    )
    labels = scored_pdf["is_extreme"]
    assert ((scored_pdf["probability"] - labels) ** 2).mean() <= 0.95 * (
        (base_rate - labels) ** 2
    ).mean()


@pytest.mark.parametrize(
    "forecast, column",
    [
        (forecasts.forecast_values, "predicted"),
        (forecasts.forecast_extremes, "probability"),
    ],
)
def test_forecast_does_not_leak_same_day_or_future_values(forecast, column):
    rng = random.Random(5)
    history = [rng.randrange(250, 420) / 10 for _ in range(105)]
    baseline, perturbed = (
        collect_by_date(
            forecast(
                readings(*make_series(history + future)).repartition(num_partitions),
                day(101),
            ),
            column,
        )
        for future, num_partitions in (([0, 0], 1), ([55, 55], 4))
    )
    assert baseline[:6] == perturbed[:6] and baseline[6] != perturbed[6]


def test_forecast_falls_back_to_previous_day_without_training_data():
    assert collect_by_date(
        forecasts.forecast_values(readings(*make_series([1, 2, None, 4, 5])), day(1)),
        "predicted",
    ) == [1, 4]


def make_climate_readings(profiles: np.ndarray):
    feature_keys = [
        (datatype, month) for datatype in ("TMAX", "TMIN") for month in range(1, 13)
    ]
    profile_rows = [
        (f"S{station:03}", date(2020, month, 1), datatype, float(value))
        for station, profile in enumerate(profiles)
        for (datatype, month), value in zip(feature_keys, profile)
    ]
    return readings(*profile_rows, *make_series([1], station="incomplete"))


def test_clustering_converges_deterministically_and_beats_quartile_split():
    rng = np.random.default_rng(2)
    seasonality = np.cos(np.arange(24) * math.pi / 6)
    levels = rng.normal(10, 3, (90, 1))
    amplitudes = rng.normal(12, 6, (90, 1))
    profiles = (levels + amplitudes * seasonality + rng.normal(0, 1, (90, 24))).round(1)
    first_run, second_run = (
        rows(
            clusters.cluster_profiles(
                clusters.build_temperature_profiles(
                    make_climate_readings(profiles).repartition(num_partitions)
                )
            )
        )
        for num_partitions in (1, 5)
    )
    assert first_run == second_run
    _, means, labels, distances = map(np.array, zip(*first_run))
    centroid_distances = np.stack(
        [
            np.linalg.norm(profiles - profiles[labels == label].mean(0), axis=1)
            for label in range(4)
        ]
    )
    assert (centroid_distances.argmin(0) == labels).all()
    assert distances == pytest.approx(
        centroid_distances.min(0), abs=1e-6
    ) and means == pytest.approx(profiles.mean(1), abs=1e-6)
    quartiles = np.array_split(profiles[np.argsort(means, kind="stable")], 4)
    assert (distances**2).sum() < sum(
        ((quartile - quartile.mean(0)) ** 2).sum() for quartile in quartiles
    )


def test_four_distinct_profiles_yield_four_clusters_despite_duplicates():
    profiles = np.array([[level] * 24 for level in [0] * 20 + [1, 2, 30]])
    clustered_df = clusters.cluster_profiles(
        clusters.build_temperature_profiles(make_climate_readings(profiles))
    )
    assert set(rows(clustered_df, "cluster", "distance")) == {
        (label, 0.0) for label in range(4)
    }


def test_injected_break_is_detected_only_at_its_station_and_removed_from_trend():
    rng = random.Random(4)
    break_date = date(2006, 3, 1)
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(365 * 12)]
    anomalies = {obs_date: rng.gauss(0, 2) for obs_date in days}
    spans = {
        "moved": days,
        "steady": days,
        "closes": days[:3300],
        "opens": days[1000:],
        "alone": days[:900],
    }
    temperatures = []
    for level, (station, span) in enumerate(spans.items()):
        for obs_date in span:
            baseline = 3 * level - (10 + level) * math.cos(
                obs_date.timetuple().tm_yday / 58.1
            )
            shift = 2.0 if station == "moved" and obs_date >= break_date else 0.0
            temperatures.append(
                (
                    station,
                    obs_date,
                    "TMAX",
                    round(
                        baseline + anomalies[obs_date] + shift + rng.gauss(0, 0.7), 1
                    ),
                )
            )
    sites = [(station_id, None if station_id == "alone" else 1) for station_id in spans]
    stations_df = make_df("station_id string, location_id bigint", *sites)
    results = breaks.detect_breaks(readings(*temperatures), stations_df).collect()
    assert [(row.station_id, row.break_date) for row in results if row.break_date] == [
        ("moved", break_date)
    ]
    by_station = {row.station_id: row for row in results}
    steady_trend = by_station["steady"].raw_trend_per_decade
    assert (
        by_station["moved"].shift == pytest.approx(2.0, abs=0.25)
        and by_station["alone"].compared_months == 0
    )
    assert by_station["moved"].raw_trend_per_decade > steady_trend + 2
    assert by_station["moved"].adjusted_trend_per_decade == pytest.approx(
        steady_trend, abs=0.3
    )


def write_readings_table(data_dir, reading_rows: list[tuple]) -> str:
    return write_tables(
        data_dir,
        {"readings": [(seq, *row, 1, NOON) for seq, row in enumerate(reading_rows)]},
    )


def make_year_series(
    station: str, year: int, datatype: str, values: list[float | None]
) -> list[tuple]:
    return [
        (station, date(year, 1, 1) + timedelta(days=n), datatype, value)
        for n, value in enumerate(values)
    ]


def test_busiest_stations_query_counts_duplicates_and_rows_with_null_date_or_value(
    spark, tmp_path
):
    reading_rows = [("busy", None, "TMAX", None)] * 10 + [
        ("quiet", day(1), "TMAX", 1.0)
    ] * 7
    reading_rows += [(f"S{n}", day(1), "TMAX", 1.0) for n in range(1983)]
    assert rows(
        estimates.approx_busiest_stations(
            spark, write_readings_table(tmp_path, reading_rows)
        )
    ) == [("busy", pytest.approx(10, abs=2), 2000)]


def test_network_index_query_uses_plausible_temperatures_from_complete_years(
    spark, tmp_path
):
    reading_rows = make_year_series(
        "A", 2000, "TMAX", [-90.0] * 300 + [-90.1]
    ) + make_year_series("A", 2001, "TMAX", [60.0] * 300 + [60.1])
    reading_rows += (
        make_year_series("A", 2002, "TMAX", [1.0] * 300)
        + make_year_series("A", 2002, "TMAX", [None])
        + make_year_series("A", 2000, "PRCP", [1.0] * 300)
    )
    index_df = estimates.network_temperature_index(
        spark, write_readings_table(tmp_path, reading_rows)
    )
    assert rows(index_df) == [("TMAX", 2000, 1, 2000, -75), ("TMAX", 2001, 1, 2000, 75)]


def test_return_levels_query_uses_non_negative_rainfall_from_complete_years(
    spark, tmp_path
):
    reading_rows = [
        row
        for n, peak in enumerate([10.0, 20.0, 45.0])
        for row in make_year_series("A", 2000 + n, "PRCP", [0.0] * 299 + [peak])
    ]
    reading_rows += make_year_series(
        "A", 2003, "PRCP", [99.0] * 299 + [-0.1]
    ) + make_year_series("A", 2004, "SNOW", [500.0] * 300)
    expected_df = return_levels.fit_gumbel_return_levels(
        make_df("station_id string, maximum double", ("A", 10), ("A", 20), ("A", 45))
    )
    assert rows(
        estimates.rainfall_return_levels(
            spark, write_readings_table(tmp_path, reading_rows)
        )
    ) == rows(expected_df)


def test_clusters_query_requires_plausible_value_in_every_month(spark, tmp_path):
    profiles = np.array(
        [[level] * 24 for level in (-90, 0, 10, 60)]
        + [[5] * 23 + [60.1], [5] * 23 + [-90.1]]
    )
    reading_rows = [
        *rows(make_climate_readings(profiles)),
        ("S001", day(1), "PRCP", 50.0),
    ]
    clustered_df = estimates.climate_clusters(
        spark, write_readings_table(tmp_path, reading_rows)
    )
    assert rows(clustered_df, "station_id", "mean_temperature") == [
        ("S000", -90),
        ("S001", 0),
        ("S002", 10),
        ("S003", 60),
    ]
    assert rows(clustered_df, "cluster", "distance") == [
        (label, 0) for label in range(4)
    ]
