"""Compute a network-wide annual index that is robust to stations opening and closing.

Annual means are fitted with a two-way fixed effects model: a station effect plus a year effect. Eliminating the
station effects leaves one normal equation per year. Each task accumulates these equations over its stations, so the
size of the final linear system depends only on the number of years, not on the number of stations.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from skyledger.functions.numbers import six_decimals
from skyledger.schemas import SERIES_KEY
from skyledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_TERMS_SCHEMA = "datatype string, year int, other_year int, overlap double, departure double, station_count bigint"
_EFFECTS_SCHEMA = "datatype string, year int, station_count bigint, group_start int, year_effect double"


def fit_year_effects(annual_means: DataFrame) -> DataFrame:
    """Fit the least-squares effect for each datatype and year from each series' annual ``mean``.

    Years are comparable only if they are connected through overlapping stations. Effects average to zero within
    each connected component, and ``group_start`` identifies the component by its earliest year.
    """
    points = sort_array(collect_list(struct("year", "mean"))).alias("points")
    stations = (
        annual_means.groupBy(*SERIES_KEY)
        .agg(points)
        .select("datatype", "points.year", "points.mean")
    )
    terms = stations.mapInPandas(_accumulate_equation_terms, _TERMS_SCHEMA).groupBy(
        "datatype", "year", "other_year"
    )
    totals = terms.agg(
        *[F.sum(name).alias(name) for name in ("overlap", "departure", "station_count")]
    )
    effects = totals.groupBy("datatype").applyInPandas(
        _solve_year_effects, _EFFECTS_SCHEMA
    )
    return effects.withColumn("year_effect", six_decimals(col("year_effect")))


def _accumulate_equation_terms(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Sum each batch's contribution to the normal equations. Per-year terms are stored on the diagonal."""
    for batch in batches:
        for datatype, stations in batch.groupby("datatype"):
            lengths = stations["year"].map(len).to_numpy()
            station_idx = np.repeat(np.arange(len(stations)), lengths)
            years, year_idx = np.unique(
                np.concatenate(stations["year"].tolist()), return_inverse=True
            )
            means = np.concatenate(stations["mean"].tolist())
            departures = (
                means - (np.bincount(station_idx, means) / lengths)[station_idx]
            )
            incidence = np.zeros((len(stations), len(years)))
            incidence[station_idx, year_idx] = 1.0
            overlap = incidence.T @ (incidence / lengths[:, None])
            row, column = np.nonzero(overlap)
            yield pd.DataFrame(
                {
                    "datatype": datatype,
                    "year": years[row],
                    "other_year": years[column],
                    "overlap": overlap[row, column],
                    "departure": np.bincount(year_idx, departures)[row]
                    * (row == column),
                    "station_count": np.bincount(year_idx)[row] * (row == column),
                }
            )


def _solve_year_effects(terms: pd.DataFrame) -> pd.DataFrame:
    diagonal = terms[terms["year"] == terms["other_year"]].sort_values("year")
    years = diagonal["year"].to_numpy()
    overlap = np.zeros((len(years), len(years)))
    overlap[
        np.searchsorted(years, terms["year"]),
        np.searchsorted(years, terms["other_year"]),
    ] = terms["overlap"]
    group_start = _find_earliest_linked_years(years, overlap > 0)
    # Effects are identified only up to a constant per connected component, so add a sum-to-zero constraint for each.
    system = (
        np.diag(diagonal["station_count"])
        - overlap
        + (group_start[:, None] == group_start)
    )
    effects = np.linalg.solve(system, diagonal["departure"])
    return diagonal[["datatype", "year", "station_count"]].assign(
        group_start=group_start, year_effect=effects
    )


def _find_earliest_linked_years(years: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    earliest = years
    while True:
        propagated = np.where(adjacency, earliest, years[-1]).min(axis=1)
        if np.array_equal(propagated, earliest):
            return earliest
        earliest = propagated
