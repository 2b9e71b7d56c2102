"""The star schema: a fact table of observations, with date and location dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by

from skyledger.functions.dates import calendar_columns, date_id, observation_id
from skyledger.functions.parsing import location_code
from skyledger.functions.thresholds import is_extreme
from skyledger.operators.dedup import drop_null_dates
from skyledger.rules import DEFAULT_RULES, Rules

# Default values for locations whose code is not in the lookup table.
UNKNOWN_LOCATION = {"state_name": "Unknown", "state_abbr": "??", "region": "Unknown"}


@dataclass(frozen=True)
class StationNetwork:
    """The configured stations, and the lookup table that maps location codes to states and regions."""

    stations: DataFrame
    lookup: DataFrame

    def places(self) -> DataFrame:
        """Return the state and region of each station whose code is in the lookup table."""
        station_codes = self.stations.select(
            "station_id", location_code(col("location_ref")).alias("fips_code")
        )
        return station_codes.join(self.lookup, "fips_code").select(
            "station_id", *UNKNOWN_LOCATION
        )

    def locate(self, df: DataFrame) -> DataFrame:
        """Enrich ``df`` with state and region by ``station_id``, using ``UNKNOWN_LOCATION`` for unmatched rows."""
        return df.join(self.places(), "station_id", "left").fillna(UNKNOWN_LOCATION)


def build_dim_date(readings: DataFrame) -> DataFrame:
    """Build the date dimension with one row per observed date. Dates without observations are not filled in."""
    dates = drop_null_dates(readings).select("date").distinct()
    return dates.select(
        date_id("date").alias("date_id"), "date", *calendar_columns("date")
    )


def build_dim_location(network: StationNetwork) -> DataFrame:
    """Build the location dimension with one row per location. On conflict, the highest station ID takes precedence."""
    stations_by_location = network.stations.filter(
        col("location_id").isNotNull()
    ).groupBy("location_id")
    location_codes = stations_by_location.agg(
        location_code(max_by("location_ref", "station_id")).alias("fips_code")
    )
    locations = location_codes.join(network.lookup, "fips_code", "left").fillna(
        UNKNOWN_LOCATION
    )
    return locations.select("location_id", "fips_code", *UNKNOWN_LOCATION)


def build_facts(
    readings: DataFrame, stations: DataFrame | None = None, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build one fact row per reading, including null values. ``location_id`` is null for stations not in ``stations``.

    The date key is derived from the date, so no join with the date dimension is needed.
    """
    if stations is None:
        with_location = readings.withColumn("location_id", lit(None).cast("bigint"))
    else:
        with_location = readings.join(
            stations.select("station_id", "location_id"), "station_id", "left"
        )
    return with_location.select(
        "station_id",
        observation_id(col("date"), col("datatype")).alias("observation_id"),
        date_id("date").alias("date_id"),
        "date",
        "location_id",
        "datatype",
        "value",
        is_extreme(rules).alias("is_extreme"),
    )
