"""The model graph over one landing folder, built lazily as DataFrame plans.

``Pipeline`` wires loaders, models and marts together; every attribute is a
lazy DataFrame, so a job that needs one mart builds one Catalyst plan from the
scans to that mart and nothing else.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cabcast.plans import derived, trips, weather
from cabcast.sources import landing, raw_store
from cabcast.sources.store import Warehouse
from cabcast.sources.trips_load import TripLoad, bind_trip_rows
from cabcast.sources.weather_load import WeatherLoad, parse_weather_lines


class Pipeline:
    """Lazy models over the tables of one landing folder.

    With a ``warehouse`` the raw tables are the stored ones, and staging reads
    the stored rows.  They are loaded if they never were; later :meth:`load`
    brings in newly landed files, so that reports don't look at the landing area.
    Without a warehouse, the raw tables are bound lazily from the landed rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        warehouse: Warehouse | None = None,
        station_id: str = weather.DEFAULT_STATION,
    ):
        self.spark = spark
        self.base = base
        self.warehouse = warehouse
        self.station_id = station_id

    # Landed inputs
    @cached_property
    def trip_records(self) -> DataFrame:
        return landing.trip_records(self.spark, self.base)

    @cached_property
    def weather_lines(self) -> DataFrame:
        return landing.weather_lines(self.spark, self.base)

    @cached_property
    def landed_files(self) -> DataFrame:
        return landing.landed_files(self.spark, self.base)

    @cached_property
    def taxi_zones(self) -> DataFrame:
        return landing.taxi_zones(self.spark, self.base)

    # Raw tables
    def load(self) -> Pipeline:
        """Load newly landed files of both feeds into the stored raw tables."""
        self.load_trips()
        self.load_weather()
        return self

    def load_trips(self) -> None:
        raw_store.load_trips(self.warehouse, self.trip_records, self.landed_files)

    def load_weather(self) -> None:
        raw_store.load_weather(self.warehouse, self.weather_lines, self.landed_files)

    @cached_property
    def trip_load(self) -> TripLoad:
        return bind_trip_rows(self.trip_records, self.landed_files)

    @cached_property
    def weather_load(self) -> WeatherLoad:
        return parse_weather_lines(self.weather_lines, self.landed_files)

    @cached_property
    def raw_trips(self) -> DataFrame:
        if self.warehouse is None:
            return self.trip_load.rows
        if not raw_store.is_loaded(self.warehouse, raw_store.TRIPS):
            self.load_trips()
        return raw_store.raw_trips(self.warehouse)

    @cached_property
    def raw_weather(self) -> DataFrame:
        if self.warehouse is None:
            return self.weather_load.rows
        if not raw_store.is_loaded(self.warehouse, raw_store.WEATHER):
            self.load_weather()
        return raw_store.raw_weather(self.warehouse)

    def file_counts(self) -> list[DataFrame]:
        """Rows loaded and rejected per landed file, for both raw tables."""
        if self.warehouse is None:
            return [self.trip_load.file_counts(), self.weather_load.file_counts()]
        self.raw_trips, self.raw_weather
        return raw_store.file_counts(self.warehouse)

    # Trip models
    @cached_property
    def stg_trips(self) -> DataFrame:
        return trips.stg_trips(self.raw_trips)

    @cached_property
    def fct_trips(self) -> DataFrame:
        return trips.fct_trips(self.stg_trips)

    @cached_property
    def dim_pickup_zones(self) -> DataFrame:
        return trips.dim_pickup_zones(self.taxi_zones)

    @cached_property
    def agg_daily_revenue_by_zone(self) -> DataFrame:
        return trips.agg_daily_revenue_by_zone(self.fct_trips, self.dim_pickup_zones)

    # Weather models
    @cached_property
    def stg_weather(self) -> DataFrame:
        return weather.stg_weather(self.raw_weather, self.station_id)

    @cached_property
    def fct_weather_hourly(self) -> DataFrame:
        return weather.fct_weather_hourly(self.stg_weather)

    @cached_property
    def dim_weather_stations(self) -> DataFrame:
        return weather.dim_weather_stations(self.stg_weather)

    @cached_property
    def agg_daily_weather(self) -> DataFrame:
        return weather.agg_daily_weather(self.fct_weather_hourly)

    # Cross-domain marts
    @cached_property
    def mart_trip_demand_weather(self) -> DataFrame:
        return derived.mart_trip_demand_weather(self.agg_daily_revenue_by_zone, self.agg_daily_weather)

    @cached_property
    def mart_hourly_demand_vs_temperature(self) -> DataFrame:
        return derived.mart_hourly_demand_vs_temperature(self.fct_trips, self.fct_weather_hourly)

    @cached_property
    def mart_trip_weather_detail(self) -> DataFrame:
        return derived.mart_trip_weather_detail(self.fct_trips, self.fct_weather_hourly)
