"""Access to one bus network's raw tables and the query plans for all tables derived from them."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stopclock.plans import delays, features, labels, timetable, weather
from stopclock.plans.timetable import Timetable
from stopclock.sources import schemas
from stopclock.sources.folder import DataFolder
from stopclock.sources.scratch import materialize


class Network:
    """Lazy query plans over a directory of raw tables, so analyses can run before the derived tables are written.

    The timetable is built in layers, and each layer reads only the raw tables that it adds. Keys are not validated
    here; the jobs that write tables validate them.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.folder = DataFolder(spark, data_dir)
        self._opened: dict[str, DataFrame] = {}

    def read(self, table: schemas.Table) -> DataFrame:
        """Read a raw table, reusing the same DataFrame on later calls."""
        if table.name not in self._opened:
            self._opened[table.name] = self.folder.read(table)
        return self._opened[table.name]

    @property
    def positions(self) -> DataFrame:
        """All ingested vehicle position reports."""
        return self.read(schemas.VEHICLE_POSITIONS)

    @cached_property
    def weather_days(self) -> DataFrame:
        """Weather station observations, one row per day."""
        return weather.prepare_station_weather(self.read(schemas.WEATHER_DAILY))

    @cached_property
    def flat_timetable(self) -> DataFrame:
        """The denormalized timetable as raw strings, one row per stop time of a bus trip."""
        return timetable.flatten(*self._timetable_files)

    @cached_property
    def timetable(self) -> Timetable:
        """The typed timetable of the regular bus routes."""
        has_few_trips = self.folder.are_small(schemas.TRIPS, schemas.ROUTES)
        return Timetable.from_files(*self._timetable_files, has_few_trips)

    @cached_property
    def parsed_timetable(self) -> Timetable:
        """The timetable with its stop times eagerly materialized, so multi-pass plans parse keys and times only once."""
        return self.timetable.with_calls(
            materialize(self.timetable.calls.select(*timetable.CALL_COLUMNS))
        )

    @cached_property
    def dated_timetable(self) -> Timetable:
        """The timetable with each service's day-of-week flags and date range."""
        return self.timetable.with_trips(
            timetable.with_calendar, self.read(schemas.CALENDAR)
        )

    @cached_property
    def weather_timetable(self) -> Timetable:
        """The dated timetable with the weather on each service's start date."""
        return self.dated_timetable.with_trips(
            weather.with_start_date_weather, self.weather_days
        )

    @cached_property
    def clean_timetable(self) -> DataFrame:
        """One typed row per stop time, with calendar columns, exception counts and times also as durations."""
        return timetable.with_durations(
            self._with_exceptions(self.dated_timetable).rows()
        )

    @cached_property
    def clean_timetable_with_weather(self) -> DataFrame:
        """The clean timetable with the weather on each service's start date."""
        return timetable.with_durations(
            self._with_exceptions(self.weather_timetable).rows()
        )

    @cached_property
    def visits(self) -> DataFrame:
        """Scheduled stop visits, one row per bus trip and stop sequence."""
        return delays.scheduled_visits(self.timetable)

    def stop_delays(self, details: Sequence[str] = ()) -> DataFrame:
        """Return the worst clock delay per stop visit, with only the position report columns listed in `details`."""
        return delays.stop_delays(self.positions, self.timetable, details)

    @cached_property
    def service_day_delays(self) -> DataFrame:
        """The worst service-day delay per stop visit and day."""
        return delays.service_day_delays(self.positions, self.timetable)

    def labelled(
        self, layer: Timetable | None = None, details: Sequence[str] = ()
    ) -> DataFrame:
        """Return a timetable layer's rows with their delay, label and the position report columns in `details`."""
        layer = layer or self.timetable
        worst_delays_df = delays.worst_clock_delays(self.positions, layer, details)
        return layer.join_trips(labels.with_labels(layer.calls, worst_delays_df))

    def observed(
        self, layer: Timetable | None = None, details: Sequence[str] = ()
    ) -> DataFrame:
        """Return the labelled rows that have an observed delay."""
        return self.labelled(layer, details).filter(labels.IS_OBSERVED)

    @cached_property
    def labelled_timetable(self) -> DataFrame:
        """The full labelled timetable: every stop time with its calendar, weather, delay and label."""
        labelled_df = self.labelled(
            self._with_exceptions(self.weather_timetable), delays.LABEL_DETAILS
        )
        return labelled_df.selectExpr(*schemas.LABELLED_COLUMNS)

    @cached_property
    def labelled_with_durations(self) -> DataFrame:
        """The labelled timetable in its stored schema, with times also as durations."""
        return timetable.with_durations(self.labelled_timetable)

    def training_rows(self, layer: Timetable) -> DataFrame:
        """Return the observed rows with their features. `layer` must include the day-of-week flags."""
        labelled_df = self.labelled(
            layer.with_calls(self.parsed_timetable.calls), delays.LABEL_DETAILS
        )
        return features.training_rows(labelled_df, self.parsed_timetable)

    @cached_property
    def service_day_rows(self) -> DataFrame:
        """The service-day delays with the features of the modelling dataset."""
        return features.service_day_rows(
            self.positions, self.dated_timetable.with_calls(self.parsed_timetable.calls)
        )

    @cached_property
    def modeling_dataset(self) -> DataFrame:
        """The training dataset for the lateness classifiers and delay regressors."""
        return self.training_rows(self.dated_timetable).selectExpr(
            *schemas.MODELING_DATASET.columns
        )

    @cached_property
    def weather_model_rows(self) -> DataFrame:
        """The numeric feature table with weather, before oversampling."""
        return features.weather_model_rows(self.training_rows(self.weather_timetable))

    def _with_exceptions(self, layer: Timetable) -> Timetable:
        return layer.with_trips(
            timetable.with_exceptions, self.read(schemas.CALENDAR_DATES)
        )

    @cached_property
    def _timetable_files(self) -> list[DataFrame]:
        return self.folder.read_all([schemas.ROUTES, schemas.TRIPS, schemas.STOP_TIMES])
