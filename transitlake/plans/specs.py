"""Declarative cleaning rules for the eleven feed tables.

A ``TableSpec`` says what a CLEAN table looks like: its columns and their
types, the text normalisers, the required columns, the validity checks (each
with the reason a failing row is quarantined under), the deduplication key and
the key its document ids are hashed from. ``plans.cleaning`` turns a spec into
one Spark plan; nothing here touches data.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake.functions.columns import is_valid_clock, lower_text, trim_spaces, upper_text


@dataclass(frozen=True)
class TableSpec:
    name: str
    # Output columns in order, with their Spark SQL types.
    columns: tuple[tuple[str, str], ...]
    # Text normalisers applied after type coercion, by column.
    normalise: dict[str, Callable[[Column], Column]] = field(default_factory=dict)
    # Columns that must be non-null (reason 'null_key').
    required: tuple[str, ...] = ()
    # Further checks in order: (reason, predicate that is true for a valid row).
    checks: tuple[tuple[str, Callable[[], Column]], ...] = ()
    # Deduplication key; None keeps one row per distinct whole row.
    key: tuple[str, ...] | None = None
    # Key columns whose rows stay together, for queries that go on to group or join by them.
    together: tuple[str, ...] = ()
    # Columns the document id is hashed from.
    id_key: tuple[str, ...] = ()
    # Input columns removed by the cleaner.
    drop: tuple[str, ...] = ()
    # Whether a CLEAN write may replace the stored table's schema.
    schema_may_change: bool = False

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]


def _cols(text: str) -> tuple[tuple[str, str], ...]:
    """``'a b:int c'`` -> (('a', 'string'), ('b', 'int'), ('c', 'string'))."""
    out = []
    for part in text.split():
        name, _, dtype = part.partition(":")
        out.append((name, dtype or "string"))
    return tuple(out)


def _in_range(c: str, lo: float, hi: float) -> Callable[[], Column]:
    return lambda: F.col(c).between(lo, hi)


AGENCY = TableSpec(
    name="agency",
    columns=_cols("agency_id agency_name agency_url agency_timezone agency_lang"),
    normalise={"agency_name": trim_spaces, "agency_lang": lower_text},
    key=("agency_id",),
    id_key=("agency_id",),
    drop=("agency_phone",),
)

ROUTES = TableSpec(
    name="routes",
    columns=_cols(
        "route_id:bigint agency_id route_short_name route_long_name route_desc route_type:int "
        "route_url route_color route_text_color"
    ),
    normalise={"route_short_name": trim_spaces, "route_long_name": trim_spaces},
    required=("route_id",),
    key=("route_id",),
    id_key=("route_id",),
)

TRIPS = TableSpec(
    name="trips",
    columns=_cols(
        "route_id:bigint service_id:bigint trip_id trip_headsign trip_short_name:bigint "
        "direction_id:int block_id:bigint shape_id trip_type:int"
    ),
    required=("trip_id", "route_id", "service_id"),
    key=("trip_id",),
    id_key=("trip_id",),
)

STOPS = TableSpec(
    name="stops",
    columns=_cols(
        "stop_id stop_code stop_name stop_desc stop_lat:double stop_lon:double zone_id stop_url "
        "location_type:int parent_station platform_code"
    ),
    normalise={"stop_name": upper_text},
    required=("stop_id",),
    checks=(
        ("bad_coordinate", lambda: _in_range("stop_lat", -90, 90)() & _in_range("stop_lon", -180, 180)()),
    ),
    key=("stop_id",),
    id_key=("stop_id",),
)

STOP_TIMES = TableSpec(
    name="stop_times",
    columns=_cols(
        "trip_id arrival_time departure_time stop_id stop_sequence:int stop_headsign "
        "pickup_type:int drop_off_type:int shape_dist_traveled:double"
    ),
    required=("trip_id", "stop_id", "stop_sequence"),
    checks=(("bad_time", lambda: is_valid_clock("arrival_time") & is_valid_clock("departure_time")),),
    key=("trip_id", "stop_sequence"),
    together=("trip_id",),
    id_key=("trip_id", "stop_id", "stop_sequence"),
)

CALENDAR = TableSpec(
    name="calendar",
    columns=_cols(
        "service_id:bigint monday:int tuesday:int wednesday:int thursday:int friday:int "
        "saturday:int sunday:int start_date:date end_date:date"
    ),
    required=("service_id",),
    checks=(("bad_range", lambda: F.col("end_date") >= F.col("start_date")),),
    key=("service_id",),
    id_key=("service_id",),
)

CALENDAR_DATES = TableSpec(
    name="calendar_dates",
    columns=_cols("service_id:bigint date:date exception_type:int"),
    required=("service_id", "date"),
    checks=(("bad_type", lambda: F.col("exception_type").isin(1, 2)),),
    key=None,
    id_key=("service_id", "date"),
)

TRANSFERS = TableSpec(
    name="transfers",
    columns=_cols(
        "from_stop_id:bigint to_stop_id:bigint transfer_type:int min_transfer_time:int "
        "from_route_id:bigint to_route_id:bigint from_trip_id to_trip_id"
    ),
    required=("from_stop_id", "to_stop_id"),
    key=("from_stop_id", "to_stop_id"),
    id_key=("from_stop_id", "to_stop_id"),
    schema_may_change=True,
)

FEED_INFO = TableSpec(
    name="feed_info",
    columns=_cols(
        "feed_publisher_name feed_publisher_url feed_lang feed_start_date:date feed_end_date:date "
        "feed_version"
    ),
    normalise={"feed_publisher_name": trim_spaces, "feed_lang": lower_text},
    key=None,
    id_key=("feed_publisher_name", "feed_version"),
)

TRANSLATIONS = TableSpec(
    name="translations",
    columns=_cols("table_name field_name language translation record_id record_sub_id field_value"),
    key=None,
    id_key=("table_name", "field_name", "language", "record_id"),
)

STOP_TIME_OVERRIDES = TableSpec(
    name="stop_time_overrides",
    columns=_cols("trip_id stop_sequence:int service_id:bigint stop_id"),
    key=None,
    id_key=("trip_id", "stop_id", "stop_sequence"),
    schema_may_change=True,
)

# The eleven feed tables, in the order a refresh processes them.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in (
        AGENCY, ROUTES, TRIPS, STOPS, STOP_TIMES, CALENDAR, CALENDAR_DATES, TRANSFERS,
        FEED_INFO, TRANSLATIONS, STOP_TIME_OVERRIDES,
    )
}

FEED_TABLES = tuple(SPECS)
