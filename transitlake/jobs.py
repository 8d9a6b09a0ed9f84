"""Ready-to-run jobs over a folder of raw feed tables.

Each job takes a ``SparkSession`` and the folder holding the raw tables as
``<folder>/<table>.parquet`` and returns a DataFrame. Jobs that store tables
write under a fresh folder below the session's shared root (see
``transitlake.session``), never into the folder they read. Parameters take the
defaults documented on the library functions they call.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from transitlake.plans import calendar, calls, cleaning, disruptions, geo, imputation, lookups, merging, network, profile, quality, refresh
from transitlake.plans import rotations, routing, splitting, supply
from transitlake.sources import archives, collections, feed_csv
from transitlake.streaming import archives as stream_archives
from transitlake.streaming import calls as stream_calls
from transitlake.plans.cleaning import clean_table, rejected_rows
from transitlake.plans.feed import Feed
from transitlake.plans.specs import FEED_TABLES, SPECS
from transitlake.plans.trip_documents import TRIP_DOCUMENT, trip_documents
from transitlake.session import new_run_dir
from transitlake.sources.keyed_table import KeyedTable
from transitlake.sources.tables import write_table

DEFAULT_STOP = "80000000000"
DEFAULT_ROUTE = 10000000000
DEFAULT_AGENCY = "RLX"
DEFAULT_PATTERN = "centraal"


def _raw(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{feed_dir}/{table}.parquet")


def _clean(spark: SparkSession, feed_dir: str) -> Feed:
    return Feed.read_raw(spark, feed_dir).cleaned()


# --- cleaning -----------------------------------------------------------------

def store_clean_table(spark: SparkSession, raw: DataFrame, table: str, out_root: str) -> tuple[int, int]:
    """Clean one raw table and replace ``<out_root>/<table>`` with it.

    Returns ``(raw_rows, clean_rows)``, both counted by observations on the
    write job itself, so the input is scanned once.
    """
    spec = SPECS[table]
    seen, kept = Observation(f"raw_{table}"), Observation(f"clean_{table}")
    observed = raw.observe(seen, F.count(F.lit(1)).alias("n"))
    clean = clean_table(observed, spec).observe(kept, F.count(F.lit(1)).alias("n"))
    write_table(clean, f"{out_root}/{table}", allow_schema_change=spec.schema_may_change)
    return seen.get["n"], kept.get["n"]


def _clean_one(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    out = new_run_dir(spark, "clean")
    store_clean_table(spark, _raw(spark, feed_dir, table), table, out)
    return spark.read.parquet(f"{out}/{table}")


def clean_agency(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "agency")


def clean_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "routes")


def clean_trips(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "trips")


def clean_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "stops")


def clean_stop_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "stop_times")


def clean_calendar(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "calendar")


def clean_calendar_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "calendar_dates")


def clean_transfers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "transfers")


def clean_feed_info(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "feed_info")


def clean_translations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "translations")


def clean_stop_time_overrides(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _clean_one(spark, feed_dir, "stop_time_overrides")


def clean_feed_into(spark: SparkSession, feed_dir: str, out_root: str, parallel: int = 4) -> DataFrame:
    """Write all eleven CLEAN tables under ``out_root``; report raw and clean rows.

    The tables are independent, so up to ``parallel`` of their jobs are
    submitted at once and share the cluster instead of queueing.
    """
    def one(t: str) -> tuple[str, int, int]:
        raw_n, clean_n = store_clean_table(spark, _raw(spark, feed_dir, t), t, out_root)
        return t, raw_n, clean_n

    with ThreadPoolExecutor(max_workers=parallel) as pool:
        rows = list(pool.map(one, FEED_TABLES))
    return spark.createDataFrame(rows, "table_name string, raw_rows bigint, clean_rows bigint")


def clean_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return clean_feed_into(spark, feed_dir, new_run_dir(spark, "clean"))


REJECT_TABLES = ("routes", "trips", "stops", "stop_times", "calendar", "calendar_dates", "transfers")


def clean_rejects(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Quarantine every rejected raw row with its reason, one table per feed
    table, and count the quarantined rows per table and reason."""
    out = new_run_dir(spark, "quarantine")
    counts = []
    for t in REJECT_TABLES:
        write_table(rejected_rows(_raw(spark, feed_dir, t), t), f"{out}/{t}")
        counts.append(
            spark.read.parquet(f"{out}/{t}").groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "reason", "rows")
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


DUPLICATE_TABLES = ("agency", "routes", "trips", "stops", "stop_times", "calendar", "transfers")


def duplicate_key_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Keys held by more than one valid raw row, per table, and whether they conflict."""
    parts = [
        cleaning.duplicate_keys(_raw(spark, feed_dir, t), t).select(F.lit(t).alias("table_name"), "*")
        for t in DUPLICATE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def keep_basic_route_types(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cleaning.keep_basic_route_types(_clean(spark, feed_dir).routes)


def keep_basic_transfer_types(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cleaning.keep_basic_transfer_types(_clean(spark, feed_dir).transfers)


def fill_stop_defaults(spark: SparkSession, feed_dir: str) -> DataFrame:
    return cleaning.fill_stop_defaults(_clean(spark, feed_dir).stops)


# --- lookups ------------------------------------------------------------------

def list_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.list_stops(_clean(spark, feed_dir).stops, 100)


def list_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.list_routes(_clean(spark, feed_dir).routes, 100)


def stop_by_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.stop_by_id(_clean(spark, feed_dir).stops, DEFAULT_STOP)


def stops_by_keys(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The stops that call overrides name."""
    feed = _clean(spark, feed_dir)
    return lookups.stop_by_id(feed.stops, feed.stop_time_overrides)


def trips_of_route(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.trips_of_route(_clean(spark, feed_dir).trips, DEFAULT_ROUTE)


def trip_timetable(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return lookups.trip_timetable(feed.stop_times, None, feed.trips)


def trip_timetable_strict(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return lookups.trip_timetable_strict(feed.stop_times, None, feed.trips)


def trip_itinerary(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return lookups.trip_itinerary(feed.stop_times, feed.stops, None, feed.trips)


def all_trip_itineraries(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return lookups.all_trip_itineraries(feed.stop_times, feed.stops)


def stop_timetable(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.stop_timetable(_clean(spark, feed_dir).stop_times, DEFAULT_STOP)


def search_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.search_stops(_clean(spark, feed_dir).stops, DEFAULT_PATTERN)


def routes_of_agency(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.routes_of_agency(_clean(spark, feed_dir).routes, DEFAULT_AGENCY)


def transfers_from_stop(spark: SparkSession, feed_dir: str) -> DataFrame:
    return lookups.transfers_from_stop(_clean(spark, feed_dir).transfers, DEFAULT_STOP)


# --- call analytics -----------------------------------------------------------

DEFAULT_DATE = "2027-03-15"


def segment_run_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.segment_run_times(_clean(spark, feed_dir).stop_times)


def hop_time_outliers(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.hop_time_outliers(_clean(spark, feed_dir).stop_times)


def dwell_time_stats(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.dwell_time_stats(_clean(spark, feed_dir).stop_times)


def approx_dwell_quantiles(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.approx_dwell_quantiles(_clean(spark, feed_dir).stop_times)


def approx_distinct_trips_per_stop(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.approx_distinct_trips_per_stop(_clean(spark, feed_dir).stop_times)


def approx_heavy_hitter_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.approx_heavy_hitter_stops(_clean(spark, feed_dir).stop_times)


def busiest_stops_top_k(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calls.busiest_stops_top_k(feed.stop_times, feed.stops, 20)


def trip_durations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.trip_durations(_clean(spark, feed_dir).stop_times)


def timetable_order_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.timetable_order_violations(_clean(spark, feed_dir).stop_times)


def fill_missing_call_times(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calls.fill_missing_call_times(_clean(spark, feed_dir).stop_times)


def stop_routes(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calls.stop_routes(feed.stop_times, feed.trips)


def station_rollup(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calls.station_rollup(feed.stop_times, feed.stops)


def unserved_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calls.unserved_stops(feed.stops, feed.stop_times)


def trip_stop_patterns(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calls.trip_stop_patterns(feed.trips, feed.stop_times)


def translated_stop_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calls.translated_stop_names(feed.stops, feed.translations)


# --- calendars ----------------------------------------------------------------

def _dates(feed: Feed) -> DataFrame:
    return calendar.service_dates(feed.calendar, feed.calendar_dates)


def service_dates(spark: SparkSession, feed_dir: str) -> DataFrame:
    return _dates(_clean(spark, feed_dir))


def service_span(spark: SparkSession, feed_dir: str) -> DataFrame:
    return calendar.service_span(_dates(_clean(spark, feed_dir)))


def service_calendar_anomalies(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.service_calendar_anomalies(feed.calendar, feed.calendar_dates)


def trips_without_service_days(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.trips_without_service_days(feed.trips, _dates(feed))


def daily_route_service(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.daily_route_service(
        feed.trips, calls.trip_durations(feed.stop_times), feed.calendar, feed.calendar_dates)


def stop_daily_calls(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.stop_daily_calls(feed.stop_times, feed.trips, feed.calendar, feed.calendar_dates)


def stop_departures_on_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.stop_departures_on_date(
        feed.stop_times, feed.trips, feed.calendar, feed.calendar_dates, DEFAULT_STOP, DEFAULT_DATE)


def stop_headways_on_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.stop_headways_on_date(
        feed.stop_times, feed.trips, feed.calendar, feed.calendar_dates, DEFAULT_DATE)


def timetable_on_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.timetable_on_date(
        feed.stop_times, feed.trips, feed.calendar, feed.calendar_dates, feed.stop_time_overrides, DEFAULT_DATE)


def transfer_connections_on_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.transfer_connections_on_date(
        feed.transfers, feed.stop_times, feed.trips, feed.calendar, feed.calendar_dates, DEFAULT_DATE)


def vehicle_block_chains(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return calendar.vehicle_block_chains(feed.trips, calls.trip_durations(feed.stop_times))


def vehicle_rotations_on_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    services = calendar.services_on(feed.calendar, feed.calendar_dates, DEFAULT_DATE)
    return rotations.vehicle_rotations(feed.trips, feed.routes, feed.stop_times, services)


# --- quality reports ----------------------------------------------------------

def document_ids(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.document_ids(_clean(spark, feed_dir))


def contract_violations(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.contract_violations(_clean(spark, feed_dir))


def validate_feed_references(spark: SparkSession, feed_dir: str) -> DataFrame:
    return quality.validate_feed_references(_clean(spark, feed_dir))


# --- archives, ingestion and publication ---------------------------------------

def _archives(spark: SparkSession, feed_dir: str) -> DataFrame:
    return spark.read.parquet(f"{feed_dir}/feed_archives.parquet")


def land_feed_archives(spark: SparkSession, feed_dir: str) -> DataFrame:
    return archives.land_feed_archives(spark, _archives(spark, feed_dir), new_run_dir(spark, "landing"))


def ingest_feed_raw(spark: SparkSession, feed_dir: str) -> DataFrame:
    run = new_run_dir(spark, "ingest")
    archives.land_feed_archives(spark, _archives(spark, feed_dir), f"{run}/landing")
    return feed_csv.ingest_landed(spark, f"{run}/landing", f"{run}/raw")


def duplicate_archive_deliveries(spark: SparkSession, feed_dir: str) -> DataFrame:
    return archives.duplicate_archive_deliveries(_archives(spark, feed_dir))


def refresh_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return refresh.refresh_archives(spark, _archives(spark, feed_dir), new_run_dir(spark, "refresh"))


def read_feed_csv_inferred(spark: SparkSession, feed_dir: str) -> DataFrame:
    run = new_run_dir(spark, "inferred")
    archives.land_feed_archives(spark, _archives(spark, feed_dir), f"{run}/landing")
    return feed_csv.inferred_types(spark, f"{run}/landing")


def publish_clean_feed(spark: SparkSession, clean_root: str, out_root: str) -> DataFrame:
    """Publish the CLEAN tables stored under ``clean_root`` (resuming a stopped run)."""
    return collections.publish_feed(spark, Feed.read_clean(spark, clean_root), out_root)


def publish_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    run = new_run_dir(spark, "publish")
    clean_feed_into(spark, feed_dir, f"{run}/clean")
    return publish_clean_feed(spark, f"{run}/clean", f"{run}/published")


CALENDAR_DATES_DOCS = "_id string, service_id bigint, date date, exception_type int"


def publish_calendar_dates_collection(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish cleaned service exceptions, one document per service and date,
    and return the collection as read back."""
    path = new_run_dir(spark, "publish") + "/calendar_dates"
    clean = clean_table(_raw(spark, feed_dir, "calendar_dates"), SPECS["calendar_dates"])
    collections.write_collection(collections.documents(clean, "calendar_dates"), path)
    return collections.read_collection(spark, path, CALENDAR_DATES_DOCS)


# --- network and journeys -------------------------------------------------------

DEFAULT_START = 28800


def stop_reachability_k_hops(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return network.stop_reachability_k_hops(feed.stop_times, feed.transfers, DEFAULT_STOP, 3)


def network_components(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return network.network_components(feed.stop_times, feed.transfers)


def stop_pagerank(spark: SparkSession, feed_dir: str) -> DataFrame:
    return network.stop_pagerank(_clean(spark, feed_dir).stop_times)


def stop_pagerank_by_route_type(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return network.stop_pagerank_by_route_type(feed.stop_times, feed.trips, feed.routes)


def shortest_travel_times_from_stop(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return network.shortest_travel_times_from_stop(feed.stop_times, feed.transfers, DEFAULT_STOP)


def earliest_arrival_from_stop(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return routing.earliest_arrival_from_stop(
        feed.stop_times, feed.trips, feed.calendar, feed.calendar_dates, feed.transfers,
        DEFAULT_STOP, DEFAULT_DATE, DEFAULT_START)


def fewest_transfers_between_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The legs of the journey to the stop that is hardest to reach."""
    feed = _clean(spark, feed_dir)
    return routing.journey_with_fewest_transfers(
        feed.stop_times, feed.trips, feed.calendar, feed.calendar_dates, feed.transfers,
        DEFAULT_STOP, DEFAULT_DATE, DEFAULT_START)


def fewest_transfers_to_all_stops(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return routing.fewest_transfers_between_stops(
        feed.stop_times, feed.trips, feed.calendar, feed.calendar_dates, feed.transfers,
        DEFAULT_STOP, DEFAULT_DATE, DEFAULT_START)


# --- geography and learning -----------------------------------------------------

def nearby_stop_pairs(spark: SparkSession, feed_dir: str) -> DataFrame:
    return geo.nearby_stop_pairs(_clean(spark, feed_dir).stops, 300.0)


def kmeans_stop_zones(spark: SparkSession, feed_dir: str) -> DataFrame:
    return geo.kmeans_stop_zones(_clean(spark, feed_dir).stops)


def route_type_imputation(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return imputation.route_type_imputation(feed.routes, feed.trips, feed.stop_times)


# --- streams ------------------------------------------------------------------------

def _stream_of(spark: SparkSession, feed_dir: str, table: str) -> DataFrame:
    """The stored table read as a stream (the files present when it starts)."""
    schema = spark.read.parquet(f"{feed_dir}/{table}.parquet").schema
    # Written as a pattern, the path may name one file or a folder of files.
    return spark.readStream.schema(schema).parquet(f"{feed_dir}/{{{table}.parquet}}")


def stop_times_stream_clean(spark: SparkSession, feed_dir: str) -> DataFrame:
    run = new_run_dir(spark, "calls-stream")
    stream_calls.run_clean_calls(_stream_of(spark, feed_dir, "stop_times"), f"{run}/out", f"{run}/checkpoint")
    return stream_calls.current_clean_calls(spark, f"{run}/out")


def stop_calls_per_hour_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    run = new_run_dir(spark, "hourly-stream")
    stream_calls.run_clean_calls(_stream_of(spark, feed_dir, "stop_times"), f"{run}/out", f"{run}/checkpoint")
    return stream_calls.current_hourly_counts(spark, f"{run}/out")


def ingest_archives_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    run = new_run_dir(spark, "archive-stream")
    stream_archives.run_archive_ingest(
        _stream_of(spark, feed_dir, "feed_archives"), f"{run}/out", f"{run}/checkpoint")
    return stream_archives.archive_ingest_report(spark, f"{run}/out")


def _apply_call_changes(spark: SparkSession, feed_dir: str, run: str):
    """Stream the timed changes over the cleaned calls; return the table of current calls."""
    stream_calls.run_call_changes(
        _clean(spark, feed_dir).stop_times, _stream_of(spark, feed_dir, "stop_time_changes"), f"{run}/out", f"{run}/checkpoint")
    return stream_calls.current_calls_table(spark, f"{run}/out")


def current_calls_stream(spark: SparkSession, feed_dir: str) -> DataFrame:
    """The timetable's calls with all timed changes and cancellations applied."""
    return _apply_call_changes(spark, feed_dir, new_run_dir(spark, "call-changes")).read()


def call_history(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write the table of all versions of each call and return it."""
    path = new_run_dir(spark, "call-history")
    write_table(disruptions.call_history(_clean(spark, feed_dir).stop_times, _raw(spark, feed_dir, "stop_time_changes")), path)
    return spark.read.parquet(path)


def missed_connections_on_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed, calls = _clean(spark, feed_dir), _apply_call_changes(spark, feed_dir, new_run_dir(spark, "call-changes"))
    planned = calls.read(before=1)  # Cleaned already.
    connections = calendar.transfer_connections_on_date(
        feed.transfers, planned, feed.trips, feed.calendar, feed.calendar_dates, DEFAULT_DATE)
    return disruptions.missed_connections(connections, feed.transfers, planned, calls.read())


def publish_call_changes(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish the calls, apply the timed changes, and write only the documents that differ."""
    run = new_run_dir(spark, "call-changes")
    calls = _apply_call_changes(spark, feed_dir, run)
    planned, current = (collections.documents(df.drop("change_id"), "stop_times") for df in (calls.read(before=1), calls.read()))
    published = KeyedTable(spark, f"{run}/published/stop_times", planned.schema, ["_id"], fmt="json")
    published.load(planned)
    return published.bring_to(current)


# --- planning and whole deliveries ----------------------------------------------------

def service_supply_report(spark: SparkSession, feed_dir: str) -> DataFrame:
    feed = _clean(spark, feed_dir)
    return supply.service_supply_report(feed.trips, feed.routes, calls.trip_durations(feed.stop_times), _dates(feed))


def platform_conflicts_on_date(spark: SparkSession, feed_dir: str) -> DataFrame:
    return supply.platform_conflicts(timetable_on_date(spark, feed_dir))


def profile_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    return profile.profile_feed(Feed.read_raw(spark, feed_dir), FEED_TABLES)


def publish_trip_documents(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Publish one document per trip and return the collection as read back."""
    feed, path = _clean(spark, feed_dir), new_run_dir(spark, "publish") + "/trip_documents"
    collections.write_collection(trip_documents(feed.trips, feed.routes, feed.stop_times, feed.stops), path)
    return collections.read_collection(spark, path, TRIP_DOCUMENT)


def merge_delivered_feeds(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Merge all delivered feeds into one network and return its calls."""
    merged = merging.merge_archives(spark, _archives(spark, feed_dir), new_run_dir(spark, "merge"))
    return merging.calls_with_names(merged["stop_times"], merged["trips"], merged["stops"])


def split_feed_by_agency(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Write a complete feed for each operator and count the rows of its tables."""
    return splitting.split_feed(spark, _clean(spark, feed_dir), new_run_dir(spark, "split"))
