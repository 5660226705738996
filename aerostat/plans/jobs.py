"""Jobs: one function per analysis, taking a session and a folder of landed tables.

Each job reads the tables it needs (with declared schemas) from ``folder``
and returns the lazy result DataFrame.  These are the entry points a
scheduler or notebook calls; the operators they compose live in
``aerostat.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerostat.operators import aircraft, cleaning, geospatial, listing as L, replies, schedule, snapshot_analyses as S, traffic, trails
from aerostat.session import fresh_folder, work_folder
from aerostat.sources import read_airlines, read_airports, read_fetches, read_listing, read_snapshots
from aerostat.sources.tables import read_table


def flights(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned flights table of ``folder``."""
    return cleaning.clean_flight_records(read_listing(spark, folder), read_fetches(spark, folder))


def routes(spark: SparkSession, folder: str) -> DataFrame:
    """Every active flight with the length of its recorded trail in km."""
    return S.route_distances(flights(spark, folder))


# --- replies and cleaning -------------------------------------------------

def clean_flight_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the flights table of ``folder`` and return it as written."""
    from aerostat.plans.landing import land_flights

    return land_flights(spark, folder, fresh_folder(spark, "landed", folder))


def quarantine_bad_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantined replies apart from the flights table and return them."""
    from aerostat.plans.landing import land_quarantine

    return land_quarantine(spark, folder, fresh_folder(spark, "landed", folder))


def flights_to_refetch(spark: SparkSession, folder: str) -> DataFrame:
    """Work list of the next fetch run: listed flights that still have no valid reply."""
    return replies.flights_to_refetch(read_listing(spark, folder), read_fetches(spark, folder))


def fetch_details_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """The requests that fetching every listed flight takes, retries included, against the recorded replies."""
    return replies.replay_requests(read_listing(spark, folder), read_table(spark, folder, "recorded_replies"))


def time_details_long(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen replies' time details unpivoted: one row per leaf path with its integer value."""
    return cleaning.time_details_long(read_listing(spark, folder), read_fetches(spark, folder))


def trail_points(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen replies' trails exploded: one row per point with its stored position."""
    return cleaning.trail_points(read_listing(spark, folder), read_fetches(spark, folder))


def fetch_outcome_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll and outcome: requests, flights, and flights asked for more than once."""
    return replies.fetch_outcome_summary(read_fetches(spark, folder))


def payload_extra_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Schema drift: top-level keys of valid replies that the flights schema does not know."""
    return replies.payload_extra_keys(read_fetches(spark, folder))


def orphan_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Write the orphan replies apart from the flights table and return them."""
    from aerostat.plans.landing import land_orphans

    return land_orphans(spark, folder, fresh_folder(spark, "landed", folder))


def fetch_latency_by_poll(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: how long replies took after the flight was listed, and how many were late."""
    return replies.fetch_latency_by_poll(read_listing(spark, folder), read_fetches(spark, folder))


# --- per-poll analyses of the flights table --------------------------------

def busiest_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the known airline with the most active flights (ties to the smallest code)."""
    return S.busiest_airline(flights(spark, folder))


def continent_pair_airline_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, active flights of known airlines by origin and destination continent and airline."""
    return S.continent_pair_airline_counts(flights(spark, folder))


def route_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every active flight with the length of its recorded trail in km."""
    return routes(spark, folder)


def longest_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the active flight with the longest trail (ties to the smallest flight id)."""
    return S.longest_route(routes(spark, folder))


def avg_route_distance_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll and origin continent, the mean trail length, zero-length trails included."""
    return S.avg_route_distance_by_continent(routes(spark, folder))


def manufacturer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, all flights counted by manufacturer (first word of the model)."""
    return S.manufacturer_counts(flights(spark, folder))


def model_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, all flights counted by aircraft model text."""
    return S.model_counts(flights(spark, folder))


def top_models_by_origin_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll and origin country, models ranked 1..n by flights; tied models share a rank."""
    return S.top_models_by_origin_country(flights(spark, folder))


def top_destination_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll and destination continent, the destination name(s) with the most flights."""
    return S.top_destination_by_continent(flights(spark, folder))


def airport_inout_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, outbound minus inbound flights for airport names seen on both sides."""
    return S.airport_inout_difference(flights(spark, folder))


def avg_speed_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll and origin continent, mean ground speed of active flights."""
    return S.avg_speed_by_continent(flights(spark, folder))


def regional_airline_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll and continent, the airline(s) with the most active flights inside that continent."""
    return S.regional_airline_leaders(flights(spark, folder))


def leading_manufacturer_active(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the manufacturer(s) with the most active flights of a known model."""
    return S.leading_manufacturer_active(flights(spark, folder))


def top_model_by_origin_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll and origin continent, the most frequent known model(s), grounded flights included."""
    return S.top_model_by_origin_continent(flights(spark, folder))


def top_models_by_registration_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll and airline registration country, the top-n flown models, ties kept."""
    return S.top_models_by_registration_country(flights(spark, folder), read_airlines(spark, folder))


def greatest_airport_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the known airport(s) with the largest |outbound - inbound|, of either sign."""
    return S.greatest_airport_imbalance(flights(spark, folder))


# --- trails -----------------------------------------------------------------

def trail_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of consecutive usable trail points with its great-circle length."""
    return trails.trail_segments(flights(spark, folder))


def trail_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in trails: consecutive timed points more than ``max_gap_seconds`` apart."""
    return trails.trail_gap_report(flights(spark, folder))


def trail_time_order_check(spark: SparkSession, folder: str) -> DataFrame:
    """Trails whose timestamps are not strictly newest-first, with the number of inversions."""
    return trails.trail_time_order_check(flights(spark, folder))


def implied_speed_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Trail segments implying an impossible speed (or a jump with no time between)."""
    return trails.implied_speed_outliers(trails.trail_segments(flights(spark, folder)))


# --- schedules ----------------------------------------------------------------

def departure_delay_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline: flights with known departure times, mean and greatest delay in minutes."""
    return schedule.departure_delay_by_airline(flights(spark, folder))


def on_time_departure_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline: share of flights leaving at most ``grace_seconds`` after schedule."""
    return schedule.on_time_departure_share(flights(spark, folder))


def scheduled_departures_local_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Departures counted by local clock hour at the origin airport's time zone."""
    return schedule.scheduled_departures_local_hour(flights(spark, folder))


def hourly_active_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct airborne flights per UTC hour and origin continent."""
    return schedule.hourly_active_by_continent(flights(spark, folder), read_listing(spark, folder))


def airline_market_share_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Per origin continent, each known airline's share of the week's distinct airborne flights."""
    return schedule.airline_market_share_by_continent(flights(spark, folder))


# --- the listing --------------------------------------------------------------

def validate_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected listing rows apart from accepted ones and return the rejects."""
    from aerostat.plans.landing import land_listing_checks

    return land_listing_checks(spark, folder, fresh_folder(spark, "landed", folder))


def upsert_latest_flight_state(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the listing of ``folder`` into the flight state table and return the current state."""
    from aerostat.plans.flight_state import current_flight_state, merge_into

    state = merge_into(spark, work_folder(spark, "flight-state", folder), read_listing(spark, folder))
    return current_flight_state(state)


def airline_name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Airline codes whose name in the replies disagrees with the airline reference list."""
    from aerostat.operators.reference_checks import airline_name_mismatch as run

    return run(flights(spark, folder), read_airlines(spark, folder))


def airline_codes_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Airline codes flying in the listing but missing from the airline reference list."""
    return L.airline_codes_unmatched(read_listing(spark, folder), read_airlines(spark, folder))


def airport_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Airport names shared by two or more airport codes (they merge in name-keyed analyses)."""
    return L.airport_name_collisions(read_airports(spark, folder))


def snapshot_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: flights reported, landed in the listing, fetched at all, and validly fetched."""
    from aerostat.operators.completeness import snapshot_completeness as run

    return run(read_snapshots(spark, folder), read_listing(spark, folder), read_fetches(spark, folder))


def flight_leg_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flight over all polls: sighting span, airborne sightings, peaks, registrations."""
    return L.flight_leg_summary(read_listing(spark, folder))


def snapshot_flight_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Flights that appeared or disappeared between consecutive polls of a feed."""
    return L.snapshot_flight_changes(read_snapshots(spark, folder), read_listing(spark, folder))


def airline_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and airline code: distinct flights, sightings and airborne sightings."""
    return L.airline_daily_activity(read_listing(spark, folder))


def airport_daily_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and airport code: departures at first sighting, arrivals at last sighting."""
    return L.airport_daily_movements(read_listing(spark, folder))


def route_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """The n most flown ordered airport pairs by distinct flights, ties at the edge kept."""
    return L.route_popularity(read_listing(spark, folder))


def fleet_mix_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline and aircraft type: distinct aircraft, flights and share of the airline's flights."""
    return L.fleet_mix_by_airline(read_listing(spark, folder))


def aircraft_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per registration: flights, airborne sightings, airlines and sighting span."""
    return L.aircraft_utilization(read_listing(spark, folder))


def registration_type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations reported with more than one aircraft type."""
    return L.registration_type_conflicts(read_listing(spark, folder))


def callsign_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, callsigns broadcast by more than one flight at once."""
    return L.callsign_conflicts(read_listing(spark, folder))


def emergency_squawk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Every sighting of a flight squawking an emergency code, with its position."""
    return L.emergency_squawk_alerts(read_listing(spark, folder))


def cruise_altitude_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Per aircraft type: flights, mean of their peak altitudes and the highest altitude."""
    return L.cruise_altitude_by_type(read_listing(spark, folder))


def busiest_airline_week(spark: SparkSession, folder: str) -> DataFrame:
    """Over the week, the known airline(s) with the most distinct airborne flights."""
    return L.busiest_airline_week(read_listing(spark, folder))


def airport_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Per airport: distinct destinations and origins, and distinct flights out and in."""
    return L.airport_degree(read_listing(spark, folder))


# --- airports and positions ---------------------------------------------------

def origin_destination_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle distance of every flown airport pair, with its distinct flights."""
    return geospatial.origin_destination_distance(read_listing(spark, folder), read_airports(spark, folder))


def longest_od_route(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, the airborne flight whose airports are farthest apart (ties to the smallest id)."""
    return geospatial.longest_od_route(read_listing(spark, folder), read_airports(spark, folder))


def flight_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per airborne listing row: route length, distance still to fly and fraction flown."""
    return geospatial.flight_progress(read_listing(spark, folder), read_airports(spark, folder))


def position_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    """Airborne positions per one-degree cell over the week: rows, flights and polls."""
    return geospatial.position_grid_density(read_listing(spark, folder))


def nearest_airport_on_ground(spark: SparkSession, folder: str) -> DataFrame:
    """For each grounded listing row, the nearest airport within ``radius_km`` (else NULLs)."""
    return geospatial.nearest_airport_on_ground(read_listing(spark, folder), read_airports(spark, folder))


def airborne_proximity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, pairs of airborne flights closer than ``max_km`` and ``max_feet``."""
    return geospatial.airborne_proximity_pairs(read_listing(spark, folder))


def route_detour_factor(spark: SparkSession, folder: str) -> DataFrame:
    """Per airborne flights row: trail length against the great-circle distance between its airports."""
    return geospatial.route_detour_factor(
        flights(spark, folder), read_listing(spark, folder), read_airports(spark, folder)
    )


def poll_health_by_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Per polling feed: poll outcomes, poll duration, and how much of what was reported landed."""
    from aerostat.operators.completeness import poll_health_by_feed as run

    return run(read_snapshots(spark, folder), read_listing(spark, folder))


def continent_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct flights between origin and destination continents of the airport list."""
    return geospatial.continent_flow_matrix(read_listing(spark, folder), read_airports(spark, folder))


# --- route network ------------------------------------------------------------

def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of each airport in the week's route network, by weighted PageRank."""
    from aerostat.operators.graph import airport_pagerank as run

    return run(read_listing(spark, folder))


def airport_route_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of airports linked by any flight, ignoring direction."""
    from aerostat.operators.graph import airport_route_components as run

    return run(read_listing(spark, folder))


def hub_hop_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Legs from the busiest origin airport (most distinct flights) to every reachable airport."""
    from aerostat.operators.graph import hub_hop_distance as run

    return run(read_listing(spark, folder))


# --- approximate aggregates -----------------------------------------------------

def approx_distinct_aircraft_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline, an approximate count of distinct registrations (HyperLogLog++)."""
    from aerostat.operators.approx import approx_distinct_aircraft_by_airline as run

    return run(read_listing(spark, folder))


def approx_speed_quantiles_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile ground speed of airborne flights per origin continent."""
    from aerostat.operators.approx import approx_speed_quantiles_by_continent as run

    return run(flights(spark, folder))


def approx_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Heavy-hitter airport pairs: every ordered pair with at least ``share`` of all sightings."""
    from aerostat.operators.approx import approx_top_routes as run

    return run(read_listing(spark, folder))


# --- learned models -------------------------------------------------------------

def departure_delay_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each flight's departure delay from airline, origin, model and scheduled hour."""
    from aerostat.operators.learning import departure_delay_model as run

    return run(flights(spark, folder))


def on_ground_imputation(spark: SparkSession, folder: str) -> DataFrame:
    """Learn the on-ground flag from altitude and speeds and predict it for every listing row."""
    from aerostat.operators.learning import on_ground_imputation as run

    return run(read_listing(spark, folder))


def airspace_position_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fifty spatial clusters of the week's airborne positions, one row per cluster."""
    from aerostat.operators.learning import airspace_position_clusters as run

    return run(read_listing(spark, folder))


# --- streams --------------------------------------------------------------------

def _stream(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        from aerostat.streaming import queries

        return getattr(queries, name)(spark, folder, work_folder(spark, f"streams/{name}", folder))

    run.__name__ = name
    run.__doc__ = f"Run the ``{name}`` stream over everything landed in ``folder`` and return its table."
    return run


stream_clean_flights = _stream("stream_clean_flights")
stream_active_counts_per_poll = _stream("stream_active_counts_per_poll")
stream_latest_position = _stream("stream_latest_position")
stream_fetch_dedup = _stream("stream_fetch_dedup")
stream_hourly_airline_windows = _stream("stream_hourly_airline_windows")
stream_late_row_audit = _stream("stream_late_row_audit")
stream_flight_sessions = _stream("stream_flight_sessions")
stream_emergency_alerts = _stream("stream_emergency_alerts")


def stream_overdue_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Listed flights that still had no valid reply thirty minutes after their poll."""
    from aerostat.streaming.overdue import stream_overdue_replies as run

    return run(spark, folder, work_folder(spark, "stream_overdue_replies", folder))


# --- traffic and aircraft -----------------------------------------------------------

def reply_asof_position(spark: SparkSession, folder: str) -> DataFrame:
    """Where each flight was last seen when its detail reply arrived, and how old that position was."""
    return traffic.reply_asof_position(read_listing(spark, folder), read_fetches(spark, folder))


def peak_airborne_by_airline(spark: SparkSession, folder: str) -> DataFrame:
    """Per airline, the most flights it had in the air at once, and when."""
    return traffic.peak_airborne_by_airline(flights(spark, folder))


def airport_movements_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The week's departures and arrivals by airport, with subtotals by country and continent and a grand total."""
    return traffic.airport_movements_rollup(L.airport_daily_movements(read_listing(spark, folder)), read_airports(spark, folder))


def departure_congestion(spark: SparkSession, folder: str) -> DataFrame:
    """For every departure, how many other flights left the same airport in the hour before."""
    return traffic.departure_congestion(flights(spark, folder), read_listing(spark, folder))


def aircraft_rotations(spark: SparkSession, folder: str) -> DataFrame:
    """Each aircraft's flights chained in time order, with turnaround times and unseen legs."""
    return aircraft.aircraft_rotations(read_listing(spark, folder))


def aircraft_by_day_span(spark: SparkSession, folder: str) -> DataFrame:
    """Store a summary per airline and day, and answer from these how many aircraft flew in every span of days."""
    from aerostat.plans.published import write_aircraft_summaries

    return aircraft.aircraft_by_day_span(write_aircraft_summaries(spark, folder, fresh_folder(spark, "published", folder)))


# --- published tables -----------------------------------------------------------------

def merge_flight_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Write one continuous track per flight, with the distance flown so far, and return the tracks."""
    from aerostat.plans.published import write_tracks

    return write_tracks(spark, folder, fresh_folder(spark, "published", folder))


def publish_flight_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the analysts' flight table by day and return it."""
    from aerostat.plans.published import write_flight_facts

    return write_flight_facts(spark, folder, fresh_folder(spark, "published", folder))


def infer_unknown_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return each flight's most likely departure airport, learned from flights with a known one."""
    from aerostat.plans.published import write_inferred_origins

    return write_inferred_origins(spark, folder, fresh_folder(spark, "published", folder))


def aircraft_register_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the aircraft register and return it."""
    from aerostat.plans.published import write_aircraft_register

    return write_aircraft_register(spark, folder, fresh_folder(spark, "published", folder))


def refresh_airline_reference(spark: SparkSession, folder: str) -> DataFrame:
    """Write the airline list completed with the airlines that fly but are missing from it, and return it."""
    from aerostat.plans.published import write_airlines

    return write_airlines(spark, folder, fresh_folder(spark, "published", folder))


def archive_landed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the landed listing and replies by day without copies; returns the rows of each day."""
    from aerostat.plans.published import write_archives

    return write_archives(spark, folder, fresh_folder(spark, "archive", folder))


# --- whole runs -------------------------------------------------------------------

def snapshot_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report run over ``folder``; returns what was written (report, path, rows, files)."""
    from aerostat.plans.report import run_snapshot_report

    return run_snapshot_report(spark, folder, work_folder(spark, "report-run", folder))


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The ten analyses written as CSV folders; returns what was written."""
    from aerostat.plans.report import export_report_csv as run

    return run(spark, folder, work_folder(spark, "report-csv", folder))


def load_flights_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Load the flights table poll by poll (resuming any earlier run) and return it."""
    from aerostat.plans.incremental import load_flights_incremental as run

    return run(spark, folder, work_folder(spark, "flights-table", folder))
