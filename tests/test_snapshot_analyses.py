"""Per-poll analyses and the flights table against independent DuckDB statements."""

import pytest

from aerostat.operators import cleaning
from aerostat.operators import snapshot_analyses as S
from aerostat.plans import jobs
from tests.compare import assert_same, duck

CASES = [
    (jobs.clean_flight_records, cleaning.CLEAN_FLIGHT_RECORDS_SQL),
    (jobs.busiest_airline, S.BUSIEST_AIRLINE_SQL),
    (jobs.continent_pair_airline_counts, S.CONTINENT_PAIR_AIRLINE_COUNTS_SQL),
    (jobs.route_distances, S.ROUTE_DISTANCES_SQL),
    (jobs.longest_route, S.LONGEST_ROUTE_SQL),
    (jobs.avg_route_distance_by_continent, S.AVG_ROUTE_DISTANCE_BY_CONTINENT_SQL),
    (jobs.manufacturer_counts, S.MANUFACTURER_COUNTS_SQL),
    (jobs.model_counts, S.MODEL_COUNTS_SQL),
    (jobs.top_models_by_origin_country, S.TOP_MODELS_BY_ORIGIN_COUNTRY_SQL),
    (jobs.top_destination_by_continent, S.TOP_DESTINATION_BY_CONTINENT_SQL),
    (jobs.airport_inout_difference, S.AIRPORT_INOUT_DIFFERENCE_SQL),
    (jobs.avg_speed_by_continent, S.AVG_SPEED_BY_CONTINENT_SQL),
    (jobs.regional_airline_leaders, S.REGIONAL_AIRLINE_LEADERS_SQL),
    (jobs.leading_manufacturer_active, S.LEADING_MANUFACTURER_ACTIVE_SQL),
    (jobs.top_model_by_origin_continent, S.TOP_MODEL_BY_ORIGIN_CONTINENT_SQL),
    (jobs.top_models_by_registration_country, S.TOP_MODELS_BY_REGISTRATION_COUNTRY_SQL),
    (jobs.greatest_airport_imbalance, S.GREATEST_AIRPORT_IMBALANCE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, data_root, folder_name, job, sql):
    folder = str(data_root / folder_name)
    assert_same(job(spark, folder), duck(folder), sql)
