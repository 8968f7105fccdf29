"""Each relational job equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from autolake.plans import clients, emissions, registrations
from tests.oracle import assert_same_rows, duck

CASES = [
    (emissions.run_co2_typed_scan, emissions.CO2_TYPED_SCAN_SQL),
    (emissions.run_emission_amounts, emissions.EMISSION_AMOUNTS_SQL),
    (emissions.run_emission_brand_model, emissions.EMISSION_BRAND_MODEL_SQL),
    (emissions.run_known_brand_emissions, emissions.KNOWN_BRAND_EMISSIONS_SQL),
    (emissions.run_emission_exclusions, emissions.EMISSION_EXCLUSIONS_SQL),
    (emissions.run_brand_emission_means, emissions.BRAND_EMISSION_MEANS_SQL),
    (emissions.run_global_emission_means, emissions.GLOBAL_EMISSION_MEANS_SQL),
    (emissions.run_fallback_brands, emissions.FALLBACK_BRANDS_SQL),
    (emissions.enriched_catalogue, emissions.ENRICH_CATALOGUE_SQL),
    (clients.clean_clients_from_tables, clients.CLEAN_CLIENTS_SQL),
    (clients.run_cleaning_funnel, clients.CLEANING_FUNNEL_SQL),
    (clients.run_client_quarantine, clients.CLIENT_QUARANTINE_SQL),
    (clients.run_client_recoding, clients.CLIENT_RECODING_SQL),
    (clients.run_numeric_coercion, clients.NUMERIC_COERCION_SQL),
    (clients.run_children_by_family_status, clients.CHILDREN_BY_FAMILY_STATUS_SQL),
    (clients.run_children_when_single, clients.CHILDREN_WHEN_SINGLE_SQL),
    (clients.run_client_value_counts, clients.CLIENT_VALUE_COUNTS_SQL),
    (clients.run_unmatched_clients, clients.UNMATCHED_CLIENTS_SQL),
    (clients.run_plate_repair, clients.PLATE_REPAIR_SQL),
    (clients.run_plate_fanout, clients.PLATE_FANOUT_SQL),
    (registrations.run_clean_registrations, registrations.CLEAN_REGISTRATIONS_SQL),
    (registrations.run_fleet_emissions, registrations.FLEET_EMISSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))
