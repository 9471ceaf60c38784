"""Every deterministic job matches its reference SQL in column names, types and rows."""

import pytest

from skyledger.plans import (
    audits,
    audits_sql,
    cleansing,
    cleansing_sql,
    duplicates,
    duplicates_sql,
    examples,
    exports,
    exports_sql,
    file_checks,
    file_checks_sql,
    file_loads,
    file_loads_sql,
    history,
    history_sql,
    housekeeping,
    housekeeping_sql,
    integrity,
    integrity_sql,
    layers,
    layers_sql,
    linked_loads_sql,
    marts,
    marts_sql,
    network,
    network_sql,
    upserts,
    upserts_sql,
)
from skyledger.streaming import playback, playback_sql
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_JOB = {
    file_loads.load_airlines: file_loads_sql.AIRLINE_GOLD_SQL,
    file_loads.load_airports: file_loads_sql.AIRPORT_GOLD_SQL,
    file_loads.load_planes: file_loads_sql.PLANE_GOLD_SQL,
    file_loads.load_routes: file_loads_sql.ROUTE_GOLD_SQL,
    file_loads.load_chosen_dataset: file_loads_sql.LOAD_REPORTS_SQL,
    file_loads.load_pending_deliveries: file_loads_sql.SCHEDULED_LOADS_SQL,
    examples.first_route_load: file_loads_sql.UNMERGED_ROUTE_GOLD_SQL,
    examples.quarterly_linked_loads: linked_loads_sql.LOADED_AND_PENDING_ROUTES_SQL,
    examples.quarterly_star_loads: linked_loads_sql.ROUTES_WITH_SURROGATE_KEYS_SQL,
    examples.quarterly_fixed_path: housekeeping_sql.AIRLINE_GOLD_BY_STAGE_SQL,
    housekeeping.compact_and_expire_gold: housekeeping_sql.ROUTE_GOLD_LAST_TWO_MONTHS_SQL,
    file_loads.scan_airport_csv: file_loads_sql.PARSED_AIRPORT_LINES_SQL,
    file_loads.quarantine_airport_lines: file_loads_sql.REJECTED_AIRPORT_LINES_SQL,
    file_checks.check_csv_files: file_checks_sql.FILE_CHECKS,
    file_checks.infer_csv_types: file_checks_sql.INFERRED_TYPES,
    layers.silver_airlines: layers_sql.AIRLINE_SILVER_SQL,
    layers.silver_airports: layers_sql.AIRPORT_SILVER_SQL,
    layers.quarantine_airlines: layers_sql.AIRLINE_QUARANTINE_SQL,
    layers.split_routes_by_required: layers_sql.ROUTE_VALIDATION_SPLIT_SQL,
    exports.export_gold_csv: exports_sql.EXPORTED_AIRLINES,
    exports.write_modes_and_formats: exports_sql.STORED_ROWS_BY_MODE,
    upserts.backfill_routes: upserts_sql.ROUTE_GOLD,
    upserts.upsert_newest_routes: upserts_sql.ROUTE_GOLD_WITH_OUTCOME_SQL,
    upserts.merge_late_airports: upserts_sql.AIRPORT_GOLD_WITH_LATE_EFFECT_SQL,
    examples.airports_after_first_quarter: upserts_sql.RESTORED_AIRPORT_GOLD_SQL,
    upserts.replay_airline_quarantine: upserts_sql.AIRLINE_GOLD_AFTER_REPLAY_SQL,
    examples.same_day_corrections: upserts_sql.AIRLINE_GOLD_AFTER_CORRECTIONS_SQL,
    upserts.roll_back_airport_load: upserts_sql.AIRPORT_ROLLBACK_CORRECTIONS_SQL,
    history.route_changes_per_load: history_sql.ROUTE_CHANGES_PER_LOAD_SQL,
    history.airport_overwritten_values: history_sql.AIRPORT_COLUMN_CHANGES_SQL,
    history.airline_validity_periods: history_sql.AIRLINE_VALIDITY_PERIODS_SQL,
    history.route_carriers_at_load: history_sql.CARRIERS_AS_OF_LOAD_SQL,
    history.stale_routes: history_sql.STALE_ROUTES_SQL,
    audits.reconcile_loads: audits_sql.RECONCILIATION,
    audits.delivery_alerts: audits_sql.DELIVERY_ALERTS,
    audits.profile_feed_columns: audits_sql.COLUMN_PROFILES,
    audits.route_key_conflicts: audits_sql.ROUTE_KEY_CONFLICTS,
    audits.quarantine_outcomes: audits_sql.QUARANTINE_OUTCOMES,
    audits.gold_missing_marks: audits_sql.INCOMPLETE_GOLD_AIRLINES,
    integrity.shared_iata_codes: integrity_sql.DUPLICATE_CODES_SQL,
    integrity.route_orphans: integrity_sql.ORPHANED_ROUTES_SQL,
    integrity.route_code_mismatches: integrity_sql.CODE_MISMATCHES_SQL,
    integrity.fill_route_ids: integrity_sql.BACKFILLED_ROUTE_IDS_SQL,
    integrity.early_route_references: integrity_sql.EARLY_ARRIVING_REFERENCES_SQL,
    cleansing.country_spellings: cleansing_sql.COUNTRY_SPELLINGS,
    cleansing.airport_position_faults: cleansing_sql.POSITION_FAULTS,
    duplicates.duplicate_airports: duplicates_sql.CLOSE_AIRPORT_PAIRS,
    marts.routes_enriched: marts_sql.ENRICHED_ROUTES_SQL,
    marts.country_pair_routes: marts_sql.COUNTRY_PAIRS_SQL,
    marts.airline_network_summary: marts_sql.NETWORK_SUMMARIES_SQL,
    marts.top_airports_per_country: marts_sql.TOP_AIRPORTS_SQL,
    marts.plane_usage: marts_sql.PLANE_USAGE_SQL,
    network.one_stop_alternatives: network_sql.ONE_STOP_ALTERNATIVES_SQL,
    network.route_network_components: network_sql.CONNECTED_COMPONENTS_SQL,
    network.fewest_legs_from_hub: network_sql.LEGS_FROM_HUB_SQL,
    network.airport_pagerank: network_sql.PAGERANK_SQL,
    playback.stream_airline_files: playback_sql.AIRLINE_GOLD,
    playback.stream_upsert_routes: playback_sql.ROUTE_GOLD,
    playback.stream_airports_once: playback_sql.DEDUPLICATED_AIRPORT_RECORDS_SQL,
    playback.stream_route_reject_rates: playback_sql.HOURLY_REJECT_RATES_SQL,
    playback.stream_unknown_airports: playback_sql.UNKNOWN_AIRPORT_CODES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, any_tables, job):
    assert_matches_sql(job(spark, any_tables), REFERENCE_SQL_BY_JOB[job], any_tables)
