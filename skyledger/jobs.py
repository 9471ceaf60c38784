"""Registry of the jobs that run on the archive, keyed by name.

Each job takes a SparkSession, the archive directory and any job-specific parameters, and returns a DataFrame.
"""

import inspect
from collections.abc import Callable, Mapping
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from skyledger.plans import (
    audits,
    cleansing,
    duplicates,
    estimates,
    exports,
    file_checks,
    file_loads,
    history,
    housekeeping,
    imputation,
    integrity,
    layers,
    linked_loads,
    marts,
    network,
    upserts,
)
from skyledger.streaming import playback

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        file_loads.load_airlines,
        file_loads.load_airports,
        file_loads.load_planes,
        file_loads.load_routes,
        file_loads.load_chosen_dataset,
        file_loads.load_pending_deliveries,
        file_loads.load_first_run,
        file_loads.scan_airport_csv,
        file_loads.scan_route_csv,
        file_loads.quarantine_airport_lines,
        file_checks.check_csv_files,
        file_checks.infer_csv_types,
        layers.silver_airlines,
        layers.silver_airports,
        layers.quarantine_airlines,
        layers.split_routes_by_required,
        exports.export_gold_csv,
        exports.write_modes_and_formats,
        upserts.backfill_routes,
        upserts.upsert_newest_routes,
        upserts.merge_late_airports,
        upserts.restore_airports_as_of,
        upserts.replay_airline_quarantine,
        upserts.load_same_day_rerun,
        upserts.roll_back_airport_load,
        linked_loads.load_linked_datasets,
        linked_loads.load_route_star,
        housekeeping.publish_gold_at_fixed_path,
        housekeeping.compact_and_expire_gold,
        history.route_changes_per_load,
        history.airport_overwritten_values,
        history.airline_validity_periods,
        history.route_carriers_at_load,
        history.stale_routes,
        audits.reconcile_loads,
        audits.delivery_alerts,
        audits.profile_feed_columns,
        audits.route_key_conflicts,
        audits.quarantine_outcomes,
        audits.gold_missing_marks,
        integrity.shared_iata_codes,
        integrity.route_orphans,
        integrity.route_code_mismatches,
        integrity.fill_route_ids,
        integrity.early_route_references,
        cleansing.country_spellings,
        cleansing.airport_position_faults,
        duplicates.duplicate_airports,
        duplicates.duplicate_airlines,
        imputation.learn_dst_region,
        imputation.learn_time_zone,
        marts.routes_enriched,
        marts.country_pair_routes,
        marts.airline_network_summary,
        marts.top_airports_per_country,
        marts.plane_usage,
        network.one_stop_alternatives,
        network.route_network_components,
        network.fewest_legs_from_hub,
        network.airport_pagerank,
        estimates.approx_gold_growth,
        estimates.approx_arrival_delays,
        estimates.approx_hot_route_codes,
        playback.stream_airline_files,
        playback.stream_upsert_routes,
        playback.stream_airports_once,
        playback.stream_route_reject_rates,
        playback.stream_unknown_airports,
    )
}


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return job.__doc__.splitlines()[0]


def parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return the job's parameters, excluding the SparkSession and archive directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def parse_arguments(job: Job, raw_args: Mapping[str, str]) -> dict[str, Any]:
    """Parse job arguments from strings (ISO dates, comma-separated lists), rejecting unknown or missing arguments."""
    job_params = parameters(job)
    required = {
        name
        for name, parameter in job_params.items()
        if parameter.default is parameter.empty
    }
    for reason, names in (
        ("does not take", raw_args.keys() - job_params),
        ("needs", required - raw_args.keys()),
    ):
        if names:
            raise ValueError(f"{job.__name__} {reason} {', '.join(sorted(names))}")
    return {
        name: _parse_value(text, job_params[name].annotation)
        for name, text in raw_args.items()
    }


def _parse_value(text: str, target_type: Any) -> Any:
    if get_origin(target_type) is UnionType:
        return _parse_value(text, get_args(target_type)[0])
    if get_origin(target_type) is not None:
        return tuple(
            _parse_value(item, get_args(target_type)[0])
            for item in text.split(",")
            if item
        )
    return (
        target_type.fromisoformat(text)
        if target_type in (date, datetime)
        else target_type(text)
    )
