"""Registry of reports that only need current rows and can run directly on a lake's gold tables.

Each returns the same result as the archive job of the same name, without deduplicating the full history first.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from skyledger.datasets import AIRLINE, AIRPORT, PLANE, ROUTE, Dataset
from skyledger.plans import cleansing, duplicates, integrity, marts
from skyledger.sources.lake import Lake


class Report(NamedTuple):
    """A transformation over tables with one row per key, and its input datasets in argument order."""

    build: Callable[..., DataFrame]
    inputs: tuple[Dataset, ...]

    def run(self, lake: Lake) -> DataFrame:
        """Build the report from the current gold tables."""
        return self.build(*map(lake.current, self.inputs))


REPORTS = {
    "routes_enriched": Report(marts.enrich_routes, (ROUTE, AIRLINE, AIRPORT)),
    "country_pair_routes": Report(marts.count_country_pairs, (ROUTE, AIRLINE, AIRPORT)),
    "airline_network_summary": Report(marts.summarise_networks, (ROUTE,)),
    "top_airports_per_country": Report(marts.rank_airports, (ROUTE, AIRPORT)),
    "plane_usage": Report(marts.count_plane_usage, (ROUTE, PLANE)),
    "route_orphans": Report(integrity.find_orphans, (ROUTE, AIRLINE, AIRPORT)),
    "route_code_mismatches": Report(
        integrity.find_code_mismatches, (ROUTE, AIRLINE, AIRPORT)
    ),
    "fill_route_ids": Report(integrity.fill_ids, (ROUTE, AIRLINE, AIRPORT)),
    "airport_position_faults": Report(cleansing.find_position_faults, (AIRPORT,)),
    "duplicate_airports": Report(duplicates.find_duplicate_airports, (AIRPORT,)),
    "duplicate_airlines": Report(duplicates.find_duplicate_airlines, (AIRLINE,)),
}
