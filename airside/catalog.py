"""Registries of the built-in queries and status event streaming jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airside.models import queries as models
from airside.plans import queries as plans
from airside.reports import queries as reports
from airside.streaming import queries as streaming
from airside.streaming.dashboard import DashboardTotals
from airside.streaming.history import DelayScoring, HistoryComparison
from airside.streaming.job import EventJob
from airside.streaming.sequences import StatusChanges, WarnedCancellations
from airside.streaming.sessions import DisruptionSessions
from airside.streaming.totals import NoisyFlights
from airside.streaming.upserts import DistinctEvents, StatusBoard
from airside.streaming.windows import AirlineKpis, BusiestRoutes

# A query takes a SparkSession and the path of a dataset directory.
Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, reports, streaming, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

EVENT_JOBS: dict[str, type[EventJob]] = {
    "dashboard_totals": DashboardTotals,
    "noisy_flights": NoisyFlights,
    "airline_kpis": AirlineKpis,
    "busiest_routes": BusiestRoutes,
    "disruption_sessions": DisruptionSessions,
    "status_board": StatusBoard,
    "distinct_events": DistinctEvents,
    "status_changes": StatusChanges,
    "warned_cancellations": WarnedCancellations,
    "history_comparison": HistoryComparison,
    "delay_scoring": DelayScoring,
}
