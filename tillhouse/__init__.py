"""Tillhouse: load, validate and analyse retail sales with Spark."""

from tillhouse.api import query, setup, upload
from tillhouse.functions.text import NameMatching
from tillhouse.plans.loading import LoadSettings
from tillhouse.reports.latest import UnknownReportError
from tillhouse.session import build_session
from tillhouse.sources.tables import Snapshot
from tillhouse.sources.warehouse import Warehouse

__all__ = [
    "LoadSettings",
    "NameMatching",
    "Snapshot",
    "UnknownReportError",
    "Warehouse",
    "build_session",
    "query",
    "setup",
    "upload",
]
