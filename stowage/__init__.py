"""Spark jobs for tables with large text or binary values."""

from stowage.session import build_session
from stowage.sources.catalog import Namespace
from stowage.sources.table import Table
from stowage.spec import Field, Identity, Placement, TableSpec

__all__ = [
    "Field",
    "Identity",
    "Namespace",
    "Placement",
    "Table",
    "TableSpec",
    "build_session",
]
