"""Schemas and readers of the source tables."""

from spendgrid.sources.schemas import (
    FACT_COLUMNS,
    FACT_KEY,
    SCHEMAS,
)
from spendgrid.sources.tables import Sources, read_table

__all__ = ["FACT_COLUMNS", "FACT_KEY", "SCHEMAS", "Sources", "read_table"]
