"""Readers and writers of the warehouse tables."""

from ledgerlake.sources.tables import (
    read_landed_responses,
    read_table,
    table_path,
)

__all__ = ["read_landed_responses", "read_table", "table_path"]
