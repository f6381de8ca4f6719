"""Inputs and outputs: typed ledger tables, raw export lines and text exports."""

from chainscope.sources.tables import Ledger, read_table, table_path

__all__ = ["Ledger", "read_table", "table_path"]
