"""Storage layer for job output: Parquet tables, warehouses and shared scratch space."""

from trackmart.storage.scratch import (
    materialize,
    materialize_measured,
    materialize_split,
    scratch_folder,
    scratch_table,
    temporary_steps,
)
from trackmart.storage.table import Table, TableSpec
from trackmart.storage.warehouse import Warehouse

__all__ = [
    "Table",
    "TableSpec",
    "Warehouse",
    "materialize",
    "materialize_measured",
    "materialize_split",
    "scratch_folder",
    "scratch_table",
    "temporary_steps",
]
