"""Parquet tables with atomic updates, and scratch space in the cluster's shared directory."""

from tallyhouse.storage.scratch import Scratch, materialize
from tallyhouse.storage.table import ADDRESS, DuplicateKey, Table, TableSpec
from tallyhouse.storage.versions import Run
from tallyhouse.storage.warehouse import Warehouse

__all__ = [
    "ADDRESS",
    "DuplicateKey",
    "Run",
    "Scratch",
    "Table",
    "TableSpec",
    "Warehouse",
    "materialize",
]
