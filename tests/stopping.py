"""Simulate a process crash during a specific table write."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from clipyard.model import STORED_TABLES, TableSpec
from clipyard.storage.table import Table
from clipyard.storage.warehouse import Warehouse
from tests.compare import collect_rows


class SimulatedCrash(Exception):
    pass


@contextmanager
def stopped_at(spec: TableSpec, method: str, rows_written: int = 0):
    """Crash the given table write after ``rows_written`` rows; fail if the block never calls it."""
    original_write = getattr(Table, method)

    def write_or_crash(table, df, *args):
        if not table.folder.endswith(f"/{spec.name}"):
            return original_write(table, df, *args)
        if rows_written:
            original_write(table, df.limit(rows_written), *args)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, method, write_or_crash)
        yield


def snapshot_tables(
    warehouse: Warehouse, specs=STORED_TABLES
) -> dict[str, list[tuple]]:
    return {
        spec.name: sorted(collect_rows(warehouse.read(spec)), key=repr)
        for spec in specs
    }
