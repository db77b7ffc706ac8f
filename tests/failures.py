"""Fault injection helpers for failing jobs at specific points."""

from pathlib import Path
from unittest import mock

from topicmill.sources.warehouse import Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def simulate_crash(target: object, method_name: str):
    """Return a context manager that patches the method to raise ``SimulatedCrash``."""
    return mock.patch.object(
        target, method_name, side_effect=SimulatedCrash("crashed on purpose")
    )


def delete_last_commit(checkpoint_dir: str) -> None:
    """Delete the latest checkpoint commit, simulating a crash just after the batch was written."""
    commits_dir = Path(checkpoint_dir.removeprefix("file:")) / "commits"
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def reset_catalog(warehouse: Warehouse) -> None:
    """Drop non-temporary tables and views to simulate a process restart without a metastore."""
    for table in warehouse.spark.catalog.listTables(warehouse.database):
        if not table.isTemporary:
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            warehouse.spark.sql(f"DROP {object_type} {warehouse.database}.{table.name}")
