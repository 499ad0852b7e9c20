"""Helpers for streaming tests that append to input logs one file at a time."""

import os
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import Tables, write_file

NOON = datetime(2025, 1, 1, 12)


def append_log_file(
    tables: Tables, log_name: str, part_number: int, rows: list[dict]
) -> None:
    """Append a part file to a log, setting its modification time so it sorts after lower-numbered parts."""
    path = tables.path / f"{log_name}.parquet" / f"part-{part_number}.parquet"
    write_file(path, log_name, rows)
    os.utime(path, (NOON.timestamp() + part_number,) * 2)


def make_change(seq: int, op: str, doc_id: str, hours: float, **columns) -> dict:
    timestamps = dict.fromkeys(
        ["sent_at", "received_at"], NOON + timedelta(hours=hours)
    )
    return {
        "seq": seq,
        "op": op,
        "index_name": "main",
        "doc_type": "note",
        "doc_id": doc_id,
        **timestamps,
        **columns,
    }


def simulate_crash_before_commit(output_dir: Path) -> None:
    """Delete the checkpoint's latest commit to simulate a crash right after the sink wrote a batch."""
    commits_dir = output_dir / "progress" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
