"""Fault injection helpers that interrupt a job at a chosen write."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from stockwright.sources.batch_folders import BatchDirectoryStore
from stockwright.sources.folders import HadoopPath

_add_note = HadoopPath.add_note
_write_batch = BatchDirectoryStore._write
_writes_until_failure: dict[str, int] = {}


def _should_fail_write(path: str) -> bool:
    for path_part, remaining_writes in list(_writes_until_failure.items()):
        if path_part in path:
            if not remaining_writes:
                return True
            _writes_until_failure[path_part] = remaining_writes - 1
    return False


def add_note_or_stop(folder: HadoopPath, name: str, content: dict) -> None:
    """Replace ``HadoopPath.add_note`` in all tests, raising any injected failure before the write."""
    if _should_fail_write(folder.path):
        raise InterruptedError("stopped by the test")
    _add_note(folder, name, content)


def write_batch_or_stop(
    batches: BatchDirectoryStore, rows: DataFrame, folder: str
) -> None:
    """Replace ``BatchDirectoryStore._write``. An injected failure leaves all data files but no ``_SUCCESS`` marker."""
    _write_batch(batches, rows, folder)
    if _should_fail_write(folder):
        Path(folder, "_SUCCESS").unlink()
        raise InterruptedError("stopped by the test")


@contextmanager
def stopped_before_commit(path_part: str, after: int = 0):
    """Fail a write to a path containing ``path_part`` just before it commits, and assert that the block raises.

    The first ``after`` matching writes succeed.
    """
    _writes_until_failure[path_part] = after
    try:
        with pytest.raises(Exception, match="stopped by the test"):
            yield
    finally:
        del _writes_until_failure[path_part]
