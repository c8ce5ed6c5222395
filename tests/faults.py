"""Fault injection for testing recovery from a partially committed batch."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from peerwatch.sources.files import Journal


class Stopped(Exception):
    """Simulates a process crash."""


@contextmanager
def stop_after_one_commit() -> Iterator[None]:
    """Crash after the first table commits a batch, before any other table or checkpoint does."""
    original_record = Journal.record

    def record_and_crash(journal: Journal, entry: dict) -> None:
        original_record(journal, entry)
        raise Stopped

    with patch.object(Journal, "record", record_and_crash):
        yield
