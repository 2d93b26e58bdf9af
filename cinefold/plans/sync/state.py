"""Sync checkpoint state: the latest `modified` timestamp seen in each table."""

import logging
from collections.abc import Mapping
from datetime import datetime

from cinefold.functions.dates import as_utc
from cinefold.model import ENTITY_TABLES
from cinefold.storage.journal import CorruptRecordError, Journal
from cinefold.storage.location import Location

log = logging.getLogger(__name__)

# Keyed by table: a busy table would advance a shared watermark past a slower table's unread rows.
Watermarks = Mapping[str, datetime | None]


def uniform_watermarks(timestamp: datetime | None) -> Watermarks:
    """Return the same watermark for every table. None means "never synced"."""
    return dict.fromkeys(ENTITY_TABLES, timestamp and as_utc(timestamp))


def max_timestamp(*timestamps: datetime | None) -> datetime | None:
    """Return the latest timestamp, ignoring None values."""
    return max(filter(None, timestamps), default=None)


def _parse_timestamp(text: str | None) -> datetime | None:
    return None if text is None else as_utc(datetime.fromisoformat(text))


class SyncState:
    """The persisted watermarks of a sync."""

    def __init__(self, folder: Location):
        self._journal = Journal(folder)

    def load(self) -> Watermarks:
        """Load the saved watermarks. Missing or corrupt state triggers a full load."""
        version = self._journal.last_number()
        if not version:
            return uniform_watermarks(None)
        try:
            record = self._journal.read(version)
            return {table: _parse_timestamp(record[table]) for table in ENTITY_TABLES}
        except (CorruptRecordError, KeyError, TypeError, ValueError):
            log.warning(
                "unreadable sync state in %s: loading everything",
                self._journal.folder.uri,
            )
            return uniform_watermarks(None)

    def save(self, watermarks: Watermarks) -> None:
        record = {table: ts and ts.isoformat() for table, ts in watermarks.items()}
        self._journal.add(self._journal.last_number() + 1, record)

    def start_at(self, timestamp: datetime) -> None:
        """Initialize the watermarks to a previous sync's `timestamp`, unless state exists."""
        if not self._journal.last_number():
            self.save(uniform_watermarks(timestamp))

    def position(self) -> datetime | None:
        """Return the latest saved watermark across all tables."""
        return max_timestamp(*self.load().values())
