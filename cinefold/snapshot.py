"""Reference dates for the July 2024 snapshot of the catalogue.

Jobs never read the system clock. They take the current time or the last sync time as options,
which default to these values.
"""

from datetime import UTC, date, datetime

LAST_SYNC = datetime(2024, 6, 1, tzinfo=UTC)
TODAY = date(2024, 6, 20)
TRAIN_ON_FILMS_BEFORE = datetime(2024, 1, 1, tzinfo=UTC)
TRAIN_ON_VIEWS_BEFORE = datetime(2024, 7, 11, tzinfo=UTC)
