"""An append-only journal that updates a small JSON value atomically by adding numbered files."""

import json

from py4j.protocol import Py4JJavaError

from cinefold.storage.location import Location

_RECORD_NUMBER_DIGITS = 10


class CorruptRecordError(ValueError):
    """Raised when a record exists but cannot be parsed or fails its checksum."""


class Journal:
    """Numbered records in one folder, of which the latest is current. Assumes a single writer."""

    def __init__(self, folder: Location):
        self.folder = folder

    def last_number(self) -> int:
        """Return the number of the latest record, or 0 if there is none."""
        names = self.folder.names("[0-9]" * _RECORD_NUMBER_DIGITS + ".json", last=1)
        return int(names[0][:_RECORD_NUMBER_DIGITS]) if names else 0

    def read(self, number: int):
        """Read a record. File system outages propagate and are not reported as corruption."""
        file = self._file(number)
        try:
            return json.loads(file.read_bytes())
        except ValueError as error:
            raise CorruptRecordError(file.uri) from error
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() == "ChecksumException":
                raise CorruptRecordError(file.uri) from error
            raise

    def add(self, number: int, record) -> None:
        """Write a record atomically. Fails if a record with that number already exists."""
        temp_file = self.folder.fresh("draft")
        temp_file.create(json.dumps(record, indent=1).encode())
        temp_file.move_to(self._file(number))

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:0{_RECORD_NUMBER_DIGITS}d}.json"
