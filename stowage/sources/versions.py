"""The JSON transaction log that records which Parquet directories make up each table version."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from stowage.sources.location import Location
from stowage.spec import TableSpec

# Directory levels of a side table, which Spark reads as partition columns.
SIDE_PARTITION_SCHEMA = (
    "write_id string, attempt string, column_name string, prefix int"
)


class IdempotencyKey(NamedTuple):
    """Identifies a write that must be applied exactly once, such as a streaming micro-batch or a reload.

    A table tracks the highest committed number for each name and skips writes at or below it.
    """

    name: str
    number: int


class SideFolder(NamedTuple):
    """A directory of offloaded values for one column, with their count and uncompressed size in bytes."""

    column: str
    write_id: str
    attempt: str
    n_values: int
    value_bytes: int

    @property
    def relative_path(self) -> str:
        return (
            f"write_id={self.write_id}/attempt={self.attempt}/column_name={self.column}"
        )


@dataclass(frozen=True)
class Version:
    """Metadata for one commit. ``parts`` lists the directories and files that contain each base row exactly once.

    Paths are relative to the table root, or URIs for externally attached data. ``n_written`` is the number of
    base rows written by this commit.
    """

    number: int
    operation: str
    spec: TableSpec
    side_path: str | None = None
    parts: tuple[str, ...] = ()
    values: tuple[SideFolder, ...] = ()
    n_written: int = 0
    steps: dict[str, int] = field(default_factory=dict)
    name: str | None = None

    def side_size(self, column: str) -> tuple[int, int]:
        """Return the count and total size in bytes of the offloaded values of ``column``."""
        folders = [folder for folder in self.values if folder.column == column]
        return sum(folder.n_values for folder in folders), sum(
            folder.value_bytes for folder in folders
        )

    def includes(self, step: IdempotencyKey | None) -> bool:
        return (
            step is not None
            and step.name in self.steps
            and step.number <= self.steps[step.name]
        )


class SequentialJsonLog:
    """An append-only log of immutable JSON files, numbered consecutively from 1."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._newest = 0

    def newest(self) -> int:
        """Return the latest record number, or 0. Probes for files because streaming writes create too many to list."""
        stride = 1
        while stride:
            if self._file(self._newest + stride).exists():
                self._newest += stride
                stride *= 2
            else:
                stride //= 2
        return self._newest

    def load(self, number: int) -> dict:
        return json.loads(self._file(number).read_text())

    def add(self, number: int, record: dict) -> None:
        """Publish record ``number``. Raises FileExistsError if another writer has already published it."""
        self._file(number).publish_text(json.dumps(record))
        self._newest = number

    def _file(self, number: int) -> Location:
        return self._folder / f"{number:010d}.json"


class VersionLog:
    """The transaction log of one table. Adding a version atomically makes a write visible."""

    def __init__(self, folder: Location):
        self._records = SequentialJsonLog(folder)
        self._last_used: Version | None = None

    def latest(self) -> Version | None:
        number = self._records.newest()
        return self.get(number) if number else None

    def get(self, number: int) -> Version:
        if self._last_used is None or self._last_used.number != number:
            record = self._records.load(number)
            record |= {
                "parts": tuple(record["parts"]),
                "values": tuple(map(SideFolder._make, record["values"])),
            }
            self._last_used = Version(
                **record | {"spec": TableSpec.from_dict(record["spec"])}
            )
        return self._last_used

    def add(self, version: Version) -> None:
        self._records.add(version.number, asdict(version))
        self._last_used = version
