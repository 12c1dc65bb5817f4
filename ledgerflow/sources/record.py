"""The record of a store: which folders make up each of its tables, changed in one step.

Parquet tables have no transactions. A change therefore writes its rows to new folders, which nobody reads yet, and then
publishes the next record: a small numbered file that names the folders of every table. Readers go by the latest record,
so they see a change whole or not at all, wherever its writer stops, and one change can span several tables. A number can
be published once only. Of two writers at the same time the later one applies its change to the record of the first, or
fails if what it was based on has changed.

Folders that the latest record no longer names stay where they are, for readers that started earlier.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from ledgerflow.sources import fs

Folders = dict[str, list[str]]  # by table


class Conflict(Exception):
    """Another writer changed what this change was based on; read the tables again and repeat it."""


class Record:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._number, self._tables = 0, {}
        numbers = [int(e.name) for e in fs.list_dir(spark, folder) if e.name.isdigit()]
        if numbers:
            self._read(max(numbers))

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}"

    def _read(self, number: int) -> None:
        self._tables, self._number = json.loads(fs.read_text(self.spark, self._path(number))), number

    def folders(self) -> Folders:
        """The folders of every table, as of now."""
        while fs.exists(self.spark, self._path(self._number + 1)):
            self._read(self._number + 1)
        return self._tables

    def publish(self, added: Folders, removed: Folders | None = None, based_on: Folders | None = None) -> None:
        """Add and remove folders of tables, as one change.

        ``removed`` folders must still be there, and the tables in ``based_on`` must hold exactly the folders given.
        """
        removed = {t: set(gone) for t, gone in (removed or {}).items()}
        while True:
            now = self.folders()
            if any(not gone <= set(now.get(t, [])) for t, gone in removed.items()):
                raise Conflict(f"folders to be replaced are gone: {sorted(removed)}")
            if any(now.get(t, []) != seen for t, seen in (based_on or {}).items()):
                raise Conflict(f"changed by another writer: {sorted(based_on)}")
            left = {t: [f for f in folders if f not in removed.get(t, ())] for t, folders in now.items()}
            tables = left | {t: left.get(t, []) + new for t, new in added.items()}
            if fs.create_once(self.spark, self._path(self._number + 1), json.dumps(tables)):
                self._tables, self._number = tables, self._number + 1
                return
