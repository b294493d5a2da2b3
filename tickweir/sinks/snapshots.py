"""A versioned snapshot table that supports repeated full overwrites with concurrent readers."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickweir.files import Folder
from tickweir.sinks.table import BatchId, Table
from tickweir.workspace import empty_dataframe

# A version stays readable until this many newer ones are written (a minute of dashboard refreshes).
RETAINED_VERSIONS = 12


class _Version(NamedTuple):
    number: int
    batch: str
    slot: str


class SnapshotStore:
    """Table snapshots written round-robin to ``slot-N`` directories under ``path``.

    A version is committed by its ``_version-NUMBER-BATCH`` marker file, which is written last.
    Readers use the highest committed version, so they never see a missing, partial or mixed one.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Return the latest committed version, or an empty DataFrame if there is none."""
        if versions := self._versions():
            return self._table(versions[-1].slot).read()
        return empty_dataframe(self._spark, self._schema)

    def publish(self, df: DataFrame, batch_id: BatchId) -> DataFrame:
        """Commit ``df`` unless ``batch_id`` already has a version, and return the batch's snapshot."""
        versions = self._versions()
        for version in versions:
            if version.batch == str(batch_id):
                return self._table(version.slot).read()
        next_version = versions[-1].number + 1 if versions else 0
        slot = f"slot-{next_version % RETAINED_VERSIONS}"
        table = self._table(slot)
        table.overwrite(df)
        self._folder.write_note(f"{slot}/_version-{next_version:010d}-{batch_id}", "")
        return table.read()

    def _versions(self) -> list[_Version]:
        versions = []
        for marker in self._folder.glob("slot-*/_version-*"):
            slot, filename = marker.split("/")
            _, version_number, batch_id = filename.split("-", 2)
            versions.append(_Version(int(version_number), batch_id, slot))
        return sorted(versions)

    def _table(self, slot: str) -> Table:
        return Table(self._spark, f"{self._path}/{slot}", self._schema)
