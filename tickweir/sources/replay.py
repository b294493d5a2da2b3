"""Replay stored rows into a streaming job in batches to simulate their original arrival."""

from pyspark.sql import Column, DataFrame

from tickweir.session import PARQUET_OPTIONS, tuned


class Replay:
    """A streaming source directory that is populated incrementally with subsets of ``df``."""

    def __init__(self, df: DataFrame, folder: str):
        self._rows = df
        self.folder = folder

    def deliver(self, condition: Column) -> None:
        """Append the rows matching ``condition`` to the source directory, unchanged."""
        writer = self._rows.filter(condition).write.options(**PARQUET_OPTIONS)
        with tuned(self._rows.sparkSession):
            writer.parquet(self.folder, mode="append")

    def stream(self) -> DataFrame:
        """Read the source directory as a stream."""
        return self._rows.sparkSession.readStream.schema(self._rows.schema).parquet(
            self.folder
        )
