"""A table that is fully overwritten on every write."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wagelens.sources.tables import create_empty_df
from wagelens.sources.versions import Versions


@dataclass(frozen=True)
class StoredTable:
    """A table of the given ``kind`` at ``path``. Readers see the previous version until the new one is committed."""

    spark: SparkSession
    path: str
    kind: str

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.path, self.kind)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        part = self._versions.new_part("rows")
        df.write.parquet(self._versions.location(part))
        self._versions.commit({"rows": part}, [part])

    def read(self, fallback_schema: str | None = None) -> DataFrame:
        """Read the current version. If none exists, return an empty DataFrame given ``fallback_schema``, else raise."""
        if fallback_schema and self._versions.current() is None:
            return create_empty_df(self.spark, fallback_schema)
        return self.spark.read.parquet(
            self._versions.location(self._versions.require()["rows"])
        )
