"""Tables that store streaming batches as small deltas to avoid rewriting existing data on each write."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from airside.sources.manifest import Manifest, is_replay
from airside.sources.tables import Table


@dataclass(frozen=True)
class DeltaTable:
    """A merge-on-read table that stores each batch as a delta. ``resolve`` merges the rows of any set of deltas.

    Size-tiered compaction merges deltas once ``fan_in`` of similar size accumulate, which keeps both write
    amplification and the number of folders read logarithmic. Folders of compacted deltas are reused once neither
    of the last two manifests references them. Files are sorted by ``sort_by`` to enable data skipping.
    """

    path: str
    schema: StructType
    sort_by: tuple[str, ...]
    resolve: Callable[[DataFrame], DataFrame] = lambda df: df
    fan_in: int = 8

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the merged rows as of the last committed batch."""
        return self._resolved(spark, Manifest(self.path).read(spark).get("deltas", {}))

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch atomically and idempotently."""
        spark = batch_df.sparkSession
        manifest = Manifest(self.path)
        if is_replay(batch_id, base_record := manifest.read(spark)):
            return
        used_names = {
            name for record in manifest.history(spark) for name in record["deltas"]
        }
        free_names = (
            name for number in count() if (name := f"delta_{number}") not in used_names
        )
        row_counts = dict(base_record.get("deltas", {}))

        def write_delta(delta_df: DataFrame) -> None:
            name = next(free_names)
            sorted_df = delta_df.hint("rebalance").sortWithinPartitions(*self.sort_by)
            if row_count := Table(f"{self.path}/{name}", self.schema).overwrite(
                sorted_df
            )["rows"]:
                row_counts[name] = row_count

        write_delta(self.resolve(batch_df))
        while deltas_to_compact := self._crowded(row_counts):
            write_delta(self._resolved(spark, deltas_to_compact))
            for name in deltas_to_compact:
                del row_counts[name]
        manifest.replace(spark, base_record, deltas=row_counts, batch_id=batch_id)

    def _crowded(self, row_counts: dict[str, int]) -> list[str]:
        deltas_by_tier = defaultdict(list)
        for name, row_count in row_counts.items():
            deltas_by_tier[int(math.log(row_count, self.fan_in))].append(name)
        return next(
            (names for names in deltas_by_tier.values() if len(names) >= self.fan_in),
            [],
        )

    def _resolved(self, spark: SparkSession, delta_names: Iterable[str]) -> DataFrame:
        folders = [f"{self.path}/{name}" for name in delta_names]
        return self.resolve(Table(self.path, self.schema).read_folders(spark, folders))
