"""Table manifests: small metadata records that are replaced to commit new data files atomically."""

import json
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession

from airside.sources import files


class UncommittedTableError(RuntimeError):
    """Raised when a table has no committed writes."""


def is_replay(batch_id: int, record: dict) -> bool:
    """Return whether ``batch_id`` is the last committed batch. Only that batch can be replayed, so older IDs raise."""
    last_id = record.get("batch_id", -1)
    if batch_id < last_id:
        raise RuntimeError(
            f"Batch {batch_id} came after batch {last_id}, so the checkpoint is not this table's own"
        )
    return batch_id == last_id


@dataclass(frozen=True)
class Manifest:
    """A manifest that alternates between two JSON files, so an interrupted write leaves the last record intact."""

    folder: str

    def history(self, spark: SparkSession) -> list[dict]:
        """Return up to two valid records, newest first."""
        records = []
        for path in map(self._path, range(2)):
            if files.exists(spark, path):
                with suppress(json.JSONDecodeError):
                    records.append(json.loads(files.read_text(spark, path)))
        return sorted(records, key=lambda record: -record["sequence"])

    def read(self, spark: SparkSession) -> dict:
        """Return the current record, or an empty dict before the first commit."""
        return next(iter(self.history(spark)), {})

    def replace(
        self, spark: SparkSession, base_record: dict, **changes: object
    ) -> None:
        """Commit ``base_record`` with ``changes`` applied. Raise if another writer has committed since it was read."""
        if self.read(spark) != base_record:
            raise RuntimeError(
                f"{self.folder} was changed by another job, but a table can have only one writer"
            )
        sequence = base_record.get("sequence", 0) + 1
        files.write_text(
            spark,
            self._path(sequence),
            json.dumps(base_record | changes | {"sequence": sequence}),
        )

    def _path(self, sequence: int) -> str:
        return f"{self.folder}/_manifest_{sequence % 2}.json"
