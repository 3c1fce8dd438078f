"""A string-keyed lookup table, sorted by 64-bit key digest, that tasks memory-map and binary-search."""

import os
from collections.abc import Sequence
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from airside.llm.words import concatenated_ranges

# Must match the seed used by Spark's xxhash64.
_SEED = 42


def sorted_by_digest(entries_df: DataFrame) -> DataFrame:
    """Add the ``digest`` of each ``key`` and sort by it. When written as Parquet, each file is one index part."""
    return entries_df.withColumn("digest", xxhash64("key")).orderBy("digest")


def distribute_index_files(index_df: DataFrame) -> list[str]:
    """Distribute a materialized index's files to all current and future executors, and return the file names."""
    paths = sorted(index_df.inputFiles())
    for path in paths:
        index_df.sparkSession.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


class DigestIndex:
    """An index backed by memory-mapped part files. All workers on an executor share the same pages."""

    def __init__(self, file_names: Sequence[str]) -> None:
        self._parts = [_memory_map_part(SparkFiles.get(name)) for name in file_names]

    def find(self, keys: Sequence[str]) -> pd.DataFrame:
        """Return the entries for the given distinct keys, comparing stored keys to rule out hash collisions."""
        digests = np.fromiter(
            (xxhash.xxh64_intdigest(key, _SEED) for key in keys), np.uint64, len(keys)
        ).view(np.int64)
        lookup_keys = pa.array(keys, pa.string())
        matches = []
        for part in self._parts:
            part_digests = part["digest"].to_numpy()
            low = np.searchsorted(part_digests, digests, "left")
            counts = np.searchsorted(part_digests, digests, "right") - low
            candidates = part.take(concatenated_ranges(low, counts))
            matches.append(
                candidates.filter(
                    pc.equal(
                        candidates["key"],
                        lookup_keys.take(np.repeat(np.arange(len(keys)), counts)),
                    )
                )
            )
        return pa.concat_tables(matches).drop_columns("digest").to_pandas()


def _memory_map_part(parquet_path: str) -> pa.Table:
    """Memory-map an index part. Parquet is compressed, so the first task to need it caches an Arrow copy next to it."""
    arrow_path = f"{parquet_path}.arrow"
    if not os.path.exists(arrow_path):
        table = pq.ParquetFile(parquet_path).read().combine_chunks()
        temp_path = f"{arrow_path}.{uuid4().hex}"
        with pa.ipc.new_file(temp_path, table.schema) as writer:
            writer.write_table(table)
        os.replace(temp_path, arrow_path)
    return pa.ipc.open_file(pa.memory_map(arrow_path)).read_all()
