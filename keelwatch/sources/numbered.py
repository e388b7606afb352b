"""Parquet tables partitioned by batch ID for idempotent writes."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keelwatch.sources import files
from keelwatch.sources.tables import create_literal_df

# ID of the optional seed batch that precedes a stream's first batch.
SEED_BATCH_ID = -1

# Always write a _SUCCESS marker, regardless of the cluster's defaults.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_KEEP_MARKER = "_KEEP-"
_TABLE_DEPTH = 4


class BatchPartitionedTable:
    """A table of batches under ``path/batch=<batch_id>``, each committed once fully written.

    Batches are staged and then renamed into place, so even readers that ignore the markers never
    see a partial batch. Rewriting a committed batch is a no-op. A table is used either as an
    append-only log of all batches, or as a series of snapshots where the latest is current. For
    snapshots, ``keep`` sets how many of its own snapshots a run retains.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
        keep: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.keep = keep
        self._fields = StructType.fromDDL(schema)
        self._own = files.OwnedFolders(spark)

    def folder(self, batch_id: int | str) -> str:
        """Return the directory of the given batch."""
        return f"{self.path}/batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        """Check whether the given batch is committed."""
        return files.exists(self.spark, f"{self.folder(batch_id)}/_SUCCESS")

    def numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(self.spark, f"{self.folder('*')}/_SUCCESS")
        return sorted(
            int(re.search(r"(-?\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows."""
        if not self.has(batch_id):
            writer = df.to(self._fields).write.partitionBy(*self.partition_by)
            with files.revealed(self.spark, self.folder(batch_id)) as staging_path:
                writer.options(**_WRITE_OPTIONS).parquet(staging_path)
            if self.keep:
                files.touch(self.spark, f"{self.path}/{_KEEP_MARKER}{self.keep}")
                self._own.record(self.folder(batch_id))
                self._own.keep_newest(self.keep)
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches. Only the seed batch may be missing."""
        return self._scan(
            [
                self.folder(n)
                for n in batch_ids
                if n != SEED_BATCH_ID or self.has(SEED_BATCH_ID)
            ]
        )

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the snapshot immediately preceding ``batch_id``."""
        return self.read([batch_id - 1])

    def read_all(self) -> DataFrame:
        """Read all committed batches."""
        return self.read(self.numbers())

    def read_last(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read(self.numbers()[-1:])

    def read_last_by_partition(self) -> DataFrame:
        """Read the latest committed version of each partition."""
        return self._scan([folders[-1] for folders in self._partition_versions()])

    def current_bytes(self) -> int:
        """Return the total size in bytes of the files that ``read_last_by_partition`` reads."""
        return sum(
            files.size(self.spark, folders[-1])
            for folders in self._partition_versions()
        )

    def superseded(self) -> list[str]:
        """List the directories of old snapshots or partition versions that are no longer read."""
        if self.keep:
            return [self.folder(batch_id) for batch_id in self.numbers()[: -self.keep]]
        return [
            folder for folders in self._partition_versions() for folder in folders[:-1]
        ]

    def _partition_versions(self) -> list[list[str]]:
        """List each partition's directories across committed batches, oldest first."""
        committed_ids = set(self.numbers())
        versions = defaultdict(dict)
        for folder in files.glob_paths(self.spark, f"{self.folder('*')}/*=*"):
            batch_id, partition = re.search(r"(-?\d+)/([^/]+)$", folder).groups()
            if int(batch_id) in committed_ids:
                versions[partition][int(batch_id)] = folder
        return [[folders[n] for n in sorted(folders)] for folders in versions.values()]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self._fields).option("basePath", self.path)
        return reader.parquet(*folders).select(*self._fields.names)


def list_superseded_folders(spark: SparkSession, destination: str) -> list[str]:
    """List directories left by earlier runs under a job's destination that are safe to delete.

    Nothing is deleted here. Cleaning up another run's output is left to the storage owner.
    """

    def find_paths(name_pattern: str) -> list[str]:
        patterns = (
            f"{destination}{'/*' * depth}/{name_pattern}"
            for depth in range(_TABLE_DEPTH + 1)
        )
        return [
            path for pattern in patterns for path in files.glob_paths(spark, pattern)
        ]

    retention_by_path = {
        path.rsplit("/", 2)[0]: None for path in find_paths("batch=*/*=*")
    }
    for marker in find_paths(f"{_KEEP_MARKER}*"):
        path, _, count = marker.rpartition(f"/{_KEEP_MARKER}")
        retention_by_path[path] = max(int(count), retention_by_path.get(path) or 0)
    tables = [
        BatchPartitionedTable(spark, path, "batch int", keep=keep)
        for path, keep in retention_by_path.items()
    ]
    return sorted(
        [
            *find_paths(".*.replaced"),
            *(folder for table in tables for folder in table.superseded()),
        ]
    )
