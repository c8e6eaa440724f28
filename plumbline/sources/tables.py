"""Parquet tables with atomic writes.

Overwriting Parquet in place deletes before it writes, so a reader can see partial data and an
interrupted job can lose the table. Here every write goes to a new numbered version directory, which
is committed only once Spark has written its ``_SUCCESS`` marker::

    findings/00000001-9f3c2a1b-full/     full snapshot
    findings/00000002-07d4e6c5-part/     incremental changes

Nothing is deleted; ``superseded`` lists the directories that a retention job may remove. Concurrent
writers never share a directory, but if both write the same rows, either may win.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.folders import Folder
from plumbline.frames import create_empty_df, select_columns
from plumbline.functions.values import null_to_false, quoted

_FULL, _PART = "full", "part"
_WRITE_DIR_GLOB = "[0-9]" * 8 + "-*"


class _BaseTable:
    COMPACT_AFTER = 32

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._folder = Folder(spark, self.path)

    def exists(self) -> bool:
        return bool(self._live_writes())

    def superseded(self) -> list[str]:
        """Return directories older than the last full write, which no new reader will open."""
        oldest_live = min(self._live_writes(), default="")
        return [
            f"{self.path}/{d}"
            for d in self._folder.find(_WRITE_DIR_GLOB)
            if d < oldest_live
        ]

    def _live_writes(self) -> list[str]:
        """Return the committed writes from the last full write onward, oldest first."""
        committed = [
            marker.split("/")[0]
            for marker in self._folder.find(f"{_WRITE_DIR_GLOB}/_SUCCESS")
        ]
        last_full = max(
            (write_dir for write_dir in committed if write_dir.endswith(_FULL)),
            default="",
        )
        return [write_dir for write_dir in committed if write_dir >= last_full]

    def _next_number(self) -> int:
        return (
            int(max(self._folder.find(_WRITE_DIR_GLOB), default="0").split("-")[0]) + 1
        )

    def _write(
        self,
        rows: DataFrame,
        write_type: str,
        partition_by: Sequence[str] = (),
        empty_folders: Iterable[str] = (),
    ) -> str:
        write_dir = f"{self._next_number():08d}-{uuid.uuid4().hex[:8]}-{write_type}"
        for folder in empty_folders:
            Folder(self.spark, f"{self.path}/{write_dir}/{folder}").create()
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").partitionBy(*partition_by).parquet(
            f"{self.path}/{write_dir}"
        )
        return write_dir

    def _is_fragmented(self) -> bool:
        return len(self._live_writes()) > self.COMPACT_AFTER

    def _query(self, folders: Sequence[str]) -> str:
        """Build a SQL query over ``folders`` with the table's columns and types."""
        folder_glob = "{" + ",".join(folders) + "}"
        has_files = bool(folders) and bool(self._folder.find(f"{folder_glob}/[^_.]*"))
        columns = []
        for field in self.schema:
            name = quoted(field.name)
            data_type = field.dataType.simpleString()
            columns.append(
                name if has_files else f"CAST(NULL AS {data_type}) AS {name}"
            )
        source = (
            f"FROM parquet.{quoted(self._folder.glob(folder_glob))}"
            if has_files
            else "WHERE false"
        )
        return f"SELECT {', '.join(columns)} {source}"

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _own_columns(self, rows: DataFrame) -> DataFrame:
        return select_columns(rows, self.schema.names)


class SnapshotTable(_BaseTable):
    """A table that is fully replaced on every write."""

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        self._write(self._own_columns(rows), _FULL, partition_by)

    def read(self) -> DataFrame:
        return self._own_columns(self._scan(self._live_writes(), self.schema))

    def as_sql(self) -> str:
        """Return a session-independent SQL query for the current snapshot."""
        return self._query(self._live_writes())

    def current_folder(self) -> str:
        """Return the path of the current snapshot, readable as plain Parquet."""
        if not (write_dirs := self._live_writes()):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return f"{self.path}/{write_dirs[0]}"


class PartitionedTable(_BaseTable):
    """A table whose partitions are overwritten individually, making writes idempotent."""

    _LABEL = "partition_label"

    def replace_partitions(
        self, rows: DataFrame, label: Column, emptied: Iterable[str] = ()
    ) -> list[str]:
        """Overwrite the partitions in ``rows`` or listed in ``emptied``, and return their labels.

        Labels must be valid directory names.
        """
        labelled_df = rows.select(
            *map(quoted, self.schema.names), label.alias(self._LABEL)
        )
        write_dir = self._write(
            labelled_df, _PART, [self._LABEL], (f"{self._LABEL}={e}" for e in emptied)
        )
        return [
            path.split("=", 1)[1]
            for path in self._folder.find(f"{write_dir}/{self._LABEL}=*")
        ]

    def compact(self, label: str, wanted: Callable[[str], bool]) -> None:
        """Compact the partitions matching ``wanted`` into one partition and drop the rest.

        Does nothing until the table has more than ``COMPACT_AFTER`` live writes.
        """
        if self._is_fragmented():
            compacted_df = self.read(wanted).withColumn(self._LABEL, F.lit(label))
            self._write(compacted_df, _FULL, [self._LABEL])

    def labels(self) -> list[str]:
        return list(self._partitions())

    def read(self, wanted: Callable[[str], bool] = lambda label: True) -> DataFrame:
        """Read the partitions whose label matches ``wanted``, or all partitions by default."""
        return self._scan(self._folders_of(wanted), self.schema)

    def as_sql(self, wanted: Callable[[str], bool] = lambda label: True) -> str:
        """Return a session-independent SQL query for the matching partitions' current snapshot."""
        return self._query(self._folders_of(wanted))

    def superseded(self) -> list[str]:
        """Return the directories made obsolete by compaction or partition overwrites."""
        current = set(self._partitions().values())
        replaced = (folder for folder in self._live_folders() if folder not in current)
        return [
            *super().superseded(),
            *(f"{self.path}/{folder}" for folder in replaced),
        ]

    def _folders_of(self, wanted: Callable[[str], bool]) -> list[str]:
        return [folder for label, folder in self._partitions().items() if wanted(label)]

    def _partitions(self) -> dict[str, str]:
        """Map each partition label to its most recently committed directory."""
        return {folder.split("=", 1)[1]: folder for folder in self._live_folders()}

    def _live_folders(self) -> list[str]:
        write_dirs = self._live_writes()
        return (
            self._folder.find(f"{{{','.join(write_dirs)}}}/{self._LABEL}=*")
            if write_dirs
            else []
        )


class KeyedTable(_BaseTable):
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads return the latest row per key. The table is compacted every ``COMPACT_AFTER`` writes.
    """

    _WRITE, _WITHDRAWN = "write_number", "is_withdrawn"

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str]
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def replace(self, rows: DataFrame) -> None:
        self._write(self._marked(rows, F.lit(False)), _FULL)

    def upsert(self, rows: DataFrame, withdraw: Column | None = None) -> None:
        """Upsert rows, one per key. Where ``withdraw`` is true, the key is deleted instead."""
        self._write(
            self._marked(rows, F.lit(False) if withdraw is None else withdraw), _PART
        )
        if self._is_fragmented():
            self.replace(self.read())

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Read the latest row per key, applying ``prefilter`` before the deduplication shuffle.

        The filter must keep either all stored versions of a key or none of them.
        """
        write_dirs = self._live_writes()
        storage_schema = StructType(list(self.schema)).add(self._WRITE, "long")
        df = prefilter(
            self._scan(write_dirs, storage_schema.add(self._WITHDRAWN, "boolean"))
        )
        if len(write_dirs) > 1:
            latest_first = Window.partitionBy(*map(quoted, self.key)).orderBy(
                F.desc(self._WRITE)
            )
            df = df.withColumn("write_age", F.row_number().over(latest_first))
            df = df.filter(F.col("write_age") == 1)
        return self._own_columns(df.filter(~F.col(self._WITHDRAWN)))

    def _marked(self, rows: DataFrame, is_deleted: Column) -> DataFrame:
        return rows.select(
            *map(quoted, self.schema.names),
            F.lit(self._next_number()).cast("long").alias(self._WRITE),
            null_to_false(is_deleted).alias(self._WITHDRAWN),
        )
