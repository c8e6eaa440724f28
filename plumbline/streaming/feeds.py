"""Read landing directories as streams, and backfill streaming checks from existing tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbline.folders import Folder, TemporaryFolder
from plumbline.scratch import new_scratch_path
from plumbline.sources.findings_csv import CSV_OPTIONS
from plumbline.streaming.runner import SHUFFLE_PARTITIONS, Monitor, StreamRunner

_BYTES_PER_STATE_PARTITION = 16 * 2**20


@dataclass(frozen=True)
class FileFormat:
    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")
CSV = FileFormat("csv", CSV_OPTIONS)


def read_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: FileFormat = PARQUET,
    max_bytes_per_trigger: int = 64 * 2**30,
) -> DataFrame:
    """Stream files from ``path`` recursively, splitting any backlog into bounded micro-batches."""
    reader = (
        spark.readStream.format(file_format.name)
        .schema(schema)
        .options(**file_format.options)
    )
    return reader.load(
        path, recursiveFileLookup=True, maxBytesPerTrigger=max_bytes_per_trigger
    )


def replay(
    tables: Sequence[DataFrame],
    start_monitor: Callable[..., Monitor],
    deliveries: int = 3,
    file_format: FileFormat = PARQUET,
) -> DataFrame:
    """Replay stored tables through a streaming check and return its final result.

    Rows are split randomly into ``deliveries`` batches, so they arrive out of order. After each
    batch lands, ``start_monitor`` is called with one stream per table and a ``StreamRunner``. The
    check processes the new files and stops, and the next call resumes from its checkpoint, like a
    scheduled job. The input copies are deleted at the end, and the results on application exit.
    """
    spark = tables[0].sparkSession
    input_dir, output_dir = (
        TemporaryFolder(spark, new_scratch_path(spark, n)) for n in ("feeds", "replay")
    )
    feeds = {f"{input_dir.path}/feed_{index}": df for index, df in enumerate(tables)}
    for feed, df in feeds.items():
        batched_df = df.withColumn("delivery", F.floor(F.rand(seed=0) * deliveries))
        writer = batched_df.write.format(file_format.name).options(
            **file_format.options
        )
        writer.partitionBy("delivery").save(f"{feed}/waiting")
        Folder(spark, f"{feed}/landed").create()

    runner = StreamRunner(
        output_dir.path, state_partitions=_estimate_state_partitions(input_dir)
    )
    for delivery in range(deliveries):
        for feed in feeds:
            for partition in Folder(spark, f"{feed}/waiting").find(
                f"delivery={delivery}"
            ):
                Folder(spark, f"{feed}/waiting/{partition}").move_to(
                    f"{feed}/landed/{delivery}"
                )
        streams = [
            read_feed(spark, f"{feed}/landed", df.schema, file_format)
            for feed, df in feeds.items()
        ]
        monitor = start_monitor(*streams, runner)
        monitor.wait()
    input_dir.remove()
    return monitor.read()


def _estimate_state_partitions(input_dir: Folder) -> int:
    """Estimate the state partition count from input size, capped at the shuffle partition count.

    Every micro-batch writes files for each state partition, so a small replay uses one per core.
    """
    partitions_by_size = input_dir.size_in_bytes() // _BYTES_PER_STATE_PARTITION
    num_cores = input_dir.spark.sparkContext.defaultParallelism
    return min(
        max(partitions_by_size, num_cores),
        int(input_dir.spark.conf.get(SHUFFLE_PARTITIONS)),
    )
