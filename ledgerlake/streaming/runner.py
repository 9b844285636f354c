"""Stream sources, idempotent per-batch sinks and the run loop shared by the streaming jobs.

Sources are folders (or single files) of Parquet read with the declared
table schema; new files are picked up as they land. Sinks write every
micro-batch into its own ``batch_id=<n>`` sub-folder with ``overwrite``, so a
batch replayed after a failure replaces its own output and nothing is
written twice. Progress, offsets and aggregation state live in the query's
checkpoint folder, so a stopped query resumes where it left off.

Update tables hold, for every key, the row written by each batch that
changed it; ``read_latest`` returns each key's row from its highest batch. Every
``BATCHES_PER_SNAPSHOT`` batches the stream writes a snapshot with one row per key. A commit record
switches readers to it at once, and they read no batch from before it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.relational import latest_per_key
from ledgerlake.sources.commits import commit, committed, read_if_present
from ledgerlake.sources.tables import SCHEMAS

# Micro-batches of an update table between two snapshots.
BATCHES_PER_SNAPSHOT = 100

STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Merge session windows inside each partition before the shuffle, so a load
# logging many events in one batch ships its merged sessions, not every event.
LOCAL_SESSION_MERGE_KEY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def file_pattern(path: str) -> str:
    """A glob that matches exactly ``path``, whether it names a folder or one file.

    The file stream source lists the leaf files under whatever the pattern
    matches; a plain single-file path is rejected by its partition discovery.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


# Files per micro-batch unless the caller says otherwise: a catch-up run over
# a large landing folder becomes a series of bounded batches, not one huge one.
FILES_PER_BATCH = 500


def read_stream(spark: SparkSession, path: str, table: str, max_files: int = FILES_PER_BATCH,
                with_source_file: bool = False) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``table`` at ``path``.

    The declared schema is imposed on read. ``max_files`` bounds the files
    per micro-batch (rate control); ``with_source_file`` adds the file each
    row came from as ``_source_file``.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
    df = reader.parquet(file_pattern(path))
    if with_source_file:
        df = df.withColumn("_source_file", F.col("_metadata.file_path"))
    return df


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch into its own folder; a replay overwrites it."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows written by the batches of a sink, with their ``batch_id``."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(path)


def era_folder(path: str, era: int) -> str:
    return f"{path.rstrip('/')}/era={era}"


def newest_snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """The era that the newest complete snapshot opens, and its folder; era 0 has none."""
    newest = committed(spark, path).select(F.col("part").cast("int").alias("era"), "folder").orderBy(F.desc("era")).first()
    return tuple(newest) if newest else (0, None)


def read_latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the highest batch that wrote it: the newest snapshot and the batches after it."""
    era, snapshot = newest_snapshot(spark, path)
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    rows = read_if_present(spark, era_folder(path, era), full)
    if snapshot:
        rows = rows.unionByName(spark.read.schema(schema).parquet(snapshot).withColumn("batch_id", F.lit(-1).cast("long")))
    return latest_per_key(rows, keys, [F.col("batch_id").desc()]).drop("batch_id")


def write_update(df: DataFrame, path: str, batch_id: int, schema: T.StructType, keys: Sequence[str]) -> None:
    """Write one micro-batch of an update table, after a snapshot of all before it where an era begins."""
    spark, era = df.sparkSession, batch_id // BATCHES_PER_SNAPSHOT
    if era > newest_snapshot(spark, path)[0]:
        folder = f"{path.rstrip('/')}/snapshots/{uuid.uuid4().hex}"
        read_latest(spark, path, schema, keys).write.mode("errorifexists").parquet(folder)
        commit(spark, path, str(era), folder)
    write_batch(df, era_folder(path, era), batch_id)


def init_sink(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty sink so that readers work before the first batch lands."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(batch_folder(path, -1))


def start(df: DataFrame, name: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
          output_mode: str = "update", available_now: bool = True,
          interval: str = "1 minute") -> StreamingQuery:
    """Start a query that hands each micro-batch to ``on_batch``.

    ``available_now`` processes everything present and stops (a scheduled
    catch-up run); otherwise the query runs continuously every ``interval``.
    Aggregation state is kept in RocksDB, which spills to local disk and
    uploads to the checkpoint, so it is not bounded by executor memory, and
    session windows are merged within each partition before the shuffle.
    """
    spark = df.sparkSession
    if spark.conf.get(STATE_PROVIDER_KEY, "").endswith("HDFSBackedStateStoreProvider") or \
            not spark.conf.get(STATE_PROVIDER_KEY, ""):
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)
    spark.conf.set(LOCAL_SESSION_MERGE_KEY, "true")
    writer = (
        df.writeStream.queryName(name)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(on_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name} failed: {error}")
