"""Read incoming Parquet files as a stream, and replay historical data through a streaming job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter

from cardrisk.schema import TableSchema
from cardrisk.sources.files import HadoopFileSystem
from cardrisk.sources.scratch import materialize, new_scratch_path


def read_inbox(
    spark: SparkSession,
    inbox_dir: str,
    table: TableSchema,
    max_files: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``inbox_dir`` recursively, oldest first, using the table's schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(inbox_dir)


def split_into_batches(df: DataFrame, order_col: str, batches: int) -> list[DataFrame]:
    """Split rows into roughly equal batches by ascending ``order_col``. Ties share a batch."""
    batched_df = materialize(
        _with_batch_number(df, order_col, batches).sortWithinPartitions("batch")
    )
    return [batched_df.filter(col("batch") == n).drop("batch") for n in range(batches)]


def replay(
    df: DataFrame,
    table: TableSchema,
    order_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    batches: int = 3,
) -> None:
    """Replay rows through a streaming job in roughly equal batches by ascending ``order_col``.

    Intended for backfills and test runs. The job stops after each batch and restarts from its
    checkpoint, like a scheduled job. Rows with the same ``order_col`` value share a batch.
    """
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/waiting"
    inbox_dir = f"{replay_dir}/inbox"
    _with_batch_number(df, order_col, batches).write.partitionBy("batch").parquet(
        staging_dir
    )

    fs = HadoopFileSystem(spark, replay_dir)
    for partition in (f"batch={n}" for n in range(batches)):
        if fs.exists(f"{staging_dir}/{partition}"):
            fs.move(f"{staging_dir}/{partition}", f"{inbox_dir}/{partition}")
            writer = build_writer(read_inbox(spark, inbox_dir, table))
            writer.trigger(availableNow=True).start().awaitTermination()


def _with_batch_number(df: DataFrame, order_col: str, batches: int) -> DataFrame:
    quantiles = [n / batches for n in range(batches)]
    boundaries = df.agg(
        percentile_approx(order_col, quantiles, accuracy=20 * batches)
    ).scalar()
    boundary_flags = (
        (col(order_col) >= col("cuts")[n]).cast("int") for n in range(1, batches)
    )
    return (
        df.withColumn("cuts", boundaries)
        .withColumn("batch", sum(boundary_flags, lit(0)))
        .drop("cuts")
    )
