"""A streaming Parquet source and a transactional sink that applies each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from claimstar.schemas.table import Table
from claimstar.sources.store import TableStore, Transaction


def read_parquet_stream(
    spark: SparkSession,
    table: Table,
    input_dir: str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``input_dir``, with the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option("recursiveFileLookup", "true")
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(input_dir)


def transactional_sink(
    stream: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], object],
) -> DataStreamWriter:
    """Return a writer that runs ``apply_batch`` in one transaction per micro-batch.

    The batch ID is committed atomically with the batch's writes. Spark replays a batch if it
    stopped before checkpointing its completion, and the stored ID makes that replay idempotent.
    The checkpoint is kept inside the store, because the two are only valid together. The caller
    sets a trigger and starts the writer.
    """
    progress_key = f"stream:{name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with store.transaction() as tx:
            last_committed_id = tx.progress.get(progress_key, -1)
            if batch_id < last_committed_id:
                raise RuntimeError(
                    f"the checkpoint of {name} is at batch {batch_id}, its tables at {last_committed_id}"
                )
            if batch_id > last_committed_id:
                apply_batch(tx, batch)
                tx.progress[progress_key] = batch_id

    return stream.writeStream.foreachBatch(commit_batch).option(
        "checkpointLocation", f"{store.root}/_streams/{name}"
    )
