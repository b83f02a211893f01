"""Backfill a streaming job's tables by replaying historical data before it goes live."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter

from claimstar.defaults import SEED
from claimstar.runtime.execution import run_in_parallel
from claimstar.runtime.files import HadoopFolder
from claimstar.runtime.scratch import new_scratch_path
from claimstar.schemas.table import Table
from claimstar.sources.source import Source
from claimstar.streaming.sink import read_parquet_stream


def backfill(
    source: Source,
    tables: Sequence[Table],
    job: Callable[..., DataStreamWriter],
    num_chunks: int = 3,
    seed: int = SEED,
) -> None:
    """Run ``job``, which takes one stream per table, over every row of ``tables``.

    Rows are randomly split into ``num_chunks`` chunks, each of which may span multiple files. The job
    processes one chunk, stops, and resumes from its checkpoint for the next.
    """
    spark = source.spark
    root = new_scratch_path(spark, "backfill")
    scratch_folder = HadoopFolder(spark, root)

    def write_chunks(table: Table) -> None:
        chunked = source.read(table).withColumn(
            "instalment", floor(rand(seed) * num_chunks)
        )
        chunked.write.partitionBy("instalment").parquet(f"{root}/waiting/{table.name}")
        scratch_folder.make_folder(f"inbox/{table.name}")

    run_in_parallel(spark, [partial(write_chunks, table) for table in tables])
    writer = job(
        *(
            read_parquet_stream(spark, table, f"{root}/inbox/{table.name}")
            for table in tables
        )
    )
    for chunk_index in range(num_chunks):
        for table in tables:
            for name in scratch_folder.names(
                f"waiting/{table.name}/instalment={chunk_index}"
            ):
                scratch_folder.rename(
                    f"waiting/{table.name}/{name}", f"inbox/{table.name}/{chunk_index}"
                )
        writer.trigger(availableNow=True).start().awaitTermination()
