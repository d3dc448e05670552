"""Chunked checkpointing for expensive work, so an interrupted job loses little progress."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit

from mudcast.operators.ranking import number_rows
from mudcast.runtime import new_output_path
from mudcast.sources import files
from mudcast.sources.tables import Table, format_load_folder, load_number


class CheckpointTable(Table):
    """Results of completed work units. To resume, anti-join the units against this table and process the rest."""

    def work_off(
        self,
        units_df: DataFrame,
        order_by: Sequence[str],
        process_chunk: Callable[[DataFrame], DataFrame],
        chunk_size: int | None,
        label: str,
        chunks_at_once: int = 1,
    ) -> None:
        """Process ``units_df`` in chunks, appending each result as a load, then commit an empty load with ``label``.

        Units get a 1-based ``unit_no`` in ``order_by`` order and are staged once, partitioned by chunk, so each chunk
        reads only its own rows. After a failure no new chunks start, and only in-flight chunks can be lost. If
        ``chunk_size`` is None, all units form a single chunk.
        """
        if chunks_at_once < 1 or (chunk_size is not None and chunk_size < 1):
            raise ValueError(
                "Chunks must hold at least one unit, and run at least one at a time."
            )
        spark = self.spark
        staging_dir = new_output_path(self.spark)
        stop_event = Event()
        numbered_df = number_rows(units_df, order_by, "unit_no")
        chunk_no = floor((col("unit_no") - 1) / chunk_size) if chunk_size else lit(0)
        numbered_df.withColumn("chunk", chunk_no).write.partitionBy("chunk").parquet(
            staging_dir
        )
        files.remove_temp_dir_at_exit(spark, staging_dir)
        first_load = load_number(self._next_folder())

        def commit(index: int) -> None:
            if stop_event.is_set():
                return
            try:
                chunk_df = spark.read.schema(numbered_df.schema).parquet(
                    files.literal(f"{staging_dir}/chunk={index}")
                )
                folder = format_load_folder(first_load + index)
                self._write(process_chunk(chunk_df), f"{self.path}/{folder}")
                self._mark(folder, None, "appended")
            except BaseException:
                stop_event.set()
                raise

        with ThreadPoolExecutor(chunks_at_once) as pool:
            list(
                pool.map(
                    inheritable_thread_target(spark)(commit),
                    range(len(files.find(spark, staging_dir, "chunk=*"))),
                )
            )
        self._mark(self._next_folder(), label, "appended")
