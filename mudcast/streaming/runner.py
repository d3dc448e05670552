"""Run a job's streaming queries against a store."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mudcast.sources.store import Store
from mudcast.sources.tables import MergedTable


class StreamJob:
    """Context manager that runs streaming queries concurrently and waits on exit until all available input is processed.

    Tables and checkpoints share the job's directory because neither is usable without the other.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None, name: str):
        self.store = Store(spark, Store(spark, out_dir).path(f"streams/{name}"))
        self._queries: list[StreamingQuery] = []

    def __enter__(self) -> "StreamJob":
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        try:
            for query in self._queries if error is None else ():
                query.awaitTermination()
        finally:
            for query in self._queries:
                query.stop()

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], object],
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and its label. A restart may replay the last batch with the same label."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_handler(batch_df, f"batch-{batch_id}")

        writer = stream.writeStream.foreachBatch(process_batch).trigger(
            availableNow=True
        )
        self._queries.append(
            writer.option(
                "checkpointLocation", self.store.path(f"checkpoints/{name}")
            ).start()
        )

    def quarantine(self, name: str, rejected_stream: DataFrame) -> None:
        """Append each batch of ``rejected_stream`` to a quarantine table exactly once."""
        self.for_each_batch(
            f"quarantine_{name}", rejected_stream, self.store.quarantine(name).append
        )

    def upsert(
        self,
        name: str,
        stream: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        after_upsert: Callable[[MergedTable, str], object] | None = None,
    ) -> MergedTable:
        """Upsert each micro-batch into a table, then call ``after_upsert``, if given, with the table and batch label."""
        table = self.store.merged(name, stream.schema, partition_expr)

        def upsert_batch(batch_df: DataFrame, batch_label: str) -> None:
            table.upsert(batch_df, merge_fn, batch_label)
            if after_upsert:
                after_upsert(table, batch_label)

        self.for_each_batch(name, stream, upsert_batch)
        return table
