"""Shared Spark helpers for the corpus operators: document keys, temporary tables and size-bounded Arrow batches."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mudcast.llm.arrays import byte_sizes, slice_by_size
from mudcast.llm.sieve import Sieve
from mudcast.runtime import new_output_path, setting
from mudcast.sources import files

DOC_KEY_COLUMNS = ["doc", "version"]
NULL_ID_SENTINEL = 2**63 - 1
BATCH_BYTES = 1 << 20
ARROW_BATCH_BYTES = 8 << 20

ColumnDict = dict[str, Any]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def to_string_or_empty(value: Column) -> Column:
    """Cast ``value`` to a string, replacing null with the empty string."""
    return coalesce(value.cast("string"), lit(""))


def add_doc_keys(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return non-null ``doc``, ``version`` and ``text`` columns, with the input columns nested in a ``row`` struct.

    ``version`` distinguishes different texts that share an id.
    """
    doc_id = coalesce(col(quoted(id_col)).cast("long"), lit(NULL_ID_SENTINEL))
    text = to_string_or_empty(col(quoted(text_col)))
    return docs.select(
        doc_id.alias("doc"),
        xxhash64(doc_id, text).alias("version"),
        text.alias("text"),
        struct("*").alias("row"),
    )


def join_on_doc_key(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Left-join the keyed documents to ``results``, which must have at most one row per key.

    Document columns are shuffled once each as top-level columns, so Spark can prune the unused ones.
    """
    alias_to_name = {f"input_{index}": name for index, name in enumerate(docs.columns)}
    flat_docs = (
        add_doc_keys(docs, id_col, text_col)
        .select(*DOC_KEY_COLUMNS, "row.*")
        .toDF(*DOC_KEY_COLUMNS, *alias_to_name)
    )
    row = struct(*(col(alias).alias(name) for alias, name in alias_to_name.items()))
    joined = flat_docs.join(results.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left")
    return joined.select(
        *results.columns,
        to_string_or_empty(row[text_col]).alias("text"),
        row.alias("row"),
    )


def might_contain_key(keys: DataFrame) -> Column:
    """Return a predicate for whether a keyed row might be in the materialized ``keys``, allowing false positives.

    Only rows that pass need to be shuffled for a join with ``keys``.
    """
    key_filter = share(keys.sparkSession, Sieve.of(keys.select("version")))

    @arrow_udf("boolean")
    def might_contain(versions: pa.Array) -> pa.Array:
        return pa.array(key_filter.value.holds(versions.to_numpy()))

    return might_contain("version")


def anti_join_on_doc_key(
    docs: DataFrame, excluded_keys: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the rows of ``docs`` whose keys are not in ``excluded_keys``. Nearly all of them skip the shuffle."""
    keyed_docs = add_doc_keys(docs, id_col, text_col)
    keys = materialize(excluded_keys.select(DOC_KEY_COLUMNS))
    might_match = might_contain_key(keys)
    false_positives = keyed_docs.where(might_match).join(
        keys.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left_anti"
    )
    return keyed_docs.where(~might_match).unionByName(false_positives).select("row.*")


def unnest_with_results(rows: DataFrame, /, *names: str, **values: Column) -> DataFrame:
    """Unnest the ``row`` struct and add result columns, replacing any input columns with the same names."""
    result_names = {name.lower() for name in (*names, *values)}
    passthrough_names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    input_cols = [col("row")[name].alias(name) for name in passthrough_names]
    return rows.select(
        *input_cols, *names, *(value.alias(name) for name, value in values.items())
    )


def _write_and_reload(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    with (
        setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ),
        setting(
            spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BATCH_BYTES)
        ),
    ):
        rows.write.option("parquet.block.size", 16 << 20).partitionBy(
            *partition_by
        ).parquet(path, compression="zstd")
    files.remove_temp_dir_at_exit(spark, path)
    return spark.read.schema(rows.schema).parquet(files.literal(path))


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table in the shared directory and read them back.

    The table survives executor loss, gives the optimizer size statistics, and is deleted when the application exits.
    Upstream shuffle files are cleaned up immediately. Arrow batches sent to Python are kept small during the write,
    since Arrow buffers and Python workers use memory outside the executor heap.
    """
    return _write_and_reload(rows, new_output_path(rows.sparkSession), partition_by)


@contextmanager
def scratch(rows: DataFrame, *partition_by: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but for a large table that is deleted at the end of the ``with`` block.

    Materialize any derived DataFrames inside the block.
    """
    path = new_output_path(rows.sparkSession)
    yield _write_and_reload(rows, path, partition_by)
    files.remove_temp_dir(rows.sparkSession, path)


def compute_num_tasks(
    spark: SparkSession, total_units: int, units_per_task: int
) -> int:
    """Return enough tasks to cap each at about ``units_per_task`` units of work, with at least one task per core."""
    return max(
        math.ceil(total_units / units_per_task), spark.sparkContext.defaultParallelism
    )


class _PickledByValue:
    def __init__(self, value: Any):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size together with its classes, so that executors need not import them."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_record_batch(columns: ColumnDict, schema: pa.Schema) -> pa.RecordBatch:
    """Convert a dict of NumPy arrays, Arrow arrays or lists to a record batch with exactly the given schema."""
    typed_values = [(columns[field.name], field.type) for field in schema]
    arrays = [
        value.cast(dtype) if isinstance(value, pa.Array) else pa.array(value, dtype)
        for value, dtype in typed_values
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``BATCH_BYTES`` of text to bound a kernel's working memory."""
    for batch in batches:
        for row_slice in slice_by_size(byte_sizes(batch[column]), BATCH_BYTES):
            yield batch[row_slice]


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: float
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches until they reach at least ``rows`` rows, for kernels that aggregate within a batch."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)


def _release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batch_iterator(
    rows: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnDict]],
    ddl: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's batch iterator. It must yield dicts of columns matching ``ddl``."""
    schema = ddl_to_arrow_schema(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, schema) for columns in partition_fn(batches)
        )
        _release_memory()

    return rows.mapInArrow(process_partition, ddl)


def map_whole_partitions(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], Iterable[ColumnDict]], ddl: str
) -> DataFrame:
    """Apply ``kernel`` to each non-empty partition as a single batch. The caller must bound the partition size."""
    return map_batch_iterator(
        rows,
        lambda batches: chain.from_iterable(
            map(kernel, coalesce_batches(batches, math.inf))
        ),
        ddl,
    )


def map_text_batches(
    rows: DataFrame, kernel: Callable[[pa.RecordBatch], ColumnDict], ddl: str
) -> DataFrame:
    """Apply ``kernel`` to size-bounded batches with a ``text`` column. It may return any number of rows."""
    return map_batch_iterator(
        rows, lambda batches: map(kernel, split_batches(batches)), ddl
    )


def make_text_udf(kernel: Callable[..., ColumnDict], ddl: str) -> Callable[..., Column]:
    """Wrap ``kernel`` in a batched Arrow UDF that maps a text column, and any further arguments, to a struct."""
    schema = ddl_to_arrow_schema(ddl)

    def apply_kernel(*arrays: pa.Array) -> pa.Array:
        row_slices = slice_by_size(byte_sizes(arrays[0]), BATCH_BYTES)
        results = [
            to_record_batch(
                kernel(*(array[row_slice] for array in arrays)), schema
            ).to_struct_array()
            for row_slice in row_slices
        ]
        _release_memory()
        return pa.concat_arrays(results) if results else pa.array([], pa.struct(schema))

    return arrow_udf(apply_kernel, StructType.fromDDL(ddl))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start``/``end`` intervals into each document's sorted, half-open ``spans``."""
    doc_window = Window.partitionBy(DOC_KEY_COLUMNS).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_group_starts = spans.withColumn(
        "opens",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    forward_filled = with_group_starts.select(
        *DOC_KEY_COLUMNS, F.max("opens").over(doc_window).alias("start"), "end"
    )
    merged = forward_filled.groupBy(*DOC_KEY_COLUMNS, "start").agg(
        F.max("end").alias("end")
    )
    return merged.groupBy(DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def array_or_empty(array_col: str) -> Column:
    """Return the array column, replacing null with an empty array."""
    return coalesce(array_col, F.array())


def total_span_length(spans: Column | str) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
