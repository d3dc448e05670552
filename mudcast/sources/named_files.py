"""Write files with exact names and bytes. Spark's built-in writers produce numbered, line-delimited part files."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mudcast.runtime import repartition_for_compute
from mudcast.sources import files

BUFFER_BYTES = 1 << 16


def _foreach_partition_with_fs(
    df: DataFrame,
    folder: str,
    action: Callable[[FileSystem, str, Iterator[tuple]], None],
) -> None:
    """Call ``action`` on each partition with the PyArrow file system and path of ``folder``, and the rows."""
    uri = files.to_uri(df.sparkSession, folder)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        action(
            *files.resolve_arrow_path(uri),
            (row for batch in batches for row in zip(*batch.to_pydict().values())),
        )
        return iter(())

    df.mapInArrow(process_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def write_named_files(
    fragments_df: DataFrame, folder: str, order: Sequence[str] = ()
) -> None:
    """Write one file per ``name`` to a new ``folder``, concatenating its ``text`` fragments sorted by ``order``.

    The sort can spill to disk and tasks stream the fragments to the files, so a file need not fit in memory. Each file
    is written under a hidden temporary name and renamed once complete, so readers never see a partial file.
    """

    def write_partition(fs: FileSystem, root: str, rows: Iterator[tuple]) -> None:
        for name, fragments in groupby(rows, itemgetter(0)):
            parent = f"{root}/{name}".rpartition("/")[0]
            fs.create_dir(parent)
            with fs.open_output_stream(
                temp_path := f"{parent}/.{uuid.uuid4().hex}", None, BUFFER_BYTES
            ) as stream:
                for _, text in fragments:
                    stream.write(text)
            fs.move(temp_path, f"{root}/{name}")

    sorted_df = repartition_for_compute(fragments_df, "name").sortWithinPartitions(
        "name", *order
    )
    _foreach_partition_with_fs(
        sorted_df.select("name", col("text").cast("binary")), folder, write_partition
    )


def rename_files(
    spark: SparkSession, folder: str, new_names: Mapping[str, str]
) -> None:
    """Rename files written by this run. Runs on the executors because each rename is a copy on an object store."""

    def rename_partition(
        fs: FileSystem, root: str, name_pairs: Iterator[tuple]
    ) -> None:
        for old_name, new_name in name_pairs:
            if fs.get_file_info(f"{root}/{old_name}").is_file:
                fs.move(f"{root}/{old_name}", f"{root}/{new_name}")

    if new_names:
        name_pairs = pa.table({"old": list(new_names), "new": list(new_names.values())})
        _foreach_partition_with_fs(
            spark.createDataFrame(name_pairs), folder, rename_partition
        )
