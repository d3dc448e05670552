"""Tasks that fail midway are retried, and partial output from the failed attempt must not affect the result."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from mudcast.operators.ranking import number_rows
from mudcast.sources.downloads import DownloadFolder
from mudcast.sources.named_files import write_named_files
from mudcast.sources.store import Store
from tests.helpers import to_multiset, collect_column


@pytest.fixture
def flaky_ids(spark, tmp_path):
    """Yield a DataFrame of ids 0 to 399 whose tasks fail on their first attempt after emitting some rows."""

    def fail_first_attempt(batches):
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch.slice(0, 10)
                Path(tmp_path, "failed").touch()
                raise RuntimeError("lost for the test")
            yield batch

    yield spark.range(400, numPartitions=4).mapInArrow(fail_first_attempt, "id bigint")
    assert Path(tmp_path, "failed").exists()


def test_each_row_is_written_exactly_once(spark, flaky_ids, out_dir):
    assert collect_column(
        Store(spark, out_dir).csv("ids").replace(flaky_ids).read(), "id"
    ) == list(range(400))


def test_each_download_is_landed_exactly_once(spark, flaky_ids, out_dir):
    folder = DownloadFolder(spark, out_dir).replace(
        flaky_ids.selectExpr("id AS file_id", "'n\\n' || id AS body")
    )
    assert to_multiset(folder.read().select("file_id", "line")) == Counter(
        (i, str(i)) for i in range(400)
    )


def test_task_failure_mid_file_leaves_no_visible_partial_output(
    spark, tmp_path, monkeypatch
):
    original_map_in_arrow = DataFrame.mapInArrow

    def fail_once_after_first_batch(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index and not TaskContext.get().attemptNumber():
                raise RuntimeError("lost for the test")
            yield batch

    def flaky_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(fail_once_after_first_batch(batches)), schema
        )

    monkeypatch.setattr(DataFrame, "mapInArrow", flaky_map_in_arrow)
    write_named_files(
        spark.range(30_000).selectExpr("id", "'a' AS name", "id || ',' AS text"),
        str(tmp_path),
        ["id"],
    )
    assert Path(tmp_path, "a").read_text() == "".join(f"{i}," for i in range(30_000))
    assert (
        len(list(tmp_path.iterdir())) == 2
        and len(spark.read.text(str(tmp_path)).inputFiles()) == 1
    )


@pytest.mark.usefixtures("many_partitions")
def test_row_numbers_have_no_gaps(flaky_ids):
    assert collect_column(
        number_rows(flaky_ids, ["id"], "place"), "place", "id"
    ) == list(range(1, 401))
