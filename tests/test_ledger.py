"""Test that an interrupted search resumes from its checkpoint and matches an uninterrupted run."""

import numpy as np
import pytest
from mudcast.runtime import setting
from mudcast.sources.ledger import CheckpointTable
from mudcast.sources.store import Store
from tests.helpers import collect_column, day


@pytest.fixture
def rows(spark):
    values = np.random.default_rng(5).random((4, 80, 4)).round(2).tolist()
    records = [
        (day(i), trail, int(features[0] < features[3]), *features)
        for trail, daily_features in zip("ABCD", values)
        for i, features in enumerate(daily_features)
    ]
    return spark.createDataFrame(records, Store(spark).training.schema)


def test_concurrent_chunks_are_committed_exactly_once(spark, out_dir):
    checkpoint = CheckpointTable(spark, out_dir, "id bigint")
    tasks_df = spark.range(40)

    def process_with_failure(chunk_df):
        return chunk_df.selectExpr(
            "if(id = 12, raise_error('stopped for the test'), id) AS id"
        )

    with pytest.raises(Exception, match="stopped"):
        checkpoint.work_off(
            tasks_df, ["id"], process_with_failure, 10, "done", chunks_at_once=2
        )
    committed_ids = set(collect_column(checkpoint.read(), "id"))
    assert (
        committed_ids >= set(range(10))
        and committed_ids.isdisjoint(range(10, 20))
        and not checkpoint.has("done")
    )
    checkpoint.work_off(
        tasks_df.join(checkpoint.read(), "id", "left_anti"),
        ["id"],
        lambda chunk_df: chunk_df,
        7,
        "done",
        2,
    )
    assert collect_column(checkpoint.read(), "id") == list(
        range(40)
    ) and checkpoint.has("done")
