"""Test helpers for building input tables, collecting results and injecting failures."""

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from mudcast.schemas import SCHEMAS
from mudcast.sources import files

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NODE_FIELDS = (
    "tree",
    "node",
    "feature",
    "threshold",
    "yes_node",
    "no_node",
    "leaf",
    "gain",
    "cover",
)
NODE_ARROW_TYPE = pa.struct(
    [
        (
            name,
            (
                pa.float64()
                if name in ("threshold", "leaf", "gain", "cover")
                else pa.int32()
            ),
        )
        for name in _NODE_FIELDS
    ]
)


def day(number: int) -> date:
    """Return the date of day ``number`` in 2023, where 1 is January 1."""
    return date(2023, 1, 1) + timedelta(days=number - 1)


def make_input_table(name: str, records: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``records`` using the schema of the named input."""
    if name == "trail_models":
        model_fields = {
            "features": pa.list_(pa.string()),
            "base_margin": pa.float64(),
            "nodes": pa.list_(NODE_ARROW_TYPE),
        }
        schema = pa.schema({"trail": pa.string(), **model_fields})
    else:
        schema = pa.schema(
            (column, _ARROW_TYPES[type_name])
            for column, type_name in map(str.split, SCHEMAS[name].split(","))
        )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record, strict=True)) for record in records], schema
    )


def append_input_files(
    data_dir: Path | str, **tables: pa.Table | Iterable[Sequence]
) -> str:
    """Append one Parquet file to each named input table in ``data_dir``."""
    for name, data in tables.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = data if isinstance(data, pa.Table) else make_input_table(name, data)
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_split_node(
    tree, node, feature, threshold, yes_node, no_node, gain, cover
) -> dict:
    return dict(
        zip(
            _NODE_FIELDS,
            (tree, node, feature, threshold, yes_node, no_node, None, gain, cover),
        )
    )


def make_leaf_node(tree, node, leaf, cover) -> dict:
    return {"tree": tree, "node": node, "leaf": leaf, "cover": cover}


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def collect_column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [row[name] for row in df.orderBy(*order_by or [name]).collect()]


def pairwise_auc(target: np.ndarray, score: np.ndarray) -> float:
    """Compute the AUC by comparing every positive with every negative. Return NaN if only one class is present."""
    score_diffs = np.subtract.outer(
        np.asarray(score)[target == 1], np.asarray(score)[target == 0]
    )
    return (np.sign(score_diffs).mean() + 1) / 2 if score_diffs.size else np.nan


def mean_log_loss(target: np.ndarray, probability: np.ndarray) -> float:
    return -np.log(np.where(target == 1, probability, 1 - probability)).mean()


@contextmanager
def stopped_before_marking(table_name: str) -> Iterator[None]:
    """Inject and expect a failure after the job writes a load of the named table but before it writes the commit marker."""
    original_create = files.create

    def failing_create(spark, path, text=""):
        if f"/{table_name}/load=" in path:
            raise OSError("stopped for the test")
        original_create(spark, path, text)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        monkeypatch.setattr(files, "create", failing_create)
        yield


@contextmanager
def unreadable(directories: Sequence[str]) -> Iterator[None]:
    """Temporarily corrupt the Parquet files in ``directories`` so that reading any of them fails."""
    original_contents = {
        file: file.read_bytes()
        for directory in directories
        for file in Path(directory).glob("*.parquet")
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)
