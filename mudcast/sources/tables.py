"""Tables with atomic commits, so an interrupted job cannot lose data or expose a partial write.

A table is a directory of numbered *loads*, each written by one Spark job::

    prediction_log/load=000000002/run_date=2023-04-30/part-00000.parquet
    prediction_log/load=000000002/_appended_run-20230430T063000

A load is committed once its marker file exists. Files are never overwritten or deleted, so readers
are isolated from in-progress writes; ``Table.superseded`` lists what a retention policy may remove.
Each table supports only one writer at a time.
"""

import json
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Any, NamedTuple
from urllib.parse import quote, unquote

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, pmod
from pyspark.sql.types import StructType

from mudcast.runtime import materialise
from mudcast.sources import files
from mudcast.sources.csv_files import read_csv, write_csv

Schema = str | StructType

TRAIL_BUCKETS = 16

_EXPIRY_PREFIX = "expired-before-"


class Load(NamedTuple):
    """A committed load: its folder relative to the table, its label, and whether it supersedes earlier loads."""

    folder: str
    label: str
    replaces: bool


def format_load_folder(number: int) -> str:
    """Return the folder name for a load number, zero-padded so that names sort in numeric order."""
    return f"load={number:09d}"


def load_number(folder: str) -> int:
    """Parse the load number from a folder name."""
    return int(folder.removeprefix("load="))


class Table:
    """Parquet table in which each load either appends to or replaces the earlier loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by

    @property
    def fields(self) -> StructType:
        """The declared schema as a ``StructType``."""
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    def loads(self) -> list[Load]:
        """Return all committed loads, oldest first."""
        return self._finished("load=*")

    def newest(self) -> str:
        """Return the folder of the latest committed load, or an empty string if there is none."""
        return max((load.folder for load in self.loads()), default="")

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self.loads())

    def has(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return any(load.label == label for load in self.loads())

    def folders(self) -> list[str]:
        """Return the folders that hold the table's current rows, oldest first."""
        loads = self.loads()
        start = max(
            (index for index, load in enumerate(loads) if load.replaces), default=0
        )
        return [f"{self.path}/{load.folder}" for load in loads[start:]]

    def superseded(self) -> list[str]:
        """Return the replaced or uncommitted loads older than the latest active load. New readers do not need them."""
        active = {
            folder.removeprefix(f"{self.path}/").split("/")[0]
            for folder in self.folders()
        }
        inactive = (
            name
            for name in files.find(self.spark, self.path, "load=*")
            if name not in active
        )
        return [
            f"{self.path}/{name}" for name in inactive if active and name < max(active)
        ]

    def read(self) -> DataFrame:
        """Read the table's current rows. Before the first load, the result is empty if a schema is declared."""
        return self._read(self.folders()).drop("load")

    def require(self) -> DataFrame:
        """Read the table's current rows, raising ``FileNotFoundError`` if no load has been committed."""
        self._fail_if_absent()
        return self.read()

    def read_load(self, label: str) -> DataFrame:
        """Read the rows written by the load with this label."""
        return self._read(
            [
                f"{self.path}/{load.folder}"
                for load in self.loads()
                if load.label == label
            ]
        ).drop("load")

    def read_after(self, folder: str) -> DataFrame:
        """Read the current rows written by loads after the one in ``folder``."""
        return self._read(
            [path for path in self.folders() if path > f"{self.path}/{folder}"]
        ).drop("load")

    def append(self, df: DataFrame, label: str) -> bool:
        """Append ``df`` unless a load with this label is already committed. Return whether it was appended."""
        if self.has(label):
            return False
        self._load(df, label, replaces=False)
        return True

    def replace(self, df: DataFrame, label: str | None = None) -> "Table":
        """Replace the table's contents with ``df``, unless the latest load already has this label.

        Readers see the previous rows until the write is committed.
        """
        if label is None or [load.label for load in self.loads()][-1:] != [label]:
            self._load(df, label, replaces=True)
        return self

    def _finished(self, folder_pattern: str) -> list[Load]:
        markers = files.find(
            self.spark, self.path, folder_pattern + "/_{appended,replaced}_*"
        )
        parsed = (
            (folder, *name.split("_", 2))
            for folder, name in (marker.split("/") for marker in markers)
        )
        return [
            Load(folder, unquote(label), action == "replaced")
            for folder, _, action, label in parsed
        ]

    def _fail_if_absent(self) -> None:
        if not self.exists():
            raise FileNotFoundError(
                f"No table has been stored at {self.path}; run the stage that writes it first."
            )

    def _load(self, df: DataFrame, label: str | None, *, replaces: bool) -> None:
        self._mark(self._write_next(df), label, "replaced" if replaces else "appended")

    def _next_folder(self) -> str:
        """Return the next unused load folder name, accounting for uncommitted attempts."""
        existing_folders = files.find(self.spark, self.path, "load=*")
        return format_load_folder(
            load_number(existing_folders[-1]) + 1 if existing_folders else 1
        )

    def _write_next(self, df: DataFrame) -> str:
        folder = self._next_folder()
        self._write(df, f"{self.path}/{folder}")
        self.schema = self.schema or df.schema
        return folder

    def _marker(self, folder: str, label: str | None, action: str) -> str:
        return f"{self.path}/{folder}/_{action}_{quote(label or '', safe='')}"

    def _mark(
        self, folder: str, label: str | None, action: str, text: str = ""
    ) -> None:
        files.create(self.spark, self._marker(folder, label, action), text)

    def _note_of(self, load: Load) -> Any:
        """Return the JSON metadata in a load's commit marker, or None if the marker is empty."""
        marker_path = self._marker(
            load.folder, load.label, "replaced" if load.replaces else "appended"
        )
        return json.loads(files.read(self.spark, marker_path) or "null")

    def _write(self, df: DataFrame, folder: str) -> None:
        if self.partition_by:
            # Rebalance to avoid small files while still splitting large partitions across tasks.
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(folder)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._no_rows()
        reader = self.spark.read.option("basePath", self.path)
        return (reader.schema(self.schema) if self.schema else reader).parquet(
            *map(files.literal, folders)
        )

    def _no_rows(self) -> DataFrame:
        if not self.schema:
            raise FileNotFoundError(f"No table has been stored at {self.path}.")
        return (
            self.spark.range(0)
            .limit(0)
            .select(*(lit(None).cast(f.dataType).alias(f.name) for f in self.fields))
        )


class CsvTable(Table):
    """Table stored as CSV files with headers, for end users and external tools."""

    def _write(self, df: DataFrame, folder: str) -> None:
        write_csv(df, folder)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        return (
            read_csv(self.spark, list(map(files.literal, folders)), self.schema)
            if folders
            else self._no_rows()
        )


class DatedTable(Table):
    """Table partitioned by ``run_date``, where each partition is read from the latest load that contains it."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema | None = None):
        super().__init__(spark, path, schema, partition_by=["run_date"])

    def dates(self) -> dict[date, str]:
        """Return a mapping from each stored run date to its current partition folder."""
        active_folders = set(super().folders())
        partitions = (
            f"{self.path}/{name}"
            for name in files.find(self.spark, self.path, "load=*/run_date=*")
        )
        return {
            date.fromisoformat(folder.rpartition("=")[2]): folder
            for folder in partitions
            if folder.rpartition("/")[0] in active_folders
        }

    def folders(self) -> list[str]:
        return list(self.dates().values())

    def read(self, run_dates: Iterable[date] | None = None) -> DataFrame:
        """Read the partitions for ``run_dates`` (default: all)."""
        folder_by_date = self.dates()
        selected_dates = (
            folder_by_date.keys()
            if run_dates is None
            else folder_by_date.keys() & set(run_dates)
        )
        return self._read(
            [folder_by_date[run_date] for run_date in sorted(selected_dates)]
        ).drop("load")

    def is_current(self, load_no: Column) -> Column:
        """Return a predicate that is true if load ``load_no`` holds the current partition for a row's ``run_date``."""
        partitions = [folder.removeprefix(f"{self.path}/") for folder in self.folders()]
        return format_string(
            "load=%09d/run_date=%s", load_no, col("run_date").cast("string")
        ).isin(partitions)

    def replace_dates(self, df: DataFrame) -> "DatedTable":
        """Replace the ``run_date`` partitions present in ``df`` and leave the others unchanged."""
        self._load(df, None, replaces=False)
        return self

    def snapshot(
        self, df: DataFrame, run_dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Backfill missing partitions from ``df``, then return the stored rows for ``run_dates`` (default: all).

        A single job writes all missing dates, and ``df`` is never evaluated if none of the requested dates is missing.
        A date with no rows is not stored, so the next call retries it.
        """
        stored_dates = list(self.dates())
        if run_dates is None:
            self.replace_dates(df.where(~col("run_date").isin(stored_dates)))
        elif missing_dates := [
            run_date for run_date in run_dates if run_date not in stored_dates
        ]:
            self.replace_dates(df.where(col("run_date").isin(missing_dates)))
        return self.read(run_dates)


def trail_bucket() -> Column:
    """Return the hash bucket expression used to partition tables with one row per trail."""
    return pmod(F.hash("trail"), lit(TRAIL_BUCKETS))


class MergedTable(Table):
    """Partitioned table that supports upserts, reading and rewriting only the affected partitions.

    ``part`` is an integer partition expression, such as the month; all rows with the same key must share a partition.
    Each commit marker maps every partition to the load that holds it, so readers need no join or partition listing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, part: Column):
        super().__init__(spark, path, schema, partition_by=["part"])
        self.part = part

    def parts(self) -> dict[int, str]:
        """Return a mapping from each stored partition to the load folder that holds it."""
        return self._parts_after(self.loads())

    def folders(self) -> list[str]:
        return self._folders(self.parts())

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the given partitions (default: all)."""
        return self._read_parts(self.parts(), partitions)

    def upsert(
        self,
        df: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Upsert ``df`` unless a load with this label is already committed.

        ``merge`` must reduce any combination of new and stored rows to one row per key.
        """
        if label is not None and self.has(label):
            return
        df, affected_parts = merge(df), []
        if self.exists():
            df = materialise(df)
            # Safe to collect: the partition count is bounded by the date range or the number of buckets.
            affected_parts = [
                part for (part,) in df.select(self.part).distinct().collect()
            ]
            df = merge(self.read(affected_parts).unionByName(df))
        self._replace_parts(df, affected_parts, label)

    def horizon(self) -> int | None:
        """Return the retention cutoff (the first unexpired partition), or None if no cutoff has been set."""
        labels = (
            load.label for load in self.loads() if load.label.startswith(_EXPIRY_PREFIX)
        )
        return max(
            (int(label.removeprefix(_EXPIRY_PREFIX)) for label in labels), default=None
        )

    def expire_before(self, cutoff: int) -> None:
        """Expire the partitions before ``cutoff``. This is metadata-only: it writes a marker and reads no rows."""
        partition_map = self.parts()
        current_cutoff = self.horizon()
        retained = sorted(
            (part, load) for part, load in partition_map.items() if part >= cutoff
        )
        if (
            len(retained) < len(partition_map)
            or current_cutoff is None
            or current_cutoff < cutoff
        ):
            self._mark(
                self._next_folder(),
                f"{_EXPIRY_PREFIX}{cutoff}",
                "appended",
                json.dumps(retained),
            )

    def superseded(self) -> list[str]:
        """Return the folders of rewritten and expired partitions. The commit markers next to them must be kept."""
        active = set(self.folders())
        latest = self.newest()
        written = (
            name
            for name in files.find(self.spark, self.path, "load=*/part=*")
            if name.split("/")[0] <= latest
        )
        return [
            folder
            for name in written
            if (folder := f"{self.path}/{name}") not in active
        ]

    def rewritten_by(self, label: str) -> tuple[DataFrame, DataFrame]:
        """Return the before and after rows of the partitions rewritten by the load with this label."""
        before, after, affected_parts = self._change(label)
        return self._read_parts(before, affected_parts), self._read_parts(
            after, affected_parts
        )

    def follow(
        self, transform: Callable[[DataFrame], DataFrame]
    ) -> Callable[["MergedTable", str], None]:
        """Return a post-commit hook that rebuilds the partitions changed in an identically partitioned source table."""

        def refresh_partitions(source: MergedTable, label: str) -> None:
            if not self.has(label):
                _, after, affected_parts = source._change(label)
                self._replace_parts(
                    transform(source._read_parts(after, affected_parts)),
                    affected_parts,
                    label,
                )

        return refresh_partitions

    def _parts_after(self, loads: Sequence[Load]) -> dict[int, str]:
        return dict(self._note_of(loads[-1])) if loads else {}

    def _change(self, label: str) -> tuple[dict[int, str], dict[int, str], list[int]]:
        loads = self.loads()
        index = [load.label for load in loads].index(label)
        before = self._parts_after(loads[:index])
        after = self._parts_after(loads[: index + 1])
        return (
            before,
            after,
            [part for part in before | after if before.get(part) != after.get(part)],
        )

    def _folders(
        self, partition_map: dict[int, str], partitions: Iterable[int] | None = None
    ) -> list[str]:
        selected_parts = (
            partition_map.keys()
            if partitions is None
            else partition_map.keys() & set(partitions)
        )
        return [
            f"{self.path}/{partition_map[part]}/part={part}"
            for part in sorted(selected_parts)
        ]

    def _read_parts(
        self, partition_map: dict[int, str], partitions: Iterable[int] | None
    ) -> DataFrame:
        return self._read(self._folders(partition_map, partitions)).drop("load", "part")

    def _replace_parts(
        self, df: DataFrame, replaced_parts: Sequence[int], label: str | None
    ) -> None:
        partition_map = {
            part: load
            for part, load in self.parts().items()
            if part not in replaced_parts
        }
        folder = self._write_next(df.withColumn("part", self.part))
        written = files.find(self.spark, f"{self.path}/{folder}", "part=*")
        partition_map |= {int(name.removeprefix("part=")): folder for name in written}
        self._mark(folder, label, "appended", json.dumps(sorted(partition_map.items())))


class ModelFolder(Table):
    """Versioned storage for an MLlib model, with one saved model per load."""

    def save(self, model: PipelineModel) -> None:
        """Save ``model`` as the current version."""
        folder = self._next_folder()
        model.write().session(self.spark).save(f"{self.path}/{folder}")
        self._mark(folder, None, "replaced")

    def load(self) -> PipelineModel | None:
        """Load the current model, or return None if none is stored."""
        return (
            PipelineModel.read().session(self.spark).load(self.folders()[-1])
            if self.exists()
            else None
        )
