"""An append-only table whose old loads can be compacted into fewer files."""

import json
import math
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from mudcast.sources import files
from mudcast.sources.tables import Load, Table, format_load_folder, load_number

TARGET_FILE_BYTES = 128 << 20


class CompactionResult(NamedTuple):
    """The number of ``loads`` a compaction merged, and the table's data file counts before and after it."""

    loads: int
    files_before: int
    files_after: int


class _CompactionState(NamedTuple):
    label: str
    holder: str


def _build_glob_pattern(folders: Sequence[str]) -> str:
    return "{" + ",".join(folders) + "}"


class CompactableTable(Table):
    """An append-only table partitioned by ``run_date`` that stores its compacted loads in a separate archive table.

    Each compacted row keeps its load number, and the archive's latest commit marker lists every compacted load with its
    label and current archive folder. Compaction is therefore atomic. Each load can still be read by label, and
    duplicate loads are still rejected, even after the ``superseded`` folders are deleted.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, partition_by=["run_date"])
        self._archive = Table(spark, f"{path}/compacted", f"{schema}, delivery int")

    def loads(self) -> list[Load]:
        manifest = self._merged()
        return sorted(
            [
                *(
                    Load(folder, label, False)
                    for folder, (label, _) in manifest.items()
                ),
                *self._unmerged(manifest),
            ]
        )

    def folders(self) -> list[str]:
        manifest = self._merged()
        return [
            *self._holders(manifest, manifest),
            *(f"{self.path}/{load.folder}" for load in self._unmerged(manifest)),
        ]

    def superseded(self) -> list[str]:
        active, candidates = {
            *self.folders(),
            f"{self._archive.path}/{self._archive.newest()}",
        }, []
        for table in self, self._archive:
            latest, load_folders = table.newest(), files.find(
                self.spark, table.path, "load=*"
            )
            candidates += [
                f"{table.path}/{name}" for name in load_folders if name <= latest
            ]
        return [folder for folder in candidates if folder not in active]

    def read(self) -> DataFrame:
        return self.read_after("")

    def read_after(self, folder: str) -> DataFrame:
        return self._read(
            [
                f"{self.path}/{load.folder}"
                for load in self.loads()
                if load.folder > folder
            ]
        ).drop("load")

    def replace(self, df: DataFrame, label: str | None = None) -> Table:
        raise TypeError(f"The table at {self.path} can only be appended to.")

    def compactions(self) -> list[CompactionResult]:
        """Return the results of all committed compactions, oldest first."""
        return [
            CompactionResult(**self._archive._note_of(load)["counts"])
            for load in self._archive.loads()
        ]

    def compact(
        self, before: date, file_bytes: int = TARGET_FILE_BYTES
    ) -> CompactionResult:
        """Compact loads whose run dates are all earlier than ``before`` into files of about ``file_bytes``.

        Earlier compaction outputs smaller than ``file_bytes`` are merged in too. No other data is read or rewritten.
        """
        manifest, archive = self._merged(), self._archive
        uncompacted_labels = {
            load.folder: load.label for load in self._unmerged(manifest)
        }
        load_files = self._files(self, list(uncompacted_labels), "run_date=*/part-*")
        archive_files = self._files(
            archive,
            sorted({archive_folder for _, archive_folder in manifest.values()}),
            "part-*",
        )
        eligible_loads = [
            folder
            for folder, sizes in load_files.items()
            if all(name < f"run_date={before}" for name in sizes)
        ]
        small_archives = [
            folder
            for folder, sizes in archive_files.items()
            if eligible_loads and sum(sizes.values()) < file_bytes
        ]
        loads_to_compact = {
            folder: label
            for folder, (label, archive_folder) in manifest.items()
            if archive_folder in small_archives
        }
        loads_to_compact |= {
            folder: uncompacted_labels[folder] for folder in eligible_loads
        }
        input_sizes = [
            size
            for sizes in (
                *map(load_files.get, eligible_loads),
                *map(archive_files.get, small_archives),
            )
            for size in sizes.values()
        ]

        target_folder = archive._next_folder()
        if input_sizes:
            df = self._read(
                [f"{self.path}/{folder}" for folder in loads_to_compact]
            ).withColumnRenamed("load", "delivery")
            # Range-partition by run date so date filters can still skip most files. Rows are streamed rather than
            # sorted because their in-memory size is about 20 times their size on disk.
            partitioned_df = df.repartitionByRange(
                math.ceil(sum(input_sizes) / file_bytes), "run_date", *df.columns
            )
            archive._write(partitioned_df, f"{archive.path}/{target_folder}")
        file_count = sum(
            len(sizes) for sizes in (*load_files.values(), *archive_files.values())
        )
        result = CompactionResult(
            len(eligible_loads),
            file_count,
            file_count
            - len(input_sizes)
            + len(self._files(archive, [target_folder], "part-*")[target_folder]),
        )
        manifest |= {
            folder: _CompactionState(label, target_folder)
            for folder, label in loads_to_compact.items()
        }
        archive._mark(
            target_folder,
            f"before-{before}",
            "appended",
            json.dumps({"counts": result._asdict(), "loads": manifest}),
        )
        return result

    def _merged(self) -> dict[str, _CompactionState]:
        markers = (self._archive._note_of(load) for load in self._archive.loads()[-1:])
        return {
            folder: _CompactionState(*entry)
            for marker in markers
            for folder, entry in marker["loads"].items()
        }

    def _unmerged(self, manifest: dict[str, _CompactionState]) -> list[Load]:
        """Return the committed loads that are not yet compacted, without opening the folders of compacted ones."""
        uncompacted_folders = [
            folder
            for folder in files.find(self.spark, self.path, "load=*")
            if folder not in manifest
        ]
        return (
            self._finished(_build_glob_pattern(uncompacted_folders))
            if uncompacted_folders
            else []
        )

    def _holders(
        self, manifest: dict[str, _CompactionState], folders: Sequence[str]
    ) -> list[str]:
        return sorted(
            {f"{self._archive.path}/{manifest[folder].holder}" for folder in folders}
        )

    def _files(
        self, table: Table, folders: Sequence[str], pattern: str
    ) -> dict[str, dict[str, int]]:
        """Return the sizes of the data files matching ``pattern``, grouped by folder."""
        sizes_by_folder = {folder: {} for folder in folders}
        for path, size in files.sizes(
            self.spark, table.path, f"{_build_glob_pattern(folders)}/{pattern}"
        ).items():
            folder, _, name = path.partition("/")
            sizes_by_folder[folder][name] = size
        return sizes_by_folder

    def _next_folder(self) -> str:
        return max(
            [
                super()._next_folder(),
                *(
                    format_load_folder(load_number(folder) + 1)
                    for folder in self._merged()
                ),
            ]
        )

    def _read(self, folders: Sequence[str]) -> DataFrame:
        manifest = self._merged()
        names = [folder.removeprefix(f"{self.path}/") for folder in folders]
        uncompacted_df = super()._read(
            [f"{self.path}/{name}" for name in names if name not in manifest]
        )
        if not (compacted_names := [name for name in names if name in manifest]):
            return uncompacted_df
        compacted_df = self._archive._read(
            self._holders(manifest, compacted_names)
        ).drop("load")
        if len(compacted_names) < len(manifest):
            compacted_df = compacted_df.where(
                col("delivery").isin(list(map(load_number, compacted_names)))
            )
        return uncompacted_df.unionByName(
            compacted_df.withColumnRenamed("delivery", "load"), allowMissingColumns=True
        )
