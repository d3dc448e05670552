"""Audit log of stage outcomes for each daily run."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from mudcast.sources import files

STARTED = "started"
SUCCEEDED = "succeeded"
INCOMPLETE = "incomplete"
FAILED = "failed"

SCHEMA = (
    "entry_no bigint, run_ts timestamp_ntz, stage string, outcome string, error string, asked bigint, failed bigint,"
    " logged_at timestamp"
)


def format_run_name(run_ts: datetime) -> str:
    """Return the run name used in file names and load labels."""
    return f"run-{run_ts:%Y%m%dT%H%M%S}"


class RunLog:
    """Log stored as one small JSON file per entry, named ``<entry number>.<run>.<stage>.<outcome>.json``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @contextmanager
    def recording(self, run_ts: datetime, stage: str) -> Iterator[None]:
        """Record the start and outcome of a stage. If the process is killed, the stage remains ``started``."""
        self._record(run_ts, stage, STARTED)
        try:
            yield
        except BaseException as error:
            self._record(
                run_ts, stage, FAILED, error=f"{type(error).__name__}: {error}"
            )
            raise
        self._record(run_ts, stage, SUCCEEDED)

    def record_requests(
        self, run_ts: datetime, request_type: str, num_requests: int, num_failed: int
    ) -> None:
        """Record how many requests of one type a run made, and how many got no usable response."""
        outcome = (
            SUCCEEDED
            if not num_failed
            else INCOMPLETE if num_failed < num_requests else FAILED
        )
        self._record(
            run_ts,
            f"fetch_{request_type}",
            outcome,
            asked=num_requests,
            failed=num_failed,
        )

    def remaining_stages(self, run_ts: datetime, stages: list[str]) -> list[str]:
        """Return the trailing ``stages`` that this run has not yet completed.

        Starting a stage invalidates all downstream stages, and starting a different run invalidates every stage.
        """
        num_completed = 0
        for filename in files.find(self.spark, self.path, "*.json"):
            _, run_name, stage, outcome, _ = filename.split(".")
            if run_name != format_run_name(run_ts):
                num_completed = 0
            elif stage in stages[: num_completed + 1]:
                num_completed = stages.index(stage) + (outcome == SUCCEEDED)
        return stages[num_completed:]

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self.spark.read.schema(SCHEMA).json(files.literal(self.path))

    def _record(
        self, run_ts: datetime, stage: str, outcome: str, **details: str | int
    ) -> None:
        filenames = files.find(self.spark, self.path, "*.json")
        entry_no = int(filenames[-1].partition(".")[0]) + 1 if filenames else 1
        entry = {
            "entry_no": entry_no,
            "run_ts": run_ts.isoformat(timespec="seconds"),
            "stage": stage,
            "outcome": outcome,
            **details,
            "logged_at": datetime.now(timezone.utc).isoformat(),
        }
        filename = f"{entry_no:09d}.{format_run_name(run_ts)}.{stage}.{outcome}.json"
        files.create(self.spark, f"{self.path}/{filename}", json.dumps(entry))
