"""CLI entry point: run ``python -m mudcast daily --data-dir DIR --out-dir DIR``, or a single stage."""

import argparse
import os
import pkgutil
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from mudcast import defaults
from mudcast.functions.labels import RAIN_LIMITS, RainLimits
from mudcast.models.tuning import CANDIDATES
from mudcast.operators.features import LabellingConfig
from mudcast.plans.stages import STAGES, DailyRun
from mudcast.runtime import get_session
from mudcast.sources.csv_import import CsvInputPaths
from mudcast.sources.store import Store
from mudcast.sources.weather_service import REQUESTS_PER_COMMIT, calling


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "mudcast", description="Forecast which trails will be open."
    )
    add = parser.add_argument
    add(
        "command",
        choices=["daily", *STAGES, "compact"],
        help="the daily run, one stage, or merging old log loads",
    )
    add(
        "--data-dir",
        help="folder of the input tables (default: inputs within the output folder)",
    )
    add(
        "--csv",
        nargs=3,
        metavar=("UPDATES", "READINGS", "TRAILS"),
        help="import these inputs from CSV files instead",
    )
    add("--out-dir", required=True, help="folder of the stored tables")
    add(
        "--run-ts",
        type=datetime.fromisoformat,
        help="wall-clock time of the run (default: now); reuse it to resume",
    )
    add("--zone", default=defaults.TIME_ZONE, help="time zone of the trails")
    add("--retrain", action="store_true", help="let the daily run train new models")
    add(
        "--adopt-models",
        action="store_true",
        help="prepare whichever features the models among the inputs need",
    )
    add(
        "--candidates",
        type=int,
        default=CANDIDATES,
        help="settings to try per trail in training",
    )
    add(
        "--station",
        default=defaults.MAIN_STATION,
        help="station whose weather serves in training",
    )
    add(
        "--station-name",
        help="choose that station by name instead, across changes of its code",
    )
    add(
        "--features",
        nargs="+",
        action="append",
        metavar="NAME",
        help="model inputs; repeat to let each trail choose",
    )
    add(
        "--cutoff",
        type=date.fromisoformat,
        default=defaults.TRAINING_CUTOFF,
        help="first day left out of training",
    )
    add(
        "--rain-limits",
        type=float,
        nargs=3,
        default=RAIN_LIMITS,
        help="inches over 1, 2, 3 days that close a trail",
    )
    add(
        "--hide",
        nargs="*",
        default=defaults.HIDDEN_TRAILS,
        metavar="TRAIL",
        help="trails kept off the heat map",
    )
    add(
        "--export",
        nargs="+",
        default=(),
        metavar="TRAIL",
        help="also write these trails' board as a wide CSV file",
    )
    add(
        "--regional-boards",
        action="store_true",
        help="also write a wide CSV board for each home station",
    )
    add(
        "--history-csv",
        action="store_true",
        help="also keep the whole prediction log as CSV",
    )
    add(
        "--attributions-csv",
        action="store_true",
        help="let training also export its attributions as CSV",
    )
    add(
        "--before",
        type=date.fromisoformat,
        help="compact the log's loads before this day (default: a week ago)",
    )
    add(
        "--fetch",
        metavar="MODULE:FUNCTION",
        help="asks the weather service (default: use the reply tables)",
    )
    add(
        "--retry-failed",
        action="store_true",
        help="ask again for the day's requests that have no usable answer",
    )
    add(
        "--key-variable",
        metavar="NAME",
        help="environment variable that holds the service's access key",
    )
    add(
        "--connections", type=int, default=8, help="requests to the service at one time"
    )
    add(
        "--requests-per-commit",
        type=int,
        default=REQUESTS_PER_COMMIT,
        help="the most requests that a stop repeats",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command and print the paths of the main output tables."""
    args = _build_parser().parse_args(argv)
    access_key = os.environ[args.key_variable] if args.key_variable else None
    store = Store(spark or get_session(), args.out_dir)
    run = DailyRun(
        store,
        args.data_dir or store.path("inputs"),
        run_ts=args.run_ts
        or datetime.now(ZoneInfo(args.zone)).replace(tzinfo=None, microsecond=0),
        zone=args.zone,
        labelling=LabellingConfig(
            args.station, args.cutoff, RainLimits(*args.rain_limits), args.station_name
        ),
        feature_sets={
            " ".join(names): tuple(names)
            for names in args.features or [defaults.FEATURES]
        },
        candidates=args.candidates,
        hidden_trails=args.hide,
        exported_trails=args.export,
        regional_boards=args.regional_boards,
        retry_failed=args.retry_failed,
        source=(
            calling(pkgutil.resolve_name(args.fetch), access_key, args.connections)
            if args.fetch
            else None
        ),
        requests_per_commit=args.requests_per_commit,
        csv_inputs=CsvInputPaths(*args.csv) if args.csv else None,
        history_csv=args.history_csv,
        attributions_csv=args.attributions_csv,
    )
    if args.command == "compact":
        stats = store.prediction_log.compact(
            args.before or run.run_ts.date() - timedelta(weeks=1)
        )
        print(
            f"merged {stats.loads} loads; data files: {stats.files_before} before, {stats.files_after} after"
        )
        return
    print(f"run: {run.run_ts.isoformat()}")
    if args.adopt_models:
        run.adopt_models()
    if args.command == "daily":
        run.resume(retrain=args.retrain)
    else:
        run.run_stage(args.command)
    exports = (
        store.csv("published/attributions"),
        store.prediction_history,
        store.regional_boards,
    )
    for table in (
        store.training,
        store.scoring,
        store.models,
        store.board,
        *exports,
        store.cells,
    ):
        for folder in table.folders():
            print(folder)


if __name__ == "__main__":
    main()
