"""Catalog of the tables that the jobs maintain under one output directory."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from mudcast.runtime import new_output_path
from mudcast.schemas import FEATURE_FIELDS, SCHEMAS
from mudcast.sources.board_export import RegionalBoards
from mudcast.sources.csv_import import ImportedInputs
from mudcast.sources.inputs import has_input, read_input
from mudcast.sources.ledger import CheckpointTable
from mudcast.sources.model_store import ModelSet, ModelStore
from mudcast.sources.prediction_log import PredictionHistory, PredictionLog
from mudcast.sources.run_log import RunLog
from mudcast.sources.tables import (
    CsvTable,
    DatedTable,
    MergedTable,
    ModelFolder,
    Schema,
    Table,
)


class Store:
    """Tables under an output directory. ``root`` defaults to a new directory on the cluster's shared storage."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_output_path(spark)
        self.imported = ImportedInputs(spark, self.path("imported"))
        self.training = self.csv(
            "training", f"day date, trail string, target int, {FEATURE_FIELDS}"
        )
        self.scoring = self.csv("scoring", f"day date, trail string, {FEATURE_FIELDS}")
        self.models = ModelStore(spark, self.path("models"))
        self.model_quality = self.table("reports/model_quality")
        self.pooled_model = ModelFolder(spark, self.path("pooled_model"))
        self.corrections = self.table("corrections")
        self.prediction_log = PredictionLog(spark, self.path("prediction_log"))
        self.prediction_history = PredictionHistory(
            spark, self.path("published/prediction_history")
        )
        self.board = self.table("board")
        self.cells = self.table("published/heat_cells")
        self.regional_boards = RegionalBoards(
            spark, self.path("published/regional_boards")
        )
        self.run_log = RunLog(spark, self.path("run_log"))

    def adopt_models(self, data_dir: str) -> None:
        """Seed an empty model store from the input models, if present. They use the default features."""
        if not self.models.exists() and has_input(self.spark, data_dir, "trail_models"):
            self.models.replace(read_input(self.spark, data_dir, "trail_models"))

    def adopt_log(self, data_dir: str) -> None:
        """Seed the stored prediction log from the input log, if present."""
        if has_input(self.spark, data_dir, "prediction_log"):
            self.prediction_log.append(
                read_input(self.spark, data_dir, "prediction_log"), "history"
            )

    def current_models(self, data_dir: str) -> ModelSet:
        """Return the stored models, falling back to the input models if none are stored."""
        if self.models.exists():
            return self.models.current()
        return ModelSet(read_input(self.spark, data_dir, "trail_models"))

    def current_log(self, data_dir: str) -> DataFrame:
        """Return the stored prediction log, falling back to the input log if none is stored."""
        log = self.prediction_log
        return (
            log.read()
            if log.exists()
            else read_input(self.spark, data_dir, "prediction_log")
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the store root."""
        return f"{self.root}/{name}"

    def table(self, name: str, schema: Schema | None = None) -> Table:
        """Return a Parquet table."""
        return Table(self.spark, self.path(name), schema)

    def csv(self, name: str, schema: Schema | None = None) -> CsvTable:
        """Return a table stored as CSV files with headers."""
        return CsvTable(self.spark, self.path(name), schema)

    def dated(self, name: str, schema: Schema | None = None) -> DatedTable:
        """Return a table partitioned by run date."""
        return DatedTable(self.spark, self.path(name), schema)

    def merged(self, name: str, schema: Schema, partition_expr: Column) -> MergedTable:
        """Return a partitioned table that supports upserts."""
        return MergedTable(self.spark, self.path(name), schema, partition_expr)

    def raw_replies(self, table: str, run_date: date) -> CheckpointTable:
        """Return the table of raw weather service responses for ``run_date``, extending the schema of ``table``."""
        schema = f"{SCHEMAS[table]}, error string, attempt int, usable boolean"
        return CheckpointTable(
            self.spark, self.path(f"raw/{table}/run_date={run_date}"), schema
        )

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table that holds an input's rejected rows and their rejection reasons."""
        return self.table(f"quarantine/{name}")
