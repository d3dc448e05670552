"""Import user-supplied CSV files as typed input tables."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    lit,
    lower,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from mudcast.functions.dates import parse_date
from mudcast.operators.columns import union_all
from mudcast.operators.station_csv import HEADERS
from mudcast.runtime import materialise, run_concurrently
from mudcast.schemas import NON_NULL_COLUMNS, MEASURES, SCHEMAS
from mudcast.sources.csv_files import READ_OPTIONS, read_header
from mudcast.sources.csv_records import read_records
from mudcast.sources.tables import Table

# Columns that a source file may omit, by table.
OPTIONAL_COLUMNS = {
    "status_updates": ("update_id", "note"),
    "station_days": MEASURES,
    "trail_locations": ("station",),
}

# Strings treated as null in numeric and date columns.
_MISSING_VALUES = ("", "NaN")


class CsvInputPaths(NamedTuple):
    """Paths to the status history, station readings and trail list. Each is a file, a folder or a glob pattern."""

    status_updates: str
    station_days: str
    trail_locations: str


# Column-to-header mappings by table, for CSV headers that differ from the column name by more than case.
DEFAULT_HEADERS = {
    "status_updates": {"posted": "date"},
    "station_days": HEADERS,
    "trail_locations": {},
}


def _cast_to_field_type(raw_value: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return raw_value
    value = (
        parse_date(raw_value)
        if field.dataType == DateType()
        else raw_value.try_cast(field.dataType)
    )
    return (
        when(F.abs(value) < float("inf"), value)
        if field.dataType == DoubleType()
        else value
    )


def _parse_data_records(records_df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Parse the data records into one string column per entry in ``headers``. A mismatched header fails the job."""
    raw_schema = ", ".join(f"{name} string" for name in (*headers, "damaged"))
    options = READ_OPTIONS | {
        "multiLine": False,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "damaged",
    }
    parsed_df = records_df.select(
        "*", inline(array(from_csv("record", raw_schema, options)))
    )
    header_matches = col("damaged").isNull()
    for index, (name, header) in enumerate(headers.items()):
        # Spark appends the column index to unnamed and duplicate headers.
        actual_header = lower(when(col(name) != "", col(name)).otherwise("_c"))
        header_matches &= lower(lit(header)).isin(
            actual_header, concat(actual_header, lit(str(index)))
        )
    header_error = raise_error(
        concat(lit(f"The header does not conform to {[*headers.values()]} in "), "file")
    )
    return parsed_df.where(
        when(~col("is_header"), True)
        .when(header_matches, False)
        .otherwise(header_error)
    )


def import_csv(
    spark: SparkSession, path: str, data_dir: str, table: str, **headers: str
) -> DataFrame:
    """Create an input table from CSV files that share the same header, and return the rejected records.

    Each column is read from the header mapped to it in ``headers``, or else matched by name, ignoring case. A missing
    ``update_id`` column is generated from line order; other missing ``OPTIONAL_COLUMNS`` are null. Strings are left
    unchanged. A record is rejected if it has an unclosed quote, the wrong number of fields, a value that cannot be cast
    to its column's type, or a null in a required column. Rejected records include their file and line number. Large
    files are read in parallel, even if they have multiline fields. Fails if the table already exists.
    """
    schema = StructType.fromDDL(SCHEMAS[table])
    csv_headers = read_header(spark, path)
    column_indices = {header.lower(): index for index, header in enumerate(csv_headers)}
    column_indices |= {
        name: csv_headers.index(header)
        for name, header in headers.items()
        if header in csv_headers
    }
    if missing_columns := [
        name
        for name in schema.names
        if name not in column_indices and name not in OPTIONAL_COLUMNS.get(table, ())
    ]:
        raise ValueError(
            f"The CSV files at {path} have no header for {missing_columns}."
        )
    raw_names = [f"text_{index}" for index in range(len(csv_headers))]
    records_df = _parse_data_records(
        read_records(spark, path), dict(zip(raw_names, csv_headers))
    )
    raw_cols = {name: col(raw_names[index]) for name, index in column_indices.items()}
    # Cast in a separate projection so validation does not parse the values again.
    records_df = records_df.withColumns(
        {
            field.name: _cast_to_field_type(raw_cols[field.name], field)
            for field in schema
            if field.name in raw_cols
        }
    )

    output_cols = []
    reason = when(col("unclosed"), "unclosed_quote").when(
        col("damaged").isNotNull(), "field_count"
    )
    for field in schema:
        if field.name in column_indices:
            raw_value = raw_cols[field.name]
            value = col(field.name)
            expects_value = ~raw_value.isin(*_MISSING_VALUES) | (
                field.name in NON_NULL_COLUMNS[table]
            )
            reason = reason.when(value.isNull() & expects_value, f"bad_{field.name}")
        else:
            value = (
                col("position")
                if field.name == "update_id"
                else lit(None).cast(field.dataType)
            )
        output_cols.append(value.alias(field.name))
    rejection = when(
        reason.isNotNull(), struct("file", "line_no", "record", reason.alias("reason"))
    )
    checked_df = materialise(
        records_df.select(*output_cols, rejection.alias("rejection"))
    )
    valid_df = checked_df.where(col("rejection").isNull()).drop("rejection")
    valid_df.write.parquet(f"{data_dir}/{table}.parquet", compression="zstd")
    return checked_df.where(col("rejection").isNotNull()).select(
        lit(table).alias("table"), "rejection.*"
    )


class ImportedInputs(Table):
    """Stores each import as one load folder, so its three input tables are replaced atomically."""

    def replace_from(self, input_paths: CsvInputPaths, quarantine: Table) -> None:
        """Import all three input tables and overwrite ``quarantine`` with their rejected records."""
        folder = self._next_folder()
        import_actions = (
            partial(
                import_csv,
                self.spark,
                path,
                f"{self.path}/{folder}",
                table,
                **DEFAULT_HEADERS[table],
            )
            for table, path in input_paths._asdict().items()
        )
        quarantine.replace(union_all(run_concurrently(self.spark, *import_actions)))
        self._mark(folder, None, "replaced")

    @property
    def data_dir(self) -> str:
        """The folder of the latest import, which any job can use as its input folder."""
        self._fail_if_absent()
        return self.folders()[-1]
