"""Export the board as wide CSV (a row per day, a column per trail), for selected trails or by home station."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_prepend,
    array_sort,
    arrays_zip,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    inline,
    last,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
)

from mudcast.functions.text import quote_csv_field, csv_fields
from mudcast.sources import files
from mudcast.sources.csv_files import READ_OPTIONS, write_csv
from mudcast.sources.named_files import write_named_files
from mudcast.sources.tables import Table

DAY_HEADER = "day"
DATE_HEADER = "Date"


class BoardExport(Table):
    """A table of long-format ``day``, ``trail`` and ``percent`` rows, stored as a single pivoted CSV file.

    The file size is bounded by the trail list and the date range. The header is written as a data row
    because trail names that differ only in case would collide as column names.
    """

    def __init__(self, spark: SparkSession, path: str, trails: Sequence[str] = ()):
        super().__init__(spark, path, "day date, trail string, percent double")
        self.trails = sorted(set(trails))

    def _write(self, rows: DataFrame, folder: str) -> None:
        positions = list(range(1, len(self.trails) + 1))
        selected_df = rows.where(col("trail").isin(self.trails))
        trail_names = lit(self.trails).cast("array<string>")
        indexed_df = selected_df.withColumn(
            "position", array_position(trail_names, col("trail"))
        )
        wide_df = indexed_df.groupBy("day").pivot("position", positions).max("percent")
        data_df = wide_df.select(
            col("day").alias("order"),
            *(col(name).cast("string") for name in wide_df.columns)
        )
        header_df = self.spark.range(1, numPartitions=1).select(
            lit(None), *map(lit, [DAY_HEADER, *self.trails])
        )
        output_df = (
            data_df.union(header_df)
            .repartition(1)
            .sortWithinPartitions(asc_nulls_first("order"))
        )
        write_csv(output_df.drop("order"), folder, header=False)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self._no_rows()
        wide_df = self.spark.read.options(**READ_OPTIONS).csv(
            files.literal(folders[-1])
        )
        trail_names = lit(list(wide_df.first()[1:])).cast("array<string>")
        percents = array(*wide_df.columns[1:]).cast("array<double>")
        long_df = wide_df.where(col("_c0") != DAY_HEADER).select(
            col("_c0").cast("date").alias("day"),
            inline(arrays_zip(trail_names, percents)).alias("trail", "percent"),
        )
        return long_df.where(col("percent").isNotNull())


class RegionalBoards(Table):
    """A table of ``station``, ``trail``, ``day`` and ``percent`` rows, stored as one pivoted CSV file per station.

    Reads return every cell of each file with its ``row_no`` and ``column_no``; empty cells are null. Both reads and
    writes stream fields through a sort that can spill to disk. No row holds more than one trail's days, and trails
    never become columns in the query plan, so a station can have any number of trails.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "station string, trail string, day date, row_no int, column_no int, percent double"
        super().__init__(spark, path, schema)

    def _write(self, rows: DataFrame, folder: str) -> None:
        percent_by_day = map_from_entries(collect_list(struct("day", "percent"))).alias(
            "percents"
        )
        trails_df = rows.groupBy("station", "trail").agg(percent_by_day)
        days_df = rows.groupBy("station").agg(
            array_sort(collect_set("day")).alias("days")
        )
        cells = transform(
            "days", lambda day: coalesce(col("percents")[day].cast("string"), lit(""))
        )
        trail_column = posexplode(
            array_prepend(cells, quote_csv_field(col("trail")))
        ).alias("line", "field")
        trail_fields_df = trails_df.join(days_df, "station").select(
            "station", "trail", trail_column
        )
        # The date field has a null trail, so it sorts first in its line. An empty last line adds the trailing newline.
        date_column = concat(
            lit([DATE_HEADER]), col("days").cast("array<string>"), lit([""])
        )
        date_fields_df = days_df.select(
            "station",
            lit(None).alias("trail"),
            posexplode(date_column).alias("line", "field"),
        )
        separator = (
            when(col("trail").isNotNull(), ",")
            .when(col("line") > 0, "\n")
            .otherwise("")
        )
        file_name = concat(lit("station="), url_encode("station"), lit("/board.csv"))
        fragments_df = trail_fields_df.union(date_fields_df).withColumns(
            {"name": file_name, "text": concat(separator, "field")}
        )
        write_named_files(fragments_df, folder, ["line", "trail"])

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders or not files.find(self.spark, folders[-1], "station=*"):
            return self._no_rows()
        tokens_df = self._pieces(folders[-1]).where(col("column_no") > 0)
        is_header = col("row_no") == 0
        token = col("piece")
        name_parts = sort_array(collect_list(when(is_header, struct("place", token))))[
            "piece"
        ]
        cell = struct(
            "day", "row_no", nullif(token, lit("")).cast("double").alias("percent")
        )
        columns_df = tokens_df.groupBy("file", "column_no").agg(
            array_join(name_parts, "").alias("name"),
            collect_list(when(~is_header, cell)).alias("cells"),
        )
        # Decode twice: the folder name is URL-encoded on write, and the file URI encodes it again.
        station = url_decode(
            url_decode(regexp_extract("file", r"/station=([^/]*)/board\.csv$", 1))
        )
        trails_df = columns_df.withColumns(
            {"station": station, "trail": coalesce(csv_fields(col("name"))[0], lit(""))}
        )
        return trails_df.select("station", "trail", "column_no", inline("cells")).to(
            self.fields
        )

    def _pieces(self, folder: str) -> DataFrame:
        """Tokenise the files on commas and newlines, returning each token (``piece``) with its field's position.

        A quoted trail name may span several tokens; each continuation token is prefixed with its separator.
        """
        raw_df = self.spark.read.text(
            files.literal(folder), lineSep=",", recursiveFileLookup=True
        )
        source_cols = (
            "_metadata.file_path",
            "_metadata.file_block_start",
            monotonically_increasing_id(),
        )
        indexed_df = raw_df.select(*source_cols, "value").toDF(
            "file", "start", "serial", "value"
        )
        exploded_df = indexed_df.select("*", posexplode(split("value", "\n")))
        tokens_df = exploded_df.select(
            "file",
            struct("start", "serial", "pos").alias("place"),
            col("col").alias("piece"),
        )
        running_window = (
            Window.partitionBy("file")
            .orderBy("place")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        quote_count = regexp_count("piece", lit('"'))
        follows_newline = col("place.pos") > 0
        flagged_df = tokens_df.withColumn(
            "opens", (F.sum(quote_count).over(running_window) - quote_count) % 2 == 0
        )
        starts_field = col("opens")
        starts_row = col("opens") & follows_newline
        numbered_df = flagged_df.withColumn(
            "field_no", count_if(starts_field).over(running_window)
        )
        first_field = last(
            when(starts_row, struct("field_no", "piece")), ignorenulls=True
        ).over(running_window)
        separator = when(starts_field, "").when(follows_newline, "\n").otherwise(",")
        return numbered_df.withColumns(
            {"first": first_field, "row_no": count_if(starts_row).over(running_window)}
        ).select(
            "file",
            "place",
            "row_no",
            (col("field_no") - coalesce("first.field_no", lit(1))).alias("column_no"),
            col("first.piece").try_cast("date").alias("day"),
            concat(separator, "piece").alias("piece"),
        )
