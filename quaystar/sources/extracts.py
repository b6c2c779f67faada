"""Readers for raw extracts. Values are read as strings, without type inference."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    every,
    get,
    isnull,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from quaystar.functions.csv_lines import (
    parse_fields,
    is_valid_record_fragment,
    unescape,
)
from quaystar.functions.measures import any_of
from quaystar.model import RECEIVED_AT, Extract
from quaystar.operators.cleaning import UNREADABLE_LINE, clean_rows
from quaystar.operators.columns import with_columns_once
from quaystar.runtime import path_exists, run_concurrently

FORMATS = ("csv", "parquet")

type RawExtracts = Sequence[tuple[Extract, DataFrame]]


class ExtractError(Exception):
    """An extract is missing or does not match its definition."""


def raw_schema(extract: Extract) -> StructType:
    """Return a schema of string columns, plus an arrival timestamp for restated extracts."""
    schema = StructType([StructField(name, StringType()) for name in extract.columns])
    return schema.add(RECEIVED_AT, TimestampNTZType()) if extract.restated else schema


def csv_options(separator: str) -> dict[str, str | bool]:
    """Return the extracts' CSV options: UTF-8, a header, doubled quotes and preserved whitespace.

    Column pruning is disabled so that field counts are checked even when few columns are selected.
    """
    return {
        "header": True,
        "sep": separator,
        "encoding": "UTF-8",
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "enforceSchema": False,
        "columnPruning": False,
        "columnNameOfCorruptRecord": UNREADABLE_LINE,
    }


@dataclass(frozen=True)
class ExtractFolder:
    """A folder containing each extract as `<name>.<format>`, a file or a folder of part files.

    A CSV line with malformed quotes is marked corrupt without affecting other lines. Set
    `multiline` if quoted fields may contain line breaks. In that mode, a malformed quote makes
    record boundaries ambiguous and fails the load. Spark also cannot split multiline files, so
    large extracts should be delivered as many part files.

    `elsewhere` overrides the source folder for individual extracts, keyed by extract name.
    """

    path: str
    format: str = "csv"
    multiline: bool = False
    elsewhere: Mapping[str, str] | None = None

    def __post_init__(self):
        if not self.path:
            raise ValueError("the folder of the extracts is not set")
        if self.format not in FORMATS:
            raise ValueError(
                f"extracts are {' or '.join(FORMATS)}, not {self.format!r}"
            )

    @classmethod
    def holding(cls, spark: SparkSession, path: str, extract: Extract) -> Self:
        """Create an instance for `path`: Parquet if `extract` exists in that format, else CSV."""
        parquet_folder = cls(path, "parquet")
        return (
            parquet_folder
            if path_exists(spark, parquet_folder.location(extract))
            else cls(path)
        )

    def location(self, extract: Extract) -> str:
        folder = (self.elsewhere or {}).get(extract.name, self.path)
        return f"{folder.rstrip('/')}/{extract.name}.{self.format}"

    def read(self, spark: SparkSession, extract: Extract) -> DataFrame:
        """Read the raw extract, failing fast if it is missing or its columns do not match."""
        read_fn = self._read_csv if self.format == "csv" else self._read_parquet
        try:
            return read_fn(spark, extract)
        except AnalysisException as error:
            raise ExtractError(
                f"cannot read {self.location(extract)}: {error}"
            ) from error

    def read_all(self, spark: SparkSession, extracts: Sequence[Extract]) -> RawExtracts:
        """Return each extract paired with its raw DataFrame. Raises if any read fails."""
        raw_dfs = run_concurrently(
            spark, (partial(self.read, spark, extract) for extract in extracts)
        )
        return list(zip(extracts, raw_dfs))

    def read_stream(
        self,
        spark: SparkSession,
        extract: Extract,
        max_files_per_trigger: int | None = None,
    ) -> DataFrame:
        """Stream raw rows from part files as they arrive in the extract's folder.

        CSV columns must be in the extract's order; any other header fails the stream.
        """
        reader = spark.readStream.format(self.format)
        schema = raw_schema(extract)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if self.format == "csv":
            return self._csv_cells(reader, extract, schema.names, schema.names)
        return reader.schema(schema).load(self.location(extract))

    def _read_csv(self, spark: SparkSession, extract: Extract) -> DataFrame:
        location = self.location(extract)
        expected_names = raw_schema(extract).names
        header_names = (
            spark.read.options(**self._csv_options(extract)).csv(location).columns
        )
        column_names = [name.strip('"') for name in header_names]
        if sorted(column_names) != sorted(expected_names):
            raise ExtractError(
                f"{location} has the columns {column_names}, not {expected_names}"
            )
        if self.multiline:
            _validate_quotes(spark, location, extract.separator)
        return self._csv_cells(spark.read, extract, header_names, column_names)

    def _csv_options(self, extract: Extract) -> dict[str, str | bool]:
        """Return CSV options that either fail on malformed quotes or disable quote handling.

        Spark would otherwise silently parse malformed quotes on a best-effort basis.
        """
        if self.multiline:
            quote_options = {"multiLine": True, "unescapedQuoteHandling": "RAISE_ERROR"}
        else:
            quote_options = {"quote": "", "escape": ""}
        return csv_options(extract.separator) | quote_options

    def _csv_cells(
        self,
        reader: DataFrameReader | DataStreamReader,
        extract: Extract,
        header_names: Sequence[str],
        column_names: Sequence[str],
    ) -> DataFrame:
        """Read raw CSV rows, renaming the columns from `header_names` to `column_names`."""
        string_schema = StructType(
            [StructField(name, StringType()) for name in header_names]
        )
        schema = string_schema.add(UNREADABLE_LINE, StringType())
        reader = reader.options(**self._csv_options(extract)).schema(schema)
        df = reader.csv(self.location(extract)).toDF(*column_names, UNREADABLE_LINE)
        if self.multiline:
            spans_multiple_lines = col(UNREADABLE_LINE).rlike(r"[^\r\n][\r\n]++[^\r\n]")
            quote_error = raise_error(f"{self.location(extract)} has an unclosed quote")
            df = df.filter(when(spans_multiple_lines, quote_error).otherwise(True))
        else:
            df = _reparse_quoted_lines(df, column_names, extract.separator)
        columns = (
            col(field.name).try_cast(field.dataType) for field in raw_schema(extract)
        )
        if extract.restated:
            has_invalid_timestamp = isnull(
                col(RECEIVED_AT).try_cast(TimestampNTZType())
            )
            corrupt_record = when(
                has_invalid_timestamp,
                _reconstruct_line(column_names, extract.separator),
            )
            df = df.withColumn(
                UNREADABLE_LINE, coalesce(UNREADABLE_LINE, corrupt_record)
            )
        return df.select(*columns, UNREADABLE_LINE)

    def _read_parquet(self, spark: SparkSession, extract: Extract) -> DataFrame:
        """Read a Parquet extract and check that it has all required columns.

        With an explicit read schema, a missing column would be null and invalidate every row.
        """
        location = self.location(extract)
        schema = raw_schema(extract)
        df = spark.read.parquet(location)
        if not set(schema.names) <= set(df.columns):
            raise ExtractError(
                f"{location} has the columns {df.columns}, not {schema.names}"
            )
        return df.to(schema)


def read_raw(spark: SparkSession, folder: str, extract: Extract) -> DataFrame:
    """Read a raw extract from `folder`, preferring Parquet and falling back to CSV."""
    return ExtractFolder.holding(spark, folder, extract).read(spark, extract)


def read_all_raw(
    spark: SparkSession, folder: str, extracts: Sequence[Extract]
) -> RawExtracts:
    """Read several extracts of the same format, pairing each with its raw DataFrame."""
    return ExtractFolder.holding(spark, folder, extracts[0]).read_all(spark, extracts)


def read_clean(spark: SparkSession, folder: str, extract: Extract) -> DataFrame:
    """Read an extract from `folder` and return its cleaned rows."""
    return clean_rows(read_raw(spark, folder, extract), extract)


def _reconstruct_line(column_names: Sequence[str], separator: str) -> Column:
    """Reconstruct the raw line that was split into `column_names` at every separator."""
    return coalesce(UNREADABLE_LINE, array_join(array(*column_names), separator, ""))


def _reparse_quoted_lines(
    df: DataFrame, column_names: Sequence[str], separator: str
) -> DataFrame:
    """Reparse lines that contain quotes using strict quoting rules."""
    line = _reconstruct_line(column_names, separator)
    fields = col("fields")
    has_quote = any_of(
        col(name).contains('"') for name in (*column_names, UNREADABLE_LINE)
    )
    df = with_columns_once(df, {"quoted": when(has_quote, line)})
    df = with_columns_once(df, {"fields": parse_fields(col("quoted"), separator)})
    cells = {
        name: when(isnull(fields), col(name)).otherwise(unescape(get(fields, index)))
        for index, name in enumerate(column_names)
    }
    field_count_matches = array_size(fields).eqNullSafe(len(column_names))
    corrupt_record = when(~field_count_matches, coalesce("quoted", UNREADABLE_LINE))
    return with_columns_once(df, {**cells, UNREADABLE_LINE: corrupt_record})


def _validate_quotes(spark: SparkSession, location: str, separator: str) -> None:
    """Raise if a file has an odd number of quotes or a line that is not a valid record fragment."""
    line = col("value")
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    is_valid = (F.sum(quote_count) % 2 == 0) & every(
        is_valid_record_fragment(line, separator)
    )
    lines_by_file = (
        spark.read.text(location)
        .filter(line.contains('"'))
        .groupBy("_metadata.file_path")
    )
    if (
        invalid_file := lines_by_file.agg(is_valid.alias("is_sound"))
        .filter("NOT is_sound")
        .first()
    ):
        raise ExtractError(f"{invalid_file.file_path} has an unclosed or stray quote")
