"""Readers for drop folders of CSV files whose schema and data quality vary by file.

Spark's CSV reader applies one header to a whole folder, so these files are processed as a table of
lines instead: `fichier` (a path ending in `<extract>/<name>.csv`), `num_ligne` (1-based) and
`ligne`. No step requires a whole file in a single task, regardless of its size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_remove,
    array_size,
    bit_xor,
    coalesce,
    col,
    concat,
    count,
    get,
    isnotnull,
    isnull,
    left,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    to_json,
    transform,
    url_decode,
    when,
    xxhash64,
)

from quaystar.functions.csv_lines import clean_line, parse_fields, unescape
from quaystar.functions.measures import any_of, sum_if
from quaystar.model import EXTRACTS, Extract
from quaystar.operators.cleaning import REJECTED, validate_rows
from quaystar.operators.columns import with_columns_once
from quaystar.operators.joins import KEY_ROWS, Lookup, join_dimension, key_row_count
from quaystar.runtime import materialize

LINE_SCHEMA = "fichier string, num_ligne bigint, ligne string"
# Table name and root path of the drop folder delivered with the extracts, already split into lines.
LINES_TABLE = "lignes_csv"
LINES_ROOT = "depot"


def read_lines_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read drop folder lines from the Parquet table stored alongside the extracts."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/{LINES_TABLE}.parquet")


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read the files matching `root/<extract>/<name>.csv` as numbered lines.

    Large files are read in blocks by multiple tasks. Each line number is the line's position in its
    block plus the line count of all preceding blocks.
    """
    relative_path = regexp_extract("_metadata.file_path", "/[^/]+/[^/]+$", 0)
    decoded_path = url_decode(replace(relative_path, lit("+"), lit("%2B")))
    lines_df = materialize(
        spark.read.text(f"{root}/*/*.csv", lineSep="\n").select(
            concat(lit(root), decoded_path).alias("fichier"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            col("value").alias("ligne"),
        )
    )
    cumulative_count = F.sum(KEY_ROWS).over(
        Window.partitionBy("fichier").orderBy("block")
    )
    blocks_df = (
        lines_df.groupBy("fichier", "block")
        .agg(key_row_count(), F.min("serial").alias("first_serial"))
        .withColumn("first_number", cumulative_count - col(KEY_ROWS) + 1)
    )
    line_number = col("first_number") + col("serial") - col("first_serial")
    joined_df = Lookup(blocks_df, ["fichier", "block"]).attach(lines_df)
    return joined_df.select("fichier", line_number.alias("num_ligne"), "ligne")


def split_into_cells(lines_df: DataFrame, extract: Extract, root: str) -> DataFrame:
    """Parse the data lines of files under `root/<extract>/` into the extract's raw columns.

    Each file's header determines column positions. Unknown names are ignored, and duplicate names
    use the first occurrence. Missing columns and missing trailing fields are null. Empty lines are
    skipped. `problem` holds the parse error, or null if there is none.
    """
    lines_df = lines_df.filter(_is_in_extract_folder(root, extract))
    position_columns = {name: f"place_of_{name}" for name in extract.columns}
    data_df = _header_layouts(lines_df, position_columns, extract.separator).attach(
        lines_df.filter(~_is_header())
    )
    data_df = with_columns_once(data_df, {"content": _line_content()}).filter(
        col("content") != ""
    )
    cells = {
        name: unescape(get("fields", col(position) - 1))
        for name, position in position_columns.items()
    }
    parsed_df = with_columns_once(
        data_df, {"fields": parse_fields(col("content"), extract.separator)}
    )
    validated_df = with_columns_once(
        parsed_df, {"problem": _parse_error(col("header_fields")), **cells}
    )
    return validated_df.select("fichier", "num_ligne", "ligne", "problem", *cells)


def validate_lines(parsed_df: DataFrame, extract: Extract) -> DataFrame:
    """Validate and deduplicate the output of `split_into_cells`, counting source lines in `copies`.

    Each unparseable or malformed line also produces a row with a `rejected` struct containing its
    file, line number, raw text, `problem` and, if it could be parsed, `malformed_columns`.
    """
    rejected = col(REJECTED)
    rejection_details = struct(
        *(rejected[name].alias(name) for name in ("fichier", "num_ligne", "ligne")),
        coalesce(rejected.problem, lit("malformed_cell")).alias("problem"),
        when(isnull(rejected.problem), rejected.malformed_columns).alias(
            "malformed_columns"
        ),
    )
    return (
        validate_rows(parsed_df, extract, isnotnull("problem"))
        .groupBy(*extract.columns, REJECTED)
        .agg(count("*").alias("copies"))
        .withColumn(REJECTED, when(isnotnull(rejected), rejection_details))
    )


def split_by_file_header(lines_df: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Parse files with unknown schemas and return their header layouts and data lines.

    A layout is a `folder` and a header's sorted column `names`, identified by `layout_id`. Each
    line's `cells` follow that order, with nulls for missing trailing fields. If a line cannot be
    parsed, or its file's header is missing, malformed, or has empty or duplicate names, it has a
    `problem` and its raw text instead. Empty lines and repeated headers are skipped.
    """
    parsed_df = with_columns_once(lines_df, {"content": _line_content()})
    parsed_df = with_columns_once(
        parsed_df, {"fields": transform(_fields_by_folder(root), unescape)}
    )
    header = col("header")
    names = col("names")
    folder = col("folder")
    distinct_names = array_distinct(array_remove(transform(header, lower), ""))
    headers_df = (
        parsed_df.filter(_is_header())
        .select(
            "fichier",
            col("fields").alias("header"),
            sort_array("fields").alias("names"),
        )
        .filter(array_size(distinct_names) == array_size(header))
        .withColumn("folder", regexp_replace("fichier", r"/?[^/]*\z", ""))
        .withColumn("layout_id", left(md5(to_json(struct(folder, names))), lit(16)))
        .withColumn(
            "places", transform(names, lambda name: array_position(header, name) - 1)
        )
    )
    line_counts_df = lines_df.groupBy("fichier").agg(key_row_count())
    file_lookup = Lookup(
        line_counts_df.join(headers_df, "fichier", "left"), ["fichier"]
    )

    is_data = (col("content") != "") & ~col("fields").eqNullSafe(header)
    parse_error = _parse_error(array_size(header))
    cells = transform("places", lambda index: get("fields", index))
    data_df = file_lookup.attach(parsed_df).filter(is_data | isnull(header))
    return file_lookup.table.select(
        folder, "layout_id", names
    ).dropna().distinct(), data_df.select(
        "fichier",
        "num_ligne",
        when(isnotnull(parse_error), col("ligne")).alias("ligne"),
        parse_error.alias("problem"),
        when(isnull(parse_error), cells).alias("cells"),
        "layout_id",
    )


def audit_files(lines_df: DataFrame, root: str) -> DataFrame:
    """Return each file's header field count, line counts by category, and `first_copy`.

    `first_copy` is the smallest path among files with identical lines. Files are compared by line
    count and a 128-bit digest of per-line hashes, which can be aggregated in any order.
    """
    field_count = when(col("content") == "", 0).otherwise(
        array_size(_fields_by_folder(root))
    )
    line_hashes = {
        f"hash_{seed}": xxhash64(lit(seed), "num_ligne", "ligne") for seed in (1, 2)
    }
    line_stats_df = (
        with_columns_once(lines_df, {"content": _line_content()})
        .groupBy("fichier", _is_header().alias("is_header"), field_count.alias("width"))
        .agg(
            count("*").alias("lines"),
            *(
                bit_xor(line_hash).alias(name)
                for name, line_hash in line_hashes.items()
            ),
        )
    )
    file_stats_df = materialize(
        _count_line_shapes(
            line_stats_df, struct(F.sum("lines"), *map(bit_xor, line_hashes))
        )
    )
    first_copies_df = file_stats_df.groupBy("digest").agg(
        F.min("fichier").alias("first_copy")
    )
    return join_dimension(file_stats_df, first_copies_df, ["digest"]).drop("digest")


def _header_layouts(
    lines_df: DataFrame, position_columns: Mapping[str, str], separator: str
) -> Lookup:
    """Build a per-file lookup of header field count and 1-based column positions (0 if missing)."""
    names = transform(parse_fields(_line_content(), separator), unescape)
    headers_df = lines_df.filter(_is_header()).select("fichier", names.alias("names"))
    line_counts_df = lines_df.groupBy("fichier").agg(key_row_count())
    layouts_df = line_counts_df.join(headers_df, "fichier", "left").select(
        "fichier",
        KEY_ROWS,
        array_size("names").alias("header_fields"),
        *(
            array_position("names", name).alias(position)
            for name, position in position_columns.items()
        ),
    )
    return Lookup(layouts_df, ["fichier"])


def _count_line_shapes(line_stats_df: DataFrame, digest: Column) -> DataFrame:
    """Count each file's lines by category, comparing its distinct field counts to the header's."""
    field_count = col("width")
    expected_count = col("header_fields")
    header_field_count = F.max(when(col("is_header") & (field_count > 0), field_count))
    category = (
        when(col("is_header"), "header")
        .when(field_count == 0, "empty")
        .when(field_count.isNull() | expected_count.isNull(), "broken")
        .when(field_count < expected_count, "short")
        .when(field_count > expected_count, "long")
        .otherwise("ok")
    )
    return (
        line_stats_df.withColumn(
            "header_fields", header_field_count.over(Window.partitionBy("fichier"))
        )
        .withColumn("shape", category)
        .groupBy("fichier", "header_fields")
        .agg(
            *(
                sum_if(col("shape") == name, "lines").alias(f"n_{name}")
                for name in ("empty", "broken", "short", "long", "ok")
            ),
            digest.cast("string").alias("digest"),
        )
    )


def _fields_by_folder(root: str) -> Column:
    """Parse `content` using the separator of its folder's extract, defaulting to a comma."""
    fields = parse_fields(col("content"), ",")
    for separator in sorted({extract.separator for extract in EXTRACTS} - {","}):
        uses_separator = any_of(
            _is_in_extract_folder(root, e) for e in EXTRACTS if e.separator == separator
        )
        fields = when(
            uses_separator, parse_fields(col("content"), separator)
        ).otherwise(fields)
    return fields


def _parse_error(header_field_count: Column) -> Column:
    """Return the parse error code for a line's `fields`, or null if there is no error."""
    return (
        when(isnull(header_field_count), "unreadable_header")
        .when(isnull("fields"), "broken_quotes")
        .when(array_size("fields") > header_field_count, "too_many_fields")
    )


def _is_in_extract_folder(root: str, extract: Extract) -> Column:
    return col("fichier").startswith(f"{root}/{extract.name}/")


def _is_header() -> Column:
    return col("num_ligne") == 1


def _line_content() -> Column:
    return clean_line(col("ligne"), _is_header())
