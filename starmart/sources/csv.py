"""CSV I/O. Internal files are read by column position, and source files by header name."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substring,
    trim,
    when,
)
from pyspark.sql.types import StructType

from starmart.functions.arrays import array_literal
from starmart.functions.text import is_full_match
from starmart.operators.joins import broadcast_if_small, lookup_join
from starmart.operators.projection import prevent_filter_pushdown
from starmart.workspace import materialize

# Quotes are escaped by doubling, as in RFC 4180. Whitespace trimming is disabled because Spark
# would also strip tabs that are part of a value.
_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Readers drop a leading U+FEFF as a byte order mark. Spark quotes a first field that looks like a
# comment, so using U+FEFF as the comment character prevents it from starting a line.
_WRITE_OPTIONS = {**_DIALECT, "comment": "﻿"}

# Null is written as an empty field and an empty string as "". Spark reads both as null unless
# `nullValue` is a sentinel that matches no field. Headers are validated against the schema
# instead of just being skipped.
_READ_OPTIONS = {**_DIALECT, "nullValue": "\n<null>\n", "enforceSchema": False}

# A delimiter and quote character that cannot occur in a line make the CSV reader return whole
# lines. Unlike the text reader, it also skips each file's header.
_WHOLE_LINE_OPTIONS = {"sep": "\r\r", "quote": "\r", "escape": "\r", "header": True}

# Gzip files are not splittable, so cap the rows per file to limit the work of each read task.
GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}

_QUOTED_FIELD_PATTERN = r' *+"(?:[^"]++|"")*+" *+'


def write_csv(
    df: DataFrame,
    path: str,
    header: bool = False,
    by: Sequence[str] = (),
    gzip: bool = False,
) -> None:
    """Overwrite `path` with `df` as CSV, partitioned by `by`, with separate files per task."""
    writer = df.write.mode("overwrite").partitionBy(*by)
    writer.options(
        header=header, **_WRITE_OPTIONS, **(GZIP_OPTIONS if gzip else {})
    ).csv(path)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    header: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Read `write_csv` output losslessly. A `header` that does not match the schema is an error.

    Set `line_breaks` only if fields may contain newlines, since multiline files are not splittable.
    """
    reader = spark.read.schema(schema).options(**_READ_OPTIONS)
    return reader.csv(path, header=header, multiLine=line_breaks)


def read_by_header(
    spark: SparkSession,
    path: str | list[str],
    expected_columns: Sequence[str],
    include_extra: bool = False,
) -> DataFrame:
    """Read CSV files with varying layouts as strings, resolving columns by each file's header.

    The result has `expected_columns`, followed by all other columns if `include_extra` is set.
    Columns missing from a file are null, but a file with no expected columns is an error. Header
    names are trimmed and matched case-insensitively. Spaces around quoted fields are ignored, and
    values are otherwise preserved. Fields must not contain newlines, which keeps files splittable.

    A first pass finds the headers without parsing any rows. Only distinct headers are collected.
    """
    headers = materialize(_read_headers(spark, path), "csv_headers")
    layouts = sorted(
        header for (header,) in headers.select("header").distinct().collect()
    )
    column_names = {name.lower(): name for name in expected_columns}
    index_maps = []
    for layout in map(_parse_header, layouts):
        if not {name.lower() for name in layout} & {
            name.lower() for name in expected_columns
        }:
            raise ValueError(
                f"the CSV header {layout} names none of {list(expected_columns)}"
            )
        index_maps.append(
            {name.lower(): index for index, name in reversed(list(enumerate(layout)))}
        )
        for name in filter(None, layout if include_extra else []):
            column_names.setdefault(name.lower(), name)

    lines = (
        _create_recursive_reader(spark)
        .schema("line string")
        .options(**_WHOLE_LINE_OPTIONS)
        .csv(path)
    )
    lines = lines.select("line", col("_metadata.file_path").alias("file"))
    layout_no = lit(0)
    if len(layouts) > 1:
        header_index = (array_position(lit(layouts), col("header")) - 1).cast("int")
        file_layouts = headers.select("file", header_index.alias("layout_no"))
        lines, layout_no = lookup_join(
            lines, broadcast_if_small(file_layouts), ["file"]
        ), col("layout_no")

    def extract_field(name: str) -> Column:
        positions = array_literal(
            [index_map.get(name, -1) for index_map in index_maps or [{}]], "int"
        )
        return _unquote_field(get("cells", get(positions, layout_no)))

    tokenized = prevent_filter_pushdown(
        lines.withColumn("cells", _split_fields(col("line"))), ["cells"]
    )
    return tokenized.select(*map(extract_field, column_names)).toDF(
        *column_names.values()
    )


def _create_recursive_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.option("recursiveFileLookup", True)


def _read_headers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Return each file's first non-blank line, which the CSV reader skips as the header."""
    lines = (
        _create_recursive_reader(spark)
        .text(path)
        .filter(col("_metadata.file_block_start") == 0)
    )
    numbered_lines = lines.filter(col("value").rlike(r"[^\x00-\x20]")).select(
        col("_metadata.file_path").alias("file"),
        "value",
        monotonically_increasing_id().alias("at"),
    )
    return numbered_lines.groupBy("file").agg(min_by("value", "at").alias("header"))


def _parse_header(header: str) -> list[str]:
    fields = re.findall(r'(?: *"((?:[^"]|"")*)" *|([^,]*)),', f"{header},")
    return [
        (quoted.replace('""', '"') or unquoted).strip() for quoted, unquoted in fields
    ]


def _split_fields(line: Column) -> Column:
    """Split on commas outside quotes. Most lines have no quotes and use a plain split."""
    quote_aware_split = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_FIELD_PATTERN}|[^,]*),")
    )
    return when(line.contains('"'), quote_aware_split).otherwise(split(line, ","))


def _unquote_field(field: Column) -> Column:
    trimmed = trim(field)
    unescaped = replace(substring(trimmed, 2, length(trimmed) - 2), lit('""'), lit('"'))
    return when(
        field.contains('"') & is_full_match(field, _QUOTED_FIELD_PATTERN), unescaped
    ).when(field != "", field)
