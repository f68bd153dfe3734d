"""The baby-names fact table, parsed from lines such as `BQ,F,1987,Ovelith,23`."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower, trim

from starmart.functions.text import clean_text, split_comma_fields, whole_number
from starmart.operators.keys import add_surrogate_key
from starmart.workspace import materialize

LINE_FIELDS = ("birth_state_code", "gender", "birth_year", "birth_name", "popularity")

_FACT_COLUMNS = ("birth_year", "popularity", "birth_state_code", "gender", "birth_name")
_FACT_ORDER = ("birth_year", "birth_name", "popularity", "birth_state_code", "gender")


def parse_name_lines(lines_df: DataFrame) -> DataFrame:
    """Parse `raw_line` into cleaned, typed `LINE_FIELDS` columns. Unparseable values become null."""
    fields = split_comma_fields("raw_line", LINE_FIELDS)
    cleaned_df = lines_df.withColumns(
        {name: clean_text(field) for name, field in fields.items()}
    )
    return cleaned_df.withColumns(
        {
            "birth_year": whole_number(col("birth_year")),
            "birth_name": lower("birth_name"),
            "popularity": whole_number(col("popularity"), "bigint"),
        }
    )


def baby_names_fact(lines_df: DataFrame) -> DataFrame:
    """Build one fact row per line, including invalid and duplicate lines.

    Surrogate keys are ordered by year, name, count, state and gender.
    """
    # Materialize first: key assignment samples its input and would otherwise parse each line twice.
    fields_df = parse_name_lines(lines_df).select(*_FACT_COLUMNS)
    parsed_df = materialize(fields_df, "parsed_lines", compact=True)
    return add_surrogate_key(parsed_df, _FACT_ORDER, "baby_name_id", large=True)


def build_baby_names_as_text(lines_df: DataFrame) -> DataFrame:
    """Assign surrogate keys like `baby_names_fact`, but keep all fields as trimmed strings.

    As a result, a count of `10` sorts before `9`, and empty fields remain empty strings.
    """
    fields = split_comma_fields("raw_line", LINE_FIELDS)
    trimmed_df = lines_df.select(
        *[trim(fields[name]).alias(name) for name in _FACT_COLUMNS]
    )
    normalized_df = trimmed_df.withColumn("birth_name", lower("birth_name"))
    return add_surrogate_key(normalized_df, _FACT_ORDER, "baby_name_id")
