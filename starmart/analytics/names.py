"""Baby name analytics: trends, top names, lifecycles, diversity and similarity between states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    exp,
    first,
    inline,
    lag,
    least,
    lit,
    log,
    map_from_entries,
    max_by,
    sqrt,
    struct,
    try_element_at,
    when,
)

from starmart.functions.time import decade_of
from starmart.operators.aggregates import get_top_n_per_key
from starmart.operators.gram import compute_gram_matrices
from starmart.operators.joins import broadcast_if_small, lookup_join
from starmart.plans.states import state_ref, with_state_name
from starmart.quality.names import sum_births_by, sum_births_high_cardinality
from starmart.workspace import materialize

TOP_N = 5


def aggregate_yearly_births(births: DataFrame) -> DataFrame:
    """Sum each name's births per year, over all states and genders."""
    return sum_births_by(births, "birth_name", "birth_year")


def _build_births_histogram(
    name_counts: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate each group's names into one row per distinct `births` count.

    Each row has the number of `names` with that count, cumulative totals for higher counts
    (`names_above`, `births_above`) and the group total (`group_births`). A group with n births has
    fewer than sqrt(2n) rows, so ranking them in one task is cheap regardless of name cardinality.
    """
    histogram = name_counts.groupBy(*group_keys, "births").agg(
        count("*").alias("names")
    )
    bin_births = col("names") * col("births")
    descending_window = Window.partitionBy(*group_keys).orderBy(desc("births"))
    return histogram.withColumns(
        {
            "names_above": F.sum("names").over(descending_window) - col("names"),
            "births_above": F.sum(bin_births).over(descending_window) - bin_births,
            "group_births": F.sum(bin_births).over(Window.partitionBy(*group_keys)),
        }
    )


def compute_national_trends(births: DataFrame) -> DataFrame:
    """Compute births, share and rank by name, year and gender, with prior-year births and rank."""
    group_keys = ["birth_year", "gender"]
    national_births = materialize(
        births.groupBy(*group_keys, "birth_name").agg(
            F.sum("births").alias("births"),
            count_distinct("birth_state_code").alias("state_count"),
        ),
        "national_births",
    )
    ranked = lookup_join(
        national_births,
        _build_births_histogram(national_births, group_keys),
        [*group_keys, "births"],
    ).select(
        *national_births.columns,
        (col("births") / col("group_births")).alias("share"),
        (col("names_above") + 1).cast("int").alias("name_rank"),
    )
    year_window = Window.partitionBy("birth_name", "gender").orderBy("birth_year")

    def get_prior_year_value(column: str) -> Column:
        is_consecutive = lag("birth_year").over(year_window) == col("birth_year") - 1
        return when(is_consecutive, lag(column).over(year_window))

    return ranked.withColumns(
        {
            "previous_births": coalesce(get_prior_year_value("births"), lit(0)),
            "previous_rank": get_prior_year_value("name_rank"),
        }
    )


def get_top_names(
    births: DataFrame, states: DataFrame, top_n: int = TOP_N
) -> DataFrame:
    """Return the top names per state, year and gender, with their share of the group's births."""
    group_keys = ["birth_state_code", "birth_year", "gender"]
    counts = sum_births_high_cardinality(births)
    totals = sum_births_by(counts, *group_keys).withColumnRenamed(
        "births", "group_births"
    )
    top_names = get_top_n_per_key(
        counts, group_keys, [desc("births"), "birth_name"], top_n, "place"
    )
    return with_state_name(
        lookup_join(top_names, totals, group_keys), "birth_state_code", states
    ).select(
        *group_keys,
        "place",
        "state_name",
        "birth_name",
        "births",
        (col("births") / col("group_births")).alias("share"),
    )


def summarize_lifecycles(births: DataFrame) -> DataFrame:
    """Summarize each name's first, peak and last year, longest run, state count and gender split."""
    year = col("birth_year")
    # Aggregate by name and year, and by name and state, in one pass. State rows have a null year.
    subtotals = births.groupingSets(
        [["birth_name", "birth_year"], ["birth_name", "birth_state_code"]],
        "birth_name",
        "birth_year",
        "birth_state_code",
    ).agg(
        F.sum("births").alias("births"),
        F.sum(when(col("gender") == "F", col("births")).otherwise(0)).alias("female"),
    )
    year_window = Window.partitionBy("birth_name").orderBy(year)
    is_run_start = ~lag(year).over(year_window).eqNullSafe(year - 1)
    with_run_lengths = subtotals.withColumn(
        "start", when(is_run_start, year)
    ).withColumn("run", year - F.max("start").over(year_window) + 1)
    yearly_births = when(year.isNotNull(), col("births"))
    return with_run_lengths.groupBy("birth_name").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        max_by(year, struct(yearly_births, -year)).alias("peak_year"),
        F.max(yearly_births).alias("peak_births"),
        F.sum(yearly_births).alias("births"),
        F.max("run").alias("longest_run"),
        count("birth_state_code").alias("state_count"),
        (F.sum(when(year.isNotNull(), col("female"))) / F.sum(yearly_births)).alias(
            "female_share"
        ),
    )


def compute_diversity(births: DataFrame) -> DataFrame:
    """Compute name diversity metrics per state and year; `effective_names` is exp(entropy)."""
    group_keys = ["birth_state_code", "birth_year"]
    histogram = _build_births_histogram(
        sum_births_high_cardinality(births, [*group_keys, "birth_name"]), group_keys
    )
    share = col("births") / col("group_births")
    births_to_half = col("group_births") / 2 - col("births_above")
    names_for_half = col("names_above") + ceil(births_to_half / col("births"))
    entropy = F.sum(-col("names") * share * log(share))
    return histogram.groupBy(*group_keys).agg(
        F.sum("names").alias("name_count"),
        F.max("group_births").alias("births"),
        least(exp(entropy), F.sum("names").cast("double")).alias("effective_names"),
        F.max(when(births_to_half > 0, names_for_half)).alias("names_for_half"),
        F.max(share).alias("top_share"),
    )


def compute_state_similarity(births: DataFrame, states: DataFrame) -> DataFrame:
    """Compute the pairwise cosine similarity of states' births per name, for each decade.

    A name's births in a decade form a vector indexed by state. The Gram matrix of these vectors
    provides all dot products and norms, which avoids generating a row per name and state pair.
    """
    state_ids = broadcast_if_small(
        state_ref(states).select("state_code", col("state_id").cast("int"))
    )
    decade = decade_of(col("birth_year")).alias("group")
    vectors = (
        sum_births_by(births, decade, "birth_name", "birth_state_code")
        .join(state_ids.toDF("birth_state_code", "position"), "birth_state_code")
        .groupBy("group", "birth_name")
        .agg(collect_list(struct("position", "births")).alias("entries"))
        .select(
            "group",
            col("entries.position").alias("positions"),
            col("entries.births").cast("array<double>").alias("values"),
        )
    )
    # A decade's matrix has at most one entry per state pair, regardless of name cardinality.
    diagonal = when(col("i") == col("j"), struct("j", col("product").alias("square")))
    matrix_rows = (
        compute_gram_matrices(vectors)
        .withColumn(
            "diagonal", collect_list(diagonal).over(Window.partitionBy("group"))
        )
        .groupBy("group", "i")
        .agg(
            first("diagonal").alias("diagonal"),
            map_from_entries(
                collect_list(struct("j", struct("product", "shared")))
            ).alias("entries"),
        )
    )
    pair_entry, diagonal_entry = (
        try_element_at("entries", col(index_column)) for index_column in ("j", "i")
    )
    cosine = pair_entry["product"] / sqrt(diagonal_entry["product"] * col("square"))
    return (
        matrix_rows.select("group", "i", "entries", inline("diagonal"))
        .join(state_ids.toDF("state_a", "i"), "i")
        .join(state_ids.toDF("state_b", "j"), "j")
        .filter(col("state_a") < col("state_b"))
        .select(
            col("group").alias("decade"),
            "state_a",
            "state_b",
            coalesce(pair_entry["shared"], lit(0)).alias("shared_names"),
            coalesce(cosine, lit(0.0)).alias("similarity"),
        )
    )
