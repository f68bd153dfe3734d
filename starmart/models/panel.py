"""Panel regression for the average effect of storms on births, with name and year fixed effects."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    log,
    sort_array,
    when,
)

from starmart.analytics.effects import NAME_YEAR_KEY
from starmart.analytics.storms import get_max_category_by_name_and_year
from starmart.plans.wind_scale import MAJOR_CATEGORY
from starmart.quality.names import LAST_YEAR
from starmart.sources.literal import create_local_dataframe
from starmart.workspace import materialize

EXPOSURES = ("below_hurricane", "hurricane", "major")

# Regression terms are ordered as the exposure indicators followed by the outcome.
_OUTCOME_INDEX = len(EXPOSURES)
_TERM_INDICES = range(_OUTCOME_INDEX + 1)

# Relative residual tolerance. The error in the estimated effects is roughly its square.
_TOLERANCE = 1e-7


def estimate_exposure_effects(storms: DataFrame, yearly_births: DataFrame) -> DataFrame:
    """Regress log births on the previous year's storm exposure, with name and year fixed effects.

    By the Frisch-Waugh-Lovell theorem, it is enough to partial both fixed effects out of each term.
    Name effects are removed by demeaning. Year effects are solved by conjugate gradient, with one
    distributed aggregation per iteration, so the driver holds only a few values per year. Effects
    that are not identifiable from the data are null.
    """
    raw_terms = [
        *(col("exposure").eqNullSafe(n).cast("int") for n in range(_OUTCOME_INDEX)),
        col("outcome"),
    ]
    demeaned = array(
        *[term - avg(term).over(Window.partitionBy("birth_name")) for term in raw_terms]
    )
    panel = materialize(
        _build_panel(storms, yearly_births).withColumn("terms", demeaned), "panel"
    )
    spans = panel.groupBy("birth_name").agg(
        sort_array(collect_list("birth_year")).alias("years")
    )
    spans = materialize(spans.groupBy("years").count(), "name_years")

    term = col("terms")
    yearly_stats = panel.groupBy("birth_year").agg(
        count("*"),
        array(*[F.sum(indicator) for indicator in raw_terms[:_OUTCOME_INDEX]]),
        array(*[F.sum(term[i]) for i in _TERM_INDICES]),
        array(
            *[
                array(*[F.sum(term[i] * term[j]) for j in _TERM_INDICES])
                for i in _TERM_INDICES
            ]
        ),
    )
    year_counts = np.ones((LAST_YEAR + 1, 1))
    sums = np.zeros((LAST_YEAR + 1, len(_TERM_INDICES)))
    exposure_counts = np.zeros(_OUTCOME_INDEX, int)
    gram = np.zeros((len(_TERM_INDICES),) * 2)
    for (
        year,
        row_count,
        year_exposure_counts,
        year_sums,
        year_gram,
    ) in yearly_stats.collect():
        year_counts[year], sums[year] = row_count, year_sums
        exposure_counts += year_exposure_counts
        gram += year_gram

    year_effects, residual = _solve_conjugate_gradient(
        partial(_sum_demeaned_by_year, spans), sums, year_counts, gram.diagonal()
    )
    effects = _solve_normal_equations(
        gram - sums.T @ year_effects - year_effects.T @ residual, exposure_counts
    )
    return create_local_dataframe(
        storms.sparkSession,
        zip(EXPOSURES, exposure_counts, effects),
        "exposure string, observation_count bigint, effect double",
    )


def _build_panel(storms: DataFrame, yearly_births: DataFrame) -> DataFrame:
    category = col("storm_category")
    exposure = (
        when(category >= MAJOR_CATEGORY, 2)
        .when(category >= 1, 1)
        .when(category == 0, 0)
    )
    joined = yearly_births.join(
        get_max_category_by_name_and_year(storms, lags=[1]), list(NAME_YEAR_KEY), "left"
    )
    return joined.select(
        *NAME_YEAR_KEY, exposure.alias("exposure"), log("births").alias("outcome")
    )


def _sum_demeaned_by_year(spans: DataFrame, levels: np.ndarray) -> np.ndarray:
    """Map the year effects in `levels` to observations, demean them by name, and sum by year."""

    # Nested and self-contained, so that executors can run it without this package installed.
    def sum_partition(batches):
        sums = np.zeros_like(levels)
        for batch in batches:
            years = batch["years"].flatten().to_numpy()
            span_ids = batch["years"].value_parent_indices().to_numpy()
            name_counts = batch["count"].to_numpy()[span_ids]
            lengths = np.bincount(span_ids)
            for total, effects in zip(sums.T, levels.T):
                demeaned = (
                    effects[years]
                    - (np.bincount(span_ids, effects[years]) / lengths)[span_ids]
                )
                total += np.bincount(years, name_counts * demeaned, len(total))
        nonzero_years = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            {
                "year": nonzero_years,
                "sums": pa.array(list(sums[nonzero_years]), pa.list_(pa.float64())),
            }
        )

    partial_sums = spans.mapInArrow(sum_partition, "year long, sums array<double>")
    totals = partial_sums.groupBy("year").agg(
        *[F.sum(col("sums")[i]) for i in _TERM_INDICES]
    )
    sums = np.zeros_like(levels)
    for year, *year_sums in totals.collect():
        sums[year] = year_sums
    return sums


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    scale: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Solve `matvec(solution) = rhs` for each column, and return the solution and the residual."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    norm_sq = (residual**2 / preconditioner).sum(axis=0)
    for _ in range(2 * len(rhs)):
        unconverged = norm_sq > _TOLERANCE**2 * np.maximum(scale, 1)
        if not unconverged.any():
            return solution, residual
        product = matvec(direction)
        step = (
            unconverged
            * norm_sq
            / np.where(unconverged, (direction * product).sum(axis=0), 1)
        )
        solution = solution + step * direction
        residual = residual - step * product
        prev_norm_sq = np.where(unconverged, norm_sq, np.inf)
        norm_sq = (residual**2 / preconditioner).sum(axis=0)
        direction = residual / preconditioner + norm_sq / prev_norm_sq * direction
    raise ArithmeticError("the year effects did not converge")


def _solve_normal_equations(gram: np.ndarray, counts: np.ndarray) -> list[float | None]:
    """Solve possibly singular normal equations, returning None for unidentifiable coefficients."""
    scale = 1 / np.sqrt(np.maximum(counts, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[:_OUTCOME_INDEX, :_OUTCOME_INDEX] * np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > 1e-10
    range_basis = eigenvectors[:, is_nonzero]
    null_basis = eigenvectors[:, ~is_nonzero]
    coordinates = (
        range_basis.T
        @ (gram[:_OUTCOME_INDEX, _OUTCOME_INDEX] * scale)
        / eigenvalues[is_nonzero]
    )
    solution = scale * (range_basis @ coordinates)
    null_space_norms = np.linalg.norm(null_basis, axis=1)
    return [
        float(value) if norm < 1e-7 else None
        for value, norm in zip(solution, null_space_norms)
    ]
