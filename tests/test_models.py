"""Test models on holdout accuracy, against brute-force references, and on synthetic effects."""

from __future__ import annotations

import tracemalloc
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starmart.analytics.names import aggregate_yearly_births
from starmart.analytics.storms import storm_summary
from starmart.catalog import JOBS
from starmart.models import (
    clusters,
    counterfactual,
    forecast,
    hurricanes,
    jobs,
    panel,
    wind,
)
from starmart.models.fitting import is_held_out
from starmart.quality.names import load_landed_births
from starmart.quality.storms import load_landed_points
from tests.landed import make_name_line, make_track_row
from tests.support import (
    assert_same_rows,
    query_definition,
    parametrize_data_dir,
    collect_sorted_rows,
)

MODEL_JOBS = [name for name, job in JOBS.items() if job.__module__ == jobs.__name__]
YEARLY_COUNTS_SQL = (
    "SELECT birth_name, birth_year, sum(births) FROM defined GROUP BY ALL"
)


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def get_yearly_counts(data_dir) -> dict[tuple[str, int], int]:
    return {
        (name, year): n
        for name, year, n in query_definition(
            data_dir, "name_counts", YEARLY_COUNTS_SQL
        )
    }


@pytest.mark.parametrize("name", MODEL_JOBS)
@pytest.mark.parametrize("size", [0, 1, 2])
def test_models_handle_empty_or_minimal_training_data(spark, land, name, size):
    data_dir = land(
        name_lines=[
            make_name_line("Anna", year, 100)
            for year in (2000, 2001, 2008, 2009)[: 2 * size]
        ],
        storm_tracks=[
            make_track_row(hour, id=f"KV01200{n}")
            for n in range(size)
            for hour in (0, 6)
        ],
    )
    values = [v for row in JOBS[name](spark, data_dir).collect() for v in row]
    assert all(np.isfinite(value) for value in values if isinstance(value, float))


@parametrize_data_dir("medium", "awkward")
def test_winds_are_estimated_for_holdout_points_and_missing_values(spark, data_dir):
    query = """
        SELECT storm_id, observed_at, if(wind_kt IS NULL, 'filled', 'held_out'), pressure_mbar,
               wind_kt, true
        FROM defined
        WHERE pressure_mbar IS NOT NULL AND (wind_kt IS NULL OR storm_id[5:]::INT % 5 = 0)"""
    in_range = col("estimated_wind_kt").between(0, 1e12)
    range_check_df = jobs.wind_from_pressure(spark, data_dir).withColumn(
        "estimated_wind_kt", in_range
    )
    assert_same_rows(
        range_check_df, query_definition(data_dir, "storm_track_points", query)
    )


@parametrize_data_dir("medium", "large")
def test_wind_model_beats_mean_baseline_on_holdout(spark, data_dir):
    query = "SELECT avg(wind_kt) FROM defined WHERE pressure_mbar > 0 AND storm_id[5:]::INT % 5 > 0"
    [(train_mean,)] = query_definition(data_dir, "storm_track_points", query)
    holdout = (
        jobs.wind_from_pressure(spark, data_dir)
        .where("point_role = 'held_out'")
        .toPandas()
    )
    rmse = root_mean_square(holdout.estimated_wind_kt - holdout.wind_kt)
    assert rmse <= 0.4 * root_mean_square(train_mean - holdout.wind_kt)


def test_holdout_winds_do_not_leak_into_training(spark, small_dir):
    points = load_landed_points(spark, small_dir)
    perturbed = points.withColumn(
        "wind_kt", col("wind_kt") + 50 * is_held_out().cast("int")
    )
    expected = collect_sorted_rows(wind.estimate_winds(points).drop("wind_kt"))
    assert_same_rows(wind.estimate_winds(perturbed).drop("wind_kt"), expected)


def test_hurricane_classifier_meets_auc_threshold(spark, large_dir):
    holdout = jobs.hurricane_early_classifier(spark, large_dir).toPandas()
    scores = holdout.hurricane_chance.to_numpy()
    score_diffs = (
        scores[holdout.became_hurricane][:, None] - scores[~holdout.became_hurricane]
    )
    assert np.mean((np.sign(score_diffs) + 1) / 2) >= 0.68


def test_every_holdout_storm_gets_a_valid_probability(spark, awkward_dir):
    query = "SELECT storm_id, season, peak_category > 0, true FROM defined WHERE season % 5 = 0"
    holdout = jobs.hurricane_early_classifier(spark, awkward_dir)
    range_check_df = holdout.withColumn(
        "hurricane_chance", col("hurricane_chance").between(0, 1)
    )
    assert_same_rows(
        range_check_df, query_definition(awkward_dir, "storm_summary", query)
    )


def test_hurricane_features_use_only_the_first_day(spark, land):
    winds = {0: 20, 24: 40, 25: 140}
    data_dir = land(
        storm_tracks=[make_track_row(hour, wind=speed) for hour, speed in winds.items()]
    )
    summary = hurricanes.summarize_first_day(
        load_landed_points(spark, data_dir)
    ).first()
    assert (summary.reports, summary.last_wind, summary.already_hurricane) == (
        2,
        40,
        False,
    )
    assert summary.became_hurricane


@parametrize_data_dir("medium", "large")
def test_birth_forecast_beats_previous_year_baseline(spark, data_dir):
    counts = get_yearly_counts(data_dir)
    last_year = max(year for _, year in counts)
    expected = [
        (name, year + 1, births, counts.get((name, year + 1), 0))
        for (name, year), births in counts.items()
        if last_year - 5 <= year < last_year
    ]
    rows = collect_sorted_rows(jobs.name_births_forecast(spark, data_dir))
    assert [row[:4] for row in rows] == sorted(expected)
    previous, actual, predicted = np.log1p([row[2:] for row in rows]).T
    assert root_mean_square(predicted - actual) <= 0.97 * root_mean_square(
        previous - actual
    )


def test_birth_forecast_has_no_leakage_from_target_or_later_years(spark, small_dir):
    storms = storm_summary(load_landed_points(spark, small_dir))
    yearly_births = aggregate_yearly_births(load_landed_births(spark, small_dir))
    first_test_year = (
        yearly_births.agg(F.max("birth_year")).first()[0] - forecast.TEST_YEARS + 1
    )
    perturbation = 1000 * (col("birth_year") >= first_test_year).cast("int")

    def forecast_first_year(births):
        forecasts = forecast.forecast_births(storms, births)
        return forecasts.where(col("birth_year") == first_test_year).drop("births")

    perturbed = yearly_births.withColumn("births", col("births") + perturbation)
    assert_same_rows(
        forecast_first_year(perturbed),
        collect_sorted_rows(forecast_first_year(yearly_births)),
    )


def assert_tight_clusters(
    assignments_df, features: pd.DataFrame, num_clusters: int, max_inertia_ratio: float
):
    assignments = assignments_df.toPandas().set_index(assignments_df.columns[0])
    assert sorted(assignments.index) == sorted(features.index)
    assert set(assignments.cluster_id) <= set(range(num_clusters))
    features = features.loc[assignments.index]
    by_cluster = features.groupby(assignments.cluster_id)
    assigned_distances = np.linalg.norm(features - by_cluster.transform("mean"), axis=1)
    centroid_distances = np.linalg.norm(
        features.to_numpy()[:, None] - by_cluster.mean().to_numpy(), axis=2
    )
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= centroid_distances.min(axis=1) + 1e-12) >= 0.95
    assert np.square(assigned_distances).sum() <= max_inertia_ratio * features.var(
        ddof=0
    ).sum() * len(features)


@parametrize_data_dir("small", "medium", "large")
def test_names_cluster_tightly_by_decade_distribution(spark, data_dir):
    births = pd.Series(get_yearly_counts(data_dir)).rename(
        lambda year: year // 10, level=1
    )
    by_decade = births.groupby(level=[0, 1]).sum().unstack(fill_value=0)
    common_names = by_decade[by_decade.sum(axis=1) >= 100]
    decade_shares = common_names.div(common_names.sum(axis=1), axis=0)
    assert_tight_clusters(
        jobs.name_trend_clusters(spark, data_dir), decade_shares, 8, 0.5
    )


@parametrize_data_dir("small", "medium", "large")
def test_storms_cluster_tightly_by_route(spark, data_dir):
    query = """
        SELECT storm_id, min_by(place, observed_at) || max_by(place, observed_at)
        FROM (SELECT *, radians(latitude) AS y, radians(longitude) AS x,
                     [cos(y) * cos(x), cos(y) * sin(x), sin(y)] AS place FROM defined)
        GROUP BY storm_id HAVING count(*) > 1"""
    routes = pd.DataFrame(
        dict(query_definition(data_dir, "storm_track_points", query))
    ).T
    assert_tight_clusters(jobs.storm_track_clusters(spark, data_dir), routes, 6, 0.2)


def test_clusters_do_not_depend_on_partitioning(spark, awkward_dir):
    def collect_assignments(points):
        return collect_sorted_rows(clusters.cluster_routes(points).drop("distance"))

    points = load_landed_points(spark, awkward_dir)
    assert collect_assignments(
        points.repartition(5, "storm_id")
    ) == collect_assignments(points)


@parametrize_data_dir("small", "awkward")
def test_panel_matches_ols_with_name_and_year_dummies(spark, data_dir):
    query = (
        "SELECT (storm_name, season + 1), max(peak_category) FROM defined GROUP BY ALL"
    )
    categories = dict(query_definition(data_dir, "storm_summary", query))
    counts = get_yearly_counts(data_dir)
    levels = ([0], [1, 2], [3, 4, 5])
    exposed = np.array(
        [[categories.get(key) in level for level in levels] for key in counts]
    )
    design = np.hstack([exposed, *map(pd.get_dummies, zip(*counts))]).astype(float)
    effects, _, rank, _ = np.linalg.lstsq(design, np.log(list(counts.values())))

    for term, row in enumerate(
        collect_sorted_rows(jobs.storm_effect_panel(spark, data_dir))
    ):
        is_identifiable = np.linalg.matrix_rank(np.delete(design, term, axis=1)) < rank
        expected_effect = (
            pytest.approx(effects[term], abs=1e-8) if is_identifiable else None
        )
        assert row == (panel.EXPOSURES[term], exposed[:, term].sum(), expected_effect)


def test_effect_collinear_with_year_is_null(spark, land):
    lines = [
        make_name_line("Anna", 2001, 10),
        make_name_line("Anna", 2002, 5),
        make_name_line("Bo", 2001, 7),
    ]
    effects = jobs.storm_effect_panel(
        spark, land(name_lines=lines, storm_tracks=[make_track_row()])
    )
    expected = [
        ("below_hurricane", 0, None),
        ("hurricane", 1, None),
        ("major", 0, None),
    ]
    assert collect_sorted_rows(effects) == expected


def test_panel_handles_all_valid_years_with_bounded_driver_memory(spark, land):
    lines = [
        make_name_line(
            name, year, (1 + year % 7) * (1 if (name, year) == ("Anna", 2002) else 4)
        )
        for name in ("Anna", "Bo")
        for year in range(1000, 10_000)
    ]
    data_dir = land(name_lines=lines, storm_tracks=[make_track_row()])
    tracemalloc.start()
    effects = collect_sorted_rows(jobs.storm_effect_panel(spark, data_dir))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        effects[1] == ("hurricane", 1, pytest.approx(-np.log(4))) and peak_bytes < 50e6
    )


def test_position_forecast_beats_linear_extrapolation_baseline(spark, medium_dir):
    query = """
        SELECT now.storm_id, now.observed_at, later.latitude, later.longitude,
               2 * now.latitude - before.latitude, 2 * now.longitude - before.longitude
        FROM defined now JOIN defined before USING (storm_id) JOIN defined later USING (storm_id)
        WHERE before.observed_at = now.observed_at - INTERVAL 1 DAY
          AND later.observed_at = now.observed_at + INTERVAL 1 DAY
          AND now.storm_id[5:8]::INT % 5 = 0
        ORDER BY ALL"""
    baseline = query_definition(medium_dir, "storm_track_points", query)
    forecasts = collect_sorted_rows(jobs.storm_position_forecast(spark, medium_dir))
    assert [row[:4] for row in forecasts] == [row[:4] for row in baseline]

    def mean_angular_error(rows):
        lat, lon, pred_lat, pred_lon = np.radians([row[2:] for row in rows]).T
        cosine = np.sin(lat) * np.sin(pred_lat) + np.cos(lat) * np.cos(
            pred_lat
        ) * np.cos(pred_lon - lon)
        return np.arccos(cosine.clip(max=1)).mean()

    assert mean_angular_error(forecasts) < 0.7 * mean_angular_error(baseline)
    assert all(abs(row[4]) <= 90 and abs(row[5]) <= 180 for row in forecasts)


def test_counterfactual_recovers_injected_effect_with_few_false_positives(table):
    rng = Random(1)
    affected_names = range(40)
    unaffected_names = range(40, 240)
    yearly_births = [
        (
            str(name),
            year,
            round(
                base_births * 1.05 ** (year - 2000) * rng.uniform(0.9, 1.1) / divisor
            ),
        )
        for name in range(1000)
        for base_births in [rng.randrange(100, 400)]
        for year in range(1994, 2004)
        for divisor in [2 if name in affected_names and year > 2000 else 1]
    ]
    storms = [
        (f"S{name}", str(name), 2000, int(name in affected_names))
        for name in (*affected_names, *unaffected_names)
    ]
    estimates = counterfactual.estimate_counterfactual_births(
        table(
            "storm_id string, storm_name string, season int, peak_category int", storms
        ),
        table("birth_name string, birth_year int, births bigint", yearly_births),
    ).toPandas()
    affected = estimates[estimates.peak_category == 1]
    unaffected = estimates[estimates.peak_category == 0]
    assert (affected.gained_high < 0).all()
    assert affected.births_gained.sum() == pytest.approx(
        -affected.births_after.sum(), rel=0.05
    )
    assert (
        0.82
        <= ((unaffected.gained_low <= 0) & (unaffected.gained_high >= 0)).mean()
        <= 0.97
    )


def test_counterfactual_predicts_observed_births_for_placebo_storms(spark, large_dir):
    yearly_births = aggregate_yearly_births(
        load_landed_births(spark, large_dir)
    ).checkpoint()
    storms = storm_summary(load_landed_points(spark, large_dir))
    placebo_storms = (
        yearly_births.where("birth_year = 1980 AND pmod(xxhash64(birth_name), 2) = 0")
        .selectExpr("birth_name AS storm_name", "1981 AS season")
        .join(storms, "storm_name", "anti")
    )
    all_storms = storms.unionByName(placebo_storms, allowMissingColumns=True)
    estimates_df = counterfactual.estimate_counterfactual_births(
        all_storms, yearly_births
    ).where("storm_id IS NULL")
    estimates = estimates_df.toPandas()

    def rmsle(predicted):
        return root_mean_square(np.log1p(predicted) - np.log1p(estimates.births_after))

    assert rmsle(estimates.expected_births) < rmsle(estimates.births_before)
    assert ((estimates.gained_low <= 0) & (estimates.gained_high >= 0)).mean() >= 0.85
