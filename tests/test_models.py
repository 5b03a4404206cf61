"""Test holdout accuracy, absence of test-set leakage, reproducibility and reuse of saved models."""

import json
import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from rooftop_analytics.models import (
    climate_zones,
    forecast,
    site_ghi,
    slope_area,
    zip_area,
)
from rooftop_analytics.models.evaluation import REPORT_FILE
from rooftop_analytics.models.linear import LinearModel
from rooftop_analytics.operators import irradiance
from rooftop_analytics.queries import learned, plain_sql
from rooftop_analytics.sources.tables import InputTables
from tests.builders import frame, header, plane, write_tables
from tests.comparison import assert_same_rows, run_sql

LABELS = {
    "site_ghi_model": "site_ghi_labels",
    "unsurveyed_zip_model": "zip_area_labels",
    "slope_area_imputation": "slope_area_labels",
}


def read_model_report(model_dir) -> dict:
    return json.loads((model_dir / REPORT_FILE).read_text())


@pytest.mark.parametrize("name", LABELS)
def test_edge_case_rows_have_expected_split_and_valid_prediction(
    spark, awkward_dir, name
):
    result_df = getattr(learned, name)(spark, awkward_dir)
    assert_same_rows(
        result_df.select(result_df.columns[:-1]),
        run_sql(plain_sql.build_statement(LABELS[name]), awkward_dir),
    )
    assert all(0 < row[-1] < math.inf for row in result_df.collect())


@pytest.mark.parametrize("name", LABELS)
def test_empty_training_set_returns_null_predictions(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        rooftop_planes=[plane(5, zip="80200")],
        sites=[(5, 1.0, 1.0)],
        ghi_matrix=[(5, 2005, [1])],
        irradiance_files=[header(2005)],
        zip_directory=[("80200",)],
    )
    assert [
        (row.role, row[-1]) for row in getattr(learned, name)(spark, data_dir).collect()
    ] == [("test", None)]


def test_site_model_beats_baseline_without_leakage_and_reloads(
    spark, sample_dir, tmp_path
):
    tables = InputTables(spark, sample_dir)
    totals_df = irradiance.site_totals(tables.matrix, tables.files)
    pdf = (
        site_ghi.train_typical_ghi_model(tables.sites, totals_df, tmp_path / "a")
        .rows.toPandas()
        .set_index("site_id")
    )
    test_pdf = pdf[pdf.role == "test"]
    model_error = (test_pdf.predicted_ghi - test_pdf.typical_ghi).abs().mean()
    baseline_error = (
        (pdf[pdf.role == "train"].typical_ghi.mean() - test_pdf.typical_ghi)
        .abs()
        .mean()
    )
    assert model_error < 0.4 * baseline_error
    expected = {
        "n_test_rows": len(test_pdf),
        "model_error": model_error,
        "baseline_error": baseline_error,
    }
    assert read_model_report(tmp_path / "a") == pytest.approx(expected)

    perturbed_df = totals_df.withColumn(
        "ghi", expr("if(site_id % 5 = 0, ghi / 2, ghi)")
    )
    retrained_df = site_ghi.train_typical_ghi_model(
        tables.sites, perturbed_df, tmp_path / "b"
    ).rows
    reloaded_df = site_ghi.with_predicted_ghi(tables.sites, tmp_path / "a").dropna(
        subset="predicted_ghi"
    )
    for result_df in (retrained_df, reloaded_df):
        assert {
            row.site_id: row.predicted_ghi for row in result_df.collect()
        } == pdf.predicted_ghi.to_dict()


def test_zip_model_beats_baseline_without_leakage(spark, data_root, tmp_path):
    tables = InputTables(spark, data_root / "sf0.1")
    pdf = zip_area.train_zip_area_model(
        tables.zip_directory, tables.planes, tmp_path / "a"
    ).rows.toPandas()
    test_pdf = pdf[pdf.role == "test"]
    model_error = np.log(test_pdf.predicted_area / test_pdf.surveyed_area).abs().mean()
    baseline_error = (
        (
            np.log(pdf[pdf.role == "train"].surveyed_area).mean()
            - np.log(test_pdf.surveyed_area)
        )
        .abs()
        .mean()
    )
    assert model_error < 0.85 * baseline_error
    assert read_model_report(tmp_path / "a")["baseline_error"] == pytest.approx(
        baseline_error
    )

    planes_df = tables.planes.dropDuplicates(["gid"]).checkpoint()
    perturbed_df = planes_df.withColumn(
        "flatarea_m2", expr("flatarea_m2 * if(right(zip, 1) IN ('0', '5'), 9, 1)")
    )
    before_df, after_df = (
        zip_area.train_zip_area_model(
            tables.zip_directory, df, tmp_path / name
        ).rows.select("zip", "predicted_area")
        for name, df in {"b": planes_df, "c": perturbed_df}.items()
    )
    assert sorted(before_df.collect()) == sorted(after_df.collect())


def test_slope_model_beats_baseline_without_leakage(spark, sample_dir, tmp_path):
    planes_df = InputTables(spark, sample_dir).planes
    pdf = (
        slope_area.train_slope_area_model(planes_df, tmp_path / "a")
        .rows.toPandas()
        .set_index("gid")
    )
    test_pdf = pdf[pdf.role == "test"]
    model_error = (test_pdf.predicted_m2 / test_pdf.slopearea_m2 - 1).abs().mean()
    assert (
        model_error
        < 0.25 * (test_pdf.flatarea_m2 / test_pdf.slopearea_m2 - 1).abs().mean()
    )
    assert read_model_report(tmp_path / "a")["model_error"] == pytest.approx(
        model_error
    )

    perturbed_df = planes_df.withColumn(
        "slopearea_m2", expr("slopearea_m2 * if(gid % 5 = 0, 3, 1)")
    ).repartition(5)
    retrained_df = slope_area.train_slope_area_model(perturbed_df, tmp_path / "b").rows
    assert {
        row.gid: row.predicted_m2 for row in retrained_df.collect()
    } == pdf.predicted_m2.to_dict()


def test_forecast_beats_prior_year_baseline_without_leakage(
    spark, sample_dir, tmp_path
):
    tables = InputTables(spark, sample_dir)
    forecast_df = forecast.forecast_months(
        tables.matrix, tables.sites, tables.files, 2014, tmp_path / "a"
    ).rows
    complete_pdf = forecast_df.toPandas().dropna()
    model_error = (complete_pdf.forecast_ghi - complete_pdf.actual_ghi).abs().mean()
    assert (
        model_error
        < 0.8 * (complete_pdf.last_year_ghi - complete_pdf.actual_ghi).abs().mean()
    )
    assert read_model_report(tmp_path / "a")["model_error"] == pytest.approx(
        model_error
    )

    history_df = tables.matrix.where("year < 2014").repartition(5)
    retrained_df = forecast.forecast_months(
        history_df, tables.sites, tables.files, 2014, tmp_path / "b"
    ).rows
    assert sorted(row[:3] for row in retrained_df.collect()) == sorted(
        row[:3] for row in forecast_df.collect()
    )


def test_forecast_returns_twelve_months_per_cell_on_edge_case_data(spark, awkward_dir):
    reference_sql = plain_sql.build_statement("measured_cell_months")
    forecast_df = learned.monthly_ghi_forecast(spark, awkward_dir)
    assert_same_rows(
        forecast_df.drop("forecast_ghi"), run_sql(reference_sql, awkward_dir)
    )
    assert all(0 <= row.forecast_ghi <= 10_000 for row in forecast_df.collect())


def test_zone_clusters_are_compact_converged_and_reproducible(
    spark, sample_dir, tmp_path
):
    clustered_df = learned.solar_climate_zones(spark, sample_dir, tmp_path / "a")
    rows = clustered_df.collect()
    profiles = np.array([row.profile for row in rows])
    zones = np.array([row.zone for row in rows])
    centroids = np.array([profiles[zones == zone].mean(axis=0) for zone in range(6)])
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))
    assert (
        ((profiles[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == zones
    ).mean() > 0.97
    assert ((profiles - centroids[zones]) ** 2).sum() < 0.2 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()

    profiles_df = clustered_df.drop("zone").repartition(5)
    assert_same_rows(
        climate_zones.train_zone_model(profiles_df, tmp_path / "b"), clustered_df
    )
    assert_same_rows(climate_zones.with_zone(profiles_df, tmp_path / "a"), clustered_df)


def test_seasonal_profiles_match_reference_sql_on_edge_case_data(spark, awkward_dir):
    reference_sql = plain_sql.build_statement("seasonal_profiles")
    assert_same_rows(
        learned.solar_climate_zones(spark, awkward_dir).drop("zone"),
        run_sql(reference_sql, awkward_dir),
    )


def test_zone_model_handles_fewer_profiles_than_zones(spark, tmp_path):
    profiles_df = frame(
        spark,
        "site_id long, profile array<double>",
        [(n, [n % 2 * 900.0] * 12) for n in range(5)],
    )
    assert all(
        row.zone == row.site_id % 2
        for row in climate_zones.train_zone_model(profiles_df, tmp_path).collect()
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(1.0, 5.0)], [5, 5, 5]),
        ([(None, 4.0), (math.nan, 6.0)], [5, 5, 5]),
        ([(0.0, 1.0), (2.0, 5.0), (4.0, 9.0)], [3, 9, 5]),
    ],
)
def test_linear_model_clips_features_to_training_range_and_imputes_missing_values(
    spark, rows, expected
):
    features = {"x": col("x")}
    model = LinearModel.fit(
        frame(spark, "x double, y double", rows), features, col("y"), ridge=1e-6
    )
    predictions_df = spark.sql("SELECT explode(array(1d, 1e300, NULL)) AS x").select(
        model.predict(features)
    )
    assert [row[0] for row in predictions_df.collect()] == pytest.approx(
        expected, rel=1e-4
    )
