"""Roof survey queries that do not depend on irradiance data."""

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics.functions.panels import Panel
from rooftop_analytics.operators import (
    approximate,
    outlines,
    panel_fitting,
    roof_topology,
)
from rooftop_analytics.queries.inputs import QueryInputs


def outline_area_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each plane's declared flat area with its outline area to detect incorrect units and values."""
    return outlines.audit_areas(QueryInputs(spark, data_dir).planes)


def contiguous_roofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent planes into contiguous roofs that a single installation could span."""
    return roof_topology.contiguous_roofs(QueryInputs(spark, data_dir).planes)


def market_regions(
    spark: SparkSession, data_dir: str, min_area_m2: float = 1000.0
) -> DataFrame:
    """Find contiguous regions of high rooftop density, ignoring ZIP and city boundaries."""
    return roof_topology.market_regions(
        QueryInputs(spark, data_dir).planes, min_area_m2=min_area_m2
    )


def resurvey_matches(
    spark: SparkSession, data_dir: str, within_m: float = 3.0
) -> DataFrame:
    """Match each plane against its city's previous survey to distinguish new roofs from existing ones."""
    return roof_topology.resurvey_matches(QueryInputs(spark, data_dir).planes, within_m)


def roof_turnover(
    spark: SparkSession, data_dir: str, within_m: float = 3.0
) -> DataFrame:
    """Count the matched, new and missing roof planes in each repeat survey."""
    return roof_topology.roof_turnover(QueryInputs(spark, data_dir).planes, within_m)


def survey_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey's spatial extent and the ZIPs within it that have no roof records."""
    inputs = QueryInputs(spark, data_dir)
    return roof_topology.survey_extents(inputs.planes, inputs.zip_points)


def panel_layout(spark: SparkSession, data_dir: str, **panel: float) -> DataFrame:
    """Compute the count and layout of whole panels on each current plane, with the total for its ZIP and year."""
    layouts_df = panel_fitting.compute_plane_layouts(
        QueryInputs(spark, data_dir).planes, Panel(**panel)
    )
    return panel_fitting.with_zip_panels(layouts_df)


def zip_panel_capacity(spark: SparkSession, data_dir: str, **panel: float) -> DataFrame:
    """Aggregate installable panel counts and peak power by year and ZIP."""
    layouts_df = panel_fitting.compute_plane_layouts(
        QueryInputs(spark, data_dir).planes, Panel(**panel), with_runs=False
    )
    return panel_fitting.compute_zip_capacity(layouts_df)


def approx_building_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate counts of buildings with developable roofs, per state and year and in total."""
    return approximate.building_counts(QueryInputs(spark, data_dir).planes)


def approx_plane_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate plane size quantiles by state to distinguish residential from commercial markets."""
    return approximate.plane_size_quantiles(QueryInputs(spark, data_dir).planes)
