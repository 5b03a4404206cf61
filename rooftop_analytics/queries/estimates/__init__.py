"""Solar energy estimates per plane, building and ZIP, with their intermediate results and diagnostics.

If ``irradiance_dir`` points to the output of an ingest job, it is read instead of the raw matrices.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics.functions import energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import (
    buildings,
    cleaning,
    diagnostics,
    geocoding,
    irradiance,
    local_irradiance,
    potential,
    weather,
)
from rooftop_analytics.queries.inputs import QueryInputs


def zip_potential(
    spark: SparkSession,
    data_dir: str,
    precision: int = DEFAULT_PRECISION,
    irradiance_dir: str | None = None,
) -> DataFrame:
    """Compute the main estimate: GWh on developable roofs per year, ZIP, city and state."""
    return QueryInputs(spark, data_dir, irradiance_dir).zip_estimates(precision)


def zip_cell_potential(
    spark: SparkSession,
    data_dir: str,
    precision: int = DEFAULT_PRECISION,
    irradiance_dir: str | None = None,
) -> DataFrame:
    """Estimate GWh per year, ZIP and grid cell, geocoding each roof by its outline."""
    return potential.zip_cell_potential(
        *QueryInputs(spark, data_dir, irradiance_dir).roofs_and_sun(), precision
    )


def plane_potential(
    spark: SparkSession,
    data_dir: str,
    precision: int = DEFAULT_PRECISION,
    irradiance_dir: str | None = None,
) -> DataFrame:
    """Estimate GWh per roof plane using its cell's mean irradiance across all years."""
    return potential.plane_potential(
        *QueryInputs(spark, data_dir, irradiance_dir).roofs_and_sun(), precision
    )


def building_potential(
    spark: SparkSession,
    data_dir: str,
    precision: int = DEFAULT_PRECISION,
    irradiance_dir: str | None = None,
) -> DataFrame:
    """Estimate GWh per building, counting each plane and the footprint once."""
    return buildings.building_potential(
        *QueryInputs(spark, data_dir, irradiance_dir).roofs_and_sun(), precision
    )


def nearest_site_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate GWh per roof plane using the nearest site's irradiance instead of the cell mean."""
    return local_irradiance.nearest_site_potential(
        *QueryInputs(spark, data_dir).roofs_and_sun()
    )


def neighbour_fill_potential(
    spark: SparkSession, data_dir: str, steps: int = 5
) -> DataFrame:
    """Compute per-ZIP estimates, imputing irradiance for cells without a site from neighbouring cells."""
    return local_irradiance.neighbour_fill_potential(
        *QueryInputs(spark, data_dir).roofs_and_sun(), steps=steps
    )


def repaired_zip_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-ZIP estimates after fixing duplicates, years, units, ZIPs, spellings, bad samples and empty cells."""
    inputs = QueryInputs(spark, data_dir)
    return cleaning.repaired_zip_potential(
        inputs.planes, inputs.zip_points, *inputs.sun()
    )


def monthly_zip_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each ZIP's annual energy by calendar month."""
    inputs = QueryInputs(spark, data_dir)
    return weather.monthly_zip_potential(
        inputs.planes, inputs.zip_points, *inputs.sun()
    )


def weather_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each ZIP's yield across all recorded weather years."""
    return weather.weather_year_range(*QueryInputs(spark, data_dir).roofs_and_sun())


def estimate_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much roof area has no per-ZIP estimate, and why."""
    return diagnostics.estimate_coverage(*QueryInputs(spark, data_dir).roofs_and_sun())


def location_method_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare energy under ZIP-point and outline geocoding to show where the cheaper ZIP-point method is inaccurate."""
    return diagnostics.location_method_gap(
        *QueryInputs(spark, data_dir).roofs_and_sun()
    )


def precision_sweep(
    spark: SparkSession, data_dir: str, precisions: tuple[int, ...] = (2, 3, 4, 5, 6)
) -> DataFrame:
    """Measure the trade-off between coverage and spatial resolution across geohash precisions."""
    return diagnostics.precision_sweep(
        *QueryInputs(spark, data_dir).roofs_and_sun(), precisions
    )


def rooftop_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each plane's building, location and area columns, omitting the outline."""
    return potential.project_planes(QueryInputs(spark, data_dir).planes)


def developable_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plane's developable area as the sum of its flat and sloped areas."""
    planes = QueryInputs(spark, data_dir).planes
    return planes.select(
        "gid",
        "flatarea_m2",
        "slopearea_m2",
        energy.developable_area().alias("dev_area"),
    )


def zip_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum footprint, flat and sloped area by year, ZIP, city and state."""
    return potential.compute_area_totals(QueryInputs(spark, data_dir).planes)


def zip_cell_area_totals(
    spark: SparkSession, data_dir: str, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Break down each ZIP's area totals by the grid cells that contain its roofs."""
    inputs = QueryInputs(spark, data_dir)
    return potential.compute_cell_area_totals(
        inputs.planes, inputs.zip_points, precision
    )


def cell_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plane to the mean irradiance of its outline's cell across all years."""
    planes, zip_points, annual_ghi = QueryInputs(spark, data_dir).roofs_and_sun()
    geocoded_planes = geocoding.geometries_to_cells(planes, zip_points)
    joined = potential.with_cell_irradiance(
        geocoded_planes, irradiance.cell_means(annual_ghi)
    )
    return joined.select("gid", "geohash", "avg_ghi")


def cell_year_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ZIP's area totals to the mean irradiance of its cell for the same year."""
    planes, zip_points, annual_ghi = QueryInputs(spark, data_dir).roofs_and_sun()
    totals = potential.with_zip_geohash(
        potential.compute_area_totals(planes), zip_points
    )
    return potential.with_cell_irradiance(
        totals, irradiance.compute_cell_year_means(annual_ghi)
    )


def solar_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unrounded GWh per plane using the irradiance of its ZIP point's cell for the same year."""
    planes, zip_points, annual_ghi = QueryInputs(spark, data_dir).roofs_and_sun()
    geocoded_planes = geocoding.zips_to_cells(planes, zip_points)
    joined = potential.with_cell_irradiance(
        geocoded_planes, irradiance.compute_cell_year_means(annual_ghi)
    )
    return potential.with_plane_energy(joined).select(
        "gid", "year", "dev_area", "avg_ghi", "solar_power"
    )
