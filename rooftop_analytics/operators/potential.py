"""Estimate the solar energy incident on developable roof area, per plane and per ZIP code.

Roofs are joined to irradiance sites by geohash cell. Each roof gets the mean irradiance of the sites
in its cell; roofs in cells without sites are retained with null ``avg_ghi`` and ``solar_power``.
Place names are compared without normalization, and nulls form a separate group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rooftop_analytics import schemas
from rooftop_analytics.functions.energy import developable_area, solar_energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.functions.places import padded_zip
from rooftop_analytics.operators import geocoding, irradiance
from rooftop_analytics.operators.joins import lookup_join

COUNTRY = "United States"
ZIP_GROUP_KEYS = ("year", "zip", "city", "state")
AREA_COLUMNS = ("footprint_m2", "flatarea_m2", "slopearea_m2")

# Decimal places for estimates geocoded by roof geometry.
AREA_DECIMALS, ENERGY_DECIMALS = 3, 2


def project_planes(planes: DataFrame) -> DataFrame:
    """Select the building ID, group keys and areas. Pruning the geometry column avoids most of the I/O."""
    return planes.select("bldg_fid", *ZIP_GROUP_KEYS, *AREA_COLUMNS)


def compute_area_totals(
    planes: DataFrame, group_keys: Sequence[str] = ZIP_GROUP_KEYS
) -> DataFrame:
    """Compute ``n_planes`` and the sum of each area column (prefixed with ``tot_``) per group."""
    area_sums = (
        expr(f"sum({area_col}) AS tot_{area_col}") for area_col in AREA_COLUMNS
    )
    return planes.groupBy(*group_keys).agg(count("*").alias("n_planes"), *area_sums)


def compute_cell_area_totals(
    planes: DataFrame, zip_points: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Compute area totals per geohash cell, year, ZIP, city and state."""
    return compute_area_totals(
        geocoding.geometries_to_cells(planes, zip_points, precision),
        ["geohash", *ZIP_GROUP_KEYS],
    )


def with_cell_irradiance(df: DataFrame, cell_means: DataFrame) -> DataFrame:
    """Add ``avg_ghi`` with a many-to-one join on ``geohash``, and on ``year`` if ``cell_means`` has it."""
    join_keys = [key for key in ("geohash", "year") if key in cell_means.columns]
    return lookup_join(
        df, cell_means.select(*join_keys, "avg_ghi"), join_keys, costly_keys=True
    )


def with_plane_energy(planes: DataFrame) -> DataFrame:
    """Add ``dev_area`` and ``solar_power`` to planes that have ``avg_ghi``."""
    area = developable_area()
    return planes.withColumns({"dev_area": area, "solar_power": solar_energy(area)})


def with_zip_geohash(
    totals: DataFrame, zip_points: DataFrame, precision: int = DEFAULT_PRECISION
) -> DataFrame:
    """Add the ``geohash`` of each ZIP point to area totals.

    Pre-aggregation leaves only a few rows per ZIP, so this join needs no skew handling.
    """
    cells = geocoding.zip_cells(zip_points, precision).select("padded_zip", "geohash")
    return totals.join(cells, padded_zip() == col("padded_zip"), "left").drop(
        "padded_zip"
    )


def estimate_from_totals(
    totals: DataFrame, cell_year_means: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute unrounded estimates from geocoded area totals, appending the columns in ``keep``."""
    area = developable_area("tot_flatarea_m2", "tot_slopearea_m2")
    derived_cols = {
        "country": lit(COUNTRY),
        "tot_developable_area": area,
        "solar_power": solar_energy(area),
    }
    return (
        totals.join(cell_year_means.drop("n_sites"), ["geohash", "year"], "left")
        .withColumns(derived_cols)
        .select(*schemas.ZIP_ESTIMATES_SCHEMA.names, *keep)
    )


def zip_potential(
    planes: DataFrame,
    zip_points: DataFrame,
    annual: DataFrame,
    precision: int = DEFAULT_PRECISION,
    count_planes: bool = False,
) -> DataFrame:
    """Return one unrounded estimate per year, ZIP, city and state, geocoded by ZIP point."""
    totals = with_zip_geohash(compute_area_totals(planes), zip_points, precision)
    extra_cols = ["n_planes"] if count_planes else []
    return estimate_from_totals(
        totals, irradiance.compute_cell_year_means(annual, precision), extra_cols
    )


def zip_cell_potential(
    planes: DataFrame,
    zip_points: DataFrame,
    annual: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Return one rounded estimate per cell, year, ZIP, city and state, geocoded by roof geometry."""
    totals = compute_cell_area_totals(planes, zip_points, precision)
    estimates = estimate_from_totals(
        totals, irradiance.compute_cell_year_means(annual, precision)
    )
    return _round_estimates(estimates, "tot_developable_area")


def plane_potential(
    planes: DataFrame,
    zip_points: DataFrame,
    annual: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Return one rounded estimate per plane, using its cell's mean irradiance across all years."""
    geocoded = geocoding.geometries_to_cells(planes, zip_points, precision)
    estimates = with_plane_energy(
        with_cell_irradiance(geocoded, irradiance.cell_means(annual, precision))
    )
    id_cols = [
        "bldg_fid",
        "year",
        "zip",
        "gid",
        "city",
        "state",
        lit(COUNTRY).alias("country"),
    ]
    return _round_estimates(estimates, "dev_area").select(
        *id_cols, *AREA_COLUMNS, "the_geom_4326", "dev_area", "solar_power", "avg_ghi"
    )


def _round_estimates(estimates: DataFrame, area_col: str) -> DataFrame:
    # Means often fall exactly on a rounding midpoint. Round off floating-point error first so that
    # the result does not depend on summation order.
    mean_ghi = F.round("avg_ghi", 8)
    return estimates.withColumns(
        {
            area_col: F.round(area_col, AREA_DECIMALS),
            "solar_power": F.round("solar_power", ENERGY_DECIMALS),
            "avg_ghi": F.round(mean_ghi, ENERGY_DECIMALS),
        }
    )
