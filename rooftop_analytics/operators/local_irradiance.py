"""Estimate local irradiance by nearest site, interpolation, bounding box aggregation or imputation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    lit,
    size,
    transform,
    zip_with,
)

from rooftop_analytics.functions import series
from rooftop_analytics.functions.energy import developable_area, solar_energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION, GeohashGrid
from rooftop_analytics.operators import geocoding, irradiance, potential
from rooftop_analytics.operators.geocoding import SEARCH_RADIUS_KM
from rooftop_analytics.operators.nearest import with_closest, with_nearest
from rooftop_analytics.operators.spatial_joins import BBOX_COLUMNS, join_points_in_boxes
from rooftop_analytics.workspace import checkpoint_with_metrics

MIN_WEIGHTED_KM = 0.1


def _select_site_years(annual_totals: DataFrame) -> DataFrame:
    return irradiance.filter_valid_totals(annual_totals).select(
        "site_id", "year", "latitude", "longitude", "ghi"
    )


def nearest_site_potential(
    planes: DataFrame,
    zip_points: DataFrame,
    annual_totals: DataFrame,
    within_km: float = SEARCH_RADIUS_KM,
) -> DataFrame:
    """Estimate each plane's energy using the nearest site that has a total for the plane's year."""
    points = geocoding.with_plane_points(planes, zip_points).select(
        "gid", "year", "latitude", "longitude", developable_area().alias("area")
    )
    joined = with_closest(
        points, _select_site_years(annual_totals), "site_id", within_km, by=["year"]
    )
    return joined.select(
        "gid",
        "year",
        "closest.site_id",
        "closest.distance_km",
        "closest.ghi",
        solar_energy("area", "closest.ghi").alias("solar_power"),
    )


def interpolate_at_zips(
    zip_points: DataFrame,
    annual_totals: DataFrame,
    k: int = 4,
    within_km: float = SEARCH_RADIUS_KM,
) -> DataFrame:
    """Interpolate ``ghi`` per ZIP and year from the ``k`` nearest sites, weighted by inverse squared distance."""
    sites = checkpoint_with_metrics(
        _select_site_years(annual_totals), years=collect_set("year")
    )
    years = lit(sorted(sites.metrics["years"])).cast("array<int>")
    points = geocoding.get_valid_zip_points(zip_points).withColumn(
        "year", explode(years)
    )
    joined = with_nearest(points, sites.frame, "site_id", within_km, k, by=["year"])
    weights = transform(
        "nearest.distance_km", lambda km: F.pow(greatest(km, lit(MIN_WEIGHTED_KM)), -2)
    )
    weighted_ghi = zip_with(weights, "nearest.ghi", lambda weight, ghi: weight * ghi)
    return joined.filter(size("nearest") > 0).select(
        "zip",
        "year",
        size("nearest").alias("n_sites"),
        array_min("nearest.distance_km").alias("nearest_km"),
        (series.total(weighted_ghi, 0.0) / series.total(weights, 0.0)).alias("ghi"),
    )


def summarise_within_bounds(
    zip_directory: DataFrame, annual_totals: DataFrame
) -> DataFrame:
    """Compute the count, mean, minimum and maximum of site totals in each ZIP's bounding box, per year."""
    zips = zip_directory.select(
        "zip", *(col(f"bounds_{edge}").alias(edge) for edge in BBOX_COLUMNS)
    )
    # Pre-aggregate co-located sites and deduplicate bounding boxes to avoid join fan-out.
    location_stats = (
        irradiance.filter_valid_totals(annual_totals)
        .groupBy("latitude", "longitude", "year")
        .agg(
            *(
                expr(f"{agg_func}(ghi) AS ghi_{agg_func}")
                for agg_func in ("count", "sum", "min", "max")
            )
        )
    )
    bbox_stats = (
        join_points_in_boxes(location_stats, zips.select(*BBOX_COLUMNS).distinct())
        .groupBy(*BBOX_COLUMNS, "year")
        .agg(
            F.sum("ghi_count").alias("n_sites"),
            (F.sum("ghi_sum") / F.sum("ghi_count")).alias("avg_ghi"),
            F.min("ghi_min").alias("min_ghi"),
            F.max("ghi_max").alias("max_ghi"),
        )
    )
    return zips.join(bbox_stats, list(BBOX_COLUMNS)).drop(*BBOX_COLUMNS)


def impute_empty_cells(
    cell_year_means: DataFrame, precision: int = DEFAULT_PRECISION, steps: int = 5
) -> DataFrame:
    """Impute each year's empty cells with the mean of their populated neighbours, one ring of cells per step.

    ``fill_round`` is the step in which a cell was imputed, or 0 for a measured cell. Only cells from the
    previous step propagate their values, because earlier cells have no empty neighbours left.
    """
    grid = GeohashGrid(precision)
    cells = cell_year_means.select(
        "year",
        grid.row_of().alias("row"),
        grid.column_of().alias("column"),
        lit(0).alias("fill_round"),
        "avg_ghi",
    )
    zero_offset = "named_struct('up', 0, 'across', 0)"
    offsets = ", ".join(
        f"named_struct('up', {dy}, 'across', {dx})"
        for dy in (-1, 0, 1)
        for dx in (-1, 0, 1)
    )
    for step in range(1, steps + 1):
        cells = (
            cells.selectExpr(
                "*",
                f"inline(if(fill_round = {step - 1}, array({offsets}), array({zero_offset})))",
            )
            .selectExpr(
                "year",
                "row + up AS row",
                f"pmod(column + across, {grid.n_columns}) AS column",
                "up = 0 AND across = 0 AS is_own",
                "fill_round",
                "avg_ghi",
            )
            .filter(f"row BETWEEN 0 AND {grid.n_rows - 1}")
            .groupBy("year", "row", "column")
            .agg(
                expr(
                    f"coalesce(min(fill_round) FILTER (WHERE is_own), {step}) AS fill_round"
                ),
                expr(
                    "coalesce(min(avg_ghi) FILTER (WHERE is_own), avg(avg_ghi)) AS avg_ghi"
                ),
            )
        )
    return cells.select(
        grid.name("row", "column").alias("geohash"), "year", "fill_round", "avg_ghi"
    )


def neighbour_fill_potential(
    planes: DataFrame,
    zip_points: DataFrame,
    annual_totals: DataFrame,
    precision: int = DEFAULT_PRECISION,
    steps: int = 5,
) -> DataFrame:
    """Estimate potential per ZIP, imputing irradiance up to ``steps`` cells from the nearest measured cell."""
    area_totals = potential.with_zip_geohash(
        potential.compute_area_totals(planes), zip_points, precision
    )
    imputed_cells = impute_empty_cells(
        irradiance.compute_cell_year_means(annual_totals, precision), precision, steps
    )
    return potential.estimate_from_totals(
        area_totals, imputed_cells, keep=["fill_round"]
    ).select(
        *potential.ZIP_GROUP_KEYS,
        "geohash",
        "tot_developable_area",
        "fill_round",
        "avg_ghi",
        "solar_power",
    )
