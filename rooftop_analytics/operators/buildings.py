"""Building-level solar estimates and sales lead ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by, struct

from rooftop_analytics.functions.columns import is_positive_finite, desc_rounded
from rooftop_analytics.functions.energy import developable_area, solar_energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.operators import deliveries, geocoding, irradiance, potential
from rooftop_analytics.operators.ranking import top_k_per_group
from rooftop_analytics.workspace import checkpoint

BUILDING_KEYS = ("folder", "bldg_fid")


def building_potential(
    planes: DataFrame,
    zip_points: DataFrame,
    annual: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Estimate solar potential per survey and building, counting each plane and footprint once.

    A building takes its location from the plane with the lowest ``gid``.
    """
    buildings = (
        deliveries.get_current_plane_attributes(
            planes, lambda df: geocoding.with_outline_cells(df, precision)
        )
        .filter("bldg_fid IS NOT NULL")
        .groupBy(*BUILDING_KEYS)
        .agg(
            min_by(struct(*potential.ZIP_GROUP_KEYS, "outline_cell"), "gid").alias(
                "place"
            ),
            count("*").alias("n_planes"),
            F.max("footprint_m2").alias("footprint_m2"),
            developable_area(F.sum("flatarea_m2"), F.sum("slopearea_m2")).alias(
                "dev_area"
            ),
        )
        .select("*", "place.*")
    )
    geocoded = geocoding.zips_to_cells(buildings, zip_points, precision)
    geocoded = geocoded.withColumn("geohash", coalesce("outline_cell", "geohash"))
    return potential.with_cell_irradiance(
        geocoded, irradiance.compute_cell_year_means(annual, precision)
    ).select(
        *BUILDING_KEYS,
        *potential.ZIP_GROUP_KEYS,
        "geohash",
        "n_planes",
        "footprint_m2",
        "dev_area",
        "avg_ghi",
        solar_energy("dev_area").alias("solar_power"),
    )


def top_buildings(buildings: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` buildings by energy per year and ZIP, each with its share of the ZIP total."""
    group_keys = ["year", "zip"]
    candidates = checkpoint(
        buildings.filter(
            col("zip").isNotNull() & is_positive_finite("solar_power")
        ).select(*group_keys, *BUILDING_KEYS, "dev_area", "solar_power")
    )
    leads = top_k_per_group(
        candidates,
        group_keys,
        [desc_rounded("solar_power"), *BUILDING_KEYS],
        k,
        "lead_rank",
    )
    zip_totals = candidates.groupBy(*group_keys).agg(
        F.sum("solar_power").alias("zip_power")
    )
    return leads.join(zip_totals, group_keys).selectExpr(
        *group_keys,
        "lead_rank",
        *BUILDING_KEYS,
        "dev_area",
        "solar_power",
        "solar_power / zip_power AS zip_share",
    )
