"""Per-ZIP estimates computed from cleaned roof plane and irradiance data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    count,
    struct,
    trim,
    try_divide,
    when,
)

from rooftop_analytics.functions.columns import is_finite
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION
from rooftop_analytics.functions.places import folder_year
from rooftop_analytics.operators import (
    deliveries,
    geocoding,
    irradiance,
    local_irradiance,
    outlines,
    series_quality,
)
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import checkpoint

SQUARE_FEET_PER_M2 = 1 / 0.3048**2

_PLACE_KEYS = ["state", "city"]


def place_spellings(planes: DataFrame) -> DataFrame:
    """Count planes per state and city spelling, and map each spelling to its most frequent variant.

    Spellings are variants if they differ only in case, leading or trailing spaces, or Unicode normalization.
    """
    place_window = Window.partitionBy(
        *(collate(trim(name), "UNICODE_CI") for name in _PLACE_KEYS)
    )
    canonical = F.min(struct(-col("n_planes"), *_PLACE_KEYS)).over(place_window)
    counts = planes.groupBy(*_PLACE_KEYS).agg(count("*").alias("n_planes"))
    return counts.withColumns(
        {f"usual_{name}": canonical[name] for name in _PLACE_KEYS}
    )


def repair_planes(planes: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Return the current planes with years, areas, ZIPs and place names cleaned and outlines dropped.

    - The year is taken from the survey folder name when it contains one.
    - Both areas are converted to m2 if the flat area is within 10% of the outline's area in square feet.
    - Negative or non-finite areas are set to null.
    - Implausible ZIPs are replaced or set to null, and place names use their most frequent spelling.
    """
    measured = deliveries.get_current_plane_attributes(
        planes, lambda df: outlines.with_measures(df, "latitude", "longitude", "area")
    )
    is_square_feet = try_divide(
        "flatarea_m2", outlines.area_m2() * SQUARE_FEET_PER_M2
    ).between(0.9, 1.1)
    units_per_m2 = when(is_square_feet, SQUARE_FEET_PER_M2).otherwise(1.0)
    cleaned_cols = {"year": coalesce(folder_year(), "year")}
    for area_col in "flatarea_m2", "slopearea_m2":
        cleaned_cols[area_col] = when(
            (col(area_col) >= 0) & is_finite(area_col), col(area_col) / units_per_m2
        )
    repaired = geocoding.repair_zips(
        measured.withColumns(cleaned_cols).drop("area"), zip_points
    )
    replacement_cols = {
        "zip": "repaired_zip",
        "state": "usual_state",
        "city": "usual_city",
    }
    return (
        lookup_join(
            repaired,
            place_spellings(planes).drop("n_planes"),
            _PLACE_KEYS,
            null_safe=True,
        )
        .withColumns(
            {name: col(replacement) for name, replacement in replacement_cols.items()}
        )
        .drop("outcome", *replacement_cols.values())
    )


def repaired_zip_potential(
    planes: DataFrame,
    zip_points: DataFrame,
    matrix: DataFrame,
    sites: DataFrame,
    files: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Estimate ZIP potential from cleaned planes and gap-filled series, imputing cells that have no site."""
    totals = series_quality.fill_gaps(matrix, files).selectExpr(
        "site_id", "year", "ghi_filled AS ghi"
    )
    annual = irradiance.with_site_metadata(checkpoint(totals), sites)
    repaired_planes = repair_planes(planes, zip_points)
    return local_irradiance.neighbour_fill_potential(
        repaired_planes, zip_points, annual, precision
    )
