"""Validation, deduplication and latest-survey filtering for delivered roof planes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    concat_ws,
    isnull,
    struct,
    trim,
    when,
    xxhash64,
)

from rooftop_analytics.functions.columns import is_finite
from rooftop_analytics.functions.energy import developable_area
from rooftop_analytics.functions.places import (
    FIRST_YEAR,
    LAST_YEAR,
    padded_zip,
    survey_area,
    year_matches_folder,
)
from rooftop_analytics.functions.sphere import is_valid_point
from rooftop_analytics.operators import geocoding, outlines, potential
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import checkpoint, checkpoint_with_metrics

# Versions of a plane are compared by these columns in order; the greatest is the current version.
PRECEDENCE_COLUMNS = (
    "delivered_at",
    "flatarea_m2",
    "slopearea_m2",
    "bldg_fid",
    "year",
    "zip",
    "city",
    "state",
    "footprint_m2",
    outlines.OUTLINE_COLUMN,
    "folder",
)


def get_current_planes(planes: DataFrame) -> DataFrame:
    """Deduplicate planes by ``gid``, keeping the full row from the latest delivery.

    The remaining columns break ties, so the result does not depend on how deliveries are split,
    ordered or repeated. Partial aggregation keeps one version of a plane per task before the shuffle.
    """
    current = planes.groupBy("gid").agg(_latest_version(planes))
    return current.select("gid", "version.*").select(*planes.columns)


def get_current_plane_attributes(
    planes: DataFrame, enrich: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return the ``get_current_planes`` rows, checkpointed and without the outline, which dominates row size.

    ``enrich`` runs before the shuffle and may add columns derived from the outline, such as a cell.
    Outlines are shuffled only for the few planes where they might break a tie: those whose latest
    delivery has conflicting outlines or, without ``enrich``, those delivered under multiple folders.
    """
    if enrich is None:
        df = planes
        is_ambiguous = F.min("folder") != F.max("folder")
    else:
        df = enrich(planes)
        outline_hash = xxhash64(
            outlines.OUTLINE_COLUMN, isnull(outlines.OUTLINE_COLUMN)
        )
        max_hash, inverted_min_hash = (
            F.max(struct("delivered_at", h.alias("m")))["m"]
            for h in (outline_hash, bitwise_not(outline_hash))
        )
        is_ambiguous = max_hash != bitwise_not(inverted_min_hash)
    attributes = df.drop(outlines.OUTLINE_COLUMN)
    current = checkpoint_with_metrics(
        df.groupBy("gid").agg(
            _latest_version(attributes), is_ambiguous.alias("in_doubt")
        ),
        any_doubt=bool_or("in_doubt"),
    )
    unambiguous = (
        current.frame.filter("in_doubt IS NOT TRUE")
        .select("gid", "version.*")
        .select(*attributes.columns)
    )
    if not current.metrics["any_doubt"]:
        return unambiguous
    resolved = get_current_planes(
        lookup_join(
            planes, current.frame.filter("in_doubt").select("gid"), ["gid"], "left_semi"
        )
    )
    return unambiguous.unionByName(
        checkpoint(
            (enrich(resolved) if enrich else resolved).drop(outlines.OUTLINE_COLUMN)
        )
    )


def _latest_version(planes: DataFrame) -> Column:
    sort_cols = dict.fromkeys(
        [
            *(name for name in PRECEDENCE_COLUMNS if name in planes.columns),
            *planes.columns,
        ]
    )
    return F.max(struct(*(name for name in sort_cols if name != "gid"))).alias(
        "version"
    )


def latest_survey_totals(planes: DataFrame) -> DataFrame:
    """Sum the areas of the current planes in each city's latest ``folder``, per padded ``zip``."""
    attributes = get_current_plane_attributes(planes).withColumn("zip", padded_zip())
    return filter_latest_surveys(
        checkpoint(potential.compute_area_totals(attributes, ["folder", "zip"]))
    )


def filter_latest_surveys(df: DataFrame) -> DataFrame:
    """Keep the rows from each city's latest ``folder``. ``df`` is scanned twice, so it should be materialized."""
    latest_folders = (
        df.groupBy(survey_area()).agg(F.max("folder").alias("folder")).select("folder")
    )
    return lookup_join(df, latest_folders, ["folder"], "left_semi")


def surveyed_zip_areas(planes: DataFrame) -> DataFrame:
    """Return ``n_planes`` and ``tot_developable_area`` per padded ``zip``, using the latest surveys.

    ``survey_area`` is the city whose survey contributed the most planes to the ZIP.
    """
    return (
        latest_survey_totals(planes)
        .groupBy("zip")
        .agg(
            F.sum("n_planes").alias("n_planes"),
            developable_area(F.sum("tot_flatarea_m2"), F.sum("tot_slopearea_m2")).alias(
                "tot_developable_area"
            ),
            survey_area(F.max(struct("n_planes", "folder"))["folder"]).alias(
                "survey_area"
            ),
        )
    )


def with_rule_violations(
    planes: DataFrame,
    zip_points: DataFrame,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Add ``reasons``: a comma-separated list of the validation rules a row fails, empty if it is valid."""
    flat_area = col("flatarea_m2")
    sloped_area = col("slopearea_m2")
    rules = {
        "year": year_matches_folder(first_year, last_year),
        "zip": col("zip_geohash").isNotNull(),
        "place": (trim("city") != "") & (trim("state") != ""),
        "area": (flat_area >= 0)
        & is_finite(flat_area)
        & (sloped_area >= 0)
        & is_finite(sloped_area),
        "outline": is_valid_point(),
    }
    violations = (
        when(~condition.eqNullSafe(True), name) for name, condition in rules.items()
    )
    geocoded = outlines.with_centroids(
        geocoding.zips_to_cells(planes, zip_points, prefix="zip_")
    )
    return geocoded.select(
        *planes.columns, concat_ws(",", *violations).alias("reasons")
    )
