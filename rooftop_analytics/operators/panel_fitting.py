"""Compute solar panel layouts and installable capacity for roof planes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from rooftop_analytics.functions import panels, wkt
from rooftop_analytics.functions.columns import evaluate_once
from rooftop_analytics.functions.panels import Panel
from rooftop_analytics.functions.places import padded_zip
from rooftop_analytics.operators import deliveries, outlines
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.workspace import checkpoint

_ZIP_YEAR_KEYS = ["year", "zip"]


def compute_plane_layouts(
    planes: DataFrame, panel: Panel = Panel(), with_runs: bool = True
) -> DataFrame:
    """Return the padded ``zip`` and the fields of ``functions.panels.layout`` for each current plane.

    Panels lie entirely inside the outline and do not overlap its holes or each other. ``n_panels`` is 0
    if no panel fits and null if the outline is not a usable polygon. Outlines are horizontal
    projections, so the available area of a sloped plane is somewhat underestimated.
    """

    def with_layout(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "layout",
            evaluate_once(
                panels.layout(wkt.pieces(outlines.OUTLINE_COLUMN), panel, with_runs)
            ),
        )

    # Minimise shuffle size: compute runs (larger than the outline) after the shuffle, and counts (smaller) before it.
    if with_runs:
        layouts = with_layout(deliveries.get_current_planes(planes))
    else:
        layouts = deliveries.get_current_plane_attributes(planes, with_layout)
    n_panels = col("layout.n_panels")
    return layouts.select(
        "gid",
        "year",
        padded_zip().alias("zip"),
        "layout.*",
        (n_panels * (panel.width_m * panel.length_m)).alias("panel_m2"),
        (n_panels * panel.kilowatts).alias("capacity_kw"),
    )


def compute_zip_capacity(layouts: DataFrame) -> DataFrame:
    """Aggregate total and usable plane counts, panel count, panel area and peak capacity per year and ZIP."""
    return layouts.groupBy(*_ZIP_YEAR_KEYS).agg(
        count("*").alias("n_planes"),
        count_if(col("n_panels") > 0).alias("n_usable_planes"),
        *(F.sum(name).alias(name) for name in ("n_panels", "panel_m2", "capacity_kw")),
    )


def with_zip_panels(layouts: DataFrame) -> DataFrame:
    """Add ``zip_panels``: the total panel count across all planes with the same year and ZIP."""
    layouts = checkpoint(layouts)
    totals = compute_zip_capacity(layouts).selectExpr(
        *_ZIP_YEAR_KEYS, "n_panels AS zip_panels"
    )
    return lookup_join(layouts, totals, _ZIP_YEAR_KEYS, null_safe=True)
