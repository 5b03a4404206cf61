"""Market reports. ``estimates`` always follows the output schema of ``potential.zip_potential``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    get,
    lag,
    lit,
    substring,
    try_divide,
    when,
)

from rooftop_analytics.functions.columns import is_positive_finite, desc_rounded
from rooftop_analytics.functions.energy import developable_area, solar_energy
from rooftop_analytics.functions.geohash import DEFAULT_PRECISION, geohash
from rooftop_analytics.functions.sphere import is_valid_point
from rooftop_analytics.operators import (
    deliveries,
    geocoding,
    irradiance,
    outlines,
    potential,
)
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.operators.ranking import top_k_per_group, with_positions
from rooftop_analytics.workspace import checkpoint

LEVELS = ("nation", "state", "city", "zip")


def matches_selectors(
    year: int | None = None, state: str | None = None, city: str | None = None
) -> Column:
    """Build an equality predicate from the selectors, ignoring any that are ``None``."""
    predicate = lit(True)
    for name, value in {"year": year, "state": state, "city": city}.items():
        if value is not None:
            predicate &= col(name) == value
    return predicate


def market_slice(
    estimates: DataFrame,
    year: int | None = None,
    state: str | None = None,
    city: str | None = None,
) -> DataFrame:
    """Filter estimates by year, state or city. On a stored table the predicate is pushed down to the scan."""
    return estimates.filter(matches_selectors(year, state, city))


def select_named_slices(
    estimates: DataFrame, selections: dict[str, Column]
) -> DataFrame:
    """Select several slices in one pass, labelling each output row with the ``selection`` it matches."""
    matches = array(*(when(predicate, name) for name, predicate in selections.items()))
    return estimates.select(explode(array_compact(matches)).alias("selection"), "*")


def compute_market_size(
    estimates: DataFrame, by: Sequence[str] = ("year", "state")
) -> DataFrame:
    """Sum area and energy per group. A group with only null values yields null, not 0."""
    return estimates.groupBy(*by).agg(*_market_sum_exprs())


def _market_sum_exprs() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("tot_developable_area", "solar_power")]


def _prepare_ranking_periods(estimates: DataFrame, per_year: bool) -> DataFrame:
    """Drop rows with a null year if ``per_year``; otherwise set ``year`` to null to rank all years together."""
    return (
        estimates.dropna(subset=["year"])
        if per_year
        else estimates.withColumn("year", lit(None).cast("int"))
    )


def top_cities(estimates: DataFrame, k: int = 10, per_year: bool = True) -> DataFrame:
    """Return the ``k`` largest city markets nationally and per state, labelled by ``scope``."""
    valid_estimates = _prepare_ranking_periods(estimates, per_year).dropna(
        subset=["state", "city"]
    )
    cities = compute_market_size(valid_estimates, ["year", "state", "city"])
    scoped_cities = cities.selectExpr(
        "*", "stack(2, 'nation', NULL, 'state', state) AS (scope, within)"
    )
    order_by = [desc_rounded("solar_power"), "state", "city"]
    ranked = top_k_per_group(
        scoped_cities, ["year", "scope", "within"], order_by, k, "market_rank"
    )
    return ranked.select("year", "scope", "state", "city", "solar_power", "market_rank")


def top_zips(estimates: DataFrame, k: int = 10, per_year: bool = True) -> DataFrame:
    """Return the ``k`` largest ZIP markets nationally, per state and per city, labelled by ``scope``.

    A ZIP that spans two cities is summed for the national ranking and split between the city rankings.
    """
    scopes = "stack(3, 'nation', NULL, NULL, 'state', state, NULL, 'city', state, city)"
    scoped_zips = (
        _prepare_ranking_periods(estimates, per_year)
        .dropna(subset=["zip"])
        .selectExpr("year", "zip", "solar_power", f"{scopes} AS (scope, state, city)")
        .filter(
            "scope = 'nation' OR (state IS NOT NULL AND (scope = 'state' OR city IS NOT NULL))"
        )
    )
    group_keys = ["year", "scope", "state", "city"]
    totals = scoped_zips.groupBy(*group_keys, "zip").agg(
        F.sum("solar_power").alias("solar_power")
    )
    return top_k_per_group(
        totals, group_keys, [desc_rounded("solar_power"), "zip"], k, "market_rank"
    )


def build_dashboard_graphs(
    estimates: DataFrame,
    year: int | None = None,
    state: str | None = None,
    city: str | None = None,
    k: int = 10,
) -> DataFrame:
    """Build the rows for each dashboard ``graph``: ``states``, top ``cities`` and top ``zips``.

    Without selectors, all rankings are returned, labelled by ``scope``. ``year`` filters all three graphs,
    ``state`` filters cities and ZIPs, and ``city`` filters ZIPs only. The estimates are scanned once.
    """
    totals = checkpoint(
        compute_market_size(market_slice(estimates, year), potential.ZIP_GROUP_KEYS)
    )
    cities = top_cities(market_slice(totals, state=state), k)
    zips = top_zips(market_slice(totals, state=state, city=city), k)
    if state is not None:
        cities = cities.filter("scope = 'state'")
    if (state, city) != (None, None):
        zips = zips.filter(col("scope") == ("state" if city is None else "city"))
    return (
        compute_market_size(totals)
        .selectExpr("'states' AS graph", "'nation' AS scope", "*")
        .unionByName(
            cities.withColumn("graph", lit("cities")), allowMissingColumns=True
        )
        .unionByName(zips.withColumn("graph", lit("zips")), allowMissingColumns=True)
        .select(
            "graph",
            "year",
            "scope",
            "state",
            "city",
            "zip",
            "tot_developable_area",
            "solar_power",
            "market_rank",
        )
    )


def market_rollup(estimates: DataFrame) -> DataFrame:
    """Roll up yearly totals at every ``level`` from ZIP to nation, each with its share of the parent total."""
    keys = ["year", "state", "city", "zip"]
    depth = expr("3 - grouping(state) - grouping(city) - grouping(zip) AS depth")
    totals = checkpoint(
        estimates.groupingSets([keys[:n] for n in range(1, 5)], *keys).agg(
            depth, *_market_sum_exprs()
        )
    )
    parents = totals.filter("depth < 3").selectExpr(
        "depth + 1 AS depth",
        "year",
        "state AS in_state",
        "city AS in_city",
        "solar_power AS parent_power",
    )
    children = totals.selectExpr(
        "*",
        "if(depth > 1, state, NULL) AS in_state",
        "if(depth > 2, city, NULL) AS in_city",
    )
    return lookup_join(
        children, parents, ["depth", "year", "in_state", "in_city"], null_safe=True
    ).select(
        get(lit(list(LEVELS)), "depth").alias("level"),
        *keys,
        "tot_developable_area",
        "solar_power",
        try_divide("solar_power", "parent_power").alias("parent_share"),
    )


def market_concentration(estimates: DataFrame, core_share: float = 0.8) -> DataFrame:
    """Rank ZIPs within each year and add their cumulative share and an ``in_core`` flag.

    The core is the smallest set of ZIPs that accounts for ``core_share`` of the year's market.
    """
    zips = checkpoint(
        compute_market_size(estimates, ["year", "zip"]).filter(
            is_positive_finite("solar_power")
        )
    )
    ranked = with_positions(
        zips, ["year"], [desc_rounded("solar_power"), "zip"], accumulate="solar_power"
    )
    return ranked.select(
        "year",
        "zip",
        "solar_power",
        col("position").alias("market_rank"),
        expr("(sum_before + solar_power) / group_sum AS cumulative_share"),
        (expr("sum_before / group_sum") < core_share).alias("in_core"),
    )


def city_market_change(estimates: DataFrame) -> DataFrame:
    """Compute each city's growth since its previous survey, factored into roof area and irradiance ratios."""
    totals = compute_market_size(
        estimates.filter(
            "state IS NOT NULL AND city IS NOT NULL AND solar_power IS NOT NULL"
        ),
        ["state", "city", "year"],
    ).filter(
        is_positive_finite("tot_developable_area") & is_positive_finite("solar_power")
    )
    city_window = Window.partitionBy("state", "city").orderBy("year")
    return totals.withColumns(
        {
            "prev_year": lag("year").over(city_window),
            "power_ratio": col("solar_power") / lag("solar_power").over(city_window),
            "area_ratio": col("tot_developable_area")
            / lag("tot_developable_area").over(city_window),
        }
    ).withColumn("sun_ratio", try_divide("power_ratio", "area_ratio"))


def latest_survey_market(
    planes: DataFrame,
    zip_points: DataFrame,
    annual_totals: DataFrame,
    precision: int = DEFAULT_PRECISION,
) -> DataFrame:
    """Estimate the current market per ZIP from each city's latest survey and the mean irradiance of all years.

    Unlike summing the yearly estimates, this does not double-count roofs.
    """
    areas = potential.with_zip_geohash(
        deliveries.surveyed_zip_areas(planes), zip_points, precision
    )
    return areas.join(
        irradiance.cell_means(annual_totals, precision), "geohash", "left"
    ).select(
        "zip",
        "geohash",
        "n_planes",
        "tot_developable_area",
        "avg_ghi",
        solar_energy("tot_developable_area").alias("solar_power"),
        "survey_area",
    )


def build_heatmap_layers(
    planes: DataFrame,
    annual_totals: DataFrame,
    precisions: Sequence[int] = (4, 5, 6, 7),
) -> DataFrame:
    """Aggregate plane count, area and energy per year and geohash cell, with one layer per precision.

    Irradiance is joined at the coarsest precision, so that every cell is the sum of its subcells.
    Planes are aggregated once at the finest precision, then rolled up to the other layers.
    """
    finest_cells = (
        outlines.with_anchors(planes)
        .filter(is_valid_point())
        .groupBy("year", geohash(precision=max(precisions)).alias("finest"))
        .agg(count("*").alias("n_planes"), F.sum(developable_area()).alias("dev_area"))
        .withColumn("geohash", substring("finest", 1, min(precisions)))
    )
    enriched = potential.with_cell_irradiance(
        finest_cells, irradiance.compute_cell_year_means(annual_totals, min(precisions))
    )
    return (
        geocoding.explode_precisions(enriched, precisions, "finest")
        .groupBy("year", "geohash", "cell_precision")
        .agg(
            F.sum("n_planes").alias("n_planes"),
            F.sum("dev_area").alias("dev_area"),
            F.sum(solar_energy("dev_area")).alias("solar_power"),
        )
    )
