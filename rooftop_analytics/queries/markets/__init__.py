"""Market size, ranking and map queries for dashboards and sales planning.

If ``estimates_dir`` is set, a report reads the per-ZIP estimates stored there instead of roof and irradiance data.
"""

from pyspark.sql import DataFrame, SparkSession

from rooftop_analytics.functions.places import year_matches_folder
from rooftop_analytics.operators import (
    approximate,
    buildings,
    market,
    potential,
    siting,
    territories,
    zip_areas,
)
from rooftop_analytics.operators.siting import SERVICE_RADIUS_KM
from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.sinks.parquet import write_dataset
from rooftop_analytics.workspace import resolve_output_folder


def market_slice(
    spark: SparkSession,
    data_dir: str,
    year: int = 2005,
    state: str | None = "KQ",
    city: str | None = "Velmarrow",
    estimates_dir: str | None = None,
) -> DataFrame:
    """Return the estimates at each drill-down level: ``year``, then ``state``, then ``city``."""
    slice_filters = {
        "year": market.matches_selectors(year),
        "state": market.matches_selectors(year, state),
        "city": market.matches_selectors(year, state, city),
    }
    return market.select_named_slices(
        market.market_slice(_load_estimates(spark, data_dir, estimates_dir), year),
        slice_filters,
    )


def state_market_size(
    spark: SparkSession, data_dir: str, estimates_dir: str | None = None
) -> DataFrame:
    """Aggregate roof area and solar energy by year and state."""
    return market.compute_market_size(
        _load_estimates(spark, data_dir, estimates_dir), ["year", "state"]
    )


def top_cities(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    per_year: bool = True,
    estimates_dir: str | None = None,
) -> DataFrame:
    """Return each year's top ``k`` city markets, nationally and per state."""
    return market.top_cities(
        _load_estimates(spark, data_dir, estimates_dir), k, per_year
    )


def top_zips(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    per_year: bool = True,
    estimates_dir: str | None = None,
) -> DataFrame:
    """Return each year's top ``k`` ZIP markets, nationally, per state and per city."""
    return market.top_zips(_load_estimates(spark, data_dir, estimates_dir), k, per_year)


def top_buildings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` buildings by solar energy in each ZIP and year, for use as sales leads."""
    return buildings.top_buildings(
        buildings.building_potential(*QueryInputs(spark, data_dir).roofs_and_sun()), k
    )


def market_rollup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    estimates_dir: str | None = None,
) -> DataFrame:
    """Write a rollup of national, state, city and ZIP totals, partitioned by year."""
    rollup_df = market.market_rollup(_load_estimates(spark, data_dir, estimates_dir))
    return write_dataset(
        rollup_df.hint("rebalance", "year"),
        resolve_output_folder(spark, output_dir, "rollup"),
        "year",
    )


def market_concentration(
    spark: SparkSession,
    data_dir: str,
    core_share: float = 0.8,
    estimates_dir: str | None = None,
) -> DataFrame:
    """Rank all ZIPs within each year and flag the top ones that account for ``core_share`` of the market."""
    return market.market_concentration(
        _load_estimates(spark, data_dir, estimates_dir), core_share
    )


def city_market_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's market change between surveys, excluding planes whose year doesn't match their folder."""
    planes_df, zip_points_df, annual_df = QueryInputs(spark, data_dir).roofs_and_sun()
    return market.city_market_change(
        potential.zip_potential(
            planes_df.filter(year_matches_folder()), zip_points_df, annual_df
        )
    )


def latest_survey_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the current market per ZIP from each city's latest survey and long-term mean irradiance."""
    return QueryInputs(spark, data_dir).latest_market().drop("survey_area")


def potential_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rooftop energy heatmap layers, from region to street block, partitioned by precision and year."""
    inputs = QueryInputs(spark, data_dir)
    layers_df = market.build_heatmap_layers(inputs.planes, inputs.annual()).hint(
        "rebalance", "cell_precision", "year"
    )
    return write_dataset(
        layers_df,
        resolve_output_folder(spark, output_dir, "heatmap"),
        "cell_precision",
        "year",
    )


def catchment_market(
    spark: SparkSession, data_dir: str, radius_km: float = SERVICE_RADIUS_KM
) -> DataFrame:
    """Compute the market within an installer's service radius of each ZIP."""
    inputs = QueryInputs(spark, data_dir)
    return siting.catchment_market(inputs.latest_market(), inputs.zip_points, radius_km)


def depot_placement(
    spark: SparkSession,
    data_dir: str,
    n_depots: int = 10,
    radius_km: float = SERVICE_RADIUS_KM,
) -> DataFrame:
    """Select depot ZIPs greedily, each time choosing the one that covers the most unserved market."""
    inputs = QueryInputs(spark, data_dir)
    return siting.place_depots(
        inputs.latest_market(), inputs.zip_points, n_depots, radius_km
    )


def balanced_territories(
    spark: SparkSession, data_dir: str, per_city: int = 4
) -> DataFrame:
    """Assign each city's ZIPs to compact, connected sales territories of roughly equal market size."""
    inputs = QueryInputs(spark, data_dir)
    return territories.assign_balanced_territories(
        inputs.latest_market(), inputs.zip_points, per_city
    )


def sampled_market_size(
    spark: SparkSession, data_dir: str, per_state: int = 2000
) -> DataFrame:
    """Estimate each state's market size by geocoding only a sample of its roof outlines."""
    return approximate.sampled_market_size(
        *QueryInputs(spark, data_dir).roofs_and_sun(), per_state
    )


def misfiled_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current market by each roof's declared ZIP and the ZIP boundary that actually contains it."""
    inputs = QueryInputs(spark, data_dir)
    return zip_areas.misfiled_market(*inputs.roofs_and_sun(), inputs.zip_boundaries)


def _load_estimates(
    spark: SparkSession, data_dir: str, estimates_dir: str | None
) -> DataFrame:
    return QueryInputs(spark, data_dir, estimates_dir=estimates_dir).zip_estimates()
