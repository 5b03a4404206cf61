"""Site selection for installer depots. ``market`` has the output schema of ``latest_survey_market``.

These operators process one row per gazetteer point, so data volume is independent of the roof count.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from rooftop_analytics.functions.columns import is_positive_finite, desc_rounded
from rooftop_analytics.operators import geocoding
from rooftop_analytics.operators.joins import lookup_join
from rooftop_analytics.operators.spatial_joins import join_points_within_radius
from rooftop_analytics.workspace import checkpoint, checkpoint_with_metrics

SERVICE_RADIUS_KM = 25.0

_POINT_COLUMNS = ["latitude", "longitude"]
_DEPOT_SCHEMA = pa.schema(
    dict(
        pick=pa.int32(),
        zip=pa.string(),
        n_markets=pa.int64(),
        solar_power=pa.float64(),
        served_share=pa.float64(),
    )
)


def _aggregate_market_points(market: DataFrame, zip_points: DataFrame) -> DataFrame:
    """Aggregate ZIPs with positive, finite ``solar_power`` by their coordinates."""
    return (
        market.filter(is_positive_finite("solar_power"))
        .join(geocoding.get_valid_zip_points(zip_points), "zip")
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.min("zip").alias("market"),
            count("*").alias("n_markets"),
            F.sum("tot_developable_area").alias("tot_developable_area"),
            F.sum("solar_power").alias("solar_power"),
        )
    )


def catchment_market(
    market: DataFrame, zip_points: DataFrame, radius_km: float = SERVICE_RADIUS_KM
) -> DataFrame:
    """Compute the count, area and energy of the markets within ``radius_km`` of each geocoded ZIP."""
    metric_cols = ["n_markets", "tot_developable_area", "solar_power"]
    zips = geocoding.get_valid_zip_points(zip_points)
    totals = (
        join_points_within_radius(
            zips.select(*_POINT_COLUMNS).distinct(),
            _aggregate_market_points(market, zip_points),
            radius_km,
        )
        .groupBy(*_POINT_COLUMNS)
        .agg(*(F.sum(f"other.{name}").alias(name) for name in metric_cols))
    )
    return lookup_join(zips, totals, _POINT_COLUMNS).select(
        "zip", *(zeroifnull(c).alias(c) for c in metric_cols)
    )


def place_depots(
    market: DataFrame,
    zip_points: DataFrame,
    n_depots: int = 10,
    radius_km: float = SERVICE_RADIUS_KM,
) -> DataFrame:
    """Select depots iteratively, each at the ZIP that covers the most unserved energy.

    Uses greedy maximum coverage. Candidate-market pairs are computed once; each iteration then runs
    one aggregation over the unserved markets and collects only the top row to the driver.
    """
    markets = checkpoint_with_metrics(
        _aggregate_market_points(market, zip_points), power=F.sum("solar_power")
    )
    candidates = (
        geocoding.get_valid_zip_points(zip_points)
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("zip").alias("zip"))
    )
    coverage = checkpoint(
        join_points_within_radius(candidates, markets.frame, radius_km).select(
            "zip", "other.market", "other.n_markets", "other.solar_power"
        )
    )
    gain_aggs = [
        F.sum("n_markets").alias("n_markets"),
        F.sum("solar_power").alias("solar_power"),
    ]
    depots, served_power = [], 0.0
    for iteration in range(1, n_depots + 1):
        served = coverage.filter(
            col("zip").isin([depot["zip"] for depot in depots])
        ).select("market")
        unserved = coverage.join(served.hint(markets.join_hint), "market", "left_anti")
        best = (
            unserved.groupBy("zip")
            .agg(*gain_aggs)
            .orderBy(desc_rounded("solar_power"), "zip")
            .first()
        )
        if best is None:
            break
        served_power += best.solar_power
        depots.append(
            {
                "pick": iteration,
                **best.asDict(),
                "served_share": served_power / markets.metrics["power"],
            }
        )
    return market.sparkSession.createDataFrame(
        pa.Table.from_pylist(depots, _DEPOT_SCHEMA)
    )
