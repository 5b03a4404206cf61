"""Area and energy formulas for solar estimates."""

from pyspark.sql import Column

from rooftop_analytics.functions.columns import ColumnOrName, as_column

WH_PER_GWH = 1e9


def developable_area(
    flat_area: ColumnOrName = "flatarea_m2", sloped_area: ColumnOrName = "slopearea_m2"
) -> Column:
    """Return the sum of flat and sloped area in m2, or null if either is null."""
    return as_column(flat_area) + as_column(sloped_area)


def solar_energy(area_m2: ColumnOrName, ghi: ColumnOrName = "avg_ghi") -> Column:
    """Compute incident solar energy in GWh from area and irradiance in Wh/m2, before panel losses."""
    return as_column(area_m2) * as_column(ghi) / WH_PER_GWH
