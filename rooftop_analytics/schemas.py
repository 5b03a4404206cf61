"""Schema definitions for the tables that the jobs read and write."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_INSTANT = TimestampType()


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns required by its declared schema."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ROOFTOP_PLANES_SCHEMA = schema_of(
    gid=_LONG,
    bldg_fid=_LONG,
    year=_INT,
    zip=_TEXT,
    city=_TEXT,
    state=_TEXT,
    footprint_m2=_DOUBLE,
    flatarea_m2=_DOUBLE,
    slopearea_m2=_DOUBLE,
    the_geom_4326=_TEXT,
    folder=_TEXT,
    delivered_at=_INSTANT,
)

SITES_SCHEMA = schema_of(
    site_id=_LONG, latitude=_DOUBLE, longitude=_DOUBLE, elevation_m=_DOUBLE
)

GHI_MATRIX_SCHEMA = schema_of(site_id=_LONG, year=_INT, ghi_raw=ArrayType(ShortType()))

READINGS_SCHEMA = schema_of(
    site_id=_LONG,
    year=_INT,
    step=_INT,
    ghi_raw=_LONG,
    observed_at=_INSTANT,
    received_at=_INSTANT,
)

IRRADIANCE_FILES_SCHEMA = schema_of(
    file_name=_TEXT, year=_INT, psm_scale_factor=_DOUBLE, n_steps=_INT
)

ZIP_POINTS_SCHEMA = schema_of(
    zip=_TEXT, latitude=_DOUBLE, longitude=_DOUBLE, place_name=_TEXT, state=_TEXT
)

ZIP_DIRECTORY_SCHEMA = schema_of(
    zip=_TEXT,
    lat=_DOUBLE,
    lng=_DOUBLE,
    state=_TEXT,
    population=_INT,
    housing_units=_INT,
    median_home_value=_INT,
    land_area_km2=_DOUBLE,
    bounds_south=_DOUBLE,
    bounds_north=_DOUBLE,
    bounds_west=_DOUBLE,
    bounds_east=_DOUBLE,
)

ZIP_BOUNDARIES_SCHEMA = schema_of(zip=_TEXT, the_geom_4326=_TEXT)

ANNUAL_IRRADIANCE_SCHEMA = schema_of(
    latitude=_DOUBLE, longitude=_DOUBLE, ghi=_DOUBLE, year=_INT
)

SITE_TOTALS_SCHEMA = schema_of(
    site_id=_LONG,
    year=_INT,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    elevation_m=_DOUBLE,
    n_samples=_INT,
    ghi=_DOUBLE,
)

ZIP_ESTIMATES_SCHEMA = schema_of(
    geohash=_TEXT,
    year=_INT,
    zip=_TEXT,
    city=_TEXT,
    state=_TEXT,
    country=_TEXT,
    tot_footprint_m2=_DOUBLE,
    tot_flatarea_m2=_DOUBLE,
    tot_slopearea_m2=_DOUBLE,
    tot_developable_area=_DOUBLE,
    solar_power=_DOUBLE,
    avg_ghi=_DOUBLE,
)


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return ``schema`` without the named columns."""
    return StructType([field for field in schema if field.name not in names])


def add_fields(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given columns appended."""
    return StructType([*schema, *schema_of(**columns)])


def require_columns(
    columns: Iterable[str], required: Iterable[str], label: str
) -> None:
    available = {name.lower() for name in columns}
    if missing := [name for name in required if name.lower() not in available]:
        raise MissingColumnsError(f"{label} lacks the column(s) {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, schema: StructType, label: str = "input"
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raise if ``df`` is missing any of them."""
    require_columns(df.columns, schema.names, label)
    return df.selectExpr(*(_cast_sql(f"`{field.name}`", field) for field in schema))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return spark.sql(
        f"SELECT {', '.join(_cast_sql('NULL', field) for field in schema)} LIMIT 0"
    )


def _cast_sql(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"
