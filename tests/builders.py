"""Builders for small test input tables. All locations and values are synthetic."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rooftop_analytics.sources.tables import TABLE_SCHEMAS


def utc_timestamp(year: int, month: int = 1, day: int = 1, **offset: float) -> datetime:
    return datetime(year, month, day, tzinfo=UTC) + timedelta(**offset)


def rectangle_ring(
    x: float, y: float, width: float = 1e-4, height: float = 1e-4
) -> str:
    """Return a closed rectangular ring in WKT syntax."""
    corners = [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]
    return "(" + ", ".join(f"{lon:.9f} {lat:.9f}" for lon, lat in corners) + ")"


def plane(gid: int, **overrides) -> dict:
    defaults = {
        "gid": gid,
        "bldg_fid": gid,
        "year": 2005,
        "zip": "80202",
        "city": "Alder",
        "state": "QA",
        "footprint_m2": 100.0,
        "flatarea_m2": 40.0,
        "slopearea_m2": 50.0,
        "the_geom_4326": f"POLYGON ({rectangle_ring(-105, 39.75)})",
        "folder": "alder_qa_05",
        "delivered_at": utc_timestamp(2006),
    }
    return defaults | overrides


def reading(
    site_id: int, step: int, ghi_raw: int | None, year: int = 2015, days_late: float = 1
) -> dict:
    observed_at = utc_timestamp(year, days=step)
    return {
        "site_id": site_id,
        "year": year,
        "step": step,
        "ghi_raw": ghi_raw,
        "observed_at": observed_at,
        "received_at": observed_at + timedelta(days=days_late),
    }


def header(year: int, scale_factor: float = 1.0, n_steps: int = 365) -> tuple:
    return f"irradiance_{year}.h5", year, scale_factor, n_steps


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted columns are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: list, partitions: int = 3
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema).repartition(
        partitions
    )


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=64,
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def great_circle_km(
    latitude: float, longitude: float, to_latitude: float, to_longitude: float
) -> float:
    delta_lat = math.radians(to_latitude - latitude)
    delta_lon = math.radians(to_longitude - longitude)
    cos_product = math.cos(math.radians(latitude)) * math.cos(math.radians(to_latitude))
    return (
        2
        * 6371
        * math.asin(
            min(
                1,
                math.sqrt(
                    math.sin(delta_lat / 2) ** 2
                    + cos_product * math.sin(delta_lon / 2) ** 2
                ),
            )
        )
    )
