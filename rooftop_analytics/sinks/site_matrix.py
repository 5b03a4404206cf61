"""Export the irradiance tables as dense binary matrices readable by ``sources.site_matrix``."""

import json
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from rooftop_analytics import filesystem
from rooftop_analytics.operators import irradiance
from rooftop_analytics.operators.ranking import with_positions
from rooftop_analytics.sources.site_matrix import HEADER_FILE, NULL_FLAG_SUFFIX

SITES_PER_FILE = 4000


def write_site_matrices(
    matrix_df: DataFrame,
    sites_df: DataFrame,
    files_df: DataFrame,
    root: str,
    fields: Sequence[str] = irradiance.COORDINATE_COLUMNS,
    sites_per_file: int = SITES_PER_FILE,
) -> list[int]:
    """Write each year of ``matrix_df`` that has a valid header, and return the years written.

    Each site is a column of exactly ``n_steps`` samples, ordered by ``site_id``, with missing samples
    filled with 0. Nulls in the numeric metadata ``fields`` are preserved. Tasks write ``sites_per_file``
    sites at a time to uniquely named part files, and a year is committed once its header lists them.
    """
    headers = irradiance.get_valid_headers(files_df).filter("n_steps > 0")
    headers = {
        row.year: row
        for row in matrix_df.select("year").distinct().join(headers, "year").collect()
    }
    folders = {
        y: filesystem.Folder(matrix_df.sparkSession, root).below(f"irradiance_{y:04d}")
        for y in headers
    }
    if committed_paths := [
        folder.path for folder in folders.values() if folder.exists(HEADER_FILE)
    ]:
        raise FileExistsError(", ".join(committed_paths))
    if not headers:
        return []
    targets = {
        year: (folder.uri, headers[year].n_steps) for year, folder in folders.items()
    }

    def write_part(key: tuple, table: pa.Table) -> pa.Table:
        year, part = (value.as_py() for value in key)
        file_names = _write_part(
            table.sort_by("position"), fields, *targets[year], part
        )
        return pa.Table.from_pylist(
            [{"year": year, "part": part, **file_names, "n_sites": len(table)}]
        )

    written_parts = (
        with_positions(sites_df.select("site_id", *fields), [], ["site_id"])
        .withColumn("year", explode(lit(sorted(headers))))
        .join(matrix_df, ["site_id", "year"], "left")
        .withColumn("part", expr(f"(position - 1) DIV {sites_per_file}"))
        .groupBy("year", "part")
        .applyInArrow(
            write_part, "year long, part long, meta string, ghi string, n_sites long"
        )
        .collect()
    )
    for year, folder in folders.items():
        year_parts = sorted(row for row in written_parts if row.year == year)
        parts = [
            {"meta": row.meta, "ghi": row.ghi, "n_sites": row.n_sites}
            for row in year_parts
        ]
        header = {"psm_scale_factor": headers[year].psm_scale_factor, "parts": parts}
        folder.create_text(HEADER_FILE, json.dumps(header, indent=1))
    return sorted(headers)


def _write_part(
    table: pa.Table, fields: Sequence[str], uri: str, n_steps: int, part: int
) -> dict[str, str]:
    padded = pc.list_slice(
        table["ghi_raw"].fill_null([]), 0, n_steps, return_fixed_size_list=True
    )
    ghi_by_site = (
        pc.list_flatten(padded).fill_null(0).to_numpy().reshape(len(table), n_steps)
    )
    metadata = {name: table[name].fill_null(0).to_numpy() for name in fields}
    metadata |= {
        name + NULL_FLAG_SUFFIX: table[name].is_null().to_numpy() for name in fields
    }
    # Saving a transposed view keeps each site's samples contiguous, so a range of sites needs only one read.
    arrays = {
        "meta": np.rec.fromarrays(list(metadata.values()), names=list(metadata)),
        "ghi": ghi_by_site.T,
    }

    fs, folder = filesystem.open_filesystem(uri)
    fs.create_dir(folder)
    file_names = {
        kind: f"{kind}-{part:06d}-{uuid.uuid4().hex[:12]}.npy" for kind in arrays
    }
    for kind, array in arrays.items():
        with fs.open_output_stream(f"{folder}/{file_names[kind]}") as stream:
            np.lib.format.write_array(stream, array, allow_pickle=False)
    return file_names
