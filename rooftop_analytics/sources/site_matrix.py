"""A Spark data source for binary time-by-site irradiance matrices, read in parallel by site range.

The root folder contains one entry per year, in one of two formats:

``<prefix>_<yyyy>.h5``
    An HDF5 file with a record array ``meta`` and a matrix ``ghi`` that has the attribute
    ``psm_scale_factor``. Requires ``h5py`` on every node.

``<prefix>_<yyyy>/``
    ``header.json`` and the pairs of NumPy files it lists, as written by ``sinks.site_matrix``.
    Each pair holds ``meta`` and ``ghi`` for a contiguous site range. The header records each pair's
    ``n_sites``, so partition planning opens no other file. Tasks validate the files against it.

In both formats, time is axis 0 and site is axis 1, and a site is identified only by its position.
"""

import json
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from rooftop_analytics.filesystem import Folder, open_filesystem

HEADER_FILE = "header.json"
NULL_FLAG_SUFFIX = "_is_null"
SITES_PER_TASK = 1000

_SAMPLES_PER_READ = 2**23
_YEAR_FILE_PATTERN = re.compile(r"[^_.].*_(-?\d{4,}|-\d{3})(\.h5)?")


class SiteCountError(ValueError):
    """Raised when a matrix and its metadata have different site counts."""


def read_site_matrices(
    spark: SparkSession,
    root: str,
    years: Iterable[int] | None = None,
    fields: Sequence[str] = ("latitude", "longitude"),
    sites_per_task: int = SITES_PER_TASK,
    samples: bool = False,
    **dataset_names: str,
) -> DataFrame:
    """Read one row per year and site, with ``site_position``, the metadata ``fields``, ``n_steps`` and ``ghi``.

    ``ghi`` is the scaled sum of the site's column, computed in the task that reads it. Set ``samples``
    to include the raw column as ``ghi_raw``. ``meta=`` and ``ghi=`` override the HDF5 dataset names.
    Storage credentials come from each node's environment.
    """
    spark.dataSource.register(SiteMatrixSource)
    reader = spark.read.format(SiteMatrixSource.name()).options(
        fields=",".join(fields),
        sites_per_task=sites_per_task,
        samples=samples,
        **dataset_names,
    )
    if years is not None:
        reader = reader.option("years", ",".join(map(str, years)))
    return reader.load(Folder(spark, root).uri)


@dataclass(frozen=True)
class MatrixPart:
    """A contiguous site range for one year. ``meta`` and ``ghi`` name datasets or files within ``uri``.

    ``n_sites`` and ``scale_factor`` are None unless provided by a header.
    """

    year: int
    uri: str
    meta: str
    ghi: str
    n_sites: int | None = None
    scale_factor: float | None = None

    @contextmanager
    def open(self) -> Iterator[tuple]:
        """Yield ``(meta, ghi, scale_factor)``. Both arrays are read lazily when sliced."""
        arrow_fs, path = open_filesystem(self.uri)
        if path.endswith(".h5"):
            try:
                import h5py
            except ImportError as error:
                raise ImportError(
                    f"reading {self.uri} needs the h5py package"
                ) from error
            with arrow_fs.open_input_file(path) as raw, h5py.File(raw, "r") as file:
                yield file[self.meta], file[self.ghi], float(
                    file[self.ghi].attrs["psm_scale_factor"]
                )
        else:
            with (
                arrow_fs.open_input_file(f"{path}/{self.meta}") as meta,
                arrow_fs.open_input_file(f"{path}/{self.ghi}") as ghi,
            ):
                yield _NumpyFile(meta), _NumpyFile(ghi), self.scale_factor

    def sizes(self) -> tuple[int, int, float]:
        """Return the site count, column count and scale factor, opening the part only if it has no header."""
        if self.n_sites is not None:
            return self.n_sites, self.n_sites, self.scale_factor
        with self.open() as (meta, ghi, scale_factor):
            return meta.shape[0], ghi.shape[1], scale_factor


def find_parts(
    root_uri: str,
    years: Iterable[int] | None = None,
    meta: str = "meta",
    ghi: str = "ghi",
) -> dict[int, list[MatrixPart]]:
    """Return each requested year's parts, ordered by site position. Incomplete writes are skipped."""
    arrow_fs, root = open_filesystem(root_uri)
    requested_years = None if years is None else set(years)
    parts_by_year = {}
    for entry in arrow_fs.get_file_info(fs.FileSelector(root, allow_not_found=True)):
        name_match = _YEAR_FILE_PATTERN.fullmatch(entry.base_name)
        if not name_match or (
            requested_years is not None and int(name_match[1]) not in requested_years
        ):
            continue
        year, uri = int(name_match[1]), f"{root_uri}/{entry.base_name}"
        if name_match[2]:
            parts = [MatrixPart(year, uri, meta, ghi)]
        elif arrow_fs.get_file_info(f"{entry.path}/{HEADER_FILE}").is_file:
            header = _read_header(uri)
            parts = [
                MatrixPart(year, uri, **part, scale_factor=header["psm_scale_factor"])
                for part in header["parts"]
            ]
        else:
            continue
        if parts_by_year.setdefault(year, parts) is not parts:
            raise ValueError(f"{root_uri} holds more than one file for {year}")
    return dict(sorted(parts_by_year.items()))


def _read_header(uri: str) -> dict:
    arrow_fs, path = open_filesystem(uri)
    with arrow_fs.open_input_stream(f"{path}/{HEADER_FILE}") as stream:
        return json.loads(stream.read())


class _NumpyFile:
    """A lazy reader for a 1-D or 2-D ``.npy`` file that fetches only the requested slices."""

    def __init__(self, file: pa.NativeFile):
        npy = np.lib.format
        read_header = (
            npy.read_array_header_1_0
            if npy.read_magic(file) == (1, 0)
            else npy.read_array_header_2_0
        )
        self.shape, self.by_column, self.dtype = read_header(file)
        self._file, self._data_start = file, file.tell()

    def __getitem__(self, index: slice | tuple[slice, slice]) -> np.ndarray:
        if isinstance(index, slice):
            return self._items(index.start, index.stop)
        (steps, sites), (n_steps, n_sites) = index, self.shape
        if self.by_column:
            return (
                self._items(sites.start * n_steps, sites.stop * n_steps)
                .reshape(-1, n_steps)
                .T[steps]
            )
        row_offsets = (step * n_sites for step in range(n_steps)[steps])
        return np.stack(
            [
                self._items(offset + sites.start, offset + sites.stop)
                for offset in row_offsets
            ]
        )

    def _items(self, start: int, stop: int) -> np.ndarray:
        size = self.dtype.itemsize
        return np.frombuffer(
            self._file.read_at((stop - start) * size, self._data_start + start * size),
            self.dtype,
        )


@dataclass
class _SiteRange(InputPartition):
    part: MatrixPart
    sites: slice
    first_position: int


class SiteMatrixSource(DataSource):
    """The ``site_matrix`` data source. Its options match the arguments of ``read_site_matrices``."""

    @classmethod
    def name(cls) -> str:
        return "site_matrix"

    def schema(self) -> StructType:
        field_names = [
            name
            for name in self.options.get("fields", "latitude,longitude").split(",")
            if name
        ]
        fields = dict.fromkeys(field_names, pa.float64())
        for part in [part for parts in self._parts().values() for part in parts][:1]:
            with part.open() as (meta, _, _):
                fields = {
                    name: _field_type(meta.dtype, name, part) for name in field_names
                }
        columns = {"year": pa.int32(), "site_position": pa.int64(), **fields}
        columns |= {"n_steps": pa.int32(), "ghi": pa.float64()}
        if self.options.get("samples", "false").lower() == "true":
            columns["ghi_raw"] = pa.list_(pa.int16())
        return from_arrow_schema(pa.schema(columns))

    def reader(self, schema: StructType) -> DataSourceReader:
        return _SiteMatrixReader(
            self._parts, schema, int(self.options.get("sites_per_task", SITES_PER_TASK))
        )

    def _parts(self) -> dict[int, list[MatrixPart]]:
        years = self.options.get("years")
        years = (
            None if years is None else [int(year) for year in years.split(",") if year]
        )
        datasets = (self.options.get(name, name) for name in ("meta", "ghi"))
        parts = find_parts(self.options["path"], years, *datasets)
        if missing := sorted(set(years or []).difference(parts)):
            raise FileNotFoundError(
                f"{self.options['path']} has no matrix for the years {missing}"
            )
        return parts


def _field_type(record_dtype: np.dtype, name: str, part: MatrixPart) -> pa.DataType:
    if name not in record_dtype.names:
        raise KeyError(f"{part.uri} has no metadata field {name!r}")
    arrow_types = {"f": pa.float64(), "i": pa.int64(), "u": pa.int64(), "b": pa.bool_()}
    return arrow_types.get(record_dtype[name].kind, pa.string())


def _sum_columns(ghi, sites: slice) -> np.ndarray:
    """Sum each site's column in blocks that match the storage layout, so each sample is read only once."""
    n_steps = ghi.shape[0]
    sum_dtype = np.result_type(ghi.dtype, np.int64)
    if isinstance(ghi, _NumpyFile) and ghi.by_column:
        width = max(1, _SAMPLES_PER_READ // max(n_steps, 1))
        blocks = (
            slice(start, min(start + width, sites.stop))
            for start in range(sites.start, sites.stop, width)
        )
        return np.concatenate(
            [ghi[0:n_steps, block].sum(axis=0, dtype=sum_dtype) for block in blocks]
        )
    sums = np.zeros(sites.stop - sites.start, sum_dtype)
    height = max(1, _SAMPLES_PER_READ // len(sums))
    for step in range(0, n_steps, height):
        sums += ghi[step : step + height, sites].sum(axis=0, dtype=sum_dtype)
    return sums


def _check_site_count(part: MatrixPart, n_sites: int, n_columns: int) -> None:
    if n_sites != n_columns:
        raise SiteCountError(
            f"{part.uri} describes {n_sites} sites but has {n_columns} columns"
        )
    if part.n_sites not in (None, n_sites):
        raise SiteCountError(
            f"{part.uri}/{part.meta} has {n_sites} sites but the header says {part.n_sites}"
        )


class _SiteMatrixReader(DataSourceReader):
    """Reads matrices with one input partition per site range.

    The reader is serialized to every task, so it stores a callable that lists the parts instead of the list itself.
    """

    def __init__(
        self,
        list_parts: Callable[[], dict[int, list[MatrixPart]]],
        schema: StructType,
        sites_per_task: int,
    ):
        if sites_per_task < 1:
            raise ValueError(f"sites_per_task must be at least 1, not {sites_per_task}")
        self.list_parts = list_parts
        self.schema = to_arrow_schema(schema)
        self.sites_per_task = sites_per_task

    def partitions(self) -> list[InputPartition]:
        ranges = []
        for parts in self.list_parts().values():
            position = 0
            for part in parts:
                n_sites, n_columns, _ = part.sizes()
                _check_site_count(part, n_sites, n_columns)
                for start in range(0, n_sites, self.sites_per_task):
                    sites = slice(start, min(start + self.sites_per_task, n_sites))
                    ranges.append(_SiteRange(part, sites, position + start))
                position += n_sites
        return ranges

    def read(self, partition: _SiteRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return
        with partition.part.open() as (meta, ghi, scale_factor):
            _check_site_count(partition.part, meta.shape[0], ghi.shape[1])
            records = meta[partition.sites]
            n_steps = ghi.shape[0]
            sums = _sum_columns(ghi, partition.sites)
            columns = {
                "year": np.full(len(records), partition.part.year),
                "site_position": partition.first_position + np.arange(len(records)),
                "n_steps": np.full(len(records), n_steps),
                "ghi": sums / scale_factor,
            }
            if "ghi_raw" in self.schema.names:
                flat_samples = ghi[0:n_steps, partition.sites].T.ravel()
                columns["ghi_raw"] = pa.ListArray.from_arrays(
                    np.arange(len(records) + 1) * n_steps, flat_samples
                )
        for name in set(self.schema.names).difference(columns):
            null_flag = name + NULL_FLAG_SUFFIX
            is_null = records[null_flag] if null_flag in records.dtype.names else None
            columns[name] = pa.array(records[name].tolist(), mask=is_null)
        yield pa.record_batch(columns).select(self.schema.names).cast(self.schema)
