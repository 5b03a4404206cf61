"""Tests for binary site matrices: export, parallel scan and ingestion."""

import io
import json
import math
import pickle
import sys
from contextlib import contextmanager
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.errors import PySparkException

from rooftop_analytics import schemas
from rooftop_analytics.plans import ingest
from rooftop_analytics.sinks.site_matrix import write_site_matrices
from rooftop_analytics.sources import site_matrix
from rooftop_analytics.sources.site_matrix import SiteMatrixSource, read_site_matrices
from rooftop_analytics.sources.tables import InputTables
from tests.builders import frame, header, read_rows


def metadata(n_sites: int) -> np.ndarray:
    fields = [("latitude", "f4"), ("longitude", "f4"), ("zone", "i2"), ("county", "S8")]
    return np.array([(n / 16, -n / 8, n % 7, b"Alder") for n in range(n_sites)], fields)


def save_year(
    root, year: int, meta: np.ndarray, ghi: np.ndarray, factor: float = 1.0
) -> None:
    year_dir = root / f"sun_{year}"
    year_dir.mkdir(parents=True)
    np.save(year_dir / "meta.npy", meta)
    np.save(year_dir / "ghi.npy", ghi.astype(np.int16))
    manifest = {
        "psm_scale_factor": factor,
        "parts": [{"meta": "meta.npy", "ghi": "ghi.npy"}],
    }
    (year_dir / site_matrix.HEADER_FILE).write_text(json.dumps(manifest))


def test_export_and_scan_round_trip_exactly(spark, awkward_dir, tmp_path):
    tables = InputTables(spark, awkward_dir)
    root = tmp_path / "with a blank"
    fields = ["longitude", "elevation_m"]
    years = write_site_matrices(
        tables.matrix, tables.sites, tables.files, root, fields, sites_per_file=16
    )
    assert years == [2005, 2006, 2007, 2008, 2013, 2014]

    sites = sorted(read_rows(awkward_dir, "sites"), key=lambda site: site["site_id"])
    ghi_by_site_year = {
        (row["site_id"], row["year"]): row["ghi_raw"]
        for row in read_rows(awkward_dir, "ghi_matrix")
    }
    headers = {row["year"]: row for row in read_rows(awkward_dir, "irradiance_files")}
    rows = read_site_matrices(
        spark, root, fields=fields, sites_per_task=7, samples=True
    ).collect()
    assert sorted(row[:2] for row in rows) == [
        (year, n) for year in years for n in range(len(sites))
    ]
    for row in rows:
        site, n_steps = sites[row.site_position], headers[row.year]["n_steps"]
        samples = [
            sample or 0
            for sample in ghi_by_site_year.get((site["site_id"], row.year), [])
        ]
        samples = (samples + [0] * n_steps)[:n_steps]
        assert (row.n_steps, row.ghi_raw) == (n_steps, samples)
        assert row.ghi == sum(samples) / headers[row.year]["psm_scale_factor"]
        assert [repr(row[name]) for name in fields] == [
            repr(site[name]) for name in fields
        ]

    with pytest.raises(FileExistsError):
        write_site_matrices(tables.matrix, tables.sites, tables.files, root)


@pytest.mark.parametrize("columns", [[], [(1, 2005, [1])]])
def test_empty_sites_table_yields_no_rows(spark, tmp_path, columns):
    files = frame(spark, schemas.IRRADIANCE_FILES_SCHEMA, [header(2005)])
    write_site_matrices(
        frame(spark, schemas.GHI_MATRIX_SCHEMA, columns),
        frame(spark, schemas.SITES_SCHEMA, []),
        files,
        tmp_path,
    )
    assert read_site_matrices(spark, tmp_path).collect() == []


def test_reads_each_site_once_regardless_of_last_partition_size(spark, tmp_path):
    site_counts = {2005: 1, 2006: 999, 2007: 1000, 2008: 1001, 2009: 5}
    for year, n_sites in site_counts.items():
        save_year(
            tmp_path,
            year,
            metadata(n_sites),
            np.tile(np.arange(n_sites) + 30_000, (3, 1)),
            year - 2004,
        )
    df = read_site_matrices(
        spark, tmp_path, range(2005, 2009), ["zone", "county", "latitude"]
    )
    assert df.rdd.getNumPartitions() == 5
    assert sorted(map(tuple, df.collect())) == [
        (year, n, n % 7, "Alder", n / 16, 3, 3 * (n + 30_000) / (year - 2004))
        for year in range(2005, 2009)
        for n in range(site_counts[year])
    ]


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ({}, "3 sites but has 4 columns"),
        ({"years": [2006]}, "no matrix"),
        ({"fields": ["x"]}, "no metadata field"),
    ],
)
def test_rejects_invalid_files_and_options(spark, tmp_path, options, message):
    save_year(tmp_path, 2005, metadata(3), np.ones((2, 4)))
    with pytest.raises(PySparkException, match=message):
        read_site_matrices(spark, tmp_path, **options).collect()


def test_partition_planning_does_not_open_every_part_file(tmp_path, monkeypatch):
    save_year(tmp_path, 2005, metadata(3), np.asfortranarray(np.ones((4, 3))))
    np.save(tmp_path / "sun_2005" / "short.npy", np.ones((4, 2), np.int16))
    part_specs = [*[("ghi.npy", 3)] * 500, ("short.npy", 3), ("ghi.npy", 2)]
    parts = [
        {"meta": "meta.npy", "ghi": ghi, "n_sites": n_sites}
        for ghi, n_sites in part_specs
    ]
    (tmp_path / "sun_2005" / site_matrix.HEADER_FILE).write_text(
        json.dumps({"psm_scale_factor": 2.0, "parts": parts})
    )
    opened_uris = []
    original_open = site_matrix.open_filesystem
    monkeypatch.setattr(
        site_matrix,
        "open_filesystem",
        lambda uri: opened_uris.append(uri) or original_open(uri),
    )

    source = SiteMatrixSource({"path": f"file:{tmp_path}"})
    reader = source.reader(source.schema())
    *valid_partitions, too_few_columns, too_many_sites = reader.partitions()
    assert (
        len(opened_uris) <= 5
        and len(pickle.dumps((reader, valid_partitions[-1]))) < 2000
    )
    assert next(reader.read(valid_partitions[-1]))["site_position"].to_pylist() == [
        1497,
        1498,
        1499,
    ]
    for partition in too_few_columns, too_many_sites:
        with pytest.raises(site_matrix.SiteCountError):
            next(reader.read(partition))


def test_file_ingestion_stops_at_first_invalid_year(spark, tmp_path):
    for year, n_columns in {2005: 3, 2006: 2, 2007: 3}.items():
        save_year(
            tmp_path / "in", year, metadata(3), np.full((4, n_columns), 5), factor=2.0
        )
    report = ingest.ingest_years(
        ingest.FileIrradianceSource(spark, tmp_path / "in"),
        2005,
        2007,
        tmp_path / "out",
    )
    assert (report.years, report.failure) == (
        [2005],
        ingest.YearValidation(2006, 3, 2, True),
    )
    assert sorted(map(tuple, report.stored.collect())) == [
        (n / 16, -n / 8, 10.0, 2005) for n in range(3)
    ]


def test_reads_named_hdf5_datasets_in_slices(tmp_path, monkeypatch):
    """Run the reader in-process with a stub for the h5py API it uses."""

    class FakeDataset(np.ndarray):
        attrs = {"psm_scale_factor": np.float32(4)}

    @contextmanager
    def open_file(raw, mode):
        yield {
            name: array.view(FakeDataset)
            for name, array in np.load(io.BytesIO(raw.read())).items()
        }

    monkeypatch.setitem(sys.modules, "h5py", SimpleNamespace(File=open_file))
    with open(tmp_path / "sun_2005.h5", "wb") as file:
        np.savez(file, places=metadata(5), dni=np.full((17_520, 5), 900, np.int16))
    source = SiteMatrixSource(
        {
            "path": f"file:{tmp_path}",
            "meta": "places",
            "ghi": "dni",
            "sites_per_task": "2",
        }
    )
    reader = source.reader(source.schema())
    rows = [
        row
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for row in batch.to_pylist()
    ]
    assert [(row["site_position"], row["longitude"]) for row in rows] == [
        (n, -n / 8) for n in range(5)
    ]
    assert all(math.isclose(row["ghi"], 17_520 * 900 / 4) for row in rows)


def test_reads_real_hdf5_file(spark, tmp_path):
    h5py = pytest.importorskip("h5py")
    with h5py.File(tmp_path / "sun_2005.h5", "w") as file:
        file["meta"], file["ghi"] = metadata(3), np.full((4, 3), 20_000, np.int16)
        file["ghi"].attrs["psm_scale_factor"] = 10.0
    assert [row.ghi for row in read_site_matrices(spark, tmp_path).collect()] == [
        8000.0
    ] * 3
