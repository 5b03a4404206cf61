"""Tests that streaming queries match their batch results despite out-of-order input and restarts."""

import random

import pyarrow.parquet as pq
import pytest

from rooftop_analytics import schemas
from rooftop_analytics.queries import plain_sql, streams
from rooftop_analytics.queries.inputs import QueryInputs
from rooftop_analytics.sinks.versioned import VersionedTable
from rooftop_analytics.sources.tables import TABLE_SCHEMAS, stream_parquet
from rooftop_analytics.streaming.readings import (
    SITES_PER_BUCKET,
    CellWeeks,
    FeedGaps,
    SiteTotals,
)
from tests.builders import make_arrow_table, frame, header, read_rows, reading
from tests.comparison import assert_same_rows, run_sql
from tests.stops import stopped_at_commit


@pytest.mark.parametrize(
    ("name", "streamed", "commits_per_batch"),
    [
        ("stream_ingest_irradiance", "ghi_matrix", 2),
        ("stream_site_totals", "readings", 2),
        ("stream_cell_weekly_ghi", "readings", 2),
        ("stream_feed_gaps", "readings", 1),
        ("stream_zip_potential", "rooftop_planes", 1),
        ("stream_plane_estimates", "rooftop_planes", 1),
    ],
)
def test_stream_matches_batch_after_restart_and_replay(
    spark, awkward_dir, tmp_path, name, streamed, commits_per_batch
):
    for table in TABLE_SCHEMAS.keys() - {streamed}:
        (tmp_path / f"{table}.parquet").symlink_to(f"{awkward_dir}/{table}.parquet")
    input_dir = tmp_path / f"{streamed}.parquet"
    output_dir = tmp_path / "output"
    input_dir.mkdir()
    rows = read_rows(awkward_dir, streamed)
    random.Random(5).shuffle(rows)

    def write_batch(batch_id: int) -> None:
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[streamed], rows[batch_id::3]),
            input_dir / f"{batch_id}.parquet",
        )

    def run_stream():
        return getattr(streams, name)(spark, tmp_path, output_dir)

    write_batch(0)
    run_stream()
    write_batch(1)
    with stopped_at_commit(commits_per_batch):
        run_stream()
    with stopped_at_commit(1, just_after=True):
        run_stream()
    write_batch(2)
    result = run_stream()
    assert_same_rows(result, run_sql(plain_sql.build_statement(name), awkward_dir))

    # Append-only output must also be correct when read directly by any Parquet reader.
    if name == "stream_ingest_irradiance":
        annual = QueryInputs(spark, awkward_dir).annual()
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/site_totals").select(annual.columns),
            annual,
        )
    if name == "stream_plane_estimates":
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/table").select(result.columns), result
        )


@pytest.mark.parametrize("kind", [SiteTotals, CellWeeks])
def test_late_reading_reads_and_rewrites_only_one_bucket(
    spark, tmp_path, monkeypatch, kind
):
    site_ids = [n * SITES_PER_BUCKET for n in range(3)]
    sites = frame(
        spark, schemas.SITES_SCHEMA, [(site_id, 39.75, -105.0) for site_id in site_ids]
    )
    files = frame(spark, schemas.IRRADIANCE_FILES_SCHEMA, [header(2015)])
    job = (
        SiteTotals(tmp_path, files)
        if kind is SiteTotals
        else CellWeeks(tmp_path, sites, files)
    )
    job.apply(
        frame(
            spark,
            schemas.READINGS_SCHEMA,
            [reading(i, step, 10) for i in site_ids for step in (0, 100, 200)],
        ),
        0,
    )
    folders_before = set(job.table.folders() + job.ledger.folders())
    read_paths = []

    read_folders = VersionedTable._read_folders
    monkeypatch.setattr(
        VersionedTable,
        "_read_folders",
        lambda *args: read_paths.extend(args[1]) or read_folders(*args),
    )
    job.apply(
        frame(spark, schemas.READINGS_SCHEMA, [reading(0, 100, 40, days_late=90)]), 1
    )
    assert len(folders_before) == 6 and len(read_paths) == 2
    assert (
        len(folders_before.difference(job.table.folders(), job.ledger.folders())) == 1
    )
    assert job.table.read().selectExpr("sum(total)").first()[0] == 8 * 10 + 40


def test_running_stream_splits_and_closes_gaps(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job = FeedGaps(spark, tmp_path / "gaps")
    input_dir.mkdir()
    query = job.start(
        stream_parquet(spark, schemas.READINGS_SCHEMA, input_dir, files_per_batch=1),
        every="100 milliseconds",
    )

    def ingest_and_get_gap_hours(*days: int) -> list[float]:
        staging_path = tmp_path / f"{days[0]}.parquet"
        pq.write_table(
            make_arrow_table(
                schemas.READINGS_SCHEMA, [reading(1, day, None) for day in days]
            ),
            staging_path,
        )
        staging_path.rename(input_dir / staging_path.name)
        query.processAllAvailable()
        return [row.hours for row in job.read().orderBy("silent_from").collect()]

    try:
        assert ingest_and_get_gap_hours(0, 2, 10) == [8 * 24]
        assert ingest_and_get_gap_hours(5) == [3 * 24, 5 * 24]
        assert ingest_and_get_gap_hours(3, 7, 8) == []
    finally:
        query.stop()
