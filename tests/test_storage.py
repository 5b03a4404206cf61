"""Tests for readers, writers and the shared checkpoint directory."""

from contextlib import contextmanager

import pytest
from pyspark.errors import AnalysisException

from rooftop_analytics import schemas, workspace
from rooftop_analytics.sinks.parquet import write_survey_folders, write_years
from rooftop_analytics.sinks.versioned import CommitLog, VersionedTable
from rooftop_analytics.sources import by_year
from rooftop_analytics.sources.tables import read_parquet, require_in_every_file
from tests.builders import frame, plane

TOTALS_SCHEMA = "ghi double, year int"


def collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_error_lists_missing_columns(spark, tmp_path):
    spark.sql("SELECT 1 AS site_id, 2 AS latitude").write.parquet(f"{tmp_path}/sites")
    with pytest.raises(schemas.MissingColumnsError, match="longitude, elevation_m"):
        read_parquet(spark, schemas.SITES_SCHEMA, f"{tmp_path}/sites")


@pytest.mark.parametrize("footers_per_task", [1, 100])
def test_detects_column_missing_from_one_of_many_files(
    spark, tmp_path, footers_per_task
):
    root = tmp_path / "100% [of] it"
    planes = frame(spark, schemas.ROOFTOP_PLANES_SCHEMA, [plane(1), plane(2)])
    planes.write.parquet(f"{root}/alder_qa_05")
    require_in_every_file(
        by_year.read_surveys(spark, root), planes.columns, footers_per_task
    )
    planes.drop("delivered_at").write.parquet(f"{root}/birch_qb_05")
    with pytest.raises(schemas.MissingColumnsError, match="birch_qb_05.* delivered_at"):
        require_in_every_file(
            by_year.read_surveys(spark, root), planes.columns, footers_per_task
        )
    planes.drop("slopearea_m2").write.parquet(f"{root}/cedar_qb_05")
    with pytest.raises(schemas.MissingColumnsError, match="cedar_qb_05.* slopearea_m2"):
        by_year.read_survey_years(spark, root, range(2005, 2006))


def test_irradiance_storage_layout_is_resolved_per_year(spark, tmp_path):
    annual = frame(
        spark,
        schemas.ANNUAL_IRRADIANCE_SCHEMA,
        [(1.0, 2.0, 3.0, year) for year in (2005, 2006)],
    )
    annual.filter("year = 2005").write.parquet(f"{tmp_path}/x_2005.parquet")
    write_years(annual, tmp_path, [2006])
    for years in None, range(2005, 2015):
        assert collect_sorted_rows(
            by_year.read_irradiance_years(spark, tmp_path, years)
        ) == collect_sorted_rows(annual)
    write_years(annual, tmp_path, [2005])
    with pytest.raises(ValueError, match=r"\[2005\] both"):
        by_year.read_irradiance_years(spark, tmp_path)


def test_year_suffixed_irradiance_files_are_read_and_cast_to_schema(spark, tmp_path):
    for year in (2005, 2006):
        query = f"SELECT {year}L AS year, 1.5f AS latitude, 2f AS longitude, 3 AS ghi, 'x' AS extra"
        spark.sql(query).write.parquet(f"{tmp_path}/totals_{year}.parquet")
    actual = by_year.read_irradiance_years(spark, tmp_path, range(2006, 2008))
    assert (actual.schema, collect_sorted_rows(actual)) == (
        schemas.ANNUAL_IRRADIANCE_SCHEMA,
        [(1.5, 2.0, 3.0, 2006)],
    )


def test_survey_folders_are_selected_by_name_only(spark, tmp_path):
    root = tmp_path / "surveys"
    folders = [
        "alder_qa_05",
        "birch_qb_05",
        "alder_qa_06",
        "alder_qa_99",
        "alder_qa_105",
    ]
    planes = [
        plane(gid, folder=folder, year=None) for gid, folder in enumerate(folders)
    ]
    write_survey_folders(frame(spark, schemas.ROOFTOP_PLANES_SCHEMA, planes), root)
    assert sorted(path.name for path in root.iterdir() if path.is_dir()) == sorted(
        folders
    )
    (root / "alder_qa_06" / "broken.parquet").write_text("made up, and not Parquet")

    actual = by_year.read_survey_years(spark, root, range(1999, 2006))
    assert collect_sorted_rows(actual.select("gid", "survey_year")) == [
        (0, 2005),
        (1, 2005),
        (3, 1999),
    ]
    assert by_year.read_survey_years(spark, root, range(2007, 2008)).isEmpty()
    with pytest.raises(FileNotFoundError):
        by_year.read_survey_years(spark, tmp_path / "nowhere", range(2005, 2006))


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        ("overwrite", [(1.0, 2005), (2.0, 2007), (2.0, 2008)]),
        ("append", [(1.0, 2005), (1.0, 2006), (1.0, 2007), (2.0, 2007), (2.0, 2008)]),
        ("ignore", [(1.0, 2005), (1.0, 2006), (1.0, 2007), (2.0, 2008)]),
    ],
)
def test_save_modes_apply_per_year_partition(spark, tmp_path, mode, expected):
    initial_df = frame(
        spark, TOTALS_SCHEMA, [(1.0, year) for year in (2004, 2005, 2006, 2007)]
    )
    write_years(initial_df, tmp_path, [2005, 2006, 2007])
    incoming_df = frame(
        spark, TOTALS_SCHEMA, [(2.0, year) for year in (2005, 2007, 2008)]
    )
    with pytest.raises(FileExistsError, match="2006, 2007"):
        write_years(incoming_df, tmp_path, [2006, 2007, 2008])
    write_years(incoming_df, tmp_path, [2006, 2007, 2008], mode)
    assert (
        collect_sorted_rows(
            by_year.read_years(spark, tmp_path, initial_df.schema, range(2000, 2020))
        )
        == expected
    )


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    df = frame(
        spark,
        "key string, year int, value int",
        [("a", 2005, 1), (None, None, 1), ("b", 2006, 1)],
    )
    table = VersionedTable(spark, tmp_path / "table [1]", df.schema)
    table.append(df, progress=0)
    return table


def test_merge_rewrites_only_affected_partitions(spark, table):
    folders_before = table.folders()
    table.merge(
        frame(spark, table.schema, [(None, None, 2), ("c", 2005, 2)]),
        ["key", "year"],
        progress=1,
    )
    assert collect_sorted_rows(table.read()) == [
        ("a", 2005, 1),
        ("b", 2006, 1),
        ("c", 2005, 2),
        (None, None, 2),
    ]
    assert [
        folder for folder in folders_before if folder not in table.stale_folders()
    ] == [folders_before[1]]
    assert (table.progress, table.read(version=1).count()) == (1, 3)


def test_direct_parquet_read_of_merged_table_fails_instead_of_returning_duplicates(
    spark, tmp_path
):
    df = frame(spark, TOTALS_SCHEMA, [(1.0, 2005)])
    table = VersionedTable(spark, tmp_path, df.schema)
    table.merge(df, ["year"])
    table.merge(df, ["year"])
    with pytest.raises(AnalysisException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = collect_sorted_rows(table.read())
    failing_df = spark.range(8).selectExpr(
        "'x' AS key", "2005 AS year", "if(id = 7, raise_error('lost'), 1) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.append(failing_df, progress=1)
    assert (collect_sorted_rows(table.read()), table.progress) == (rows_before, 0)


def test_compaction_preserves_rows_and_progress(spark, table):
    table.append(frame(spark, table.schema, [("d", 2005, 3)]), progress=7)
    rows_before = collect_sorted_rows(table.read())
    table.compact()
    assert (
        collect_sorted_rows(table.read()),
        table.progress,
        len(table.folders()),
    ) == (rows_before, 7, 3)


def test_rejects_conflicting_commit(spark, tmp_path):
    commit_log = CommitLog(spark, tmp_path)
    commit_log.add({"by": "first"}, after=0)
    with pytest.raises(FileExistsError):
        commit_log.add({"by": "second"}, after=0)
    assert commit_log.entry() == {"by": "first"}


def test_checkpoints_use_configured_directory(spark):
    checkpoint = workspace.checkpoint_with_metrics(
        spark.range(10).selectExpr("repeat('x', 1000) AS text")
    )
    assert spark.conf.get(
        workspace.SHARED_FOLDER_SETTING
    ) in workspace.get_shared_folder(spark)
    assert checkpoint.rows == 10 and 10_000 < checkpoint.size_bytes < 11_000


@pytest.mark.parametrize("modern", ["true", "false"])
def test_checkpoint_can_be_joined_with_its_source(spark, sample_dir, configure, modern):
    configure({"spark.sql.adaptive.enabled": modern, "spark.sql.ansi.enabled": modern})
    sites = read_parquet(spark, schemas.SITES_SCHEMA, f"{sample_dir}/sites.parquet")
    counts = workspace.checkpoint(sites.groupBy("site_id").count())
    assert sites.join(counts, "site_id", "left").count() == sites.count()
