"""All pages and archives in this file, including the corrupt ones, are synthetic test data."""

import gzip
import hashlib
import json
import random

import pytest

from rooftop_analytics.llm import warc
from rooftop_analytics.llm.queries import TABLES
from tests.builders import frame
from tests.llm.corpus import prose, with_conflicting_columns
from tests.stops import fail_first_attempt


def make_warc_record(record_type: str, block: bytes, extra_headers: str = "") -> bytes:
    return (
        f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{extra_headers}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


NESTED_RECORD = make_warc_record("decoy", b"a record inside a block")
RECORDS = [
    make_warc_record("warcinfo", b"software: none"),
    make_warc_record(
        "resource", NESTED_RECORD, "WARC-Target-URI: http://a.example/\r\n  folded\r\n"
    ),
    make_warc_record("metadata", b""),
    make_warc_record("resource", random.Random(0).randbytes(3_000_000)),
]


def read_gzip_members(archive) -> list[bytes]:
    """Decompress each record independently, using its byte range from the sidecar index."""
    data = archive.read_bytes()
    index = [
        json.loads(line)
        for line in archive.with_name(archive.name + ".idx").read_text().splitlines()
    ]
    assert sum(entry["length"] for entry in index) == len(data)
    return [
        gzip.decompress(data[entry["offset"] :][: entry["length"]]) for entry in index
    ]


def test_normalisation_is_lossless_for_any_gzip_layout(spark, tmp_path):
    source = tmp_path / "in put"
    target = tmp_path / "out%20put"
    stream = b"".join(RECORDS)
    layouts = {
        "whole.warc.gz": gzip.compress(stream),
        "deep er/whole.warc.gz": b"".join(map(gzip.compress, RECORDS)),
        "cut anywhere 100%.warc.gz": gzip.compress(stream[:70])
        + gzip.compress(stream[70:]),
    }
    (source / "deep er").mkdir(parents=True)
    for name, data in (
        layouts | {"none.warc.gz": gzip.compress(b""), "notes.txt": b"not an archive"}
    ).items():
        (source / name).write_bytes(data)

    report = warc.normalise_archives(spark, str(source), str(target))
    assert sorted(row.n_records for row in report.collect()) == [0, 4, 4, 4]
    assert all(read_gzip_members(target / name) == RECORDS for name in layouts)

    filtered_index = warc.read_index(spark, str(target)).filter(
        "target_uri = 'http://a.example/ folded'"
    )
    assert [row.payload for row in warc.read_records(filtered_index).collect()] == [
        NESTED_RECORD
    ] * 3
    with pytest.raises(FileExistsError):
        warc.normalise_archives(spark, str(source), str(target))


def test_corrupt_archives_raise_or_are_reported_without_partial_output(spark, tmp_path):
    valid_archive = gzip.compress(b"".join(RECORDS))
    corrupt_archives = [valid_archive[:-5000], valid_archive[:-8] + bytes(8), b"plain"]
    corrupt_archives += [
        gzip.compress(RECORDS[1][:-20]),
        gzip.compress(b"WARC/1.0\r\n\r\n"),
    ]
    (tmp_path / "in").mkdir()
    for i, data in enumerate([valid_archive, *corrupt_archives]):
        (tmp_path / "in" / f"{i}.warc.gz").write_bytes(data)

    report = warc.normalise_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), skip_damaged=True
    )
    assert [bool(row.error) for row in sorted(report.collect())] == [False] + [
        True
    ] * len(corrupt_archives)
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "0.warc.gz",
        "0.warc.gz.idx",
    ]
    with pytest.raises(Exception, match="is damaged"):
        warc.normalise_archives(spark, str(tmp_path / "in"), str(tmp_path / "strict"))


@pytest.mark.parametrize(
    "whole_file_gzip, joins",
    [
        (True, "configure"),
        (True, "with_key_filters_only"),
        (False, "without_broadcasts"),
    ],
)
def test_pages_round_trip_through_archives(
    spark, request, tmp_path, whole_file_gzip, joins
):
    request.getfixturevalue(joins)
    large_html = "é" * 500
    small_html = "é" * 499 + "x"
    tie_break_html = prose(0, 400_000)
    pages = {
        (1, "http://a.example/ x\r\nWARC-Type: revisit", large_html): "3",
        (None, None, large_html): "3",
        (3, "", large_html): None,
        (4, "http://a.example/", small_html): None,
        (5, "http://a.example/", small_html): None,
        (6, "http://a.example/", None): None,
        (7, "http://a.example/", "\r\n\r\nWARC/1.1\r\n\r\n"): None,
        (-8, "http://a.example/", tie_break_html): "0",
        (0, "http://b.example/", tie_break_html): None,
    }
    pages_df = fail_first_attempt(
        with_conflicting_columns(frame(spark, TABLES["pages"], [*pages, *pages]))
    )
    write_report = warc.write_archives(
        pages_df, str(tmp_path / "raw"), whole_file_gzip=whole_file_gzip
    )
    assert sum(row.n_records for row in write_report.collect()) == 2 * len(pages)
    warc.normalise_archives(spark, str(tmp_path / "raw"), str(tmp_path / "seekable"))
    records = warc.read_records(
        warc.read_index(spark, str(tmp_path / "seekable")), bytes_per_task=100_000
    )

    expected = []
    for (page_id, _, html), original_id in pages.items():
        payload = (html or "").encode()
        record_type = "revisit" if original_id else "response"
        page_id_str = None if page_id is None else str(page_id)
        expected += [
            (
                page_id_str,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        ] * 2
    assert sorted(
        map(tuple, warc.summarise_pages(records).collect()), key=str
    ) == sorted(expected, key=str)
    assert {
        row.payload
        for row in records.filter("fields['warc-type'] = 'revisit'").collect()
    } == {b""}
