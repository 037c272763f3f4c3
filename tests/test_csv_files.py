"""Tests for reading CSV files and converting them to and from line archives. All malformed lines are synthetic."""

import os
from datetime import datetime

import pytest

from tests.samples import (
    FEED_HEADER,
    SOURCE_HEADER,
    make_archive_rows,
    make_csv_line,
    create_df,
    write_lines,
)
from tests.support import assert_same_rows
from tillwatch.schema import CLEAN_FIELDS, EVENT_TIME, LINE_FIELDS, SOURCE_FIELDS
from tillwatch.session import session_settings
from tillwatch.sources.csv_files import (
    FILE_PATH,
    read_feed_files,
    read_source_files,
    stream_feed_files,
)
from tillwatch.sources.line_archive import archive_files, restore_files
from tillwatch.streaming.sinks import append_rows
from tillwatch.workflow import ingest


@pytest.fixture
def source(tmp_path) -> str:
    """Return a directory with one source file in which only the lines with ids 1 and 2 are well-formed."""
    malformed_lines = [
        make_csv_line(id="x"),
        make_csv_line(amt="oops"),
        make_csv_line(city_pop="12k"),
        make_csv_line() + ",9",
        "3,2024-01-01",
    ]
    write_lines(
        tmp_path / "source" / "a.csv",
        [
            "any,header",
            make_csv_line(id=1),
            *malformed_lines,
            make_csv_line(id=2, amt=""),
        ],
    )
    return str(tmp_path / "source")


def test_source_files_match_declared_schema(spark, source):
    df = read_source_files(spark, [source])

    assert df.dtypes == list(SOURCE_FIELDS.items())
    assert_same_rows(
        df.select("id", "amt", "zip").collect(),
        [(1, 12.5, "00123"), (2, None, "00123")],
    )


def test_malformed_lines_are_dropped_regardless_of_column_pruning(spark, source):
    df = read_source_files(spark, [source])

    assert df.count() == 2
    assert len(df.select("gender").collect()) == 2
    assert df.filter("gender = 'F'").count() == 2


def test_ingest_overwrites_existing_table(spark, source, tmp_path):
    ingest(spark, [source], str(tmp_path / "table"))

    merchants = (
        ingest(spark, [source], str(tmp_path / "table")).select("merchant").collect()
    )

    assert_same_rows(merchants, [("Corner Shop",)] * 2)


def test_reads_crlf_line_endings(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", [f"{SOURCE_HEADER}\r", f"{make_csv_line(is_fraud=1)}\r"]
    )

    assert read_source_files(spark, [str(tmp_path)]).first().is_fraud == 1


def test_feed_keeps_parseable_fields_of_malformed_lines(spark, tmp_path):
    lines = [
        make_csv_line(CLEAN_FIELDS, amt="n/a"),
        "2024-01-02T03:04:05.000006,77",
        make_csv_line(CLEAN_FIELDS) + ",1,2,3,4,5",
    ]
    write_lines(tmp_path / "a.csv", [FEED_HEADER, *lines, "", "-- cut --"])

    rows = (
        read_feed_files(spark, str(tmp_path))
        .select(EVENT_TIME, "amt", "is_fraud")
        .collect()
    )

    default_time = datetime(2024, 5, 6, 7, 8, 9)
    assert_same_rows(
        rows,
        [
            (default_time, None, 0),
            (datetime(2024, 1, 2, 3, 4, 5, 6), None, None),
            (default_time, 12.5, 0),
            (None, None, None),
        ],
    )


def test_feed_stream_tolerates_corrupt_lines(spark, tmp_path):
    corrupt_lines = [
        '"never closed,1,2',
        'a"b"c,"d"e',
        "\\",
        "," * 30_000,
        "x" * 2_000_000,
        "\x00\x01,\x02",
    ]
    write_lines(
        tmp_path / "inbox" / "a.csv",
        [FEED_HEADER, *corrupt_lines, make_csv_line(CLEAN_FIELDS)],
    )
    job = append_rows(
        stream_feed_files(spark, str(tmp_path / "inbox")), str(tmp_path / "table")
    )

    job.run_to_end()

    assert_same_rows(
        job.read_output().select("amt").collect(),
        [(None,)] * len(corrupt_lines) + [(12.5,)],
    )


@pytest.mark.parametrize(
    ("options", "steps"), [({}, [1, 1, 1]), ({"files_per_step": 2}, [2, 1])]
)
def test_limits_files_per_micro_batch(spark, tmp_path, options, steps):
    for name in "abc":
        write_lines(
            tmp_path / "inbox" / f"{name}.csv",
            [FEED_HEADER, make_csv_line(CLEAN_FIELDS, trans_num=name)],
        )
    job = append_rows(
        stream_feed_files(spark, str(tmp_path / "inbox"), **options),
        str(tmp_path / "table"),
    )

    query = job.run_to_end()

    assert [progress.numInputRows for progress in query.recentProgress] == steps
    assert all(
        row[FILE_PATH].endswith(f"/{row.trans_num}.csv")
        for row in job.read_output().collect()
    )


def test_processes_late_file_with_old_modification_time(spark, tmp_path):
    write_lines(
        tmp_path / "inbox" / "new.csv",
        [FEED_HEADER, make_csv_line(CLEAN_FIELDS, trans_num="new")],
    )
    job = append_rows(
        stream_feed_files(spark, str(tmp_path / "inbox")), str(tmp_path / "table")
    )
    job.run_to_end()

    write_lines(
        tmp_path / "inbox" / "old.csv",
        [FEED_HEADER, make_csv_line(CLEAN_FIELDS, trans_num="old")],
    )
    os.utime(tmp_path / "inbox" / "old.csv", (86_400, 86_400))
    job.run_to_end()

    assert_same_rows(
        job.read_output().select("trans_num").collect(), [("new",), ("old",)]
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {i}" if i % 7 else "" for i in range(3000)],
        "short.csv": ["only"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        rows = archive_files(spark, str(tmp_path)).collect()

    assert_same_rows(
        [(row.file_id.rpartition("/")[2], row.line_no, row.line) for row in rows],
        [
            (name, line_no, line)
            for name, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ],
    )


def test_restore_splits_long_file_and_repeats_header(spark, tmp_path):
    archive_df = create_df(
        spark,
        reversed(make_archive_rows([["head", "a", "", "b", "c", "d", "e"], ["alone"]])),
        LINE_FIELDS,
    )

    restore_files(archive_df, str(tmp_path / "out"), lines_per_part=3)

    restored = [
        path.read_text().splitlines()
        for path in sorted((tmp_path / "out").rglob("*.txt"))
    ]
    assert restored == [
        ["head", "a", ""],
        ["head", "b", "c", "d"],
        ["head", "e"],
        ["alone"],
    ]
