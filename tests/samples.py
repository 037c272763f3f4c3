"""Synthetic test data. All people, card numbers and malformed lines here are fictitious."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillwatch.schema import (
    CLEAN_FIELDS,
    EVENT_TIME,
    FEED_FIELDS,
    SOURCE_FIELDS,
    Fields,
)
from tillwatch.session import create_small_dataframe
from tillwatch.sources.tables import TABLE_FIELDS

SOURCE_HEADER = ",".join(SOURCE_FIELDS)
FEED_HEADER = ",".join(CLEAN_FIELDS)

# The ligature sorts first by code point, whereas the emoji sorts first by UTF-16 code unit.
LIGATURE, EMOJI = "ﬁ", "\U0001f6d2"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_transaction(**overrides: object) -> dict[str, object]:
    """Return a default source row with the given column overrides. ``time`` is an alias for the event time column."""
    return {
        "id": 1,
        EVENT_TIME: overrides.pop("time", datetime(2024, 5, 6, 7, 8, 9)),
        "cc_num": 9900000000000001,
        "merchant": "fraud_Corner Shop",
        "category": "food",
        "amt": 12.5,
        "first": "Ana",
        "last": "Example",
        "gender": "F",
        "street": "1 Test Row",
        "city": "Testville",
        "state": "QA",
        "zip": "00123",
        "lat": 40.5,
        "long": -100.25,
        "city_pop": 1000,
        "occupation": "Clerk",
        "dob": date(1980, 12, 31),
        "trans_num": "t1",
        "unix_time": 1714979289,
        "merch_lat": 40.75,
        "merch_long": -100.5,
        "is_fraud": 0,
        **overrides,
    }


def make_csv_line(fields: Iterable[str] = SOURCE_FIELDS, **overrides: object) -> str:
    """Format a ``make_transaction`` row as a CSV line. Overrides are written verbatim, without quoting."""
    row = make_transaction(**overrides)
    return ",".join(str(row[name]) for name in fields)


def create_df(
    spark: SparkSession,
    rows: Iterable[Mapping[str, object]],
    fields: Fields = CLEAN_FIELDS,
) -> DataFrame:
    """Create a DataFrame from dictionaries, keeping only the given fields."""
    return create_small_dataframe(
        spark, [[row.get(name) for name in fields] for row in rows], fields
    )


def write_parquet(
    path: Path, rows: Sequence[Mapping[str, object]], fields: Fields
) -> None:
    """Write dictionaries to a single Parquet file."""
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields.items()])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    """Write a text file atomically."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    temp_path.rename(path)


def write_tables(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping[str, object]]]
) -> str:
    """Create a data directory with three Parquet files per table. Omitted tables are written empty."""
    for name, fields in TABLE_FIELDS.items():
        for part in range(3):
            write_parquet(
                data_dir / f"{name}.parquet" / f"{part}.parquet",
                tables.get(name, [])[part::3],
                fields,
            )
    return str(data_dir)


def edge_case_transactions() -> list[dict[str, object]]:
    """Return source rows covering nulls, extreme values and unusual strings, plus many duplicates of one row."""
    merchants = [
        "",
        "abc",
        "fraud_",
        "FRAUD_Corner Shop",
        "fraud_fraud_X",
        "fraud_ pad ",
        'fraud_A "B", C',
    ]
    merchants += [f"fraud_{text}" for text in (LIGATURE, EMOJI, "Café", "Café")]
    merchants += [f"fraud_{EMOJI * 100}{suffix}" for suffix in "ab"]
    cases = [{name: None} for name in SOURCE_FIELDS]
    cases += [{"merchant": name} for name in merchants]
    cases += [
        {name: value}
        for name in ("amt", "lat", "merch_long")
        for value in (nan, inf, -inf)
    ]
    cases += [{"amt": value} for value in (0.0, -3.0, 1e300)]
    cases += [{"is_fraud": value} for value in (1, -1, 2, 10)]
    cases += [
        {"dob": date(2024 - age, 7, 1)} for age in (-1, 0, 19, 20, 24, 25, 99, 100, 124)
    ]
    cases += [
        {"time": datetime(2024, 1, 31, 23, minute, 59, 999999)}
        for minute in (0, 4, 5, 54, 55, 59)
    ]
    # This local time falls in the DST gap of the test session's time zone.
    cases += [
        {"time": datetime(2024, 3, 10, 2, 30)},
        {"occupation": ""},
        {"category": "FOOD", "is_fraud": 1},
    ]
    rows = [
        make_transaction(**{"trans_num": f"t{i}", **overrides})
        for i, overrides in enumerate(cases * 3)
    ]
    return [
        *rows,
        dict.fromkeys(SOURCE_FIELDS),
        *[make_transaction(merchant="fraud_Busy")] * 100,
    ]


def edge_case_lines(fields: Fields) -> list[str]:
    """Return valid, blank and malformed CSV data lines for the given fields."""
    valid_line = make_csv_line(fields)
    raw_values = {
        "time": [
            "2024-03-10T02:30:00.000001",
            "2023-02-29 10:00:00",
            "2024-01-01 25:00:00",
            "now",
            "2024",
            "",
        ],
        "cc_num": [
            "-5",
            "9223372036854775807",
            "9223372036854775808",
            "9.9E+15",
            "1.0",
            '""',
        ],
        "amt": [
            "NaN",
            "-0.5",
            "7",
            "1.5E3",
            "12d",
            "41.2F",
            "Infinity",
            "$4",
            '"12,50"',
            "0x1p3",
        ],
        "dob": ["2000-02-29", "1900-02-29", "12345", "07/31/1975", "1975-07-31 maybe"],
        "merchant": [
            '"fraud_The \\"Inn\\", Annex"',
            " fraud_pad ",
            "short",
            f"fraud_{EMOJI}",
            "",
        ],
        "is_fraud": ["1", "", "yes", "2147483648"],
        "id": ["#REF!"],
        "unix_time": ["1700000000000"],
    }
    lines = [
        make_csv_line(fields, **{name: value})
        for name, values in raw_values.items()
        for value in values
    ]
    lines += [
        valid_line,
        valid_line,
        "",
        "   ",
        f"{valid_line},",
        f"{valid_line},1,2,3,4",
        valid_line.rpartition(",")[0],
        "-- cut --",
    ]
    lines += [
        ",".join(fields),
        "," * (len(fields) - 1),
        ",".join(f'"{field}"' for field in valid_line.split(",")),
    ]
    return [*lines, make_csv_line(fields, amt="bad", lat="worse")]


def edge_case_scores() -> list[dict[str, object]]:
    """Return a score log with ties, failures, retries, late rows, and models with one class or no valid scores."""
    rng = random.Random(1)
    scorers = {
        "fine": lambda: (rng.random(), rng.choice([0, 0, 0, 1, None, 2])),
        "Fine": lambda: (
            rng.choice([0.0, 0.25, 0.5, 0.75, 1.0, None, nan, inf, -inf]),
            rng.choice([0, 0, 1]),
        ),
        LIGATURE: lambda: (rng.uniform(-2, 3), rng.choice([0, 1])),
        EMOJI: lambda: (rng.random() / 2, rng.choice([0, 1])),
        "no_fraud": lambda: (rng.random(), 0),
        "all_fraud": lambda: (rng.random(), 1),
        "broken": lambda: (nan, 1),
    }
    rows = []
    for i in range(600):
        model = rng.choice(["fine", "fine", "Fine", *scorers])
        probability, label = scorers[model]()
        event_time = datetime(2024, 1, 1) + timedelta(
            hours=rng.randrange(0, 2400, 17), microseconds=i % 2
        )
        row = make_transaction(
            time=rng.choice([event_time] * 9 + [None]),
            trans_num=rng.choice(
                ["hot", None, f"t{rng.randrange(40)}", f"t{rng.randrange(40)}"]
            ),
            merchant=rng.choice([None, "", LIGATURE, EMOJI, *map(str, range(40))]),
            category=rng.choice([None, "", "food", "FOOD"]),
            amt=rng.choice([None, nan, inf, -4.0, 10.25, 99.5]),
            is_fraud=label,
        )
        rows.append(
            {**row, "score_id": i**3 - 50, "model": model, "probability": probability}
        )
    return rows


def make_archive_rows(files: Sequence[Sequence[str | None]]) -> list[dict[str, object]]:
    """Convert each file's lines to line archive rows. None marks a missing line."""
    return [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in enumerate(files, start=1)
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def edge_case_tables() -> dict[str, list[dict[str, object]]]:
    """Return all six tables, populated with the edge-case rows above."""
    source_line = make_csv_line()
    feed_line = make_csv_line(CLEAN_FIELDS)
    declared_header = ",".join(FEED_FIELDS)
    swapped_header = FEED_HEADER.replace("lat,long", "long,lat")
    feed_headers = [
        declared_header,
        f"{declared_header},",
        f"{declared_header},extra",
        swapped_header,
        " ",
        None,
    ]
    feed_rows = [
        *edge_case_transactions(),
        *(make_transaction(merchant=name) for name in ("Busy", "Corner Shop", EMOJI)),
    ]
    return {
        "card_txns": edge_case_transactions(),
        "history_csv": make_archive_rows(
            [
                [SOURCE_HEADER, *edge_case_lines(SOURCE_FIELDS)],
                [SOURCE_HEADER],
                [None, source_line],
            ]
        ),
        "recent_csv": make_archive_rows(
            [
                [source_line, source_line],
                ["", source_line],
                [f"{SOURCE_HEADER},", ""],
                [SOURCE_HEADER[2:], "x"],
            ]
        ),
        "feed_csv": make_archive_rows(
            [
                [FEED_HEADER, *edge_case_lines(CLEAN_FIELDS)],
                *([header, feed_line] for header in feed_headers),
            ]
        ),
        "txn_feed": [
            {**row, "arrival_no": i, "batch_no": (-1, 6, 7, 10)[i % 4]}
            for i, row in enumerate(feed_rows)
        ],
        "score_log": edge_case_scores(),
    }
