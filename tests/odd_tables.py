"""Input tables with edge-case values for each data type. The values and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from milepost.schema import FIELDS
from milepost.sources.tables import TABLE_SCHEMAS
from tests.builders import (
    HEADER,
    INF,
    NAN,
    Record,
    make_arrow_table,
    csv_line,
    make_delivery_record,
    make_distinct_reports,
    make_report,
)

EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        " Oakford ",
        "OAKFORD",
        "Unknown",
        "NULL",
        "\\N",
        "#1",
        "a,b",
        '"',
        '""',
        'say "hi",',
        "\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "\r",
        "\t",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "x" * 70_000,
    ),
    *("\N{FULLWIDTH TILDE}", "\N{AUTOMOBILE}", "\N{LINE SEPARATOR}"),
]
EDGE_CASE_VALUES = {
    "string": EDGE_CASE_STRINGS,
    "int": [0, 1, 3, 4, 5, -1, 2**31 - 1, -(2**31)],
    "double": [
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        -0.1,
        1.0,
        5.0,
        90.0,
        -90.0,
        180.0,
        -180.0,
        1e-300,
        1e6,
    ],
    "boolean": [True],
    "timestamp_ntz": [
        datetime(1, 1, 2),
        datetime(1582, 10, 10, 8),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 11, 7, 1, 30, 0, 1),
        datetime(2021, 6, 16, 18, 59, 59, 999_999),
        datetime(9999, 12, 30, 23, 59, 59),
    ],
}
EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        " 1",
        "1 ",
        "+1",
        "-0",
        "007",
        "1.",
        ".5",
        "1.0",
        "1e3",
        "1E-3",
        "1e",
        "1d",
        "0x10",
    ),
    *("\N{ARABIC-INDIC DIGIT ONE}", "2147483648"),
    *(
        "NaN",
        "-NaN",
        "Infinity",
        "TRUE",
        "fAlSe",
        "yes",
        "2021-02-29 00:00:00",
        "2020-02-29 23:59:59.123456789",
    ),
    *(
        "2021-06-16 24:00:00",
        "2021-06-16 23:59:60",
        "2021-06-16T12:00:00",
        "2021-06-16",
        "2021-03-14 02:30:00",
        "a,b",
    ),
]
EDGE_CASE_HEADERS = [
    None,
    "",
    "\N{BOM}",
    "\N{BOM}" + HEADER,
    HEADER.upper(),
    HEADER.replace(",", ";"),
    HEADER.replace("City", '"City"'),
    HEADER.replace("City", 'Ci"ty'),
    HEADER.replace("City", " City"),
    HEADER.replace("Street", "city"),
    HEADER.replace("Street", ""),
    HEADER.replace("Street", '"Lanes, shut"').replace("Country", "\N{KELVIN SIGN}ind"),
]


def generate_edge_case_reports(count: int, seed: int) -> list[Record]:
    """Generate reports with a few edge-case or null values each, including duplicate IDs, locations and rows."""
    rng = random.Random(seed)
    reports = [dict.fromkeys(make_report()) | {"id": ""}]
    for base_report in make_distinct_reports(count):
        overrides = {
            field.name: rng.choice([None, *EDGE_CASE_VALUES[field.type]])
            for field in rng.sample(FIELDS[1:], 6)
        }
        key_fields = {
            "id": rng.choice([f"R-{rng.randrange(count)}", *EDGE_CASE_STRINGS[:3]]),
            "source": rng.choice("ab"),
        }
        reports += [
            base_report | key_fields | {"start_lat": 40 + rng.random() / 50} | overrides
        ] * rng.choice([1, 1, 2])
    return reports


def generate_edge_case_lines(count: int, seed: int) -> list[str]:
    """Generate CSV lines in the standard column order, many with an invalid field, bad quoting or wrong field count."""
    rng = random.Random(seed)
    lines = ["", HEADER, ",", "," * 45, '"']
    for base_report in make_distinct_reports(count):
        line = csv_line(
            base_report
            | {
                rng.choice(FIELDS).name: rng.choice(EDGE_CASE_CSV_FIELDS)
                for _ in range(2)
            }
        )
        offset = rng.randrange(len(line))
        lines.append(
            rng.choice(
                [
                    line,
                    line,
                    line,
                    line[:offset],
                    f'{line[:offset]}"{line[offset:]}',
                    f"{line},",
                    f'"R"{line}',
                ]
            )
        )
    return lines


def _generate_edge_case_rows() -> dict[str, list[Record]]:
    rng = random.Random(0)
    uploaded_at = datetime(2023, 4, 9)
    records = [
        make_delivery_record(rng.randrange(40), -n) | report
        for n, report in enumerate(generate_edge_case_reports(150, seed=2), start=1)
    ]
    headers = [*EDGE_CASE_HEADERS, *[HEADER] * 6]
    uploads = [
        {
            "upload_id": -n,
            "object_key": f"raw_data/{n % 7}/../_ %41=*",
            "uploaded_at": uploaded_at,
            "header": header,
        }
        for n, header in enumerate(headers, start=1)
    ]
    # The lines for the last upload ID are orphans with no matching row in uploads.
    lines = [
        {"upload_id": -n, "line_no": 2 + index * 40_000, "line": line}
        for n in range(1, len(headers) + 2)
        for index, line in enumerate(generate_edge_case_lines(25, seed=n))
    ]
    object_keys = [
        "raw_data/",
        "raw_data/a",
        "raw_data",
        "RAW_DATA/a",
        " raw_data/a",
        "rawXdata/a",
        "x/raw_data/a",
    ]
    events = [
        {
            "event_id": -n,
            "event_time": uploaded_at - timedelta(days=rng.randrange(900)),
            "event_name": rng.choice(["PUT", "PUT", "put", "COPY"]),
            "object_key": rng.choice(object_keys),
            "size_bytes": rng.choice([None, 0, 2**40]),
        }
        for n in range(1, 60)
    ]
    return {
        "incidents": generate_edge_case_reports(400, seed=1),
        "incident_deliveries": records,
        "uploads": uploads,
        "upload_lines": lines,
        "storage_events": events * 2,
    }


def write_with_edge_case_rows(sample_dir: str, output_dir: Path) -> str:
    """Write the sample tables with edge-case rows appended and return the output directory."""
    for name, rows in _generate_edge_case_rows().items():
        edge_case_table = make_arrow_table(rows, TABLE_SCHEMAS[name])
        sample_table = pq.read_table(f"{sample_dir}/{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
