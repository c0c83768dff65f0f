"""Tests for lossless CSV writes and strict upload parsing. All file contents are synthetic."""

import gzip
import re
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from milepost.functions.csv_text import split_fields, cast_field
from milepost.jobs.ingest import ingest, read_accepted, read_rejected
from milepost.schema import FIELDS, RAW_COLUMNS
from milepost.sources.csv_datasets import read_csv, write_csv
from milepost.sources.landing import (
    current_versions,
    compute_file_digests,
    list_hidden_files,
    list_files,
    read_blocks,
    extract_version_number,
)
from milepost.sources.replay import write_uploads_to_landing
from milepost.sources.tables import TABLE_SCHEMAS
from milepost.sources.workspace import scratch_space
from tests.builders import (
    HEADER,
    INF,
    NAN,
    BASE_TIME,
    csv_line,
    get_data_file_mtimes,
    make_distinct_reports,
    write_reports_csv,
    make_report,
    settings,
    table,
)
from tests.comparison import assert_same_rows
from tests.odd_tables import EDGE_CASE_STRINGS

few_examples = hypothesis_settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(
    st.lists(
        st.text(',"\\\r\n\0 #a\N{BOM}\uffff') | st.text() | st.none(),
        min_size=200,
        max_size=200,
    )
)
def test_round_trip_preserves_arbitrary_strings(spark, tmp_path_factory, texts):
    texts = texts + EDGE_CASE_STRINGS
    schema = "first string, last string"
    path = str(tmp_path_factory.mktemp("csv"))
    rows = list(zip(texts, reversed(texts)))
    write_csv(
        table(spark, [{"first": first, "last": last} for first, last in rows], schema),
        path,
    )
    assert_same_rows(read_csv(spark, path, schema), rows)


def test_round_trip_preserves_doubles_and_timestamps_exactly(spark, tmp_path):
    numbers = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, NAN, INF, -INF, None]
    times = [
        datetime(2021, 3, 14, 2, 30, 0, 1),
        datetime(1, 1, 2),
        datetime(9999, 12, 30, 23, 59, 59, 999_999),
        None,
    ]
    rows = list(zip(numbers, times * 2))
    schema = "number double, time timestamp_ntz"
    write_csv(
        table(
            spark, [{"number": number, "time": time} for number, time in rows], schema
        ),
        str(tmp_path),
    )
    assert sorted(
        map(repr, map(tuple, read_csv(spark, str(tmp_path), schema).collect()))
    ) == sorted(map(repr, rows))


def test_write_csv_overwrites_dataset_and_writes_header_per_file(spark, tmp_path):
    write_csv(spark.range(0, 90, numPartitions=9), str(tmp_path))
    write_csv(spark.range(0, 4, numPartitions=2), str(tmp_path))
    assert sorted(
        (tmp_path / name).read_text() for name in get_data_file_mtimes(tmp_path)
    ) == ["id\n0\n1\n", "id\n2\n3\n"]


def reference_split_csv_line(line: str) -> list[str] | None:
    fields = []
    while match := re.match(r'(?:"((?:[^"]|"")*)"|([^",]*))(,|$)', line):
        fields.append(match[2] if match[1] is None else match[1].replace('""', '"'))
        if not match[3]:
            return fields
        line = line[match.end() :]
    return None


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [""]
    for _ in range(7):
        lines = ["", *(line + character for line in lines for character in ',"a')]
    split_df = table(
        spark, [{"line": line} for line in lines], "line string"
    ).selectExpr("line", split_fields("line"))
    assert dict(split_df.collect()) == {
        line: reference_split_csv_line(line) for line in lines
    }


@pytest.mark.parametrize(
    ("type_name", "accepted", "refused"),
    [
        (
            "int",
            {"007": 7, "+1": 1, "-2147483648": -(2**31)},
            ["2147483648", "5.0", " 1", "\N{ARABIC-INDIC DIGIT ONE}", "1e3"],
        ),
        (
            "double",
            {"5": 5.0, "-1.5e-3": -0.0015, "NaN": NAN},
            [".5", "5.", "1d", "Infinity", "nan", "1,5"],
        ),
        ("boolean", {"TRUE": True, "fAlSe": False}, ["yes", "1", "t", " true"]),
        (
            "timestamp_ntz",
            {"2021-03-14 02:30:00.123456789": datetime(2021, 3, 14, 2, 30, 0, 123_456)},
            [
                "2021-02-29 00:00:00",
                "2021-03-14",
                "2021-03-14T02:30:00",
                "2021-03-14 02:30:00Z",
                "2021-03-14 24:00:00",
            ],
        ),
    ],
)
def test_cast_field_parses_valid_values_and_nulls_invalid_ones(
    spark, type_name, accepted, refused
):
    expected = accepted | dict.fromkeys(["", *refused])
    text_df = table(spark, [{"text": text} for text in expected], "text string")
    assert_same_rows(
        text_df.selectExpr("text", cast_field("text", type_name)), expected.items()
    )


def test_ingest_maps_columns_by_each_file_header(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "table")
    reversed_fields = [field for field in reversed(FIELDS) if field.kept]
    header = ",".join(field.header.lower() for field in reversed_fields)
    line = csv_line(make_report(city="Elm"), [field.name for field in reversed_fields])
    write_reports_csv(
        landing_dir / "a b/ä.csv",
        [make_report(city='Oak, "old"')],
        header="\N{BOM}" + HEADER,
    )
    (landing_dir / "windows.csv").write_bytes(
        f"Lanes,{header}\r\n2,{line}\r\n".encode()
    )
    (landing_dir / "packed.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\n{csv_line(make_report(city='Fir'))}".encode())
    )
    (landing_dir / "empty.csv").touch()

    assert ingest(spark, str(landing_dir), output_dir) == (3, 0)
    accepted_df = read_accepted(spark, output_dir)
    assert accepted_df.columns == ["file", *RAW_COLUMNS]
    expected = [
        ("R-1", 'Oak, "old"', BASE_TIME),
        (None, "Elm", BASE_TIME),
        ("R-1", "Fir", BASE_TIME),
    ]
    assert_same_rows(accepted_df.select("id", "city", "start_time"), expected)


def test_rejected_rows_keep_line_numbers_across_file_blocks(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "table")
    reports = make_distinct_reports(300)
    reports[0] = make_report(severity="high", start_lat="north")
    reports[299] = make_report(stop="maybe")
    write_reports_csv(landing_dir / "long.csv", reports)
    with (landing_dir / "long.csv").open("a") as file:
        file.write(f"\n{HEADER}\ncut,off\n")
    write_reports_csv(
        landing_dir / "unusable.csv",
        [make_report()],
        header=HEADER.replace("City", "Town"),
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        assert ingest(spark, str(landing_dir), output_dir) == (298, 5)
    expected = [
        (2, "value", "severity"),
        (301, "value", "stop"),
        (303, "value", "severity"),
        (304, "shape", None),
    ]
    rejected_df = read_rejected(spark, output_dir).select(
        "line_no", "reason", "bad_column"
    )
    assert_same_rows(rejected_df, [*expected, (2, "header", None)])


def test_current_versions_selects_latest_timestamp_then_highest_number(spark):
    current = [
        "a@20230402000000_1.csv",
        "b@20230401000000_10/part-0",
        "b@20230401000000_10/part-1",
        "plain.csv",
    ]
    superseded = ["a@20230401235959999999_7.csv", "b@20230401000000_9/part-0"]
    files_df = table(
        spark, [{"file": file} for file in current + superseded], "file string"
    )
    assert_same_rows(current_versions(files_df), [(file,) for file in current])


def test_large_upload_is_split_into_files_with_headers(spark, tmp_path):
    upload = {
        "upload_id": 1,
        "object_key": "raw_data/a.csv",
        "uploaded_at": BASE_TIME,
        "header": "H",
    }
    lines = [
        {"upload_id": 1, "line_no": line_no, "line": f"line {line_no}"}
        for line_no in (5, 4, 3, 2)
    ]
    archive_dfs = table(spark, [upload], TABLE_SCHEMAS["uploads"]), table(
        spark, lines, TABLE_SCHEMAS["upload_lines"]
    )
    write_uploads_to_landing(*archive_dfs, str(tmp_path), lines_per_file=4)
    contents = sorted(
        (tmp_path / name).read_text() for name in get_data_file_mtimes(tmp_path)
    )
    assert contents == ["H\nline 2\nline 3\n", "H\nline 4\nline 5\n"]


def test_upload_replay_matches_across_stores_and_avoids_per_upload_dirs_locally(
    spark, tmp_path, monkeypatch
):
    def replay_and_read(landing_dir):
        write_uploads_to_landing(*archive_dfs, str(landing_dir))
        files_df = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(str(landing_dir))
        )
        return dict(
            files_df.select(extract_version_number("path"), "content").collect()
        )

    uploads = [
        {
            "upload_id": n,
            "object_key": "a.csv",
            "uploaded_at": BASE_TIME,
            "header": f"H{n}",
        }
        for n in (1, 2)
    ]
    lines = [
        {"upload_id": 1, "line_no": n, "line": line}
        for n, line in enumerate(['é,"\0"', "", "z"], start=2)
    ]
    archive_dfs = table(spark, uploads, TABLE_SCHEMAS["uploads"]), table(
        spark, lines, TABLE_SCHEMAS["upload_lines"]
    )
    expected = {1: 'H1\né,"\0"\n\nz\n'.encode(), 2: b"H2\n"}

    assert replay_and_read(tmp_path / "a disk") == expected
    (shard_dir,) = (tmp_path / "a disk").iterdir()
    assert [entry.is_file() for entry in shard_dir.iterdir()] == [True, True]
    monkeypatch.setattr("milepost.sources.replay._mounted_folder", lambda *args: None)
    assert replay_and_read(tmp_path / "store") == expected


def test_ingest_supports_session_level_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session._jsparkSession.sessionState().conf().setConfString(
        "spark.checkpoint.dir", str(tmp_path / "shared")
    )
    write_reports_csv(tmp_path / "landing/a.csv", [make_report()])
    assert ingest(session, str(tmp_path / "landing"), str(tmp_path / "table")) == (1, 0)


def test_small_files_are_coalesced_into_few_partitions(spark, tmp_path):
    for i in range(100):
        write_reports_csv(tmp_path / f"{i}.csv", [make_report()])
    max_partitions = 2 * spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}), scratch_space(
        spark
    ) as scratch:
        original_conf = spark.conf.getAll
        text_df, blocks_df = read_blocks(spark, str(tmp_path), scratch)
        assert (text_df.count(), blocks_df.count()) == (200, 100) and len(
            text_df.inputFiles()
        ) <= max_partitions
        assert list_files(spark, str(tmp_path)).rdd.getNumPartitions() <= max_partitions
        assert spark.conf.getAll == original_conf


def test_list_hidden_files_returns_paths_ignored_by_spark(spark, tmp_path):
    for name in ("a.csv", "_a=b/c.csv", "_a=b/.d=e", "_f/g.csv", "h/_i.csv"):
        write_reports_csv(tmp_path / name, [])
    hidden_paths = [
        path.removeprefix(f"file:{tmp_path}/")
        for path, _, _ in list_hidden_files(spark, str(tmp_path))
    ]
    assert hidden_paths == ["_a=b/.d=e", "_f", "h/_i.csv"]


def test_file_digests_match_only_for_same_lines_in_same_order(spark, tmp_path):
    def collect_digests():
        with scratch_space(spark) as scratch:
            return [
                row.digest
                for row in sorted(
                    compute_file_digests(
                        *read_blocks(spark, str(tmp_path), scratch)
                    ).collect()
                )
            ]

    for i, lines in enumerate(["Hab", "Hab", "Hba", "Gab", "aHb", "Habcc", "H"]):
        (tmp_path / f"{i}.csv").write_text("\n".join(lines))
    unsplit_digests = collect_digests()
    assert unsplit_digests[0] == unsplit_digests[1] and len(set(unsplit_digests)) == 6
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3"}):
        assert collect_digests() == unsplit_digests
