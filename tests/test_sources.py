"""Test export readers, output writers and intermediate storage."""

from __future__ import annotations

import csv
import random
import re
from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from railtidy import cli
from railtidy.plans import publishing, publishing_sql, salvage, salvage_sql
from railtidy.sources import delimited, exports, keyed, scratch, sinks
from railtidy.sources.filesystem import to_arrow_uri, require_disjoint_paths
from railtidy.sources.keyed import KeyedTable
from railtidy.sources.records import TEXT_AFTER_QUOTE, UNCLOSED_QUOTE
from railtidy.streaming import files
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    frame,
    collect_rows,
    write_rows,
)


@pytest.fixture(params=["whole", "in blocks", "by size"])
def any_plan(request, monkeypatch, settings_of):
    """Run with each read strategy: whole files, small blocks, or blocks for files over 50 bytes."""
    if request.param != "whole":
        monkeypatch.setattr(
            delimited, "WHOLE_FILE_BYTES", 50 * (request.param == "by size")
        )
        block_bytes = "90" if request.param == "by size" else "16"
        settings_of({"spark.sql.files.maxPartitionBytes": block_bytes})


LAYOUT = delimited.CsvLayout({"a": "A", "b": "B", "c": "C"})


def read_records(spark, input_dir):
    scanned_df = delimited.read_delimited(spark, str(input_dir), LAYOUT)
    return delimited.filter_valid_records(scanned_df).select(*LAYOUT.headers)


@pytest.mark.usefixtures("any_plan")
def test_quoting_line_endings_and_null_tokens(spark, tmp_path):
    # Synthetic file that mixes all line endings and quoting styles.
    lines = {
        "1;2;3\r\n": ("1", "2", "3"),
        '"a;b";"say ""hi""";"x\r\ny\nz"\r\n': ("a;b", 'say "hi"', "x\r\ny\nz"),
        'N/A;"null";\r\n': (None, None, None),
        '\r\n\n#NONE; NA;"c:\\"\n': ("#NONE", " NA", "c:\\"),
        "short\r\n": ("short", None, None),
        " \n": (" ", None, None),
        '"one\n\n;two";"three\n""four""\n"\n': ("one\n\n;two", 'three\n"four"\n', None),
        '"";5;6;surplus': (None, "5", "6"),
    }
    text = "\N{BYTE ORDER MARK}A;B;C\n" + "".join(lines)
    (tmp_path / "export.csv").write_bytes(text.encode())
    (tmp_path / "again.csv").write_bytes(text.replace("B", '"B\nB"', 1).encode())
    (tmp_path / "small.csv").write_bytes(b"A\n7")
    assert_same_rows(
        read_records(spark, tmp_path), [*lines.values()] * 2 + [("7", None, None)]
    )


# Synthetic, deliberately malformed files, mapped to their expected records and rejected lines.
MALFORMED_FILES = {
    'A\n1;5" pipe\n2;b\n': ([("1", '5" pipe'), ("2", "b")], []),
    'A\n1;5" pipe\n2;b\n3;6" pipe': (
        [("1", '5" pipe'), ("2", "b"), ("3", '6" pipe')],
        [],
    ),
    'A\n1;"x\r";\n3;"NA\r"\r\n': ([("1", "x\r"), ("3", "NA\r")], []),
    "\n\nA;B\n1;2\n": ([("1", "2")], []),
    "\r\nA;B\r\n1;2\r\n": ([("1", "2")], []),
    'A\n1;"never closed\r\n3;4\n': ([("3", "4")], [(2, '1;"never closed')]),
    'A\n"late\n1\n2\nx"\n"just\nin\ntime"': (
        [("late\n1\n2\nx",), ("just\nin\ntime",)],
        [],
    ),
    'A\n"late\n1\nx"y\n"in\nti"me': (
        [("1",), ('x"y',), ('ti"me',)],
        [(2, '"late'), (5, '"in')],
    ),
    'A\n"a"b;"c\n1\n2\nx"': ([("1",), ("2",), ('x"',)], [(2, '"a"b;"c')]),
    'A\n"a\nb"c;"d\n2\nx"': ([('b"c', "d\n2\nx")], [(2, '"a')]),
    'A\n"a\nb";"c\n\n1': ([("1",)], [(2, '"a'), (3, 'b";"c')]),
    '\n"A\n1': ([("1",)], [(2, '"A')]),
    "": ([], []),
    "\n\r\n": ([], []),
}


def padded(fields):
    return tuple(field or None for field in [*fields, "", ""][:3])


def read_stored_rows(path, *columns):
    return [
        tuple(row.values())
        for row in pq.read_table(path, columns=list(columns)).to_pylist()
    ]


def assert_batch_and_stream_read(spark, input_dir, output_dir, records, rejected):
    scanned_df = delimited.read_delimited(spark, str(input_dir), LAYOUT)
    assert_same_rows(
        delimited.filter_valid_records(scanned_df).select("a", "b", "c"),
        map(padded, records),
    )
    assert_same_rows(
        delimited.rejected_lines(scanned_df).select("line_no", "rejected_text"),
        rejected,
    )
    files.start_file_ingestion(
        spark, str(input_dir), str(output_dir)
    ).awaitTermination()
    stored_rows = read_stored_rows(
        output_dir / "raw_reports", "report_date", "service", "dep_station"
    )
    assert_same_rows(stored_rows, map(padded, records))
    assert_same_rows(
        read_stored_rows(output_dir / "rejected_lines", "line_no", "rejected_text"),
        rejected,
    )


@pytest.mark.parametrize("any_plan", ["whole", "in blocks"], indirect=True)
def test_batch_and_stream_recover_valid_records_from_malformed_files(
    spark, tmp_path, any_plan
):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for file_id, text in enumerate(MALFORMED_FILES):
        (input_dir / f"[export] {file_id}%.csv").write_bytes(text.encode())
    records, rejected = (
        sum(per_file, []) for per_file in zip(*MALFORMED_FILES.values())
    )
    assert_batch_and_stream_read(spark, input_dir, tmp_path / "out", records, rejected)


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "in blocks"])
def test_stray_quotes_at_any_distance(
    spark, tmp_path, monkeypatch, settings_of, whole_file_bytes
):
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", whole_file_bytes)
    settings_of({"spark.sql.files.maxPartitionBytes": "20000"})
    input_dir = tmp_path / "inbox"
    records = []
    rejected = []
    input_dir.mkdir()
    for distance in (2, 999, 5000):
        valid_records = [
            *((str(n), "pipe") for n in range(distance - 1)),
            ("last", '7" pipe'),
        ]
        lines = ["A;B", '0;"5 pipe', *map(";".join, valid_records)]
        (input_dir / f"{distance}.csv").write_text("\n".join(lines))
        records += valid_records
        rejected.append((2, lines[1]))
    assert_batch_and_stream_read(spark, input_dir, tmp_path / "out", records, rejected)


@pytest.mark.parametrize("whole_file_bytes", [1 << 20, 0], ids=["whole", "in blocks"])
def test_fused_records_are_split_at_any_distance(
    spark, tmp_path, monkeypatch, whole_file_bytes
):
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", whole_file_bytes)
    # Synthetic, deliberately malformed files in which the second stray quote ends its field.
    records = [("1", "2", "3"), ("4", "5", '6"')]
    rejected = [(1, '"A;B;C')]
    (tmp_path / "header.csv").write_bytes(b'"A;B;C\r\n1;2;3\r\n\r\n4;5;6"\r\n')
    for distance in (1, 999, 5000):
        enclosed_records = [(str(n), "pipe", "laid") for n in range(distance - 1)]
        trailing_lines = ['last;pipe 7";"two\nlines"', 'sound;"a;b\nc";d']
        lines = [
            "A;B;C",
            '0;"5 pipe;laid',
            *map(";".join, enclosed_records),
            *trailing_lines,
        ]
        (tmp_path / f"{distance}.csv").write_text("\n".join(lines))
        records += [
            *enclosed_records,
            ("last", 'pipe 7"', "two\nlines"),
            ("sound", "a;b\nc", "d"),
        ]
        rejected.append((2, lines[1]))
    scanned_df = delimited.read_delimited(
        spark, str(tmp_path), replace(LAYOUT, splits_fused=True)
    )
    rows = scanned_df.collect()
    assert_same_rows([(row.a, row.b, row.c) for row in rows if not row.reason], records)
    assert_same_rows(
        [(row.line_no, row.rejected_text) for row in rows if row.reason], rejected
    )
    assert sorted(row.line_no for row in rows if row.a == "last") == [3, 1001, 5002]


def test_fused_records_are_reported_unless_split(spark, tmp_path, caplog):
    # Synthetic, deliberately malformed file that also has one valid two-line comment.
    delimiters = ";" * 25
    text = f'Date\n1{delimiters}"5 pipe\n2{delimiters}\n3{delimiters}pipe 7"\n4{delimiters}"late;\nsnow"\n'
    files_df = frame(spark, "file_id BIGINT, file_text STRING", [(9, text)])
    data_dir = write_rows(tmp_path, "export_files", files_df.toArrow())
    review_df = salvage.review_multiline_records(spark, data_dir)
    assert_same_rows(review_df, [(9, 2, 3, 3, True), (9, 5, 2, 1, False)])
    assert_matches_sql(review_df, salvage_sql.MULTILINE_RECORDS, data_dir)

    input_dir = exports.land_exports(files_df, str(tmp_path / "inbox"))
    output_dir = tmp_path / "out"
    cli.main(["salvage", input_dir, str(output_dir)])
    assert read_stored_rows(output_dir / "fused_records", "file_id", "line_no") == [
        (9, 2)
    ]
    assert sorted(read_stored_rows(output_dir / "records", "report_date")) == [
        ("1",),
        ("4",),
    ]
    assert "1 records seem to enclose others" in caplog.text
    cli.main(["salvage", input_dir, str(output_dir), "--split-fused"])
    assert read_stored_rows(output_dir / "fused_records", "line_no") == []
    assert sorted(read_stored_rows(output_dir / "records", "report_date")) == [
        ("2",),
        ("3",),
        ("4",),
    ]
    assert read_stored_rows(output_dir / "rejected_lines", "line_no", "reason") == [
        (2, UNCLOSED_QUOTE)
    ]


def test_repeated_parse_failures_take_linear_time(spark, tmp_path):
    (tmp_path / "export.csv").write_text("A\n" + 'a";"b\n' * 200_000 + "1")
    assert collect_rows(read_records(spark, tmp_path)) == [("1", None, None)]


def test_malformed_lines_are_stored_counted_and_logged(spark, tmp_path, caplog):
    # Synthetic, deliberately malformed files.
    texts = {1: 'Date\n"a"b\n2019-01;x\n"c\n', 2: "Date\n", 3: "Date\n2019-02"}
    input_dir = str(tmp_path / "inbox")
    output_dir = tmp_path / "out"
    exports.land_files(
        frame(spark, "file_id BIGINT, file_text STRING", texts.items()), input_dir
    )
    for _ in range(2):
        cli.main(["salvage", input_dir, str(output_dir)])
    outputs = {
        path.name: spark.read.parquet(str(path)).drop("file_path")
        for path in output_dir.iterdir()
    }
    assert_same_rows(
        outputs["rejected_lines"],
        [(1, 2, '"a"b', TEXT_AFTER_QUOTE), (1, 4, '"c', UNCLOSED_QUOTE)],
    )
    assert_same_rows(outputs["file_counts"], [(1, 1, 2), (2, 0, 0), (3, 1, 0)])
    assert_same_rows(outputs["records"].select("file_id", "line_no"), [(1, 3), (3, 2)])
    assert "2 lines have broken quoting" in caplog.text
    raw_df = exports.read_exports(spark, input_dir).select("report_date")
    assert_same_rows(raw_df, [("ab",), ("2019-01",), ('"c',), ("2019-02",)])


@pytest.mark.parametrize("any_plan", ["whole", "by size"], indirect=True)
def test_quoted_field_can_span_any_number_of_lines(spark, tmp_path, any_plan):
    long_text = "x\n" * 1200
    (tmp_path / "export.csv").write_bytes(
        f'A\n1;"{long_text}";"""{long_text}"""\r\n2;b\n'.encode()
    )
    assert_same_rows(
        read_records(spark, tmp_path),
        [("1", long_text, f'"{long_text}"'), ("2", "b", None)],
    )


def parse_with_csv_module(text):
    """Parse records after the header in strict mode. On error, reject one line and resume."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    line_idx = 1
    while line_idx < len(lines):
        reader = csv.reader(lines[line_idx:], delimiter=";", strict=True)
        try:
            if fields := next(reader):
                yield line_idx + 1, None, *padded(fields)
            line_idx += reader.line_num
        except csv.Error:
            yield line_idx + 1, lines[line_idx].rstrip("\r\n"), None, None, None
            line_idx += 1


def generate_fuzzed_files(seed):
    rng = random.Random(seed)
    tokens = [*'"";;aé \n\n', "\r\n", '";', ';"', '"\n']
    return [
        "A\n" + "".join(rng.choices(tokens, k=length)) for length in (10, 20, 550, 550)
    ]


@pytest.mark.usefixtures("any_plan")
def test_random_text_is_read_as_by_the_csv_module(spark, tmp_path, request):
    input_dir, expected = tmp_path / "inbox", []
    input_dir.mkdir()
    for file_id, text in enumerate(generate_fuzzed_files(request.node.name)):
        (input_dir / f"{file_id}.csv").write_bytes(text.encode())
        expected += [(file_id, *row) for row in parse_with_csv_module(text)]
    fields = (f"if(reason IS NULL, {column}, NULL)" for column in LAYOUT.headers)
    scanned_df = exports.scan_exports(spark, str(input_dir), LAYOUT)
    assert_same_rows(
        scanned_df.selectExpr("file_id", "line_no", "rejected_text", *fields), expected
    )


def test_salvage_matches_sql_on_fuzzed_files(spark, tmp_path):
    files_df = frame(
        spark, "file_id BIGINT, file_text STRING", enumerate(generate_fuzzed_files(1))
    )
    data_dir = write_rows(tmp_path, "export_files", files_df.toArrow())
    salvaged_df = salvage.salvage_export_files(spark, data_dir)
    assert_matches_sql(salvaged_df, salvage_sql.RECORDS_AND_REJECTED_LINES, data_dir)


def test_exports_read_in_blocks_match_sql(
    spark, awkward_tables, monkeypatch, settings_of
):
    monkeypatch.setattr(delimited, "WHOLE_FILE_BYTES", 0)
    settings_of({"spark.sql.files.maxPartitionBytes": "2000"})
    records = publishing.read_export_files(spark, awkward_tables)
    assert_matches_sql(records, publishing_sql.EXPORT_RECORDS, awkward_tables)


def test_land_files_preserves_exact_content(spark, tmp_path):
    texts = {1: "\N{BYTE ORDER MARK}a\r\nb", -2: ""}
    landing_dir = tmp_path / "in box"
    exports.land_files(
        frame(spark, "file_id BIGINT, file_text STRING", texts.items()),
        str(landing_dir),
    )
    landed_files = {
        path.name: path.read_bytes().decode() for path in landing_dir.iterdir()
    }
    assert landed_files == {
        f"export_{file_id}.csv": text for file_id, text in texts.items()
    }


def test_cleaned_output_is_standard_csv_and_round_trips(spark, tmp_path):
    texts = [
        "",
        None,
        " padded ",
        'a,"b"',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#hash",
        "NA",
    ]
    rows = [(text, 0.1 + 0.2, date(1, 1, 1)) for text in texts] + [
        ("", 1e-300, None),
        (None,) * 3,
    ]
    df = frame(spark, "text STRING, x DOUBLE, day DATE", rows).coalesce(1)
    sinks.write_cleaned(df, str(tmp_path), {"x": "Delay, mean"})
    assert collect_rows(sinks.read_output(spark, str(tmp_path), df.schema)) == rows
    (path,) = tmp_path.glob("*.csv")
    with path.open(newline="") as file:
        header, *records = csv.reader(file)
    assert header == ["text", "Delay, mean", "day"]
    assert [record[0] for record in records[: len(texts)]] == [
        text or "" for text in texts
    ]


def test_overlapping_input_and_output_paths_are_rejected(spark):
    require_disjoint_paths(spark, "/data/exports", "/data/exports_clean")
    for output_dir in ("/data", "file:/data/exports/", "/data/x/../exports/out"):
        with pytest.raises(ValueError, match="overlap"):
            require_disjoint_paths(spark, "/data/exports", output_dir)


def test_to_arrow_uri_converts_only_s3a_scheme():
    assert to_arrow_uri("s3a://bucket/s3a:x") == "s3://bucket/s3a:x"
    assert to_arrow_uri("hdfs://cluster/a") == "hdfs://cluster/a"


def test_scratch_path_uses_configured_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: "hdfs://shared/run")
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.checkpoint.dir": "hdfs://shared"}
    )
    assert scratch.make_scratch_path(session, "x").startswith(
        "hdfs://shared/railtidy-x-"
    )


def test_shared_dir_has_no_local_fallback_on_cluster(spark):
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=sc, conf={}, _jsc=spark._jsc, _jvm=spark._jvm
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(session)


def test_default_output_dir_is_logged(spark, caplog):
    assert (
        scratch.resolve_output_dir(spark, "/given", "x") == "/given" and not caplog.text
    )
    assert scratch.resolve_output_dir(spark, None, "x") in caplog.text


@pytest.fixture
def table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "text STRING, id INT", ["id"])
    table.upsert(
        frame(spark, table.schema, [("a", 1), ("b", 2), ("also b", 2), ("c", None)])
    )
    return table


def test_upsert_writes_only_incoming_rows(spark, table, tmp_path):
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    table.upsert(frame(spark, table.schema, [("new", 2)]))
    assert_same_rows(table.read(), [("a", 1), ("new", 2), ("c", None)])
    assert all(
        path.stat().st_mtime_ns == mtime for path, mtime in mtimes_before.items()
    )
    new_files = set(tmp_path.rglob("*.parquet")) - mtimes_before.keys()
    assert collect_rows(spark.read.parquet(*map(str, new_files))) == [("new", 2)]


def test_interrupted_upsert_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(keyed.HadoopPath, "write_text", raise_interrupted)
        table.upsert(frame(spark, table.schema, [("lost", 1)]))
    table.upsert(frame(spark, table.schema, [("new", 2)]))
    assert_same_rows(table.read(), [("a", 1), ("new", 2), ("c", None)])


def test_compaction_limits_directories_read_after_many_upserts(
    spark, table, monkeypatch
):
    monkeypatch.setattr(keyed, "MERGE_EVERY", 2)
    for version, key in enumerate([2, 3, 4, 3, 4], start=1):
        table.upsert(frame(spark, table.schema, [(f"v{version}", key)]))
    current_df = table.read()
    assert_same_rows(
        current_df, [("a", 1), ("v1", 2), ("v4", 3), ("v5", 4), ("c", None)]
    )
    assert {path.split("/")[-2] for path in current_df.inputFiles()} == {
        "v0",
        "v4",
        "v5",
    }
