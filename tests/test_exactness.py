"""Cases that ordinary tables rarely hold: records a microsecond apart, damaged files, very long fields, reruns."""

import datetime as dt
import os

import pytest
from sparkferry.operators.student_records import STUDENT_HEADER, parse_student_lines, split_student_records, student_lines
from sparkferry.plans.logs import read_routed_lines, write_routed_lines
from sparkferry.plans.shares import ingest_student_files, read_quarantine_table
from sparkferry.sources.jdbc import changed_since_relation


def _files(spark, *bodies: bytes):
    rows = [(f"s/{i}.csv", f"{i}.csv", STUDENT_HEADER.encode() + b"\r\n" + body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "path string, name string, content binary")


def test_student_lines_of_any_bytes_and_length(spark):
    # made-up lines: wrong UTF-8, a field of a million characters, many doubled quotes, an unusual line separator
    files = _files(spark, b'"Caf\xe9","IT","1","7.5"\r\n"Ok","IT",2,"8"\r\n', b'"' + b"a" * 1_000_000 + b'","IT","1","7"',
                   b'"' + b'""' * 100_000 + b'","IT","1","7"', '"A\u0085B, C","IT","","7"'.encode())
    accepted, quarantine = split_student_records(files)
    names = {r["path"]: r["name"] for r in accepted.where("path <> 's/0.csv' or line_no = 3").collect()}
    assert names == {"s/0.csv": "Ok", "s/1.csv": "a" * 1_000_000, "s/2.csv": '"' * 100_000, "s/3.csv": "A\u0085B, C"}
    assert [(r["line_no"], r["reason"]) for r in quarantine.collect()] == [(2, "bad_encoding")]


@pytest.mark.parametrize("line", ['a"b,IT,1,7', '"a"b,IT,1,7', '"a,IT,1,7', 'x"a",IT,1,7'])
def test_misplaced_quotes_are_rejected(spark, line):
    parsed = parse_student_lines(student_lines(_files(spark, line.encode())))
    assert parsed.first()["reason"] == "field_count"


def test_student_tables_may_be_empty(spark, tmp_path):
    good, none = str(tmp_path / "good"), str(tmp_path / "none")
    assert ingest_student_files(_files(spark, b'"A","IT","1","7"'), good).count() == 1
    assert read_quarantine_table(spark, good).count() == 0
    assert ingest_student_files(_files(spark, b""), none).count() == 0


def test_all_routes_disabled(spark, tmp_path):
    now = dt.datetime(2026, 1, 5)
    logs = spark.createDataFrame([(now, "f.py", 1, "ERROR", "m")], "ts timestamp, filename string, lineno int, level string, message string")
    routes = spark.createDataFrame([("file", "INFO", False)], "route string, min_level string, enabled boolean")
    write_routed_lines(logs, routes, str(tmp_path / "out"))
    assert read_routed_lines(spark, str(tmp_path / "out")).count() == 0


def test_marks_are_converted_to_utc():
    mark = dt.datetime(2026, 3, 1, tzinfo=dt.timezone(dt.timedelta(hours=2)))
    assert "2026-02-28 22:00:00" in changed_since_relation("t", "updated_at", mark)
