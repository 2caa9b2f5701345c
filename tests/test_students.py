"""Student CSV parsing against a plain Python parser, on share files and on lines built here."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest

from sparkferry.operators.student_records import STUDENT_HEADER, split_student_records
from sparkferry.plans import shares

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
FIELD = re.compile(r'("(?:[^"]|"")*"|[^,"]*),')


def _unquote(f):
    if len(f) >= 2 and f.startswith('"') and f.endswith('"'):
        return f[1:-1].replace('""', '"')
    return f


def brute_force(rows):
    """Plain Python parser: (path, name, content) rows -> accepted tuples and quarantined (path, line_no, reason)."""
    ok, bad = [], []
    for path, name, content in rows:
        if content is None or not name.endswith(".csv"):
            continue
        text = content.decode("utf-8", errors="replace")
        if text.startswith("﻿"):
            text = text[1:]
        if not text.startswith(STUDENT_HEADER):
            continue
        lines = text.split("\n")
        for i, raw in enumerate(lines):
            if i == 0 or (i == len(lines) - 1 and raw == ""):
                continue
            line = raw[:-1] if raw.endswith("\r") else raw
            fields = FIELD.findall(line + ",")
            n = len(fields) if ",".join(fields) == line else -1
            if n != 4:
                bad.append((path, i + 1, "field_count"))
                continue
            name_, branch, year, cgpa = (_unquote(f) for f in fields)
            year_ok = year == "" or (re.fullmatch(r"[0-9]{1,9}", year) is not None and 1 <= int(year) <= 4)
            if not year_ok:
                bad.append((path, i + 1, "bad_year"))
                continue
            value = float(cgpa) if NUMBER.match(cgpa) else None
            if value is None or not 0.0 <= value <= 10.0:
                bad.append((path, i + 1, "bad_cgpa"))
                continue
            ok.append((path, i + 1, name_, branch, int(year) if year else None, value))
    return sorted(ok, key=repr), sorted(bad, key=repr)


def _compare(spark, rows):
    df = spark.createDataFrame(rows, "path string, name string, content binary")
    ok, bad = split_student_records(df)
    got_ok = sorted([tuple(r) for r in ok.collect()], key=repr)
    got_bad = sorted([(r["path"], r["line_no"], r["reason"]) for r in bad.collect()], key=repr)
    want_ok, want_bad = brute_force(rows)
    assert got_ok == want_ok
    assert got_bad == want_bad


def test_share_files_match_python_parser(spark, sf01):
    t = pq.read_table(f"{sf01}/share_files.parquet", columns=["path", "name", "content", "is_dir"]).to_pylist()
    rows = [(r["path"], r["name"], r["content"]) for r in t if not r["is_dir"]]
    _compare(spark, rows)


def test_odd_lines(spark):
    # made up for the test: every kind of dirty line the parser must sort out
    body = ("﻿" + STUDENT_HEADER + "\r\n"
            '"Ann","CSE",1,"8.5"\r\n'
            '"  Bo ","EE","","9"\n'
            '"Cy","ME","3","10.0"\r\n'
            '"Di","ME",5,"7.0"\r\n'
            '"Ed","IT",2,"n/a"\r\n'
            '"Fa","IT",2\r\n'
            '\r\n'
            '"Gu, Jr","CE",4,"0"\r\n'
            '"He""s","CE",4,"-0.5"\r\n'
            '"Ann","CSE",1,"8.5"\r\n')
    rows = [("s/a.csv", "a.csv", body.encode("utf-8")),
            ("s/b.txt", "b.txt", body.encode("utf-8")),
            ("s/c.csv", "c.csv", b"no header\r\n1,2,3,4\r\n"),
            ("s/e.csv", "e.csv", b"")]
    _compare(spark, rows)
    df = spark.createDataFrame(rows, "path string, name string, content binary")
    ok, _ = split_student_records(df)
    names = sorted(r["name"] for r in ok.collect())
    assert names == ["  Bo ", "Ann", "Ann", "Cy", "Gu, Jr"]


def test_export_reads_back_the_same_rows(spark, sf001):
    back = shares.student_csv_export(spark, sf001)
    want = shares.student_records(spark, sf001)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(
        map(tuple, want.select("name", "branch", "year", "cgpa").collect()), key=repr)


@pytest.mark.parametrize("k", [3])
def test_top_by_branch_keeps_ties(spark, k):
    rows = [("a", "X", 1, 9.0), ("b", "X", 1, 9.0), ("c", "X", 2, 8.0), ("d", "X", 3, 7.0), ("e", "X", 3, 6.0),
            ("f", "Y", None, 5.0), ("f", "Y", None, 5.0)]
    df = spark.createDataFrame(rows, "name string, branch string, year int, cgpa double")
    got = sorted((r["branch"], r["name"], r["rank"]) for r in shares.top_by_branch(df, k).collect())
    assert got == [("X", "a", 1), ("X", "b", 1), ("X", "c", 2), ("X", "d", 3), ("Y", "f", 1)]
