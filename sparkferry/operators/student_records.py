"""Parsing student-record CSV files held as bytes (one row per file).

The files are small CSV documents with the header
``"Name","Branch","Year","CGPA"``. They arrive dirty: LF or CRLF line ends,
an optional byte-order mark, quoted or bare years, years out of range,
``n/a`` grades, missing fields. Parsing is done with built-in expressions
on the executors: each file is decoded, split into lines with their
numbers, and each line into fields; lines that do not fit go to a
quarantine table with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkferry.session import spread

# Header line of a student-record file.
STUDENT_HEADER = '"Name","Branch","Year","CGPA"'
BOM = "\ufeff"

# Stands for a comma inside quotes while a line is split at its other commas; ESCAPED stands for itself.
MARK, COMMA, ESCAPED = "\u0001", "\u0001c", "\u0001m"

ACCEPTED_COLUMNS = ["path", "line_no", "name", "branch", "year", "cgpa"]
PARSED_SCHEMA = "path string, line_no int, line string, name string, branch string, year int, cgpa double, reason string"
QUARANTINE_COLUMNS = ["path", "line_no", "line", "reason"]


def _fields(line: Column) -> Column:
    """The fields of a CSV line without their quotes; null if quotes stand anywhere else.

    The line gets a comma at both ends and is cut at every quote, which leaves
    text outside and inside quotes in turns. An empty piece outside is a
    doubled quote; any other has to begin and end with a comma. Each piece is
    judged on its own, so the work grows with the length of the line only.
    """
    pieces = F.split(F.concat(F.lit(","), line, F.lit(",")), '"', -1)

    def misplaced(piece: Column, i: Column) -> Column:
        return (i % 2 == 0) & (piece != "") & ~(piece.startswith(",") & piece.endswith(","))

    def marked(piece: Column, i: Column) -> Column:
        plain = F.replace(piece, F.lit(MARK), F.lit(ESCAPED))
        return (F.when(i % 2 == 1, F.replace(plain, F.lit(","), F.lit(COMMA)))
                .when(piece == "", '"').otherwise(plain))

    wrong = (F.size(pieces) % 2 == 0) | F.exists(F.transform(pieces, misplaced), lambda m: m)
    fields = F.split(F.array_join(F.transform(pieces, marked), ""), ",", -1)
    inner = F.slice(fields, F.lit(2), F.size(fields) - 2)
    return F.when(~wrong, F.transform(inner, lambda f: F.replace(F.replace(f, F.lit(COMMA), F.lit(",")), F.lit(ESCAPED), F.lit(MARK))))


def is_student_file(name: Column, content: Column) -> Column:
    """Whether a file is named ``.csv`` and begins with the header, after an optional byte-order mark."""
    begin = F.make_valid_utf8(F.substring(content, 1, len((BOM + STUDENT_HEADER).encode())).cast("string"))
    return F.coalesce(name.endswith(".csv") & (begin.startswith(STUDENT_HEADER) | begin.startswith(BOM + STUDENT_HEADER)), F.lit(False))


def student_lines(files: DataFrame) -> DataFrame:
    """Data lines of the student files among ``files`` (``path``, ``name``, ``content``).

    A file qualifies when its name ends in ``.csv`` and its text, after an
    optional byte-order mark, begins with the header. Result: ``path``,
    ``line_no`` (the header is line 1) and ``line`` without its line end;
    a final empty line is dropped. ``garbled`` marks lines that aren't valid
    UTF-8; their wrong bytes read as U+FFFD.
    """
    raw = F.col("content").cast("string")
    text = F.make_valid_utf8(raw)
    text = F.when(text.startswith(BOM), F.substr(text, F.lit(2))).otherwise(text)
    qualified = spread(files.where(F.col("name").endswith(".csv"))
                            .select("path", text.alias("text"), F.is_valid_utf8(raw).alias("_valid"))
                            .where(F.col("text").startswith(STUDENT_HEADER)))
    lines = qualified.select(
        "path", "_valid",
        F.size(F.split("text", "\n")).alias("_n"),
        F.posexplode(F.split("text", "\n")).alias("_pos", "_raw"),
    )
    return (lines.where((F.col("_pos") > 0)
                        & ~((F.col("_pos") == F.col("_n") - 1) & (F.col("_raw") == "")))
                 .select("path", (F.col("_pos") + 1).cast("int").alias("line_no"),
                         F.regexp_replace("_raw", "\r\\z", "").alias("line"),
                         (~F.col("_valid") & F.col("_raw").contains("\ufffd")).alias("garbled")))


def parse_student_lines(lines: DataFrame) -> DataFrame:
    """Fields and outcome for each line: adds ``name``, ``branch``, ``year``, ``cgpa`` and ``reason``.

    A line is accepted (``reason`` null) when it has four fields, the year is
    empty (null) or an integer 1 to 4, quoted or bare, and the grade is a
    number from 0 to 10. Name and branch keep their spaces. Each step is its
    own projection so that the field array and the unquoted fields are
    computed once per line.
    """
    split = lines.select("path", "line_no", "line", "garbled", _fields(F.col("line")).alias("_f"))
    texts = split.select("path", "line_no", "line", "garbled", F.coalesce(F.size("_f"), F.lit(-1)).alias("_n"),
                         *[F.get(F.col("_f"), i).alias(f"_t{i}") for i in range(4)])
    year_txt, cgpa_txt = F.col("_t2"), F.col("_t3")
    year_ok = (year_txt == "") | (year_txt.rlike(r"^[0-9]{1,9}$")
                                  & year_txt.try_cast("int").between(1, 4))
    cgpa_num = F.when(cgpa_txt.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), cgpa_txt.try_cast("double"))
    four = F.col("_n") == 4
    checked = texts.select("path", "line_no", "line", "garbled", "_n", "_t0", "_t1",
                           year_ok.alias("_year_ok"), year_txt.alias("_year_txt"), cgpa_num.alias("_cgpa"))
    cgpa_ok = F.col("_cgpa").isNotNull() & F.col("_cgpa").between(0.0, 10.0)
    reason = (F.when(F.col("garbled"), F.lit("bad_encoding"))
               .when(~four, F.lit("field_count"))
               .when(~F.col("_year_ok"), F.lit("bad_year"))
               .when(~cgpa_ok, F.lit("bad_cgpa")))
    return checked.select(
        "path", "line_no", "line",
        F.when(four, F.col("_t0")).alias("name"),
        F.when(four, F.col("_t1")).alias("branch"),
        F.when(four & F.col("_year_ok") & (F.col("_year_txt") != ""),
               F.col("_year_txt").try_cast("int")).alias("year"),
        F.when(four, F.col("_cgpa")).alias("cgpa"),
        reason.alias("reason"),
    )


def split_student_records(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted rows and quarantined lines of the student files among ``files``."""
    parsed = parse_student_lines(student_lines(files))
    accepted = parsed.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return accepted, quarantine
