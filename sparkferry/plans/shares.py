"""Jobs over the file share: manifests, transfers, purges and student records.

The file-moving jobs take share roots (folders every executor reaches);
the reports read the share's table form (``share_files``: one row per
entry with its bytes) so they run wherever the table is.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkferry.functions.index_names import index_name_for
from sparkferry.operators.clean import clean_for_index
from sparkferry.operators.student_records import (ACCEPTED_COLUMNS, PARSED_SCHEMA, QUARANTINE_COLUMNS, is_student_file,
                                                  parse_student_lines, split_student_records, student_lines)
from sparkferry.session import checkpoint, new_work_dir, read_table
from sparkferry.sources import files as fs
from sparkferry.sources.csv_files import csv_export, csv_ingest
from sparkferry.sources.index_store import FileIndexStore, parse_documents

QUANTILE_ACCURACY = 10_000
#: Index of lines that aren't student records, with their reasons.
REJECTED_LINES = "student_rejected_lines"
STUDENT_CSV_SCHEMA = "Name string, Branch string, Year int, CGPA double"


def _share_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "share_files")


def share_dir(share: F.Column, folder: F.Column) -> F.Column:
    """Folder of an entry relative to the share root: ``share`` or ``share/folder``."""
    return F.when(folder == "", share).otherwise(F.concat_ws("/", share, folder))


# -- manifests -------------------------------------------------------------------

def list_share_folders(spark: SparkSession, root: str, folders: DataFrame) -> DataFrame:
    """Manifest of the (share, folder) pairs in ``folders``: every entry directly inside each."""
    dirs = folders.select("share", "folder", share_dir(F.col("share"), F.col("folder")).alias("dir"))
    entries = fs.file_list(spark, root, dirs.select("dir"))
    return (entries.join(dirs, "dir")
                   .select("share", "folder", "name", "is_dir", "length"))


def folder_summary(share_files: DataFrame) -> DataFrame:
    """Per (share, folder): files, sub-folders, bytes and latest change."""
    f = ~F.col("is_dir")
    return (share_files.groupBy("share", "folder")
                       .agg(F.count_if(f).alias("n_files"), F.count_if("is_dir").alias("n_dirs"),
                            F.coalesce(F.sum(F.when(f, F.col("length"))), F.lit(0)).cast("bigint")
                            .alias("total_bytes"),
                            F.max("modified_at").alias("last_modified")))


def share_folder_summary(spark: SparkSession, folder: str) -> DataFrame:
    return folder_summary(_share_files(spark, folder))


def duplicate_contents(share_files: DataFrame) -> DataFrame:
    """Groups of two or more non-empty files with identical bytes."""
    files = (share_files.where(~F.col("is_dir") & (F.col("length") > 0))
                        .select("path", F.sha2(F.col("content"), 256).alias("sha256"),
                                F.length("content").cast("bigint").alias("length")))
    return (files.groupBy("sha256", "length")
                 .agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("path")).alias("paths"))
                 .where(F.col("n") >= 2))


def share_duplicate_contents(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_contents(_share_files(spark, folder))


def file_size_quantiles(share_files: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per share: number of files and estimated median and 90th percentile size."""
    files = share_files.where(~F.col("is_dir")).select("share", F.col("length").cast("double").alias("len"))
    q = F.percentile_approx("len", [0.5, 0.9], accuracy)
    return (files.groupBy("share").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                 .select("share", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def share_file_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return file_size_quantiles(_share_files(spark, folder))


def share_contents(share_files: DataFrame) -> DataFrame:
    """Regular files of a share with their bytes; missing content is an empty file."""
    return share_files.where(~F.col("is_dir")).select("path", "name", F.coalesce("content", F.lit(b"")).alias("content"))


def manifest_changes(manifest: DataFrame, share_files: DataFrame) -> DataFrame:
    """Files added, changed and removed since an earlier manifest (``length`` and ``md5`` of each file)."""
    old = manifest.where(~F.col("is_dir")).select("path", "length", F.col("md5").alias("digest"))
    new = share_contents(share_files).select("path", F.octet_length("content").cast("long").alias("length"),
                                             F.md5("content").alias("digest"))
    return (fs.compare_listings(old, new).where("change != 'same'")
              .select("path", "change", "old_length", "new_length"))


def share_file_manifest_diff(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_changes(read_table(spark, folder, "share_manifest"), _share_files(spark, folder))


# -- exporting ------------------------------------------------------------------------

def export_share(share_files: DataFrame, root: str) -> int:
    """Write each regular file of ``share_files`` under ``root`` at its path (no content: empty file)."""
    return fs.file_export(share_files.where(~F.col("is_dir")).select("path", "content"), root)


def share_file_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the share's files under a new root and list what was written."""
    root = new_work_dir(spark, "export")
    export_share(_share_files(spark, folder), root)
    return fs.file_digests(spark, root)


# -- copying and purging ------------------------------------------------------------------

def copy_share(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Copy a share root to another root; returns the target's file listing with digests."""
    fs.copy_tree(spark, source_root, target_root)
    return fs.file_digests(spark, target_root)


def old_csv_files(manifest: DataFrame, before) -> DataFrame:
    """Regular files named ``*.csv`` (any case) last changed before ``before``."""
    return manifest.where(~F.col("is_dir") & F.lower(F.col("name")).endswith(".csv")
                          & (F.col("modified_at") < F.lit(before)))


def purge_old_csv(spark: SparkSession, root: str, before) -> DataFrame:
    """Delete the old CSV files below ``root``; returns each selected path with its status."""
    manifest = fs.list_tree(spark, root)
    return fs.file_purge(spark, root, old_csv_files(manifest, before))


def share_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every entry below ``root``: path, is_dir and length."""
    return fs.list_tree(spark, root).select("path", "is_dir", "length")


# -- student records ----------------------------------------------------------------------

def ingest_student_files(files: DataFrame, output: str) -> DataFrame:
    """Parse student CSV files in one pass into ``output/kind=accepted`` (typed rows)
    and ``output/kind=quarantine`` (rejected lines with a reason); returns the typed rows."""
    spark = files.sparkSession
    parsed = parse_student_lines(student_lines(files))
    kind = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    parsed.withColumn("kind", kind).write.partitionBy("kind").parquet(output)
    return read_student_table(spark, output)


def _parsed_lines(spark: SparkSession, output: str, kind: str) -> DataFrame:
    # a folder per kind exists only if it has lines, so the schema is given and the parent is read
    return spark.read.schema(f"{PARSED_SCHEMA}, kind string").parquet(output).where(F.col("kind") == kind)


def read_student_table(spark: SparkSession, output: str) -> DataFrame:
    return _parsed_lines(spark, output, "accepted").select(*ACCEPTED_COLUMNS)


def read_quarantine_table(spark: SparkSession, output: str) -> DataFrame:
    return _parsed_lines(spark, output, "quarantine").select(*QUARANTINE_COLUMNS)


STUDENT_DOCUMENT = "path string, line_no int, name string, branch string, year int, cgpa double"


def index_new_student_files(root: str, manifest: DataFrame, store: FileIndexStore, run_date: dt.date) -> DataFrame:
    """Index the records of student files that are new below ``root`` since ``manifest``, and delete the files.

    Returns the run date's documents. Rejected lines go to the store's index ``REJECTED_LINES``. Both are written under
    their path and line number, before any file is deleted. So a run that stopped at any point is
    completed by running it again: files still there are written over themselves.
    """
    spark = manifest.sparkSession
    named = fs.list_tree(spark, root).where(~F.col("is_dir") & F.col("name").endswith(".csv"))
    contents = fs.read_files(spark, root, named).withColumn("name", F.substring_index("path", "/", -1))
    student = contents.where(is_student_file(F.col("name"), F.col("content")))
    old = manifest.where(~F.col("is_dir")).select("path", "length", F.col("md5").alias("digest"))
    new = student.select("path", "length", F.md5("content").alias("digest"))
    taken = checkpoint(fs.compare_listings(old, new).where("change in ('added', 'changed')")
                         .select("path", F.col("new_length").alias("length")))

    files = fs.read_files(spark, root, taken).withColumn("name", F.substring_index("path", "/", -1))
    parsed = checkpoint(parse_student_lines(student_lines(files))
                        .withColumn("id", F.concat_ws(":", "path", F.col("line_no").cast("string"))))
    index = index_name_for(run_date)
    store.upsert(clean_for_index(parsed.where("reason is null").select("id", *ACCEPTED_COLUMNS)), index, "id")
    store.upsert(parsed.where("reason is not null").select("id", *QUARANTINE_COLUMNS), REJECTED_LINES, "id")
    fs.file_purge(spark, root, taken)
    return parse_documents(store.read(spark, [index]), T.StructType.fromDDL(STUDENT_DOCUMENT), keep=["index_name"]).select(
        *ACCEPTED_COLUMNS, "index_name")


def student_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "students")
    return ingest_student_files(_share_files(spark, folder), os.path.join(work, "students"))


def student_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the share's student files and return the quarantined lines with their reasons."""
    work = new_work_dir(spark, "students")
    out = os.path.join(work, "students")
    ingest_student_files(_share_files(spark, folder), out)
    return read_quarantine_table(spark, out)


def student_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted student rows, parsed on the fly (nothing written)."""
    accepted, _ = split_student_records(_share_files(spark, folder))
    return accepted


def publish_students(students: DataFrame, folder: str) -> None:
    """Write student rows as CSV in the source dialect: quoted, header, CRLF."""
    out = students.select(F.col("name").alias("Name"), F.col("branch").alias("Branch"),
                          F.col("year").alias("Year"), F.col("cgpa").alias("CGPA"))
    csv_export(out, folder)


def student_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    out = os.path.join(new_work_dir(spark, "students-csv"), "students")
    publish_students(student_records(spark, folder), out)
    back = csv_ingest(spark, out, STUDENT_CSV_SCHEMA, empty_text_as_null=False)
    return back.select(F.col("Name").alias("name"), F.col("Branch").alias("branch"),
                       F.col("Year").alias("year"), F.col("CGPA").alias("cgpa"))


def distinct_students(students: DataFrame) -> DataFrame:
    return students.select("name", "branch", "year", "cgpa").distinct()


def cgpa_by_branch_year(students: DataFrame) -> DataFrame:
    """Per (branch, year): distinct records and their mean grade."""
    return (distinct_students(students).groupBy("branch", "year")
            .agg(F.count(F.lit(1)).alias("n_records"), F.avg("cgpa").alias("avg_cgpa")))


def student_cgpa_by_branch_year(spark: SparkSession, folder: str) -> DataFrame:
    return cgpa_by_branch_year(student_records(spark, folder))


def top_by_branch(students: DataFrame, k: int = 3) -> DataFrame:
    """Records holding the ``k`` highest distinct grades of each branch (ties kept).

    The dense rank is computed on distinct (branch, grade) pairs, which are
    few, and joined back, so a branch with very many students is never
    sorted in one task. The distinct records feed both sides, so they are
    checkpointed once instead of being parsed twice.
    """
    recs = checkpoint(distinct_students(students))
    grades = recs.select("branch", "cgpa").distinct()
    w = Window.partitionBy("branch").orderBy(F.col("cgpa").desc())
    top = (grades.select("branch", "cgpa", F.dense_rank().over(w).cast("int").alias("rank"))
                 .where(F.col("rank") <= k))
    return (recs.join(top, ["branch", "cgpa"], "inner")
                .select("branch", "name", "year", "cgpa", "rank"))


def student_top_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return top_by_branch(student_records(spark, folder))


# -- documents as files ------------------------------------------------------------------

def documents_file_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export each document as ``<doc_id>.txt`` (UTF-8) and read the folder back.

    A document without text becomes an empty file, since a file cannot hold a null.
    """
    docs = read_table(spark, folder, "documents")
    root = new_work_dir(spark, "documents")
    fs.file_export(docs.select(F.concat(F.col("doc_id").cast("string"), F.lit(".txt")).alias("path"),
                                F.encode(F.col("text"), "UTF-8").alias("content")), root)
    back = fs.file_ingest(spark, root)
    return back.select(F.regexp_extract("path", r"^(-?[0-9]+)\.txt$", 1).cast("bigint").alias("doc_id"),
                       F.col("length").alias("byte_length"), "sha256")


# -- expected-result SQL (DuckDB dialect, tables as views) used by the tests -----------------

FOLDER_SUMMARY_SQL = """
SELECT share, folder, count(*) FILTER (WHERE NOT is_dir) AS n_files, count(*) FILTER (WHERE is_dir) AS n_dirs,
       coalesce(sum(length) FILTER (WHERE NOT is_dir), 0)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM share_files GROUP BY 1, 2"""

DUPLICATE_CONTENTS_SQL = """
SELECT sha256(content) AS sha256, octet_length(content)::BIGINT AS length, count(*) AS n, list_sort(list(path)) AS paths
FROM share_files WHERE NOT is_dir AND length > 0 GROUP BY 1, 2 HAVING count(*) >= 2"""

_BYTES = "coalesce(content, ''::BLOB)"

MANIFEST_CHANGES_SQL = f"""
WITH o AS (SELECT path, length, md5 FROM share_manifest WHERE NOT is_dir),
n AS (SELECT path, octet_length({_BYTES})::BIGINT AS length, md5({_BYTES}) AS md5 FROM share_files WHERE NOT is_dir)
SELECT path, CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.length AS old_length, n.length AS new_length
FROM o FULL JOIN n USING (path)
WHERE o.path IS NULL OR n.path IS NULL OR o.length IS NULL OR o.md5 IS NULL OR o.length <> n.length OR o.md5 <> n.md5"""

MIRRORED_SQL = f"""
WITH n AS (SELECT path, {_BYTES} AS content FROM share_files WHERE NOT is_dir),
o AS (SELECT m.path, m.length = octet_length(n.content) AND m.md5 = md5(n.content) AS same, encode(m.path) = n.content AS named
      FROM share_manifest m LEFT JOIN n USING (path) WHERE NOT m.is_dir)
SELECT path, CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'deleted'
                  WHEN same OR named THEN 'kept' ELSE 'replaced' END AS action,
       octet_length(n.content)::BIGINT AS length, sha256(n.content) AS sha256
FROM o FULL JOIN n USING (path)"""

FILE_DIGESTS_SQL = f"""
SELECT path, octet_length({_BYTES})::BIGINT AS length, sha256({_BYTES}) AS sha256
FROM share_files WHERE NOT is_dir"""

FILES_WITH_CONTENT_SQL = f"""
SELECT path, octet_length({_BYTES})::BIGINT AS length, sha256({_BYTES}) AS sha256, {_BYTES} AS content
FROM share_files WHERE NOT is_dir"""

_DISK_LENGTH = "CASE WHEN is_dir THEN NULL ELSE octet_length(coalesce(content, ''::BLOB))::BIGINT END"

REMAINING_AFTER_PURGE_SQL = f"""
SELECT path, is_dir, {_DISK_LENGTH} AS length FROM share_files
WHERE is_dir OR NOT (lower(name) LIKE '%.csv' AND modified_at < TIMESTAMPTZ '2026-03-01 00:00:00+00')"""

DOCUMENT_DIGESTS_SQL = """
SELECT doc_id, strlen(coalesce(text, ''))::BIGINT AS byte_length, sha256(coalesce(text, '')) AS sha256
FROM documents"""

STUDENT_LINES_SQL = r"""
WITH f AS (
    SELECT path, CASE WHEN starts_with(t, chr(65279)) THEN substr(t, 2) ELSE t END AS text
    FROM (SELECT path, try(decode(content)) AS t FROM share_files
          WHERE NOT is_dir AND name LIKE '%.csv' AND content IS NOT NULL)),
s AS (SELECT path, string_split(text, chr(10)) AS parts FROM f
      WHERE starts_with(text, '"Name","Branch","Year","CGPA"')),
lines AS (SELECT path, unnest(generate_series(1, len(parts))) AS line_no, unnest(parts) AS raw, len(parts) AS n
          FROM s),
l AS (SELECT path, line_no, regexp_replace(raw, '\r$', '') AS line FROM lines
      WHERE line_no > 1 AND NOT (line_no = n AND raw = '')),
p AS (SELECT path, line_no, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fs FROM l),
u AS (SELECT path, line_no,
             CASE WHEN array_to_string(fs, ',') = line THEN len(fs) ELSE -1 END AS nf,
             list_transform(fs, lambda x: CASE WHEN regexp_full_match(x, '".*"')
                                              THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS t
      FROM p),
v AS (SELECT path, line_no, nf, t[1] AS name, t[2] AS branch, t[3] AS y,
             CASE WHEN regexp_full_match(t[4], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(t[4] AS DOUBLE) END
                 AS cgpa
      FROM u)
SELECT path, CAST(line_no AS INTEGER) AS line_no, line, name, branch,
       CASE WHEN y = '' THEN NULL ELSE TRY_CAST(y AS INTEGER) END AS year, cgpa,
       CASE WHEN nf <> 4 THEN 'field_count'
            WHEN NOT (y = '' OR (regexp_full_match(y, '[0-9]{1,9}') AND TRY_CAST(y AS INTEGER) BETWEEN 1 AND 4))
                THEN 'bad_year'
            WHEN cgpa IS NULL OR NOT (cgpa BETWEEN 0 AND 10) THEN 'bad_cgpa' END AS reason
FROM v JOIN l USING (path, line_no)"""

STUDENT_ROWS_SQL = f"""
SELECT path, line_no, name, branch, year, cgpa FROM ({STUDENT_LINES_SQL}) WHERE reason IS NULL"""

NEW_STUDENT_DOCUMENTS_SQL = f"""
SELECT path, line_no, name, branch, coalesce(year, 0) AS year, cgpa, 'es_index_2026_04_06' AS index_name
FROM ({STUDENT_ROWS_SQL}) SEMI JOIN ({MANIFEST_CHANGES_SQL}) USING (path)"""

STUDENT_QUARANTINE_SQL = f"""
SELECT path, line_no, line, reason FROM ({STUDENT_LINES_SQL}) WHERE reason IS NOT NULL"""

STUDENT_EXPORT_SQL = f"SELECT name, branch, year, cgpa FROM ({STUDENT_ROWS_SQL})"

CGPA_BY_BRANCH_YEAR_SQL = f"""
SELECT branch, year, count(*) AS n_records, avg(cgpa) AS avg_cgpa
FROM (SELECT DISTINCT name, branch, year, cgpa FROM ({STUDENT_ROWS_SQL})) GROUP BY 1, 2"""

TOP_BY_BRANCH_SQL = f"""
SELECT branch, name, year, cgpa, rank FROM (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY branch ORDER BY cgpa DESC) AS INTEGER) AS rank
    FROM (SELECT DISTINCT name, branch, year, cgpa FROM ({STUDENT_ROWS_SQL})))
WHERE rank <= 3"""

SHARE_LISTING_SQL = f"""
WITH listed AS (SELECT DISTINCT share, folder FROM share_files),
parts AS (SELECT share, string_split(folder, '/') AS p FROM listed WHERE folder <> ''),
steps AS (SELECT share, p, unnest(range(1, len(p) + 1)) AS i FROM parts),
implied AS (SELECT DISTINCT share, array_to_string(p[1:i - 1], '/') AS parent, p[i] AS name FROM steps)
SELECT share, folder, name, is_dir, {_DISK_LENGTH} AS length FROM share_files
UNION ALL
SELECT i.share, i.parent, i.name, true, NULL
FROM implied i JOIN listed l ON l.share = i.share AND l.folder = i.parent
WHERE NOT EXISTS (SELECT 1 FROM share_files s WHERE s.share = i.share AND s.folder = i.parent AND s.name = i.name)"""
