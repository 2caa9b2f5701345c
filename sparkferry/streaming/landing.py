"""Files that land in a folder tree, as a stream that takes each one once.

Spark's own file sources skip names starting with ``.`` or ``_`` and list the
tree on the driver. Here tasks list it, and paths not seen before are added to
a Parquet table, the manifest. Spark then streams the manifest, a bounded
number of its files per batch, and tasks fetch the bytes. A path in the manifest
is never added again, whatever happens to the file's times or attributes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkferry.session import checkpoint, local_path
from sparkferry.sources import files as fs

MANIFEST = "path string, length long"
#: Paths to a manifest file, and manifest files to a batch.
PATHS_PER_FILE = 1000
FILES_PER_BATCH = 8


def note_new_files(spark: SparkSession, watched: str, manifest: str) -> int:
    """Add files below ``watched`` to the manifest that it doesn't hold; returns how many.

    Files still being written under a temporary name of this library are left for later.
    """
    found = (fs.list_tree(spark, watched).where(~F.col("is_dir") & ~F.col("name").rlike(fs.TEMPORARY_NAME))
               .select("path", "length"))
    os.makedirs(local_path(manifest), exist_ok=True)
    new = checkpoint(found.join(spark.read.schema(MANIFEST).parquet(manifest), "path", "left_anti"))
    n = new.count()
    if n:
        new.repartition(-(-n // PATHS_PER_FILE)).write.mode("append").parquet(manifest)
    return n


def landed_files(spark: SparkSession, manifest: str) -> DataFrame:
    """Stream of the manifest's files: ``path`` and ``length``."""
    return spark.readStream.schema(MANIFEST).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(manifest)
