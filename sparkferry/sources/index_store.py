"""Dated search indexes as a sink (and, for the file-backed store, a source).

Two targets share one interface:

* ``ElasticsearchTarget`` writes through the Elasticsearch Spark connector
  (its jar must be on the classpath). Options follow the connector's public
  settings; the password never appears in ``repr``.
* ``FileIndexStore`` keeps each index as a folder ``documents/index_name=<name>``
  of Parquet files with one row per document: ``doc_id``, ``source`` (the
  document as compact JSON), ``written_at`` and ``run_id``. Documents written
  under ids of their own, and marks of deleted ones, lie apart in
  ``versions/index_name=<name>``, so an index that was only appended to is read
  by a plain scan. It needs no server and is read back with partition pruning
  by index name.

Writes are Spark jobs: documents are rendered with ``to_json`` on the
executors and appended by Spark's file committer, so a failed write raises
and leaves no partial index behind.
"""

from __future__ import annotations

import os
import shutil
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkferry.operators.clean import quoted
from sparkferry.session import checkpoint, local_path, spread
from sparkferry.sources.ownership import claim, require_claimed

DOC_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("run_id", T.StringType()),
])
STORE_SCHEMA = T.StructType(DOC_SCHEMA.fields + [T.StructField("index_name", T.StringType())])
#: Of all versions of an id the highest counts, before any document without version.
VERSION_SCHEMA = T.StructType(STORE_SCHEMA.fields + [T.StructField("version", T.LongType()),
                                                     T.StructField("deleted", T.BooleanType())])
#: Up to this many ids, documents to delete are looked up without shuffling the index.
BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class ElasticsearchTarget:
    """Connection settings for an Elasticsearch cluster."""

    nodes: str = "localhost"
    port: int = 9200
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    format: str = "org.elasticsearch.spark.sql"
    # further connector settings passed through as given, e.g. (("es.batch.size.entries", "5000"),)
    extra: tuple[tuple[str, str], ...] = ()

    @classmethod
    def from_env(cls) -> ElasticsearchTarget:
        """Settings from ELASTICSEARCH_HOST, _PORT, _USER and _PASSWORD."""
        return cls(
            nodes=os.environ.get("ELASTICSEARCH_HOST", "localhost"),
            port=int(os.environ.get("ELASTICSEARCH_PORT", "9200")),
            user=os.environ.get("ELASTICSEARCH_USER"),
            password=os.environ.get("ELASTICSEARCH_PASSWORD"),
        )

    def options(self, id_column: str | None = None, upsert: bool = False) -> dict[str, str]:
        opts = {"es.nodes": self.nodes, "es.port": str(self.port)}
        if self.user is not None:
            opts["es.net.http.auth.user"] = self.user
        if self.password is not None:
            opts["es.net.http.auth.pass"] = self.password
        if id_column is not None:
            opts["es.mapping.id"] = id_column
            opts["es.write.operation"] = "upsert" if upsert else "index"
        opts.update(dict(self.extra))
        return opts

    def append(self, df: DataFrame, index_name: str, id_column: str | None = None) -> int:
        """Write one document per row to ``index_name``; returns the number written."""
        obs = Observation("index_write")
        counted = df.observe(obs, F.count(F.lit(1)).alias("n"))
        (counted.write.format(self.format).options(**self.options(id_column))
                .mode("append").save(index_name))
        return int(obs.get["n"])


@dataclass(frozen=True)
class FileIndexStore:
    """A folder of dated indexes, one ``index_name=<name>`` subfolder each."""

    root: str

    @staticmethod
    def session() -> SparkSession:
        """The session the store's jobs run in."""
        return SparkSession.builder.getOrCreate()

    @classmethod
    def create(cls, root: str) -> FileIndexStore:
        """Open the store at ``root``, creating the folder when it does not exist.

        A folder created here counts as made by this library in this run,
        which allows replacing and deleting indexes in it.
        """
        path = local_path(root)
        if not os.path.exists(path):
            os.makedirs(path)
            claim(root)
        return cls(root)

    def _folder(self, kind: str, index_name: str | None = None) -> str:
        """Folder of ``documents`` or ``versions``, of one index or all."""
        folder = os.path.join(self.root, kind)
        return folder if index_name is None else os.path.join(folder, f"index_name={index_name}")

    def _names(self, kind: str) -> set[str]:
        folder = local_path(self._folder(kind))
        if not os.path.isdir(folder):
            return set()
        return {d.split("=", 1)[1] for d in os.listdir(folder) if d.startswith("index_name=")}

    # -- writing -----------------------------------------------------------

    def append(self, df: DataFrame, index_name: str, id_column: str | None = None) -> int:
        """Append one document per row of ``df`` to ``index_name``.

        Without ``id_column`` each document gets a new id made of a fresh run
        id and a per-row number, so it differs from every id already in the
        index and a rerun adds a second copy (as with an index that assigns
        ids). With it, documents of the same id are replaced, as in
        ``upsert``. Returns the number of documents written.
        """
        if id_column is not None:
            return self.upsert(df, index_name, id_column)
        return self._write(to_documents(df, uuid.uuid4().hex), self._folder("documents", index_name))

    def _write(self, docs: DataFrame, folder: str, by: tuple[str, ...] = ()) -> int:
        obs = Observation("index_write")
        docs = docs.observe(obs, F.count(F.lit(1)).alias("n"))
        docs.write.mode("append").partitionBy(*by).parquet(folder)
        return int(obs.get["n"])

    def upsert(self, df: DataFrame, index_name: str, id_column: str) -> int:
        """Write one document per row under its ``id_column`` value, replacing documents with that id.

        Nothing is rewritten: the documents are appended with a version above
        all others, and reading takes the latest version of an id.
        Running it again with the same input gives the same documents.
        Rows without an id, or with the same one, raise ``ValueError``
        before anything is written. Returns the number of documents written.
        """
        ids = df.groupBy(quoted(id_column).cast("string").alias("id")).agg(F.count("*").alias("n"))
        wrong = ids.where("id is null or n > 1").first()
        if wrong is not None:
            raise ValueError(f"{id_column} must name each row once: {wrong['n']} rows have {wrong['id']!r}")
        docs = to_documents(df, uuid.uuid4().hex, id_column)
        return self.put_documents(docs.withColumn("index_name", F.lit(index_name)))

    def put_documents(self, docs: DataFrame, deleted: bool = False) -> int:
        """Add documents as they are (columns of ``STORE_SCHEMA``), each replacing the one of its index and id."""
        latest = self._versions(docs.sparkSession).agg(F.max("version")).first()[0] or 0
        docs = docs.select(*[f.name for f in STORE_SCHEMA.fields], F.lit(latest + 1).cast("long").alias("version"),
                           F.lit(deleted).alias("deleted"))
        return self._write(docs, self._folder("versions"), by=("index_name",))

    def load_documents(self, docs: DataFrame) -> None:
        """Add already-rendered documents (``index_name``, ``doc_id``, ``source``, ...)."""
        (docs.select(*[F.col(f.name).cast(f.dataType) for f in STORE_SCHEMA.fields])
             .write.mode("append").partitionBy("index_name").parquet(self._folder("documents")))

    def delete_documents(self, keys: DataFrame) -> int:
        """Delete the documents named by ``keys`` (``index_name``, ``doc_id``); returns how many went.

        No index is rewritten: each document gets a mark that hides it from
        readers. Keys that match nothing are ignored, so repeating the call
        changes nothing.
        """
        require_claimed(self.root)
        spark = keys.sparkSession
        keys = checkpoint(keys.select("index_name", "doc_id").distinct())
        names = [r[0] for r in keys.select("index_name").distinct().collect()]
        if not names:
            return 0
        few = keys.count() <= BROADCAST_KEYS
        gone = checkpoint(self.read(spark, names).select("index_name", "doc_id")
                              .join(F.broadcast(keys) if few else keys, ["index_name", "doc_id"], "left_semi").distinct())
        if gone.isEmpty():
            return 0
        return self.put_documents(gone.select(
            "*", F.lit(None).cast("string").alias("source"), F.current_timestamp().alias("written_at"),
            F.lit(uuid.uuid4().hex).alias("run_id")), deleted=True)

    def delete_index(self, index_name: str) -> bool:
        """Delete one index; an index that is already gone counts as deleted.

        Returns True when something was removed. Only stores created by this
        library in the current run can be changed this way. Documents go before their versions, so that a stop
        between the two brings no deleted document back.
        """
        require_claimed(self.root)
        paths = [local_path(self._folder(kind, index_name)) for kind in ("documents", "versions")]
        found = [path for path in paths if os.path.exists(path)]
        for path in found:
            shutil.rmtree(path)
        return bool(found)

    def merge_versions(self, spark: SparkSession, index_name: str) -> int:
        """Drop outdated versions of an index's documents; returns how many ids have a version.

        The latest version of every id is written again as a newer one, then the former files are
        removed. Readers see the same documents throughout, also if the job stops half-way.
        """
        require_claimed(self.root)
        folder = local_path(self._folder("versions", index_name))
        if not os.path.isdir(folder):
            return 0
        former = [os.path.join(folder, name) for name in os.listdir(folder)]
        versions = self._versions(spark, [index_name])
        newest = versions.agg(F.max("version")).first()[0] or 0
        latest = versions.join(_latest(versions), ["index_name", "doc_id"]).where(_is_latest())
        n = self._write(latest.drop("_latest").withColumn("version", F.lit(newest + 1).cast("long")),
                        self._folder("versions"), by=("index_name",))
        for path in former:
            os.remove(path)
        return n

    # -- reading -----------------------------------------------------------

    def read(self, spark: SparkSession, index_names: list[str] | None = None) -> DataFrame:
        """Documents of all (or the named) indexes; names prune folders.

        Indexes without versions are scanned as they are. In the others,
        documents whose id has a version are replaced by the latest one.
        """
        docs = spark.read.schema(STORE_SCHEMA).parquet(self._made("documents"))
        if index_names is not None:
            docs = docs.where(F.col("index_name").isin(*index_names))
        columns = [f.name for f in STORE_SCHEMA.fields]
        changed = sorted(self._names("versions") & set(index_names if index_names is not None else self._names("versions")))
        if not changed:
            return docs.select(*columns)
        versions = self._versions(spark, changed)
        latest = _latest(versions)
        current = versions.join(latest, ["index_name", "doc_id"]).where(_is_latest() & ~F.col("deleted"))
        has_versions = F.col("index_name").isin(*changed)
        return (docs.where(~has_versions).select(*columns)
                .unionByName(docs.where(has_versions).join(latest, ["index_name", "doc_id"], "left_anti").select(*columns))
                .unionByName(current.select(*columns)))

    def _made(self, kind: str) -> str:
        """The folder of a kind, created when missing."""
        folder = self._folder(kind)
        os.makedirs(local_path(folder), exist_ok=True)
        return folder

    def _versions(self, spark: SparkSession, index_names: list[str] | None = None) -> DataFrame:
        """All versions of documents, as stored."""
        df = spark.read.schema(VERSION_SCHEMA).parquet(self._made("versions"))
        return df if index_names is None else df.where(F.col("index_name").isin(*index_names))

    def index_names(self) -> list[str]:
        """Names of the indexes currently in the store (a folder listing)."""
        return sorted(self._names("documents") | self._names("versions"))


def _latest(versions: DataFrame) -> DataFrame:
    """The latest version of every id, and the run that wrote it."""
    return versions.groupBy("index_name", "doc_id").agg(F.max(F.struct("version", "run_id")).alias("_latest"))


def _is_latest() -> Column:
    return F.struct("version", "run_id").eqNullSafe(F.col("_latest"))


def to_documents(df: DataFrame, run_id: str, id_column: str | None = None) -> DataFrame:
    """Render each row as a document: ``doc_id``, JSON ``source``, ``written_at``, ``run_id``."""
    df = spread(df)
    source = F.to_json(F.struct(*[quoted(c) for c in df.columns]))
    if id_column is not None:
        doc_id = quoted(id_column).cast("string")
    else:
        doc_id = F.concat(F.lit(run_id + "-"), F.conv(F.monotonically_increasing_id().cast("string"), 10, 36))
    return df.select(
        doc_id.alias("doc_id"),
        source.alias("source"),
        F.current_timestamp().alias("written_at"),
        F.lit(run_id).alias("run_id"),
    )


def parse_documents(docs: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Expand the JSON ``source`` of documents into typed columns."""
    keep = keep if keep is not None else []
    parsed = F.from_json(F.col("source"), schema)
    return docs.select(*keep, *[parsed[f.name].alias(f.name) for f in schema.fields])
