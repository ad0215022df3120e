"""A folder of versioned tables whose versions become visible only when committed.

Layout::

    <root>/<name>/v<nanos>-<id>/      one version: Spark part files + _SUCCESS
    <root>/<name>/v<nanos>-<id>/_COMMITTED   manifest (JSON), written last

A reader takes the newest version that carries ``_COMMITTED``, so a job
that dies half-way leaves nothing a reader would take as final, and a rerun
never has to delete or overwrite earlier output: it writes a new version.
The manifest records what the version was built from (an input
fingerprint), which lets a restarted run skip stages whose inputs did not
change.

File-system access goes through Hadoop's ``FileSystem`` of the session, so
the root may be any path Spark can write (HDFS, object stores, local).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_MARKER = "_COMMITTED"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def hadoop_path(spark: SparkSession, path: str):
    return _jvm(spark).org.apache.hadoop.fs.Path(path)


def filesystem(spark: SparkSession, path: str):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path(spark, path).getFileSystem(conf)


def path_exists(spark: SparkSession, path: str) -> bool:
    return bool(filesystem(spark, path).exists(hadoop_path(spark, path)))


def is_file(spark: SparkSession, path: str) -> bool:
    fs = filesystem(spark, path)
    p = hadoop_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small UTF-8 text file."""
    fs = filesystem(spark, path)
    out = fs.create(hadoop_path(spark, path), True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs = filesystem(spark, path)
    stream = fs.open(hadoop_path(spark, path))
    try:
        return _jvm(spark).org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs = filesystem(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file under ``path``, recursively."""
    fs = filesystem(spark, path)
    p = hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        s = it.next()
        out.append((str(s.getPath().toString()), int(s.getLen()), int(s.getModificationTime())))
    return sorted(out)


def files_digest(spark: SparkSession, path: str) -> list[str]:
    """Number and digest of all files under ``path`` (name, length, modification time), without reading them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    return [str(x) for x in files.agg(F.count(F.lit(1)), F.sum(each)).first()]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    return bool(filesystem(spark, src).rename(hadoop_path(spark, src), hadoop_path(spark, dst)))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created during the current run (staging only)."""
    filesystem(spark, path).delete(hadoop_path(spark, path), True)


def scratch_root(spark: SparkSession) -> str:
    """Shared scratch folder: the session's checkpoint directory, else one under its warehouse.

    On a cluster, set ``spark.checkpoint.dir`` to a folder every executor can reach.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return str(current or f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch").rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared scratch root."""
    return f"{scratch_root(spark)}/armature/{purpose}-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under ``root``; see the module docstring."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def new_version_path(self, name: str) -> str:
        return f"{self.table_dir(name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def versions(self, name: str) -> list[str]:
        """Committed versions, oldest first."""
        base = self.table_dir(name)
        return [
            f"{base}/{d}"
            for d in list_dirs(self.spark, base)
            if d.startswith("v") and path_exists(self.spark, f"{base}/{d}/{COMMIT_MARKER}")
        ]

    def latest(self, name: str) -> tuple[str, dict] | None:
        """Newest committed version and its manifest, or None.

        Markers are checked from the newest version down, so the cost does
        not grow with the number of versions kept.
        """
        base = self.table_dir(name)
        for d in reversed(list_dirs(self.spark, base)):
            if d.startswith("v") and path_exists(self.spark, f"{base}/{d}/{COMMIT_MARKER}"):
                path = f"{base}/{d}"
                return path, json.loads(read_text(self.spark, f"{path}/{COMMIT_MARKER}"))
        return None

    def commit(self, path: str, manifest: dict) -> None:
        write_text(self.spark, f"{path}/{COMMIT_MARKER}", json.dumps(manifest, sort_keys=True, default=str))

    def write(self, df: DataFrame, name: str, manifest: dict | None = None, fmt: str = "parquet") -> str:
        """Write ``df`` as a new version and commit it; returns the version path."""
        path = self.new_version_path(name)
        df.write.format(fmt).save(path)
        self.commit(path, manifest or {})
        return path

    def read(self, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
        found = self.latest(name)
        if found is None:
            raise FileNotFoundError(f"no committed version of {name} under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(found[0])


class BatchLog:
    """An append-only table kept as one committed folder per batch of a stream.

    ``append(df, batch_id, stream)`` writes a batch once: when that batch of
    that stream is already committed (a replay after a restart), nothing is
    written.  Batch numbers of different streams are independent, so a stream
    that starts anew with its own checkpoint adds its data.  Readers take the
    newest base and every committed batch that it doesn't contain; ``compact``
    folds the log into a base now and then.  How rows of different batches
    combine (latest snapshot wins, partial sums add up) is up to the reader;
    see ``armature.streaming.live``.

    Layout::

        <root>/<name>/b<batch_id>.<stream>.<id>/  one batch, _COMMITTED last
        <root>/<name>/base<nanos>.<id>/           folded batches; _COMMITTED holds the last of each stream
    """

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.dir = f"{root.rstrip('/')}/{name}"

    def _is_committed(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.dir}/{name}/{COMMIT_MARKER}")

    def base(self) -> tuple[str | None, dict[str, int]]:
        """The newest committed base and the last batch of each stream that it contains."""
        for name in reversed(list_dirs(self.spark, self.dir)):
            if name.startswith("base") and self._is_committed(name):
                path = f"{self.dir}/{name}"
                return path, json.loads(read_text(self.spark, f"{path}/{COMMIT_MARKER}"))["through"]
        return None, {}

    def batches(self, through: dict[str, int] | None = None) -> dict[tuple[str, int], str]:
        """Committed batches beyond ``through`` (by default all), by stream and number (the first folder of each)."""
        through = through or {}
        found: dict[tuple[str, int], str] = {}
        for name in list_dirs(self.spark, self.dir):
            if name.startswith("b") and name[1:2].isdigit():
                number, stream, _ = name[1:].split(".")
                key = (stream, int(number))
                if key[1] > through.get(stream, -1) and key not in found and self._is_committed(name):
                    found[key] = f"{self.dir}/{name}"
        return found

    def append(self, df: DataFrame, batch_id: int, stream: str = "", source: DataFrame | None = None) -> bool:
        """Write a batch unless it is already committed; True when written.

        With ``source``, the rows that ``df`` was made from, a batch that comes
        again with other source rows is an error.
        """
        digest = None
        if source is not None:
            each = F.xxhash64(*source.columns).cast("decimal(38,0)")
            digest = [str(x) for x in source.agg(F.count(F.lit(1)), F.sum(each)).first()]
        _, through = self.base()
        before = self.batches(through).get((stream, batch_id))
        if before:
            stored = json.loads(read_text(self.spark, f"{before}/{COMMIT_MARKER}")).get("digest")
            if digest and stored not in (None, digest):
                raise ValueError(f"batch {batch_id} was stored before with other rows")
        if before or batch_id <= through.get(stream, -1):
            return False
        path = f"{self.dir}/b{batch_id:015d}.{stream}.{uuid.uuid4().hex[:8]}"
        df.write.parquet(path, compression="zstd")
        write_text(self.spark, f"{path}/{COMMIT_MARKER}", json.dumps({"batch_id": batch_id, "stream": stream, "digest": digest}))
        return True

    def _contents(self) -> tuple[list[str], dict[str, int]]:
        """Folders of the newest base and of every committed batch after it, and the last batch of each stream in them."""
        base, through = self.base()
        found = sorted(self.batches(through).items())
        for (stream, number), _ in found:
            through[stream] = max(number, through.get(stream, -1))
        return ([base] if base else []) + [path for _, path in found], through

    def _rows(self, paths: list[str], schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def rows_after(self, through: dict[str, int], schema) -> DataFrame:
        """Rows of the committed batches beyond ``through``."""
        return self._rows(list(self.batches(through).values()), schema)

    def read(self, schema) -> DataFrame:
        """All rows of the newest base and of every committed batch after it."""
        return self._rows(self._contents()[0], schema)

    def compact(self, schema, fold: Callable[[DataFrame], DataFrame]) -> str | None:
        """Store what ``fold`` makes of all rows as a new base.

        Rows and the record of what the base contains come from one listing, so
        a batch that is committed meanwhile stays a batch of its own.
        """
        paths, through = self._contents()
        return self.store_base(fold(self._rows(paths, schema)), through) if paths else None

    def store_base(self, rows: DataFrame, through: dict[str, int]) -> str:
        """Store ``rows`` as the new base, which contains each stream's batches up to the one in ``through``."""
        path = f"{self.dir}/base{time.time_ns():020d}.{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path, compression="zstd")
        write_text(self.spark, f"{path}/{COMMIT_MARKER}", json.dumps({"through": through}))
        return path


def stream_name(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being handled; it stays the same while its checkpoint does."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
