"""Versioned Parquet tables for the mart.

No table format with ``MERGE`` is available, and a job must never overwrite a
path it is still reading. So every write of a table goes to a fresh version
folder ``<root>/<table>/v000001``; only after the Spark job has committed and
any checks have passed is the version *published* by creating an empty marker
file next to it. Readers always take the highest published version, so a run
that stops part-way leaves every table at its last good version, and a rerun
simply publishes a new one.

The root lives on shared storage: by default a folder under the session's
``spark.checkpoint.dir``, which a cluster points at a shared file system.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables are written once and read many times; this takes about a third less than Parquet's default.
COMPRESSION = "zstd"

_SEGMENT = re.compile(r"v(\d{6,})\.(?:(append)\.)?(?:t([\w-]+)\.)?published$")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def files_state(spark: SparkSession, path: str) -> tuple[tuple[str, int, int], ...]:
    """Name, length and time of change of each file directly at or below ``path``."""
    fs, hpath = _hadoop_fs(spark, path)
    found = fs.listStatus(hpath) if fs.exists(hpath) else []
    return tuple(sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in found))


def shared_root(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one mart under the session's checkpoint dir."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage or pass a mart root"
        )
    return f"{base.rstrip('/')}/martlet/{name}-{uuid.uuid4().hex[:12]}"


class TableStore:
    """Published, versioned Parquet tables under one root folder.

    A table is a sequence of numbered segments. A *replace* segment holds the
    whole table; an *append* segment holds rows added after the segments
    before it. The table's content is its latest published replace segment
    plus every published append segment after it, so an incremental load adds
    one folder instead of rewriting history.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, object] = {}

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def version_path(self, table: str, version: int) -> str:
        return f"{self.table_dir(table)}/v{version:06d}"

    def _listing(self, table: str) -> list[str]:
        fs, hpath = _hadoop_fs(self.spark, self.table_dir(table))
        if not fs.exists(hpath):
            return []
        return [status.getPath().getName() for status in fs.listStatus(hpath)]

    def segments(self, table: str) -> list[tuple[int, str]]:
        """Published segments as (number, kind), oldest first."""
        return [(number, kind) for number, kind, _ in self.tagged_segments(table)]

    def tagged_segments(self, table: str) -> list[tuple[int, str, str | None]]:
        """Published segments as (number, kind, tag), oldest first."""
        found = []
        for name in self._listing(table):
            match = _SEGMENT.match(name)
            if match:
                found.append((int(match.group(1)), match.group(2) or "replace", match.group(3)))
        return sorted(found)

    def has_tag(self, table: str, tag: str) -> bool:
        """True when a published segment of ``table`` carries ``tag``."""
        return any(t == tag for _, _, t in self.tagged_segments(table))

    def live_segments(self, table: str) -> list[int]:
        """Segments that make up the table now: the last replace and later appends."""
        live: list[int] = []
        for number, kind in self.segments(table):
            if kind == "replace":
                live = [number]
            else:
                live.append(number)
        return live

    def current_version(self, table: str) -> int | None:
        segments = self.segments(table)
        return segments[-1][0] if segments else None

    def exists(self, table: str) -> bool:
        return self.current_version(table) is not None

    def read(self, table: str) -> DataFrame | None:
        """The table as published now, or None before its first load."""
        parts = None
        for number in self.live_segments(table):
            part = self.read_segment(table, number)
            parts = part if parts is None else parts.unionByName(part)
        return parts

    def newest_max(self, table: str, col: str):
        """Highest ``col`` of an append table whose segments only ever add larger values.

        Reads segments from the newest back and stops at the first holding a
        value, so a load never scans the table's history for its next key.
        """
        for number in reversed(self.live_segments(table)):
            value = self.read_segment(table, number).agg(F.max(col)).first()[0]
            if value is not None:
                return value
        return None

    def _next_version(self, table: str) -> int:
        highest = 0
        for name in self._listing(table):
            match = re.match(r"v(\d{6,})", name)
            if match:
                highest = max(highest, int(match.group(1)))
        return highest + 1

    def stage(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as a new, not yet published segment and return its number."""
        version = self._next_version(table)
        writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        path = self.version_path(table, version)
        writer.parquet(path)
        if not partition_by:
            # Reading back a version written here needs no footer to learn its schema.
            self._schemas[path] = df.schema
        if not self._has_data(path):
            # A partitioned write of no rows leaves no file; keep the schema.
            self.spark.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)
        return version

    def _has_data(self, path: str) -> bool:
        fs, hpath = _hadoop_fs(self.spark, path)
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return True
        return False

    def publish(self, table: str, version: int, kind: str = "replace", tag: str | None = None) -> None:
        """Make a staged segment visible to readers; ``tag`` names what it holds.

        The marker is one file created atomically, so a segment and its tag
        are published together or not at all.
        """
        suffix = (".append" if kind == "append" else "") + (f".t{tag}" if tag else "") + ".published"
        fs, hpath = _hadoop_fs(self.spark, f"{self.version_path(table, version)}{suffix}")
        fs.create(hpath, False).close()

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write and publish a new whole version of ``table``; return it as read back."""
        self.publish(table, self.stage(table, df, partition_by))
        return self.read(table)

    def append(
        self, table: str, df: DataFrame, partition_by: list[str] | None = None, tag: str | None = None,
    ) -> DataFrame:
        """Write and publish rows added to ``table``; return the whole table."""
        self.publish(table, self.stage(table, df, partition_by), "append", tag)
        return self.read(table)

    def compact(self, table: str, max_segments: int, partition_by: list[str] | None = None) -> bool:
        """Rewrite a table as one whole version once it has more than ``max_segments`` live segments.

        The new version is written next to the segments it reads and replaces
        them only when published, so readers never see a partial table.
        """
        if len(self.live_segments(table)) <= max_segments:
            return False
        self.write(table, self.read(table), partition_by)
        return True

    def read_segment(self, table: str, version: int) -> DataFrame:
        path = self.version_path(table, version)
        reader = self.spark.read.option("basePath", path)
        schema = self._schemas.get(path)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
