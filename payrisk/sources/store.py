"""A folder of versioned Parquet tables with all-or-nothing publication.

Each table is a list of Parquet directories ("parts").  A *version* of the
store names the parts of every table; readers use the newest one.  Writers
put new rows in fresh part directories and only then publish a version that
includes them, so a failed or half-written job leaves nothing visible, and a
change to several tables shows in all of them at once or in none.  An
existing Parquet folder can be a table's first part, so a store can start
from landed data without copying it.

A version file must not exist yet when it is written.  A writer that finds
its number taken looks at the newer version and tries again; it gives up if
a table it changes has changed meanwhile.  Paths go through Hadoop's
FileSystem API and work the same on local disk, HDFS or an object store
connector.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.schema import SCHEMAS


PART_NAME = "part-[0-9a-f]{32}"
PARTITIONED = "/partitioned/"
PUBLISH_TRIES = 20


class VersionTaken(RuntimeError):
    """Another writer has published this version."""


@dataclass(frozen=True)
class Change:
    """New content of a table: all of its parts.

    With ``expected_version`` the change only holds if the table still has
    that version; ``meta`` is stored with the new one.
    """

    parts: list[str]
    partitioned_by: str | None = None
    expected_version: int | None = None
    meta: dict = field(default_factory=dict)


class HadoopFiles:
    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def fs(self, p: str):
        return self.path(p).getFileSystem(self.conf)

    def exists(self, p: str) -> bool:
        return self.fs(p).exists(self.path(p))

    def mkdirs(self, p: str) -> None:
        self.fs(p).mkdirs(self.path(p))

    def list_names(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs(p).listStatus(self.path(p))]

    def write_new(self, p: str, text: str) -> None:
        """Write a file that must not exist yet: stage it, then rename into place."""
        if self.exists(p):
            raise VersionTaken(p)
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        out = self.fs(tmp).create(self.path(tmp), False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if not self.fs(p).rename(self.path(tmp), self.path(p)):
            self.fs(tmp).delete(self.path(tmp), False)
            raise VersionTaken(p)

    def read_text(self, p: str) -> str:
        stream = self.fs(p).open(self.path(p))
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors can reach")
    return root.rstrip("/")


class Store:
    """Versioned tables under ``root``: ``root/_versions/<n>.json`` plus ``root/<table>/<part>`` folders.

    A store lasts: opened again with the same ``root`` it has all its tables.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = HadoopFiles(spark)
        self._pinned: dict | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "store") -> "Store":
        """A new, empty store in the shared work folder of the session."""
        return cls(spark, f"{shared_work_root(spark)}/payrisk/{name}-{uuid.uuid4().hex[:12]}")

    # -- versions ------------------------------------------------------------------------
    def _state(self) -> dict:
        """The newest version: its number, its tables and how far jobs that run in steps have come."""
        if self._pinned is not None:
            return self._pinned
        names = [n for n in self._fs.list_names(f"{self.root}/_versions") if n.endswith(".json")]
        newest = max((int(n[:-5]) for n in names), default=0)
        if not newest:
            return {"version": 0, "tables": {}, "progress": {}}
        return json.loads(self._fs.read_text(f"{self.root}/_versions/{newest}.json"))

    def snapshot(self) -> "Store":
        """This store as it is now: all tables are read from one version, whatever is published later."""
        pinned = Store(self.spark, self.root)
        pinned._pinned = self._state()
        return pinned

    def manifest(self, table: str) -> dict:
        return self._state()["tables"].get(table, {"version": 0, "parts": [], "partitioned_by": None, "meta": {}})

    def version(self, table: str) -> int:
        return self.manifest(table)["version"]

    def has(self, table: str) -> bool:
        return self.version(table) > 0

    def progress(self, job: str) -> int:
        """The last step that ``job`` has published, -1 before the first."""
        return self._state()["progress"].get(job, -1)

    def publish_together(self, changes: dict[str, Change], *, step: tuple[str, int] | None = None,
                         unchanged: dict[str, int] | None = None) -> None:
        """Make all changes visible at once, if the tables in ``unchanged`` still have these versions.

        ``step`` records that a job's numbered step is done.
        """
        expected = (unchanged or {}) | {t: c.expected_version for t, c in changes.items() if c.expected_version is not None}
        self._fs.mkdirs(f"{self.root}/_versions")
        for _ in range(PUBLISH_TRIES):
            state = self._state()
            tables = dict(state["tables"])
            for table, version in expected.items():
                current = tables.get(table, {"version": 0})["version"]
                if version != current:
                    raise RuntimeError(f"{table} changed during the job (version {current})")
            for table, change in changes.items():
                current = tables.get(table, {"version": 0})["version"]
                tables[table] = {"version": current + 1, "parts": change.parts,
                                 "partitioned_by": change.partitioned_by, "meta": change.meta}
            number = state["version"] + 1
            new = {"version": number, "tables": tables,
                   "progress": state["progress"] | (dict([step]) if step else {})}
            try:
                self._fs.write_new(f"{self.root}/_versions/{number}.json", json.dumps(new))
                return
            except VersionTaken:
                continue
        raise RuntimeError(f"{self.root} is published to faster than this job can")

    def publish(self, table: str, parts: list[str], partitioned_by: str | None = None,
                expected_version: int | None = None, meta: dict | None = None) -> int:
        """Make ``parts`` the table's content in one step; returns the table's new version.

        ``meta`` is stored with the version (e.g. the stream batch that made it).
        """
        self.publish_together({table: Change(parts, partitioned_by, expected_version, meta or {})})
        return self.version(table)

    # -- reads ---------------------------------------------------------------------------
    def _read_parts(self, table: str, parts: list[str]) -> DataFrame:
        """Rows of some parts, with the table's declared columns."""
        schema = SCHEMAS.get(table)
        if schema is None:
            return self.spark.read.parquet(*parts)
        # One read takes either parts with folders for each date or parts without.
        kinds = [[p for p in parts if (PARTITIONED in p) == kind] for kind in (True, False)]
        frames = [self.spark.read.schema(schema).parquet(*own).select(*schema.fieldNames()) for own in kinds if own]
        return reduce(DataFrame.unionAll, frames)

    def read(self, table: str) -> DataFrame:
        parts = self.manifest(table)["parts"]
        if parts:
            return self._read_parts(table, parts)
        if table not in SCHEMAS:
            raise KeyError(f"no table {table} in {self.root}")
        return self.spark.createDataFrame([], SCHEMAS[table])

    # -- writes --------------------------------------------------------------------------
    def new_part(self, table: str, partitioned: bool = False) -> str:
        return f"{self.root}/{table}{PARTITIONED if partitioned else '/'}part-{uuid.uuid4().hex}"

    def seed(self, table: str, path: str) -> int:
        """Start ``table`` from an existing Parquet folder or file, without copying it."""
        return self.publish(table, [path])

    def write_part(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` to a fresh part folder (not yet visible) and return its path."""
        path = self.new_part(table, partition_by is not None)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        return path

    def append(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Append ``df`` as one new part; visible only once fully written."""
        m = self.manifest(table)
        part = self.write_part(table, df, partition_by)
        self.publish(table, m["parts"] + [part], partition_by or m.get("partitioned_by"),
                     expected_version=m["version"])
        return part

    def replace(self, table: str, df: DataFrame, partition_by: str | None = None,
                meta: dict | None = None) -> str:
        """Replace the table's content with ``df``; readers see old or new, never a mix."""
        m = self.manifest(table)
        part = self.write_part(table, df, partition_by)
        self.publish(table, [part], partition_by, expected_version=m["version"], meta=meta)
        return part

    def read_part(self, table: str, part: str) -> DataFrame:
        return self._read_parts(table, [part])

    # -- changes to rows ------------------------------------------------------------------
    def parts_without(self, table: str, keys: DataFrame, key: str) -> list[str]:
        """Parts of ``table`` less the rows whose ``key`` is in ``keys``, not yet published.

        Only parts that hold such rows are written again.
        """
        m = self.manifest(table)
        if not m["parts"]:
            return []
        gone = keys.select(key).distinct()
        held = (self.read(table).select(key, F.input_file_name().alias("file")).join(gone, key, "left_semi")
                .select(F.regexp_extract("file", PART_NAME, 0).alias("part")).distinct().collect())
        names = {row["part"] for row in held}
        # A table's first part can be a folder from elsewhere, whose name has another form.
        own = {p: p.rsplit("/", 1)[-1] if p.startswith(f"{self.root}/") else "" for p in m["parts"]}
        touched = [p for p, name in own.items() if name in names]
        if not touched:
            return m["parts"]
        left = self._read_parts(table, touched)
        left = left.join(gone, key, "left_anti").select(*left.columns)
        if m["partitioned_by"] == "txn_date":
            left = left.withColumn("txn_date", F.to_date("txn_time"))
        return [p for p in m["parts"] if p not in touched] + [self.write_part(table, left, m["partitioned_by"])]
