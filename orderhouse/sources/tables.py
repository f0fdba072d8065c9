"""A versioned Parquet table store: whole-version reads, atomic publishes.

Parquet has no ``MERGE`` and overwriting a path that a plan reads
destroys it, so every write goes to a new version folder under the
table's folder, ``v<NNNNNN>-full`` (the whole table) or ``v<NNNNNN>-delta``
(only keys that were inserted, changed or removed). Spark's committer writes
``_SUCCESS`` when the job commits; a version without it is ignored, so a
reader sees either the previous or the new complete version, never a
half-written one, and a failed step leaves the table as it was.

A ``Transaction`` does the same for several tables. Its versions carry its
name and count only once one marker file, written last, says so.

A table's rows are its newest full version plus the later deltas,
merged by key (the newest row of each key wins, and a row marked as
deleted removes its key). ``compact`` folds the deltas back into one full
version; it is a command of its own that no load runs, so a load writes
only what it changes.

File-system calls go through Hadoop's ``FileSystem`` so the store works
on any shared file system the cluster can reach (HDFS, object stores,
a local folder in tests). Only folder names and marker files are read
on the driver.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderhouse.schemas import TableSpec

VERSION = re.compile(r"^v(\d{6,})-(full|delta)(?:-([0-9a-f]+))?$")
#: Marks the removed keys of a delta.
DELETED = "_deleted"
#: False in rows of a delta whose key the table did not hold before.
REPLACES = "_replaces"
COMMITS = "_commits"
#: Up to so many bytes of changes, their keys are sent to a table's older rows, which then stay where they lie.
FEW_BYTES = 10_000_000


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a new folder, compressed by entropy too: ids are random digits, which Spark's default leaves at full length."""
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    path: str


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------ file system

    def _exists(self, path: str) -> bool:
        return self._fs.exists(self._Path(path))

    def _children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def write_text(self, path: str, text: str) -> None:
        """Write a small marker file in one go (create, write, close)."""
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str | None:
        p = self._Path(path)
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_names(self, folder: str) -> list[str]:
        return sorted(self._children(f"{self.root}/{folder}"))

    # ------------------------------------------------------------ versions

    def table_path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str, within: str | None = None) -> list[Version]:
        """Complete versions of a table, oldest first, with those of the transaction ``within``."""
        committed = {within, *self._children(f"{self.root}/{COMMITS}")}
        out = []
        for child in self._children(self.table_path(name)):
            m = VERSION.match(child)
            path = f"{self.table_path(name)}/{child}"
            if m and (m.group(3) is None or m.group(3) in committed) and self._exists(f"{path}/_SUCCESS"):
                out.append(Version(int(m.group(1)), m.group(2), path))
        return sorted(out, key=lambda v: v.number)

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def _next_path(self, name: str, kind: str) -> str:
        numbers = []
        for child in self._children(self.table_path(name)):
            m = VERSION.match(child)
            if m:
                numbers.append(int(m.group(1)))
        return f"{self.table_path(name)}/v{max(numbers, default=0) + 1:06d}-{kind}"

    def _scan(self, spec: TableSpec, versions: list[Version]) -> DataFrame:
        """All rows of some versions, with their version's number and whether they remove their key."""
        number = F.regexp_extract(F.col("_metadata.file_path"), r"/v(\d+)-[^/]*/[^/]*$", 1).cast("long")
        schema = T.StructType([*spec.schema.fields, *[T.StructField(c, T.BooleanType()) for c in (DELETED, REPLACES)]])
        return self.spark.read.schema(schema).parquet(*[v.path for v in versions]).withColumn("_version", number)

    def _newest(self, spec: TableSpec, rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
        """The newest row of each key, removed keys included, with the key and all or the given columns.

        Rows are exchanged by key before they are sorted, as in ``latest_by_key``.
        """
        values = [c for c in columns or spec.columns if c not in spec.key] + [DELETED]
        return rows.repartition(*spec.key).groupBy(*spec.key).agg(*[F.max_by(c, "_version").alias(c) for c in values])

    def read(self, spec: TableSpec, upto: int | None = None, within: str | None = None) -> DataFrame:
        """Current rows, or those as of version ``upto``: newest full version plus later deltas, newest row per key."""
        live = self._live(spec, upto, within)
        base = self.spark.read.schema(spec.schema).parquet(live[0].path)
        if len(live) == 1 and live[0].kind == "full":
            return base
        if live[0].kind == "delta" or sum(self._bytes(v) for v in live[1:]) > FEW_BYTES:
            return self._newest(spec, self._scan(spec, live)).where(f"{DELETED} IS NOT TRUE").select(*spec.columns)
        # One scan of all deltas; only their keys meet the stored rows, which stay where they are.
        changed = self._newest(spec, self._scan(spec, live[1:]))
        return without(base, changed, spec.key).select(*spec.columns).unionByName(changed.where(f"{DELETED} IS NOT TRUE").select(*spec.columns))

    def _bytes(self, version: Version) -> int:
        return self._fs.getContentSummary(self._Path(version.path)).getLength()

    def matching(
        self, spec: TableSpec, keys: DataFrame, few: bool = False, within: str | None = None, upto: int | None = None,
        columns: list[str] | None = None, on: list[str] | None = None,
    ) -> DataFrame:
        """Current rows, or those as of version ``upto``, with one of the given keys; all or the given columns.

        The versions are scanned where they lie and cut to the keys first, so
        only rows with these keys are exchanged. ``few`` is as in ``cut_to``;
        ``on`` names the columns of the key that are given, if not all.
        """
        live = self._live(spec, upto, within)
        found = cut_to(self._scan(spec, live), keys, on or spec.key, few)
        if len(live) > 1:
            found = self._newest(spec, found, columns)
        return found.where(f"{DELETED} IS NOT TRUE").select(*(columns or spec.columns))

    def versions_matching(self, spec: TableSpec, keys: DataFrame, few: bool = False, within: str | None = None) -> DataFrame:
        """Every stored version of the rows with one of the given keys, with ``_version`` and whether it removed the key."""
        return cut_to(self._scan(spec, self._live(spec, None, within)), keys, spec.key, few)

    def ever(self, spec: TableSpec) -> DataFrame:
        """Current rows and those that later versions replaced or removed."""
        return self._scan(spec, self._live(spec)).drop("_version", DELETED, REPLACES)

    def newest_version(self, spec: TableSpec) -> int:
        return self._live(spec)[-1].number

    def read_in_place(self, spec: TableSpec, few: int) -> DataFrame:
        """Current rows, of which only those with a key that was ever replaced or removed are exchanged.

        More than ``few`` such keys are merged as ``read`` does.
        """
        live = self._live(spec)
        if len(live) == 1 or live[0].kind == "delta":
            return self.read(spec)
        again = self._scan(spec, live[1:]).where(f"{REPLACES} IS NOT FALSE").select(*spec.key)
        if again.count() > few:
            return self.read(spec)
        rows = self._scan(spec, live)
        merged = self._newest(spec, cut_to(rows, again, spec.key, True)).where(f"{DELETED} IS NOT TRUE")
        return cut_to(rows, again, spec.key, True, "left_anti").select(*spec.columns).unionByName(merged.select(*spec.columns))

    def changed_since(self, spec: TableSpec, number: int, few: bool = False) -> DataFrame | None:
        """Rows that differ from those as of version ``number``; None if the table was rewritten or lost rows since."""
        later = [v for v in self._live(spec) if v.number > number]
        if not later:
            return self.spark.createDataFrame([], spec.schema)
        if any(v.kind == "full" for v in later):
            return None
        rows = self._scan(spec, later)
        if len(later) == 1:
            return rows.select(*spec.columns)
        rows = self._newest(spec, rows).select(*spec.columns)
        return rows.exceptAll(self.matching(spec, rows, few, upto=number))

    def is_empty(self, spec: TableSpec, within: str | None = None) -> bool:
        """Whether the table is still as it was created."""
        live = self._live(spec, None, within)
        return len(live) == 1 and self.read(spec, within=within).isEmpty()

    def row_count(self, spec: TableSpec) -> int:
        """Number of current rows, as noted when they took effect, else counted."""
        marker = VERSION.match(self._live(spec)[-1].path.rsplit("/", 1)[-1]).group(3)
        noted = json.loads(self.read_text(f"{self.root}/{COMMITS}/{marker}") or "{}") if marker else {}
        return noted[spec.name] if spec.name in noted else self.read(spec).count()

    def _live(self, spec: TableSpec, upto: int | None = None, within: str | None = None) -> list[Version]:
        versions = [v for v in self.versions(spec.name, within) if upto is None or v.number <= upto]
        if not versions:
            raise FileNotFoundError(f"table {spec.name} does not exist under {self.root}")
        fulls = [i for i, v in enumerate(versions) if v.kind == "full"]
        return versions[fulls[-1] if fulls else 0 :]

    def write(self, spec: TableSpec, df: DataFrame, kind: str = "full") -> str:
        """Publish ``df`` as the table's next version; returns its folder."""
        path = self._next_path(spec.name, kind)
        write_parquet(_columns_of(spec, df), path)
        return path

    def transaction(self) -> Transaction:
        return Transaction(self)

    def write_aside(self, name: str, rows: DataFrame) -> str:
        """Store rows that belong to no table, each time in a new folder; returns it."""
        path = self._next_path(name, "full")
        write_parquet(rows, path)
        return path

    def create_if_absent(self, spec: TableSpec) -> bool:
        """Create the table empty when it has no version; leave an existing table untouched."""
        if self.exists(spec.name):
            return False
        self.write(spec, self.spark.createDataFrame([], spec.schema))
        return True

    def compact(self, spec: TableSpec) -> None:
        """Fold deltas into one full version when the table has any."""
        if len(self._live(spec)) > 1:
            self.write(spec, self.read(spec), "full")

    # ------------------------------------------------------------ progress log

    def record(self, folder: str, name: str, payload: dict) -> None:
        self.write_text(f"{self.root}/{folder}/{name}.json", json.dumps(payload, sort_keys=True))

    def records(self, folder: str) -> dict[str, dict]:
        out = {}
        for child in self.list_names(folder):
            if child.endswith(".json"):
                text = self.read_text(f"{self.root}/{folder}/{child}")
                if text:
                    out[child[: -len(".json")]] = json.loads(text)
        return out


def _columns_of(spec: TableSpec, df: DataFrame) -> DataFrame:
    return df.select(*spec.columns, *[c for c in (DELETED, REPLACES) if c in df.columns])


def _on_keys(rows: DataFrame, keys: DataFrame, key: list[str], how: str) -> DataFrame:
    """A semi or anti join in which a NULL key equals a NULL key, as in an upsert."""
    named = keys.select(*[F.col(k).alias(f"_key_{k}") for k in key])
    return rows.join(named, [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in key], how)


def among(rows: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is in ``keys``."""
    return _on_keys(rows, keys, key, "left_semi")


def cut_to(rows: DataFrame, keys: DataFrame, key: list[str], few: bool, how: str = "left_semi") -> DataFrame:
    """Rows whose key is in ``keys`` or, with ``left_anti``, is not.

    ``few`` says that a hash of every key fits in every task's memory, so that
    the rows need not be exchanged. Rows whose key only shares its hash with one
    of the keys then count as having it.
    """
    if not few:
        return _on_keys(rows, keys, key, how)
    return rows.join(F.broadcast(keys.select(F.xxhash64(*key).alias("_key_hash"))), F.xxhash64(*key) == F.col("_key_hash"), how)


def without(rows: DataFrame, keys: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key is not in ``keys``."""
    return _on_keys(rows, keys, key, "left_anti")


class Transaction:
    """Writes to one or more tables that take effect together, or not at all.

    Its own reads see its writes. Used as a context, it commits at the end and
    discards everything when an error stops it.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.name = uuid.uuid4().hex[:12]
        self.paths: list[str] = []
        #: Row counts of changed tables, where known, to be noted with the commit.
        self.row_counts: dict[str, int] = {}

    def read(self, spec: TableSpec) -> DataFrame:
        return self.store.read(spec, within=self.name)

    def is_empty(self, spec: TableSpec) -> bool:
        return self.store.is_empty(spec, within=self.name)

    def matching(self, spec: TableSpec, keys: DataFrame, few: bool = False, on: list[str] | None = None) -> DataFrame:
        return self.store.matching(spec, keys, few, within=self.name, on=on)

    def versions(self, spec: TableSpec) -> DataFrame:
        """Every stored version of the table's rows, with ``_version`` and whether it removed the key."""
        return self.store._scan(spec, self.store._live(spec, None, self.name))

    def versions_matching(self, spec: TableSpec, keys: DataFrame, few: bool = False) -> DataFrame:
        return self.store.versions_matching(spec, keys, few, within=self.name)

    def write(self, spec: TableSpec, df: DataFrame, kind: str = "delta") -> None:
        path = f"{self.store._next_path(spec.name, kind)}-{self.name}"
        self.paths.append(path)
        write_parquet(_columns_of(spec, df), path)

    def commit(self) -> None:
        """Let all writes take effect at once."""
        if self.paths:
            self.store.write_text(f"{self.store.root}/{COMMITS}/{self.name}", json.dumps(self.row_counts))

    def discard(self) -> None:
        """Remove the folders that this transaction wrote."""
        for path in self.paths:
            self.store._fs.delete(self.store._Path(path), True)
        self.paths.clear()

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, error: type | None, *_) -> None:
        if error is None:
            self.commit()
        else:
            self.discard()
