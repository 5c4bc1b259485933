"""Table sinks: versioned tables, whole-table replacement and keyed upserts.

Plain Parquet has no MERGE or atomic replace, so every stored table is a
folder of versions ``<root>/v=<n>_<token>``. A write always goes to a new,
uniquely named version folder and never touches existing files; readers take
the newest version whose ``_SUCCESS`` marker exists, so a failed write is
never read. Replacing a table is writing a new complete version. A keyed table
is cut into buckets by a hash of the key: an upsert reads the buckets that its
rows fall into, reduces old and new rows to one per key with an aggregate
(``max_by``/``min_by``, combined partially on the map side) and writes only
these buckets; of every bucket the newest version counts. Pruning old versions
is left to retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contentlens.session import stored


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def upsert_by_key(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                  order: Sequence[str] = (), on_conflict: str = "update",
                  preserve: Sequence[str] = ()) -> DataFrame:
    """One row per key from ``current`` and ``incoming``.

    ``update``: incoming rows win (the greatest ``order`` among them); columns in
    ``preserve`` keep the existing row's value when the key already existed.
    ``ignore``: the existing row wins; new keys are added.
    """
    if on_conflict not in ("update", "ignore"):
        raise ValueError("on_conflict must be 'update' or 'ignore'")
    keys = list(keys)
    cols = [c for c in incoming.columns if c not in keys]
    tagged_new = incoming.withColumn("_src", F.lit(1))
    if current is None:
        combined = tagged_new
    else:
        combined = current.select(*incoming.columns).withColumn("_src", F.lit(0)).unionByName(tagged_new)
    rank = F.struct(F.col("_src") if on_conflict == "update" else -F.col("_src"), *[F.col(c) for c in order])
    aggs = [F.max_by(F.struct(*cols), rank).alias("_row")]
    if preserve and on_conflict == "update":
        aggs.append(F.min_by(F.struct(*preserve), F.col("_src")).alias("_kept"))
    reduced = combined.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for c in cols:
        out.append(F.col(f"_kept.{c}").alias(c) if c in preserve and on_conflict == "update"
                   else F.col(f"_row.{c}").alias(c))
    return reduced.select(*out)


class VersionedTable:
    """A Parquet table stored as versions ``<root>/v=<n>_<token>``; only ever added to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _listing(self) -> list[tuple[int, int, str, bool]]:
        """(version, modification time, folder, complete) of every version folder."""
        fs, root = _hadoop_path(self.spark, self.root)
        if not fs.exists(root):
            return []
        jvm = self.spark.sparkContext._jvm
        found = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            number = name[2:].split("_", 1)[0]
            if not (name.startswith("v=") and number.isdigit()):
                continue
            complete = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            found.append((int(number), int(status.getModificationTime()), name, complete))
        return sorted(found)

    def versions(self) -> list[int]:
        """Numbers of the complete versions, ascending."""
        return sorted({v for v, _, _, ok in self._listing() if ok})

    def current_path(self, before: int | None = None) -> str | None:
        """Folder of the newest complete version (older than ``before`` if given)."""
        done = [(v, t, name) for v, t, name, ok in self._listing() if ok and (before is None or v < before)]
        return f"{self.root}/{max(done)[2]}" if done else None

    def read(self, schema: StructType | None = None, before: int | None = None,
             fmt: str = "parquet") -> DataFrame | None:
        """The newest complete version (older than ``before`` if given), or None."""
        path = self.current_path(before)
        if path is None:
            return None
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.format(fmt).load(path)

    def read_every(self) -> DataFrame | None:
        """All versions together, each as it was last written, or None; for tables whose versions add to each other."""
        latest = {version: name for version, _, name, ok in self._listing() if ok}
        return self.spark.read.parquet(*(f"{self.root}/{name}" for name in latest.values())) if latest else None

    def write(self, df: DataFrame, version: int | None = None, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version folder (default number: one above any existing) and return its path."""
        if version is None:
            listing = self._listing()
            version = max(v for v, _, _, _ in listing) + 1 if listing else 0
        path = f"{self.root}/v={version}_{uuid.uuid4().hex}"
        df.write.mode("errorifexists").format(fmt).partitionBy(*partition_by).save(path)
        return path


class KeyedTable:
    """One row per key, in ``buckets`` by a hash of the keys; the number of buckets is fixed for a table's life."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], buckets: int = 32):
        self.keys, self.buckets = list(keys), buckets
        self._versions = VersionedTable(spark, root)

    def bucket_paths(self) -> dict[int, str]:
        """The folder with the current rows of each bucket that has any."""
        spark, root = self._versions.spark, self._versions.root
        current = {}
        for _, _, name, complete in self._versions._listing():
            if complete:
                fs, folder = _hadoop_path(spark, f"{root}/{name}")
                found = (status.getPath().getName() for status in fs.listStatus(folder))
                current |= {int(f.removeprefix("bucket=")): f"{root}/{name}/{f}" for f in found if f.startswith("bucket=")}
        return current

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame | None:
        """The current rows, of all or of some buckets; None if there are none."""
        paths = [path for bucket, path in self.bucket_paths().items() if buckets is None or bucket in buckets]
        return self._versions.spark.read.parquet(*paths) if paths else None

    def upsert(self, incoming: DataFrame, **options) -> None:
        """Merge ``incoming`` by :func:`upsert_by_key`, which takes the ``options``; other buckets are neither read nor written."""
        placed = stored(incoming.withColumn("bucket", F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")), "incoming")
        touched = [r.bucket for r in placed.select("bucket").distinct().collect()]  # at most as many as there are buckets
        if touched:
            merged = upsert_by_key(self.read(touched), placed.drop("bucket"), self.keys, **options)
            bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
            self._versions.write(merged.withColumn("bucket", bucket).repartition("bucket"), partition_by=["bucket"])


def replace_table(df: DataFrame, root: str) -> str:
    """Make ``df`` the whole content of the table at ``root`` (a new version); returns its folder."""
    return VersionedTable(df.sparkSession, root).write(df)


def read_table_version(spark: SparkSession, root: str) -> DataFrame | None:
    """Current content of a table written with :func:`replace_table`."""
    return VersionedTable(spark, root).read()
