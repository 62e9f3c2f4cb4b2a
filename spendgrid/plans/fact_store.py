"""The current transaction fact, stored as Parquet partitioned by month and key bucket.

Without a transactional table format, a keyed upsert rewrites only the partitions that hold
the keys of a batch. The fact is partitioned by transaction month and by a hash bucket of the
key ``(gid, transaction_id, transaction_date)``. The date is part of the key, so a key never
moves between partitions, and each partition can be recomputed on its own:

1. the incoming rows are written once, with their month and bucket; these name the touched
   (month, bucket) pairs, bounded by months x buckets;
2. the stored rows of those partitions are read with partition pruning, united with the new
   rows and reduced to the latest version per key;
3. the result is written to a staging folder, then copied over the touched partitions with
   dynamic partition overwrite, so no job reads the path it is writing.

Only step 2 shuffles, and only once: it deals rows out by partition and a slice of the keys, which
serves both the reduction and the files. The copy keeps the files of the staging folder together.

A daily batch touches all buckets of the current months but only a few buckets of the old
months its late rows fall into, so late data costs a fraction of a month, not a month.
Every step is deterministic, so re-running a batch after a failure gives the same fact.
A staging folder that Spark committed (it holds the ``_SUCCESS`` marker) has the complete new
content of its partitions; if the process dies while copying it over the fact, the store
re-applies it before its next upsert and marks it ``_APPLIED``.

A new store sizes its buckets from the input: total input bytes per month divided by a target
partition size (1 GiB), so a small fact gets one bucket per month and a 100 TB fact about a
thousand; larger partitions keep the number of folders a reader must list in check. A month that
outgrows its buckets gets twice as many, or more, when a batch next touches it: that batch rewrites
the whole month, later ones only the smaller partitions again. The counts are kept in ``_layout``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import uuid
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendgrid.functions.columns import member_key, month_start
from spendgrid.operators.erasure import without_members
from spendgrid.operators.upsert import latest_per_key
from spendgrid.session import COMPRESSION
from spendgrid.sources.schemas import FACT, FACT_COLUMNS, FACT_KEY

MONTH = "transaction_month"
BUCKET = "key_bucket"
# Target size of one (month, bucket) partition of input data.
TARGET_PARTITION_BYTES = 1024 * 1024 * 1024
# Tasks that share the rows of one partition when it is written.
SLICES = 8
FACT_WITH_MONTH = T.StructType(FACT.fields + [T.StructField(MONTH, T.DateType(), True)])
STORED = T.StructType(FACT_WITH_MONTH.fields + [T.StructField(BUCKET, T.IntegerType(), True)])
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Buckets per month folder; the row without a month holds for all months that have none.
LAYOUT = "month string, buckets int"


def _with_month(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS).withColumn(MONTH, month_start("transaction_date"))


def _month_folder(month: dt.date | None) -> str:
    return NULL_PARTITION if month is None else month.isoformat()


def _with_partitions(df: DataFrame, buckets: int, grown: dict[str, int] | None = None) -> DataFrame:
    """``df`` with its month and bucket. ``grown`` has the months with another count than ``buckets``."""
    count = F.lit(buckets)
    if grown:
        counts = F.create_map(*[F.lit(x) for item in grown.items() for x in item])
        folder = F.coalesce(F.col(MONTH).cast("string"), F.lit(NULL_PARTITION))
        count = F.coalesce(F.try_element_at(counts, folder), count)
    return _with_month(df).withColumn(BUCKET, F.pmod(F.xxhash64(*FACT_KEY), count).cast("int"))


def _latest_by_partition(rows: DataFrame, buckets: int, grown: dict[str, int] | None = None) -> DataFrame:
    """The latest row per key with its month and bucket, each partition dealt out to up to ``SLICES`` tasks.

    All versions of a key meet in one task, which sorts them on disk if they are many.
    """
    placed = _with_partitions(rows, buckets, grown).withColumn("_slice", F.pmod(F.hash(*FACT_KEY), F.lit(SLICES)))
    dealt = placed.repartition(MONTH, BUCKET, "_slice")
    return latest_per_key(dealt, [MONTH, BUCKET, "_slice", *FACT_KEY]).drop("_slice")


def _month_filter(months: list[dt.date | None]) -> Column:
    known = [m for m in months if m is not None]
    cond = F.col(MONTH).isin(*known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col(MONTH).isNull()
    return cond


def _partition_filter(parts: set[tuple[dt.date | None, int]]) -> Column:
    """Predicate on the partition columns selecting exactly ``parts``."""
    by_month: dict[dt.date | None, list[int]] = defaultdict(list)
    for month, bucket in parts:
        by_month[month].append(bucket)
    cond = F.lit(False)
    for month, buckets in by_month.items():
        on_month = F.col(MONTH).isNull() if month is None else F.col(MONTH) == F.lit(month)
        cond = cond | (on_month & F.col(BUCKET).isin(*sorted(buckets)))
    return cond


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def _input_bytes(spark: SparkSession, df: DataFrame) -> int:
    """Total size of the files a DataFrame reads, from one listing per folder."""
    names: dict[str, set[str]] = defaultdict(set)
    for f in df.inputFiles():
        folder, name = f.rsplit("/", 1)
        names[folder].add(name)
    total = 0
    for folder, wanted in names.items():
        hpath, fs = _hadoop_path(spark, folder)
        total += sum(int(s.getLen()) for s in fs.listStatus(hpath) if s.getPath().getName() in wanted)
    return total


def _folder_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files below a folder; 0 if there is none."""
    hpath, fs = _hadoop_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def choose_buckets(spark: SparkSession, fact: DataFrame,
                   target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Buckets per month so that one partition holds about ``target_bytes`` of input."""
    total = _input_bytes(spark, fact)
    if total <= target_bytes:
        return 1
    months = fact.select(month_start("transaction_date")).distinct().count()
    return max(1, math.ceil(total / max(months, 1) / target_bytes))


def _touched_partitions(files: list[str]) -> set[tuple[dt.date | None, int]]:
    """(month, bucket) pairs of the partition folders holding the given files (no Spark job)."""
    out: set[tuple[dt.date | None, int]] = set()
    for f in files:
        month, bucket = "", None
        for part in f.split("/"):
            if part.startswith(f"{MONTH}="):
                month = part.split("=", 1)[1]
            elif part.startswith(f"{BUCKET}="):
                bucket = int(part.split("=", 1)[1])
        if bucket is not None:
            out.add((None if month == NULL_PARTITION else dt.date.fromisoformat(month), bucket))
    return out


class FactStore:
    """Current-state fact at ``path``, partitioned by month and key bucket."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None,
                 partition_bytes: int = TARGET_PARTITION_BYTES):
        self.spark = spark
        self.path = path.rstrip("/")
        self._buckets = buckets
        self.partition_bytes = partition_bytes

    @property
    def layout_path(self) -> str:
        return f"{self.path}/_layout"

    @property
    def buckets(self) -> int:
        """Buckets of a month that has not grown: as given, else as recorded by the store, else one."""
        if self._buckets is None:
            self._buckets = self._layout().get(None, 1)
        return self._buckets

    def _layout(self) -> dict[str | None, int]:
        """Recorded bucket counts by month folder. Counts only grow, so the greatest is in force."""
        counts: dict[str | None, int] = {}
        if _exists(self.spark, self.layout_path):
            for r in self.spark.read.schema(LAYOUT).parquet(self.layout_path).collect():
                counts[r["month"]] = max(r["buckets"], counts.get(r["month"], 0))
        return counts

    def grown_months(self) -> dict[str, int]:
        """Bucket counts of the months that outgrew ``buckets``, by month folder."""
        return {month: n for month, n in self._layout().items() if month is not None}

    def _record_layout(self) -> None:
        (self.spark.createDataFrame([(None, self.buckets)], LAYOUT)
         .coalesce(1).write.mode("overwrite").parquet(self.layout_path))

    @property
    def table_path(self) -> str:
        return f"{self.path}/fact"

    def exists(self) -> bool:
        """Whether the store holds a fact; one whose load was interrupted holds none."""
        hpath, fs = _hadoop_path(self.spark, f"{self.path}/_LOADED")
        return bool(fs.exists(hpath)) and fs.getFileStatus(hpath).getLen() > 0

    @property
    def _excluded_path(self) -> str:
        return f"{self.path}/_excluded_members"

    def exclude_members(self, gids: list[str]) -> None:
        """Keep these members, in any spelling, out of whatever is loaded into the store from now on."""
        (self.spark.createDataFrame([(g,) for g in gids], "gid string").select(member_key("gid").alias("member"))
         .coalesce(1).write.mode("append").parquet(self._excluded_path))

    def _admitted(self, rows: DataFrame) -> DataFrame:
        if not _exists(self.spark, self._excluded_path):
            return rows
        return without_members(rows, "gid", self.spark.read.schema("member string").parquet(self._excluded_path))

    def _record_load(self, complete: bool) -> None:
        hpath, fs = _hadoop_path(self.spark, f"{self.path}/_LOADED")
        marker = fs.create(hpath, True)
        if complete:
            marker.write(1)
        marker.close()

    def _write(self, df: DataFrame, path: str, dynamic: bool, dealt: bool = False) -> None:
        """Write the partitions, each from one task or, where it is large, from several.

        ``dealt`` tells that the rows of a partition are in few tasks already.
        """
        ((df if dealt else df.hint("rebalance", MONTH, BUCKET)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
         .partitionBy(MONTH, BUCKET).parquet(path, compression=COMPRESSION))

    def _staging_dirs(self, applied: bool) -> list[str]:
        """Committed staging folders, oldest first; with ``applied`` false only unapplied ones."""
        hpath, fs = _hadoop_path(self.spark, f"{self.path}/_staging")
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            path = status.getPath().toString()
            if not status.isDirectory() or not _exists(self.spark, f"{path}/_SUCCESS"):
                continue
            if applied or not _exists(self.spark, f"{path}/_APPLIED"):
                found.append((status.getModificationTime(), path))
        return [p for _, p in sorted(found)]

    def _mark_applied(self, staging: str) -> None:
        hpath, fs = _hadoop_path(self.spark, f"{staging}/_APPLIED")
        fs.create(hpath, True).close()

    def _growth_path(self, staging: str) -> str:
        """Bucket counts that come into force with a staging folder, written before it."""
        return f"{self.path}/_growth/{staging.rsplit('/', 1)[-1]}"

    def _apply(self, staging: str) -> None:
        self._write(self.spark.read.schema(STORED).parquet(staging), self.table_path, dynamic=True, dealt=True)
        if _exists(self.spark, self._growth_path(staging)):
            (self.spark.read.schema(LAYOUT).parquet(self._growth_path(staging))
             .write.mode("append").parquet(self.layout_path))
        if not self.exists():
            self._record_load(complete=True)

    def recover(self) -> int:
        """Finish copies interrupted by a crash; returns how many staging folders were applied."""
        pending = self._staging_dirs(applied=False)
        for staging in pending:
            self._apply(staging)
            self._mark_applied(staging)
        return len(pending)

    def initialize(self, fact: DataFrame, reduce: bool = True) -> None:
        """Replace the whole store with ``fact``, reduced to the latest row per key unless
        ``reduce`` is false (for input already keyed)."""
        for leftover in self._staging_dirs(applied=False):
            self._mark_applied(leftover)
        rows = self._admitted(fact.select(*FACT_COLUMNS))
        if self._buckets is None:
            self._buckets = choose_buckets(self.spark, rows, self.partition_bytes)
        self._record_layout()
        self._record_load(complete=False)
        keyed = _latest_by_partition(rows, self.buckets) if reduce else _with_partitions(rows, self.buckets)
        self._write(keyed, self.table_path, dynamic=False, dealt=reduce)
        self._record_load(complete=True)

    def _stored(self) -> DataFrame | None:
        return self.spark.read.schema(STORED).parquet(self.table_path) if self.exists() else None

    def month_fingerprints(self) -> dict[dt.date | None, str]:
        """Month -> digest of the names of its data files, from the file listing only.

        Every write gives its files new names, so a month's digest changes exactly when one
        of its partitions was rewritten; no data is read.
        """
        stored = self._stored()
        names: dict[dt.date | None, list[str]] = defaultdict(list)
        for f in ([] if stored is None else stored.inputFiles()):
            parts = _touched_partitions([f])
            if parts:
                names[next(iter(parts))[0]].append(f.rsplit("/", 1)[-1])
        return {m: hashlib.sha256("\n".join(sorted(v)).encode()).hexdigest() for m, v in names.items()}

    def read(self) -> DataFrame:
        """The stored fact with its eleven columns (empty if nothing was written yet).

        Reading never writes: an interrupted copy is finished by the next upsert or ``recover``.
        """
        return self.read_with_month().select(*FACT_COLUMNS)

    def read_with_month(self) -> DataFrame:
        """As ``read``, with the stored month too; filters on it skip the folders of others."""
        stored = self._stored()
        return (self.spark.createDataFrame([], FACT_WITH_MONTH) if stored is None
                else stored.select(*FACT_COLUMNS, MONTH))

    def rewrite(self, changed: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Apply ``change`` to all rows of the partitions that hold a row of ``changed``.

        ``change`` must keep the keys, so that every row stays in its partition.
        """
        self.recover()
        grown = self.grown_months()
        parts = {(r[MONTH], r[BUCKET])
                 for r in _with_partitions(changed, self.buckets, grown).select(MONTH, BUCKET).distinct().collect()}
        if parts:
            rows = change(self._stored().where(_partition_filter(parts)).select(*FACT_COLUMNS))
            staging = f"{self.path}/_staging/{uuid.uuid4().hex}"
            self._write(_with_partitions(rows, self.buckets, grown), staging, dynamic=False)
            self._apply(staging)
            _remove_own_dir(self.spark, staging)

    def _outgrown(self, months: dict[dt.date | None, float], grown: dict[str, int]) -> dict[str, int]:
        """New bucket counts for those ``months`` whose partitions exceed twice their target size.

        ``months`` has the bytes of incoming rows by month.

        A new count is a multiple of the old one, so a stored partition splits into several and keeps a
        part of its rows. One that would keep none could not be replaced: its month waits.
        """
        counts: dict[str, int] = {}
        for month, incoming_bytes in months.items():
            folder = _month_folder(month)
            size = incoming_bytes + _folder_bytes(self.spark, f"{self.table_path}/{MONTH}={folder}")
            now = grown.get(folder, self.buckets)
            if size > 2 * now * self.partition_bytes:
                counts[folder] = now * 2 ** math.ceil(math.log2(size / (now * self.partition_bytes)))
        stored = self._stored()
        if counts and stored is not None:
            rows = stored.where(_month_filter([m for m in months if _month_folder(m) in counts]))
            kept = _with_partitions(rows, self.buckets, counts).select(MONTH, BUCKET)
            left = rows.select(MONTH, BUCKET).distinct().exceptAll(kept.distinct())
            for r in left.select(MONTH).distinct().collect():
                del counts[_month_folder(r[MONTH])]
        return counts

    def upsert(self, rows: DataFrame) -> list[dt.date | None]:
        """Merge ``rows`` (already gated) into the fact; returns the months touched.

        The incoming rows are written once to a folder of their own, so the feeds are read and
        transformed in a single pass, and the merge reads them back.
        """
        run = uuid.uuid4().hex
        self.recover()
        if not _exists(self.spark, self.layout_path):
            self._record_layout()
        grown = self.grown_months()
        incoming_path = f"{self.path}/_incoming/{run}"
        _with_partitions(self._admitted(rows), self.buckets, grown).write.parquet(incoming_path, compression=COMPRESSION)
        incoming = self.spark.read.schema(STORED).parquet(incoming_path)
        counts = incoming.groupBy(MONTH, BUCKET).agg(F.count("*").alias("n")).collect()
        parts = {(r[MONTH], r[BUCKET]) for r in counts}
        row_bytes = _folder_bytes(self.spark, incoming_path) / max(1, sum(r["n"] for r in counts))
        months: dict[dt.date | None, float] = defaultdict(float)
        for r in counts:
            months[r[MONTH]] += r["n"] * row_bytes
        if parts:
            outgrown = self._outgrown(months, grown)
            parts |= {(m, b) for m in months if _month_folder(m) in outgrown
                      for b in range(grown.get(_month_folder(m), self.buckets))}
            stored = self._stored()
            candidates = incoming if stored is None else \
                stored.where(_partition_filter(parts)).unionByName(incoming)
            merged = _latest_by_partition(candidates, self.buckets, grown | outgrown)
            staging = f"{self.path}/_staging/{run}"
            if outgrown:
                (self.spark.createDataFrame(list(outgrown.items()), LAYOUT)
                 .coalesce(1).write.parquet(self._growth_path(staging)))
            self._write(merged, staging, dynamic=False, dealt=True)
            self._apply(staging)
            _remove_own_dir(self.spark, staging)
        _remove_own_dir(self.spark, incoming_path)
        return sorted(months, key=lambda m: (m is None, m or dt.date.min))
