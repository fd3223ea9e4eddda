"""Dated snapshot tables and durable table replacement.

Every daily result is a Parquet table partitioned by ``statis_date``; a run
replaces only its own day, so reruns are safe and earlier days stay intact.
Tables live in one catalog namespace of a :class:`SnapshotStore`, each at an
explicit location under the store's folder, so a new session can attach to
the same files again.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.session import scratch_path

_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_]*")
_PARTITION_VALUE = re.compile(r"[A-Za-z0-9_\-]+")


def check_date(value: str) -> str:
    """Validate a ``yyyy-MM-dd`` run date before it is used as a partition value."""
    if not isinstance(value, str) or not _DATE.fullmatch(value):
        raise ValueError(f"run date must be yyyy-MM-dd, got {value!r}")
    return value


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the entries of a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f"{path}/{s.getPath().getName()}" for s in fs.listStatus(hpath)]


def _check_name(value: str) -> str:
    if not _NAME.fullmatch(value):
        raise ValueError(f"not a plain identifier: {value!r}")
    return value


@dataclass(frozen=True)
class TableSpec:
    """Name, typed and commented columns, and optional partition column of a table."""

    name: str
    columns: tuple[tuple[str, str, str], ...]
    partition_by: str | None = "statis_date"
    sub_partition: str | None = None

    @property
    def column_names(self) -> list[str]:
        return [c for c, _, _ in self.columns]

    @property
    def data_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in (self.partition_by, self.sub_partition)]

    @property
    def partition_columns(self) -> list[str]:
        return [c for c in (self.partition_by, self.sub_partition) if c]

    def ddl_columns(self) -> str:
        parts = []
        for name, dtype, comment in self.columns:
            text = comment.replace("\\", "\\\\").replace("'", "\\'")
            parts.append(f"`{name}` {dtype} COMMENT '{text}'")
        return ", ".join(parts)


_KEY = (
    ("project_name", "STRING", "project (database) holding the table"),
    ("table_name", "STRING", "name of the assessed table"),
)
_DAY = (("statis_date", "STRING", "snapshot day, yyyy-MM-dd"),)

METADATA = TableSpec(
    "table_metadata",
    _KEY
    + (
        ("owner", "STRING", "owning account as the catalog reports it"),
        ("partitioned", "STRING", "'true' when the table has partition columns"),
        ("cols_cnt", "INT", "data columns plus partition columns"),
        ("total_num_files", "BIGINT", "data files in storage"),
        ("total_file_size", "BIGINT", "bytes of the data files"),
        ("last_access_time", "BIGINT", "last read, epoch seconds; 0 never"),
        ("last_update_time", "BIGINT", "newest data file, epoch seconds"),
        ("freq", "INT", "declared refresh rhythm code from the name suffix"),
    )
    + _DAY,
)

PROFILE = TableSpec(
    "table_profile",
    _KEY
    + (
        ("row_cnt", "BIGINT", "rows of the table"),
        ("distinct_cnt", "BIGINT", "distinct whole rows"),
        ("null_cnt", "BIGINT", "NULL cells plus empty strings"),
    )
    + _DAY,
)

QUALITY = TableSpec(
    "table_quality",
    _KEY
    + (
        ("null_score", "DOUBLE", "share of missing cells"),
        ("uniq_score", "DOUBLE", "share of distinct rows"),
        ("stab_score", "DOUBLE", "steadiness of the row count over the window"),
        ("time_score", "DOUBLE", "timeliness against the declared rhythm"),
    )
    + _DAY,
)

VALUE = TableSpec(
    "table_value",
    _KEY
    + (
        ("bvi_score", "DOUBLE", "basic value: factor-weighted criteria"),
        ("ivi_score", "DOUBLE", "intrinsic value: entropy-weighted criteria"),
        ("cvi_score", "DOUBLE", "cost value: same expression as the intrinsic value"),
    )
    + _DAY,
)

SNAPSHOT_TABLES = (METADATA, PROFILE, QUALITY, VALUE)


class SnapshotStore:
    """Catalog namespace ``database`` whose tables are stored under ``location``."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = _check_name(database)
        self.location = location.rstrip("/")
        self._settled: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'"
        )

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{_check_name(name)}`"

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def ensure(self, spec: TableSpec) -> str:
        """Create the table if it is absent, register days already on storage, and finish interrupted writes."""
        table = self.qualified(spec.name)
        if not self.exists(spec.name):
            self._create(spec)
        if spec.partition_by and spec.name not in self._settled:
            self._settled.add(spec.name)
            self._finish_writes(spec)
        return table

    def _create(self, spec: TableSpec) -> None:
        table = self.qualified(spec.name)
        cols = ", ".join(f"`{c}`" for c in spec.partition_columns)
        partition = f" PARTITIONED BY ({cols})" if cols else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({spec.ddl_columns()}) USING parquet"
            f"{partition} LOCATION '{self.path(spec.name)}'"
        )
        if spec.partition_by and path_exists(self.spark, self.path(spec.name)):
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")

    def write_day(self, spec: TableSpec, df: DataFrame, day: str) -> None:
        """Replace the rows of ``day`` and leave every other day as it was.

        The new rows are first computed and stored aside, so a run that fails
        while computing them leaves the old day.
        """
        self.write_partition(spec, df, check_date(day))

    def write_partition(self, spec: TableSpec, df: DataFrame, value: str) -> None:
        """Replace one partition (``partition_by = value``) and leave the others.

        The overwrite deletes the old files before the new ones are in place.
        Until it is through, the new rows lie complete in the store's
        ``_pending`` folder, from where the next store that opens the table
        finishes a write that was stopped. One writer at a time is assumed.
        """
        if not _PARTITION_VALUE.fullmatch(value):
            raise ValueError(f"unsafe partition value: {value!r}")
        self.ensure(spec)
        rows = df.select(*[F.col(c).cast(t) for c, t, _ in spec.columns if c != spec.partition_by])
        pending = f"{self._pending(spec)}/{value}/{uuid.uuid4().hex[:12]}"
        rows.write.parquet(pending)
        # Run through the frame's own session: a micro-batch frame belongs to
        # a clone of the session that started the stream.
        self._put_partition(spec, value, rows.sparkSession.read.schema(rows.schema).parquet(pending))
        self._mark_done(spec, value)
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pending)
        hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)

    def _pending(self, spec: TableSpec) -> str:
        return f"{self.location}/_pending/{spec.name}"

    def _put_partition(self, spec: TableSpec, value: str, rows: DataFrame) -> None:
        rows.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {self.qualified(spec.name)} PARTITION (`{spec.partition_by}` = '{value}') "
            "SELECT * FROM {rows}",
            rows=rows,
        )

    def _mark_done(self, spec: TableSpec, value: str) -> None:
        """Mark every pending copy of a partition as no longer needed, those of failed earlier writes too."""
        for copy in _folders(self.spark, f"{self._pending(spec)}/{value}"):
            hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{copy}/_DONE")
            hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(hpath, True).close()

    def _finish_writes(self, spec: TableSpec) -> None:
        """Put complete pending copies of stopped writes in place."""
        for folder in _folders(self.spark, self._pending(spec)):
            value = folder.rsplit("/", 1)[1]
            for copy in _folders(self.spark, folder):
                if path_exists(self.spark, f"{copy}/_SUCCESS") and not path_exists(self.spark, f"{copy}/_DONE"):
                    self._put_partition(spec, value, self.spark.read.parquet(copy))
                    self._mark_done(spec, value)

    def _stored_aside(self, rows: DataFrame, name: str) -> DataFrame:
        """``rows`` read back from a complete copy.

        An overwrite deletes the old files before it runs the query behind the
        new ones; from a finished copy that query only moves stored rows.
        """
        path = scratch_path(self.spark, f"{name}-new")
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def partition_values(self, spec: TableSpec) -> list[str]:
        """Values of the stored partitions, from the catalog alone."""
        table = self.ensure(spec)
        rows = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        return sorted(r[0].split("=", 1)[1] for r in rows)

    def write_days(self, spec: TableSpec, df: DataFrame, written: list[tuple] | None = None) -> None:
        """Replace every partition present in ``df`` in one job, leaving the others.

        Uses the writer's dynamic partition overwrite on the table's folder
        (only the partitions present are swapped), then registers them with
        the catalog: the ``written`` partition values when the caller knows
        them (one tuple per partition, well-formed day first), otherwise by
        recovering every partition on storage.
        """
        table = self.ensure(spec)
        rows = df.select(*[F.col(c).cast(t) for c, t, _ in spec.columns])
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*spec.partition_columns)
            .parquet(self.path(spec.name))
        )
        if written is None:
            self.spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        elif written:
            specs = []
            for values in written:
                check_date(values[0])
                parts = [f"`{spec.partition_by}` = '{values[0]}'"]
                if spec.sub_partition:
                    parts.append(f"`{spec.sub_partition}` = {int(values[1])}")
                specs.append("PARTITION (" + ", ".join(parts) + ")")
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs))
        self.spark.catalog.refreshTable(f"{self.database}.{spec.name}")

    def read(self, spec: TableSpec) -> DataFrame:
        self.ensure(spec)
        return self.spark.table(f"{self.database}.{spec.name}")

    def read_day(self, spec: TableSpec, day: str) -> DataFrame:
        """One day of a snapshot table; the filter prunes to that partition."""
        return self.read(spec).where(F.col(spec.partition_by) == F.lit(check_date(day)))

    def read_partition_files(self, spec: TableSpec, day: str) -> DataFrame:
        """One stored day read straight from its folder, without the table.

        A job that writes one day of a table while reading another day of the
        same table reads the other day this way, since Spark refuses to
        overwrite a table that the same query reads.
        """
        cols = [(c, t) for c, t, _ in spec.columns if c != spec.partition_by]
        schema = ", ".join(f"`{c}` {t}" for c, t in cols)
        if not _PARTITION_VALUE.fullmatch(day):
            raise ValueError(f"unsafe partition value: {day!r}")
        folder = f"{self.path(spec.name)}/{spec.partition_by}={day}"
        return self.spark.read.schema(schema).parquet(folder)

    def overwrite(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replace a whole table with ``df``, which must not read the table itself.

        The new rows are first computed and stored aside, so a run that fails
        while computing them leaves the old contents. For a frame that reads
        the table itself, :meth:`replace` exists.
        """
        table = self.ensure(spec)
        rows = df.select(*[F.col(c).cast(t) for c, t, _ in spec.columns])
        rows = self._stored_aside(rows, spec.name)
        rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} SELECT * FROM {{rows}}", rows=rows)
        return self.spark.table(f"{self.database}.{spec.name}")

    def replace(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Replace a whole table with ``df``, which may itself read the table.

        The new contents are first written in full to a new folder beside the
        table; only then is the table pointed at that folder, a single catalog
        change. A stop at any moment leaves either the old or the new
        contents, never a mix, and the old folder is left as it was. Meant
        for unpartitioned tables; dated tables replace one day at a time.
        """
        if spec.partition_by:
            raise ValueError(f"{spec.name} is partitioned; replace its days with write_day")
        self.ensure(spec)
        target = f"{self.path(spec.name)}__v-{uuid.uuid4().hex[:12]}"
        df.select(*[F.col(c).cast(t) for c, t, _ in spec.columns]).write.parquet(target)
        self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{target}'")
        self.spark.catalog.refreshTable(f"{self.database}.{spec.name}")
        return self.spark.table(f"{self.database}.{spec.name}")


def new_store(spark: SparkSession, root: str, prefix: str = "assetlens") -> SnapshotStore:
    """A store in a fresh namespace and folder under ``root``."""
    tag = uuid.uuid4().hex[:12]
    return SnapshotStore(spark, f"{prefix}_{tag}", f"{root.rstrip('/')}/{prefix}_{tag}")
