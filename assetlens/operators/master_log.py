"""The person master kept as a log of daily changes.

A day's refresh touches few of the people in a large master. Instead of a whole
new master, each day stores the rows that left and the rows that came. The
master of any applied day is a stored full master plus the changes since; from
time to time the changes are folded into a new full master.

A folder holds everything, so a new session can go on where a run stopped::

    full/as_of=<day>/                       a whole master; 'start' before the first day
    changes/upto=<last>/load_date=<day>/    the rows that a day removed and added
    applied/upto=<last>/                    what was applied, written last

What waiting days change is worked out together, so that the master is looked
at once and not once for each day. The days are then stored one after the other,
or several at once, the last of them being ``last``. They count as applied once
their rows in ``applied`` are complete. Whatever a stopped run left of
unfinished days is never read.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assetlens.operators import identity as I
from assetlens.session import materialize
from assetlens.sources.snapshots import check_date, path_exists

START = "start"
DAY = "load_date"
#: Changes are folded into a new full master once they reach this share of its rows.
FOLD_SHARE = 1.0
#: Waiting days whose changes are worked out together.
DAYS_IN_PASS = 60
_PERSON = ", ".join(f"{c} string" for c in I.MASTER_COLUMNS)
_RECORD = "load_date string, rows long, changed long, seconds double, top_id string, top_keyed_id string"


def net_changes(rows: DataFrame, *by: str) -> DataFrame:
    """Rows with the sum of their ``copies`` (negative: removed), without those that cancel out."""
    return rows.groupBy(*by, *I.MASTER_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies != 0")


def _repeated(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_", F.explode(F.sequence(F.lit(1).cast("long"), F.abs("copies")))).drop("_")


def check_step(value: str) -> str:
    """A day, or a day behind a prefix and ``_`` that puts it in order, such as a batch's number."""
    check_date(value.rsplit("_", 1)[-1])
    return value


def _by_day(values: dict[str, object], kind: str):
    """The value of each row's day from a small literal map; null for other days."""
    pairs = [F.lit(x) if i % 2 == 0 else F.lit(x).cast(kind) for pair in values.items() for i, x in enumerate(pair)]
    return F.try_element_at(F.create_map(*pairs), F.col(DAY)) if pairs else F.lit(None).cast(kind)


def daily_states(staging: DataFrame) -> DataFrame:
    """Per key and day, all values delivered so far as ``now`` and those up to the day before as ``before``.

    Of a day's values the greatest counts; a later one replaces it. ``before``
    is null on a key's first day.
    """
    staged = staging.where(F.col(I.KEY).isNotNull()).groupBy(DAY, I.KEY).agg(*[F.max(a).alias(a) for a in I.ATTRIBUTES])
    days = Window.partitionBy(I.KEY).orderBy(DAY)
    now = F.struct(*[F.last(a, ignorenulls=True).over(days).alias(a) for a in I.ATTRIBUTES])
    return staged.select(DAY, I.KEY, now.alias("now")).withColumn("before", F.lag("now").over(days))


def applied_days(spark: SparkSession, folder: str) -> DataFrame:
    """Each applied day of a log with its staged rows, changed rows, the ids it reached and the seconds it took."""
    schema = f"{_RECORD}, upto string"
    if not path_exists(spark, f"{folder}/applied"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/applied")


def last_applied(spark: SparkSession, folder: str) -> str | None:
    """The newest applied day of the log in ``folder``; none if there is no log yet."""
    return applied_days(spark, folder).agg(F.max(DAY)).first()[0]


class MasterLog:
    """A master in ``folder`` that grows by one day's changes at a time."""

    def __init__(self, spark: SparkSession, folder: str, initial: DataFrame | None = None):
        """Open the log; ``initial`` is the master before the first day, needed for a new folder only."""
        self.spark, self.folder = spark, folder.rstrip("/")
        if not self._complete(f"full/as_of={START}"):
            if initial is None:
                raise ValueError("a new log needs the master that it starts from")
            initial.select(*I.MASTER_COLUMNS).write.mode("overwrite").parquet(self._path(f"full/as_of={START}"))

    def _path(self, part: str) -> str:
        return f"{self.folder}/{part}"

    def _complete(self, part: str) -> bool:
        return path_exists(self.spark, self._path(f"{part}/_SUCCESS"))

    def applied(self) -> DataFrame:
        """Each applied day with its staged rows, changed rows, the ids it reached and the seconds it took."""
        return applied_days(self.spark, self.folder)

    def _days(self) -> dict[str, str]:
        """Applied days, oldest first, with the last day of their pass; two short strings for each."""
        return dict(sorted(self.applied().select(DAY, "upto").collect()))

    def _base(self, days: dict[str, str]) -> str:
        """The newest full master that holds none but the given days."""
        return next((d for d in reversed(days) if self._complete(f"full/as_of={d}")), START)

    def _changes(self, days: dict[str, str]) -> DataFrame:
        """Stored changes of the given days, with signed ``copies``."""
        schema = f"{_PERSON}, copies long, upto string, {DAY} string"
        if not days:
            return self.spark.createDataFrame([], schema).drop("upto")
        stored = self.spark.read.schema(schema).option("basePath", self._path("changes"))
        stored = stored.parquet(*[self._path(f"changes/upto={u}") for u in sorted(set(days.values()))])
        return stored.where(F.col(DAY).between(min(days), max(days))).drop("upto")

    def _later(self, days: dict[str, str], base: str) -> dict[str, str]:
        """The days that the full master ``base`` doesn't hold yet."""
        return {d: u for d, u in days.items() if base == START or d > base}

    def _full(self, base: str) -> DataFrame:
        return self.spark.read.schema(_PERSON).parquet(self._path(f"full/as_of={base}"))

    def _versions(self, days: dict[str, str]) -> DataFrame:
        """Rows of the newest full master and of the changes since, with signed ``copies``."""
        base = self._base(days)
        full = self._full(base).withColumn("copies", F.lit(1).cast("long"))
        later = self._later(days, base)
        return full.unionByName(self._changes(later).drop(DAY)) if later else full

    def master(self, as_of: str | None = None) -> DataFrame:
        """The whole master after the last applied day, or after the last one up to ``as_of``."""
        days = {d: u for d, u in self._days().items() if as_of is None or d <= as_of}
        base = self._base(days)
        if not self._later(days, base):
            return self._full(base)
        return _repeated(net_changes(self._versions(days))).drop("copies")

    def changes(self) -> DataFrame:
        """``load_date``, ``change`` ('removed' or 'added') and the master's columns, a row for each copy."""
        change = F.when(F.col("copies") < 0, "removed").otherwise("added").alias("change")
        return _repeated(self._changes(self._days())).select(DAY, change, *I.MASTER_COLUMNS)

    def fold(self) -> str:
        """Store the master of the last applied day in full; later days then start from it."""
        days = self._days()
        last = max(days, default=START)
        if not self._complete(f"full/as_of={last}"):
            self.master().write.mode("overwrite").parquet(self._path(f"full/as_of={last}"))
        return last

    def apply(self, staging: DataFrame, fold_share: float = FOLD_SHARE, days_at_once: int = 1) -> None:
        """Apply every day of ``staging`` that is not applied yet, oldest first, each as a partial refresh.

        Each day is stored and recorded before the next. With
        ``days_at_once``, so many waiting days are stored together, with the
        same changes for each. The seconds of the first day include working out
        the changes of those that waited with it.

        A day older than one already applied has no place in the order and
        raises an error, as do rows without a day.
        """
        counts = {r[0]: r[1] for r in staging.groupBy(DAY).count().collect()}
        if None in counts:
            raise ValueError("staging holds rows without a load_date, which cannot be applied in order")
        done = self._days()
        todo = sorted(check_step(d) for d in set(counts) - set(done))
        if todo and done and todo[0] < max(done):
            raise ValueError(f"{todo[0]} cannot be applied after {max(done)}")
        if not todo:
            return
        base = self._base(done)
        full = self._full(base)
        size = full.count()
        last = self.applied().orderBy(F.desc(DAY)).first()
        bounds = (int(last["top_id"]), int(last["top_keyed_id"])) if last else I.id_bounds(full)
        pending = sum(r["changed"] for r in self.applied().select(DAY, "changed").collect() if base == START or r[DAY] > base)
        width = max(1, DAYS_IN_PASS // days_at_once) * days_at_once
        for start in range(0, len(todo), width):
            begun = time.monotonic()
            waiting = todo[start : start + width]
            changes, reached = self._worked_out(waiting, staging.where(F.col(DAY).between(waiting[0], waiting[-1])), done, bounds)
            aside = None
            if len(waiting) > days_at_once:
                aside = self._path(f"waiting/{uuid.uuid4().hex[:12]}")
                changes.write.partitionBy(DAY).parquet(aside)
                changes = self.spark.read.schema(f"{_PERSON}, copies long, {DAY} string").parquet(aside)
            for first in range(0, len(waiting), days_at_once):
                days = waiting[first : first + days_at_once]
                part = changes.where(F.col(DAY).between(days[0], days[-1])) if aside else changes
                part.write.mode("overwrite").partitionBy(DAY).parquet(self._path(f"changes/upto={days[-1]}"))
                now = dict.fromkeys(days, days[-1])
                changed = {r[0]: r[1] for r in self._changes(now).groupBy(DAY).count().collect()}
                took, begun = time.monotonic() - begun, time.monotonic()
                records = [(d, counts[d], changed.get(d, 0), took, *map(str, reached[d])) for d in days]
                self.spark.createDataFrame(records, _RECORD).coalesce(1).write.mode("overwrite").parquet(
                    self._path(f"applied/upto={days[-1]}")
                )
                done, pending = done | now, pending + sum(changed.values())
            bounds = reached[waiting[-1]]
            if aside:
                hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(aside)
                hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
            if pending > fold_share * max(size, 1):
                self.fold()
                size, pending = size + pending, 0

    def _worked_out(
        self, days: list[str], staging: DataFrame, done: dict[str, str], bounds: tuple[int, int]
    ) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
        """The changes of waiting days with signed ``copies``, and the largest ids after each.

        Only master rows of delivered keys, and those without a key, are
        looked at; the rest of the master is neither sorted nor written.
        """
        states, versions = daily_states(staging), self._versions(done)
        known = net_changes(versions.join(states.select(I.KEY), I.KEY, "left_semi"))
        people = materialize(states.join(known, I.KEY, "left"))

        new = people.where("copies is null")
        nameless = staging.where(F.col(I.KEY).isNull()).select(DAY, I.KEY, *I.ATTRIBUTES)
        fresh = new.where("before is null").select(DAY, I.KEY, *[F.col(f"now.{a}").alias(a) for a in I.ATTRIBUTES])
        fresh = I.number_rows(fresh.unionByName(nameless), [F.col(DAY), *I.id_order()], 0)
        given = {r[0]: r[1:] for r in fresh.groupBy(DAY).agg(F.count("*"), F.count(I.KEY)).collect()}
        reached, shifts, numbered = {}, {}, 0
        top, keyed_top = bounds
        for day in days:
            rows, keyed = given.get(day, (0, 0))
            shifts[day] = str(top - numbered)
            numbered += rows
            top, keyed_top = top + rows if rows else keyed_top, top + keyed if keyed else keyed_top
            reached[day] = top, keyed_top
        number = F.col(I.ID).cast("decimal(38,0)") + _by_day(shifts, "decimal(38,0)")
        fresh = fresh.withColumn(I.ID, number.cast("decimal(38,0)").cast("string")).withColumn("copies", F.lit(1).cast("long"))

        ids = fresh.where(F.col(I.KEY).isNotNull()).select(I.KEY, I.ID, "copies")
        known = people.where("copies is not null").withColumn("is_new", F.lit(False))
        moved = known.unionByName(new.drop(I.ID, "copies").join(ids, I.KEY).withColumn("is_new", F.lit(True)))
        # what a day leaves as it was is no change; all others come, and go unless they are new
        value = lambda state, a: F.coalesce(F.col(f"{state}.{a}"), F.col(a))
        stays = reduce(Column.__and__, [value("now", a).eqNullSafe(value("before", a)) for a in I.ATTRIBUTES])
        comes = F.col("sign") == 1
        moved = moved.withColumn("first", F.expr("is_new and before is null")).where(F.col("first") | ~stays)
        moved = moved.withColumn("sign", F.explode(F.array(F.lit(1), F.lit(-1)))).where(comes | ~F.col("first")).select(
            DAY, I.KEY, *[F.when(comes, value("now", a)).otherwise(value("before", a)).alias(a) for a in I.ATTRIBUTES],
            I.ID, (F.col("sign") * F.col("copies")).alias("copies"),
        )
        # a day drops the rows without a key that the master held before it
        nameless = fresh.where(F.col(I.KEY).isNull())
        dropped = nameless.withColumn(DAY, _by_day(dict(zip(days, days[1:])), "string")).where(F.col(DAY).isNotNull())
        dropped = dropped.unionByName(net_changes(versions.where(F.col(I.KEY).isNull())).withColumn(DAY, F.lit(days[0])))
        dropped = dropped.withColumn("copies", -F.col("copies"))
        return moved.unionByName(nameless).unionByName(dropped.select(moved.columns)), reached
