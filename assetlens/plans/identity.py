"""Identity jobs: refresh the person master table from a staging extract.

The master is a catalog table that the refresh both reads and replaces. The
new master is written in full to a new folder before the table is pointed at
it, so a stop at any point leaves either the old or the new master, and a
rerun after a stop before the replace computes the same master again.

Applying deliveries one load day at a time keeps a log of what each day changed
(:mod:`assetlens.operators.master_log`) instead of a whole master for each; the
log records every applied day, so a stopped run resumes with the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlens.operators import identity as I
from assetlens.operators.master_log import MasterLog, last_applied
from assetlens.plans.inputs import default_store, person_master, person_staging
from assetlens.sources.snapshots import SnapshotStore, TableSpec, check_date

PERSON_COLUMNS = (
    ("jmsfzh", "STRING", "national id number, the match key"),
    ("sjhm", "STRING", "mobile number"),
    ("cysjhm", "STRING", "former mobile number"),
    ("xm", "STRING", "name"),
    ("cyxm", "STRING", "former name"),
    ("hzhm", "STRING", "passport number"),
    ("jkkh", "STRING", "health card number"),
    ("jkdabh", "STRING", "health record number"),
    ("oneid", "STRING", "surrogate person id, decimal digits"),
)

MASTER = TableSpec("person_master", PERSON_COLUMNS, partition_by=None)
#: Folder of the store with the log of applied load days.
MASTER_LOG = "person_master_log"

_STAGING_COLUMNS = (
    ("jmsfzh", "STRING", "national id number as delivered"),
    ("sjhm", "STRING", "mobile number"),
    ("cysjhm", "STRING", "former mobile number"),
    ("xm", "STRING", "name"),
    ("cyxm", "STRING", "former name"),
    ("hzhm", "STRING", "passport number"),
    ("jkkh", "STRING", "health card number"),
    ("jkdabh", "STRING", "health record number"),
    ("load_date", "STRING", "delivery day, yyyy-MM-dd"),
    ("src_system", "STRING", "delivering source"),
)
STAGING_QUARANTINE = TableSpec(
    "staging_quarantine",
    _STAGING_COLUMNS + (("reason", "STRING", "null, empty, format, placeholder or check"),),
    partition_by=None,
)
STAGING_ACCEPTED = TableSpec("staging_accepted", _STAGING_COLUMNS, partition_by=None)


def seed_master(store: SnapshotStore, master: DataFrame) -> DataFrame:
    """Load an existing master (for example an export) into the store's master table."""
    return store.overwrite(MASTER, master.select(*I.MASTER_COLUMNS))


def refresh_master(store: SnapshotStore, staging: DataFrame, keep_absent: bool = False) -> DataFrame:
    """Refresh the stored master from ``staging`` and replace it; returns the new master."""
    current = store.read(MASTER)
    return store.replace(MASTER, I.refresh_identities(staging, current, keep_absent=keep_absent))


def _refresh_job(spark: SparkSession, data_dir: str, keep_absent: bool, store: SnapshotStore | None) -> DataFrame:
    store = store or default_store(spark)
    if store.read(MASTER).isEmpty():  # later runs go on from the stored master and its ids
        seed_master(store, person_master(spark, data_dir))
    return refresh_master(store, person_staging(spark, data_dir), keep_absent=keep_absent)


def refresh_job(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Full-extract refresh: people absent from the extract leave the master."""
    return _refresh_job(spark, data_dir, False, store)


def refresh_keep_absent_job(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Partial-extract refresh: people absent from the extract are kept."""
    return _refresh_job(spark, data_dir, True, store)


def last_applied_load_date(store: SnapshotStore) -> str | None:
    """The newest applied load day of the store's log."""
    return last_applied(store.spark, store.path(MASTER_LOG))


def load_days(staging: DataFrame) -> list[str]:
    """Distinct load days of an extract, oldest first (one short string per day).

    Rows without a load day have no place in the order and raise an error.
    """
    days = [r[0] for r in staging.select("load_date").distinct().collect()]
    if None in days:
        raise ValueError("staging holds rows without a load_date, which cannot be applied in order")
    return [check_date(d) for d in sorted(days)]


def apply_load_dates(store: SnapshotStore, staging: DataFrame, initial_master: DataFrame) -> DataFrame:
    """Apply staging one load day at a time, oldest first, each a partial refresh; returns the master after the last.

    Each day's changes are stored in the store's log before the next day's.
    Days up to the last applied one are skipped.
    """
    load_days(staging)
    done = last_applied_load_date(store)
    log = MasterLog(store.spark, store.path(MASTER_LOG), initial_master)
    log.apply(staging if done is None else staging.where(F.col("load_date") > done))
    return log.master()


def refresh_by_load_date_job(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """The master after applying every load day of the extract in order."""
    store = store or default_store(spark)
    return apply_load_dates(store, person_staging(spark, data_dir), person_master(spark, data_dir))


def staged_identities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staging extract reduced to one row per national id."""
    return I.stage_entities(person_staging(spark, data_dir))


def known_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows of staged people, updated from staging, ids kept."""
    staged = I.stage_entities(person_staging(spark, data_dir))
    return I.merge_known_entities(staged, person_master(spark, data_dir))


def new_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged people the master lacks, with new ids after its largest."""
    staging, master = person_staging(spark, data_dir), person_master(spark, data_dir)
    staged = I.stage_entities(staging)
    return I.assign_ids(I.new_entities(staged, staging, master), I.largest_id(master))


def key_validation_job(spark: SparkSession, data_dir: str, store: SnapshotStore | None = None) -> DataFrame:
    """Quarantine staging rows with unusable keys in a side table; store valid rows unchanged."""
    store = store or default_store(spark)
    staging = person_staging(spark, data_dir)
    store.overwrite(STAGING_QUARANTINE, I.quarantined_staging(staging))
    store.overwrite(STAGING_ACCEPTED, I.accepted_staging(staging))
    return store.read(STAGING_QUARANTINE)


def duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """National ids delivered more than once, with versions and sources."""
    return I.duplicate_staging_keys(person_staging(spark, data_dir))


def attribute_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contested attribute values per staged person."""
    return I.identity_attribute_conflicts(person_staging(spark, data_dir))


def change_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute changes a refresh makes to known people."""
    return I.identity_change_audit(person_staging(spark, data_dir), person_master(spark, data_dir))
