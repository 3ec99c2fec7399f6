"""Bronze layer: land the source tables with a load stamp.

Six loads run each day, independently of each other:

* flights -- incremental: only rows departing on a date after the latest
  departure date the bronze table holds (all rows into a missing or empty
  table);
* both usage feeds -- a daily snapshot (a full stamped copy per day, a rerun
  replaces the day) and a monthly accumulation (a full stamped copy appended
  to the bucket named after the day before the run);
* routes -- a full refresh that replaces rows and schema.

A monthly bucket whose loads were lost or cut short is restored from the daily
snapshots.  The flight load is idempotent: it starts from the latest departure date stored,
and a write that stopped half-way shows none of its rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tarmac.functions.temporal import day_label, month_label
from tarmac.sources import storage
from tarmac.sources.feeds import USAGE_EVENT_COLUMNS

LOAD_DATE = "DataLoadDate"


def stamp_load_date(df: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """Add ``DataLoadDate``: the run date (today when not given)."""
    value = F.lit(run_date).cast("date") if run_date is not None else F.current_date()
    return df.withColumn(LOAD_DATE, value)


def tag_source(df: DataFrame, label: str) -> DataFrame:
    """Add the constant ``type_of_event`` (``GPU`` or ``PCA``)."""
    return df.withColumn("type_of_event", F.lit(label))


def high_water_mark(df: DataFrame, ts_col: str = "estimated_time_of_departure") -> DataFrame:
    """One row: ``max_date``, the latest calendar date of ``ts_col`` (NULL when none)."""
    return df.agg(F.max(F.to_date(F.col(ts_col))).alias("max_date"))


def incremental_filter(df: DataFrame, mark: dt.date | None, ts_col: str = "estimated_time_of_departure") -> DataFrame:
    """Rows dated strictly after ``mark``; every row when there is no mark.

    The test compares dates, so it reaches the Parquet scan as
    ``ts >= <day after mark> 00:00`` and NULL times are excluded.
    """
    if mark is None:
        return df
    next_midnight = mark + dt.timedelta(days=1)
    return df.where(F.col(ts_col) >= F.expr(f"TIMESTAMP_NTZ'{next_midnight:%Y-%m-%d} 00:00:00'"))


def period_labels(run_date: dt.date) -> tuple[str, str]:
    """(day label ``yyyyMMdd``, month bucket label of the day before the run)."""
    prev = run_date - dt.timedelta(days=1)
    months = ["january", "february", "march", "april", "may", "june", "july", "august",
              "september", "october", "november", "december"]
    return f"{run_date:%Y%m%d}", f"{months[prev.month - 1]}{prev.year:04d}"


def read_mark(spark: SparkSession, target: str, ts_col: str = "estimated_time_of_departure") -> dt.date | None:
    """The latest departure date stored; a stopped load's rows don't count."""
    return read_mark_and_count(spark, target, ts_col)[0]


def read_mark_and_count(spark: SparkSession, target: str,
                        ts_col: str = "estimated_time_of_departure") -> tuple[dt.date | None, int]:
    """The bronze mark and the row count, in one pass over the table."""
    row = storage.read_table(spark, target).agg(F.max(F.to_date(F.col(ts_col))).alias("m"), F.count(F.lit(1)).alias("n")).first()
    return row["m"], int(row["n"])


def incremental_load(spark: SparkSession, source: DataFrame, target: str, run_date: dt.date,
                     ts_col: str = "estimated_time_of_departure", stats: dict | None = None) -> int:
    """Append to ``target`` the source rows departing after its latest departure date.

    The target is created when missing (checked explicitly), and then every row
    is loaded, undated ones included.  New source columns widen the target.
    Rows keep their values and repeats.  The load shows all of its rows or none;
    a second run, on the same day too, appends what departs later than the rows
    stored by then.  Returns the number of appended rows.  ``stats``, when
    given, receives ``rows_before``, the rows stored before.  Read and write
    errors propagate.
    """
    mark, before = None, 0
    if storage.table_exists(spark, target):
        mark, before = read_mark_and_count(spark, target, ts_col)
    if stats is not None:
        stats["rows_before"] = before
    rows, counted = counted_rows(stamp_load_date(incremental_filter(source, mark, ts_col), run_date))
    storage.append_merge_schema(spark, rows, target, [LOAD_DATE])
    return counted()


def missing_rows(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """Source rows, with all their copies, that no loaded row equals in every source column (NULL equal to NULL)."""
    columns = source.columns
    seen = loaded.select(*columns).distinct()
    return source.join(seen, [source[c].eqNullSafe(seen[c]) for c in columns], "left_anti")


def reconcile(spark: SparkSession, source: DataFrame, target: str, run_date: dt.date) -> int:
    """Append every source row that the stored table lacks: late, undated and revised ones.

    The source's columns decide whether a row is stored; one stored copy is enough.  Stored rows stay as they are.  All
    missing rows appear at once or none, and a second run adds nothing.  Returns the number of rows added.
    """
    loaded = storage.read_table(spark, target)
    rows, counted = counted_rows(stamp_load_date(missing_rows(source, loaded), run_date))
    storage.append_merge_schema(spark, rows, target, [LOAD_DATE])
    return counted()


def counted_rows(df: DataFrame):
    """Attach a row counter that is filled by the next action (a write), with no extra pass.

    Returns the observed DataFrame and a function giving the count afterwards.
    """
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("n_rows"))
    return observed, lambda: int(obs.get["n_rows"])


def adopt_flight_table(spark: SparkSession, existing: DataFrame, target: str) -> None:
    """Store an existing bronze flight table as a target of later loads."""
    storage.copy_table(spark, existing, target, [LOAD_DATE])


def daily_snapshot(spark: SparkSession, source: DataFrame, target: str, run_date: dt.date) -> None:
    """Store the run day's stamped full copy as partition ``snapshot_date=yyyyMMdd``.

    A rerun replaces that day entirely, even with an empty source; other days
    stay as they are.
    """
    day, _ = period_labels(run_date)
    rows = stamp_load_date(source, run_date).withColumn("snapshot_date", day_label(F.lit(run_date).cast("date")))
    storage.replace_partition(spark, rows, target, {"snapshot_date": day}, ["snapshot_date"])


def monthly_accumulate(spark: SparkSession, source: DataFrame, target: str, run_date: dt.date,
                       rerun: str = "append") -> str:
    """Append a stamped full copy of ``source`` to the bucket of the day before the run.

    Buckets are partitions by ``load_month`` (and, inside, by load date).  With
    ``rerun='append'`` a second run on the same day adds a second copy; with
    ``rerun='replace'`` it first drops the bucket's rows of that load date.
    Columns are matched by name and new ones widen the table.  Returns the
    bucket label.
    """
    _, month = period_labels(run_date)
    rows = stamp_load_date(source, run_date).withColumn("load_month", F.lit(month))
    if rerun == "replace":
        storage.replace_partition(spark, rows, target, {"load_month": month, LOAD_DATE: run_date},
                                  ["load_month", LOAD_DATE])
    elif rerun == "append":
        storage.append_merge_schema(spark, rows, target, ["load_month", LOAD_DATE])
    else:
        raise ValueError(f"unknown rerun mode {rerun!r}")
    return month


def _load_prints(rows: DataFrame, columns: list[str]) -> DataFrame:
    """For each load date the number of rows and a sum over hashes of all their values, equal for equal loads in any order."""
    # Hashes skip NULLs, so where the NULLs stand is hashed too.
    value = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
    return rows.groupBy(LOAD_DATE).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(value).alias("print"))


def restore_months(spark: SparkSession, snapshots: str, target: str) -> list[dt.date]:
    """Bring the loads of the monthly buckets back to what the stored daily snapshots hold; returns the load dates restored.

    A load belongs to the bucket of the day before it and is replaced as a whole or not at all, so a stopped restore is
    simply started again.  Loads that equal their snapshot and loads without one are left as they are.
    """
    backup, monthly = storage.read_table(spark, snapshots), storage.read_table(spark, target)
    columns = [c for c in backup.columns if c not in ("snapshot_date", LOAD_DATE)]
    stored = monthly.where(F.col("load_month") == month_label(LOAD_DATE))
    # Columns that the buckets lack so far read as NULL there.
    stored = stored.select(LOAD_DATE, *[F.col(c) if c in stored.columns else F.lit(None).cast(t).alias(c)
                                        for c, t in backup.dtypes if c in columns])
    damaged = _load_prints(backup, columns).join(_load_prints(stored, columns), [LOAD_DATE, "n_rows", "print"], "left_anti")
    days = sorted(r[0] for r in damaged.select(LOAD_DATE).collect())  # one row for each day of loading at most
    for day in days:
        label, month = period_labels(day)
        rows = storage.read_table(spark, snapshots, where={"snapshot_date": label}).drop("snapshot_date")
        storage.replace_partition(spark, rows.withColumn("load_month", F.lit(month)), target,
                                  {"load_month": month, LOAD_DATE: day}, ["load_month", LOAD_DATE])
    return days


def month_scan(spark: SparkSession, target: str, month: str) -> DataFrame:
    """One monthly bucket without ``load_month``; pruned to that partition at the scan."""
    return month_rows(storage.read_table(spark, target), month)


def month_rows(monthly: DataFrame, month: str) -> DataFrame:
    """One bucket's rows of a table of monthly buckets."""
    return monthly.where(F.col("load_month") == month).drop("load_month")


def session_history(monthly: DataFrame) -> DataFrame:
    """Fold the full copies in monthly buckets into one row per session: ``first_load``, ``last_load``, ``missing_since``.

    Every load date marks one copy of the feed, whatever its bucket.  ``missing_since`` is the first copy after the last one
    that holds the session, NULL while the newest copy still does.  A gap in between isn't reported.
    """
    sessions = monthly.groupBy(*USAGE_EVENT_COLUMNS).agg(F.min(LOAD_DATE).alias("first_load"), F.max(LOAD_DATE).alias("last_load"))
    dates = monthly.select(F.col(LOAD_DATE).alias("last_load")).distinct()
    # One row for each day of loading, so the list stays short however many sessions there are.
    following = dates.withColumn("missing_since", F.lead("last_load").over(Window.orderBy("last_load")))
    return (sessions.join(F.broadcast(following), "last_load", "left")
            .select(*USAGE_EVENT_COLUMNS, "first_load", "last_load", "missing_since"))


def full_refresh(spark: SparkSession, source: DataFrame, target: str, run_date: dt.date) -> None:
    """Replace rows and schema of ``target`` with a stamped copy of ``source``."""
    storage.overwrite_table(spark, stamp_load_date(source, run_date), target, keep_columns=False)


@dataclass
class BronzeTargets:
    """Where the six bronze loads write."""
    flights: str
    gpu_snapshot: str
    pca_snapshot: str
    gpu_monthly: str
    pca_monthly: str
    routes: str


def bronze_ingest(spark: SparkSession, flights: DataFrame, gpu: DataFrame, pca: DataFrame,
                  routes: DataFrame, targets: BronzeTargets, run_date: dt.date) -> dict[str, Exception | None]:
    """Run the six bronze loads; a failed load does not undo or stop the others.

    Returns each load's error (None on success) so the caller can report and
    rerun only what failed.
    """
    steps = {
        "flight_schedule_bronze": lambda: incremental_load(spark, flights, targets.flights, run_date),
        "gpu_snapshot": lambda: daily_snapshot(spark, gpu, targets.gpu_snapshot, run_date),
        "pca_snapshot": lambda: daily_snapshot(spark, pca, targets.pca_snapshot, run_date),
        "gpu_monthly": lambda: monthly_accumulate(spark, gpu, targets.gpu_monthly, run_date),
        "pca_monthly": lambda: monthly_accumulate(spark, pca, targets.pca_monthly, run_date),
        "location_reference_bronze": lambda: full_refresh(spark, routes, targets.routes, run_date),
    }
    errors: dict[str, Exception | None] = {}
    for name, step in steps.items():
        try:
            step()
            errors[name] = None
        except Exception as exc:  # reported to the caller, who decides to rerun
            errors[name] = exc
    return errors


def late_rows(source: DataFrame, loaded: DataFrame, mark: dt.date | None,
              ts_col: str = "estimated_time_of_departure") -> DataFrame:
    """Distinct source rows that no incremental load will pick up, with their copy counts.

    A row qualifies when it is undated or dated on or before the mark, and no
    loaded row equals it in every source column (NULL equal to NULL).  Copies
    are counted before the shuffle; the anti join probes distinct loaded rows.
    """
    cols = source.columns
    date = F.to_date(F.col(ts_col))
    cond = F.col(ts_col).isNull() if mark is None else (F.col(ts_col).isNull() | (date <= F.lit(mark)))
    counted = source.where(cond).groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies"))
    seen = loaded.select(*cols).distinct()
    on = [counted[c].eqNullSafe(seen[c]) for c in cols]
    return counted.join(seen, on=on, how="left_anti")


def future_departures(source: DataFrame, run_date: dt.date, horizon_days: int,
                      ts_col: str = "estimated_time_of_departure") -> DataFrame:
    """Rows departing more than ``horizon_days`` after ``run_date``, with ``days_ahead``."""
    days = F.datediff(F.to_date(F.col(ts_col)), F.lit(run_date).cast("date"))
    first = run_date + dt.timedelta(days=horizon_days + 1)  # compared as a time, so that the scan can skip files
    return source.where(F.col(ts_col) >= F.expr(f"TIMESTAMP_NTZ'{first:%Y-%m-%d} 00:00:00'")).withColumn("days_ahead", days.cast("int"))
