"""The dated payment history: one version per member, website and paying day.

``history_append`` is the source job as written: it adds one open version per
uid that paid on the day and never closes older ones. ``scd2_merge`` is the
job as intended: per (uid, website) it replaces the day's versions and ends
every version on the next version's start, so it is safe to rerun and to
apply days late or out of order. ``merge_days`` does the same to the stored
table and writes only the buckets of members that a day touches. Where many
days follow each other, ``merge_day`` stores each one's versions and
``fold_days`` then rewrites those buckets once.
``scd2_replay_job`` applies every daily batch in turn, and goes on after the
last finished day when restarted.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from membermart import functions as MF
from membermart import schemas
from membermart.functions import OPEN_END
from membermart.operators.transforms import latest_row_per_key
from membermart.operators.versions import close_versions, last_two_versions, number_versions
from membermart.plans import loads
from membermart.sources import feeds, waiting
from membermart.session import written
from membermart.sources.storage import (is_complete, partition_key, read_stored, read_table, replace_partitions,
                                        rewrite_table, write_table)
from membermart.sources.warehouse import Warehouse

KEYS = waiting.KEYS
HISTORY_MONEY = (28, 4)
DAYS_AT_ONCE = 4


def _date_of(day: str) -> datetime.date:
    return datetime.datetime.strptime(day, "%Y%m%d").date()


def read_history(raw: DataFrame) -> DataFrame:
    """Stored history text to typed rows: money as decimal, dates parsed, bad values null."""
    return raw.select(
        F.col("uid"),
        MF.parse_money("paymoney", 38, 4).alias("paymoney"),
        F.col("vip_level"),
        MF.parse_date("start_time").alias("start_time"),
        MF.parse_date("end_time").alias("end_time"),
        F.col("website"))


def _day_rows(payments: DataFrame, tiers: DataFrame, day: str | None) -> DataFrame:
    p = payments if day is None else payments.filter(F.col("time") == F.lit(day))
    p = p.select("uid", "website", "time", "vip_id",
                 MF.parse_money("paymoney", *HISTORY_MONEY).alias("amount"))
    v = tiers.select("vip_id", "website", "vip_level")
    return p.join(v, ["vip_id", "website"], "inner")


def append_versions(payments: DataFrame, tiers: DataFrame, day: str) -> DataFrame:
    """The source job's new rows: the day's payments with a tier, grouped by uid alone.

    A payment matching two tier rows counts twice; the website is the least
    one the uid paid on.
    """
    rows = _day_rows(payments, tiers, day)
    return rows.groupBy("uid").agg(
        F.sum("amount").cast("decimal(38,4)").alias("paymoney"),
        F.max("vip_level").alias("vip_level"),
        F.min("website").alias("website"),
    ).select("uid", "paymoney", "vip_level", F.lit(_date_of(day)).alias("start_time"),
             F.lit(OPEN_END).alias("end_time"), "website")


def history_append(history: DataFrame, payments: DataFrame, tiers: DataFrame, day: str) -> DataFrame:
    """Every history row unchanged plus one open version per uid that paid on ``day``."""
    return history.select(*schemas.HISTORY_COLUMNS).unionByName(
        append_versions(payments, tiers, day))


def day_versions(payments: DataFrame, reduced_tiers: DataFrame, day: str | None = None) -> DataFrame:
    """One open version per (uid, website) and paying day whose payments name a known tier.

    With ``day`` only that batch; otherwise every batch at once.
    """
    return _open_versions(_day_rows(payments, reduced_tiers, day))


def tier_sums(payments: DataFrame) -> DataFrame:
    """Money per member, website, paying day and tier: all that ``versions_of_sums`` needs of payments."""
    return payments.groupBy("uid", "website", "time", "vip_id").agg(
        F.sum(MF.parse_money("paymoney", *HISTORY_MONEY)).cast("decimal(38,4)").alias("amount"))


def versions_of_sums(sums: DataFrame, reduced_tiers: DataFrame) -> DataFrame:
    """The versions that ``day_versions`` gives, from ``tier_sums`` of any parts of the payments."""
    return _open_versions(sums.join(reduced_tiers.select("vip_id", "website", "vip_level"), ["vip_id", "website"]))


def _open_versions(rows: DataFrame) -> DataFrame:
    return rows.groupBy("uid", "website", "time").agg(
        F.sum("amount").cast("decimal(38,4)").alias("paymoney"),
        F.max("vip_level").alias("vip_level"),
    ).select("uid", "paymoney", "vip_level", MF.load_day("time").alias("start_time"),
             F.lit(OPEN_END).alias("end_time"), "website")


def reduce_tiers(tiers: DataFrame) -> DataFrame:
    """One tier row per (vip_id, website), the greatest by its other columns."""
    return latest_row_per_key(tiers, ["vip_id", "website"])


def scd2_merge(history: DataFrame, payments: DataFrame, tiers: DataFrame, day: str) -> DataFrame:
    """Merge one day's versions into the history and re-close every key's versions.

    History rows starting on ``day`` are replaced by the day's versions, so a
    rerun or a late re-merge of the day gives the same table.
    """
    return scd2_merge_days(history, payments, tiers, [day])


def scd2_merge_days(history: DataFrame, payments: DataFrame, tiers: DataFrame, days) -> DataFrame:
    """Merge several days at once; equal to merging them one after another."""
    days = sorted(set(days))
    starts = [_date_of(d) for d in days]
    kept = history.select(*schemas.HISTORY_COLUMNS).filter(
        F.col("start_time").isNull() | ~F.col("start_time").isin(*starts))
    batch = payments.filter(F.col("time").isin(*days))
    merged = kept.unionByName(day_versions(batch, reduce_tiers(tiers)))
    return close_versions(merged, KEYS)


def scd2_replay(history: DataFrame, payments: DataFrame, tiers: DataFrame) -> DataFrame:
    """The result of merging every batch of ``payments`` into ``history``, in one pass.

    Equal to applying ``scd2_merge`` day by day in any order: history rows
    starting on a merged day are replaced, every day's versions are added,
    and versions are closed once at the end.
    """
    days = payments.select(MF.load_day("time").alias("start_time")).distinct()
    kept = history.select(*schemas.HISTORY_COLUMNS).join(days, ["start_time"], "left_anti") \
        .select(*schemas.HISTORY_COLUMNS)
    merged = kept.unionByName(day_versions(payments, reduce_tiers(tiers)))
    return close_versions(merged, KEYS)


def write_history(spark: SparkSession, wh: Warehouse, result: DataFrame) -> DataFrame:
    """Replace the stored history with a result that may read it."""
    merged = waiting.waiting_days(spark, wh.path("history"))
    rows = rewrite_table(spark, wh.bucketed(result), wh.path("history"), wh.schema("history"), wh.partitioning("history"))
    waiting.forget(spark, merged)
    return rows


def store_history(spark: SparkSession, wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Write the first rows of a warehouse's history."""
    write_table(wh.bucketed(rows), wh.path("history"), wh.partitioning("history"))
    return wh.read(spark, "history")


def merge_days(spark: SparkSession, wh: Warehouse, payments: DataFrame, tiers: DataFrame, days) -> None:
    """Merge days into the stored history as ``scd2_merge_days`` does, bucket by bucket.

    Only buckets with a version that starts on one of the days, before or after, are read
    whole and replaced. The files of all others stay. Merging a day again changes nothing.
    """
    merge_versions(spark, wh, day_versions(payments.filter(F.col("time").isin(*days)), reduce_tiers(tiers)), days)


def merge_versions(spark: SparkSession, wh: Warehouse, fresh: DataFrame, days) -> None:
    """Put open versions that start on ``days`` in the place of those that the stored history has of these days."""
    fold_days(spark, wh)
    _replace_versions(spark, wh, written(fresh, "day-versions"), days)


def _replace_versions(spark: SparkSession, wh: Warehouse, fresh: DataFrame, days) -> None:
    path, parts = wh.path("history"), wh.partitioning("history")
    stored, fresh = read_stored(spark, path, wh.schema("history"), parts), wh.bucketed(fresh)
    places = stored.filter(waiting.starts_on(days)).select(*parts).union(fresh.select(*parts)).distinct()
    touched = [r["key"] for r in places.select(partition_key(parts).alias("key")).collect()]
    if touched:
        kept = stored.filter(partition_key(parts).isin(touched) & ~waiting.starts_on(days))
        replace_partitions(spark, close_versions(kept.unionByName(fresh), KEYS), path, wh.schema("history"), parts, touched)


def merge_day(spark: SparkSession, wh: Warehouse, payments: DataFrame, tiers: DataFrame, day: str) -> None:
    """Merge one of many days into the stored history, writing no more than the day's versions.

    ``wh.read`` gives the merged history at once; ``fold_days`` brings its files up to date.
    """
    waiting.add_day(day_versions(payments, reduce_tiers(tiers), day), wh.path("history"), day)


def fold_days(spark: SparkSession, wh: Warehouse) -> None:
    """Write the days that ``merge_day`` merged into the history's own files, all at once."""
    days = waiting.waiting_days(spark, wh.path("history"))
    if days:
        _replace_versions(spark, wh, waiting.versions_of(spark, days, wh.schema("history")), days)
        waiting.forget(spark, days)


def import_history(spark: SparkSession, source_dir: str, wh: Warehouse, closed: bool = False) -> DataFrame:
    """Store the history left by the old job as the warehouse's typed history table.

    ``merge_days`` needs it ``closed``: it ends versions only in the buckets that a day touches.
    """
    rows = read_history(feeds.pay_history(spark, source_dir))
    return store_history(spark, wh, close_versions(rows, KEYS) if closed else rows)


def _loaded_facts(spark: SparkSession, source_dir: str, wh: Warehouse, write: bool = False):
    """Loaded payments and tiers: written to ``wh`` and read back (so each day's
    filter prunes partitions), or computed by the load rules without writing."""
    if not write:
        return loads.loaded(spark, source_dir, "payment"), loads.loaded(spark, source_dir, "vip_level")
    loads.run_load(spark, source_dir, wh, "payment")
    loads.run_load(spark, source_dir, wh, "vip_level")
    return wh.read(spark, "payment"), wh.read(spark, "vip_level")


def history_append_job(spark: SparkSession, source_dir: str, day: str = "20260615") -> DataFrame:
    """Run the source history job for ``day`` once over the imported history."""
    wh = Warehouse.fresh(spark, "history-append")
    history = import_history(spark, source_dir, wh)
    payments, tiers = _loaded_facts(spark, source_dir, wh)
    return write_history(spark, wh, history_append(history, payments, tiers, day))


def scd2_merge_job(spark: SparkSession, source_dir: str, day: str = "20260615") -> DataFrame:
    """Merge ``day`` into the imported history as closed, dated versions."""
    wh = Warehouse.fresh(spark, "scd2-merge")
    import_history(spark, source_dir, wh, closed=True)
    merge_days(spark, wh, *_loaded_facts(spark, source_dir, wh), [day])
    return wh.read(spark, "history")


def _progress_path(wh: Warehouse, job: str) -> str:
    return f"{wh.root.rstrip('/')}/progress/{job}"


def finished_days(spark: SparkSession, wh: Warehouse, job: str) -> set:
    """Days a resumable job has finished, from its progress markers."""
    path = _progress_path(wh, job)
    done = read_table(spark, path, schemas.text_schema(["day"]))
    return {r.day for r in done.distinct().collect()}


def mark_finished(spark: SparkSession, wh: Warehouse, job: str, day: str) -> None:
    """Record that a job finished ``day`` (after its writes are complete)."""
    marker = spark.createDataFrame([(day,)], schemas.text_schema(["day"]))
    write_table(marker.coalesce(1), f"{_progress_path(wh, job)}/day={day}", (), None, replace="table")


def batch_days(payments: DataFrame) -> list:
    """The distinct batch dates of a loaded fact table, in order (a handful of values)."""
    return sorted(r.time for r in payments.select("time").distinct().collect())


def _day_marks(payments: DataFrame, tiers: DataFrame) -> dict[str, str]:
    """For each day a text that changes with its payments, or with any tier."""
    def mark(df: DataFrame):
        row = F.xxhash64(*df.columns)  # summed by halves, which can't overflow
        return F.concat_ws("-", F.count("*"), F.sum(F.shiftright(row, 32)), F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF)))).alias("mark")
    tier_mark = tiers.agg(mark(tiers)).first()["mark"]
    return {r["time"]: f"{r['time']}-{r['mark']}-{tier_mark}" for r in payments.groupBy("time").agg(mark(payments)).collect()}


def replay_days(spark: SparkSession, wh: Warehouse, payments: DataFrame, tiers: DataFrame,
                days, job: str = "scd2_replay") -> DataFrame:
    """Merge each day into the history, resumable after a stop.

    A day counts as finished with the rows that it had. So a restart goes on with the first
    day that is left, and after late rows only their own day is merged again; as days can be
    merged in any order, the result is that of a new replay.
    """
    marks, done = _day_marks(payments, tiers), finished_days(spark, wh, job)

    def merge(day: str) -> None:
        merge_day(spark, wh, payments, tiers, day)
        mark_finished(spark, wh, job, marks[day])

    # Days write apart from each other, so a few can be under way at once.
    with ThreadPoolExecutor(max_workers=DAYS_AT_ONCE) as pool:
        list(pool.map(merge, [d for d in days if d in marks and marks[d] not in done]))
    fold_days(spark, wh)
    return wh.read(spark, "history")


def scd2_replay_job(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Rebuild the history over every loaded batch, merging and writing day by day."""
    wh = wh or Warehouse.fresh(spark, "scd2-replay")
    if not is_complete(spark, wh.path("history")):
        import_history(spark, source_dir, wh, closed=True)
    payments, tiers = _loaded_facts(spark, source_dir, wh, write=True)
    return replay_days(spark, wh, payments, tiers, batch_days(payments))


def history_as_of(history: DataFrame, as_of: datetime.date) -> DataFrame:
    """Versions valid on a date: start_time <= date < end_time."""
    d = F.lit(as_of)
    return history.filter((F.col("start_time") <= d) & (d < F.col("end_time")))


def history_as_of_job(spark: SparkSession, source_dir: str,
                      as_of: datetime.date = datetime.date(2026, 6, 15)) -> DataFrame:
    """Versions of the replayed history valid on ``as_of``."""
    return history_as_of(scd2_replay_job(spark, source_dir), as_of)


def _typed_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_history(feeds.pay_history(spark, source_dir))


def close_open_versions(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair a history in which versions were never closed; returns (history, rows set aside).

    Of a key's open versions with the same start only the greatest stays. Each open version
    then ends where the key's next version starts; a missing start counts as the earliest.
    Closed versions do not change.
    """
    rows = history.select(*schemas.HISTORY_COLUMNS)
    is_open = F.coalesce(F.col("end_time") == F.lit(OPEN_END), F.lit(False))
    opened = rows.where(is_open)
    stay = latest_row_per_key(opened, [*KEYS, "start_time"])
    start = F.coalesce(F.unix_date("start_time"), F.lit(-(1 << 30)))
    later = Window.partitionBy(*KEYS).orderBy(start.desc()).rangeBetween(Window.unboundedPreceding, -1)
    closed = rows.where(~is_open).unionByName(stay).withColumn("_next", F.min("start_time").over(later))
    end = F.when(is_open, F.coalesce("_next", "end_time")).otherwise(F.col("end_time"))
    return closed.withColumn("end_time", end).drop("_next"), opened.exceptAll(stay)


def close_open_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import the old job's history and close its open versions, keeping the rows set aside apart."""
    wh = Warehouse.fresh(spark, "history-repair")
    repaired, aside = close_open_versions(import_history(spark, source_dir, wh))
    write_table(aside, wh.quarantine_path("history"))
    return write_history(spark, wh, repaired)


VERSION_ORDER = ["start_time", "end_time", "paymoney", "vip_level"]


def last_two_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest version and the one before it, for histories with two or more rows."""
    out = last_two_versions(_typed_history(spark, source_dir), KEYS, VERSION_ORDER)
    return out.select("rank", *schemas.HISTORY_COLUMNS)


def number_versions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored version numbered from 1 within its history, in time order."""
    out = number_versions(_typed_history(spark, source_dir), KEYS, VERSION_ORDER)
    return out.select("version", *schemas.HISTORY_COLUMNS)


def history_compound_keys(raw_history: DataFrame) -> DataFrame:
    """The text key uid_website of each history, its split parts, and collisions.

    A null part is written as 'null'. Two different histories collide when
    their texts are equal, which happens when ids contain '_'.
    """
    keys = raw_history.select("uid", "website").distinct()
    text = MF.make_key("uid", "website")
    keyed = keys.withColumn("key_text", text).withColumns({
        "part0": MF.split_key("key_text", 0), "part1": MF.split_key("key_text", 1)})
    counts = keyed.groupBy("key_text").agg(F.count(F.lit(1)).alias("_n"))
    return keyed.join(counts, "key_text").select(
        "uid", "website", "key_text", "part0", "part1", (F.col("_n") > 1).alias("collides"))


def history_compound_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_compound_keys(feeds.pay_history(spark, source_dir))


def history_integrity(raw_history: DataFrame) -> DataFrame:
    """Histories that break version rules: several open versions, bad ranges,
    repeated rows or overlapping versions. Keys compare null-equal."""
    h = raw_history.select(*schemas.HISTORY_COLUMNS)
    # Exact repeats: counted on distinct rows, so a key's many copies collapse early.
    rows = h.groupBy(*h.columns).agg(F.count(F.lit(1)).alias("_copies"))
    s = MF.parse_date("start_time")
    e = MF.parse_date("end_time")
    typed = rows.withColumns({"_s": s, "_e": e})
    w = Window.partitionBy(*KEYS).orderBy(F.col("_s"), F.col("_e"))
    dated = typed.filter(F.col("_s").isNotNull() & F.col("_e").isNotNull())
    # Copies of one row are adjacent; each later copy overlaps the first if the range is non-empty.
    prev_end = F.lag("_e").over(w)
    overl = dated.withColumn("_ov", F.when(prev_end.isNotNull() & (F.col("_s") < prev_end), 1)
                             .otherwise(0)).withColumn(
        "_ov", F.col("_ov") + F.when(F.col("_s") < F.col("_e"), F.col("_copies") - 1).otherwise(0))
    overlaps = overl.groupBy(*KEYS).agg(F.sum("_ov").alias("overlaps"))
    stats = typed.groupBy(*KEYS).agg(
        F.sum("_copies").alias("versions"),
        F.sum(F.when(F.col("_e") == F.lit(OPEN_END), F.col("_copies")).otherwise(0)).alias("open_versions"),
        F.sum(F.when(F.col("_s").isNull() | F.col("_e").isNull() | (F.col("_e") <= F.col("_s")),
                     F.col("_copies")).otherwise(0)).alias("bad_ranges"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated_rows"))
    cond = stats["uid"].eqNullSafe(overlaps["uid"]) & stats["website"].eqNullSafe(overlaps["website"])
    out = stats.join(overlaps, cond, "left").select(
        stats["uid"], stats["website"], "versions", "open_versions", "bad_ranges", "repeated_rows",
        F.coalesce(F.col("overlaps"), F.lit(0)).cast("bigint").alias("overlaps"))
    return out.filter((F.col("open_versions") > 1) | (F.col("bad_ranges") > 0)
                      | (F.col("repeated_rows") > 0) | (F.col("overlaps") > 0))


def history_integrity_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return history_integrity(feeds.pay_history(spark, source_dir))
