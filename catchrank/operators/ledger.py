"""Ledger versions and ledger-level checks.

The ledger holds re-delivered copies and revisions (same ``record_id``,
later ``posted_at``).  Rows that share ``record_id`` and ``posted_at`` are
copies of one version: the ledger's own rule, which the steps below build
on.  A record counts once, through its latest version.  Finding that version
is the only step that has to see the whole ledger.  It is written so that no
single key, neither a record with very many versions nor a version delivered
very many times, ever sends its rows to one task:

1. ``max(posted_at)`` per ``record_id`` over the whole ledger, reading two
   columns and aggregating map-side before the shuffle (a hot record is
   reduced to one partial maximum per task);
2. one row per version: the (already filtered) wide rows are grouped on
   ``(record_id, posted_at)`` with a map-side partial aggregate, so copies
   collapse inside every task before anything moves, and the versions of one
   record hash to different partitions;
3. a semi join of those rows to step 1 on the same two columns, which reuses
   the partitioning of step 2, so the wide rows are shuffled once.

Filtering before step 2 is exact: a record survives only if its latest row
passes the filter, so a revision that moves a record out of scope removes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catchrank import config
from catchrank.operators.ordering import group_medians
from catchrank.operators.relational import null_safe_join
from catchrank.sources.files import cut_lineage

VERSION_KEY = ("record_id", "posted_at")


def latest_posting(ledger: DataFrame) -> DataFrame:
    """``record_id`` with the time of its latest version (as ``_rid``,
    ``_latest_at``, so it can be joined back to rows of the same ledger)."""
    return ledger.groupBy(F.col("record_id").alias("_rid")).agg(F.max("posted_at").alias("_latest_at"))


def _at_latest(rows: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows whose ``(record_id, posted_at)`` is a record's latest version."""
    cond = (F.col("record_id") == F.col("_rid")) & (F.col("posted_at") == F.col("_latest_at"))
    return rows.join(latest, cond, "left_semi")


def one_row_per_version(rows: DataFrame) -> DataFrame:
    """Each version once, copies dropped by a map-side partial aggregate on
    ``(record_id, posted_at)``; output hash-partitioned on those columns."""
    others = [c for c in rows.columns if c not in VERSION_KEY]
    return rows.groupBy(*VERSION_KEY).agg(*[F.first(c).alias(c) for c in others]).select(*rows.columns)


def current_versions(ledger: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """The latest version of every record, each once.

    ``candidates`` are ledger rows already narrowed by row-level filters; only
    those that are their record's latest version are returned.
    """
    rows = ledger if candidates is None else candidates
    return _at_latest(one_row_per_version(rows), latest_posting(ledger))


def latest_rows(ledger: DataFrame, cols: list[str]) -> DataFrame:
    """The latest version of every record, from one pass over the ledger.

    For jobs that no row filter narrows.  Each task first reduces its rows to
    one per record, so a record with very many versions costs little.
    """
    latest = ledger.groupBy("record_id").agg(F.max(F.struct("posted_at", *cols)).alias("_latest"))
    return latest.select("record_id", "_latest.*")


def _versions(ledger: DataFrame, cols: list[str]) -> DataFrame:
    """Per record: number of distinct versions, and its first and latest one."""
    version = F.struct("posted_at", *cols)
    return (one_row_per_version(ledger.select(*VERSION_KEY, *cols)).groupBy("record_id")
            .agg(F.count(F.lit(1)).alias("n_versions"), F.min(version).alias("_first"), F.max(version).alias("_latest")))


def ledger_latest_versions(ledger: DataFrame) -> DataFrame:
    """One row per record: its latest posting, weight and disposition, and
    the number of distinct versions (copies once)."""
    return _versions(ledger, ["weight_posted", "retained_or_discarded"]).select(
        "record_id", "_latest.posted_at", "n_versions", "_latest.weight_posted", "_latest.retained_or_discarded")


def ledger_duplicate_copies(ledger: DataFrame) -> DataFrame:
    """Versions delivered two or more times as identical rows."""
    return (ledger.groupBy("record_id", "posted_at").agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


VALIDATION_REASONS = ("null_weight", "negative_weight", "bad_disposition", "unknown_status", "null_group")


def validation_failures(ledger: DataFrame) -> DataFrame:
    """One row per ledger version and failed check (copies reported once)."""
    checks = [
        ("null_weight", F.col("weight_posted").isNull()),
        ("negative_weight", F.col("weight_posted") < 0),
        ("bad_disposition", ~F.coalesce(F.col("retained_or_discarded").isin(config.DISCARDED, config.RETAINED),
                                        F.lit(False))),
        ("unknown_status", ~F.coalesce(F.col("monitoring_status").isin(*config.KNOWN_STATUSES), F.lit(False))),
        ("null_group", F.col("species_group_code").isNull()),
    ]
    reasons = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return (ledger.select("record_id", "posted_at", F.explode(reasons).alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def _booked_twice(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose keys occur on two rows or more; ``counts`` is already aggregated, so it is small."""
    return (counts.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
            .where(F.col("_n") >= 2).drop("_n"))


def species_name_variants(ledger: DataFrame) -> DataFrame:
    """Spellings of each species code that has two or more, with row counts."""
    spellings = ledger.groupBy("agency_species_code", "species_name").agg(F.count(F.lit(1)).alias("n_rows"))
    return _booked_twice(spellings, ["agency_species_code"])


def species_group_variants(current: DataFrame) -> DataFrame:
    """Area and code pairs booked under two or more groups, per group."""
    per_group = current.groupBy("fmp_area", "agency_species_code", "species_group_code").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("weight_posted"), F.lit(0.0)).alias("weight"),
    )
    return _booked_twice(per_group, ["fmp_area", "agency_species_code"]).select(
        "fmp_area", "agency_species_code", "species_group_code", "n_rows", "weight")


def _weight_of(disposition: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("retained_or_discarded") == disposition, F.col("weight_posted"))),
                      F.lit(0.0))


def area_year_catch_totals(current: DataFrame) -> DataFrame:
    """Records and retained and discarded weight per area and year."""
    return current.groupBy("fmp_area", "year").agg(
        F.count(F.lit(1)).alias("n_records"),
        _weight_of(config.RETAINED).alias("retained_mt"),
        _weight_of(config.DISCARDED).alias("discarded_mt"),
    )


def late_posting_summary(current: DataFrame) -> DataFrame:
    """Records whose current version was posted in a later year than landed."""
    return (current.withColumn("posted_year", F.year("posted_at").cast("bigint"))
            .where(F.col("posted_year") > F.col("year"))
            .groupBy("fmp_area", "year", "posted_year")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.coalesce(F.sum("weight_posted"), F.lit(0.0)).alias("weight")))


def monitoring_status_mix(current: DataFrame) -> DataFrame:
    """Records and weight per area, year and status, statuses as stored."""
    return current.groupBy("fmp_area", "year", "monitoring_status").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.coalesce(F.sum("weight_posted"), F.lit(0.0)).alias("weight"),
    )


def suspect_weights(ledger: DataFrame, factor: float = 5.0) -> DataFrame:
    """Current records whose weight is far from the usual for their species, gear and disposition.

    Logarithms of weights above 0 are compared with their group's median, in units of
    the median distance from it.  Medians are exact and no group is gathered
    in one task.  ``year_share`` is the record's part of its stock's yearly weight.
    """
    group, year = ["agency_species_code", "agency_gear_code", "retained_or_discarded"], [*config.STOCK_CODE, "year"]
    columns = list(dict.fromkeys([*group, *year, "weight_posted"]))
    current = cut_lineage(latest_rows(ledger, columns))
    logs = current.where("weight_posted > 0").withColumn("_x", F.ln("weight_posted"))
    logs = null_safe_join(logs, group_medians(logs, group, "_x", "_m"), group, "inner").withColumn("_far", F.abs(F.col("_x") - F.col("_m")))
    spread = group_medians(logs, group, "_far", "_s").where("_s > 0")
    suspect = null_safe_join(logs, spread, group, "inner").where(F.col("_far") > factor * F.col("_s"))
    totals = current.groupBy(*year).agg(F.sum("weight_posted").alias("_total"))
    return null_safe_join(suspect, totals, year, "left").select(
        "record_id", "posted_at", "weight_posted", F.exp("_m").alias("typical_mt"), ((F.col("_x") - F.col("_m")) / F.col("_s")).alias("deviation"),
        F.when(F.col("_total") != 0, F.col("weight_posted") / F.col("_total")).alias("year_share"))


def revision_impact(ledger: DataFrame) -> DataFrame:
    """First-posted against current catch of revised records, per stock-year.

    A revised record has two or more distinct versions; each of its two
    versions counts under its own year, stock and weight.
    """
    version = F.struct("posted_at", "weight_posted", "year", *config.STOCK_CODE)
    # Rows with equal record and time are copies, so two versions differ in time.
    revised = ledger.groupBy("record_id").agg(F.min(version).alias("_first"), F.max(version).alias("_latest")) \
        .where(F.col("_first.posted_at") < F.col("_latest.posted_at"))
    ends = revised.select(F.posexplode(F.array("_first", "_latest"))).select((F.col("pos") == 0).alias("_is_first"), "col.*")
    keys = [*config.STOCK_CODE, "year"]
    return ends.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(F.col("_is_first"), F.col("weight_posted"))), F.lit(0.0)).alias("first_mt"),
        F.coalesce(F.sum(F.when(~F.col("_is_first"), F.col("weight_posted"))), F.lit(0.0)).alias("current_mt"),
    )
