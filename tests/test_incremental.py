"""The merged catch table equals the batch extract, whatever the split, and
merging the same rows again changes nothing."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from catchrank.operators import extract
from catchrank.plans.incremental import merge_postings, read_catch
from catchrank.sources.tables import Tables
from catchrank.streaming import catch_stream
from tests.compare import diff


def posted(ledger, first, last):
    return ledger.where((F.col("posted_at") > F.to_timestamp_ntz(F.lit(first))) & (F.col("posted_at") <= F.to_timestamp_ntz(F.lit(last))))


def test_merge_in_three_splits_equals_batch(spark, scratch, odd):
    t = Tables(spark, odd)
    ledger, path = t.ledger(), f"{scratch}/merge-{uuid.uuid4().hex}"
    start, *cuts = ["1900-01-01 00:00:00", "2016-01-01 00:00:00", "2021-06-01 00:00:00", "2999-01-01 00:00:00"]
    for first, last in zip([start, *cuts], cuts):
        so_far = posted(ledger, start, last)
        merge_postings(path, posted(ledger, first, last), so_far, t.register())
        assert not diff(read_catch(spark, path).collect(), extract.extract_catch(so_far, t.register()).collect())
    batch = extract.extract_catch(ledger, t.register()).collect()
    # The same rows again, the last ones and all of them.
    for rows in (posted(ledger, cuts[-2], cuts[-1]), ledger):
        merge_postings(path, rows, ledger, t.register())
        assert not diff(read_catch(spark, path).collect(), batch)


def test_late_arrival_of_older_versions(spark, scratch, small):
    t = Tables(spark, small)
    ledger, path = t.ledger(), f"{scratch}/merge-{uuid.uuid4().hex}"
    later = ledger.where(F.col("posted_at") > F.to_timestamp_ntz(F.lit("2019-01-01 00:00:00")))
    merge_postings(path, later, later, t.register())
    merge_postings(path, ledger.exceptAll(later), ledger, t.register())
    assert not diff(read_catch(spark, path).collect(), extract.extract_catch(ledger, t.register()).collect())


def test_small_merge_replaces_touched_years_and_areas_only(spark, scratch, small):
    """A record made up for the test moves from one year to another, and leaves nothing behind."""
    t = Tables(spark, small)
    path = f"{scratch}/merge-{uuid.uuid4().hex}"
    some = t.ledger().where((F.col("year") == 2020) & (F.col("fmp_area") == "GOA"))
    record = extract.allowlist_semi_join(some, t.register()).limit(1).withColumn("record_id", F.lit(-1).cast("bigint"))
    ledger = t.ledger().where("year <> 2022").unionByName(record.withColumn("year", F.lit(2022).cast("bigint")))
    merge_postings(path, ledger, ledger, t.register())
    before = {f"{a}/{b}": os.stat(f"{path}/{a}/{b}").st_ctime_ns for a in os.listdir(path) if "=" in a for b in os.listdir(f"{path}/{a}")}
    moved = record.withColumn("posted_at", F.col("posted_at") + F.expr("interval 1 day"))
    merge_postings(path, moved, ledger.unionByName(moved), t.register())
    after = {cell: os.stat(f"{path}/{cell}").st_ctime_ns for cell in before}
    assert {cell for cell in before if before[cell] != after[cell]} == {"year=2020/fmp_area=GOA", "year=2022/fmp_area=GOA"}
    assert read_catch(spark, path).where("year = 2022").count() == 0
    assert not diff(read_catch(spark, path).collect(), extract.extract_catch(ledger.unionByName(moved), t.register()).collect())


def test_stream_builds_the_table_then_merges(spark, scratch, small, monkeypatch):
    """Only batches after the first look for the years and areas to replace; the first may even be empty."""
    t = Tables(spark, small)
    run, merged = f"{scratch}/stream-{uuid.uuid4().hex}", []
    monkeypatch.setattr(catch_stream, "merge_postings", lambda *given: merged.append(given) or merge_postings(*given))
    cuts = ["1900-01-01 00:00:00", "1900-01-02 00:00:00", "2019-01-01 00:00:00", "2999-01-01 00:00:00"]
    for merges, (first, last) in enumerate(zip(cuts, cuts[1:])):
        posted(t.ledger(), first, last).coalesce(1).write.mode("append").parquet(f"{run}/ledger")
        catch_stream.start_catch_stream(spark, f"{run}/ledger", t.register(), f"{run}/catch", f"{run}/progress").awaitTermination()
        assert len(merged) == merges
        so_far = posted(t.ledger(), cuts[0], last)
        assert not diff(read_catch(spark, f"{run}/catch").collect(), extract.extract_catch(so_far, t.register()).collect())
