"""Round trips of the CSV and partitioned reports."""

from __future__ import annotations

import os
import uuid

import pytest

from catchrank import schemas
from catchrank.sources.files import csv_scan, csv_sink, partitioned_sink, read_table
from catchrank.sources.tables import lookup_scan


def test_csv_round_trip_keeps_nulls_commas_quotes_blanks_and_doubles(spark, scratch):
    rows = [("rockfish, other (mixed)", 'say "no"', 1e-05, None),
            ("trailing blank ", None, 0.1 + 0.2, 3),
            ("Névé", "", 12345678.123456789, 0)]
    frame = spark.createDataFrame(rows, "name string, note string, v double, n bigint")
    path = f"{scratch}/csv-{uuid.uuid4().hex}"
    csv_sink(frame, path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1
    back = sorted(csv_scan(spark, path, frame.schema).collect(), key=lambda r: r["name"])
    want = sorted(rows, key=lambda r: r[0])
    for got, exp in zip(back, want):
        assert got["name"] == exp[0]
        assert got["note"] == (exp[1] or None)  # empty text reads back as missing
        assert got["v"] == exp[2] and got["n"] == exp[3]


def test_partitioned_sink_one_folder_per_key(spark, scratch):
    rows = [("GOA", "rockfish, dusky", 1.0), ("GOA", "Névé sandfish", 2.0), ("BSAI", "rockfish, dusky", 3.0)]
    frame = spark.createDataFrame(rows, "fmp_area string, species_name string, v double")
    path = f"{scratch}/parts-{uuid.uuid4().hex}"
    partitioned_sink(frame, path, ["fmp_area", "species_name"])
    def visible(folder):
        return sorted(n for n in os.listdir(folder) if not n.startswith((".", "_")))

    assert visible(path) == ["fmp_area=BSAI", "fmp_area=GOA"]
    assert len(visible(f"{path}/fmp_area=GOA")) == 2
    back = read_table(spark, path, frame.schema).select(*frame.columns).collect()
    assert sorted(map(tuple, back)) == sorted(rows)


def test_lookup_scan_reads_csv_and_parquet_exports_by_name(spark, scratch):
    # Columns in another order than the schema, an extra column, and NA.
    rows = [("yes", "yes", None, 2.8, "GOA", "octopus", 100, "OCTO", "x"),
            ("no", None, 4.0, None, "BSAI", "sole, rock", 101, "FLAT", "y")]
    flags = ("teleost", "dominance")
    frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in flags)
                                  + ", cycle_yrs double, psa_new double, fmp_area string, species_name string, "
                                  "agency_species_code bigint, species_group_code string, note string")
    base = f"{scratch}/lookup-{uuid.uuid4().hex}"
    csv_sink(frame, f"{base}/register.csv")
    frame.write.parquet(f"{base}/register.parquet")
    wanted = schemas.REGISTER
    present = [f for f in wanted.fields if f.name in frame.columns]
    want = sorted(tuple(r[f.name] for f in present) for r in frame.collect())
    for path in (f"{base}/register.csv", f"{base}/register.parquet"):
        narrowed = type(wanted)(present)
        got = lookup_scan(spark, path, narrowed)
        assert got.schema == narrowed
        assert sorted(map(tuple, got.collect())) == want
    with pytest.raises(ValueError, match="lacks required columns"):
        lookup_scan(spark, f"{base}/register.parquet", wanted)


def test_pushed_allow_list_filter_selects_what_the_semi_join_selects(spark, small):
    from catchrank.operators.extract import allowlist_pairs, allowlist_semi_join
    from catchrank.sources.jdbc import allowed_codes_predicate
    from catchrank.sources.tables import Tables

    t = Tables(spark, small)
    allowed = {}
    for row in allowlist_pairs(t.register()).collect():
        if row["fmp_area"] is not None and row["agency_species_code"] is not None:
            allowed.setdefault(row["fmp_area"], []).append(row["agency_species_code"])
    cols = ["record_id", "posted_at", "fmp_area", "agency_species_code"]
    pushed = t.ledger().where(allowed_codes_predicate("fmp_area", "agency_species_code", allowed)).select(*cols)
    joined = allowlist_semi_join(t.ledger(), t.register()).select(*cols)
    assert pushed.count() > 0
    assert pushed.exceptAll(joined).count() == 0 and joined.exceptAll(pushed).count() == 0
    assert t.ledger().where(allowed_codes_predicate("fmp_area", "agency_species_code", {})).count() == 0


def test_partitioned_database_read_needs_its_bounds(spark):
    from catchrank.sources.jdbc import jdbc_scan

    # Rejected before any connection is opened; the address is made up.
    with pytest.raises(ValueError, match="lower_bound"):
        jdbc_scan(spark, "jdbc:postgresql://db.invalid/catch", "ledger", ["record_id"],
                  partition_column="record_id", lower_bound=0, num_partitions=8)


def test_lookup_scan_reads_headers_as_people_write_them(spark, scratch):
    frame = spark.createDataFrame([("GOA", "4.0"), ("BSAI", None)], "`FMP Area` string, `Cycle-Yrs` string")
    schema = type(schemas.REGISTER)([schemas.REGISTER["fmp_area"], schemas.REGISTER["cycle_yrs"]])
    path = f"{scratch}/headers-{uuid.uuid4().hex}.csv"
    csv_sink(frame, path)
    assert sorted(map(tuple, lookup_scan(spark, path, schema).collect()), key=str) == [("BSAI", None), ("GOA", 4)]
    csv_sink(frame.fillna({"Cycle-Yrs": "4.5"}), path)
    with pytest.raises(Exception, match="cycle_yrs must hold whole numbers: 4.5"):
        lookup_scan(spark, path, schema).collect()
