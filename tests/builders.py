"""Small hand-built input tables for the tests.

All rows are made up for the tests; they only need the columns the rule
under test reads, the rest take plain defaults.
"""

from __future__ import annotations

import datetime

from catchrank import config, schemas

LEDGER_DEFAULTS = {
    "record_id": 1,
    "posted_at": datetime.datetime(2020, 1, 1),
    "year": 2020,
    "fmp_area": "GOA",
    "fmp_subarea": "WG",
    "reporting_area_code": 610,
    "agency_gear_code": "TRW",
    "agency_species_code": 100,
    "species_name": "octopus, giant",
    "species_group_code": "OCTP",
    "retained_or_discarded": "R",
    "weight_posted": 1.0,
    "gf_harvest_sector": "CV",
    "deployment_trip_pk": None,
    "monitoring_status": "AT_SEA",
    "sampling_strata_deployment_category": "FULL",
}

REGISTER_DEFAULTS = {
    "fmp_area": "GOA",
    "agency_species_code": 100,
    "species_name": "octopus, giant",
    "species_group_code": "OCTP",
    "stock": "OTHER",
    "cycle_yrs": 2,
    "psa_new": 1.4,
    **{flag: "no" for flag in config.FLAGS},
}


def ledger(spark, rows: list[dict]):
    """Ledger rows; each row gets its own record id unless one is given."""
    out = []
    for i, row in enumerate(rows):
        full = {**LEDGER_DEFAULTS, "record_id": 1000 + i, **row}
        out.append(tuple(full[f.name] for f in schemas.LEDGER.fields))
    return spark.createDataFrame(out, schemas.LEDGER)


def register(spark, rows: list[dict]):
    out = [tuple({**REGISTER_DEFAULTS, **row}[f.name] for f in schemas.REGISTER.fields) for row in rows]
    return spark.createDataFrame(out, schemas.REGISTER)


def limits(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, schemas.LIMITS)


def catch(spark, rows: list[dict]):
    """Catch-table rows built from ledger defaults plus ``catch_mt``."""
    out = []
    for row in rows:
        full = {**LEDGER_DEFAULTS, "catch_mt": 1.0, **row}
        out.append(tuple(full[f.name] for f in schemas.CATCH.fields))
    return spark.createDataFrame(out, schemas.CATCH)
