"""Generic relational steps: naming, projections, filters, null-safe joins,
reshaping and appends.

Stock keys may hold NULL (a ledger row with no group), and NULL keys must
match each other, so the joins here compare keys with ``<=>``.  Spark still
plans these as equi-joins (hash or sort-merge on the key columns).
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catchrank import config


def clean_names(df: DataFrame) -> DataFrame:
    """Column names in unique lower snake_case (``Metric`` -> ``metric``,
    ``T6 HCR-data`` -> ``t6_hcr_data``); a repeated name gets ``_2``, ``_3``."""
    names = []
    for name in df.columns:
        snake = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", name)
        names.append(re.sub(r"[^0-9a-zA-Z]+", "_", snake).strip("_").lower() or "x")
    return df.toDF(*unique_names(names))


def unique_names(names: list[str]) -> list[str]:
    """The names, with ``_2``, ``_3`` after those taken already; case makes no difference."""
    used, given, out = {n.lower() for n in names}, set(), []
    for name in names:
        n, unique = 1, name
        while unique.lower() in (given if n == 1 else used):
            n += 1
            unique = f"{name}_{n}"
        given.add(unique.lower())
        used.add(unique.lower())
        out.append(unique)
    return out


def project_columns(df: DataFrame, keep: list[str] | None = None, drop: list[str] | None = None,
                    rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, then drop, then rename columns."""
    if keep is not None:
        df = df.select(*keep)
    if drop:
        df = df.drop(*drop)
    if rename:
        df = df.withColumnsRenamed(rename)
    return df


def filter_period_area(df: DataFrame, first: int, last: int, areas: str | tuple[str, ...] | list[str],
                       year: str = "year", area: str = "fmp_area") -> DataFrame:
    """Inclusive year range and area equality; NULL never passes."""
    areas = (areas,) if isinstance(areas, str) else tuple(areas)
    return filter_membership(df.where(F.col(year).between(first, last)), **{area: areas})


def filter_equality(df: DataFrame, column: str, value, negate: bool = False) -> DataFrame:
    """``==`` or ``!=`` against a constant; NULL passes neither."""
    return df.where(F.col(column) != value if negate else F.col(column) == value)


def filter_membership(df: DataFrame, **allowed) -> DataFrame:
    """Keep rows whose columns are in the given value sets."""
    conds = [F.col(c).isin(*values) for c, values in allowed.items()]
    return df.where(reduce(lambda a, b: a & b, conds)) if conds else df


def exclude_combination(df: DataFrame, group: str = config.EXCLUDED_GROUP, code: int = config.EXCLUDED_CODE,
                        group_col: str = "species_group_code", code_col: str = "agency_species_code") -> DataFrame:
    """Drop rows of ``code`` booked in ``group``; with three-valued logic a
    NULL group counts as a possible match and is dropped too."""
    hit = (F.col(code_col) == code) & F.coalesce(F.col(group_col) == group, F.lit(True))
    return df.where(~F.coalesce(hit, F.lit(False)))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...],
                   how: str = "left") -> DataFrame:
    """Join on shared key columns where NULL equals NULL.

    The key columns appear once, first from the left side (coalesced with
    the right side for full and right joins), then the other columns.
    """
    keys = list(keys)
    l_alias, r_alias = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    joined = l_alias.join(r_alias, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    if how in ("full", "outer", "full_outer", "fullouter"):
        key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    elif how in ("right", "right_outer", "rightouter"):
        key_cols = [F.col(f"_r.{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(f"_l.{k}").alias(k) for k in keys]
    rest = ([F.col(f"_l.{c}") for c in left.columns if c not in keys]
            + [F.col(f"_r.{c}") for c in right.columns if c not in keys])
    return joined.select(*key_cols, *rest)


def null_safe_full_join(left: DataFrame, right: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """Full join on keys where NULL equals NULL; each key is the left value,
    or the right one for rows only on the right (matched keys are equal, so
    coalescing them is exact, NULL included)."""
    return null_safe_join(left, right, keys, "full")


def broadcast_ids(ids: DataFrame, most: int = 4_000_000) -> DataFrame:
    """Have a written table of one number per row broadcast while it has at
    most ``most`` rows (32 MB), so that joins don't shuffle the wide side; beyond that Spark chooses."""
    return F.broadcast(ids) if ids.count() <= most else ids


def _shared(left: DataFrame, right: DataFrame, on: list[str] | tuple[str, ...] | None) -> list[str]:
    keys = [c for c in left.columns if c in right.columns] if on is None else list(on)
    if not keys:
        raise ValueError("the two tables share no column to join on")
    return keys


def natural_left_join(left: DataFrame, right: DataFrame, on: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Left join on the given columns, or on every column the two tables
    share; missing keys match each other."""
    return null_safe_join(left, right, _shared(left, right, on), "left")


def natural_full_join(left: DataFrame, right: DataFrame, on: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Full join on the given or shared columns, keeping rows of either side
    without a partner; missing keys match each other."""
    return null_safe_full_join(left, right, _shared(left, right, on))


def distinct_keys(df: DataFrame, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Distinct key tuples; NULL is a value of its own."""
    return df.select(*cols).distinct()


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Append by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def sort_rows(df: DataFrame, by: list[str], descending: bool = False) -> DataFrame:
    """Sort with missing values last either way; the keys fully order rows."""
    order = [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in by]
    return df.orderBy(*order)
