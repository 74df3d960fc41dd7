"""Spark-native catch metrics and stock prioritization.

The library turns a large catch ledger and a handful of hand-kept side tables
into per-stock indicators, weighted scores, rankings, leaderboards and rank
sensitivity tables.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark's own relational operators; the ``plans`` package
wires them into runnable jobs that read a folder of tables.
"""

__version__ = "0.1.0"
