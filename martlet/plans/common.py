"""Settings shared by the mart's jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from martlet.sources.store import TableStore, shared_root

# The moment a run stands for. Every job takes it as an argument instead of
# reading the clock, so reruns and tests are reproducible. The default is the
# time the shipped source snapshot was taken.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, 0)

# The high-water marks start here, before any order can exist.
WATERMARK_SEED = dt.datetime(2000, 1, 1, 0, 0, 0)

# Tables whose load progress the mark table tracks.
WATERMARK_TABLES = ("order_history", "cust_order", "customer", "author", "book")


def scratch_store(spark: SparkSession, name: str, root: str | None = None) -> TableStore:
    """A store for one run: ``root`` if given, else a new folder on shared storage."""
    return TableStore(spark, root if root else shared_root(spark, name))
