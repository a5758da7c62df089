"""Exchanges that grow with their input.

A join or an aggregate deals its rows to ``spark.sql.shuffle.partitions``
tasks, however many rows there are. On large tables each task then sorts more
than its memory holds and spills. A load therefore asks for enough partitions
for its own input while it runs. Adaptive execution still merges small
partitions and splits those with a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# Orders, with their lines and events, that one task gets on average, and bytes up to which partitions are merged.
TASK_ORDERS, TASK_BYTES = 100_000, "16m"

PARTITIONS, MERGED = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Splits a join with a hot key also where later steps rely on its partitions and then need an exchange of their own.
SPLIT = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_lock = Lock()
_loads = 0
_before: dict[str, str | None] = {}


def _set(spark: SparkSession, name: str, value: str) -> None:
    _before.setdefault(name, spark.conf.get(name, None))
    spark.conf.set(name, value)


@contextmanager
def enough_tasks(spark: SparkSession, orders: int) -> Iterator[None]:
    """Inside, exchanges have at least one partition for each ``TASK_ORDERS`` of ``orders``.

    Loads that run side by side share the larger number. The last one to end
    gives the session back the settings it had. A small load changes nothing,
    and a size for merging that the session has chosen itself stays.
    """
    global _loads
    wanted = -(-orders // TASK_ORDERS)
    with _lock:
        _loads += 1
        now = spark.conf.get(PARTITIONS)
        if now.isdigit() and wanted > int(now):
            _set(spark, PARTITIONS, str(wanted))
        if wanted > 1 and spark.conf.get(MERGED, None) is None:
            _set(spark, MERGED, TASK_BYTES)
        if wanted > 1:
            _set(spark, SPLIT, "true")
    try:
        yield
    finally:
        with _lock:
            _loads -= 1
            if not _loads:
                for name, value in _before.items():
                    spark.conf.unset(name) if value is None else spark.conf.set(name, value)
                _before.clear()
