"""Strict readers for the source tables.

A source is read with its declared column names and types. A file whose
columns or types differ fails before anything downstream runs, so a changed
upstream export can never be loaded silently with nulls or truncated values.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlet.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file does not match its declared schema."""


def source_path(source_dir: str, table: str) -> str:
    """Location of one source table inside a folder of Parquet exports."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``location`` and check it against ``schema``.

    Names and types must match exactly (nullability is not compared, because
    Parquet writers differ in what they record). The footers of all part files
    are merged in a Spark job, so an undeclared column or another type in any
    of them fails; a column that only some part files lack reads as NULL there.
    The result has the declared column order, so the physical order of a file
    never leaks into a job.
    """
    try:
        df = spark.read.option("mergeSchema", "true").parquet(location)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"{location}: part files disagree on the type of a column") from error
    found = dict(_describe(df.schema))
    expected = _describe(schema)
    problems = []
    for name, dtype in expected:
        if name not in found:
            problems.append(f"missing column {name} {dtype}")
        elif found[name] != dtype:
            problems.append(f"column {name} is {found[name]}, declared {dtype}")
    extra = sorted(set(found) - {name for name, _ in expected})
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"{location}: " + "; ".join(problems))
    return df.select([name for name, _ in expected])


class Sources:
    """Lazy, schema-checked access to the twelve source tables of one export.

    ``tables`` are given as DataFrames and take the place of the files of the
    same name, for a table that comes from elsewhere or in part.
    """

    def __init__(self, spark: SparkSession, source_dir: str, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}
        for name, df in (tables or {}).items():
            self._frames[name] = df.select(*SOURCE_SCHEMAS[name].names)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(
                self.spark, source_path(self.source_dir, name), SOURCE_SCHEMAS[name]
            )
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SOURCE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
