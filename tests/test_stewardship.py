"""Stewardship jobs that must fail closed, and the normalised matching keys."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from martlet.functions.text import email_key, isbn_key
from martlet.plans import stewardship
from martlet.sources.reader import SchemaMismatch, Sources


def test_landing_fails_before_writing_on_a_schema_mismatch(spark, small, tmp_path):
    exports = tmp_path / "exports"
    exports.mkdir()
    for table in Path(small).glob("*.parquet"):
        if table.name != "book_author.parquet":
            shutil.copyfile(table, exports / table.name)
    bad = spark.read.parquet(f"{small}/book_author.parquet").withColumn("book_id", F.col("book_id").cast("string"))
    bad.write.parquet(str(exports / "book_author.parquet"))
    shared = Path(spark.conf.get("spark.checkpoint.dir")) / "martlet"
    before = sorted(shared.glob("landing-*")) if shared.exists() else []
    with pytest.raises(SchemaMismatch):
        stewardship.ingest_source_tables(spark, str(exports))
    after = sorted(shared.glob("landing-*")) if shared.exists() else []
    assert after == before


@pytest.mark.parametrize("changed", ["CAST(author_id AS STRING) AS author_id", "author_id, 1 AS extra"])
def test_one_differing_part_file_fails_the_read(spark, small, tmp_path, changed):
    good = spark.read.parquet(f"{small}/book_author.parquet")
    folder = str(tmp_path / "book_author.parquet")
    good.write.parquet(folder)
    good.selectExpr("book_id", *changed.split(", ")).write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        Sources(spark, str(tmp_path)).table("book_author")


def test_matching_keys(spark):
    # Made up for the test: e-mails and ISBNs with padding, case and hyphens.
    df = spark.createDataFrame(
        [(" Ann@X.org ", "978-1-4028-9462-6"), ("ann@x.org", "9781402894626"), ("  ", "97814028946"), (None, None)],
        "email string, isbn string",
    )
    got = [(r["e"], r["i"]) for r in df.select(email_key(F.col("email")).alias("e"),
                                               isbn_key(F.col("isbn")).alias("i")).collect()]
    assert got == [("ann@x.org", "9781402894626"), ("ann@x.org", "9781402894626"), (None, None), (None, None)]
