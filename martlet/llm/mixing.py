"""Mix sources to target weights by iterative proportional fitting.

Documents are counted into cells, one for each combination of source, language
and topic. Raking multiplies the cells' token weights by one factor for each
source, language and topic in turn until the weighted tokens meet the wanted
share of every level. The weights are scaled to a budget of tokens, which says how
often a cell's documents are wanted: below once they are sampled, above it they
are repeated. So the expected token shares of the sample are the wanted ones, and
a rare cell is repeated instead of thinning out all others. The text is read once
to count and once to sample; all fitting runs over the cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm.tables import read_table, saved

MARGINS = ("source", "lang", "topic")
FLATTEN = 0.9          # wanted share of a level: its own share to this power, scaled to a sum of 1
TOLERANCE = 1e-4       # largest relative error of a level's weighted tokens
NO_LEVEL = "(none)"    # stands for a null source, language or topic


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_topic(tokens: Column) -> Column:
    """A stand-in for a topic where texts carry none: the form that a text's length suggests."""
    return (F.when(tokens < 100, "note").when(tokens < 400, "article").when(tokens < 1500, "report")
            .otherwise("book"))


def flattened_targets(cells: DataFrame, margin: str, power: float = FLATTEN) -> DataFrame:
    """(margin, target): each level's wanted token share, evened out by ``power`` below 1."""
    levels = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    total = levels.agg(F.sum("target")).first()[0]
    return levels.withColumn("target", F.col("target") / F.lit(total))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = TOLERANCE) -> DataFrame:
    """``cells`` with ``weight``: tokens * weight meets the target share of every level of every margin.

    cells: the margin columns and ``tokens`` above 0. targets: a table
    (margin, target) for each margin, covering the levels in ``cells``; their
    shares sum to 1. Fitting goes on while the largest error still falls, so
    targets that contradict each other end at the closest fit reached.
    """
    factors = {m: t.select(m, "target", F.lit(1.0).alias(f"{m}_factor")) for m, t in targets.items()}
    weighted = lambda of: reduce(lambda df, m: df.join(of[m].drop("target"), m), of, cells)
    last = float("inf")
    while True:
        errors = []
        for m in factors:
            others = [F.col(f"{o}_factor") for o in factors if o != m]
            sums = weighted(factors).groupBy(m).agg(
                F.sum(reduce(lambda a, b: a * b, others, F.col("tokens"))).alias("_sum"))
            stepped = saved(factors[m].join(sums, m).withColumn("_old", F.col(f"{m}_factor")).withColumn(
                f"{m}_factor", F.col("target") / F.col("_sum")))
            errors.append(stepped.agg(F.max(F.abs(F.col("_old") * F.col("_sum") / F.col("target") - 1))).first()[0])
            factors[m] = stepped.select(m, "target", f"{m}_factor")
        worst = max(e or 0.0 for e in errors)
        if worst <= tolerance or worst >= last:
            break
        last = worst
    weight = reduce(lambda a, b: a * b, (F.col(f"{m}_factor") for m in factors))
    return weighted(factors).withColumn("weight", weight).select(*cells.columns, "weight")


def given_targets(cells: DataFrame, given: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The wanted ``cells``, and the targets ``given`` for some margins with shares that sum to 1 over these cells.

    A level that its table lacks or gives no share is not wanted.
    """
    tables = {m: saved(t.groupBy(F.coalesce(F.col(m).cast("string"), F.lit(NO_LEVEL)).alias(m))
                       .agg(F.sum("target").cast("double").alias("target")).where("target > 0")) for m, t in given.items()}
    for m, table in tables.items():
        cells = cells.join(table, m, "left_semi")
    cells, found = saved(cells), {}
    for m, table in tables.items():
        held = table.join(cells, m, "left_semi")
        total = held.agg(F.sum("target")).first()[0]
        found[m] = saved(held.withColumn("target", F.col("target") / F.lit(total)))
    return cells, found


def sampling_plan(docs: DataFrame, margins: tuple[str, ...] = MARGINS, power: float = FLATTEN,
                  budget: float | None = None, targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """(margins, tokens, weight, copies) for each cell of ``docs``, which has the margins and ``tokens``.

    copies: how often each document of the cell is wanted on average, so that
    the sample is expected to hold ``budget`` tokens, by default as many as ``docs``.
    targets: a table (margin, target) for any of the margins; the others get
    their own shares, evened out by ``power``. Cells that are not wanted are left out.
    """
    cells = saved(docs.groupBy(*margins).agg(F.sum("tokens").alias("tokens")).where("tokens > 0"))
    own = None if budget is not None else cells.agg(F.sum("tokens")).first()[0]
    cells, wanted = given_targets(cells, targets) if targets else (cells, {})
    if cells.isEmpty():
        return cells.withColumns({"weight": F.lit(0.0), "copies": F.lit(0.0)})
    raked = saved(rake(cells, {
        m: wanted[m] if m in wanted else saved(flattened_targets(cells, m, power)) for m in margins}))
    weighted = raked.agg(F.sum(F.col("tokens") * F.col("weight"))).first()[0]
    return raked.withColumn("copies", F.col("weight") * F.lit(float(own if budget is None else budget) / weighted))


def sample_to_targets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                      lang: str = "lang", power: float = FLATTEN, budget: float | None = None,
                      targets: dict[str, DataFrame] | None = None) -> DataFrame:
    """``docs`` with ``_topic``, ``_tokens``, ``_weight``, ``_probability``, ``_repeats`` and ``_sampled``.

    _repeats: how often the document stands in the sample, which is expected to
    hold ``budget`` tokens, by default as many as ``docs``; _probability: that of
    standing in it at all; _sampled: whether it does. Both depend on its id
    alone, so a rerun takes the same documents and repeated rows share their
    fate. Rows with a null id are judged by their text. Texts without a word
    have no tokens to weigh and are never sampled. Null sources and languages
    form a level each. targets: wanted token shares as a table (source, target),
    (lang, target) or (topic, target) under the margin's name; levels that it
    lacks are not sampled. Margins without one keep their own shares, evened out.
    """
    level = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(NO_LEVEL))
    marked = docs.withColumn("_tokens", n_words(F.col(text)))
    marked = marked.withColumns({
        "_source": level(source), "_lang": level(lang), "_topic": length_topic(F.col("_tokens"))})
    plan = sampling_plan(marked.select(
        F.col("_source").alias("source"), F.col("_lang").alias("lang"), F.col("_topic").alias("topic"),
        F.col("_tokens").alias("tokens")), power=power, budget=budget, targets=targets)
    plan = plan.select(*(F.col(m).alias(f"_{m}") for m in MARGINS),
                       F.col("weight").alias("_weight"), F.col("copies").alias("_copies"))
    draw = F.pmod(F.xxhash64(F.coalesce(F.col(doc_id).cast("string"), F.col(text)), F.lit("sample")),
                  F.lit(1 << 40)) / F.lit(float(1 << 40))
    joined = marked.join(plan, [f"_{m}" for m in MARGINS], "left")
    whole = F.floor("_copies")
    return joined.withColumns({
        "_weight": F.when(F.col("_tokens") > 0, F.coalesce("_weight", F.lit(0.0))).otherwise(0.0),
        "_copies": F.when(F.col("_tokens") > 0, F.coalesce("_copies", F.lit(0.0))).otherwise(0.0),
    }).withColumns({
        "_probability": F.least("_copies", F.lit(1.0)),
        "_repeats": whole + (draw < F.col("_copies") - whole).cast("long"),
    }).withColumn("_sampled", F.col("_repeats") > 0).select(
        *docs.columns, "_topic", "_tokens", "_weight", "_probability", "_repeats", "_sampled")


def repeat_sampled(sampled: DataFrame) -> DataFrame:
    """The rows of ``sampled`` that are in the sample, each as often as its ``_repeats`` says."""
    return sampled.where("_sampled").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats")))).drop("_copy")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its calibrated sampling probability and how often it stands in the sample."""
    found = sample_to_targets(read_table(spark, folder, "documents").select("doc_id", "text", "source", "lang"))
    return found.select(
        "doc_id", "source", "lang", F.col("_topic").alias("topic"), F.col("_tokens").alias("tokens"),
        F.col("_weight").alias("weight"), F.col("_probability").alias("probability"),
        F.col("_repeats").alias("repeats"), F.col("_sampled").alias("sampled"))
