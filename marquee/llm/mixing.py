"""Mix sources to target weights by entropy balancing, with DataFrame operations only.

Every document gets a rate, the number of copies it should have on average. Among all
rates that give each source its target of words and stay below the cap, those with the
least relative entropy to the documents' base rates are ``base * exp(dual)``, cut off at
the cap, with one dual value per source. Newton steps find the duals: a step sums the words
given and their slope per source and moves each dual by the miss over the slope. Rates are then rounded
into whole copies so that each source keeps close to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import ensure_checkpoint_dir

# Weights of the sources in code point order, repeating; null comes last.
WEIGHTS = (5.0, 2.0, 1.0)
# Words of the mix as a multiple of all words, and the most copies of a document.
BUDGET = 1.5
MOST_COPIES = 2
TOLERANCE = 1e-9
MOST_STEPS = 60
# Documents of one size that are ranked together to hand out copies.
RANKED_TOGETHER = 100_000
CORRECTIONS = 4


def word_count(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space ones; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   cap: int = MOST_COPIES) -> DataFrame:
    """Each source's share of the budget by weight, at most ``cap`` times its size.

    What a source can't take goes to the others by weight. With the sources in order of
    size over weight, the full ones come first, so running sums give the level at which
    the rest share out.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1))
    room = cap * F.col("source_size")
    level = Window.orderBy(room / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    full = F.coalesce(F.sum(room).over(level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    share = (budget * F.sum("source_size").over(whole) - full) / open_weight
    levelled = ranked.withColumn("share", share).withColumn("ratio", room / F.col("weight"))
    first = F.min(F.when(F.col("share") <= F.col("ratio"), F.struct("ratio", "share"))).over(whole)
    open_ = F.col("ratio") >= F.col("first.ratio")
    return levelled.withColumn("first", first).withColumn(
        "target", F.when(open_, F.col("first.share") * F.col("weight")).otherwise(room).cast("double")) \
        .select("source", "source_size", "target")


def balanced_duals(classes: DataFrame, targets: DataFrame, cap: int) -> DataFrame:
    """The dual value of each source, by Newton steps over ``classes`` (``source``, ``base``, ``words``)."""
    moments = classes.where("words > 0").join(
        targets.select(F.col("source").alias("of"), "target"), F.col("source").eqNullSafe(F.col("of"))) \
        .drop("of").checkpoint()
    duals = targets.select("source", F.lit(0.0).alias("dual"))
    for _ in range(MOST_STEPS):
        duals = duals.select(F.col("source").alias("of"), "dual")
        rate = F.col("base") * F.exp("dual")
        step = (moments.join(duals, F.col("source").eqNullSafe(F.col("of")))
                .groupBy("source", "dual").agg(
                    F.first("target").alias("target"),
                    F.sum(F.col("words") * F.least(rate, F.lit(float(cap)))).alias("given"),
                    F.sum(F.when(rate <= cap, F.col("words") * rate).otherwise(0.0)).alias("slope")))
        # In logarithms the words given are concave in the dual, so the steps can't swing.
        miss = F.ln(F.col("target") / F.col("given"))
        moved = F.col("dual") + F.when(F.col("slope") > 0, miss * F.col("given") / F.col("slope")).otherwise(0.0)
        duals = step.select("source", moved.alias("dual"), F.abs(miss).alias("error")).checkpoint()
        if (duals.agg(F.max("error")).first()[0] or 0.0) <= TOLERANCE:
            break
    return duals.select("source", "dual")


def _whole_copies(classes: DataFrame, cap: int) -> DataFrame:
    """Copies of each class of equal documents (``docs``, ``size``, ``rate``), near each source's target.

    Running sums of rates are rounded from the longest documents down; then single
    copies of the best fitting size are added or taken away to close what is left.
    """
    down = Window.partitionBy("source_no").orderBy(F.desc("size"), "base")
    total = F.sum(F.col("docs") * F.col("rate"))
    upto = F.round(total.over(down.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    before = F.coalesce(F.round(total.over(down.rowsBetween(Window.unboundedPreceding, -1))), F.lit(0.0))
    classes = classes.withColumn("copies", F.least(upto - before, cap * F.col("docs")).cast("long"))
    for _ in range(CORRECTIONS):
        miss = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(Window.partitionBy("source_no"))
        classes = classes.withColumn("miss", miss)
        possible = F.when(F.col("miss") > 0, F.col("copies") < cap * F.col("docs")).otherwise(F.col("copies") > 0)
        better = possible & (F.col("size") > 0) & (F.col("size") < 2 * F.abs("miss"))
        gap = F.when(better, F.abs(F.abs("miss") - F.col("size")))
        best = F.row_number().over(Window.partitionBy("source_no").orderBy(gap.asc_nulls_last(), F.desc("size"), "base"))
        classes = classes.withColumn("gap", gap).withColumn("best", best).withColumn(
            "copies", F.col("copies") + F.when((F.col("best") == 1) & F.col("gap").isNotNull(),
                                               F.signum("miss")).otherwise(0).cast("long"))
    return classes.drop("miss", "gap", "best")


def mix_sources(docs: DataFrame, source: str = "source", base: Column | None = None,
                weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET, cap: int = MOST_COPIES) -> DataFrame:
    """Copies of every row of ``docs`` (``doc_id``, ``text`` and the ``source`` column).

    Returns ``doc_id``, ``text_key``, ``size`` in words, ``source_size``, ``target``, ``copies`` (0 to ``cap``)
    and ``taken``, the words all copies have. ``base`` is the rate that a document has before
    balancing, 1 by default. Copies are handed out in the order of a hash of id and text, so
    reruns agree. Null and empty texts have no words and one copy; null is a source of its own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    base = F.lit(1.0) if base is None else F.least(base.cast("double"), F.lit(float(cap)))
    sized = docs.select("doc_id", F.col(source).alias("source"), F.xxhash64("text").alias("text_key"),
                        word_count(F.col("text")).alias("size"), base.alias("base")).checkpoint()
    classes = sized.groupBy("source", "base", "size").agg(F.count("*").alias("docs")).checkpoint()
    targets = source_targets(classes.groupBy("source").agg(F.sum(F.col("docs") * F.col("size")).alias("source_size")),
                             weights, budget, cap).checkpoint()
    duals = balanced_duals(classes.groupBy("source", "base").agg(F.sum(F.col("docs") * F.col("size")).alias("words")),
                           targets, cap).withColumnRenamed("source", "of")
    sources = targets.join(duals, F.col("source").eqNullSafe(F.col("of")), "left").drop("of") \
        .withColumnRenamed("source", "of").withColumn("source_no", F.xxhash64("of", F.col("of").isNull()))
    rate = F.least(F.col("base") * F.exp(F.coalesce("dual", F.lit(0.0))), F.lit(float(cap)))
    rounded = _whole_copies(classes.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                            .withColumn("rate", rate), cap) \
        .select(F.col("source").alias("of"), F.col("base").alias("at"), F.col("size").alias("words"), "source_no",
                "docs", "source_size", "target", "copies",
                F.ceil(F.col("docs") / RANKED_TOGETHER).alias("parts"))

    turn = F.xxhash64("doc_id", "text_key")
    ranked = sized.join(rounded, F.col("source").eqNullSafe(F.col("of")) & (F.col("base") == F.col("at"))
                        & (F.col("size") == F.col("words"))) \
        .withColumn("turn", turn).withColumn("part", F.pmod("turn", "parts"))
    kind = ["source_no", "base", "size"]
    parts = ranked.groupBy(*kind, "part").agg(F.count("*").alias("held"))
    earlier = F.sum("held").over(Window.partitionBy(*kind).orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranked = ranked.join(parts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).drop("held"), [*kind, "part"])
    place = F.col("earlier") + F.row_number().over(Window.partitionBy(*kind, "part").orderBy("turn", "doc_id"))
    copies = F.expr("copies div docs") + F.when(F.col("place") <= F.col("copies") % F.col("docs"), 1).otherwise(0)
    return ranked.withColumn("place", place).withColumn("n", F.when(F.col("size") > 0, copies).otherwise(1)).select(
        "doc_id", "text_key", "size", "source_size", "target", F.col("n").cast("int").alias("copies"),
        (F.col("n") * F.col("size")).cast("long").alias("taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document of the corpus."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_key", "copies")
