"""Mixing sources to target weights by budgets that run down a tree.

The tree's levels are domain, language and source. A total number of tokens is
shared out from the root: each node's budget goes to its children by their
weights, but no child gets more than its documents can give in ``max_epochs``
passes. What one child can't take goes to its siblings first; only what a whole
subtree can't take goes back to the level above.

A leaf reads its documents in epochs, each in its own seeded order, and takes the
prefix of that stream that fills its budget. So whole epochs take every document,
and the last one takes documents up to the budget. The running totals of the last
epoch are summed in buckets of the order, so a leaf with much of the corpus is
spread over many tasks.

Defined results: NULL domains, languages and sources are nodes named "unknown";
documents without tokens never enter the mixture; a name without a weight weighs
half as much as the lightest sibling that has one, or as much as the others if none
has; rows with equal doc_id are taken one by one; an empty table gives an empty
result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..sources.tables import read_table
from .store import stored

LEVELS = ("domain", "lang", "source")
MAX_EPOCHS = 4
SEED = 17
# What a name without a weight weighs, as a share of its lightest sibling that has one.
UNLISTED = 0.5
# The bulk crawl is a domain of its own; all other sources are curated.
BULK_SOURCES = ("src0",)
WEIGHTS = {("bulk",): 0.4, ("curated",): 0.6,
           **{(d, lang): w for d in ("bulk", "curated")
              for lang, w in (("en", 0.55), ("de", 0.15), ("fr", 0.15), ("es", 0.15))}}


def leaves(docs: DataFrame, domain: Column) -> DataFrame:
    """Each document's place in the tree and its number of tokens (words)."""
    named = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n)
             for n, c in zip(LEVELS, (domain, F.col("lang"), F.col("source")))]
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    return docs.select("doc_id", *named, tokens.alias("tokens")).filter("tokens > 0")


def budgets(supply: DataFrame, total: int | None, weights: dict[tuple[str, ...], float],
            max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The tokens that each leaf of ``supply`` (levels, tokens, documents) is to give.

    ``total`` defaults to the tokens of all documents.
    """
    spark = supply.sparkSession
    rows = [("/".join(k), len(k), float(w)) for k, w in weights.items()]
    given = spark.createDataFrame(rows, "path string, depth int, weight double")
    supply = supply.withColumn("most", F.col("tokens") * max_epochs)
    if total is None:
        total = supply.agg(F.sum("tokens").alias("n")).first().n or 0
    level = None
    above: list[str] = []
    for depth, name in enumerate(LEVELS, 1):
        here = [*above, name]
        nodes = supply.groupBy(*here).agg(F.sum("most").cast("double").alias("most"))
        lightest = F.min(F.when(F.col("weight") > 0, F.col("weight"))).over(Window.partitionBy(*above))
        nodes = (nodes.withColumn("path", F.concat_ws("/", *here))
                      .join(F.broadcast(given.filter(F.col("depth") == depth).drop("depth")), "path", "left")
                      .withColumn("weight", F.coalesce("weight", lightest * UNLISTED, F.lit(1.0)))
                      .filter("weight > 0"))
        nodes = nodes.join(level, above) if above else nodes.withColumn("budget", F.lit(float(total)))
        # Children fill up in the order of capacity by weight; the highest water level is the true one.
        order = Window.partitionBy(*above).orderBy(F.col("most") / F.col("weight"), name)
        before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
        water = (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
        nodes = nodes.withColumn("water", water).withColumn("water", F.max("water").over(Window.partitionBy(*above)))
        level = nodes.select(*here, F.least("most", F.col("water") * F.col("weight")).alias("budget"))
        above = here
    return level.withColumn("budget", F.floor("budget"))


def select_prefixes(placed: DataFrame, wanted: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per document and epoch that the leaves' budgets take.

    ``tokens`` is what the budget takes of the document: all but in the one in
    which the budget ends.
    """
    supply = placed.groupBy(*LEVELS).agg(F.sum("tokens").alias("supply"), F.count("*").alias("documents"))
    plan = (supply.join(wanted, list(LEVELS))
                  .withColumn("epochs", F.expr("budget div supply"))
                  .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("supply"))
                  .withColumn("buckets", F.ceil(F.sqrt("documents"))))
    docs = placed.join(plan, list(LEVELS))
    full = docs.filter("epochs > 0").select(
        "doc_id", *LEVELS, F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)).alias("epoch"), "tokens")
    # A document's place in the order of its leaf's last epoch, from 0 to 1.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "doc_id"), 11) / F.lit(float(1 << 53))
    last = docs.filter("rest > 0").withColumn("place", place).withColumn("bucket", F.floor(F.col("place") * F.col("buckets")))
    in_leaf = Window.partitionBy(*LEVELS).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (last.groupBy(*LEVELS, "bucket").agg(F.sum("tokens").alias("in_bucket"))
                .withColumn("earlier", F.coalesce(F.sum("in_bucket").over(in_leaf), F.lit(0))).drop("in_bucket"))
    in_bucket = (Window.partitionBy(*LEVELS, "bucket").orderBy("place", "doc_id", "tokens")
                       .rowsBetween(Window.unboundedPreceding, -1))
    part = (last.join(sums, [*LEVELS, "bucket"])
                .withColumn("start", F.col("earlier") + F.coalesce(F.sum("tokens").over(in_bucket), F.lit(0)))
                .filter("start < rest")
                .select("doc_id", *LEVELS, F.col("epochs").alias("epoch"),
                        F.least("tokens", F.col("rest") - F.col("start")).alias("tokens")))
    return full.unionByName(part)


def mix(docs: DataFrame, domain: Column, weights: dict[tuple[str, ...], float], total: int | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """doc_id, the leaf's levels, epoch and tokens of everything that enters the mixture."""
    placed = stored(leaves(docs, domain), "leaves")
    supply = placed.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"))
    return select_prefixes(placed, budgets(supply, total, weights, max_epochs), seed)


def source_domain() -> Column:
    return F.when(F.col("source").isin(*BULK_SOURCES), "bulk").when(F.col("source").isNotNull(), "curated")


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents to the target weights, as many tokens as the corpus has."""
    return mix(read_table(spark, base_dir, "documents"), source_domain(), WEIGHTS)
