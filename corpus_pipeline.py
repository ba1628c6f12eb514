"""From raw documents to token files, in five stages.

1. quality: documents that the quality classifier rejects go.
2. near duplicates: one document of each group stays.
3. decontamination: documents that hold a benchmark item go.
4. mixing: documents enter in the number of epochs that their source's budget allows.
5. tokens: the mixture is written as token files; the result lists their contents.

Each stage takes (spark, docs, base_dir), with the tables of labels and benchmark
items in ``base_dir``, and all but the last return the columns of ``docs``. Every
result is written to the shared folder before the next stage reads it, so a lost
executor costs no more than the running stage.

Stages that look for documents number their input's rows and choose by these
numbers, so repeated and missing doc_ids are rows like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import contamination, mixture, quality, simhash, token_files
from feedloom.llm.store import hinted, stored
from feedloom.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """The rows with a number each (``_row``), stored so that the numbers stay."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def by_row(rows: DataFrame) -> DataFrame:
    """Numbered rows with their number in place of the doc_id."""
    return rows.withColumn("doc_id", F.col("_row"))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_on_labels(docs, read_table(spark, base_dir, "labels"))
    return docs.filter(quality.quality_score(model) >= quality.KEEP_SCORE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that with the smallest doc_id."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(by_row(rows)).select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = stored(rows.select("_row", "doc_id").join(groups, "_row")
                      .groupBy("component_id").agg(first.alias("first")).select("first._row"), "kept")
    return rows.join(hinted(kept, 16), "_row", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows = numbered(docs)
    found = contamination.contained_items(by_row(rows), read_table(spark, base_dir, "benchmark"))
    gone = stored(found.select(F.col("doc_id").alias("_row")).distinct(), "contaminated")
    return rows.join(hinted(gone, 16), "_row", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mixture takes them; the one in which a budget ends is taken whole."""
    rows = numbered(docs)
    taken = mixture.mix(by_row(rows), mixture.source_domain(), mixture.WEIGHTS)
    taken = taken.groupBy(F.col("doc_id").alias("_taken_id")).agg(F.countDistinct("epoch").alias("_taken_epochs"))
    taken = stored(taken, "mixture")
    return (rows.join(hinted(taken, 32), F.col("_row") == F.col("_taken_id"))
                .withColumn("_taken_epoch", F.explode(F.sequence(F.lit(1), F.col("_taken_epochs"))))
                .select(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Where each document lies in the token files."""
    return token_files.token_files_of(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.split()[0])
    return docs
