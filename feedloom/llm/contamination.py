"""Finding benchmark items inside documents, so that tests stay unseen.

An item is in a document if the document holds at least ``CONTAINED`` of its
distinct shingles (five consecutive words). Items are partitioned by size: each
class of sizes has a MinHash sketch, the item's shingles with the smallest hashes,
just long enough that a document holding the needed share of any item in the
class must hold one of them. So a long document is searched with a few hashes per
item and no item is missed. Exact shingles then verify each candidate.

Words are runs of letters and digits in lower case; punctuation and white space
between them don't matter.

Defined results: NULL and empty texts hold no items; items with fewer words than
a shingle are not searched; repeated items are found one by one; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .store import hinted, stored

SHINGLE_WORDS = 5
CONTAINED = 0.8


def _words(text: str) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: str, of) -> Column:
    """``of`` applied to each run of SHINGLE_WORDS words."""
    starts = F.when(F.size(words) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(words) - SHINGLE_WORDS))
    return F.transform(F.coalesce(starts, F.expr("cast(array() as array<int>)")),
                       lambda i: of(*[F.get(F.col(words), i + k) for k in range(SHINGLE_WORDS)]))


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def _items(benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The items' shingles, and the sketches that find them."""
    items = (benchmark.select(F.col("item_id"), _words("text").alias("words"))
                      .select("item_id", F.array_distinct(_shingles("words", _joined)).alias("shingles"),
                              F.array_sort(F.array_distinct(_shingles("words", F.xxhash64))).alias("hashes"))
                      .filter(F.size("shingles") > 0)
                      .withColumn("item", F.monotonically_increasing_id()))
    items = stored(items, "items")
    # The largest item of a size class may lack this many shingles and still count as found.
    largest = F.pow(2, F.ceil(F.log2(F.size("hashes"))))
    sketch = F.slice("hashes", 1, (F.floor(largest * (1 - CONTAINED)) + 1).cast("int"))
    return items.select("item", "item_id", "shingles"), items.select("item", F.explode(sketch).alias("hash"))


def contained_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and containment (from CONTAINED to 1) of every item found in a document."""
    items, sketches = _items(benchmark)
    sketches = stored(sketches, "sketches")
    words = docs.select("doc_id", _words("text").alias("words"))
    hashes = words.select("doc_id", F.explode(_shingles("words", F.xxhash64)).alias("hash"))
    pairs = stored(hashes.join(hinted(sketches, 32), "hash").select("doc_id", "item").distinct(), "candidates")
    pairs = pairs.withColumnRenamed("doc_id", "found_in")
    # Rows without a doc_id are searched like any other.
    same = F.col("doc_id").eqNullSafe(F.col("found_in"))
    texts = (docs.join(hinted(pairs.select("found_in").distinct(), 32), same, "left_semi")
                 .select("doc_id", _words("text").alias("words"))
                 .select("doc_id", F.array_distinct(_shingles("words", _joined)).alias("held")))
    share = F.size(F.array_intersect("shingles", "held")) / F.size("shingles")
    return (texts.join(hinted(pairs, 32), same).join(items, "item")
                 .select("doc_id", "item_id", share.alias("containment"))
                 .filter(F.col("containment") >= CONTAINED))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of its shingles found there."""
    return contained_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
