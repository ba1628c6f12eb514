"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint has 64 bits; a bit is set if over half of the hashes of the
document's word shingles have it set. Equal fingerprints are one row from
then on, however many documents share them. Two fingerprints that differ in
at most ``distance`` bits agree in one of ``distance + 1`` blocks of bits, so
each fingerprint is rotated to put each block first in turn, and rotated
fingerprints with an equal first block form the top of a binary trie. In each
trie, pairs of nodes are traversed together: differing bits add up on the way
down and a pair is dropped when they exceed the distance.

Linked fingerprints form components (alternating large-star and small-star
steps), and a document's component is the smallest doc_id in it.

Defined results: NULL and empty texts have fingerprint zero, which links like
any other; fewer words than a shingle count as one shingle; rows with equal
doc_id are kept as they are; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .graph import components
from .store import stored
from .words import text_chunks

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Shingles whose bits are unpacked at once.
BIT_ROWS = 1 << 16
# Fingerprints that a task joins at once; a trie larger than this is split by deeper blocks.
TRIE_ROWS = 1 << 18


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as an unsigned number."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        parts = [b" ".join(words)]
    else:
        parts = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(p, HASH_SEED) for p in parts], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), BIT_ROWS):
        rows = hashes[at:at + BIT_ROWS].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number) of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in text_chunks(batches):
            bits = np.array([fingerprint(t, shingle) for t in b.column("text").to_pylist()], dtype=np.uint64)
            yield pa.record_batch([b.column("doc_id").cast(pa.int64()), pa.array(bits.view(np.int64))],
                                  names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(rows, "doc_id long, bits long")


def close_pairs(values: np.ndarray, depth: np.ndarray | int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sorted, distinct 64-bit numbers that differ in 1 to ``distance`` bits.

    Only numbers that agree in their first ``depth`` bits are paired. The
    numbers are the leaves of a binary trie; a node is the range of leaves
    that share a prefix.
    """
    n = len(values)
    top = values >> np.uint64(64 - depth) if depth else np.zeros(n, dtype=np.uint64)
    edges = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1], [True]))) if n else np.zeros(1, dtype=int)
    a0, a1 = edges[:-1], edges[1:]
    keep = a1 - a0 > 1
    a0, a1 = a0[keep], a1[keep]
    b0, b1, off = a0, a1, np.zeros(len(a0), dtype=np.int8)
    left: list[np.ndarray] = []
    right: list[np.ndarray] = []
    for level in range(depth, 64):
        if not len(a0):
            break
        ones = np.concatenate(([0], np.cumsum((values >> np.uint64(63 - level)) & np.uint64(1), dtype=np.int64)))
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        other = ~same
        parts = [(a0, a, b0, b, off), (a, a1, b, b1, off), (a0, a, b, b1, off + 1),
                 (a[other], a1[other], b0[other], b[other], off[other] + 1)]
        a0, a1, b0, b1, off = (np.concatenate(x) for x in zip(*parts))
        keep = (a1 > a0) & (b1 > b0) & (off <= distance) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, off = (x[keep] for x in (a0, a1, b0, b1, off))
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaf], b0[leaf]
        near = np.bitwise_count(values[i] ^ values[j]) <= distance
        left.append(i[near])
        right.append(j[near])
        a0, a1, b0, b1, off = (x[~leaf] for x in (a0, a1, b0, b1, off))
    none = np.zeros(0, dtype=np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _smallest_linked(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of n positions the smallest position linked to it, directly or not."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        np.minimum.at(new, label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _blocks(width: int, parts: int) -> list[int]:
    return [width // parts + (k < width % parts) for k in range(parts)]


def links(distinct: DataFrame, distance: int = MAX_DISTANCE, trie_rows: int = TRIE_ROWS) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    ``distinct`` has one row per fingerprint in ``bits``. A trie yields at
    most one link per fingerprint, not all its pairs. Tries that hold more than
    ``trie_rows`` fingerprints are split by agreeing blocks of the bits below,
    down to ``distance + 1`` levels, so no task gathers a large one.
    """
    spark = distinct.sparkSession
    found = None
    rows = distinct.select("bits", F.col("bits").alias("turned"), F.lit("").alias("path"))
    depth = 0
    for level in range(distance + 1):
        cuts = _blocks(64 - depth, distance + 1)
        if min(cuts) < 2:
            break
        # Put each block of the undecided bits right below the bits that agree already.
        turns = []
        at = 0
        for k, size in enumerate(cuts):
            turns.append(F.struct(_turned(F.col("turned"), depth, at).alias("turned"),
                                  F.concat("path", F.lit(str(k))).alias("path"), F.lit(depth + size).alias("depth")))
            at += size
        rows = (rows.withColumn("t", F.explode(F.array(*turns)))
                    .select("bits", "t.turned", "t.path", "t.depth")
                    .withColumn("top", F.expr("shiftrightunsigned(turned, 64 - depth)")))
        sizes = rows.groupBy("path", "depth", "top").agg(F.count("*").alias("n")).filter(F.col("n") > 1)
        rows = stored(rows.join(sizes, ["path", "depth", "top"]), "tries")
        last = level == distance or min(_blocks(64 - depth - max(cuts), distance + 1)) < 2
        small = rows if last else rows.filter(F.col("n") <= trie_rows)
        part = _trie_links(small, distance)
        found = part if found is None else found.unionByName(part)
        if last:
            break
        rows = rows.filter(F.col("n") > trie_rows)
        if rows.isEmpty():
            break
        depth += min(cuts)
        rows = rows.select("bits", "turned", "path")
    return found if found is not None else spark.createDataFrame([], "a long, b long")


def _turned(value, depth: int, by: int):
    """``value`` with the bits below the first ``depth`` rotated left by ``by``."""
    if not by:
        return value
    width = 64 - depth
    mask = (1 << width) - 1
    signed = mask - (1 << 64) if mask >> 63 else mask
    low = value.bitwiseAND(F.lit(signed).cast("long"))
    high = value.bitwiseAND(F.lit(~signed).cast("long"))
    turned = F.shiftleft(low, by).bitwiseOR(F.shiftrightunsigned(low, width - by))
    return high.bitwiseOR(turned.bitwiseAND(F.lit(signed).cast("long")))


def _trie_links(rows: DataFrame, distance: int) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= TRIE_ROWS:
                whole = pa.Table.from_batches(held).combine_chunks()
                keys = [whole[c].to_numpy() for c in ("depth", "top")] + [whole["path"].to_numpy(zero_copy_only=False)]
                last = np.ones(whole.num_rows, dtype=bool)
                for k in keys:
                    last &= k == k[-1]
                cut = int(np.argmax(last))
                if cut:
                    yield from pairs(whole.slice(0, cut))
                held = whole.slice(cut).combine_chunks().to_batches()
        if held:
            yield from pairs(pa.Table.from_batches(held))

    def pairs(table: pa.Table) -> Iterator[pa.RecordBatch]:
        path, depth = table["path"].to_numpy(zero_copy_only=False), table["depth"].to_numpy()
        turned, bits = table["turned"].to_numpy().view(np.uint64), table["bits"].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], (path[1:] != path[:-1]), [True])))
        for lo, hi in zip(edges[:-1], edges[1:]):
            order = np.argsort(turned[lo:hi])
            values, own = turned[lo:hi][order], bits[lo:hi][order]
            i, j = close_pairs(values, int(depth[lo]), distance)
            low = own[_smallest_linked(len(values), i, j)]
            linked = low != own
            yield pa.record_batch([pa.array(own[linked]), pa.array(low[linked])], names=["a", "b"])

    return (rows.select("path", "depth", "top", "turned", "bits")
                .repartition("path", "top")
                .sortWithinPartitions("path", "top")
                .mapInArrow(join, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id."""
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct")
    linked = components(links(distinct, distance))
    roots = (distinct.join(linked, distinct.bits == linked.node, "left")
                     .select("bits", "first_doc", F.coalesce("root", "bits").alias("root")))
    smallest = roots.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    by_bits = roots.join(smallest, "root").select("bits", "component_id")
    return (marked.join(by_bits, "bits")
                  .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def document_fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, two differing bits at most."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
