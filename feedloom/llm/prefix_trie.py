"""The trie of conversation beginnings: what conversations share from their first turn on.

A node stands for a distinct sequence of first turns. Its members are the
conversations that start with it. Where many do, their common turns need to be
stored, encoded or cached only once; ``saved_bytes`` says how much that saves.

The trie is peeled by truncation. From the greatest depth upwards, conversations
that end at a depth join the nodes that survived from below, each node's figures
become final, its last turn is stripped, and what is now equal is grouped again.

Sequences are named by chained hashes, so texts are read once and never moved.
The first ``LEVELS`` depths, where a node may have any number of children, are
peeled by one Spark aggregation each. Below them, the nodes under one beginning of
``LEVELS`` turns are peeled by one task as a stream that holds two depths at a time.

Defined results: turns run by number (missing numbers first), then role and
text; a missing role or text is empty; repeated rows are turns like any other;
rows without a conv_id form one conversation that has no id to show; an empty
table has no nodes; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .store import stored

LEVELS = 16
# Ids of conversations are joined in pieces of at most 2**PIECE_BITS before they are hashed.
PIECE_BITS = 12
ROOT = b"root"

TRUNCATED = "conv_id long, depth int, node binary, parent binary, top binary, bytes long, ends boolean"
NODES = ("node binary, parent binary, depth int, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long")
FIGURES = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]


def _truncations(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Names each beginning of each conversation; ``top`` names its first ``levels`` turns."""
    depth, node, top = 0, ROOT, ROOT
    for batch in batches:
        depths, nodes, parents, tops = [], [], [], []
        for place, turn in zip(batch.column("place").to_pylist(), batch.column("turn").to_pylist()):
            if place == 0:
                depth, node, parent, top = 0, ROOT, None, ROOT
            else:
                depth, parent = depth + 1, node
                node = hashlib.blake2b(parent + turn, digest_size=16).digest()
                top = node if depth <= levels else top
            depths.append(depth)
            nodes.append(node)
            parents.append(parent)
            tops.append(top)
        yield pa.record_batch([batch.column("conv_id"), pa.array(depths, pa.int32()), pa.array(nodes, pa.binary()),
                               pa.array(parents, pa.binary()), pa.array(tops, pa.binary()), batch.column("bytes"),
                               batch.column("ends")],
                              names=["conv_id", "depth", "node", "parent", "top", "bytes", "ends"])


def truncations(turns: DataFrame, conversations: DataFrame | None = None, levels: int = LEVELS) -> DataFrame:
    """Every conversation cut after each of its turns, and before the first.

    ``conversations`` names all of them, also those without turns.
    """
    empty = F.lit("")
    role, text = F.coalesce("role", empty), F.coalesce("text", empty)
    order = Window.partitionBy("conv_id").orderBy("turn", role, text)
    name = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.withColumns({"_place": F.row_number().over(order), "_name": name, "_bytes": F.octet_length(text)})
    rows = rows.select(F.col("conv_id").cast("long"), F.col("_place").alias("place"), F.col("_name").alias("turn"),
                       F.col("_bytes").cast("long").alias("bytes"))
    ids = (conversations or turns).select(F.col("conv_id").cast("long")).distinct()
    starts = ids.select("conv_id", F.lit(0).alias("place"), F.lit(None).cast("binary").alias("turn"),
                        F.lit(0).cast("long").alias("bytes"))
    by_place = Window.partitionBy("conv_id").orderBy("place")
    return (rows.unionByName(starts).repartition("conv_id")
                .withColumn("ends", F.lead("place").over(by_place).isNull())
                .sortWithinPartitions("conv_id", "place").mapInArrow(partial(_truncations, levels), TRUNCATED))


def _peel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Figures of nodes that come by falling depth within each ``top``."""
    place, stripped, survivors = None, {}, {}
    names = [field.split()[0] for field in NODES.split(", ")]
    types = [pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 5]
    for batch in batches:
        out = []
        columns = (batch.column(c).to_pylist() for c in ("top", "depth", "node", "parent", "bytes", "conv_id", "n_convs"))
        for top, depth, node, parent, size, first, n in zip(*columns):
            if (top, depth) != place:
                # What was stripped at the depth below survives here; another beginning starts anew.
                survivors = stripped if place == (top, depth + 1) else {}
                place, stripped = (top, depth), {}
            below_first, below_n, children, leaves, saved = survivors.pop(node, (None, 0, 0, 0, 0))
            first = min((i for i in (first, below_first) if i is not None), default=None)
            n, leaves = n + below_n, leaves or 1
            saved += (n - 1) * size
            out.append((node, parent, depth, first, n, children, leaves, saved))
            held = stripped.get(parent, (None, 0, 0, 0, 0))
            first = min((i for i in (first, held[0]) if i is not None), default=None)
            stripped[parent] = (first, held[1] + n, held[2] + 1, held[3] + leaves, held[4] + saved)
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)


def _level(ended: DataFrame, below: DataFrame | None, depth: int) -> DataFrame:
    """The nodes of one depth: conversations cut here, merged with what survives from the depth below."""
    none = F.lit(0).cast("long")
    rows = ended.select("node", "parent", "bytes", "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"),
                        none.alias("saved_bytes"))
    if below is not None:
        rows = rows.unionByName(below.select(
            F.col("parent").alias("node"), F.lit(None).cast("binary").alias("parent"), none.alias("bytes"), "conv_id",
            "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_bytes"))
    merged = rows.groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("bytes").alias("bytes"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in FIGURES[1:]])
    return merged.select(
        "node", "parent", F.lit(depth).alias("depth"), "conv_id", "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
        (F.col("saved_bytes") + (F.col("n_convs") - 1) * F.col("bytes")).alias("saved_bytes"))


def trie_nodes(cut: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes with their figures, from the result of ``truncations`` with the same ``levels``.

    ``conv_id`` is a node's smallest member; leaves and saved bytes cover its whole subtree.
    """
    ends = F.col("ends")
    distinct = cut.groupBy("depth", "node", "parent", "top", "bytes").agg(
        F.min(F.when(ends, F.col("conv_id"))).alias("conv_id"), F.count_if(ends).alias("n_convs"))
    distinct = stored(distinct.withColumn("level", F.least("depth", F.lit(levels + 1))), "truncations", by="level")
    deepest = distinct.agg(F.max("level")).first()[0]
    if deepest is None:
        return distinct.sparkSession.createDataFrame([], NODES)
    nodes, below = [], None
    if deepest > levels:
        deep = distinct.where(F.col("level") > levels).repartition("top").sortWithinPartitions("top", F.desc("depth"))
        nodes.append(stored(deep.mapInArrow(_peel, NODES), "deep-nodes"))
        below = nodes[0].where(F.col("depth") == levels + 1)
    for depth in range(min(deepest, levels), -1, -1):
        below = stored(_level(distinct.where(F.col("level") == depth), below, depth), "nodes")
        nodes.append(below)
    return reduce(DataFrame.unionByName, nodes)


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A checksum per node over its pieces, which come in order."""
    node, text = None, None

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([n for n, _ in found], pa.binary()), pa.array([h for _, h in found])],
                               names=["node", "ends_sha256"])

    for batch in batches:
        found = []
        for own, piece in zip(batch.column("node").to_pylist(), batch.column("piece").to_pylist()):
            if own != node:
                if text:
                    found.append((node, text.hexdigest()))
                node, text, separator = own, hashlib.sha256(), b""
            if piece:
                text.update(separator + piece.encode())
                separator = b","
        if found:
            yield rows(found)
    if text:
        yield rows([(node, text.hexdigest())])


def ending_checksums(cut: DataFrame) -> DataFrame:
    """Per node where conversations end: the SHA-256 of their ids, ascending and joined by commas."""
    pieces = (cut.where("ends").groupBy("node", F.shiftright("conv_id", PIECE_BITS).alias("at"))
                 .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("piece")))
    return (pieces.repartition("node").sortWithinPartitions("node", "at")
                  .mapInArrow(_hash_pieces, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, levels: int = LEVELS) -> DataFrame:
    """One row per node, named by its smallest member and depth, with its parent and what it saves."""
    cut = stored(truncations(turns, conversations, levels), "cut")
    nodes = trie_nodes(cut, levels)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(parents, "parent", "left").join(ending_checksums(cut), "node", "left")
                 .select("conv_id", "depth", "parent_conv_id", *FIGURES[1:],
                         F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
