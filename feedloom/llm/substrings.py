"""Removing long passages that occur earlier in the corpus, by partitioned and sorted suffixes.

A window is ``length`` consecutive words of one document. A word goes when a
window that covers it has a word sequence that also starts earlier: in a
document with a smaller doc_id, or earlier in the same one.

The suffixes that start at each word are split into groups by a key made from
their prefix of ``length`` words: its smallest shingle. Neighbouring suffixes
mostly share that shingle, so they travel as one fragment of text, and a
shingle that occurs only once in the corpus rules its suffixes out before any
text is moved. A shingle so frequent that its suffixes would not fit one task
is replaced by a longer key, the hash of the whole prefix.

Each group's suffixes are sorted by their first ``length`` words, as the leaves of
a suffix tree would lie; no tree is built. Neighbours that are equal so far are
repeats, and all but the earliest are removed. Equal suffixes that meet in one input chunk are settled there, so even
a passage of every document sends few rows.

Defined results: NULL and empty texts have no words; documents shorter than a
window keep all words; doc_id must be unique, as it orders the corpus; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .store import hinted, stored
from .words import WIDE_CHUNK_BYTES, Words, text_chunks

WINDOW_WORDS = 20
SHINGLE_WORDS = 6
# Suffix groups with more fragments than this get the longer key.
GROUP_FRAGMENTS = 20_000
# Fragments that a task sorts at once.
SORTED_FRAGMENTS = 40_000
# Repeated shingles that every task may hold in memory (8 bytes each).
HELD_SHINGLES = 1 << 24


class _Suffixes:
    """The suffixes of a chunk of texts that have ``length`` words, and the shingle that keys each."""

    def __init__(self, chunk: pa.RecordBatch, length: int):
        self.words = Words(chunk.column("text"))
        n = len(self.words) - length + 1
        doc = self.words.text_of_word()
        at = np.arange(max(n, 0))
        self.starts = at[doc[at] == doc[at + length - 1]]
        self.doc = doc
        shingles = self.words.shingles(SHINGLE_WORDS)
        span = length - SHINGLE_WORDS + 1
        if len(self.starts):
            near = np.lib.stride_tricks.sliding_window_view(shingles, span)
            low = np.concatenate([near[i:i + 65536].argmin(axis=1) for i in range(0, len(near), 65536)])
            self.anchors = self.starts + low[self.starts]
        else:
            self.anchors = self.starts
        self.keys = shingles[self.anchors]


def _ranges(doc_ids: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Covered word ranges of removed windows, one per run of neighbouring starts (sorted within a document)."""
    if not len(starts):
        return doc_ids, starts, starts
    new = np.concatenate(([True], (doc_ids[1:] != doc_ids[:-1]) | (starts[1:] != starts[:-1] + 1)))
    first = np.flatnonzero(new)
    last = np.concatenate((first[1:], [len(starts)])) - 1
    return doc_ids[first], starts[first], starts[last] + length


FRAGMENT = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()),
                      ("words", pa.binary())])
FRAGMENT_DDL = "key long, doc_id long, start long, stop long, words binary"


def _fragments(chunk: pa.RecordBatch, length: int, repeated: np.ndarray,
               crowded: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Fragments of text to compare elsewhere, and ranges settled here (rows without words)."""
    s = _Suffixes(chunk, length)
    if not len(repeated) or not len(s.starts):
        return
    place = np.minimum(np.searchsorted(repeated, s.keys), len(repeated) - 1)
    known = repeated[place] == s.keys
    starts, anchors, keys = s.starts[known], s.anchors[known], s.keys[known]
    if not len(starts):
        return
    long_key = crowded[place[known]]
    doc_ids = chunk.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
    owner = s.doc[starts]
    position = starts - s.words.bounds[owner]
    whole = s.words.shingles(length)[starts]
    order = np.lexsort((position, doc_ids[owner], whole))
    again = np.zeros(len(starts), dtype=bool)
    again[order[1:]] = whole[order[1:]] == whole[order[:-1]]
    if again.any():
        d, a, b = _ranges(doc_ids[owner[again]], position[again], length)
        yield pa.record_batch([pa.array(d), pa.array(d), pa.array(a), pa.array(b), pa.nulls(len(d), pa.binary())],
                              schema=FRAGMENT)
    keep = ~again
    starts, anchors, keys, owner, position = (x[keep] for x in (starts, anchors, keys, owner, position))
    long_key, whole = long_key[keep], whole[keep]
    if not len(starts):
        return
    new = np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)
                          | long_key[1:] | long_key[:-1]))
    first = np.flatnonzero(new)
    suffixes = np.diff(np.concatenate((first, [len(starts)])))
    sizes = suffixes + length - 1
    ends = np.cumsum(sizes)
    gather = np.arange(ends[-1]) - np.repeat(ends - sizes, sizes) + np.repeat(starts[first], sizes)
    text = (s.words.hashes[gather] >> np.uint64(32)).astype("<u4")
    offsets = np.concatenate(([0], ends * 4)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(text)])
    key = np.where(long_key[first], whole[first], keys[first]).view(np.int64)
    yield pa.record_batch([pa.array(key), pa.array(doc_ids[owner[first]]), pa.array(position[first]),
                           pa.array(position[first] + suffixes), words], schema=FRAGMENT)


def repeated_leaves(words: np.ndarray, first: np.ndarray, doc_ids: np.ndarray, starts: np.ndarray,
                    length: int) -> np.ndarray:
    """Which suffixes have a common prefix of ``length`` words with an earlier one.

    Suffix i is words[first[i]:]. Sorting the suffixes by their first
    ``length`` words, then by place in the corpus, lays out the tree's leaves.
    """
    rows = words[first[:, None] + np.arange(length)]
    # Two words a sort key, the last words first.
    pairs = np.ascontiguousarray(np.pad(rows, ((0, 0), (0, length % 2)))).view("<u8")
    order = np.lexsort((starts, doc_ids, *pairs.T[::-1]))
    pairs = pairs[order]
    deep = np.zeros(len(first), dtype=bool)
    deep[order[1:]] = (pairs[1:] == pairs[:-1]).all(axis=1)
    return deep


def _compare(length: int):
    """Find repeats in a stream of fragments that is sorted by key."""
    def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.combine_chunks()
        column = table["words"].combine_chunks()
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1] // 4
        words = np.frombuffer(column.buffers()[2], "<u4")
        start, stop = table["start"].to_numpy(), table["stop"].to_numpy()
        counts = stop - start
        step = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        row = np.repeat(np.arange(len(counts)), counts)
        doc_ids, starts = table["doc_id"].to_numpy()[row], start[row] + step
        deep = repeated_leaves(words, offsets[row] + step, doc_ids, starts, length)
        d, a, b = _ranges(doc_ids[deep], starts[deep], length)
        yield pa.record_batch([pa.array(d), pa.array(a), pa.array(b)], names=["doc_id", "start", "stop"])

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            settled = pc.is_null(batch.column("words"))
            yield batch.filter(settled).select(["doc_id", "start", "stop"])
            batch = batch.filter(pc.invert(settled))
            if not batch.num_rows:
                continue
            held.append(batch)
            if sum(b.num_rows for b in held) >= SORTED_FRAGMENTS:
                table = pa.Table.from_batches(held)
                keys = table["key"].to_numpy()
                cut = int(np.argmax(keys == keys[-1]))
                if cut:
                    yield from found(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
        if held:
            yield from found(pa.Table.from_batches(held))

    return stream


def _repeated_shingles(docs: DataFrame, length: int, group_fragments: int) -> DataFrame:
    """Key shingles that occur more than once in the corpus, and whether they are crowded."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
            s = _Suffixes(chunk, length)
            new = np.concatenate(([True], s.anchors[1:] != s.anchors[:-1])) if len(s.anchors) else s.anchors
            keys, n = np.unique(s.keys[new.astype(bool)], return_counts=True)
            yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(n)], names=["shingle", "n"])

    return (docs.select("text").mapInArrow(shingles, "shingle long, n long")
                .groupBy("shingle").agg(F.sum("n").alias("n")).filter("n > 1")
                .select("shingle", (F.col("n") > group_fragments).alias("crowded")))


def _document_shingles(docs: DataFrame, repeated: DataFrame, length: int) -> DataFrame:
    """Documents with the repeated shingles that they hold, found by a shuffle join."""
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
            s = _Suffixes(chunk, length)
            doc_ids = chunk.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
            pairs = np.unique(np.stack((s.doc[s.starts], s.keys.view(np.int64))), axis=1)
            yield pa.record_batch([pa.array(doc_ids[pairs[0]]), pa.array(pairs[1])], names=["doc_id", "shingle"])

    held = (docs.mapInArrow(shingles, "doc_id long, shingle long").join(repeated, "shingle")
                .groupBy("doc_id").agg(F.collect_list(F.struct("shingle", "crowded")).alias("shingles")))
    return docs.join(held, "doc_id")


def repeated_ranges(docs: DataFrame, length: int = WINDOW_WORDS, group_fragments: int = GROUP_FRAGMENTS,
                    held_shingles: int = HELD_SHINGLES) -> DataFrame:
    """Word ranges (doc_id, start, stop) covered by windows that start earlier in the corpus too.

    Ranges of a document may overlap. Tasks hold the repeated shingles while
    these are at most ``held_shingles``; beyond it each document is joined
    with its own.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated = stored(_repeated_shingles(docs, length, group_fragments), "shingles")
    if repeated.count() <= held_shingles:
        table = repeated.toArrow()
        values = table["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        shared = docs.sparkSession.sparkContext.broadcast(
            (values[order], table["crowded"].to_numpy(zero_copy_only=False)[order].astype(bool)))

        def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
                yield from _fragments(chunk, length, *shared.value)
    else:
        docs = _document_shingles(docs, repeated, length)

        def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
                own = chunk.column("shingles").flatten()
                values = own.field("shingle").to_numpy(zero_copy_only=False).view(np.uint64)
                values, first = np.unique(values, return_index=True)
                yield from _fragments(chunk, length, values,
                                      own.field("crowded").to_numpy(zero_copy_only=False)[first].astype(bool))

    return (docs.mapInArrow(fragments, FRAGMENT_DDL)
                .repartition("key").sortWithinPartitions("key")
                .mapInArrow(_compare(length), "doc_id long, start long, stop long"))


def without_repeats(docs: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Each document's kept words as ``kept`` (joined by one space), with n_words and n_removed."""
    # A range is one number: its start in the upper half, its end in the lower.
    packed = F.shiftleft("start", 32).bitwiseOR(F.col("stop"))
    ranges = stored(repeated_ranges(docs, length).groupBy("doc_id")
                    .agg(F.collect_list(packed).alias("removed")), "ranges")
    size = ranges.agg(F.sum(F.size("removed")).alias("n")).first().n or 0
    rows = max(1, ranges.count())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
            total, gone, kept = [], [], []
            for text, removed in zip(chunk.column("text").to_pylist(), chunk.column("removed")):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                total.append(len(words))
                if removed.is_valid:
                    ends = removed.values.to_numpy()
                    step = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(step, ends >> 32, 1)
                    np.add.at(step, ends & 0xFFFFFFFF, -1)
                    words = list(compress(words, (np.cumsum(step[:-1]) == 0).tolist()))
                gone.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([chunk.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "n_words", "n_removed", "kept"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
                .join(hinted(ranges, 48 + 8 * size // rows), "doc_id", "left")
                .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document how many words repeat earlier passages of 20 words, and a digest of the rest."""
    kept = without_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
