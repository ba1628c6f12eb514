"""Documents as token ids in binary files, in ascending order of doc_id.

Documents are range-partitioned and sorted by doc_id; each task encodes its
range and writes segments. A segment holds whole documents: their token ids
and their lengths as patched frame-of-reference blocks (see ``blocks``) next
to its place in the range. Spark's Parquet writer carries the segments, so
files commit as a whole on any store, also when a task is tried again.

Defined results: NULL and empty texts become a lone end id; rows with equal
doc_id are all written, one after the other; an empty table gives no segment.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import shared_dir
from ..sources.tables import read_table
from . import blocks
from .words import CHUNK_BYTES, Words, span_hashes, text_chunks

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# A segment is closed once it has this many ids.
SEGMENT_IDS = 1 << 20
# Pieces of words whose ids a worker remembers from task to task, at some 30 bytes each; when full it starts anew.
REMEMBERED_PIECES = 1_000_000
# Words given to the tokenizer at once.
ENCODED_AT_ONCE = 4096
SEGMENTS = "part int, segment int, start long, n_ids long, doc_ids array<long>, lengths binary, ids binary"

# Marks that the vocabulary always cuts off a letter or digit before them; not ">", which ends its special tokens.
MARKS = np.zeros(256, dtype=bool)
MARKS[list(b'!"#$%&()*+,-./:;<=?@[]^_{|}~')] = True
# Bytes that end such a letter or digit: plain ones, and those after 0xC3, which begins the accented Latin letters.
PLAIN = np.zeros(256, dtype=bool)
PLAIN[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
LATIN, LATIN_SIGNS = 0xC3, (0x97, 0xB7)
WORD_END = "</w>"


def _pieces(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of each word's two pieces: the word, and the marks after its last letter or digit."""
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return starts, ends
    last = np.maximum.accumulate(np.where(MARKS[data], 0, np.arange(len(data))))[ends - 1]
    final, before = data[last], data[np.maximum(last - 1, 0)]
    cuts = (last >= starts) & (PLAIN[final] | ((before == LATIN) & (last > starts) & ~np.isin(final, LATIN_SIGNS)))
    cut = np.where(cuts, last + 1, ends)
    return np.stack([starts, cut], 1).ravel(), np.stack([cut, ends], 1).ravel()


class WordEncoder:
    """Token ids of texts, computed once per distinct piece of a word.

    The vocabulary ignores case, drops white space and never joins text across
    it, so a text's ids are those of its pieces one after the other. Pieces are
    known by 64-bit hashes; their ids lie in flat arrays.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        self.forget()

    def forget(self) -> None:
        # Hashes ascend; ``places`` are positions in ``starts`` and ``lengths``, which say where a piece's ids lie.
        self.hashes, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.starts, self.lengths, self.ids_held = np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.uint32)

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces one after the other, and how many each has."""
        encode = partial(self.tokenizer.encode_batch_fast, add_special_tokens=False)
        if all(map(str.isalpha, pieces)):
            # A run of letters has one token that ends a word, so many are encoded as one text.
            ids = np.array(encode([" ".join(pieces)])[0].ids, dtype=np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(pieces):
                return ids, np.diff(ends, prepend=0)
        found = [e.ids for e in encode(pieces)]
        return np.array([i for ids in found for i in ids], dtype=np.uint32), np.array([len(ids) for ids in found])

    def learn(self, hashes: np.ndarray, pieces: list[str]) -> None:
        letters = np.fromiter(map(str.isalpha, pieces), bool, len(pieces))
        ids, lengths, order = [self.ids_held], [self.lengths], []
        for own in (np.flatnonzero(letters), np.flatnonzero(~letters)):
            for at in range(0, len(own), ENCODED_AT_ONCE):
                part = own[at:at + ENCODED_AT_ONCE]
                new, sizes = self.encode([pieces[i] for i in part])
                ids.append(new)
                lengths.append(sizes)
                order.append(part)
        places = np.concatenate([self.places, len(self.lengths) + np.arange(len(pieces), dtype=np.int32)], dtype=np.int32)
        hashes = np.concatenate([self.hashes, hashes[np.concatenate(order)]])
        by_hash = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[by_hash], places[by_hash]
        self.ids_held, self.lengths = np.concatenate(ids), np.concatenate(lengths, dtype=np.int32, casting="same_kind")
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths

    def _known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        return at, self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and how many each text has."""
        words = Words(texts)
        if not len(words):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        starts, ends = _pieces(words)
        full = np.flatnonzero(ends > starts)
        starts, ends = starts[full], ends[full]
        codes, distinct = pd.factorize(span_hashes(words.data, starts, ends, lower=True))
        at, known = self._known(distinct)
        if not known.all():
            if len(self.hashes) + len(distinct) > REMEMBERED_PIECES:
                self.forget()
                known = np.zeros(len(distinct), bool)
            first = np.zeros(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            new, data = np.flatnonzero(~known), words.data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self.learn(distinct[new], [data[x:y].decode("utf-8").lower() if data[x:y].isascii() else data[x:y].decode("utf-8")
                                       for x, y in spans])
            at, _ = self._known(distinct)
        place = self.places[at][codes]
        lengths = self.lengths[place]
        sums = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
        ids = self.ids_held[np.repeat(self.starts[place] - sums[:-1], lengths) + np.arange(sums[-1])]
        # Pieces before a text's first word end the texts before it.
        return ids, np.diff(sums[np.searchsorted(full, 2 * words.bounds)])


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file."""
    return WordEncoder(path)


def write_token_files(docs: DataFrame, vocabulary: str, path: str, end_id: int = END_ID,
                      segment_ids: int = SEGMENT_IDS) -> None:
    """Encode every text, append ``end_id`` and write the segments to ``path``."""
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        end = np.array([end_id], dtype="<u4")
        part, number, start, held = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids: list[int | None] = []
        lengths: list[int] = []
        ids: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "part": part, "segment": number, "start": start, "n_ids": held, "doc_ids": doc_ids,
                "lengths": blocks.encode(np.array(lengths)), "ids": blocks.encode(np.concatenate(ids))}], schema=schema)

        for b in text_chunks(batches, limit=2 * CHUNK_BYTES):
            found, sizes = encoder.ids(b.column("text"))
            for doc_id, own in zip(b.column("doc_id").to_pylist(), np.split(found, np.cumsum(sizes)[:-1])):
                doc_ids.append(doc_id)
                lengths.append(len(own) + 1)
                ids += [own, end]
                held += len(own) + 1
                if held >= segment_ids:
                    yield segment()
                    number, start, held = number + 1, start + held, 0
                    doc_ids, lengths, ids = [], [], []
        if held:
            yield segment()

    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.binary()), ("ids", pa.binary())])
    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
         .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
         .mapInArrow(segments, SEGMENTS)
         .write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document, from the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian unsigned 32-bit numbers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row in range(b.num_rows):
                lengths = blocks.decode(b.column("lengths")[row].as_py())
                ids = blocks.decode(b.column("ids")[row].as_py()).astype("<u4").tobytes()
                ends = np.cumsum(lengths, dtype=np.int64)
                begins = ends - lengths
                sums = [zlib.crc32(ids[4 * x:4 * y]) for x, y in zip(begins.tolist(), ends.tolist())]
                yield pa.record_batch([
                    b.column("doc_ids")[row].values, pa.array(np.full(len(ends), b.column("part")[row].as_py(), np.int32)),
                    pa.array(begins + b.column("start")[row].as_py()), pa.array(lengths.astype(np.int64)),
                    pa.array(sums, pa.int64())], names=["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    files = spark.read.schema(SEGMENTS).parquet(path)
    # One row per range, so the running total is over a short series.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    ranges = totals.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ids_before"))
    rows = files.select("part", "start", "doc_ids", "lengths", "ids").mapInArrow(
        documents, "doc_id long, part int, start long, n_tokens long, ids_crc32 long")
    return (rows.join(F.broadcast(ranges), "part")
                .select("doc_id", (F.col("start") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_of(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Write ``docs`` as token files to the shared folder and return what the files hold."""
    spark = docs.sparkSession
    vocabulary = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    path = f"{shared_dir(spark)}/stored-tokens-{uuid.uuid4().hex}"
    write_token_files(docs, vocabulary, path)
    return read_token_files(spark, path)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document lies in the token files of the whole table, and its checksum."""
    return token_files_of(read_table(spark, base_dir, "documents"))
