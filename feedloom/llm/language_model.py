"""Scoring texts with a class-based bigram language model.

Words fall into classes by exchange clustering: each word in turn moves to the
class that most raises the likelihood of the training text's class bigrams. A
token's probability is that of its class after the previous token's class,
times that of the word within its class.

Clustering begins with the most frequent words and, for all others, their last
two bytes, as words with an equal ending are used alike. Then every other word of
the training text, however rare, moves to the class that best fits the classes
before and after all its occurrences; these words move together, as Spark tasks
judge them apart. Only words that the training text lacks go by their ending: they
take the class of most words that share it. A word's share of its class is counted
over the whole training text and smoothed by adding one.

Defined results: NULL and empty texts hold the end token only; without training
documents every count is zero; rows with equal doc_id are scored one by one and
must have equal texts; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .store import stored
from .words import WIDE_CHUNK_BYTES, Words, text_chunks

CLASSES = 64
SWEEPS = 8
# Words and word endings that clustering begins with; all other words follow.
FREQUENT_WORDS = 2000
FREQUENT_ENDINGS = 1000
# Words that occur less often, or don't fit among those that every task may hold (17 bytes
# each), get their counts and classes by a join.
HELD_LEAST = 4
HELD_COUNTS = 1 << 21
# Weight of a class's overall share in its share after another class.
PRIOR_TOKENS = 20.0
# By how many bits another class must fit a word better than that of its ending, which rare words
# say little against.
LEAST_GAIN = 4
# Fits are summed as whole numbers of this part, so that their order doesn't matter.
FIT_STEPS = 1 << 20
END = np.uint64(0x454E44)


@dataclass
class Units:
    """Which unit each word belongs to when clustering begins: itself if frequent, else its ending."""

    words: np.ndarray
    endings: np.ndarray
    size: int

    def of(self, hashes: np.ndarray, tails: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[place] == hashes, place, self.endings[tails])


def _tokens(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct tokens of a chunk, their endings, the token sequence by number, and where texts begin.

    Every text ends with the end token.
    """
    w = Words(chunk.column("text"), lower=True)
    n = len(w.bounds) - 1
    tails = np.zeros(len(w), dtype=np.uint16)
    if len(w):
        last, before = w.data[w.ends - 1].astype(np.uint16), w.data[np.maximum(w.ends - 2, 0)].astype(np.uint16)
        tails = np.where(w.ends - w.starts > 1, before, 0).astype(np.uint16) * np.uint16(256) + last
        upper = (last >= 65) & (last <= 90)
        tails = tails + np.where(upper, 32, 0).astype(np.uint16)
        first = tails >> 8
        tails = tails + np.where((first >= 65) & (first <= 90), 32 * 256, 0).astype(np.uint16)
    hashes = np.insert(w.hashes, w.bounds[1:], END)
    tails = np.insert(tails, w.bounds[1:], 0)
    distinct, first, sequence = np.unique(hashes, return_index=True, return_inverse=True)
    return distinct, tails[first], sequence, w.bounds + np.arange(n + 1)


def word_counts(docs: DataFrame) -> DataFrame:
    """word (its hash), tail (its last two bytes) and n, over all texts and end tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
            words, tails, sequence, _ = _tokens(chunk)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(tails.astype(np.int32)),
                                   pa.array(np.bincount(sequence, minlength=len(words)))], names=["word", "tail", "n"])

    return (docs.select("text").mapInArrow(count, "word long, tail int, n long")
                .groupBy("word").agg(F.min("tail").alias("tail"), F.sum("n").alias("n")))


def _count_at_least(counts: DataFrame, most: int) -> int:
    """The smallest count that at most ``most`` words reach."""
    by_count = counts.groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n"))
    total, least = 0, None
    for row in by_count.toLocalIterator():
        total += row.words
        if total > most:
            return (least or row.n) + (least is None)
        least = row.n
    return least or 1


def _units(counts: DataFrame) -> Units:
    least = _count_at_least(counts, FREQUENT_WORDS)
    words = counts.filter((F.col("n") >= least) | (F.col("word") == int(END))).select("word").toArrow()["word"]
    words = np.sort(np.append(words.to_numpy().view(np.uint64), END))
    words = np.unique(words)
    top = (counts.filter(F.col("n") < least).groupBy("tail").agg(F.sum("n").alias("n"))
                 .orderBy(F.desc("n"), "tail").limit(FREQUENT_ENDINGS).collect())
    endings = np.full(1 << 16, len(words) + len(top), dtype=np.int64)
    endings[[r.tail for r in top]] = len(words) + np.arange(len(top))
    return Units(words, endings, len(words) + len(top) + 1)


def _bigrams(docs: DataFrame, units: Units) -> np.ndarray:
    """How often each unit follows each other one in the training text, as a dense matrix."""
    shared = docs.sparkSession.sparkContext.broadcast(units)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
            words, tails, sequence, begins = _tokens(chunk)
            unit = own.of(words, tails)[sequence]
            pairs, n = np.unique(_previous(unit, begins) * own.size + unit, return_counts=True)
            yield pa.record_batch([pa.array(pairs), pa.array(n)], names=["pair", "n"])

    found = (docs.select("text").mapInArrow(count, "pair long, n long")
                 .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    matrix = np.zeros(units.size * units.size, dtype=np.float32)
    matrix[found["pair"].to_numpy()] = found["n"].to_numpy()
    return matrix.reshape(units.size, units.size)


def _previous(tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """What stands before each token; before a text stands the end token, which is also its last."""
    before = np.roll(tokens, 1)
    before[begins[:-1]] = tokens[begins[1:] - 1]
    return before


def exchange_classes(bigrams: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each unit, by moving one unit at a time to the class that raises the likelihood most."""
    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-9))

    size = len(bigrams)
    order = np.argsort(-(bigrams.sum(0) + bigrams.sum(1)), kind="stable")
    own = np.zeros(size, dtype=np.int64)
    own[order] = np.arange(size) % classes
    member = np.eye(classes, dtype=np.float64)[own]
    after, before = bigrams @ member, bigrams.T @ member
    table = member.T @ after
    for _ in range(sweeps):
        moves = 0
        for u in order:
            a, loop = own[u], float(bigrams[u, u])
            s, p = after[u].copy(), before[u].copy()
            s[a] -= loop
            p[a] -= loop
            table[a] -= s
            table[:, a] -= p
            table[a, a] -= loop
            rows, cols = table.sum(1), table.sum(0)
            diagonal = np.diag(table)
            gain = (f(table + s).sum(1) - f(table).sum(1) + f(table.T + p).sum(1) - f(table.T).sum(1)
                    - f(diagonal + s) - f(diagonal + p) + f(diagonal) + f(diagonal + s + p + loop)
                    - f(rows + s.sum() + loop) + f(rows) - f(cols + p.sum() + loop) + f(cols))
            b = int(np.argmax(gain))
            if gain[b] <= gain[a] + 1e-6:
                b = a
            table[b] += s
            table[:, b] += p
            table[b, b] += loop
            if b != a:
                moves += 1
                own[u] = b
                after[:, a] -= bigrams[:, u]
                after[:, b] += bigrams[:, u]
                before[:, a] -= bigrams[u]
                before[:, b] += bigrams[u]
        if not moves:
            break
    return own


def _steps(table: np.ndarray) -> np.ndarray:
    """The probability of each class after each other one, from how often they follow each other."""
    share = (table.sum(0) + 1) / (table.sum() + CLASSES)
    return (table + PRIOR_TOKENS * share) / (table.sum(1, keepdims=True) + PRIOR_TOKENS)


def word_classes(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """word, tail, n and class of every word in the texts, whose ``word_counts`` are given."""
    spark = docs.sparkSession
    units = _units(counts)
    bigrams = _bigrams(docs, units)
    classes = exchange_classes(bigrams)
    member = np.eye(CLASSES)[classes]
    table = member.T @ bigrams @ member
    step = np.log2(_steps(table))
    # How well a token between two classes fits each class: by the steps to and from it, and its share of it.
    fit = step[:, None, :] + step.T[None, :, :] - np.log2(table.sum(0) + 1)
    fit = np.round(fit * FIT_STEPS).astype(np.int64).reshape(CLASSES * CLASSES, CLASSES)
    start, fits = spark.sparkContext.broadcast((units, classes)), spark.sparkContext.broadcast(fit)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes = start.value
        for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
            words, tails, sequence, begins = _tokens(chunk)
            unit = units.of(words, tails)
            own = classes[unit][sequence]
            place = _previous(own, begins) * CLASSES + np.roll(own, -1)
            moving = (unit >= len(units.words))[sequence]
            found, n = np.unique(sequence[moving] * len(fit) + place[moving], return_counts=True)
            word = found // len(fit)
            yield pa.record_batch([pa.array(words[word].view(np.int64)), pa.array(tails[word].astype(np.int32)),
                                   pa.array((found % len(fit)).astype(np.int32)), pa.array(n)],
                                  names=["word", "tail", "place", "n"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes = start.value

        def chosen(word, tail, n, sums):
            sums[np.arange(len(word)), classes[units.of(word.view(np.uint64), tail)]] += LEAST_GAIN * FIT_STEPS
            return pa.record_batch([pa.array(word), pa.array(tail), pa.array(n), pa.array(sums.argmax(1).astype(np.int32))],
                                   names=["word", "tail", "n", "class"])

        last = None
        for b in batches:
            if not b.num_rows:
                continue
            word, tail, place, n = (c.to_numpy() for c in b.columns)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            own = [word[first], tail[first], np.add.reduceat(n, first),
                   np.add.reduceat(fits.value[place] * n[:, None], first, axis=0)]
            # A batch's last word can go on in the next one.
            if last and last[0][0] == own[0][0]:
                own[2][0] += last[2][0]
                own[3][0] += last[3][0]
            elif last:
                yield chosen(*last)
            yield chosen(*[c[:-1] for c in own])
            last = [c[-1:] for c in own]
        if last:
            yield chosen(*last)

    moved = (docs.select("text").mapInArrow(places, "word long, tail int, place int, n long")
                 .repartition("word").sortWithinPartitions("word")
                 .mapInArrow(choose, "word long, tail int, n long, class int"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units, classes = start.value
        for b in batches:
            unit = units.of(b.column("word").to_numpy().view(np.uint64), b.column("tail").to_numpy())
            own = b.append_column("class", pa.array(classes[unit].astype(np.int32)))
            yield own.filter(pa.array(unit < len(units.words)))

    return moved.unionByName(counts.select("word", "tail", "n").mapInArrow(keep, "word long, tail int, n long, class int"))


@dataclass
class Lexicon:
    """Counts and classes of the more frequent words, and the class of unseen words by their ending."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    endings: np.ndarray

    def of(self, words: np.ndarray, tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count and class of each word; the count is zero for those that aren't held."""
        if not len(self.words):
            return np.zeros(len(words), dtype=np.int64), self.endings[tails]
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        held = self.words[place] == words
        return np.where(held, self.counts[place], 0), np.where(held, self.classes[place], self.endings[tails])


def _lexicon(words: DataFrame) -> tuple[Lexicon, int]:
    """What every task holds of the classed words, and the smallest count among it."""
    least = max(HELD_LEAST, _count_at_least(words, HELD_COUNTS))
    held = words.filter(F.col("n") >= least).select("word", "n", "class").toArrow()
    hashes = held["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    endings = np.zeros(1 << 16, dtype=np.uint8)
    usual = (words.groupBy("tail", "class").agg(F.count("*").alias("words"))
                  .groupBy("tail").agg(F.max_by("class", F.struct("words", "class")).alias("class")).toArrow())
    endings[usual["tail"].to_numpy()] = usual["class"].to_numpy()
    return Lexicon(hashes[order], held["n"].to_numpy()[order], held["class"].to_numpy()[order].astype(np.uint8), endings), least


def _sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where each row's begin."""
    column = column.cast(pa.large_binary())
    begins = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[begins[0]:begins[-1]], begins - begins[0]


def _binary(data: np.ndarray, begins: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(begins) - 1,
                                 [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(data.astype(np.uint8))])


def class_sequences(docs: DataFrame, words: DataFrame) -> DataFrame:
    """The columns of ``docs`` but its text, and for each text its tokens' classes, a byte each.

    Beside them stand n_tokens, n_known (tokens that ``words`` holds) and own,
    the sum of the logarithms of the tokens' counts plus one.
    """
    lexicon, least = _lexicon(words)
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    names = [c for c in docs.columns if c != "text"]

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, limit=WIDE_CHUNK_BYTES):
            distinct, tails, sequence, begins = _tokens(chunk)
            n, classes = shared.value.of(distinct, tails)
            rare = np.flatnonzero((n == 0)[sequence])
            text = np.searchsorted(begins, rare, side="right") - 1
            open_words = pa.StructArray.from_arrays([pa.array((rare - begins[text]).astype(np.int32)),
                                                     pa.array(distinct[sequence[rare]].view(np.int64))], names=["at", "word"])
            ends = np.searchsorted(rare, begins).astype(np.int32)
            size = np.diff(begins)
            yield pa.record_batch([
                *[chunk.column(c) for c in names], pa.array(size), pa.array(size - np.diff(ends)),
                pa.array(np.add.reduceat(np.log10(n + 1.0)[sequence], begins[:-1])), _binary(classes[sequence], begins),
                pa.ListArray.from_arrays(pa.array(ends), open_words)],
                names=[*names, "n_tokens", "n_known", "own", "classes", "rare"])

    kept = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in names)
    found = docs.mapInArrow(label, f"{kept}, n_tokens long, n_known long, own double, classes binary, "
                                   "rare array<struct<at int, word long>>")
    # Rows are told apart by their number, as doc_ids can repeat or be missing.
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "classes")
    # Words too rare for the tasks' own table bring their count and class by a join.
    late = (found.select("row", F.explode("rare").alias("rare")).select("row", "rare.*")
                 .join(words.filter(F.col("n") < least).select("word", "n", "class"), "word")
                 .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("more"),
                                     F.collect_list(F.struct("at", "class")).alias("late")))

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            late = b.column("late")
            classes, begins = _sequences(b.column("classes"))
            classes = classes.copy()
            # Flattening leaves out what NULL lists hold.
            sizes = late.value_lengths().fill_null(0).to_numpy()
            at, own = (late.flatten().field(i).to_numpy() for i in range(2))
            classes[np.repeat(begins[:-1], sizes) + at] = own
            yield b.drop_columns(["late", "classes"]).append_column("classes", _binary(classes, begins))

    return (found.drop("rare").join(late, "row", "left")
                 .select(*names, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
                         (F.col("own") + F.coalesce("more", F.lit(0.0))).alias("own"), "classes", "late")
                 .mapInArrow(complete, f"{kept}, n_tokens long, n_known long, own double, classes binary"))


def _class_bigrams(sequences: DataFrame) -> np.ndarray:
    """How often each class follows each other one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(CLASSES * CLASSES, dtype=np.int64)
        for b in batches:
            if b.num_rows:
                classes, begins = _sequences(b.column("classes"))
                table += np.bincount(_previous(classes, begins).astype(np.int64) * CLASSES + classes, minlength=len(table))
        yield pa.record_batch([pa.array(np.arange(len(table))), pa.array(table)], names=["pair", "n"])

    found = (sequences.select("classes").mapInArrow(count, "pair long, n long")
                      .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    table = np.zeros(CLASSES * CLASSES)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(CLASSES, CLASSES)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score every text by a model of the documents for which ``training`` is true.

    Returns doc_id, held_out, n_tokens, n_known (tokens whose word the
    training text has), train_tokens, base_score (an add-one unigram model,
    for comparison) and score, the model's log10 probability of the text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       (~F.coalesce(training, F.lit(False))).alias("held_out"))
    learned = docs.filter(~F.col("held_out"))
    words = stored(word_classes(learned, stored(word_counts(learned), "words")), "word-classes")
    sizes = {r["class"]: r for r in words.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    tokens = sum(r.n for r in sizes.values())
    base = float(np.log10(tokens + sum(r.words for r in sizes.values()) + 1))
    sequences = stored(class_sequences(docs, words), "class-sequences")
    # A class's words share it by their counts plus one; one more stands for all unseen words.
    spread = np.array([sizes[c].n + sizes[c].words + 1 if c in sizes else 1 for c in range(CLASSES)])
    steps = np.log10(_steps(_class_bigrams(sequences.filter(~F.col("held_out"))))) - np.log10(spread)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                classes, begins = _sequences(b.column("classes"))
                sums = np.add.reduceat(steps[_previous(classes, begins), classes], begins[:-1])
                yield b.drop_columns(["classes"]).append_column("steps", pa.array(sums))

    return (sequences.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, own double, steps double")
                     .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                             (F.col("own") - F.col("n_tokens") * base).alias("base_score"),
                             (F.col("own") + F.col("steps")).alias("score")))


def document_log_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the documents are held out of the training text."""
    training = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_documents(read_table(spark, base_dir, "documents"), training)
