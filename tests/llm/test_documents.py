"""The document operators against plain versions of them, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedloom.llm import contamination, language_model, mixture, quality, simhash, substrings, token_files

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(start: int, n: int) -> str:
    """Made-up words, different for each start."""
    return " ".join(f"w{i}x{i * 7 % 13}" for i in range(start, start + n))


# Invented rows: copies, a shared passage, periodic text, odd white space, personal data, NULL and empty texts.
TEXTS = [words(0, 60), words(0, 60), words(500, 30) + "\n" + words(10, 30), "Again " * 50, None, "", " \t\r\n ", "one two",
         words(900, 25) + " " + words(10, 30) + " é Ünï " + words(1200, 5), words(0, 59) + " END",
         "call +1 (555) 010-4477 or a.b@mail.example.com, 10.1.2.3 4111 1111 1111 1111 " + words(2000, 30),
         words(3000, 4000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * i + 1, t, None if i % 5 == 4 else "en", None if i % 4 == 3 else f"src{i % 3}", None)
            for i, t in enumerate(TEXTS)]
    # A column with a name that the operators use themselves.
    return spark.createDataFrame(rows[::-1], DOCUMENT).withColumn("tokens", F.lit("x")).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


def plain_repeats(rows: list, length: int) -> dict:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        own = (text or "").encode().split()
        gone = set()
        for i in range(len(own) - length + 1):
            window = tuple(own[i:i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[doc_id] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return out


def test_repeated_passages(docs, nothing):
    want = plain_repeats([(r.doc_id, r.text) for r in docs.collect()], 20)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.without_repeats(docs).collect()}
    assert got == want
    assert any(0 < w[1] < w[0] for w in want.values())
    assert substrings.without_repeats(nothing).count() == 0


@pytest.mark.parametrize("options", [{}, {"group_fragments": 1}, {"held_shingles": 0}])
def test_repeated_ranges_by_every_path(docs, options):
    covered: dict = {}
    for r in substrings.repeated_ranges(docs, **options).collect():
        covered.setdefault(r.doc_id, set()).update(range(r.start, r.stop))
    want = plain_repeats([(r.doc_id, r.text) for r in docs.collect()], 20)
    assert {k: len(v) for k, v in covered.items()} == {k: v[1] for k, v in want.items() if v[1]}


def test_fingerprint_groups(docs, nothing):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = {k: int(r.fingerprint, 16) for k, r in rows.items()}
    assert len(rows) == len(TEXTS)
    group = {k: k for k in bits}
    for _ in bits:
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: r.component_id for k, r in rows.items()} == group
    assert bits[13] == bits[16] == bits[19] == 0
    assert simhash.near_duplicates(nothing).count() == 0


def test_close_fingerprints_are_linked_whether_tries_are_split_or_not(spark):
    centre = 0x9E3779B97F4A7C15
    values = {centre ^ (1 << i) ^ (1 << j) for i in range(0, 64, 5) for j in range(1, 64, 9)} | {7, 5, 1 << 63}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    frame = spark.createDataFrame(signed, "bits long")

    def groups(pairs) -> set:
        root = {v[0]: v[0] for v in signed}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            root[find(a)] = find(b)
        found: dict = {}
        for v in root:
            found.setdefault(find(v), set()).add(v)
        return {frozenset(g) for g in found.values()}

    every = [(a, b) for a, in signed for b, in signed if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 2]
    for size in (1 << 18, 2):
        assert groups((r.a, r.b) for r in simhash.links(frame, 2, size).collect()) == groups(every)


def test_log_probabilities(docs, nothing):
    training = F.col("doc_id") % 4 != 0
    counts: Counter = Counter()
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}
    for k, own in texts.items():
        if k % 4:
            counts.update(own)
    total, distinct = sum(counts.values()), len(counts)
    for r in language_model.score_documents(docs, training).collect():
        own = texts[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0 and r.held_out == (r.doc_id % 4 == 0)
    assert language_model.score_documents(nothing, training).count() == 0


def test_exchange_finds_words_that_follow_each_other():
    import numpy as np

    # Units 0-9 only follow each other, and so do units 10-19.
    bigrams = np.kron(np.eye(2), np.full((10, 10), 5.0))
    own = language_model.exchange_classes(bigrams, classes=2)
    assert len(set(own[:10])) == len(set(own[10:])) == 1 and own[0] != own[10]


@pytest.mark.parametrize("held", [1 << 21, 3])
def test_scores_equal_a_plain_class_model(docs, monkeypatch, held):
    monkeypatch.setattr(language_model, "HELD_COUNTS", held)
    learned = docs.filter("doc_id % 4 != 0")
    classed = language_model.word_classes(learned, language_model.word_counts(learned)).collect()
    assert len({r.word for r in classed}) == len(classed) == language_model.word_counts(learned).count()
    own = {r.word: (r.n, r["class"]) for r in classed}

    def tokens(text):
        import pyarrow as pa

        distinct, _, sequence, _ = language_model._tokens(pa.record_batch([pa.array([text], pa.string())], names=["text"]))
        return distinct.view("int64")[sequence].tolist()

    texts = {r.doc_id: tokens(r.text) for r in docs.collect()}
    pairs = Counter()
    for k, text in texts.items():
        if k % 4:
            classes = [own[w][1] for w in text]
            pairs.update(zip([classes[-1], *classes], classes))
    after, before, sizes = Counter(), Counter(), Counter()
    for (a, b), n in pairs.items():
        before[a] += n
        after[b] += n
    for n, c in own.values():
        sizes[c] += n + 1
    total, k = sum(pairs.values()), language_model.CLASSES

    def step(a, b):
        share = (after[b] + 1) / (total + k)
        return (pairs[a, b] + language_model.PRIOR_TOKENS * share) / (before[a] + language_model.PRIOR_TOKENS)

    compared = 0
    for r in language_model.score_documents(docs, F.col("doc_id") % 4 != 0).collect():
        text = texts[r.doc_id]
        if all(w in own for w in text):
            classes = [own[w][1] for w in text]
            want = sum(math.log10(step(a, own[w][1]) * (own[w][0] + 1) / (sizes[own[w][1]] + 1))
                       for a, w in zip([classes[-1], *classes], text))
            assert r.score == pytest.approx(want)
            compared += 1
    assert compared >= 9


def test_token_files_hold_the_library_s_ids(docs, nothing):
    import os

    import numpy as np
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY))
    rows = {r.doc_id: r for r in token_files.token_files_of(docs).collect()}
    start = 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], dtype="<u4")
        own = rows[r.doc_id]
        assert (own.start, own.n_tokens, own.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.token_files_of(nothing).count() == 0


def test_odd_words_have_the_ids_of_whole_texts():
    import os
    import random

    import numpy as np
    import pyarrow as pa

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    texts = ["ΟΔΟΣ Σ. don't İstanbul, été! (x)|y a b 東京タワー。 <|endoftext|> ﬁne ... ?!;: 12.5% x\x1fy \x85z 😀😀"]
    # Made-up words of letters, marks and spaces that the vocabulary treats in different ways.
    signs = [*"aZéÉß'.,!#-_ \n\t3½Σσς…»×İ ́é|>", "'s", "don't", "ÇA", "….", "<|endoftext|>"]
    rng = random.Random(1)
    texts += [None, "", "  ", *("".join(rng.choices(signs, k=rng.randrange(1, 14))) for _ in range(20_000))]
    encoder = token_files.WordEncoder(path)
    for _ in range(2):
        ids, sizes = encoder.ids(pa.array(texts))
        found = [own.tolist() for own in np.split(ids, np.cumsum(sizes)[:-1])]
        assert found == [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_contained_items(spark, docs, nothing):
    items = spark.createDataFrame([(1, words(10, 30).upper()), (2, words(7000, 30)), (3, None), (4, "one two"),
                                   (5, words(10, 27) + " changed its end")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in contamination.contained_items(docs, items).collect()}
    holders = {1, 4, 7, 25, 28}
    assert set(found) == {(d, i) for d in holders for i in (1, 5)}
    assert all(found[d, 1] == 1 for d in holders) and all(0.8 <= found[d, 5] < 1 for d in holders)
    assert contamination.contained_items(nothing, items).count() == 0
    assert contamination.contained_items(docs, items.limit(0)).count() == 0


def test_mixture_budgets(spark, nothing):
    supply = spark.createDataFrame([("a", "en", "x", 100, 5), ("a", "en", "y", 1000, 5), ("b", "en", "z", 1000, 5)],
                                   "domain string, lang string, source string, tokens long, documents long")
    got = {r.source: r.budget for r in mixture.budgets(supply, 1200, {("a",): 1.0, ("b",): 2.0}, 1).collect()}
    # y takes what x can't give before anything goes back to b.
    assert got == {"x": 100, "y": 300, "z": 800}
    got = {r.source: r.budget for r in mixture.budgets(supply, 5000, {}, 1).collect()}
    assert got == {"x": 100, "y": 1000, "z": 1000}
    assert mixture.mix(nothing, F.lit("a"), {}).count() == 0


def test_mixture_takes_whole_epochs_and_a_prefix(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 7 + 1), "en", "s" if i % 5 else None, 0) for i in range(400)], DOCUMENT)
    taken = mixture.mix(docs, F.lit("d"), {("d", "en", "s"): 1.0, ("d", "en", "unknown"): 3.0}, total=1600)
    sums = {r.source: (r.t, r.last) for r in taken.groupBy("source").agg(
        F.sum("tokens").alias("t"), F.max("epoch").alias("last")).collect()}
    assert sums["unknown"][0] + sums["s"][0] == 1600 and sums["unknown"][1] == 3
    assert taken.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()


def test_quality_on_held_out_documents(spark, mid_dir, docs, nothing):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    rows = quality.document_quality(spark, mid_dir).join(labels, "doc_id").filter("held_out").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    model = quality.train_on_labels(docs, labels.limit(0))
    scores = docs.select(quality.quality_score(model).alias("s")).collect()
    assert len(scores) == len(TEXTS) and all(r.s == 0.5 for r in scores)
    assert nothing.select(quality.quality_score(quality.train_on_labels(nothing, labels))).count() == 0


def test_names_without_a_weight_weigh_less_than_their_siblings(spark):
    supply = spark.createDataFrame([("d", lang, source, 10_000) for lang in ("en", "de", "it") for source in "ab"],
                                   "domain string, lang string, source string, tokens long")
    weights = {("d", "en"): 0.6, ("d", "de"): 0.2, ("d", "no"): 0.0}
    got = {(r.lang, r.source): r.budget for r in mixture.budgets(supply, 900, weights).collect()}
    assert got == {(lang, source): n for lang, n in (("en", 300), ("de", 100), ("it", 50)) for source in "ab"}
