"""The rule filter's counts and verdicts against a plain version."""

from __future__ import annotations

import os
import random
import re

from feedloom.llm import quality_rules as rules

WORD = re.compile(r"[^ \t-\r]+")


def plain(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    n = len(words)
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            n < 20 or 100 * len(repeated) > 30 * n)


def counts(row) -> tuple:
    return row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed


def test_counts_equal_a_plain_version(spark):
    rng = random.Random(5)
    # Made-up texts: few different words, so that windows repeat and overlap; odd white space and characters.
    texts = [rng.choice(" \n").join(rng.choices(["a", "b", "é#", "the"], k=rng.randrange(60))) for _ in range(60)]
    base = [f"w{i}" for i in range(8)]
    texts += [None, "", " \n\t", "a b \x0b\x0c\r\n c", "x " * 3000, " ".join(base * 2), " ".join(base + ["z"] + base),
              "line\nline\nline \n\nline", "\U0001f600 <b> |", " ".join(f"v{i}" for i in range(30_000))]
    docs = spark.createDataFrame([(i % 40 or None, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words long")
    found = sorted(map(repr, ((r.text, counts(r)) for r in rules.judged(docs).collect())))
    assert found == sorted(repr((t, plain(t))) for t in texts)
    assert rules.judged(docs.limit(0)).count() == 0


def test_whole_table(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        texts = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
        found = rules.rule_filtered_documents(spark, folder).collect()
        assert sorted(map(repr, ((r.doc_id, counts(r)) for r in found))) == sorted(repr((r.doc_id, plain(r.text))) for r in texts)


def test_verdicts_follow_the_labels(spark, mid_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(mid_dir, "labels.parquet")).collect()}
    rows = [r for r in rules.rule_filtered_documents(spark, mid_dir).collect() if r.doc_id in labels]
    assert not any(r.kept for r in rows if r.base_failed)
    clean = [r.kept for r in rows if labels[r.doc_id] and not r.base_failed]
    junk = [r.kept for r in rows if not labels[r.doc_id]]
    assert sum(clean) >= 0.99 * len(clean) and sum(junk) <= 0.1 * len(junk)


def test_a_table_of_own_rules(spark):
    docs = spark.createDataFrame([(1, "one two"), (2, "one two three"), (3, None)], "doc_id long, text string")
    own = [rules.Rule("n_words", least=2, most=2)]
    assert {r.doc_id: r.kept for r in rules.judged(docs, own, base=own).collect()} == {1: True, 2: False, 3: False}
