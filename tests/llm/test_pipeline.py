"""The corpus pipeline's stages on rows with repeated and missing ids."""

from __future__ import annotations

import corpus_pipeline

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def words(start: int, n: int) -> str:
    """Made-up words, different for each start."""
    return " ".join(f"w{i}x{i * 7 % 13}" for i in range(start, start + n))


def test_repeated_and_missing_ids(spark, tmp_path):
    # Copies under one id, two texts under one id, a text without an id, and copies with and without one.
    rows = [(1, words(0, 60)), (1, words(0, 60)), (2, words(500, 60)), (2, words(900, 60)), (None, words(1300, 60)),
            (None, words(1700, 60)), (9, words(1700, 60)), (7, words(1700, 60))]
    docs = spark.createDataFrame([(i, t, "en", "src1", 0) for i, t in rows], DOCUMENT)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    want = {(1, words(0, 60)), (2, words(500, 60)), (2, words(900, 60)), (None, words(1300, 60)), (7, words(1700, 60))}
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert len(found) == len(want) and set(found) == want

    items = spark.createDataFrame([(1, words(900, 60)), (2, words(1300, 60))], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.drop_contaminated(spark, kept, str(tmp_path))
    assert {(r.doc_id, r.text) for r in clean.collect()} == want - {(2, words(900, 60)), (None, words(1300, 60))}

    mixed = corpus_pipeline.mix_sources(spark, kept, "")
    assert sorted(r.text for r in mixed.collect()) == sorted(t for _, t in want)
