"""Each stage of the corpus pipeline on small, made-up tables with copies, nulls and empty texts."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(luck, n):
    return " ".join("".join(luck.choices("abcdefghijklm", k=luck.randint(2, 8))) for _ in range(n)) + "."


@pytest.fixture()
def tables(spark, scratch):
    luck = random.Random(2)
    item = _words(luck, 30)
    texts = [_words(luck, 80) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", None, "", f"{_words(luck, 20)} {item} {_words(luck, 20)}"]
    texts = [t and f"{t}\nAll rights reserved." if i % 2 else t for i, t in enumerate(texts)]
    docs = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    docs += [(100 + i, "!!! ??? " * luck.randint(5, 40), "en", "a", 9) for i in range(20)]
    spark.createDataFrame(docs, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    labels = [(d[0], int(d[0] < 100), 0) for d in docs if d[0] % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch, "labels.parquet"))
    return scratch


def test_stages_drop_what_they_should_and_nothing_else(spark, tables):
    docs, seen = corpus_pipeline.table(spark, tables, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    good, lines, apart, clean = seen.values()
    assert set(range(42)) | {44} <= set(good) and not {i for i in good if i >= 100}
    assert set(lines) == set(good) and not any("rights reserved" in (t or "") for t in lines.values())
    assert set(lines) - set(apart) == {40, 41}
    assert set(apart) - set(clean) == {44}
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert {i for r in mixed for i in r.doc_ids} <= set(clean)
    assert {r.source for r in mixed} == {"a", "b"}
