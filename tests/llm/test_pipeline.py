"""The corpus pipeline on small made-up documents, step by step."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pyspark.sql import functions as F

WORDS = {
    "en": "the and that with have this from they which their would there about could other water people".split(),
    "de": "der und die nicht sich auch werden einen haben wurde durch zwischen über können jahre wasser".split(),
}


def text(seed: int, lang: str, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) + draw.choice(["", "", "s", "en"]) for _ in range(words))


def test_every_step_takes_effect(spark, scratch_dir):
    texts = [text(i, ("en", "de")[i % 2]) for i in range(40)]
    leaked = text(100, "en", 30)
    texts += [texts[0], texts[1] + " extra", f"{text(101, 'en')} {leaked} {text(102, 'en')}", None, "", "12 34"]
    rows = [(i, t, ("en", "de")[i % 2] if i < 30 else None, f"s{i % 4 // 2}", 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, shard_note int")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([("b", leaked)], "item_id string, text string").write.parquet(
        os.path.join(scratch_dir, "benchmark.parquet")
    )
    kept, ids = docs, [set(range(len(texts)))]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir).checkpoint()
        assert kept.columns == docs.columns
        ids.append({r.doc_id for r in kept.select("doc_id").collect()})
    known, single, clean, mixed = ids[1:]
    assert not known & {43, 44, 45} and len(known) >= 41
    assert known - single == {40, 41} & known
    assert single - clean == {42} & single
    assert mixed <= clean
    out = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in out.select("doc_id").collect()} == mixed
    # Without labels no language can be told.
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, scratch_dir).count() == 0


def test_empty_tables_pass_through(spark, scratch_dir):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(
        os.path.join(scratch_dir, "documents.parquet")
    )
    spark.createDataFrame([], "item_id string, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
