"""The corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    random.seed(8)

    def prose(seed, n=120):
        rng = random.Random(seed)
        return " ".join(rng.choice("the of and sun moon river stone walk talk green small house bird".split()) + str(rng.randrange(90)) for _ in range(n))

    item = prose(1, 20)
    near = prose(2, 300).split()
    near_copy = " ".join([*near[:150], "changed", *near[151:]])
    docs = [
        (1, prose(3), "en"),
        (2, " ".join(near), "en"),
        (3, near_copy, None),
        (4, f"{prose(4)} {item} {prose(5)}", "en"),
        (5, "123 456", "en"),
        (6, None, "en"),
        (7, prose(3) + "\nand one more line of its own", "en"),
        (8, prose(3), "de"),
    ]
    spark.createDataFrame([(i, t, lang, "s", 0) for i, t, lang in docs], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, now, str(tmp_path))
        after.write.parquet(f"{tmp_path}/{name}")
        if name != "pack":
            assert after.columns == now.columns
        now = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(sorted({row.doc_id for row in now.collect()}))
    assert kept == [[1, 2, 3, 4, 7, 8], [1, 2, 3, 4, 7], [1, 2, 4, 7], [1, 2, 7], [1, 2, 7]]


def test_near_copies_at_four_fifths_are_dropped(spark, tmp_path):
    words = [f"w{i}" for i in range(300)]
    copy = ["changed" if i % 50 == 20 else word for i, word in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [row.doc_id for row in corpus_pipeline.near_dedup(spark, docs, str(tmp_path)).collect()] == [1]
