"""The corpus pipeline: each stage's decisions take effect and clean documents stay."""

from __future__ import annotations

import corpus_pipeline
from farebox.llm.corpus import table


def test_stages_in_turn(spark, odd_dir, scratch_dir):
    docs = table(spark, odd_dir, "documents")
    columns, count = docs.columns, {None: docs.count()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        count[name] = docs.count()
        if name != "tokens":
            assert docs.columns == columns
        if name == "language":
            assert 0.98 * count[None] <= count[name] and not docs.where("text IS NULL").count()
        if name == "exact duplicates":
            assert count[name] == docs.select("text").distinct().count()
            assert count[name] == table(spark, odd_dir, "documents").where(
                "text RLIKE '[\\\\p{L}]'").select("text").distinct().count()
    assert count["near duplicates"] < count["exact duplicates"]
    assert count["tokens"] == count["mix"] and docs.where("size(ids) = 0").count() == 0


def test_repeated_rows_and_rows_without_id(spark, scratch_dir):
    # Made-up texts: twelve that differ, a near copy of the first, and one without letters.
    texts = [" ".join(f"word{chr(97 + i)}{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(60))
             for i in range(12)]
    near = texts[0] + " end"
    rows = [(i if i < 4 else None if i < 8 else 7, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    rows += [(None, near, "en", "web", len(near)), (None, "123 456", "en", "web", 7),
             (7, "789", "en", "web", 3), (None, texts[1], "en", "web", len(texts[1]))]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows * 3, columns)
    left = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, "").write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        left[name] = sorted(r.text for r in docs.collect())
    assert left["language"] == sorted([*texts, near, texts[1]] * 3)
    assert left["exact duplicates"] == sorted([*texts, near])
    assert left["near duplicates"] == left["mix"] == sorted(texts)


def test_mix_of_repeated_rows_meets_its_targets(spark):
    # Made-up texts of ten words; each row occurs three times, half of them without an id.
    rows = [(i if i % 2 else None, " ".join([f"w{i}"] * 10), "en", s, 0) for s in "ab" for i in range(30)]
    docs = spark.createDataFrame(rows * 3, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.source: r["count"] for r in corpus_pipeline.mixed(spark, docs, "").groupBy("source").count().collect()}
    assert got == {"a": 60, "b": 120}


def test_empty_table(spark, odd_dir, scratch_dir):
    docs = table(spark, odd_dir, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, odd_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        assert docs.count() == 0


def test_columns_of_any_name_and_type_stay(spark, scratch_dir):
    text = " ".join(f"word{chr(97 + n % 26)}" for n in range(40))
    rows = [(i, f"{text} {'x' * i}", "en", "web", 9, "keep-me", {"a": i}, 7, None) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                       "number string, row map<string,int>, copies int, content binary")
    for name, stage in corpus_pipeline.STAGES[:4]:
        stage(spark, docs, "").write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        for r in docs.collect():
            assert tuple(r) == rows[r.doc_id]
    assert docs.count() > 0
