"""The corpus pipeline over small made-up tables: what every stage keeps."""

import os
from collections import Counter

import numpy as np

import corpus_pipeline


def test_each_stage_keeps_what_it_should(spark, tmp_path):
    rng = np.random.default_rng(21)
    words = [f"word{k}" for k in range(400)]
    texts = [" ".join(rng.choice(words, 100)) for _ in range(24)]
    near = texts[3].split()
    near[50] = "changed"
    rejected = {30: "too short", 31: None, 32: "again and " * 60}
    rows = [(k, t) for k, t in enumerate(texts)] + [(40, texts[2]), (41, texts[2]), (42, " ".join(near)), *rejected.items()]
    docs = spark.createDataFrame([(k, t, ("en", "fr")[k % 2], f"s{k % 3}", len(t or "")) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(k, 1, 0) for k in range(24)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = set(range(24))
    expected = [kept | {40, 41, 42}, kept | {42}, kept]
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    part = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for stage, ids in zip(stages, expected):
        part = stage(spark, part, str(tmp_path))
        assert part.columns == docs.columns and sorted(r.doc_id for r in part.collect()) == sorted(ids)
    mixed = stages[3](spark, part, str(tmp_path))
    drawn = [r.doc_id for r in mixed.collect()]
    # 2,400 words are left, of which the mix takes nine tenths and, per source, the document that completes its share.
    assert mixed.columns == docs.columns and len(drawn) == len(set(drawn)) and set(drawn) <= kept and 22 <= len(drawn) <= 24

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in packed} == set(drawn)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k in drawn:
        ids = [i for p in sorted((p for p in packed if p.doc_id == k), key=lambda p: p.start) for i in p.ids]
        assert ids == tokenizer.encode(texts[k], add_special_tokens=False).ids + [0]
    held = Counter()
    for p in packed:
        held[p.sequence_id] += p.length
    assert all(n <= 1024 and (n == 1024 or n & (n - 1) == 0) for n in held.values())


def test_pipeline_of_empty_and_odd_tables(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows in (("empty", []), ("odd", [(None, None, None, None, None), (1, "", None, "s", 0), (1, "", None, "s", 0)])):
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / "documents.parquet"))
        spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / name / "labels.parquet"))
        assert corpus_pipeline.run(spark, str(tmp_path / name)).count() == 0
