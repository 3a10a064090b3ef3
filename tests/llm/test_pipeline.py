"""The corpus pipeline over few documents, whole and stopped. All texts are made up."""

import random

import pytest

import corpus_pipeline


def test_a_stopped_pipeline_repeats_one_stage(spark, tmp_path, monkeypatch):
    rng = random.Random(3)
    words = ["rain", "river", "stone", "light", "paper", "music", "garden", "window", "letter", "morning", "of", "the", "and"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(60, 200))) + f" call 555-123-{i:04d}" for i in range(40)]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate([*texts, texts[0], "too short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    whole = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in whole.select("doc_id").collect()}
    assert kept and not kept & {41, 42}

    started, stages = [], corpus_pipeline.STAGES

    def counted(name, stage, stopped):
        def run(*inputs):
            started.append(name)
            if name == stopped:
                raise KeyboardInterrupt
            return stage(*inputs)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage, "personal data") for stage in stages])
    with pytest.raises(KeyboardInterrupt):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/state")
    started.clear()
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage, None) for stage in stages])
    again = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/state")
    assert started == ["personal data", "packing"]
    columns = ["doc_id", "piece", "length", "ids"]
    assert sorted(again.select(columns).collect()) == sorted(whole.select(columns).collect())
