"""The stages from raw documents to token files, each on what the one before kept.  All texts are made up."""

import random

import pytest

import corpus_pipeline as pipeline
from paddock.llm import queries

WORDS = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "ne", "ra", "so") for b in ("den", "fel", "gar", "hin", "jot", "kes", "lum")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """60 good texts and 60 of shouting, copies of the first good one, a benchmark passage in the second, odd rows."""
    rng, path = random.Random(11), tmp_path_factory.mktemp("corpus")
    texts = [" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(120)]
    passage = " ".join(rng.choice(WORDS) for _ in range(15))
    texts = [t if k % 2 == 0 else t.upper().replace(" ", "!! ") for k, t in enumerate(texts)]
    texts[2] = f"{texts[2]} {passage} {texts[2][::-1]}"
    texts += [texts[0], f"{texts[0]} more", None, ""]
    docs = [(k, t, "en", "ab"[k % 4 // 2] if k % 7 else None, 0) for k, t in enumerate(texts)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1 - k % 2, 0) for k in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path), passage


def test_each_stage_takes_effect(spark, folder):
    path, passage = folder
    docs = queries.table(spark, path, "documents")
    columns = docs.columns
    good = pipeline.keep_good(spark, docs, path)
    kept = {r.doc_id for r in good.collect()}
    assert good.columns == columns and set(range(0, 120, 2)) <= kept and not kept & set(range(1, 120, 2))
    single = pipeline.keep_one_of_each(spark, good, path)
    assert single.columns == columns and {r.doc_id for r in single.collect()} == kept - {120, 121}
    clean = pipeline.remove_benchmarks(spark, single, path)
    texts, before = ({r.doc_id: r.text for r in rows.collect()} for rows in (clean, single))
    assert clean.columns == columns and passage in before[2] and passage not in texts[2]
    assert {k: t for k, t in texts.items() if k != 2} == {k: t for k, t in before.items() if k != 2}
    mixed = pipeline.mix_sources(spark, clean, path)
    assert mixed.columns == columns and {r.doc_id for r in mixed.collect()} <= kept


def test_whole_run(spark, folder):
    rows = sorted(pipeline.run(spark, folder[0]).collect())
    assert rows and not {r.doc_id for r in rows} & {*range(1, 120, 2), 120, 121}
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:k]) for k in range(len(rows))]


def test_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.table(spark, folder[0], name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
