import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: clean, toxic, of bad quality, near copies, null and empty texts, and a repeated row."""
    rng = random.Random(11)
    nouns = ["river", "garden", "letter", "winter", "harbour", "music", "bridge", "market", "village", "summer"]

    def prose() -> str:
        return " ".join(f"the {rng.choice(nouns)} {rng.choice(nouns)} was {rng.choice(['calm', 'wide', 'old', 'green'])}{rng.randrange(99)}" for _ in range(30))

    texts = {i: prose() for i in range(200)}
    texts |= {200 + i: f"{prose()} you total nitwit and blockhead" for i in range(60)}
    texts |= {300: texts[1], 301: f"{texts[2]} end", 302: None, 303: ""}
    texts |= {400 + i: "".join(rng.choice("#$%&*=~ ") for _ in range(400)) for i in range(60)}
    rows = [(i, t, "en", "x", len(t or ""), "kept") for i, t in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    columns = "doc_id long, text string, lang string, source string, n_chars long, row string"
    spark.createDataFrame([*rows, rows[5]], columns).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 400), int(200 <= i < 300)) for i in texts if i % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_each_stage_keeps_columns_and_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    ids = [r.doc_id for r in clean.collect()]
    assert clean.columns == docs.columns and {*range(200), *range(300, 304), *range(400, 460)} == set(ids) and ids.count(5) == 2
    drawn = stages["quality"](spark, docs, folder)
    good = {r.doc_id for r in drawn.collect()}
    assert drawn.columns == docs.columns and not good & {*range(400, 460)} and len(good & {*range(260)}) >= 0.95 * 260
    single = stages["near_duplicates"](spark, docs, folder)
    left = [r.doc_id for r in single.collect()]
    assert single.columns == docs.columns and not {300, 301} & set(left) and len(left) == len(set(left)) and {1, 2, 5} <= set(left)
    cut = stages["repeated_passages"](spark, docs, folder)
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns and texts[300] == "" and texts[302] == "" and texts[1] == docs.filter("doc_id = 1").first().text
    for name, stage in corpus_pipeline.STAGES:
        if name in ("near_duplicates", "repeated_passages", "packing"):
            assert stage(spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in pieces}
    assert kept and not kept & {*range(200, 260), 300, 301, *range(400, 460)}
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())
