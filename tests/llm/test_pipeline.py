import random

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    packed = corpus_pipeline.run(spark, folder)
    source = spark.read.parquet(f"{folder}/documents.parquet")
    kept = packed.select("doc_id").distinct()
    assert 0 < kept.count() < source.count() and kept.join(source, "doc_id", "left_anti").count() == 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, source.where("false"), folder).columns == source.columns, name


def test_copies_go_whole_and_shared_passages_once(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    passage = prose(60)
    original = "\n".join([prose(70), prose(30), prose(80), prose(30)])
    rows = [(1, original), (2, original), (3, f"{prose(90)}\n{passage}"), (4, f"{passage}\n{prose(95)}")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = stage(spark, docs, "")
    assert {r.doc_id: r.text for r in docs.collect()} == {1: original, 3: rows[2][1], 4: rows[3][1].split("\n")[1]}


def test_near_duplicates_keep_different_texts_of_one_id(spark):
    rng = random.Random(6)
    a, b, c = (" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)) for _ in range(3))
    rows = [(1, a, 0), (1, b, 0), (1, b, 0), (2, a, 0), (None, c, 0), (None, None, 0)]
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, n_chars long, nameless string, row string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == sorted([(1, a), (1, b), (0, c), (0, "")])
