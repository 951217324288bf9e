"""The corpus pipeline on small invented tables, stage by stage."""

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string"
# Made up for the test: distinct prose of 120 words each, with one person's address in it.
PROSE = [" ".join(f"{stem}{i * 7 % 120}" for i in range(120)) for stem in ("river", "mill", "road", "field")]
ROWS = [
    (1, PROSE[0], "en", "web"), (2, PROSE[0], "en", "web"), (3, PROSE[1] + " anna.berg@post.example", "en", None),
    (4, PROSE[2], None, "books"), (5, None, "en", "web"), (6, "", None, None), (7, "spam " * 400, "en", "web"),
    (None, PROSE[3], "en", "books"), (4, PROSE[2], None, "books"),
]


def write_tables(spark, folder, rows):
    docs = [(i, t, lang, source, len(t or ""), "clash") for i, t, lang, source in rows]
    spark.createDataFrame(docs, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in (1, 3, 4)), 0) for i, *_ in rows if i]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_one_clean_copy_of_each_text(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, ROWS)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = []
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, folder)
        if place < len(corpus_pipeline.STAGES) - 1:
            assert out.columns == docs.columns
        out.write.parquet(f"{folder}/stage{place}")
        docs = spark.read.parquet(f"{folder}/stage{place}")
        ids.append(sorted((r["doc_id"] or 0 for r in docs.select("doc_id").collect())))
        if place == 2:
            assert docs.where("text like '%anna.berg%'").isEmpty()
    assert ids[0] == [0, 1, 2, 3, 4, 4]
    assert ids[1] == ids[2] == [0, 1, 3, 4]
    assert set(ids[3]) <= set(ids[2]) and ids[4] == ids[3]
    assert docs.where("not decodes").isEmpty()


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]], ids=["no rows", "only nulls"])
def test_nothing_in_gives_nothing_out(spark, tmp_path, rows):
    write_tables(spark, str(tmp_path), rows)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
