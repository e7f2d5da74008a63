"""Stages of the corpus pipeline on small made-up documents whose ids are null or occur again."""

import os
import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string"


def prose(seed: int, stems: str) -> str:
    rng, parts = random.Random(seed), stems.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(60))


def rows_of(documents) -> list:
    assert documents.columns == ["doc_id", "text"]
    return sorted(map(tuple, documents.collect()), key=str)


def test_one_row_of_each_group_stays(spark):
    a, b, c = (prose(seed, "the ing and ou") for seed in range(3))
    rows = [(8, a), (7, a), (7, a), (7, a + " more"), (7, b), (None, b), (None, c), (None, c)]
    kept = rows_of(corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, DOCUMENTS), ""))
    assert len(kept) == 3 and {(doc, text.removesuffix(" more")) for doc, text in kept} == {(7, a), (7, b), (None, c)}


def test_each_row_is_judged_by_its_own_text(spark, tmp_path):
    stems, junk = ["the ing and ou", "der ung ich ein"], "XX!! " * 60
    known = [(i, junk if i % 5 == 0 else prose(i, stems[i % 2]), ["en", "de"][i % 2], int(i % 5 > 0)) for i in range(200)]
    known = spark.createDataFrame(known, "doc_id long, text string, lang string, quality int")
    known.where("quality = 1").write.parquet(f"{tmp_path}/languages/documents.parquet")
    known.write.parquet(f"{tmp_path}/qualities/documents.parquet")
    known.select("doc_id", "quality").write.parquet(f"{tmp_path}/qualities/labels.parquet")
    good = [(None, prose(900, stems[0])), (None, prose(901, stems[1])), (5, prose(902, stems[0]))]
    for stage, folder, bad in (
        (corpus_pipeline.keep_known_language, "languages", "12 ?!"),
        (corpus_pipeline.keep_good_quality, "qualities", junk),
    ):
        documents = spark.createDataFrame([*good, (5, bad), (None, bad)], DOCUMENTS)
        assert rows_of(stage(spark, documents, f"{tmp_path}/{folder}")) == sorted(good, key=str)


def test_passages_go_and_other_columns_stay(spark, tmp_path):
    item = prose(1, "the ing and ou")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"Before. {item} After.", "a"), (2, item, "b"), (None, None, "c"), (3, "clean text", "d")]
    kept = corpus_pipeline.remove_benchmark_passages(spark, spark.createDataFrame(rows, "doc_id int, text string, row_key string"), str(tmp_path))
    assert kept.columns == ["doc_id", "text", "row_key"]
    assert sorted(map(tuple, kept.collect())) == [(1, "Before.  After.", "a"), (3, "clean text", "d")]


def test_whole_run(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    stems, junk = ["the ing and ou", "der ung ich ein"], "XX!! " * 60
    texts = {i: junk if i % 5 == 0 else prose(i, stems[i % 2]) for i in range(200)}
    item = prose(999, stems[0])
    texts |= {300: texts[1], 301: texts[2] + " more", 302: f"{texts[3]} {item}", 303: None, 304: "12 ?!"}
    rows = [(i, text, ["en", "de"][i % 2] if i < 200 else None, len(text or ""), "k") for i, text in texts.items()]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars int, row_key string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(200)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == [*documents.columns, "token_ids"]
    found = {r.doc_id: r for r in encoded.collect()}
    assert set(found) == {i for i in range(200) if i % 5} | {302}
    assert found[302].text.strip() == texts[3] and found[302].n_chars == len(found[302].text) and found[302].row_key == "k"
    assert all(r.token_ids for r in found.values())
