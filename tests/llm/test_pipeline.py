"""The whole pipeline on small tables; their texts are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from sheetflow.llm.byte_bpe import Vocabulary, rank_file
from sheetflow.session import work_root

EXTRA = ["_row", "_Copies", "_spans", "_cut", "_copy", "row", "size"]


def test_stages_keep_other_columns_and_take_effect(spark, prose, tmp_path_factory):
    folder = f"{work_root(spark)}/made-{tmp_path_factory.mktemp('x').name}-{id(prose)}"
    shared = prose(900, 60)
    texts = {i: prose(i, 120) for i in range(60)}
    texts |= {100: texts[3], 101: texts[4] + " ka", 102: shared + " " + prose(102, 80), 103: prose(103, 80) + " " + shared, 104: "too short", 105: None}
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), *[f"{c}-{i}" for c in EXTRA]) for i, t in texts.items()]
    schema = ", ".join(["doc_id long, text string, lang string, source string, n_chars long", *[f"{c} string" for c in EXTRA]])
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = corpus_pipeline.run(spark, folder).collect()
    with open(rank_file(), "rb") as file:
        vocabulary = Vocabulary(file.read())
    got = {r.doc_id: vocabulary.decode(r.ids).decode() for r in found}
    assert all(r[c] == f"{c}-{r.doc_id}" for r in found for c in EXTRA)
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in found)
    assert not {104, 105} & set(got) and len({3, 100} & set(got)) <= 1 and len({4, 101} & set(got)) <= 1
    assert all(got[i] == texts[i] for i in got if i < 60) and len([i for i in got if i < 60]) > 40
    if 103 in got:
        assert shared not in got[103] and len(got[103]) < len(texts[103]) - 100


def test_empty_tables_pass(spark, no_documents, tmp_path_factory):
    folder = f"{work_root(spark)}/made-{tmp_path_factory.mktemp('y').name}-{id(no_documents)}"
    no_documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.where(F.col("doc_id").isNotNull()).count() == 0 and "n_tokens" in found.columns
