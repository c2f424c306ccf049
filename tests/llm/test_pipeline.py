"""The corpus pipeline on odd rows: every stage takes what the one before it returns."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from shelflife.session import shared_dir
from tests.llm.rows import documents, odd_texts, sentence


def test_stages_keep_columns_and_clean_texts(spark):
    clean = [sentence(k, 70) for k in range(20, 40)]
    texts = [*clean, clean[0], clean[3] + " more", *odd_texts()]
    docs = documents(spark, texts, [("a", "b", None)[k % 3] for k in range(len(texts))]).withColumnRenamed("size", "copies")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns, name
        if name != "source mixing":
            assert set(range(20)) <= {r.doc_id for r in docs.select("doc_id").collect()}, name
    assert {r.doc_id for r in docs.collect()}.isdisjoint({20, 21, 22, 23, 24, 25, 26})


def test_line_removal_needs_one_python_process_a_task(spark, capsys):
    """Each further Python step in a task is one more process that holds texts at the same time."""
    shared = sentence(100, 40)
    docs = documents(spark, [f"{sentence(1, 70)} {shared}", f"{shared} {sentence(2, 5)}", f"{shared} {sentence(3, 70)}", "short"])
    left = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    capsys.readouterr()
    left.explain()
    assert re.findall(r"\b(?:\w+EvalPython|MapIn\w+)\b", capsys.readouterr().out) == ["MapInArrow"]
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{sentence(1, 70)} {shared}", 2: sentence(3, 70), 3: "short"}


def test_pipeline_packs_a_table(spark, tmp_path):
    documents(spark, [sentence(k, 60 + k) for k in range(30)]).write.parquet(str(tmp_path / "documents.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert pieces and {r.doc_id for r in pieces} <= set(range(30))


def test_pipeline_of_no_documents(spark):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0


def test_documents_without_an_id_go_first(spark):
    docs = documents(spark, [sentence(k, 70) for k in range(5)])
    nameless = docs.where("doc_id = 1").withColumn("doc_id", F.lit(None).cast("long"))
    assert sorted(r.doc_id for r in corpus_pipeline.keep_good_texts(spark, docs.union(nameless), "").collect()) == [*range(5)]


def test_small_tables_between_steps_are_single_files(spark):
    """However many partitions a shuffle has: each file costs time, and on a local file system some new processes."""
    texts = [sentence(k, 70) for k in range(60)]
    texts += [f"{sentence(k, 70)} {sentence(100, 40)}" for k in range(20)] + [f"{t} more" for t in texts[20:40]]
    docs = documents(spark, texts, [f"site{k % 9}" for k in range(len(texts))])
    held = {"spark.sql.shuffle.partitions": "30", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in held}
    folder = Path(shared_dir(spark).removeprefix("file:")) / "shelflife"
    earlier = {*folder.glob("*/*")}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        for stage in (corpus_pipeline.keep_good_texts, corpus_pipeline.drop_repeated_lines, corpus_pipeline.keep_one_of_similar):
            stage(spark, docs, "")
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    files = {}
    for run in {*folder.glob("*/*")} - earlier:
        files[run.parent.name] = max(files.get(run.parent.name, 0), len([*run.glob("part-*")]))
    small = ("peer-model", "peer-limits", "whole-copies", "run-names", "pair-order", "prefix-intervals", "equal-sets", "set-members", "links", "components")
    assert {name: files[name] for name in small} == dict.fromkeys(small, 1)
