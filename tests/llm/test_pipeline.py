"""Test that each pipeline stage removes only the bad data injected for that stage."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from footfall.llm.steps import materialize
from footfall.sources.tables import create_small_dataframe
from tests.comparison import to_sorted_tuples
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus_df, apply_random_edits, prose

FOOTER = "Subscribe to our newsletter"
CLEAN = set(range(40))
SHORT = 101
JUNK = 102
NEAR_COPY = 103
CONTAMINATED = 104


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(0)
    texts = [" ".join(prose(rng, 150, vocabulary=2000).split()) for _ in range(43)]
    benchmark_text = prose(rng, 30)
    rows = [
        *(
            (doc_id, f"{texts[doc_id]}\n{FOOTER}" if doc_id < 10 else texts[doc_id])
            for doc_id in CLEAN
        ),
        (SHORT, "too short"),
        (JUNK, texts[40].replace(" ", " | ")),
        (NEAR_COPY, apply_random_edits(rng, texts[0], 1)),
        (CONTAMINATED, f"{texts[41]} {benchmark_text} {texts[42]}"),
    ]
    return [
        (doc_id, text, [None, "web", "books"][doc_id % 3]) for doc_id, text in rows
    ], benchmark_text


@pytest.fixture
def folder(spark, tmp_path, planted):
    labels_df = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in range(0, 40, 2)], "doc_id bigint, quality int"
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    benchmark_df = create_small_dataframe(
        spark, [(1, planted[1])], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_stages_produce_expected_output_with_task_retries(spark, folder, planted):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    documents_df = materialize(
        make_corpus_df(spark, planted[0], "source").withColumn(
            "n_chars", F.length("text")
        )
    )
    schema, stage_outputs = documents_df.dtypes, []
    for _, stage in STAGES:
        assert documents_df.dtypes == schema
        struct_df = documents_df.select(F.struct("*").alias("row"))
        documents_df = materialize(
            stage(
                spark,
                struct_df.mapInArrow(fail_first_attempt, struct_df.schema).select(
                    "row.*"
                ),
                folder,
            )
        )
        stage_outputs.append(
            to_sorted_tuples(documents_df, "doc_id", "text", "n_chars")
        )

    assert [{row[0] for row in rows} - CLEAN for rows in stage_outputs] == [
        {NEAR_COPY, CONTAMINATED},
        {NEAR_COPY, CONTAMINATED},
        {CONTAMINATED},
        set(),
        set(),
    ]
    texts = [text.removesuffix(f"\n{FOOTER}") for _, text, _ in planted[0][:40]]
    assert stage_outputs[3] == [
        (doc_id, text, len(text)) for doc_id, text in enumerate(texts)
    ]
    assert dict(documents_df.groupBy("source").count().collect()) == {
        "books": 25,
        "web": 10,
        None: 5,
    }
    assert documents_df.columns[len(schema) :] == ["shard_", "epoch", "shuffle_key"]


@pytest.mark.parametrize(
    ("stage", "rows_left"),
    [*zip(dict(STAGES).values(), [0, 11, 10, 11, 7], strict=True)],
)
def test_each_stage_handles_edge_case_rows(spark, folder, stage, rows_left):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one"), (4, "same id")]
    result_df = stage(
        spark, make_corpus_df(spark, [(*row, None) for row in rows], "source"), folder
    )
    assert result_df.count() == rows_left


def test_pipeline_handles_empty_corpus(spark, folder):
    make_corpus_df(spark, [], "source").write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).count() == 0
