"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import make_documents_df, random_text
from tests.support.compare import assert_rows_equal, collect_rows

ORIGINAL = random_text(1, 200)
PASSAGE = random_text(2, 60)
ITEM = random_text(3, 25)
TEXTS = {
    1: ORIGINAL,
    2: f"{random_text(4, 80)} {PASSAGE}",
    3: "BUY $$$ NOW " * 30,
    4: ORIGINAL,
    5: f"{ORIGINAL} with a postscript",
    6: f"{random_text(5, 80)}:{PASSAGE}",
    7: f"{random_text(6, 40)} {ITEM} {random_text(7, 40)}",
    8: None,
    9: "",
    10: random_text(8, 60_000),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    columns = {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    columns |= dict.fromkeys(
        ["kept", "kept_text", "contaminated", "digest"], lit("own")
    )
    docs = make_documents_df(spark, [*TEXTS.items()]).withColumns(columns)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame([(0, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, tmp_path, vocabulary
):
    tokens_df = corpus_pipeline.run_pipeline(spark, corpus_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    assert [
        sorted(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    ] == [
        [1, 2, 4, 5, 6, 7, 10],
        [1, 2, 6, 7, 10],
        [1, 2, 6, 7, 10],
        [1, 2, 6, 10],
        [1, 2, 6, 10],
    ]
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    assert (
        stage_dfs[-2].where("n_chars <> length(text) OR kept_text <> 'own'").isEmpty()
    )

    decoded_df = tokens_df.where("round_trips").select(
        "doc_id", vocabulary.decode("token_ids")
    )
    assert dict(collect_rows(decoded_df)) == {n: TEXTS[n] for n in (1, 2, 10)} | {
        6: f"{random_text(5, 80)}:"
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    rows = [(None, PASSAGE), (1, ORIGINAL), (1, ORIGINAL), (2, None), (3, "")]
    expected = rows[:3] if name == "quality_rules" else rows
    actual = stage(spark, make_documents_df(spark, rows), corpus_dir).collect()
    assert_rows_equal([row[:1] for row in actual], [row[:1] for row in expected])
    assert stage(spark, make_documents_df(spark, []), corpus_dir).collect() == []
