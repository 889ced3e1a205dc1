"""End-to-end pipeline tests for edge-case input, empty input and resuming after a failure."""

import pytest

import corpus_pipeline
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_noisy_documents_df,
    collect_by_doc_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
)

QUESTION = generate_text(1, 15)


def run_pipeline(spark, docs, data_dir):
    docs.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, QUESTION), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


def test_each_stage_removes_expected_content_and_preserves_other_columns(
    spark, tmp_path
):
    clean_text = generate_text(2, 100)
    passage = generate_text(3, 60)
    long_text = generate_text(4, 50_000)
    texts = dict(enumerate(EDGE_CASE_TEXTS, 100))
    texts |= {
        1: clean_text,
        2: clean_text,
        3: apply_random_edits(clean_text, 1, 1),
        4: f"{generate_text(5, 30)} {QUESTION}",
    }
    texts |= {
        5: long_text,
        6: f"{generate_text(6, 40)}:{passage}",
        7: f"{passage};{generate_text(7, 40)}",
    }
    docs = create_noisy_documents_df(spark, texts)
    pieces_df = run_pipeline(spark, docs, tmp_path)

    stage_names = [name for name, _ in corpus_pipeline.STAGES[:-1]]
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}.parquet") for name in stage_names
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    ids_by_stage = [sorted(collect_by_doc_id(df, "text")) for df in stage_dfs]
    assert ids_by_stage == [
        [1, 2, 3, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 4, 5, 6, 7],
        [1, 5, 6, 7],
    ]
    expected = {
        1: clean_text,
        5: long_text,
        6: f"{generate_text(6, 40)}:",
        7: f";{generate_text(7, 40)}",
    }
    assert collect_by_doc_id(stage_dfs[-1], "text", "ids") == {
        doc_id: (text, "ids") for doc_id, text in expected.items()
    }
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(ids) + 1 for doc_id, ids in by_hand.tokenize_texts(expected).items()
    }


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert run_pipeline(spark, create_documents_df(spark, {}), tmp_path).count() == 0


def test_resumes_from_failed_stage_and_recomputes_on_new_input(
    spark, tmp_path, monkeypatch
):
    def make_stub_stage(index: int):
        def run_stage(spark, docs, sf_dir):
            calls.append(index)
            should_fail = index == 3 and calls.count(3) == 1
            return docs.where(
                f"doc_id != {index} AND assert_true(NOT {should_fail}) IS NULL"
            )

        return run_stage

    *cleaning_stages, final_stage = corpus_pipeline.STAGES
    calls = []
    stub_stages = [
        (name, make_stub_stage(i)) for i, (name, _) in enumerate(cleaning_stages)
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stub_stages, final_stage])
    with pytest.raises(Exception, match="is not true"):
        run_pipeline(
            spark,
            create_documents_df(spark, {i: generate_text(i, 30) for i in range(9)}),
            tmp_path,
        )
    (tmp_path / "out/decontamination.parquet").mkdir(exist_ok=True)

    def run_and_collect(out_dir: str | None = f"{tmp_path}/out") -> list:
        return sorted(corpus_pipeline.run(spark, str(tmp_path), out_dir).collect())

    resumed = run_and_collect()
    assert run_and_collect() == resumed and calls == [0, 1, 2, 3, 3]
    assert run_and_collect(None) == resumed and [piece.doc_id for piece in resumed] == [
        4,
        5,
        6,
        7,
        8,
    ]
    create_documents_df(spark, {9: "more"}).write.parquet(
        f"{tmp_path}/documents.parquet", "append"
    )
    assert len(run_and_collect()) == 6
