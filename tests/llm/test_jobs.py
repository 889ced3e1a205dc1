"""Check the corpus jobs and pipeline on the sample tables against SQL or Python references."""

import hashlib
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from sensorframe.llm import jobs, jobs_sql
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_noisy_documents_df,
    collect_by_doc_id,
    assign_doc_ids,
)
from tests.support.compare import assert_same_rows

ALL_JOBS = [
    job
    for job in vars(jobs).values()
    if getattr(job, "__module__", None) == jobs.__name__
]
SQL_BY_JOB = {
    jobs.formatted_chats: jobs_sql.FORMATTED_CHATS,
    jobs.quality_verdicts: jobs_sql.QUALITY_VERDICTS,
    jobs.benchmark_contamination: jobs_sql.BENCHMARK_CONTAMINATION,
    jobs.near_duplicates: jobs_sql.NEAR_DUPLICATES,
    jobs.phrase_collocations: jobs_sql.PHRASE_COLLOCATIONS,
    jobs.filter_interactions: jobs_sql.FILTER_INTERACTIONS,
}


def texts_in(path: str) -> dict[int, str]:
    table = pq.read_table(path).to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.fixture(scope="module")
def samples(test_data) -> str:
    return str(test_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(samples) -> dict[int, str]:
    return texts_in(f"{samples}/documents.parquet")


@pytest.fixture
def database(samples):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "conversations", "labels"):
        connection.read_parquet(f"{samples}/{name}.parquet").create_view(name)
    return connection


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, samples, database, job):
    assert_same_rows(
        job(spark, samples), database.sql(SQL_BY_JOB[job]).to_arrow_table()
    )


@pytest.mark.parametrize("job", [jobs.formatted_chats, jobs.quality_verdicts])
def test_chat_and_quality_plans_have_no_python_udfs(spark, samples, capsys, job):
    job(spark, samples).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_shards_are_balanced_and_checksums_match(spark, samples, texts):
    assignments = collect_by_doc_id(
        jobs.document_shards(spark, samples), "text_crc32", "shard"
    )
    loads = Counter()
    for doc_id, text in texts.items():
        assert assignments[doc_id][0] == zlib.crc32(text.encode())
        loads[assignments[doc_id][1]] += len(text.encode()) + 1
    assert sorted(loads) == list(range(8)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )


def test_language_model_training_excludes_held_out_documents(spark, samples, texts):
    train_texts = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    expected = by_hand.compute_model_scores(texts, train_texts)
    n_train_tokens = sum(expected[doc_id][0] for doc_id in train_texts)
    scores_df = jobs.language_model_scores(spark, samples)
    assert collect_by_doc_id(
        scores_df, "held_out", "train_tokens", "n_tokens", "n_known", "base_score"
    ) == {
        doc_id: (
            doc_id not in train_texts,
            n_train_tokens,
            *row[:2],
            pytest.approx(row[2]),
        )
        for doc_id, row in expected.items()
    }


def test_detects_license_notices(spark, samples, texts):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    assert collect_by_doc_id(jobs.license_notices(spark, samples), "licenses") == {
        doc_id: ",".join(name for name, notice in notices.items() if notice in text)
        for doc_id, text in texts.items()
    }


def test_token_lengths_and_checksums(spark, samples, texts):
    token_ids = by_hand.tokenize_texts(texts)
    histogram_df = jobs.token_length_histogram(spark, samples).select(
        "length", "n_docs"
    )
    assert dict(histogram_df.collect()) == Counter(map(len, token_ids.values()))

    pieces = jobs.packed_pieces(spark, samples).collect()
    for row in pieces:
        ids = [*token_ids[row.doc_id], 0][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
    n_tokens = sum(len(ids) + 1 for ids in token_ids.values())
    assert sum(row.length for row in pieces) == n_tokens
    assert len({row.sequence_id for row in pieces}) == -(-n_tokens // 2048)


def test_token_store_round_trips_all_documents(spark, samples, texts):
    expected, start = {}, 0
    for doc_id, ids in sorted(by_hand.tokenize_texts(texts).items()):
        expected[doc_id] = start, len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4"))
        start += len(ids) + 1
    stored_df = jobs.stored_token_ids(spark, samples)
    assert collect_by_doc_id(stored_df, "start", "n_tokens", "ids_crc32") == expected


def test_repeated_passages_match_reference(spark, samples, texts):
    result_df = jobs.repeated_passages(spark, samples)
    assert collect_by_doc_id(result_df, "n_removed", "n_spans", "kept_sha256") == {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in by_hand.remove_repeated_spans(texts).items()
    }


def test_each_pipeline_stage_consumes_previous_stage_output(
    spark, samples, database, tmp_path
):
    def query_ids(
        query: str, condition: str, input_stage: str | None = None
    ) -> set[int]:
        if input_stage:
            database.read_parquet(
                f"{tmp_path}/{input_stage}.parquet/*.parquet"
            ).create_view("documents")
        return {
            row[0]
            for row in database.sql(f"FROM ({query}) WHERE {condition}").fetchall()
        }

    pieces_df = corpus_pipeline.run(spark, samples, str(tmp_path))
    paths = [f"{tmp_path}/{name}.parquet" for name, _ in corpus_pipeline.STAGES[:-1]]
    schema = spark.read.parquet(f"{samples}/documents.parquet").schema
    assert all(spark.read.parquet(path).schema == schema for path in paths)
    filtered, deduped, trimmed, decontaminated = map(texts_in, paths)
    assert len(filtered) > len(deduped) >= len(trimmed) > len(decontaminated)

    assert set(filtered) == query_ids(jobs_sql.QUALITY_VERDICTS, "kept")
    canonical_ids = query_ids(
        jobs_sql.NEAR_DUPLICATES, "doc_id = component_id", "quality_rules"
    )
    assert deduped == {doc_id: filtered[doc_id] for doc_id in canonical_ids}
    reference = by_hand.remove_repeated_spans(deduped).items()
    assert (
        trimmed
        == {
            doc_id: data.decode(errors="ignore")
            for doc_id, (_, data) in reference
            if data
        }
        != deduped
    )
    uncontaminated_ids = query_ids(
        jobs_sql.BENCHMARK_CONTAMINATION, "NOT contaminated", "repeated_passages"
    )
    assert decontaminated == {doc_id: trimmed[doc_id] for doc_id in uncontaminated_ids}
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == {
        doc_id: len(ids) + 1
        for doc_id, ids in by_hand.tokenize_texts(decontaminated).items()
    }


@pytest.fixture(scope="module")
def awkward_tables(spark, samples, tmp_path_factory) -> str:
    """Write edge-case documents and tables whose first column name contains a dot."""
    data_dir = tmp_path_factory.mktemp("awkward")
    docs = create_noisy_documents_df(
        spark, assign_doc_ids([*EDGE_CASE_TEXTS, "so it goes. " * 40])
    )
    docs.withColumn("lang", docs.source).coalesce(1).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    for name in ("benchmark", "conversations", "labels"):
        df = spark.read.parquet(f"{samples}/{name}.parquet")
        df.selectExpr("1 AS `a.b`", "*").write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda job: job.__name__)
def test_job_handles_edge_case_tables(spark, awkward_tables, job):
    assert job(spark, awkward_tables).collect()
