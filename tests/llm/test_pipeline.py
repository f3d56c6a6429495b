from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from reelmart.cli import main
from reelmart.llm import jobs
from reelmart.llm.corpus import read_documents
from reelmart.sources.scratch import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.failures import losing_shuffle_output
from tests.support.tables import to_multiset, make_df, collect_records


def iter_stage_results(spark, docs, corpus):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus))
        yield docs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, token_ids):
    clean = [generate_text(seed, 300) for seed in range(60)]
    passage = generate_text(999, 60)
    overlapping = [
        f"{generate_text(seed, 150)} first{seed}\n{passage}\nlast{seed}"
        for seed in (100, 101)
    ]
    duplicates = [clean[0], clean[1].replace("\n", "\n\n")]
    # These texts are deliberately corrupted to simulate low-quality documents.
    low_quality = [
        generate_text(seed, 300).upper().replace(" ", "!! ") for seed in range(200, 230)
    ]
    texts = [*clean, *overlapping, *duplicates, *low_quality]
    corpus = write_corpus(
        tmp_path,
        texts,
        [(7 * i, int(text not in low_quality), 0) for i, text in enumerate(texts)],
    )
    docs = read_documents(spark, corpus)
    *stage_dfs, packed_df = iter_stage_results(spark, docs, corpus)
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)

    filtered, deduplicated, trimmed, mixed = (
        sorted(collect_records(stage_df), key=lambda row: row["doc_id"])
        for stage_df in stage_dfs
    )
    assert [row["text"] for row in filtered] == [*clean, *overlapping, *duplicates]
    assert [row["text"] for row in deduplicated] == [*clean, *overlapping]
    assert [row["text"] for row in trimmed] == [
        *clean,
        *(text.replace(f"{passage}\n", "") for text in overlapping),
    ]
    assert all(row["n_chars"] == len(row["text"]) for row in trimmed)
    assert all(row in trimmed for row in mixed)
    trimmed_words, mixed_words = (
        sum(len(row["text"].split()) for row in rows) for rows in (trimmed, mixed)
    )
    assert mixed_words == pytest.approx(1.5 * trimmed_words, rel=0.03)
    expected, actual = Counter(), Counter()
    for row in mixed:
        expected[row["doc_id"]] += len(token_ids(row["text"])) + 1
    for piece in collect_records(packed_df):
        actual[piece["doc_id"]] += piece["length"]
    assert actual == expected


@pytest.mark.slow
def test_shuffle_output_loss_does_not_change_document_token_counts(spark, sample):
    def count_tokens_per_document(pieces_df):
        return to_multiset(pieces_df.groupBy("doc_id", "doc_tokens").sum("length"))

    with losing_shuffle_output(spark, every_seconds=0.8):
        recovered_df = corpus_pipeline.run(spark, sample)
    assert count_tokens_per_document(recovered_df) == count_tokens_per_document(
        corpus_pipeline.run(spark, sample)
    )
    assert set(to_multiset(recovered_df.select("sequence_id", "offset")).values()) == {
        1
    }


def test_resumes_after_failure_and_restarts_when_corpus_changes(
    spark, tmp_path, target, monkeypatch
):
    stage_calls = []

    def make_drop_stage(doc_id):
        def stage(_, docs, __):
            stage_calls.append(doc_id)
            filtered_df = docs.filter(f"doc_id <> {doc_id}")
            return (
                filtered_df.selectExpr("string(raise_error('stopped by the test'))")
                if stage_calls == [0, 7]
                else filtered_df
            )

        return f"without_{doc_id}", stage

    def run_and_collect_ids(corpus):
        return sorted(
            row["doc_id"]
            for row in collect_records(corpus_pipeline.run(spark, corpus, target))
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(0), make_drop_stage(7)]
    )
    corpus = write_corpus(tmp_path / "corpus", "abc")
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_and_collect_ids(corpus)
    assert run_and_collect_ids(corpus) == run_and_collect_ids(corpus) == [14]
    assert stage_calls == [0, 7, 7]
    assert [
        spark.read.parquet(str(marker.parent)).count()
        for marker in sorted(Path(target).rglob("_SUCCESS"))
    ] == [2, 1]
    assert not Path(target, "_versions").exists()
    assert run_and_collect_ids(write_corpus(tmp_path / "corpus", "abcd")) == [14, 21]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_nulls_duplicates_long_texts_and_conflicting_columns(
    spark, tmp_path, name
):
    rows = [
        *make_document_rows([*EDGE_CASE_TEXTS, generate_text(1, 40)]) * 2,
        (None,) * 5,
        (99, generate_text(0, 150_000), None, None, None),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows),
        "score",
        "label",
        "size",
        "copies",
        "n_words",
        "ids",
        "weight",
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(tmp_path, [], [(0, 1, 0), (7, None, None)])
    )
    assert 99 in {row["doc_id"] for row in collect_records(result)}
    assert name == "packing" or result.dtypes == docs.dtypes[:5]


@pytest.mark.parametrize(
    "job",
    [corpus_pipeline.run, *(getattr(jobs, name) for name in jobs.__all__)],
    ids=lambda job: job.__name__,
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, job):
    assert collect_records(job(spark, write_corpus(tmp_path, []))) == []


def test_job_runs_from_cli(spark, tmp_path, capsys):
    corpus = write_corpus(tmp_path, ["under the MIT License"])
    assert (
        main(["license_report", corpus], {"license_report": jobs.license_report}) == 0
    )
    assert "mit" in capsys.readouterr().out
