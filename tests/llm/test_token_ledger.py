from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from reelmart.llm import jobs
from reelmart.llm.token_ledger import (
    TokenLedger,
    build_delete_deltas,
    build_insert_deltas,
    revisions,
)
from reelmart.sources.table_store import TableStore
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.failures import stop_at_publication
from tests.support.tables import to_multiset, make_df, collect_tuples

ROWS = make_document_rows(
    [*EDGE_CASE_TEXTS, *(generate_text(seed, 30) for seed in range(12))]
)


@pytest.fixture
def recount(vocabulary, token_ids):
    """Return a function that recomputes the expected totals for the given document rows from scratch."""

    def compute_totals(rows, version=vocabulary.version):
        totals = defaultdict(lambda: np.zeros(3, int))
        for _, text, lang, source, _ in rows:
            totals[source, lang, version] += (
                1,
                len(token_ids(text)),
                len((text or "").encode()),
            )
        return {
            (*group_key, *measures.tolist()): 1
            for group_key, measures in totals.items()
        }

    return compute_totals


@pytest.fixture
def counted(spark, vocabulary):
    return lambda rows: build_insert_deltas(
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, rows), "tokens", "sign"
        ),
        vocabulary,
    )


def test_totals_are_correct_for_out_of_order_inserts_deletes_and_updates(
    spark, target, counted, recount
):
    ledger = TokenLedger(TableStore(spark, target))
    updated_rows = [
        (doc_id, generate_text(doc_id, 9), "fr", source, None)
        for doc_id, _, _, source, _ in ROWS[10:13]
    ]
    assert ledger.commit("deletes", build_delete_deltas(counted(ROWS[:10])))
    assert ledger.commit(
        "revisions", revisions(counted(ROWS[10:13]), counted(updated_rows))
    )
    assert ledger.commit("inserts", counted(ROWS + ROWS[-1:]))
    assert not ledger.commit("deletes", build_delete_deltas(counted(ROWS[:10])))
    assert to_multiset(ledger.totals()) == recount(updated_rows + ROWS[13:] + ROWS[-1:])


@pytest.mark.parametrize(
    "just_after", [False, True], ids=["before publishing", "after publishing"]
)
def test_retrying_interrupted_commit_applies_batch_exactly_once(
    spark, target, counted, recount, just_after
):
    with stop_at_publication(1, just_after):
        TokenLedger(TableStore(spark, target)).commit("only", counted(ROWS))
    ledger = TokenLedger(TableStore(spark, target))
    assert ledger.commit("only", counted(ROWS)) is not just_after
    assert to_multiset(ledger.totals()) == recount(ROWS)


def test_only_changed_documents_produce_deltas(spark, target, vocabulary, recount):
    ledger = TokenLedger(TableStore(spark, target))
    ledger.commit(
        "first", ledger.changes_to(make_df(spark, DOCUMENT_SCHEMA, ROWS), vocabulary)
    )
    doc_id, text, lang, _, size = ROWS[9]
    new_source_row = (doc_id, text, lang, "moved", size)
    new_text_row = (ROWS[8][0], "new", None, None, 3)
    null_id_row = (None, *ROWS[8][1:])
    updated_rows = [
        *ROWS[1:8],
        new_text_row,
        new_source_row,
        *ROWS[10:],
        ROWS[-1],
        null_id_row,
        null_id_row,
    ]
    deltas_df = ledger.changes_to(
        make_df(spark, DOCUMENT_SCHEMA, updated_rows), vocabulary
    )
    assert to_multiset(deltas_df.select("sign")) == {(-1,): 3, (1,): 5}
    ledger.commit("second", deltas_df)
    assert to_multiset(ledger.totals()) == recount(updated_rows)
    assert ledger.changes_to(
        make_df(spark, DOCUMENT_SCHEMA, updated_rows), vocabulary
    ).isEmpty()
    new_vocabulary = replace(vocabulary, name="newer")
    ledger.commit(
        "third",
        ledger.changes_to(make_df(spark, DOCUMENT_SCHEMA, ROWS), new_vocabulary),
    )
    assert to_multiset(ledger.totals()) == recount(updated_rows) | recount(
        ROWS, new_vocabulary.version
    )


def test_job_is_idempotent_and_clears_totals_for_empty_corpus(
    spark, tmp_path, target, recount
):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 200_000)]
    corpus = write_corpus(tmp_path / "full", texts)
    for _ in range(2):
        assert to_multiset(jobs.token_totals(spark, corpus, target)) == recount(
            make_document_rows(texts)
        )
    assert (
        collect_tuples(
            jobs.token_totals(spark, write_corpus(tmp_path / "emptied", []), target)
        )
        == []
    )
