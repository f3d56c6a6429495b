"""Token totals by source, language and tokenizer version, maintained incrementally from signed deltas.

All metrics are additive. An insert is a row with sign +1, a delete is a row with sign -1, and an update is one
of each. A commit adds a batch's sums to the stored totals without rereading earlier documents, and records
the batch id in the same atomic transaction, so commits are idempotent when a batch is redelivered.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import Columns, annotate
from reelmart.llm.corpus import text_or_empty
from reelmart.llm.tokenizing import ID_BYTES, Vocabulary
from reelmart.sources.literals import create_literal_df
from reelmart.sources.scratch import materialize
from reelmart.sources.table_store import TableStore

GROUP_COLUMNS = ("source", "lang", "tokenizer_version")
METRIC_COLUMNS = ("n_documents", "n_tokens", "n_bytes")

_OWNER = "the token ledger"
_DOCUMENT_KEY = ("doc_id", "digest", *GROUP_COLUMNS)
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long, n_bytes long"


def build_insert_deltas(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one delta per row, with ``sign`` +1, its id, group columns, text ``digest``, ``tokens`` and ``bytes``.

    A null text counts as a document with zero tokens. Duplicate rows each count. Other columns are not returned.
    """
    return _with_token_counts(_with_document_key(docs, vocabulary), vocabulary)


def build_delete_deltas(deltas: DataFrame) -> DataFrame:
    """Reverse the given deltas by negating their sign."""
    return deltas.withColumn("sign", -F.col("sign"))


def revisions(old_deltas: DataFrame, new_deltas: DataFrame) -> DataFrame:
    """Return the deltas that replace old counts with new ones, even if the source or language changed."""
    return build_delete_deltas(old_deltas).unionByName(new_deltas)


class TokenLedger:
    """A ledger stored in three tables: ``totals``, ``journal`` (all deltas) and ``batches`` (committed batch ids)."""

    def __init__(self, store: TableStore):
        store.check_owner(_OWNER)
        self._store = store

    def totals(self) -> DataFrame:
        """Return one row per group with any non-zero total. A null source or language forms its own group."""
        if self._store.exists("totals"):
            return self._store.read("totals")
        return create_literal_df(self._store.spark, [], _TOTALS_SCHEMA)

    def has_committed(self, batch_id: str) -> bool:
        if not self._store.exists("batches"):
            return False
        return (
            not self._store.read("batches")
            .filter(F.col("batch_id") == batch_id)
            .isEmpty()
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch atomically. Return ``False`` without applying it if its id has ever been committed.

        Batches may arrive out of order: a delete before its insert leaves a negative total until the insert arrives.
        """
        if self.has_committed(batch_id):
            return False
        with self._store.transaction() as txn:
            entries = txn.append_and_read(
                "journal", deltas.select(*_DOCUMENT_KEY, "sign", "tokens", "bytes")
            )
            signed_metrics = entries.selectExpr(
                *GROUP_COLUMNS, "sign", "sign * tokens", "sign * bytes"
            ).toDF(*GROUP_COLUMNS, *METRIC_COLUMNS)
            new_totals = (
                self.totals()
                .union(signed_metrics)
                .groupBy(*GROUP_COLUMNS)
                .agg(*(F.sum(name).alias(name) for name in METRIC_COLUMNS))
            )
            txn.replace(
                "totals",
                new_totals.filter(
                    " OR ".join(f"{name} <> 0" for name in METRIC_COLUMNS)
                ),
            )
            txn.append(
                "batches",
                create_literal_df(self._store.spark, [(batch_id,)], "batch_id string"),
            )
            txn.marks["owner"] = _OWNER
        return True

    def changes_to(self, docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Return the deltas that sync the ledger to ``docs`` for this tokenizer, leaving other versions unchanged.

        Only new and changed documents are tokenized. Counts for deleted documents come from the journal.
        """
        if not self._store.exists("journal"):
            return build_insert_deltas(docs, vocabulary)
        current_docs = _with_document_key(docs, vocabulary)
        journal = self._store.read("journal").filter(
            F.col("tokenizer_version") == vocabulary.version
        )
        grouped_deltas = (
            current_docs.drop("text")
            .unionByName(build_delete_deltas(journal), allowMissingColumns=True)
            .groupBy(*_DOCUMENT_KEY)
        )
        net_deltas = grouped_deltas.agg(
            F.sum("sign").alias("sign"),
            F.max("tokens").alias("tokens"),
            F.max("bytes").alias("bytes"),
        )
        changes = materialize(net_deltas.filter("sign <> 0"))
        # Use a struct as a null-safe join key, since null struct fields compare as equal.
        join_key = F.struct(*_DOCUMENT_KEY).alias("document")
        new_keys = changes.filter("tokens IS NULL").select(join_key)
        new_docs = current_docs.select("*", join_key).join(new_keys, "document", "semi")
        return changes.filter("tokens IS NOT NULL").unionByName(
            _with_token_counts(new_docs, vocabulary)
        )


def _with_document_key(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.md5(text_or_empty()).alias("digest"),
        F.col("source").cast("string"),
        F.col("lang").cast("string"),
        F.lit(vocabulary.version).alias("tokenizer_version"),
        F.lit(1).cast("long").alias("sign"),
        text_or_empty().alias("text"),
    )


def _with_token_counts(keyed_docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_tokens(texts: pa.Array) -> Columns:
        return {"tokens": [len(ids) // ID_BYTES for ids in vocabulary.encode(texts)]}

    docs_with_counts = annotate(keyed_docs, count_tokens, "tokens long")
    return docs_with_counts.select(
        *_DOCUMENT_KEY,
        "sign",
        "tokens",
        F.octet_length("text").cast("long").alias("bytes"),
    )
