"""Persist a desk job's table changes and track which requests it has applied."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.changes import insert_missing
from reelmart.sources.operational import BASE_SOURCE_KEY, JOURNAL, Source
from reelmart.sources.scratch import materialize_and_measure, observe_metric
from reelmart.sources.table_store import Transaction

Step = Callable[[Source, Transaction], None]


class OperationalStore:
    """An overlay of one desk job's changes on the operational tables. The source is never modified.

    Updated tables are stored in full under their original names. For append-only tables, the new rows are
    stored as ``new_<name>``. The target directory can be used as the source of any other job.

    Each request for the job's ``routines`` is journaled once, regardless of arrival order. A step's tables are
    committed atomically with its journal offset, so an interrupted run never applies a request twice. Requests
    are applied in ``request_id`` order. A late-arriving request can change the responses and generated ids of
    already applied requests with higher ids, so it triggers a full replay of the journal against the source.

    Between runs, the request log may grow or have old files removed. The other source tables must not change,
    unless they come from another desk job's store, in which case a change also triggers a replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        target_dir: str | None,
        job_name: str,
        routines: Sequence[str] | None = None,
        through: int | None = None,
    ):
        self._source = Source(spark, source_dir)
        self._job = job_name
        self.store = self._source.open_target(target_dir)
        self.store.check_owner(job_name)
        requests = self._source["desk_request"]
        if routines is not None:
            requests = requests.filter(F.col("request_type").isin(*routines))
        if through is not None:
            requests = requests.filter(F.col("request_id") <= through)
        self._enter(requests)

    @property
    def replays(self) -> int:
        """Number of replays that discarded earlier results. Downstream data is stale when this changes."""
        return self.store.marks.get("replays", 0)

    def current(self) -> Source:
        """Return the source with all committed changes applied."""
        return self._source.with_changes(self.store)

    def apply(
        self, step_name: str, step: Step, requests: DataFrame | None = None
    ) -> None:
        """Run a step on the current tables, with ``desk_request`` filtered to the requests it has not processed."""
        metadata = self.store.marks
        if (
            not metadata["outdated"]
            and step_name in metadata["applied"]
            and metadata["applied"][step_name] == metadata["newest"]
        ):
            return
        with self.store.transaction() as txn:
            if metadata["outdated"]:
                for table in set(txn.table_names) - {JOURNAL}:
                    txn.drop(table)
                txn.marks.update(outdated=False, applied={}, replays=self.replays + 1)
            pending = txn.read(JOURNAL) if requests is None else requests
            if (offset := txn.marks["applied"].get(step_name)) is not None:
                pending = pending.filter(F.col("request_id") > offset)
            step(self._source.with_changes(txn).with_distinct_calls(pending), txn)
            txn.marks["applied"][step_name] = metadata["newest"]

    def _enter(self, requests: DataFrame) -> None:
        """Journal new requests, and mark the results as outdated if any arrived late or the source changed."""
        with self.store.transaction() as txn:
            min_id, max_id = _append_new_requests(txn, requests)
            metadata = txn.marks
            versions = list(self._source.versions)
            applied_offsets = [
                offset
                for offset in metadata.setdefault("applied", {}).values()
                if offset is not None
            ]
            is_late = min_id is not None and any(
                min_id < offset for offset in applied_offsets
            )
            metadata["outdated"] = (
                metadata.get("outdated")
                or is_late
                or metadata.get("source_versions", versions) != versions
            )
            metadata["newest"] = max(
                {metadata.get("newest"), max_id} - {None}, default=None
            )
            metadata.update(
                {
                    "owner": self._job,
                    BASE_SOURCE_KEY: self._source.location,
                    "source_versions": versions,
                }
            )


def _append_new_requests(
    txn: Transaction, requests: DataFrame
) -> tuple[int | None, int | None]:
    """Append the requests missing from the journal and return their minimum and maximum ids."""
    id_range = F.struct(F.min("request_id"), F.max("request_id"))
    if not txn.exists(JOURNAL):
        observed_requests, get_id_range = observe_metric(requests.distinct(), id_range)
        txn.append(JOURNAL, observed_requests)
        return get_id_range()
    new_requests = insert_missing(
        txn.read(JOURNAL), requests, ["request_id"]
    ).distinct()
    new_requests, (min_id, max_id) = materialize_and_measure(new_requests, id_range)
    if min_id is not None:
        txn.append(JOURNAL, new_requests)
    return min_id, max_id
