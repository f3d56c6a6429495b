"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Each partition streams its documents through a fixed number of open context windows (the bins), so no text is
shuffled and task memory is independent of input size. Only windows still open at the end of a partition are
shuffled, to be merged with those from a few other partitions.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import count
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import Columns, map_batches, split_batches
from reelmart.llm.corpus import text_or_empty
from reelmart.llm.tokenizing import ID_BYTES, Vocabulary, pack_ids
from reelmart.sources.scratch import materialize

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
PARTITIONS_PER_MERGE = 16

# A sequence id is a partition id followed by a counter of this many bits. Merged sequences use the
# upper half of the counter range.
_COUNTER_BITS = 32
_REMAINING_CAPACITY_KEY = attrgetter("room")


@dataclass(frozen=True)
class PackingSettings:
    """Sequence packing settings.

    ``max_gap`` is the padding allowed per sequence; larger gaps are filled by splitting a document.
    """

    sequence_length: int = 1024
    open_windows: int = 64
    max_gap: int = 8
    end_id: int = 0

    def __post_init__(self):
        if self.sequence_length < 1 or self.open_windows < 1 or self.max_gap < 0:
            raise ValueError(
                "Packing needs a positive length, at least one open window and no negative gap."
            )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    settings: PackingSettings = PackingSettings(),
) -> DataFrame:
    """Pack documents and return one row per piece, with its ``ids``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields one token.
    Every token belongs to exactly one piece; ``start`` is the piece's token offset within the document. All
    rows are packed, including duplicates and rows with a null ``doc_id``. Other input columns are dropped.

    Sequence ids are unique but not contiguous, and which documents share a sequence depends on the
    partitioning. The result is materialized so that it is stable across actions.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    first_pass = partial(_pack_partition, vocabulary=vocabulary, settings=settings)
    packed = _store(map_batches(texts, first_pass, f"{PIECE_SCHEMA}, merge_group int"))
    pieces_to_merge = packed.filter("merge_group IS NOT NULL").repartition(
        "merge_group"
    )
    longest_first = pieces_to_merge.sortWithinPartitions(
        "merge_group", F.desc("length"), "sequence_id", "offset"
    )
    merged = _store(
        map_batches(
            longest_first,
            partial(_merge_partial_sequences, settings=settings),
            PIECE_SCHEMA,
        )
    )
    return packed.filter("merge_group IS NULL").drop("merge_group").unionByName(merged)


def assemble_sequences(
    pieces: DataFrame, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Return one row per sequence, with ``ids``, the unpadded ``n_tokens`` and ``piece_offsets`` for attention masks.

    Sequences are padded to full length with ``end_id``, unless their unpadded length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        settings.sequence_length
    )
    padded_ids = F.rpad(
        ids, (padded_length * ID_BYTES).cast("int"), F.lit(pack_ids([settings.end_id]))
    )
    offsets = F.col("pieces.offset")
    return grouped.select(
        "sequence_id",
        "n_tokens",
        padded_ids.alias("ids"),
        offsets.alias("piece_offsets"),
    )


def _store(pieces: DataFrame) -> DataFrame:
    """Materialize pieces with a precomputed checksum, so listing them does not require reading ``ids``."""
    return materialize(pieces.withColumn("ids_crc32", F.crc32("ids")))


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: memoryview

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        n_bytes = length * ID_BYTES
        head = Piece(
            self.doc_id, self.start, length, self.doc_tokens, self.ids[:n_bytes]
        )
        return head, Piece(
            self.doc_id,
            self.start + length,
            self.length - length,
            self.doc_tokens,
            self.ids[n_bytes:],
        )


@dataclass
class _SequenceBin:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


class _Packer:
    """Per-task best-fit packer that tracks open windows, fullest first, and buffers closed windows for output."""

    def __init__(self, settings: PackingSettings, first_number: int = 0):
        self._settings = settings
        self._sequence_ids = count(
            (TaskContext.get().partitionId() << _COUNTER_BITS) + first_number
        )
        self._open: list[_SequenceBin] = []
        self._closed: list[_SequenceBin] = []

    def place(self, piece: Piece) -> None:
        """Add a piece to the best-fit window. If none fits and the open window limit is reached, close the fullest."""
        while piece.length > self._settings.sequence_length:
            piece = self._close_with_head(self._new_window(), piece)
        if (
            len(self._open) == self._settings.open_windows
            and self._open[-1].room < piece.length
        ):
            fullest = self._open.pop(0)
            if fullest.room > self._settings.max_gap:
                piece = self._close_with_head(fullest, piece)
            else:
                self._closed.append(fullest)
        best_fit_index = bisect_left(
            self._open, piece.length, key=_REMAINING_CAPACITY_KEY
        )
        self._put(
            (
                self._open.pop(best_fit_index)
                if best_fit_index < len(self._open)
                else self._new_window()
            ),
            piece,
        )

    def close_gaps(self) -> None:
        """Repack windows whose remaining capacity exceeds ``max_gap``, leaving at most one open."""
        underfilled_start = bisect_left(
            self._open, self._settings.max_gap + 1, key=_REMAINING_CAPACITY_KEY
        )
        pieces = [
            piece
            for window in self._open[underfilled_start:]
            for piece in window.pieces
        ]
        self._closed += self._open[:underfilled_start]
        self._open = []
        for piece in pieces:
            if self._open and self._open[0].room < piece.length:
                piece = self._close_with_head(self._open.pop(), piece)
            self._put(self._open.pop() if self._open else self._new_window(), piece)

    def close_all(self) -> None:
        self._closed += self._open
        self._open = []

    def take_closed(self, **constants: int | None) -> Columns:
        """Flush closed windows and return their pieces as columns, assigning each window a new sequence id."""
        columns = {
            name: [] for name in (*Piece._fields, "sequence_id", "offset", *constants)
        }
        for window in self._closed:
            placement = {
                "sequence_id": next(self._sequence_ids),
                "offset": 0,
                **constants,
            }
            for piece in window.pieces:
                for name, value in {
                    **piece._asdict(),
                    "ids": bytes(piece.ids),
                    **placement,
                }.items():
                    columns[name].append(value)
                placement["offset"] += piece.length
        self._closed = []
        return columns

    def _new_window(self) -> _SequenceBin:
        return _SequenceBin(self._settings.sequence_length)

    def _put(self, window: _SequenceBin, piece: Piece) -> None:
        window.add(piece)
        if window.room:
            insort(self._open, window, key=_REMAINING_CAPACITY_KEY)
        else:
            self._closed.append(window)

    def _close_with_head(self, window: _SequenceBin, piece: Piece) -> Piece:
        """Fill a window with the head of an oversized piece and return the remainder."""
        head, remainder = piece.cut(window.room)
        self._put(window, head)
        return remainder


def _pack_partition(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, settings: PackingSettings
) -> Iterator[Columns]:
    packer = _Packer(settings)
    end_token = pack_ids([settings.end_id])
    for batch in split_batches(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), vocabulary.encode(batch["text"]), strict=True
        ):
            length = len(ids) // ID_BYTES + 1
            packer.place(Piece(doc_id, 0, length, length, memoryview(ids + end_token)))
        yield packer.take_closed(merge_group=None)
    packer.close_all()
    yield packer.take_closed(
        merge_group=TaskContext.get().partitionId() // PARTITIONS_PER_MERGE
    )


def _merge_partial_sequences(
    batches: Iterable[pa.RecordBatch], settings: PackingSettings
) -> Iterator[Columns]:
    packer = _Packer(settings, first_number=1 << (_COUNTER_BITS - 1))
    for batch in batches:
        for row in batch.select(Piece._fields).to_pylist():
            packer.place(Piece(**{**row, "ids": memoryview(row["ids"])}))
        yield packer.take_closed()
    packer.close_gaps()
    packer.close_all()
    yield packer.take_closed()
