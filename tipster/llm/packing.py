"""Packing documents into fixed-length training sequences by bounded-space best fit.

Each task keeps a bounded number of sequences open.  A piece goes to the open sequence
that it fills best; where none has room a new one opens, and if too many are open the
fullest closes.  The open ones are found through a bitset keyed by free space.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipster.llm.tokens import TokenIds
from tipster.session import ensure_checkpoint_dir

OPEN = 1024
PIECES_A_TASK = 50_000
PIECES = "id long, piece int, start long, length long, ids_crc32 long"


class BestFit:
    """Sequences of one size that take numbered items; ``add`` and ``close`` return what has closed."""

    def __init__(self, size: int, most_open: int = OPEN):
        self.size, self.most_open = size, most_open
        self.by_room: dict[int, list[list]] = defaultdict(list)
        self.rooms = 0  # bit r is set if an open sequence has room r
        self.open = 0

    def _take(self, room: int) -> list:
        held = self.by_room[room]
        items = held.pop()
        if not held:
            self.rooms ^= 1 << room
        self.open -= 1
        return items

    def _put(self, room: int, items: list) -> None:
        self.by_room[room].append(items)
        self.rooms |= 1 << room
        self.open += 1

    def add(self, item: int, length: int) -> list[list]:
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            items = self._take(room)
        else:
            room, items = self.size, []
        items.append((item, length))
        if room == length:
            return [items]
        self._put(room - length, items)
        return [self._take((self.rooms & -self.rooms).bit_length() - 1)] if self.open > self.most_open else []

    def close(self) -> list[list]:
        """What is still open, packed once more with the longest first."""
        left = sorted((item for held in self.by_room.values() for items in held for item in items),
                      key=lambda x: (-x[1], x[0]))
        last, done = BestFit(self.size, len(left) + 1), []
        for item, length in left:
            done += last.add(item, length)
        return done + [items for held in last.by_room.values() for items in held]


def token_pieces(docs: DataFrame, id_column: str, text: str, vocabulary: str, end_id: int, size: int) -> DataFrame:
    """Each document's ids and its end id, cut every ``size`` ids: number, start, length and crc32 of the pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds.of(shared.value)
        for batch in batches:
            rows = []
            for key, ids in zip(batch.column(0).to_pylist(), tokens.encode(t.as_py() for t in batch.column(1))):
                ids = memoryview(ids + end)
                for n, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at: at + 4 * size]
                    rows.append((key, n, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["id", "piece", "start", "length", "ids_crc32"])
    return docs.select(F.col(id_column).cast("long"), text).mapInArrow(cut, PIECES)


def pack(docs: DataFrame, vocabulary: str, end_id: int = 1, size: int = 4096,
         id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """A place in a sequence of at most ``size`` ids for every piece of every document.

    Only documents longer than a sequence are cut.  Returns ``id_column``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``; a sequence's
    pieces follow each other without gaps.  Null and empty texts are an end id alone,
    repeated rows are packed as often as they occur, an empty table gives no rows.
    Tasks take about equal shares of the pieces, of a fixed size, and pack them apart.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, id_column, text, vocabulary, end_id, size).checkpoint()
    tasks = max(1, round(pieces.count() / PIECES_A_TASK))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, first, seen = BestFit(size), TaskContext.get().partitionId() << 40, 0
        waiting: dict[int, tuple] = {}

        def placed(closed: list[list]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            rows = []
            for items in closed:
                offset = 0
                for item, length in items:
                    rows.append((*waiting.pop(item), first, offset))
                    offset += length
                first += 1
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), fields)], schema=fields)

        fields = pa.schema([("id", pa.int64()), ("piece", pa.int32()), *((n, pa.int64()) for n in (
            "start", "length", "ids_crc32", "sequence_id", "offset"))])
        for batch in batches:
            closed = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                waiting[seen] = row
                closed += fit.add(seen, row[3])
                seen += 1
            yield from placed(closed)
        yield from placed(fit.close())

    # Sorted, so that a task that runs again after a loss packs the same sequences.
    dealt = pieces.repartition(tasks, F.xxhash64("id", "piece", "ids_crc32")).sortWithinPartitions("ids_crc32", "id", "piece")
    return dealt.mapInArrow(place, f"{PIECES}, sequence_id long, `offset` long").withColumnRenamed("id", id_column)
