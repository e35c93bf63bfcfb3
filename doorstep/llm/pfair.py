"""Pfair scheduling of blocks (Baruah et al., 1996), computed in parallel segments.

With weight ``w``, a source's block ``k`` (from 0) is released at slot ``floor(k / w)`` and due
before slot ``ceil((k + 1) / w)``. Every slot goes to the pending block with the earliest deadline.
All deadlines are then met, so each source is always less than one block away from its target share.

To start mid-schedule, a task must reconstruct the ready queue of pending blocks. Its size, the
*backlog*, depends only on release times. If the backlog was last ``h`` at some slot, at most ``h``
of the currently pending blocks were released before that slot; subject to these limits, the blocks
with the latest deadlines are pending. A first pass therefore records the backlogs of every segment,
and a second produces exactly the same order as a sequential run.
"""

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, batched, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.llm.steps import get_shuffle_partitions

SEGMENT_SLOTS = 2**14

# The backlog is always less than the number of sources, which bounds the entries per segment.
_MAX_CACHE_ENTRIES = 2**22
_SLOTS_PER_BATCH = 2**14
_SCHEDULE_SCHEMA = pa.schema(
    dict.fromkeys(["slot", "code", "block", "release", "deadline"], pa.int64())
)

# (deadline, source, block index). The smallest tuple is scheduled first.
_Block = tuple[int, int, int]


def build_schedule(
    spark: SparkSession,
    weights: Sequence[int],
    n_slots: int,
    stretch_slots: int = SEGMENT_SLOTS,
) -> DataFrame:
    """Return the ``block`` assigned to each ``slot``, with its ``release`` and ``deadline``.

    ``weights`` are integers of any size, and ``code`` is a source's index in that list. Deadline
    ties go to the lower code. ``stretch_slots`` is the approximate minimum number of slots per task.
    """
    scheduler = PfairScheduler(weights)
    max_segments = min(
        get_shuffle_partitions(spark), _MAX_CACHE_ENTRIES // max(len(weights), 1)
    )
    n_segments = max(min(n_slots // stretch_slots, max_segments), 1)
    segment_bounds = list(
        pairwise(n_slots * i // n_segments for i in range(n_segments + 1))
    )
    segments_df = spark.range(n_segments, numPartitions=n_segments)

    def iter_segment_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int]]:
        return (
            segment_bounds[segment_id]
            for batch in batches
            for segment_id in batch["id"].to_pylist()
        )

    def compute_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, stop in iter_segment_bounds(batches):
            last_slot_by_backlog = scheduler.last_backlogs(start, stop)
            yield pa.record_batch(
                {
                    "backlog": list(last_slot_by_backlog),
                    "slot": list(last_slot_by_backlog.values()),
                }
            )

    backlog_table = segments_df.mapInArrow(
        compute_backlogs, "backlog long, slot long"
    ).toArrow()
    backlog_broadcast = spark.sparkContext.broadcast(backlog_table.sort_by("slot"))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        backlogs, slots = (
            backlog_broadcast.value[name].to_numpy() for name in ("backlog", "slot")
        )
        for start, stop in iter_segment_bounds(batches):
            history_mask = slots <= start
            last_slot_by_backlog = dict(
                zip(backlogs[history_mask].tolist(), slots[history_mask].tolist())
            )
            for rows in batched(
                scheduler.turns(start, stop, last_slot_by_backlog), _SLOTS_PER_BATCH
            ):
                yield pa.record_batch(list(map(list, zip(*rows))), _SCHEDULE_SCHEMA)

    return segments_df.mapInArrow(assign_slots, from_arrow_schema(_SCHEDULE_SCHEMA))


class PfairScheduler:
    """Computes release times, deadlines and slot assignments for sources with integer weights."""

    def __init__(self, weights: Sequence[int]):
        self.parts = {source: weight for source, weight in enumerate(weights) if weight}
        self.period = sum(weights)

    def release(self, source: int, block: int) -> int:
        return block * self.period // self.parts[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.period // self.parts[source])

    def last_backlogs(self, start: int, stop: int) -> dict[int, int]:
        """Map each backlog size to the last slot in ``[start, stop]`` that begins with it."""
        backlog = sum(self._released_before(start).values()) - start
        last_slot_by_backlog = {backlog: start}
        for slot, released in self._releases(start, stop):
            backlog += len(released) - 1
            last_slot_by_backlog[backlog] = slot + 1
        return last_slot_by_backlog

    def turns(
        self, start: int, stop: int, last_slot_by_backlog: Mapping[int, int]
    ) -> Iterator[tuple]:
        """Yield the schedule rows for a segment, given the backlog history up to ``start``."""
        ready_queue = self._waiting_at(start, last_slot_by_backlog)
        for slot, released in self._releases(start, stop):
            for entry in released:
                heapq.heappush(ready_queue, entry)
            deadline, source, block = heapq.heappop(ready_queue)
            yield slot, source, block, self.release(source, block), deadline

    def _released_before(self, slot: int) -> dict[int, int]:
        return {
            source: -(-slot * weight // self.period)
            for source, weight in self.parts.items()
        }

    def _releases(self, start: int, stop: int) -> Iterator[tuple[int, list[_Block]]]:
        release_queue = sorted(
            (self.release(*source_block), *source_block)
            for source_block in self._released_before(start).items()
        )
        for slot in range(start, stop):
            released = []
            while release_queue[0][0] == slot:
                _, source, block = release_queue[0]
                released.append((self.deadline(source, block), source, block))
                heapq.heapreplace(
                    release_queue, (self.release(source, block + 1), source, block + 1)
                )
            yield slot, released

    def _waiting_at(
        self, slot: int, last_slot_by_backlog: Mapping[int, int]
    ) -> list[_Block]:
        """Reconstruct the ready queue at ``slot``.

        Backlog positions are filled from highest to lowest, each with the latest-deadline block
        that was released recently enough to occupy it.
        """
        released_counts = self._released_before(slot)
        latest_releases = sorted(
            (self.release(s, n - 1), s, n - 1) for s, n in released_counts.items() if n
        )
        last_slots = (
            last_slot_by_backlog.get(backlog, 0)
            for backlog in range(sum(released_counts.values()) - slot)
        )
        eligible, ready_queue = [], []
        for min_release in reversed(list(accumulate(last_slots, max))):
            while latest_releases and latest_releases[-1][0] >= min_release:
                _, source, block = latest_releases.pop()
                heapq.heappush(
                    eligible, (-self.deadline(source, block), -source, -block)
                )
            ready_queue.append(tuple(-value for value in heapq.heappop(eligible)))
        return sorted(ready_queue)
