"""Task-local steps of one-to-one matching, run on a single name group or one window of it."""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

PAIR_SCHEMA = (
    StructType()
    .add("left_id", "long")
    .add("right_id", "long")
    .add("age_diff", "long")
    .add("title_match_flag", "integer")
)
PASSED_SCHEMA = (
    "circle string, window long, profile string, age_diff long, title_match_flag int,"
    " right_id long, right_person string, left_id long, left_person string, chooser string"
)


class _Record(NamedTuple):
    row_id: int
    is_left: bool
    person: str
    area: str
    title: str | None
    age: int | None

    def queues(self) -> set[tuple[str, str | None]]:
        """Return the record's queue keys: ``(area, title)``, and ``(area, None)`` for any title."""
        return {(self.area, self.title), (self.area, None)}


class _CandidateQueue:
    """Unmatched right-side records in one area, for either a specific title or any title."""

    def __init__(self, records: Iterable[_Record], matched: set[str]) -> None:
        self.taken = matched
        self.everyone = sorted(records, key=lambda record: -record.row_id)
        self.by_age = defaultdict(list)
        for record in self.everyone:
            self.by_age[record.age].append(record)
        self.ages = sorted(age for age in self.by_age if age is not None)

    def _first_free(self, stack: list[_Record]) -> _Record | None:
        while stack and stack[-1].person in self.taken:
            stack.pop()
        return stack[-1] if stack else None

    def nearest(self, age: int | None) -> Iterator[tuple[float, _Record]]:
        """Yield ``(age difference, record)`` for the nearest candidate on each side of ``age``.

        The lowest-id candidate follows with an infinite difference, as a fallback for unknown ages.
        """
        if age is not None:
            for offset in (0, -1):
                while (
                    0 <= (idx := bisect_left(self.ages, age) + offset) < len(self.ages)
                ):
                    if record := self._first_free(self.by_age[self.ages[idx]]):
                        yield abs(record.age - age), record
                        break
                    del self.ages[idx]
        if record := self._first_free(self.everyone):
            yield math.inf, record


def settle_name(rows: pa.Table) -> pa.Table:
    """Match all rows of one name group and return the accepted pairs."""
    records = map(_Record, *rows.select(_Record._fields).to_pydict().values())
    pairs = [
        dict(zip(PAIR_SCHEMA.names, pair)) for pair in _iter_accepted_pairs(records)
    ]
    return pa.Table.from_pylist(pairs, to_arrow_schema(PAIR_SCHEMA))


def _iter_accepted_pairs(records: Iterable[_Record]) -> Iterator[tuple]:
    matched: set[str] = set()
    right_by_key, left_heap = defaultdict(list), []
    for record in records:
        if record.is_left:
            heapq.heappush(left_heap, (0, False, record.row_id, record))
        else:
            for key in record.queues():
                right_by_key[key].append(record)
    queues = {
        key: _CandidateQueue(group, matched) for key, group in right_by_key.items()
    }

    # Priorities are lower bounds on (age difference, title mismatch); stale entries are reinserted.
    while left_heap:
        *priority, record = heapq.heappop(left_heap)
        candidates = [
            (age_gap, title is None, candidate.row_id, candidate)
            for area, title in record.queues() & queues.keys()
            for age_gap, candidate in queues[area, title].nearest(record.age)
        ]
        if not candidates or record.person in matched:
            continue
        age_gap, titles_differ, _, candidate = min(candidates)
        if [age_gap, titles_differ, record.row_id] != priority:
            heapq.heappush(left_heap, (age_gap, titles_differ, record.row_id, record))
            continue
        matched.update((record.person, candidate.person))
        age_diff = None if age_gap == math.inf else age_gap
        yield record.row_id, candidate.row_id, age_diff, int(not titles_differ)


def deal_window(rows: pa.Table) -> pa.Table:
    """Match each left row, in id order, to the lowest-id unmatched right row with overlapping ``lanes``.

    Right rows are queued by ``profile``. Return every dequeued row with its left match, or with
    nulls if its person was already matched, either in this window or elsewhere at ``leaves_at``.
    """
    rows = rows.sort_by("row_id")
    columns = ("row_id", "is_left", "person", "profile", "leaves_at")
    ids, is_left, persons, profiles, matched_at = (
        rows.select(columns).to_pydict().values()
    )
    left_indices, queues = [], defaultdict(deque)
    for idx, profile in enumerate(profiles):
        (left_indices if is_left[idx] else queues[profile]).append(idx)
    index_by_profile = dict(zip(profiles, range(len(rows))))
    match_keys = {
        profile: set(rows["lanes"][idx].as_py())
        for profile, idx in index_by_profile.items()
    }
    eligible_queues = {
        left_profile: [
            queue
            for profile, queue in queues.items()
            if left_keys & match_keys[profile]
        ]
        for left_profile, left_keys in match_keys.items()
    }

    matched: set[str] = set()
    right_to_left: dict[int, int | None] = {}

    def is_matched(idx: int, current_id: int) -> bool:
        return (
            persons[idx] in matched
            or matched_at[idx] is not None
            and matched_at[idx] < current_id
        )

    for left_idx in left_indices:
        if is_matched(left_idx, ids[left_idx]):
            continue
        for queue in eligible_queues[profiles[left_idx]]:
            while queue and is_matched(queue[0], ids[left_idx]):
                right_to_left[queue.popleft()] = None
        if best_queue := min(
            filter(None, eligible_queues[profiles[left_idx]]), default=None
        ):
            matched.update((persons[left_idx], persons[best_queue[0]]))
            right_to_left[best_queue.popleft()] = left_idx

    right, left = (
        rows.take(pa.array(indices, pa.int64()))
        for indices in (right_to_left, right_to_left.values())
    )
    dequeued = right.select(
        ["circle", "window", "profile", "age_diff", "title_match_flag"]
    )
    for side, table in (("right", right), ("left", left)):
        dequeued = dequeued.append_column(f"{side}_id", table["row_id"])
        dequeued = dequeued.append_column(f"{side}_person", table["person"])
    return dequeued.append_column("chooser", left["profile"])


def correct_starts(plan: pa.Table) -> pa.Table:
    """Set each window's ``start`` offset in each queue to the previous window's estimated end offset.

    Shifting a window's start shifts its end by the same number of rows. Queues consumed by the same
    left profiles advance together, so they share that shift in proportion to the rows consumed.
    """
    slices = plan.sort_by("window").to_pylist()
    offsets = Counter()
    for _, window_slices in groupby(slices, lambda entry: entry["window"]):
        for component in _group_connected_slices(
            sorted(window_slices, key=lambda entry: entry["profile"])
        ):
            shift = sum(
                offsets[entry["profile"]] - entry["start"] for entry in component
            )
            consumed = sum(entry["passed"] for entry in component)
            # Process the most-consumed queue last so that it absorbs any remaining shift.
            for entry in sorted(component, key=lambda entry: entry["passed"]):
                start = offsets[entry["profile"]]
                old_end = entry["start"] + entry["passed"]
                queue_shift = (
                    round(shift * entry["passed"] / consumed) if consumed else shift
                )
                end = offsets[entry["profile"]] = min(
                    max(start, old_end + queue_shift), entry["size"]
                )
                shift = shift - (end - old_end)
                consumed = consumed - entry["passed"]
                entry.update(start=start, has_moved=start != entry["start"])
    return pa.Table.from_pylist(slices, plan.schema)


def _group_connected_slices(slices: Iterable[dict]) -> Iterable[list[dict]]:
    """Group slices into connected components, linking those whose ``choosers`` overlap."""
    components: dict[frozenset[str], list[dict]] = {}
    for entry in slices:
        profiles = frozenset([entry["profile"], *entry["choosers"]])
        linked = [other for other in components if other & profiles]
        components[profiles.union(*linked)] = [
            entry,
            *(member for key in linked for member in components.pop(key)),
        ]
    return components.values()
