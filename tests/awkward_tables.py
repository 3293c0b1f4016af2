"""Generate tables covering the edge cases their schemas allow. All data, including corrupt text, is synthetic.

Unlike in a typical log, arrival times are out of order relative to offsets, ids straddle the bucket
boundaries used by the operators, and ranges span trillions of unused offsets.
"""

import random

from streamtally.plans.defaults import AUDITED_GROUP, GROUP, START_MS, TOPIC

MAX_INT64 = 2**63 - 1

TOPICS = [
    (TOPIC, 4, 24, 200_000),
    ("notes", 12, 1_000, 1),
    ("007", 2, 1_000, None),
    ("a/b=c %", 1, 0, 50_000),
    ("spare", 3, 1_000, 5),
    ("hollow", 0, 1_000, None),
]

# The first offset of each non-empty partition.
FIRST_OFFSETS = {
    (TOPIC, 0): 2**40 - 20,
    (TOPIC, 1): 0,
    (TOPIC, 2): 2**16 - 10,
    (TOPIC, 9): -15,
    ("notes", 10): 2**22 - 30,
    ("007", 0): 5,
    ("a/b=c %", 0): 63,
    ("Test", -1): 1_000,
    ("test:x", 0): 0,
    ("", 0): 3,
}

GROUPS = [GROUP, AUDITED_GROUP, "x:y", "y", "", " test"]
WORDS = [
    "a",
    "A",
    "a.",
    "b",
    "c",
    "d",
    "e",
    "f",
    "g",
    "",
    "",
    "null",
    "%s",
    "\t",
    "x\n",
    "é",
    "é",
]
WORDS += [" ", "～", "\U0001f680", "你好", "�"]
KEYS = [None, None, "", "null", "k", "K", "k ", "hot", "hot", "hot", "～", "\U0001f680"]
MALFORMED_OFFSETS = [
    "",
    " 7",
    "7 ",
    "7\n",
    "1.0",
    "1e3",
    "x",
    "+",
    "--1",
    "٧",
    str(MAX_INT64 + 1),
]
INVALID_UTF8_BYTES = [
    b"\xff",
    b"\xc0\xaf",
    b"\xe4\xbd",
    b"\xf0\x9f\x9a",
    b"\xef\xbb\xbf",
    b"\x80\x80",
    b"\xf4\x90\x80\x80",
]


class _TableGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.offsets = {
            topic_partition: self.ids(start, 40, far=180_000)
            for topic_partition, start in FIRST_OFFSETS.items()
        }
        self.offsets["notes", 10] = self.ids(FIRST_OFFSETS["notes", 10], 40, far=2**45)
        self.seqs = self.ids(-9, 120, far=2**41)

    def pick(self, *choices):
        return self.random.choice(choices)

    def ids(self, start: int, count: int, far: int) -> list[int]:
        ids = [start]
        while len(ids) < count:
            ids.append(
                ids[-1]
                + self.random.choices([1, 3, 70, 2**16, far], [30, 4, 2, 1, 1])[0]
            )
        return ids

    def text(self) -> str | None:
        words = self.random.choices(WORDS, k=self.pick(0, 1, 2, 5, 30))
        return self.pick(None, "  ", *[" ".join(words)] * 12)

    def moment(self) -> int:
        return (
            START_MS
            + self.random.randint(-40, 130) * 1_000
            + self.pick(0, 0, 0, -1, 1, 499)
        )

    def created(self) -> int | None:
        return self.pick(
            None, 0, -1, self.moment(), self.moment(), self.moment() + 10**9
        )

    def near(self, topic_partition: tuple[str, int]) -> int:
        return self.pick(*self.offsets.get(topic_partition, [0, 9])) + self.pick(
            0, 0, 0, 1, 1, -1, -100, 100
        )

    def places(self) -> list[tuple[str, int]]:
        return [*self.offsets, (TOPIC, 3), ("unknown", 0)]

    def repeated(self, rows: list) -> list:
        return self.shuffled(rows + self.random.choices(rows, k=len(rows) // 5))

    def shuffled(self, rows: list) -> list:
        return self.random.sample(rows, len(rows))

    def topic_log(self) -> list:
        return self.shuffled(
            [
                (
                    *topic_partition,
                    offset,
                    self.pick(*KEYS),
                    self.text(),
                    self.arrival(index),
                    self.created(),
                    self.send_seq(),
                )
                for topic_partition, offsets in self.offsets.items()
                for index, offset in enumerate(offsets)
            ]
        )

    def arrival(self, index: int) -> int:
        scheduled_ms = START_MS + (index // 2 - 5) * 6_000
        return self.pick(
            scheduled_ms,
            scheduled_ms,
            scheduled_ms - 14_001,
            max(self.moment(), scheduled_ms - 20_000),
        )

    def send_seq(self) -> int | None:
        return self.pick(None, self.pick(*self.seqs[::2]))

    def wire_log(self) -> list:
        def generate_payload() -> bytes | None:
            text = self.text()
            invalid_bytes = self.pick(b"", self.pick(*INVALID_UTF8_BYTES))
            return (
                None
                if text is None
                else self.pick(b"", invalid_bytes) + text.encode() + invalid_bytes
            )

        positions = [
            (*topic_partition, offset)
            for topic_partition, offsets in self.offsets.items()
            for offset in offsets[:15]
        ]
        return self.repeated(
            [
                (*position, generate_payload(), generate_payload(), self.moment())
                for position in positions
            ]
        )

    def outbox(self) -> list:
        topics = (
            [TOPIC] * 8 + [name for name, *_ in TOPICS] + [None, "", "Test", " test"]
        )
        partitions = [None] * 8 + [0, 1, 3, 4, -1]
        return self.repeated(
            [
                (
                    seq,
                    self.pick(*topics),
                    self.pick(*partitions),
                    self.pick(*KEYS),
                    self.text(),
                    self.created(),
                )
                for seq in self.seqs
            ]
        )

    def offset_cells(self) -> list:
        cell_partitions = {
            ("no separator", "offset", "0"): ("", 0),
            ("spare:notes only", "meta", "owner"): ("", 0),
        }
        for group in GROUPS:
            for topic, partition in self.random.sample(self.places(), 7):
                for qualifier in (
                    str(partition),
                    self.pick(str(partition), f"{partition:+03d}", f"{partition:03d}"),
                ):
                    cell_partitions[
                        f"{topic}:{group}",
                        self.pick(*["offset"] * 9, "Offset"),
                        qualifier,
                    ] = (topic, partition)
        rows = []
        for cell_key, topic_partition in sorted(cell_partitions.items()):
            edge_values = (
                [str(MAX_INT64), "-3"]
                if cell_key[0].endswith(f":{GROUP}")
                else MALFORMED_OFFSETS
            )
            for version in self.ids(2**40 - 3, self.pick(1, 3, 12), far=2**41):
                value = self.pick(
                    *[str(self.near(topic_partition))] * 7,
                    f"{self.near(topic_partition):+08d}",
                    self.pick(*edge_values),
                )
                rows.append((*cell_key, value, version))
        rows += [
            ("hollow:y", "offset", "0", "1", 1),
            ("spare:y", "offset", str(2**31), "1", 1),
        ]
        return self.shuffled(rows)

    def group_commits(self) -> list:
        consumers = [
            (topic_partition, group)
            for topic_partition in self.places()
            for group in self.random.sample(GROUPS, 3)
        ]
        committed_offsets = {}
        rows = []
        for commit_id in self.ids(2**40 - 200, 700, far=2**41):
            topic_partition, group = consumer = self.pick(
                consumers[0], self.pick(*consumers), self.pick(*consumers)
            )
            if consumer not in committed_offsets or self.random.random() < 0.4:
                committed_offsets[consumer] = self.pick(
                    *[self.near(topic_partition)] * 6, 7, 7, None, MAX_INT64
                )
            commit_ms = self.moment() + self.pick(0, 0, 300_000)
            rows.append(
                (
                    commit_id,
                    topic_partition[0],
                    group,
                    topic_partition[1],
                    committed_offsets[consumer],
                    commit_ms,
                )
            )
        return self.repeated(rows)

    def batch_journal(self) -> list:
        rows = []
        for group_index, group in enumerate(GROUPS[:3]):
            for topic_partition in self.places():
                boundaries = sorted(self.near(topic_partition) for _ in range(12))
                for batch_no, (start, end) in enumerate(
                    zip(boundaries, boundaries[1:], strict=False)
                ):
                    start = self.pick(*[start] * 5, self.near(topic_partition))
                    end = self.pick(*[end] * 40, 2**61)
                    trigger_ms = START_MS + 5_000 * batch_no
                    finished_ms = self.pick(
                        None,
                        None,
                        trigger_ms + 5_000,
                        trigger_ms + 5_001,
                        trigger_ms - 7,
                        self.moment(),
                    )
                    rows.append(
                        (
                            10 * group_index + batch_no // 6,
                            trigger_ms,
                            group,
                            *topic_partition,
                            start,
                            end,
                            5,
                            finished_ms,
                        )
                    )
        return self.repeated(rows)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return the rows of every table, keyed by table name."""
    generator = _TableGenerator(seed)
    return {
        "topics": TOPICS,
        "topic_log": generator.topic_log(),
        "wire_log": generator.wire_log(),
        "outbox": generator.outbox(),
        "offset_cells": generator.offset_cells(),
        "group_commits": generator.group_commits(),
        "batch_journal": generator.batch_journal(),
        "documents": [(doc_id, generator.text()) for doc_id in range(60)],
    }
