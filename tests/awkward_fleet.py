"""Generate small random fleet tables that cover the edge cases their schemas allow.

All data is synthetic, and the malformed keys and values are intentional.
"""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from keyweave.plans.fleet import DEPOTS, METERS, SCHEMAS, UNITS

PARENT_KEYS = ["hub"] * 6 + [
    "a",
    "b",
    "A",
    "a ",
    "",
    "é",
    "é",
    "x,1), (y",
    "two\nlines",
]
CHILD_IDS = ["u1"] * 5 + ["u2", "u3", "u4", "", "a", "b", "A", "%s", "🚚"]
KEY_SHAPES = ["{}:{}"] * 12 + ["{}:{}:", "{}:{}:c", "{}::{}", "{}:", "{}::", "{}"]
VALUES = [0, 1, 1, 2, -3, 7, 2**31 - 1, 2**31 - 1, -(2**31), None]
CONSUMER_GROUPS = [
    "join-service",
    "join-service",
    "sum-service",
    "sum-service",
    "other",
    "Other",
]
TOPICS = [UNITS, DEPOTS, METERS, "fleet.units.retry"]
FIRST_OFFSETS = {0: 0, 1: 2**32 - 20, 2: -15}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def write_fleet_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write each fleet table as two Parquet files. Tables not provided are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in (0, 1):
            path = folder / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::2], schema), path)
    return str(folder)


def write_edge_case_fleet(folder: Path, seed: int) -> str:
    gen = _FleetDataGenerator(seed)
    primary = gen.records()
    return write_fleet_tables(
        folder,
        topic_records=gen.with_repeats(primary),
        mirror_records=gen.with_repeats(gen.mirror(primary)),
        left_updates=gen.updates(200, gen.child_key),
        right_updates=gen.updates(60, gen.parent_key),
        counter_updates=gen.updates(120, gen.parent_key),
        lookup_requests=[
            (seq, gen.child_key(), gen.stamp(0.5)) for seq in gen.seqs(120)
        ],
        group_commits=[gen.commit(seq) for seq in gen.seqs(150)],
        mirror_checkpoints=[gen.checkpoint(seq) for seq in gen.seqs(90)],
        consumer_groups=[
            ("join-service", [UNITS, DEPOTS, UNITS, None], None),
            ("sum-service", [METERS, "no.records"], "earliest"),
            ("other", TOPICS, "EARLIEST"),
            ("newcomer", [UNITS], "earliest"),
            ("idle", [], "latest"),
            ("blank", None, None),
        ],
    )


class _FleetDataGenerator(random.Random):
    def seqs(self, count):
        """Return sequence numbers, some negative, unique per table but often tied across tables."""
        return sorted(self.sample(range(-40, 260), count))

    def stamp(self, progress):
        """Return a coarse timestamp, to produce ties and exact midnights. Some are off by days."""
        half_days = int(56 * progress) + self.choice([0] * 12 + [-9, -3, 2])
        return datetime(2025, 3, 3, tzinfo=UTC) + timedelta(hours=12 * half_days)

    def child_key(self):
        parent = self.choice([*PARENT_KEYS, "absent"])
        key = self.choice(KEY_SHAPES).format(self.choice(CHILD_IDS), parent)
        return None if self.random() < 0.04 else key

    def parent_key(self):
        return self.choice([*PARENT_KEYS, "childless", "u1:hub", None])

    def updates(self, count, key_factory):
        return [
            (seq, key_factory(), self.choice(VALUES), self.stamp(index / count))
            for index, seq in enumerate(self.seqs(count))
        ]

    def records(self):
        return [
            (
                topic,
                partition,
                first_offset + delta,
                self.stamp(delta / 50),
                *self.payload(topic),
            )
            for topic in TOPICS
            for partition, first_offset in FIRST_OFFSETS.items()
            for delta in sorted(self.sample(range(50), 40 if topic == UNITS else 22))
        ]

    def payload(self, topic):
        key = self.child_key() if topic == UNITS else self.parent_key()
        invalid_utf8 = self.choice(
            [b""] * 14 + [b"\xff", b"\xfe", b"\xe2\x82", b"\xed\xa0\x80"]
        )
        number = self.choice(VALUES)
        value = None if number is None else number.to_bytes(4, signed=True)
        return (
            None if key is None else key.encode() + invalid_utf8,
            self.choice([value] * 20 + [b"", b"12345"]),
        )

    def mirror(self, primary):
        mirrored, last_offsets = [], {}
        for topic, partition, offset, *content in primary:
            not_yet_mirrored = offset - FIRST_OFFSETS[partition] > 44
            for _ in range(0 if not_yet_mirrored else self.choice([0, 1, 1, 1, 2])):
                mirror_topic = self.choice(["north."] * 9 + ["west."]) + topic
                last_offsets[mirror_topic, partition] = (
                    last_offsets.get((mirror_topic, partition), -1) + 1
                )
                mirrored.append(
                    (
                        mirror_topic,
                        partition,
                        last_offsets[mirror_topic, partition],
                        *content,
                    )
                )
        mirror_only_record = (
            f"north.{UNITS}",
            7,
            30,
            self.stamp(1),
            b"only-here:hub",
            bytes(4),
        )
        return [*mirrored, mirror_only_record]

    def with_repeats(self, rows):
        rows = rows + self.choices(rows, k=20) + [rows[3]] * 40
        self.shuffle(rows)
        return rows

    def position(self):
        """Return a topic, a possibly empty partition, and an offset that may be past its end."""
        partition = self.choice([0, 0, 1, 1, 2, 9])
        offset = FIRST_OFFSETS.get(partition, 0) + self.randrange(55)
        return self.choice(TOPICS), partition, offset

    def commit(self, seq):
        topic, partition, offset = self.position()
        offset = None if self.random() < 0.2 else offset
        return (
            seq,
            self.choice(CONSUMER_GROUPS),
            topic,
            partition,
            offset,
            self.stamp(self.random()),
        )

    def checkpoint(self, seq):
        cluster = self.choice(["north", "north", "north", "west"])
        topic, partition, offset = self.position()
        checkpoint_key = (
            cluster,
            self.choice(CONSUMER_GROUPS),
            f"{cluster}.{topic}",
            partition,
        )
        return (
            seq,
            *checkpoint_key,
            offset,
            self.randrange(15),
            self.stamp(self.random()),
        )
