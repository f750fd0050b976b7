"""Small input tables for the tests. All names, text and images are synthetic.

The data satisfies each table's nullability and key constraints while covering edge cases:
boundary values, ties, duplicates, hot keys, long chains and timestamps in a DST transition.
"""

import hashlib
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stowage.model import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(19,4)": pa.decimal128(19, 4),
}

# Timestamps around the jobs' input cutoffs and New York's spring DST gap.
ANCHOR_TIMESTAMPS = [
    datetime(2025, 3, 3, 8, 59, 59, 999_000),
    datetime(2025, 3, 4, 11, 59, 59, 999_000),
    datetime(2025, 3, 4, 23, 59, 59, 999_000),
    datetime(2025, 3, 9, 1, 59, 59, 999_000),
    datetime(2025, 3, 9, 2, 59, 59, 999_000),
]

Tables = dict[str, list[tuple]]


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write ``rows`` as one Parquet file with the schema of the input table ``name``."""
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(output_dir: Path, tables: Tables) -> str:
    """Write every input table to ``output_dir``; any missing from ``tables`` is written empty."""
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def make_edge_case_tables(seed: int = 0) -> Tables:
    generator = _EdgeCaseGenerator(seed)
    return {name: getattr(generator, name)() for name in SCHEMAS}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def mostly(self, common_value, *edge_cases):
        return common_value if self.random.random() < 0.85 else self.pick(*edge_cases)

    def hot(self, hot_key: int, upper_bound: int) -> int:
        return (
            hot_key
            if self.random.random() < 1 / 3
            else self.random.randrange(-2, upper_bound)
        )

    def time(self) -> datetime:
        return self.pick(*ANCHOR_TIMESTAMPS) + timedelta(
            microseconds=self.pick(0, 900, 1000, 1000, 1100, 2500, 7_000_001)
        )

    def text(self, *lengths: int | None) -> str | None:
        """Generate text with one of the given UTF-8 byte lengths, often with multi-byte characters and trailing spaces."""
        length = self.pick(*lengths)
        char = self.pick("a", "B", "ä", "€", "😀", " ")
        if length is None:
            return None
        char_bytes = len(char.encode())
        return char * (length // char_bytes) + " " * (length % char_bytes)

    def logo(self) -> bytes | None:
        length = self.pick(
            2, 24, 25, 4000, 7999, 8000, 8001, 8015, 8016, 16_000, 20_001
        )
        return self.pick(
            None,
            None,
            b"",
            b"\0",
            b"\1",
            b"stock" * 2000,
            *[self.random.randbytes(length)] * 5,
        )

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        rows = rows + self.random.sample(rows, len(rows) // 10) + [rows[0]] * 15
        self.random.shuffle(rows)
        return rows

    def customer(self, key: int | None) -> tuple:
        return (
            key,
            self.pick("HARDWARE  ", "hardware", " HARDWARE ", "TEXTILES  ", "", None),
            self.hot(7, 5),
            self.mostly(
                self.text(None, 0, 15, 16, 256), self.text(257, 4000, 8000, 9000)
            ),
            self.mostly(self.text(None, 0, 0, 40), self.text(41, 4000, 8000)),
            self.mostly(self.text(None, 15), self.text(16)),
            self.pick(
                None, Decimal("0"), Decimal("-0.0001"), Decimal("922337203685477.5807")
            ),
            self.mostly(self.text(None, 0, 24, 118, 4000, 7999, 8000), self.text(8001)),
        )

    def source_customers(self) -> list[tuple]:
        self.master = [
            self.customer(key)
            for key in (*range(-2, 60), 65, 70, 999, 1000, 1001, 2**40)
        ]
        return self.master

    def stored_customers(self) -> list[tuple]:
        matched_rows = [
            self.pick(row, self.customer(row[0])) for row in self.master if row[0] % 7
        ]
        return [
            (*row, self.logo())
            for row in (*matched_rows, *map(self.customer, range(100, 160)))
        ]

    def customer_intake(self) -> list[tuple]:
        rows = []
        for intake_id in self.random.sample(range(-5, 1000), 200):
            key, segment, nation, *rest = self.customer(
                self.mostly(self.hot(7, 90), None, 1)
            )
            customer = (
                key,
                self.mostly(segment, "ELEVEN WIDE", segment),
                self.mostly(nation, None, 99),
                *rest,
            )
            intake_metadata = (intake_id, self.hot(3, 60), self.time())
            rows.append(
                (
                    *intake_metadata,
                    *customer,
                    self.logo(),
                    self.pick(True, False, False),
                )
            )
        return self.with_copies(rows)

    def blob_data(self) -> list[tuple]:
        return [
            (1, self.random.randbytes(4582), self.text(5714)),
            (2, self.random.randbytes(475_993), None),
            (3, None, self.text(8000)),
            (4, b"", ""),
            (5, b"\0", "a" * 24),
            (6, b"stock" * 2000, "B" * 24),
            (7, b"stock" * 2000, "a" * 9000),
        ]

    def payload_updates(self) -> list[tuple]:
        return self.with_copies(
            [
                (
                    update_id,
                    self.pick("UpdateRecord", "UpdateRecord", "updaterecord", None),
                    self.time(),
                    self.mostly(self.hot(1, 130), None, 5000),
                    self.mostly(
                        self.pick("c_comment", "C_COMMENT", "c_CompanyLogo"),
                        "c_comment ",
                        "c_name",
                        None,
                    ),
                    self.mostly(self.random.randint(1, 7), 99, None),
                )
                for update_id in self.random.sample(range(-5, 2000), 400)
            ]
        )

    def logo_chunks(self) -> list[tuple]:
        rows = []
        chunk_ids = iter(self.random.sample(range(-5, 5000), 2000))
        for upload_id in range(70):
            customer_key = self.mostly(self.hot(1, 60), None, 5000)
            n_chunks = self.pick(-1, 0, 1, 1, 1, 2, 3, 12)
            chunk_indices = [
                *range(max(n_chunks, 1)),
                *self.random.choices(
                    range(-1, abs(n_chunks) + 2), k=self.pick(0, 0, 3)
                ),
            ]
            for chunk_index in chunk_indices[self.mostly(0, 1) :] or [0]:
                chunk = self.mostly(
                    self.random.randbytes(self.pick(0, 1, 8000)), None, b"", b"\xff"
                )
                header = (
                    self.mostly(customer_key, customer_key, 2),
                    chunk_index,
                    self.mostly(n_chunks, n_chunks, n_chunks + 1, 1),
                )
                rows.append((next(chunk_ids), upload_id, *header, self.time(), chunk))
        return self.with_copies(rows)

    def wide_notes(self) -> list[tuple]:
        return [
            (n * 3 - 9, self.text(0, 55, 56, 57, 256), self.text(0, 7999, 8000))
            for n in (*range(40), 2**32)
        ]

    def load_runs(self) -> list[tuple]:
        names = (
            "small",
            "small",
            "Small  ",
            " small",
            "PRÜFLAUF",
            "prüflauf",
            "",
            "  ",
        )
        runs = [
            (
                n * 2 - 3,
                self.mostly(self.pick(*names), f"once {n}"),
                self.pick(0, 10, 10**6),
                self.time(),
                end_time,
            )
            for n, end_time in enumerate(
                self.mostly(self.time(), None) for _ in range(120)
            )
        ]
        pre_epoch_time = datetime(1969, 12, 31, 23, 59, 59, 999_100)
        return runs + [
            (1001, "one size", 5, pre_epoch_time, datetime(1970, 1, 1)),
            (1002, "one size", 5, ANCHOR_TIMESTAMPS[0], ANCHOR_TIMESTAMPS[0]),
            (1003, "never ends", 5, ANCHOR_TIMESTAMPS[0], None),
        ]

    def log_records(self) -> list[tuple]:
        nested_transactions = [
            ("LOP_BEGIN_XACT", "LCX_NULL", n, n - 1, f"level {n}")
            for n in range(1000, 1070)
        ]
        rare_operations = (
            "LOP_INSYSXACT",
            "lop_begin_xact",
            "LOP_COMMIT_XACT",
            "LOP_ABORT_XACT",
        )
        random_records = [
            (
                self.pick(
                    "LOP_BEGIN_XACT",
                    "LOP_MODIFY_ROW",
                    "LOP_MODIFY_ROW",
                    *rare_operations,
                ),
                self.pick(
                    "LCX_NULL", "lcx_null", "LCX_CLUSTERED", "LCX_TEXT_MIX", None
                ),
                self.mostly(self.hot(1, 80), None),
                self.mostly(self.hot(1, 80), None, 1035),
                self.mostly(None, "UpdateRecord", "UPDATERECORD", "Other"),
            )
            for _ in range(600)
        ]
        lsns = [
            f"0000002a:{n // 6:08x}:{n % 6:04x}" + self.mostly("", "  ")
            for n in range(665)
        ]
        alloc_units = (
            "demo.customers.by_key",
            "DEMO.Customers",
            "demoXcustomers",
            "old.demo.customers",
            "ä",
            "",
            None,
        )
        return [
            (
                lsn,
                *record,
                self.pick(0, 60, 2**31 - 1),
                self.pick(*alloc_units),
                self.pick(1, 2, None),
                self.pick(-1, 3),
            )
            for lsn, record in zip(
                [*lsns, "", "abc", "abcde", "abcdef", "ä:0001"],
                nested_transactions + random_records,
                strict=True,
            )
        ]

    def trace_events(self) -> list[tuple]:
        event_types = (
            "sql_batch_starting",
            "sql_batch_completed",
            "lock_acquired",
            "lock_acquired",
            "lock_released",
        )
        events = []
        for event_id in self.random.sample(range(-5, 10_000), 2500):
            name = self.mostly(
                self.pick(*event_types, "physical_page_write", "page_split"),
                "LOCK_ACQUIRED",
                *event_types,
            )
            database = (
                self.pick("demo_db", "DEMO_DB")
                if name in event_types
                else self.pick("ERP_Demo", "erp_demo")
            )
            reads = self.random.randrange(500)
            lob_reads = self.random.randrange(40)
            events.append(
                (
                    *(
                        event_id,
                        self.time(),
                        name,
                        self.mostly(database, f"{database} ", "ERP_Demo", "Büro", None),
                    ),
                    *(
                        self.mostly(self.hot(57, 6), None, 57),
                        self.mostly(False, True, None),
                    ),
                    *(
                        self.mostly(self.pick(1, 1, 2), None, 3),
                        self.mostly(self.hot(1, 40), None, 1),
                    ),
                    *(
                        self.mostly(self.random.randrange(60), None),
                        self.mostly("PAGE", "page", "KEY", None),
                    ),
                    *(
                        self.pick("S", "X", None),
                        self.mostly(reads, None),
                        self.mostly(lob_reads, None),
                    ),
                    self.mostly(
                        100 + 3 * reads + 40 * lob_reads + self.random.randrange(50),
                        None,
                    ),
                )
            )
        page_split_chain = [
            (
                20_000 + n,
                ANCHOR_TIMESTAMPS[0],
                "page_split",
                "ERP_Demo",
                1,
                False,
                9,
                n,
                n + 1,
                None,
                None,
                None,
                None,
                None,
            )
            for n in range(140)
        ]
        return self.with_copies(events + page_split_chain)

    def split_customers(self) -> list[tuple]:
        self.side = {value_id: self.logo() for value_id in range(-2, 80, 2)}

        def make_reference() -> tuple:
            target_id = self.hot(2, 40) * 2
            payload = self.side.get(target_id) or b""
            length = self.pick(
                len(payload), len(payload), len(payload), None, len(payload) + 1
            )
            digest = self.mostly(
                hashlib.sha256(payload).hexdigest(), None, None, "junk"
            )
            return (
                self.pick(
                    target_id, target_id, target_id, target_id + 1, target_id + 2, None
                ),
                length,
                digest,
            )

        return [
            (*self.customer(key), *make_reference(), *make_reference())
            for key in range(-1, 70)
        ]

    def side_values(self) -> list[tuple]:
        return list(self.side.items())

    def nation(self) -> list[tuple]:
        return [(0, "NORTH"), (1, None), (7, "SOUTH"), (50, "UNUSED")]

    def documents(self) -> list[tuple]:
        texts = [None, "", " ", "a\0b\r\n", "a" * 7999 + "😀", "€" * 8000]
        texts += ["x" * length for length in (7999, 8000, 8001, 16_000)]
        return list(enumerate(texts))
