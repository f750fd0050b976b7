"""Table definitions: columns, constraints, key, sort order and large-value placement."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame

# Default row size limit, and the size of the reference that replaces an offloaded value, in bytes.
ROW_BUDGET = 8060
REF_BYTES = 24

MAX_PREFIX_BITS = 20

# Spark collation that ignores case (by Unicode rules) and trailing spaces. Accents and other spaces are significant.
IGNORE_CASE_AND_PADDING = "UTF8_LCASE_RTRIM"

# Logical width of the fixed-size types. A null still counts as the full width.
TYPE_BYTES = {
    "boolean": 1,
    "tinyint": 1,
    "smallint": 2,
    "int": 4,
    "bigint": 8,
    "float": 4,
    "double": 8,
    "date": 4,
    "timestamp": 8,
    "timestamp_ntz": 8,
}
MONEY_PRECISION = 19

_SIZED_TYPE = re.compile(r"(char|varchar|decimal)\((\d+)(?:,\d+)?\)")
_UNBOUNDED_TYPES = ("string", "binary")


def identifier(name: str) -> str:
    """Validate that ``name`` is safe in SQL and in paths, and return it in lowercase."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a name of letters, digits and underscores")
    if name.lower() in ("null", "true", "false", "not"):
        raise ValueError(f"SQL would not read {name!r} as a name")
    return name.lower()


@dataclass(frozen=True)
class Placement:
    """Policy for offloading values to the side table.

    With ``large_apart``, every non-null value of an unbounded column is offloaded regardless of size.
    Then the largest remaining values are offloaded until the row fits in ``budget``. A budget
    of None means no limit. Each offloaded value is replaced by a reference of ``ref_bytes`` bytes.

    The side table is partitioned by write ID and by the first ``prefix_bits`` of each value's digest. A selective
    read scans only the partitions its rows reference. Choose ``prefix_bits`` so that a partition fills one file.
    """

    budget: int | None = ROW_BUDGET
    large_apart: bool = False
    ref_bytes: int = REF_BYTES
    prefix_bits: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.prefix_bits <= MAX_PREFIX_BITS:
            raise ValueError(
                f"a side table is partitioned by 0 to {MAX_PREFIX_BITS} bits"
            )


INLINE = Placement(budget=None)
OFFLOAD_OVERSIZED = Placement()
OFFLOAD_FORCED = Placement(large_apart=True)
OFFLOAD_LARGE_ONLY = Placement(budget=None, large_apart=True)


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``type`` is a Spark SQL type. ``char(n)`` and ``varchar(n)`` declare a width in UTF-8 bytes
    and are stored as plain strings, never padded or truncated. ``string`` and ``binary`` are unbounded,
    or "large". ``default`` and ``computed`` are SQL expressions; a computed column is not stored
    but derived from the other columns at read time. A ``bookkeeping`` column is metadata stored
    with the row: it does not count toward the row size and is never offloaded.

    A text column with a ``collation`` is stored unchanged, but filters, joins, grouping and key checks
    compare it using that collation. ``width`` is the logical size of a number stored in a wider type than declared.
    """

    name: str
    type: str
    nullable: bool = True
    default: str | None = None
    computed: str | None = None
    bookkeeping: bool = False
    collation: str | None = None
    width: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", identifier(self.name))
        object.__setattr__(self, "type", self.type.lower().replace(" ", ""))
        if self._kind == self.type and self.type not in (
            *TYPE_BYTES,
            *_UNBOUNDED_TYPES,
        ):
            raise ValueError(f"column {self.name} has the unsupported type {self.type}")
        if self.collation:
            object.__setattr__(self, "collation", identifier(self.collation).upper())
            if self._kind not in ("char", "varchar", "string"):
                raise ValueError(
                    f"column {self.name} holds no text, so it can have no collation"
                )

    @property
    def _kind(self) -> str:
        type_match = _SIZED_TYPE.fullmatch(self.type)
        return type_match[1] if type_match else self.type

    @property
    def _size(self) -> int:
        return int(_SIZED_TYPE.fullmatch(self.type)[2])

    @property
    def max_bytes(self) -> int | None:
        """The declared width of a bounded text column."""
        return self._size if self._kind in ("char", "varchar") else None

    @property
    def fixed_bytes(self) -> int | None:
        """The column's fixed width in bytes, or None if it is variable-width."""
        if self.bookkeeping:
            return 0
        if self.width is not None:
            return self.width
        if self._kind == "decimal":
            return 8 if self._size <= MONEY_PRECISION else 16
        return self._size if self._kind == "char" else TYPE_BYTES.get(self.type)

    @property
    def large(self) -> bool:
        return self.type in _UNBOUNDED_TYPES

    @property
    def stored_type(self) -> str:
        if self.collation:
            return f"string collate {self.collation}"
        return self.type if self.max_bytes is None else "string"


@dataclass(frozen=True)
class Identity:
    """An auto-increment column that numbers appended rows: ``start``, ``start + step`` and so on."""

    column: str
    start: int = 1
    step: int = 1

    def __post_init__(self) -> None:
        if self.step == 0:
            raise ValueError("an identity cannot step by 0")


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    ``key`` identifies a row. ``order`` is the sort order of each write, which enables file skipping
    for filters on those columns; leave it empty to write rows unsorted. An ``enforced``
    table rejects a write if any row violates a not-null constraint or a declared width.

    A versioned table can set ``partition_by``: integer SQL expressions over key or sort columns,
    such as ``id DIV 50000``. A change then rewrites and sorts only the affected partitions, and a key check
    scans only the partitions its keys map to. A catalog table can set ``buckets`` instead: it is bucketed and sorted
    by its key, so key checks and joins on the key do not shuffle it.
    """

    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    order: tuple[str, ...] = ()
    placement: Placement = INLINE
    identity: Identity | None = None
    enforced: bool = False
    partition_by: tuple[str, ...] = ()
    buckets: int = 0

    def __post_init__(self) -> None:
        if len(set(self.names)) < len(self.names):
            raise ValueError(f"column names repeat in {self.names}")
        identity_columns = [self.identity.column] if self.identity else []
        if unknown_columns := {*self.key, *self.order, *identity_columns} - set(
            self.stored_names
        ):
            raise ValueError(
                f"{sorted(unknown_columns)} are not stored columns of the table"
            )
        if invalid_columns := self.mentioned_in(*self.partition_by) - {
            *self.key,
            *self.order,
        }:
            raise ValueError(
                f"{sorted(invalid_columns)} must be in the key or the order to partition by them"
            )
        if self.buckets and not self.key:
            raise ValueError("a table needs a key to be bucketed by")

    @classmethod
    def like(cls, df: DataFrame, **options) -> TableSpec:
        """Build a spec from the schema of ``df`` without reading any data."""
        column_types = (
            (name, *type_name.partition(" collate ")) for name, type_name in df.dtypes
        )
        return cls(
            tuple(
                Field(name, dtype, collation=collation or None)
                for name, dtype, _, collation in column_types
            ),
            **options,
        )

    @classmethod
    def from_dict(cls, data: dict) -> TableSpec:
        return cls(
            tuple(Field(**field) for field in data["fields"]),
            tuple(data["key"]),
            tuple(data["order"]),
            Placement(**data["placement"]),
            data["identity"] and Identity(**data["identity"]),
            data["enforced"],
            tuple(data["partition_by"]),
            data["buckets"],
        )

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name.lower()]

    def but(self, **overrides) -> TableSpec:
        """Return a copy with the given options overridden, such as the key, sort order or placement."""
        return replace(self, **overrides)

    def with_fields(self, *fields: Field) -> TableSpec:
        """Return a copy with same-named columns replaced and new columns appended."""
        return replace(
            self,
            fields=tuple(
                {field.name: field for field in (*self.fields, *fields)}.values()
            ),
        )

    def select(self, *names: str) -> TableSpec:
        """Return a copy with only the named columns, which must include the key and sort columns."""
        return replace(self, fields=tuple(self[name] for name in names))

    def inputs_of(self, names: Iterable[str]) -> set[str]:
        """Return the stored columns referenced by the computed columns in ``names``."""
        return self.mentioned_in(*(self[name].computed or "" for name in names))

    def mentioned_in(self, *expressions: str) -> set[str]:
        """Return the stored columns referenced by the SQL ``expressions``."""
        return set(re.findall(r"\w+", " ".join(expressions).lower())) & set(
            self.stored_names
        )

    @cached_property
    def names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @cached_property
    def stored(self) -> tuple[Field, ...]:
        return tuple(field for field in self.fields if not field.computed)

    @cached_property
    def stored_names(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.stored)

    @cached_property
    def variable(self) -> tuple[Field, ...]:
        """The variable-width stored columns."""
        return tuple(field for field in self.stored if field.fixed_bytes is None)

    @cached_property
    def movable(self) -> tuple[Field, ...]:
        """The columns eligible for offloading under this table's placement policy."""
        return tuple(
            field
            for field in self.variable
            if field.name not in (*self.key, *self.order)
            and (
                self.placement.budget is not None
                or (self.placement.large_apart and field.large)
            )
        )

    @property
    def fixed_bytes(self) -> int:
        return sum(field.fixed_bytes or 0 for field in self.stored)

    @property
    def max_key_bytes(self) -> float:
        """An upper bound on a key's in-memory size as a Spark row; infinite if a key column is unbounded."""
        widths = (
            self[name].max_bytes or (math.inf if self[name].large else 8)
            for name in self.key
        )
        return 8 + sum(8 + width for width in widths)

    @property
    def ddl(self) -> str:
        """The stored columns as a Spark DDL schema string."""
        return ", ".join(f"{field.name} {field.stored_type}" for field in self.stored)
