"""Declarative mapping from a document type to tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from bordereau.functions.coercion import LEADING_DATE
from bordereau.functions.money import MONEY

DOCUMENT_KEY = "Policy_ref"

_TYPES = {
    "text": "string",
    "texts": "array<string>",
    "integer": "int",
    "long": "bigint",
    "number": "double",
    "money": MONEY,
    "flag": "boolean",
    "day": LEADING_DATE,
    "moment": "timestamp_ntz",
}


def declare_fields(**paths_by_type: str) -> dict[str, str]:
    """Declare columns by dotted path, as in ``declare_fields(text="Code Address.City", money="Amount")``."""
    return {
        path: _TYPES[type_name]
        for type_name, paths in paths_by_type.items()
        for path in paths.split()
    }


@dataclass(frozen=True)
class TableSpec:
    """Specification of a table extracted from one path in a document.

    Attributes:
        path: Dotted path relative to the parent row or the document. A trailing ``[]`` produces one row per
            array element; otherwise a non-empty object produces a single row.
        columns: Declared fields and their types. Undeclared fields are kept in the ``other_members`` map.
        ordinal: Column for the 1-based position, which is 1 for an object. It is part of the key unless
            ``keyed_by_position`` is false.
        key_member: Field that is part of the key.
        keyless_fault: Quarantine reason for rows that are missing ``key_member``; if unset, they are kept.
        plain_column: Column for non-object values; if unset, such array elements are quarantined.
        placeholder: Ordinal of the key-only placeholder row emitted when ``path`` is missing.
            An empty array counts as missing unless ``placeholder_if_empty`` is false.
        days: Derived date columns, each mapped to the declared field whose date prefix it holds, ignoring time zones.
        defaults: Values that replace nulls, by column.
        children: Child tables nested in each row. They inherit its key, under the name ``key_in_children``.
    """

    name: str
    path: str
    columns: Mapping[str, str] = field(default_factory=dict)
    ordinal: str | None = None
    keyed_by_position: bool = True
    key_member: str | None = None
    keyless_fault: str | None = None
    plain_column: str | None = None
    placeholder: int | None = None
    placeholder_if_empty: bool = True
    days: Mapping[str, str] = field(default_factory=dict)
    defaults: Mapping[str, str | int] = field(default_factory=dict)
    children: tuple[TableSpec, ...] = ()
    key_in_children: str | None = None

    @property
    def repeats(self) -> bool:
        return self.path.endswith("[]")


class TableNode(NamedTuple):
    """A table and its parent table, if any."""

    table: TableSpec
    parent: TableSpec | None = None

    @property
    def full_path(self) -> str:
        return (
            f"{self.parent.path}.{self.table.path}" if self.parent else self.table.path
        )

    @property
    def inherited_key(self) -> str | None:
        return self.parent.key_in_children if self.parent else None

    @property
    def keys(self) -> list[str]:
        ordinal_key = self.table.ordinal if self.table.keyed_by_position else None
        return [
            key
            for key in (
                DOCUMENT_KEY,
                self.inherited_key,
                ordinal_key,
                self.table.key_member,
            )
            if key
        ]


@dataclass(frozen=True)
class Layout:
    """A document's root table, whose path is empty, and the tables extracted from its sections.

    With ``clean_values``, the strings ``NaN`` and ``nan`` and empty lists are stored as nulls. ``only`` restricts the
    load to the named tables, plus the root and quarantine tables.
    """

    root: TableSpec
    sections: tuple[TableSpec, ...]
    clean_values: bool = False
    only: tuple[str, ...] | None = None

    @cached_property
    def tables(self) -> list[TableNode]:
        """The tables to load, starting with the root."""
        root, *descendants = self._declared
        return [
            root,
            *(
                node
                for node in descendants
                if self.only is None or node.table.name in self.only
            ),
        ]

    @cached_property
    def _declared(self) -> list[TableNode]:
        children = (
            TableNode(child, table)
            for table in self.sections
            for child in table.children
        )
        return [*map(TableNode, (self.root, *self.sections)), *children]

    @property
    def stored_tables(self) -> list[TableNode]:
        return [*self.tables, TableNode(QUARANTINE)]

    def split_off(self, node: TableNode) -> dict[str, TableSpec]:
        """Return a node's nearest descendant tables by relative path, excluding fields also used by its own columns."""
        prefix = f"{node.full_path}." if node.full_path else ""
        descendants = [
            other for other in self._declared[1:] if other.full_path.startswith(prefix)
        ]
        tables_by_path = {
            other.full_path.removeprefix(prefix): other.table for other in descendants
        }
        column_fields = {path.split(".")[0] for path in node.table.columns}
        return {
            path.removesuffix("[]"): table
            for path, table in tables_by_path.items()
            if path.split(".")[0] not in column_fields
            and not any(path.startswith(f"{ancestor}.") for ancestor in tables_by_path)
        }


# Records rejected by a load. `place` identifies the delivery and the location within it, so reloads add no duplicates.
QUARANTINE = TableSpec(
    "quarantine",
    "",
    declare_fields(text="path reason offending_text", integer="position"),
    key_member="place",
)
