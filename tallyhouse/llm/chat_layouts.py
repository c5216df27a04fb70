"""Normalize chat records of different layouts to a common turn schema, entirely in the JVM.

A layout is declared by its field paths, such as ``messages[].role``. A record's nested field paths
are hashed into a fingerprint, which selects the layout used to parse it.
"""

import hashlib
from collections.abc import Mapping, Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    md5,
    sort_array,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from tallyhouse.llm.expressions import or_empty

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


class FixedRoleTurn(NamedTuple):
    """A turn with a fixed role, built by concatenating the non-null ``fields``."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> tuple[str, ...]:
        return self.fields

    def turns(self, record: Column) -> Column:
        parts = array_compact(array(*(_text_at(record, path) for path in self.fields)))
        text = array_join(array_remove(parts, ""), "\n\n")
        return array_compact(
            array(when(F.size(parts) > 0, _turn_struct(lit(self.role), text)))
        )


class Messages(NamedTuple):
    """Turns with a role field, read from the array at ``within`` or from the record itself."""

    role: str
    text: str
    within: str | None = None
    role_names: Mapping[str, str] = {}

    def paths(self) -> tuple[str, ...]:
        prefix = f"{self.within}[]." if self.within else ""
        return prefix + self.role, prefix + self.text

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _text_at(message, self.role)
            mapped_roles = (
                when(role == old, new) for old, new in self.role_names.items()
            )
            return _turn_struct(
                coalesce(*mapped_roles, role), _text_at(message, self.text)
            )

        if not self.within:
            return array(parse_message(record))
        messages = try_variant_get(record, f"$.{self.within}", "array<variant>")
        return coalesce(transform(messages, parse_message), array())


Layout = Sequence[FixedRoleTurn | Messages]

SYSTEM = FixedRoleTurn("system", ("system",))
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
LAYOUTS: Mapping[str, Layout] = {
    "turn": [Messages("role", "text")],
    "messages": [SYSTEM, Messages("role", "content", within="messages")],
    "speakers": [
        SYSTEM,
        Messages("from", "value", within="conversations", role_names=ROLE_ALIASES),
    ],
    "dialogue": [Messages("author.role", "content.text", within="dialogue.turns")],
    "prompt": [
        SYSTEM,
        FixedRoleTurn("user", ("prompt",)),
        FixedRoleTurn("assistant", ("completion", "response")),
    ],
    "instruction": [
        SYSTEM,
        FixedRoleTurn("user", ("instruction", "input", "context")),
        FixedRoleTurn("assistant", ("output", "response")),
    ],
    "question": [
        SYSTEM,
        FixedRoleTurn("user", ("context", "question")),
        FixedRoleTurn("assistant", ("answer",)),
    ],
}


def normalize_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Parse ``conv_id, position, record`` (JSON) rows into ``fingerprint, layout, turns``.

    Fields that no layout declares, such as metadata, are excluded from the fingerprint. All
    declared fields are optional; if several layouts match, the first is used. A null message role
    or text becomes an empty string. A record that is null, is not a JSON object or mixes layouts
    gets a null layout and no turns.
    """
    known_paths = sorted(
        {path for layout in layouts.values() for path in _get_layout_paths(layout)}
    )
    depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    paths = array_intersect(lit(known_paths), _field_paths(col("parsed"), depth))

    layout_names = fingerprints(layouts)
    layout_lookup = map_from_arrays(
        lit(list(layout_names)), lit(list(layout_names.values()))
    )
    turn_exprs = (
        when(
            col("layout") == name,
            concat(*(part.turns(col("parsed")) for part in layout)),
        )
        for name, layout in layouts.items()
    )
    return (
        records.select("conv_id", "position", try_parse_json("record").alias("parsed"))
        .withColumn("fingerprint", md5(array_join(sort_array(paths), "\n")))
        .withColumn("layout", try_element_at(layout_lookup, col("fingerprint")))
        .withColumn("turns", coalesce(*turn_exprs, array()).cast(TURNS_SCHEMA))
        .drop("parsed")
    )


def fingerprints(layouts: Mapping[str, Layout]) -> dict[str, str]:
    """Map the fingerprint of each non-empty subset of a layout's fields to the layout name."""
    layout_names: dict[str, str] = {}
    for name, layout in layouts.items():
        paths = _get_layout_paths(layout)
        for subset in (
            c for size in range(len(paths)) for c in combinations(paths, size + 1)
        ):
            layout_names.setdefault(
                hashlib.md5("\n".join(subset).encode()).hexdigest(), name
            )
    return layout_names


def _get_layout_paths(layout: Layout) -> list[str]:
    return sorted({path for part in layout for path in part.paths()})


def _field_paths(record: Column, depth: int) -> Column:
    """Return the path of every field in a JSON value, up to ``depth`` levels deep."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(
            path.cast("string").alias("path"), value.cast("variant").alias("value")
        )

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = transform(
            map_entries(value.try_cast("map<string, variant>")),
            lambda field: make_node(concat_ws(".", path, field["key"]), field["value"]),
        )
        elements = transform(
            value.try_cast("array<variant>"),
            lambda element: make_node(concat(path, lit("[]")), element),
        )
        return concat(
            array(make_node(path, lit(None))), coalesce(fields, elements, array())
        )

    nodes = array(make_node(lit(None), record))
    for _ in range(depth):
        nodes = flatten(transform(nodes, expand_node))
    return nodes["path"]


def _text_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(or_empty(role).alias("role"), or_empty(text).alias("text"))
