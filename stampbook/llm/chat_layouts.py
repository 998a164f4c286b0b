"""Normalize records with different layouts into canonical turns using built-in Spark functions.

A record's nested field paths are hashed into a schema fingerprint, which selects a declarative
mapping. Fields that no mapping references are excluded, so extra metadata does not affect it.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stampbook.llm.expressions import let

TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class FixedRoleTurn:
    """Map the text at `path` to a turn with a fixed `role`; any at `extra` follows a blank line."""

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each source field path to whether it is required."""
        return {self.path: not self.optional} | (
            {self.extra: False} if self.extra else {}
        )

    def turns(self, record: Column) -> Column:
        parts = [
            F.nullif(_extract_text(record, path), F.lit("")) for path in self.paths()
        ]
        turns = F.array(_make_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Map each element of the array at `path` to a turn, or the record itself if `path` is None.

    `role` and `text` are paths within an element. `roles` maps source role names to canonical ones.
    """

    path: str | None
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        prefix = f"{self.path}[]." if self.path else ""
        return {prefix + self.role: True, prefix + self.text: True}

    def turns(self, record: Column) -> Column:
        def to_turn(message: Column) -> Column:
            role = _extract_text(message, self.role)
            role_cases = [
                F.when(role == source, target) for source, target in self.roles.items()
            ]
            return _make_turn(
                F.coalesce(*role_cases, role), _extract_text(message, self.text)
            )

        if self.path is None:
            return F.array(to_turn(record))
        return F.transform(
            F.try_variant_get(record, f"$.{self.path}", "array<variant>"), to_turn
        )


Layouts = Mapping[str, Sequence[FixedRoleTurn | MessageTurns]]

SYSTEM = FixedRoleTurn("system", "system", optional=True)
LAYOUTS: Layouts = {
    "turn": [MessageTurns(None, "role", "text")],
    "messages": [SYSTEM, MessageTurns("messages", "role", "content")],
    "speakers": [
        SYSTEM,
        MessageTurns(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "thread": [MessageTurns("thread.posts", "author.role", "body")],
    "instruction": [
        SYSTEM,
        FixedRoleTurn("user", "instruction", "input"),
        FixedRoleTurn("assistant", "output"),
    ],
    "completion": [
        SYSTEM,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ],
    "response": [
        SYSTEM,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ],
    "question": [
        SYSTEM,
        FixedRoleTurn("user", "question", "context"),
        FixedRoleTurn("assistant", "answer"),
    ],
}


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add `fingerprint`, `layout` and `turns` columns derived from each row's `record`.

    A record is a struct, a variant or JSON text; Spark cannot parse JSON containing a string over
    20 million characters. Null roles and texts become empty strings. Null, unparseable or unmatched
    records are kept for inspection, with a null layout and no turns. Duplicate rows are preserved,
    empty input yields empty output, and existing columns with the output names are overwritten.
    """
    known_paths = sorted(
        {path for steps in layouts.values() for step in steps for path in step.paths()}
    )
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in known_paths)
    layout_lookup = F.create_map(
        *[
            F.lit(item)
            for pair in index_layouts_by_fingerprint(layouts).items()
            for item in pair
        ]
    )
    ((_, dtype),) = records.select("record").dtypes
    parsed = {"string": F.try_parse_json, "variant": F.col}.get(
        dtype, F.to_variant_object
    )("record")

    def compute_fingerprint(record: Column) -> Column:
        paths = F.array_intersect(
            F.lit(known_paths), _field_paths(record, None, max_depth)
        )
        return F.sha2(F.array_join(paths, ","), 256)

    def extract_turns(record: Column) -> Column:
        layout_cases = [
            F.when(
                F.col("layout") == name,
                F.concat(*[step.turns(record) for step in steps]),
            )
            for name, steps in layouts.items()
        ]
        return F.coalesce(*layout_cases, F.array().cast(TURNS_TYPE))

    return (
        records.withColumn("fingerprint", let(parsed, compute_fingerprint))
        .withColumn("layout", F.try_element_at(layout_lookup, F.col("fingerprint")))
        .withColumn("turns", let(parsed, extract_turns))
    )


def index_layouts_by_fingerprint(layouts: Layouts) -> dict[str, str]:
    """Map fingerprints to layout names, with one entry per subset of a layout's optional fields."""
    layout_lookup: dict[str, str] = {}
    for name, steps in layouts.items():
        for paths in _enumerate_path_sets(
            {
                path: required
                for step in steps
                for path, required in step.paths().items()
            }
        ):
            fingerprint = sha256(",".join(sorted(paths)).encode()).hexdigest()
            if layout_lookup.setdefault(fingerprint, name) != name:
                raise ValueError(
                    f"Layouts {layout_lookup[fingerprint]} and {name} both fit {paths}."
                )
    return layout_lookup


def _enumerate_path_sets(required_by_path: Mapping[str, bool]) -> Iterator[list[str]]:
    required = [path for path in required_by_path if required_by_path[path]]
    optional = [path for path in required_by_path if not required_by_path[path]]
    for count in range(len(optional) + 1):
        yield from ([*required, *subset] for subset in combinations(optional, count))


def _field_paths(value: Column, path: Column | None, depth: int) -> Column:
    """Return a variant's field paths, e.g. `messages[].role`, recursing up to `depth` levels."""
    current_path = F.array().cast("array<string>") if path is None else F.array(path)
    if depth == 0:
        return current_path

    def visit_field(entry: Column) -> Column:
        return _field_paths(
            entry["value"], F.concat_ws(".", current_path, entry["key"]), depth - 1
        )

    def visit_element(element: Column) -> Column:
        return _field_paths(
            element, F.concat_ws("", current_path, F.lit("[]")), depth - 1
        )

    fields = F.map_entries(F.try_variant_get(value, "$", "map<string, variant>"))
    elements = F.try_variant_get(value, "$", "array<variant>")
    child_paths = F.coalesce(
        F.transform(fields, visit_field), F.transform(elements, visit_element)
    )
    return F.coalesce(F.array_distinct(F.flatten(child_paths)), current_path)


def _extract_text(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))
