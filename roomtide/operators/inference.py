"""Infer a nested schema from JSON documents, and convert documents to it.

Spark's built-in inference falls back to a string for any field whose structure varies, which a
single outlier document is enough to cause. Here the schema is derived from a *profile*, the set
of JSON types observed at each path, using lossless rules:

* if a path ever holds an array, non-array values are wrapped in a single-element array;
* objects with fields become structs, and any other value at that path is stored in ``_value``;
* booleans, integers and decimals get a native type if it represents every value exactly;
* any other mix of types becomes a string, with containers serialized as JSON;
* very wide or deeply nested objects are also serialized as JSON strings;
* the least frequent paths beyond the column limit are stored in the row's ``overflow``, a map
  from path to JSON.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from decimal import Decimal
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    collect_list,
    desc,
    flatten,
    inline,
    lit,
    nullif,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType

from roomtide.functions import json_values
from roomtide.functions.columns import alias_columns, make_struct
from roomtide.functions.json_values import ABSENT, JsonInteger, dump
from roomtide.functions.python import map_documents
from roomtide.schemas import BIGINT, BOOLEAN, DOUBLE, TEXT, columns

# Only this many of the most frequent paths become columns, which also bounds the driver collect.
MAX_COLUMNS = 1000
# Wider objects use their keys as data, and deeper ones do not map to useful columns.
MAX_OBJECT_FIELDS = 200
MAX_DEPTH = 16
FALLBACK_VALUE_KEY = "_value"

# Each column type paired with the JSON types it represents losslessly.
_EXACT_TYPES = (
    (BOOLEAN, {"boolean"}),
    (BIGINT, {"integer", "long_integer"}),
    (DOUBLE, {"integer", "decimal"}),
)

Path = tuple[str, ...]
Profile = set[tuple[Path, str]]


def _infer_json_type(value: Any) -> str:
    if not isinstance(value, Decimal):
        return json_values.type_name(value)
    if isinstance(value, JsonInteger) and -(2**63) <= value < 2**63:
        return "integer" if -(2**53) <= value <= 2**53 else "long_integer"
    is_exact = value.is_finite() and Decimal(repr(float(value))) == value
    return "decimal" if is_exact else "long_decimal"


def _can_expand_to_columns(obj: dict, depth: int) -> bool:
    """Return whether an object's fields can be expanded into columns."""
    return (
        len(obj) <= MAX_OBJECT_FIELDS
        and depth < MAX_DEPTH
        and "".join(obj).isprintable()
    )


def _infer_types_by_path(text: str) -> Profile:
    """Profile a single document, visiting each path once with all of its values."""
    profile, root = set(), json_values.parse(text)
    queue = [] if root is ABSENT else [((), [root])]
    for path, items in queue:
        if list in map(type, items):
            profile.add((path, "repeated"))
            items = [
                item
                for value in items
                for item in (value if type(value) is list else [value])
            ]
        json_types = set()
        values_by_key = defaultdict(list)
        for item in items:
            if type(item) is str:
                json_types.add("string")
            elif type(item) is not dict:
                json_types.add(_infer_json_type(item))
            elif _can_expand_to_columns(item, len(path)):
                json_types.add("object")
                for key, field_value in item.items():
                    values_by_key[key].append(field_value)
            else:
                json_types.add("whole_object")
        for json_type in json_types:
            profile.add((path, json_type))
        for key, values in values_by_key.items():
            queue.append(((*path, key), values))
    return profile


def profile_documents(
    documents: DataFrame,
    col: str,
    known_profile: Profile,
    max_columns: int = MAX_COLUMNS,
) -> Profile:
    """Extend a profile from all well-formed documents, prioritizing known, then frequent paths."""
    known_paths = {path for path, _ in known_profile}

    def find_new_entries(text: str) -> list[tuple[Path, str, bool]]:
        new_entries = _infer_types_by_path(text) - known_profile
        return [
            (path, json_type, path not in known_paths)
            for path, json_type in new_entries
        ]

    entries_schema = ArrayType(columns(path=ArrayType(TEXT), kind=TEXT, is_new=BOOLEAN))
    top_paths_df = (
        documents.select(inline(map_documents(find_new_entries, entries_schema, col)))
        .groupBy("path", "kind", "is_new")
        .count()
        .groupBy("path", "is_new")
        .agg(*alias_columns(kinds=collect_list("kind"), uses=F.sum("count")))
        .orderBy("is_new", desc("uses"), size("path"), "path")
        .limit(max_columns)
    )
    profile = set(known_profile)
    paths = set(known_paths)
    for row in sorted(top_paths_df.collect(), key=lambda row: len(row.path)):
        path = tuple(row.path)
        has_parent = not path or path[:-1] in paths
        if path in paths or (has_parent and len(paths) < max_columns):
            paths.add(path)
            profile.update((path, json_type) for json_type in row.kinds)
    return profile


@dataclass
class Shape:
    """A schema tree node: the JSON types observed at one path, and its child fields' shapes."""

    kinds: set[str] = field(default_factory=set)
    below: dict[str, "Shape"] = field(default_factory=lambda: defaultdict(Shape))
    repeated: bool = False
    depth: int = field(default=0, compare=False)

    @classmethod
    def of(cls, profile: Profile) -> "Shape":
        """Build the root shape from a profile. A document root may hold one item or several."""
        root = cls(repeated=True)
        for path, json_type in profile:
            shape = root
            for key in path:
                shape = shape.below[key]
            shape.depth = len(path)
            if json_type == "repeated":
                shape.repeated = True
            elif json_type != "null":
                shape.kinds.add(json_type)
        root._admit_strays()
        return root

    def _admit_strays(self) -> None:
        if self.below and self.kinds != {"object"}:
            self.below[FALLBACK_VALUE_KEY].kinds |= self.kinds - {"object"}
        for child in self.below.values():
            child._admit_strays()

    @cached_property
    def _columns(self) -> dict[str, str]:
        """Column name by JSON key, with underscores appended on case-insensitive collisions."""
        used_names, names = set(), {}
        for key in sorted(self.below, key=str.swapcase):
            names[key] = key or "_"
            while names[key].lower() in used_names:
                names[key] += "_"
            used_names.add(names[key].lower())
        return names

    @cached_property
    def item_type(self) -> DataType:
        """The Spark data type of a single value at this path."""
        if self.below:
            return columns(
                **{name: self.below[key]._type for key, name in self._columns.items()}
            )
        exact_types = (
            dtype
            for dtype, json_types in _EXACT_TYPES
            if self.kinds and self.kinds <= json_types
        )
        return next(exact_types, TEXT)

    @property
    def _type(self) -> DataType:
        return ArrayType(self.item_type) if self.repeated else self.item_type

    @cached_property
    def _convert_leaf(self) -> Callable[[Any], Any]:
        return {BIGINT: int, DOUBLE: float, BOOLEAN: bool, TEXT: dump}[self.item_type]

    @cached_property
    def _text_columns(self) -> dict[str, str]:
        """The scalar string entries of ``_columns``, for which ASCII strings need no conversion."""
        return {
            key: name
            for key, name in self._columns.items()
            if self.below[key]._type == TEXT
        }

    def convert_item(self, value: Any, path: tuple, overflow: dict[str, str]) -> Any:
        """Convert a parsed value to ``item_type``, adding fields with no column to ``overflow``."""
        if value is None:
            return None
        if not self.below:
            if isinstance(value, str):
                return json_values.replace_lone_surrogates(value)
            return self._convert_leaf(value)
        text_columns = self._text_columns
        if (
            type(value) is str
            and FALLBACK_VALUE_KEY in text_columns
            and value.isascii()
        ):
            return {text_columns[FALLBACK_VALUE_KEY]: value}
        fields = {}
        can_expand = isinstance(value, dict) and _can_expand_to_columns(
            value, self.depth
        )
        for key, field_value in (
            value.items() if can_expand else [(FALLBACK_VALUE_KEY, value)]
        ):
            if (
                type(field_value) is str
                and key in text_columns
                and field_value.isascii()
            ):
                fields[text_columns[key]] = field_value
            elif key in self.below:
                converted = self.below[key]._convert(
                    field_value, (*path, key), overflow
                )
                fields[self._columns[key]] = converted
            else:
                overflow[dump([*path, key])] = dump(field_value)
        return fields

    def _convert(self, value: Any, path: tuple, overflow: dict[str, str]) -> Any:
        if value is None or not self.repeated:
            return self.convert_item(value, path, overflow)
        if type(value) is str and not self.below and value.isascii():
            return [value]
        if not isinstance(value, list):
            return [self.convert_item(value, (*path, 0), overflow)]
        return [
            self.convert_item(item, (*path, pos), overflow)
            for pos, item in enumerate(value)
        ]

    def widen_item(self, item: Column, old_shape: "Shape") -> Column:
        """Widen an item from an earlier, narrower shape to this shape's ``item_type``."""
        if self == old_shape:
            return item
        if not self.below:
            return item.cast(self.item_type)
        fields = {
            target.name: lit(None).cast(target.dataType) for target in self.item_type
        }
        for key, name in old_shape._columns.items():
            fields[self._columns[key]] = self.below[key]._widen(
                item[name], old_shape.below[key]
            )
        if not old_shape.below and FALLBACK_VALUE_KEY in self.below:
            fallback_value = (
                nullif(item, lit("{}")) if "object" in old_shape.kinds else item
            )
            widened = self.below[FALLBACK_VALUE_KEY]._widen(
                fallback_value, Shape(old_shape.kinds)
            )
            fields[self._columns[FALLBACK_VALUE_KEY]] = widened
        return when(item.isNotNull(), make_struct(**fields))

    def _widen(self, value: Column, old_shape: "Shape") -> Column:
        if self == old_shape or not self.repeated:
            return self.widen_item(value, old_shape)
        items = value if old_shape.repeated else when(value.isNotNull(), array(value))
        return transform(items, lambda item: self.widen_item(item, old_shape))

    def leaves(
        self, items: Column, path: str
    ) -> Iterator[tuple[str, DataType, Column]]:
        """Yield the path, data type and non-null values of each leaf in an array of items."""
        if not self.below:
            yield path, self.item_type, array_compact(items)
        for key, name in self._columns.items():
            if self.below[key].repeated:
                flattened = flatten(array_compact(items[name]))
                yield from self.below[key].leaves(flattened, f"{path}.{name}[]")
            else:
                yield from self.below[key].leaves(items[name], f"{path}.{name}")
