"""Parse JSON documents with a declarative ``JsonReader``.

Keys are case-sensitive and the last duplicate key wins. JSON output is compact, with sorted keys,
minimal escaping, and numbers in their shortest plain notation.

Typical documents are parsed once, in the JVM, as variants. Those that Spark's parser rejects or
would alter (very long strings, keys or numbers, exponents, very deep nesting) fall back to
``json_values``, so every reader has both a JVM and a Python implementation.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from decimal import Decimal
from typing import Any, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    is_variant_null,
    lit,
    map_entries,
    schema_of_variant,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, VariantType

from roomtide.functions import json_values
from roomtide.functions.columns import ColumnOrName, as_column, bind, make_struct
from roomtide.functions.json_values import ABSENT, JsonInteger
from roomtide.functions.python import map_documents
from roomtide.schemas import BIGINT, BOOLEAN, DOUBLE, TEXT, columns

# Matches a number with an exponent or over 38 digits, or an escaped control character.
_BEYOND_VARIANTS = r"\d(?:[eE][+-]?\d++\s*+(?:[,}\]]|\z)|[\d.]{38})|\\u00[01]"
# All paths of a document must fit in a single column value.
_MAX_PATH_CHARACTERS = 2**28
_VARIANT = VariantType()

_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


class JsonReader(NamedTuple):
    """Defines how to extract a result of type ``dtype`` from a JSON value.

    In the JVM, the variant is cast to the intermediate type ``picked`` and then passed to
    ``finish``, if set.
    """

    dtype: DataType
    in_python: Callable[[Any], Any]
    picked: DataType
    finish: Callable[[Column], Column] | None = None

    def finished(self, picked: Column) -> Column:
        """Apply ``finish``, if set, to a value already cast to the intermediate type."""
        return picked if self.finish is None else self.finish(picked)

    def in_jvm(self, variant: Column) -> Column:
        """Extract the result from a variant column."""
        if self.picked == _VARIANT:
            return self.finished(variant)
        cast_value = variant.try_cast(self.picked)
        return cast_value if self.finish is None else bind(cast_value, self.finish)


def _to_text(value: Any) -> str | None:
    if value is None or value is ABSENT:
        return None
    return (
        json_values.replace_lone_surrogates(value)
        if isinstance(value, str)
        else json_values.dump(value)
    )


def _make_typed_text_reader(
    python_types: tuple[type, ...], *variant_types: str
) -> JsonReader:
    return JsonReader(
        TEXT,
        lambda value: _to_text(value) if isinstance(value, python_types) else None,
        _VARIANT,
        lambda value: when(
            schema_of_variant(value).isin(*variant_types), value.cast("string")
        ),
    )


# Reads a scalar as unquoted text and a container as JSON; null if absent or JSON null.
AS_TEXT = JsonReader(TEXT, _to_text, TEXT)
# Serializes any value as JSON, including JSON null; null only if absent.
AS_JSON = JsonReader(
    TEXT,
    lambda value: None if value is ABSENT else json_values.dump(value),
    _VARIANT,
    lambda value: to_json(value),
)
# Checks whether the value is present and is not JSON null.
IS_GIVEN = JsonReader(
    BOOLEAN,
    lambda value: value is not None and value is not ABSENT,
    _VARIANT,
    lambda value: value.isNotNull() & ~is_variant_null(value),
)
# Reads a string; null for any other JSON type.
IF_STRING = _make_typed_text_reader((str,), "STRING")
# Reads a string or an integer literal (no fraction or exponent) as text.
IF_STRING_OR_WHOLE = _make_typed_text_reader((str, JsonInteger), "STRING", "BIGINT")
# Reads a number as a double; null for any other JSON type, including numeric strings.
IF_NUMBER = JsonReader(
    DOUBLE,
    lambda value: float(value) + 0.0 if isinstance(value, Decimal) else None,
    _VARIANT,
    lambda value: when(
        schema_of_variant(value).rlike("^(BIGINT|DEC)"), value.cast("double")
    ),
)


def struct_of(
    readers: Mapping[str, JsonReader] | None = None, **extra_readers: JsonReader
) -> JsonReader:
    """Build a reader that extracts object members into a struct by key; null for non-objects."""
    readers = {**(readers or {}), **extra_readers}

    def in_python(value: Any) -> dict | None:
        if not isinstance(value, dict):
            return None
        return {
            key: reader.in_python(value.get(key, ABSENT))
            for key, reader in readers.items()
        }

    def finish(picked: Column) -> Column:
        fields = {key: reader.finished(picked[key]) for key, reader in readers.items()}
        return when(picked.isNotNull(), make_struct(**fields))

    return JsonReader(
        columns(**{key: reader.dtype for key, reader in readers.items()}),
        in_python,
        columns(**{key: reader.picked for key, reader in readers.items()}),
        finish if any(reader.finish for reader in readers.values()) else None,
    )


def array_of(element: JsonReader) -> JsonReader:
    """Build a reader that applies ``element`` to each item of an array; null for non-arrays."""
    return JsonReader(
        ArrayType(element.dtype),
        lambda value: (
            list(map(element.in_python, value)) if isinstance(value, list) else None
        ),
        ArrayType(element.picked),
        element.finish and (lambda picked: transform(picked, element.finish)),
    )


def entries_of(value_reader: JsonReader) -> JsonReader:
    """Build a reader that converts an object to ``key``/``value`` structs; null for non-objects."""

    def in_python(value: Any) -> list | None:
        if not isinstance(value, dict):
            return None
        return [
            (
                json_values.replace_lone_surrogates(key),
                value_reader.in_python(value[key]),
            )
            for key in sorted(value)
        ]

    def build_entry(picked: Column) -> Column:
        return make_struct(
            key=picked["key"], value=value_reader.finished(picked["value"])
        )

    return JsonReader(
        ArrayType(columns(key=TEXT, value=value_reader.dtype)),
        in_python,
        MapType(TEXT, value_reader.picked),
        lambda picked: transform(map_entries(picked), build_entry),
    )


def combine_readers(**readers: JsonReader) -> JsonReader:
    """Build a reader that applies all ``readers`` to one value and returns a struct of results."""
    return JsonReader(
        columns(**{name: reader.dtype for name, reader in readers.items()}),
        lambda value: {
            name: reader.in_python(value) for name, reader in readers.items()
        },
        _VARIANT,
        lambda value: make_struct(
            **{name: reader.in_jvm(value) for name, reader in readers.items()}
        ),
    )


def read_in_jvm(col: ColumnOrName, reader: JsonReader) -> Column:
    """Return a struct with the reader's result in ``value``; null if variant parsing is unreliable.

    Spark stops parsing after the first value and ignores trailing content. To detect this, the
    text is wrapped in a two-element array with its own hash as a sentinel. The sentinel is parsed
    as the second element only if the document has no trailing content.
    """
    text = as_column(col)
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(","), sentinel, lit("]"))

    def validate_and_extract(parsed: Column) -> Column:
        sentinel_matches = try_variant_get(parsed, "$[1]", "string") == sentinel
        value = bind(
            try_variant_get(parsed, "$[0]", "variant"), lambda root: reader.in_jvm(root)
        )
        return when(sentinel_matches, make_struct(value=value))

    return when(
        ~text.rlike(_BEYOND_VARIANTS),
        bind(try_parse_json(wrapped_json), validate_and_extract),
    )


def read_in_python(col: ColumnOrName, reader: JsonReader) -> Column:
    """Like ``read_in_jvm``, but supports any well-formed document; null if null or malformed."""
    extract = reader.in_python

    def parse_and_extract(text: str) -> dict | None:
        root = json_values.parse(text)
        return None if root is ABSENT else {"value": extract(root)}

    return map_documents(parse_and_extract, columns(value=reader.dtype), col)


def json_type(json_text: ColumnOrName) -> Column:
    """Return the type name of compact JSON: object, array, string, number, boolean or null."""
    first_char = substring(json_text, 1, 1)
    type_expr = when(first_char.isNull(), None)
    for character, name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(first_char == character, name)
    return type_expr.otherwise("number")


def _count_paths(text: str) -> list[tuple[str, str, int]] | None:
    if (root := json_values.parse(text)) is ABSENT:
        return None
    nodes, paths, total_chars = [("$", root)], {}, 0
    for path, value in nodes:
        for key, child in json_values.iter_children(value):
            segment = "[]" if isinstance(key, int) else f".{key}"
            if (path, segment) not in paths:
                paths[path, segment] = path + json_values.replace_lone_surrogates(
                    segment
                )
                total_chars += len(paths[path, segment])
            if total_chars > _MAX_PATH_CHARACTERS:
                return [("$", "too_large", 1)]
            nodes.append((paths[path, segment], child))
    counts = Counter((path, json_values.type_name(value)) for path, value in nodes)
    return [(*key, count) for key, count in counts.items()]


def count_json_paths(col: ColumnOrName) -> Column:
    """Count a document's values by path and JSON type, at any depth; null if it is malformed.

    The root is ``$``, an array element adds ``[]`` and a member adds a dot and its key. A document
    whose combined paths exceed the row size limit is counted as ``too_large`` at the root.
    """
    return_type = ArrayType(columns(path=TEXT, json_type=TEXT, n_values=BIGINT))
    return map_documents(_count_paths, return_type, col)
