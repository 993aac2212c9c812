"""Parse and serialize JSON of any size and depth in Python, using the standard library parser.

Numbers are parsed as ``Decimal`` to avoid precision loss.
"""

import json
import sys
from collections.abc import Iterable
from decimal import Decimal, InvalidOperation
from json.encoder import encode_basestring as quote
from json.scanner import py_make_scanner
from typing import Any

# Sentinel for a missing member, since None represents JSON null.
ABSENT = ...
# Numbers that would expand to more zeros than this stay in scientific notation, without loss.
_MAX_ZEROS = 2**17


class JsonInteger(Decimal):
    """A JSON number literal with no fraction or exponent."""


class _OutOfRangeNumber(Decimal):
    """A number whose exponent is out of range for ``Decimal``, serialized verbatim."""

    spelling: str


def _parse_number(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        number = _OutOfRangeNumber(float(text))
        number.spelling = text
        return number


def _reject_constant(word: str) -> None:
    raise ValueError(f"{word} is not JSON")


def parse(text: str) -> Any:
    """Parse the entire string as JSON; return ``ABSENT`` if it is malformed."""
    decoder = json.JSONDecoder(
        parse_int=JsonInteger, parse_float=_parse_number, parse_constant=_reject_constant
    )
    original_limit = sys.getrecursionlimit()
    try:
        try:
            return decoder.decode(text)
        except RecursionError:
            # Unlike the C scanner, the Python scanner supports nesting as deep as memory allows.
            decoder.scan_once = py_make_scanner(decoder)
            sys.setrecursionlimit(min(original_limit + 2 * len(text), 2**30))
            return decoder.decode(text)
    except ValueError:
        return ABSENT
    finally:
        sys.setrecursionlimit(original_limit)


def type_name(value: Any) -> str:
    """Return a value's JSON type name: object, array, string, number, boolean or null."""
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    return names.get(type(value), "number")


def iter_children(value: Any) -> Iterable[tuple[str | int, Any]]:
    """Iterate over an object's (key, value) pairs or an array's (index, element) pairs."""
    if isinstance(value, dict):
        return value.items()
    return enumerate(value) if isinstance(value, list) else ()


def replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode, with ``?``."""
    return text.encode(errors="replace").decode()


def dump(value: Any) -> str:
    """Serialize to compact JSON with sorted keys and plain-notation numbers, without recursion."""
    if isinstance(value, JsonInteger):
        return str(value or 0)
    chunks, stack = [], [("", value)]
    while stack:
        prefix, value = stack.pop()
        if isinstance(value, dict):
            opening, closing = "{}"
            children = [(f"{quote(key)}:", value[key]) for key in sorted(value)]
        elif isinstance(value, list):
            opening, closing = "[]"
            children = [("", element) for element in value]
        else:
            chunks += prefix, _serialize_scalar(value)
            continue
        chunks += prefix, opening
        delimited = [("," * (n > 0) + label, item) for n, (label, item) in enumerate(children)]
        stack += (closing, ABSENT), *reversed(delimited)
    return replace_lone_surrogates("".join(chunks))


def _serialize_scalar(value: Any) -> str:
    if not isinstance(value, Decimal):
        return "" if value is ABSENT else json.dumps(value, ensure_ascii=False)
    if isinstance(value, _OutOfRangeNumber):
        return value.spelling
    if not value or abs(value.adjusted()) - len(value.as_tuple().digits) > _MAX_ZEROS:
        return str(value or 0)
    fixed_point = format(value, "f")
    return fixed_point.rstrip("0").removesuffix(".") if "." in fixed_point else fixed_point
