"""Extract text from XML documents with irregular schemas.

``from_xml`` requires a fixed schema per tag, loses the order of children with different tags and
does not validate the entire document. Instead, each document is parsed once with the standard
library parser, and only the requested strings are returned. Casting, validation and all other
processing happen in Spark.

Text is stripped of whitespace and never converted to a number. Namespaced names use the form
``{uri}name``.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Mapping
from json.encoder import encode_basestring as quote
from typing import Any, NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring

from pyspark.sql import Column
from pyspark.sql.types import ArrayType, DataType

from roomtide.functions.columns import ColumnOrName
from roomtide.functions.python import map_documents
from roomtide.schemas import BIGINT, INT, TEXT, columns

# JSON key for the text of a leaf element that has attributes.
TEXT_KEY = "value"


class XmlField(NamedTuple):
    """A field to extract from each record: its Spark type and extraction function."""

    dtype: DataType
    read: Callable[[Element], Any]


def _get_leaf_text(element: Element | None) -> str | None:
    """Return a leaf's stripped text, or None if the element is absent, blank or has children."""
    if element is None or len(element) or element.text is None:
        return None
    return element.text.strip() or None


def _to_json_value_or_array(values: list[str]) -> str:
    return values[0] if len(values) == 1 else f"[{','.join(values)}]"


def _element_to_json(top: Element) -> str:
    """Serialize an element to JSON bottom-up, avoiding recursion to support any nesting depth."""
    serialized: dict[Element, str] = {}
    for element in reversed(list(top.iter())):
        text, attributes = _get_leaf_text(element), element.items()
        if text and not attributes:
            serialized[element] = quote(text)
            continue
        members = {name: [quote(value)] for name, value in attributes}
        if text:
            members[TEXT_KEY] = [quote(text)]
        for child in element:
            members.setdefault(child.tag, []).append(serialized.pop(child))
        pairs = [
            f"{quote(name)}:{_to_json_value_or_array(members[name])}"
            for name in sorted(members)
        ]
        serialized[element] = f"{{{','.join(pairs)}}}"
    return serialized[top]


def _member_to_json(parent: Element, tag: str) -> str | None:
    values = [_element_to_json(child) for child in parent.findall(tag)]
    if (attr_value := parent.get(tag)) is not None:
        values.insert(0, quote(attr_value))
    return _to_json_value_or_array(values) if values else None


def child_text(tag: str) -> XmlField:
    """Extract the text of the first ``tag`` child; null if it is absent, blank or has children."""
    return XmlField(TEXT, lambda parent: _get_leaf_text(parent.find(tag)))


def member_json(name: str) -> XmlField:
    """Extract the attribute and children named ``name`` in ``xml_to_json`` format; null if none."""
    return XmlField(TEXT, lambda parent: _member_to_json(parent, name))


def member_value(name: str) -> XmlField:
    """Like ``member_json``, but return a single text value unquoted."""

    def read(parent: Element) -> str | None:
        attr_value = parent.get(name)
        children = parent.findall(name)
        if not children:
            return attr_value
        is_plain = attr_value is None and len(children) == 1 and not children[0].keys()
        return (_get_leaf_text(children[0]) if is_plain else None) or _member_to_json(
            parent, name
        )

    return XmlField(TEXT, read)


def child_shape(tag: str) -> XmlField:
    """Classify the structure of the ``tag`` child; null if absent.

    The result is ``repeated``, ``structured`` (has attributes or children) or ``leaf``.
    """

    def read(parent: Element) -> str | None:
        children = parent.findall(tag)
        if len(children) != 1:
            return "repeated" if children else None
        return "structured" if len(children[0]) or children[0].keys() else "leaf"

    return XmlField(TEXT, read)


def child_count(tag: str) -> XmlField:
    """Count the children named ``tag``."""
    return XmlField(INT, lambda parent: len(parent.findall(tag)))


def child_entries(tag: str) -> XmlField:
    """Extract the (tag, text) pairs inside the first ``tag`` child, in order; null if absent."""

    def read(parent: Element) -> list[tuple[str, str | None]] | None:
        child = parent.find(tag)
        return (
            None
            if child is None
            else [(entry.tag, _get_leaf_text(entry)) for entry in child]
        )

    return XmlField(ArrayType(columns(tag=TEXT, text=TEXT)), read)


def attribute(name: str, of_child: str | None = None) -> XmlField:
    """Extract an attribute from the record, or from its first child named ``of_child``."""

    def read(parent: Element) -> str | None:
        element = parent if of_child is None else parent.find(of_child)
        return None if element is None else element.get(name)

    return XmlField(TEXT, read)


def _map_xml_roots(
    extract: Callable[[Element], Any], return_type: DataType, col: ColumnOrName
) -> Column:
    def parse_and_extract(text: str) -> Any:
        try:
            root = fromstring(text)
        except ParseError:
            return None
        return extract(root)

    return map_documents(parse_and_extract, return_type, col)


def _iter_outermost_elements(root: Element, tag: str) -> Iterable[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        if element.tag == tag:
            yield element
        else:
            stack.extend(reversed(element))


def parse_xml_records(
    col: ColumnOrName, tag: str, fields: Mapping[str, XmlField], any_depth: bool = False
) -> Column:
    """Parse the root's ``tag`` children into an array of structs; null if the XML is malformed.

    With ``any_depth``, match every ``tag`` element that is not nested in another ``tag`` element.
    """
    readers = [field.read for field in fields.values()]

    def read_records(root: Element) -> list[tuple]:
        records = (
            _iter_outermost_elements(root, tag) if any_depth else root.findall(tag)
        )
        return [tuple([reader(element) for reader in readers]) for element in records]

    record_schema = columns(**{name: field.dtype for name, field in fields.items()})
    return _map_xml_roots(read_records, ArrayType(record_schema), col)


def xml_to_json(col: ColumnOrName) -> Column:
    """Convert any XML document to compact JSON with sorted keys; null if malformed.

    A leaf without attributes becomes its text, or ``{}`` if blank. Any other element becomes an
    object of its attributes and children, with leaf text stored under ``value``. Repeated names
    become arrays in document order. The root tag name and mixed-content text are dropped.
    """
    return _map_xml_roots(_element_to_json, TEXT, col)


def _count_paths(root: Element) -> list[tuple]:
    elements_by_path: dict[str, list[Element]] = defaultdict(list)
    max_repeats: Counter[str] = Counter()
    stack = [("", root)]
    while stack:
        prefix, parent = stack.pop()
        children_by_tag = defaultdict(list)
        for child in parent:
            children_by_tag[child.tag].append(child)
        for tag, children in children_by_tag.items():
            path = prefix + tag
            elements_by_path[path] += children
            max_repeats[path] = max(max_repeats[path], len(children))
            stack += [(path + "/", child) for child in children if len(child)]
    return [
        (
            path,
            len(elements),
            sum(1 for element in elements if len(element)),
            sum(1 for element in elements if element.keys()),
            sum(
                1
                for element in elements
                if not len(element) and not _get_leaf_text(element)
            ),
            max_repeats[path],
        )
        for path, elements in elements_by_path.items()
    ]


def count_xml_paths(col: ColumnOrName) -> Column:
    """Count a document's elements by path relative to the root; null if it is malformed."""
    entry_schema = columns(
        path=TEXT,
        n_elements=BIGINT,
        n_nested=BIGINT,
        n_attributed=BIGINT,
        n_blank=BIGINT,
        max_repeats=BIGINT,
    )
    return _map_xml_roots(_count_paths, ArrayType(entry_schema), col)
