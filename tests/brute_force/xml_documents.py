"""Reference implementations of the XML food catalogue jobs."""

from xml.etree import ElementTree

import numpy as np

from tests.brute_force import json_documents
from tests.brute_force.json_documents import dump, text
from tests.brute_force.values import (
    decimal,
    group_by,
    sort_by_download_order,
    parse_integer,
    is_decimal,
    is_integer,
    mean,
)

INTEGER_FIELDS = ("sodium", "carb", "fiber", "protein")


def parse(document):
    try:
        return ElementTree.fromstring(document["body"] or "")
    except ElementTree.ParseError:
        return None


def foods_of(document):
    root = parse(document)
    return [] if root is None else [child for child in root if child.tag == "food"]


def leaf_text(element):
    return (
        None
        if element is None or len(element)
        else (element.text or "").strip() or None
    )


def convert_element(element):
    content = leaf_text(element)
    if content:
        return {**element.attrib, "value": content} if element.attrib else content
    pairs = [
        *element.items(),
        *((child.tag, convert_element(child)) for child in element),
    ]
    return {
        name: group[0][1] if len(group) == 1 else [value for _, value in group]
        for name, group in group_by(pairs, lambda pair: pair[0]).items()
    }


def as_json(document):
    root = parse(document)
    return None if root is None else dump(convert_element(root))


def _parse_float32(content):
    """Parse a decimal string as a float32; return None on overflow or underflow."""
    number = float(content)
    in_range = number == 0 or 1e-45 < abs(number) <= float(np.finfo("float32").max)
    return float(np.float32(number)) if in_range else None


def _get_cast_failure(food, tag):
    matches = food.findall(tag)
    is_integer_field = tag in INTEGER_FIELDS
    if len(matches) != 1:
        return ("repeated", None) if matches else None
    content = leaf_text(matches[0])
    if len(matches[0]) or matches[0].attrib:
        return "structured", None
    if content is None:
        return "blank", None
    if not (is_integer if is_integer_field else is_decimal)(content):
        return "not_a_number", content
    value = parse_integer(content) if is_integer_field else _parse_float32(content)
    return ("out_of_range", content) if value is None else None


def cast_failures(documents):
    return [
        (document["doc_id"], pos, tag, *failure)
        for document in documents
        for pos, food in enumerate(foods_of(document))
        for tag in ("saturated-fat", *INTEGER_FIELDS)
        if (failure := _get_cast_failure(food, tag))
    ]


def load(document):
    """Return a catalogue's rows without ``doc_id``, or None if it fails validation."""
    foods = [
        json_documents.as_type_or_none(dict, convert_element(food)) or {}
        for food in foods_of(document)
    ]
    integers = [
        parse_integer(text(food[tag]))
        for food in foods
        for tag in INTEGER_FIELDS
        if tag in food
    ]
    if parse(document) is None or cast_failures([document]) or None in integers:
        return None
    return [
        (
            pos,
            *(text(food.get(tag)) for tag in ("name", "mfr", "serving")),
            _parse_float32(food["saturated-fat"]) if "saturated-fat" in food else None,
            text(food.get("cholesterol")),
            *(parse_integer(food.get(tag)) for tag in INTEGER_FIELDS),
            *(
                dump(food[tag]) if tag in food else None
                for tag in ("vitamins", "minerals")
            ),
        )
        for pos, food in enumerate(foods)
    ]


def table(documents, loaded_at):
    return [
        (doc["doc_id"], *row, loaded_at) for doc in documents for row in load(doc) or []
    ]


def records(documents):
    for document in documents:
        root = parse(document)
        foods = [] if root is None else list(root.iter("food"))
        nested_foods = {
            nested
            for food in foods
            for nested in food.iter("food")
            if nested is not food
        }
        for food in (food for food in foods if food not in nested_foods):
            name, mfr, serving, sodium = map(
                food.find, ("name", "mfr", "serving", "sodium")
            )
            yield (
                document["doc_id"],
                food.get("code"),
                *map(leaf_text, (name, mfr, serving)),
                None if serving is None else serving.get("units"),
                leaf_text(sodium),
                len(food.findall("allergen")),
            )


def _visit(parent, prefix):
    for tag, siblings in group_by(parent, lambda child: child.tag).items():
        for child in siblings:
            yield prefix + tag, child, len(siblings)
            yield from _visit(child, f"{prefix}{tag}/")


def profile(documents):
    roots = [(document["doc_id"], parse(document)) for document in documents]
    nodes = [
        (doc_id, *node)
        for doc_id, root in roots
        if root is not None
        for node in _visit(root, "")
    ]
    for path, occurrences in group_by(nodes, lambda node: node[1]).items():
        doc_ids, _, elements, sibling_counts = zip(*occurrences)
        n_nested = sum(len(element) > 0 for element in elements)
        n_with_attributes = sum(bool(element.attrib) for element in elements)
        n_blank = sum(leaf_text(element) is None for element in elements) - n_nested
        yield path, len(occurrences), len(
            set(doc_ids)
        ), n_nested, n_with_attributes, n_blank, max(sibling_counts)


def nutrients(documents):
    return [
        (
            doc["doc_id"],
            pos,
            category,
            entry_pos,
            child.tag,
            leaf_text(child),
            decimal(leaf_text(child)),
        )
        for doc in documents
        for pos, food in enumerate(foods_of(doc))
        for category in ("vitamins", "minerals")
        for parent in food.findall(category)[:1]
        for entry_pos, child in enumerate(parent)
    ]


def _extract_fields(document):
    for food in foods_of(document):
        values = {
            tag: leaf_text(food.find(tag)) for tag in ("name", "mfr", *INTEGER_FIELDS)
        }
        yield {
            **document,
            **values,
            **{tag: parse_integer(values[tag]) for tag in INTEGER_FIELDS},
        }


def makers(documents):
    latest_by_source = {
        doc["source_id"]: doc
        for doc in sort_by_download_order(documents)
        if foods_of(doc)
    }
    foods = [
        food
        for document in latest_by_source.values()
        for food in _extract_fields(document)
        if food["mfr"]
    ]
    for mfr, mfr_foods in group_by(foods, lambda food: food["mfr"]).items():
        names, sources, sodium, protein = (
            [food[key] for food in mfr_foods if food[key] is not None]
            for key in ("name", "source_id", "sodium", "protein")
        )
        sodium_sort_keys = [
            (-f["sodium"], f["name"])
            for f in mfr_foods
            if f["name"] and f["sodium"] is not None
        ]
        counts = len(mfr_foods), len(set(names)), len(set(sources))
        stats = mean(sodium), max(sodium, default=None), mean(protein)
        yield mfr, *counts, *stats, (
            min(sodium_sort_keys)[1] if sodium_sort_keys else None
        )


def versions(documents):
    food_records = [
        food
        for document in sort_by_download_order(documents)
        for food in {
            food["name"]: food for food in _extract_fields(document) if food["name"]
        }.values()
    ]
    for key, snapshots in group_by(
        food_records, lambda food: (food["source_id"], food["name"])
    ).items():
        history = []
        for food in snapshots:
            values = [food[tag] for tag in INTEGER_FIELDS]
            if not history or history[-1][0] != values:
                history.append((values, food["fetched_at"]))
        end_times = [valid_from for _, valid_from in history[1:]] + [None]
        for version, ((values, valid_from), valid_to) in enumerate(
            zip(history, end_times), 1
        ):
            yield *key, version, *values, valid_from, valid_to


def sodium_per_pet(pet_documents, food_documents):
    foods = [
        f
        for d in food_documents
        for f in _extract_fields(d)
        if f["name"] and f["sodium"] is not None
    ]
    sodium_by_food = {
        name: mean(food["sodium"] for food in entries)
        for name, entries in group_by(foods, lambda food: food["name"].lower()).items()
    }
    for document, pos, pet in json_documents.iter_pet_objects(pet_documents):
        fav_foods = set(json_documents.get_foods(pet, outer=None))
        matched_sodium = [
            sodium_by_food[name] for name in fav_foods if name in sodium_by_food
        ]
        yield document["doc_id"], pos, len(fav_foods), len(matched_sodium), mean(
            matched_sodium
        )
