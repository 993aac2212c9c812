"""Reference implementations of the JSON jobs: pet documents, load payloads and extracts."""

import json
from collections import Counter
from decimal import Context, Decimal

from tests.brute_force.values import (
    truncate,
    decimal,
    group_by,
    sort_by_download_order,
    parse_integer,
    parse_iso_date,
    parse_iso_timestamp,
    too_long,
)

MALFORMED = object()
TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    type(None): "null",
    bool: "boolean",
}


class Fractional(Decimal):
    """A JSON number written with a decimal point or an exponent."""


def parse(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            body or "",
            parse_int=Decimal,
            parse_float=Fractional,
            parse_constant=reject_constant,
        )
    except ValueError:
        return MALFORMED


def get_json_type(value):
    return TYPES.get(type(value), "number")


def dump(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(key)}:{dump(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    if isinstance(value, Decimal):
        return format(value.normalize(Context(prec=9999)), "f") if value else "0"
    return json.dumps(value, ensure_ascii=False)


def text(value):
    return value if value is None or isinstance(value, str) else dump(value)


def year(value):
    return None if isinstance(value, Fractional) else parse_integer(text(value))


def as_type_or_none(expected_type, value):
    return value if isinstance(value, expected_type) else None


def get_member(value, key):
    return value.get(key) if isinstance(value, dict) else None


def get_pets(document):
    """Return a document's ``pets`` array, or None if it has none."""
    return as_type_or_none(list, get_member(parse(document["body"]), "pets"))


def validate(document):
    root = parse(document["body"])
    pets = get_pets(document)
    if not document["body"]:
        return "missing", None, None
    if root is MALFORMED:
        return "malformed", None, None
    if pets is None:
        return (
            "no_pets" if get_member(root, "pets") is None else "not_array",
            None,
            None,
        )
    raw_years = [get_member(pet, "birthYear") for pet in pets]
    names, species = (
        [text(get_member(pet, key)) for pet in pets] for key in ("name", "species")
    )
    violations = {
        "bad_year": [
            raw_year is not None and year(raw_year) is None for raw_year in raw_years
        ],
        "too_long": [
            too_long(n, 255) or too_long(s, 100) for n, s in zip(names, species)
        ],
    }
    for status, invalid_flags in violations.items():
        if any(invalid_flags):
            return status, len(pets), invalid_flags.index(True)
    return "ok" if pets else "no_pets", len(pets), None


def load(document):
    """Return a document's rows without ``doc_id``, or None if it fails validation."""
    if validate(document)[0] not in ("ok", "no_pets"):
        return None
    rows = parse_pets_leniently(document)
    return [
        (pos, truncate(name, 255), truncate(species, 100), *rest)
        for pos, name, species, *rest in rows
    ]


def parse_pets_leniently(document):
    pets = [as_type_or_none(dict, pet) or {} for pet in get_pets(document) or []]
    return [
        (
            pos,
            text(pet.get("name")),
            text(pet.get("species")),
            dump(pet["favFoods"]) if "favFoods" in pet else None,
            year(pet.get("birthYear")),
            text(pet.get("photo")),
        )
        for pos, pet in enumerate(pets)
    ]


def table(documents, loaded_at):
    return [
        (doc["doc_id"], *row, loaded_at) for doc in documents for row in load(doc) or []
    ]


def iter_pet_objects(documents):
    """Yield (document, position, pet) for every pet that is a JSON object."""
    for document in documents:
        for pos, pet in enumerate(get_pets(document) or []):
            if isinstance(pet, dict):
                yield document, pos, pet


def element_fields(documents):
    return [
        (document["doc_id"], pos, key, get_json_type(value), text(value), dump(value))
        for document, pos, pet in iter_pet_objects(documents)
        for key, value in pet.items()
    ]


def scan_folder(documents):
    for document in documents:
        root = parse(document["body"])
        pets = get_pets(document)
        if root is not MALFORMED:
            yield document["doc_id"], get_json_type(root), (
                None if pets is None else len(pets)
            ), dump(root)


def _visit(value, path):
    yield path, get_json_type(value)
    for key, child in (as_type_or_none(dict, value) or {}).items():
        yield from _visit(child, f"{path}.{key}")
    for child in as_type_or_none(list, value) or []:
        yield from _visit(child, f"{path}[]")


def profile(documents):
    roots = [(document, parse(document["body"])) for document in documents]
    nodes = [
        (k, doc)
        for doc, root in roots
        if root is not MALFORMED
        for k in _visit(root, "$")
    ]
    for key, occurrences in group_by(nodes, lambda node: node[0]).items():
        fetch_times = {doc["doc_id"]: doc["fetched_at"] for _, doc in occurrences}
        yield *key, len(occurrences), len(fetch_times), min(fetch_times.values()), max(
            fetch_times.values()
        )


def current_pets(documents):
    named_pets = [
        r
        for r in iter_pet_objects(sort_by_download_order(documents))
        if isinstance(r[2].get("name"), str)
    ]
    for key, history in group_by(
        named_pets, lambda r: (r[0]["source_id"], r[2]["name"])
    ).items():
        document, _, pet = history[-1]
        species = as_type_or_none(str, pet.get("species"))
        photo = as_type_or_none(str, pet.get("photo"))
        birth_year = year(pet.get("birthYear"))
        first_seen = history[0][0]["fetched_at"]
        yield *key, document[
            "doc_id"
        ], species, birth_year, photo, first_seen, document["fetched_at"]


def _group_snapshots_by_source(documents):
    snapshots = [
        doc for doc in sort_by_download_order(documents) if get_pets(doc) is not None
    ]
    return group_by(snapshots, lambda doc: doc["source_id"])


def changes(documents):
    for source_id, snapshots in _group_snapshots_by_source(documents).items():
        previous, previous_doc_id = {}, None
        for document in snapshots:
            current = {
                pet["name"]: dump(
                    [*map(pet.get, ("species", "favFoods", "birthYear", "photo"))]
                )
                for _, _, pet in iter_pet_objects([document])
                if isinstance(pet.get("name"), str)
            }
            for name in current.keys() | previous.keys():
                if current.get(name) != previous.get(name):
                    change_type = (
                        ("changed" if name in previous else "added")
                        if name in current
                        else "removed"
                    )
                    yield document["doc_id"], name, source_id, document[
                        "fetched_at"
                    ], previous_doc_id, change_type
            previous = current
            previous_doc_id = document["doc_id"]


def get_foods(pet, outer=" "):
    foods = [
        food
        for food in as_type_or_none(list, pet.get("favFoods")) or []
        if isinstance(food, str)
    ]
    return [food.strip(outer).lower() for food in foods if food.strip(outer)]


def favourite_foods(documents):
    latest_snapshots = [
        snapshots[-1] for snapshots in _group_snapshots_by_source(documents).values()
    ]
    pets = [pet for _, _, pet in iter_pet_objects(latest_snapshots)]
    pets_by_species = group_by(
        pets,
        lambda pet: (as_type_or_none(str, pet.get("species")) or "").strip(" ").lower(),
    )
    pets_by_species.pop("", None)
    for species, species_pets in pets_by_species.items():
        counts = Counter(food for pet in species_pets for food in set(get_foods(pet)))
        for rank, food in enumerate(
            sorted(counts, key=lambda f: (-counts[f], f))[:5], 1
        ):
            yield species, rank, food, counts[food]


def payload_rows(payload):
    """Return a load payload's rows, or an empty list if it fails validation."""
    root, rows = parse(payload["body"]), []
    for section in ("filtered_data", "hottest_days", "coldest_days"):
        elements = get_member(root, section)
        is_reading = section == "filtered_data"
        if elements is not None and not isinstance(elements, list):
            return []
        for pos, element in enumerate(elements or []):
            keys = (
                "id",
                "room_id/id",
                "out/in",
                "noted_date",
                "temp" if is_reading else "avg_temp",
            )
            *text_fields, day, temp = (text(get_member(element, key)) for key in keys)
            if [day, temp].count(None) != [parse_iso_date(day), decimal(temp)].count(
                None
            ):
                return []
            device, room, flag = text_fields if is_reading else [None] * 3
            values = device, decimal(temp), parse_iso_date(day), room, flag
            rows.append((payload["payload_id"], section, pos, *values))
    return rows


def extract_rows(extract):
    for pos, element in enumerate(as_type_or_none(list, parse(extract["body"])) or []):
        record = as_type_or_none(dict, element) or {}
        temp = as_type_or_none(Decimal, record.get("temp"))
        yield (
            extract["extract_id"],
            pos,
            as_type_or_none(str, record.get("device_id")),
            None if temp is None else float(temp),
            parse_iso_date(record.get("noted_date")),
            as_type_or_none(str, record.get("location")),
            as_type_or_none(str, record.get("out_in")),
            parse_iso_timestamp(record.get("loaded_at")),
        )


def extract_report(extract):
    elements = as_type_or_none(list, parse(extract["body"]))
    null_stats = (None,) * 4
    if elements is None:
        return (
            extract["extract_id"],
            "malformed" if extract["body"] else "missing",
            None,
            *null_stats,
        )
    records = [element for element in elements if isinstance(element, dict)]
    if not any("temp" in record for record in records):
        return (
            extract["extract_id"],
            "no_temp" if elements else "empty",
            len(elements),
            *null_stats,
        )
    days = {text(record.get("noted_date")) for record in records} - {None}
    temps = [float(r["temp"]) for r in records if isinstance(r.get("temp"), Decimal)]
    stats = (
        (sum(temps) / len(temps), min(temps), max(temps))
        if temps
        else (float("nan"),) * 3
    )
    return (
        extract["extract_id"],
        "ok",
        len(elements),
        len(days),
        *(f"{x:.2f}" for x in stats),
    )
