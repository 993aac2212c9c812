"""Reference implementations of the CSV jobs, using a character-by-character parser."""

from tests.brute_force.values import decimal, parse_integer

HEADER = ["id", "room_id/id", "noted_date", "temp", "out/in"]
NULL_VALUES = {None, "", "NA", "N/A", "NaN", "nan", "NULL", "null"}


def split(body):
    """Split CSV text into records (lists of fields); return None on an unterminated quote."""
    text = body.removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}") + "\n"
    records = []
    fields = []
    field = ""
    state = "line start"
    for index, character in enumerate(text):
        if state == "quoted":
            state = "after quote" if character == '"' else state
            field += character.replace('"', "")
        elif character == '"' and state != "plain":
            field += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif character == "\n":
            records += [] if state == "line start" else [[*fields, field]]
            fields, field, state = [], "", "line start"
        elif text[index : index + 2] != "\r\n":
            field, state = field + character, "plain"
    return None if state == "quoted" else records


def _parse_file(file):
    """Return a file's parse status, header and data records."""
    records = split(file["body"] or "")
    if not records:
        return "cut_off" if records is None else "empty", [], []
    return (
        "ok" if set(HEADER) <= set(records[0]) else "bad_header",
        records[0],
        records[1:],
    )


def _value(record, index):
    value = record[index] if index < len(record) else None
    return None if value in NULL_VALUES else value


def _validate_records(header, records):
    """Yield (error, values in ``HEADER`` order) for each record; error is None if it is valid."""
    for record in records:
        values = [_value(record, header.index(name)) for name in HEADER]
        temp = decimal(values[3])
        temp_error = "bad_temp" if values[3] is not None and temp is None else None
        error = "surplus_fields" if len(record) > len(header) else temp_error
        yield error, (*values[:3], temp, values[4])


def scan(files):
    parsed_files = [(file["file_id"], *_parse_file(file)) for file in files]
    return [
        (file_id, *values)
        for file_id, status, header, records in parsed_files
        if status == "ok"
        for error, values in _validate_records(header, records)
        if error is None
    ]


def parse_readings(files):
    col_names = ("file_id", "id", "room_id", "noted_date", "temp", "out_in")
    return [dict(zip(col_names, row)) for row in scan(files)]


def audit(files):
    for file in files:
        status, header, records = _parse_file(file)
        counts = (None,) * 4
        if status == "ok":
            errors = [error for error, _ in _validate_records(header, records)]
            n_short = sum(len(record) < len(header) for record in records)
            counts = (
                len(records),
                n_short,
                errors.count("surplus_fields"),
                errors.count("bad_temp"),
            )
        same_body_ids = [
            f["file_id"]
            for f in files
            if f["body"] == file["body"] and f["body"] is not None
        ]
        duplicate_of = min(
            (n for n in same_body_ids if n < file["file_id"]), default=None
        )
        yield file["file_id"], status, *counts, duplicate_of


def column_types(files):
    for file in files:
        _, header, records = _parse_file(file)
        records = [record for record in records if len(record) <= len(header)]
        for pos, name in enumerate(header):
            values = [v for record in records if (v := _value(record, pos)) is not None]
            dtype = (
                "double" if records and None not in map(decimal, values) else "string"
            )
            if values and [parse_integer(v, 64) is not None for v in values] == [
                True
            ] * len(records):
                dtype = "bigint"
            yield file["file_id"], pos, name, dtype, len(values), len(records) - len(
                values
            )
