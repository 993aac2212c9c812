"""Parse and build the JSON exchanged with other sites: load payloads and reading extracts.

A load payload is an object of three arrays, one for each of the daily sensor job's tables. An
extract is an array of stored readings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    forall,
    get,
    inline,
    isnull,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType

from roomtide.functions.columns import ColumnOrName, alias_columns, make_struct
from roomtide.functions.dates import ISO_TIMESTAMP, parse_date, parse_timestamp
from roomtide.functions.json import (
    AS_JSON,
    AS_TEXT,
    IF_NUMBER,
    IF_STRING,
    IS_GIVEN,
    array_of,
    struct_of,
    combine_readers,
)
from roomtide.functions.numbers import format_fixed, is_finite, parse_double
from roomtide.functions.text import is_missing
from roomtide.operators.conform import conform_schema
from roomtide.operators.json_rows import (
    bundle_json_sections,
    with_parsed_document,
    with_json_array,
)
from roomtide.operators.ranking import TOP_DAYS, rank_extreme_days
from roomtide.operators.shaping import with_columns_once, repartition_small_input
from roomtide.operators.stats import daily_mean
from roomtide.plans.documents import DocumentLoad
from roomtide.plans.sensor_refresh import RANKING_TABLES, READINGS_CLEAN
from roomtide.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    READING_SCHEMA,
    TEXT,
    TIMESTAMP,
    columns,
)
from roomtide.sources.files import scan_json
from roomtide.storage.tables import ByLoad, Table, quarantine_table
from roomtide.storage.warehouse import Warehouse

# Column name to JSON key mappings for the readings and day rankings in a load payload.
READING_KEYS = {
    "device_id": "id",
    "location": "room_id/id",
    "noted_date": "noted_date",
    "temp": "temp",
    "out_in": "out/in",
}
DAY_KEYS = {"noted_date": "noted_date", "avg_temp": "avg_temp"}
SECTION_KEYS = {
    "filtered_data": READING_KEYS,
    "hottest_days": DAY_KEYS,
    "coldest_days": DAY_KEYS,
}

_PARSERS = {"noted_date": parse_date, "temp": parse_double, "avg_temp": parse_double}
_ELEMENT_KEY_SCHEMA = columns(payload_id=BIGINT, pos=INT)
_DAY_SCHEMA = columns(
    _ELEMENT_KEY_SCHEMA, noted_date=DATE, avg_temp=DOUBLE, loaded_at=TIMESTAMP
)

SECTION_TABLES = {
    "filtered_data": Table(
        "payload_readings",
        columns(_ELEMENT_KEY_SCHEMA, READING_SCHEMA, loaded_at=TIMESTAMP),
        ByLoad(),
    ),
    "hottest_days": Table("payload_hottest_days", _DAY_SCHEMA, ByLoad()),
    "coldest_days": Table("payload_coldest_days", _DAY_SCHEMA, ByLoad()),
}
REJECTED_PAYLOADS = quarantine_table("payloads", columns(payload_id=BIGINT, body=TEXT))

READINGS_PER_PART = 1000
_BUNDLE_SCHEMA = columns(
    n_filtered=BIGINT, n_hottest=BIGINT, n_coldest=BIGINT, document=TEXT
)
_PART_SCHEMA = columns(part_no=BIGINT, n_parts=BIGINT)
HANDOVER_PAYLOADS = Table("handover_payloads", columns(_PART_SCHEMA, _BUNDLE_SCHEMA))

# ``first_loaded_at`` is the sending site's load time; ``loaded_at`` is this site's.
EXTRACTED_READINGS = Table(
    "extracted_readings",
    columns(
        columns(extract_id=BIGINT, pos=INT),
        READING_SCHEMA,
        first_loaded_at=TIMESTAMP,
        loaded_at=TIMESTAMP,
    ),
    ByLoad(),
)
REJECTED_EXTRACTS = quarantine_table("extracts", columns(extract_id=BIGINT, body=TEXT))


def _parse_section(
    payloads: DataFrame, section: str, json_keys: dict[str, str]
) -> DataFrame:
    """Add one section as a typed array, and set a null ``reason`` to its first validation error."""
    parsed_fields = [name for name in json_keys if name in _PARSERS]

    def parse_element(raw: Column) -> Column:
        values = {name: raw[key] for name, key in json_keys.items()}
        return make_struct(
            **values | {name: _PARSERS[name](values[name]) for name in parsed_fields}
        )

    def find_parse_error(raw: Column, parsed: Column) -> Column:
        errors = (
            when(
                raw[json_keys[name]].isNotNull() & parsed[name].isNull(), f"bad_{name}"
            )
            for name in parsed_fields
        )
        return coalesce(*errors)

    is_present, raw_elements = (
        col("document")[section][field] for field in ("given", "texts")
    )
    payloads = with_columns_once(
        payloads, **{section: transform(raw_elements, parse_element)}
    )
    first_error = when(is_present & raw_elements.isNull(), "not_array").otherwise(
        get(array_compact(zip_with(raw_elements, section, find_parse_error)), 0)
    )
    reason = coalesce("reason", concat(lit(f"{section}: "), first_error))
    return payloads.withColumn("reason", reason)


def split_json_sections(payloads: DataFrame) -> DataFrame:
    """Parse load payloads once, adding a typed array per section and a rejection ``reason``."""
    section_readers = {
        section: combine_readers(
            given=IS_GIVEN,
            texts=array_of(struct_of(dict.fromkeys(json_keys.values(), AS_TEXT))),
        )
        for section, json_keys in SECTION_KEYS.items()
    }
    reason = when(col("body").isNull(), "missing").when(
        ~col("well_formed"), "malformed"
    )
    payloads = with_parsed_document(payloads, struct_of(section_readers)).withColumn(
        "reason", reason
    )
    for section, json_keys in SECTION_KEYS.items():
        payloads = _parse_section(payloads, section, json_keys)
    return payloads


load_payloads = DocumentLoad(
    ("payload_id",), split_json_sections, SECTION_TABLES, REJECTED_PAYLOADS
)


def scan_payload_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of load payloads into one row per element, labelled with its ``section``.

    Any invalid file fails the job. Use this for an all-or-nothing import of the parts produced by
    ``store_handover_payloads``.
    """
    section_types = {
        section: ArrayType(columns(**dict.fromkeys(json_keys.values(), TEXT)))
        for section, json_keys in SECTION_KEYS.items()
    }

    def build_section_rows(section: str) -> Column:
        json_keys = {
            name.removeprefix("avg_"): key
            for name, key in SECTION_KEYS[section].items()
        }

        def build_row(element: Column) -> Column:
            fields = dict.fromkeys(READING_SCHEMA.names, lit(None).cast(TEXT))
            fields |= {name: element[key] for name, key in json_keys.items()}
            return make_struct(section=lit(section), **fields)

        return transform(section, build_row)

    rows = flatten(array_compact(array(*map(build_section_rows, SECTION_KEYS))))
    elements = scan_json(spark, folder, columns(**section_types)).select(inline(rows))
    return conform_schema(elements, columns(columns(section=TEXT), READING_SCHEMA))


def _build_section(
    df: DataFrame, section: str, keys: Sequence[ColumnOrName], position_col: str
) -> DataFrame:
    element = make_struct(
        **{key: column for column, key in SECTION_KEYS[section].items()}
    )
    return df.select(*keys, *alias_columns(position=position_col, element=element))


def bundle_room_days(history: DataFrame, k: int = TOP_DAYS) -> DataFrame:
    """Build one load payload per room and day.

    Each payload contains the day's readings, plus a ranking entry if the day is among the room's
    ``k`` hottest or coldest. Payload size grows with the number of readings; use
    ``store_handover_payloads`` for payloads of bounded size.
    """
    keys = ["location", "noted_date"]
    readings = history.dropna(subset=keys).filter(is_finite("temp"))
    ranked = rank_extreme_days(daily_mean(readings, ["location"]), k, ["location"])

    sections = {"filtered_data": _build_section(readings, "filtered_data", keys, "id")}
    for kind, table in RANKING_TABLES.items():
        days = ranked.filter(col("kind") == kind)
        sections[table.name] = _build_section(days, table.name, keys, "day_rank")
    return bundle_json_sections(sections, keys).toDF(*keys, *_BUNDLE_SCHEMA.names)


def store_handover_payloads(
    warehouse: Warehouse, part_size: int = READINGS_PER_PART
) -> None:
    """Export the three sensor tables as numbered load payloads of up to ``part_size`` readings.

    Readings are split by their sequential ids, so a skewed room or day is spread over many parts
    and tasks. The day rankings go into part 1, which is written even if there are no readings.
    """
    part_no = (expr(f"(id - 1) DIV {part_size:d}") + 1).alias("part_no")
    first_part = lit(1).cast("bigint").alias("part_no")
    readings = warehouse[READINGS_CLEAN].read()
    n_parts = max(-(-readings.count() // part_size), 1)

    sections = {
        "filtered_data": _build_section(readings, "filtered_data", [part_no], "id")
    }
    for table in RANKING_TABLES.values():
        sections[table.name] = _build_section(
            warehouse[table].read(), table.name, [first_part], "id"
        )
    required_parts = warehouse.spark.range(1, numPartitions=1).select(first_part)
    parts = bundle_json_sections(sections, ["part_no"], required_parts).toDF(
        "part_no", *_BUNDLE_SCHEMA.names
    )
    warehouse[HANDOVER_PAYLOADS].replace(
        parts.withColumn("n_parts", lit(n_parts).cast("bigint"))
    )


def _parse_extracts(extracts: DataFrame) -> DataFrame:
    def parse_reading(reading: Column) -> Column:
        values = {name: reading[name] for name in READING_SCHEMA.names}
        values["noted_date"] = parse_date(reading["noted_date"])
        values["first_loaded_at"] = parse_timestamp(reading["loaded_at"], ISO_TIMESTAMP)
        return make_struct(**values)

    element_reader = struct_of(
        dict.fromkeys(("device_id", "location", "out_in"), IF_STRING),
        temp=IF_NUMBER,
        noted_date=AS_TEXT,
        loaded_at=AS_TEXT,
    )
    reason = (
        when(is_missing("body"), "missing")
        .when(~col("well_formed"), "malformed")
        .when(col("document").isNull(), "not_array")
    )
    parsed = with_parsed_document(extracts, array_of(element_reader))
    return parsed.withColumns(
        {"reason": reason, "readings": transform("document", parse_reading)}
    )


load_extracts = DocumentLoad(
    ("extract_id",),
    _parse_extracts,
    {"readings": EXTRACTED_READINGS},
    REJECTED_EXTRACTS,
)


def summarise_extracts(extracts: DataFrame) -> DataFrame:
    """Compute the report metrics for each extract, formatting temperatures to two decimals.

    If the metrics cannot be computed, ``status`` gives the reason.
    """
    element_reader = struct_of(
        temp=combine_readers(json=AS_JSON, number=IF_NUMBER), noted_date=AS_TEXT
    )
    temps = col("temps")
    n_rows = array_size("elements").cast("bigint")
    status = (
        when(is_missing("body"), "missing")
        .when(n_rows.isNull(), "malformed")
        .when(n_rows == 0, "empty")
        .when(forall("elements.temp.json", isnull), "no_temp")
        .otherwise("ok")
    )
    validated = with_columns_once(
        with_json_array(
            repartition_small_input(extracts, "extract_id"),
            "body",
            None,
            element_reader,
        ),
        status=status,
        temps=array_compact("elements.temp.number"),
    )
    sum_temp = aggregate(temps, lit(0.0), lambda acc, temp: acc + temp)
    dates = array_distinct(array_compact("elements.noted_date"))
    metrics = {"n_days": array_size(dates).cast("bigint")}
    for name, value in {
        "avg_text": try_divide(sum_temp, array_size(temps)),
        "min_text": array_min(temps),
        "max_text": array_max(temps),
    }.items():
        metrics[name] = coalesce(format_fixed(value), lit("nan"))
    metrics_if_ok = {
        name: when(col("status") == "ok", value) for name, value in metrics.items()
    }
    return validated.select(
        "extract_id", "status", *alias_columns(n_rows=n_rows, **metrics_if_ok)
    )
