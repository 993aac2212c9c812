"""Small input tables that cover edge cases.

All data is synthetic, including the deliberately corrupted files and documents.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from roomtide.schemas import INPUT_TABLE_SCHEMAS

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
ROOMS = ["Hall"] * 6 + [
    "Lab",
    "Attic",
    "Cellar",
    'Porter\'s "den"',
    "Комната\n2",
    "",
    None,
]
EDGE_CASE_ROOMS = ["hall", "Hall ", "🐈" * 255, "x" * 256, "Annex".ljust(300)]
EDGE_CASE_IDS = [None, "", " r1", "i" * 100, "i" * 101, "padded".ljust(120)]
EDGE_CASE_TEMPS = [None, math.nan, math.inf, -math.inf, 85.0, -127.0, 0.0, -0.0]
EDGE_CASE_FLAGS = [
    None,
    "",
    " In",
    "In ",
    "Indoor",
    "not recorded",
    "out".ljust(12),
    "İN",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "29-02-2023 10:00",
    "29-02-2024 10:00",
    "01-01-2024 24:00",
    "01-01-2024 10:60",
    "01-01-2024 10:00:30",
    "01-01-24 10:00",
    "01-01-0000 10:00",
    "2024-01-01 10:00",
    "01/01/2024 10:00",
    " 01-01-2024 10:00",
    "01-01-2024  10:00",
    "01-01-2024 10:00\n",
    "٠١-01-2024 10:00",
    "01-01-2024",
    "1-1-2020 0:0",
    "12-03-2023 02:30",
    "05-11-2023 01:30",
    "31-12-2025 23:59",
]
EDGE_CASE_LOAD_TIMES = [datetime(2023, 3, 12, 2, 30), datetime(2023, 9, 30)]
FOOD_NAMES = ["Kelp", "Oats", "Rye", "Fig", "Yam", "Nut", "Egg"]
HEADER = "id,room_id/id,noted_date,temp,out/in"

CSV_BODIES = [
    None,
    "",
    "\n\r\n",
    BOM,
    HEADER,
    f"\n\n{HEADER}\r\n\r\n",
    f"{BOM}{HEADER}\r\na,Hall,1-1-2024 7:5,21,In\r\n\r\nb,Hall,2-1-2024 7:5,22,in\r",
    f'{HEADER}\n"a ""x""","Dock, east\r\n\nannex",01-01-2024 10:00,"20.5",In\n"","NA",,"null",\n',
    f"{HEADER}\na,Hall\n \n,\nb,Hall,01-01-2024 10:00,21,In,extra\nc,Hall,x,err,In,\n",
    f'{HEADER}\n5" pipe,"a"b"c, "d",19,In\nlone\rreturn,Hall,x,+.5e1,IN\n""\n',
    HEADER
    + "".join(f"\nt,H,x,{t},In" for t in ["21.5f", "1e999", " 7 ", "inf", " NA", "5."]),
    f'{HEADER}\na,Hall,01-01-2024 10:00,21,In\nb,"cut, ""off',
    '"id","room_id',
    f"temp,battery,out/in,noted_date,room_id/id,id,temp\n18,{2**63 - 1},In,3-1-2024 1:1,L,z,x\n",
    "id,room_id/id,noted_date,temp,Out/In\n1,,NA,-3,7\n2,,NA,4\n",
    f"{HEADER},\n1,2,3,4,5,6\n",
]

PET_BODIES = [
    None,
    "",
    " ",
    '{"pets": [',
    '{"pets": []} trailing',
    '{"pets": []}]',
    '{"pets": []}, {"pets": []}',
    '{"pets": [{"birthYear": NaN}]}',
    "{'pets': []}",
    "<html>error page</html>",
    "null",
    "17",
    ' "text" ',
    '[{"name": "Root"}]',
    "{}",
    '{"pets": null}',
    '{"pets": []}',
    '{"Pets": [{"name": "Wrong case"}]}',
    '{"pets": {"name": "Lone"}}',
    '{"pets": "[]"}',
    '{"pets": false}',
    '{"pets": 1, "pets": [{"name": "First", "name": "Last", "Name": "Other"}]}',
    '{"pets": [0, null, "text", [], {}, {"name": null, "favFoods": null, "birthYear": null}]}',
    '{"pets": [{"name": 12, "species": true, "photo": {"b": [1.50, 2e3], "a": "\\u00e9\\/"}}]}',
    json.dumps(
        {"pets": [{"name": "O'Hara \"\\\n", "birthYear": " +2019 "}, {"name": "Ёж😀"}]}
    ),
    '{"pets": [{"name": "Rex", "birthYear": 2.019e3, "favFoods": [1E-7, "1e3,", -0.0]}]}',
    '{"pets": [{"name": "Rex", "birthYear": 2019, "a.b": {"": 1}, "a": {"b": {"": 2}}}]}',
    '{"pets": [{"name": "Rex", "birthYear": "2019"}, {"name": "Rex", "birthYear": 2018.5}]}',
    '{"pets": [{"birthYear": 2147483647}, {"birthYear": 2147483648}]}',
    '{"pets": [{"birthYear": ""}, {"birthYear": true}]}',
    json.dumps({"pets": [{"name": "🐈" * 255, "species": "Cat".ljust(130)}]}),
    json.dumps({"pets": [{"name": "ok"}, {"name": "n" * 256}, {"species": "s" * 101}]}),
    json.dumps({"pets": [{"species": "s" * 101}, {"birthYear": "soon"}]}),
    '{"pets":[{"species":" CAT ","favFoods":["Kelp"," kelp","\\tKelp",""," ",7,["Oats"]]}]}',
    '{"pets": [{"species": "", "favFoods": ["Kelp"]}, {"species": "cat", "favFoods": "Kelp"}]}',
    '{"pets": [{"name": "Rex", "birthYear": 2019.0}]}',
    '{"pets": [{"name": 1e50, "favFoods": [1e-50, 1e400, "Oats", '
    + "1234567890" * 4
    + "1]}, 3]}",
    json.dumps({"pets": [{"name": "Rex\x1f", "birthYear": 7, "k" * 60_000: 10**1100}]}),
]

EDGE_CASE_FOODS = [
    "<food/>",
    "<food>only text</food>",
    '<food code=" 7 "><name> 007 </name><mfr>A &amp; B</mfr><code>x</code><allergen/></food>',
    "<food><name><![CDATA[<Kelp>]]><!-- note --> &#189;</name><mfr/><cholesterol/></food>",
    '<food><name lang="en">Kelp</name><name>Wrack</name><serving value="old">new</serving></food>',
    '<food><name> KELP\n</name><serving units="g"> </serving><sodium> +007 </sodium></food>',
    "<food><name>mixed <b>text</b> here</name><vitamins>none</vitamins><minerals/></food>",
    "<food><vitamins><a>07</a><B12>trace</B12><a/><c><d>1</d></c></vitamins><vitamins/></food>",
    '<food xmlns:n="urn:x" n:k="v"><minerals><n:fe>1e1</n:fe></minerals><n:name>no</n:name></food>',
    "<food><name>Outer</name><food><name>Inner</name></food></food>",
    "<shelf><food><name>Deep</name></food></shelf><Food><name>Wrong case</name></Food>",
    '<food><name>Quote " and \\ and\ttab</name><saturated-fat>1.1e1</saturated-fat></food>',
    "<food><sodium>1.5</sodium><carb/><fiber>1</fiber><fiber>1</fiber></food>",
    '<food><sodium units="mg">5</sodium><protein>2147483648</protein><carb><g>1</g></carb></food>',
    "".join(
        f"<food><saturated-fat>{fat}</saturated-fat></food>" for fat in ("1.5f", "NaN")
    ),
    "".join(
        f"<food><saturated-fat>{fat}</saturated-fat></food>"
        for fat in ("1e50", "1e-50")
    ),
    '<food name="Kelp" mfr="" sodium=" 5" vitamins="none"><mfr>Sea</mfr></food>',
    '<food carb="1"><carb>1</carb></food>',
    "<food><name>Salt</name><mfr>Mine</mfr><sodium>-2147483648</sodium></food>",
]
FOOD_BODIES = [
    None,
    "",
    "<pantry><food><name>cut off",
    "<pantry><food><mfr>A & B</mfr></food></pantry>",
    "<pantry/><pantry/>",
    "<pantry/>",
    "<pantry>it's only text</pantry>",
    "<food><name>The root</name></food>",
    '<pantry xmlns="urn:x"><food><name>Namespaced</name></food></pantry>',
    '<?xml version="1.0" encoding="ISO-8859-1"?><p><food><name>Pâté Ё</name></food></p>',
    "<p>" + "<i>" * 12 + "deep" + "</i>" * 12 + "</p>",
    *(f"<pantry>{food}</pantry>" for food in EDGE_CASE_FOODS),
]

PAYLOAD_BODIES = [
    None,
    "",
    "{}",
    "[1]",
    '{"filtered_data": [{"temp": NaN}]}',
    '{"filtered_data": [{"id": "a"}], "hottest_days": {}}',
    '{"filtered_data": null, "hottest_days": [], "coldest_days": [{"avg_temp": " 1e1 "}, 5]}',
    '{"filtered_data": [{"id": 7, "room_id/id": " a ", "out/in": "In", "temp": 1, "temp": "2.5"}]}',
    '{"filtered_data": [{"noted_date": "2024-02-29"}, {"noted_date": "2024-02-29"}, null]}',
    '{"filtered_data": [{"id": "a"}], "coldest_days": [{"noted_date": "2023-02-29"}]}',
    '{"hottest_days": [{"noted_date": "2024-01-01 10:00"}]}',
    '{"hottest_days": [{"avg_temp": "21,5"}]}',
    '{"hottest_days": [{"avg_temp": 1e999}]}',
    '{"hottest_days": [{"noted_date": "2024-01-01", "avg_temp": 17.231624603271484, "id": "x"}]}',
]

EXTRACT_BODIES = [
    None,
    "",
    "[]",
    "[",
    "null",
    '{"temp": 1}',
    '[1, {"Temp": 2}]',
    '[{"temp": null}, {"temp": "21"}]',
    '[{"temp": 21.125, "noted_date": "2024-01-01"}, {"temp": 2.675, "noted_date": "2024-13-01"}]',
    '[{"temp": -0.001}, {"temp": 1234567.891}, {"temp": 5, "temp": 0.005}, []]',
    '[{"device_id":7,"location":" a\\"b ","out_in":["In"],"temp":1e1,"noted_date":20240101}]',
    '[{"loaded_at":"2023-03-12 02:30:07.9"},{"loaded_at":"2023-04-08 23:37:07"},{"temp":true}]',
    '[{"loaded_at": "2023-04-08"}, {"loaded_at": "2023-04-08 23:37:07.922087", "temp": 0.015}]',
]


def _maybe_inject_edge_case(dice, value, edge_cases, probability=0.06):
    return dice.choice(edge_cases) if dice.random() < probability else value


def _generate_temp(dice, mean_temp):
    return _maybe_inject_edge_case(
        dice, round(dice.gauss(mean_temp, 2) * 16) / 16, EDGE_CASE_TEMPS
    )


def _generate_readings(dice):
    rows = []
    for index in range(900):
        noted_at = datetime(2023, 12, 20) + timedelta(
            dice.randrange(42), hours=dice.randrange(24)
        )
        noted_at += timedelta(minutes=dice.choice([0, 0, 1, 30]))
        room = dice.choice(ROOMS)
        flag = dice.choice(["In", "in", "IN", "Out", "oUt"])
        rows.append(
            (
                _maybe_inject_edge_case(dice, f"r{index % 800}", EDGE_CASE_IDS),
                _maybe_inject_edge_case(dice, room, EDGE_CASE_ROOMS),
                _maybe_inject_edge_case(
                    dice, noted_at.strftime("%d-%m-%Y %H:%M"), EDGE_CASE_TIMES
                ),
                _generate_temp(dice, 22 if flag.lower() == "in" else 5),
                _maybe_inject_edge_case(dice, flag, EDGE_CASE_FLAGS),
                noted_at + timedelta(minutes=dice.choice([0, 15, 15, -15, 9000])),
            )
        )
    rows += [
        ("r1", "Lab", text, 22.0, "In", datetime(2024, 1, 24))
        for text in EDGE_CASE_TIMES
    ]
    rows += [
        ("r2", None, None, temp, None, datetime(2024, 2, 9)) for temp in EDGE_CASE_TEMPS
    ]
    return rows + dice.sample(rows, 40)


def _generate_history(dice):
    rows = []
    for index in range(700):
        day = date(2023, 12, 5) + timedelta(days=dice.randrange(57))
        loaded_at = datetime.combine(day, datetime.min.time()) + dice.choice(
            [
                timedelta(0),
                timedelta(hours=23, microseconds=index),
                timedelta(7),
                timedelta(9),
            ]
        )
        rows.append(
            (
                3 * index + 2,
                _maybe_inject_edge_case(
                    dice, f"d{index % 300}", [None, "", "it's ", "🐈", "～"]
                ),
                _generate_temp(dice, 23),
                _maybe_inject_edge_case(
                    dice, day, [None, date(2020, 1, 1), date(2025, 6, 1)]
                ),
                _maybe_inject_edge_case(dice, dice.choice(ROOMS), EDGE_CASE_ROOMS),
                dice.choice(["In", "in", None]),
                _maybe_inject_edge_case(dice, loaded_at, EDGE_CASE_LOAD_TIMES, 0.01),
            )
        )
    return rows


def _generate_corrections(dice):
    return [
        (
            index,
            _maybe_inject_edge_case(
                dice, 3 * dice.randrange(25) + 2, [None, 1, 10**12], 0.15
            ),
            datetime(2024, 1, 1) + timedelta(seconds=dice.randrange(4)),
            dice.choice([None, date(2024, 1, 1 + index % 28)]),
            dice.choice([None, float(index), math.nan]),
            dice.choice([None] * 5 + [False] * 5 + [True]),
        )
        for index in range(70)
    ]


def _generate_pets_json(dice):
    pets = [
        {
            "name": dice.choice(["Rex", "Tom", "tom", "Kit"]),
            "species": dice.choice(["Cat", "Cat", "Dog"]),
            "favFoods": dice.choice([["Kelp"], dice.sample(FOOD_NAMES, 3)]),
        }
        for _ in range(dice.randrange(4))
    ]
    return json.dumps({"pets": pets}, indent=dice.choice([None, 2]))


def _generate_catalogue_xml(dice):
    foods = [
        f"<food><name>{dice.choice(['Kelp', 'kelp', 'Oats'])}</name><mfr>{dice.choice('AB')}</mfr>"
        f"<sodium>{dice.choice([5, 5, 9])}</sodium>"
        f"{dice.choice(['', '<protein>3</protein>'])}</food>"
        for _ in range(dice.randrange(4))
    ]
    return f"<catalog>{''.join(foods)}</catalog>"


def _generate_downloads(dice, edge_cases, generate_body, first_source):
    """Generate downloads with each edge case in its own source and in one of three shared ones."""
    bodies = edge_cases + [generate_body(dice) for _ in range(40)] * 2
    dice.shuffle(bodies)
    rows = [
        (n, datetime(2024, 1, 23), body)
        for n, body in enumerate(edge_cases, first_source + 3)
    ]
    for body in bodies:
        fetched_at = datetime(2023, 12, 28) + timedelta(hours=12 * dice.randrange(16))
        rows.append((first_source + dice.choice([0, 0, 1, 2]), fetched_at, body))
    return [(doc_id, *row) for doc_id, row in enumerate(rows, -20)]


def _generate_probe_logs(dice):
    """Generate logs of probes stuck for hours or days, with gaps, duplicates and a few bad rows."""
    rows = []
    for room in ("Hall", "hall", "Lab", None):
        noted_at, temp = datetime(2023, 3, 10, 22), 20.0
        for _ in range(500):
            noted_at += timedelta(
                minutes=_maybe_inject_edge_case(
                    dice, dice.choice([0, 30, 60, 60]), [61], 0.02
                )
            )
            temp = _maybe_inject_edge_case(
                dice, temp, [20.0, 21.5, 0.0], 0.01 if room == "Lab" else 0.25
            )
            noted_date = _maybe_inject_edge_case(
                dice, noted_at.strftime("%d-%m-%Y %H:%M"), EDGE_CASE_TIMES, 0.01
            )
            flag = _maybe_inject_edge_case(
                dice, dice.choice(["In", "IN"]), [*EDGE_CASE_FLAGS, "Out"], 0.01
            )
            logged_temp = _maybe_inject_edge_case(dice, temp, EDGE_CASE_TEMPS, 0.02)
            rows.append((len(rows), room, noted_date, logged_temp, flag, noted_at))
    return dice.sample(rows, len(rows))


def _generate_repairs(dice):
    """Generate valid and invalid repairs that target quarantined, valid and unknown items."""
    records = [
        "m,Hall,1-1-2024 7:5,21.5,In",
        "m,,,7\r\n",
        "m",
        "m,,,err",
        "m\nn",
        '"m',
        "",
        None,
    ]
    targets = [
        *((dice.randrange(-22, 30), None, None, None, body) for body in PET_BODIES * 3),
        *((None, dice.randrange(-22, 15), None, 2, body) for body in FOOD_BODIES * 3),
        *((None, None, dice.randrange(16), None, body) for body in CSV_BODIES * 3),
        *(
            (None, None, dice.choice([8, 10, 24]), dice.randrange(7), body)
            for body in records * 9
        ),
        (-20, -20, 0, None, "{}"),
        (None, None, None, None, "{}"),
    ]
    days = [datetime(2023, 12, 31), datetime(2024, 1, 1), datetime(2024, 1, 2)]
    return [
        (n, *key, dice.choice(days), body) for n, (*key, body) in enumerate(targets)
    ]


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    dice = random.Random(7)
    sent_at = datetime(2024, 1, 1)
    urls = [None] + ["https://feeds.invalid/list"] * 16
    return {
        "sensor_readings": _generate_readings(dice),
        "sensor_files": [
            (n, "same/name.csv", sent_at + timedelta(n), body)
            for n, body in enumerate(CSV_BODIES * 2)
        ],
        "reading_history": _generate_history(dice),
        "reading_corrections": _generate_corrections(dice),
        "feed_sources": [
            (n, urls[n % 17], "json" if n < 50 and n != 2 else "xml")
            for n in range(2, 90)
        ],
        "pet_documents": _generate_downloads(dice, PET_BODIES, _generate_pets_json, 1),
        "food_documents": _generate_downloads(
            dice, FOOD_BODIES, _generate_catalogue_xml, 50
        ),
        "load_payloads": [(n, sent_at, body) for n, body in enumerate(PAYLOAD_BODIES)],
        "extract_payloads": [
            (n, sent_at, body) for n, body in enumerate(EXTRACT_BODIES)
        ],
        "probe_logs": _generate_probe_logs(dice),
        "quarantine_repairs": _generate_repairs(dice),
    }


def write_tables(output_dir: Path, rows: dict[str, list[tuple]]) -> str:
    """Write all input tables as Parquet; tables missing from ``rows`` are written empty."""
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in rows.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
