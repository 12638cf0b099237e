"""Generate small synthetic tables that cover the edge cases of their column types."""

import random
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

RAW_SCHEMA = pa.schema(
    {
        "_id": pa.int64(),
        "_userid": pa.int64(),
        "_name": pa.string(),
        "_date": pa.timestamp("us"),
        "_class": pa.int64(),
        "_tagbased": pa.bool_(),
    }
)
ATTRIBUTES = ["Id", "UserId", "Name", "Date", "Class", "TagBased"]

NAMES = [
    *[
        "Teacher",
        " teacher ",
        "TEACHER",
        "Student",
        "Editor",
        "python",
        "c++",
        "Q&A <x>",
    ],
    *[
        "Lamplighter",
        "Lamplightr",
        "Lamplighted",
        "Lampligher",
        "Lamp🪁lighter",
        "灯籠の番人",
        "Ёрш",
    ],
    *[
        "",
        "   ",
        "N/A",
        "none",
        "none\t",
        "\xa0na",
        "a\nb",
        "x" * 300,
        "x" * 299 + "y",
        None,
    ],
]
DATES = [
    datetime(1900, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2019, 12, 31, 23, 59, 59, 999000),
    datetime(2020, 1, 1),
    datetime(2021, 3, 14, 2, 30),
    datetime(2099, 12, 31),
    None,
]
EDGE_CASE_STRINGS = [
    *["", " ", "zz", "12.5", "+3", "007", " 4 ", "\t5", "-0", "٣"],
    *["3000000000", "9223372036854775808"],
    *[
        "2019-02-30",
        "2019-02-15",
        "2019-02-15 17:36:41",
        "2019-12-31T23:30:00-02:00",
        "2019",
    ],
    *[
        "2019-02-15T17:36:41.123456789Z",
        "2019-02-15T24:00:00",
        "yes",
        "N",
        " TRUE ",
        "maybe",
        None,
    ],
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)

    def make_row() -> tuple:
        minutes = rng.randrange(240) if rng.random() < 0.5 else rng.randrange(3_000_000)
        typical_date = datetime(2019, 12, 31, 22) + timedelta(minutes=minutes)
        return (
            rng.choice(
                [rng.randrange(900)] * 20 + [5] * 6 + [None, -(2**63), 2**63 - 1]
            ),
            rng.choice([rng.randrange(40)] * 12 + [7] * 7 + [None, -1, -2]),
            rng.choice(NAMES[:4] * 6 + NAMES),
            rng.choice([typical_date] * 40 + DATES),
            rng.choice([1, 2, 2, 3, 3, 3] * 4 + [None, 0, -1, 3_000_000_000]),
            rng.choice([True, False, False, False, None]),
        )

    def make_string_row() -> list[str | None]:
        values = [
            None if v is None else v.isoformat() if isinstance(v, datetime) else str(v)
            for v in make_row()
        ]
        return [
            rng.choice(EDGE_CASE_STRINGS) if rng.random() < 0.03 else value
            for value in values
        ]

    def make_xml_row() -> str:
        pairs = [
            (name, value)
            for name, value in zip(ATTRIBUTES, make_string_row())
            if value is not None
        ]
        if rng.random() < 0.2:
            pairs = rng.sample([*pairs, ("id", "0")], len(pairs) + 1)
        attributes = "".join(f" {name}={quoteattr(value)}" for name, value in pairs)
        return f"<row{attributes}" + rng.choice([" />", " />", "/>", "></row>"])

    def write_table(name: str, rows: list, schema: pa.Schema) -> None:
        records = [dict(zip(schema.names, values)) for values in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )

    badges = [make_row() for _ in range(1200)]
    badges += badges[:60] + [badges[0]] * 80 + [(None,) * 6] * 2
    badges += [
        (1000 + step + id_offset, 1, "Chain", DATES[3] + timedelta(step), 3, False)
        for step in range(12)
        for id_offset in (0, 1)
    ]
    write_table("badges", badges, RAW_SCHEMA)
    unchanged_year_rows = [
        values for values in badges if values[3] and values[3].year == 2022
    ]
    other_rows = [
        values for values in badges[100:] if not values[3] or values[3].year < 2022
    ]
    deleted_row = (1, 1, "Old", datetime(1850, 1, 1), 1, False)
    write_table(
        "badges_prev",
        [*unchanged_year_rows, *other_rows, *other_rows[:9], deleted_row],
        RAW_SCHEMA,
    )

    messages = [
        (n, datetime(2020, 1, 1) + timedelta(hours=17 * n), *make_row())
        for n in range(600)
    ]
    messages += rng.choices(messages, k=90)
    rng.shuffle(messages)
    envelope = pa.schema({"message_id": pa.int64(), "received_at": pa.timestamp("us")})
    write_table("badge_feed", messages, pa.schema([*envelope, *RAW_SCHEMA]))
    write_table(
        "badges_text",
        [make_string_row() for _ in range(900)],
        pa.schema({n: pa.string() for n in RAW_SCHEMA.names}),
    )

    bodies = [
        f"<badges>{''.join(make_xml_row() for _ in range(rng.randrange(30)))}</badges>"
        for _ in range(20)
    ]
    bodies += [
        bodies[0],
        "\ufeff" + bodies[1],
        "",
        "<badges></badges>",
        f"<badges>{make_xml_row()}",
    ]
    bodies += [
        f'<badges>{make_xml_row()}<row Name="a & b"/></badges>',
        "<badges><!-- <row/> --></badges>",
    ]
    files = [(10 * n - 50, "same name.xml", body) for n, body in enumerate(bodies)]
    columns = {"file_id": pa.int64(), "file_name": pa.string(), "body": pa.string()}
    write_table("badge_xml_files", files, pa.schema(columns))

    lines = [f"  {make_xml_row()}" + rng.choice(["", "\r"]) for _ in range(500)]
    lines += [
        "",
        "\r",
        "<badges>",
        make_xml_row() + make_xml_row(),
        make_xml_row()[:-3],
        "<badges>" + make_xml_row(),
    ]
    lines += [
        '<row Id="1" Id="2"/>',
        '<row Name="&nbsp;"/>',
        "<row/><!-- -->",
        "<rows>",
        "<row/>",
    ]
    file_names = ["a.xml", "A.xml", "007", "", "_x/y z=%41.xml", "灯" * 100]
    lines = [(n, rng.choice(file_names), line) for n, line in enumerate(lines)]
    columns = {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_text": pa.string(),
    }
    write_table("badge_xml_lines", lines, pa.schema(columns))

    numbers = [0.0, -0.0, 1.5, float("inf"), float("nan"), None]
    items = [
        (2**60 + n % 7, rng.choice(numbers), rng.choice(DATES), rng.choice(NAMES))
        for n in range(60)
    ]
    columns = {
        "key": pa.int64(),
        "n": pa.float64(),
        "a.b": pa.timestamp("us"),
        "value": pa.string(),
    }
    write_table("lineitem", items, pa.schema(columns))
    events = [(None, None, 1, props) for props in (None, "{", '{"a": [1, null]}')]
    columns = {"position": pa.int32(), "ts": pa.timestamp("us"), "event_id": pa.int64()}
    write_table("events", events, pa.schema({**columns, "props": pa.string()}))
    for scale, name in enumerate(
        ["region", "nation", "supplier", "part", "customer", "orders"]
    ):
        keyed_rows = [(n % 17, NAMES[n % len(NAMES)]) for n in range(6 * scale)]
        write_table(
            name, keyed_rows, pa.schema({"key": pa.int8(), "label": pa.string()})
        )
    documents = [(n, *rng.choices(NAMES, k=3)) for n in range(80)]
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
    write_table("documents", documents, pa.schema(columns))
