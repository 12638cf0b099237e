"""Tests for JSON loading and schema inference. All JSON defined here, valid or malformed, is synthetic."""

import json
import random
import re

import pytest

from tableprep.plans.json_load import JsonStore
from tableprep.plans.report import VerificationError
from tableprep.queries.profiling import json_discover_load
from tableprep.sources import json_values
from tests.support import to_multiset, plan_of, collect_rows, table

DOCUMENTS_SCHEMA = "id int, row string"
INVALID_JSON = [
    "",
    " ",
    "{} x",
    "1 2",
    "[1,]",
    "01",
    "NaN",
    "-Infinity",
    "{'a': 1}",
    '"\t"',
]
INVALID_JSON += ["\ufeff1", '[{"a": 1, "\\u0061": 1}]', "[" * 100_000]


@pytest.fixture
def store(spark, tmp_path):
    return JsonStore(spark, str(tmp_path / "store"))


def rebuild_document(values):
    """Rebuild a JSON document from its stored paths, positions, types and values."""
    root = {}
    for path, positions, json_type, text in sorted(
        values, key=lambda value: (len(value[0]), value[1])
    ):
        indices, parent, key = iter(positions), root, "$"
        for segment in re.findall(r"\[\]|\.(?:\\.|[^\\.\[])*", path, re.DOTALL):
            parent = parent[key]
            key = (
                next(indices)
                if segment == "[]"
                else re.sub(r"\\(.)", r"\1", segment[1:])
            )
        initial_values = {"object": {}, "array": [], "null": None, "string": text}
        value = (
            initial_values[json_type]
            if json_type in initial_values
            else json.loads(text)
        )
        (
            parent.append(value)
            if isinstance(parent, list)
            else parent.update({key: value})
        )
    return root["$"]


def test_documents_round_trip_through_store(spark, store):
    rng = random.Random(9)
    keys = ["a", "A", "", "a.b", "[]", "\\", "a\\.", "]", "$", "é\n😀"]

    def generate_value(depth):
        kind = rng.randrange(3 if depth < 4 else 1)
        if kind == 0:
            return rng.choice(
                [None, True, False, 0, -7, 10**40, 1.5e300, "", "1", '\x00"😀']
            )
        children = [generate_value(depth + 1) for _ in range(rng.randrange(4))]
        return children if kind == 1 else dict(zip(rng.sample(keys, 3), children))

    documents = [generate_value(0) for _ in range(300)]
    store.load(
        table(spark, enumerate(map(json.dumps, documents)), DOCUMENTS_SCHEMA),
        "row",
        "id",
    )
    stored = collect_rows(
        store.read(), "key", "path", "positions", "json_type", "value"
    )
    assert [
        rebuild_document(v[1:] for v in stored if v[0] == n) for n in range(300)
    ] == documents


def test_load_reports_paths_and_quarantines_invalid_documents(spark, store):
    valid_json = [
        '{"n": [0, -0, 9223372036854775807, 9223372036854775808, 1.0, 1e2], "a.b": "x"}',
        ' {"a.b": "\\u0078", "n": [-9223372036854775808], "N": null}\n',
        '{"a.b": ["\\ud800", "\\ud801"], "n": true}',
    ]
    rows = [(1, text) for text in [*valid_json, valid_json[2], None, *INVALID_JSON]]
    report = store.load(table(spark, rows, DOCUMENTS_SCHEMA), "row", "id")
    assert to_multiset(report["paths"].drop("share")) == to_multiset(
        [
            ("$", "object", 4, 4, None, None, None),
            ("$", "missing", 1, 1, None, None, None),
            ("$", "invalid", len(INVALID_JSON), len(INVALID_JSON), None, None, None),
            ("$.N", "null", 1, 1, None, None, None),
            ("$.n", "array", 2, 2, None, None, None),
            ("$.n", "boolean", 2, 2, 1, None, None),
            ("$.n[]", "integer", 4, 2, 3, -(2**63), 2**63 - 1),
            ("$.n[]", "number", 3, 1, None, None, None),
            ("$.a\\.b", "string", 2, 2, 1, None, None),
            ("$.a\\.b", "array", 2, 2, None, None, None),
            ("$.a\\.b[]", "string", 4, 2, 2, None, None),
        ]
    )
    shares = collect_rows(report["paths"], "present_rows", "share")
    assert all(share == present_rows / len(rows) for present_rows, share in shares)
    assert to_multiset(store.read("invalid").select("document")) == to_multiset(
        zip(INVALID_JSON)
    )


def test_merged_schema_reads_all_valid_documents(spark, store):
    documents = [
        '{"n": 1, "p": {"a.b": [1]}, "mixed": 1, "e": {}}',
        '{"n": 2.5, "mixed": "x"}',
        "{} x",
    ]
    report = store.load(
        table(spark, enumerate(documents), DOCUMENTS_SCHEMA), "row", "id"
    )
    merged_types = dict(collect_rows(report["schema"], "path", "merged_type"))
    assert [merged_types[path] for path in ("$", "$.n", "$.mixed")] == [
        "struct",
        "double",
        "variant",
    ]
    typed_df = store.typed().select("key", "document.*")
    typed_df = typed_df.selectExpr("key", "n", "p.`a.b`", "string(mixed)")
    assert sorted(collect_rows(typed_df)) == [(0, 1.0, [1], "1"), (1, 2.5, None, "x")]


def test_dropped_value_fails_reconciliation(spark, store, monkeypatch):
    df = table(spark, [(1, "[1, 2]")], DOCUMENTS_SCHEMA)
    original_shred = json_values.shred
    assert "Exchange" not in plan_of(original_shred(df, "row", "id"))
    monkeypatch.setattr(
        json_values, "shred", lambda *args: original_shred(*args).limit(2)
    )
    with pytest.raises(VerificationError):
        store.load(df, "row", "id")


def test_json_discover_load_profiles_all_sample_events(spark, data_root):
    events = spark.read.parquet(f"{data_root}/sf0.001/events.parquet")
    k_values = [json.loads(props)["k"] for (props,) in collect_rows(events, "props")]
    presence_stats = (len(k_values), len(k_values), 1.0)
    assert sorted(collect_rows(json_discover_load(spark, f"{data_root}/sf0.001"))) == [
        ("$", "object", *presence_stats, None, None, None),
        (
            "$.k",
            "integer",
            *presence_stats,
            len(set(k_values)),
            min(k_values),
            max(k_values),
        ),
    ]
