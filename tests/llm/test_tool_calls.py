"""Tests for tool-call linking with hand-computed expectations. All chat turns are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

import pytest
from pyspark.sql import functions as F

from longshot.llm.json_schema import schema_errors
from longshot.llm.tool_calls import format_conversations, link_messages
from tests.llm.support import (
    sorted_rows,
    create_df,
    get_physical_plan,
    records,
    with_conflicting_columns,
)

COLUMNS = (
    "conv_id long, turn long, role string, text string, "
    "tool_calls array<struct<name: string, id: string, arguments: string>>, tool_call_id string"
)
WEATHER_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", 0, None]},
        "note": {"type": ["boolean", "null"]},
        "stops": {
            "type": "array",
            "minItems": 1,
            "maxItems": 2,
            "items": {
                "required": ["at"],
                "properties": {"at": {"items": {"type": "number"}}},
            },
        },
    },
}


def call(call_id, arguments="{}", name="echo"):
    return {"id": call_id, "name": name, "arguments": arguments}


def make_tool_call_turn(conv_id, turn, *calls):
    return (conv_id, turn, "assistant", None, list(calls), None)


def result(conv_id, turn, call_id, text="done"):
    return (conv_id, turn, "tool", text, None, call_id)


def to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


@pytest.fixture(scope="module")
def tools(spark):
    rows = [("weather", json.dumps(WEATHER_SCHEMA))] * 2 + [
        ("echo", None),
        ("bad", "{"),
        (None, "{}"),
    ]
    return create_df(spark, rows, "name string, parameters string")


def test_validates_schema_keywords_at_any_depth(spark):
    cases = {
        '{"city": "Oslo", "days": 7.0, "unit": null, "note": null}': [],
        '{"city": "Oslo", "stops": [{"at": [1, 2.5e3], "other": 1}], "note": false}': [],
        "{}": ["$.city:required"],
        '{"city": 12, "days": "3", "note": 1}': [
            "$.city:type",
            "$.days:type",
            "$.note:type",
        ],
        '{"city": "O", "days": 0.5}': [
            "$.city:minLength",
            "$.days:minimum",
            "$.days:type",
        ],
        '{"city": "Llanfairpwll", "days": 8}': ["$.city:maxLength", "$.days:maximum"],
        '{"city": "Oslo", "unit": "0", "a.b": {}}': [
            "$.a.b:not_allowed",
            "$.unit:enum",
        ],
        '{"city": null, "stops": []}': ["$.city:type", "$.stops:minItems"],
        '{"city": "Oslo", "stops": [{}, {"at": [1, "x"]}, 3]}': [
            "$.stops:maxItems",
            "$.stops[0].at:required",
            "$.stops[1].at[1]:type",
        ],
        "[]": ["$:type"],
        None: [],
    }
    values_df = create_df(spark, [(text,) for text in cases], "text string")
    errors = schema_errors(
        F.parse_json("text"), F.parse_json(F.lit(json.dumps(WEATHER_SCHEMA)))
    )
    assert dict(sorted_rows(values_df.select("text", errors.alias("faults")))) == cases


def test_validates_const_enum_exclusive_bounds_and_unique_items(spark):
    cases = [
        ('{"const": "a"}', '"a"', []),
        ('{"const": "1"}', "1", ["$:const"]),
        ('{"const": null}', "null", []),
        ('{"const": null}', "0", ["$:const"]),
        ('{"const": 1}', "true", ["$:const"]),
        ('{"const": {"a": 1, "b": 2}}', '{"b": 2, "a": 1}', []),
        ('{"enum": [2500, 0.5]}', "2.5e3", []),
        ('{"enum": [2500, 0.5]}', "5e-1", []),
        ('{"enum": [9007199254740993]}', "9007199254740992", ["$:enum"]),
        ('{"exclusiveMinimum": 0, "exclusiveMaximum": 1}', "0.5", []),
        ('{"exclusiveMinimum": 0, "exclusiveMaximum": 1}', "0", ["$:exclusiveMinimum"]),
        (
            '{"exclusiveMinimum": 0, "exclusiveMaximum": 1}',
            "1.0",
            ["$:exclusiveMaximum"],
        ),
        ('{"exclusiveMinimum": true, "minimum": {}, "maximum": 0}', "1", ["$:maximum"]),
        ('{"uniqueItems": true}', '[1, "1", true, null]', []),
        ('{"uniqueItems": true}', "[10, 1e1]", ["$:uniqueItems"]),
        ('{"uniqueItems": false}', "[1, 1]", []),
        ("true", "1", []),
        ("false", "1", ["$:not_allowed"]),
    ]
    cases_df = create_df(
        spark, [case[:2] for case in cases], "schema string, text string"
    )
    errors = schema_errors(F.parse_json("text"), F.parse_json("schema"))
    assert sorted_rows(
        cases_df.select("schema", "text", errors.alias("faults"))
    ) == sorted_rows(cases)


def test_validates_patterns_combinators_and_refs_and_flags_unchecked_keywords(spark):
    tree = {"properties": {"n": {"type": "integer"}, "kids": {"items": {"$ref": "#"}}}}
    cases = [
        ({"pattern": "^[a-z]+$"}, "Oslo", ["$:pattern"]),
        ({"pattern": "sl"}, "Oslo", []),
        ({"pattern": "("}, "Oslo", ["$:unchecked_pattern"]),
        ({"anyOf": [{"type": "string"}, {"minimum": 2}]}, 1, ["$:anyOf"]),
        ({"oneOf": [{"type": "integer"}, {"minimum": 2}]}, 3, ["$:oneOf"]),
        ({"allOf": [{"minimum": 2}, {"multipleOf": 0.1}]}, 0.3, ["$:minimum"]),
        ({"$ref": "#/$defs/a~1b/0", "$defs": {"a/b": [{"const": 1}]}}, 2, ["$:const"]),
        (
            tree,
            {"kids": [{"kids": [{"kids": [{"n": "x"}]}]}]},
            ["$" + ".kids[0]" * 3 + ".n:type"],
        ),
        ({"$ref": "#/nowhere"}, 1, ["$:unchecked_$ref"]),
        ({"anyOf": [{"$ref": "#"}, True]}, 1, ["$:unchecked_$ref"]),
        ({"not": {"if": {}, "type": "string"}}, 1, ["$:unchecked_if"]),
        (
            {"items": [False], "format": "email", "x-note": 1},
            [1],
            ["$:unchecked_items"],
        ),
    ]
    cases = [
        (to_canonical_json(schema), to_canonical_json(value), errors)
        for schema, value, errors in cases
    ]
    cases_df = create_df(
        spark, [case[:2] for case in cases], "schema string, text string"
    )
    errors = schema_errors(F.parse_json("text"), F.parse_json("schema"))
    assert sorted_rows(
        cases_df.select("schema", "text", errors.alias("faults"))
    ) == sorted_rows(cases)


def is_valid(value, schema, root):
    if isinstance(schema, bool):
        return schema

    def count_matches(subschemas):
        return sum(is_valid(value, subschema, root) for subschema in subschemas)

    python_types = {"integer": int, "string": str, "array": list, "object": dict}
    value_type = type(value)
    validators = {
        "type": lambda rule: value_type is python_types[rule],
        "minimum": lambda rule: value_type is not int or value >= rule,
        "multipleOf": lambda rule: value_type is not int or value % rule == 0,
        "pattern": lambda rule: value_type is not str or re.search(rule, value),
        "required": lambda rule: value_type is not dict or {*rule} <= value.keys(),
        "maxProperties": lambda rule: value_type is not dict or len(value) <= rule,
        "items": lambda rule: value_type is not list
        or all(is_valid(x, rule, root) for x in value),
        "properties": lambda rule: value_type is not dict
        or all(is_valid(x, rule.get(key, True), root) for key, x in value.items()),
        "allOf": lambda rule: count_matches(rule) == len(rule),
        "anyOf": lambda rule: count_matches(rule) > 0,
        "oneOf": lambda rule: count_matches(rule) == 1,
        "not": lambda rule: not count_matches([rule]),
        "$ref": lambda rule: count_matches([root]),
    }
    return all(validators[keyword](rule) for keyword, rule in schema.items())


def test_records_match_reference_linker_and_validator(spark):
    rng = random.Random(0)

    def random_value(depth):
        nested = (
            [[random_value(depth - 1)], {key: random_value(depth - 1) for key in "ab"}]
            if depth
            else []
        )
        return rng.choice([1, 2, 6, "ab", "ba", {}, *nested, *nested])

    def random_schema(depth):
        rules = [
            ("type", rng.choice(["integer", "string", "array", "object"])),
            ("minimum", 2),
        ]
        rules += [
            ("multipleOf", 3),
            ("pattern", "^a"),
            ("required", ["a"]),
            ("maxProperties", 1),
        ]
        if depth:
            left = random_schema(depth - 1)
            right = rng.choice([random_schema(depth - 1), True, False])
            rules += [
                (keyword, [left, right]) for keyword in ("allOf", "anyOf", "oneOf")
            ] * 2
            rules += [
                ("not", left),
                ("items", left),
                ("properties", {"a": left, "b": {"$ref": "#"}}),
            ]
        return dict(rng.sample(rules, rng.randint(1, 2)))

    schemas = [random_schema(3) for _ in range(400)]
    rows = []
    expected = []
    for conv_id, schema in enumerate(schemas):
        arguments = {
            key: random_value(2) for key in rng.sample("ab", rng.randint(1, 2))
        }
        calls = [call("a", arguments, f"tool{conv_id}"), call("b", {"uses": "{{a}}"})]
        raw_calls = [
            tool_call | {"arguments": json.dumps(tool_call["arguments"])}
            for tool_call in calls
        ]
        rows.append(make_tool_call_turn(conv_id, 0, *rng.sample(raw_calls, 2)))
        rows += [
            result(conv_id, rng.randint(1, 3), tool_call["id"]) for tool_call in calls
        ]
        messages = [{"role": "assistant", "tool_calls": calls}]
        messages += [
            {"role": "tool", "content": "done", "tool_call_id": id_} for id_ in "ab"
        ]
        expected.append(
            (
                conv_id,
                is_valid(arguments, schema, schema),
                to_canonical_json({"messages": messages}),
            )
        )
    tool_rows = [
        (f"tool{n}", json.dumps(schema)) for n, schema in enumerate(schemas)
    ] + [("echo", None)]
    tools_df = create_df(spark, tool_rows, "name string, parameters string")
    actual_df = format_conversations(create_df(spark, rows, COLUMNS), tools_df)
    assert sorted_rows(actual_df.select("conv_id", "valid", "json")) == sorted_rows(
        expected
    )
    assert 100 < sum(valid for _, valid, _ in expected) < 300


def test_double_overflow_is_flagged_and_raw_arguments_are_preserved(spark, tools):
    raw_arguments = [
        '{"a": [-1e999]}',
        '{"a": "Infinity", "b": "1e999 \\" 1e999", "c": 1e300}',
    ]
    rows = [
        make_tool_call_turn(conv_id, 0, call("a", arguments))
        for conv_id, arguments in enumerate(raw_arguments)
    ]
    actual = sorted_rows(format_conversations(create_df(spark, rows, COLUMNS), tools))
    assert ["number_out_of_range" in row[4] for row in actual] == [True, False]
    assert (
        json.loads(actual[0][-1])["messages"][0]["tool_calls"][0]["arguments"]
        == raw_arguments[0]
    )


def test_calls_and_results_are_ordered_and_serialized_as_canonical_json(spark, tools):
    arguments = (
        '{ "days": 2,\n "city": "{{a}}", "stops": [{"z": "\\u00e9", "at": []}] }'
    )
    rows = [
        result(1, 5, "a", "Oslo"),
        (1, 0, "user", 'Rain "here"?\n😀', None, None),
        result(1, 2, "b", "dry"),
        (1, 4, "assistant", "No.", [], None),
        make_tool_call_turn(1, 1, call("b", arguments, "weather"), call("a")),
    ]
    formatted_df = format_conversations(create_df(spark, rows, COLUMNS), tools)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(formatted_df)
    )
    calls = [call("a", {}), call("b", json.loads(arguments), "weather")]
    messages = [
        {"role": "user", "content": 'Rain "here"?\n😀'},
        {"role": "assistant", "tool_calls": calls},
        {"role": "tool", "tool_call_id": "a", "content": "Oslo"},
        {"role": "tool", "tool_call_id": "b", "content": "dry"},
        {"role": "assistant", "content": "No."},
    ]
    assert sorted_rows(formatted_df) == [
        (1, 0, 5, 2, [], True, to_canonical_json({"messages": messages}))
    ]


def test_reports_each_error_type_without_dropping_messages(spark, tools):
    def make_turn_with_results(*calls):
        return [
            make_tool_call_turn(0, 1, *calls),
            *(result(0, 2, tool_call["id"]) for tool_call in calls),
        ]

    def make_ref_args(call_id):
        return to_canonical_json({"x": "{{" + call_id + "}}"})

    cases = [
        (["missing_result"], [make_tool_call_turn(0, 1, call("a"))]),
        (["orphan_result"], [result(0, 1, "a")]),
        (["duplicate_result"], [*make_turn_with_results(call("a")), result(0, 3, "a")]),
        (
            ["duplicate_id"],
            [*make_turn_with_results(call("a")), make_tool_call_turn(0, 3, call("a"))],
        ),
        (
            ["missing_id", "missing_result"],
            [make_tool_call_turn(0, 1, call(None), None)],
        ),
        (
            ["unknown_tool"],
            make_turn_with_results(call("a", name="other"), call("b", name=None)),
        ),
        (["malformed_schema"], make_turn_with_results(call("a", name="bad"))),
        (
            ["malformed_arguments"],
            make_turn_with_results(call("a", "{"), call("b", "[]"), call("c", None)),
        ),
        (["$.city:required"], make_turn_with_results(call("a", name="weather"))),
        (
            ["unknown_reference"],
            make_turn_with_results(call("a", make_ref_args("nowhere"))),
        ),
        (
            ["unknown_reference"],
            [
                *make_turn_with_results(call("a", make_ref_args("b"))),
                make_tool_call_turn(0, 3, call("b")),
            ],
        ),
        (
            ["cyclic_references"],
            make_turn_with_results(
                call("a", make_ref_args("b")), call("b", make_ref_args("a")), call("c")
            ),
        ),
        (["cyclic_references"], make_turn_with_results(call("a", make_ref_args("a")))),
        (
            [],
            [
                *make_turn_with_results(call("a")),
                make_tool_call_turn(0, 3, call("b", make_ref_args("a"))),
                result(0, 4, "b"),
            ],
        ),
    ]
    cases[10][1].append(result(0, 4, "b"))
    rows = [
        (conv_id, *row[1:]) for conv_id, (_, turns) in enumerate(cases) for row in turns
    ]
    actual = format_conversations(create_df(spark, rows, COLUMNS), tools)
    actual = sorted(records(actual), key=lambda row: row["conv_id"])
    assert [(row["faults"], row["valid"], row["n_messages"]) for row in actual] == [
        (errors, not errors, len(turns)) for errors, turns in cases
    ]
    assert all(
        row["json"] == to_canonical_json(json.loads(row["json"])) for row in actual
    )
    cyclic_calls = json.loads(actual[11]["json"])["messages"][0]["tool_calls"]
    assert [tool_call["id"] for tool_call in cyclic_calls] == ["c", "a", "b"]


def test_arguments_with_trailing_text_are_flagged_malformed_and_preserved(spark, tools):
    malformed = [
        '{"a": 1}{"a": 2}',
        '{"a": 1} and more',
        '{"a": 1}}',
        '{"a": 1}, 2',
        "",
    ]
    rows = []
    for conv_id, arguments in enumerate([' {"a": 1}\n', *malformed]):
        rows += [
            make_tool_call_turn(conv_id, 0, call("a", arguments)),
            result(conv_id, 1, "a"),
        ]
    actual = sorted_rows(format_conversations(create_df(spark, rows, COLUMNS), tools))
    calls = [json.loads(row[-1])["messages"][0]["tool_calls"][0] for row in actual]
    assert [tool_call["arguments"] for tool_call in calls] == [{"a": 1}, *malformed]
    assert [row[4] for row in actual] == [
        [],
        *[["malformed_arguments"]] * len(malformed),
    ]


def test_random_dependencies_are_topologically_sorted_by_level(spark, tools):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id in range(20):
        graph = {
            f"c{n}": [f"c{m}" for m in range(n) if rng.random() < 0.3]
            for n in range(12)
        }
        input_order = rng.sample(list(graph), len(graph))
        arguments = {
            call_id: to_canonical_json({m: "{{" + m + "}}" for m in deps})
            for call_id, deps in graph.items()
        }
        rows.append(
            make_tool_call_turn(
                conv_id,
                0,
                *(call(call_id, arguments[call_id]) for call_id in input_order),
            )
        )
        rows += [result(conv_id, rng.randint(1, 5), call_id) for call_id in input_order]
        sorter, expected[conv_id] = TopologicalSorter(graph), []
        sorter.prepare()
        while ready := sorted(sorter.get_ready(), key=input_order.index):
            expected[conv_id] += ready
            sorter.done(*ready)
    for row in records(format_conversations(create_df(spark, rows, COLUMNS), tools)):
        assistant_message, *results = json.loads(row["json"])["messages"]
        assert [
            tool_call["id"] for tool_call in assistant_message["tool_calls"]
        ] == expected[row["conv_id"]]
        assert [message["tool_call_id"] for message in results] == expected.pop(
            row["conv_id"]
        )
    assert not expected


def test_orders_long_dependency_chain_and_many_parallel_calls(spark, tools):
    chain = [
        call(f"c{n}", to_canonical_json({"x": "{{c%d}}" % (n - 1)}))
        for n in range(1, 600)
    ]
    parallel = [call("c0"), *(call(f"p{n}") for n in range(3000))]
    messages_df = create_df(
        spark, [make_tool_call_turn(1, 0, *reversed(chain), *parallel)], COLUMNS
    )
    (record,) = records(format_conversations(messages_df, tools))
    actual = json.loads(record["json"])["messages"][0]["tool_calls"]
    assert [tool_call["id"] for tool_call in actual] == [
        tool_call["id"] for tool_call in parallel + chain
    ]
    assert record["faults"] == ["missing_result"]


def test_links_edge_case_messages_without_tool_columns(spark, tools):
    long_text = "long " * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 7, None, None),
        (1, 2, "user", ""),
        (1, 2, "user", ""),
    ]
    rows += [
        (None, 0, "user", long_text),
        (2, 0, "user", "tie"),
        (2, 0, "assistant", "tie"),
    ]
    schema = "conv_id long, turn long, role string, text string"

    def collect_linked_messages(input_rows):
        messages_df = with_conflicting_columns(create_df(spark, input_rows, schema))
        return sorted_rows(
            link_messages(messages_df, tools).select("conv_id", "position", "json")
        )

    actual = collect_linked_messages(rows)
    assert actual == collect_linked_messages(rows[::-1])
    assert [row for row in actual if row[0] != 2] == [
        (1, 0, '{"content":"","role":"user"}'),
        (1, 1, "{}"),
        (1, 2, '{"content":"last","role":"user"}'),
        (None, 0, to_canonical_json({"content": long_text, "role": "user"})),
    ]
    assert [row[1] for row in actual if row[0] == 2] == [0, 1]


def test_long_conversation_is_distributed_and_split_into_parts(
    spark, tools, tiny_tasks
):
    rows = [(1, turn, "user", str(turn), None, None) for turn in range(249, -1, -1)]
    parts = sorted_rows(
        format_conversations(
            create_df(spark, rows, COLUMNS), tools, messages_per_record=100
        )
    )
    assert [part[1:3] for part in parts] == [(0, 100), (1, 100), (2, 50)]
    texts = [
        message["content"]
        for part in parts
        for message in json.loads(part[-1])["messages"]
    ]
    assert texts == list(map(str, range(250)))


def test_call_and_result_are_not_split_at_part_boundary(spark, tools):
    rows = [(1, turn, "user", "more", None, None) for turn in (*range(999), 1001)]
    rows += [make_tool_call_turn(1, 999, call("a")), result(1, 1000, "a")]
    parts = sorted_rows(format_conversations(create_df(spark, rows, COLUMNS), tools))
    assert [part[1:6] for part in parts] == [
        (0, 1001, 1, [], True),
        (1, 1, 0, [], True),
    ]


def test_records_match_linked_messages_for_edge_case_rows(spark, tools):
    rows = [(1, None, "user", "{}", None, None), (1, 7, None, None, None, None)]
    rows += [
        (1, 2, "user", text, None, None) for text in ("", "tie", "tie", "}😀{", None)
    ]
    rows += [
        make_tool_call_turn(None, 0, call("b"), call("a")),
        *[result(None, 9, "b", "late")] * 500,
    ]
    rows += [
        result(None, 1, "a", "early"),
        (None, 2, "assistant", "long " * 300_000, None, None),
    ]
    messages_df = create_df(spark, rows, COLUMNS)
    expected = {}
    for row in sorted(
        records(link_messages(messages_df, tools)), key=lambda row: row["position"]
    ):
        record_key = (
            row["conv_id"],
            0 if row["role"] == "tool" else row["position"] // 2,
        )
        expected.setdefault(record_key, []).append(json.loads(row["json"]))
    assert [message.get("content") for message in expected[None, 0]] == [
        None,
        "late",
        "early",
    ]

    actual_df = format_conversations(messages_df, tools, messages_per_record=2)
    assert sorted_rows(actual_df.select("conv_id", "part", "json")) == sorted_rows(
        [
            (*record_key, to_canonical_json({"messages": messages}))
            for record_key, messages in expected.items()
        ]
    )
    assert get_physical_plan(actual_df).count("Exchange hashpartitioning") == 1


def test_empty_input_returns_no_records(spark, tools):
    assert (
        format_conversations(create_df(spark, [], COLUMNS), tools.limit(0)).count() == 0
    )
