import json
import random

from pyspark.sql.functions import (
    map_keys,
    size,
    sort_array,
    transform_keys,
    transform_values,
)

from lotledger.functions.payloads import (
    json_type,
    parse_object,
    tag_strings,
    untag_string,
)
from lotledger.plans.ingest import bad_messages, explode_payload_fields
from lotledger.schema import MESSAGE_SCHEMA
from tests.support import (
    JSON_INJECTION_PAYLOADS,
    evaluate_column_function,
    frame,
    make_message,
)

TYPE_NAMES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}


def field_types(text):
    fields = parse_object(tag_strings(text))
    fields_by_name = transform_keys(fields, lambda name, _: untag_string(name))
    return transform_values(fields_by_name, lambda _, value: json_type(value))


def test_parse_object_returns_values_as_strings(spark):
    text = (
        '{"id": 12345678901234567890123, "rate": 1.50, "ok": true, "none": null,'
        ' "list": [1, "é"], "inner": {"z": 1, "a": {}}, "text": "a\\n\\u00e9", "id": 2, "ID": 3}'
    )
    expected = {
        "id": "2",
        "ID": "3",
        "rate": "1.5",
        "ok": "true",
        "none": None,
        "list": '[1,"é"]',
        "inner": '{"z":1,"a":{}}',
        "text": "a\né",
    }
    assert evaluate_column_function(spark, parse_object, [text]) == [expected]
    assert evaluate_column_function(
        spark, lambda text: size(parse_object(text)), [text]
    ) == [len(expected)]
    assert evaluate_column_function(
        spark, lambda text: parse_object(text)["id"], [text]
    ) == ["2"]


def test_parse_object_accepts_only_a_single_valid_json_object(spark):
    invalid_payloads = [
        "",
        "null",
        "1",
        '"x"',
        '[{"a":1}]',
        "{'a':1}",
        '{"a":1',
        '{"a":1,}',
        '{"a":01}',
    ]
    invalid_payloads += [
        '{"a":NaN}',
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}]',
        None,
    ]
    invalid_payloads += [
        '{"a":"\t"}',
        '{"a":"\\x"}',
        "{a:1}",
        '{"a":1 /* note */}',
        '﻿{"a":1}',
    ]
    invalid_payloads += ['{"a":1}],"b":[2', '{"a":1},{"b":2}]}']
    cases = dict.fromkeys(invalid_payloads) | {
        " {}\n": {},
        '{"end of payload":1}': {"end of payload": "1"},
    }
    assert (
        dict(zip(cases, evaluate_column_function(spark, parse_object, cases))) == cases
    )


def test_rejects_json_injection_payloads(spark):
    messages_df = frame(
        spark,
        [make_message(*case) for case in enumerate(JSON_INJECTION_PAYLOADS)],
        MESSAGE_SCHEMA,
    )
    assert [row.reason for row in bad_messages(messages_df).collect()] == [
        "bad_json"
    ] * len(JSON_INJECTION_PAYLOADS)
    assert explode_payload_fields(messages_df).isEmpty()


def test_parser_matches_stdlib_json_on_fuzzed_payloads(spark):
    # Each input is a synthetic payload with a few characters deleted or inserted at random.
    rng = random.Random(0)
    valid_payload = '{"a": "7", "b": -7.5, "c": [true, "[x\\"]"], "d": {"e": null, "e": 1}, "a": "\\\\"}'
    expected = {}
    for _ in range(5000):
        chars = list(valid_payload)
        for _ in range(rng.randint(0, 2)):
            index = rng.randrange(len(chars))
            chars[index : index + rng.randint(0, 1)] = rng.choice(["", *'"\\{}[],: 0t'])
        text = "".join(chars)
        try:
            fields = json.loads(text)
            expected[text] = {
                name: TYPE_NAMES[type(value)] for name, value in fields.items()
            }
        except (ValueError, AttributeError):
            expected[text] = None
    assert (
        dict(zip(expected, evaluate_column_function(spark, field_types, expected)))
        == expected
    )
    field_names = evaluate_column_function(
        spark, lambda text: sort_array(map_keys(parse_object(text))), expected
    )
    assert field_names == [
        None if types is None else sorted(types) for types in expected.values()
    ]
