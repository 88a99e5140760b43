"""Tests for parsing sales documents. Malformed payloads are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError

from tests.comparison import to_sorted_rows
from tests.rows import TWO_DAY_SALES, objects, make_sale, values
from tillhouse.quality.inference import infer_fields
from tillhouse.schemas import FACT_SALES
from tillhouse.sources import documents


def get_accepted_flags(spark, bodies: list[str]) -> list[bool]:
    parsed_df = documents.parse_documents(objects(spark, *bodies))
    return [
        is_accepted
        for _, is_accepted in to_sorted_rows(
            parsed_df.select("file_id", ~documents.is_rejected())
        )
    ]


def is_valid_document(body: str) -> bool:
    try:
        value = json.loads(body)
    except ValueError:
        return False
    records = value.get("array") if isinstance(value, dict) else value
    return isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )


@pytest.mark.parametrize("template", ["%s", '{"array": %s, "more": {"x": [1]}}'])
def test_malformed_document_detection_matches_json_parser(spark, template):
    body = template % json.dumps(
        [
            {"sale_id": 1, "quantity": "n/a", "device_type": 'a"]}'},
            {"x": [{}], "discount": 0.5},
        ]
    )
    truncated = [body[:end] for end in range(len(body) + 1)]
    with_deleted_char = [
        body[:offset] + body[offset + 1 :] for offset in range(len(body))
    ]
    with_inserted_char = [
        body[:offset] + char + body[offset:]
        for offset in range(len(body) + 1)
        for char in '[]{}",x\\\n'
    ]
    bodies = truncated + with_deleted_char + with_inserted_char
    assert [
        body
        for body, is_accepted in zip(
            bodies, get_accepted_flags(spark, bodies), strict=True
        )
        if is_accepted != is_valid_document(body)
    ] == []


def test_type_mismatches_become_null_without_affecting_other_fields(spark):
    record = {
        "sale_id": 1,
        "order_id": "2",
        "date_id": 3.0,
        "product_id": 2**63,
        "Store_ID": 4,
        "quantity": True,
    }
    record |= {
        "unit_price": 5,
        "discount": "NaN",
        "total_amount": [6],
        "payment_method": 7,
        "device_type": "8",
    }
    records_df = documents.parse_raw_records(objects(spark, [record])).select(
        FACT_SALES.names
    )
    assert to_sorted_rows(records_df) == [
        (1, None, None, None, None, None, None, 5.0, None, None, None, "8")
    ]


def test_all_layouts_parse_to_same_records(spark):
    bodies = [
        TWO_DAY_SALES,
        {"array": TWO_DAY_SALES},
        json.dumps(TWO_DAY_SALES, indent=2),
        [],
        {"array": []},
    ]
    records_df = documents.parse_raw_records(objects(spark, *bodies))
    assert to_sorted_rows(
        records_df.select("file_id", "wrapped", "position", "sale_id")
    ) == [
        (file_id, file_id == 2, position, position + 1)
        for file_id in (1, 2, 3)
        for position in range(7)
    ]


def test_deduplicates_within_each_document(spark):
    first_document = [
        make_sale(None, 1),
        make_sale(9, 1),
        make_sale(8, 1),
        make_sale(8, 1),
        make_sale(None, None),
        make_sale(None, None),
    ]
    deduplicated_df = documents.deduplicate_within_documents(
        documents.parse_documents(objects(spark, first_document, [make_sale(3, 1)]))
    )
    assert to_sorted_rows(deduplicated_df.select("file_id", "position")) == [
        (1, 2),
        (1, 4),
        (2, 0),
    ]


def test_read_json_records_supports_all_layouts_and_fails_on_truncation(
    spark, tmp_path
):
    text_by_layout = {
        "array": json.dumps(TWO_DAY_SALES),
        "lines": "\n".join(map(json.dumps, TWO_DAY_SALES)),
        "pretty": json.dumps(TWO_DAY_SALES, indent=2),
    }
    for layout, text in text_by_layout.items():
        (tmp_path / layout).write_text(text)
        records_df = documents.read_json_records(
            spark, str(tmp_path / layout), multi_line=layout == "pretty"
        )
        assert values(records_df) == [1, 2, 3, 4, 5, 6, 7]
    (tmp_path / "cut").write_text(text_by_layout["array"][:-30])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        documents.read_json_records(spark, str(tmp_path / "cut"), FACT_SALES).collect()


def test_schema_inference_distinguishes_json_types(spark):
    first_record = (
        '{"twice": "a", "twice": 1, "whole": -0, "exponent": 1e2, '
        '"huge": 9223372036854775808, "": "5"}'
    )
    second_record = (
        '{"flag": false, "nest": {"k": 1, "k": 2}, "nothing": null, '
        '"mixed": 1, "quoted": "{\\"a\\\\"}'
    )
    fields_df = infer_fields(
        objects(
            spark,
            f'[{first_record}, {second_record}, {{}}, {{"mixed": true, "nest": []}}]',
        )
    )
    assert to_sorted_rows(
        fields_df.select("field_name", "inferred_type", "present", "absent")
    ) == [
        ("", "string", 1, 3),
        ("exponent", "double", 1, 3),
        ("flag", "boolean", 1, 3),
        ("huge", "double", 1, 3),
        ("mixed", "string", 2, 2),
        ("nest", "nested", 2, 2),
        ("nothing", "string", 1, 3),
        ("quoted", "string", 1, 3),
        ("twice", "bigint", 1, 3),
        ("whole", "bigint", 1, 3),
    ]
