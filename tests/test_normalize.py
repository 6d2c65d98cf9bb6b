import json

import pytest

from lotledger.operators.frames import conform_to_schema
from lotledger.operators.normalize import normalize_messages, validate_messages
from lotledger.plans.ingest import RECOVERED_SCHEMA, bad_messages, recover_quarantined
from lotledger.schema import MESSAGE_SCHEMA, QUARANTINE_SCHEMA, RECORD_COLUMNS
from lotledger.sources.tables import create_scratch_table
from tests.support import to_multiset, frame, make_message, payload, record


def drop_field(fields: dict, name: str) -> dict:
    return {field: value for field, value in fields.items() if field != name}


def test_applies_provider_specific_normalization(spark):
    scraped_fields = {
        "artfacts_artist_id": 1,
        "title": " Red\nBoat ",
        "medium": "",
        "dimension": "30 x 40 cm",
        "edition": "2/5",
        "estimate_price": "£1,200-1,800",
        "lot": "Lot 7A",
        "location": "Brawont",
    }
    messages = [
        make_message(1, payload("mutualart", **scraped_fields)),
        make_message(2, payload("artsy", **scraped_fields)),
    ]
    common_fields = {
        "title": " RedBoat ",
        "dimension": "30 x 40 cm",
        "converted_dimension": "30 x 40cm",
    }
    assert to_multiset(
        conform_to_schema(normalize_messages(frame(spark, messages, MESSAGE_SCHEMA)))
    ) == to_multiset(
        [
            record(
                edition="2/5", estimate_price="US$1,200 - US$1,800", **common_fields
            ),
            record(
                record_source="artsy", estimate_price="£1,200-1,800", location="Brawont"
            )
            | common_fields,
        ]
    )


def test_validation_assigns_one_outcome_and_first_rejection_reason(spark):
    # The malformed payloads are synthetic test data.
    duplicate_source_json = '{"record_source": "other", ' + json.dumps(payload())[1:]
    cases = [
        (None, "{", "skipped", None),
        ("123", None, "skipped", None),
        ("", payload(), "accepted", None),
        (
            b"\xff",
            json.dumps(payload(title="?")).encode().replace(b"?", b"\xff"),
            "accepted",
            None,
        ),
        ("k", payload(sale_date=None) | {"extra": {"lot": 1}}, "accepted", None),
        ("k", payload() | {"record_source": "mutual\nart"}, "accepted", None),
        ("k", duplicate_source_json, "accepted", None),
        ("12\n", None, "rejected", "no_value"),
        ("k", "", "rejected", "bad_json"),
        ("k", drop_field(payload(), "record_source"), "rejected", "missing_field"),
        ("k", {"record_source": None}, "rejected", "unknown_source"),
        ("k", payload() | {"record_source": "Artsy"}, "rejected", "unknown_source"),
        (
            "k",
            drop_field(payload(sale_date="?"), "lot") | {"Lot": 1},
            "rejected",
            "missing_field",
        ),
        ("k", payload(sale_date="\n"), "rejected", "bad_date"),
    ]
    messages = [
        make_message(msg_id, value, key)
        for msg_id, (key, value, *_) in enumerate(cases)
    ]
    validated_df = validate_messages(frame(spark, messages, MESSAGE_SCHEMA))
    expected = [(msg_id, *case[2:]) for msg_id, case in enumerate(cases)]
    assert to_multiset(
        validated_df.select("msg_id", "outcome", "reason")
    ) == to_multiset(expected)


def test_recovery_stages_recoverable_messages_and_leaves_others_quarantined(spark):
    # The malformed payloads are synthetic test data.
    messages = [
        make_message(1, payload("artsy") | {"record_source": " Artsy "}),
        make_message(2, drop_field(payload(), "lot")),
        make_message(3, payload(sale_date="2021-03-09 10:00")),
        make_message(4, payload(sale_date="2021-02-30")),
        make_message(5, b"\xff{"),
        make_message(6, drop_field(payload(), "record_source")),
    ]
    quarantine = create_scratch_table(spark, "quarantine", QUARANTINE_SCHEMA)
    staging = create_scratch_table(spark, "staging", RECOVERED_SCHEMA)
    quarantine.replace(bad_messages(frame(spark, messages, MESSAGE_SCHEMA)))

    recover_quarantined(quarantine, staging)

    staged_df = staging.read().select(
        "msg_id", "reason", "record_source", "lot", "sale_date"
    )
    assert to_multiset(staged_df) == to_multiset(
        [
            (1, "unknown_source", "artsy", "7", "2021-03-05"),
            (2, "missing_field", "mutualart", "", "2021-03-05"),
            (3, "bad_date", "mutualart", "7", "2021-03-09"),
            (4, "bad_date", "mutualart", "7", "null"),
        ]
    )
    expected_quarantined = [
        messages[4] | {"reason": "bad_json"},
        messages[5] | {"reason": "missing_field"},
    ]
    assert to_multiset(quarantine.read()) == to_multiset(expected_quarantined)


def test_conform_to_schema_reorders_columns_and_raises_on_missing_column(spark):
    df = frame(spark, [record()])
    assert conform_to_schema(df.select(*reversed(RECORD_COLUMNS))).columns == list(
        RECORD_COLUMNS
    )
    with pytest.raises(ValueError, match="edition"):
        conform_to_schema(df.drop("edition"))
