"""Generate fuzz input tables from small pools of edge-case values to force varied row collisions.

All values are synthetic, and the malformed ones are intentional.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from lotledger.providers import PROVIDER_NAMES, PROVIDERS
from lotledger.schema import PAIR_FIELDS
from tests.support import START, make_message, payload, write_tables

_MISSING = [None, "null", ""]

STORED_VALUES = {
    "record_source": ["artsy", "mutualart"] * 4 + ["Artsy", "manual"],
    "artfacts_artist_id": ["7"] * 12
    + ["007", "8", "9", "0", "7.0", "pending", "2147483648"],
    "source_artist_id": ["a", "b", "c", "A"],
    "artfacts_artist_name": ["Ida Voss", "IDA VOSS", "  "],
    "title": [
        "Red Boat at Dusk",
        "red boat, at dusk (study)",
        "RED BOAT AT DUSK",
        "秋江图",
        "?",
    ]
    * 2,
    "artwork_created_date": ["1931"] * 6 + ["circa 1931"],
    "medium": ["oil on canvas", "Oil", "etching on paper", "bronze, painted", "…"],
    "dimension": ["30 x 40 cm", "Sheet: 3,5 x 4 x 5 mm", "30 x\n40 cm", "12 x 16 in"],
    "edition": ["1/5", "2/5"],
    "estimate_price": [
        "US$900 - US$1,200",
        "US$800–US$700",
        "US$50",
        "US$1 – US$2",
        "US$0",
    ],
    "realized_price": [
        "US$1,000",
        "US$250",
        "US$0",
        "US$007",
        "US$250 - US$00",
        "Not sold",
    ]
    * 2,
    "lot": ["12"] * 8 + ["012", "13", "14", "Lot 12A"],
    "auction_sale_organization": [
        *[
            "Alder",
            "alder, ALDER",
            "Alder & Finch",
            "Finch Alder",
            "Finch",
            "Alder Rooms",
        ]
        * 2,
        *["Álder", "Álder", "***", "1900"],
    ],
    "sale_date": [
        *["2021-03-05"] * 5,
        *["2021-03-02", "2021-03-08", "2021-03-12", "2021-03-13", "2020-12-31"],
        *["2021-02-30", "05 Mar 2021", "2021-3-5", "0000-01-01"],
    ],
    "category": ["painting", "print"],
    "auction_sale_title": [
        "Spring",
        "Spring Sale",
        "sale spring",
        "Spring Sale II",
        "–",
    ]
    * 2,
    "location": ["Brawont", " "],
    "converted_dimension": ["30 x 40cm"] * 6
    + ["Sheet3.5 x 4 x 5mm", "0.8 x 1m", "30 x 40 x cm"],
}

SCRAPED_VALUES = STORED_VALUES | {
    "artfacts_artist_id": ["7"] * 9 + ["007", "8"],
    "title": ["Red Boat"] * 6 + ["Red\nBoat", "boat, RED", "\n"],
    "dimension": [
        *STORED_VALUES["dimension"],
        "30 1/2 x 40 cm",
        "1,200 X 800 mm",
        "Tray 5 cm",
    ],
    "estimate_price": ["US$900 - 1,200"] * 3
    + ["£ 1,500.50–2,000", "HK$25000", "1-2-3", "12 EUR"],
    "realized_price": ["US$1,000"] * 3
    + ["$25000", "CHF\n1,000", "¥5", "Not sold", "1,00"],
    "lot": ["12"] * 5 + ["Lot 1-2A", "#013", "１２"],
    "sale_date": [
        *["05 Mar 2021", "mar 05, 2021 ", "2021-03-05T23:59:59.000Z"] * 4,
        *["01 Mar 2021 - Mar 08, 2021", "31 Feb 2021", "05 Mar 2021 - "],
        *["5 Mar 2021", "2021-03-05", "2021-02-30 noon", "05 MAR 2021"],
    ],
}


def draw(rng: random.Random, choices_by_column: dict[str, list]) -> dict:
    """Sample one value per column, occasionally choosing a missing value."""
    return {
        name: rng.choice(choices + _MISSING)
        for name, choices in choices_by_column.items()
    }


def generate_fuzz_records(rng: random.Random, count: int) -> list[dict]:
    """Generate stored records, about a sixth of which are exact duplicates."""
    records = [draw(rng, STORED_VALUES) for _ in range(count)]
    return records + rng.choices(records, k=count // 5)


def write_fuzz_tables(folder: Path, seed: int = 1) -> str:
    """Write all input tables, with up to a few hundred rows each, and return the directory path."""
    rng = random.Random(seed)
    dumps = {
        provider.dump_table: [
            {
                "scrape_id": scrape_id,
                **payload(provider.name, **draw(rng, SCRAPED_VALUES)),
            }
            for scrape_id in rng.sample(range(1000), 120)
        ]
        for provider in PROVIDERS
    }
    return write_tables(
        folder,
        lot_messages=_generate_fuzz_messages(rng, 400),
        merged_auction_record=generate_fuzz_records(rng, 300),
        incoming_auction_record=generate_fuzz_records(rng, 150),
        match_reviews=[
            _generate_fuzz_review(rng, review_id) for review_id in range(200)
        ],
        consumer_offsets=[
            (0, 300, START),
            (0, 100, START + timedelta(days=1)),
            (1, 50, START),
            (1, 200, START),
            (1, 200, START),
            (5, 10, START),
        ],
        **dumps,
    )


def _generate_fuzz_messages(rng: random.Random, count: int) -> list[dict]:
    values = [_generate_fuzz_payload(rng) for _ in range(count)]
    values += rng.choices(values, k=count // 5)
    keys = ["artist-7"] * 14 + ["artist-8", None, "12", "12\n", "", "٤٢"]
    return [
        make_message(
            msg_id,
            value,
            key=rng.choice(keys),
            partition=rng.randrange(3),
            days=rng.choice([0, 7, 14, 30, 31, 38, 91]),
            minutes=rng.choice([0, 0, 30, 60, 91, 1439]),
        )
        for msg_id, value in enumerate(values)
    ]


def _generate_fuzz_payload(rng: random.Random) -> str | None:
    fields = payload(rng.choice(PROVIDER_NAMES), **draw(rng, SCRAPED_VALUES))
    text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.75:
        return text
    dropped_field = rng.choice(list(fields))
    extra_fields = {"flags": ["a", 1.5], "fetch": {"ok": True}, "new": False}
    mutated = [
        fields | {"artfacts_artist_id": 7, **extra_fields},
        fields
        | {"record_source": rng.choice([None, 3, " ARTSY ", "art\nsy", "other"])},
        {name: value for name, value in fields.items() if name != dropped_field},
    ]
    malformed = [
        None,
        "",
        "{}",
        text[:-9],
        f"[{text}]",
        text + "}",
        text.replace('"', "'"),
    ]
    return rng.choice([*map(json.dumps, mutated * 4), *malformed])


def _generate_fuzz_review(rng: random.Random, review_id: int) -> dict:
    target = draw(rng, STORED_VALUES)
    other = draw(rng, STORED_VALUES)
    staged = {
        name: rng.choice([value, value, other[name]]) for name, value in target.items()
    }
    return {
        "review_id": review_id,
        "reviewed_at": START + timedelta(days=rng.choice([0, 60, 61, 80])),
        **{f"target_{field}": target[name] for field, name in PAIR_FIELDS.items()},
        **{f"staged_{field}": staged[name] for field, name in PAIR_FIELDS.items()},
        "same_lot": rng.choice([True, False, None]),
    }
