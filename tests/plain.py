"""Brute-force Python reference implementations of the size parsing, matching and grouping rules."""

import re

import regex

from lotledger.operators.matching import STRICT_RULE, MatchRule

# Reference pattern for consecutive sizes in free text: a label, two or three numbers and a unit.
SIZE_PATTERN = (
    r"(\b([A-Za-z' .]* ?)?.*?(\d*(?:[.,]\d+)?)\s*[x×by]\s*(\d*(?:[.,]\d+)?)"
    r"(?:\s*[x×by]\s*(\d*(?:[.,]\d+)?))?\s*(cm|mm|m)\b)+"
)


def extract_metric_size(text: str) -> str:
    """Extract the metric size from cleaned text in compact form, using a backtracking regex."""
    match = re.search(
        SIZE_PATTERN.replace(r"\d", r"(?a:\d)").replace(r"\s", r"(?a:\s)"), text
    )
    if match is None:
        return "null"
    label, *numbers, unit = match.groups()[1:]
    size = (label or "") + numbers[0]
    for previous, number in zip(numbers, numbers[1:]):
        if number is not None:
            size += (" x " if previous[:1].isdigit() else "") + number
    return (size + unit).strip().replace("null", "").replace(",", ".")


def words(text: str) -> frozenset[str]:
    """Return the set of lowercase alphanumeric tokens in the text."""
    return frozenset(regex.findall(r"[\p{L}\p{N}]+", text.lower()))


def is_match(stored: dict, staged: dict, rule: MatchRule = STRICT_RULE) -> bool:
    """Return whether two records match under the given rule."""
    if any(
        row[name] is None for row in (stored, staged) for name in rule.keys + rule.texts
    ):
        return False

    def normalize_key(row: dict, name: str):
        is_numeric = name in rule.numeric_keys and regex.fullmatch("[0-9]+", row[name])
        return int(row[name]) if is_numeric else row[name]

    def tokens_match(name: str) -> bool:
        stored_tokens = words(stored[name])
        staged_tokens = words(staged[name])
        return stored_tokens >= staged_tokens or (
            rule.either_way and stored_tokens <= staged_tokens
        )

    keys_match = all(
        normalize_key(stored, name) == normalize_key(staged, name) for name in rule.keys
    )
    return keys_match and all(map(tokens_match, rule.texts))


def merge(stored: dict, staged: dict) -> dict:
    """Merge a matched pair of records according to the survivorship rules."""
    coalesced = {
        name: staged[name] if value is None else value for name, value in stored.items()
    }
    if stored["record_source"] == "artsy":
        merged = coalesced | {"source_artist_id": stored["source_artist_id"]}
    else:
        merged = stored | staged | {"edition": coalesced["edition"]}
    return merged | {
        n: stored[n] for n in ("artfacts_artist_id", "lot", "sale_date", "category")
    }


def upsert(target: list[dict], staged: list[dict]) -> list[dict]:
    """Upsert in three steps: join, replace matched rows, then insert rows that remain unmatched."""
    merged = [merge(old, new) for old in target for new in staged if is_match(old, new)]
    target = [
        old for old in target if not any(is_match(old, new) for new in staged)
    ] + merged
    return target + [
        new for new in staged if not any(is_match(old, new) for old in target)
    ]


def components(edges) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    groups: set[frozenset] = set()
    for edge in map(frozenset, edges):
        overlapping = {group for group in groups if group & edge}
        groups = groups - overlapping | {edge.union(*overlapping)}
    return groups
