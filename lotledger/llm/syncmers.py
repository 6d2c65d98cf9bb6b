"""Document fingerprints from closed syncmers, in built-in functions only.

A k-mer is a run of k words. It is a closed syncmer if, of its inner runs of s words, the one with
the smallest hash lies at its start or end (Edgar, "Syncmers are more sensitive than minimizers",
PeerJ 2021). That depends on the k-mer alone, so a passage has the same anchors in any context.
About 2 / (k - s + 1) of the k-mers are anchors, and at least one of any k - s in a row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from lotledger.llm.frames import WHITESPACE, text_or_empty

# Thai, Lao, kana and Han are written without spaces, so each of their characters is a word.
_UNSPACED_SCRIPTS = r"\x{0E00}-\x{0EFF}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD = rf"[^{WHITESPACE}{_UNSPACED_SCRIPTS}]+|[{_UNSPACED_SCRIPTS}]"


def anchors(text: Column, k: int = 8, s: int = 2) -> Column:
    """The closed syncmers of a text in order, as an array of (``position`` in words, ``hash``).

    A text that has words but no syncmer gets one anchor for all its words. A text that is NULL or
    has no words gets none. Where inner runs tie for the smallest hash, one at an edge suffices.
    """
    if not 0 < s < k:
        raise ValueError("The inner length s must be from 1 to k - 1.")

    def from_words(words: Column) -> Column:
        def anchor(position: Column, length: Column | int) -> Column:
            run = F.slice(words, position + 1, length)
            return struct(position.alias("position"), xxhash64(run).alias("hash"))

        def from_positions(positions: Column) -> Column:
            whole = F.slice(array(anchor(lit(0), size(words))), 1, size(words))
            chosen = transform(positions, lambda position: anchor(position, k))
            return when(size(positions) > 0, chosen).otherwise(whole)

        positions = _let(
            _ngram_hashes(words, s),
            lambda inner: _closed_syncmer_positions(inner, k - s + 1),
        )
        return _let(positions, from_positions)

    return _let(regexp_extract_all(text_or_empty(text), lit(_WORD), 0), from_words)


def fingerprint(
    docs: DataFrame, text_col: str = "text", k: int = 8, s: int = 2
) -> DataFrame:
    """``docs`` with the :func:`anchors` of each whole text. Nothing is shuffled.

    Every row stays, repeated ones too, and a column named ``anchors`` is replaced. An empty table
    stays empty.
    """
    return docs.withColumn("anchors", anchors(col(text_col), k, s))


def likeness(first: Column, second: Column) -> Column:
    """The Jaccard index of two texts' anchor hashes: 1 if both have none."""
    ours, theirs = first["hash"], second["hash"]
    shared = array_intersect(ours, theirs)
    either = array_union(ours, theirs)
    return coalesce(try_divide(size(shared), size(either)), lit(1.0))


def matching_positions(first: Column, second: Column) -> Column:
    """Where two texts share an anchor, as an ordered array of (``first``, ``second``) positions.

    A passage in both shows as a run of matches with the same difference. An anchor that repeats
    within a text is matched at its earliest place.
    """

    def tagged(found: Column, place: Callable[[Column], Column]) -> Column:
        return transform(
            found, lambda a: struct(a["hash"], place(a["position"]).alias("at"))
        )

    def from_sorted(both: Column) -> Column:
        def match(left: Column, right: Column) -> Column:
            meet = (
                (left["hash"] == right["hash"]) & (left["at"] < 0) & (right["at"] >= 0)
            )
            places = struct(
                (-left["at"] - 1).alias("first"), right["at"].alias("second")
            )
            return when(meet, places)

        return sort_array(array_compact(zip_with(both, _shift(both, 1), match)))

    # The first text's places are negated, so the earliest places of both become neighbours.
    both = concat(tagged(first, lambda at: -at - 1), tagged(second, lambda at: at))
    return _let(sort_array(both), from_sorted)


def format_anchors(found: Column) -> Column:
    """Anchors as one text of ``position:hash`` items, with the hash in hexadecimal."""
    items = transform(found, lambda a: concat_ws(":", a["position"], F.hex(a["hash"])))
    return array_join(items, " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body's lambdas use it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _shift(values: Column, by: int) -> Column:
    return F.slice(values, by + 1, size(values))


def _ngram_hashes(words: Column, length: int) -> Column:
    """A hash of each run of ``length`` words."""
    hashes = transform(words, lambda word: xxhash64(word)) if length == 1 else words
    for by in range(1, length):
        hashes = zip_with(
            hashes, _shift(words, by), lambda run, word: xxhash64(run, word)
        )
    return F.slice(hashes, 1, greatest(size(words) - length + 1, lit(0)))


def _closed_syncmer_positions(values: Column, width: int) -> Column:
    """The starts of the windows of ``width`` values whose minimum is their first or last one."""

    def least_with(shifted_by: int) -> Callable[[Column], Column]:
        return lambda row: zip_with(
            row, _shift(row, shifted_by), lambda a, b: least(a, b)
        )

    # Window minima by doubling, which takes log(width) passes.
    minima, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        minima = _let(minima, least_with(step))
        covered = covered + step
    closed = zip_with(
        least_with(width - 1)(values), minima, lambda edge, low: edge == low
    )
    whole = F.slice(closed, 1, greatest(size(values) - width + 1, lit(0)))
    return array_compact(
        transform(whole, lambda is_closed, start: when(is_closed, start))
    )
