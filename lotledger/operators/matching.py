"""Join target and staged records that refer to the same lot.

Most keys have only a few rows and use a single equi-join that checks word containment for each
candidate pair. A hot key, such as a prolific artist's lots with no number or date, would cause
quadratic work in one task. Mild skew is handled by salting the same join. For heavier skew, hot-key
rows are reduced to their distinct word sets, matched through a containment index and joined back
with salting. All strategies return the same rows.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from lotledger.functions.text import (
    all_of,
    contains_all_words,
    fingerprint,
    all_not_null,
    without_leading_zeros,
    word_set,
)
from lotledger.operators.bundling import pack_text_columns, unpack_text_columns
from lotledger.operators.containment import containment_join
from lotledger.operators.frames import prefix_columns, union_all
from lotledger.operators.skew import (
    HotKeys,
    grid_salted_join,
    count_keys,
    hot_keys_from_counts,
    lookup_join,
    equi_join,
    salted_join,
)
from lotledger.schema import ARTIST, MATCH_KEYS, MATCH_TEXT_COLUMNS, SHORT_COLUMNS
from lotledger.session import materialize

JoinType = Literal["inner", "left", "full", "left_anti", "right_anti"]

# Join on a single hash of the keys, which sorts faster than three strings. The rule then compares
# the actual keys, so a hash collision costs an extra comparison but never causes a false match.
_MATCH_KEY = "match_key"
# Column holding a row's key range ID when the rule uses range partitioning.
KEY_RANGE = "key_range"


@dataclass(frozen=True)
class MatchRule:
    """Rows match when ``keys`` are equal and the target's ``texts`` contain all staged words.

    ``numeric_keys`` ignore leading zeros. With ``either_way``, a staged text may contain all of the
    target's words instead. A row with NULL in any compared column never matches.
    """

    keys: tuple[str, ...] = MATCH_KEYS
    texts: tuple[str, ...] = MATCH_TEXT_COLUMNS
    numeric_keys: tuple[str, ...] = ()
    either_way: bool = False
    ranges: int = 0

    def in_ranges(self, num_ranges: int) -> "MatchRule":
        """Return a range-partitioned copy of this rule, for data without hot keys.

        Each key must have a ``key_range`` below ``num_ranges``. Each range maps to one partition,
        and the partitioning is preserved across all joins and aggregations on the keys.
        """
        return replace(self, keys=(*self.keys, KEY_RANGE), ranges=num_ranges)

    def place(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by key range if the rule uses range partitioning."""
        if not self.ranges:
            return rows
        short_cols = [
            name
            for name, dtype in rows.dtypes
            if name in SHORT_COLUMNS and dtype == "string"
        ]
        partitioned = unpack_text_columns(
            pack_text_columns(rows, short_cols).repartitionById(self.ranges, KEY_RANGE),
            short_cols,
        )
        # Use a sort-merge join, as Spark would lose track of the partitioning after a broadcast join.
        return partitioned.select(rows.columns).hint("merge")

    def key_values(self, prefix: str = "") -> list[Column]:
        """Return the normalized key expressions for the columns with the given prefix."""
        values = {name: col(prefix + name) for name in self.keys}
        values |= {
            name: without_leading_zeros(values[name]) for name in self.numeric_keys
        }
        return list(values.values())

    def key_hash(self, prefix: str = "") -> Column:
        """Return a hash of the normalized keys."""
        return xxhash64(*self.key_values(prefix))

    def join_key(self, side: str, prefix: str = "") -> Column:
        """Return the hashed join key. Rows with NULLs cannot match and are spread to avoid skew."""
        match_cols = [prefix + name for name in self.keys + self.texts]
        salted_hash = xxhash64(lit(side), *match_cols)
        return when(all_not_null(*match_cols), self.key_hash(prefix)).otherwise(
            salted_hash
        )

    def accepts(self) -> Column:
        """Return the match condition for a joined pair of target and staged rows. Never NULL."""

        def words_match(name: str) -> Column:
            target_col = f"target_{name}"
            staged_col = f"staged_{name}"
            forward = contains_all_words(target_col, staged_col)
            return (
                forward | contains_all_words(staged_col, target_col)
                if self.either_way
                else forward
            )

        equal_keys = map(
            operator.eq, self.key_values("target_"), self.key_values("staged_")
        )
        is_match = coalesce(
            all_of([*equal_keys, *map(words_match, self.texts)]), lit(False)
        )
        if not self.ranges:
            return is_match
        # Keep this predicate separate so Spark treats it as an equi-join key and skips the shuffle.
        return (col(f"target_{KEY_RANGE}") == col(f"staged_{KEY_RANGE}")) & is_match


STRICT_RULE = MatchRule()
RELAXED_RULE = MatchRule(numeric_keys=(ARTIST, "lot"), either_way=True)


def match_join(
    target: DataFrame,
    staged: DataFrame,
    how: JoinType = "inner",
    rule: MatchRule = STRICT_RULE,
    shrink: Callable[[DataFrame, str], DataFrame] = lambda rows, side: rows,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join target rows (left) to the staged rows (right) that match them.

    Columns are prefixed ``target_`` and ``staged_``. ``in_target`` and ``in_staged`` are true
    where that side is present and NULL otherwise. Both inputs are scanned more than once, so
    they should be materialized tables or cheap views over them.

    Callers that aggregate the result can pass ``shrink(rows, side)`` to pre-aggregate each side's
    prefixed rows. It is only applied to rows matched through the containment index, where it is
    worth the cost. Pass ``counts`` from :func:`count_match_keys` to avoid recomputing them.
    """
    target = rule.place(target)
    staged = rule.place(staged)
    target = _with_match_key(target, "target", rule)
    staged = _with_match_key(staged, "staged", rule)
    if rule.ranges:
        return _join_directly(target, staged, how, rule)
    hot_keys = hot_keys_from_counts(
        [_MATCH_KEY],
        count_keys([_MATCH_KEY], target, staged) if counts is None else counts,
    )
    if hot_keys is None or hot_keys.mild:
        return _join_directly(target, staged, how, rule, hot_keys)
    (target, hot_target), (staged, hot_staged) = hot_keys.split(target), hot_keys.split(
        staged
    )
    hot_target = shrink(hot_target, "target")
    hot_staged = shrink(hot_staged, "staged")
    return _join_directly(target, staged, how, rule).unionByName(
        _join_via_word_set_index(hot_target, hot_staged, how, rule, hot_keys.rows)
    )


def count_match_keys(
    target: DataFrame, staged: DataFrame, rule: MatchRule, gather: Sequence[str] = ()
) -> DataFrame:
    """Count keys so :func:`match_join` can choose a strategy. ``gather`` takes prefixed names."""
    target = _with_match_key(target, "target", rule)
    staged = _with_match_key(staged, "staged", rule)
    return count_keys([_MATCH_KEY], target, staged, gather)


def find_hot_match_keys(counts: DataFrame) -> HotKeys | None:
    """Return the hot keys in the output of :func:`count_match_keys`, or None if there are none."""
    return hot_keys_from_counts([_MATCH_KEY], counts)


def split_by_hot_keys(
    rows: DataFrame, side: str, rule: MatchRule, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Split one side into (regular, hot) rows using the result of :func:`find_hot_match_keys`."""
    regular_rows, hot_rows = hot_keys.split(
        rows.withColumn(_MATCH_KEY, rule.join_key(side))
    )
    return regular_rows.drop(_MATCH_KEY), hot_rows.drop(_MATCH_KEY)


def weighted_match_join(
    target: DataFrame,
    staged: DataFrame,
    how: JoinType = "inner",
    rule: MatchRule = STRICT_RULE,
) -> DataFrame:
    """Run an inner or outer :func:`match_join` where each row represents ``weight`` identical rows.

    Large groups of exact duplicates are counted rather than paired, which is enough for reporting.
    """
    joined = match_join(
        target.withColumn("copies", lit(1)),
        staged.withColumn("copies", lit(1)),
        how,
        rule,
        shrink=_sum_duplicate_counts,
    )
    weight = expr("coalesce(target_copies, 1L) * coalesce(staged_copies, 1L)")
    return joined.withColumn("weight", weight).drop("target_copies", "staged_copies")


def unmatched_target(
    target: DataFrame,
    staged: DataFrame,
    rule: MatchRule = STRICT_RULE,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the target rows that have no staged match, unchanged."""
    projected_staged = staged.select(*rule.keys, *rule.texts)
    unmatched = match_join(target, projected_staged, "left_anti", rule, counts=counts)
    return unmatched.drop("in_target").toDF(*target.columns)


def find_unmatched_staged(
    target: DataFrame, staged: DataFrame, rule: MatchRule = STRICT_RULE
) -> DataFrame:
    """Return the staged rows that have no target match, unchanged."""
    projected_target = target.select(*rule.keys, *rule.texts)
    return (
        match_join(projected_target, staged, "right_anti", rule)
        .drop("in_staged")
        .toDF(*staged.columns)
    )


def _sum_duplicate_counts(rows: DataFrame, side: str) -> DataFrame:
    count_col = f"{side}_copies"
    return rows.groupBy(rows.drop(count_col).columns).agg(
        F.sum(count_col).alias(count_col)
    )


def _key_names(rule: MatchRule) -> list[str]:
    return [f"key_{name}" for name in rule.keys]


def _with_match_key(rows: DataFrame, side: str, rule: MatchRule) -> DataFrame:
    """Prefix the columns with ``side`` and add its presence flag and join key."""
    key = rule.join_key(side, f"{side}_")
    return prefix_columns(rows, f"{side}_").withColumns(
        {f"in_{side}": lit(True), _MATCH_KEY: key}
    )


def _join_directly(
    target: DataFrame,
    staged: DataFrame,
    how: JoinType,
    rule: MatchRule,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    left, right = target, staged
    if how == "right_anti":
        left, right, how = staged, target, "left_anti"
    if hot_keys is None:
        return equi_join(left, right, [_MATCH_KEY], rule.accepts(), how).drop(
            _MATCH_KEY
        )
    return salted_join(left, right, hot_keys, rule.accepts(), how).drop(_MATCH_KEY)


def _join_via_word_set_index(
    target: DataFrame,
    staged: DataFrame,
    how: JoinType,
    rule: MatchRule,
    at_most: int | None,
) -> DataFrame:
    """Match distinct word sets with a containment join, then join back to the original rows."""
    keys = _key_names(rule)
    set_cols = [f"words_{name}" for name in rule.texts]
    target = _with_match_signature(target, "target", rule)
    staged = _with_match_signature(staged, "staged", rule)
    matched_sets = containment_join(
        target.dropna(subset="target_signature"),
        staged.dropna(subset="staged_signature"),
        keys,
        set_cols,
        rule.either_way,
    )
    signature_pairs = materialize(
        matched_sets.select(
            fingerprint(*keys, *(f"whole_{name}" for name in set_cols)).alias(
                "target_signature"
            ),
            fingerprint(*keys, *(f"part_{name}" for name in set_cols)).alias(
                "staged_signature"
            ),
        )
    )
    target = target.drop(*keys, *set_cols)
    staged = staged.drop(*keys, *set_cols)

    def find_unmatched(rows: DataFrame, signature_col: str) -> DataFrame:
        return lookup_join(
            rows,
            signature_pairs.select(signature_col).distinct(),
            [signature_col],
            "left_anti",
            at_most,
        )

    results = []
    if how in ("inner", "left", "full"):
        matched_target = grid_salted_join(target, signature_pairs, ["target_signature"])
        results.append(grid_salted_join(matched_target, staged, ["staged_signature"]))
    if how in ("left", "full", "left_anti"):
        results.append(find_unmatched(target, "target_signature"))
    if how in ("full", "right_anti"):
        results.append(find_unmatched(staged, "staged_signature"))
    return union_all(results).drop(
        *signature_pairs.columns, "target_row_no", "staged_row_no"
    )


def _with_match_signature(rows: DataFrame, side: str, rule: MatchRule) -> DataFrame:
    """Add word sets and a signature of all values used for matching, and materialize the result.

    The signature is NULL for rows that cannot match. A unique row ID lets salting distribute exact
    duplicates evenly. The input is rebalanced first, because hot-key rows may be sparse across a
    very large input or concentrated in a few of its files.
    """
    match_exprs = dict(zip(_key_names(rule), rule.key_values(f"{side}_")))
    match_exprs |= {f"words_{name}": word_set(f"{side}_{name}") for name in rule.texts}
    id_exprs = {
        f"{side}_signature": when(
            all_not_null(*match_exprs), fingerprint(*match_exprs)
        ),
        f"{side}_row_no": monotonically_increasing_id(),
    }
    return materialize(
        rows.drop(_MATCH_KEY)
        .hint("rebalance")
        .withColumns(match_exprs)
        .withColumns(id_exprs)
    )
