"""Exact set containment join that uses an inverted index to avoid comparing all pairs.

Any superset of a set must contain that set's least frequent element, called its anchor. The
superset side is therefore indexed by every element and the subset side by its anchor only. An
equi-join on the index yields a small number of candidate pairs, each exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    when,
    xxhash64,
)

from lotledger.functions.text import all_of, is_subset
from lotledger.operators.frames import prefix_columns
from lotledger.operators.skew import grid_salted_join, lookup_join
from lotledger.session import materialize

# Anchor for empty sets. Every set on the superset side is also indexed under this value.
_WILDCARD = ""


def containment_join(
    supersets: DataFrame,
    subsets: DataFrame,
    keys: Sequence[str],
    sets: Sequence[str],
    either_way: bool = False,
) -> DataFrame:
    """Return distinct pairs with equal ``keys`` where each left set contains its right counterpart.

    ``sets`` lists non-NULL word set columns. With ``either_way``, containment may hold in either
    direction for each column. Returns ``keys`` and the set columns, prefixed ``whole_`` for
    ``supersets`` and ``part_`` for ``subsets``.
    """
    if not sets:
        return supersets.select(*keys).intersect(subsets.select(*keys))
    members = (
        supersets.select(*keys, *sets, lit(True).alias("is_whole"))
        .union(subsets.select(*keys, *sets, lit(False)))
        .distinct()
    )
    members = materialize(members.withColumn("member", monotonically_increasing_id()))
    anchors = _select_anchors(members, keys, sets, lit(either_way) | ~col("is_whole"))
    index = materialize(members.join(anchors, "member", "left"))
    directions = lit([False, True] if either_way else [False])
    entry_cols = []
    for name in sets:
        is_superset = col("is_whole") != col(f"{name}_reversed")
        anchor = coalesce(get(name, f"{name}_anchor"), lit(_WILDCARD))
        entries = when(is_superset, array_append(name, _WILDCARD)).otherwise(
            array(anchor)
        )
        index = index.withColumn(f"{name}_reversed", explode(directions))
        index = index.withColumn(f"{name}_entry", explode(entries))
        entry_cols += [f"{name}_reversed", f"{name}_entry"]
    # Put the hash first, because sorting is fastest with a high-cardinality leading column.
    index = index.withColumn("entry_hash", xxhash64(*keys, *entry_cols))
    join_keys = ["entry_hash", *keys, *entry_cols]

    def select_side(prefix: str, condition: str) -> DataFrame:
        return prefix_columns(
            index.filter(condition).select(*join_keys, *sets), prefix, keep=join_keys
        )

    candidates = grid_salted_join(
        select_side("whole_", "is_whole"),
        select_side("part_", "NOT is_whole"),
        join_keys,
    )
    return candidates.filter(all_of(map(_containment_condition, sets))).drop(
        "entry_hash", *entry_cols
    )


def _select_anchors(
    members: DataFrame, keys: Sequence[str], sets: Sequence[str], needs_anchor: Column
) -> DataFrame:
    """Return the position of each set's least frequent element, per ``member`` that needs anchors."""
    elements = (
        members.select("*", posexplode(array(*sets)).alias("set_no", "elements"))
        .select("*", posexplode("elements").alias("place", "element"))
        .withColumn("element", xxhash64(*keys, "set_no", "element"))
    )
    candidates = elements.filter(needs_anchor).select(
        "member", "set_no", "place", "element"
    )
    frequencies = lookup_join(
        candidates, elements.groupBy("element").count(), ["element"], "inner"
    )
    return frequencies.groupBy("member").agg(
        *(
            min_by("place", expr(f"if(set_no = {set_no}, count, NULL)")).alias(
                f"{name}_anchor"
            )
            for set_no, name in enumerate(sets)
        )
    )


def _containment_condition(name: str) -> Column:
    """Check containment in the index entry's direction. Equal sets match only in the forward one."""
    left_set = col(f"whole_{name}")
    right_set = col(f"part_{name}")
    return when(
        col(f"{name}_reversed"),
        (left_set != right_set) & is_subset(left_set, right_set),
    ).otherwise(is_subset(right_set, left_set))
