"""An exact similarity self-join for word sets with a Jaccard similarity of at least 0.75.

Each set is assigned a few blocking keys (``cell``), once as the smaller and once as the larger set
of a pair, such that every similar pair shares a key:

* A set of up to six words is only similar to supersets with one or two extra words. Its blocking
  key is the set itself, and a larger set is keyed by the subsets that omit those extra words.
  Common words such as 'untitled' therefore produce no false candidates.
* Longer sets use prefix filtering: they are keyed by enough of their rarest words to ensure overlap
  (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", WWW 2008).

Candidate pairs are then verified on their full word sets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from lotledger.operators.skew import grid_salted_join, lookup_join
from lotledger.session import materialize

MIN_SIMILARITY = 0.75

# Derived from the similarity threshold: the smallest similar pair shares 3 of 4 words, and the
# smallest in which neither set contains the other shares 6 of 7 words each.
_MIN_WORDS = 3
_MAX_SUBSET_WORDS = 6


def find_similar_sets(word_sets: DataFrame, group_col: str) -> DataFrame:
    """Find pairs of distinct but similar ``words`` (sorted sets) within each ``group_col`` group.

    Returns the group, the two sets as space-joined strings ``form_a`` < ``form_b``, and their
    ``similarity``. No qualifying pair is missed.
    """
    word_sets = materialize(
        word_sets.select(group_col, "words")
        .distinct()
        .filter(F.size("words") >= _MIN_WORDS)
    )
    size = F.size("words")
    long_sets = materialize(
        _sort_words_by_frequency(word_sets.filter(size > _MAX_SUBSET_WORDS), group_col)
    )

    def build_index(side: str, subset_keys: Column, min_overlap: Column) -> DataFrame:
        prefix = F.slice("words", 1, (size - ceil(min_overlap) + 1).cast("int"))
        by_subset = word_sets.select(
            group_col, "words", explode(subset_keys).alias("cell")
        )
        by_prefix = long_sets.select(group_col, "words", explode(prefix).alias("cell"))
        hashed_key = {"cell": xxhash64("cell")}
        index = by_subset.withColumns(hashed_key).union(
            by_prefix.withColumns(hashed_key)
        )
        return index.withColumnRenamed("words", side)

    smaller = build_index(
        "smaller", when(size <= _MAX_SUBSET_WORDS, array("words")), size * 6 / 7
    )
    larger = build_index(
        "larger", _similar_subsets(col("words")), size * MIN_SIMILARITY
    )

    smaller_size = F.size("smaller")
    larger_size = F.size("larger")
    overlap = F.size(array_intersect("smaller", "larger"))
    similarity = overlap / (smaller_size + larger_size - overlap)
    forms = [array_join(sort_array(side), " ") for side in ("smaller", "larger")]
    return (
        grid_salted_join(smaller, larger, [group_col, "cell"])
        .filter(
            smaller_size.between(larger_size * MIN_SIMILARITY, larger_size)
            & (col("smaller") != col("larger"))
            & (
                overlap * (1 + MIN_SIMILARITY)
                >= (smaller_size + larger_size) * MIN_SIMILARITY
            )
        )
        .select(
            group_col,
            least(*forms).alias("form_a"),
            greatest(*forms).alias("form_b"),
            similarity.alias("similarity"),
        )
        .distinct()
    )


def _similar_subsets(words: Column) -> Column:
    """Return the subsets of up to six words that are similar to ``words``."""

    def leave_one_out(subset: Column) -> Column:
        return transform(subset, lambda word: array_remove(subset, word))

    leave_two_out = array_distinct(
        flatten(transform(leave_one_out(words), leave_one_out))
    )
    size = F.size(words)
    return when(
        size.between(_MIN_WORDS + 1, _MAX_SUBSET_WORDS + 1), leave_one_out(words)
    ).when(size == _MAX_SUBSET_WORDS + 2, leave_two_out)


def _sort_words_by_frequency(word_sets: DataFrame, group_col: str) -> DataFrame:
    """Sort each set's words by how many sets in the group contain them, rarest first."""
    with_ids = word_sets.withColumn(
        "set_id", unhex(sha2(array_join("words", " "), 256))
    )
    words = with_ids.select(group_col, "set_id", explode("words").alias("word"))
    with_counts = lookup_join(
        words, words.groupBy(group_col, "word").count(), [group_col, "word"], "inner"
    )
    # Each collected list only holds the words of a single set.
    sorted_words = sort_array(collect_list(struct("count", "word")))["word"]
    return (
        with_counts.groupBy(group_col, "set_id")
        .agg(sorted_words.alias("words"))
        .drop("set_id")
    )
