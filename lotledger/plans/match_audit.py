"""Match rule audit reports: ambiguous matches, near misses, key skew and accuracy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
)

from lotledger.functions.dates import real_date
from lotledger.functions.text import all_known, fingerprint, is_subset, word_set
from lotledger.operators.frames import count_copies
from lotledger.operators.matching import (
    STRICT_RULE,
    MatchRule,
    match_join,
    weighted_match_join,
)
from lotledger.plans.merge import PAIR_DISPLAY_COLUMNS, format_match_pairs
from lotledger.schema import (
    ARTIST,
    MATCH_COLUMNS,
    MATCH_KEYS,
    MATCH_TEXT_COLUMNS,
    PAIR_FIELDS,
)
from lotledger.sources.dataset import Dataset

# Match rules evaluated against manual review labels.
SCORED_RULES = {
    "key_only": MatchRule(texts=()),
    "one_way": STRICT_RULE,
    "either_way": MatchRule(either_way=True),
}


def find_fan_out_keys(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the match keys where a row has multiple matches, with row and pair counts.

    Rows with identical match columns have the same matches, so each side is pre-aggregated to
    distinct values and their counts before the join.
    """
    matches = match_join(
        count_copies(target, *MATCH_COLUMNS), count_copies(staged, *MATCH_COLUMNS)
    )

    def build_side_struct(side: str, other_side: str) -> Column:
        return struct(
            lit(side).alias("side"),
            *(col(f"{side}_{name}").alias(name) for name in MATCH_COLUMNS),
            col(f"{side}_copies").alias("copies"),
            col(f"{other_side}_copies").alias("matches"),
        )

    def when_side(side: str, expr: str) -> Column:
        return when(col("side") == side, F.expr(expr))

    side_structs = array(
        build_side_struct("target", "staged"), build_side_struct("staged", "target")
    )
    return (
        matches.select(inline(side_structs))
        .groupBy("side", *MATCH_COLUMNS, "copies")
        .agg(F.sum("matches").alias("matches"))
        .groupBy(*MATCH_KEYS)
        .agg(
            F.sum(when_side("target", "copies")).alias("target_rows"),
            F.sum(when_side("staged", "copies")).alias("staged_rows"),
            F.sum(when_side("target", "copies * matches")).alias("pairs"),
            F.max(when_side("target", "matches")).alias("most_per_target"),
            F.max(when_side("staged", "matches")).alias("most_per_staged"),
        )
        .filter("most_per_target > 1 OR most_per_staged > 1")
    )


def find_name_mismatches(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Report house or sale name pairs that share a known key but fail word containment, and why."""

    def unpivot_names(records: DataFrame) -> DataFrame:
        texts = records.filter(all_known(*MATCH_KEYS)).unpivot(
            list(MATCH_KEYS), list(MATCH_TEXT_COLUMNS), "column_name", "text"
        )
        return texts.dropna(subset="text")

    same_column_rule = MatchRule(keys=(*MATCH_KEYS, "column_name"), texts=())
    target_words = word_set("target_text")
    staged_words = word_set("staged_text")
    return (
        weighted_match_join(
            unpivot_names(target), unpivot_names(staged), rule=same_column_rule
        )
        .filter("target_text != staged_text")
        .groupBy(
            col("target_column_name").alias("column_name"), "target_text", "staged_text"
        )
        .agg(F.sum("weight").alias("pairs"))
        .withColumn(
            "missing_words", array_join(array_except(staged_words, target_words), " ")
        )
        .withColumn("reverse_holds", is_subset(target_words, staged_words))
        .filter(col("missing_words") != "")
    )


def find_near_date_matches(
    target: DataFrame, staged: DataFrame, max_days: int = 7
) -> DataFrame:
    """Return unmatched staged lots that would match with a date tolerance of ``max_days``.

    Dates are bucketed by the width of the search window, so each staged lot joins at most two
    buckets. Lots with a match on the exact date are already matched and are excluded.
    """

    def select_dated_lots(records: DataFrame) -> DataFrame:
        lots = records.select(
            *MATCH_COLUMNS, unix_date(real_date("sale_date")).alias("day")
        )
        return lots.dropna()

    def date_bucket(offset_days: int) -> Column:
        return floor((col("day") + offset_days) / (2 * max_days + 1))

    candidates = weighted_match_join(
        select_dated_lots(target).withColumn("period", date_bucket(0)),
        select_dated_lots(staged).withColumn(
            "period", explode(sequence(date_bucket(-max_days), date_bucket(max_days)))
        ),
        rule=MatchRule(keys=(ARTIST, "lot", "period")),
    )
    shift_days = col("target_day") - col("staged_day")
    sort_key = struct(
        F.abs(shift_days), shift_days.alias("shift_days"), "target_sale_date"
    )
    return (
        candidates.filter(F.abs(shift_days) <= max_days)
        .groupBy(*(col(f"staged_{name}").alias(name) for name in MATCH_COLUMNS))
        .agg(F.min(sort_key).alias("nearest"))
        .select(*MATCH_COLUMNS, "nearest.target_sale_date", "nearest.shift_days")
        .filter("shift_days != 0")
    )


def top_keys_by_pair_count(
    target: DataFrame, staged: DataFrame, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` match keys by candidate pair count, ranked from 1."""
    all_keys = target.select(*MATCH_KEYS, lit(True).alias("is_stored")).union(
        staged.select(*MATCH_KEYS, lit(False))
    )
    sort_order = [desc("candidate_pairs"), *MATCH_KEYS]
    top_keys = (
        all_keys.dropna()
        .groupBy(*MATCH_KEYS)
        .agg(
            count_if("is_stored").alias("target_rows"),
            count_if(~col("is_stored")).alias("staged_rows"),
        )
        .withColumn("candidate_pairs", col("target_rows") * col("staged_rows"))
        .filter("candidate_pairs > 0")
        .orderBy(*sort_order)
        .limit(top_n)
    )
    # The unpartitioned window is safe because it runs after the limit.
    return top_keys.select(
        row_number().over(Window.orderBy(*sort_order)).alias("key_rank"),
        "*",
        (~all_known(*MATCH_KEYS)).alias("has_placeholder"),
    )


def score_rules(reviews: DataFrame) -> DataFrame:
    """Compute each scored rule's confusion matrix, precision and recall on the labelled pairs."""
    pairs = reviews.withColumnsRenamed(
        {
            f"{side}_{alias}": f"{side}_{name}"
            for side in ("target", "staged")
            for alias, name in PAIR_FIELDS.items()
        }
    )
    actual = col("same_lot")

    def build_confusion_matrix(name: str, rule: MatchRule) -> Column:
        predicted = rule.accepts()
        return struct(
            lit(name).alias("rule_name"),
            count_if(predicted & actual).alias("true_positives"),
            count_if(predicted & ~actual).alias("false_positives"),
            count_if(~predicted & actual).alias("false_negatives"),
            count_if(~predicted & ~actual).alias("true_negatives"),
        )

    scores = array(
        *(build_confusion_matrix(name, rule) for name, rule in SCORED_RULES.items())
    )
    return (
        pairs.agg(scores.alias("scores"))
        .select(inline("scores"))
        .selectExpr(
            "*",
            "try_divide(true_positives, true_positives + false_positives) AS match_precision",
            "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
        )
    )


def sample_pairs(
    target: DataFrame, staged: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Sample distinct matching pairs uniformly, stratified by source combination.

    Pairs are ranked by a seeded content hash, so the sample is independent of row order. Spark
    also applies the row number limit before the shuffle, so no stratum is shuffled in full.
    """
    display_columns = [*MATCH_KEYS, *PAIR_DISPLAY_COLUMNS.values()]
    matches = weighted_match_join(
        target.select(display_columns), staged.select(display_columns)
    )
    pairs = format_match_pairs(matches).distinct()
    source_columns = ["target_source", "staged_source"]
    detail_columns = [name for name in pairs.columns if name not in source_columns]
    # Use a struct as the join key so that strata with a NULL source still match.
    pairs = pairs.withColumn("stratum", struct(*source_columns))
    sizes = pairs.groupBy("stratum").agg(count("*").alias("stratum_pairs"))
    window = Window.partitionBy("stratum").orderBy(
        fingerprint(lit(seed), "stratum", *detail_columns)
    )
    sampled = pairs.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= per_stratum
    )
    return sampled.join(sizes, "stratum").select(
        *source_columns, "draw", "stratum_pairs", *detail_columns
    )


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lots whose matches are not one-to-one, where a merge duplicates or mixes records."""
    dataset = Dataset(spark, data_dir)
    return find_fan_out_keys(dataset.target(), dataset.staging())


def near_miss_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return house and sale name variants that prevent records of the same lot from matching."""
    dataset = Dataset(spark, data_dir)
    return find_name_mismatches(dataset.target(), dataset.staging())


def date_shifted_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched staged lots that would match with a one-week sale date tolerance."""
    dataset = Dataset(spark, data_dir)
    return find_near_date_matches(dataset.target(), dataset.staging())


def match_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 match keys with the most comparisons, such as lots with no number or date."""
    dataset = Dataset(spark, data_dir)
    return top_keys_by_pair_count(dataset.target(), dataset.staging())


def match_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the match rule and two looser variants against manual review labels."""
    return score_rules(Dataset(spark, data_dir).reviews())


def sample_matches_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a uniform, reproducible sample of 50 matches per source combination for review."""
    dataset = Dataset(spark, data_dir)
    return sample_pairs(dataset.target(), dataset.staging())
