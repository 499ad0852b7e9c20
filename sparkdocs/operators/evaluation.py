"""Evaluate and tune relevance scoring against human ratings."""

import itertools
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkdocs.functions.scoring import SCORE_DECIMALS, score_desc
from sparkdocs.operators.explain import compute_pair_term_stats, term_score
from sparkdocs.plans.balance import join_skewed
from sparkdocs.plans.ordered import with_preceding_aggregates
from sparkdocs.plans.ranking import get_latest_per_key, top_rows
from sparkdocs.plans.scratch import materialize

EXAMPLE_COLUMNS = ("search_id", "doc_no", "label")


def label_pairs(ratings: DataFrame) -> DataFrame:
    """Deduplicate ratings and return each graded ``(search_id, doc_no)`` with its mean grade as ``label``."""
    graded = (
        ratings.where("grade IS NOT NULL")
        .select("rating_id", "search_id", "doc_no", "grade")
        .distinct()
    )
    return graded.groupBy("search_id", "doc_no").agg(F.avg("grade").alias("label"))


def score_examples(
    docs: DataFrame, requests: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Score the labelled pairs whose search and document exist. ``score`` is 0 if they share no terms."""
    term_stats, corpus = compute_pair_term_stats(docs, requests, label_pairs(ratings))
    return materialize(
        term_stats.groupBy(*EXAMPLE_COLUMNS).agg(
            F.sum(term_score(corpus)).alias("score")
        )
    )


def compute_ndcg(examples: DataFrame, k: int = 10) -> DataFrame:
    """Compute DCG and NDCG over the top ``k`` results of each search (Järvelin and Kekäläinen, 2002)."""
    gain = F.col("label") / F.log2(F.col("hit_rank") + 1)
    actual = top_rows(examples, ["search_id"], [score_desc()], ["doc_no"], k)
    ideal = top_rows(examples, ["search_id"], [F.desc("label")], ["doc_no"], k)
    return (
        examples.select("search_id", "doc_no")
        .unionByName(
            actual.select("search_id", gain.alias("actual")), allowMissingColumns=True
        )
        .unionByName(
            ideal.select("search_id", gain.alias("ideal")), allowMissingColumns=True
        )
        .groupBy("search_id")
        .agg(
            F.count("doc_no").alias("example_count"),
            F.sum("actual").alias("dcg"),
            F.when(
                F.sum("ideal") > 0, F.try_divide(F.sum("actual"), F.sum("ideal"))
            ).alias("ndcg"),
        )
    )


def find_best_min_scores(
    examples: DataFrame, docs: DataFrame, min_relevant_label: float = 2.0
) -> DataFrame:
    """Find the ``min_score`` threshold that maximises ``f1`` for each index with a relevant example."""
    score_counts = materialize(
        join_skewed(examples, docs.select("doc_no", "index_name"), ["doc_no"])
        .groupBy("index_name", F.round("score", SCORE_DECIMALS).alias("min_score"))
        .agg(
            F.count("*").alias("examples"),
            F.count_if(F.col("label") >= min_relevant_label).alias("good"),
        )
    )
    totals = score_counts.groupBy("index_name").agg(
        F.sum("examples").alias("example_count"), F.sum("good").alias("all_good")
    )
    running_counts = with_preceding_aggregates(
        score_counts,
        ["index_name"],
        [F.desc("min_score")],
        examples_above=(F.sum, F.col("examples")),
        good_above=(F.sum, F.col("good")),
    ).fillna(0, ["examples_above", "good_above"])
    thresholds = join_skewed(
        running_counts, totals.where("all_good > 0"), ["index_name"]
    ).selectExpr(
        "index_name",
        "min_score",
        "2 * (good_above + good) / (examples_above + examples + all_good) AS f1",
        "example_count",
    )
    return get_latest_per_key(thresholds, ["index_name"], F.struct("f1", "min_score"))


def compare_bm25_settings(
    docs: DataFrame,
    requests: DataFrame,
    ratings: DataFrame,
    k1_values: Sequence[float] = (0.6, 1.2, 2.0),
    b_values: Sequence[float] = (0.0, 0.4, 0.75, 1.0),
) -> DataFrame:
    """Grid-search BM25 settings, returning each one's ``agreement`` with the ratings and flagging the ``best``.

    Agreement is the fraction of differently labelled example pairs within a search in which the
    higher-labelled example scores higher; ties count half. All settings are scored in one pass.
    """
    grid = list(itertools.product(map(float, k1_values), map(float, b_values)))
    term_stats, corpus = compute_pair_term_stats(docs, requests, label_pairs(ratings))
    scores = F.array(
        *[F.round(F.sum(term_score(corpus, k1, b)), SCORE_DECIMALS) for k1, b in grid]
    )
    pair_counts = _count_ordered_pairs(
        materialize(term_stats.groupBy(*EXAMPLE_COLUMNS).agg(scores.alias("scores")))
    )
    totals = pair_counts.groupBy("setting").agg(
        *[F.sum(name).alias(name) for name in ("pair_count", "half_points")]
    )
    settings = docs.sparkSession.createDataFrame(
        pa.Table.from_pylist(
            [{"setting": i, "k1": k1, "b": b} for i, (k1, b) in enumerate(grid)]
        )
    )
    results = settings.join(totals, "setting", "left").selectExpr(
        "CAST(setting + 1 AS INT) AS setting_no",
        "k1",
        "b",
        "coalesce(pair_count, 0) AS pair_count",
        "try_divide(half_points, 2 * pair_count) AS agreement",
    )
    # There is only one row per setting, so it is safe to collect them into a single row with the best setting.
    best_setting = F.expr("max_by(setting_no, (agreement, -setting_no)) AS winner")
    collected = results.agg(
        F.collect_list(F.struct("*")).alias("results"), best_setting
    )
    return collected.select(F.inline("results"), "winner").selectExpr(
        *results.columns, "setting_no = winner AS best"
    )


def _count_ordered_pairs(examples: DataFrame) -> DataFrame:
    """Compute partial sums of ``pair_count`` and ``half_points`` per ``setting`` without enumerating pairs.

    Each search's distinct labels are encoded by rank in binary. Two different codes share a prefix and
    then differ at a bit that is 1 for the higher label, so each pair belongs to exactly one
    (bit, prefix) group. Within a group, a running count by score gives the number of lower-labelled
    examples that each higher-labelled example outscores.
    """
    # Each window partition holds only a search's distinct mean grades, regardless of its example count.
    search_window = Window.partitionBy("search_id")
    label_bits = (
        examples.select("search_id", "label")
        .distinct()
        .withColumn("code", F.row_number().over(search_window.orderBy("label")) - 1)
        .withColumn("top_code", F.max("code").over(search_window))
        .where("top_code > 0")
        .withColumn("bit", F.expr("explode(sequence(0, length(bin(top_code)) - 1))"))
        .selectExpr(
            "search_id",
            "label",
            "bit",
            "shiftright(code, bit + 1) AS lead",
            "getbit(code, bit) = 1 AS upper",
        )
    )
    group_keys = ["search_id", "setting", "bit", "lead"]
    score_counts = materialize(
        join_skewed(examples, label_bits, ["search_id", "label"])
        .select(
            "search_id",
            "bit",
            "lead",
            "upper",
            F.posexplode("scores").alias("setting", "score"),
        )
        .groupBy(*group_keys, "score")
        .agg(
            F.count_if("upper").alias("better"),
            F.count_if(~F.col("upper")).alias("worse"),
        )
    )
    running_counts = with_preceding_aggregates(
        score_counts,
        group_keys,
        ["score"],
        better_below=(F.sum, F.col("better")),
        worse_below=(F.sum, F.col("worse")),
    )
    return running_counts.fillna(0, ["better_below", "worse_below"]).selectExpr(
        "setting",
        "better * (worse_below + worse) + worse * better_below AS pair_count",
        "better * (2 * worse_below + worse) AS half_points",
    )
