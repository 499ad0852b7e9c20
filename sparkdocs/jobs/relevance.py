"""Relevance jobs: evaluate and tune ranking using human ratings of search hits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.jobs.run import JobRun
from sparkdocs.operators import evaluation, learning
from sparkdocs.plans.scratch import materialize


def ranking_quality(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute NDCG over the rated documents of each rated search."""
    run = JobRun("ranking_quality", spark, input_dir, output_dir)
    return run.answer(
        "quality",
        evaluation.compute_ndcg(evaluation.score_examples(*_load_rating_inputs(run))),
    )


def tune_scoring(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid search the BM25 parameters ``k1`` and ``b`` for the best pairwise agreement with the ratings."""
    run = JobRun("tune_scoring", spark, input_dir, output_dir)
    return run.answer(
        "settings", evaluation.compare_bm25_settings(*_load_rating_inputs(run))
    )


def learn_min_score(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the score threshold for each index that best separates relevant from irrelevant hits, by F1."""
    run = JobRun("learn_min_score", spark, input_dir, output_dir)
    docs, requests, ratings = _load_rating_inputs(run)
    examples = evaluation.score_examples(docs, requests, ratings)
    return run.answer("min_scores", evaluation.find_best_min_scores(examples, docs))


def learn_ranking(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    hold_out_every: int = 5,
) -> DataFrame:
    """Train a relevance model on the ratings, save it and report its error on held-out searches.

    The train/test split is grouped by search, so the error measures performance on unseen searches.
    Predictions are returned for both training and held-out examples.
    """
    run = JobRun("learn_ranking", spark, input_dir, output_dir, hold_out_every)
    docs, requests, ratings = _load_rating_inputs(run)
    features = materialize(
        learning.build_pair_features(docs, requests, evaluation.label_pairs(ratings))
    )
    examples = features.withColumn("held_out", F.col("search_id") % hold_out_every == 0)
    model = run.write("model", learning.fit_model(examples.where("NOT held_out")))
    predictions = examples.select(
        *evaluation.EXAMPLE_COLUMNS,
        "held_out",
        learning.predict_score(model).alias("predicted")
    )
    run.write("error", learning.compute_held_out_error(predictions))
    return run.answer("predictions", predictions)


def _load_rating_inputs(run: JobRun) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        run.table("stored_docs"),
        run.table("search_requests"),
        run.table("hit_ratings"),
    )
