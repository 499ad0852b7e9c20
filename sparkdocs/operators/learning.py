"""Learning to rank: train a linear model on relevance ratings to score (search, document) pairs."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.functions.text import distinct_terms
from sparkdocs.operators.explain import compute_pair_term_stats, term_score
from sparkdocs.plans.balance import join_skewed

# Every feature is finite, even when its inputs are null.
FEATURES = {
    "text_matches": "IF(text_terms > 0, 1, 0)",
    "text_coverage": "text_terms / greatest(size(query_terms), 1)",
    "idf_coverage": "held_idf / query_idf",
    "log_bm25": "log1p(bm25)",
    "relative_bm25": "bm25 / query_idf",
    "log_occurrences": "log1p(occurrences)",
    "title_matches": "IF(title_terms > 0, 1, 0)",
    "title_coverage": "title_terms / greatest(size(query_terms), 1)",
    "log_query_length": "log1p(size(query_terms))",
    "log_text_length": "log1p(dl)",
    "has_views": "IF(view_count IS NULL, 0, 1)",
    "log_views": "log1p(greatest(view_count, 0))",
}

# A small ridge penalty keeps the solution unique when features are collinear.
_RIDGE_REG_PARAM = 0.01

# Round the weights to remove floating-point noise caused by distributed summation order.
_WEIGHT_DECIMALS = 6


def build_pair_features(
    docs: DataFrame, requests: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Compute :data:`FEATURES` for each distinct ``(search_id, doc_no, ...)`` pair whose search and document exist."""
    term_stats, corpus = compute_pair_term_stats(docs, requests, pairs)
    text_stats = term_stats.groupBy(*pairs.columns, "dl").agg(
        F.collect_list("term").alias("query_terms"),
        F.expr("count_if(tf > 0) AS text_terms"),
        F.sum("tf").alias("occurrences"),
        F.sum("idf").alias("query_idf"),
        F.expr("sum(IF(tf > 0, idf, 0)) AS held_idf"),
        F.sum(term_score(corpus)).alias("bm25"),
    )
    return (
        join_skewed(
            text_stats, docs.select("doc_no", "title", "view_count"), ["doc_no"]
        )
        .withColumn(
            "title_terms",
            F.size(F.array_intersect("query_terms", distinct_terms("title"))),
        )
        .select(
            *pairs.columns,
            *[
                F.expr(f"CAST({formula} AS DOUBLE) AS {name}")
                for name, formula in FEATURES.items()
            ],
        )
    )


def fit_model(training_df: DataFrame) -> DataFrame:
    """Fit a ridge regression on ``label``. Return one row with the ``intercept`` and a weight per feature."""
    weights = [0.0] * (len(FEATURES) + 1)
    min_label, max_label = training_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        weights[0] = min_label or 0.0
    else:
        vectors = training_df.select(
            "label", array_to_vector(F.array(*FEATURES)).alias("features")
        )
        model = LinearRegression(regParam=_RIDGE_REG_PARAM, solver="normal").fit(
            vectors
        )
        weights = [model.intercept, *model.coefficients]
    named_weights = zip(["intercept", *FEATURES], weights)
    single_row_df = training_df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        *[
            F.lit(round(float(weight), _WEIGHT_DECIMALS)).alias(name)
            for name, weight in named_weights
        ]
    )


def predict_score(model: DataFrame) -> Column:
    """Return an expression that scores rows from :func:`build_pair_features` with ``model``."""
    weights = model.first()
    return sum(
        (weights[name] * F.col(name) for name in FEATURES), F.lit(weights["intercept"])
    )


def compute_held_out_error(predictions: DataFrame) -> DataFrame:
    """Return one row comparing the model's held-out MSE with a baseline that predicts the mean training label."""
    return predictions.selectExpr(
        "count_if(NOT held_out) AS training_count",
        "count_if(held_out) AS held_out_count",
        "avg(pow(predicted - label, 2)) FILTER (WHERE held_out) AS model_mse",
        """var_pop(label) FILTER (WHERE held_out)
           + pow(avg(label) FILTER (WHERE held_out) - avg(label) FILTER (WHERE NOT held_out), 2) AS baseline_mse""",
    )
