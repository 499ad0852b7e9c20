"""Discovery jobs: spelling suggestions, autocomplete and similar-document search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkdocs.jobs.run import JobRun
from sparkdocs.operators import completion, like, phrases, related, suggest


def suggest_missing(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write up to five suggestions within edit distance 2 for each out-of-vocabulary token in the logged searches."""
    run = JobRun("suggest_missing", spark, input_dir, output_dir)
    suggestions = suggest.suggest_terms(
        run.table("stored_docs"), run.table("search_requests")
    )
    return run.write("suggestions", suggestions.drop("token_known"))


def suggest_always(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest up to three title terms at edit distance 1 for every logged search token, including known tokens."""
    run = JobRun("suggest_always", spark, input_dir, output_dir)
    suggestions = suggest.suggest_terms(
        run.table("stored_docs"),
        run.table("search_requests"),
        field="title",
        mode="always",
        max_distance=1,
        size=3,
    )
    return run.answer("suggestions", suggestions.drop("distance"))


def complete_prefixes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    field: str = "text",
    size: int = 5,
) -> DataFrame:
    """Autocomplete every prefix of each logged search's last token, using terms from its target indices."""
    run = JobRun("complete_prefixes", spark, input_dir, output_dir, field, size)
    prefixes = completion.explode_search_prefixes(run.table("search_requests"))
    return run.write(
        "completions",
        completion.suggest_completions(
            run.table("stored_docs"), prefixes, ["search_id"], field, size
        ),
    )


def did_you_mean(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correct out-of-vocabulary tokens in each logged search and count the hits for the corrected query."""
    run = JobRun("did_you_mean", spark, input_dir, output_dir)
    return run.answer(
        "corrections",
        suggest.correct_searches(
            run.table("stored_docs"), run.table("search_requests")
        ),
    )


def suggest_phrases(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    max_distance: int = 2,
) -> DataFrame:
    """Build a language model from the stored documents and return the most likely rewrite of each logged search."""
    run = JobRun("suggest_phrases", spark, input_dir, output_dir, max_distance)
    rewrites = phrases.suggest_rewrites(
        run.table("stored_docs"), run.table("search_requests"), max_distance
    )
    return run.answer("rewrites", rewrites)


def more_like_this(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a page of similar documents for each requested seed document and report missing seeds."""
    run = JobRun("more_like_this", spark, input_dir, output_dir)
    hits, missing = like.more_like(run.table("stored_docs"), run.table("like_requests"))
    run.write("missing", missing)
    return run.write("hits", hits)


def scroll_similar_docs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    condition: str = "view_count >= 10",
) -> DataFrame:
    """Paginate and export all more-like-this hits that satisfy a Spark SQL predicate."""
    run = JobRun("scroll_similar_docs", spark, input_dir, output_dir, condition)
    pages, missing = like.scroll_more_like_this(
        run.table("stored_docs"), run.table("like_requests"), F.expr(condition)
    )
    run.write("missing", missing)
    return run.write(
        "pages", pages.select("like_id", "hit_rank", "page_no", "doc_no", "score")
    )


def more_like_this_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the documents similar to each requested seed document, without ranking them."""
    run = JobRun("more_like_this_counts", spark, input_dir, output_dir)
    return run.answer(
        "counts",
        like.count_more_like_this(run.table("stored_docs"), run.table("like_requests")),
    )


def related_docs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """For each document, write the ten most similar documents with the same index and type."""
    run = JobRun("related_docs", spark, input_dir, output_dir)
    return run.write(
        "related", related.find_related_documents(run.table("stored_docs"))
    )


def related_docs_approx(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    quality: float = 0.9,
) -> DataFrame:
    """Find each document's approximate nearest neighbours across all indices, with a guaranteed approximation ratio."""
    run = JobRun("related_docs_approx", spark, input_dir, output_dir, quality)
    return run.answer(
        "related",
        related.find_related_documents_approx(run.table("stored_docs"), quality),
    )


def similar_doc_groups(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the stored documents into connected components of the similarity graph."""
    run = JobRun("similar_doc_groups", spark, input_dir, output_dir)
    return run.answer(
        "groups", related.cluster_similar_documents(run.table("stored_docs"))
    )
