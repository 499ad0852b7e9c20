"""Build a training mix from raw documents: filter, deduplicate, decontaminate, anonymise and mix.

``python corpus_pipeline.py INPUT OUTPUT`` reads the ``documents``, ``labels`` and ``benchmark``
tables from the INPUT directory and writes the mix to OUTPUT, which must not exist yet. With
``--stages FOLDER``, each stage is checkpointed there so that a failed run can resume. The command
requires a secret key for generating PII surrogates.

Each stage consumes the previous stage's output and preserves its columns. Empty input produces
empty output. See the operator docstrings for how nulls, ties and duplicate rows are handled.
"""

import argparse
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sparkdocs.jobs.run import JobRun
from sparkdocs.llm.corpus import write
from sparkdocs.llm.decontamination import drop_leaks
from sparkdocs.llm.jaccard_join import drop_near_duplicates
from sparkdocs.llm.jobs import (
    DEFAULT_MIX_CONFIG,
    SURROGATE_KEY_SETTING,
    anonymise,
    get_surrogate_key,
)
from sparkdocs.llm.mixing import mix_sources
from sparkdocs.llm.quality import keep_good
from sparkdocs.plans.scratch import scratch_scope
from sparkdocs.session import build_session
from sparkdocs.sources.tables import read_table, get_table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (word 5-gram Jaccard threshold of 0.8), keeping one row with the lowest id per group.

    Long texts are not truncated. Null and empty texts never count as duplicates.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates throughout each text.

    No rows are dropped. Null and empty texts are unchanged, and duplicate rows produce identical output.
    """
    return anonymise(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 1, 2 and 3."""
    return mix_sources(docs, DEFAULT_MIX_CONFIG)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", replace_personal_data),
    ("source_mix", mix),
]


def run(spark: SparkSession, sf_dir: str, stages_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    A stage's temporary tables are deleted as soon as it ends. If ``stages_dir`` is set, stage outputs
    are kept there: a rerun with the same input and surrogate key skips completed stages, and any
    other run is rejected. Outputs of the stages before anonymisation still contain PII.
    """
    job = JobRun(
        "corpus_pipeline",
        spark,
        sf_dir,
        stages_dir,
        hashlib.sha256(get_surrogate_key(spark)).hexdigest(),
    )
    docs = job.table("documents")
    job.depend_on("labels")
    job.depend_on("benchmark")
    for name, stage in STAGES:
        path = get_table_path(job.output_dir, name)
        with scratch_scope(spark):
            job.publish(
                path, lambda target_dir: write(stage(spark, docs, sf_dir), target_dir)
            )
        docs = spark.read.schema(docs.schema).parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("input", help="folder of the input tables")
    parser.add_argument("output", help="new folder for the mix")
    parser.add_argument(
        "--stages", help="folder that keeps the result of each stage, to resume from"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        parser.error(
            f"set {SURROGATE_KEY_SETTING}, or anyone can test guesses against the surrogates"
        )
    run(spark, args.input, args.stages).write.parquet(args.output)


if __name__ == "__main__":
    main()
