"""Job output folders: resuming, overwrite protection and the CLI."""

import pytest

from sparkdocs.__main__ import main
from sparkdocs.jobs import loading, retrieval, writing
from sparkdocs.session import configured
from sparkdocs.sources import files
from tests.support import Tables, assert_same_rows


def interrupt_before_publish(table: str, monkeypatch, job, *args) -> None:
    """Run a job and interrupt it after it writes the given table but before it publishes it."""
    original_rename = files.rename

    def rename_or_interrupt(spark, source: str, target: str) -> None:
        if target.endswith(f"/{table}.parquet"):
            raise InterruptedError(table)
        original_rename(spark, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", rename_or_interrupt)
        job(*args)


def test_rerun_after_interruption_produces_same_snapshot(
    spark, awkward, tmp_path, monkeypatch
):
    resumed_dir = tmp_path / "resumed"
    baseline_dir = tmp_path / "straight"
    interrupt_before_publish(
        "stored_docs",
        monkeypatch,
        loading.bulk_load,
        spark,
        awkward.folder,
        resumed_dir,
    )
    assert not (resumed_dir / "stored_docs.parquet").exists()
    published_files = sorted((resumed_dir / "quarantine.parquet").iterdir())
    with configured(
        spark, {"spark.sql.shuffle.partitions": 5, "spark.sql.adaptive.enabled": False}
    ):
        loading.bulk_load(spark, awkward.folder, resumed_dir)
    loading.bulk_load(spark, awkward.folder, baseline_dir)
    assert sorted((resumed_dir / "quarantine.parquet").iterdir()) == published_files
    assert_same_rows(
        Tables(resumed_dir).sql("FROM stored_docs"),
        Tables(baseline_dir).sql("FROM stored_docs"),
    )


def test_unrelated_output_is_neither_reused_nor_overwritten(spark, awkward, tmp_path):
    docs = awkward.rows("stored_docs")
    output = tmp_path / "out"
    source = Tables.write(tmp_path / "in", stored_docs=docs)
    writing.expire_docs(spark, source.folder, output)
    with pytest.raises(FileExistsError):
        writing.expire_docs(spark, source.folder, output, now="2030-01-01 00:00:00")
    with pytest.raises(FileExistsError):
        writing.expire_docs(spark, source.folder, source.folder)
    assert len(source.rows("stored_docs")) == len(docs)
    Tables.write(source.path, stored_docs=docs[:5])
    with pytest.raises(FileExistsError):
        writing.expire_docs(spark, source.folder, output)


def test_missing_collection_is_reported_or_raises(spark, awkward, tmp_path):
    retrieval.scan_collections(spark, awkward.folder, tmp_path)
    assert Tables(tmp_path).sql("FROM missing") == [("retired",)]
    with pytest.raises(FileNotFoundError, match="retired"):
        retrieval.scan_collections(spark, awkward.folder, ignore_missing=False)


def test_cli_runs_job_with_options(spark, awkward, tmp_path):
    path_args = ["--input", awkward.folder, "--output", str(tmp_path)]
    main(["source_filter", *path_args, "--include", "tags,ts", "--exclude", ""])
    assert_same_rows(
        Tables(tmp_path).sql("FROM sources"),
        awkward.sql("SELECT doc_no, ts, tags FROM stored_docs"),
    )
