"""End-to-end tests for the corpus pipeline stages and the CLI."""

import random

import pytest

import corpus_pipeline
from sparkdocs.llm.__main__ import main
from sparkdocs.llm.corpus import store
from sparkdocs.llm.jobs import SURROGATE_KEY_SETTING
from sparkdocs.session import configured
from sparkdocs.sources import files
from sparkdocs.sources.tables import read_table
from tests.llm.corpora import apply_random_edits, generate_text, with_clashing_columns
from tests.support import Tables


@pytest.fixture(autouse=True)
def surrogate_key(spark):
    with configured(spark, {SURROGATE_KEY_SETTING: "a key for the tests"}):
        yield


def write_input(input_dir, documents: list[dict], benchmark: list[dict]) -> str:
    labels = [{"doc_id": 1}, {"quality": 1}]
    return Tables.write(
        input_dir, documents=documents, benchmark=benchmark, labels=labels
    ).folder


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(7)
    benchmark_text = generate_text(rng, 30, 10**6)
    clean = [generate_text(rng, 200, 10**6) for _ in range(30)]
    # The email address is fictitious.
    clean += [
        generate_text(rng, 20_000, 10**6),
        f"{generate_text(rng, 50)} ann@example.org",
    ]
    low_quality = [None, "", "spam " * 50]
    duplicates = [clean[0], apply_random_edits(rng, clean[1], 1)]
    texts = [
        *enumerate(
            [
                *clean,
                *low_quality,
                *duplicates,
                f"{generate_text(rng, 80)} {benchmark_text}",
            ]
        ),
        (2, clean[2]),
        (None, clean[3]),
    ]
    rows = [
        {"doc_id": doc_id, "text": text, "source": ("a", "b", None)[(doc_id or 0) % 3]}
        for doc_id, text in texts
    ]
    input_dir = write_input(tmp_path, rows, [{"item_id": 1, "text": benchmark_text}])

    docs, results = with_clashing_columns(read_table(spark, input_dir, "documents")), []
    for _, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, store(stage(spark, docs, input_dir))
        assert docs.columns == columns
        results.append([(row.doc_id, row.text) for row in docs.collect()])
    filtered, deduplicated, decontaminated, anonymized, mixed = results
    assert (len(filtered), len(deduplicated)) == (
        len(texts) - len(low_quality),
        len(clean) + 1,
    )
    assert sorted(decontaminated) == list(enumerate(clean))
    assert len(anonymized) == len(clean) and [
        doc_id for doc_id, _ in set(anonymized) - set(decontaminated)
    ] == [len(clean) - 1]
    assert set(mixed) <= set(anonymized) and max(map(mixed.count, mixed)) == 3


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    mixed = corpus_pipeline.run(spark, write_input(tmp_path, [], []))
    assert (
        mixed.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        and mixed.collect() == []
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_input(tmp_path / "input", [{"doc_id": n} for n in range(4)], [])
    checkpoint_dir = str(tmp_path / "stages")
    intermediate_files = []

    def drop_lowest_id(spark, docs, sf_dir):
        remaining = store(docs.orderBy("doc_id").offset(1))
        intermediate_files.append(remaining.inputFiles()[0])
        return remaining

    def crash(spark, docs, sf_dir):
        raise ConnectionError

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_lowest_id), ("second", crash)]
    )
    with pytest.raises(ConnectionError):
        corpus_pipeline.run(spark, input_dir, checkpoint_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", crash), ("second", drop_lowest_id)]
    )
    assert sorted(
        row.doc_id
        for row in corpus_pipeline.run(spark, input_dir, checkpoint_dir).collect()
    ) == [2, 3]
    assert [files.exists(spark, path) for path in intermediate_files] == [False, False]

    with configured(spark, {SURROGATE_KEY_SETTING: "another key"}), pytest.raises(
        FileExistsError
    ):
        corpus_pipeline.run(spark, input_dir, checkpoint_dir)
    Tables.write(tmp_path / "input", benchmark=[{"item_id": 1, "text": "a new item"}])
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, input_dir, checkpoint_dir)


def test_cli_writes_report(spark, tmp_path):
    input_dir = write_input(tmp_path, [{"doc_id": 1, "text": "too short"}], [])
    main(
        [
            "quality_verdicts",
            "--input",
            input_dir,
            "--output",
            str(tmp_path / "verdicts.parquet"),
        ]
    )
    assert Tables(tmp_path).sql("SELECT doc_id, n_words, kept FROM verdicts") == [
        (1, 2, False)
    ]


def test_cli_requires_secret_key(spark, sample, tmp_path, capsys):
    with configured(spark, {SURROGATE_KEY_SETTING: ""}), pytest.raises(SystemExit):
        corpus_pipeline.main([sample.folder, str(tmp_path / "mix")])
    assert SURROGATE_KEY_SETTING in capsys.readouterr().err
    assert not (tmp_path / "mix").exists()


def test_decontamination_fits_on_all_passages(spark, tmp_path, monkeypatch):
    rng, stored_dfs = random.Random(8), []
    rows = [
        {"doc_id": doc_id, "text": generate_text(rng, 10, 10**6)}
        for doc_id in range(12_000)
    ]
    input_dir = write_input(tmp_path, rows, [{"item_id": 1, "text": rows[0]["text"]}])
    monkeypatch.setattr(
        "sparkdocs.llm.latent_space.store",
        lambda df: stored_dfs.append(store(df)) or stored_dfs[-1],
    )
    decontaminated = corpus_pipeline.decontaminate(
        spark, read_table(spark, input_dir, "documents"), input_dir
    )
    assert sorted(row.doc_id for row in decontaminated.collect()) == list(
        range(1, len(rows))
    )
    assert [df.groupBy().sum("n_passages").first()[0] for df in stored_dfs] == [
        len(rows)
    ]
