"""Tests for language analyzers and phrase suggestions."""

import itertools
import math
from collections import Counter

import pytest

from sparkdocs.functions.languages import LANGUAGES, UNKNOWN_LANGUAGE
from sparkdocs.jobs.discovery import suggest_phrases
from sparkdocs.jobs.search import language_analyzer_search
from sparkdocs.operators.phrases import BIGRAM_WEIGHT, EDIT_PROBABILITY, UNKNOWN_COUNT
from tests.brute_force import FieldIndex, edit_distance, rank_top_hits, terms
from tests.support import Tables, assert_same_rows, collect_tuples


def test_inflected_forms_match_within_their_language(spark, tmp_path):
    texts = [
        ("en", "She studied the connected houses."),
        ("fr", "Les chevaux ont mangé."),
        ("de", "Die kleinen Hunde spielen."),
        (None, "Los gatos negros cantando."),
        ("de", "the study of a house"),
        ("en", None),
    ]
    passages = [
        "a house for studies",
        "le cheval",
        "ein kleiner Hund",
        "el gato negro",
        "the of",
        None,
    ]
    tables = Tables.write(
        tmp_path,
        documents=[
            {"doc_id": doc_id, "lang": lang, "text": text}
            for doc_id, (lang, text) in enumerate(texts)
        ],
        benchmark=[
            {"item_id": item_id, "text": text} for item_id, text in enumerate(passages)
        ],
    )
    hits = language_analyzer_search(spark, tables.folder).select(
        "item_id", "lang", "doc_id"
    )
    assert_same_rows(hits, [(0, "en", 0), (1, "fr", 1), (2, "de", 2), (3, "es", 3)])


def detect_language_and_stem(
    text: str | None, declared_lang: str | None = None
) -> tuple[str, str]:
    """Return the text's language code and its space-separated stems, each prefixed with that code."""
    words = terms(text)
    stop_word_count, detected_lang = max(
        (len(set(words) & set(rules.stop_words.split())), lang)
        for lang, rules in LANGUAGES.items()
    )
    lang = (
        declared_lang
        if declared_lang in LANGUAGES
        else detected_lang if stop_word_count else UNKNOWN_LANGUAGE
    )
    stop_words, suffixes = (set(part.split()) for part in LANGUAGES.get(lang, ("", "")))
    content_words = [word for word in words if word not in stop_words]
    stems = [
        next(
            (
                word[:stem_len]
                for stem_len in range(3, len(word))
                if word[stem_len:] in suffixes
            ),
            word,
        )
        for word in content_words
    ]
    return lang, " ".join(lang + stem for stem in stems)


def test_language_search_ranks_by_stems(spark, tables):
    docs = [
        {
            "doc_no": row["doc_id"],
            "text": detect_language_and_stem(row["text"], row["lang"])[1],
        }
        for row in tables.rows("documents")
    ]
    field_index = FieldIndex(
        [{**doc, "index_name": "", "doc_type": ""} for doc in docs]
    )
    expected = []
    for passage in tables.rows("benchmark"):
        lang, stems = detect_language_and_stem(passage["text"])
        scores = field_index.scores(
            {"q": stems, "default_op": None, "indices": None, "doc_types": None}
        )
        expected += [
            (passage["item_id"], lang, *hit) for hit in rank_top_hits(scores, 10)
        ]
    assert_same_rows(language_analyzer_search(spark, tables.folder), expected)


def test_context_disambiguates_similar_words(spark, tmp_path):
    texts = (
        ["nobel prize"] * 300
        + ["noble gas"] * 400
        + ["other words " * 400] * 100
        + ["pride"]
    )
    queries = [
        "nobl prize",
        "nobl gas",
        "Noble prize!",
        "other words",
        "xyzzy",
        None,
        "nobel pride",
    ]
    tables = Tables.write(
        tmp_path,
        stored_docs=[
            {"doc_no": doc_no, "text": text} for doc_no, text in enumerate(texts)
        ],
        search_requests=[
            {"search_id": search_id, "q": q} for search_id, q in enumerate(queries)
        ]
        * 2,
    )
    assert_same_rows(
        suggest_phrases(spark, tables.folder).select(
            "search_id", "suggested_q", "edits"
        ),
        [
            (0, "nobel prize", 1),
            (1, "noble gas", 1),
            (2, "noble prize", 0),
            (3, "other words", 0),
            (4, "xyzzy", 0),
        ]
        + [(6, "nobel prize", 1)],
    )


def test_suggested_phrase_maximizes_likelihood(spark, awkward, as_if_huge):
    tokenized_docs = [terms(doc["text"]) for doc in awkward.rows("stored_docs")]
    unigrams = Counter(word for words in tokenized_docs for word in words)
    bigrams = Counter(
        bigram for words in tokenized_docs for bigram in itertools.pairwise(words)
    )

    def get_candidates(token: str) -> list[str]:
        return [token] + [
            word for word in unigrams if 0 < edit_distance(token, word) <= 2
        ]

    def log_likelihood(tokens: list[str], words) -> float:
        counts = [unigrams.get(word, UNKNOWN_COUNT) for word in words]
        probabilities = [counts[0] / unigrams.total()] + [
            BIGRAM_WEIGHT * bigrams[bigram] / counts[i]
            + (1 - BIGRAM_WEIGHT) * counts[i + 1] / unigrams.total()
            for i, bigram in enumerate(itertools.pairwise(words))
        ]
        return sum(map(math.log, probabilities)) + sum(
            map(edit_distance, tokens, words)
        ) * math.log(EDIT_PROBABILITY)

    suggestions = collect_tuples(suggest_phrases(spark, awkward.folder))
    nonempty_search_ids = [
        row["search_id"] for row in awkward.log("search_requests") if terms(row["q"])
    ]
    assert sorted(row[0] for row in suggestions) == nonempty_search_ids
    for _, original, suggested, _, score in suggestions:
        tokens = original.split()
        assert score == pytest.approx(log_likelihood(tokens, suggested.split()))
        if len(tokens) <= 3:
            best_score = max(
                log_likelihood(tokens, words)
                for words in itertools.product(*map(get_candidates, tokens))
            )
            assert score == pytest.approx(best_score)
