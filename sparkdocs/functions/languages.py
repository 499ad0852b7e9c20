"""Analyzers for English, French, German and Spanish, with stop word removal and stemming.

The light stemmers are modelled on Savoy (2006): they strip the longest inflectional suffix
that leaves at least three characters.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkdocs.functions.columns import ColumnOrName, as_column, evaluate_once
from sparkdocs.functions.text import TERM_CHARACTER, prefix_terms, terms

# Language code for unsupported languages, which fall back to the standard analyzer.
UNKNOWN_LANGUAGE = "und"


class Language(NamedTuple):
    stop_words: str
    endings: str


# Each language's most common function words and its inflectional suffixes.
LANGUAGES = {
    "en": Language(
        "a an and are as at be but by for from has have in is it not of on or that the this to was were with",
        "e ed es ied ies ing ings ly s y",
    ),
    "fr": Language(
        "au aux avec ce dans de des du elle en est et il la le les ne ou par pas pour que qui se sur un une",
        "aient ais ait al ale ales ant aux e é ée ées ent er es és euse euses eux ez ons s x",
    ),
    "de": Language(
        "auf das dem den der des die ein eine es für im in ist mit nicht sich sie und von zu",
        "e em en end er ern es est et s st t te ten",
    ),
    "es": Language(
        "al con de del el en es la las lo los no o para por que se su un una y",
        "a aba ada adas ado ados an ando ar as e en er es ida idas ido idos iendo ir o ó os s",
    ),
}


def detect_language(text: ColumnOrName) -> Column:
    """Return the language with the most distinct stop word matches, or :data:`UNKNOWN_LANGUAGE` if none match."""

    def select_language(tokens: Column) -> Column:
        scores = [
            F.struct(
                F.size(
                    F.array_intersect(tokens, F.lit(language.stop_words.split()))
                ).alias("count"),
                F.lit(code).alias("code"),
            )
            for code, language in LANGUAGES.items()
        ]
        return evaluate_once(
            F.greatest(*scores),
            lambda best: F.when(best["count"] > 0, best["code"]).otherwise(
                UNKNOWN_LANGUAGE
            ),
        )

    return evaluate_once(terms(text), select_language)


def resolve_language(text: ColumnOrName, declared: ColumnOrName) -> Column:
    """Return the declared language if it has an analyzer, otherwise the detected language."""
    return F.when(as_column(declared).isin(*LANGUAGES), as_column(declared)).otherwise(
        detect_language(text)
    )


def language_terms(text: ColumnOrName, language: ColumnOrName) -> Column:
    """Tokenize text with its language's analyzer. Terms are ``code:stem`` to avoid collisions across languages."""
    lowercased = F.lower(F.coalesce(text, F.lit("")))

    def analyze(code: Column) -> Column:
        stems = [
            F.when(code == supported_code, _extract_stems(lowercased, rules))
            for supported_code, rules in LANGUAGES.items()
        ]
        return prefix_terms(F.coalesce(*stems, terms(text)), code)

    return evaluate_once(as_column(language), analyze)


def _extract_stems(lowercased: Column, language: Language) -> Column:
    """Extract stems in a single regex pass that consumes every word but captures nothing for stop words."""
    stop_words = language.stop_words.split()
    suffixes = language.endings.split()
    char = TERM_CHARACTER
    max_suffix_len = max(map(len, suffixes))
    # Atomically match the part that cannot be a suffix, then extend lazily until only a suffix or nothing remains.
    stem_pattern = (
        f"{char}{{1,3}}+(?>(?:{char}*(?={char}{{{max_suffix_len}}}))?){char}*?"
    )
    word_pattern = f"(?={char})(?:{'|'.join(stop_words)}|({stem_pattern})(?:{'|'.join(suffixes)})?)(?!{char})"
    return F.array_remove(F.regexp_extract_all(lowercased, F.lit(word_pattern), 1), "")
