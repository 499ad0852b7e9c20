"""Recall and false positives on names that are not in any name list. All people and sentences are synthetic."""

import itertools
import random
import re

from sparkdocs.llm.surrogates import replace_personal_data
from tests.llm.corpora import table

# Per language: templates with a context cue that identifies a person's name, and templates without one.
SENTENCES = {
    "en": (
        [
            "{0} {1} said that Monday suits.",
            "In Lisbon we met {0} {1} again.",
            "Dear {0} {1}, welcome.",
        ],
        ["The prize went to {0} {1} in March.", "Ask {1} about the Pacific Ocean."],
    ),
    "de": (
        [
            "{0} {1} schrieb den Brief.",
            "Das stimmt, sagte {0} {1} am Montag.",
            "Hier wohnt Frau {0} {1}.",
        ],
        [
            "Der Preis ging an {0} {1} aus Bremen.",
            "Das Haus von {1} steht am Alten Markt.",
        ],
    ),
    "fr": (
        [
            "{0} {1} a dit non.",
            "Tout va bien, selon {0} {1}.",
            "Je m'appelle {0} {1} et je vis à Lyon.",
        ],
        [
            "Le prix revient à {0} {1} de Nantes.",
            "La maison de {1} domine le Mont Blanc.",
        ],
    ),
    "es": (
        [
            "{0} {1} nació en Sevilla.",
            "Es cierto, dijo {0} {1} ayer.",
            "Estimada {0} {1}, gracias.",
        ],
        ["El premio fue para {0} {1} de Lima.", "La casa de {1} está en Buenos Aires."],
    ),
}


def test_name_detected_in_one_sentence_is_replaced_consistently_everywhere(
    spark, record_property
):
    rng = random.Random(6)
    syllables = ["ba", "dé", "ko", "lu", "mi", "nür", "so", "zan"]
    names = rng.sample(
        ["".join(parts).title() for parts in itertools.product(syllables, repeat=3)],
        400,
    )
    texts = [
        template.format(*person)
        for person, (with_cue, without_cue) in zip(
            zip(names[::2], names[1::2]), itertools.cycle(SENTENCES.values())
        )
        for template in [rng.choice(with_cue), *without_cue]
    ]
    replaced = replace_personal_data(
        table(spark, list(enumerate(texts))), b"a key for the tests"
    ).collect()
    word_pairs = [
        pair
        for row in replaced
        for pair in zip(
            re.findall(r"\w+", texts[row.doc_id]),
            re.findall(r"\w+", row.text),
            strict=True,
        )
    ]
    mentions = [(old, new) for old, new in word_pairs if old in names]
    non_names = [
        (old, new) for old, new in word_pairs if old.istitle() and old not in names
    ]
    true_positives, false_positives = (
        sum(old != new for old, new in pairs) for pairs in (mentions, non_names)
    )
    record_property(
        "replaced",
        f"{true_positives} of {len(mentions)} mentions, {false_positives} of {len(non_names)} other words",
    )
    assert true_positives >= 0.9 * len(mentions)
    # A town that follows a name and "de" is indistinguishable from part of the surname, so it is replaced too.
    assert {old for old, new in non_names if old != new} == {"Nantes", "Lima"}
    assert len(set(mentions)) == len(names) == len({new for _, new in mentions})
