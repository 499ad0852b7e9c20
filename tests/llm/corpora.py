"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "block shelf place row key size counts kept rank _0 _key_hash n_bytes a.b".split()
)

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def table(spark, rows: list[tuple]) -> DataFrame:
    """Build a two-partition DataFrame from ``(doc_id, text, lang, source)`` rows. The last two fields are optional."""
    records = [dict(zip(_SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).coalesce(2)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate random text with Zipf-like word frequencies, as in natural language."""
    return " ".join(_make_word(int(vocabulary ** rng.random())) for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = _make_word(rng.randrange(10**6))
    return " ".join(words)


def make_edge_case_corpus() -> list[tuple]:
    """Build duplicates, near-duplicates and shared passages, plus null, repeated, periodic, tiny and very long rows."""
    rng = random.Random(5)
    passage = generate_text(rng, 70)
    frequent_text = generate_text(rng, 90)
    texts = [generate_text(rng, rng.randrange(1, 150)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, rng.randrange(40))} {passage}\n{generate_text(rng, 30)}"
        for _ in range(25)
    ]
    texts += [frequent_text] * 25 + [
        apply_random_edits(rng, frequent_text, rng.randrange(1, 5)) for _ in range(25)
    ]
    texts += [
        frequent_text.upper(),
        frequent_text.replace(" ", " \t\r\n"),
        frequent_text.replace(" ", " "),
        passage + " " + passage,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\x0b\x0c",
        "one",
        "One",
        "one two",
        "a" * 3_000,
        "\x00" * 450,
        "la " * 2_500,
    ]
    texts += [
        "é漢😀 " * 80,
        "ü" * 99 + "é",
        "ü" * 99 + "è",
        generate_text(rng, 12_000) + " " + passage,
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_text = generate_text(rng, 60)
    null_id_text = generate_text(rng, 60)
    rows += [
        (901, duplicate_text),
        (901, duplicate_text),
        (901, generate_text(rng, 50)),
    ]
    return [*rows, (None, null_id_text), (None, null_id_text), (None, frequent_text)]


def _make_word(word_id: int) -> str:
    syllables = ("ta", "ri", "mo", "ne", "su", "ké", "lo", "vi", "pa", "dum")
    return "".join(syllables[int(digit)] for digit in str(word_id))
