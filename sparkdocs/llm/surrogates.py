"""Pseudonymize personal data (PII) with surrogates that hide identities while keeping the text natural.

Each entity maps to one surrogate across the corpus, regardless of spelling, so references stay
consistent. Surrogates are derived from a secret key, checked against each other and against all
real values in the corpus, and regenerated on collision.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.corpus import Columns, Corpus, block_column, store
from sparkdocs.llm.entities import (
    PII_PREFILTER_PATTERN,
    NAME_GROUP_BY_GIVEN_NAME,
    Mention,
    find_mentions,
    generate_surrogate,
    match_original_format,
)
from sparkdocs.llm.names import find_confirmed_names
from sparkdocs.plans.balance import join_skewed

_MAX_ATTEMPTS = 40

_MENTION_SCHEMA = "block long, place long, start long, end long, kind string, value string, gender string"


def replace_personal_data(docs: DataFrame, secret_key: bytes) -> DataFrame:
    """Replace PII in the ``text`` column with surrogates, leaving all other columns unchanged.

    Covers names, email, IP and MAC addresses, and phone, card, bank account and social security
    numbers. Surrogates preserve script, case, grouping and check digits, except that IPv6 addresses
    use their compressed form. Names keep their gender if a name list, title or suffix indicates it.

    Also replaces secrets: password, token and key values, cloud access IDs, and runs of 24 or more
    hexadecimal digits. Their surrogates still trigger secret scanners but are not valid credentials.

    A name confirmed in one document is replaced in all documents. If it is also a common word, it is
    replaced only in documents that identify it as a name. Initials and name particles are preserved.

    Texts without PII, including null and empty ones, are unchanged. Long texts are not truncated.
    IDs are ignored, duplicate rows produce identical output, and empty input returns no rows.
    """
    corpus = Corpus.of_whole_rows(docs)
    mentions = store(
        corpus.map_with(
            find_confirmed_names(corpus), _find_mentions_in_block, _MENTION_SCHEMA
        )
    )
    entities = store(
        mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    )
    replacements = join_skewed(
        mentions, assign_surrogates(entities, secret_key), ["kind", "value"]
    )
    return corpus.rewrite(
        replacements.select("block", "place", "start", "end", "kind", "surrogate"),
        _replace_mentions_in_block,
    )


def assign_surrogates(entities: DataFrame, secret_key: bytes) -> DataFrame:
    """Map distinct ``(kind, value, gender)`` rows to ``(kind, value, surrogate)``.

    On a collision, the smallest value gets the surrogate and the others are retried.
    """
    if not secret_key:
        raise ValueError("the key must not be empty")

    @F.arrow_udf("string")
    def generate_candidates(
        kinds: pa.Array, values: pa.Array, genders: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        rows = zip(
            *(column.to_pylist() for column in (kinds, values, genders, attempts))
        )
        return pa.array(
            [generate_surrogate(secret_key, *row) for row in rows], pa.string()
        )

    real_values = entities.where(
        ~F.col("value").isin(*NAME_GROUP_BY_GIVEN_NAME)
    ).select("kind", F.col("value").alias("surrogate"))
    pending, assigned = entities, []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate", generate_candidates("kind", "value", "gender", F.lit(attempt))
        )
        reserved = reduce(
            DataFrame.union, (df.drop("value") for df in assigned), real_values
        )
        all_surrogates = candidates.drop("gender").unionByName(
            reserved.withColumn("value", F.lit(""))
        )
        winners = all_surrogates.groupBy("kind", "surrogate").agg(
            F.min("value").alias("winner")
        )
        resolved = store(candidates.join(winners, ["kind", "surrogate"]))
        assigned.append(
            resolved.where("value = winner").select("kind", "value", "surrogate")
        )
        pending = resolved.where("value != winner").select("kind", "value", "gender")
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned)
    raise RuntimeError(
        f"there are too few unused values of the kind {pending.first().kind}"
    )


def _find_mentions_in_block(block: pa.Table, names: pa.Table) -> Columns:
    known_names = dict(
        sorted(zip(names["word"].to_pylist(), names["name"].to_pylist()))
    )
    candidates = block.filter(
        pc.is_valid(block["text"])
        if known_names
        else pc.match_substring_regex(block["text"], PII_PREFILTER_PATTERN)
    )
    texts = zip(candidates["place"].to_pylist(), candidates["text"].to_pylist())
    mentions = [
        (place, *mention)
        for place, text in texts
        for mention in find_mentions(text, known_names)
    ]
    columns = {
        name: [row[position] for row in mentions]
        for position, name in enumerate(["place", *Mention._fields])
    }
    return {"block": block_column(block, len(mentions)), **columns}


def _replace_mentions_in_block(block: pa.Table, replacements: pa.Table) -> pa.Table:
    by_place = {}
    for row in replacements.sort_by("start").to_pylist():
        by_place.setdefault(row["place"], []).append(row)
    texts = zip(block["place"].to_pylist(), block["text"].to_pylist())
    replaced = [
        _replace(text, by_place[place]) if place in by_place else text
        for place, text in texts
    ]
    return block.set_column(
        block.column_names.index("text"), "text", pa.array(replaced, block["text"].type)
    )


def _replace(text: str, replacements: list[dict]) -> str:
    parts, offset = [], 0
    for row in replacements:
        parts += [
            text[offset : row["start"]],
            match_original_format(
                row["kind"], text[row["start"] : row["end"]], row["surrogate"]
            ),
        ]
        offset = row["end"]
    return "".join(parts) + text[offset:]
