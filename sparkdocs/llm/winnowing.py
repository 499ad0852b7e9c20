"""Fingerprint documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every n-gram of ``gram`` code points. Each sliding window of ``window``
hashes selects its minimum (the rightmost on ties) and records its position. Selection depends only on
the window, so two texts sharing a passage of ``gram + window - 1`` code points select the same hash at
the same offset within it, regardless of context. Shared substrings shorter than ``gram`` never match.

A fingerprint is a binary value with entries in text order, each a big-endian 32-bit position in code
points and a 64-bit hash. About ``2 / (window + 1)`` of all positions are selected.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import Texts, mix, group_indices
from sparkdocs.llm.corpus import Columns, map_batches, store
from sparkdocs.plans.balance import join_skewed, ensure_parallelism

FINGERPRINT_ENTRY_DTYPE = np.dtype([("position", ">u4"), ("hash", ">u8")])

# Rolling hash base: the multiplier of Knuth's MMIX generator. It is odd, so it is invertible modulo 2**64.
HASH_BASE = 6364136223846793005

# Number of windows per chunk, small enough for the arrays to fit in the CPU cache.
_CHUNK_SIZE = 2**15


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters: the n-gram length in code points and the window size in hashes."""

    gram: int = 24
    window: int = 41

    def __post_init__(self):
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def guarantee(self) -> int:
        """The minimum length, in code points, at which a shared passage is guaranteed to be detected."""
        return self.gram + self.window - 1


class Winnower:
    """Computes winnowing fingerprints. An instance can be reused across texts."""

    def __init__(self, config: WinnowingConfig, chunk_size: int = _CHUNK_SIZE):
        self._scheme, self._chunk = config, chunk_size
        length = chunk_size + config.guarantee
        self._powers = np.full(length, HASH_BASE, np.uint64).cumprod()
        self._inverse_powers = np.full(
            length, pow(HASH_BASE, -1, 2**64), np.uint64
        ).cumprod()

    def marks(self, text: str | None) -> np.ndarray:
        """Return the fingerprint entries of ``text``.

        A text shorter than one n-gram is hashed whole. Fewer than ``window`` hashes form a single window.
        """
        if not text:
            return np.empty(0, FINGERPRINT_ENTRY_DTYPE)
        overlap = self._scheme.guarantee - 1
        parts = []
        last_position = -1
        for start in range(0, max(len(text) - overlap, 1), self._chunk):
            hashes = self._roll(text[start : start + self._chunk + overlap])
            positions = find_rightmost_minima(
                hashes, min(self._scheme.window, len(hashes))
            )
            new_positions = positions[start + positions > last_position]
            last_position = start + positions[-1]
            entries = np.empty(len(new_positions), FINGERPRINT_ENTRY_DTYPE)
            entries["position"], entries["hash"] = (
                start + new_positions,
                hashes[new_positions],
            )
            parts.append(entries.tobytes())
        return np.frombuffer(b"".join(parts), FINGERPRINT_ENTRY_DTYPE)

    def _roll(self, text: str) -> np.ndarray:
        """Compute Karp-Rabin hashes modulo 2**64 as differences of prefix sums, rescaled by position."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4") + np.uint64(1)
        gram = min(self._scheme.gram, len(code_points))
        prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(
            code_points * self._inverse_powers[: len(code_points)], out=prefix_sums[1:]
        )
        return mix(
            (prefix_sums[gram:] - prefix_sums[:-gram])
            * self._powers[gram - 1 : len(code_points)]
        )


def find_rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's rightmost minimum, in ascending order.

    The selection changes only when the incoming hash is the window's minimum, or when the unique
    minimum leaves the window. Only the latter case requires a search.
    """
    minima, span = hashes, 1
    while span < window:
        step = min(span, window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    is_selected = np.zeros(len(hashes), bool)
    is_selected[window - 1 :] = hashes[window - 1 :] == minima
    window_ends = np.append(
        np.flatnonzero(hashes[:-window] < minima[1:]) + window, window - 1
    )
    is_selected[
        window_ends - hashes[window_ends[:, None] - np.arange(window)].argmin(axis=1)
    ] = True
    return np.flatnonzero(is_selected)


def jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1.0 if both are empty."""
    left_hashes = set(left["hash"].tolist())
    right_hashes = set(right["hash"].tolist())
    num_shared = len(left_hashes & right_hashes)
    return (
        num_shared / (len(left_hashes) + len(right_hashes) - num_shared)
        if left_hashes or right_hashes
        else 1.0
    )


def fingerprint_texts(
    docs: DataFrame,
    version_columns: Sequence[str] = (),
    config: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``fingerprint`` for every row, without a shuffle.

    ``version_columns`` lists other text columns to compare with ``text``. For each ``name``, the result also
    includes that column, ``<name>_fingerprint`` and their :func:`jaccard_similarity` as ``near_<name>``.

    Identical texts have identical fingerprints, and duplicate rows are preserved. IDs may be null. A null
    or empty text has an empty fingerprint. Long texts are processed in chunks without truncation. Empty
    input returns no rows.
    """
    fields = {"fingerprint": "binary"}
    for name in version_columns:
        fields |= {f"{name}_fingerprint": "binary", f"near_{name}": "double"}
    result_type = pa.struct(
        {name: pa.type_for_alias(dtype) for name, dtype in fields.items()}
    )

    @F.arrow_udf(", ".join(f"`{name}` {dtype}" for name, dtype in fields.items()))
    def fingerprint_and_compare(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        winnower, cache = Winnower(config), {}
        for batch in batches:
            results = []
            for row in batch:
                text, *versions = texts = row.as_py()
                # Reuse the previous row's fingerprints: in a revision history, its text recurs as a version.
                cache = {
                    value: cache[value] if value in cache else winnower.marks(value)
                    for value in set(texts)
                }
                output_row = [cache[text].tobytes()]
                for version in versions:
                    output_row += [
                        cache[version].tobytes(),
                        jaccard_similarity(cache[text], cache[version]),
                    ]
                results.append(tuple(output_row))
            yield pa.array(results, result_type)

    passthrough_columns = ["doc_id", "text", *version_columns]
    fingerprints = fingerprint_and_compare(
        F.array("text", *version_columns).cast("array<string>")
    )
    return docs.select(
        F.struct(*passthrough_columns).alias("row"), fingerprints.alias("found")
    ).select("row.*", "found.*")


def explode_fingerprints(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Return one ``(doc_id, position, hash)`` row per fingerprint entry, for use as a join index."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        winnower = Winnower(config)
        for batch in batches:
            packed = Texts.of(
                pa.array(
                    [winnower.marks(text.as_py()).tobytes() for text in batch["text"]]
                )
            )
            entries = packed.data.view(FINGERPRINT_ENTRY_DTYPE)
            yield {
                "doc_id": batch["doc_id"].take(
                    group_indices(
                        np.diff(packed.offsets) // FINGERPRINT_ENTRY_DTYPE.itemsize
                    )
                ),
                "position": entries["position"].astype(np.int64),
                "hash": entries["hash"].astype(np.int64),
            }

    return map_batches(
        ensure_parallelism(docs.select("doc_id", "text")),
        explode_batches,
        "doc_id long, position long, hash long",
    )


def locate_matches(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig()
) -> DataFrame:
    """Find fingerprint entries whose hash also occurs in a document with a smaller ID.

    Returns ``(doc_id, position, first_doc_id, first_position)``. Every passage of ``config.guarantee``
    code points shared with such a document contains one of these positions. Each entry is joined only
    to its first occurrence, so a widely shared passage costs one row per document. Rows with a null ID
    are dropped, and duplicate rows count once.
    """
    entries = store(
        explode_fingerprints(docs.where(F.col("doc_id").isNotNull()), config)
    )
    first_occurrences = (
        entries.groupBy("hash")
        .agg(
            F.min(F.struct("doc_id", "position")).alias("first"),
            F.max("doc_id").alias("last_doc_id"),
        )
        .where("first.doc_id < last_doc_id")
        .selectExpr(
            "hash", "first.doc_id AS first_doc_id", "first.position AS first_position"
        )
    )
    matches = join_skewed(entries, first_occurrences, ["hash"]).where(
        "doc_id > first_doc_id"
    )
    return matches.select(
        "doc_id", "position", "first_doc_id", "first_position"
    ).distinct()
