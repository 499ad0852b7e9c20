"""Sample documents to match a target distribution using importance resampling.

Following Xie et al. (2023), each text is represented as a bag of hashed word n-grams. A bucket's *gain*
is the log ratio of its target probability to its corpus probability. Adding Gumbel noise to each
document's mean gain and taking the top scores samples without replacement.

Texts are scanned once and encoded as bit-sliced vectors (O'Neil and Quass, 1997): plane ``i`` holds
bit ``i`` of every bucket's count. Gains are bit-sliced the same way, in two's complement. A document's
total gain is then the sum of popcounts of ANDed planes, weighted by powers of two. This uses exact
integer arithmetic, and the stored planes can be scored against any number of targets.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import Texts, ranges, segment_sums
from sparkdocs.llm.chunks import iter_word_chunks
from sparkdocs.llm.corpus import Columns, map_batches, row_key, store
from sparkdocs.llm.limits import BLOCK_BYTES
from sparkdocs.plans.balance import join_skewed, ensure_parallelism
from sparkdocs.plans.ordered import add_row_numbers

# Fixed-point scale: gains and noise are natural-log values stored as integer thousandths.
SCALE = 1_000

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else 32 for byte in range(256)
).lower()

_BIT_SLICED_SCHEMA = "doc_id long, content long, n_words long, n_features long, planes binary, tally array<long>"


class FeatureConfig(NamedTuple):
    """Feature hashing settings: n-grams of 1 to ``max_words`` words are space-joined and bucketed by CRC-32.

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    """

    max_words: int = 2
    n_buckets: int = 10_000


class SamplingConfig(NamedTuple):
    """Settings for sampling ``percent`` of the documents with at least ``min_words`` words, rounded down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 0


@dataclass(frozen=True)
class SlicedCorpus:
    """Materialised bit ``planes`` for every document, with corpus-wide ``totals`` per bucket."""

    rows: DataFrame
    totals: np.ndarray
    features: FeatureConfig

    @classmethod
    def of(
        cls, docs: DataFrame, features: FeatureConfig = FeatureConfig()
    ) -> "SlicedCorpus":
        """Bit-slice the documents in one pass. Tasks pre-aggregate bucket counts, so only partial totals are shuffled."""
        if min(features) < 1:
            raise ValueError("max_words and n_buckets must be at least 1")
        encoded = store(
            _build_bit_sliced_features(
                ensure_parallelism(docs.select("doc_id", "text")), features
            )
        )
        partial_counts = encoded.select(F.posexplode("tally").alias("bucket", "count"))
        bucket_counts = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        totals = np.zeros(features.n_buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
        return cls(encoded.where("n_words IS NOT NULL").drop("tally"), totals, features)

    def gains(self, target: DataFrame) -> np.ndarray:
        """Return each bucket's target-to-corpus log probability ratio, scaled and floored.

        Probabilities use add-one smoothing. Only the ``text`` column of ``target`` is read.
        """
        target_totals = SlicedCorpus.of(
            target.select(F.lit(0).alias("doc_id"), "text"), self.features
        ).totals
        corpus_size, target_size = (
            float(totals.sum() + len(totals)) for totals in (self.totals, target_totals)
        )
        ratios = (
            (target_totals + 1.0) * corpus_size / ((self.totals + 1.0) * target_size)
        )
        return np.floor(SCALE * np.log(ratios)).astype(np.int64)

    def weigh(self, gains: np.ndarray) -> DataFrame:
        """Return the documents with a ``weight``: the floored mean feature gain, or 0 if there are no features."""
        gain_planes, place_values = slice_signed_bits(gains)

        @F.arrow_udf("long")
        def mean_gain(planes: pa.Array, n_features: pa.Array) -> pa.Array:
            totals = compute_sliced_dot_products(
                Texts.of(planes), gain_planes, place_values
            )
            return pa.array(totals // np.maximum(n_features.to_numpy(), 1))

        return store(
            self.rows.withColumn("weight", mean_gain("planes", "n_features")).drop(
                "planes"
            )
        )


def rank_by_importance(
    docs: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return ``(doc_id, n_features, weight, score, rank, n_words)`` for every row. Unsampled rows have a null rank.

    Ranks start at 1 and are ordered by descending score, then ascending ID. The noise depends only on
    the seed and the ID, so results are reproducible. A null ID is hashed as an empty string and sorts
    last in ties. Null and empty texts have no features and a weight of 0. Long texts are processed in
    chunks without truncation. Duplicate rows are counted separately and get equal scores but distinct
    ranks. An empty target is treated as uniform over the buckets, and empty input returns no rows.
    """
    ranked = _score_and_rank(docs, target, sampling, features)
    return ranked.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def resample(
    docs: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig = SamplingConfig(),
    features: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """Return the rows sampled by :func:`rank_by_importance`, plus any others with the same ID and text."""
    sampled = _score_and_rank(docs, target, sampling, features).where(
        "rank IS NOT NULL"
    )
    keys = sampled.select(F.struct("doc_id", "content").alias("key")).distinct()
    return join_skewed(
        docs.select(row_key(), F.struct("*").alias("row")), keys, ["key"], "left_semi"
    ).select("row.*")


def slice_bits(values: np.ndarray, n_planes: int) -> np.ndarray:
    """Pack values into bit planes, one uint64 row each. Bit ``b`` of plane ``i`` is bit ``i`` of ``values[b]``."""
    bits = np.zeros((n_planes, -(-len(values) // 64) * 64), np.uint8)
    nonzero = np.flatnonzero(values != 0)
    bits[:, nonzero] = values[nonzero] >> np.arange(n_planes)[:, None] & 1
    return np.packbits(bits, axis=1, bitorder="little").view(np.uint64)


def slice_signed_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two's complement bit planes and their place values. The last plane holds the sign bit."""
    n_planes = int(np.abs(values).max()).bit_length() + 1
    place_values = 1 << np.arange(n_planes)
    place_values[-1] *= -1
    return slice_bits(values, n_planes), place_values


def compute_sliced_dot_products(
    sliced_counts: Texts, gain_planes: np.ndarray, place_values: np.ndarray
) -> np.ndarray:
    """Return the dot product of each bit-sliced count vector with the bit-sliced gains."""
    width = gain_planes.shape[1]
    planes = sliced_counts.data.view(np.uint64).reshape(-1, width)
    offsets = sliced_counts.offsets // (8 * width)
    plane_sums = np.zeros(len(planes), np.int64)
    for gain_plane, place_value in zip(gain_planes, place_values):
        plane_sums += place_value * np.bitwise_count(planes & gain_plane).sum(
            axis=1, dtype=np.int64
        )
    bit_depths = np.diff(offsets)
    return segment_sums(
        plane_sums << ranges(np.zeros_like(bit_depths), bit_depths), offsets
    )


def _score_and_rank(
    docs: DataFrame,
    target: DataFrame,
    sampling: SamplingConfig,
    features: FeatureConfig,
) -> DataFrame:
    corpus = SlicedCorpus.of(docs, features)
    scored = corpus.weigh(corpus.gains(target)).withColumn(
        "score", F.col("weight") + _gumbel_noise(sampling.seed)
    )
    is_eligible = F.col("n_words") >= sampling.min_words
    sample_size = sampling.percent * scored.where(is_eligible).count() // 100
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), "content"]
    ranked = add_row_numbers(scored.where(is_eligible), [], order, "rank")
    with_sample_rank = ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )
    return with_sample_rank.unionByName(
        scored.where(~is_eligible), allowMissingColumns=True
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2**32
    return F.floor(-SCALE * F.log(-F.log(uniform)))


def _build_bit_sliced_features(docs: DataFrame, features: FeatureConfig) -> DataFrame:
    """Return one row of bit planes per document, plus one ``tally`` row of bucket totals per task."""
    block_bytes = BLOCK_BYTES.of(docs.sparkSession)
    # Even a very short text needs a full plane, so limit batches by row count as well as text size.
    batch_rows = max(8 * block_bytes // features.n_buckets, 1)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket_totals = np.zeros(features.n_buckets, np.int64)
        for rows in (
            batch[start : start + batch_rows]
            for batch in batches
            for start in range(0, len(batch), batch_rows)
        ):
            columns = {"n_words": [], "n_features": [], "planes": []}
            for text in rows["text"].to_pylist():
                n_words, counts = _count_buckets(text or b"", features, block_bytes)
                bucket_totals += counts
                columns["n_words"].append(n_words)
                columns["n_features"].append(counts.sum())
                columns["planes"].append(
                    slice_bits(counts, int(counts.max()).bit_length()).tobytes()
                )
            yield {"doc_id": rows["doc_id"], "content": rows["content"], **columns}
        if bucket_totals.any():
            yield {"tally": [bucket_totals]}

    keyed_docs = docs.select(row_key(), F.col("text").cast("binary")).select(
        "key.*", "text"
    )
    return map_batches(keyed_docs, encode_partition, _BIT_SLICED_SCHEMA)


def _count_buckets(
    text: bytes, features: FeatureConfig, chunk_bytes: int
) -> tuple[int, np.ndarray]:
    """Return a text's word count and its feature count per bucket."""
    n_words = 0
    counts = np.zeros(features.n_buckets, np.int64)
    for chunk, lookahead in iter_word_chunks(
        text.translate(_NORMALISATION_TABLE), chunk_bytes, features.max_words - 1
    ):
        words = chunk.split()
        n_words += len(words)
        ngram_checksums = list(map(zlib.crc32, words))
        checksums = ngram_checksums.copy()
        words += lookahead.split()
        for length in range(1, features.max_words):
            # CRC-32 is incremental, so each n-gram extends the checksum of its (n-1)-gram prefix.
            ngram_checksums = list(
                map(
                    zlib.crc32,
                    words[length:],
                    map(zlib.crc32, repeat(b" "), ngram_checksums),
                )
            )
            checksums += ngram_checksums
        counts += np.bincount(
            np.array(checksums, np.int64) % features.n_buckets,
            minlength=features.n_buckets,
        )
    return n_words, counts
