"""TF-IDF passage vectors and latent semantic analysis (LSA) using a distributed randomised SVD.

A term is a run of letters and digits in the lowercased text, or a single character of a script that is
written without spaces. Feature hashing maps terms to a fixed number of slots, so the size of the statistics
is independent of the corpus. A passage is a row of slots, padded with :data:`EMPTY_SLOT`.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import Texts, lengths_to_offsets, pieces, ranges
from sparkdocs.llm.chunks import iter_chunk_boundaries
from sparkdocs.llm.corpus import Columns, low_memory_conf, map_batches, store
from sparkdocs.llm.limits import BLOCK_BYTES
from sparkdocs.session import configured

EMPTY_SLOT = 2**18

# Sliding window stride in terms. Each passage is two strides long.
STRIDE = 16

_TERM_BYTE_MASK = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Inclusive code point ranges of full-width punctuation.
_FULLWIDTH_PUNCTUATION_RANGES = (
    (0xFF01, 0xFF0F),
    (0xFF1A, 0xFF20),
    (0xFF3B, 0xFF40),
    (0xFF5B, 0xFF65),
)

# UTF-8 (lead byte, second byte range, byte length) for Latin-1 symbols, general punctuation and CJK punctuation.
_PUNCTUATION = (
    (0xC2, range(0x80, 0xC0), 2),
    (0xE2, range(0x80, 0x82), 3),
    (0xE3, range(0x80, 0x81), 3),
)

# Inclusive code point ranges of Thai and Lao, Myanmar, Khmer, kana, and the Han ideograph blocks.
_UNSPACED_SCRIPT_RANGES = (
    (0xE00, 0xEFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
)

# Bytes of text to tokenise at a time.
_CHUNK_BYTES = 2**22

_OVERSAMPLING, _POWER_STEPS = 16, 2

# Matrix rows summed per task, and rows gathered per batch so that they fit in the CPU cache.
_STRIPE_ROWS, _CACHED_ROWS = 1_024, 32

# Maximum columns in the decomposed matrix. Additional terms share columns, which bounds the latent space size.
_MAX_COLUMNS = 2**14

# Maximum Gram matrix cells in memory per task, and matrix rows per stored block.
_HELD_CELLS, _STORED_ROWS = 2**25, 128

_GRAM_BLOCK_SCHEMA = "n_passages long, rows binary, columns binary, cells binary"


class Terms(NamedTuple):
    """Flattened term fingerprints for a batch of texts, with the start offset of each text."""

    prints: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Terms":
        """Tokenise texts in chunks, so that only the fingerprints of long texts are held in full."""
        texts = Texts.of(column)
        boundaries = [
            0,
            *iter_chunk_boundaries(memoryview(texts.data), _CHUNK_BYTES),
            len(texts.data),
        ]
        chunks = (
            Texts(texts.data[start:end], texts.offsets.clip(start, end) - start)
            for start, end in pairwise(boundaries)
        )
        fingerprints, offsets = zip(
            *(cls._of_chunk(chunk.to_arrow().view(pa.string())) for chunk in chunks)
        )
        return cls(np.concatenate(fingerprints), sum(offsets))

    @classmethod
    def _of_chunk(cls, column: pa.Array) -> "Terms":
        texts = Texts.of(pc.utf8_lower(column))
        term_mask = texts.where(_TERM_BYTE_MASK)
        for lead_byte, second_bytes, length in _PUNCTUATION:
            starts = np.flatnonzero(texts.data == lead_byte)
            starts = starts[np.isin(texts.data[starts + 1], second_bytes)]
            term_mask[starts[:, None] + np.arange(length)] = False
        three_byte_starts = np.flatnonzero(texts.data >> 4 == 0xE)
        code_points = (
            texts.data[three_byte_starts[:, None] + np.arange(3)] & [0x0F, 0x3F, 0x3F]
        ) @ [2**12, 2**6, 1]
        term_mask[
            three_byte_starts[
                _is_in_ranges(code_points, _FULLWIDTH_PUNCTUATION_RANGES), None
            ]
            + np.arange(3)
        ] = False
        unspaced_starts = three_byte_starts[
            _is_in_ranges(code_points, _UNSPACED_SCRIPT_RANGES)
        ]
        terms = texts.runs(
            term_mask, cuts=np.append(unspaced_starts, unspaced_starts + 3)
        )
        return cls(texts.fingerprints(terms), terms.offsets)

    def of_text(self, row: int) -> np.ndarray:
        return self.prints[self.offsets[row] : self.offsets[row + 1]]

    def strides(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the slots in rows of :data:`STRIDE`, with a padding row after each text, and each text's row offset."""
        counts = np.diff(self.offsets)
        row_offsets = lengths_to_offsets(
            np.where(counts > 0, (counts - 1) // STRIDE + 2, 0)
        )
        slots = np.full(row_offsets[-1] * STRIDE, EMPTY_SLOT, np.int32)
        slots[ranges(row_offsets[:-1] * STRIDE, counts)] = fingerprints_to_slots(
            self.prints
        )
        return slots.reshape(-1, STRIDE), row_offsets


class LatentSpace(NamedTuple):
    """An LSA model in which each slot's latent vector is ``idf[slot] * vectors[row_of_slot[slot]]``."""

    idf: np.ndarray
    row_of_slot: np.ndarray
    vectors: np.ndarray

    def project(self, passages: np.ndarray) -> np.ndarray:
        projected = np.empty((len(passages), self.vectors.shape[1]), np.float32)
        for start in range(0, len(passages), _CACHED_ROWS):
            batch = slice(start, start + _CACHED_ROWS)
            weights = self.idf[passages[batch]]
            vectors = self.vectors.take(self.row_of_slot[passages[batch]], axis=0)
            projected[batch] = (weights[:, None] @ vectors)[:, 0]
        return projected


def fingerprints_to_slots(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints & np.uint64(EMPTY_SLOT - 1)).astype(np.int32)


def strides_to_passages(strides: np.ndarray) -> np.ndarray:
    return np.hstack([strides[:-1], strides[1:]])


def compute_tfidf_norms(passages: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each TF-IDF vector. The k-th repeat of a term adds 2k + 1 to its squared count."""
    slots = np.sort(passages, axis=1)
    positions = np.arange(passages.shape[1], dtype=np.int16)
    run_start = np.maximum.accumulate(
        (np.diff(slots, axis=1, prepend=np.int32(-1)) != 0) * positions, axis=1
    )
    return np.sqrt(
        (np.square(idf[slots]) * (2 * (positions - run_start) + 1)).sum(axis=1)
    )


def compute_idf(texts_df: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each slot over all passages in a text column, and the passage count."""
    block_bytes = BLOCK_BYTES.of(texts_df.sparkSession)

    def count_passage_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Columns]:
        counts = np.zeros(EMPTY_SLOT + 1, np.int64)
        for passages in _iter_passages(batches, block_bytes):
            slots = np.sort(passages, axis=1)
            counts[:EMPTY_SLOT] += np.bincount(
                slots[np.diff(slots, axis=1, append=np.int32(EMPTY_SLOT)) != 0],
                minlength=EMPTY_SLOT,
            )
            counts[EMPTY_SLOT] += len(passages)
        yield {"slot": np.flatnonzero(counts), "n": counts[counts > 0]}

    with low_memory_conf(texts_df.sparkSession):
        totals = (
            map_batches(texts_df, count_passage_frequencies, "slot int, n long")
            .groupBy("slot")
            .sum("n")
            .toArrow()
        )
    counts = np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), EMPTY_SLOT + 1)
    idf = np.log((counts[EMPTY_SLOT] + 1) / (counts + 0.5)).astype(np.float32)
    idf[EMPTY_SLOT] = 0
    return idf, int(counts[EMPTY_SLOT])


def get_occupied_slot_mask(idf: np.ndarray, n_passages: int) -> np.ndarray:
    """Return a mask of the slots that occur in at least one passage."""
    return idf < np.log(n_passages + 1)


def fit_space(
    focus_passages: np.ndarray, background_df: DataFrame, idf: np.ndarray, rank: int
) -> LatentSpace:
    """Compute the top right singular vectors of L2-normalised passages, over the terms in ``focus_passages``.

    ``background_df`` has one text column. All of its passages are used, with their total weight capped at
    that of ``focus_passages``. Randomised subspace iteration (Halko, Martinsson and Tropp, 2011) keeps the
    passages on the executors, so only terms-by-``rank`` matrices are exchanged with the driver.
    """
    spark = background_df.sparkSession
    focus_slots = np.setdiff1d(focus_passages, [EMPTY_SLOT])
    n_columns = min(len(focus_slots), _MAX_COLUMNS)
    row_of_slot = np.full(EMPTY_SLOT + 1, n_columns, np.int32)
    row_of_slot[focus_slots] = np.arange(len(focus_slots)) % n_columns
    n_tasks = spark.sparkContext.defaultParallelism
    gram_df = _compute_gram_blocks(background_df.coalesce(n_tasks), idf, row_of_slot)
    weight = len(focus_passages) / max(
        gram_df.agg(F.sum("n_passages")).first()[0] or 0, len(focus_passages)
    )
    focus_df = spark.createDataFrame(
        pa.table({"slots": _serialise_passages(focus_passages)})
    ).repartition(min(n_tasks, 16))
    passages_df = focus_df.unionByName(
        gram_df.where("cells IS NOT NULL").coalesce(n_tasks), allowMissingColumns=True
    )

    def build_space(basis: np.ndarray) -> LatentSpace:
        return LatentSpace(
            idf, row_of_slot, np.pad(basis, ((0, 1), (0, 0))).astype(np.float32)
        )

    product = np.random.default_rng(0).standard_normal(
        (n_columns, min(rank + _OVERSAMPLING, n_columns))
    )
    for _ in range(_POWER_STEPS + 1):
        basis = np.linalg.qr(product)[0]
        product = _multiply_by_gram_matrix(passages_df, weight, build_space(basis))[:-1]
    return build_space(basis @ np.linalg.eigh(basis.T @ product)[1][:, -rank:])


def _compute_gram_blocks(
    texts_df: DataFrame, idf: np.ndarray, row_of_slot: np.ndarray
) -> DataFrame:
    """Return blocks of ``cells`` that sum, with their transposes, to the Gram matrix of the L2-normalised passages.

    Their size is independent of the corpus size, and they let the power iterations avoid rescanning it. The corpus
    is scanned once per band of rows that fits in a task: once for up to 5,792 columns, and at most eight times.
    """
    block_bytes = BLOCK_BYTES.of(texts_df.sparkSession)
    n_columns = int(row_of_slot[EMPTY_SLOT])
    band_height = _HELD_CELLS // n_columns

    def compute_band(
        start_row: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        band = np.zeros(
            (
                min(band_height, n_columns - start_row),
                min(start_row + band_height, n_columns),
            )
        )
        n_passages = 0
        for passages in _iter_passages(batches, block_bytes):
            _accumulate_term_products(band, start_row, passages, idf, row_of_slot)
            n_passages += len(passages)
        if not start_row:
            yield {
                "n_passages": [n_passages],
                "rows": [None],
                "columns": [None],
                "cells": [None],
            }
        nonzero_rows = np.flatnonzero(band.any(axis=1))
        for start in range(0, len(nonzero_rows), _STORED_ROWS):
            rows = nonzero_rows[start : start + _STORED_ROWS]
            columns = np.flatnonzero(band[rows].any(axis=0))
            block = {
                "rows": start_row + rows,
                "columns": columns,
                "cells": band[np.ix_(rows, columns)].astype(np.float32),
            }
            yield {
                "n_passages": [0],
                **{name: [values.tobytes()] for name, values in block.items()},
            }

    band_dfs = (
        map_batches(texts_df, partial(compute_band, start_row), _GRAM_BLOCK_SCHEMA)
        for start_row in range(0, n_columns, band_height)
    )
    return store(reduce(DataFrame.union, band_dfs))


def _accumulate_term_products(
    band: np.ndarray,
    start_row: int,
    passages: np.ndarray,
    idf: np.ndarray,
    row_of_slot: np.ndarray,
) -> None:
    """Add each pairwise term product once, halving squares, to the lower-triangular band starting at ``start_row``."""
    sorted_keys = np.sort(
        row_of_slot[passages].astype(np.int64) << 32 | passages, axis=1
    )
    rows = sorted_keys >> 32
    values = idf[sorted_keys & 2**32 - 1] / compute_tfidf_norms(passages, idf)[
        :, None
    ].astype(band.dtype)
    for position, in_band in enumerate(
        ((rows >= start_row) & (rows < start_row + len(band))).T
    ):
        prefix_rows = rows[in_band, : position + 1]
        prefix_values = values[in_band, : position + 1]
        products = prefix_values * prefix_values[:, -1:]
        products[:, -1] /= 2
        flat_indices = (prefix_rows[:, -1:] - start_row) * band.shape[1] + prefix_rows
        np.add.at(band.ravel(), flat_indices.ravel(), products.ravel())


def _multiply_by_gram_matrix(
    passages_df: DataFrame, weight: float, space: LatentSpace
) -> np.ndarray:
    """Multiply ``space.vectors`` by the Gram matrix of L2-normalised passages plus Gram blocks scaled by ``weight``."""
    broadcast_space = passages_df.sparkSession.sparkContext.broadcast(tuple(space))

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        idf, row_of_slot, vectors = broadcast_space.value
        product = np.zeros(vectors.shape, np.float32)
        for record in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            if record["slots"] is None:
                rows, columns = (
                    np.frombuffer(record[name], np.int64)
                    for name in ("rows", "columns")
                )
                cells = weight * np.frombuffer(record["cells"], np.float32).reshape(
                    len(rows), -1
                )
                product[rows] += cells @ vectors[columns]
                product[columns] += cells.T @ vectors[rows]
            else:
                slots, counts = np.unique(
                    np.frombuffer(record["slots"], np.int32), return_counts=True
                )
                tfidf = counts * idf[slots]
                rows, inverse = np.unique(row_of_slot[slots], return_inverse=True)
                row_weights = np.bincount(
                    inverse, tfidf / np.linalg.norm(tfidf)
                ).astype(np.float32)
                product[rows] += np.outer(row_weights, row_weights @ vectors[rows])
        stripe_starts = range(0, len(product), _STRIPE_ROWS)
        yield {
            "stripe": list(stripe_starts),
            "values": [
                product[start : start + _STRIPE_ROWS].tobytes()
                for start in stripe_starts
            ],
        }

    def sum_partial_products(partials: pa.Table) -> pa.Table:
        total = (
            Texts.of(partials["values"])
            .data.view(np.float32)
            .reshape(len(partials), -1)
            .sum(axis=0)
        )
        return pa.table({"stripe": partials["stripe"][:1], "values": [total.tobytes()]})

    schema = "stripe long, values binary"
    # A Gram block can be several megabytes, so use a small reader batch size.
    with low_memory_conf(spark := passages_df.sparkSession), configured(
        spark, {"spark.sql.parquet.columnarReaderBatchSize": 4}
    ):
        stripes = (
            map_batches(passages_df, multiply_partition, schema)
            .groupBy("stripe")
            .applyInArrow(sum_partial_products, schema)
            .toArrow()
        )
    broadcast_space.unpersist()
    return (
        Texts.of(stripes.sort_by("stripe")["values"])
        .data.view(np.float32)
        .reshape(space.vectors.shape)
    )


def _iter_passages(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for row_slice in pieces(batch.column(0), block_bytes):
            passages = strides_to_passages(
                Terms.of(batch.column(0)[row_slice]).strides()[0]
            )
            yield passages[passages[:, 0] != EMPTY_SLOT]


def _serialise_passages(passages: np.ndarray) -> pa.Array:
    return Texts(
        passages.ravel().view(np.uint8),
        4 * passages.shape[1] * np.arange(len(passages) + 1),
    ).to_arrow()


def _is_in_ranges(
    code_points: np.ndarray, bounds: tuple[tuple[int, int], ...]
) -> np.ndarray:
    return np.logical_or.reduce(
        [(first <= code_points) & (code_points <= last) for first, last in bounds]
    )
