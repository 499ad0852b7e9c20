"""Compute exact per-language counts of selected phrases in a single pass over the texts.

A *clause* is the text between punctuation marks and line breaks, with A-Z lowercased. A *phrase* is a
word n-gram within one clause, joined by single spaces. Fingerprints are only used for filtering and
partitioning; the counts themselves are keyed by the phrase text.

Counts are pre-aggregated per text block, so even the most frequent phrase is shuffled once per block. Phrases
with the same partition and count are packed into one newline-delimited row, and aggregated after the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkdocs.llm.arrays import Texts, ngram_fingerprints, group_indices, run_starts
from sparkdocs.llm.chunks import iter_word_chunks
from sparkdocs.llm.corpus import Columns, map_batches
from sparkdocs.llm.limits import BLOCK_BYTES, BLOOM_FILTER_BYTES
from sparkdocs.settings import SHUFFLE_PARTITIONS

# Characters that end a clause. The translation table maps them to line feeds and lowercases A-Z.
_CLAUSE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
_NORMALISATION_TABLE = bytes(
    10 if byte in _CLAUSE_DELIMITERS else byte for byte in range(256)
).lower()

# Phrases per 64-bit Bloom filter cell, for a false positive rate of about 0.5%.
_PHRASES_PER_CELL = 4


class TokenBlock:
    """A batch of tokenised text chunks. Its arrays have one element per word."""

    def __init__(self, chunks: list[tuple[str, int, bytes, bytes]]):
        langs, seeds, chunk_texts, lookaheads = zip(*chunks)
        texts = Texts.of(
            pa.array(
                [
                    chunk + lookahead
                    for chunk, lookahead in zip(chunk_texts, lookaheads)
                ],
                pa.large_binary(),
            )
        )
        self.texts, self.words = texts, texts.words()
        chunk_ids = group_indices(np.diff(self.words.offsets))
        self.langs = pa.array(langs).dictionary_encode().take(chunk_ids)
        self._is_own = (
            self.words.starts
            < (texts.offsets[:-1] + list(map(len, chunk_texts)))[chunk_ids]
        )
        self._prints = (
            texts.fingerprints(self.words)
            + np.array(seeds, np.int64).view(np.uint64)[chunk_ids]
        )
        is_clause_start = np.append(run_starts(chunk_ids), True)
        is_clause_start[
            np.searchsorted(self.words.starts, np.flatnonzero(texts.data == 10))
        ] = True
        self._goes_on = ~is_clause_start[1:]

    def fingerprints(self, length: int) -> np.ndarray:
        """Return a fingerprint of the language and the ``length``-word n-gram at each position."""
        return ngram_fingerprints(
            np.append(self._prints, np.zeros(length - 1, np.uint64)), length
        )

    def begins_phrase(self, length: int) -> np.ndarray:
        """Return a mask of ``length``-word phrase starts, excluding the lookahead to avoid double counting."""
        return self._is_own & rolling_all(self._goes_on, length - 1)

    def spell(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the text of the phrases at the given start positions."""
        # Include the gaps between words as elements, so the array can be a zero-copy view of the text buffer.
        boundaries = np.column_stack([self.words.starts, self.words.ends]).ravel()
        words_and_gaps = Texts(self.texts.data, boundaries).to_arrow()
        return pc.binary_join_element_wise(
            *(words_and_gaps.take(2 * (starts + offset)) for offset in range(length)),
            b" "
        )


class BloomFilter(NamedTuple):
    """A blocked Bloom filter that sets three bits in one cell per phrase. Its size is bounded for any phrase count."""

    cells: np.ndarray

    def passes(self, block: TokenBlock, length: int) -> np.ndarray:
        """Return a start mask of ``length``-word phrases that may be in the filter. Equal phrases get the same result."""
        cell_ids, bits = _get_bloom_positions(
            block.fingerprints(length), len(self.cells)
        )
        return self.cells[cell_ids] & bits == bits


# Given a block, maps each phrase length to a mask of the start positions to count.
PhraseSelector = Callable[[TokenBlock], dict[int, np.ndarray | bool]]


def build_bloom_filter(phrases_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter from ``(lang, phrase)`` rows. The input is scanned twice, so it should be cheap to read."""
    n_cells = (
        min(
            phrases_df.count() // _PHRASES_PER_CELL,
            BLOOM_FILTER_BYTES.of(phrases_df.sparkSession) // 8,
        )
        + 1
    )

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in filter(len, batches):
            block = TokenBlock(
                [(*row, b"") for row in zip(*batch.to_pydict().values())]
            )
            starts = block.words.offsets[:-1]
            lengths = np.diff(block.words.offsets)
            for length in np.unique(lengths).tolist():
                cell_ids, bits = _get_bloom_positions(
                    block.fingerprints(length)[starts[lengths == length]], n_cells
                )
                yield {"cell": cell_ids, "bits": bits.view(np.int64)}

    positions_df = map_batches(
        _prepare_input(phrases_df.withColumnRenamed("phrase", "text")),
        hash_phrases,
        "cell int, bits long",
    )
    nonzero_cells = (
        positions_df.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(cells.view(np.uint64))


def count_phrases(
    texts_df: DataFrame, selector: PhraseSelector, max_length: int
) -> DataFrame:
    """Return ``(lang, phrase, count)`` for the selected phrases of up to ``max_length`` words in ``(lang, text)`` rows."""
    spark = texts_df.sparkSession
    n_partitions = SHUFFLE_PARTITIONS.of(spark)
    block_bytes = BLOCK_BYTES.of(spark)

    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in _iter_token_blocks(batches, block_bytes, max_length - 1):
            for length, is_selected in selector(block).items():
                starts = np.flatnonzero(block.begins_phrase(length) & is_selected)
                if len(starts):
                    yield _pack_phrase_counts(block, starts, length, n_partitions)

    packed_df = map_batches(
        _prepare_input(texts_df),
        compute_partial_counts,
        "slot int, lang string, count long, phrases string",
    )
    exploded_df = packed_df.repartitionById(n_partitions, "slot").withColumn(
        "phrase", F.explode(F.split("phrases", "\n"))
    )
    return (
        exploded_df.groupBy("slot", "lang", "phrase")
        .agg(F.sum("count").alias("count"))
        .drop("slot")
    )


def lead_flags(flags: np.ndarray, offset: int) -> np.ndarray:
    """Shift ``flags`` left by ``offset`` positions, padding the end with False."""
    return np.append(flags, np.zeros(offset, bool))[offset:]


def rolling_all(flags: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions that start ``length`` consecutive true flags."""
    return np.logical_and.reduce(
        [lead_flags(flags, offset) for offset in range(length)]
    )


def _prepare_input(texts_df: DataFrame) -> DataFrame:
    return texts_df.select(
        "lang", F.xxhash64("lang").alias("seed"), F.col("text").cast("binary")
    )


def _iter_token_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int, lookahead_words: int
) -> Iterator[TokenBlock]:
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for lang, seed, text in zip(*batch.to_pydict().values()):
            for chunk, lookahead in iter_word_chunks(
                (text or b"").translate(_NORMALISATION_TABLE),
                block_bytes,
                lookahead_words,
            ):
                chunks.append((lang, seed, chunk, lookahead))
                buffered_bytes += len(chunk)
                if buffered_bytes >= block_bytes:
                    yield TokenBlock(chunks)
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield TokenBlock(chunks)


def _pack_phrase_counts(
    block: TokenBlock, starts: np.ndarray, length: int, n_partitions: int
) -> Columns:
    """Count the phrases at ``starts`` and pack them into one row per partition, language and count."""
    partition_ids = (
        block.fingerprints(length)[starts] % np.uint64(n_partitions)
    ).astype(np.int64)
    routing_keys = (
        block.langs.indices.to_numpy()[starts].astype(np.int64) * n_partitions
        + partition_ids
    )
    occurrences = pa.table(
        {"route": routing_keys, "phrase": block.spell(starts, length)}
    )
    phrase_counts = occurrences.group_by(
        ["route", "phrase"], use_threads=False
    ).aggregate([([], "count_all")])
    routing_keys = phrase_counts["route"].to_numpy()
    counts = phrase_counts["count_all"].to_numpy()
    order = np.lexsort([counts, routing_keys])
    group_starts = np.flatnonzero(run_starts(routing_keys[order], counts[order]))
    phrase_lists = pa.ListArray.from_arrays(
        np.append(group_starts, len(order)),
        phrase_counts["phrase"].combine_chunks().take(order),
    )
    group_lang_ids, group_partition_ids = np.divmod(
        routing_keys[order[group_starts]], n_partitions
    )
    return {
        "slot": group_partition_ids,
        "lang": block.langs.dictionary.take(group_lang_ids),
        "count": counts[order[group_starts]],
        "phrases": pc.binary_join(phrase_lists, b"\n"),
    }


def _get_bloom_positions(
    fingerprints: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter cell index and bitmask for each fingerprint."""
    bit1, bit2, bit3 = (
        np.uint64(1) << (fingerprints >> np.uint64(shift) & np.uint64(63))
        for shift in (0, 6, 12)
    )
    return (fingerprints >> np.uint64(33)).view(
        np.int64
    ) * n_cells >> 31, bit1 | bit2 | bit3
