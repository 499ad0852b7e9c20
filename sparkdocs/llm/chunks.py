"""Split text of any length at word boundaries, so that analysis only needs memory for one chunk at a time."""

import re
from collections.abc import Iterator

_WHITESPACE_PATTERN = re.compile(rb"\s")


def iter_word_chunks(
    text: bytes, chunk_size: int, lookahead: int
) -> Iterator[tuple[bytes, bytes]]:
    """Yield consecutive chunks of about ``chunk_size`` bytes, each paired with the next ``lookahead`` words.

    Words are delimited by ASCII whitespace. Every n-gram of up to ``lookahead + 1`` words starts in
    exactly one chunk, and ends in that chunk or its lookahead. Empty text yields no chunks.
    """
    lookahead_pattern = re.compile(rb"(?:\s+\S+){0,%d}" % lookahead)
    start = 0
    while start < len(text):
        whitespace = _WHITESPACE_PATTERN.search(text, start + chunk_size)
        end = whitespace.start() if whitespace else len(text)
        yield text[start:end], lookahead_pattern.match(text, end).group()
        start = end


def iter_chunk_boundaries(text: bytes | memoryview, chunk_size: int) -> Iterator[int]:
    """Yield whitespace offsets at least ``chunk_size`` bytes from each other and from the start of the text."""
    start = 0
    while whitespace := _WHITESPACE_PATTERN.search(text, start + chunk_size):
        yield (start := whitespace.start())
