"""Array views of text columns: whole Arrow batches as bytes, codepoints, words and hashes.

Everything here works on a block of texts at once.  A block holds about
``BLOCK_BYTES`` of text, or one text if that is longer, so memory follows the
longest text and never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
#: Odd multipliers for polynomial hashes modulo 2**64.
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xD6E8FEB86659FD93


class Block(NamedTuple):
    """Texts ``first`` to ``last`` of a batch: their bytes in one array, text i at starts[i]:starts[i + 1]."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of a string array; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    buffers = texts.buffers()
    ends = np.frombuffer(buffers[1], np.int64, n + 1, texts.offset * 8)
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield Block(first, last, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values that spreads every input bit over the output."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


#: A random value for each byte, so that polynomial hashes do not see their small differences.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n - 1) modulo 2**64."""
    return _powers(base, 1 << max(20, n.bit_length()))[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` reads the hash of any span of data."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers(BYTE_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans; equal bytes give equal hashes wherever they stand."""
    inverse = powers(pow(BYTE_BASE, -1, 1 << 64), len(prefix))
    return mix((prefix[ends] - prefix[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


def spans(solid: np.ndarray, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each run of bytes marked solid; runs never cross texts."""
    padded = np.zeros(len(solid) + 2, bool)
    padded[1:-1] = solid
    edge = padded[1:] != padded[:-1]
    starts, ends = np.flatnonzero(edge & padded[1:]), np.flatnonzero(edge & padded[:-1])
    first = np.unique(block.starts[:-1][block.lengths > 0])
    inner = first[padded[first] & padded[first + 1]]
    if len(inner):
        starts, ends = np.sort(np.concatenate([starts, inner])), np.sort(np.concatenate([ends, inner]))
    return starts, ends, np.searchsorted(block.starts, starts, "right") - 1


def words(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans without space, tab and line breaks."""
    return spans(~((block.data == 32) | ((block.data >= 9) & (block.data <= 13))), block)


def shingles(hashes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of each run of ``size`` words with one owner."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(WORD_BASE) + hashes[k : k + n]
    at = np.flatnonzero(owner[:n] == owner[size - 1 :])
    return mix(total[at]), at


def codepoints(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's codepoints and the byte at which each starts, with the end as one more."""
    points = np.frombuffer(block.data.tobytes().decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    at = np.zeros(len(points) + 1, np.int64)
    np.cumsum(1 + (points > 0x7F).astype(np.int8) + (points > 0x7FF) + (points > 0xFFFF), out=at[1:])
    return points, at


def run_automaton(symbols: np.ndarray, table: np.ndarray, start: int = 0, width: int = 128) -> np.ndarray:
    """The state in which each symbol finds a deterministic automaton.

    table[state, symbol] is the next state.  Symbols are cut into chunks of
    ``width``; each chunk's map from entry to exit state is built for all states
    at once, the maps are composed by a parallel prefix scan (composition is
    associative), and each chunk is then run from the one entry state that is real.
    """
    n, states = len(symbols), table.shape[0]
    if not n:
        return np.empty(0, np.uint8)
    chunks = -(-n // width)
    padded = np.zeros(chunks * width, np.uint16)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(chunks, width).T) * np.uint16(states)
    flat = np.ascontiguousarray(table.T).astype(np.uint8).ravel()
    _, entries, alike = np.unique(table, axis=0, return_index=True, return_inverse=True)
    maps = np.repeat(entries.astype(np.uint8)[:, None], chunks, 1)  # one run for all entry states that act alike
    for column in columns:
        maps = flat.take(column + maps)
    maps = maps[alike.ravel()].T
    step = 1
    while step < chunks:
        maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.intp), 1)
        step *= 2
    state = np.concatenate([[start], maps[:-1, start]]).astype(np.uint8)
    out = np.empty((width, chunks), np.uint8)
    for k, column in enumerate(columns):
        out[k] = state
        state = flat.take(column + state)
    return out.T.ravel()[:n]
