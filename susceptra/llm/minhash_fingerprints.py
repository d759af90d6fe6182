"""Short fingerprints of texts whose likeness estimates how many word shingles the texts share.

One-permutation MinHash: every distinct shingle of five words is hashed once, its hash
names one of BINS bins, and each bin keeps its least hash.  A bin that stays empty takes
the hash of another bin, drawn for it alone: of the bins with a hash the one for which a
fixed table of random numbers has the least entry.  Two texts then agree in a bin with
the probability of their Jaccard similarity, however short they are.

A fingerprint stores only the BITS low-order bits of each bin, two bins a byte.  Bins
that differ still agree in these bits once in 2**BITS times, which ``likeness`` takes
out again.

Letters A-Z count as lower case.  A text of fewer than five words is one shingle.  Null,
empty and blank texts have an empty fingerprint, which is like other empty ones and
unlike all else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from susceptra.llm.jaccard_join import shingle_sets
from susceptra.llm.scan import blocks, mix

BINS = 512
BITS = 4
#: DRAWS[a, b]: how late empty bin b turns to bin a, with a in the last nine bits.
DRAWS = (mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)) >> np.uint64(32) & np.uint64(0xFFFFFE00)).astype(np.uint32).reshape(BINS, BINS) | np.arange(BINS, dtype=np.uint32)[:, None]

#: Added to the hash of each bin, so that two hashes whose last bits agree in one bin need not do so in another.
SALTS = mix(np.arange(BINS, dtype=np.uint64))


def pack(shingles: np.ndarray) -> bytes:
    """The fingerprint of ascending shingle hashes."""
    if not len(shingles):
        return b""
    bins = (shingles >> np.uint64(55)).astype(np.intp)
    first = np.flatnonzero(np.diff(bins, prepend=-1))  # hashes ascend, so the first of a bin is its least
    held = np.zeros(BINS, np.uint64)
    held[bins[first]] = shingles[first]
    if len(first) < BINS:
        source = DRAWS[bins[first]].min(0) & np.uint32(BINS - 1)
        source[bins[first]] = bins[first]
        held = held[source]
    low = (mix(held + SALTS) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    return (low[::2] << BITS | low[1::2]).tobytes()


@F.arrow_udf(BinaryType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text."""
    return pa.array([pack(found) for block in blocks(texts) for found in shingle_sets(block)], pa.binary())


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """The estimated Jaccard similarity of the texts behind two fingerprints, 0 to 1."""
    chance = 0.5**BITS
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        if not a or not b:
            out.append(float(not a and not b))
            continue
        differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
        agree = np.count_nonzero(differ < 1 << BITS) + np.count_nonzero((differ & ((1 << BITS) - 1)) == 0)
        out.append(max(0.0, (agree / BINS - chance) / (1 - chance)))
    return pa.array(out, pa.float64())
