"""Word shingles of texts as sorted sets of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
_FACTORS = np.random.default_rng(5).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; one-to-one."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of its runs of ``size`` words.

    Words are parted by ASCII white space and A-Z is lower-cased. A text with fewer words is
    one shingle, one without words (or null) has none.
    """
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts, ""))))
    coded = words.flatten().dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.cast(pa.binary()).to_pylist()),
                        np.uint64, len(coded.dictionary))
    w = known[coded.indices.to_numpy()] if len(known) else np.zeros(0, np.uint64)
    runs = np.zeros(max(len(w) - size + 1, 0), np.uint64)
    for i in range(size):
        runs += w[i:i + len(runs)] * _FACTORS[i]
    runs = mix(runs)
    at = words.offsets.to_numpy() - words.offsets[0].as_py()
    sets, empty = [], np.uint64(xxhash.xxh3_64_intdigest(b""))
    for a, b in zip(at, at[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        elif b - a > 1 or b - a == 1 and w[a] != empty:
            short = (w[a:b] * _FACTORS[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short])))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
