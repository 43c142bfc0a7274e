"""Golomb-Rice coding of sorted, distinct 64-bit fingerprints with numpy.

Sorted hashes have geometric gaps, for which a Rice code is close to the
entropy.  A list is kept as two bit streams: the quotients in unary and the
remainders in ``k`` bits each.
"""

from __future__ import annotations

import numpy as np


def encode(values: np.ndarray, low: int) -> tuple[int, bytes, bytes]:
    """Code ascending distinct ``values`` (uint64, all >= ``low``): k, quotients, remainders."""
    gaps = np.diff(values, prepend=np.uint64(low))
    mean = float(int(values[-1]) - low) / len(values) if len(values) else 0.0
    k = max(0, int(np.log2(0.69 * mean))) if mean > 1.5 else 0
    ones = np.cumsum((gaps >> np.uint64(k)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
    unary[ones] = 1
    rest = (gaps[:, None] >> np.arange(k, dtype=np.uint64)) & np.uint64(1)
    return k, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def decode(count: int, k: int, quotients: bytes, remainders: bytes, low: int) -> np.ndarray:
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:count]
    gaps = (np.diff(ones, prepend=-1) - 1).astype(np.uint64) << np.uint64(k)
    if k:
        bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=count * k).reshape(count, k)
        gaps += (bits.astype(np.uint64) << np.arange(k, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(low)
