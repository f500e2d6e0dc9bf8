"""Compact bytes for arrays that travel between tasks."""

from __future__ import annotations

import pickle

import numpy as np
import zstandard


def pack(*arrays: np.ndarray) -> bytes:
    """Arrays of numbers, compressed byte plane by byte plane: the high bytes of small numbers vanish."""
    planes = [np.ascontiguousarray(np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T) for a in arrays]
    return zstandard.compress(pickle.dumps([(a.dtype.str, p) for a, p in zip(arrays, planes)], protocol=5), 1)


def unpack(data: bytes) -> list[np.ndarray]:
    return [np.ascontiguousarray(p.T).view(kind).ravel() for kind, p in pickle.loads(zstandard.decompress(data))]
