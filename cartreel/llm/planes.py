"""Transpose fixed-width values into byte or bit planes, which compress much better."""

from __future__ import annotations

import numpy as np


def to_byte_planes(values: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``i`` holds byte ``i`` of every value."""
    rows = (
        np.ascontiguousarray(values)
        .view(np.uint8)
        .reshape(len(values), values.itemsize)
    )
    return np.ascontiguousarray(rows.T)


def from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return (
        np.ascontiguousarray(planes.reshape(dtype.itemsize, -1).T).ravel().view(dtype)
    )


def to_bit_planes(values: np.ndarray) -> np.ndarray:
    """Return a matrix whose row ``i`` holds bit ``i`` of every value, packed eight per byte."""
    bits = np.unpackbits(to_byte_planes(values), axis=0, bitorder="little")
    return np.packbits(bits, axis=1, bitorder="little")


def from_bit_planes(planes: np.ndarray, dtype: np.dtype, count: int) -> np.ndarray:
    packed = planes.reshape(8 * dtype.itemsize, -1)
    bits = np.unpackbits(packed, axis=1, count=count, bitorder="little")
    return from_byte_planes(np.packbits(bits, axis=0, bitorder="little"), dtype)
