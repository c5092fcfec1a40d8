"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash of the last eight bytes decides where a text is cut, so the cuts move along
with the text around them and an edit changes only the pieces that it touches. Every piece
is hashed to two characters. The block size, a power of two, is the expected length of a
piece; the smallest one is taken that cuts a text in fewer than 64 places. A fingerprint
holds its exponent and the signatures at that block size and at twice of it, so texts
whose block sizes differ by a factor of two can still be compared.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

MOST_CUTS = 64
#: Exponent of the smallest block size.
LEAST_BITS = 2
WINDOW = 8
ROLLING_FACTOR = 0x9E3779B97F4A7C15
MIXING_FACTOR = 0xD6E8FEB86659FD93
#: Bytes that are hashed at once; texts of any length take no more memory than that.
SLICE = 1 << 20
DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def piecewise_fingerprint(text: bytes | None) -> str:
    """``exponent:signature:signature at twice the block size`` of a UTF-8 text. Null
    counts as empty, and an empty text has empty signatures. Equal texts have equal
    fingerprints."""
    text = text or b""
    bits, ends, hashes = _cuts(text)
    return f"{bits}:{_signature(text, ends)}:{_signature(text, ends[hashes < _limit(bits + 1)])}"


def likeness(one: str | None, other: str | None) -> float:
    """How much two fingerprints have in common, from 0 to 1.

    The signatures at the smallest block size that both have are compared by edit
    distance: one minus the number of pieces to insert or delete, as a share of all
    pieces. Fingerprints without a common block size, and null ones, have nothing in
    common; equal ones are fully alike.
    """
    if one is None or other is None:
        return 0.0
    if one == other:
        return 1.0
    (bits, *signatures), (other_bits, *other_signatures) = one.split(":"), other.split(":")
    apart = int(bits) - int(other_bits)
    if abs(apart) > 1:
        return 0.0
    pieces, other_pieces = _pieces(signatures[apart < 0]), _pieces(other_signatures[apart > 0])
    total = len(pieces) + len(other_pieces)
    return 2 * _longest_common(pieces, other_pieces) / total if total else 1.0


def fingerprint_column(text: Column) -> Column:
    """``piecewise_fingerprint`` of a string column."""
    return F.pandas_udf(lambda texts: texts.map(piecewise_fingerprint).astype("object"), "string")(text.cast("binary"))


def likeness_column(one: Column, other: Column) -> Column:
    """``likeness`` of two columns of fingerprints."""
    return F.pandas_udf(lambda ones, others: pd.Series([likeness(a, b) for a, b in zip(ones, others)], dtype=float), "double")(one, other)


def _limit(bits: int) -> int:
    return 1 << (64 - bits)


def _cuts(text: bytes) -> tuple[int, np.ndarray, np.ndarray]:
    """The block size's exponent, the places behind which a text is cut and their hashes.
    A block size that already has too many cuts is given up at once, with its cuts."""
    data = np.frombuffer(text, np.uint8)
    bits, ends, hashes = LEAST_BITS, np.empty(0, np.int64), np.empty(0, np.uint64)
    for start in range(0, len(data) - WINDOW + 1, SLICE):
        rolled = _rolling_hashes(data[start : start + SLICE + WINDOW - 1])
        found = np.flatnonzero(rolled < _limit(bits))
        ends, hashes = np.append(ends, found + (start + WINDOW)), np.append(hashes, rolled[found])
        while len(ends) >= MOST_CUTS and bits < 63:
            bits += 1
            kept = hashes < _limit(bits)
            ends, hashes = ends[kept], hashes[kept]
    return bits, ends, hashes


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every window: a polynomial in its bytes, made from those of its halves."""
    rolled, factor = data.astype(np.uint64) + np.uint64(1), ROLLING_FACTOR
    width = 1
    while width < WINDOW:
        rolled = rolled[width:] + rolled[:-width] * np.uint64(factor)
        width, factor = 2 * width, factor * factor % 2**64
    return (rolled ^ (rolled >> np.uint64(32))) * np.uint64(MIXING_FACTOR)


def _signature(text: bytes, ends: np.ndarray) -> str:
    bounds = [0, *ends.tolist(), len(text)]
    hashes = (xxh64_intdigest(text[start:end]) for start, end in zip(bounds, bounds[1:]) if end > start)
    return "".join(DIGITS[value & 63] + DIGITS[(value >> 6) & 63] for value in hashes)


@lru_cache(maxsize=4096)
def _pieces(signature: str) -> list[str]:
    return [signature[place : place + 2] for place in range(0, len(signature), 2)]


def _longest_common(one: list[str], other: list[str]) -> int:
    """Length of the longest common subsequence. Each bit of ``open_places`` is a place of
    ``one`` that no common subsequence has needed so far."""
    everything = (1 << len(one)) - 1
    places: dict[str, int] = {}
    for place, piece in enumerate(one):
        places[piece] = places.get(piece, 0) | 1 << place
    open_places = everything
    for piece in other:
        matched = open_places & places.get(piece, 0)
        open_places = ((open_places + matched) | (open_places - matched)) & everything
    return len(one) - open_places.bit_count()
