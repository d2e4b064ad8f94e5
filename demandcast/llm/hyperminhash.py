"""HyperMinHash sketches for sets of 64-bit hashes (Yu and Weber, 2017).

The top bits of a hash select one of 256 buckets. For the smallest remainder in each bucket, a
16-bit register stores the leading-zero count and the ten bits after the first set bit. The counts
alone would form a HyperLogLog; with the mantissa, equal registers nearly always imply equal hashes.
"""

from __future__ import annotations

import numpy as np

from demandcast.llm.words import combine_hashes, mix64

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_REGISTERS = 1 << BUCKET_BITS
EMPTY = 0

# Number of remainder bits that a float64 can represent exactly.
_REMAINDER_BITS = 53


def build_sketches(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one row of registers per set. Set ``i`` is the next ``sizes[i]`` hashes, sorted."""
    registers = np.full(len(sizes) * N_REGISTERS, EMPTY, np.uint16)
    buckets = np.repeat(np.arange(len(sizes)) * N_REGISTERS, sizes)
    buckets += (hashes >> 64 - BUCKET_BITS).view(np.int64)
    min_indices = np.flatnonzero(np.diff(buckets, prepend=-1))
    remainders = hashes[min_indices] << BUCKET_BITS >> 64 - _REMAINDER_BITS | 1
    fraction, exponent = np.frexp(remainders.astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers[buckets[min_indices]] = (
        _REMAINDER_BITS - exponent + 1 << MANTISSA_BITS | mantissa
    )
    return registers.reshape(-1, N_REGISTERS)


def band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Return one LSH key per band of ``band_width`` registers for each sketch.

    Sketches are densified first: each empty register copies the first non-empty one in its own
    fixed probe order. Otherwise all small sets would collide in their empty bands.
    """
    indices = np.arange(N_REGISTERS, dtype=np.uint64)
    tagged = registers | indices << 16
    probe_order = (
        mix64(np.arange(N_REGISTERS**2, dtype=np.uint64))
        .reshape(N_REGISTERS, -1)
        .argsort(1)
    )
    is_filled = registers != EMPTY
    rows, columns = np.nonzero(~is_filled & is_filled.any(1, keepdims=True))
    for probe in probe_order.T:
        is_hit = is_filled[rows, probe[columns]]
        tagged[rows[is_hit], columns[is_hit]] = tagged[
            rows[is_hit], probe[columns[is_hit]]
        ]
        rows, columns = rows[~is_hit], columns[~is_hit]
        if not len(rows):
            break
    n_used = N_REGISTERS // band_width * band_width
    keys = combine_hashes(
        [tagged[:, offset:n_used:band_width] for offset in range(band_width)]
    )
    return (keys + indices[: keys.shape[1]]).view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's smallest remainder is approximately exponential with rate ``size / N_REGISTERS``.
    Two remainders with the same leading-zero count collide if they fall in the same mantissa step.
    """
    rate = size / N_REGISTERS
    other_rates = other_sizes / N_REGISTERS
    lower_bounds = 0.5 ** np.arange(1, _REMAINDER_BITS)
    tail_probs = np.exp(-np.outer(rate + other_rates, lower_bounds))
    mean_step_width = (tail_probs - tail_probs**2) @ lower_bounds / (1 << MANTISSA_BITS)
    return N_REGISTERS * rate * other_rates / (rate + other_rates) * mean_step_width


def estimate_jaccard(
    sketch: np.ndarray, size: int, other_sketches: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the estimated Jaccard similarity to each other sketch, and the register count used."""
    n_occupied = ((other_sketches | sketch) != EMPTY).sum(1)
    n_matches = (other_sketches == sketch).sum(1) - (N_REGISTERS - n_occupied)
    return (n_matches - expected_collisions(size, other_sizes)) / n_occupied, n_occupied
