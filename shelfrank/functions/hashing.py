"""64-bit hashes in numpy, and the layout of Bloom filters over them, once as SQL and once for tasks.

A filter is an array of 64-bit slots. The upper part of a hash names one slot and the lower part a few bits in it,
so a test reads a single number (Putze, Sanders and Singler, 2007).
"""

import numpy as np

_BIT_INDEX_SHIFTS = (0, 6, 12, 18)
_SLOT_SHIFT = 24


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers scrambled so that every bit depends on all, by the finaliser of SplitMix64."""
    numbers = (numbers ^ (numbers >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    numbers = (numbers ^ (numbers >> 27)) * np.uint64(0x94D049BB133111EB)
    return numbers ^ (numbers >> 31)


def hash_to_uniform(ids: np.ndarray, width: int, seed: int) -> np.ndarray:
    """For each 64-bit id, `width` numbers that lie evenly between -0.5 and 0.5 and depend on nothing else."""
    lanes = mix64(
        np.arange(1, width + 1, dtype=np.uint64) + np.uint64(seed * width % 2**64)
    )
    return mix64(ids.view(np.uint64)[:, None] + lanes).view(np.int64) / 2.0**64


def bloom_slot(hashed: str, slots: int) -> str:
    """SQL: the slot of a hash in a filter of that many."""
    return f"shiftrightunsigned({hashed}, {_SLOT_SHIFT}) % {slots}"


def bloom_bit_mask(hashed: str) -> str:
    """SQL: the bits that a hash sets in its slot."""
    return "({})".format(
        " | ".join(
            f"shiftleft(1L, int(shiftright({hashed}, {at}) & 63))"
            for at in _BIT_INDEX_SHIFTS
        )
    )


def might_contain(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may have been given each of the unsigned hashes. False is always right."""
    found = slots[(hashes >> _SLOT_SHIFT) % len(slots)]
    held = np.uint64(1)
    for at in _BIT_INDEX_SHIFTS:
        held = held & (found >> ((hashes >> at) & 63))
    return held.astype(bool)
