"""Deterministic, seeded random values.

Each value is a hash of the seed, a label and the row key. Unlike `rand`, it does not depend on
partitioning, so results are reproducible across task retries and cluster sizes. Values with different
labels are independent.
"""

import hashlib

from wardgate.functions.sql import let, literal


def random_bits(seed: int, label: str, row_key: str) -> str:
    """Generate a random bigint. `row_key` is one or more comma-separated expressions that uniquely identify a row."""
    salt = int.from_bytes(hashlib.sha256(f"{seed}/{label}".encode()).digest()[:7])
    return f"xxhash64({row_key}, {literal(salt)})"


def random_below(bound: int, seed: int, label: str, row_key: str) -> str:
    """Generate a random integer in the range [0, `bound`)."""
    return f"pmod({random_bits(seed, label, row_key)}, {literal(bound)})"


def random_uniform(seed: int, label: str, row_key: str) -> str:
    """Generate a uniformly distributed double in the open interval (0, 1)."""
    return f"((shiftrightunsigned({random_bits(seed, label, row_key)}, 12) + 0.5D) / {literal(2.0**52)})"


def random_normal(seed: int, label: str, row_key: str) -> str:
    """Generate a standard normal value using the Box-Muller transform.

    The lambda in `let` prevents codegen from combining many such columns into one method too large to compile.
    """
    radius = f"sqrt(-2 * ln({random_uniform(seed, f'{label}/radius', row_key)}))"
    cosine = let(
        "turn", random_uniform(seed, f"{label}/angle", row_key), "cos(2 * pi() * turn)"
    )
    return f"({radius} * {cosine})"
