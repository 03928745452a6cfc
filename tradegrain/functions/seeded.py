"""Deterministic pseudorandom values derived from row keys, stable across retries and row order."""

_STEPS = 2**52


def seeded_hash(seed: int, *key_columns: str) -> str:
    """Return a 64-bit hash of the key columns. Different seeds produce uncorrelated hashes."""
    return f"xxhash64({int(seed)}L, {', '.join(key_columns)})"


def uniform(seed: int, *key_columns: str) -> str:
    """Return a double uniformly distributed over [0, 1)."""
    return f"(pmod({seeded_hash(seed, *key_columns)}, {_STEPS}) / {_STEPS}D)"
