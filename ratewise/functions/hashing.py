"""Hash families for MinHash.

A family is a modulus ``m`` and a list of ``(a, b)`` coefficient pairs; hash
``k`` maps a user id ``u`` to ``(a_k * u + b_k) mod m``. The arithmetic is
exact: the id is first reduced modulo ``m`` (which leaves the result
unchanged) so that the product of two values below 2^31 never overflows a
64-bit long.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MERSENNE_31 = 2**31 - 1
# Largest modulus m with (m - 1) * (m - 1) + (m - 1) below 2^63.
MAX_EXACT_MODULUS = 3_037_000_499


@dataclass(frozen=True)
class HashFamily:
    """Modulus and ordered coefficient pairs of a MinHash family."""

    name: str
    modulus: int
    coefficients: tuple[tuple[int, int], ...]

    def __post_init__(self) -> None:
        if not 2 <= self.modulus <= MAX_EXACT_MODULUS:
            raise ValueError(f"modulus must lie in [2, {MAX_EXACT_MODULUS}] for exact 64-bit arithmetic")
        if not self.coefficients:
            raise ValueError("a hash family needs at least one hash")

    @property
    def size(self) -> int:
        return len(self.coefficients)

    def hash_columns(self, user: Column) -> list[Column]:
        """One exact hash value per coefficient pair, as long columns."""
        m = F.lit(self.modulus).cast("long")
        reduced = F.pmod(user.cast("long"), m)
        return [
            F.pmod(reduced * F.lit(a).cast("long") + F.lit(b).cast("long"), m)
            for a, b in self.coefficients
        ]

    def hashes(self, user: Column) -> Column:
        """The array of all hash values of ``user``, in family order."""
        return F.array(*self.hash_columns(user))


# The classic family: modulus 671 (the user count of the data the method was
# first run on), slopes 1, 3, 5, 7, 9, 27, 13, 15, 17, 19, 21, 23 and
# intercepts 1..12. The sixth slope is 27 rather than 11 because 671 = 11 * 61.
CLASSIC_SLOPES = (1, 3, 5, 7, 9, 27, 13, 15, 17, 19, 21, 23)
CLASSIC = HashFamily(
    name="classic",
    modulus=671,
    coefficients=tuple((a, k + 1) for k, a in enumerate(CLASSIC_SLOPES)),
)


def seeded_family(seed: int = 42, n_hashes: int = 12, modulus: int = MERSENNE_31) -> HashFamily:
    """Reproducible family: pairs ``(randrange(1, m), randrange(m))`` from ``random.Random(seed)``."""
    rng = random.Random(seed)
    pairs = tuple((rng.randrange(1, modulus), rng.randrange(modulus)) for _ in range(n_hashes))
    return HashFamily(name=f"seeded{seed}", modulus=modulus, coefficients=pairs)


# The scalable default: seed 42, modulus 2^31 - 1.
SEEDED = seeded_family(42)


def random_family(n_hashes: int = 12, modulus: int = MERSENNE_31) -> HashFamily:
    """A freshly drawn family from the operating system's random source."""
    rng = random.SystemRandom()
    pairs = tuple((rng.randrange(1, modulus), rng.randrange(modulus)) for _ in range(n_hashes))
    return HashFamily(name="random", modulus=modulus, coefficients=pairs)
