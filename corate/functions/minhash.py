"""MinHash signatures and banding for locality-sensitive hashing (LSH)."""

from dataclasses import dataclass


@dataclass(frozen=True)
class MinHash:
    """``num_hashes`` seeded 64-bit hash functions, banded once for each width in ``band_rows``.

    Two sets match on a given MinHash value with probability equal to their Jaccard index. With the
    defaults, sets with an index of 0.5 collide in at least one band in 99.6% of cases.
    """

    num_hashes: int = 120
    band_rows: tuple[int, ...] = (3, 4)
    seed: int = 0

    def __post_init__(self) -> None:
        if self.num_hashes < 1 or not self.band_rows:
            raise ValueError("a signature needs at least one hash and one band width")
        if any(width < 1 or self.num_hashes % width for width in self.band_rows):
            raise ValueError(
                f"band widths {self.band_rows} must divide {self.num_hashes}"
            )

    @property
    def n_bands(self) -> int:
        """The total number of bands across all widths."""
        return sum(self.num_hashes // width for width in self.band_rows)

    def element_hash(self, element: str) -> str:
        """Return SQL that prehashes an element to 64 bits, to avoid rehashing long ids."""
        return f"xxhash64({self.seed}L, {element})"

    def signature(self, element_hash: str) -> str:
        """Return a SQL aggregate for the minimum of each hash function over a group."""
        minima = (f"min(xxhash64({element_hash}, {k}))" for k in range(self.num_hashes))
        return f"array({', '.join(minima)})"

    def bands(self) -> str:
        """Return a SQL generator that emits one (band_rows, band) row per band."""
        bands = (
            f"struct({width}, {band})"
            for width in self.band_rows
            for band in range(self.num_hashes // width)
        )
        return f"inline(array({', '.join(bands)})) AS (band_rows, band)"

    def share_a_band(self, left: str, right: str) -> str:
        """Return a SQL predicate for whether two signatures match on at least one whole band."""
        return " OR ".join(
            f"exists(sequence(1, {self.num_hashes}, {width}), "
            f"start -> slice({left}, start, {width}) = slice({right}, start, {width}))"
            for width in self.band_rows
        )

    def collision_chance(self, similarity: str, width: int) -> str:
        """Return SQL for the probability of any band collision at this similarity and width."""
        return f"1 - pow(1 - pow({similarity}, {width}), {self.num_hashes} / {width})"


def band_values(signature: str) -> str:
    """Return SQL for the signature slice selected by the row's ``band_rows`` and ``band``."""
    return f"slice({signature}, band * band_rows + 1, band_rows)"


def signature_similarity(left: str, right: str) -> str:
    """Return SQL for the fraction of positions at which two signatures match."""
    matches = f"zip_with({left}, {right}, (a, b) -> a = b)"
    return f"size(array_remove({matches}, false)) / size({left})"


def union_signature(left: str, right: str) -> str:
    """Return SQL for the signature of the union of two sets. ``right`` may be null."""
    return f"coalesce(zip_with({left}, {right}, (a, b) -> least(a, b)), {left})"
