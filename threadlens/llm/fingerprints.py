"""Scaled MinHash sketches (FracMinHash; Irber et al., 2022) as built-in Spark expressions.

A sketch retains every shingle hash in the lowest ``1 / scale`` of the hash range, so its size grows
with the text. Whether a shingle is retained doesn't depend on the surrounding text. Sketches can
therefore be merged and, unlike fixed-size sketches, can estimate the containment of a short text in
a long one. A sketch also retains its ``min_hashes`` smallest hashes, so short texts are represented
in full. Two sketches are compared over the hash range that both fully cover.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    coalesce,
    col,
    flatten,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from threadlens.functions.columns import bind

_HASH_BITS = 55


@dataclass(frozen=True)
class ScaledSketcher:
    """Builds sketches (sorted hash arrays) from shingles of ``n`` lowercased words."""

    n: int = 5
    scale: int = 8
    min_hashes: int = 64

    @property
    def threshold(self) -> int:
        return (1 << _HASH_BITS) // self.scale

    def _retain(self, hashes: Column) -> Column:
        def select_hashes(all_hashes: Column) -> Column:
            below_threshold = F.filter(all_hashes, lambda value: value < self.threshold)
            smallest = F.slice(
                sort_array(array_distinct(all_hashes)), 1, self.min_hashes
            )
            return bind(
                sort_array(array_distinct(below_threshold)),
                lambda sample: when(size(sample) >= self.min_hashes, sample).otherwise(
                    smallest
                ),
            )

        return bind(hashes, select_hashes)

    def comparable(self, sketch: Column, other: Column) -> Column:
        """Count the hashes in ``sketch`` that fall within the hash range covered by ``other``."""
        cutoff = greatest(array_max(other), lit(self.threshold - 1))
        max_hash = when(size(other) < self.min_hashes, 1 << _HASH_BITS).otherwise(
            cutoff
        )
        return bind(
            max_hash, lambda limit: size(F.filter(sketch, lambda value: value <= limit))
        )

    def sketch(self, text: Column) -> Column:
        """Sketch the full text. Fewer than ``n`` words form one shingle; null text has none."""

        def hash_shingles(words: Column) -> Column:
            count = greatest(size(words) - self.n + 1, lit(1))
            hashes = transform(
                F.slice(words, 1, count),
                lambda _, i: xxhash64(F.slice(words, i + 1, self.n)),
            )
            return transform(
                hashes, lambda value: shiftrightunsigned(value, 64 - _HASH_BITS)
            )

        words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
        return self._retain(
            bind(transform(words, lambda word: xxhash64(word)), hash_shingles)
        )

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into a sketch of their union. The inputs may use a finer scale."""
        return self._retain(flatten(array_compact(array(*sketches))))


def fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as dot-separated hexadecimal hashes."""
    return array_join(transform(sketch, lambda value: F.hex(value)), ".")


def _intersection_size(first: Column, second: Column) -> Column:
    return size(array_intersect(first, second))


def _safe_ratio(part: Column, whole: Column) -> Column:
    return when(whole == 0, 1.0).otherwise(part / whole)


def containment(
    part: Column, whole: Column, sketcher: ScaledSketcher = ScaledSketcher()
) -> Column:
    """Estimate the fraction of ``part``'s shingles found in ``whole``; 1 if ``part`` is empty.

    Returns null (unknown) if all of ``part``'s hashes are outside the range covered by ``whole``.
    ``sketcher`` must be the one that built the sketches.
    """
    ratio = try_divide(
        _intersection_size(part, whole), sketcher.comparable(part, whole)
    )
    return when(size(part) == 0, 1.0).otherwise(ratio)


def resemblance(
    first: Column, second: Column, sketcher: ScaledSketcher = ScaledSketcher()
) -> Column:
    """Estimate the Jaccard similarity of two texts' shingle sets; 1 if both are empty.

    ``sketcher`` must be the one that built the sketches.
    """
    total_size = sketcher.comparable(first, second) + sketcher.comparable(second, first)
    return bind(
        _intersection_size(first, second), lambda n: _safe_ratio(n, total_size - n)
    )


def with_fingerprints(
    docs: DataFrame,
    sketcher: ScaledSketcher = ScaledSketcher(),
    text_col: str = "text",
    prefix: str = "",
) -> DataFrame:
    """Add ``<prefix>sketch`` and ``<prefix>fingerprint`` columns, replacing any existing ones.

    Null, empty and blank texts get an empty sketch and fingerprint. Long texts are not truncated.
    Each row is processed regardless of its other columns, and equal texts get equal results.
    """
    sketched = docs.withColumn(f"{prefix}sketch", sketcher.sketch(col(text_col)))
    return sketched.withColumn(
        f"{prefix}fingerprint", fingerprint(col(f"{prefix}sketch"))
    )
