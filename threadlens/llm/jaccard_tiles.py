"""Multiply the blocks of the document-by-shingle matrix in tiles of bounded size.

A block's rows are split into *panels*, and a *tile* is the product of two panels. A tile emits one
row per document rather than one per pair.

Most rows of a large block are near-duplicates of one text. If two sets contain a and b of the
block's c *consensus* (majority) shingles, they share at least a + b - c. The block's *core* is the
clique of sets that this bound proves to be pairwise similar. Links within a core are counted from
its size, without a matrix product.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from threadlens.graph.components import connected_components
from threadlens.llm.arrays import from_lists, to_lists
from threadlens.llm.incidence import count_overlaps
from threadlens.llm.tasks import Columns, map_groups
from threadlens.operators.joins import salted_lookup
from threadlens.sources.workspace import materialize

PANEL_ROWS = 768
PANEL_ENTRIES = 500_000


def _label_components(n: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Label each of ``n`` nodes with the minimum node in its connected component."""
    root = np.arange(n)
    while len(first):
        np.minimum.at(root, np.maximum(first, second), np.minimum(first, second))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[first] != root[second]
        first = root[first[unmerged]]
        second = root[second[unmerged]]
    return root


def _count_size_compatible(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """For each size, count the ``other_sizes`` that pass the Jaccard length filter."""
    numerator, denominator = threshold.as_integer_ratio()
    other_sizes = np.sort(other_sizes)
    n_too_small = np.searchsorted(other_sizes * denominator, sizes * numerator)
    return (
        np.searchsorted(other_sizes * numerator, sizes * denominator, "right")
        - n_too_small
    )


def _majority_shingles(panel: pa.Table) -> Columns:
    """Return the shingles that occur in more than half of a panel's rows."""
    shingles, doc_freqs = np.unique(
        from_lists(panel["shingles"])[0], return_counts=True
    )
    consensus = shingles[2 * doc_freqs > len(panel)]
    return {
        "block": panel["block"][:1],
        "consensus": to_lists(consensus, [len(consensus)]),
    }


def _link_tile(tile: pa.Table, threshold: Fraction) -> Columns:
    """Return each linked set's link count and its component's minimum id within this tile.

    Links between sets in the same ``group`` are skipped because they are accounted for elsewhere.
    """
    tile = tile.sort_by("doc_id")
    ids, sizes, copies, panel, group = (
        np.asarray(tile[name])
        for name in ("doc_id", "n_shingles", "copies", "panel", "group")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(panel == low)
    right = np.flatnonzero(panel == high)
    is_diagonal = int(low == high)
    left = left[
        _count_size_compatible(sizes[left], sizes[right], threshold) > is_diagonal
    ]
    right = right[
        _count_size_compatible(sizes[right], sizes[left], threshold) > is_diagonal
    ]

    intersection = count_overlaps(
        tile["shingles"].take(left), tile["shingles"].take(right)
    )
    union = sizes[left, None] + sizes[right] - intersection
    linked = intersection * threshold.denominator >= union * threshold.numerator
    linked &= group[left, None] != group[right]
    if len(pc.list_flatten(tile["earlier"])):
        # Count a pair that shares several blocks only in the first of them.
        linked &= (
            count_overlaps(tile["earlier"].take(left), tile["earlier"].take(right)) == 0
        )
    left_idx, right_idx = np.nonzero(np.triu(linked, 1) if is_diagonal else linked)
    src, dst = left[left_idx], right[right_idx]

    degrees = np.zeros(len(ids), np.int64)
    np.add.at(degrees, src, copies[dst])
    np.add.at(degrees, dst, copies[src])
    root_ids = ids[_label_components(len(ids), src, dst)]
    has_links = degrees > 0
    return {
        "source": ids[has_links],
        "target": root_ids[has_links],
        "links": degrees[has_links],
    }


def _is_probe() -> Column:
    """Return a predicate that hash-samples about one panel of rows from each block."""
    return pmod(xxhash64("doc_id", "block"), "panels") == 0


@dataclass(frozen=True)
class BlockedProduct:
    """Blocked self-join of the ``shingles`` in ``matrix``, using the ``blocks`` in ``members``."""

    matrix: DataFrame
    members: DataFrame
    threshold: Fraction
    panel_rows: int
    scratch: str

    def _panels(self, chosen: Column) -> Column:
        n_rows = count_if(chosen)
        n_entries = F.sum(when(chosen, col("n_shingles")))
        return least(
            ceil(greatest(n_rows / self.panel_rows, n_entries / PANEL_ENTRIES)), n_rows
        )

    def _multiply(self, assignments: DataFrame) -> DataFrame:
        """Within each block, multiply the rows flagged as ``lead`` by all rows."""
        is_lead = col("lead")
        doc_hash = xxhash64("doc_id")
        n_leading = col("leading")
        n_following = col("following")
        panel_counts = assignments.groupBy("block").agg(
            self._panels(is_lead).alias("leading"),
            self._panels(~is_lead).alias("following"),
        )
        panel = when(is_lead, pmod(doc_hash, n_leading)).otherwise(
            n_leading + pmod(doc_hash, n_following)
        )
        n_tiles = when(is_lead, n_leading + n_following).otherwise(n_leading)
        tile_keys = ["block", "low", "high"]
        tiles = (
            salted_lookup(assignments, panel_counts.filter(n_leading > 0), ["block"])
            .withColumn("panel", panel)
            .withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
            .withColumns(
                {"low": least("panel", "other"), "high": greatest("panel", "other")}
            )
            .select(
                "doc_id",
                "n_shingles",
                "copies",
                "earlier",
                "group",
                "panel",
                *tile_keys,
            )
        )
        links = map_groups(
            self.matrix.join(tiles, "doc_id"),
            tile_keys,
            partial(_link_tile, threshold=self.threshold),
            "source long, target long, links long",
        )
        return materialize(links, self.scratch)

    def _seats(self, earlier: Column) -> DataFrame:
        """Return one row per (set, block) assignment, with the block's number of ``panels``."""
        assignments = self.members.withColumn("block", explode("blocks"))
        assignments = assignments.withColumns(
            {"earlier": earlier, "group": col("doc_id")}
        ).drop("blocks")
        panel_counts = assignments.groupBy("block").agg(
            self._panels(lit(True)).alias("panels")
        )
        return materialize(
            salted_lookup(assignments, panel_counts, ["block"]), self.scratch
        )

    def _multiply_across(self, assignments: DataFrame, groups: DataFrame) -> DataFrame:
        """Find links between different groups; ``groups`` maps each set to its group's minimum id.

        Every such link has an endpoint outside its block's largest group, so only those rows need
        to be flagged as ``lead``.
        """
        grouped = assignments.drop("group").join(
            groups.toDF("doc_id", "group"), "doc_id", "left"
        )
        grouped = grouped.withColumn("group", coalesce("group", "doc_id"))
        grouped = materialize(grouped, self.scratch)
        sizes = grouped.groupBy("block", "group").count()
        largest_groups = sizes.groupBy("block").agg(
            F.max(struct("count", "group")).alias("main")
        )
        # A single-panel block is cheapest to process as one tile.
        is_lead = (col("group") != col("main.group")) | (col("panels") == 1)
        flagged = salted_lookup(grouped, largest_groups, ["block"]).withColumn(
            "lead", is_lead
        )
        return self._multiply(materialize(flagged, self.scratch))

    def _cores(self, large_blocks: DataFrame) -> DataFrame:
        """Return each core member (``source``), its core's minimum id and its in-core ``links``.

        A set is tested only against its largest block, so cores never overlap.
        """
        largest_block = F.max(struct("panels", "block")).alias("home")
        primary_blocks = (
            large_blocks.groupBy("doc_id", "copies")
            .agg(largest_block)
            .select("*", "home.*")
            .drop("home")
        )
        rows = self.matrix.join(materialize(primary_blocks, self.scratch), "doc_id")
        rows = materialize(rows, self.scratch)
        consensus = map_groups(
            rows.filter(_is_probe()),
            ["block"],
            _majority_shingles,
            "block long, consensus array<long>",
        )
        # Two sets are linked if their overlap is at least numerator / (numerator + denominator) of
        # their combined size. Each core member satisfies its own half of that inequality.
        numerator, denominator = self.threshold.as_integer_ratio()
        overlap = F.size(array_intersect("shingles", "consensus")).cast("long")
        size = F.size("shingles").cast("long")
        core_members = salted_lookup(
            rows, materialize(consensus, self.scratch), ["block"]
        ).filter(
            (2 * overlap - F.size("consensus")) * (numerator + denominator)
            >= 2 * size * numerator
        )
        core_members = materialize(
            core_members.select("block", "doc_id", "copies"), self.scratch
        )
        cores = core_members.groupBy("block").agg(
            F.min("doc_id").alias("target"), F.sum("copies").alias("documents")
        )
        links = (col("documents") - col("copies")).alias("links")
        linked = salted_lookup(core_members, cores, ["block"]).withColumnRenamed(
            "doc_id", "source"
        )
        return materialize(linked.select("source", "target", links), self.scratch)

    def all_links(self) -> DataFrame:
        """Return each linked ``source``, its ``links`` and its root ``target`` per tile or core."""
        assignments = self._seats(
            F.filter("blocks", lambda block: block < col("block"))
        )
        if (large_blocks := assignments.filter("panels > 1")).isEmpty():
            return self._multiply(assignments.withColumn("lead", lit(True)))
        cores = self._cores(large_blocks)
        return self._multiply_across(assignments, cores.drop("links")).union(cores)

    def components(self) -> DataFrame:
        """Find the connected components of ``all_links``, skipping tiles that can't change them.

        A large block is first multiplied by one sampled panel of its rows, which connects most of a
        near-duplicate cluster. A second pass looks only for links between the resulting components.
        """
        assignments = self._seats(array().cast("array<long>"))
        probe_links = self._multiply(assignments.withColumn("lead", _is_probe()))
        initial_components = connected_components(probe_links, self.scratch)
        if (large_blocks := assignments.filter("panels > 1")).isEmpty():
            return initial_components
        cross_links = self._multiply_across(large_blocks, initial_components).drop(
            "links"
        )
        return connected_components(cross_links.union(initial_components), self.scratch)
