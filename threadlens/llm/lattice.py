"""A SentencePiece vocabulary and the lattice of all possible segmentations of a word."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from threadlens.llm.arrays import (
    from_binaries,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    to_binaries,
    totals,
)
from threadlens.llm.words import Tokens

END = -1
_SPACE = ord(" ")
_BYTE_PENALTY = 10.0
# Byte length of a UTF-8 character, indexed by its leading byte; 0 for continuation bytes.
_CHARACTER_BYTES = np.repeat([1, 0, 2, 3, 4], [128, 64, 32, 16, 16])


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores as is, or convert BPE ranks to log probabilities using Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    weights = 1 / (np.argsort(np.argsort(-scores, kind="stable")) + 1)
    return np.log(weights / weights.sum())


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary pieces indexed by id, with a byte trie in which branch i leads to state i + 1.

    ``separable`` flags the byte pairs, indexed as first * 256 + second, that occur in no piece.
    """

    surfaces: pa.Array
    log_probs: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    adds_space: bool
    branches: pd.Index
    piece_at: np.ndarray
    separable: np.ndarray

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        model = SentencePieceProcessor(model_proto=model_proto)
        byte_ids = model.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        surfaces = {
            i: model.id_to_piece(i).replace("▁", " ").encode() for i in normal_ids
        }
        if model.unk_id() in byte_ids:
            raise ValueError(
                "The model needs byte fallback, so that it can spell every text"
            )
        separable = np.tile(_CHARACTER_BYTES > 0, 256)
        separable[
            [a << 8 | b for piece in surfaces.values() for a, b in pairwise(piece)]
        ] = False

        branches, piece_at = {}, [-1]
        for piece_id, surface in surfaces.items():
            state = 0
            for byte in surface:
                state = branches.setdefault(state << 8 | byte, len(piece_at))
                piece_at += [-1] * (state == len(piece_at))
            piece_at[state] = piece_id

        normal_log_probs = _log_probabilities(np.array(model.get_score(normal_ids)))
        log_probs = np.full(len(model), normal_log_probs.min() - _BYTE_PENALTY)
        log_probs[normal_ids] = normal_log_probs
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        return cls(
            pa.array(
                [surfaces.get(i, b"") for i in range(len(model))], pa.large_binary()
            ),
            log_probs,
            np.array(byte_ids),
            model.unk_id(),
            model.normalize("a").startswith("▁"),
            pd.Index(list(branches)),
            np.array(piece_at),
            separable,
        )

    def words(self, texts: pa.Array) -> Tokens:
        """Split texts at boundaries no piece can span. Also works for scripts without spaces."""
        content, sizes = from_binaries(texts)
        if self.adds_space:
            content = np.insert(
                content, sizes_to_offsets(sizes)[:-1][sizes > 0], _SPACE
            )
            sizes = sizes + (sizes > 0)
        offsets = sizes_to_offsets(sizes)
        is_word_start = np.zeros(len(content), bool)
        is_word_start[1:] = self.separable[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_word_start[offsets[:-1][sizes > 0]] = True
        starts = np.flatnonzero(is_word_start)
        words = to_binaries(content, np.diff(starts, append=len(content)))
        return Tokens.coded(words, np.diff(np.searchsorted(starts, offsets)))

    def spell(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Decode lists of piece ids to bytes."""
        content, piece_sizes = from_binaries(self.surfaces.take(ids))
        sizes = totals(piece_sizes, sizes)
        non_empty = np.flatnonzero(sizes * self.adds_space)
        starts = sizes_to_offsets(sizes)
        prefixed = non_empty[content[starts[non_empty]] == _SPACE]
        sizes[prefixed] -= 1
        return to_binaries(np.delete(content, starts[prefixed]), sizes)


def _find_piece_matches(
    model: PieceModel, content: np.ndarray, positions: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Return all pieces starting at each node, bit-packed as (node, -length, piece) and sorted."""
    nodes = np.arange(len(positions))
    state = np.zeros(len(positions), np.int64)
    length = 0
    edges = []
    unmatched_char_sizes = _CHARACTER_BYTES[content[positions]]
    while len(nodes):
        state = (
            model.branches.get_indexer(state << 8 | content[positions[nodes] + length])
            + 1
        )
        length, pieces = length + 1, model.piece_at[state]
        hits = np.flatnonzero(pieces >= 0)
        matched_nodes = nodes[hits]
        edges.append(matched_nodes << 32 | 255 - length << 24 | pieces[hits])
        unmatched_char_sizes[
            matched_nodes[unmatched_char_sizes[matched_nodes] == length]
        ] = -1
        active = np.flatnonzero((state > 0) & (remaining[nodes] > length))
        nodes, state = nodes[active], state[active]
    nodes = np.flatnonzero(unmatched_char_sizes >= 0)
    edges.append(
        nodes << 32 | 255 - 1 << 24 | model.byte_ids[content[positions[nodes]]]
    )
    return np.sort(np.concatenate(edges))


class Lattice:
    """A segmentation lattice with a node per byte of each distinct word and an edge per piece match.

    A path's probability is proportional to the product of its piece probabilities raised to
    ``alpha``. ``log_chance`` is the log probability of an edge given its source node, so its sum
    along a partial path is an exact search heuristic: the log mass of all that path's completions.
    """

    def __init__(self, model: PieceModel, words: pa.Array, alpha: float):
        content, sizes = from_binaries(words)
        remaining = np.repeat(sizes, sizes) - concat_ranges(0, sizes)
        # Number nodes by distance from the end of the word, so edges point to earlier nodes.
        positions = np.argsort(
            remaining.astype(np.min_scalar_type(remaining.max(initial=0))),
            kind="stable",
        )
        node_at = np.zeros(len(positions) + 1, np.int64)
        remaining = remaining[positions]
        node_at[positions] = np.arange(len(positions))

        edges = _find_piece_matches(model, content, positions, remaining)
        self.source = edges >> 32
        self.piece = (edges & 0xFFFFFF).astype(np.int32)
        length = 255 - (edges >> 24 & 255)
        word_starts = sizes_to_offsets(sizes)
        self.entry = node_at[word_starts[:-1]]
        node_at[word_starts] = END
        self.target = node_at[positions[self.source] + length]
        self.degree = np.bincount(self.source, minlength=len(positions))
        self.first = sizes_to_offsets(self.degree)

        log_mass = alpha * model.log_probs[self.piece]
        node_log_mass = np.zeros(len(positions) + 1)
        for start, size in zip(*find_runs(remaining)):
            offsets = self.first[start : start + size]
            level = slice(offsets[0], self.first[start + size])
            log_mass[level] += node_log_mass[self.target[level]]
            node_log_mass[start : start + size] = np.logaddexp.reduceat(
                log_mass[level], offsets - offsets[0]
            )
        self.log_chance = log_mass - node_log_mass[self.source]
        self._chance = np.exp(self.log_chance)
        self._chance[self.first[1:] - 1] = np.inf

    def walk(
        self, nodes: np.ndarray, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a path from each node to its word's end. Return all edges and per-path offsets."""
        path_ids = np.arange(len(nodes))
        sizes = np.zeros(len(nodes), np.int64)
        steps = []
        while len(path_ids):
            # Knuth's 64-bit linear congruential generator.
            seeds = seeds * 6364136223846793005 + 1442695040888963407
            edges = self.first[nodes]
            residual = (seeds >> 11).view(np.int64) * 2.0**-53 - self._chance[edges]
            pending = still_pending = np.flatnonzero(residual >= 0)
            while len(pending):
                edges[pending] += 1
                residual = residual[still_pending] - self._chance[edges[pending]]
                still_pending = np.flatnonzero(residual >= 0)
                pending = pending[still_pending]
            steps.append((path_ids, edges))
            sizes[path_ids], nodes = len(steps), self.target[edges]
            active = np.flatnonzero(nodes != END)
            path_ids = path_ids[active]
            nodes = nodes[active]
            seeds = seeds[active]
        offsets = sizes_to_offsets(sizes)
        paths = np.empty(offsets[-1], np.int64)
        for step, (path_ids, edges) in enumerate(steps):
            paths[offsets[path_ids] + step] = edges
        return paths, offsets

    def siblings(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the other edges from the same source nodes, each with its input edge's index."""
        nodes = self.source[edges]
        counts = self.degree[nodes] - 1
        input_idx = np.arange(len(edges)).repeat(counts)
        candidates = (self.first[nodes] + counts - counts.cumsum())[
            input_idx
        ] + np.arange(len(input_idx))
        return candidates + (candidates >= edges[input_idx]), input_idx

    def finish_word(self, edge: int, rng: np.random.Generator) -> list[int]:
        """Sample one path that starts with ``edge`` and runs to the end of the word."""
        path = [edge]
        while (node := self.target[path[-1]]) != END:
            edge, residual = self.first[node], rng.random()
            while (residual := residual - self._chance[edge]) >= 0:
                edge += 1
            path.append(edge)
        return path
