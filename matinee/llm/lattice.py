"""Subword segmentation lattices, with the forward-backward algorithm in log space (Kudo, 2018)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from matinee.llm.batches import sizes_to_offsets

# End-of-text token. It is whitespace, so it cannot collide with a word.
END_TOKEN = b"\t"
# The shift in the Zipf-Mandelbrot law, where probability is proportional to 1 / (rank + shift).
ZIPF_SHIFT = 2.7


@dataclass(frozen=True)
class PieceVocabulary:
    """Subword pieces as bytes, with natural log probabilities. Word-initial pieces start with a space."""

    pieces: tuple[bytes, ...]
    log_probabilities: np.ndarray

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> PieceVocabulary:
        """Build a vocabulary by normalizing log scores.

        Missing single bytes and the end token get the lowest score, so that every text can be segmented.
        Pieces with internal whitespace are dropped, because words contain none.
        """
        all_scores = {
            bytes([byte]): min(scores.values()) for byte in range(256)
        } | scores
        valid_scores = {
            piece: score
            for piece, score in all_scores.items()
            if _is_subword_piece(piece)
        }
        valid_scores[b" " + END_TOKEN] = min(scores.values())
        weights = np.array(list(valid_scores.values()), np.float64)
        return cls(tuple(valid_scores), weights - np.logaddexp.reduce(weights))

    @classmethod
    def read(cls, path: str) -> PieceVocabulary:
        """Read a SentencePiece model.

        Unigram scores are log probabilities and are used directly. BPE scores are integers that only rank the
        pieces, so they are converted to probabilities using Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [
            i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            scores = -np.log(
                np.argsort(np.argsort(-scores, kind="stable")) + 1 + ZIPF_SHIFT
            )
        pieces = (piece.replace("▁", " ").encode() for piece in model.id_to_piece(ids))
        return cls.from_scores(dict(zip(pieces, scores)))

    def adapted(self, counts: np.ndarray) -> PieceVocabulary:
        """Return the same pieces with probabilities re-estimated from `counts`, using the current ones as a prior."""
        weights = counts + len(self.pieces) * np.exp(self.log_probabilities)
        return PieceVocabulary(self.pieces, np.log(weights / weights.sum()))

    def trie(self) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the pieces, returning each node's key and piece id (-1 if no piece ends there).

        A node's key is `256 * parent + byte`, where the root is node -1.
        """
        nodes, keys = {b"": -1}, []
        for piece in self.pieces:
            for size in range(1, len(piece) + 1):
                if piece[:size] not in nodes:
                    nodes[piece[:size]] = len(keys)
                    keys.append(256 * nodes[piece[: size - 1]] + piece[size - 1])
        piece_ids = np.full(len(keys), -1, np.int32)
        piece_ids[[nodes[piece] for piece in self.pieces]] = np.arange(len(self.pieces))
        return pd.Index(keys), piece_ids


class Lattice:
    """Concatenated lattices for a batch of words, with one node per byte position and one edge per matching piece."""

    def __init__(self, words: pa.Array, keys: pd.Index, piece_ids: np.ndarray):
        sizes = pc.binary_length(words).to_numpy() + 2
        word_bytes = np.frombuffer(b" %b\n" % b"\n ".join(words.to_pylist()), np.uint8)
        offsets = sizes_to_offsets(sizes)
        self._n_nodes = len(word_bytes)
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        starts = np.arange(len(word_bytes), dtype=np.int32)
        nodes = np.full(len(word_bytes), -1)
        edges = []
        for length in count(1):
            nodes = keys.get_indexer(256 * nodes + word_bytes[starts + (length - 1)])
            prefix_matches = np.flatnonzero(nodes >= 0)
            if not len(prefix_matches):
                break
            starts = starts[prefix_matches]
            nodes = nodes[prefix_matches]
            full_matches = np.flatnonzero(piece_ids[nodes] >= 0)
            edges.append(
                (
                    starts[full_matches],
                    starts[full_matches] + length,
                    piece_ids[nodes[full_matches]],
                )
            )
        self._start, self._end, self._piece = map(np.concatenate, zip(*edges))
        self._word = np.repeat(np.arange(len(words), dtype=np.int32), sizes)[
            self._start
        ]

    def log_marginals(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log marginal probability over all its segmentations."""
        return self._sweep(self._first, self._start, self._end, log_probabilities)[
            self._last
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, weighting segmentations by posterior probability and word count."""
        forward = self._sweep(self._first, self._start, self._end, log_probabilities)
        backward = self._sweep(self._last, self._end, self._start, log_probabilities)
        edge_log_probs = (
            forward[self._start] + log_probabilities[self._piece] + backward[self._end]
        )
        posteriors = np.exp(edge_log_probs - forward[self._last][self._word])
        return np.bincount(
            self._piece, posteriors * word_counts[self._word], len(log_probabilities)
        )

    def _sweep(
        self, origins: np.ndarray, src: np.ndarray, dst: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of reaching each node from its word's origin. All words advance a byte per step."""
        depth = np.abs(src - origins[self._word])
        order = np.argsort(depth.astype(np.min_scalar_type(depth.max())), kind="stable")
        src = src[order].astype(np.intp)
        dst = dst[order].astype(np.intp)
        weights = scores[self._piece[order]]
        log_probs = np.full(self._n_nodes, -np.inf)
        log_probs[origins] = 0
        for start, stop in pairwise(sizes_to_offsets(np.bincount(depth))):
            targets = dst[start:stop]
            log_probs[targets] = np.logaddexp(
                log_probs[targets], log_probs[src[start:stop]] + weights[start:stop]
            )
        return log_probs


def _is_subword_piece(piece: bytes) -> bool:
    return piece == b" " or piece.split() == [piece.removeprefix(b" ")]
