"""SentencePiece segmentation lattice with Viterbi decoding and n-best search."""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from earshot.llm.ragged import RaggedArray, lengths_to_bounds, flag_run_starts

# SentencePiece's space marker, and its penalty for an unknown character relative to the lowest piece score.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
# Each of SentencePiece's built-in normalization rules changes something in this text.
_NORMALIZATION_PROBE = " Ａ\t ﬁ  é e\u0301"

# The offset of the Zipf-Mandelbrot law, which keeps the first few merges from outweighing whole words.
_RANK_OFFSET = 100
# Estimated scores are quantized to this step so that their sums are exact in any order.
_SCORE_STEP = 2.0**-20

_AGENDA_SLACK = 256


class Vocabulary:
    """A model's pieces as UTF-8 with literal spaces, their scores, and a trie for matching them in text.

    Pieces must not cross word boundaries, which is SentencePiece's default. Scores are log probabilities, read
    directly from a unigram model or estimated from a BPE model's merge order. A model without byte fallback pieces
    is assigned synthetic byte ids after its own, which :meth:`model_ids` maps back to the unknown id.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.unknown_id = processor.unk_id()
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = [
            id_
            for id_ in range(self.size)
            if not any(check(id_) for check in special_checks)
        ]
        pieces = {
            id_: processor.id_to_piece(id_).replace(_SPACE_MARKER, " ").encode()
            for id_ in normal_ids
        }
        if b" " not in pieces.values() or any(
            b" " in piece.lstrip(b" ") for piece in pieces.values()
        ):
            raise ValueError(
                "The model must have a piece for the space, and split words at spaces."
            )
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        has_byte_fallback = self.unknown_id not in self.byte_ids
        if not has_byte_fallback:
            self.byte_ids = np.arange(self.size, self.size + 256, dtype=np.int32)
        self._is_lossless = has_byte_fallback and processor.normalize(
            _NORMALIZATION_PROBE
        ) == f" {_NORMALIZATION_PROBE}".replace(" ", _SPACE_MARKER)
        self.drops_first_space = not processor.decode(
            [processor.piece_to_id(_SPACE_MARKER)]
        )

        ids = range(self.size + 256)
        model_scores = np.array([processor.get_score(id_) for id_ in normal_ids])
        self.scores = np.zeros(len(ids))
        self.scores[normal_ids] = (
            model_scores if _is_unigram(processor) else _zipf_scores(model_scores)
        )
        # Apply the penalty once per character, on its leading byte.
        self.scores[self.byte_ids] = self.scores[normal_ids].min() - _UNKNOWN_PENALTY
        self.scores[self.byte_ids[0x80:0xC0]] = 0.0
        byte_pieces = {
            id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids.tolist())
        }
        id_to_bytes = {
            **pieces,
            **byte_pieces,
            self.unknown_id: "\N{REPLACEMENT CHARACTER}".encode(),
        }
        self.spellings = RaggedArray.of_bytes(
            pa.array([id_to_bytes.get(id_, b"") for id_ in ids])
        )

        # A trie node's id is the index of its incoming transition plus one; the root is node 0.
        transitions: dict[int, int] = {}
        node_to_piece_id = {}
        for id_, piece in pieces.items():
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            node_to_piece_id[node] = id_
        self._steps = pd.Index(list(transitions))
        self._piece_of_node = np.array(
            [node_to_piece_id.get(node, -1) for node in range(len(transitions) + 1)],
            np.int32,
        )

    def normalized(self, texts: RaggedArray) -> RaggedArray:
        """Apply the model's normalization. A lossless model only prepends a space, so the library call is skipped."""
        if self._is_lossless:
            is_nonempty = texts.lengths > 0
            prefixed = np.insert(texts.values, texts.bounds[:-1][is_nonempty], ord(" "))
            return RaggedArray(prefixed, texts.bounds + lengths_to_bounds(is_nonempty))
        normalized_texts = (
            self._processor.normalize(text.decode())
            for text in texts.to_binary().to_pylist()
        )
        return RaggedArray.of_bytes(
            pa.array(
                [text.replace(_SPACE_MARKER, " ") for text in normalized_texts],
                pa.string(),
            )
        )

    def model_ids(self, words: RaggedArray) -> RaggedArray:
        """Return each word's ids, collapsing each run of synthetic byte ids into a single unknown id."""
        is_synthetic = words.values >= self.size
        continues_run = is_synthetic & np.roll(is_synthetic, 1)
        continues_run[words.bounds[:-1]] = False
        return RaggedArray(
            np.where(is_synthetic, self.unknown_id, words.values), words.bounds
        ).where(~continues_run)

    def word_ids(self, ids: list[int]) -> list[int]:
        """Apply :meth:`model_ids` to a single word."""
        return (
            self.model_ids(RaggedArray.of_lists(pa.array([ids]))).values.tolist()
            if max(ids) >= self.size
            else ids
        )

    def matches(
        self, words: RaggedArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and ids of the pieces found in ``words``, one length at a time, then byte fallbacks."""
        data = words.values
        is_char_start = np.append((data & 0xC0) != 0x80, True)
        char_indices = is_char_start.cumsum()
        has_piece = np.zeros(char_indices[-1] + 1, bool)
        word_ends = np.repeat(words.bounds[1:], words.lengths)
        starts = np.flatnonzero(is_char_start[:-1])
        nodes, length = np.zeros_like(starts), 0
        while len(starts):
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length]) + 1
            length += 1
            ids = self._piece_of_node[nodes]
            matched = np.flatnonzero(ids >= 0)
            match_starts = starts[matched]
            has_piece[
                char_indices[
                    match_starts[
                        char_indices[match_starts + length]
                        == char_indices[match_starts] + 1
                    ]
                ]
            ] = True
            yield match_starts, match_starts + length, ids[matched]
            active = np.flatnonzero((nodes > 0) & (starts + length < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]
        unknown_positions = np.flatnonzero(~has_piece[char_indices[:-1]])
        yield unknown_positions, unknown_positions + 1, self.byte_ids[
            data[unknown_positions]
        ]


class Lattice:
    """A segmentation lattice whose nodes are byte positions in the concatenated words and whose edges are pieces.

    The forward Viterbi pass assigns each edge a ``loss``: the score gap between the best path to its end node and
    the best path that arrives through that edge. This yields each word's ``best`` ids, their ``score``, and its
    ``margin``: the minimum loss of any alternative segmentation.
    """

    def __init__(self, vocabulary: Vocabulary, words: RaggedArray):
        self._vocabulary = vocabulary
        self._word_bounds = words.bounds
        matches = list(vocabulary.matches(words))
        positions = np.arange(len(words.values) + 1)
        in_degree = np.zeros_like(positions)
        max_end = np.zeros_like(positions)
        for starts, ends, _ in matches:
            in_degree[ends] += 1
            max_end[starts + 1] = np.maximum(max_end[starts + 1], ends)
        # Every path visits the cut points (positions no piece spans), so the segments between them are scored in parallel.
        is_cut_point = np.maximum.accumulate(max_end) <= positions
        nodes = np.flatnonzero(in_degree)
        depths = nodes - np.maximum.accumulate(positions * is_cut_point)[nodes - 1]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        nodes, depths = nodes[order], depths[order]

        edge_bounds = lengths_to_bounds(in_degree[nodes])
        self._first_edge = np.zeros_like(positions)
        self._first_edge[nodes] = edge_bounds[:-1]
        self._end_edge = self._first_edge.copy()
        self._starts = np.empty(edge_bounds[-1], np.int32)
        self._ids = np.empty(edge_bounds[-1], np.int32)
        while matches:
            starts, ends, ids = matches.pop()
            edges = self._end_edge[ends]
            self._starts[edges], self._ids[edges], self._end_edge[ends] = (
                starts,
                ids,
                edges + 1,
            )

        self._losses = np.empty(edge_bounds[-1])
        forward_scores = np.zeros(len(positions))
        for start, end in pairwise(
            [*np.flatnonzero(flag_run_starts(depths)).tolist(), len(nodes)]
        ):
            level_nodes = nodes[start:end]
            edges = slice(edge_bounds[start], edge_bounds[end])
            path_scores = (
                forward_scores[self._starts[edges]]
                + vocabulary.scores[self._ids[edges]]
            )
            best_scores = np.maximum.reduceat(
                path_scores, edge_bounds[start:end] - edges.start
            )
            self._losses[edges] = (
                np.repeat(best_scores, in_degree[level_nodes]) - path_scores
            )
            forward_scores[level_nodes] = np.where(
                is_cut_point[level_nodes], 0.0, best_scores
            )
        paths, self.margins = self._trace_back(nodes, edge_bounds[:-1], is_cut_point)
        self.scores = np.bincount(
            paths.row_numbers(), vocabulary.scores[paths.values], len(words)
        )
        self.best = vocabulary.model_ids(paths)

    def _trace_back(
        self, nodes: np.ndarray, first_edges: np.ndarray, is_cut_point: np.ndarray
    ) -> tuple[RaggedArray, np.ndarray]:
        """Backtrack from every cut point along each node's first zero-loss edge, so ties go to the longest piece."""
        zero_loss_edges = np.flatnonzero(self._losses == 0)
        best_edges = np.zeros(len(is_cut_point), np.int64)
        second_best_losses = np.full(len(is_cut_point), np.inf)
        best_edges[nodes] = zero_loss_edges[
            np.searchsorted(zero_loss_edges, first_edges)
        ]
        other_losses = self._losses.copy()
        other_losses[best_edges[nodes]] = np.inf
        second_best_losses[nodes] = np.minimum.reduceat(other_losses, first_edges)

        on_path = np.zeros(len(is_cut_point), bool)
        frontier = np.flatnonzero(is_cut_point)[1:]
        while len(frontier):
            on_path[frontier] = True
            frontier = self._starts[best_edges[frontier]]
            frontier = frontier[~is_cut_point[frontier]]
        path = np.flatnonzero(on_path)
        bounds = np.searchsorted(path, self._word_bounds, "right")
        return RaggedArray(self._ids[best_edges[path]], bounds), np.minimum.reduceat(
            second_best_losses[path], bounds[:-1]
        )

    def search(
        self, words: list[int], n_best: int
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield the top ``n_best`` segmentations of a word sequence as (loss relative to the best, ids per word).

        Runs a backward A* search. A node's forward score is an exact heuristic for the rest of the path, so a
        partial path's estimate is the best total minus its accumulated loss, and paths complete in rank order.
        Ties are broken in LIFO order to avoid exploring them breadth-first. Because the estimates are exact, the
        agenda can be pruned to the number of paths still needed.
        """
        bounds, first_edge, end_edge, starts, ids, losses = map(
            memoryview,
            (
                self._word_bounds,
                self._first_edge,
                self._end_edge,
                self._starts,
                self._ids,
                self._losses,
            ),
        )
        tiebreaker = count(step=-1)
        agenda = [(0.0, next(tiebreaker), len(words) - 1, bounds[words[-1] + 1], None)]
        while agenda and n_best:
            if len(agenda) > n_best + _AGENDA_SLACK:
                agenda = sorted(agenda)[:n_best]
            loss, _, word_pos, node, tail = heappop(agenda)
            if node == bounds[words[word_pos]]:
                if word_pos == 0:
                    yield loss, list(
                        map(self._vocabulary.word_ids, _unroll_path(tail, len(words)))
                    )
                    n_best -= 1
                    continue
                word_pos -= 1
                node = bounds[words[word_pos] + 1]
            for edge in reversed(range(first_edge[node], end_edge[node])):
                heappush(
                    agenda,
                    (
                        loss + losses[edge],
                        next(tiebreaker),
                        word_pos,
                        starts[edge],
                        (word_pos, ids[edge], tail),
                    ),
                )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Probe for n-best encoding, which only unigram models support, as SentencePiece doesn't expose the model type."""
    try:
        return bool(processor.nbest_encode_as_ids("a", 1))
    except RuntimeError:
        return False


def _zipf_scores(priorities: np.ndarray) -> np.ndarray:
    """Estimate piece log probabilities from frequency rank alone.

    Raw ranks can't be summed as scores: a whole word would score below almost any split into more frequent pieces.
    """
    ranks = np.argsort(np.argsort(-priorities, kind="stable")) + 1
    weights = 1 / (ranks + _RANK_OFFSET)
    return np.round(np.log(weights / weights.sum()) / _SCORE_STEP) * _SCORE_STEP


def _unroll_path(tail: tuple | None, word_count: int) -> list[list[int]]:
    ids: list[list[int]] = [[] for _ in range(word_count)]
    while tail:
        word_pos, id_, tail = tail
        ids[word_pos].append(id_)
    return ids
