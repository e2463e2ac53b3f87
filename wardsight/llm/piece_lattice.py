"""The lattice of all segmentations of byte strings under a SentencePiece vocabulary."""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from wardsight.llm.batches import flatten_bytes, to_binary_array
from wardsight.llm.words import Words

# Scores are fixed-point integers in units of this fraction of a nat, so that sums and ties are exact.
SCORE_UNIT = 1e-6

_UNREACHABLE_SCORE = -(2**60)
_BOUNDARY = 256


def _log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Return unigram scores unchanged, or convert a BPE model's ranks to log probabilities using Zipf's law."""
    if not np.array_equal(scores, scores.round()):
        return scores
    weights = 1 / np.arange(1, len(scores) + 1)
    return np.log(weights / weights.sum())


class PieceVocabulary:
    """A vocabulary with byte fallback.

    Attributes:
        spellings: the bytes of each id, with the word marker replaced by a space. Empty for control ids.
        scores: the score of each id, plus a trailing sentinel so that index -1 represents a missing piece.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        self._byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(model.is_byte, self._byte_ids.tolist())):
            raise ValueError(
                f"{model_file} has no byte fallback, so it can't spell every text."
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            piece
            for piece in range(len(model))
            if not any(check(piece) for check in special_checks)
        ]
        encoded = {
            piece: model.id_to_piece(piece).replace("▁", " ").encode()
            for piece in normal_ids
        }
        single_bytes = {
            piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids.tolist())
        }
        self.spellings = pa.array(
            [
                encoded.get(piece) or single_bytes.get(piece, b"")
                for piece in range(len(model))
            ]
        )

        self.scores = np.full(len(model) + 1, _UNREACHABLE_SCORE)
        self.scores[normal_ids] = np.round(
            _log_probabilities(np.array(model.get_score(normal_ids))) / SCORE_UNIT
        )
        self.scores[self._byte_ids] = self.scores[normal_ids].min()

        # Build a trie: node 0 is the root, and edge i, keyed by its parent and byte, leads to node i + 1.
        nodes = {b"": 0}
        for piece_bytes in encoded.values():
            for end in range(1, len(piece_bytes) + 1):
                nodes.setdefault(piece_bytes[:end], len(nodes))
        self._edges = pd.Index(
            [nodes[prefix[:-1]] << 9 | prefix[-1] for prefix in nodes if prefix]
        )
        self._piece_at = np.full(len(nodes), -1, np.int32)
        self._piece_at[[nodes[piece_bytes] for piece_bytes in encoded.values()]] = (
            normal_ids
        )

        # Lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._adjoins = np.zeros((256, 256), bool)
        self._adjoins[:, 0x80:0xC0] = True
        for prefix in (prefix for prefix in nodes if len(prefix) > 1):
            self._adjoins[prefix[-2], prefix[-1]] = True

    def stretches(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        """Split strings at positions that no piece can cross, so that each span can be segmented independently."""
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = ~self._adjoins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_split[offsets] = True
        split_points = np.flatnonzero(is_split)
        encoded = to_binary_array(data, split_points).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(split_points, offsets),
        )

    def endings(self, symbols: np.ndarray) -> np.ndarray:
        """Return a matrix where [i, n] is the id of the (n + 1)-byte piece ending at symbol i, or -1.

        The last symbol must be a boundary.
        """
        columns = []
        ends = np.arange(len(symbols))
        nodes = 0
        while len(ends):
            nodes = self._edges.get_indexer(nodes << 9 | symbols[ends]) + 1
            columns.append(np.full(len(symbols), -1, np.int32))
            columns[-1][ends] = self._piece_at[nodes]
            ends = ends[nodes > 0] + 1
            nodes = nodes[nodes > 0]
        endings = np.stack(columns, axis=1)

        # Use byte fallback for out-of-vocabulary characters.
        char_offsets = np.append(np.flatnonzero(symbols & 0x1C0 != 0x80), len(symbols))
        char_sizes = np.diff(char_offsets)
        is_piece = (
            endings[char_offsets[1:] - 1, np.minimum(char_sizes, len(columns)) - 1] >= 0
        )
        fallback_positions = np.flatnonzero(
            ~np.repeat(is_piece, char_sizes) & (symbols != _BOUNDARY)
        )
        endings[fallback_positions, 0] = self._byte_ids[symbols[fallback_positions]]
        return endings


class Lattice:
    """The concatenated lattices of a batch of strings, scored in a single vectorised forward Viterbi pass.

    Attributes:
        scores: the score of each string's best path.
        margins: the score gap between each string's best and second-best paths; very large if it has only one path.
    """

    def __init__(self, vocabulary: PieceVocabulary, strings: pa.Array):
        data, offsets = flatten_bytes(strings)
        # A node is the position after a symbol. Each string starts at the node of its own boundary symbol.
        symbols = np.insert(data.astype(np.int64), offsets, _BOUNDARY)
        boundaries = offsets + np.arange(len(offsets))
        self._pieces = vocabulary
        self._endings = vocabulary.endings(symbols)
        self._starts = boundaries[:-1]
        self._ends = boundaries[1:] - 1
        self._best = np.zeros(len(symbols), np.int64)
        self._steps = np.zeros(len(symbols), np.int64)
        second_best = np.full(len(symbols), _UNREACHABLE_SCORE)

        nodes = self._starts + 1
        for prefix_length in count(1):
            nodes = nodes[symbols[nodes] != _BOUNDARY]
            if not len(nodes):
                break
            endings = self._endings[nodes, :prefix_length]
            rows = np.arange(len(nodes))
            path_scores = (
                self._best[nodes[:, None] - np.arange(1, endings.shape[1] + 1)]
                + vocabulary.scores[endings]
            )
            best_edges = path_scores.argmax(axis=1)
            best = path_scores[rows, best_edges]
            prev_nodes = nodes - best_edges - 1
            path_scores[rows, best_edges] = (
                best - self._best[prev_nodes] + second_best[prev_nodes]
            )
            self._best[nodes], self._steps[nodes], second_best[nodes] = (
                best,
                best_edges + 1,
                path_scores.max(axis=1),
            )
            nodes = nodes + 1
        self.scores = self._best[self._ends]
        self.margins = self.scores - second_best[self._ends]

    def best_paths(self) -> Words:
        """Return the piece ids along each string's best path."""
        on_path = np.zeros(len(self._best), bool)
        nodes = self._ends
        while len(nodes := nodes[self._steps[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - self._steps[nodes]
        nodes = np.flatnonzero(on_path)
        offsets = np.append(np.searchsorted(nodes, self._starts), len(nodes))
        return Words(
            self._pieces.spellings,
            self._endings[nodes, self._steps[nodes] - 1],
            offsets,
        )

    def paths(self, string_ids: Sequence[int]) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield all paths through a sequence of strings, best first, as (loss relative to the best, ids per string).

        This is a backward A* search. The forward scores are an exact heuristic for the rest of a path, so partial
        paths are ranked by their final loss and none is expanded unnecessarily.
        """
        last_index = len(string_ids) - 1
        order = count(0, -1)
        frontier = [
            (0, next(order), last_index, self._ends.item(string_ids[last_index]), None)
        ]
        while frontier:
            loss, _, index, node, path = heapq.heappop(frontier)
            if node != self._starts.item(string_ids[index]):
                for size, piece in enumerate(self._endings[node].tolist(), 1):
                    if piece >= 0:
                        cost = (
                            self._best.item(node)
                            - self._best.item(node - size)
                            - self._pieces.scores.item(piece)
                        )
                        extended_path = (index, piece, path)
                        heapq.heappush(
                            frontier,
                            (
                                loss + cost,
                                next(order),
                                index,
                                node - size,
                                extended_path,
                            ),
                        )
            elif index:
                heapq.heappush(
                    frontier,
                    (
                        loss,
                        next(order),
                        index - 1,
                        self._ends.item(string_ids[index - 1]),
                        path,
                    ),
                )
            else:
                piece_ids = [[] for _ in string_ids]
                while path:
                    index, piece, path = path
                    piece_ids[index].append(piece)
                yield loss, piece_ids
