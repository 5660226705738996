"""A minimal acyclic transducer from words to numbers, as flat arrays for memory mapping."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np


class Lexicon:
    """Maps each of n words (bytes) to its rank 0..n-1 in byte order.

    Words share both beginnings and endings: states with the same future are
    one state.  Each arc carries how many words come before it from its state,
    so the numbers along a word's path add up to its rank.  ``arcs`` holds for
    each state and byte class the next state and that number; state 0 is the
    dead end, state 1 the start.
    """

    def __init__(self, classes: np.ndarray, arcs: np.ndarray, final: np.ndarray) -> None:
        self.classes, self.arcs, self.final = classes, arcs, final

    @classmethod
    def build(cls, words: Iterable[bytes]) -> Lexicon:
        words = sorted(set(words))
        used = sorted(set(b"".join(words)))
        classes = np.zeros(256, dtype=np.int32)
        classes[used] = np.arange(1, len(used) + 1)
        # The path of the word before, each node as [ends a word, {byte: node id}]; finished nodes are shared.
        shared: dict[tuple, int] = {}
        nodes: list[tuple] = []
        path: list[list] = [[False, {}]]
        last = b""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                ends, arcs = path.pop()
                key = (ends, tuple(arcs.items()))
                if key not in shared:
                    shared[key] = len(nodes) + 2
                    nodes.append(key)
                path[-1][1][last[len(path) - 1]] = shared[key]

        for word in words:
            common = 0
            while common < min(len(word), len(last)) and word[common] == last[common]:
                common += 1
            close(common)
            path += [[False, {}] for _ in word[common:]]
            path[-1][0] = True
            last = word
        close(0)

        arcs = np.zeros((len(nodes) + 2, len(used) + 1, 2), dtype=np.int32)
        final = np.zeros(len(nodes) + 2, dtype=bool)
        sizes = np.zeros(len(nodes) + 2, dtype=np.int64)
        for state, (ends, out) in [*enumerate(nodes, 2), (1, (path[0][0], tuple(path[0][1].items())))]:
            before = int(ends)
            for byte, to in out:
                arcs[state, classes[byte]] = to, before
                before += sizes[to]
            sizes[state], final[state] = before, ends
        return cls(classes, arcs, final)

    def ranks(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The rank of each word ``data[start:end]``, or -1; all words take a step at a time together."""
        out = np.full(len(starts), -1)
        which, state, rank = np.arange(len(starts)), np.ones(len(starts), dtype=np.int32), np.zeros(len(starts), dtype=np.int32)
        at = starts.copy()
        while len(which):
            over = at == ends[which]
            hit = over & self.final[state]
            out[which[hit]] = rank[hit]
            go = ~over
            which, at = which[go], at[go]
            step = self.arcs[state[go], self.classes[data[at]]]
            state, rank, at = step[:, 0], rank[go] + step[:, 1], at + 1
            alive = state > 0
            which, state, rank, at = which[alive], state[alive], rank[alive], at[alive]
        return out
