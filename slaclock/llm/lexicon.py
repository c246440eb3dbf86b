"""A minimal acyclic transducer from words to token ids, kept in flat arrays that can be memory-mapped.

Words share prefixes and suffixes. Each edge carries a number; their sum along a word's path is the
word's rank in sorted order, which selects its ids. Words are looked up many at a time, one byte of all
of them per step.
"""

from __future__ import annotations

import io

import numpy as np


class Lexicon:
    """``edges`` are sorted keys state*256+byte with their ``targets`` and ``outputs``."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.edges, self.targets, self.outputs = arrays["edges"], arrays["targets"], arrays["outputs"]
        self.final, self.bounds, self.ids = arrays["final"], arrays["bounds"], arrays["ids"]

    def find(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Ranks of the words data[start:end], -1 for those that are not in the lexicon."""
        rank = np.full(len(start), -1, np.int64)
        if not len(self.edges):
            return rank
        alive, state, total, at = np.arange(len(start)), np.zeros(len(start), np.int64), np.zeros(len(start), np.int64), start
        while len(alive):
            over = at == end[alive]
            done = over & self.final[state]
            rank[alive[done]] = total[done]
            alive, state, total, at = alive[~over], state[~over], total[~over], at[~over]
            if not len(alive):
                break
            key = state * 256 + data[at]
            edge = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            on = self.edges[edge] == key
            edge = edge[on]
            alive, at = alive[on], at[on] + 1
            total = total[on] + self.outputs[edge]
            state = self.targets[edge].astype(np.int64)
        return rank


def compile_lexicon(ids: dict[bytes, list[int]]) -> bytes:
    """The file of a lexicon that maps each word to its ids."""
    words = sorted(ids)
    register: dict[tuple, int] = {}
    nodes: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]

    def freeze(node: tuple[bool, list[tuple[int, int]]]) -> int:
        key = (node[0], tuple(node[1]))
        if key not in register:
            register[key] = len(nodes)
            nodes.append(key)
        return register[key]

    before = b""
    for word in [*words, b""]:
        shared = 0
        while shared < min(len(word), len(before)) and word[shared] == before[shared]:
            shared += 1
        for depth in range(len(before), shared, -1):
            state = freeze(path.pop())
            path[-1][1].append((before[depth - 1], state))
        path += [(False, []) for _ in word[shared:]]
        if word:
            path[-1] = (True, path[-1][1])
        before = word
    root = len(nodes)
    nodes.append((b"" in ids, tuple(path[0][1])))
    reachable: list[int] = []
    edges, targets, outputs = [], [], []
    for state, (final, out) in enumerate(nodes):  # targets come before the states that lead to them
        total = int(final)
        for byte, target in out:
            edges.append((0 if state == root else state + 1) * 256 + byte)
            targets.append(target + 1)
            outputs.append(total)
            total += reachable[target]
        reachable.append(total)
    order = np.argsort(np.array(edges, np.int64), kind="stable")
    final = np.zeros(len(nodes) + 1, bool)
    final[1:-1] = [node[0] for node in nodes[:-1]]
    final[0] = nodes[-1][0]
    record = {
        "edges": np.array(edges, np.int64)[order], "targets": np.array(targets, np.int64)[order],
        "outputs": np.array(outputs, np.int64)[order], "final": final.astype(np.int64),
        "bounds": np.cumsum([0, *(len(ids[w]) for w in words)]), "ids": np.array([i for w in words for i in ids[w]], np.int64)}
    sizes = np.array([len(a) for a in record.values()], np.int64)
    out = io.BytesIO()
    np.save(out, np.concatenate([sizes, *record.values()]).astype(np.int64))
    return out.getvalue()


def open_lexicon(path: str) -> Lexicon:
    """Map the file into memory; processes on one machine share its pages."""
    flat = np.load(path, mmap_mode="r")
    names = ("edges", "targets", "outputs", "final", "bounds", "ids")
    ends = len(names) + np.cumsum(flat[:len(names)])
    arrays = {name: flat[end - size:end] for name, size, end in zip(names, flat[:len(names)], ends)}
    return Lexicon(arrays | {"final": np.asarray(arrays["final"]).astype(bool)})
