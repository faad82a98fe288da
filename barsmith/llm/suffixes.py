"""Sorting all suffixes of a text on disk by induction, with the prefixes that neighbours share.

The order of a few suffixes gives that of all others: a suffix is its first
byte and the suffix after it.  Scanned in order, every sorted suffix puts the
one before it at the end of the queue for its first byte; queues are emptied by
ascending byte, then once more by descending byte.  Each entry carries how many
bytes it shares with the one before it in its queue.  Queues lie in memory-mapped
files, and are worked off in blocks.
"""

from __future__ import annotations

import os

import numpy as np

BLOCK = 1 << 20


class Induction:
    """Suffixes of ``text`` in order, as far as their first ``depth`` bytes tell.

    ``text`` ends with at least ``depth`` bytes that are to be disregarded.  ``folder`` takes the queues.
    """

    def __init__(self, text: np.ndarray, depth: int, folder: str):
        self.text, self.depth, self.folder, self.files = text, depth, folder, []
        n = len(text)
        change = np.flatnonzero(text[1:] != text[:-1])  # the last of each run of equal bytes
        ends = np.append(change, n - 1)
        rising = np.append(text[change] < text[change + 1], False)
        length = np.diff(np.r_[-1, ends])
        self.small = np.repeat(rising, length)  # smaller than the suffix after it
        self.run = np.minimum(np.repeat(ends, length) - np.arange(n) + 1, depth).astype(np.int16)
        self.seeds = np.flatnonzero(self.small[1:] & ~self.small[:-1]) + 1

    def queues(self, small: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Room for all suffixes of one kind: places and shared bytes, and where each first byte's queue begins."""
        sizes = np.bincount(self.text[self.small == small], minlength=256)
        places = np.int32 if len(self.text) < 1 << 31 else np.int64
        made = []
        for kind in (places, np.int16):
            self.files.append(f"{self.folder}/queue{len(self.files)}")
            made.append(np.memmap(self.files[-1], kind, "w+", shape=max(1, int(sizes.sum()))))
        return *made, np.r_[0, np.cumsum(sizes)]

    def induce(self, seeds: dict[int, tuple[np.ndarray, np.ndarray]], small: bool) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        """Sort the suffixes of one kind from sorted ``seeds`` of the other: by first byte, ``(places, shared bytes)``."""
        places, shared, start = self.queues(small)
        filled, since = start[:-1].copy(), np.full(256, -1, np.int16)

        def scan(at: np.ndarray, common: np.ndarray) -> None:
            before = np.maximum(at, 1) - 1
            fits = (at > 0) & (self.small[before] == small)
            byte = self.text[before]
            targets = np.flatnonzero(np.bincount(byte[fits], minlength=256))
            low = np.minimum(since, common.min())
            for b in targets.tolist():
                own = np.flatnonzero(fits & (byte == b))
                cut = np.r_[0, own + 1]
                least = np.minimum.reduceat(common, cut[cut < len(common)])
                low[b] = least[-1] if len(least) > len(own) else self.depth
                least = least[: len(own)]
                least[0] = min(least[0], since[b])
                to = slice(filled[b], filled[b] + len(own))
                places[to], shared[to] = before[own], np.minimum(least + 1, self.depth)
                filled[b] += len(own)
            since[:] = low

        if not small:
            scan(np.array([len(self.text)]), np.array([-1], np.int16))
        for b in range(255, -1, -1) if small else range(256):
            done = start[b]
            while done < filled[b]:
                to = min(int(filled[b]), done + BLOCK)
                scan(places[done:to], self.first(shared[done:to], done == start[b], 0))
                done = to
            at, common = seeds.get(b, (places[:0], shared[:0]))
            for i in range(0, len(at), BLOCK):
                seam = min(self.run[at[0]], self.run[places[done - 1]]) if done > start[b] else 0
                scan(at[i:i + BLOCK], self.first(common[i:i + BLOCK], i == 0, seam))
        return {b: (places[start[b]:start[b + 1]], shared[start[b]:start[b + 1]]) for b in range(256) if start[b] < start[b + 1]}

    @staticmethod
    def first(common: np.ndarray, is_first: bool, value: int) -> np.ndarray:
        common = np.array(common)
        if is_first:
            common[0] = value
        return common

    def by_byte(self, at: np.ndarray, common: np.ndarray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        cut = np.r_[0, np.cumsum(np.bincount(self.text[at], minlength=256))]
        return {b: (at[cut[b]:cut[b + 1]], common[cut[b]:cut[b + 1]]) for b in range(256) if cut[b] < cut[b + 1]}

    def sorted_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """The seeds in order.  Induction from unsorted ones sorts the pieces between seeds; the order of
        two, four, eight ... pieces follows from that of half as many."""
        seeds = self.seeds
        rough = seeds[np.argsort(self.text[seeds], kind="stable")]
        large = self.induce(self.by_byte(rough, np.ones(len(rough), np.int16)), False)
        order = self.ascending(self.induce(self.backwards(large), True))
        is_seed = np.zeros(len(self.text), bool)
        is_seed[seeds] = True
        size = np.zeros(len(self.text), np.int16)
        size[seeds] = np.minimum(np.diff(np.append(seeds, len(self.text))) + 1, self.depth)
        at = np.concatenate([a for a, _ in order]) if order else seeds
        common = np.concatenate([c for _, c in order]) if order else np.zeros(0, np.int16)
        del large, order
        for name in self.files:  # the rough order's queues aren't needed any more
            os.remove(name)
        self.files = []
        own = np.flatnonzero(is_seed[at])
        at, common = at[own], np.minimum.reduceat(common[: own[-1] + 1], np.r_[0, own[:-1] + 1]) if len(own) else common[:0]
        new = np.r_[True, common[1:] < np.maximum(size[at[1:]], size[at[:-1]])][: len(at)]
        rank = np.empty(len(at), np.int64)
        rank[np.searchsorted(seeds, at)] = np.cumsum(new)
        pieces = 1
        while 2 * pieces < self.depth + 2 and len(rank) and rank.max() < len(rank):  # a piece has two bytes or more
            after = np.append(rank[pieces:], np.zeros(min(pieces, len(rank)), np.int64))
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1] + 1
            pieces *= 2
        at = seeds[np.argsort(rank, kind="stable")]
        return at, self.common(at)

    def common(self, at: np.ndarray) -> np.ndarray:
        """Bytes that each suffix shares with the one before it, up to ``depth``."""
        n = len(self.text)
        words = np.ndarray((n,), "<u8", np.append(self.text, np.zeros(8, np.uint8)), strides=(1,))
        out, left = np.zeros(len(at), np.int64), np.arange(1, len(at))
        for i in range(0, self.depth, 8):
            left = left[np.maximum(at[left], at[left - 1]) + i < n]
            unequal = words[at[left] + i] ^ words[at[left - 1] + i]
            out[left] += np.where(unequal == 0, 8, np.bitwise_count((unequal & -unequal) - np.uint64(1)) // 8)
            left = left[unequal == 0]
        ends = n - np.maximum(at, np.append(at[:1], at[:-1]))
        return np.minimum(np.minimum(out, ends), self.depth).astype(np.int16)

    @staticmethod
    def backwards(queues: dict[int, tuple[np.ndarray, np.ndarray]]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
        return {b: (at[::-1], np.r_[common[:1] * 0, common[:0:-1]]) for b, (at, common) in queues.items()}

    @staticmethod
    def ascending(small: dict[int, tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
        return list(map(Induction.backwards(small).get, sorted(small)))

    def __iter__(self):
        """Blocks ``(places, shared bytes)`` of suffixes in order; the first of a block may share bytes with none before."""
        large = self.induce(self.by_byte(*self.sorted_seeds()), False)
        small = self.backwards(self.induce(self.backwards(large), True))
        for b in range(256):
            parts = [q[b] for q in (large, small) if b in q]
            if len(parts) == 2:
                seam = min(self.run[parts[0][0][-1]], self.run[parts[1][0][0]])
                yield np.concatenate([parts[0][0], parts[1][0]]), np.concatenate([parts[0][1], self.first(parts[1][1], True, seam)])
            elif parts:
                yield parts[0]
