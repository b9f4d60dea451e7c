"""Sorted runs of byte strings, front-coded for exchange, and their merge by a loser tree.

A run stores of each string only what differs from the string before it, with
the length of the shared prefix.  The loser tree keeps, for every string that
waits, how many bytes it shares with the last string that passed it.  Strings
with different counts are ordered by the counts alone, and strings with equal
counts are compared from there on, so no known prefix is read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that share at least ``known`` bytes."""
    end = min(len(a), len(b))
    step = 16
    while known < end:
        if a[known : known + step] == b[known : known + step]:
            known = min(known + step, end)
            step *= 2
        elif step == 1:
            break
        else:
            end = min(end, known + step)
            step = max(1, (end - known) // 2)
    return known


def front_coded(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, lengths of the rest, and the rests of sorted strings."""
    shared = np.zeros(len(strings), "<u4")
    rests, last = [], b""
    for i, string in enumerate(strings):
        shared[i] = same = common_prefix(last, string)
        rests.append(string[same:])
        last = string
    sizes = np.fromiter(map(len, rests), "<u4", len(rests))
    return shared.tobytes(), sizes.tobytes(), b"".join(rests)


def decoded(run: tuple[bytes, bytes, bytes]) -> Iterator[tuple[bytes, int]]:
    """The strings of a run with the length of the prefix they share with the one before."""
    shared, sizes = (np.frombuffer(part, "<u4").tolist() for part in run[:2])
    rests, at, last = run[2], 0, b""
    for same, size in zip(shared, sizes, strict=True):
        last = last[:same] + rests[at : at + size]
        at += size
        yield last, same


def merged(runs: list[tuple[bytes, bytes, bytes]]) -> Iterator[tuple[bytes, int, int]]:
    """All strings of sorted runs in order: the string, the prefix it shares with the one before, its run."""
    sources = [decoded(run) for run in runs]
    width = 1
    while width < max(len(runs), 1):
        width *= 2
    ended = (None, 0)
    heads = [next(source, ended)[0] for source in sources] + [None] * (width - len(runs))
    # Waiting runs and, for each, the prefix it shares with the winner that passed.
    losers, prefixes = [0] * width, [0] * width

    def settle(node: int, run: int, same: int, other: int, other_same: int) -> tuple[int, int]:
        """Leave the larger of two heads at ``node``; both counts refer to the same earlier string."""
        a, b = heads[run], heads[other]
        if a is None or b is None:
            first = b is None
        elif same != other_same:
            first = same > other_same
        else:
            both = common_prefix(a, b, same)
            first = a[both : both + 1] <= b[both : both + 1]
            if first:
                other_same = both
            else:
                same = both
        if first:
            losers[node], prefixes[node] = other, other_same
            return run, same
        losers[node], prefixes[node] = run, same
        return other, other_same

    winners = [(run, 0) for run in range(width)]
    level = width
    while level > 1:
        level //= 2
        winners = [settle(level + i, *winners[2 * i], *winners[2 * i + 1]) for i in range(level)]
    winner, same = winners[0]
    while heads[winner] is not None:
        yield heads[winner], same, winner
        heads[winner], same = next(sources[winner], ended)
        node = (width + winner) // 2
        while node:
            winner, same = settle(node, winner, same, losers[node], prefixes[node])
            node //= 2
