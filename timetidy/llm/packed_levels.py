"""Levels of a trie in little space: Elias-Fano lists that are searched inside a mapped file.

Each number of an ascending list is split. Its low bits are stored side by side; the high parts never
decrease, so all of them together take about two bits a number as one run of bits. A level below
another one is two such lists: pointers to where each parent's children begin, and the children.
"""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def packed_bits(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest ``width`` bits of each value, one after the other, in 64-bit words."""
    parts = [
        np.packbits(((values[at : at + 65536, None] >> np.arange(width, dtype=np.uint64)) & ONE).astype(np.uint8), bitorder="little")
        for at in range(0, len(values), 65536)
    ] if width else []
    data = np.concatenate([*parts, np.zeros(16, np.uint8)])
    return np.append(data, np.zeros(-len(data) % 8, np.uint8)).view(np.uint64)


def bits_at(words: np.ndarray, index: np.ndarray, width: int) -> np.ndarray:
    at = index.astype(np.uint64) * np.uint64(width)
    word, shift = (at >> np.uint64(6)).astype(np.int64), at & np.uint64(63)
    value = (words[word] >> shift) | ((words[word + 1] << ONE) << (np.uint64(63) - shift))
    return value & np.uint64((1 << width) - 1)


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Arrays that hold ``values``: unsigned, below ``universe`` and never decreasing."""
    width = min(56, max(0, (universe // max(len(values), 1)).bit_length() - 1))
    high = (values >> np.uint64(width)).astype(np.int64)
    size = len(values) + ((universe - 1) >> width) + 1
    bits = np.zeros(-(-size // 64) * 64, np.uint8)
    bits[high + np.arange(len(values))] = 1
    words = np.packbits(bits, bitorder="little").view(np.uint64)
    zeros = 64 - np.bitwise_count(words).astype(np.int64)
    return {"width": np.array([width]), "low": packed_bits(values, width), "high": words, "zeros": np.cumsum(zeros) - zeros}


def _place(level: dict, rank: np.ndarray, bit: int) -> np.ndarray:
    """The place of the zero, or of the one, with each rank among the high bits (-1 for rank -1)."""
    before = level["zeros"] if bit == 0 else 64 * np.arange(len(level["zeros"])) - level["zeros"]
    word = np.maximum(np.searchsorted(before, rank, "right") - 1, 0)
    left, rest, at = level["high"][word], np.maximum(rank - before[word], 0), np.zeros(len(rank), np.int64)
    left = left if bit else ~left
    for width in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(left & np.uint64((1 << width) - 1)).astype(np.int64)
        over = rest >= ones
        rest = rest - ones * over
        at += width * over
        left = left >> (over * np.uint64(width)).astype(np.uint64)
    return np.where(rank < 0, -1, word * 64 + at)


def value_at(level: dict, index: np.ndarray) -> np.ndarray:
    """The numbers at these places of the list."""
    width = int(level["width"][0])
    high = (_place(level, index, 1) - index).astype(np.uint64)
    return (high << np.uint64(width)) | bits_at(level["low"], index, width)


def find(level: dict, values: np.ndarray) -> np.ndarray:
    """The index of each value in the list, or -1.

    The high part leads to the few numbers that share it; the first of them that is not smaller is
    found by halving.
    """
    width = int(level["width"][0])
    high = (values >> np.uint64(width)).astype(np.int64)
    end = _place(level, high, 0)
    start = _place(level, high - 1, 0) + 1 - high
    end = end - high
    stop, wanted = end.copy(), values & np.uint64((1 << width) - 1)
    open_ = np.flatnonzero(start < end)
    while len(open_):
        middle = (start[open_] + end[open_]) // 2
        below = bits_at(level["low"], middle, width) < wanted[open_]
        start[open_] = np.where(below, middle + 1, start[open_])
        end[open_] = np.where(below, end[open_], middle)
        open_ = open_[start[open_] < end[open_]]
    there = start < stop
    there[there] = bits_at(level["low"], start[there], width) == wanted[there]
    return np.where(there, start, -1)


def encode_children(parent: np.ndarray, child: np.ndarray, parents: int) -> dict[str, np.ndarray]:
    """A level of (parent, child) entries, distinct and ascending, for parents below ``parents``.

    Each parent's children follow on from the last child of the parent before, so the list ascends
    throughout, and its numbers stay small where few children are high.
    """
    begins = np.searchsorted(parent, np.arange(parents + 1))
    ends = np.flatnonzero(np.diff(parent, append=-1))  # the last child of every parent that has any
    room = np.cumsum(np.concatenate([[0], child[ends] + 1]))
    values = room[np.cumsum(np.diff(parent, prepend=parent[:1]) != 0)] + child
    lists = {"from": encode(begins.astype(np.uint64), len(parent) + 1), "child": encode(values.astype(np.uint64), int(room[-1]) + 1)}
    return {f"{name}.{key}": array for name, level in lists.items() for key, array in level.items()}


def find_children(level: dict, parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """The index of each (parent, child) entry in its level, or -1.

    The pointers give the range of the parent's children, and the child is looked up relative to it.
    Entries asked for more than once are looked up once.
    """
    begins, children = ({k: level[f"{name}.{k}"] for k in ("width", "low", "high", "zeros")} for name in ("from", "child"))
    side = int(child.max(initial=0)) + 1
    asked, back = np.unique(parent * side + child, return_inverse=True)
    parent, child = asked // side, (asked % side).astype(np.uint64)
    first = np.diff(parent, prepend=-1) != 0
    start, end = (value_at(begins, parent[first] + k).astype(np.int64) for k in (0, 1))
    some = start < end
    room, last = np.zeros((2, len(start)), np.uint64)
    room[some & (start > 0)] = value_at(children, start[some & (start > 0)] - 1) + ONE
    last[some] = value_at(children, end[some] - 1)
    family = np.cumsum(first) - 1
    value = room[family] + child
    found, inside = np.full(len(asked), -1), np.flatnonzero(some[family] & (value <= last[family]))
    found[inside] = find(children, value[inside])
    return found[back]


def to_parts(arrays: dict[str, np.ndarray]) -> list[bytes]:
    """The arrays as the content of a file, behind a line that says where each one lies."""
    named, at = [], 0
    for name, array in arrays.items():
        named.append(f"{name},{array.dtype.str},{at},{len(array)}")
        at += -(-array.nbytes // 8) * 8
    head = (";".join(named)).encode()
    head = np.array([len(head)]).tobytes() + head + b" " * (-len(head) % 8)
    return [head, *(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in arrays.values())]


def from_mapped(data: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays of a mapped file; nothing is read until it is used."""
    size = int(data[:8].view(np.int64)[0])
    begin = 8 + -(-size // 8) * 8
    arrays = {}
    for entry in bytes(data[8 : 8 + size]).decode().split(";"):
        name, kind, at, n = entry.split(",")
        low = begin + int(at)
        arrays[name] = data[low : low + int(n) * np.dtype(kind).itemsize].view(kind).view(np.ndarray)
    return arrays
