"""Cuckoo filters over 64-bit hashes: small sets that answer quickly and allow removal.

A filter is a table of buckets with four 16-bit fingerprints each.  A hash may
lie in either of two buckets, and each of them follows from the other and the
fingerprint, so fingerprints can move when a bucket is full (Fan et al., 2014).
A hash that was added is always found; about one in eight thousand others seems
to be there too.  All functions work on whole arrays.
"""

from __future__ import annotations

import numpy as np

from tallyframe.llm.byte_words import mix

SLOTS = 4
#: A table is refused more hashes once so many moves in a row left some without a place.
MOVES = 200


def _places(table: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprint, which is never 0, and a bucket of each hash."""
    fingerprint = np.maximum(hashes & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)
    return fingerprint, (hashes >> np.uint64(16)) & np.uint64(len(table) - 1)


def _other(table: np.ndarray, fingerprint: np.ndarray, bucket: np.ndarray) -> np.ndarray:
    return bucket ^ (mix(fingerprint.astype(np.uint64)) & np.uint64(len(table) - 1))


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start."""
    return np.concatenate([[True], values[1:] != values[:-1]]) if len(values) else np.zeros(0, bool)


def add(table: np.ndarray, hashes: np.ndarray) -> bool:
    """Put distinct ``hashes`` into ``table``; False, with the table spoilt, if they don't fit."""
    fingerprint, bucket = _places(table, hashes)
    draw = np.random.default_rng(len(table))
    for _ in range(MOVES):
        order = np.argsort(bucket, kind="stable")
        fingerprint, bucket = fingerprint[order], bucket[order]
        start = np.flatnonzero(_starts(bucket))
        rank = np.arange(len(bucket)) - np.repeat(start, np.diff(np.append(start, len(bucket))))
        taken = table[bucket] != 0
        fits = rank < SLOTS - taken.sum(axis=1)
        free = np.argsort(taken[fits], axis=1, kind="stable")
        table[bucket[fits], free[np.arange(len(free)), rank[fits]]] = fingerprint[fits]
        fingerprint, bucket = fingerprint[~fits], bucket[~fits]
        if not len(bucket):
            return True
        # One of the rest takes a place in its full bucket; all others try their second bucket.
        first = _starts(bucket)
        slot = draw.integers(0, SLOTS, int(first.sum()))
        fingerprint[first], table[bucket[first], slot] = table[bucket[first], slot], fingerprint[first]
        bucket = _other(table, fingerprint, bucket)
    return False


def build(hashes: np.ndarray) -> np.ndarray:
    """A table of distinct ``hashes``, at most two thirds full."""
    buckets = 1
    while buckets * SLOTS * 2 < len(hashes) * 3:
        buckets *= 2
    while not add(table := np.zeros((buckets, SLOTS), np.uint16), hashes):
        buckets *= 2
    return table


def remove(table: np.ndarray, hashes: np.ndarray) -> None:
    """Take distinct ``hashes``, all of which were added, out of ``table``."""
    fingerprint, bucket = _places(table, hashes)
    while len(bucket):
        # Equal fingerprints with the same two buckets are taken out one after the other.
        other = _other(table, fingerprint, bucket)
        alike = np.minimum(bucket, other) << np.uint64(16) | fingerprint
        _, now = np.unique(alike, return_index=True)
        left = now
        for here in (bucket, other):
            match = table[here[left]] == fingerprint[left][:, None]
            hit = match.any(axis=1)
            table[here[left[hit]], match[hit].argmax(axis=1)] = 0
            left = left[~hit]
        fingerprint, bucket = np.delete(fingerprint, now), np.delete(bucket, now)


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash seems to be in ``table``."""
    fingerprint, bucket = _places(table, hashes)
    wanted = fingerprint[:, None]
    return ((table[bucket] == wanted) | (table[_other(table, fingerprint, bucket)] == wanted)).any(axis=1)
