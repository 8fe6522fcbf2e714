"""Edit distance of two word sequences within a band around the diagonal."""

from __future__ import annotations

from collections.abc import Sequence


def edits_within(a: Sequence[int], b: Sequence[int], most: int) -> int | None:
    """The least number of inserted, deleted and replaced words between ``a`` and ``b``; None if over ``most``.

    Only cells at most ``most`` off the diagonal are computed, one column at a time, with a bit
    for each cell (Hyyro, 2003).
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > most:
        return None
    head = 0
    while head < len(b) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < len(b) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    a, b = a[head:len(a) - tail], b[head:len(b) - tail]
    if not b:
        return len(a)
    band = min(most, len(a))
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    window = (1 << 2 * band + 1) - 1
    up, down = window >> band << band, 0
    distance, corner, row = band, 1 << 2 * band, 1 << 2 * band
    for j, word in enumerate(b, 1):
        shift = band - j + 1
        equal = where.get(word, 0)
        equal = (equal << shift if shift >= 0 else equal >> -shift) & window
        same = (((equal & up) + up) ^ up | equal | down) & window
        right_up = (down | ~(same | up)) & window
        right_down = same & up
        if j <= len(a) - band:
            distance += not same & corner
            # It never falls along the diagonal, and by one at most for each column after it.
            if distance - (len(b) - len(a) + band) > most:
                return None
        else:
            row >>= 1
            distance += bool(right_up & row) - bool(right_down & row)
        same >>= 1
        up = (right_down | ~(same | right_up)) & window
        down = same & right_up
    return distance if distance <= most else None
