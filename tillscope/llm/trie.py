"""A double-array trie (Aoe, 1989) with vectorized prefix search from every position in a text."""

from collections import deque
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """A trie that maps byte strings to integer values.

    The child of node `s` for byte `c` is `base[s] + c`, provided that `check[base[s] + c] == s`.
    `value` holds the value of the key ending at each node, or -1 if none does. The root is node 0.
    """

    def __init__(self, values_by_key: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" + bytes(2 * _ALPHABET_SIZE))
        # Resume the free-slot search at the slot of the last node with the same number of children.
        last_slot_by_fanout: dict[int, int] = {}
        queue = deque([(0, 0, sorted(values_by_key))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = values_by_key[keys.pop(0)]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte = min(children)
            slot = occupied.index(
                0, max(min_byte, last_slot_by_fanout.get(len(children), 0))
            )
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            last_slot_by_fanout[len(children)], base[node] = slot, slot - min_byte
            occupied.extend(bytes(max(0, slot + 3 * _ALPHABET_SIZE - len(occupied))))
            for byte, group in children.items():
                child = base[node] + byte
                occupied[child], check[child] = 1, node
                queue.append((child, depth + 1, group))

        def to_dense_array(entries: dict[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied), default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        self.base = to_dense_array(base, 0)
        self.check = to_dense_array(check, -1)
        self.value = to_dense_array(value, -1)

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the start offsets and values of keys found in `data`, by increasing key length.

        A key that starts at position `i` may be at most `max_lengths[i]` bytes long.
        """
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.intp)
        length = 0
        while len(starts):
            children = np.add(
                self.base.take(nodes), data[length:].take(starts), dtype=np.intp
            )
            has_child = self.check.take(children) == nodes
            values = self.value.take(children)
            match_indices = np.flatnonzero(has_child & (values >= 0))
            yield starts.take(match_indices), values.take(match_indices)
            length += 1
            active_indices = np.flatnonzero(
                has_child & (max_lengths.take(starts) > length)
            )
            starts = starts.take(active_indices)
            nodes = children.take(active_indices)
