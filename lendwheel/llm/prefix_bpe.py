"""Byte-pair encoding by dynamic programming over prefixes.

A token sequence is the encoding of its bytes if and only if every adjacent pair is the encoding of
that pair's bytes. Each prefix therefore has exactly one valid last token: the one that ends there
and is compatible with the last token of the preceding prefix. Appending bytes never changes
existing entries in the table of last tokens, and any prefix is encoded by backtracking through it.
"""

import base64
from functools import lru_cache

_PAIR_CACHE_SIZE = 2**18


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file, which has a base64-encoded token and its id on each line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    return ranks


class PrefixEncoder:
    """Encodes byte strings, reusing the table for the prefix shared with the previous input."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._data = b""
        self._last_tokens = [b""]

    def encode(self, data: bytes) -> list[int]:
        """Return the token ids for ``data``. An exact vocabulary match bypasses merging."""
        if data in self._ranks:
            return [self._ranks[data]]
        prefix_length = 0
        for old_byte, new_byte in zip(self._data, data, strict=False):
            if old_byte != new_byte:
                break
            prefix_length += 1
        self.truncate(prefix_length)
        self.append(data[prefix_length:])
        return self.ids()

    def truncate(self, size: int) -> None:
        """Keep only the first ``size`` bytes, whose table entries remain valid."""
        self._data = self._data[:size]
        del self._last_tokens[size + 1 :]

    def append(self, suffix: bytes) -> None:
        """Append bytes and compute the last token of each new prefix."""
        data = self._data = self._data + suffix
        last_tokens = self._last_tokens
        ranks = self._ranks
        is_valid_pair = self._may_follow
        for end in range(len(last_tokens), len(data) + 1):
            # Fast path: the previous last token usually just grows by one byte.
            start = end - 1 - len(last_tokens[-1])
            token = data[start:end]
            if not (token in ranks and is_valid_pair(last_tokens[start], token)):
                for start in range(end - 1, -1, -1):
                    token = data[start:end]
                    if token in ranks and is_valid_pair(last_tokens[start], token):
                        break
            last_tokens.append(token)

    def ids(self) -> list[int]:
        """Return the token ids for all buffered bytes."""
        ids, end = [], len(self._data)
        while end:
            token = self._last_tokens[end]
            ids.append(self._ranks[token])
            end -= len(token)
        return ids[::-1]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Return whether BPE on ``left + right`` yields these two tokens. ``left`` may be empty."""
        joined = left + right
        get_rank = self._ranks.get
        no_merge = float("inf")
        boundaries = list(range(len(joined) + 1))
        ranks = [
            get_rank(joined[index : index + 2], no_merge)
            for index in range(len(joined) - 1)
        ]
        while (min_rank := min(ranks, default=no_merge)) != no_merge:
            index = ranks.index(min_rank)
            if boundaries.pop(index + 1) == len(left):
                return False
            del ranks[index]
            for pair in range(max(index - 1, 0), min(index + 1, len(ranks))):
                ranks[pair] = get_rank(
                    joined[boundaries[pair] : boundaries[pair + 2]], no_merge
                )
        return len(boundaries) == (3 if left else 2)
