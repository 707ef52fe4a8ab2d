"""Score bytes by prediction by partial matching (PPM) with a pretrained context trie.

A byte is predicted from the five bytes before it.  If they never preceded it in
training, the model escapes to the last four, and so on.  The chance to escape is
estimated from how many different bytes followed a context (method C), and bytes
that a longer context has already ruled out are excluded from the shorter one.
"""

from __future__ import annotations

import numpy as np

ORDER = 5
#: Stands before and after each text, where no other white space than a blank is left.
EDGE = b"\n"


def plain_bytes(text: str | None) -> bytes:
    """A text's UTF-8 bytes with small letters a-z and its words parted by one blank."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts, and each text's end, with the bytes before it in one number; and how many a text has."""
    raw = np.frombuffer(b"".join(EDGE * ORDER + text + EDGE for text in texts), np.uint8).astype(np.uint64)
    size = len(raw) - ORDER
    code = np.zeros(max(size, 0), np.uint64)
    for place in range(ORDER + 1):
        code = code << np.uint64(8) | raw[place : place + len(code)]
    sizes = np.array([len(text) + 1 for text in texts], np.int64)
    # Numbers that would run from one text's end into the next one's edge are left out.
    keep = np.ones(len(code), bool)
    starts = np.cumsum(sizes + ORDER) - ORDER
    for place in range(ORDER):
        keep[starts[:-1] + place] = False
    return code[keep], sizes


class ContextTrie:
    """Counts of bytes after contexts of each length, as sorted arrays.

    ``levels[k]`` has, for contexts of k bytes, the sorted codes of a context and its
    next byte, their counts, and the context's own count and number of different next
    bytes.  Rare codes may be missing if their longer ones are missing too; a byte that a
    context lacks for this reason is reached by an escape, whose chance accounts for it.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]):
        self.levels = []
        for k, (codes, n, total, kinds) in enumerate(levels):
            contexts, starts = np.unique(codes >> np.uint64(8), return_index=True)
            # What the next shorter context counted for the same bytes, to exclude them there.
            ruled_out = np.zeros(len(contexts), np.int64)
            if k and len(codes):
                at = np.searchsorted(levels[k - 1][0], codes & np.uint64((1 << 8 * k) - 1))
                ruled_out = np.add.reduceat(levels[k - 1][1][at], starts)
            listed = np.diff(np.append(starts, len(codes)))
            missing = total[starts] - (np.add.reduceat(n, starts) if len(n) else n)
            self.levels.append((codes, n, contexts, total[starts], kinds[starts], listed, missing, ruled_out))

    def log10(self, code: np.ndarray) -> np.ndarray:
        """The log10 probability of each byte after its context, by :func:`runs`."""
        score = np.zeros(len(code))
        left = np.arange(len(code))
        ruled_out = np.zeros(len(code), np.int64)
        ruled_kinds = np.zeros(len(code), np.int64)
        for k in reversed(range(len(self.levels))):
            codes, n, contexts, total, kinds, listed, missing, next_out = self.levels[k]
            if not len(codes) or not len(left):
                continue
            now = code[left] & np.uint64((1 << 8 * (k + 1)) - 1)
            entry = np.minimum(np.searchsorted(codes, now), len(codes) - 1)
            context = np.minimum(np.searchsorted(contexts, now >> np.uint64(8)), len(contexts) - 1)
            known = contexts[context] == now >> np.uint64(8)
            seen = codes[entry] == now
            new_kinds = kinds[context] - ruled_kinds
            whole = total[context] - ruled_out + new_kinds
            others = new_kinds + missing[context]
            escape = known & ~seen & (others > 0)
            score[left[seen]] += np.log10(n[entry[seen]] / whole[seen])
            score[left[escape]] += np.log10(others[escape] / whole[escape])
            ruled_out = np.where(known, next_out[context], ruled_out)[~seen]
            ruled_kinds = np.where(known, listed[context], ruled_kinds)[~seen]
            left = left[~seen]
        score[left] -= np.log10(np.maximum(1, 256 - ruled_kinds))
        return score
