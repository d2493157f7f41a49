"""A double-array trie of word phrases that counts every place of many texts at once.

A word is spelled in digits, so that each state has few followers.  The follower of state s by digit d lies
at base[s] + d, and owner[base[s] + d] == s tells that it is one.  All places of a text start in the root
and take each digit together, as array operations; those without a follower drop out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BITS = 6
_DIGITS = 1 << _BITS
_CROWDED = 6  # states with more followers get a stretch of their own
_ROOM = 3  # slots per follower of the others


def _placed(starts: np.ndarray, digits: np.ndarray) -> tuple[np.ndarray, int]:
    """A base for each state such that no two followers share a slot, and the number of slots.

    The followers of state i are digits[starts[i]:starts[i + 1]].  Free places are found by trying
    random ones for all states together, until each has one.
    """
    sizes = np.diff(np.append(starts, len(digits)))
    crowded = sizes > _CROWDED
    few = np.flatnonzero(~crowded)
    span = _ROOM * int(sizes[few].sum()) + _DIGITS
    bases = np.empty(len(starts), np.int64)
    bases[crowded] = span + _DIGITS * np.arange(int(crowded.sum()))
    taken, claimed, chance = np.zeros(span, bool), np.empty(span, np.int64), np.random.default_rng(len(digits))
    while len(few):
        tried = chance.integers(0, span - _DIGITS + 1, len(few))
        n = sizes[few]
        begins = np.cumsum(n) - n
        group = np.repeat(np.arange(len(few)), n)
        slots = tried[group] + digits[np.arange(len(group)) - begins[group] + starts[few][group]]
        claimed[slots] = group
        fits = np.logical_and.reduceat((claimed[slots] == group) & ~taken[slots], begins)
        taken[slots[fits[group]]] = True
        bases[few[fits]] = tried[fits]
        few = few[~fits]
    return bases, span + _DIGITS * int(crowded.sum())


@dataclass
class PhraseTrie:
    """Phrases of up to three words; ``accepts`` has a state's phrase, or -1."""

    words: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    accepts: np.ndarray
    phrases: int

    @classmethod
    def of(cls, phrases: np.ndarray) -> "PhraseTrie":
        """The trie of distinct ``phrases``: rows of word hashes, 0 where a phrase has ended."""
        words = np.unique(phrases[phrases != 0])
        base, owner = [np.zeros(1, np.int64)], [np.full(1, -1, np.int64)]
        state, slots = np.zeros(len(phrases), np.int64), 1
        bases = np.zeros(1, np.int64)
        for column in phrases.T:
            going = np.flatnonzero(column)
            if not len(going):
                break
            numbers = np.searchsorted(words, column[going])
            for shift in cls._shifts(len(words)):
                steps, place = np.unique(state[going] * _DIGITS + (numbers >> shift & _DIGITS - 1), return_inverse=True)
                parents, digits = steps >> _BITS, steps & _DIGITS - 1
                starts = np.flatnonzero(np.diff(parents, prepend=-1))
                found, span = _placed(starts, digits)
                bases = np.concatenate([bases, np.zeros(span, np.int64)])
                bases[parents[starts]] = slots + found
                at = bases[parents] + digits
                owner.append(np.full(span, -1, np.int64))
                owner[-1][at - slots] = parents
                slots += span
                state[going] = at[place]
        accepts = np.full(slots + _DIGITS, -1, np.int32)
        accepts[state] = np.arange(len(phrases))
        owners = np.concatenate([*owner, np.full(_DIGITS, -1)]).astype(np.int32)
        return cls(words, bases.astype(np.int32), owners, accepts, len(phrases))

    @staticmethod
    def _shifts(words: int) -> range:
        digits = max(1, -(-max(1, words - 1).bit_length() // _BITS))
        return range(_BITS * (digits - 1), -1, -_BITS)

    def count(self, hashes: np.ndarray, piece: np.ndarray, longest: int, times: np.ndarray | None = None) -> np.ndarray:
        """How often each phrase stands in a row of words, within one piece.

        With ``times``, a place counts as often as its first word's number there says.
        """
        total = np.zeros(self.phrases, np.int64)
        if not self.phrases or not len(hashes):
            return total
        numbers = np.searchsorted(self.words, hashes)
        numbers[numbers == len(self.words)] = 0
        known = self.words[numbers] == hashes
        place = np.flatnonzero(known)
        state = np.zeros(len(place), np.int64)
        for step in range(longest):
            inside = place + step < len(hashes)
            place, state = place[inside], state[inside]
            stays = known[place + step] & (piece[place + step] == piece[place])
            place, state = place[stays], state[stays]
            for shift in self._shifts(len(self.words)):
                follower = self.base[state] + (numbers[place + step] >> shift & _DIGITS - 1)
                exists = self.owner[follower] == state
                place, state = place[exists], follower[exists]
            phrase = self.accepts[state]
            ends = phrase >= 0
            weights = None if times is None else times[place[ends]]
            total += np.bincount(phrase[ends], weights, self.phrases).astype(np.int64)
        return total
