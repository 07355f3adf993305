"""Misspelled terms of a lexicon: a Levenshtein automaton that runs along the lexicon's trie."""

from __future__ import annotations

from collections.abc import Iterable

#: Marks the end of a word, so that a term with it is a whole word and one without it a beginning.
END = "$"
#: Letters of the shortest term that may be misspelled, and the edits that it may then have.
MISSPELLED_FROM, MAX_EDITS = 5, 1
#: Words whose terms are remembered.
MOST_KNOWN = 500_000


class TermFinder(dict):
    """Maps a word to the terms that it begins with or equals, as (term number, edits) pairs.

    A state of the automaton is the set of trie nodes that what was read so far can stand for, each
    with its edits. States and their steps are worked out when a word first needs them, so reading a
    word is one look-up per letter, and most words leave the trie after a few. The first letter is
    never misspelled.
    """

    def __init__(self, terms: Iterable[str]):
        super().__init__()
        self.terms = list(terms)
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[int | None] = [None]
        self.edits = [0]
        for number, term in enumerate(self.terms):
            node, most = 0, MAX_EDITS if len(term.rstrip(END)) >= MISSPELLED_FROM else 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                    self.edits.append(0)
                node = self.children[node][letter]
                self.edits[node] = max(self.edits[node], most)
            self.ends[node] = number
        self.states = {frozenset([(0, 0)]): 0}
        self.sets = [frozenset([(0, 0)])]
        self.found: list[tuple[tuple[int, int], ...]] = [()]
        self.steps: list[dict[str, int]] = [{}]

    def _step(self, state: int, letter: str) -> int:
        """The state after ``letter``; -1 if no term can follow."""
        reached = {}
        waiting = []
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                waiting.append((self.children[node][letter], edits))
            if node and letter != END:
                waiting.append((node, edits + 1))
                waiting += [(child, edits + 1) for other, child in self.children[node].items() if other not in (letter, END)]
        while waiting:
            node, edits = waiting.pop()
            if edits <= self.edits[node] and edits < reached.get(node, MAX_EDITS + 1):
                reached[node] = edits
                waiting += [(child, edits + 1) for other, child in self.children[node].items() if other != END]
        if not reached:
            return -1
        key = frozenset(reached.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            self.found.append(tuple((self.ends[node], edits) for node, edits in key if self.ends[node] is not None and edits <= self._allowed(node)))
        return self.states[key]

    def _allowed(self, node: int) -> int:
        return MAX_EDITS if len(self.terms[self.ends[node]].rstrip(END)) >= MISSPELLED_FROM else 0

    def __missing__(self, word: str) -> tuple[tuple[int, int], ...]:
        state, best = 0, {}
        for letter in word + END:
            step = self.steps[state].get(letter)
            if step is None:
                step = self.steps[state][letter] = self._step(state, letter)
            if step < 0:
                break
            state = step
            for term, edits in self.found[state]:
                best[term] = min(edits, best.get(term, edits))
        if len(self) >= MOST_KNOWN:
            self.clear()
        self[word] = terms = tuple(sorted(best.items()))
        return terms
