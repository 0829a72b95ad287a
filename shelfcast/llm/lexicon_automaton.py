"""Fuzzy matching of words against a lexicon."""

from collections.abc import Iterable

# Map common leetspeak substitutions to the letters they resemble.
_HOMOGLYPHS = str.maketrans("013457@$!", "oieastasi")

_ROOT = 0
_MAX_CACHED_STATES = 100_000
_MAX_CACHED_POSITIONS = 1_000_000

# Each position is (trie node, edit count, character that completes a pending transposition or "").
State = frozenset[tuple[int, int, str]]


def max_edit_distance(term: str) -> int:
    """Return the edit distance allowed for `term`, lower for short terms to avoid false positives."""
    return 0 if len(term) < 4 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """The Levenshtein automaton of a word, intersected with the trie of a lexicon.

    Each state of the product automaton is a set of trie positions. It depends only on the prefix
    read so far, so transitions are cached and reused across words. Matching then costs one lookup
    per character, regardless of lexicon size.

    An edit is an insertion, deletion, substitution or adjacent transposition anywhere in the word.
    Homoglyphs and elongations (a character repeated three or more times) do not count as edits.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        self._budgets = [0]
        self._terms: dict[int, str] = {}
        self._steps: dict[tuple[State, str], State] = {}
        self._positions = 0
        for term in sorted(terms):
            self._insert(term)
        self._budgets[_ROOT] = max(self._budgets)
        self._start = self._with_skips([(_ROOT, 0)])

    def match(self, word: str) -> tuple[str, int] | None:
        """Return a lowercase word's closest (term, distance) match or None; ties go alphabetically."""
        state, prev_char, run_length = self._start, "", 0
        normalized = word.translate(_HOMOGLYPHS)
        for i, char in enumerate(normalized):
            run_length = run_length + 1 if char == prev_char else 1
            prev_char = char
            next_state = self._step(state, char)
            is_elongated = run_length > 2 or (
                run_length == 2 and normalized.startswith(char, i + 1)
            )
            state = next_state | state if is_elongated else next_state
            if not state:
                return None
        candidates = [
            (edits, self._terms.get(node))
            for node, edits, pending in state
            if not pending
        ]
        matches = [
            (edits, term)
            for edits, term in candidates
            if term and edits <= max_edit_distance(term)
        ]
        return min(matches)[::-1] if matches and not word.isdigit() else None

    def _insert(self, term: str) -> None:
        node = _ROOT
        for char in term.translate(_HOMOGLYPHS):
            if char not in self._children[node]:
                self._children[node][char] = len(self._children)
                self._children.append({})
                self._budgets.append(0)
            node = self._children[node][char]
            self._budgets[node] = max(self._budgets[node], max_edit_distance(term))
        self._terms[node] = term

    def _step(self, state: State, char: str) -> State:
        next_state = self._steps.get((state, char))
        if next_state is None:
            if (
                len(self._steps) >= _MAX_CACHED_STATES
                or self._positions >= _MAX_CACHED_POSITIONS
            ):
                self._steps.clear()
                self._positions = 0
            next_state = self._steps[state, char] = self._advance(state, char)
            self._positions += len(next_state)
        return next_state

    def _advance(self, state: State, char: str) -> State:
        positions = [(node, edits) for node, edits, pending in state if pending == char]
        transpositions = []
        for node, edits in (
            (node, edits) for node, edits, pending in state if not pending
        ):
            positions += [(node, edits + 1)]
            for expected_char, child in self._children[node].items():
                if expected_char == char:
                    positions.append((child, edits))
                else:
                    positions.append((child, edits + 1))
                    grandchild = self._children[child].get(char)
                    if grandchild and edits < self._budgets[grandchild]:
                        transpositions.append((grandchild, edits + 1, expected_char))
        return self._with_skips(positions).union(transpositions)

    def _with_skips(self, positions: list[tuple[int, int]]) -> State:
        """Return the epsilon closure of `positions` under deletions, pruned to the edit budget."""
        min_edits: dict[int, int] = {}
        while positions:
            node, edits = positions.pop()
            if edits < min_edits.get(node, self._budgets[node] + 1):
                min_edits[node] = edits
                positions += [
                    (child, edits + 1) for child in self._children[node].values()
                ]
        return frozenset((node, edits, "") for node, edits in min_edits.items())
