"""A Levenshtein automaton intersected with a trie of terms (based on Schulz and Mihov, 2002).

A state is the set of trie nodes reachable from the input so far, each with its minimum edit distance.
States are built lazily and cached, so matching a word costs one lookup per character, regardless of
the number of terms.
"""

from collections.abc import Iterator, Mapping

STEM_WILDCARD = "*"


class _Node:
    """A trie node. ``allowance`` is the maximum edit distance allowed by any term with this prefix."""

    def __init__(self) -> None:
        self.children: dict[str, _Node] = {}
        self.allowance = 0
        self.word: str | None = None
        self.stem: str | None = None


# A trie node and the next character required to complete a pending transposition, if any.
_Position = tuple[_Node, str]
# Sorted (term, edit distance) pairs.
_Matches = tuple[tuple[str, int], ...]


class _State:
    """An automaton state: positions with edit distances, stems matched so far, and ``matches`` if input ends here."""

    def __init__(
        self, positions: dict[_Position, int], stems: _Matches, matches: _Matches
    ):
        self.positions = positions
        self.stems = stems
        self.matches = matches
        self.following: dict[str, _State] = {}


class FuzzyTrie:
    """Fuzzy-matches words against terms, each with its own maximum edit distance.

    An edit is an insertion, deletion, substitution or adjacent transposition. A term ending in ``STEM_WILDCARD``
    is matched as a prefix, using the smallest edit distance to any prefix of the word.
    """

    def __init__(self, allowed_edits: Mapping[str, int]):
        self._allowed = dict(allowed_edits)
        self._states: dict[tuple, _State] = {}
        root = _Node()
        for term, max_edits in self._allowed.items():
            path = [root]
            for char in term.removesuffix(STEM_WILDCARD):
                path.append(path[-1].children.setdefault(char, _Node()))
            if term.endswith(STEM_WILDCARD):
                path[-1].stem = term
            else:
                path[-1].word = term
            for node in path:
                node.allowance = max(node.allowance, max_edits)
        self._start = self._state([(root, "", 0)], ())

    def matches(self, word: str) -> _Matches:
        """Return the terms that match a word as sorted (term, edit distance) pairs."""
        state = self._start
        for char in word:
            if not state.positions:
                break
            if char not in state.following:
                state.following[char] = self._state(
                    list(_transitions(state, char)), state.stems
                )
            state = state.following[char]
        return state.matches

    def _state(self, stack: list[tuple[_Node, str, int]], stems: _Matches) -> _State:
        """Get or create the state for the given positions and their epsilon closure (deletions from a term)."""
        positions: dict[_Position, int] = {}
        while stack:
            node, pending_char, edits = stack.pop()
            if edits < positions.get((node, pending_char), node.allowance + 1):
                positions[node, pending_char] = edits
                if not pending_char and edits < node.allowance:
                    stack.extend(
                        (child, "", edits + 1) for child in node.children.values()
                    )
        resolved = [
            (node, edits)
            for (node, pending_char), edits in positions.items()
            if not pending_char
        ]
        new_stems = [
            (node.stem, edits)
            for node, edits in resolved
            if node.stem and edits <= self._allowed[node.stem]
        ]
        if new_stems:
            min_edits = dict(sorted([*stems, *new_stems], reverse=True))
            stems = tuple(sorted(min_edits.items()))
        cache_key = frozenset(positions.items()), stems
        if cache_key not in self._states:
            words = [
                (node.word, edits)
                for node, edits in resolved
                if node.word and edits <= self._allowed[node.word]
            ]
            self._states[cache_key] = _State(
                positions, stems, tuple(sorted([*words, *stems]))
            )
        return self._states[cache_key]


def _transitions(state: _State, char: str) -> Iterator[tuple[_Node, str, int]]:
    for (node, pending_char), edits in state.positions.items():
        if pending_char:
            if char == pending_char:
                yield node, "", edits
            continue
        if char in node.children:
            yield node.children[char], "", edits
        if edits < node.allowance:
            yield node, "", edits + 1
            for expected, child in node.children.items():
                yield child, "", edits + 1
                if char in child.children:
                    yield child.children[char], expected, edits + 1
