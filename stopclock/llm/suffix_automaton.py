"""A word-level suffix automaton (Blumer et al., 1985) that tracks the first document containing each phrase."""

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

_END_OF_PASSAGE = b" "


class SuffixAutomaton(NamedTuple):
    """Accepts every phrase in a set of passages. Each state represents the phrases with the same end positions.

    The first i words of the concatenated passages lead to state i, and clones are numbered after those states. Most
    states have a single transition, to state i + 1, so they need no transition table.
    """

    onward: list[bytes | None]
    """The word on the transition from state i to state i + 1, if any."""
    branches: defaultdict[int, dict[bytes, int]]
    """All other transitions."""
    shorter: list[int]
    """Suffix links: the state of the longest suffix that has more end positions."""
    longest: list[int]
    first_doc: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> "SuffixAutomaton":
        """Build the automaton in linear time from (doc_id, passage) pairs."""
        words, first_doc, interned = [], [0], {}
        # Documents are added in ascending order, so the one that creates a state is the first to contain its phrases.
        for doc_id, passage in sorted(set(passages)):
            passage_words = [*passage.split(), _END_OF_PASSAGE]
            words += map(interned.setdefault, passage_words, passage_words)
            first_doc += [doc_id] * len(passage_words)
        next_words = [*words, None]
        branches = defaultdict(dict)
        suffix_links = [-1] + [0] * len(words)
        max_lengths = list(range(len(next_words)))

        def clone_state(original: int, length: int) -> int:
            implicit_transition = (
                {next_words[original]: original + 1} if next_words[original] else {}
            )
            branches[len(next_words)] = implicit_transition | branches.get(original, {})
            next_words.append(None)
            suffix_links.append(suffix_links[original])
            max_lengths.append(length)
            first_doc.append(first_doc[original])
            return len(next_words) - 1

        for new_state, word in enumerate(words, 1):
            state = suffix_links[new_state - 1]
            while (
                state >= 0 and next_words[state] != word and word not in branches[state]
            ):
                branches[state][word] = new_state
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[new_state] = target = branches[state].get(word, state + 1)
            if max_lengths[target] > max_lengths[state] + 1:
                suffix_links[new_state] = suffix_links[target] = clone = clone_state(
                    target, max_lengths[state] + 1
                )
                while state >= 0 and branches[state].get(word) == target:
                    branches[state][word] = clone
                    state = suffix_links[state]
        return cls(next_words, branches, suffix_links, max_lengths, first_doc)

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        """Deserialize an automaton produced by `to_bytes`."""
        return cls(*pickle.loads(data))

    def to_bytes(self) -> bytes:
        """Serialize the automaton for transfer between tasks of the same job."""
        return pickle.dumps(tuple(self))

    def matching_statistics(
        self, words: Sequence[bytes], before_doc_id: int
    ) -> Iterator[int]:
        """Yield the length of the longest match ending at each word, among doc_ids below `before_doc_id`."""
        next_words, branches, suffix_links, max_lengths, first_doc = self
        state = length = 0
        for word in words:
            while True:
                target = (
                    state + 1
                    if next_words[state] == word
                    else branches[state].get(word)
                )
                if target is not None and first_doc[target] < before_doc_id:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = suffix_links[state]
                length = max_lengths[state]
            yield length

    def maximal_spans(
        self, words: Sequence[bytes], before_doc_id: int, min_words: int
    ) -> list[tuple[int, int]]:
        """Return (start, end) for each match of at least `min_words` words that is not contained in a longer one."""
        lengths = enumerate(self.matching_statistics(words, before_doc_id), 1)
        return list(
            {
                end - length: end for end, length in lengths if length >= min_words
            }.items()
        )
