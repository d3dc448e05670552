"""Suffix automaton for one shard of passages, built within a task and stored as flat arrays."""

from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mudcast.llm.arrays import find_first_indices
from mudcast.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts


class SuffixAutomaton(NamedTuple):
    """Word-level automaton that accepts every substring of its passages and tracks the ``first`` document with each.

    ``edges`` holds sorted int64 keys: the source state in the high 32 bits and a ``vocabulary`` index in the low 32.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    length: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, passages: pa.Array, doc_ids: np.ndarray) -> "SuffixAutomaton":
        """Build the automaton with the online algorithm of Blumer et al. (1985), generalised to multiple strings.

        Passages are inserted in ascending document id order, so a state's first document is either the one that
        created it or is inherited from the state it was cloned from.
        """
        words = TokenizedTexts(passages, CASE_SENSITIVE_TABLE)
        encoded = words.strings().dictionary_encode()
        symbols = encoded.indices.to_numpy().tolist()
        offsets = words.offsets.tolist()
        transitions = [{}]
        link = [-1]
        length = [0]
        first_passage = [0]

        def add_state(
            state_transitions: dict[int, int],
            suffix_link: int,
            max_length: int,
            passage_idx: int,
        ) -> int:
            transitions.append(state_transitions)
            link.append(suffix_link)
            length.append(max_length)
            first_passage.append(passage_idx)
            return len(link) - 1

        def get_or_clone_target(state: int, symbol: int) -> int:
            """Return the state whose longest string is that of ``state`` plus ``symbol``, cloning if needed."""
            target = transitions[state][symbol]
            if length[target] == length[state] + 1:
                return target
            link[target] = clone = add_state(
                transitions[target].copy(),
                link[target],
                length[state] + 1,
                first_passage[target],
            )
            while state >= 0 and transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = link[state]
            return clone

        for passage_idx in np.argsort(doc_ids).tolist():
            last = 0
            for symbol in symbols[offsets[passage_idx] : offsets[passage_idx + 1]]:
                if symbol in transitions[last]:
                    last = get_or_clone_target(last, symbol)
                    continue
                state, last = last, add_state({}, 0, length[last] + 1, passage_idx)
                while state >= 0 and symbol not in transitions[state]:
                    transitions[state][symbol] = last
                    state = link[state]
                if state >= 0:
                    link[last] = get_or_clone_target(state, symbol)

        labels, targets = array("i"), array("i")
        for state_transitions in transitions:
            labels.extend(state_transitions)
            targets.extend(state_transitions.values())
        edges = np.repeat(
            np.arange(len(transitions)) << 32, list(map(len, transitions))
        ) + np.asarray(labels)
        edge_order = np.argsort(edges)
        links, lengths = np.array([link, length], np.int32).clip(min=0)
        return cls(
            encoded.dictionary,
            edges[edge_order],
            np.asarray(targets)[edge_order],
            links,
            lengths,
            doc_ids[first_passage],
        )

    def matching_statistics(
        self, words: TokenizedTexts, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each word that occurs in a document with a lower id.

        All passages traverse the automaton in lockstep. A transition to a state that no lower-id document reaches
        is treated as missing, so the traversal falls back along suffix links.
        """
        symbols = find_first_indices(words.strings(), self.vocabulary)
        match_lengths = np.zeros(len(words), np.int64)
        pos, end = words.offsets[:-1], words.offsets[1:]
        state = length = np.zeros(len(pos), np.int64)
        while (is_active := pos < end).any():
            pos, end, doc_ids, state, length = (
                column[is_active] for column in (pos, end, doc_ids, state, length)
            )
            edge_key = (state.astype(np.int64) << 32) + symbols[pos]
            edge_idx = np.searchsorted(self.edges[:-1], edge_key)
            target = self.targets[edge_idx]
            has_transition = (self.edges[edge_idx] == edge_key) & (
                self.first[target] < doc_ids
            )
            consumed = has_transition | (state == 0)
            state = np.where(has_transition, target, self.link[state])
            match_lengths[pos] = length = np.where(
                has_transition, length + 1, self.length[state]
            )
            pos = pos + consumed
        return match_lengths
