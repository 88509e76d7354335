"""The suffix automaton: the smallest automaton that recognizes every substring of a sequence."""

from collections.abc import Hashable, Iterable


def build_automaton(
    symbols: Iterable[Hashable],
) -> tuple[list[dict], list[int], list[int], list[int]]:
    """Build the suffix automaton of ``symbols`` in linear time (Blumer et al., 1985).

    State 0 is the initial state, and there are fewer than two states per symbol.

    Returns four lists indexed by state: its transitions by symbol, its suffix link (-1 for the initial
    state), the length of its longest substring, and the end position of its first occurrence.
    """
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    first_ends = [-1]
    last_state = 0
    for position, symbol in enumerate(symbols):
        state, last_state = last_state, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(position + 1)
        first_ends.append(position)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        next_state = transitions[state][symbol]
        if max_lengths[next_state] == max_lengths[state] + 1:
            suffix_links[last_state] = next_state
            continue
        # Only the shorter substrings of next_state also end at this position, so split them into a cloned state.
        clone = len(transitions)
        transitions.append(transitions[next_state].copy())
        suffix_links.append(suffix_links[next_state])
        max_lengths.append(max_lengths[state] + 1)
        first_ends.append(first_ends[next_state])
        suffix_links[next_state] = suffix_links[last_state] = clone
        while state >= 0 and transitions[state].get(symbol) == next_state:
            transitions[state][symbol] = clone
            state = suffix_links[state]
    return transitions, suffix_links, max_lengths, first_ends
