"""Deterministic automata that tokenize text by byte-pair merges.

Merging obeys a local rule: a sequence of tokens is the encoding of its text exactly if each
token may follow the one before it (``MergeRules``). ``TokenPaths`` walks the automaton whose
arcs are tokens. ``TokenMachine`` reads single symbols: the last token of every prefix is
unique, so a state holds the tokens that are half read and the token each of them would follow.
States and transitions are made on first use and then looked up in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

START = -1
UNKNOWN = -2
DEAD = -3


class TokenMachine:
    """Transitions over the symbols of a vocabulary.

    ``tokens`` gives (symbols, id) pairs; ``may_follow(left, right)`` says whether token
    ``right`` may come after token ``left``; ``unknown_cost(symbol)`` is the number of tokens
    that a symbol outside the vocabulary stands for. The table is emptied when it holds
    ``most_states``, which bounds its memory and changes no result.
    """

    def __init__(
        self,
        tokens: Iterable[tuple[Sequence, int]],
        may_follow: Callable[[int, int], bool],
        unknown_cost: Callable[[object], int] = lambda symbol: 1,
        most_states: int = 150_000,
    ):
        self.may_follow, self.unknown_cost, self.most_states = may_follow, unknown_cost, most_states
        self.children: list[dict] = [{}]
        self.token_at: list[int | None] = [None]
        for symbols, token in tokens:
            node = 0
            for symbol in symbols:
                step = self.children[node].get(symbol)
                if step is None:
                    step = len(self.children)
                    self.children[node][symbol] = step
                    self.children.append({})
                    self.token_at.append(None)
                node = step
            self.token_at[node] = token
        self.below: dict[int, list[int]] = {}
        self.outlook: dict[tuple[int, int], int] = {}
        self.clear()

    def tokens_below(self, node: int) -> list[int]:
        """The tokens that go on from a node of the vocabulary's tree."""
        found = self.below.get(node)
        if found is None:
            found, rest = [], list(self.children[node].values())
            while rest:
                at = rest.pop()
                rest.extend(self.children[at].values())
                if self.token_at[at] is not None:
                    found.append(self.token_at[at])
            self.below[node] = found
        return found

    def kept(self, before: int, node: int, few: int = 12) -> int | None:
        """What a half-read token needs to remember of the token before it; None if it can't be completed.

        Where every way to complete it is allowed, the token before doesn't matter, and states
        that differ in nothing else become one.
        """
        known = self.outlook.get((before, node))
        if known is None:
            ends = self.tokens_below(node)
            if not ends:
                known = DEAD
            elif before < 0 or len(ends) > few:
                known = before
            else:
                allowed = sum(self.may_follow(before, token) for token in ends)
                known = START if allowed == len(ends) else before if allowed else DEAD
            self.outlook[before, node] = known
        return None if known == DEAD else known

    def clear(self) -> None:
        """Forget all states but the first, which is number 0."""
        # A half-read token: (token before it, node in the vocabulary's tree, tokens since it began).
        first = ((START, 0, 0),)
        self.outlook.clear()
        self.numbers = {first: 0}
        self.half_read = [first]
        self.table: list[dict] = [{}]

    def step(self, state: int, symbol) -> tuple[int, int]:
        """Make the transition (next state, tokens gained by the prefix) and enter it in the table."""
        moved, found, gained = [], UNKNOWN, 0
        for before, node, since in self.half_read[state]:
            node = self.children[node].get(symbol)
            if node is None:
                continue
            moved.append((before, node, since))
            token = self.token_at[node]
            if found == UNKNOWN and token is not None and (before < 0 or self.may_follow(before, token)):
                found, gained = token, 1 - since
        if found == UNKNOWN:  # no token ends here: the symbol isn't in the vocabulary
            moved, gained = [], self.unknown_cost(symbol)
        following = (
            *((rest, node, since + gained) for before, node, since in moved if (rest := self.kept(before, node)) is not None),
            (found, 0, 0),
        )
        number = self.numbers.get(following)
        if number is None:
            number = self.numbers[following] = len(self.half_read)
            self.half_read.append(following)
            self.table.append({})
        arc = self.table[state][symbol] = (number, gained)
        return arc

    def count(self, symbols: Sequence, state: int = 0) -> tuple[int, int]:
        """(State after ``symbols``, tokens gained), read from ``state``."""
        table, total = self.table, 0
        for symbol in symbols:
            arc = table[state].get(symbol) or self.step(state, symbol)
            state = arc[0]
            total += arc[1]
        return state, total


class MergeRules:
    """Which token may follow which once all merges are done.

    ``made`` gives (time, left half, right half) of every token that a merge makes;
    ``merged_at(left, right)`` is the time at which two tokens are joined, or None. Each merge
    is a gadget in an automaton over tokens: it adds an arc for the joined token wherever its
    left half could stand, leading on as its right half does, and takes away the arc between
    the halves. An arc is resolved on demand by undoing the gadgets from the last to the first:
    the later of two tokens got its arcs from one of its halves, so the question moves there.
    """

    def __init__(self, made: dict[int, tuple[int, int, int]], merged_at: Callable[[int, int], int | None]):
        self.made, self.merged_at = made, merged_at
        self.known: dict[tuple[int, int], bool] = {}

    def may_follow(self, left: int, right: int) -> bool:
        answer = self.known.get((left, right))
        if answer is None:
            if len(self.known) > 600_000:
                self.known.clear()
            answer = self.known[left, right] = self.resolve(left, right)
        return answer

    def resolve(self, left: int, right: int) -> bool:
        before, single = 1 << 62, (0, -1, -1)  # merges earlier than ``before`` could have joined the two
        while True:
            time = self.merged_at(left, right)
            if time is not None and time < before:
                return False
            left_made, right_made = self.made.get(left, single), self.made.get(right, single)
            if left_made[0] > right_made[0]:
                before, left = left_made[0], left_made[2]
            elif right_made[0]:
                before, right = right_made[0] + 1, right_made[1]  # of equal merges the left one comes first
            else:
                return True


class TokenPaths:
    """Encoder that walks the automaton over tokens: arcs carry tokens, and a text has one path.

    ``ids`` gives the token of each label. From each place the longest label that may follow is
    taken; a place without a way on can't be a token boundary and is left for good.
    """

    def __init__(self, ids: dict, rules: MergeRules):
        self.ids, self.rules = ids, rules
        # The lengths that labels can have after their first six or four symbols, longest first.
        self.long, self.short = self.lengths(6, range(6, 1 << 30)), self.lengths(4, range(4, 6))

    def lengths(self, first: int, sizes: range) -> dict:
        """Lengths within ``sizes`` of the labels with the same ``first`` symbols, and of all shorter labels these start with."""
        found: dict = {}
        for label in self.ids:
            if len(label) >= first:
                found.setdefault(label[:first], set()).add(len(label))
        return {
            start: tuple(sorted({*(size for size in known if size in sizes), *(n for n in range(1, first) if start[:n] in self.ids)}, reverse=True))
            for start, known in found.items()
        }

    def encode(self, text) -> list[int]:
        """The tokens of a text whose single symbols all are tokens."""
        whole = self.ids.get(text)
        if whole is not None and whole in self.rules.made:
            return [whole]
        ids, known, long, short, end = self.ids, self.rules.known, self.long, self.short, len(text)
        tokens: list[int] = []
        stops, closed, before = [0], set(), START
        while (at := stops[-1]) < end:
            for length in long.get(text[at : at + 6]) or short.get(text[at : at + 4]) or (3, 2, 1):
                stop = at + length
                token = ids.get(text[at:stop])
                if token is None or stop > end or stop in closed:
                    continue
                if before != START:
                    allowed = known.get((before, token))
                    if not (self.rules.may_follow(before, token) if allowed is None else allowed):
                        continue
                tokens.append(token)
                stops.append(stop)
                break
            else:
                closed.add(stops.pop())
                tokens.pop()
            before = tokens[-1] if tokens else START
        return tokens
