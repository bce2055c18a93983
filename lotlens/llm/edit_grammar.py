"""Cheapest edits that bring turns into order, worked out once for all conversations that share a stretch.

Turns are in order if a system turn may come first and user and assistant turns alternate after
it, the user's first and the assistant's last. A stretch of turns is a 4 x 4 matrix: from each
state before it to each state after it, the cheapest edits and their cost. Putting stretches together
is a min-plus product. Re-Pair replaces pairs of neighbours that recur by a new symbol,
so a stretch that many conversations share is multiplied once. Edits are kept as ropes: a product
joins two of them without copying.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from heapq import heapify, heappop, heappush

#: Letters of a turn: its role's number times 4 plus its fault's number.
ROLES, FAULTS = ("s", "u", "a", "other"), ("none", "blank", "duplicate", "truncated")
#: Edits in the order in which ties are settled: delete, insert a user or an assistant turn, keep, change the role to user or assistant.
#: Which of the two an insertion or a new role is follows from the turns before, so telling them apart settles no tie otherwise.
DELETE, ADD_USER, ADD_ASSISTANT, KEEP, TO_USER, TO_ASSISTANT = "DIJKRS"
START, SYSTEM, USER, ASSISTANT = range(4)
BEFORE_USER = (START, SYSTEM, ASSISTANT)
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
#: Insertions that lead from one state to another.
INSERTIONS = {
    **{(s, s): (0, "") for s in range(4)},
    **{(s, USER): (INSERT_COST, ADD_USER) for s in BEFORE_USER},
    **{(s, ASSISTANT): (2 * INSERT_COST, ADD_USER + ADD_ASSISTANT) for s in (START, SYSTEM)},
    (USER, ASSISTANT): (INSERT_COST, ADD_ASSISTANT),
}


def _before(a, b) -> bool:
    """Whether rope ``a`` comes before rope ``b`` in the alphabet. Parts that both share are skipped."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            for stack, part in ((left, x), (right, y)):
                stack.extend(reversed(part) if isinstance(part, tuple) else (part,))
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] * (len(x) > n)
        right += [y[n:]] * (len(y) > n)
    return False


def _text(rope) -> str:
    out, left = [], [rope]
    while left:
        part = left.pop()
        if isinstance(part, tuple):
            left.extend(reversed(part))
        else:
            out.append(part)
    return "".join(out)


def _product(a: list, b: list) -> list:
    """The cheapest way through both; of equally cheap ones the first in the alphabet.

    Equally cheap edits of the same turns have equally many insertions, so neither is the start
    of the other, and the better part always makes the better whole.
    """
    out = []
    for p in range(4):
        for q in range(4):
            best = None
            for k in range(4):
                x, y = a[4 * p + k], b[4 * k + q]
                if x and y:
                    cost = x[0] + y[0]
                    if best is None or cost < best[0] or cost == best[0] and _before((x[1], y[1]), best[1]):
                        best = cost, (x[1], y[1])
            out.append(best)
    return out


def turn_matrix(symbol: int) -> list:
    """One turn, with any insertions before it."""
    role, fault = ROLES[symbol // 4], FAULTS[symbol % 4]
    edits = {(s, s): (DELETE_COST, DELETE) for s in range(4)}
    if fault in ("none", "truncated"):
        extra = TRUNCATED_COST * (fault == "truncated")
        edits |= {(s, USER): (ROLE_COST + extra, TO_USER) for s in BEFORE_USER}
        edits[USER, ASSISTANT] = ROLE_COST + extra, TO_ASSISTANT
        kept = {"s": [(START, SYSTEM)], "u": [(s, USER) for s in BEFORE_USER], "a": [(USER, ASSISTANT)], "other": []}[role]
        edits |= {step: (extra, KEEP) for step in kept}
    return _product(*([steps.get((p, q)) for p in range(4) for q in range(4)] for steps in (INSERTIONS, edits)))


def repair_grammar(sequences: list[tuple[int, ...]], terminals: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: the rules, numbered from ``terminals`` on, and what they leave of each sequence.

    The most frequent pair of neighbours becomes a rule, until no pair is left twice.
    """
    left, rules = [list(s) for s in sequences], []
    counts: Counter = Counter()
    holders = defaultdict(set)

    def enter(i: int, sign: int) -> set:
        pairs = list(zip(left[i], left[i][1:]))
        for pair in pairs:
            counts[pair] += sign
            (holders[pair].add if sign > 0 else holders[pair].discard)(i)
        return set(pairs)

    for i in range(len(left)):
        enter(i, 1)
    heap = [(-n, pair) for pair, n in counts.items() if n > 1]
    heapify(heap)
    while heap:
        n, pair = heappop(heap)
        if -n != counts[pair]:
            if counts[pair] > 1:
                heappush(heap, (-counts[pair], pair))
            continue
        rule, grown = terminals + len(rules), set()
        rules.append(pair)
        for i in list(holders[pair]):
            enter(i, -1)
            old, new, k = left[i], [], 0
            while k < len(old):
                both = k + 1 < len(old) and (old[k], old[k + 1]) == pair
                new.append(rule if both else old[k])
                k += 1 + both
            left[i] = new
            grown |= {p for p in enter(i, 1) if rule in p}
        for p in grown:
            if counts[p] > 1:
                heappush(heap, (-counts[p], p))
        counts[pair] = 0
    return rules, left


def transfer_matrices(sequences: list[str]) -> dict[str, list]:
    """For each different stretch of turns, letters from ``A`` on: 16 pairs of cost and edits, None where no edits lead there."""
    distinct = [s for s in dict.fromkeys(sequences) if s]
    matrices = [turn_matrix(s) for s in range(16)]
    rules, left = repair_grammar([tuple(ord(c) - 65 for c in s) for s in distinct], len(matrices))
    for a, b in rules:
        matrices.append(_product(matrices[a], matrices[b]))
    out = {}
    for sequence, symbols in zip(distinct, left):
        whole = matrices[symbols[0]]
        for s in symbols[1:]:
            whole = _product(whole, matrices[s])
        out[sequence] = [entry and (entry[0], _text(entry[1])) for entry in whole]
    return out
