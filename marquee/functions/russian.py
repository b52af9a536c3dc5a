"""The Snowball Russian stemming algorithm, for one lower-case token.

Follows the published Snowball description: ``ё`` is read as ``е``; RV is the
region after the first vowel, R2 the standard second region; every removed
ending must lie in RV. Step 1 removes a perfective-gerund ending, or else an
optional reflexive ending followed by an adjectival, verb or noun ending;
step 2 removes a final ``и``; step 3 removes a derivational ending in R2;
step 4 undoubles ``н``, removes a superlative ending (then undoubles ``н``) or
removes a soft sign. Among several matching endings the longest is taken.
Tokens without Russian vowels have an empty RV and come back unchanged.
"""

from __future__ import annotations

VOWELS = "аеиоуыэюя"

# Endings of each class; group-1 endings apply only after 'а' or 'я'.
PERFECTIVE_GERUND_1 = ["в", "вши", "вшись"]
PERFECTIVE_GERUND_2 = ["ив", "ивши", "ившись", "ыв", "ывши", "ывшись"]
ADJECTIVE = [
    "ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом",
    "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею",
]
PARTICIPLE_1 = ["ем", "нн", "вш", "ющ", "щ"]
PARTICIPLE_2 = ["ивш", "ывш", "ующ"]
REFLEXIVE = ["ся", "сь"]
VERB_1 = ["ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно"]
VERB_2 = [
    "ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен",
    "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю",
]
NOUN = [
    "а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й",
    "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я",
]
SUPERLATIVE = ["ейш", "ейше"]
DERIVATIONAL = ["ост", "ость"]


def regions(word: str) -> tuple[int, int]:
    """Start offsets of RV and R2 (``len(word)`` when empty)."""
    n = len(word)
    rv = next((i + 1 for i, ch in enumerate(word) if ch in VOWELS), n)
    r1 = next((i + 1 for i in range(1, n) if word[i] not in VOWELS and word[i - 1] in VOWELS), n)
    r2 = next((i + 1 for i in range(r1 + 1, n) if word[i] not in VOWELS and word[i - 1] in VOWELS), n)
    return rv, r2


def _longest(word: str, rv: int, groups: list[tuple[list[str], bool]]):
    """Longest ending in RV among ``groups``; returns (ending, needs_a_or_ya) or None."""
    best = None
    for endings, conditional in groups:
        for e in endings:
            if word.endswith(e) and len(word) - len(e) >= rv and (best is None or len(e) > len(best[0])):
                best = (e, conditional)
    return best


def _remove(word: str, rv: int, groups: list[tuple[list[str], bool]]) -> str | None:
    """Remove the longest matching ending; None when nothing matches or its condition fails."""
    hit = _longest(word, rv, groups)
    if hit is None:
        return None
    ending, conditional = hit
    stem = word[: len(word) - len(ending)]
    if conditional and not (len(stem) - 1 >= rv and stem[-1] in "ая"):
        return None
    return stem


def _adjectival(word: str, rv: int) -> str | None:
    stem = _remove(word, rv, [(ADJECTIVE, False)])
    if stem is None:
        return None
    shorter = _remove(stem, rv, [(PARTICIPLE_1, True), (PARTICIPLE_2, False)])
    return stem if shorter is None else shorter


def stem(word: str) -> str:
    """Snowball Russian stem of a lower-case token."""
    word = word.replace("ё", "е")
    rv, r2 = regions(word)
    w = _remove(word, rv, [(PERFECTIVE_GERUND_1, True), (PERFECTIVE_GERUND_2, False)])
    if w is None:
        w = word
        reflexive = _remove(w, rv, [(REFLEXIVE, False)])
        if reflexive is not None:
            w = reflexive
        for step in (
            lambda s: _adjectival(s, rv),
            lambda s: _remove(s, rv, [(VERB_1, True), (VERB_2, False)]),
            lambda s: _remove(s, rv, [(NOUN, False)]),
        ):
            out = step(w)
            if out is not None:
                w = out
                break
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    hit = _longest(w, rv, [(DERIVATIONAL, False)])
    if hit is not None and len(w) - len(hit[0]) >= r2:
        w = w[: len(w) - len(hit[0])]
    if w.endswith("нн") and len(w) - 2 >= rv:
        w = w[:-1]
    else:
        hit = _longest(w, rv, [(SUPERLATIVE, False)])
        if hit is not None:
            w = w[: len(w) - len(hit[0])]
            if w.endswith("нн") and len(w) - 2 >= rv:
                w = w[:-1]
        elif w.endswith("ь") and len(w) - 1 >= rv:
            w = w[:-1]
    return w
