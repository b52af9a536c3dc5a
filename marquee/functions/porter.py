"""The Porter (1980) English suffix-stripping algorithm, for one lower-case token.

Follows M.F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980.
Search engines apply it with its author's later changes: tokens of one or two
characters are left alone, and in step 2 ``-bli`` becomes ``-ble`` and ``-logi``
becomes ``-log``. ``stem`` gives either form. Characters other than the five vowels (and ``y`` after a
consonant) count as consonants, so apostrophes and accented letters pass
through as consonants.
"""

from __future__ import annotations


def _cons(w: str, i: int) -> bool:
    c = w[i]
    if c in "aeiou":
        return False
    if c == "y":
        return i == 0 or not _cons(w, i - 1)
    return True


def measure(s: str) -> int:
    """Number of vowel-consonant sequences in ``s`` ([C](VC)^m[V])."""
    n, i, size = 0, 0, len(s)
    while i < size and _cons(s, i):
        i += 1
    while i < size:
        while i < size and not _cons(s, i):
            i += 1
        if i >= size:
            break
        while i < size and _cons(s, i):
            i += 1
        n += 1
    return n


def _has_vowel(s: str) -> bool:
    return any(not _cons(s, i) for i in range(len(s)))


def _double_cons(s: str) -> bool:
    return len(s) >= 2 and s[-1] == s[-2] and _cons(s, len(s) - 1)


def _cvc(s: str) -> bool:
    n = len(s)
    return n >= 3 and _cons(s, n - 3) and not _cons(s, n - 2) and _cons(s, n - 1) and s[-1] not in "wxy"


def _replace(w: str, suffix: str, repl: str, min_measure: int) -> tuple[bool, str]:
    """If ``w`` ends with ``suffix``: (True, replaced when the stem's measure > min_measure)."""
    if not w.endswith(suffix):
        return False, w
    stem = w[: len(w) - len(suffix)]
    if measure(stem) > min_measure:
        return True, stem + repl
    return True, w


# Step 2 and step 3 rules: the first suffix that matches decides (longest listed first).
STEP2 = [
    ("ational", "ate"),
    ("tional", "tion"),
    ("enci", "ence"),
    ("anci", "ance"),
    ("izer", "ize"),
    ("abli", "able"),
    ("alli", "al"),
    ("entli", "ent"),
    ("eli", "e"),
    ("ousli", "ous"),
    ("ization", "ize"),
    ("ation", "ate"),
    ("ator", "ate"),
    ("alism", "al"),
    ("iveness", "ive"),
    ("fulness", "ful"),
    ("ousness", "ous"),
    ("aliti", "al"),
    ("iviti", "ive"),
    ("biliti", "ble"),
]
# The later changes to step 2.
STEP2_REVISED = [("bli", "ble") if rule[0] == "abli" else rule for rule in STEP2] + [("logi", "log")]
STEP3 = [
    ("icate", "ic"),
    ("ative", ""),
    ("alize", "al"),
    ("iciti", "ic"),
    ("ical", "ic"),
    ("ful", ""),
    ("ness", ""),
]
# Step 4: suffixes removed when the stem's measure exceeds 1.
STEP4 = [
    "al",
    "ance",
    "ence",
    "er",
    "ic",
    "able",
    "ible",
    "ant",
    "ement",
    "ment",
    "ent",
    "ion",
    "ou",
    "ism",
    "ate",
    "iti",
    "ous",
    "ive",
    "ize",
]


def _by_penultimate(rules):
    table: dict[str, list] = {}
    for rule in rules:
        suffix = rule[0] if isinstance(rule, tuple) else rule
        table.setdefault(suffix[-2], []).append(rule)
    return table


_STEP2 = _by_penultimate(STEP2)
_STEP2_REVISED = _by_penultimate(STEP2_REVISED)
_STEP3 = _by_penultimate(STEP3)
_STEP4 = _by_penultimate(STEP4)


def _step1ab(w: str) -> str:
    if w.endswith("s"):
        if w.endswith("sses"):
            w = w[:-2]
        elif w.endswith("ies"):
            w = w[:-2]
        elif not w.endswith("ss"):
            w = w[:-1]
    if w.endswith("eed"):
        if measure(w[:-3]) > 0:
            w = w[:-1]
        return w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix) and _has_vowel(w[: -len(suffix)]):
            w = w[: -len(suffix)]
            if w.endswith(("at", "bl", "iz")):
                return w + "e"
            if _double_cons(w):
                return w if w[-1] in "lsz" else w[:-1]
            if measure(w) == 1 and _cvc(w):
                return w + "e"
            return w
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _mapped(w: str, table: dict) -> str:
    if len(w) < 2:
        return w
    for suffix, repl in table.get(w[-2], []):
        matched, out = _replace(w, suffix, repl, 0)
        if matched:
            return out
    return w


def _step4(w: str) -> str:
    if len(w) < 2:
        return w
    for suffix in _STEP4.get(w[-2], []):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if suffix == "ion" and not (stem and stem[-1] in "st"):
                continue
            return stem if measure(stem) > 1 else w
    return w


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if w.endswith("l") and _double_cons(w) and measure(w) > 1:
        w = w[:-1]
    return w


def stem(word: str, revised: bool = False) -> str:
    """Porter stem of a lower-case token: as published, or with the later changes (``revised``)."""
    if revised and len(word) <= 2:
        return word
    w = _step1ab(word)
    w = _step1c(w)
    w = _mapped(w, _STEP2_REVISED if revised else _STEP2)
    w = _mapped(w, _STEP3)
    w = _step4(w)
    return _step5(w)
