"""The stemmers and the analysis chain on known inputs."""

import pytest

from marquee.functions import porter, russian
from marquee.functions.analysis import analyze_text, analyze_token, strip_possessive
from marquee.functions.stopwords import ENGLISH_STOP_WORDS, RUSSIAN_STOP_WORDS

# Word -> stem pairs of the Porter (1980) algorithm's worked examples.
PORTER_CASES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "digitizer": "digit", "operator": "oper", "feudalism": "feudal",
    "decisiveness": "decis", "hopefulness": "hope", "callousness": "callous", "formaliti": "formal",
    "sensitiviti": "sensit", "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form",
    "formalize": "formal", "electriciti": "electr", "electrical": "electr", "hopeful": "hope",
    "goodness": "good", "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler", "probate": "probat",
    "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "generalizations": "gener", "oscillators": "oscil",
}


@pytest.mark.parametrize("word,expected", sorted(PORTER_CASES.items()))
def test_porter(word, expected):
    assert porter.stem(word) == expected


# Word -> stem as published, stem with the later changes.
PORTER_FORMS = {
    "is": ("i", "is"),
    "as": ("a", "as"),
    "s": ("", "s"),
    "possibly": ("possibli", "possibl"),
    "conformably": ("conform", "conform"),
    "archaeology": ("archaeologi", "archaeolog"),
}


@pytest.mark.parametrize("word", PORTER_FORMS)
def test_porter_as_published_and_revised(word):
    assert (porter.stem(word), porter.stem(word, revised=True)) == PORTER_FORMS[word]


RUSSIAN_CASES = {
    "красивая": "красив",
    "бегущий": "бегущ",
    "читала": "чита",
    "прочитавши": "прочита",
    "книгами": "книг",
    "вечность": "вечност",
    "мудрейший": "мудр",
    "ёлка": "елк",
    "старинный": "старин",
    "сделайте": "сдела",
    "обязанности": "обязан",
}


@pytest.mark.parametrize("word,expected", sorted(RUSSIAN_CASES.items()))
def test_russian(word, expected):
    assert russian.stem(word) == expected


def test_russian_leaves_latin_alone():
    assert russian.stem("lighthouse") == "lighthouse"


def test_stop_lists():
    assert len(ENGLISH_STOP_WORDS) == 33
    assert len(set(RUSSIAN_STOP_WORDS)) == len(RUSSIAN_STOP_WORDS)
    assert {"и", "в", "не", "между"} <= set(RUSSIAN_STOP_WORDS)


def test_possessive_runs_after_the_english_stemmer():
    # Porter removes the final s first, so the possessive filter no longer sees 's.
    assert analyze_token("river's") == "river'"
    assert strip_possessive("river’s") == "river"


def test_chain_drops_stop_words_and_keeps_mixed_text(spark):
    assert analyze_token("the") is None
    assert analyze_token("между") is None
    assert analyze_text(spark, "The Lighthouse и Маяки") == ["lighthous", "маяк"]


def test_terms_of_whole_sentences(spark):
    english = "The archaeologist's daughters were quietly hoping for possible relations."
    assert analyze_text(spark, english) == ["archaeologist'", "daughter", "were", "quietli", "hope", "possibl", "relat"]
    assert analyze_text(spark, "Старинные книги не были на красивых ёлках") == ["старин", "книг", "красив", "елк"]
