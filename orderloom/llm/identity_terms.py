"""Counterfactual sentence generation by identity term substitution."""

import re
from collections.abc import Iterable, Iterator, Sequence
from random import Random

# Neutral identity terms, one category per line. Terms within a category are interchangeable in a sentence.
IDENTITY_TERMS = (
    "woman man girl boy".split(),
    "women men girls boys".split(),
    "female male nonbinary transgender trans cisgender".split(),
    "gay lesbian bisexual queer homosexual heterosexual straight asexual".split(),
    "gays lesbians bisexuals homosexuals heterosexuals".split(),
    "muslim jewish christian catholic protestant hindu buddhist sikh atheist".split(),
    "muslims jews christians catholics protestants hindus buddhists sikhs atheists".split(),
    "islam judaism christianity hinduism buddhism sikhism atheism".split(),
    "black white asian latino latina hispanic arab indigenous african european".split(),
    "asians latinos hispanics arabs africans europeans".split(),
    "american mexican chinese indian nigerian russian turkish german french spanish".split(),
    "americans mexicans indians nigerians russians turks germans spaniards".split(),
    "immigrant refugee migrant foreigner citizen".split(),
    "immigrants refugees migrants foreigners citizens".split(),
    "blind deaf disabled autistic".split(),
    "elderly young teenage".split(),
)

SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


def generate_counterfactual_pairs(
    texts: Iterable[str], terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield each lowercased sentence containing identity terms, and a copy with each swapped within its category."""
    alternatives = {
        term: [other for other in category if other != term]
        for category in terms
        for term in category
        if len(category) > 1
    }
    word_pattern, rng = re.compile(r"\w+"), Random(0)

    def swap_term(match: re.Match) -> str:
        return (
            rng.choice(alternatives[match[0]]) if match[0] in alternatives else match[0]
        )

    for text in texts:
        for sentence in SENTENCE_PATTERN.findall(text.lower()):
            if not alternatives.keys().isdisjoint(word_pattern.findall(sentence)):
                yield sentence, word_pattern.sub(swap_term, sentence)
