"""Lexicon that maps words to weighted grammar symbols."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from quartermill.llm.toxicity.grammar import (
    HARM,
    INSULT,
    INTENT,
    NEGATION,
    PAUSE,
    QUOTE,
    SAYING,
    TARGET,
    WORD,
)
from quartermill.llm.toxicity.transducer import Readings

# Common English insults and harm verbs. Training reweights them and adds terms learned from the corpus.
_INSULT_WORDS = """
    asshole bastard bitch clown coward creep cretin disgusting dumb dumbass fool idiot idiotic idiots imbecile
    jerk loser losers moron moronic morons pathetic scum scumbag stupid trash ugly useless vermin worthless
"""
_HARM_VERBS = "beat burn destroy hang hurt kill murder punch shoot slap stab strangle"
PRIOR_WEIGHT = 0.9

# English, German, French and Spanish function words, plus punctuation.
_FUNCTION_WORDS = {
    TARGET: "you your yourself u he him she her they them du dich dir euch tu toi vous tú eres usted ustedes",
    INTENT: "will 'll shall gonna going should must werde werden vais allons voy vamos",
    NEGATION: "not 't never no nobody cannot hardly nicht nie kein keine pas jamais nunca",
    SAYING: "said says wrote writes told called calls claimed shouted yelled sagte nannte dit dijo llamó",
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but aber mais pero",
}
_SYMBOLS = {
    word: symbol for symbol, words in _FUNCTION_WORDS.items() for word in words.split()
}

STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms mapped to their probability of being abusive.

    A word that is not in ``insults`` is still treated as an insult if it starts with one of the ``stems``.
    """

    insults: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_INSULT_WORDS.split(), PRIOR_WEIGHT)
    )
    harms: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(_HARM_VERBS.split(), PRIOR_WEIGHT)
    )
    stems: Mapping[str, float] = field(default_factory=dict)

    def readings(self, word: str) -> Readings:
        """Return the word's neutral (symbol, weight) pair, plus an abusive one if it matches a lexicon entry."""
        neutral = _SYMBOLS.get(word, WORD), 1.0
        if word in self.harms:
            return neutral, (HARM, self.harms[word])
        if word in self.insults:
            return neutral, (INSULT, self.insults[word])
        for length in reversed(STEM_LENGTHS):
            if word[:length] in self.stems:
                return neutral, (INSULT, self.stems[word[:length]])
        return (neutral,)
