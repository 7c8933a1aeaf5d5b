"""Sentiment lexicons of polarity words, intensifiers and negators."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

POLARITY = "polarity"
INTENSIFIER = "intensifier"
NEGATOR = "negator"


@dataclass(frozen=True)
class Lexicon:
    """Polarities in [-1, 1], intensifier factors and negators for cleaned words (e.g. "dont")."""

    polarities: Mapping[str, float]
    intensifiers: Mapping[str, float] = field(default_factory=dict)
    negators: frozenset[str] = frozenset()

    @classmethod
    def from_entries(cls, entries: Iterable[tuple[str, str, float]]) -> "Lexicon":
        """Build a lexicon from (word, kind, weight) entries; unknown kinds are ignored."""
        by_kind: dict[str, dict[str, float]] = {
            POLARITY: {},
            INTENSIFIER: {},
            NEGATOR: {},
        }
        for word, kind, weight in entries:
            if kind in by_kind:
                by_kind[kind][word] = weight
        return cls(by_kind[POLARITY], by_kind[INTENSIFIER], frozenset(by_kind[NEGATOR]))


def _index_weights_by_word(words_by_weight: Mapping[float, str]) -> dict[str, float]:
    return {
        word: weight
        for weight, words in words_by_weight.items()
        for word in words.split()
    }


# A basic English lexicon, used when no custom lexicon is supplied.
DEFAULT_LEXICON = Lexicon(
    polarities=_index_weights_by_word(
        {
            1.0: "awesome best brilliant excellent fantastic magnificent perfect wonderful",
            0.8: "amazing beautiful brave great heroic inspiring love lovely proud",
            0.6: "glad good grateful happy honest hopeful kind nice peaceful thankful wise",
            0.4: "accurate balanced better calm fair helpful informative interesting safe useful",
            0.2: "acceptable clear decent fine okay reasonable",
            -0.2: "boring confusing doubtful dull strange vague",
            -0.4: "biased false misleading poor unfair useless weak worried worse wrong",
            -0.6: "afraid angry bad dangerous dishonest hopeless painful sad stupid ugly violent",
            -0.8: "awful brutal cruel devastating hate heartbreaking shameful tragic",
            -1.0: "atrocious catastrophic disgusting evil horrible horrific terrible worst",
        }
    ),
    intensifiers=_index_weights_by_word(
        {
            2.0: "absolutely extremely incredibly utterly",
            1.5: "deeply totally truly very",
            1.25: "really so too",
            0.5: "mildly slightly somewhat",
        }
    ),
    negators=frozenset(
        "arent cannot cant didnt doesnt dont hardly isnt never no not wasnt werent wont".split()
    ),
)
