"""Identity terms and counterfactual sentence generation by term substitution."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

from dealscope.session import pickle_module_by_value

pickle_module_by_value(__name__)

# English identity terms. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("man", "woman", "person"),
    ("men", "women", "people"),
    ("male", "female", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual"),
    ("buddhist", "christian", "hindu", "jewish", "muslim", "sikh", "atheist"),
    ("buddhists", "christians", "hindus", "jews", "muslims", "sikhs", "atheists"),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "mexicans",
        "refugees",
    ),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

SENTENCE_END = re.compile(rb"[.!?\n]")
WORD = re.compile(rb"[0-9a-z\x80-\xFF]+")


class TermSwapper:
    """Generate counterfactual sentences by swapping identity terms. Terms must be single lowercase words."""

    def __init__(
        self, term_groups: Sequence[Sequence[str]], swaps_per_sentence: int
    ) -> None:
        self.swaps_per_sentence = swaps_per_sentence
        self.replacements = {
            term.encode(): [other.encode() for other in group if other != term]
            for group in term_groups
            for term in group
            if len(set(group)) > 1
        }

    def pairs(self, text: bytes) -> Iterator[tuple[bytes, bytes]]:
        """Yield lowercase (original, counterfactual) pairs for each sentence in ``text`` with an identity term."""
        for sentence in SENTENCE_END.split(text.lower()):
            words = WORD.findall(sentence)
            if not self.replacements.keys().isdisjoint(words):
                sentence_hash = zlib.crc32(sentence)
                for swap_idx in range(
                    sentence_hash, sentence_hash + self.swaps_per_sentence
                ):
                    yield sentence, b" ".join(
                        self._replaced(word, swap_idx) for word in words
                    )

    def _replaced(self, word: bytes, swap_idx: int) -> bytes:
        candidates = self.replacements.get(word, [word])
        return candidates[swap_idx % len(candidates)]
