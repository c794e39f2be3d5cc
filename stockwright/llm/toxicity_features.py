"""Dense text features for toxicity detection, computed on Arrow arrays."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.batches import Words, to_list_array, to_numpy

# Common English insults and threats. Corpus- and language-specific abusive terms are learned from labels.
INSULTS = tuple("""
    asshole bastard bitch crap cretin dickhead dumb dumbass fool freak fuck fucking hate idiot idiots imbecile jerk kill
    liar loser moron pathetic scum shit slut stfu stupid suck trash ugly whore
    """.split())
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = tuple(
    "you your yours yourself youre u ur dich dir dein deine euch tu toi vous tú usted eres".split()
)
# Leetspeak characters and the letters they replace.
LOOK_ALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

EDGE_PUNCTUATION = string.punctuation + "“”‘’«»¿¡…"
OBFUSCATED = "|".join(
    [r"\pL[0-9@$!*#_.]+\pL", *[letter * 3 for letter in string.ascii_lowercase]]
)
STEM_CHARS = 5
NEAR_WORDS = 4
# A term's strength is a lower bound on the fraction of its occurrences that are in toxic texts.
STRENGTHS = (0.4, 0.6, 0.8)


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems. ``strengths`` has one row per term and one column per lexicon version."""

    terms: Sequence[str]
    strengths: np.ndarray

    def strength_of(
        self, terms: pa.Array, form: np.ndarray, versions: np.ndarray
    ) -> np.ndarray:
        """Look up each word's strength in its lexicon version, or 0 if unlisted. ``form`` indexes into ``terms``."""
        row_indices = to_numpy(
            pc.index_in(terms, pa.array(self.terms, terms.type)).fill_null(
                len(self.terms)
            )
        )
        return np.pad(self.strengths, ((0, 1), (0, 0)))[row_indices[form], versions]


def term_counts(texts: pa.Array) -> pa.Array:
    """Count the words and stems in each text, returning a list of ``(term, uses)`` structs per text."""
    words = Words.of(texts)
    encoded = pa.concat_arrays(
        _words_and_stems(_normalize_forms(words.forms))
    ).dictionary_encode()
    vocab_size = max(len(encoded.dictionary), 1)
    codes = to_numpy(encoded.indices.fill_null(-1)).reshape(2, -1)[:, words.form]
    pair_keys, counts = np.unique(
        (words.owner * vocab_size + codes)[codes >= 0], return_counts=True
    )
    text_ids, term_ids = np.divmod(pair_keys, vocab_size)
    entries = pa.StructArray.from_arrays(
        [encoded.dictionary.take(term_ids), counts], ["term", "uses"]
    )
    return to_list_array(entries, np.bincount(text_ids, minlength=len(texts)))


def dense_features(
    texts: pa.Array, versions: np.ndarray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute the features of each text using its assigned lexicon version. Empty texts get all zeros."""
    words = Words.of(texts)
    normalized = _normalize_forms(words.forms)
    deobfuscated, stems = _words_and_stems(normalized)
    word_counts = words.counts()

    def rate(per_word: np.ndarray) -> np.ndarray:
        return words.totals(per_word) / np.maximum(word_counts, 1)

    def map_to_words(per_form: pa.Array) -> np.ndarray:
        return to_numpy(per_form)[words.form]

    strengths = {
        kind: lexicon.strength_of(terms, words.form, versions[words.owner])
        for kind, terms in (("word", deobfuscated), ("stem", stems))
    }
    max_strength = np.maximum(strengths["word"], strengths["stem"])
    is_insult = map_to_words(
        pc.is_in(deobfuscated, pa.array(INSULTS, deobfuscated.type))
    )
    is_second_person = map_to_words(
        pc.is_in(deobfuscated, pa.array(SECOND_PERSON, deobfuscated.type))
    )
    is_obfuscated = map_to_words(pc.match_substring_regex(normalized, OBFUSCATED))
    is_abusive = is_insult | (max_strength >= STRENGTHS[1])
    return {
        **{
            f"{kind}_density_{cutoff}": rate(strengths[kind] >= cutoff)
            for kind in strengths
            for cutoff in STRENGTHS
        },
        "weighted_density": rate(
            np.square(np.square(np.maximum(max_strength, is_insult)))
        ),
        "insult_density": rate(is_insult),
        "abuse_density": rate(is_abusive),
        "abusive_words": words.totals(is_abusive),
        "second_person": rate(is_second_person),
        "abuse_near_second_person": rate(
            is_abusive & _has_marked_neighbor(is_second_person, words.owner)
        ),
        "capitals": rate(
            map_to_words(
                pc.and_(
                    pc.utf8_is_upper(words.forms),
                    pc.greater(pc.utf8_length(normalized), 1),
                )
            )
        ),
        "exclamations": rate(map_to_words(pc.count_substring(words.forms, "!"))),
        "punctuation": rate(
            map_to_words(
                pc.subtract(pc.utf8_length(words.forms), pc.utf8_length(normalized))
            )
        ),
        "obfuscation": rate(is_obfuscated),
        "obfuscated_abuse": rate(is_obfuscated & is_abusive),
        "log_words": np.log1p(word_counts),
    }


def _normalize_forms(forms: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(forms), EDGE_PUNCTUATION)


def _words_and_stems(forms: pa.Array) -> list[pa.Array]:
    """Return deobfuscated words and their ``*``-suffixed stems. Letterless forms and too-short stems are null."""
    has_letters = pc.match_substring_regex(forms, r"\pL")
    for symbol, letter in LOOK_ALIKES.items():
        forms = pc.replace_substring(forms, symbol, letter)
    deobfuscated = pc.if_else(
        has_letters, pc.replace_substring_regex(forms, "[[:punct:]]+", ""), None
    )
    stems = pc.utf8_rpad(
        pc.utf8_slice_codeunits(deobfuscated, 0, STEM_CHARS), STEM_CHARS + 1, "*"
    )
    return [
        deobfuscated,
        pc.if_else(
            pc.greater_equal(pc.utf8_length(deobfuscated), STEM_CHARS), stems, None
        ),
    ]


def _has_marked_neighbor(is_marked: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the words within ``NEAR_WORDS`` positions of another marked word in the same text."""
    has_neighbor = np.zeros_like(is_marked)
    for offset in range(1, NEAR_WORDS + 1):
        same_text = text_ids[offset:] == text_ids[:-offset]
        has_neighbor[offset:] |= is_marked[:-offset] & same_text
        has_neighbor[:-offset] |= is_marked[offset:] & same_text
    return has_neighbor
