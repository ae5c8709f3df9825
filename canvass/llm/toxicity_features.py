"""Dense feature extraction for the toxicity model, applied to one batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from canvass.llm.texts import reduce_runs, split_words

# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself youre du dich dir dein deine euch tu toi vous votre tú usted ustedes"
).split()
# Common English insults and profanity, useful when there are too few labels to learn them.
ABUSIVE_WORDS = (
    "asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser moron"
    " scum scumbag shit stupid"
).split()
# Characters substituted for letters in obfuscated words.
_LEETSPEAK_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡«»¿‘’“”„…"

# The lexicon contains whole words and their prefixes (stems) of these lengths.
STEM_LENGTHS = range(3, 9)
# A term's weight estimates the toxicity rate of its documents. Densities are computed per tier.
WEIGHT_TIERS = (0.25, 0.4, 0.6, 0.8)
# A term addresses the reader if a second-person pronoun is at most this many words away.
PROXIMITY_WINDOW = 4


class Lexicon(NamedTuple):
    """Terms and their weights from 0 to 1. A term is a stem, or a whole word plus a trailing space."""

    terms: pa.Array
    weights: np.ndarray


class Tokens:
    """Tokenized texts, dictionary-encoded so expensive steps run once per distinct spelling."""

    def __init__(self, texts: pa.Array) -> None:
        words, self.counts = split_words(texts)
        encoded = words.dictionary_encode()
        self.spelling_nos = encoded.indices.to_numpy()
        self.text_nos = np.repeat(np.arange(len(texts), dtype=np.int32), self.counts)
        self.spellings = encoded.dictionary
        self.bare = pc.utf8_trim(self.spellings, _PUNCTUATION)
        self.is_irregular = pc.invert(pc.utf8_is_alpha(self.bare))

        lowercased = pc.utf8_lower(self.bare)
        normalized = lowercased.filter(self.is_irregular)
        for symbol, letter in _LEETSPEAK_SUBSTITUTIONS.items():
            normalized = pc.replace_substring(normalized, symbol, letter)
        normalized = pc.replace_substring_regex(normalized, r"\PL+", "")
        self.words = pc.replace_with_mask(lowercased, self.is_irregular, normalized)

    def terms(self) -> Iterator[pa.Array]:
        """Yield the whole-word term of every spelling, then its stem of each length (null if too short)."""
        yield pc.binary_join_element_wise(self.words, "", " ")
        lengths = pc.utf8_length(self.words)
        for length in STEM_LENGTHS:
            eligible_words = pc.if_else(
                pc.greater_equal(lengths, length), self.words, None
            )
            yield pc.utf8_slice_codeunits(eligible_words, 0, length)

    def per_text(self, spelling_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum a per-spelling value or flag over the words of each text."""
        values = np.asarray(spelling_values).astype(np.float32)[self.spelling_nos]
        return reduce_runs(np.add, values, self.counts)


def dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return ``named_features`` as a matrix of shape (texts, features)."""
    return np.column_stack(list(named_features(texts, lexicon).values())).astype(
        np.float64
    )


def monotone_constraints() -> list[bool]:
    """Return, for each dense feature, whether the toxicity score must be non-decreasing in it."""
    features = named_features(
        pa.array([""]), Lexicon(pa.array([], pa.string()), np.empty(0))
    )
    return [name != "words" for name in features]


def named_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute lexicon counts and densities, and pronoun, all-caps, punctuation and obfuscation rates."""
    tokens = Tokens(texts)
    weights = _term_weights(tokens, lexicon)
    is_abusive = np.asarray(pc.is_in(tokens.words, pa.array(ABUSIVE_WORDS)))
    is_pronoun = np.asarray(pc.is_in(tokens.words, pa.array(SECOND_PERSON)))
    is_obfuscated = np.asarray(
        pc.match_substring_regex(tokens.bare, r"\pL[0-9@$*!#.]+\pL")
    )
    is_hit = is_abusive | (weights >= WEIGHT_TIERS[1])
    trimmed_length = pc.utf8_length(tokens.bare)

    counts = {
        **{
            f"lexicon_{tier}": tokens.per_text(weights >= tier) for tier in WEIGHT_TIERS
        },
        "lexicon_mass": tokens.per_text(weights**4),
        "abusive": tokens.per_text(is_abusive),
        "disguised_hits": tokens.per_text(is_hit & is_obfuscated),
        "addressed_hits": _count_hits_near_pronouns(tokens, is_hit, is_pronoun),
    }
    style = {
        "pronouns": is_pronoun,
        "disguised": is_obfuscated,
        "capitals": pc.and_(
            pc.utf8_is_upper(tokens.bare), pc.greater(trimmed_length, 1)
        ),
        "exclamations": pc.count_substring(tokens.spellings, "!"),
        "punctuation": pc.subtract(pc.utf8_length(tokens.spellings), trimmed_length),
    }
    totals = counts | {name: tokens.per_text(values) for name, values in style.items()}
    return {
        **counts,
        **{
            f"{name}_rate": total / np.maximum(tokens.counts, 1)
            for name, total in totals.items()
        },
        "strongest": reduce_runs(
            np.maximum, weights[tokens.spelling_nos], tokens.counts
        ),
        "words": tokens.counts,
    }


def _term_weights(tokens: Tokens, lexicon: Lexicon) -> np.ndarray:
    """Return the maximum lexicon weight over each spelling's whole word and stems."""
    padded_weights = np.append(lexicon.weights, 0).astype(np.float32)
    term_indices = pc.index_in(
        pa.chunked_array(tokens.terms()), lexicon.terms
    ).fill_null(-1)
    return (
        padded_weights[term_indices.to_numpy()]
        .reshape(len(STEM_LENGTHS) + 1, -1)
        .max(axis=0)
    )


def _count_hits_near_pronouns(
    tokens: Tokens, is_hit: np.ndarray, is_pronoun: np.ndarray
) -> np.ndarray:
    """Count each text's lexicon hits within ``PROXIMITY_WINDOW`` words of a second-person pronoun."""
    hits, pronouns = (
        np.flatnonzero(flags[tokens.spelling_nos]) for flags in (is_hit, is_pronoun)
    )
    # Offset the positions of each text so that a window never crosses a text boundary.
    hit_pos, pronoun_pos = (
        idx + PROXIMITY_WINDOW * tokens.text_nos[idx] for idx in (hits, pronouns)
    )
    start = np.searchsorted(pronoun_pos, hit_pos - PROXIMITY_WINDOW, side="left")
    end = np.searchsorted(pronoun_pos, hit_pos + PROXIMITY_WINDOW, side="right")
    return np.bincount(tokens.text_nos[hits[end > start]], minlength=len(tokens.counts))
