"""Dense feature extraction for the toxicity classifier."""

import string
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trailmill.llm.arrays import (
    byte_lengths,
    concat_string_bytes,
    reduce_lists,
    wrap_strings,
    iter_word_slices,
)

# Common insults and profanities in English, German, French and Spanish. More are learned from labelled texts.
ABUSIVE_WORDS = """
    asshole bastard bitch bullshit crap cretin dickhead disgusting dumb dumbass fuck fucked fucker fucking idiot
    idiotic idiots imbecile jerk loser losers moron morons pathetic prick scum scumbag shit slut stupid whore
    worthless
    abschaum arschloch depp dummkopf hurensohn miststück scheiße schlampe trottel vollidiot wichser
    abruti connard connasse crétin débile enculé imbécile merde ordure putain salaud salope
    cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()

# Second-person words in the same languages, excluding any that are common words in another of the four.
SECOND_PERSON = """
    you you're your yours yourself yourselves
    dein deine dich dir euch
    toi tu votre vous
    eres tú usted ustedes vosotros
""".split()

FEATURES = (
    "n_words",
    "n_listed",
    "listed_density",
    "n_cues",
    "cue_density",
    "strongest_cue",
    "total_cue_weight",
    "second_person_rate",
    "second_person_proximity",
    "capital_letter_rate",
    "shouted_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "n_obfuscated_cues",
)

# A cue is either a whole word with a trailing space or a word prefix of one of these lengths.
STEM_LENGTHS = (4, 5, 6, 7)

# Characters substituted for letters in obfuscated words.
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "!": "i",
    "$": "s",
    "@": "a",
}
_OBFUSCATION_PATTERN = r"\pL[013457!$@*]+\pL|^[013457]\pL{3}|^(\pL[._*-]){2,}\pL$"
_EDGE_PUNCTUATION = string.punctuation + "«»“”„‘’¿¡…"


def normalize_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation from and deobfuscate tokens. Also return a mask of the obfuscated ones."""
    normalized = pc.utf8_trim(pc.utf8_lower(tokens), _EDGE_PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    deobfuscated = pc.replace_substring_regex(
        normalized.filter(is_obfuscated), "[._*-]", ""
    )
    for symbol, letter in _LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(
        normalized, is_obfuscated, deobfuscated
    ), _to_numpy_mask(is_obfuscated)


def generate_candidate_cues(normalized: pa.Array) -> Iterator[pa.Array]:
    """Yield each token's whole-word cue, then its prefix for each stem length. A short word is its own stem."""
    whole_words = wrap_strings("", normalized, " ")
    yield whole_words
    for length in STEM_LENGTHS:
        yield pc.utf8_slice_codeunits(whole_words, 0, length)


def measure(
    texts: pa.Array, listed: pa.Array, cues: pa.Array, cue_weights: np.ndarray
) -> list[pa.Array]:
    """Compute the FEATURES of each text. Words in `listed` are cues of weight 1. Texts without words get zeros."""
    totals = defaultdict(lambda: np.zeros(len(texts)))
    max_weights = np.zeros(len(texts))
    matches = []
    for rows, tokens, token_offset in iter_word_slices(texts):
        encoded = tokens.items.dictionary_encode()
        token_features = _compute_token_features(
            encoded.dictionary, listed, cues, cue_weights
        )
        token_ids = encoded.indices.to_numpy()
        totals["words"][rows] += tokens.sizes
        for name, values in token_features.items():
            totals[name][rows] += reduce_lists(np.add, values[token_ids], tokens.bounds)
        weights = reduce_lists(
            np.maximum, token_features["weight"][token_ids], tokens.bounds
        )
        max_weights[rows] = np.maximum(max_weights[rows], weights)
        match_idx = np.flatnonzero(
            (token_features["cues"] | token_features["addresses"])[token_ids]
        )
        text_idx = rows.start + np.searchsorted(tokens.bounds, match_idx, "right") - 1
        matches.append(
            (
                text_idx,
                token_offset + match_idx,
                token_features["addresses"][token_ids[match_idx]],
            )
        )

    n_words = np.maximum(totals["words"], 1)
    n_bytes = np.maximum(byte_lengths(texts), 1)
    values = {
        "n_words": totals["words"],
        "n_listed": totals["listed"],
        "listed_density": totals["listed"] / n_words,
        "n_cues": totals["cues"],
        "cue_density": totals["cues"] / n_words,
        "strongest_cue": max_weights,
        "total_cue_weight": totals["weight"],
        "second_person_rate": totals["addresses"] / n_words,
        "second_person_proximity": _compute_proximity(
            len(texts), *map(np.concatenate, zip(*matches))
        ),
        "capital_letter_rate": totals["capitals"] / n_bytes,
        "shouted_word_rate": totals["shouted"] / n_words,
        "punctuation_rate": totals["punctuation"] / n_bytes,
        "exclamation_rate": totals["exclamations"] / n_bytes,
        "obfuscation_rate": totals["disguised"] / n_words,
        "n_obfuscated_cues": totals["disguised_cues"],
    }
    matrix = np.column_stack([values[name] for name in FEATURES])
    return [
        pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES), matrix.ravel()
        )
    ]


def _compute_token_features(
    tokens: pa.Array, listed: pa.Array, cues: pa.Array, cue_weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute each distinct token's contribution to the per-text totals."""
    normalized, is_obfuscated = normalize_tokens(tokens)
    is_listed = _to_numpy_mask(pc.is_in(normalized, listed))
    cue_ids = [
        pc.index_in(candidates, cues).fill_null(-1).to_numpy()
        for candidates in generate_candidate_cues(normalized)
    ]
    weight = np.maximum(np.r_[cue_weights, 0][cue_ids].max(axis=0), is_listed)
    data, offsets = concat_string_bytes(tokens)

    def count_chars(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return reduce_lists(np.add, byte_mask[np.frombuffer(data, np.uint8)], offsets)

    return {
        "listed": is_listed,
        "cues": weight > 0,
        "weight": weight,
        "addresses": _to_numpy_mask(pc.is_in(normalized, pa.array(SECOND_PERSON))),
        "capitals": count_chars(string.ascii_uppercase),
        "shouted": _to_numpy_mask(pc.utf8_is_upper(tokens))
        & (byte_lengths(normalized) > 2),
        "punctuation": count_chars(string.punctuation),
        "exclamations": count_chars("!?"),
        "disguised": is_obfuscated,
        "disguised_cues": is_obfuscated & (weight > 0),
    }


def _compute_proximity(
    n_texts: int,
    text_idx: np.ndarray,
    positions: np.ndarray,
    is_second_person: np.ndarray,
) -> np.ndarray:
    """Return each text's inverse minimum distance between a cue and a second-person word, or 0 if it lacks either."""
    is_mixed_pair = (text_idx[1:] == text_idx[:-1]) & (
        is_second_person[1:] != is_second_person[:-1]
    )
    proximity = np.zeros(n_texts)
    np.maximum.at(
        proximity, text_idx[1:][is_mixed_pair], 1 / np.diff(positions)[is_mixed_pair]
    )
    return proximity


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
