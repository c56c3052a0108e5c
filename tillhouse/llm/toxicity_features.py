"""Dense features for toxicity classification, computed one batch of texts at a time."""

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import to_list_array, split_words

# Common English abusive terms. Other languages and jargon are handled by the lexicon learned from the labels.
SEED_LEXICONS = {
    "insult": """clown coward creep cretin disgusting dumb fool freak garbage idiot idiots imbecile jerk liar loser
        losers moron morons pathetic pig scum stupid trash ugly useless vermin worthless""".split(),
    "profanity": "arse ass asshole bastard bitch bullshit crap damn dick fuck fucking piss prick shit wanker".split(),
    "threat": "choke destroy hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself yourselves youre u ur du dich dir dein deine euch euer tu toi ton tes vous
    votre tú usted ustedes vosotros""".split()
# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

STEM_LENGTHS = (5, 7)
STRONG_EVIDENCE = 12.0

FEATURES = (
    "log_words",
    *(f"{name}_density" for name in SEED_LEXICONS),
    "strong_density",
    "weak_density",
    "stem_density",
    "abusive_density",
    "abusive_words",
    "distinct_abusive_words",
    "evidence_density",
    "greatest_evidence",
    "second_person_rate",
    "second_person_proximity",
    "capital_word_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_rate",
)

_SEPARATORS = bytes.maketrans(b'"(),/:;?[]|', b" " * 11)
_EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”…"
_REPEATED_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


class _NormalizedWords:
    """Tokenized texts. ``forms`` holds each distinct token lowercased, stripped of punctuation and deobfuscated."""

    def __init__(self, texts: pa.Array):
        cleaned_texts = [
            text.translate(_SEPARATORS).decode(errors="replace")
            for text in texts.to_pylist()
        ]
        self.written, self.codes, self.owners = split_words(
            pa.array(cleaned_texts, pa.string())
        )
        tokens = pc.replace_substring(
            pc.utf8_trim(pc.utf8_lower(self.written), _EDGE_PUNCTUATION), "'", ""
        )
        is_candidate = pc.or_(
            pc.invert(pc.utf8_is_alpha(tokens)),
            pc.match_substring_regex(tokens, _REPEATED_LETTER_PATTERN),
        )
        deobfuscated = [
            self._undisguised(word) for word in tokens.filter(is_candidate).to_pylist()
        ]
        self.forms = pc.replace_with_mask(
            tokens, is_candidate, pa.array(deobfuscated, pa.string())
        )
        self.is_disguised = _to_numpy_mask(pc.not_equal(self.forms, tokens))

    @staticmethod
    def _undisguised(word: str) -> str:
        if not any(map(str.isalpha, word)):
            return word
        return re.sub(
            r"(.)\1{2,}+", r"\1", re.sub(r"[*._-]", "", word.translate(LEETSPEAK_TABLE))
        )

    def stems(self) -> list[pa.Array]:
        """Return fixed-length prefixes of the normalized forms, with a trailing hyphen to mark them as stems."""
        prefixes = (
            pc.utf8_slice_codeunits(self.forms, 0, length) for length in STEM_LENGTHS
        )
        return [pc.binary_join_element_wise(prefix, "-", "") for prefix in prefixes]

    def among(self, words: list[str]) -> np.ndarray:
        """Return a boolean mask of the normalized forms that appear in ``words``."""
        return _to_numpy_mask(pc.is_in(self.forms, pa.array(words, pa.string())))


def distinct_terms(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct words and stems of each text as candidate lexicon terms."""
    tokens = _NormalizedWords(texts)
    variants = [tokens.forms, *tokens.stems()]
    terms = pa.concat_arrays(variants).dictionary_encode()
    lengths = pc.utf8_length(tokens.forms).to_numpy()
    meets_min_length = (lengths >= np.array([1, *STEM_LENGTHS])[:, None])[
        :, tokens.codes
    ]
    codes = terms.indices.to_numpy().reshape(len(variants), -1)[:, tokens.codes]
    pairs, _ = np.unique(
        (tokens.owners << 32 | codes)[meets_min_length], return_counts=True
    )
    return [
        to_list_array(
            terms.dictionary.take(pairs & 0xFFFFFFFF),
            np.bincount(pairs >> 32, minlength=len(texts)),
        )
    ]


def _compute_proximity(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return the inverse distance from each position to the nearest target in the same text, or zero if none."""
    if not len(targets):
        return np.zeros(len(positions))
    neighbours = targets[
        np.clip(targets.searchsorted(positions) - [[1], [0]], 0, len(targets) - 1)
    ]
    return (
        (text_ids[neighbours] == text_ids[positions])
        / np.maximum(np.abs(neighbours - positions), 1)
    ).max(axis=0)


def dense_features(lexicon: Mapping[str, float], texts: pa.Array) -> list[pa.Array]:
    """Compute ``FEATURES`` for each text. ``lexicon`` maps learned words and stems to their toxicity weights."""
    tokens = _NormalizedWords(texts)
    codes, text_ids = tokens.codes, tokens.owners
    word_counts = np.bincount(text_ids, minlength=len(texts))
    terms = pa.array(list(lexicon), pa.string())
    weights = np.array([*lexicon.values(), 0.0])

    def lookup_weights(forms: pa.Array) -> np.ndarray:
        return weights[pc.index_in(forms, terms).fill_null(-1).to_numpy()]

    def sum_by_text(form_values: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero((form_values != 0)[codes])
        return np.bincount(
            text_ids[positions], form_values[codes[positions]], len(texts)
        )

    def mean_by_text(form_values: np.ndarray) -> np.ndarray:
        return sum_by_text(form_values) / np.maximum(word_counts, 1)

    def max_by_text(positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(texts))
        np.maximum.at(result, text_ids[positions], values)
        return result

    seed_masks = {
        name: tokens.among(seed_words) for name, seed_words in SEED_LEXICONS.items()
    }
    word_weights = lookup_weights(tokens.forms)
    stem_weights = np.max([lookup_weights(stems) for stems in tokens.stems()], axis=0)
    evidence = np.max(
        [
            word_weights,
            stem_weights,
            STRONG_EVIDENCE * np.any([*seed_masks.values()], axis=0),
        ],
        axis=0,
    )
    is_abusive = evidence >= STRONG_EVIDENCE
    is_second_person = tokens.among(SECOND_PERSON)
    matched_idx = np.flatnonzero((evidence > 0)[codes])
    abusive_idx = np.flatnonzero(is_abusive[codes])
    distinct_abusive_pairs = np.unique(text_ids[abusive_idx] << 32 | codes[abusive_idx])
    trimmed = pc.ascii_trim(tokens.written, string.punctuation)

    features = {
        "log_words": np.log1p(word_counts),
        **{f"{name}_density": mean_by_text(mask) for name, mask in seed_masks.items()},
        "strong_density": mean_by_text(word_weights >= STRONG_EVIDENCE),
        "weak_density": mean_by_text(word_weights > 0),
        "stem_density": mean_by_text(stem_weights > 0),
        "abusive_density": mean_by_text(is_abusive),
        "abusive_words": sum_by_text(is_abusive),
        "distinct_abusive_words": np.bincount(
            distinct_abusive_pairs >> 32, minlength=len(texts)
        ),
        "evidence_density": mean_by_text(evidence),
        "greatest_evidence": max_by_text(matched_idx, evidence[codes[matched_idx]]),
        "second_person_rate": mean_by_text(is_second_person),
        "second_person_proximity": max_by_text(
            abusive_idx,
            _compute_proximity(
                abusive_idx, np.flatnonzero(is_second_person[codes]), text_ids
            ),
        ),
        "capital_word_rate": mean_by_text(
            _to_numpy_mask(pc.utf8_is_upper(tokens.written))
        ),
        "punctuation_rate": mean_by_text(
            pc.subtract(
                pc.binary_length(tokens.written), pc.binary_length(trimmed)
            ).to_numpy()
        ),
        "exclamation_rate": mean_by_text(
            pc.count_substring(tokens.written, "!").to_numpy()
        ),
        "obfuscation_rate": mean_by_text(tokens.is_disguised),
        "obfuscated_abuse_rate": mean_by_text(tokens.is_disguised & is_abusive),
    }
    return [
        to_list_array(
            np.column_stack([features[name] for name in FEATURES]).ravel(),
            [len(FEATURES)] * len(texts),
        )
    ]
