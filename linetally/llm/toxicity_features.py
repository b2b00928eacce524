"""Dense toxicity features: lexicon hits, second-person pronouns, capitalisation and obfuscation."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linetally.llm.arrays import GOLDEN_GAMMA, HashIndex, mix64, sorted_distinct
from linetally.llm.texts import (
    BYTE_MASKS,
    Texts,
    Words,
    byte_lookup_table,
    tokenize_normalized,
    tokenize_words,
    translate,
)

# Common insults in English, German, French and Spanish, as a fallback when labels are scarce.
INSULTS = """
    asshole bastard bitch cretin crap disgusting dumb fool fuck fucking garbage hate idiot imbecile
    jerk loser moron pathetic scum shit stupid trash ugly worthless
    abschaum arschloch dumm dummkopf scheiße trottel versager
    abruti connard crétin débile imbécile merde ordure
    basura cabrón estúpido gilipollas idiota imbécil mierda
"""
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú tus usted ustedes vosotros
"""
# Leetspeak characters and the letters they replace.
DISGUISES, DISGUISED = b"013457@$!", b"oieastasi"

STEM_BYTES = (4, 5, 6, 7)
EVIDENCE_TIERS = (4.0, 8.0, 16.0, 48.0)
NEAR_WORDS = 4
PASSAGE_WORDS = 100

_IS_LOWER = byte_lookup_table(string.ascii_lowercase.encode())
_IS_UPPER = byte_lookup_table(string.ascii_uppercase.encode())
_IS_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
_IS_OBFUSCATION_CHAR = byte_lookup_table(DISGUISES + b"*")
_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(DISGUISES, DISGUISED), np.uint8)
_INSULTS, _SECOND_PERSON = (
    HashIndex(np.unique(tokenize_normalized(pa.array([words])).hashes))
    for words in (INSULTS, SECOND_PERSON)
)


class Lexicon:
    """Learned words and prefixes, each with a toxicity evidence score."""

    def __init__(self, terms: np.ndarray, evidence: np.ndarray):
        self._index = HashIndex(terms)
        self._evidence = np.append(evidence, 0)

    def evidence_of(self, words: Words) -> np.ndarray:
        """Return the maximum evidence among each word's terms, or 0 if none match."""
        max_evidence = np.zeros(len(words.hashes))
        for positions, terms in extract_terms(words):
            term_indices = self._index.find(terms)
            hits = np.flatnonzero(term_indices >= 0)
            np.maximum.at(
                max_evidence, positions[hits], self._evidence[term_indices[hits]]
            )
        return max_evidence


@dataclass(frozen=True)
class DeobfuscatedText:
    """Lowercased tokens, with per-text counts of obfuscated and repeated characters."""

    words: Words
    disguises: np.ndarray
    stretches: np.ndarray


def deobfuscate(array: pa.Array) -> DeobfuscatedText:
    """Lowercase and tokenize texts, decoding leetspeak between two letters, as in ``id1ot``."""
    texts = Texts.of(pc.utf8_lower(array))
    data = texts.data.copy()
    is_letter = translate(texts.data, _IS_LOWER)
    is_mid_word = np.zeros(len(data) + 1, bool)
    is_mid_word[1:-2] = is_letter[:-2] & is_letter[2:]
    is_mid_word[np.append(texts.offsets, texts.offsets - 1)] = False
    is_obfuscated = is_mid_word[:-1] & translate(data, _IS_OBFUSCATION_CHAR)
    is_repeated = (
        is_mid_word[:-1] & (data == np.roll(data, 1)) & (data == np.roll(data, -1))
    )
    data[is_obfuscated] = _DEOBFUSCATION_TABLE[data[is_obfuscated]]
    words = tokenize_words(Texts(data, texts.offsets))
    return DeobfuscatedText(words, texts.count(is_obfuscated), texts.count(is_repeated))


def extract_terms(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return positions and hashes of whole words and prefix stems, which match inflected forms."""
    terms = [(np.arange(len(words.hashes)), words.hashes)]
    for size in STEM_BYTES:
        positions = np.flatnonzero(words.sizes >= size)
        terms.append((positions, mix64(words.heads[positions] & BYTE_MASKS[size])))
    return terms


def toxicity_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text. An empty text yields all zeros."""
    raw = Texts.of(texts)
    deobfuscated = deobfuscate(texts)
    words = deobfuscated.words
    word_counts = np.diff(words.offsets)
    per_word = 1 / np.maximum(word_counts, 1)
    per_byte = 1 / np.maximum(np.diff(raw.offsets), 1)
    pronouns = _pack_doc_positions(
        np.flatnonzero(_SECOND_PERSON.find(words.hashes) >= 0), words
    )

    evidence = lexicon.evidence_of(words)
    is_insult = _INSULTS.find(words.hashes) >= 0
    columns = []
    for is_hit in (
        is_insult,
        *(is_insult | (evidence >= tier) for tier in EVIDENCE_TIERS),
    ):
        hits, distinct, near_pronoun, peak = _hit_counts(
            np.flatnonzero(is_hit), words, pronouns
        )
        columns += [hits * per_word, distinct, near_pronoun / np.maximum(hits, 1), peak]
    return np.column_stack(
        [
            *columns,
            word_counts,
            np.bincount(pronouns >> 32, minlength=len(texts)) * per_word,
            raw.count(translate(raw.data, _IS_UPPER)) * per_byte,
            raw.count(translate(raw.data, _IS_PUNCTUATION)) * per_byte,
            raw.count(raw.data == ord("!")) * per_word,
            deobfuscated.disguises * per_word,
            deobfuscated.stretches * per_word,
        ]
    )


def _hit_counts(
    positions: np.ndarray, words: Words, pronouns: np.ndarray
) -> list[np.ndarray]:
    """Count hits per text: total, distinct, near a second-person pronoun, and peak per passage."""
    hits = _pack_doc_positions(positions, words)
    num_docs = len(words.offsets) - 1
    doc_ids = hits >> 32
    doc_word_keys = (doc_ids << 32) | (
        (words.hashes[positions] * GOLDEN_GAMMA) >> 32
    ).view(np.int64)
    start, end = (
        np.searchsorted(pronouns, hits + x) for x in (-NEAR_WORDS, NEAR_WORDS + 1)
    )
    doc_ids_by_metric = (
        doc_ids,
        sorted_distinct(doc_word_keys) >> 32,
        doc_ids[end > start],
    )
    peak = np.zeros(num_docs, np.int64)
    np.maximum.at(
        peak,
        doc_ids,
        np.searchsorted(hits, hits + PASSAGE_WORDS) - np.arange(len(hits)),
    )
    return [*(np.bincount(ids, minlength=num_docs) for ids in doc_ids_by_metric), peak]


def _pack_doc_positions(positions: np.ndarray, words: Words) -> np.ndarray:
    """Pack the document index into each position's upper 32 bits so no window spans documents."""
    return ((np.searchsorted(words.offsets, positions, "right") - 1) << 32) + positions
