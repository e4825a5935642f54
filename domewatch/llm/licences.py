"""Detect licence notices using a positional index of each template's rarest terms.

Rare licence terms in a text are looked up in the index, and each posting's offset gives a candidate
start position for a template. A candidate's score is the total weight of the template terms found
near their expected positions. It is accepted only if it contains all key phrases verbatim.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from domewatch.llm.arrays import lists, mark_run_starts, to_struct_array
from domewatch.llm.frames import with_computed_columns
from domewatch.llm.licence_templates import FUNCTION_WORDS, TEMPLATES, Template
from domewatch.llm.words import ALPHANUMERIC, Words, split_words

MIN_SCORE = 0.75
MAX_SHIFT = 3

_OUTPUT_SCHEMA = """
    n_words long, licences array<struct<word: long, label: string, is_name: boolean, score: double>>
"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Add or replace ``n_words`` and ``licences``, the matches in ``text`` ordered by position.

    Words are runs of digits, letters and non-ASCII characters, with ASCII letters lowercased. Each
    match has ``word`` (the zero-based position of its first key phrase), ``label``, ``is_name``
    (whether it is a name-only match) and a ``score`` from ``min_score`` to 1. A word in a notice
    still matches if insertions or deletions have shifted it by up to ``max_shift`` positions.

    Null or empty text has no words and no matches, and long text is not truncated. All rows and
    other columns are preserved, and no shuffle is needed.
    """
    index = _LicenceIndex(templates, min_score, max_shift)
    return with_computed_columns(
        docs, lambda batch: index.scan(batch["text"]), _OUTPUT_SCHEMA
    )


def _tokenize(texts: Sequence[str] | pa.Array) -> Words:
    return split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)


class _TermPositions:
    """Positional index of the licence terms in a batch of texts."""

    def __init__(self, words: Words, vocabulary: pa.BinaryArray):
        self.words = words
        terms = words.codes_in(vocabulary)
        positions = np.flatnonzero(terms >= 0)
        self._places = positions[np.argsort(terms[positions], kind="stable")]
        self._offsets = np.searchsorted(
            terms[self._places], np.arange(len(vocabulary) + 1)
        )

    def terms(self) -> list[int]:
        return np.flatnonzero(np.diff(self._offsets)).tolist()

    def of_term(self, term: int) -> np.ndarray:
        return self._places[self._offsets[term] : self._offsets[term + 1]]

    def of_phrase(self, terms: Sequence[int]) -> np.ndarray:
        starts = self.of_term(terms[0])
        for offset, term in enumerate(terms[1:], start=1):
            starts = np.intersect1d(
                starts, self.of_term(term) - offset, assume_unique=True
            )
        return starts[
            self.words.rows[starts] == self.words.rows[starts + len(terms) - 1]
        ]

    def near(
        self,
        positions: np.ndarray,
        rows: np.ndarray,
        expected: np.ndarray,
        max_shift: int,
    ) -> np.ndarray:
        """Return the first position in each text within ``max_shift`` of ``expected``, or -1."""
        lower_bound = np.maximum(expected - max_shift, self.words.offsets[rows])
        upper_bound = np.minimum(expected + max_shift, self.words.offsets[rows + 1] - 1)
        hits = np.append(positions, -1)[np.searchsorted(positions, lower_bound)]
        return np.where(hits <= upper_bound, hits, -1)


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as term ids. Weights sum to 1, and phrases are slices of ``terms``."""

    terms: list[int]
    weights: np.ndarray
    phrases: list[slice]
    min_score: float
    max_shift: int

    def rarest(self) -> list[int]:
        """Return the offsets of enough top-weighted terms that every match has at least one."""
        order = np.argsort(-self.weights, kind="stable")
        max_missing = np.searchsorted(
            np.cumsum(self.weights[order]), 1 - self.min_score, "right"
        )
        return order[: max_missing + 1].tolist()

    def matches(
        self, index: _TermPositions, rows: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first key phrase's position and the score for each accepted candidate."""
        scores = np.ones(len(starts))
        for offset, term in enumerate(self.terms):
            positions = index.near(
                index.of_term(term), rows, starts + offset, self.max_shift
            )
            scores -= self.weights[offset] * (positions < 0)
        is_match = scores >= self.min_score
        for phrase in reversed(self.phrases):
            occurrences = index.of_phrase(self.terms[phrase])
            positions = index.near(
                occurrences, rows, starts + phrase.start, self.max_shift
            )
            is_match &= positions >= 0
        return positions[is_match], scores[is_match]


class _LicenceIndex:
    def __init__(self, templates: Sequence[Template], min_score: float, max_shift: int):
        words = _tokenize([template.text for template in templates])
        self.vocabulary = words.vocabulary
        self.labels = pa.array([template.label for template in templates], pa.string())
        self.is_name = np.array(
            [not template.key_phrases for template in templates], bool
        )

        doc_freq = np.bincount(words.term_counts()[1])
        is_stop_word = pc.is_in(self.vocabulary, pa.array(FUNCTION_WORDS, pa.binary()))
        idf = np.log1p(
            len(templates) / np.where(is_stop_word, len(templates), doc_freq)
        )
        self.patterns = []
        self.postings = defaultdict(list)
        for template_id, template in enumerate(templates):
            terms = words.codes[
                words.offsets[template_id] : words.offsets[template_id + 1]
            ].tolist()
            phrases = [
                self._slice(text, terms)
                for text in template.key_phrases or [template.text]
            ]
            tolerance = (min_score, max_shift) if template.key_phrases else (1.0, 0)
            pattern = _CompiledTemplate(
                terms, idf[terms] / idf[terms].sum(), phrases, *tolerance
            )
            self.patterns.append(pattern)
            for offset in pattern.rarest():
                self.postings[terms[offset]].append((template_id, offset))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenize(texts)
        index = _TermPositions(words, self.vocabulary)
        candidates_by_template = defaultdict(list)
        for term in index.terms():
            for template_id, offset in self.postings.get(term, ()):
                positions = index.of_term(term)
                candidates_by_template[template_id].append(
                    np.stack([words.rows[positions], positions - offset])
                )

        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for template_id, candidates in candidates_by_template.items():
            positions, scores = self.patterns[template_id].matches(
                index, *np.hstack(candidates)
            )
            matches.append((positions, np.full(len(positions), template_id), scores))
        positions, template_ids, scores = map(
            np.concatenate, zip(*matches, strict=True)
        )
        order = np.lexsort((-scores, template_ids, positions))
        best = order[mark_run_starts(positions[order], template_ids[order])]

        positions = positions[best]
        template_ids = template_ids[best]
        licences = to_struct_array(
            word=positions - words.offsets[words.rows[positions]],
            label=self.labels.take(template_ids),
            is_name=self.is_name[template_ids],
            score=scores[best],
        )
        licences_by_text = lists(licences, np.searchsorted(positions, words.offsets))
        return to_struct_array(n_words=words.counts, licences=licences_by_text)

    def _slice(self, phrase: str, terms: list[int]) -> slice:
        phrase_terms = _tokenize([phrase]).codes_in(self.vocabulary).tolist()
        for start in range(len(terms)):
            if (
                phrase_terms
                and terms[start : start + len(phrase_terms)] == phrase_terms
            ):
                return slice(start, start + len(phrase_terms))
        raise ValueError(f"The key phrase {phrase!r} is not in its template")
