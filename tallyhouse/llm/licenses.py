"""Detect license texts and notices in documents.

Templates are fingerprinted by winnowing (Schleimer, Wilkerson and Aiken, 2003) into a small inverted index
that is shipped to every task. Each word trigram in a document is looked up in the index. A hit gives a
candidate template and start offset, and a banded local alignment then determines its coverage and span.
The scan runs in a single pass with no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline_outer

from tallyhouse.llm.arrow_text import (
    TokenizedTexts,
    is_letter_or_digit,
    make_text_udf,
    get_utf8_buffers,
    window_hashes,
)
from tallyhouse.llm.corpus import read_documents
from tallyhouse.llm.license_templates import LicenseTemplate, standard_templates

# Any run of _GRAM + _WINNOW - 1 words shared with a template contains at least one of its fingerprints.
_GRAM, _WINNOW = 3, 3
_MATCH_SCORE, _MISS_COST = 2, 1
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "form": pa.string(),
            "coverage": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)


class Alignment(NamedTuple):
    score: int = 0
    # Bitmask in which bit i is set if template word i was matched.
    matched: int = 0
    first_word: int = 0
    last_word: int = 0


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return fingerprint positions, selecting the rightmost minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template_words: Sequence[int], words: Sequence[int], diagonal: int, band: int
) -> Alignment:
    """Return the best Smith-Waterman local alignment with template word i within `band` of word `diagonal` + i."""
    best = empty_cell = (0, 0, 0, 0)
    prev_row = [empty_cell] * (2 * band + 2)
    for template_pos, template_word in enumerate(template_words):
        row, cell = [], empty_cell
        for band_idx, doc_pos in enumerate(
            range(diagonal + template_pos - band, diagonal + template_pos + band + 1)
        ):
            if 0 <= doc_pos < len(words) and words[doc_pos] == template_word:
                score, match_mask, first, _ = prev_row[band_idx]
                cell = (
                    score + _MATCH_SCORE,
                    match_mask | 1 << template_pos,
                    first if score else doc_pos,
                    doc_pos,
                )
                best = max(best, cell)
            else:
                score, match_mask, first, last = max(
                    prev_row[band_idx], prev_row[band_idx + 1], cell
                )
                cell = (
                    (score - _MISS_COST, match_mask, first, last)
                    if score > _MISS_COST
                    else empty_cell
                )
            row.append(cell)
        prev_row = [*row, empty_cell]
    return Alignment(*best)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, TokenizedTexts]:
    """Split texts into ASCII-lowercased alphanumeric tokens, so comment markers and line wrapping are ignored."""
    data, offsets = get_utf8_buffers(pc.ascii_lower(texts))
    return data, offsets, TokenizedTexts.split(data, offsets, is_letter_or_digit(data))


def _word_hashes(text: str) -> np.ndarray:
    return _tokenize(pa.array([text]))[2].hashes


class TemplateIndex:
    """Inverted index mapping each fingerprint to its (template index, word position) postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        self._templates = templates
        self._min_coverage = min_coverage
        self._words = []
        self._postings = defaultdict(list)
        self._key_words = [
            set(_word_hashes(template.key_words).tolist()) for template in templates
        ]
        for template_idx, template in enumerate(templates):
            words = _word_hashes(template.text)
            if len(words) < _GRAM:
                raise ValueError(
                    f"a template of {template.license} has fewer than {_GRAM} words"
                )
            self._words.append(words.tolist())
            ngrams = window_hashes(words, _GRAM)
            # Index every trigram of a short notice, since one changed word can invalidate most of them.
            for pos in winnow(
                ngrams, _WINNOW if len(ngrams) > 4 * _WINNOW else 1
            ).tolist():
                self._postings[int(ngrams[pos])].append((template_idx, pos))
        self._fingerprints = pa.array(self._postings.keys(), pa.int64())

    def _alignments(
        self, words: list[int], hits: Iterable[tuple[int, int]]
    ) -> Iterator[tuple[int, float, Alignment]]:
        """Yield (template index, coverage, alignment) for candidates that pass the coverage and keyword checks."""
        vocabulary, prev_seed = set(words), None
        seeds = {
            (template_idx, doc_pos - template_pos)
            for doc_pos, fingerprint in hits
            for template_idx, template_pos in self._postings[fingerprint]
            if self._key_words[template_idx] <= vocabulary
        }
        for template_idx, diagonal in sorted(seeds):
            template = self._words[template_idx]
            band = min(max(len(template) // 4, 3), 32)
            if (
                prev_seed
                and prev_seed[0] == template_idx
                and diagonal - prev_seed[1] <= band // 2
            ):
                continue
            prev_seed, alignment = (template_idx, diagonal), align(
                template, words, diagonal, min(band, len(template) - 1)
            )
            matched = [
                word
                for pos, word in enumerate(template)
                if alignment.matched >> pos & 1
            ]
            if len(matched) >= self._min_coverage * len(template) and self._key_words[
                template_idx
            ].issubset(matched):
                yield template_idx, len(matched) / len(template), alignment

    def _best_matches(
        self, words: list[int], hits: Iterable[tuple[int, int]]
    ) -> list[tuple[int, float, Alignment]]:
        """Select non-overlapping matches by highest score, breaking ties by coverage and then template order."""
        covered, selected = np.zeros(len(words), bool), []
        for match in sorted(
            self._alignments(words, hits),
            key=lambda match: (-match[2].score, -match[1], match[0]),
        ):
            span = covered[match[2].first_word : match[2].last_word + 1]
            if not span.any():
                span[:] = True
                selected.append(match)
        return sorted(selected, key=lambda match: match[2].first_word)

    def scan(self, texts: pa.Array) -> pa.Array:
        data, offsets, words = _tokenize(texts)
        ngrams = window_hashes(words.hashes, _GRAM)
        hits = np.flatnonzero(pc.is_in(ngrams, self._fingerprints))
        hit_offsets = np.searchsorted(hits, words.firsts)
        matches = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(hit_offsets)):
            doc_hits = hits[hit_offsets[row] : hit_offsets[row + 1]]
            doc_slice = slice(*words.firsts[row : row + 2])
            seeds = zip(
                (doc_hits - doc_slice.start).tolist(), ngrams[doc_hits].tolist()
            )
            character_starts = offsets[row] + np.flatnonzero(
                data[offsets[row] : offsets[row + 1]] & 0xC0 != 0x80
            )
            for template_idx, coverage, alignment in self._best_matches(
                words.hashes[doc_slice].tolist(), seeds
            ):
                byte_span = [
                    words.starts[doc_slice][alignment.first_word],
                    words.ends[doc_slice][alignment.last_word],
                ]
                span = np.searchsorted(character_starts, byte_span)
                matches[row].append(
                    (
                        self._templates[template_idx].license,
                        self._templates[template_idx].form,
                        coverage,
                        *span,
                    )
                )
        return pa.array(matches, _MATCHES_TYPE)


def find_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a `licenses` column: an array of (license, form, coverage, start, end) matches, sorted by start.

    `coverage` is the fraction of template words matched and is at least `min_coverage`. Offsets are
    zero-based code points, with `end` exclusive. Matches never overlap: the best alignment is kept, with
    ties broken by template order. Null or empty text has no matches. Rows are scanned independently, in
    time linear in their length, so duplicate rows and null IDs need no special handling.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_coverage
    )
    return documents.withColumn(
        "licenses", make_text_udf(index.scan, _MATCHES_TYPE)("text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match with its coverage and span; unmatched documents get null match fields."""
    return find_licenses(read_documents(spark, data_dir)).select(
        "doc_id", inline_outer("licenses")
    )
