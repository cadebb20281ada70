"""Detect license text in documents using a positional inverted index of each template's rarest words."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from paystrata.llm.columns import text_bytes, unique_column_name
from paystrata.llm.license_templates import TEMPLATES, LicenseTemplate

MATCHES_TYPE = "array<struct<template: string, label: string, first_word: bigint, last_word: bigint, score: double>>"
MIN_MATCHING_WORDS = 2

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: list[bytes]) -> bytes:
    return b" %s " % b" ".join(words)


class _TokenizedTemplate:
    """A tokenized template. A matching passage may have up to ``slack`` missing or extra words."""

    def __init__(self, template: LicenseTemplate, min_score: float):
        self.template = template
        self.words = _tokenize(template.text.encode())
        self.key_phrases = [
            _join_padded(_tokenize(phrase.encode()))
            for phrase in template.key_phrases or [template.text]
        ]
        self.slack = (
            math.floor((1 - min_score) * len(self.words) + 1e-9)
            if template.key_phrases
            else 0
        )
        self.votes_needed = min(MIN_MATCHING_WORDS, len(self.words) - self.slack)

    def rare_places(self, doc_frequencies: Mapping[bytes, int]) -> list[int]:
        """Return the positions of the highest-IDF words, enough that any match contains ``votes_needed`` of them."""
        positions_by_idf = sorted(
            range(len(self.words)),
            key=lambda pos: doc_frequencies.get(self.words[pos], 0),
        )
        return positions_by_idf[: self.slack + self.votes_needed]

    def match_at(self, words: list[bytes], start: int) -> dict | None:
        passage_start = max(0, start - self.slack)
        passage = words[passage_start : start + len(self.words) + self.slack]
        if not all(phrase in _join_padded(passage) for phrase in self.key_phrases):
            return None
        blocks = SequenceMatcher(
            None, self.words, passage, autojunk=False
        ).get_matching_blocks()[:-1]
        n_matched = sum(block.size for block in blocks)
        if n_matched < len(self.words) - self.slack:
            return None
        return {
            "template": self.template.name,
            "label": self.template.label,
            "first_word": passage_start + blocks[0].b,
            "last_word": passage_start + blocks[-1].b + blocks[-1].size - 1,
            "score": n_matched / len(self.words),
        }


class _InvertedIndex:
    """Maps each rare word to its (template, position) postings."""

    def __init__(
        self, templates: list[_TokenizedTemplate], doc_frequencies: Mapping[bytes, int]
    ):
        self.postings = defaultdict(list)
        for template in templates:
            for pos in template.rare_places(doc_frequencies):
                self.postings[template.words[pos]].append((template, pos))

    def scan(self, text: bytes) -> dict:
        words = _tokenize(text)
        votes = defaultdict(Counter)
        for pos in [pos for pos, word in enumerate(words) if word in self.postings]:
            for template, offset in self.postings[words[pos]]:
                votes[template][pos - offset] += 1
        matches = [
            match
            for template, starts in votes.items()
            for match in _verify_candidates(template, starts, words)
        ]
        return {
            "n_words": len(words),
            "licenses": sorted(matches, key=lambda m: (m["first_word"], m["template"])),
        }


def _verify_candidates(
    template: _TokenizedTemplate, votes: Counter, words: list[bytes]
) -> list[dict]:
    """Verify the candidate start positions that have enough votes, keeping the highest-scoring match per passage."""
    matches = []
    for start in sorted(votes):
        n_votes = sum(
            votes[pos]
            for pos in range(start - template.slack, start + template.slack + 1)
        )
        if n_votes >= template.votes_needed and (
            match := template.match_at(words, start)
        ):
            if (
                not matches
                or match["first_word"] > matches[-1]["first_word"] + 2 * template.slack
            ):
                matches.append(match)
            elif match["score"] > matches[-1]["score"]:
                matches[-1] = match
    return matches


def _document_frequencies(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """Count the documents that contain each word. The collected result is bounded by the size of ``vocabulary``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(vocabulary.intersection(_tokenize(text.as_py())))
        yield pa.record_batch(
            {
                "word": pa.array([*counts], pa.binary()),
                "n": pa.array(counts.values(), pa.int64()),
            }
        )

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "word binary, n bigint"
    )
    return {
        bytes(word): total
        for word, total in partial_counts.groupBy("word").sum("n").collect()
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, which lists every passage of ``text`` that matches a template, in order.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Positions are 0-based. The
    first pass ranks template words by their IDF in ``docs``, and only the rarest are indexed. In the second pass,
    each indexed word in a text votes for the start position it implies for its templates. Where two votes agree, the
    passage matches if it contains the template's key phrases and, in order, at least a fraction ``min_score`` of its
    words. The matched fraction is reported as ``score``.

    No text is shuffled. Rows are scanned independently, so duplicate rows and null ids do not matter. A null or
    empty text has no words and no matches. Existing columns with either output name are overwritten; others pass through.
    """
    tokenized_templates = [
        _TokenizedTemplate(template, min_score) for template in templates
    ]
    index = _InvertedIndex(
        tokenized_templates,
        _document_frequencies(
            docs,
            {word for tokenized in tokenized_templates for word in tokenized.words},
        ),
    )
    result_type = StructType.fromDDL(f"n_words bigint, licenses {MATCHES_TYPE}")
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([index.scan(text.as_py()) for text in texts], arrow_type)

    result_col = unique_column_name(docs, "found")
    scanned = docs.withColumn(result_col, scan(text_bytes()))
    return scanned.withColumns(
        {name: col(result_col)[name] for name in result_type.names}
    ).drop(result_col)
