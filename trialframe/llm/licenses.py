"""Licence detection in documents using a trained paragraph classifier.

Multinomial logistic regression on word unigrams and bigrams classifies each paragraph as a licence
family, ``unknown`` (a licence outside the known families), or no licence. A family is reported
only if the paragraph also matches one of that family's templates.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, array_sort, split, struct

from trialframe.functions.basics import ColumnOrName
from trialframe.llm.arrays import (
    ALPHANUMERIC_TABLE,
    TextBuffer,
    WordIndex,
    to_list_array,
    to_struct_array,
    list_lengths,
    hash_columns,
    lengths_to_offsets,
    segment_ids,
    find_runs,
)
from trialframe.llm.license_texts import (
    LICENSE_FAMILIES,
    GRANT_TEMPLATES,
    MENTION_TEMPLATES,
    OTHER_LICENSES,
    VERSION_SUFFIXES,
)
from trialframe.llm.tasks import (
    map_arrow,
    sample_rows,
    text_or_empty,
    with_struct_fields,
)

UNKNOWN, NO_LICENSE = "unknown", "none"
CLASSES = (*LICENSE_FAMILIES, UNKNOWN, NO_LICENSE)

_TEMPLATES = [
    (name, text)
    for name, family in LICENSE_FAMILIES.items()
    for text in sum(family, ())
]
_FINDINGS_SCHEMA = """array<struct<paragraph:long, family:string, predicted:string, probability:double,
    similarity:double>>"""


def split_paragraphs(text: ColumnOrName) -> Column:
    """Split text at blank lines and sentence-ending line breaks, keeping wrapped lines together."""
    return split(text_or_empty(text), r"\n(?:\s*\n|(?<=[.!?]\r?\n))")


def scan_licenses(
    docs: DataFrame, classifier: LicenseClassifier, text_column: str = "text"
) -> DataFrame:
    """Classify every paragraph and add ``license_findings`` and ``licenses`` columns.

    Each finding contains the zero-based ``paragraph`` index, the ``predicted`` class with its
    calibrated ``probability``, the ``similarity`` to that family's best-matching template, and the
    final ``family``, which is ``unknown`` unless both scores meet their thresholds. ``licenses``
    holds the sorted distinct families. Both arrays are empty for null or empty text. Each row is
    scanned in full and independently, so there is no shuffle and empty input gives empty output.
    """
    findings = map_arrow(
        classifier.scan, split_paragraphs(text_column), _FINDINGS_SCHEMA
    )
    scanned_df = with_struct_fields(docs, struct(findings.alias("license_findings")))
    return scanned_df.withColumn(
        "licenses", array_sort(array_distinct("license_findings.family"))
    )


def train_classifier(
    docs: DataFrame,
    sample_size: int = 1000,
    examples_per_class: int = 200,
    text_column: str = "text",
) -> LicenseClassifier:
    """Train a classifier on synthetic licence statements, with corpus paragraphs as negatives.

    The negatives are the first paragraphs of at most ``sample_size`` documents, excluding any that
    contain a template. The corpus may be empty. Probabilities are then calibrated on a held-out set
    whose unknown licences do not appear in the training set.
    """
    sample_df = sample_rows(docs, sample_size).select(split_paragraphs(text_column)[0])
    negatives = sorted(paragraph for (paragraph,) in sample_df.collect())
    vocabulary = _Vocabulary.of(
        [text for text, _ in _generate_examples(500, OTHER_LICENSES, [""], seed=0)]
    )
    negative_mask = vocabulary.similarities(negatives).max(axis=1) < 1
    negatives = [
        paragraph
        for paragraph, is_negative in zip(negatives, negative_mask)
        if is_negative
    ]

    training = _generate_examples(
        examples_per_class, OTHER_LICENSES[3:], ["", *negatives[::2]], seed=1
    )
    held_out = _generate_examples(
        examples_per_class // 4, OTHER_LICENSES[:3], ["", *negatives[1::2]], seed=2
    )
    return _calibrate(
        _fit_classifier(docs.sparkSession, vocabulary, *zip(*training)), *zip(*held_out)
    )


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted hashes of the n-grams found in licence text. Out-of-vocabulary words are ignored, so
    a long surrounding paragraph does not dilute a statement's score."""

    hashes: np.ndarray

    @classmethod
    def of(cls, statements: Sequence[str]) -> _Vocabulary:
        """Build a vocabulary from the n-grams of ``statements`` and all templates."""
        return cls(
            np.unique(_hash_ngrams([*statements, *(text for _, text in _TEMPLATES)])[1])
        )

    def features(
        self, texts: Sequence[str] | pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted nonzero row and column indices of the binary text-by-n-gram matrix."""
        rows, hashes = _hash_ngrams(texts)
        is_candidate = self._low_bits[hashes.astype(np.uint16)]
        rows = rows[is_candidate]
        hashes = hashes[is_candidate]
        columns = self.hashes.searchsorted(hashes).clip(max=len(self.hashes) - 1)
        flat_indices = np.sort(
            (rows * len(self.hashes) + columns)[self.hashes[columns] == hashes]
        )
        return np.divmod(flat_indices[find_runs(flat_indices)[0]], len(self.hashes))

    def similarities(self, texts: Sequence[str] | pa.Array) -> np.ndarray:
        """Return, per text and class, the highest fraction of a template's n-grams in the text."""
        rows, columns = self.features(texts)
        max_containment = np.zeros((len(texts), len(CLASSES)))
        for (family, _), template_mask in zip(_TEMPLATES, self._templates):
            containment = (
                np.bincount(rows[template_mask[columns]], minlength=len(texts))
                / template_mask.sum()
            )
            family_max = max_containment[:, CLASSES.index(family)]
            np.maximum(family_max, containment, out=family_max)
        return max_containment

    @cached_property
    def _low_bits(self) -> np.ndarray:
        return np.bincount(self.hashes.astype(np.uint16), minlength=1 << 16) > 0

    @cached_property
    def _templates(self) -> np.ndarray:
        matrix = np.zeros((len(_TEMPLATES), len(self.hashes)), bool)
        matrix[self.features([text for _, text in _TEMPLATES])] = True
        return matrix


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted model with the probability and similarity thresholds for confirming a family."""

    vocabulary: _Vocabulary
    weights: np.ndarray
    intercepts: np.ndarray
    min_probability: float = 0.5
    min_similarity: float = 0.8

    def scores(self, texts: Sequence[str] | pa.Array) -> np.ndarray:
        """Return each paragraph's logits, one per entry in :data:`CLASSES`."""
        rows, columns = self.vocabulary.features(texts)
        logits, (row_starts, _) = np.tile(self.intercepts, (len(texts), 1)), find_runs(
            rows
        )
        logits[rows[row_starts]] += np.add.reduceat(self.weights[columns], row_starts)
        return logits

    def scan(self, documents: pa.ListArray) -> pa.ListArray:
        """Return the licence findings for each document, given as a list of paragraphs."""
        texts = documents.flatten()
        paragraph_counts = list_lengths(documents)
        probabilities = _softmax(self.scores(texts))
        positives = np.flatnonzero(probabilities[:, -1] < 0.5)
        class_ids = probabilities[positives, :-1].argmax(axis=1)
        probability = probabilities[positives, class_ids]
        similarity = self.vocabulary.similarities(texts.take(positives))[
            np.arange(len(positives)), class_ids
        ]
        is_confirmed = (probability >= self.min_probability) & (
            similarity >= self.min_similarity
        )
        doc_indices = segment_ids(paragraph_counts)[positives]
        predicted = np.array(CLASSES)[class_ids]
        findings = to_struct_array(
            paragraph=positives - lengths_to_offsets(paragraph_counts)[doc_indices],
            family=np.where(is_confirmed, predicted, UNKNOWN),
            predicted=predicted,
            probability=probability,
            similarity=similarity,
        )
        return to_list_array(
            findings, np.bincount(doc_indices, minlength=len(documents))
        )


def _hash_ngrams(texts: Sequence[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every word unigram and bigram."""
    words = WordIndex(
        TextBuffer.from_arrow(pa.array(texts, pa.string())).lower(), ALPHANUMERIC_TABLE
    )
    rows = segment_ids(words.counts)
    is_same_row = rows[1:] == rows[:-1]
    bigrams = (hash_columns(words.hashes[:-1]) + words.hashes[1:])[is_same_row]
    return np.concatenate([rows, rows[1:][is_same_row]]), np.concatenate(
        [words.hashes, bigrams]
    )


def _generate_examples(
    examples_per_class: int,
    unknown_licenses: Sequence[str],
    negatives: Sequence[str],
    seed: int,
) -> Iterator[tuple[str, int]]:
    """Yield labelled paragraphs: licence statements of every class, with or without leading text,
    and negative examples, including some that only mention a licence."""
    rng = random.Random(seed)
    known_names = [
        name for family in LICENSE_FAMILIES.values() for name in family.names
    ]

    def generate_statement(names: Sequence[str], notices: Sequence[str] = ()) -> str:
        if names and not (notices and rng.random() < 0.3):
            return rng.choice(GRANT_TEMPLATES).format(
                rng.choice(names) + rng.choice(VERSION_SUFFIXES)
            )
        words = rng.choice(notices).split()
        length = min(len(words), rng.randint(8, 30))
        start = rng.randint(0, len(words) - length)
        return " ".join(words[start : start + length])

    for _ in range(examples_per_class):
        for label, family in enumerate(
            [*LICENSE_FAMILIES.values(), (unknown_licenses,)]
        ):
            prefix = rng.choice(
                ["", "", "Copyright (c) the authors.", rng.choice(negatives)]
            )
            yield f"{prefix} {generate_statement(*family)}", label
        for _ in range(2):
            mention = rng.choice(MENTION_TEMPLATES).format(rng.choice(known_names))
            yield mention, CLASSES.index(NO_LICENSE)
            yield rng.choice(negatives), CLASSES.index(NO_LICENSE)
            # Add a hard negative: any long text contains some licence words, but out of order.
            statements = [
                generate_statement(*rng.choice([*LICENSE_FAMILIES.values()]))
                for _ in range(9)
            ]
            words = " ".join(statements).split()
            sampled_words = rng.sample(words, rng.randint(1, len(words) // 3))
            yield " … ".join(filter(str.isalpha, sampled_words)), CLASSES.index(
                NO_LICENSE
            )


def _fit_classifier(
    spark: SparkSession,
    vocabulary: _Vocabulary,
    texts: Sequence[str],
    labels: Sequence[int],
) -> LicenseClassifier:
    rows, columns = vocabulary.features(texts)
    vectors = [
        SparseVector(len(vocabulary.hashes), columns[start:end], np.ones(end - start))
        for start, end in pairwise(rows.searchsorted(np.arange(len(texts) + 1)))
    ]
    train_df = spark.createDataFrame(
        zip(labels, vectors), ["label", "features"]
    ).coalesce(1)
    estimator = LogisticRegression(regParam=1e-4, standardization=False, maxIter=50)
    model = estimator.fit(train_df)
    weights = model.coefficientMatrix.toArray().T
    intercepts = model.interceptVector.toArray()
    return LicenseClassifier(vocabulary, np.ascontiguousarray(weights), intercepts)


def _calibrate(
    model: LicenseClassifier, texts: Sequence[str], labels: Sequence[int]
) -> LicenseClassifier:
    """Calibrate by grid search for the temperature and unknown-class offset with lowest log loss."""
    logits = model.scores(texts)
    is_unknown = np.array(CLASSES) == UNKNOWN

    def log_loss(params: tuple[float, float]) -> float:
        probabilities = _softmax((logits + params[1] * is_unknown) / params[0])
        return -np.log(probabilities[np.arange(len(labels)), labels]).mean()

    temperature, offset = min(
        product(np.geomspace(0.5, 4, 16), np.linspace(-3, 3, 13)), key=log_loss
    )
    intercepts = (model.intercepts + offset * is_unknown) / temperature
    return replace(model, weights=model.weights / temperature, intercepts=intercepts)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
