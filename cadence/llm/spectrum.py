"""A text classifier over n-gram presence kernels.

A text is the set of its strings of one to three bytes (A-Z in lower case). The
kernel of two texts is the number of strings they share, over the geometric mean of
their numbers of strings. Landmarks drawn from the training texts turn it into
features (Nyström's method), on which one ridge regression is fitted for each class.

Strings are hashed to a fixed number of places, so a fitted classifier is a matrix
of places by classes, and texts are scored by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cadence.llm.arrow import byte_strings

PLACES = 1 << 14
LANDMARKS = 256
RIDGE = 1e-2
TEXTS_AT_ONCE = 256
#: Training texts of each class to draw.
SAMPLE = 600


def presence(text: bytes) -> np.ndarray:
    """Which places a text's strings take."""
    has = np.zeros(PLACES, bool)
    letters = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    code = letters * np.uint32(0x9E3779B1)
    for n in range(3):
        has[(code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(18)] = True
        code = (code[:-1] + letters[n + 1:] + np.uint32(1)) * np.uint32(0xC2B2AE3D)
    return has


def _unit(sets: np.ndarray) -> np.ndarray:
    sets = sets.astype(np.float32)
    return sets / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))


def fit(sets: np.ndarray, labels: list) -> tuple[list, np.ndarray]:
    """The classes and the matrix of a classifier for rows of :func:`presence`."""
    classes = sorted(set(labels))
    units = _unit(sets)
    marks = units[np.random.default_rng(0).permutation(len(units))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    root = vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T
    features = units @ marks.T @ root
    targets = np.array([[label == c for c in classes] for label in labels], np.float64)
    # Classes count alike, however many rows they have.
    weights = (targets / targets.sum(axis=0)).sum(axis=1, keepdims=True) * len(labels) / len(classes)
    left = features.T @ (weights * features) + RIDGE * len(labels) / LANDMARKS * np.eye(len(marks))
    return classes, (marks.T @ root @ np.linalg.solve(left, features.T @ (weights * targets))).astype(np.float32)


def scores(texts: list[bytes], matrix: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's score for each class, about 1 for its own and 0 for others."""
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield from _unit(np.array([presence(t) for t in texts[at:at + TEXTS_AT_ONCE]])) @ matrix


def fit_on(rows: DataFrame) -> tuple[list, np.ndarray]:
    """Fits the classifier on the rows ``(text, label)`` of a sample. Only packed bits
    reach Spark's driver."""

    def packed(batches):
        for batch in batches:
            bits = [np.packbits(presence(t)).tobytes() for t in byte_strings(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), batch.column(1)], ["bits", "label"])

    kind = rows.schema["label"].dataType.simpleString()
    sample = rows.select("text", "label").mapInArrow(packed, f"bits binary, label {kind}").collect()
    if not sample:
        return [], np.zeros((PLACES, 0), np.float32)
    sample.sort(key=lambda r: (r.label, bytes(r.bits)))
    return fit(np.array([np.unpackbits(np.frombuffer(r.bits, np.uint8)) for r in sample]), [r.label for r in sample])
