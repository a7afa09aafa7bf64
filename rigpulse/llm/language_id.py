"""Language identification with hyperdimensional profiles.

Every letter class has a random vector of +1 and -1 in ``DIMENSIONS`` dimensions. A letter trigram is bound into one
vector by multiplying its letters' vectors, each permuted by its place; a text is the bundle (sum) of its trigrams'
vectors, and a language's prototype the bundle of its texts. A text gets the language whose prototype has the highest
cosine with it.

A bundle's dot product with a prototype is the sum of its trigrams' dot products with it, so those are tabulated once
for all trigrams, and the large vectors never exist for single texts. The length of a text's bundle is that of
orthogonal trigram vectors, which random vectors are nearly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 8192
CLASSES = 64
UNKNOWN = "und"
_STEP = 512


def _letter_classes() -> np.ndarray:
    """Class of each code point below 65,536: 0 for what is no letter, upper and lower case alike."""
    table = np.zeros(65_536, np.int32)
    for point in range(65_536):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            table[point] = low - 96 if 97 <= low <= 122 else 27 + low % (CLASSES - 27)
    return table


_TABLE: list[np.ndarray] = []


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct trigram numbers of a whole text with their counts; a run of other characters counts as one gap."""
    if not _TABLE:
        _TABLE.append(_letter_classes())
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    classes = _TABLE[0][np.minimum(points, 65_535)]
    high = np.flatnonzero(points > 65_535)
    if len(high):
        classes[high] = [27 + int(p) % (CLASSES - 27) if chr(p).isalpha() else 0 for p in points[high]]
    classes = np.concatenate(([0], classes, [0]))
    classes = classes[np.append(True, (classes[1:] != 0) | (classes[:-1] != 0))]
    if len(classes) < 3:
        return np.array([], np.int64), np.array([], np.int64)
    grams = (classes[:-2] * CLASSES + classes[1:-1]) * CLASSES + classes[2:]
    return np.unique(grams, return_counts=True)


class NoLabelledTextError(ValueError):
    """No row has a language and a letter."""


@dataclass(frozen=True)
class Profiles:
    """Languages and, for every trigram, its dot product with each language's prototype of length 1."""

    languages: list[str]
    dots: np.ndarray


def _language_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram frequencies summed by language; every text has the same weight, however long it is."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            grams, counts = _trigrams(text)
            if len(grams):
                own = sums.setdefault(lang, np.zeros(CLASSES**3, np.float32))
                own[grams] += counts / counts.sum()
    for lang, own in sums.items():
        grams = np.flatnonzero(own)
        yield pa.record_batch({"lang": pa.array([lang] * len(grams)), "gram": grams, "weight": own[grams].astype(float)})


def learn_profiles(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", dimensions: int = DIMENSIONS, seed: int = 7
) -> Profiles:
    """Prototypes from all rows with a text and a language.

    Only trigram frequencies by language reach the driver: at most ``CLASSES ** 3`` numbers for each language.
    Raises NoLabelledTextError where no row has a language and a letter.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (
        rows.mapInArrow(_language_counts, "lang string, gram bigint, weight double")
        .groupBy("lang", "gram")
        .agg(F.sum("weight").alias("weight"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    if not languages:
        raise NoLabelledTextError("no labelled text to learn languages from")
    freq = np.zeros((len(languages), CLASSES, CLASSES * CLASSES), np.float32)
    for n, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        freq[n].reshape(-1)[own["gram"]] = own["weight"] / own["weight"].sum()
    letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.float32), (CLASSES, dimensions))
    first, second = np.roll(letters, 2, axis=1), np.roll(letters, 1, axis=1)
    dots = np.zeros((len(languages), CLASSES, CLASSES * CLASSES), np.float32)
    squares = np.zeros(len(languages))
    for at in range(0, dimensions, _STEP):  # a few dimensions at a time, for memory's sake
        part = slice(at, at + _STEP)
        pairs = (second[:, None, part] * letters[None, :, part]).reshape(CLASSES * CLASSES, -1)
        for n in range(len(languages)):
            prototype = (first[:, part] * (freq[n] @ pairs)).sum(axis=0)
            squares[n] += prototype @ prototype
            dots[n] += (first[:, part] * prototype) @ pairs.T
    dots /= np.sqrt(squares * dimensions).astype(np.float32)[:, None, None]
    return Profiles(languages, np.ascontiguousarray(dots.reshape(len(languages), -1).T))


def language(text: Column, profiles: Profiles) -> Column:
    """``struct(lang, score)`` of a text: the language with the highest cosine, and that cosine, 0 at least.

    ``und`` and 0 where the text is NULL or has no letter. Of equal cosines the first language by name wins.
    """
    shared = profiles

    @F.pandas_udf("lang string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for t in texts:
            grams, counts = _trigrams(t or "")
            if len(grams):
                cosines = (counts @ shared.dots[grams]) / np.sqrt((counts.astype(float) ** 2).sum())
                best = int(np.argmax(cosines))
                langs.append(shared.languages[best])
                scores.append(min(1.0, max(0.0, float(cosines[best]))))
            else:
                langs.append(UNKNOWN)
                scores.append(0.0)
        return pd.DataFrame({"lang": langs, "score": scores})

    # Spark computes such a column once, also where a filter and the result both use it.
    return predicted.asNondeterministic()(text)
