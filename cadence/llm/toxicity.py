"""Scoring texts for toxicity with a subsequence string kernel.

The kernel compares words by the subsequences of three characters that they share,
with gaps, so ``i-d-i-o-t`` and ``idxiot`` are still close to ``idiot``. A
subsequence counts less the longer its gaps are. Landmarks are words that labelled
toxic texts have more often than others, and common words; their own kernel maps
words to features (Nyström's method). A linear support vector machine on these is
trained with the words of labelled texts. Toxic are words that hold a string of four to six
letters which stands out in toxic texts, so that rare forms of an insult count too;
harmless are those of other texts. Each is weighted by how many texts have it. Other words
of toxic texts say nothing and are left out.

As the machine is linear, it becomes one weight for each hashed subsequence. Every
word of a text is scored, and the labelled texts tell which margin makes a word toxic.
Strings that stand out also speak for themselves, each by how much more often toxic texts
have it; so do whole words of up to ``WHOLE`` letters, which have too few subsequences to
tell them from others. A logistic regression turns the most telling string of a text, the
number of its toxic words and that of all its words into the text's score.

Training uses about ``SAMPLE`` different texts of each label, of at most ``SAMPLE_POINTS``
code points, drawn by a hash of the text, and of these at most ``TOXIC_WORDS`` toxic and
``HARMLESS_WORDS`` common harmless words, with as many that are easily taken for toxic
ones. Copies of a text count once, and so do near copies, so they are no evidence for their
ordinary words. The final regression weighs the labels by their real shares.

A null text counts as empty. Rows with repeated or null ids are separate rows. Other
columns are not read. Without texts of both labels, every score is 0.
"""

from __future__ import annotations

import heapq
import itertools
import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.llm.arrow import batch_of
from cadence.sources.tables import read_table

SAMPLE = 2500
SAMPLE_POINTS = 20_000
LANDMARKS = 400
TOXIC_WORDS = 600
#: Hashes that stand for a text in the search for near copies.
SKETCH = 32
HARMLESS_WORDS = 4000
#: A gap multiplies a subsequence's weight by this; subsequences span at most so many characters.
GAP, SPAN = 0.6, 6
PLACES = 1 << 14
#: Longer words are cut; the parts overlap by a span.
WORD = 24
#: Toxic words of at most so many letters are matched whole.
WHOLE = 3
WORDS_AT_ONCE = 4096
#: Rows or columns of a matrix that are multiplied at once in training.
MATRIX_PART = 1024
POINTS_AT_ONCE = 2_000_000
#: Lengths of the strings that tell toxic words.
STRINGS = (4, 5, 6)
#: From this logarithm of toxic to clean texts, a string is all but certain to be toxic.
CERTAIN = 4.0

#: Stands before every word, so that beginnings count.
BEGIN = "\1"
PUNCTUATION = " \t.,;:!?\"'()[]{}|*%&$#-_"
SPACED_LETTERS = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
SCHEMA = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("predicted", pa.int32())])
DDL = "doc_id bigint, held_out boolean, score double, predicted int"


def _subsequences(words: list[str]):
    """The hashed subsequences of words, by the distances between their characters:
    their places, their weight, and which of them lie within the word."""
    width = max(map(len, words))
    letters = np.frombuffer("".join(w.ljust(width, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letters.reshape(len(words), width)
    for b in range(1, SPAN - 1):
        for c in range(b + 1, min(SPAN, width)):
            first, second, third = letters[:, :width - c], letters[:, b:width - c + b], letters[:, c:]
            code = ((first * np.uint32(0x9E3779B1) + second) * np.uint32(0x85EBCA77) + third) * np.uint32(0xC2B2AE3D)
            yield code >> np.uint32(18), np.float32(GAP ** (c - 2)), third > 0


def word_features(words: list[str]) -> np.ndarray:
    """The weights of each word's subsequences, over the word's norm. Subsequences
    that a word repeats count as different in the norm."""
    out = np.zeros((len(words), PLACES), np.float32)
    norms = np.zeros((len(words), 1))
    for code, weight, there in _subsequences(words):
        np.add.at(out, (np.nonzero(there)[0], code[there]), weight)
        norms += weight * weight * there.sum(axis=1, keepdims=True)
    return out / np.sqrt(np.maximum(norms, 1e-6))


def split_words(text: str) -> list[str]:
    """Lower-case words; single letters with spaces between them are one word."""
    text = text.lower()
    if SPACED_LETTERS.search(text):
        text = SPACED_LETTERS.sub(lambda m: m[0].replace(" ", ""), text)
    return text.split()


def _strings(word: str) -> list[str]:
    """The strings of a word that may tell toxic ones, each with four letters at least."""
    return [word[i:i + n] for n in STRINGS for i in range(n == STRINGS[0], len(word) - n + 1)]


def word_parts(word: str) -> list[str]:
    """A word with its beginning marked and without signs around it, long ones in parts."""
    word = BEGIN + word.strip(PUNCTUATION)
    if len(word) <= WORD:
        return [word]
    return [word[at:at + WORD] for at in range(0, len(word) - SPAN, WORD - SPAN)]


def without_near_copies(texts: list[str]) -> list[str]:
    """The texts without those that share most of their sketch, the least hashes of strings
    of five words, with earlier ones."""
    seen: set[int] = set()
    left = []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        hashes = {zlib.crc32(b" ".join(words[j:j + 5])) for j in range(max(1, len(words) - 4))}
        sketch = heapq.nsmallest(SKETCH, hashes)
        if 2 * len(seen.intersection(sketch)) <= len(sketch):
            left.append(text)
            seen.update(sketch)
    return left


@dataclass
class Model:
    """``subsequences`` and ``bias`` score words, and those above ``cut`` are toxic.
    ``telling`` says how toxic strings are by themselves. ``text`` scores texts by both."""

    subsequences: np.ndarray
    bias: float
    telling: dict[str, float] = field(default_factory=dict)
    cut: float = 0.0
    text: np.ndarray | None = None

    def margins(self, words: list[str]) -> np.ndarray:
        """About 1 for toxic and -1 for harmless words."""
        parts, part_of = [], []
        for i, word in enumerate(words):
            own = word_parts(word)
            parts += own
            part_of += [i] * len(own)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        order = np.argsort(lengths, kind="stable")
        found = np.full(len(parts), self.bias)
        for at in range(int(np.searchsorted(lengths[order], 4)), len(order), WORDS_AT_ONCE):
            rows = order[at:at + WORDS_AT_ONCE]
            total, norm = np.zeros(len(rows), np.float32), np.zeros(len(rows), np.float32)
            for code, weight, there in _subsequences([parts[i] for i in rows]):
                total += weight * (self.subsequences[code] * there).sum(axis=1)
                norm += weight * weight * there.sum(axis=1)
            found[rows] += total / np.sqrt(norm)
        return np.maximum.reduceat(found, np.flatnonzero(np.diff(part_of, prepend=-1)))

    def most_telling(self, word: str) -> float:
        return max(self.telling.get(s, 0.0) for part in word_parts(word) for s in (part, *_strings(part)))

    def counts(self, texts: list[str], cuts: list[float]) -> np.ndarray:
        """Each text's number of words, its most telling string, and its number of different
        toxic words by each cut."""
        number: dict[str, int] = {}
        words, lengths = [], []
        for text in texts:
            own = split_words(text) or [""]
            lengths.append(len(own))
            words += [number.setdefault(w, len(number)) for w in own]
        margins = self.margins(list(number))
        ids, text_of = np.array(words), np.repeat(np.arange(len(texts)), lengths)
        telling = np.fromiter(map(self.most_telling, number), float, len(number))
        out = [np.array(lengths), np.maximum.reduceat(telling[ids], np.cumsum([0, *lengths[:-1]]))]
        for cut in cuts:
            toxic = np.flatnonzero(margins[ids] > cut)
            different = np.unique(text_of[toxic] * len(number) + ids[toxic])
            out.append(np.bincount(different // len(number), minlength=len(texts)))
        return np.stack(out, axis=1)

    def scores(self, texts: list[str]) -> np.ndarray:
        return _probability(_text_features(*self.counts(texts, [self.cut]).T), self.text)


def _text_features(words: np.ndarray, telling: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    return np.stack([telling >= CERTAIN, telling, np.minimum(toxic, 3), np.log1p(toxic), np.sqrt(toxic / words),
                     np.log(words), np.ones(len(words))], axis=1)


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def _parts(n: int, size: int = MATRIX_PART) -> list[slice]:
    return [slice(at, at + size) for at in range(0, n, size)]


def _support_vectors(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 3e-5) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        scale = weights * (y * (x @ w) < 1)
        products = sum((x[own].T * scale[own]) @ x[own] for own in _parts(len(x)))
        new = np.linalg.solve(products + ridge * np.eye(len(w)), x.T @ (scale * y))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _logistic(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _probability(x, w)
        w += np.linalg.solve((x.T * (weights * p * (1 - p))) @ x + 0.01 * np.eye(len(w)), x.T @ (weights * (y - p)) - 0.01 * w)
    return w


def disguises(word: str) -> list[str]:
    """A word with a character put in, at each place in turn, and between all letters."""
    letters = word.removeprefix(BEGIN)
    return [BEGIN + v[:WORD] for v in (
        *(letters[:i] + "x*-."[i % 4] + letters[i:] for i in range(1, len(letters))), "-".join(letters), ".".join(letters))]


def _word_model(toxic_counts: dict[str, int], clean_counts: dict[str, int]) -> Model:
    """The support vector machine for words, from toxic and harmless ones with their numbers
    of texts, the most frequent first."""
    toxic, clean = list(toxic_counts), list(clean_counts)
    disguised = [d for w in toxic[:LANDMARKS // 2] for d in disguises(w)]
    harmless = clean[:HARMLESS_WORDS]
    near = harmless[:: -(-len(harmless) // (LANDMARKS // 4))]
    for more in (True, True, False):
        # Dense features take much room, so few words have them at once.
        landmarks = toxic[:LANDMARKS // 2] + near
        marks = np.empty((len(landmarks), PLACES))
        for own in _parts(len(landmarks), 128):
            marks[own] = word_features(landmarks[own])
        values, vectors = np.linalg.eigh(marks @ marks.T)
        root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
        to_features = np.empty((PLACES, len(marks)), np.float32)
        for own in _parts(PLACES):
            to_features[own] = marks[:, own].T @ root
        del marks
        words = toxic + disguised + harmless
        x = np.ones((len(words), to_features.shape[1] + 1))
        for own in _parts(len(words), 128):
            features = word_features(words[own])
            x[own, :-1] = sum(features[:, places] @ to_features[places] for places in _parts(PLACES))
        y = np.repeat([1.0, -1.0], [len(toxic) + len(disguised), len(harmless)])
        weights = np.array([*toxic_counts.values()] + [1] * len(disguised) + [clean_counts[w] for w in harmless]) ** 0.5
        for sign in (1, -1):
            weights[y == sign] /= weights[y == sign].sum()
        w = _support_vectors(x, y, weights)
        subsequences = np.concatenate([to_features[own] @ w[:-1] for own in _parts(PLACES)])
        model = Model(subsequences.astype(np.float32), float(w[-1]))
        del x, to_features
        if more:
            # Of all harmless words, those that seem most toxic are trained with next.
            hardest = [clean[i] for i in np.argsort(-model.margins(clean), kind="stable")[:HARMLESS_WORDS // 2]]
            near += hardest[:: HARMLESS_WORDS // 2 // (LANDMARKS // 8)]
            harmless = list(dict.fromkeys(harmless + hardest))
    return model


def standing_out(counts: np.ndarray, share: float) -> np.ndarray:
    """What toxic texts hold so much more often than others that chance doesn't explain any
    of it. ``counts`` has the numbers of clean and of toxic texts with each thing, ``share``
    is that of toxic texts."""
    clean, toxic = counts
    n = np.maximum(clean + toxic, 1)
    surprise = (toxic * np.log(np.maximum(toxic, 1) / n / share)
                + clean * np.log(np.maximum(clean, 1) / n / (1 - share)))
    return (toxic > 3) & (toxic > share * n) & (surprise > np.log(len(n) + 1))


def train(texts: list[str], labels: list[int], sizes: dict[int, int] | None = None) -> Model | None:
    """A model from texts labelled 1 (toxic) or 0. ``sizes`` says how many texts there
    are of each label, if ``texts`` are a sample."""
    by_label = [without_near_copies([t for t, y in zip(texts, labels, strict=True) if y == label]) for label in (0, 1)]
    if not all(by_label):
        return None
    texts, labels = by_label[0] + by_label[1], [0] * len(by_label[0]) + [1] * len(by_label[1])
    number: dict[str, int] = {}
    words_of = [np.array(sorted({number.setdefault(part, len(number)) for w in set(split_words(text))
                                 for part in word_parts(w) if part != BEGIN}), np.int32) for text in texts]
    words = list(number)
    number.clear()
    strings_of = [np.array([number.setdefault(s, len(number)) for s in _strings(w)], np.int32) for w in words]
    strings = list(number)
    counts, string_counts = np.zeros((2, len(words)), int), np.zeros((2, len(strings)), int)
    for own, label in zip(words_of, labels, strict=True):
        counts[label, own] += 1
        string_counts[label, np.unique(np.concatenate([np.empty(0, np.int32), *(strings_of[w] for w in own)]))] += 1

    share = sum(labels) / len(labels)
    telling = standing_out(string_counts, share)
    holds_telling = np.array([telling[own].any() for own in strings_of], bool)
    is_short = np.array([len(w) <= len(BEGIN) + WHOLE for w in words], bool)
    whole = np.zeros(len(words), bool)
    whole[is_short] = standing_out(counts[:, is_short], share)
    odds = [np.log((own[1] + 0.1) / (own[0] + 0.1)) for own in (string_counts, counts)]
    speaking = {names[i]: float(own[i]) for names, chosen, own in ((strings, telling, odds[0]), (words, whole, odds[1]))
                for i in np.flatnonzero(chosen)}

    def by_frequency(chosen: np.ndarray, label: int) -> dict[str, int]:
        found = ((words[i], int(counts[label, i])) for i in np.flatnonzero(chosen))
        return dict(sorted(found, key=lambda w: (-w[1], w[0])))

    toxic = dict(itertools.islice(by_frequency(holds_telling & (counts[1] > counts[0]), 1).items(), TOXIC_WORDS))
    clean = by_frequency(~holds_telling & ~is_short & (counts[0] > 0), 0)
    if not toxic and not whole.any():
        return None
    del number, strings, strings_of, words_of
    model = _word_model(toxic, clean) if toxic and clean else Model(np.zeros(PLACES, np.float32), -1.0)
    model.telling = speaking
    cuts, y = [c / 10 for c in range(12)], np.array(labels, float)
    of_label = np.array([(sizes or {}).get(label, len(own)) / len(own) for label, own in enumerate(by_label)])
    weights = of_label[labels] / of_label[labels].mean()
    words, most_telling, *toxic_words = np.concatenate([model.counts(own, cuts) for own in _grouped(texts)]).T
    fits = []
    for cut, found in zip(cuts, toxic_words, strict=True):
        x = _text_features(words, most_telling, found)
        w = _logistic(x, y, weights)
        p = _probability(x, w)
        fits.append((-(weights * np.log(np.where(y == 1, p, 1 - p))).sum(), cut, w))
    _, model.cut, model.text = min(fits, key=lambda f: f[:2])
    return model


def _grouped(texts: list[str]):
    """Slices of the texts, of limited length in all."""
    at, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > POINTS_AT_ONCE:
            yield texts[at:i]
            at, size = i, 0
        size += len(text)
    if at < len(texts):
        yield texts[at:]


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) for
    each row of ``docs``. ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); those of
    rows that are ``held_out`` are not used."""
    rows = docs.select(docs[id_col].cast("long").alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.coalesce(docs[text_col].cast("string"), F.lit("")).alias("text"))
    known = labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").alias("id")).agg(F.max("toxic").alias("label"))
    # Texts are only told apart by their hashes until the sample is drawn; it is a few thousand rows.
    digest = F.xxhash64("text")
    different = (rows.where((~F.col("held_out")) & (F.char_length("text") <= SAMPLE_POINTS)).select("id", digest.alias("digest"))
                 .join(known, "id").groupBy("digest", "label").agg(F.min("id").alias("id")))
    sizes = {r.label: r["count"] for r in different.groupBy("label").count().collect()}
    model = None
    if len(sizes) == 2:
        share = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, SAMPLE / n))))
        drawn = different.where(F.pmod("digest", F.lit(1 << 30)) < F.element_at(share, F.col("label")) * (1 << 30))
        sample = (rows.withColumn("digest", digest).join(F.broadcast(drawn), ["id", "digest"])
                  .select("text", "label").distinct().collect())
        model = train(*map(list, zip(*sorted(sample), strict=True)), sizes) if sample else None

    def predict(batches):
        for batch in batches:
            texts = batch.column(2).to_pylist()
            scores = [model.scores(own) for own in _grouped(texts)] if model else [np.zeros(len(texts))]
            score = np.concatenate([np.zeros(0), *scores])
            yield batch_of(SCHEMA, [batch.column(0), batch.column(1), score, (score >= 0.5).astype(np.int32)])

    return rows.mapInArrow(predict, DDL)


def documents_toxicity(spark: SparkSession, tables_root: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, tables_root, "documents")
    return score_toxicity(docs, read_table(spark, tables_root, "labels"), F.crc32(docs["doc_id"].cast("string")) % 5 == 0)
