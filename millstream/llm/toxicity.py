"""Toxicity: restore disguised words, then score the restored text.

Words can be disguised by digits and signs in place of letters (``1d10t``), by
letters set apart (``i d i o t``, ``i.d.i.o.t``) or by repetition (``idiooot``).  Such a
word is seen as the noisy form of a plain one.  Its characters span a lattice of
readings, and the Viterbi algorithm finds the likeliest under a character trigram
model of the whole corpus.  A run of letters set apart can hold several words.  Words with
one reading only are taken as they are, and plain words with a doubled letter count in both
forms.

The score comes from a lexicon: whole words and word beginnings that labelled
documents use almost only when they are toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millstream.llm.tables import documents, held_out, labelled_sample, labels, whole_text

# Labelled documents that the lexicon is learnt from, at most.
TRAINING_ROWS = 20_000
# Lexicon entries are surely toxic more often than this, by a bound of CERTAINTY deviations.
MIN_SHARE = 0.3
CERTAINTY = 3.0
COMMON = 0.25
BEGINNINGS = (4, 5, 6)

# Letters that digits and signs stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SEPARATORS = ".-_*"
# Log probabilities that a writer replaces, repeats, merely doubles or sets apart a letter.
REPLACED, REPEATED, UNDOUBLED, SET_APART = -1.0, -1.0, -3.0, -0.5
# The same for a blank between letters set apart that also ends a word.
NEXT_WORD = -1.0

# Classes of characters: 0 between words, 1 to 26 for a to z, 27 for any other letter.
CLASSES = 28
_OTHER = CLASSES - 1

_APART = re.compile(r"(?<!\S)\w(?: \w){2,}\b")
_RUN, _PAIR = re.compile(r"(\w)\1\1"), re.compile(r"(\w)\1")
_PLAIN_EDGE = ".,;:?!\"'()[]{}<>#%&*=~`^/\\"
# Signs that can be a word's first letter stay there.
_PLAIN_START = "".join(set(_PLAIN_EDGE) - set(LOOKALIKES))


def _class(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else _OTHER if letter != " " else 0


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of each character class after two others, counted over all texts."""
    kind = np.zeros(256, np.int64)
    kind[128:] = _OTHER
    kind[97:123] = kind[65:91] = np.arange(1, 27)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                octets = np.frombuffer(text.as_py().encode(), np.uint8)
                # Of a letter written in several bytes, only the first counts.
                c = np.concatenate([[0, 0], kind[octets[(octets & 0xC0) != 0x80]], [0]])
                total += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["triple", "n"])

    counts = np.ones(CLASSES**3)
    counted_texts = docs.select(whole_text().alias("text")).mapInArrow(counted, "triple long, n long")
    for row in counted_texts.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[row["triple"]] += row["n"]
    counts = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def restore_word(word: str, model: list[list[list[float]]]) -> str:
    """The likeliest plain reading of a lower-case word, or of letters with blanks between them.

    ``model`` is the character model as nested lists.  Each step of the lattice is a
    run of equal characters, which stands for one letter or two, or for nothing
    if it only sets letters apart.
    """
    paths = {(0, 0): (0.0, None)}  # last two classes: score, letters as nested pairs
    at = 0
    while at < len(word):
        sign, start = word[at], at
        while at < len(word) and word[at] == sign:
            at += 1
        run = at - start
        letters = LOOKALIKES.get(sign, sign)
        own = 0.0 if letters is sign else REPLACED
        options = [(letter, own + (UNDOUBLED if run == 2 else REPEATED * (run > 2))) for letter in letters]
        options += [(letter * 2, own + REPEATED * (run > 2)) for letter in letters if run > 1]
        if sign in SEPARATORS:
            options = [("", SET_APART)]
        elif sign == " ":
            options = [("", SET_APART), (" ", NEXT_WORD)]
        longer: dict[tuple[int, int], tuple] = {}
        for (a, b), (score, path) in paths.items():
            for text, cost in options:
                x, y, total = a, b, score + cost
                for letter in text:
                    z = _class(letter)
                    total += model[x][y][z]
                    x, y = y, z
                if total > longer.get((x, y), (-inf,))[0]:
                    longer[x, y] = (total, (path, text) if text else path)
        paths = longer
    _, path = max(((score + model[a][b][0], path) for (a, b), (score, path) in paths.items()), key=lambda p: p[0])
    parts = []
    while path:
        path, text = path
        parts.append(text)
    return "".join(reversed(parts))


class Restorer:
    """Finds the disguised words of texts and keeps what it has restored."""

    def __init__(self, model: np.ndarray):
        self.model, self.known = model.tolist(), {}

    def words(self, text: str) -> set[str]:
        """The distinct restored words of a text, in lower case."""
        text = text.lower()
        found = {self._word(word) for word in set(text.split())}
        for word in [word for word in found if _PAIR.search(word)]:
            found.add(self._restored(word))
        for letters in {m[0] for m in _APART.finditer(text)}:
            found.update(self._restored(letters).split())
        return found

    def _word(self, word: str) -> str:
        if word.isalpha() and not _RUN.search(word):
            return word
        core = word.lstrip(_PLAIN_START).rstrip(_PLAIN_EDGE)
        if core.isalpha() and not _RUN.search(core):
            return core
        if not any(map(str.isalpha, core)):
            return ""
        return self._restored(core)

    def _restored(self, core: str) -> str:
        if core not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[core] = restore_word(core, self.model)
        return self.known[core]


def features_of(words: set[str]) -> set[str]:
    """Whole words, and word beginnings marked by a final hyphen."""
    found = set(words)
    for length in BEGINNINGS:
        found.update(f"{word[:length]}-" for word in words if len(word) > length)
    return found


def surely(hits: int, n: int, deviations: float = CERTAINTY) -> float:
    """Lower end of the Wilson interval for a share of ``hits`` in ``n``; small counts prove little."""
    share, z2 = hits / n, deviations**2
    spread = deviations * (share * (1 - share) / n + z2 / (4 * n * n)) ** 0.5
    return (share + z2 / (2 * n) - spread) / (1 + z2 / n)


def explaining(toxic: list[list[str]], clean: dict[str, int]) -> dict[str, float]:
    """The few features that explain the ``toxic`` documents, each with its least share of toxic users.

    The surest feature comes first, and its documents then count for no other.  So
    words that merely share a document with a toxic word find no support.  Whole words as
    common as those found, within ``COMMON``, mark toxic documents in their own right.
    """
    users: dict[str, set[int]] = {}
    for number, features in enumerate(toxic):
        for feature in features:
            users.setdefault(feature, set()).add(number)
    support, found = {f: len(u) for f, u in users.items()}, {}
    while support:
        best = max(support, key=lambda f: (surely(support[f], support[f] + clean[f]), -len(f), f))
        if surely(support[best], support[best] + clean[best]) < MIN_SHARE:
            break
        found[best] = surely(len(users[best]), len(users[best]) + clean[best])
        for number in users[best]:
            for feature in toxic[number]:
                if feature in support:
                    support[feature] -= 1
            toxic[number] = []
        support = {f: n for f, n in support.items() if n > 0}
    least = COMMON * max((len(users[f]) for f in found), default=0)
    common = {f: surely(len(u), len(u) + clean[f]) for f, u in users.items() if len(u) >= least and f[-1] != "-"}
    return found | {f: share for f, share in common.items() if share >= MIN_SHARE and found}


def learn_lexicon(
    docs: DataFrame, labels: DataFrame, model: np.ndarray, max_rows: int = TRAINING_ROWS
) -> dict[str, float]:
    """Words and beginnings that mark toxic documents, with the least share of toxic ones among their users.

    Learns from at most ``max_rows`` labelled documents outside the held-out fold.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer, counts = Restorer(model), ({}, {})
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = counts[label > 0]
                for feature in features_of(restorer.words(text.as_py())):
                    own[feature] = own.get(feature, 0) + 1
        for toxic, own in enumerate(counts):
            columns = [pa.array(own.keys(), pa.string()), pa.array([toxic] * len(own), pa.int32()), pa.array(own.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["feature", "toxic", "n"])

    sample = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(labelled_sample(labels, "toxic", max_rows)), "doc_id")
        .select("label", "text")
    )
    suspects = (
        sample.mapInArrow(counted, "feature string, toxic int, n long")
        .groupBy("feature")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum("n").alias("n"))
        .where((F.col("toxic") > 3) & (F.col("toxic") > MIN_SHARE * F.col("n")))
    )
    clean = {row["feature"]: row["n"] - row["toxic"] for row in suspects.collect()}

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            found = [sorted(clean.keys() & features_of(restorer.words(text.as_py()))) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["features"])

    toxic = sample.where("label > 0").mapInArrow(suspected, "features array<string>").collect()
    return explaining([row["features"] for row in toxic], clean)


def score_documents(docs: DataFrame, model: np.ndarray, lexicon: dict[str, float]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row.

    The score is the largest share that the lexicon has for a restored word, and 0
    if it has none.  NULL and empty texts score 0.
    """
    lengths = [n for n in BEGINNINGS if any(f.endswith("-") and len(f) == n + 1 for f in lexicon)]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restorer = Restorer(model)
        for batch in batches:
            scores = []
            for text in batch.column(1):
                words = restorer.words(text.as_py())
                marks = lexicon.keys() & words
                for n in lengths:
                    marks |= lexicon.keys() & {f"{word[:n]}-" for word in words if len(word) > n}
                scores.append(max(map(lexicon.__getitem__, marks), default=0.0))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(scored, "doc_id long, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document of the corpus by a lexicon learnt from its toxicity labels."""
    docs = documents(spark, tables)
    model = character_model(docs)
    scores = score_documents(docs, model, learn_lexicon(docs, labels(spark, tables), model))
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
