"""SentencePiece encoding and decoding on the tokenizers library.

The model file is a protobuf message.  Its pieces, scores and normalizer settings are
read here and rebuilt as a ``tokenizers`` tokenizer: the normalizer with the marker that
stands for a blank, the unigram scores or the merges that they rank, and byte fallback
for characters outside the vocabulary.

No piece has a marker after another character, so texts fall apart before each marker
without a change to their ids.  Each distinct part is encoded once, in multithreaded
batches, and checked against the sentencepiece library.
"""

from __future__ import annotations

import os
import re
import struct
from array import array
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millstream.llm.tables import documents, whole_text

MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, BYTE = 1, 2, 6
# Distinct parts of texts that a task remembers, and texts that it encodes at once.
REMEMBERED = 400_000
TEXTS = 1_000
THREADS = 2


class PieceModel(NamedTuple):
    """What a model file says about encoding."""

    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    byte_fallback: bool
    character_map: bytes
    dummy_prefix: bool
    trim: bool


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protobuf message; nested messages stay bytes."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            octet = message[at]
            at += 1
            value |= (octet & 127) << shift
            shift += 7
            if octet < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or number()
        yield key >> 3, message[at : at + size]
        at += size


def read_model(path: str) -> PieceModel:
    with open(path, "rb") as file:
        parts = list(_fields(file.read()))
    pieces = []
    for piece in (dict(_fields(value)) for field, value in parts if field == 1):
        score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
        pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
    trainer = dict(_fields(next((value for field, value in parts if field == 2), b"")))
    normalizer = dict(_fields(next((value for field, value in parts if field == 3), b"")))
    return PieceModel(
        pieces=pieces,
        kind=trainer.get(3, UNIGRAM),
        byte_fallback=bool(trainer.get(35, 0)),
        character_map=normalizer.get(2, b""),
        dummy_prefix=bool(normalizer.get(3, 1)),
        trim=bool(normalizer.get(4, 1)),
    )


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces to a third, the best-scored third piece first."""
    scores = {text: score for text, score, kind in model.pieces if kind == NORMAL}
    joined = [
        (-score, cut, text) for text, score in scores.items() for cut in range(1, len(text))
        if text[:cut] in scores and text[cut:] in scores
    ]
    return [(text[:cut], text[cut:]) for _, cut, text in sorted(joined)]


def build_tokenizer(model: PieceModel):
    """The model as a ``tokenizers.Tokenizer``, for whole texts."""
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    unknown = next((k for k, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), 0)
    if model.kind == UNIGRAM:
        scored = [(text, score) for text, score, _ in model.pieces]
        core = models.Unigram(scored, unknown, model.byte_fallback)
    else:
        vocabulary = {text: k for k, (text, _, _) in enumerate(model.pieces)}
        core = models.BPE(
            vocabulary, _merges(model), unk_token=model.pieces[unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback
        )
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.trim:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(MARKER)] if model.dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    first = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence(
        [decoders.Replace(MARKER, " "), decoders.ByteFallback(), decoders.Fuse(), *first]
    )
    return tokenizer


class PieceCoder:
    """Encodes and decodes texts by the model file at ``path``."""

    def __init__(self, path: str):
        # Tasks fill the cores, so each encodes on few threads of its own.
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        from sentencepiece import SentencePieceProcessor
        from tokenizers import normalizers

        self.model = read_model(path)
        self.tokenizer, self.parts = build_tokenizer(self.model), build_tokenizer(self.model)
        self.parts.normalizer = normalizers.Sequence([])
        self.reference = SentencePieceProcessor(model_file=path)
        self.splits = not any(re.search(f"[^{MARKER}]{MARKER}", text) for text, _, _ in self.model.pieces)
        self.part = re.compile(f"{MARKER}*[^{MARKER}]+|{MARKER}+" if self.splits else r"(?s).+")
        # The 32-bit ids of each part.  With a dummy prefix all parts start with a marker, left out here.
        self.known: dict[str, bytes] = {}
        self.different: set[str] = set()
        self.octets = [
            bytes([int(text[3:5], 16)]) if kind == BYTE else text.replace(MARKER, " ").encode()
            for text, _, kind in self.model.pieces
        ]

    def _normal(self, text: str) -> str:
        if self.model.character_map or self.model.trim:
            return self.tokenizer.normalizer.normalize_str(text)
        return MARKER * self.model.dummy_prefix + text.replace(" ", MARKER)

    def _parts(self, text: str) -> list[str]:
        if not text:
            return []
        normal = self._normal(text)
        if not normal:  # blanks only, under a model that trims them
            return []
        if not self.model.dummy_prefix:
            return self.part.findall(normal)
        if self.splits and MARKER * 2 not in normal and normal[-1] != MARKER:
            return normal[1:].split(MARKER)
        return [part[1:] for part in self.part.findall(normal)]

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """Ids of each text, and whether the sentencepiece library agrees on all its parts."""
        split = [self._parts(text) for text in texts]
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known, new = {}, list(set(chain.from_iterable(split)))
        marked = [MARKER + part for part in new] if self.model.dummy_prefix else new
        coded = self.parts.encode_batch_fast(marked, add_special_tokens=False)
        plain = self.reference.encode([part.replace(MARKER, " ") for part in new])
        for part, found, expected in zip(new, coded, plain, strict=True):
            ids = found.ids
            self.known[part] = array("i", ids).tobytes()
            # Alone, a marker can't be told from the one that starts every text.
            if ids != (expected or [self.reference.piece_to_id(MARKER)]):
                self.different.add(part)
        known = self.known.__getitem__
        return [
            (np.frombuffer(b"".join(map(known, parts)), np.int32), self.different.isdisjoint(parts if self.different else ()))
            for parts in split
        ]

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.octets.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.model.dummy_prefix and text[:1] == " " else text


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """Encode every row's text and decode it again.

    Returns ``doc_id``, ``ids``, ``n_tokens``, ``same_ids`` (the sentencepiece library
    gives the same) and ``restored`` (decoding gives back the text, in which the
    marker's own character counts as a blank).  NULL and empty texts have no ids.
    ``model`` is a file that every executor can read.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        for whole in batches:
            for start in range(0, len(whole), TEXTS):
                batch = whole.slice(start, TEXTS)
                texts = batch.column(1).to_pylist()
                found = coder.encode(texts)
                restored = [
                    coder.decode(ids) == text.replace(MARKER, " ") for text, (ids, _) in zip(texts, found, strict=True)
                ]
                columns = [
                    batch.column(0),
                    pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
                    pa.array([len(ids) for ids, _ in found], pa.int64()),
                    pa.array([same for _, same in found], pa.bool_()),
                    pa.array(restored, pa.bool_()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_tokens", "same_ids", "restored"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        coded, "doc_id long, ids array<int>, n_tokens long, same_ids boolean, restored boolean"
    )


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document of the corpus with a public 32,000-piece model."""
    return encode_documents(documents(spark, tables), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
