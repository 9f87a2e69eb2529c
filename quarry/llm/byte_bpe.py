"""Byte-level BPE tokens through a sentencepiece model built from a rank vocabulary.

A rank file lists byte strings with their merge ranks.  Sentencepiece merges the pair of highest score
first and the leftmost of equals, so pieces scored by negative rank give the same merges.  Its pieces are
text, so each byte stands as one character, and normalisation is off.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import chunks

# The split pattern that belongs to the vocabulary: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Byte b is written as the character 256 + b.
BYTE_CHARACTERS = {b: 256 + b for b in range(256)}
MAX_REMEMBERED = 200_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(text) for text, rank in (line.split() for line in lines if line.strip())}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _as_piece(text: bytes) -> str:
    return text.decode("latin-1").translate(BYTE_CHARACTERS)


def serialize_model(tokens: list[bytes]) -> bytes:
    """The vocabulary as a sentencepiece BPE model whose ids are the ranks; one more id stands for unknown."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id = len(tokens)
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=_as_piece(token), score=-float(rank), type=proto.ModelProto.SentencePiece.NORMAL)
    model.pieces.add(piece="<unk>", score=0.0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    return model.SerializeToString()


class Encoder:
    """Encodes texts with a model from ``serialize_model``; remembers the ids of recent words."""

    def __init__(self, tokens: list[bytes], model: bytes, pattern: str = PATTERN):
        import regex
        import sentencepiece

        self._split = regex.compile(pattern).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._whole = {token: rank for rank, token in enumerate(tokens)}
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; a word that is a token itself gets that token without merging."""
        words = [self._split(text) for text in texts]
        if len(self._known) > MAX_REMEMBERED:
            self._known.clear()
        known = self._known
        new = list({word for text in words for word in text if word not in known})
        merged = []
        for word in new:
            rank = self._whole.get(word.encode())
            if rank is None:
                merged.append(word)
            else:
                known[word] = np.int32(rank).tobytes()
        ids = self._model.encode([_as_piece(word.encode()) for word in merged], num_threads=1) if merged else []
        known.update((word, np.array(found, np.int32).tobytes()) for word, found in zip(merged, ids, strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, text)), np.int32) for text in words]


def encoder(spark: SparkSession, tokens: list[bytes], pattern: str = PATTERN):
    """A column function: text to an array of token ids.  NULL and empty texts have no tokens."""
    shared = spark.sparkContext.broadcast((tokens, serialize_model(tokens)))  # as large as the vocabulary file

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = Encoder(*shared.value, pattern)
        for batch in batches:
            ids = [x for part in chunks(batch) for x in own.encode([text.decode() for text in part])]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *ids])))

    return encode


def decoder(spark: SparkSession, tokens: list[bytes]):
    """A column function: an array of token ids to the bytes they stand for.  NULL gives no bytes."""
    shared = spark.sparkContext.broadcast(tokens)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared.value.__getitem__
        for batch in batches:
            yield pa.array([b"".join(map(token, batch[i].values.to_numpy(zero_copy_only=False).tolist()))
                            if batch[i].is_valid else b"" for i in range(len(batch))], pa.binary())

    return decode


def ids_digest(ids: Column) -> Column:
    """SHA-256, in lower-case hex, of the decimal ids joined by single spaces."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " "), 256)
