"""Byte-level BPE over a corpus, with the work on shared text done once.

A text is cut into chunks where a hash of the last eight bytes says so, so equal
passages are cut alike wherever they stand.  Each worker encodes a chunk once
and reuses its tokens.  A cut may part a token, so the text around it is encoded
again, out to the next place on both sides where tokens never join: before a
space with a visible character behind it.  The tokens are then exactly those of
the whole text.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quayside.llm.storage import extended

#: Bytes of chunks and of pieces that a worker remembers; it then starts anew.
KNOWN_CHUNKS = 24 << 20
KNOWN_PIECES = 48 << 20
#: What an entry takes beside its text and tokens.
ENTRY = 200
#: Texts that a worker encodes before it passes them on.
ROWS = 512

_SEAM = re.compile(rb" (?=[!-~\xc3-\xdf])")
_OTHER_SPACE = re.compile(rb" (?![!-~\xc3-\xdf])")
_LAST_SEAM = re.compile(rb".*(?= [!-~\xc3-\xdf])", re.DOTALL)
_WINDOW = 8

#: How a byte-level tokenizer parts a text before merging.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: ASCII and letters up to U+00FF, on whose kinds all regex engines agree.
_USUAL = re.compile(rb"(?:[\n!-~]|\xc3[\x80-\xbf])+")


def chunks(data: bytes) -> list[bytes]:
    """``data`` in chunks of about 256 bytes, cut by content."""
    if len(data) < 2 * _WINDOW:
        return [data]
    windows = np.ndarray(len(data) - _WINDOW + 1, "<u8", data, strides=(1,))
    cuts = np.flatnonzero((windows * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56) == 0) + _WINDOW
    ends = [0, *cuts.tolist(), len(data)]
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _ranked_encoding(definition: dict, tokens: list[bytes]) -> tiktoken.Encoding | None:
    """A faster encoder with the same tokens, for vocabularies numbered in the
    order of their merges; else None."""
    vocabulary = definition["model"]["vocab"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in definition["model"]["merges"]]
    numbers = [vocabulary[left + right] for left, right in merges]
    if numbers != sorted(numbers) or definition.get("normalizer") or definition["pre_tokenizer"].get("add_prefix_space"):
        return None
    ranks = {tokens[number]: number for number in vocabulary.values()
             if number not in {token["id"] for token in definition["added_tokens"]}}
    return tiktoken.Encoding("ranked", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})


class ChunkEncoder:
    """Encodes texts with one tokenizer; tokens are kept as packed 4-byte ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokens = _token_bytes(definition)
        self.sizes = np.array([len(token) for token in self.tokens])
        self.special = re.compile(b"|".join(
            re.escape(token.content.encode()) for token in self.tokenizer.get_added_tokens_decoder().values()) or b"(?!)")
        self.ranked = _ranked_encoding(json.loads(definition), self.tokens)
        self.chunks: dict[bytes, tuple[int, int, bytes] | None] = {}
        self.pieces: dict[bytes, bytes] = {}
        self.chunk_bytes = self.piece_bytes = 0

    def _split(self, data: bytes) -> list[bytes]:
        """``data`` cut at its seams, without the space that each one has."""
        return _SEAM.split(data) if _OTHER_SPACE.search(data) else data.split(b" ")

    def _learn(self, data: bytes) -> None:
        """Encode all pieces behind a seam that are new, in one call."""
        new = list(set(self._split(data)[1:]).difference(self.pieces))
        if not new:
            return
        usual = [piece for piece in new if self.ranked and _USUAL.fullmatch(piece) and not self.special.search(piece)]
        for pieces, encode in ((usual, self._ranked), (list(set(new).difference(usual)), self._exact)):
            if pieces:
                self._encode_pieces(pieces, encode)

    def _exact(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _ranked(self, text: str) -> list[int]:
        return self.ranked.encode_ordinary(text)

    def _encode_pieces(self, new: list[bytes], encode: Callable[[str], list[int]]) -> None:
        text = b" ".join([b"", *new])
        ids = np.array(encode(text.decode()), "<i4")
        ends = np.cumsum([1 + len(piece) for piece in new])
        cuts = (1 + np.searchsorted(np.cumsum(self.sizes[ids]), ends)) * 4
        tokens = ids.tobytes()
        self.pieces.update(zip(new, (tokens[a:b] for a, b in zip([0, *cuts.tolist()], cuts.tolist()))))
        self.piece_bytes += len(text) + len(tokens) + ENTRY * len(new)

    def _run(self, data: bytes) -> bytes:
        """Tokens of a text that starts and ends where tokens never join."""
        first, *rest = self._split(data)
        start = self._exact(first.decode()) if first else []
        return np.array(start, "<i4").tobytes() + b"".join(map(self.pieces.__getitem__, rest))

    def _chunk(self, chunk: bytes) -> tuple[int, int, bytes] | None:
        """First and last seam of a chunk and the tokens between, or None."""
        if chunk not in self.chunks:
            first, last = _SEAM.search(chunk), _LAST_SEAM.match(chunk)
            self.chunks[chunk] = first and (
                first.start(), last.end(), self._run(chunk[first.start():last.end()]))
            self.chunk_bytes += 2 * len(chunk) + ENTRY
        return self.chunks[chunk]

    def _joint(self, parts: list[bytes]) -> bytes:
        """Tokens of the text around a cut, encoded as one."""
        data = b"".join(parts)
        if any(piece not in self.pieces for piece in self._split(data)[1:]):
            self._learn(data)
        return self._run(data)

    def encode(self, data: bytes) -> bytes:
        if self.chunk_bytes > KNOWN_CHUNKS:
            self.chunks, self.chunk_bytes = {}, 0
        if self.piece_bytes > KNOWN_PIECES:
            self.pieces, self.piece_bytes = {}, 0
        out, joint, parts = [], [], chunks(data)
        if not all(map(self.chunks.__contains__, parts)):
            self._learn(data)
        for chunk in parts:
            known = self._chunk(chunk)
            if known is None:
                joint.append(chunk)
                continue
            first, last, tokens = known
            out += [self._joint([*joint, chunk[:first]]), tokens]
            joint = [chunk[last:]]
        return b"".join([*out, self._joint(joint)])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> ChunkEncoder:
    return ChunkEncoder(definition)


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> list[bytes]:
    """The bytes of every token.  Byte-level vocabularies write visible Latin-1
    characters as they are and other bytes as characters from 256 on."""
    tokenizer = Tokenizer.from_str(definition)
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    added = tokenizer.get_added_tokens_decoder()
    return [added[i].content.encode() if i in added else bytes(byte_of[c] for c in tokenizer.id_to_token(i))
            for i in range(tokenizer.get_vocab_size())]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's path in ``folder``, by default that in ``TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def _texts(lists: pa.ListArray, tokens: list[bytes]) -> pa.Array:
    """The text of each list of ids."""
    of = tokens.__getitem__
    flat, ends = lists.flatten().to_numpy().tolist(), (lists.offsets.to_numpy() - lists.offsets[0].as_py()).tolist()
    return pa.array([b"".join(map(of, flat[a:b])).decode("utf-8", "replace") for a, b in zip(ends, ends[1:])], pa.string())


def encoded(docs: DataFrame, path: str, decode: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole text.

    ``path`` names a byte-level tokenizer's JSON file, read once and sent to the
    workers.  A null text counts as empty and has no ids.  An ``ids`` column is
    replaced.  With ``decode``, the same worker also turns the ids back into text,
    special tokens included, as ``decoded``.
    """
    docs = docs.drop("ids", "decoded") if decode else docs.drop("ids")
    definition = docs.sparkSession.sparkContext.broadcast(Path(path).read_text())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                ids = [encoder.encode(data or b"") for data in batch.column("text").cast(pa.binary()).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                added = {"ids": lists} | ({"decoded": _texts(lists, encoder.tokens)} if decode else {})
                yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], [*batch.schema.names, *added])

    return docs.mapInArrow(encode, extended(docs, "ids array<int>" + ", decoded string" * decode))


def decoded(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with ``decoded``, the text of ``ids``, special tokens included."""
    rows = rows.drop("decoded")
    definition = rows.sparkSession.sparkContext.broadcast(Path(path).read_text())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _token_bytes(definition.value)
        for batch in batches:
            texts = _texts(batch.column("ids"), tokens)
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(decode, extended(rows, "decoded string"))
