"""Subword encoding that keeps the source position of every piece.

A SentencePiece model normalises a text before it looks for pieces: the longest entry of
its compiled character map that starts at a position is replaced, spaces become ``▁`` and
a leading ``▁`` is added. Here the normalisation is done step by step and records, for every
normalised byte, the source byte it came from. The pieces found in the normalised text can
then be projected back onto byte spans of the original.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordmill.llm.batches import sliced
from wordmill.plans.tables import table

SPACE = "▁"
MODEL_FILE = "piece_bpe_32k.model"
REMEMBERED_SEGMENTS = 400_000
UNKNOWN, BYTE = 2, 6  # piece types in a model file


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of one serialized message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = {1: 8, 5: 4}.get(tag & 7)
        size = number() if size is None else size
        yield tag >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """The compiled character map: a double-array trie from source bytes to replacements."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size :]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest entry starting at ``at``, and its replacement."""
        if not self.units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = step(self.units[0]), None
        for end in range(at, len(source)):
            node ^= source[end]
            if node >= len(self.units):
                break
            unit = self.units[node]
            if unit & 0x800000FF != source[end]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                start = self.units[node] & 0x7FFFFFFF
                found = end + 1 - at, self.replacements[start : self.replacements.index(b"\0", start)]
        return found


class SegmentMemory(dict):
    """Numbers segments as they are met and keeps their piece ids in flat arrays."""

    def __missing__(self, segment: str) -> int:
        self[segment] = number = len(self)
        self.new.append(segment)
        return number

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.ids, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def pieces(self, parts: list[list[str]], finder) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of every list of segments, end to end, and where each list starts."""
        if len(self) > REMEMBERED_SEGMENTS:
            self.forget()
        numbers = np.fromiter(map(self.__getitem__, chain.from_iterable(parts)), np.int64)
        if self.new:
            found = finder.encode(self.new, num_threads=1)
            sizes = np.fromiter(map(len, found), np.int64)
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])
            self.new = []
        starts = self.starts[numbers]
        sizes = self.starts[numbers + 1] - starts
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.cumsum([0, *map(len, parts)])]


class PieceModel:
    """A SentencePiece model with a normaliser that records where each byte came from."""

    def __init__(self, model: bytes):
        import sentencepiece

        pieces, norm = [], {}
        for field, value in _fields(model):
            if field == 1:
                pieces.append(dict(_fields(value)))
            elif field == 3:
                norm |= dict(_fields(value))
            elif field == 2 and dict(_fields(value)).get(24, 0):
                raise ValueError("models that mark spaces behind words are not supported")
        self.map = CharacterMap(norm.get(2, b""))
        self.lead, self.squeeze, self.escape = (bool(norm.get(k, 1)) for k in (3, 4, 5))
        # The library gets text that is already normalised: an empty map, no leading space
        # and no squeezing override the model's own settings when appended to it.
        self.finder = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00")
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.unknown = [i for i, p in enumerate(pieces) if p.get(3) == UNKNOWN]
        self.widths = np.array([1 if p.get(3) == BYTE else len(p[1]) for p in pieces], np.int64)
        # When no piece holds a ``▁`` behind another character, or a line break beside one,
        # no piece crosses these places and the segments between them are independent.
        texts = [p[1].decode() for p in pieces if p.get(3, 1) != BYTE]
        self.segments = None
        if self.escape and not any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", t, re.S) for t in texts):
            self.segments = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.seen = SegmentMemory()

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes (and its end) the source byte offset."""
        source = text.encode()
        if not self.map.units and not self.squeeze:
            if not source:
                return "", np.zeros(1, np.int64)
            mark = SPACE if self.escape else " "
            wide = len(mark.encode())
            sizes = np.where(np.frombuffer(source, np.uint8) == 32, wide, 1)
            origin = np.repeat(np.arange(len(source)), sizes)
            lead = np.zeros(wide * self.lead, np.int64)
            return mark * self.lead + text.replace(" ", mark), np.concatenate([lead, origin, [len(source)]])
        return self._by_longest_prefix(source)

    def _by_longest_prefix(self, source: bytes) -> tuple[str, np.ndarray]:
        runs: list[tuple[bytes, int, int]] = []  # replacement, start and end in the source
        at = 0
        while at < len(source):
            if match := self.map.longest(source, at):
                length, new = match
            else:
                length = 1 + sum(source[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
                new = source[at : at + length]
            runs.append((new, at, at + length))
            at += length
        if self.squeeze:
            kept, after_space = [], True
            for new, start, end in runs:
                new = new.lstrip(b" ") if after_space else new
                if new:
                    after_space = new.endswith(b" ")
                    kept.append((new, start, end))
            while kept and kept[-1][0].endswith(b" "):
                new, start, end = kept.pop()
                if new := new.rstrip(b" "):
                    kept.append((new, start, end))
            runs = kept
        if not runs:
            return "", np.zeros(1, np.int64)
        mark = SPACE.encode() if self.escape else b" "
        out = [mark] if self.lead else []
        origin = [runs[0][1]] * len(mark) if self.lead else []
        for new, start, _ in runs:
            new = new.replace(b" ", mark)
            out.append(new)
            origin += [start] * len(new)
        return b"".join(out).decode(), np.array([*origin, runs[-1][2]], np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece ids of all texts end to end, the source byte offset at which each piece
        ends, and where each text's pieces start (with the total as last entry).

        Piece ``i`` of a text covers the source bytes from the end of piece ``i - 1`` (0
        for the first) to its own end, so the spans tile the text.
        """
        normal = [self.normalise(t) for t in texts]
        cut = self.segments.findall if self.segments else lambda t: [t] if t else []
        parts = [cut(t) for t, _ in normal]
        ids, starts = self.seen.pieces(parts, self.finder)
        widths = self.widths[ids]
        if self.unknown and (odd := np.isin(ids, self.unknown)).any():
            surfaces = [s for part in parts for segment in part for s in self.finder.encode(segment, out_type=str)]
            widths[odd] = [len(surfaces[i].encode()) for i in np.flatnonzero(odd)]
        ends = np.cumsum(widths)
        spans = [origin[ends[a:b] - (ends[a - 1] if a else 0)] for a, b, (_, origin) in zip(starts, starts[1:], normal) if b > a]
        return ids, np.concatenate([np.zeros(0, np.int64), *spans]).astype(np.int32), starts

    def decode(self, ids: np.ndarray) -> str:
        """The text that the library makes of the ids."""
        return self.library.decode(ids.tolist()) if len(ids) else ""


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    Returns (``id_col``, ids, piece_ends, decoded): the piece ids without begin or end
    marks, the source byte offset at which each piece ends, and the decoded text. A null
    or empty text has no pieces and decodes to an empty text. Rows with equal or null ids
    each give their own row; other columns of ``docs`` are ignored. The model file is read
    once where the job is started and travels with the task.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceModel(model)
        for batch in sliced(batches, "text", 512 << 10):
            ids, ends, starts = pieces.encode([t or "" for t in batch.column("text").to_pylist()])
            lists = [pa.ListArray.from_arrays(starts.astype(np.int32), x) for x in (ids, ends)]
            decoded = pa.array([pieces.decode(ids[a:b]) for a, b in zip(starts, starts[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists, decoded], ["id", "ids", "piece_ends", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInArrow(run, f"id {kind}, ids array<int>, piece_ends array<int>, decoded string")
    return out.withColumnRenamed("id", id_col)


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded text, one row per document."""
    return encode_pieces(docs, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the model in the folder TOKENIZER_DIR names."""
    return piece_digests(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
