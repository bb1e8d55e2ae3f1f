"""Subword encoding: ids as the library gives them, spans that tile the source text."""

import os
import struct

import pytest

from wordmill.llm import pieces
from wordmill.llm.pieces import PieceModel, document_pieces, encode_pieces

TEXTS = ["", " ", "  a  b ", "a\n\n b\t ", "naïve 東京 １２ ﬁ", "▁x ▁ y", "x;\r\n};\r\n", "\0", "<s> </s> <0x0A>", "word " * 3000, "é🙂" * 50]


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, pieces.MODEL_FILE)


def one(model, text):
    ids, ends, _ = model.encode([text])
    return ids.tolist(), ends.tolist()


def test_rows_match_the_library(spark, model_file):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(98, None, "x"), (99, "same", "x"), (99, "same", "x")]
    got = encode_pieces(spark.createDataFrame(rows, "doc_id long, text string, ids string"), model_file).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    for r in got:
        text = texts[r.doc_id]
        assert r.ids == library.encode(text)
        assert r.decoded == library.decode(r.ids)
        source, starts = text.encode(), [0, *r.piece_ends]
        assert starts == sorted(starts) and (not r.ids or starts[-1] == len(source))
        for i, a, b in zip(r.ids, starts, starts[1:]):
            piece = library.id_to_piece(i)
            if not library.is_byte(i):
                assert source[a:b].decode().replace("▁", " ") in (piece.replace("▁", " "), piece[1:].replace("▁", " "))


def trie(entries: dict[bytes, int]) -> list[int]:
    """A double array for a few byte strings: every node gets a block of 256 places of its own."""
    nodes = [b""] + sorted({k[:n] for k in entries for n in range(1, len(k) + 1)})
    units = [0] * (256 * (len(nodes) + 1))
    place = {b"": 0}
    for number, prefix in enumerate(nodes, 1):
        at, block = place[prefix], number * 256
        units[at] |= (at ^ block) << 10
        if prefix in entries:
            units[at] |= 1 << 8
            units[block] = 1 << 31 | entries[prefix]
        for child in nodes:
            if len(child) == len(prefix) + 1 and child.startswith(prefix):
                place[child] = block ^ child[-1]
                units[place[child]] |= child[-1]
    return units


@pytest.mark.parametrize("squeeze", [0, 1])
def test_compiled_map_takes_the_longest_prefix(model_file, squeeze):
    """A small made-up map: replacements must match the library's own normaliser."""
    entries = {"ﬁ".encode(): b"fi", "A".encode(): b"a", "AB".encode(): b"xyz", "\t".encode(): b" ", "é".encode(): b"e"}
    texts, places = b"", {}
    for k, v in entries.items():
        places[k] = len(texts)
        texts += v + b"\0"
    units = trie(places)
    blob = struct.pack(f"<I{len(units)}I", 4 * len(units), *units) + texts
    size = bytes([len(blob) & 127 | 128, len(blob) >> 7 & 127 | 128, len(blob) >> 14])
    spec = b"\x12" + size + blob + bytes([0x20, squeeze])
    length = bytes([len(spec) & 127 | 128, len(spec) >> 7 & 127 | 128, len(spec) >> 14])
    with open(model_file, "rb") as f:
        model = PieceModel(f.read() + b"\x1a" + length + spec)
    for text in ["ABA ﬁn  \té A", "  ﬁ ", "\t", "AAB", "", "no entry"]:
        ids, ends = one(model, text)
        assert ids == model.library.encode(text), text
        assert all(a <= b for a, b in zip(ends, ends[1:]))
    ids, ends = one(model, "x ABA")
    assert ends[-1] == 5


def test_digests_and_empty_table(spark, model_file, scratch_dir):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in document_pieces(spark, scratch_dir).collect()}
    assert rows[2].n_tokens == 0 and rows[1].n_tokens == 2
    assert rows[2].ids_sha256 == rows[2].decoded_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert encode_pieces(docs.limit(0), model_file).count() == 0
