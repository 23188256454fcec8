"""Token files and packed sequences against encoding each text in one call."""

from __future__ import annotations

import os
import posixpath
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.conftest import scale_folder
from tillbook.functions.workspace import shared_folder
from tillbook.llm.packing import pack
from tillbook.llm.text_ids import WordEncoder
from tillbook.llm.token_files import read_token_files, write_token_files

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Made-up texts that try the places where a text is cut into words.
TEXTS = [
    "", " ", "  two  spaces   three ", "It's they're 'quoted' don't!!", "a\nb\n\n c\t d", "tab\x1cseparated \x1f x",
    "é ́alone café", "<|endoftext|> inside<|endoftext|>.", " no break\u0085next", "12,5% #1... 3rd",
    "İstanbul ΣΣ", "\U0001f600\U0001f601!! ok", "word " * 3000,
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


@pytest.mark.parametrize("name", FILES)
def test_remembered_words_give_the_ids_of_the_whole_text(spark, name):
    rows = spark.read.parquet(posixpath.join(scale_folder("sf0.001"), "documents.parquet")).select("text").collect()
    texts = TEXTS + [r.text for r in rows] + TEXTS
    encoder, whole = WordEncoder(path(name), remembered=500), Tokenizer.from_file(path(name))
    for at in range(0, len(texts), 9):
        for text, packed in zip(texts[at:at + 9], encoder.encode(texts[at:at + 9])):
            expected = whole.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(packed, dtype=encoder.dtype).tolist() == expected, text[:80]


@pytest.mark.parametrize("name", FILES)
def test_random_texts_give_the_ids_of_the_whole_text(name):
    """Strings made up of what decides where a tokenizer cuts: marks, case, white space and special tokens."""
    parts = [
        "\u0130", "I\u0307", "\u0307", "\u0301", "\u0338", "e\u0301", "\u00e9", "\u03a3", "\u1e9e", "\u212a", "\u037e", "\uac00", "\u1100\u1161", "\u0e33", "\u00b2", "\u4e00",
        "<|endoftext|>", "<|startoftext|>", "<|", "|>", " ", "  ", "\n", "\n\n", "\t", "\r", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "\ufeff", "\x00",
        "'s", "'LL", "'", "a", "Word", "word", "W", "7", "12", *".,;:!?#&%$*-=_", "\U0001f600", "\U0001e030",
    ]
    draw = random.Random(4)
    texts = ["".join(draw.choices(parts, k=draw.randrange(1, 12))) for _ in range(30_000)]
    encoder, whole = WordEncoder(path(name)), Tokenizer.from_file(path(name))
    for at in range(0, len(texts), 500):
        some = texts[at:at + 500]
        for text, packed, expected in zip(some, encoder.encode(some), whole.encode_batch(some, add_special_tokens=False)):
            assert np.frombuffer(packed, dtype=encoder.dtype).tolist() == expected.ids, ascii(text)


def test_token_files_round_trip(spark, documents):
    rows = [(i * 7 % 13, t) for i, t in enumerate(TEXTS)] + [(3, None), (None, "no id"), (3, "again"), (3, "again")]
    folder = shared_folder(spark, "test")
    manifest = write_token_files(documents(rows), folder, path(FILES[0]), end_id=1)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    whole = Tokenizer.from_file(path(FILES[0]))
    ids = [(i, [*whole.encode(t or "", add_special_tokens=False).ids, 1]) for i, t in rows]
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter((i, len(x), crc(x)) for i, x in ids)
    keys = [r.doc_id for r in got]
    assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    assert manifest.agg({"tokens": "sum"}).first()[0] == sum(len(x) for _, x in ids)


def test_pieces_fill_every_sequence(documents):
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(None, None), (1, "again")]
    got = pack(documents(rows), path(FILES[1]), end_id=0, window=64).collect()
    whole = Tokenizer.from_file(path(FILES[1]))
    expected = Counter((i, *whole.encode(t or "", add_special_tokens=False).ids, 0) for i, t in rows)
    got.sort(key=lambda r: (r.sequence_id, r.offset))
    assert [r.sequence_id * 64 + r.offset for r in got] == np.cumsum([0, *(r.length for r in got[:-1])]).tolist()
    assert all(r.offset + r.length <= 64 for r in got)
    found, ids = Counter(), []
    for r in got:
        piece = np.frombuffer(r.ids, dtype="<u2").tolist()
        assert (r.start, r.length, r.ids_crc32) == (len(ids), len(piece), crc(piece))
        ids += piece
        if len(ids) == r.doc_tokens:
            found[(r.doc_id, *ids)] += 1
            ids = []
    assert found == expected and not ids


def test_no_documents(spark, documents):
    folder = shared_folder(spark, "test")
    none = documents([(1, "x")]).limit(0)
    assert write_token_files(none, folder, path(FILES[0]), end_id=1).count() == 0
    assert read_token_files(spark, folder).count() == 0
    assert pack(none, path(FILES[1]), end_id=0).count() == 0
