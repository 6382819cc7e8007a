"""Token operators against the tokenizer libraries, and exact round trips."""

import os
import random
import time
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import bpe
from ledgerlens.llm import token_attribution as attribution
from ledgerlens.llm.bpe import decode_ids, encode_texts
from ledgerlens.llm.rans import FrequencyTable, decode_blocks, encode_blocks
from ledgerlens.llm.token_files import read_token_files, write_token_files


def test_encoding_and_decoding_match_the_library(docs, no_docs, word_bpe):
    library = Tokenizer.from_file(word_bpe)
    rows = decode_ids(encode_texts(docs, word_bpe, ids="note"), word_bpe, ids="note").collect()
    assert len(rows) == docs.count()
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert row.note == want and row.decoded == library.decode(want, skip_special_tokens=False)
    assert encode_texts(no_docs, word_bpe).count() == 0


def test_token_files_keep_order_and_ids(spark, docs, no_docs, word_bpe, tmp_path):
    library = Tokenizer.from_file(word_bpe)
    write_token_files(docs, word_bpe, str(tmp_path / "files"), 2)
    rows = read_token_files(spark, str(tmp_path / "files")).collect()
    texts, start = {r.doc_id: r.text for r in docs.collect()}, 0
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id)):
        want = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        assert row.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    write_token_files(no_docs, word_bpe, str(tmp_path / "none"), 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("kinds", [1, 2, 5000])
def test_coder_round_trip(kinds):
    rng = np.random.default_rng(kinds)
    blocks = [rng.integers(0, kinds, n) for n in (0, 1, 7, 8, 9, 4096)]
    table = FrequencyTable(*np.unique(np.concatenate(blocks), return_counts=True), kinds)
    coded = encode_blocks(blocks, table)
    for block, back in zip(blocks, decode_blocks(coded, [len(b) for b in blocks], table), strict=True):
        assert block.tolist() == back.tolist()


@pytest.mark.parametrize("rule", attribution.RULES)
def test_lines_add_up_to_whole_documents(docs, no_docs, rule):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = attribution._encoding(path)
    rows = attribution.section_token_counts(docs, path, rule=rule).collect()
    for doc in docs.collect():
        own = [r for r in rows if r.doc_id == doc.doc_id]
        assert sum(r.n_tokens for r in own) == len(encoding.encode_ordinary(doc.text or ""))
        assert sum(r.n_chars for r in own) == len(doc.text or "")
    assert attribution.section_token_counts(no_docs, path).count() == 0


def test_long_white_space_is_encoded_like_short_runs():
    encoding, sizes = attribution._encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rng = random.Random(8)
    for _ in range(400):
        text = "".join(rng.choice(["a", "Bc", "'s", "7", "!?", "é", *" \n\t\u3000\x85" * 2]) * rng.randrange(1, 6) for _ in range(rng.randrange(12)))
        assert attribution.encode_text(text, encoding, long_run=rng.randrange(2, 5)) == encoding.encode_ordinary(text)
    for space in " \n":
        spans = attribution.token_spans("a" + space * 2_000_000 + "b", encoding, sizes)
        assert spans[0] == 0 and spans[-1] == 2_000_002


def test_counts_per_line_equal_tokens_located_one_by_one(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = attribution._encoding(path)
    rng = random.Random(9)
    texts = ["".join(rng.choice(["word ", "two", "\n", "\n\n ", " \n", "é😀", "12", "."]) for _ in range(rng.randrange(40))) for _ in range(60)]
    expected = {}
    for k, text in enumerate(texts):
        lines, at = text.splitlines(keepends=True), 0
        starts = list(accumulate(map(len, lines), initial=0))
        expected |= {(k, n): 0 for n in range(len(lines))}
        data = text.encode()
        for token in encoding.encode_ordinary(text):
            # the character that holds the token's first byte
            first = sum(b & 0xC0 != 0x80 for b in data[:at + 1]) - 1
            expected[k, max(n for n, start in enumerate(starts[:-1]) if start <= first)] += 1
            at += len(encoding.decode_single_token_bytes(token))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.section): r.n_tokens for r in attribution.section_token_counts(docs, path).collect()} == expected


def test_very_long_words(word_bpe):
    library = Tokenizer.from_file(word_bpe)
    encode = bpe._encoder(word_bpe)
    rng = random.Random(10)
    for size, letters in ((1001, "ab"), (5000, "thein"), (20_000, "abcdefghijklmnopqrstuvwxyz"), (3000, "a")):
        word = "".join(rng.choices(letters, k=size))
        assert encode([f"x {word} y".encode()])[0].tolist() == library.encode(f"x {word} y", add_special_tokens=False).ids
    start = time.monotonic()
    encode(["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000)).encode()])
    assert time.monotonic() - start < 60


def test_boundary_rules():
    tokens, sections = np.array([0, 2, 6, 8]), np.array([0, 3, 8])
    assert attribution.allocate(tokens, sections, "start").tolist() == [2, 1]
    assert attribution.allocate(tokens, sections, "largest").tolist() == [1, 2]
