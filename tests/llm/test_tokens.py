"""Token operators against the tokenizers library; the lexicon against a dictionary."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelframe.llm.byte_pairs import encode_texts, read_definition
from reelframe.llm.lexicon import Lexicon, compile_lexicon
from reelframe.llm.token_files import read_token_files, write_token_files
from reelframe.session import fresh_subdir

# Made up for the test: pieces at which tokenizers split, and characters that few texts hold.
PIECES = [" ", "  ", "\n", "\t", "\x0b", "\x1c", "\x85", "\xa0", " ", "​", "　", "a", "don't", "'s", "é", "é", "漢", "12",
          "?!", "<|endoftext|>", "\0", "\U0001f600", "İ", "Σ", "ﬁ", "́"]


def rows_of_pieces() -> list[tuple]:
    rng = random.Random(6)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(1500)]
    return [(k, text, "x") for k, text in enumerate([*texts, None, "", "long " * 20000, texts[0]])]


def test_lexicon_returns_the_ids_of_its_words_only(tmp_path):
    rng = random.Random(5)
    words = {bytes(rng.choices(b"abc", k=rng.randint(1, 7))): rng.choices(range(99), k=rng.randint(1, 4)) for _ in range(500)}
    compile_lexicon(words, str(tmp_path / "lexicon"))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    asked = [*words, b"d", b"abcabcabca", b"", *(w + b"c" for w in words)]
    for word, number in zip(asked, lexicon.numbers(asked)):
        assert (lexicon.ids_of(number).tolist() if number >= 0 else None) == words.get(word)
    compile_lexicon({}, str(tmp_path / "none"))
    assert Lexicon(str(tmp_path / "none")).numbers([b"a"]).tolist() == [-1]


def test_encoding_and_decoding_equal_the_library(spark):
    rows, definition = rows_of_pieces(), read_definition(None, "byte_bpe_50k.json")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in encode_texts(spark.createDataFrame(rows, "doc_id long, text string, ids string"), definition, lexicon_words=50).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[doc_id].ids, got[doc_id].decoded) == (ids, library.decode(ids, skip_special_tokens=False))


def test_token_files_hold_the_ids_in_order(spark):
    rows, path = rows_of_pieces(), fresh_subdir(spark, "test-tokens")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string").orderBy(F.rand(1))
    write_token_files(docs, path, read_definition(None, "word_bpe_49k.json"))
    stored = sorted(read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    starts = np.cumsum([0, *(len(r.ids) for r in stored)])
    for (doc_id, text, _), row, start in zip(rows, stored, starts):
        assert tuple(row) == (doc_id, start, len(row.ids), library.encode(text or "", add_special_tokens=False).ids + [1])
