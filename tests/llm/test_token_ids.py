"""Ids found word by word equal those of the tokenizer over the whole text."""

from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabkit.llm.packing import TokenIds, default_tokenizer


def test_ids_equal_the_tokenizers():
    # odd texts made up for the test: rare white space, loose accents, no words, repeats
    texts = ["", None, " ", "A b\ta\nb", "x\x0by\x0cz", "a b\u0085c d", "café CAFÉ  ça", "it's 12345 --> ok!!", "日本語 🙂 <|endoftext|>", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "<|endoftext |>", "word " * 3000]
    whole = Tokenizer.from_file(default_tokenizer())
    expected = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    for remembered in (1_500_000, 0):  # with nothing remembered, words are learnt anew
        ids = TokenIds(default_tokenizer(), remembered)
        for _ in range(2):
            assert [np.frombuffer(x, "<u4").tolist() for x in ids.encode(pa.array(texts))] == expected
    assert ids.encode(pa.array([], pa.string())) == []


def test_parts_of_rare_words_are_not_kept():
    ids = TokenIds(default_tokenizer())
    letters = "abcdefghijklmnopqrst"
    # 160,000 different words, made up for the test
    words = ["".join(w) for w in product(letters, repeat=4)]
    first = ids.encode(pa.array([" ".join(words)]))
    assert len(ids.parts) < 70_000
    assert ids.encode(pa.array([" ".join(words)])) == first
