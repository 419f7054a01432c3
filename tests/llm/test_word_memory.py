"""Words whose token ids are remembered: each is encoded once, with the ids of the whole text."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing
from tessera.llm.packing import WordTokenizer, read_definition
from tessera.llm.words import HashTable, text_blocks

DEFINITION = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
TEXTS = ["Öffnung señal Ёлка İzmir ǅ naïve ŉ ʼn", "", "क़लम 漢字 ab1c don't señal", "x" * 3000 + " ÖFFNUNG ёлка",
         "plain words only", "<|endoftext|> naïve <|ENDOFTEXT|>"]


def encoded(encoder: WordTokenizer, texts: list[str]) -> list[list[int]]:
    found = []
    for block in text_blocks(pa.array(texts)):
        ids, bounds = encoder.encode(block)
        found += [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
    return found


def test_large_vocabularies_are_encoded_once():
    encoder, codes, sent = WordTokenizer(DEFINITION), WordTokenizer._codes, []
    encoder._codes = lambda texts: sent.append(sum(len(t.split()) for t in texts)) or codes(encoder, texts)
    letters = np.array(list("abcdefghijklmnopqrstuvwxyz"))
    numbers = np.arange(450_000)
    words = ["".join(w) for w in letters[np.stack([numbers // 26 ** i % 26 for i in range(4)], axis=1)]]
    texts = [" ".join(words[i:i + 10_000]) for i in range(0, len(words), 10_000)]
    first = encoded(encoder, texts)
    assert encoded(encoder, texts) == first
    assert sum(sent) == len(words)


@pytest.mark.parametrize("memory", [4, 1 << 20])
@pytest.mark.parametrize("form", ["NFC", "NFD"])  # NFD takes accents off their letters
def test_ids_are_those_of_the_whole_text(monkeypatch, memory, form):
    monkeypatch.setattr(packing, "WORD_MEMORY", memory)
    definition = DEFINITION.replace('"NFC"', f'"{form}"')
    tokenizer, encoder = Tokenizer.from_str(definition), WordTokenizer(definition)
    expected = [tokenizer.encode(t, add_special_tokens=False).ids for t in TEXTS]
    for _ in range(2):
        assert [i for t in TEXTS for i in encoded(encoder, [t])] == expected
        assert encoded(encoder, TEXTS) == expected


def test_hashes_that_ask_for_one_place():
    table = HashTable(8)
    hashes = np.arange(1, 9, dtype=np.uint64) * np.uint64(len(table.keys))
    places = np.concatenate((table.add(hashes[:3]), table.add(hashes[3:])))
    assert len(set(places.tolist())) == table.count == 8
    assert table.find(hashes).tolist() == places.tolist()
    assert table.keys[table.find(np.array([5], np.uint64))].tolist() == [0]
