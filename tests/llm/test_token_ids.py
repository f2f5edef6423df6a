"""Token ids of the word cache against the tokenizer's own for whole texts."""

from __future__ import annotations

import os
import random
from pathlib import Path

from amicus.llm.token_store import WordEncoder

PIECES = [*"abXY09éßΣИ中", *",.;:!?%#&$*'\"-<>|", " ", "\n", "\t", " ", "'s", "'ll", "́", "̇", "̸", "İ", "ड़", "שׂ", "ẞ"]


def test_ids_of_words_are_those_of_the_whole_text():
    encoder = WordEncoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())
    assert encoder.by_word
    rng = random.Random(2)
    texts = ["TARİHİ, bugün", "İKİNCİ!", "कड़, x", "ששׂ,"]
    texts += ["".join(rng.choices(PIECES, k=rng.randrange(14))) for _ in range(20_000)]
    assert [t for t in texts if encoder.encode(t) != encoder._encode(t)] == []
