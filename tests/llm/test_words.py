"""Tests vectorized word splitting and hashing against plain Python."""

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.llm.words import Words, ngram_hashes, range_hashes

TEXTS = st.lists(st.text("abé \n\t\x0b.1 🎬\0", max_size=60), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_match_regex_tokenization(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    for words, pattern in (
        (Words.between_spaces(sliced), r"[^\x20\x09-\x0D]+"),
        (Words.of_letters(sliced), r"\p{L}+"),
        (Words.of_letters(sliced, digits=True), r"[\p{L}\p{N}]+"),
    ):
        expected = [regex.findall(pattern, text) for text in texts]
        flattened = sum(expected, [])
        assert words.strings().to_pylist() == flattened
        assert words.counts.tolist() == list(map(len, expected))
        assert words.spaced()[0].decode() == "".join(word + " " for word in flattened)
        hashes = words.hashes().tolist()
        assert (
            len(set(zip(flattened, hashes))) == len(set(flattened)) == len(set(hashes))
        )


def test_ngram_hashes_are_position_independent():
    hashes = Words.between_spaces(pa.array(["a b c x a b c b a"])).hashes()
    starts = np.arange(7)
    for digests in (ngram_hashes(hashes, 3), range_hashes(hashes, starts, starts + 3)):
        assert digests[0] == digests[4] and len(set(digests.tolist())) == 6
