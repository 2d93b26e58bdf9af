"""Shuffle tests for joining lines on their SimHash blocks, using synthetic text."""

from cinefold.llm.line_blocks import (
    LineLikeness,
    find_candidates,
    compute_line_simhashes,
)
from cinefold.llm.lines import distinct_lines, extract_normalised_lines
from tests.llm.corpora import documents, edited, generate_text


def test_singleton_blocks_are_not_shuffled(sieving, shuffles):
    texts = [generate_text(n, 40) for n in range(300)]
    texts.append(edited(texts[0], 7))
    lines_df = distinct_lines(
        extract_normalised_lines(documents(sieving, enumerate(texts)))
    )
    candidates = find_candidates(
        compute_line_simhashes(lines_df, LineLikeness()), LineLikeness()
    )
    assert candidates.pairs.count() == 1
    row_counts = [
        shuffle.rows
        for shuffle in shuffles
        if {"bucket", "parity"} <= {*shuffle.columns}
    ]
    assert 0 < sum(row_counts) < len(texts)
