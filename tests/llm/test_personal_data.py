"""Test PII detection and masking. All addresses and numbers in this file are synthetic."""

import hashlib
import re
import time

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinefold.llm.personal_data import find_personal_data, find_spans, mask
from cinefold.llm.queries import personal_data_report
from cinefold.llm.transducers import OBFUSCATION_HINT_PATTERN
from tests.compare import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, documents, load_sample_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "jane [at] example [dot] org"),
    ("email", "jane dot roe at mail dot example dot org"),
    ("email", "jane(AT)example.org"),
    ("email", "jаne＠ex​ample.org"),
    ("ip", "192[.]0[.]2[.]44"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "１９２．０．２．７"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "٤١١١ ١١١١ ١١١١ ١١١١"),
    ("phone", "plus one five five five zero one zero zero"),
    ("phone", "+33 un deux trois quatre cinq six un"),
    ("phone", "+49 fünf fünf FÜNF null eins null null"),
]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + i % 2)))) for i, digit in enumerate(digits)
        )
        return (
            kind == "email"
            or (
                kind == "ip"
                and all(int(octet) <= 255 for octet in candidate.split("."))
            )
            or (kind == "card" and 16 <= len(digits) <= 19 and luhn_sum % 10 == 0)
            or (kind == "phone" and 8 <= len(digits) <= 15)
        )

    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


TEXT_FRAGMENTS = [*"a_@. -(é", "a@b.c", "+1", "1.2", "256", "007", "4111", "1111 "]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, " dot ", "one", "[at]"]), max_size=25
    ).map("".join)
)
def test_unobfuscated_spans_match_reference(text):
    assert [
        span[:3] for span in find_spans(text) if not span.disguised
    ] == reference_spans(text)


@pytest.mark.parametrize(("kind", "disguise"), OBFUSCATED_PII)
def test_obfuscated_span_maps_to_original_offsets(kind, disguise):
    text = f"ﬁrst 🎬 two words: {disguise}, and more"
    [span] = find_spans(text)
    assert (span.kind, text[span.start : span.end], span.disguised) == (
        kind,
        disguise,
        True,
    )
    assert pc.match_substring_regex(
        pa.scalar(disguise), OBFUSCATION_HINT_PATTERN
    ).as_py()


@pytest.mark.parametrize(
    "text",
    [
        "find us at example.org",
        "look at the dot com years",
        "one or two of the three",
        "the host at 300.1.1.1",
        "411111111111111 un jour",
    ],
)
def test_no_false_positives_in_ordinary_prose(text):
    assert find_spans(text) == []


def test_partially_obfuscated_email_is_fully_masked():
    text = "write to jane dot roe@example.org or +1 555 0100 99 one day"
    assert [span.disguised for span in find_spans(text)] == [True, False, False]
    assert mask(text, find_spans(text)) == "write to [EMAIL] or [PHONE] one day"


def test_long_repetitive_input_takes_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", " ", "1.", "a@", " at b"):
        find_spans("+1" + fragment * 50_000)
    assert time.process_time() - start_time < 10


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, f"see {text}!") for n, (_, text) in enumerate(OBFUSCATED_PII)),
    ]
    expected = [
        (n, f"see [{kind.upper()}]!") for n, (kind, _) in enumerate(OBFUSCATED_PII)
    ]
    expected += make_edge_case_rows()
    result_df = find_personal_data(documents(spark, rows))
    assert_same_rows(
        result_df.drop("spans"), [{"doc_id": n, "text": text} for n, text in expected]
    )
    assert find_personal_data(documents(spark, [])).collect() == []


def test_report_on_sample(spark, sample_dir):
    def build_expected_row(doc_id: int, text: str) -> dict:
        spans = reference_spans(text or "")
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = {
            f"n_{kind}": [span[0] for span in spans].count(kind)
            for kind in REFERENCE_PATTERNS
        }
        digest = hashlib.sha256(serialised.encode()).hexdigest()
        return dict(
            counts, doc_id=doc_id, base_sha256=digest, spans=serialised, n_disguised=0
        )

    expected = [build_expected_row(*row) for row in load_sample_rows(sample_dir)]
    assert_same_rows(personal_data_report(spark, sample_dir), expected)
