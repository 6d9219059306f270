"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from txrisk.llm.deobfuscation import standard_transducers
from txrisk.llm.personal_data import PII_KINDS, find_spans, mask_personal_data
from txrisk.llm.queries import personal_data_spans

PLAIN_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def transducers():
    return standard_transducers()


def find_plain_spans(text):
    spans = []
    for kind, pattern in PLAIN_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = "".join(
                str(int(digit) << index % 2) for index, digit in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 13 <= len(digits) <= 19
                    and sum(map(int, luhn)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return spans


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "jane [at] example [dot] org"),
        ("email", "jane dot doe at mail dot example dot org"),
        ("email", "jane(AT)example.org"),
        ("email", "jаne​＠exаmple．org"),
        ("email", "jane_at_example_dot_org"),
        ("email", "&#106;ane&#x40;example&period;or&#103;"),
        ("ip", "192[.]0[.]2[.]seven"),
        ("ip", "one nine two dot zero dot two dot One-Four"),
        ("phone", "plus one two zero two five five five zero one four three"),
        ("ip", "１９２ dot 0 dot 2 dot ٧"),
        ("card", "four one one one " + "1111-" * 2 + "one ONE 𝟏 one"),
        ("phone", "＋one (two zero two) five five five‑0143"),
    ],
)
def test_obfuscated_pii_spans_map_to_source_offsets(transducers, kind, disguised):
    text = f"😀 so­me [dot] text, nine: {disguised}; and (at) more"
    spans = [span for span in find_spans(text, transducers) if span.disguised]
    assert [(span.kind, text[span.start : span.end]) for span in spans] == [
        (kind, disguised)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at noon, on the dot of one.",
        "One or two of the nine left at 5.30, for version 1.2.3.",
        "Two plus two is four, plus 100 000 000 more; see look_at_this.py &#0; &#9999999; R&D;",
        "Someone wrote 4111 1111 1111 1112 and 256.1.1.1 and +1 234.",
    ],
)
def test_no_false_positives_in_ordinary_text(transducers, text):
    assert find_spans(text, transducers) == []


def test_plain_spans_match_reference_regexes(transducers):
    rng, seen_kinds = random.Random(0), set()
    parts = [
        *"0125..  -+@_a(",
        "4111",
        "1111",
        "b.c",
        "1.2",
        "0255",
        " one ",
        "[at]",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=25))
        actual = [
            span[:3] for span in find_spans(text, transducers) if not span.disguised
        ]
        assert actual == find_plain_spans(text), text
        seen_kinds.update(kind for kind, _, _ in actual)
    assert seen_kinds == set(PII_KINDS)


def test_sample_corpus_spans_match_reference_regexes(spark, sample_dir):
    actual = collect_by_id(personal_data_spans(spark, sample_dir))
    for row in read_table_rows(sample_dir):
        spans = find_plain_spans(row["text"])
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        assert actual.pop(row["doc_id"]) == {
            "doc_id": row["doc_id"],
            **{
                f"n_{kind}": sum(span[0] == kind for span in spans)
                for kind in PII_KINDS
            },
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
            "spans": serialized_spans,
        }
    assert not actual


def test_masking_merges_overlapping_spans_and_preserves_edge_case_texts(spark):
    long_runs = (
        "@ " + "a" * 2_000_000 + " " + "7" * 2_000_000 + ".1.1 +1" + " at x" * 50_000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        long_runs + " 10.0.0.1",
        "to jоhn@10.0.0.1 or +1 202 555 0143!",
    ]
    actual = collect_by_id(
        mask_personal_data(with_conflicting_columns(create_documents_df(spark, texts)))
    )
    expected = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        long_runs + " <IP>",
        "to <EMAIL> or <PHONE>!",
    ]
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == expected


def test_masking_handles_duplicate_ids_null_ids_and_empty_input(spark):
    assert (
        mask_personal_data(
            create_documents_df(spark, [(1, "a"), (1, "a"), (None, "a")])
        ).count()
        == 3
    )
    assert mask_personal_data(create_documents_df(spark, [])).collect() == []
