"""Test license detection on synthetic texts."""

from collections import Counter
from random import Random

import pytest

from logwright.llm.license_templates import NOTICES, Template
from logwright.llm.licenses import find_licenses, license_report
from tests.llm.corpus import documents, edge_case_rows, prose
from tests.support import values

MIT_NOTICE_TEXT = next(template.text for template in NOTICES if template.label == "mit")


def test_counts_every_license_name_occurrence(spark):
    expected = {
        "CC BY cc-by cc_by": (6, 3, 0, 4, "cc-by", "cc-by", 1.0),
        "cc cc by by": (4, 1, 1, 1, "cc-by", "cc-by", 1.0),
        "The MIT\nLicense, or (GNU General Public License)": (
            8,
            2,
            1,
            4,
            "gpl,mit",
            "gpl,mit",
            1.0,
        ),
        "under CC BY-NC 4.0": (6, 1, 1, 1, "cc-by", "cc-by,cc-by-nc", 1.0),
        "GNU Lesser General Public License": (5, 0, None, None, "", "lgpl", 1.0),
        "gnu general public x general public license": (7, 0, None, None, "", "", 0.0),
        "permit license, apache licensed, apache license, MİT license, cc": (
            8,
            0,
            None,
            None,
            "",
            "",
            0.0,
        ),
        prose(Random(1), 30_000)
        + " Apache License": (30_002, 1, 30_000, 30_000, "apache", "apache", 1.0),
        None: (0, 0, None, None, "", "", 0.0),
    }
    actual = values(license_report(documents(spark, enumerate(expected))))
    assert actual == [(doc_id, *row) for doc_id, row in enumerate(expected.values())]


def test_matches_edited_notices_across_alignment_diagonals(spark):
    tokens = MIT_NOTICE_TEXT.split()
    variants = [
        ["intro"] * 3 + tokens + ["outro"] * 3,
        tokens[:8] + ["and", "gladly"] + tokens[8:],
        ["intro"]
        + tokens[:8]
        + tokens[9:18]
        + ["any", "more"]
        + tokens[18:]
        + ["outro"],
        tokens[:10] + ["getting"] + tokens[11:],
        tokens + tokens,
        tokens[2:],
        tokens[:13],
        tokens[14:] + tokens[:14],
    ]
    spans_df = find_licenses(documents(spark, enumerate(map(" ".join, variants))))
    assert len(tokens) == 29
    assert values(spans_df, "key.doc_id", "label", "start", "end", "similarity") == [
        (0, "mit", 3, 32, 1.0),
        (1, "mit", 0, 31, 29 / 31),
        (2, "mit", 1, 31, 27 / 30),
        (3, "mit", 0, 29, 28 / 29),
        (4, "mit", 0, 29, 1.0),
        (4, "mit", 29, 58, 1.0),
        (5, "mit", 0, 27, 27 / 29),
    ]


@pytest.mark.parametrize("label, length, most_added", [("mit", 29, 9), ("isc", 34, 11)])
def test_single_insertion_can_use_entire_edit_budget(spark, label, length, most_added):
    tokens = next(
        template.text for template in NOTICES if template.label == label
    ).split()
    texts = [
        " ".join(tokens[:14] + ["extra"] * num_added + tokens[14:])
        for num_added in range(most_added + 2)
    ]
    spans_df = find_licenses(documents(spark, enumerate(texts)))
    expected = [
        (num_added, label, 0, length + num_added, length / (length + num_added))
        for num_added in range(most_added + 1)
    ]
    assert (
        values(spans_df, "key.doc_id", "label", "start", "end", "similarity")
        == expected
    )


def test_low_threshold_template_distinguishes_long_insertion_from_repeated_notice(
    spark,
):
    tokens = [f"w{i}" for i in range(40)]
    variants = [
        tokens[:20] + ["extra"] * 40 + tokens[20:],
        tokens * 3,
        tokens[:35] + tokens,
    ]
    spans_df = find_licenses(
        documents(spark, enumerate(map(" ".join, variants))),
        [Template("a", " ".join(tokens), 0.5)],
    )
    assert values(spans_df, "key.doc_id", "start", "end", "similarity") == [
        (0, 0, 80, 0.5),
        *[(1, start, start + 40, 1.0) for start in (0, 40, 80)],
        (2, 0, 40, 35 / 40),
        (2, 35, 75, 1.0),
    ]


def test_each_notice_matches_only_its_own_template(spark):
    spans_df = find_licenses(
        documents(spark, enumerate(template.text for template in NOTICES)), NOTICES
    )
    assert values(spans_df, "key.doc_id", "template") == [
        (i, i) for i in range(len(NOTICES))
    ]


def test_matches_shortest_and_longest_templates(spark):
    tokens = [f"w{i}" for i in range(250)]
    transposed_text = " ".join(
        [*tokens[:200], tokens[201], tokens[200], *tokens[202:], "CC0"]
    )
    templates = [Template("a", "cc0"), Template("b", " ".join(tokens), 0.9)]
    spans_df = find_licenses(documents(spark, [(1, transposed_text)]), templates)
    assert values(spans_df, "label", "start", "similarity") == [
        ("a", 250, 1.0),
        ("b", 0, 248 / 250),
    ]


def test_report_has_one_row_per_edge_case_row(spark, like_a_cluster):
    rows = [*edge_case_rows(), *[(None, "MIT license")] * 2, (9, "cc by")]
    expected = [
        (doc_id, int(text in ("MIT license", "cc by"))) for doc_id, text, *_ in rows
    ]
    assert Counter(
        values(license_report(documents(spark, rows)), "doc_id", "n_base")
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert license_report(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "templates", [[], [Template("blank", "...")], [Template("loose", "a b c", 0.1)]]
)
def test_rejects_invalid_templates(spark, templates):
    with pytest.raises(ValueError):
        find_licenses(documents(spark, []), templates)
