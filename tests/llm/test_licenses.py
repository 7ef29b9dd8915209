"""Test license notice detection and SPDX expression evaluation."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import assert_columns_preserved, documents
from tidecast.llm.license_expressions import evaluate, to_postfix
from tidecast.llm.licenses import scan_licenses


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("a or b and c with d", "a b c d with and or"),
        ("(a or b) and c", "a b or c and"),
        ("a and b and c applies to this file", "a b and c and"),
        ("((a)))", "a"),
    ],
)
def test_operator_precedence(expression, postfix):
    assert to_postfix(expression) == postfix.split()


@pytest.mark.parametrize(
    ("expression", "families", "restriction"),
    [
        ("mit or gpl-3.0-or-later", {"mit", "gpl"}, 0.2),
        ("mit and gpl-2.0+", {"mit", "gpl"}, 0.6),
        ("cc0-1.0 or mit and cc-by-nc-sa-4.0", {"cc0", "mit", "cc-by-nc"}, 0.0),
        ("(cc0-1.0 or mit) and cc-by-nc-sa-4.0", {"cc0", "mit", "cc-by-nc"}, 0.8),
        ("gpl-2.0-only with classpath-exception-2.0", {"gpl"}, 0.4),
        ("gpl-2.0-only with font-exception-2.0", {"gpl"}, 0.6),
        ("licenseref-mine", {"unknown"}, 0.9),
        ("(mit or isc) with x", {"unknown"}, 0.9),
        ("(mit", {"unknown"}, 0.9),
        ("mit or\nisc", {"unknown"}, 0.9),
    ],
)
def test_evaluate_returns_families_and_restriction(expression, families, restriction):
    assert evaluate(expression) == (families, restriction)


@given(st.lists(st.sampled_from(["mit", "gpl", "or", "and", "with", "(", ")"])))
def test_evaluate_handles_arbitrary_token_sequences(tokens):
    assert 0 <= evaluate(" ".join(tokens)).restriction <= 1


def test_detects_license_notices(spark):
    cases = {
        "CC-BY, cc\n_by! acc by cc byé": (8, [0, 2], ["cc-by"], 0.2),
        "GNU Lesser General Public License": (5, [1, 2], ["gpl", "lgpl"], 0.4),
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0) */": (
            9,
            [1],
            ["gpl", "mit"],
            0.2,
        ),
        "spdx-license-identifier: ISC\nSPDX-License-Identifier:": (
            7,
            [0, 4],
            ["isc", "unknown"],
            0.9,
        ),
        "x " * 1_000_000
        + "All rights reserved.": (1_000_003, [1_000_000], ["reserved"], 1.0),
        "": (0, [], [], 0.0),
        None: (0, [], [], 0.0),
    }
    rows = scan_licenses(
        documents(spark, [(None, text) for text in cases for _ in range(2)])
    ).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        positions = [notice.word for notice in row.notices]
        assert (row.n_words, positions, row.licenses, row.restriction) == cases[
            row.text
        ]
    assert_columns_preserved(rows)


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
