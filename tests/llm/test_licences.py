"""Test licence detection against a brute-force comparison of every text segment with every template."""

import re
import textwrap

import pytest

from playgauge.llm.licence_templates import (
    APACHE_GRANT,
    BSD_DISCLAIMER,
    BSD_GRANT,
    BSD_THIRD_CLAUSE,
    GNU_GRANT,
    MIT_GRANT,
    MIT_TERMS,
    MPL_HEADER,
    TEMPLATES,
)
from playgauge.llm.licences import read_templates, scan_licences
from playgauge.llm.queries import document_licences
from tests.llm.corpora import make_dataframe, edge_case_rows, random_words, text
from tests.support import assert_same_rows, executed_plan, table


def bigrams(part):
    words = re.findall(r"[^\W_]+", part.lower())
    return set(zip(words, words[1:]))


def test_sample_licences_match_brute_force_without_python_udfs(spark, medium_dir):
    templates = [(name, bigrams(template_text)) for name, template_text in TEMPLATES]
    expected = []
    for row in table(medium_dir, "documents"):
        best_matches = []
        for part in map(
            bigrams, [row["text"], *row["text"].split("\n\n"), *row["text"].split("\n")]
        ):
            best_matches.append(
                min(
                    (-2 * len(part & t) / (len(part) + len(t)), -len(t), name)
                    for name, t in templates
                )
            )
        matches = sorted(match for match in best_matches if -match[0] >= 0.8)
        top_match = (matches[0][2], -matches[0][0]) if matches else (None, None)
        expected.append(
            (row["doc_id"], *top_match, sorted({name for _, _, name in matches}))
        )
    result = document_licences(spark, medium_dir)
    assert_same_rows(result, expected)
    assert len({row[1] for row in expected}) > 4
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(result)
    )


def test_detects_wrapped_commented_and_reworded_licences(spark):
    header = textwrap.indent(textwrap.fill(APACHE_GRANT, 60), "# ")
    filler = text(random_words(1, 300))
    rows = [
        (
            1,
            f"Copyright (c) 2019 Some Holder\n\n{textwrap.fill(MIT_GRANT)}\n\n{textwrap.fill(MIT_TERMS)}",
        ),
        (2, f"{header}\n#\n{filler}"),
        (
            3,
            f"{filler}\n© 2020 A Firm. ALL RIGHTS RESERVED\nreleased under the MIT licence",
        ),
        (4, "This text is licensed under the GNU General Public License, version 2."),
        (5, "We argued about the MIT License for an hour."),
    ]
    expected = [
        (1, "MIT", 1.0, ["MIT"]),
        (2, "Apache-2.0", 1.0, ["Apache-2.0"]),
        (3, "MIT", 1.0, ["LicenseRef-All-Rights-Reserved", "MIT"]),
        (4, "GPL-2.0", 2 * 8 / (11 + 8), ["GPL-2.0"]),
        (5, None, None, []),
    ]
    expected += [(doc_id, None, None, []) for doc_id, _ in edge_case_rows()]
    assert_same_rows(
        scan_licences(make_dataframe(spark, rows + rows[3:4] + edge_case_rows())),
        expected + expected[3:4],
    )


def test_distinguishes_bsd_2_clause_from_bsd_3_clause(spark):
    custom_clause = BSD_THIRD_CLAUSE.replace("the copyright holder", "A Firm")
    files = {
        2: [BSD_GRANT, BSD_DISCLAIMER],
        3: [BSD_GRANT, custom_clause, BSD_DISCLAIMER],
    }
    rows = [
        (n, "\n\n".join(["Copyright (c) 2020, A Firm", *paragraphs]))
        for n, paragraphs in files.items()
    ]
    result = scan_licences(make_dataframe(spark, rows)).select("doc_id", "licences")
    assert_same_rows(result, [(2, ["BSD-2-Clause"]), (3, ["BSD-3-Clause"])])


def test_detects_licences_embedded_in_other_text(spark):
    filler = text(random_words(1, 300))
    rows = [
        (1, "All rights reserved. Released under the MIT License."),
        (2, "\n\n".join([filler, BSD_GRANT, BSD_DISCLAIMER, filler])),
        (3, f"{filler}! {' '.join(MPL_HEADER.split())} {filler}"),
        (4, f"{filler}. Released under\nthe MIT License. {filler}"),
        (
            5,
            f"{filler}\n{textwrap.fill(GNU_GRANT.format(kind='General', version=3), 30)}\n{filler}",
        ),
    ]
    expected = [
        (1, "MIT", 1.0, ["LicenseRef-All-Rights-Reserved", "MIT"]),
        *[
            (i, name, 1.0, [name])
            for i, name in enumerate(
                ["BSD-2-Clause", "MPL-2.0", "MIT", "GPL-3.0"], start=2
            )
        ],
    ]
    assert_same_rows(scan_licences(make_dataframe(spark, rows)), expected)


def test_reads_templates_from_directory(spark, tmp_path):
    (tmp_path / "README.md").write_text("No template.")
    with pytest.raises(ValueError):
        read_templates(spark, str(tmp_path))
    # A fictional licence used only in this test.
    template_text = "Anyone may copy this café menu\non any day but Sunday."
    (tmp_path / "Menu-1.0.txt").write_text(template_text, encoding="utf-8")
    templates = read_templates(spark, str(tmp_path))
    assert templates == [("Menu-1.0", template_text)]
    assert (
        scan_licences(make_dataframe(spark, [(1, template_text.upper())]), templates)
        .first()
        .licence
        == "Menu-1.0"
    )


def test_length_filter_keeps_matches_at_dice_threshold(spark):
    rows = [
        (n_words, text([f"w{i}" for i in range(n_words)])) for n_words in (4, 5, 10, 11)
    ]
    result = scan_licences(
        make_dataframe(spark, rows), [("own", "w0 w1 w2 w3 w4 w5 w6")]
    )
    assert_same_rows(
        result.select("doc_id", "dice"), [(4, None), (5, 0.8), (10, 0.8), (11, None)]
    )
    with pytest.raises(ValueError):
        scan_licences(result, min_dice=0)
