"""Tests for detecting license texts and notices, including coverage and match offsets."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import queries
from holdfast.llm.license_templates import TEMPLATES, LicenseTemplate
from holdfast.llm.licenses import MIN_COVERAGE, TemplateIndex, align, scan_licenses
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text

MIT = TEMPLATES[0].text.split()
INDEX = TemplateIndex(TEMPLATES)
# Maps each notice in the test corpus to its license identifier.
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License": "MIT",
}


def find_license_matches(text):
    (matches,) = INDEX.matches([text], MIN_COVERAGE)
    return [
        (name, coverage, text[start:end]) for name, _, coverage, start, end in matches
    ]


def get_template_text(name, form):
    (text,) = (t.text for t in TEMPLATES if (t.license, t.form) == (name, form))
    return text


def test_each_template_matches_only_its_own_license():
    for template in TEMPLATES:
        reformatted = template.text.strip(".\n").upper().replace(" ", "\n * ")
        text = f"😀 {generate_text(1, 30)}. {reformatted}. {generate_text(2, 30)}"
        assert find_license_matches(text) == [(template.license, 1.0, reformatted)]


@pytest.mark.parametrize(
    ("name", "form", "ending"),
    [
        ("ISC", "text", "PERFORMANCE OF THIS SOFTWARE"),
        ("BSD-2-Clause", "text", "POSSIBILITY OF SUCH DAMAGE"),
        ("BSD-3-Clause", "text", "POSSIBILITY OF SUCH DAMAGE"),
        ("Unlicense", "text", "please refer to"),
        ("Apache-2.0", "text", "limitations under the License"),
        ("CC0-1.0", "text", "this CC0 or use of the Work"),
        ("MPL-2.0", "text", "defined by the Mozilla Public License, v. 2.0"),
        ("GPL-2.0", "text", "instead of this License"),
        ("GPL-3.0", "text", "why-not-lgpl.html"),
        ("LGPL-2.1", "text", "all there is to it"),
        ("LGPL-3.0", "text", "that version for the Library"),
        ("GPL-2.0", "header", "write to the Free Software Foundation, Inc"),
        ("AGPL-3.0", "header", "along with this program. If not, see"),
    ],
)
def test_full_license_match_extends_to_last_word(name, form, ending):
    text = f"{generate_text(1, 30)}\n{get_template_text(name, form)}\n{generate_text(2, 30)}"
    (((*match, _, end),),) = INDEX.matches([text], MIN_COVERAGE)
    assert match == [name, form, 1.0] and " ".join(text[:end].split()).endswith(ending)


def test_license_prefix_is_reported_as_excerpt():
    prefixes = {
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "ISC": get_template_text("ISC", "text").partition("THE SOFTWARE")[0],
        "BSD-3-Clause": get_template_text("BSD-3-Clause", "text").partition(
            "THIS SOFTWARE"
        )[0],
        "GPL-3.0": get_template_text("GPL-3.0", "header").partition(
            "This program is distributed"
        )[0],
    }
    actual = INDEX.matches(list(prefixes.values()), MIN_COVERAGE)
    assert [match[:2] for (match,) in actual] == [
        (name, "excerpt") for name in prefixes
    ]


def test_gnu_header_is_identified_by_its_grant_clause():
    mixed_header = get_template_text("GPL-3.0", "header").replace(
        "General", "Lesser General", 1
    )
    assert [name for name, *_ in find_license_matches(mixed_header)] == ["LGPL-3.0"]


def test_edited_license_matches_with_lower_coverage():
    edited = " ".join([*MIT[:30], "and", "so", "on", *MIT[30:60], "other", *MIT[70:]])
    ((name, coverage, span),) = find_license_matches(
        f"{generate_text(1, 20_000)} {edited} {generate_text(2, 9)}"
    )
    assert (name, span) == ("MIT", edited.rstrip("."))
    assert coverage == pytest.approx(1 - 10 / 163)


def test_ignores_fragments_and_near_misses():
    assert find_license_matches(" ".join(MIT[:60])) == []
    assert (
        find_license_matches(
            "Released under the Frobnitz License. Some rights reserved."
        )
        == []
    )
    assert INDEX.matches(["ends with all", "rights reserved"], MIN_COVERAGE) == [[], []]


def test_reports_every_occurrence():
    assert len(find_license_matches("All rights reserved. " * 500)) == 500
    assert [name for name, *_ in find_license_matches(". ".join(NOTICES))] == list(
        NOTICES.values()
    )


@given(
    *[st.lists(st.integers(0, 3), max_size=12)] * 2,
    st.integers(-3, 6),
    st.integers(0, 12),
)
@settings(deadline=None, database=None)
def test_alignment_is_optimal_within_band(template, text, diagonal, band):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            if abs(j - i - diagonal) <= band:
                match_score = scores[i][j] + (2 if a == b else -1)
                scores[i + 1][j + 1] = max(
                    0, match_score, scores[i][j + 1] - 1, scores[i + 1][j] - 1
                )
    assert align(template, text, diagonal, band).score == max(map(max, scores))


def test_rejects_template_too_short_to_fingerprint():
    with pytest.raises(ValueError, match="at least 3 words"):
        TemplateIndex([LicenseTemplate("X", "notice", "two words")])


def test_edge_case_rows_have_no_license(spark):
    actual = scan_licenses(documents(spark, EDGE_CASE_ROWS)).collect()
    assert [tuple(row) for row in actual] == [
        (doc_id, [], 0.0, []) for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_query_matches_substring_search(spark, corpus_dir, corpus_sql):
    results_by_id = {
        row.doc_id: row for row in queries.license_matches(spark, corpus_dir).collect()
    }
    for row in corpus_sql("FROM documents"):
        text, matches = row["text"], results_by_id.pop(row["doc_id"]).matches
        expected = {notice: name for notice, name in NOTICES.items() if notice in text}
        assert {
            text[m.start : m.end]: m.license for m in matches if m.coverage == 1
        } == expected
    assert not results_by_id
