import textwrap

import pytest

from doorstep.llm import queries
from doorstep.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    CUE_PATTERN,
    TEMPLATES,
    Template,
)
from doorstep.llm.licenses import TOLERANCE, LicenseScanner, scan_licenses
from tests.llm.corpus import (
    create_documents_df,
    create_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key, collect_tuples

# All license notices in this file, modified or not, are test data; none applies to the file itself.
ONE_LINE_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def get_license_notice(license_id):
    return max(
        (template.wording for template in TEMPLATES if template.license == license_id),
        key=len,
    )


@pytest.fixture(scope="module")
def scanner():
    return LicenseScanner(TEMPLATES, CUE_PATTERN, TOLERANCE)


def test_detects_every_template_at_any_position(scanner):
    for i, template in enumerate(TEMPLATES * 3):
        prefix = generate_text(i % 7 * 31, i)
        suffix = generate_text(i % 5 * 47, i, "fr")
        text = f"{prefix}\n{template.wording}\n{suffix}"
        (finding,) = scanner.scan(text)
        assert (finding.license, finding.missing_words) == (template.license, [])
        assert finding.passage == text[finding.start : finding.stop] in template.wording
        assert finding.bytes_saved > 0


@pytest.mark.parametrize("line, name", ONE_LINE_NOTICES.items())
def test_detects_one_line_notice_in_short_text(scanner, line, name):
    for seed in range(200):
        text = f"{generate_text(seed % 25, seed)}.\n{line}"
        assert [finding.license for finding in scanner.scan(text)] == [name]


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            textwrap.indent(
                textwrap.fill(get_license_notice("MIT").upper(), 40), "   * "
            ),
            ["MIT"],
        ),
        (
            f"All rights reserved.\n{get_license_notice('BSD-3-Clause')}",
            [ALL_RIGHTS_RESERVED, "BSD-3-Clause"],
        ),
        (
            "Use it under the MIT licence or under the terms of the GPLv2.",
            ["MIT", "GPL-2.0"],
        ),
        (f"{get_license_notice('ISC')}\n" * 12, ["ISC"] * 12),
        ("All rights reserved. " * 500, [ALL_RIGHTS_RESERVED] * 500),
        ("This file is not licensed under the MIT License.", []),
        ("# This file is not\n# licensed under the MIT License.", []),
        ("Warranty? No. Released under the MIT License.", ["MIT"]),
        ("Stable: not\nReleased under the MIT License.", ["MIT"]),
        (get_license_notice("MIT").replace("is hereby", "is not"), []),
        (get_license_notice("GPL-3.0").replace("version 3", "version 7"), []),
        (
            "A driving license was checked with permission at MIT, where rights are reserved.",
            [],
        ),
        ("licen" + "s" * 5_000, []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_scan_handles_formatting_repetition_and_negation(scanner, text, expected):
    assert [finding.license for finding in scanner.scan(text)] == expected


def test_reports_missing_and_added_words(scanner):
    (finding,) = scanner.scan(
        get_license_notice("BSD-3-Clause").replace(
            "the copyright holder", "Example Ltd"
        )
    )
    assert finding.license == "BSD-3-Clause"
    assert finding.missing_words == ["copyright", "holder"]
    assert finding.added_words == ["example", "ltd"]


def test_query_detects_notices_and_does_not_flag_unrelated_documents(spark, small_dir):
    rows_by_id = collect_by_key(queries.document_licenses(spark, small_dir), "doc_id")
    texts = collect_tuples(
        queries.read_corpus_table(spark, small_dir), "doc_id", "text"
    )
    assert len(rows_by_id) == len(texts) and any(
        row.has_license for row in rows_by_id.values()
    )
    for doc_id, text in texts:
        declared_licenses = {
            name for line, name in ONE_LINE_NOTICES.items() if line in text
        }
        assert declared_licenses <= set(rows_by_id[doc_id].licenses.split())
        if "licen" not in text.lower() and "rights" not in text.lower():
            assert not rows_by_id[doc_id].has_license


def test_custom_templates(spark):
    docs = create_documents_df(
        spark, [(1, "Grüße. Shared on the terms of the House Pact!")]
    )
    templates = [Template("House", "on the terms of the House Pact")]
    (((finding,),),) = collect_tuples(
        scan_licenses(docs, templates, cues="pact"), "findings"
    )
    assert finding[:4] == ("House", 14, 44, "on the terms of the House Pact")
    with pytest.raises(ValueError, match="cue"):
        scan_licenses(docs, templates)


def test_edge_case_documents_and_empty_input(spark):
    assert (
        collect_tuples(
            scan_licenses(create_edge_case_documents(spark)), "findings", "licenses"
        )
        == [([], [])] * 9
    )
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
