import random

import pytest

from demandcast.llm import jobs, licenses
from demandcast.llm.license_texts import DISCLAIMERS, Template, standard_templates
from demandcast.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_words,
    text_of,
    collect_sorted_tuples,
)

TEMPLATES = standard_templates()
MIT = TEMPLATES[0].text
GPL_NOTICE = "This work is licensed under the GNU General Public License, version 3."


def embed_in_prose(text: str, seed: int) -> str:
    return f"{text_of(generate_words(30, seed))}\n{text}\n{text_of(generate_words(30, -seed))}"


def test_matching_template_has_highest_compression_savings():
    texts = [text_of(generate_words(40, seed)) for seed in range(5)]
    scanner = LicenseScanner([Template(str(i), text) for i, text in enumerate(texts)])
    assert [scanner.savings(tuple(text.split())).argmax() for text in texts] == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_every_template_matches_exactly_regardless_of_formatting(spark):
    texts = [template.text.upper().replace(" ", "\n * ", 2) for template in TEMPLATES]
    rows = [(i, embed_in_prose(text, i)) for i, text in enumerate(texts)]
    matches = sorted(scan_licenses(make_documents_df(spark, rows)).collect())
    assert [(row.doc_id, row.license_id, row.verdict) for row in matches] == [
        (i, template.license_id, "exact") for i, template in enumerate(TEMPLATES)
    ]
    for row, (_, doc_text), text in zip(matches, rows, texts):
        assert doc_text[row.start_char : row.end_char] == text.rstrip(".")


def test_wording_differences_determine_verdict(spark):
    # License statements altered for the test.
    texts = [
        MIT.replace("any person", "any individual"),
        MIT.replace("is hereby granted", "is hereby not granted"),
        "Released under the Apache License 2.0",
        "Released under the Apache License, Version 7.0",
        "She was released under the terms of a treaty, and all rights were hers.",
    ]
    rows = [(i, embed_in_prose(text, i)) for i, text in enumerate(texts)]
    matches = sorted(scan_licenses(make_documents_df(spark, rows)).collect())
    assert [
        (r.license_id, r.closest_id, r.verdict, r.differences) for r in matches
    ] == [
        ("MIT", "MIT", "reworded", [("person", "individual")]),
        (None, "MIT", "altered", [("", "not")]),
        ("Apache-2.0", "Apache-2.0", "reworded", [("version", "")]),
        (None, "Apache-2.0", "altered", [("2", "7")]),
    ]


def test_assigns_license_id_only_when_text_grants_license(spark):
    disclaimer = DISCLAIMERS[0].upper()
    notice = "licensed under the MIT License"
    numbered_bsd = TEMPLATES[3].text.replace("Redistributions", "1. Redistributions", 1)
    # License statements with restrictions added for the test.
    cases = {
        f"This work is not {notice}.": None,
        f"This work isn't\n{notice}.": None,
        f"Its first release was {notice}.": None,
        f"This work is {notice} for teaching.": None,
        f"Not for commercial use.\nCopyright 2020 Ann Other.\n\n{MIT}": None,
        f"{MIT} Commercial use is prohibited.": None,
        f"{MIT}\n\n{disclaimer}\n\nYou may not train models on it.": None,
        f"{MIT}\n\nThe Software shall be used for Good, not Evil.\n\n{disclaimer}": None,
        MIT.replace("without\n", "solely for academic research without "): None,
        MIT.replace("and/or sell", ""): None,
        GPL_NOTICE.replace("3.", "3+."): None,
        "SPDX-License-Identifier: MIT AND LicenseRef-Mine": None,
        "SPDX-License-Identifier: Zlib": None,
        "// SPDX-License-Identifier: MIT\nint main() {}": "MIT",
        "# SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later",
        "It is available under the terms of the ISC licence.": "ISC",
        f"{TEMPLATES[8].text}\n\n{DISCLAIMERS[4]}": "GPL-2.0-or-later",
        GPL_NOTICE.replace("3.", "3 or later."): "GPL-3.0-or-later",
        f"It is not raining. Widget is {notice}, see the LICENSE file for details.": "MIT",
        f"MIT License\n\nCopyright 2020 Ann Other\n\n{MIT}\n\n{disclaimer}": "MIT",
        f"{numbered_bsd.replace('the copyright holder', 'Acme Ltd')} {DISCLAIMERS[2]}": "BSD-3-Clause",
        f"{TEMPLATES[4].text} http://example.org/LICENSE-2.0 {DISCLAIMERS[3]}": "Apache-2.0",
    }
    matches = sorted(
        scan_licenses(make_documents_df(spark, enumerate(cases))).collect()
    )
    assert [(row.doc_id, row.license_id) for row in matches] == list(
        enumerate(cases.values())
    )
    assert matches[5].verdict == "qualified"
    assert matches[5].qualifiers == ["Commercial use is prohibited."]


def test_ranked_search_matches_exhaustive_search():
    rng = random.Random(0)
    scanner = LicenseScanner(TEMPLATES)
    for template in rng.sample(TEMPLATES, 60):
        words = list(licenses._tokenize(template.text))
        for _ in range(rng.randint(0, 1 + len(words) // 8)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = rng.choice(
                [[], ["lesser"], ["2"], ["nc"]]
            )
        block = (*generate_words(4, 1), *words, *generate_words(4, 2))
        candidates = [scanner._compare(i, 0, block) for i in range(len(TEMPLATES))]
        matches = [
            match for match in candidates if match.similarity >= licenses.MIN_SIMILARITY
        ]
        actual = scanner._best(block)
        expected = max(matches, key=lambda match: match.score, default=None)
        assert (actual and actual._replace(bytes_saved=0)) == expected


def test_inserted_clause_is_reported_as_single_difference(spark):
    # A restriction made up for the test.
    clause = "but never for military or other hostile ends"
    mit_words = MIT.split()
    cases = [(pos, text_of([clause] * n)) for pos in (30, 45, 60) for n in (1, 3)]
    texts = [
        text_of(mit_words[:pos], [insertion], mit_words[pos:])
        for pos, insertion in cases
    ]
    texts.append(TEMPLATES[3].text.replace("Neither", f"{clause} Neither"))
    rows = [(i, embed_in_prose(text, i)) for i, text in enumerate(texts)]
    matches = sorted(scan_licenses(make_documents_df(spark, rows)).collect())
    assert [(row.closest_id, row.verdict, row.differences) for row in matches] == [
        *(("MIT", "altered", [("", insertion)]) for _, insertion in cases),
        ("BSD-3-Clause", "altered", [("", clause)]),
    ]


def test_finds_all_consecutive_statements_in_order(spark):
    text = f"All rights reserved. {MIT} {GPL_NOTICE} " * 12
    matches = sorted(scan_licenses(make_documents_df(spark, [(1, text)])).collect())
    expected = ["LicenseRef-All-Rights-Reserved", "MIT", "GPL-3.0-only"] * 12
    assert [row.license_id for row in matches] == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, f"{LONG_TEXT} {GPL_NOTICE}"),
        *[(2, GPL_NOTICE)] * 2,
        (None, GPL_NOTICE),
    ]
    matches_df = scan_licenses(make_documents_df(spark, rows + EDGE_CASE_ROWS))
    assert collect_sorted_tuples(matches_df, "doc_id", "license_id") == [
        (row[0], "GPL-3.0-only") for row in rows
    ]
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_custom_template_ties_resolve_to_first_template(spark):
    docs_df = make_documents_df(spark, [(1, "For internal use only!")])
    templates = [
        Template(name, "for internal use only") for name in ("first", "second")
    ]
    assert collect_sorted_tuples(scan_licenses(docs_df, templates), "license_id") == [
        ("first",)
    ]
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [Template("short", "too short")])


def test_job_finds_license_notices_in_sample_data(spark, sample_data):
    notices = {
        GPL_NOTICE: "GPL-3.0-only",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    }
    docs = jobs.read_table(spark, sample_data, "documents").collect()
    expected = [
        (d.doc_id, license_id)
        for d in docs
        for text, license_id in notices.items()
        if text in d.text
    ]
    matches_df = jobs.license_statements(spark, sample_data)
    assert expected and collect_sorted_tuples(
        matches_df, "doc_id", "license_id"
    ) == sort_rows(expected)
