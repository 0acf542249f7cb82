import re

import pytest

from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickmill.llm.license_templates import TEMPLATES, UNKNOWN_LICENSE
from wickmill.llm.licenses import with_licenses


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:]))


def test_pruned_dice_scores_match_brute_force(spark):
    template_words = [template.split() for _, template in TEMPLATES]
    texts = [
        re.sub(r"[.!?]", " ", " ".join(words[start:] + ["and", "more"][:n_extra]))
        for words in template_words
        for start, n_extra in (
            (0, 0),
            (1, 2),
            (len(words) // 3, 0),
            (len(words) // 2, 1),
        )
    ]
    actual = collect_by_id(with_licenses(documents(spark, enumerate(texts))), "dice")
    template_bigrams = [bigrams(template) for _, template in TEMPLATES]
    for doc_id, doc_bigrams in enumerate(map(bigrams, texts)):
        max_dice = max(
            2 * len(doc_bigrams & other) / (len(doc_bigrams) + len(other))
            for other in template_bigrams
        )
        assert actual[doc_id] == pytest.approx(max_dice if max_dice >= 0.8 else 0)


def test_detects_notices_as_lines_sentences_and_wrapped_paragraphs(spark):
    gpl_header = next(template for name, template in TEMPLATES if name == "GPL-2.0")
    bsd_clauses = next(
        template for name, template in TEMPLATES if name == "BSD-3-Clause"
    )
    commented_header = "\n".join(f"# {line}" for line in gpl_header.splitlines())
    spaced_clauses = re.sub(r" (\d\. )", r"\n\n\1", bsd_clauses)
    cases = {
        f"{generate_text(50)}\nLicensed under CC BY-NC 4.0.\n{generate_text(50)}": [
            "CC-BY-NC-4.0"
        ],
        f"{generate_text(50)}. RELEASED UNDER THE *MIT* LICENCE! {generate_text(9)}": [
            "MIT"
        ],
        f"# {generate_text(40)}\n#\n{commented_header}\n#\n{generate_text(90)}": [
            "GPL-2.0"
        ],
        f"{generate_text(90)}\n\n{spaced_clauses}\n\n{generate_text(90)}": [
            "BSD-3-Clause"
        ],
        "Licensed under the MIT License\nLicensed under the ISC License\n"
        * 2: ["ISC", "MIT"],
        "Her license was under review, and all the seats were reserved.": [],
    }
    result_df = with_licenses(documents(spark, enumerate(cases)))
    assert collect_by_id(result_df, "license_matches.license") == dict(
        enumerate(cases.values())
    )


def test_detects_notices_in_wrapped_sentences_credits_and_footers(spark):
    gpl_notice = "licensed under the GNU General Public License"
    cases = {
        f"{generate_text(30)}. Released under\nthe MIT License. {generate_text(30)}": [
            "MIT"
        ],
        "Photo by Kim Doe, licensed under CC BY-SA 4.0, cropped to fit": [
            "CC-BY-SA-4.0"
        ],
        "Home | Shop | All rights reserved | Contact us": [
            "LicenseRef-All-Rights-Reserved"
        ],
        f"{generate_text(20)}; {gpl_notice}, version 3, {generate_text(20)}": [
            "GPL-3.0"
        ],
        f"{generate_text(20)}, {gpl_notice}, either version 3 or {generate_text(20)}": [],
    }
    result_df = with_licenses(documents(spark, enumerate(cases)))
    assert collect_by_id(result_df, "license_matches.license") == dict(
        enumerate(cases.values())
    )


def test_detects_notices_inside_longer_clauses(spark):
    cases = {
        "This software is released under the MIT License.": ["MIT"],
        f"{generate_text(40)} licensed under CC BY-NC-SA 4.0 {generate_text(40)}": [
            "CC-BY-NC-SA-4.0"
        ],
        "It is released under the MIT License or licensed under the ISC License": [
            "ISC",
            "MIT",
        ],
        f"This project is licensed under the terms of the {generate_text(9)}": [],
        f"{generate_text(40)} she read about the MIT License {generate_text(40)}": [],
    }
    result_df = with_licenses(documents(spark, enumerate(cases)))
    assert collect_by_id(result_df, "license_matches.license") == dict(
        enumerate(cases.values())
    )


def test_requires_matching_license_name_and_ignores_negated_notices(spark):
    prefix = "This project is licensed under the terms of"
    unknown_names = (
        "the proprietary license",
        "the GPL license",
        "the EULA",
        "CC BY 3.0",
    )
    cases = {f"{prefix} {name}.": [UNKNOWN_LICENSE] for name in unknown_names} | {
        "This code is not released under the MIT License.": [],
        "It isn't licensed under CC BY 4.0 but released under the ISC License": ["ISC"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "Our project is licensed under the terms of the MIT License": ["MIT"],
    }
    result_df = with_licenses(documents(spark, enumerate(cases)))
    assert collect_by_id(result_df, "license_matches.license") == dict(
        enumerate(cases.values())
    )


def test_handles_edge_case_rows_without_shuffle_or_python_udf(spark, capsys):
    docs_df = documents(spark, make_edge_case_rows("All rights reserved."))
    result_df = with_licenses(
        with_conflicting_columns(docs_df, "license", "license_matches")
    )
    expected = dict.fromkeys((901, 902, None), ("LicenseRef-All-Rights-Reserved", 1))
    assert collect_by_id(result_df, "license", "dice") == expected | dict.fromkeys(
        (903, 904, 905), (None, 0)
    )
    result_df.explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
