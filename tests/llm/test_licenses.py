import random
import re
from collections import Counter

import pytest

from playledger.llm.license_expressions import evaluate, parse
from playledger.llm.licenses import BASE_NOTICES, scan_licenses
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, lowercase_ascii


def reference_base_features(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in BASE_NOTICES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_detection_matches_reference(spark):
    rng = random.Random(1)
    words = "MIT license Apache general public LICENSE permit é 2".split()
    separators = [" ", " ", "_", "\n* ", "", "\xa0"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators)
            for _ in range(rng.randint(0, 90))
        )
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "mit license mit license",
        "word " * 200_000 + "General Public License",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "MIT License")]
    actual = scan_licenses(create_documents_df(spark, rows)).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *reference_base_features(text)) for doc_id, text in rows
    )


def test_assigns_labels_and_scores_to_notices_and_spdx_tags(spark):
    # These notices are synthetic test data and do not apply to this repository.
    expected = {
        "no notice": ("", 0.5),
        "the GNU Lesser General Public License": ("gpl,lgpl", 0.6),
        "Licensed under CC BY-NC 4.0.": ("cc-by-nc", 0.1),
        "MIT License. All rights reserved.": ("mit,reserved", 0.0),
        "é /* SPDX-License-Identifier: (MIT OR GPL-2.0+) */": ("gpl,mit", 1.0),
        "SPDX-License-Identifier: MIT\nand more\n# SPDX-License-Identifier: AGPL-3.0-only": (
            "agpl,mit",
            0.3,
        ),
        "SPDX-License-Identifier: (MIT OR": ("unknown", 0.5),
        "SPDX-License-Identifier": ("unknown", 0.5),
    }
    docs_df = create_documents_df(spark, list(enumerate(expected)))
    assert [
        (row.labels, row.score) for row in sorted(scan_licenses(docs_df).collect())
    ] == list(expected.values())
    assert min(scan_licenses(docs_df, {"unknown": 0}).collect()).score == 0


@pytest.mark.parametrize(
    ("text", "postfix", "freedom"),
    [
        ("mit or gpl-2.0 and agpl-3.0", "mit gpl-2.0 agpl-3.0 and or", 1.0),
        ("(mit or gpl-2.0) and agpl-3.0 -->", "mit gpl-2.0 or agpl-3.0 and", 0.3),
        (
            "mit and gpl-2.0 with classpath-exception-2.0",
            "mit gpl-2.0 classpath-exception-2.0 with and",
            0.6,
        ),
        (
            "gpl-3.0 with font-exception-2.0 in prose",
            "gpl-3.0 font-exception-2.0 with",
            0.4,
        ),
        (
            "licenseref-own or cc-by-nc-sa-4.0.",
            "licenseref-own cc-by-nc-sa-4.0 or",
            0.5,
        ),
    ],
)
def test_parses_and_scores_expressions_with_operator_precedence(text, postfix, freedom):
    assert parse(text) == postfix.split()
    assert evaluate(parse(text))[0] == freedom


@pytest.mark.parametrize(
    "text",
    ["", "or mit", "mit and", "(mit", "()", "(a or b) with c", "a with b with c"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        parse(text)


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert evaluate(parse("(" * 50_000 + "mit" + ")" * 50_000)) == (1.0, {"mit"})


def test_empty_table(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_only_applicable_restrictions_lower_score(spark):
    # Synthetic file headers.
    expected = {
        "SPDX-License-Identifier: MIT OR CC-BY-NC-4.0": ("cc-by-nc,mit", 1.0),
        "SPDX-License-Identifier: MIT AND CC-BY-NC-4.0": ("cc-by-nc,mit", 0.1),
        "SPDX-License-Identifier: MIT CC BY-NC applies to the pictures": (
            "cc-by-nc,mit",
            0.1,
        ),
        "SPDX-License-Identifier: (MIT OR CC-BY-NC-4.0": ("cc-by-nc,unknown", 0.1),
        "All rights reserved.\nRedistribution and use in source and binary forms": (
            "bsd,reserved",
            1.0,
        ),
        "All rights reserved.\nSPDX-License-Identifier: GPL-2.0-only": (
            "gpl,reserved",
            0.4,
        ),
        "All rights reserved.\nSPDX-License-Identifier: LicenseRef-Own": (
            "reserved,unknown",
            0.0,
        ),
        "All rights reserved." + " word" * 20 + " MIT License": ("mit,reserved", 0.0),
    }
    reports_df = scan_licenses(
        create_documents_df(spark, list(enumerate(expected)))
    ).orderBy("doc_id")
    assert reports_df.select("labels", "score").collect() == list(expected.values())
