import random

import pytest

from paytally.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from paytally.llm.licenses import scan_licenses
from tests.llm.corpora import (
    tokenize_alphanumeric,
    collect_by_id,
    documents,
    generate_text,
    with_edge_case_rows,
)
from tests.support import to_multiset, get_physical_plan


def labels(spark, *texts: str) -> list[set[str]]:
    results = collect_by_id(scan_licenses(documents(spark, list(enumerate(texts)))))
    return [{match.label for match in results[id].matches} for id in range(len(texts))]


def test_phrase_positions_match_brute_force(spark):
    vocabulary = "CC by cc-BY general Public license: General_Public all rights reserved. éall x".split()
    rows = with_edge_case_rows(
        " ".join(random.Random(n).choices(vocabulary, k=8 * n)) for n in range(40)
    )
    rows.append((50, "All rights reserved. " * 20_000))
    expected = []
    for id, text in rows:
        words = tokenize_alphanumeric(text)
        phrases = [
            (phrase.label, tokenize_alphanumeric(phrase.notice)) for phrase in PHRASES
        ]
        matches = [
            (label, start)
            for start in range(len(words))
            for label, phrase in phrases
            if words[start : start + len(phrase)] == phrase
        ]
        expected.append((id, len(words), *matches))
    actual = [
        (
            row.doc_id,
            row.n_words,
            *[(m.label, m.start) for m in row.matches if m.template < 3],
        )
        for row in scan_licenses(documents(spark, rows)).collect()
    ]
    assert to_multiset(*actual) == to_multiset(*expected)


def test_detects_every_notice_embedded_in_text(spark):
    label_sets = labels(
        spark,
        *[
            f"{generate_text(1, 9)}\n{template.notice.upper()} {generate_text(2, 9)}"
            for template in NOTICES
        ],
    )
    assert all(
        template.label in label_set for template, label_set in zip(NOTICES, label_sets)
    )


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    assert labels(
        spark,
        "Permission is hereby granted, entirely free of charge, to anyone obtaining a copy of this "
        "software and associated documentation files",
        "Permission is hereby granted, for a fee, to any person obtaining a copy of this software "
        "and associated documentation files",
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 1.1",
        "This work is licensed under the GNU General Public License, version 3.",
        "The Apache helicopter needs a license. Version 2.0 is licensed under other rules.",
    ) == [{"mit"}, set(), {"apache-2.0"}, set(), {"gpl", "gpl-3.0"}, set()]


def test_scan_plan_has_no_shuffle_or_python_udf(spark):
    plan = get_physical_plan(
        scan_licenses(spark.range(9).selectExpr("id doc_id", "string(id) text"))
    )
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("short", "copyleft")])
