"""Tests for licence detection. The notices here are synthetic test data and do not license anything."""

import random
import re

from pyspark.sql import functions as F

from reviewscope.llm.license_rules import RULES
from reviewscope.llm.license_scan import find_licenses, scan_licenses
from tests.comparing import assert_rows, get_executed_plan
from tests.llm import made_up

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "See the GNU Lesser General Public Licence v2.1": "lgpl-2.1",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nc-nd/3.0/": "cc-by-nc-nd",
    "Creative Commons Attribution - Pas d'Utilisation Commerciale": "cc-by-nc",
    "// SPDX-License-Identifier: MIT-0": "mit-0",
    "Dual: BSD 3-Clause or GPLv2": "bsd-3-clause,gpl-2.0",
    "Permission is hereby granted, free of charge,\nto any person obtaining a copy of this software": "mit",
    "© Example. All rights reserved. Tous droits réservés.": "all-rights-reserved",
    "This file is not licensed under the GNU GPL v3.": "",
    "It is not released under the MIT license.": "mit",
    "Submit license plates, mit freundlichen Grüßen, cc by mail": "",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", made_up.lower_ascii(text))


def make_random_notices(count: int) -> list[str]:
    rng = random.Random(0)
    parts = [
        *NOTICES,
        "apache",
        "mit",
        "license",
        "LICENSE",
        "general public",
        "version 2",
        "émit",
        "MİT",
    ]
    return [
        "".join(
            rng.choice(parts) + rng.choice([" ", "_", "\n", "", ", "])
            for _ in range(12)
        )
        for _ in range(count)
    ]


def test_assigns_most_specific_license_labels(spark):
    scanned = scan_licenses(made_up.make_df(spark, made_up.make_rows(list(NOTICES))))
    rows = scanned.orderBy("doc_id").collect()
    assert dict(zip(NOTICES, (row.labels for row in rows))) == NOTICES
    assert all(0 < row.score <= 1 for row in rows[:-3]) and {
        row.score for row in rows[-3:]
    } == {0}
    assert "Python" not in get_executed_plan(scanned)


def test_prefilter_and_overlap_suppression_match_brute_force(spark):
    texts, expected = make_random_notices(60), []
    for doc_id, text in enumerate(texts):
        padded = f" {' '.join(split_words(text))} "
        spans = [
            (
                padded.count(" ", 0, match.start()),
                padded.count(" ", 0, match.end()) - 1,
                rule.priority,
                rule_id,
            )
            for rule_id, rule in enumerate(RULES)
            for match in re.finditer(f" (?:{rule.pattern})(?= )", padded)
        ]
        for first, last, priority, rule_id in spans:
            outranked = any(
                rank > priority and start <= last and first <= end
                for start, end, rank, _ in spans
            )
            contained = any(
                rank == priority
                and start <= first
                and last <= end
                and (end - start > last - first or other < rule_id)
                for start, end, rank, other in spans
            )
            expected.append((doc_id, rule_id, first, last, outranked or contained))
    result = find_licenses(made_up.make_df(spark, made_up.make_rows(texts)))
    assert_rows(
        result.select("doc_id", "rule", "first_word", "last_word", "suppressed"),
        expected,
    )


def test_base_phrase_positions_match_brute_force_including_edge_cases(spark):
    rows = (
        made_up.make_edge_case_rows()
        + made_up.make_rows(make_random_notices(40) + ["mit license " * 5_000]) * 2
    )
    phrases = {
        "mit license": "mit",
        "apache license": "apache",
        "general public license": "gpl",
    }
    expected = []
    for row in rows:
        words = split_words(row["text"])
        ngrams = [
            (start, " ".join(words[start : start + size]))
            for size in (2, 3)
            for start in range(len(words) - size + 1)
        ]
        matches = {start: phrases[ngram] for start, ngram in ngrams if ngram in phrases}
        bounds = min(matches, default=None), max(matches, default=None)
        expected.append(
            (
                row["doc_id"],
                len(words),
                len(matches),
                *bounds,
                ",".join(sorted(set(matches.values()))),
            )
        )
    docs = made_up.add_conflicting_columns(made_up.make_df(spark, rows)).withColumn(
        "label", F.lit(1)
    )
    assert_rows([row[:6] for row in scan_licenses(docs).collect()], expected)
    assert scan_licenses(docs.limit(0)).count() == 0


def test_every_rule_pattern_requires_its_keyword():
    assert len(RULES) > 250
    for rule in RULES:
        required_pattern = re.sub(r"\(\?:[^()]*\)\?", " ", rule.pattern)
        assert rule.keyword in re.findall(r"\w+", required_pattern), rule
