"""Test the license index against a brute-force scan of every word position."""

import random
import re

from backshop.llm.jobs import license_report
from backshop.llm.license_templates import NOTICES, LicenseTemplate
from backshop.llm.licenses import scan_licenses
from tests.llm.corpus import column, documents, prose
from tests.support import assert_same_rows, collect_rows

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def brute_force_license_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = {
        start: label
        for start in range(len(words))
        for phrase, label in LICENSE_PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def test_license_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "Under the",
        "MIT",
        "MIT_license",
        "Apache License,",
        "version",
        "2.0",
        "CC BY",
        "-NC",
        *"çÉ\x00😀",
    ]
    texts = [
        rng.choice([" ", "\n", "", " "]).join(rng.choices(parts, k=rng.randrange(60)))
        for _ in range(400)
    ]
    texts += [
        None,
        "",
        "cc by",
        "nc",
        "cc by nc cc by nc",
        "Apache License, Version 2.0",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [brute_force_license_matches(*row) for row in enumerate(texts)]
    assert sum(row[2] for row in expected) > 50
    assert_same_rows(
        collect_rows(license_report(spark, tmp_path).drop("labels", "score")), expected
    )


def test_edited_notice_matches_once_unless_key_phrase_or_word_order_changes(spark):
    notice = next(template.text for template in NOTICES if template.label == "gpl-3")
    texts = [
        f"{prose(30, 0)} {notice} {prose(30, 1)}",
        notice.replace("This program", "Tool").replace(
            "published by", "published in 2007 by"
        ),
        notice.replace("version 3", "version 9"),
        "GNU General Public License "
        + " ".join(reversed(notice.split()))
        + " version 3",
    ]
    exact_matches, fuzzy_matches, *other_matches = column(
        scan_licenses(documents(spark, texts)), "matches"
    )
    assert [
        (match["label"], match["word"], match["score"]) for match in exact_matches
    ] == [("gpl-3", 30, 1)]
    assert [match["label"] for match in fuzzy_matches] == [
        "gpl-3"
    ] and 0.7 <= fuzzy_matches[0]["score"] < 1
    assert other_matches == [[], []]


def test_finds_overlapping_matches_for_template_with_repeated_word(spark):
    (matches,) = column(
        scan_licenses(
            documents(spark, ["no no no yes no"]), [LicenseTemplate("x", "no no")]
        ),
        "matches",
    )
    assert [match["word"] for match in matches] == [0, 1]
