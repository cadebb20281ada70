import random
import re

import pytest

from paystrata.llm.license_templates import NOTICES, TEMPLATES
from paystrata.llm.licenses import scan_licenses
from paystrata.llm.queries import license_scan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    generate_text,
    sample,
    table,
    with_conflicting_columns,
)
from tests.support import data_dir, records, collect_tuples

LICENSE_PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def reference_license_families(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    labels_by_position = {
        start: label
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    }
    labels = ",".join(sorted(set(labels_by_position.values())))
    return (
        len(words),
        len(labels_by_position),
        min(labels_by_position, default=None),
        max(labels_by_position, default=None),
        labels,
    )


def run_license_scan(spark, texts: list[str]) -> list[list[dict]]:
    rows = records(scan_licenses(table(spark, DOCS_SCHEMA, enumerate(texts))))
    return [row["licenses"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def assert_license_families(spark, input_dir: str, docs: list[tuple]) -> list[tuple]:
    result_rows = collect_tuples(license_scan(spark, input_dir))
    assert sorted((row[:6] for row in result_rows), key=str) == sorted(
        ((doc_id, *reference_license_families(text)) for doc_id, text in docs), key=str
    )
    for *_, base_labels, labels, score in result_rows:
        assert set(filter(None, base_labels.split(","))) <= set(labels.split(","))
        assert 0.8 <= score <= 1 if labels else score == 0
    return result_rows


def test_sample_corpus_matches_reference(spark):
    result_rows = assert_license_families(
        spark, data_dir("sf0.01"), sample("documents", "doc_id", "text")
    )
    expected = {
        "",
        "mit",
        "apache,apache-2.0",
        "gpl,gpl-3.0",
        "cc-by-nc-4.0",
        "all-rights-reserved",
    }
    assert {row[6] for row in result_rows} == expected


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [
        None,
        "",
        "MIT",
        "license mit",
        "MIT_License;mit\nLICENSE",
        "MİT license",
        "émit license",
        "mit licenses",
    ]
    texts += [
        "general general public license apache-license",
        generate_text(0, 200_000) + " mit license" * 5_000,
    ]
    docs = [*enumerate(texts), (None, "mit license"), (4, texts[4])]
    with_conflicting_columns(table(spark, DOCS_SCHEMA, docs)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_license_families(spark, str(tmp_path), docs)


def test_detects_every_template_at_correct_offset(spark):
    texts = [
        f"{generate_text(1, 50)}\n# {template.text.upper()}\n{generate_text(2, 9)}"
        for template in TEMPLATES
    ]
    for template, matches in zip(
        TEMPLATES, run_license_scan(spark, texts), strict=True
    ):
        template_matches = [
            (match["first_word"], match["score"])
            for match in matches
            if match["template"] == template.name
        ]
        assert template_matches == [(50, 1.0)]
        assert {match["label"] for match in matches} <= {
            template.label,
            "gpl",
            "apache",
        }


def test_detects_edited_notice_when_key_phrases_are_intact(spark):
    notice_words = re.findall(r"\w+", NOTICES[0].text)
    editable_positions = [
        position
        for position in range(4, len(notice_words))
        if notice_words[position] not in ("without", "restriction")
    ]
    texts = []
    for seed in range(60):
        rng = random.Random(seed)
        edited_words = list(notice_words)
        for position in rng.sample(editable_positions, len(notice_words) // 6):
            edited_words[position] = rng.choice(
                ["", "other", f"{notice_words[position]} added"]
            )
        texts.append(
            f"{generate_text(seed, 30)} {' '.join(edited_words)} {generate_text(seed, 30)}"
        )
    for matches in run_license_scan(spark, texts):
        assert [(match["label"], match["first_word"]) for match in matches] == [
            ("mit", 30)
        ]
        assert matches[0]["score"] == pytest.approx(0.9, abs=0.1)


def test_near_misses_are_not_reported(spark):
    notice_text = NOTICES[0].text
    texts = [
        notice_text.replace("is hereby", "is not hereby"),
        notice_text[:220],
        " ".join(sorted(notice_text.split())),
    ]
    assert run_license_scan(spark, texts) == [[], [], []]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(table(spark, DOCS_SCHEMA, [(1, "two words")]))
    assert records(scan_licenses(docs_df)) == [
        records(docs_df)[0] | {"n_words": 2, "licenses": []}
    ]
    assert scan_licenses(table(spark, DOCS_SCHEMA, [])).isEmpty()
