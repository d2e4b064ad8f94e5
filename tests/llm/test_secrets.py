"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import random
import re
import string
from dataclasses import replace

import pytest

from demandcast.llm import jobs
from demandcast.llm.secret_examples import generate_synthetic_findings
from demandcast.llm.secret_scan import (
    REDACTED,
    fit_secret_filter,
    redact_secrets,
    scan_secrets,
)
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    generate_words,
    collect_sorted_tuples,
)
from tests.support import make_df

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)


def make_fake_key(
    length: int, seed: int, alphabet: str = string.ascii_letters + string.digits
):
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX_KEY = make_fake_key(40, 1, "0123456789abcdef")


@pytest.fixture(scope="module")
def model(spark, small_data):
    return jobs.secret_model(spark, small_data)


def detect_secrets(spark, model, files: list[tuple[str, str]]) -> list[tuple[int, str]]:
    rows = [(n, *file) for n, file in enumerate(files)]
    findings_df = scan_secrets(
        make_df(spark, "doc_id long, path string, text string", rows), model, "path"
    )
    secret_rows = findings_df.filter("is_secret").collect()
    return sorted(
        (row.doc_id, files[row.doc_id][1][row.start_char : row.end_char])
        for row in secret_rows
    )


def test_distinguishes_credentials_from_similar_non_secrets(spark, model):
    pem_boundary = "-----{} RSA PRIVATE KEY-----".format
    secret_cases = [
        ('client.API_KEY = "{}"  # rotate', make_fake_key(32, 2)),
        ("we logged in with {} yesterday", "ghp_" + make_fake_key(36, 3)),
        ("DB_PASSWORD={}", "Winterhorse481!"),
        ("postgres://app:{}@db.example.org/x", make_fake_key(18, 4)),
        (
            f"{pem_boundary('BEGIN')}\n{{}}\n{pem_boundary('END')}",
            make_fake_key(64, 5) + "\nAb9==",
        ),
    ]
    non_secrets = [
        f"fixed in commit {HEX_KEY}",
        f'sha256: "{HEX_KEY}"',
        'api_key = "YOUR_API_KEY_HERE"',
        'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        "secret = readSecretFromEnvironment()",
        "order 4000123412341234 has shipped",
    ]
    texts = [
        *(template.format(value) for template, value in secret_cases),
        *non_secrets,
    ]
    detected = detect_secrets(spark, model, [("app/run.py", text) for text in texts])
    assert detected == [(n, value) for n, (_, value) in enumerate(secret_cases)]


def test_file_path_affects_classification(spark, model):
    with_keyword = f'token = "{HEX_KEY}"'
    without_keyword = f"export MAILER={HEX_KEY}"
    files = [
        (None, with_keyword),
        ("tests/fixtures/a.json", with_keyword),
        (".env", without_keyword),
        (None, without_keyword),
    ]
    assert detect_secrets(spark, model, files) == [(0, HEX_KEY), (2, HEX_KEY)]


def test_precision_and_recall_on_held_out_findings_with_unseen_words(spark, model):
    held_out = generate_synthetic_findings(
        spark, generate_words(500, 1), n_findings=1_000, seed=99
    ).collect()
    files = [(row.path, row.before + row.value + row.after) for row in held_out]
    # Ignore values in the assignments next to a finding, because they have no label.
    detected = set(detect_secrets(spark, model, files)) & set(
        enumerate(row.value for row in held_out)
    )
    expected = {(n, row.value) for n, row in enumerate(held_out) if row.is_secret}
    assert len(detected & expected) >= 0.9 * max(len(detected), len(expected))


def test_trains_on_custom_findings(spark, tmp_path):
    names = {True: "pin", False: "ticket"}
    rows = [
        (None, f"{names[n < 99]}: ", make_fake_key(24, n), None, n < 99)
        for n in range(200)
    ]
    invalid_rows = [("", "", None, "", True), ("", "", "x", "", None)]
    make_df(spark, FINDINGS_SCHEMA, rows + invalid_rows).write.parquet(
        str(tmp_path / "findings.parquet")
    )
    custom_model = jobs.secret_model(spark, str(tmp_path))
    key = make_fake_key(24, 999)
    assert detect_secrets(
        spark, custom_model, [("", f"{name}: {key}") for name in names.values()]
    ) == [(0, key)]
    with pytest.raises(ValueError, match="both"):
        fit_secret_filter(make_df(spark, FINDINGS_SCHEMA, rows[:5]), [])


def test_redaction_preserves_edge_case_rows_and_non_secret_text(spark, model):
    template = 'é token = "{0}" and password: {0}'
    rows = [
        (1, f"{LONG_TEXT} {template}"),
        *[(2, template)] * 2,
        (None, template),
        (908, template),
        *EDGE_CASE_ROWS,
    ]

    def render_rows(value: str) -> list[tuple]:
        return [(doc_id, text and text.format(value)) for doc_id, text in rows]

    docs = make_documents_df(spark, render_rows(HEX_KEY))
    redacted_df = redact_secrets(docs, model)
    assert redacted_df.columns == docs.columns
    assert collect_sorted_tuples(redacted_df, "doc_id", "text") == sort_rows(
        render_rows(REDACTED)
    )
    assert redact_secrets(make_documents_df(spark, []), model).count() == 0


def test_redacts_thousands_of_secrets_at_end_of_large_document(spark, model):
    template = "漢字🙂 " * 300_000 + 'password: {0}\né token = "{0}"\n' * 2_000
    redacted = (
        redact_secrets(make_documents_df(spark, [(1, template.format(HEX_KEY))]), model)
        .first()
        .text
    )
    assert redacted.splitlines() == template.format(REDACTED).splitlines()


def test_job_finds_sample_tokens_without_false_positives(spark, large_data):
    docs = jobs.read_table(spark, large_data, "documents").collect()
    pattern = re.compile(r'(?i)token = "(\w+)"')
    expected = [
        (doc.doc_id, *match.span(1))
        for doc in docs
        for match in pattern.finditer(doc.text)
    ]
    secrets_df = jobs.secret_findings(spark, large_data).filter("is_secret")
    assert expected and collect_sorted_tuples(
        secrets_df, "doc_id", "start_char", "end_char"
    ) == sort_rows(expected)
