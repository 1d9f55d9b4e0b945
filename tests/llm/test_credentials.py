"""Secret scans over texts and credentials made up for the test; none of them opens anything."""

import hashlib
import re

import numpy as np

from retailflow.llm.credentials import REACH, scan_secrets, secret_report

KEY_ID = "AKIA" + "Q7MADEUP" * 2
WEAK = "wJ4fMadeUp/K7x+Example9Zz"


def plain_matches(text):
    """All matches first, then those of the right length."""
    found = [(m.start(), 0, m.end(), "assign") for m in re.finditer(
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id int, text string, spans string")


def test_plain_kinds_equal_a_direct_search(spark):
    rng = np.random.default_rng(3)
    pieces = ["token", "Api_Key", "apikey", "PASSWORD", "ſecret", "secret", " ", "  ", ":", "=", '"', "'", "abc", "x1/y2.z", KEY_ID, "AKIA",
              "0123456789abcdef", "deadbeef", "é", "😀", "\n", "K", ", "]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 40))) for _ in range(1500)] + ["", None, "token=secret:abcdef token: abc secret=abcdefg"]
    got = {r.doc_id: r for r in secret_report(scan_secrets(frame(spark, texts))).collect()}
    total = 0
    for k, text in enumerate(texts):
        expected = plain_matches(text or "")
        total += len(expected)
        joined = ",".join("%s:%d:%d" % e for e in expected)
        plain = ",".join(s for s in got[k].spans.split(",") if not s.startswith("linked"))
        assert plain == joined and got[k].base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), text
        assert [got[k].n_assign, got[k].n_access, got[k].n_hex] == [sum(e[0] == kind for e in expected) for kind in ("assign", "access", "hex")]
    assert total > 1000


def test_weak_candidates_need_the_other_parts(spark):
    linked = [f"id {KEY_ID}\nkey {WEAK}", f"{WEAK} goes with {KEY_ID}", f"login: maria at https://db.example.org with {WEAK}",
              f"é😀 {KEY_ID} " + "a " * (REACH // 2 - 1) + WEAK]
    alone = [f"build {WEAK} done", f"login: maria {WEAK}", f"see https://example.org/a {WEAK}", f"{KEY_ID}\n\nother {WEAK}",
             f"{KEY_ID} " + "a " * (REACH // 2 + 1) + WEAK, f"login: maria https://db.example.org {WEAK.lower()}", None]
    got = {r.doc_id: r for r in scan_secrets(frame(spark, linked + alone)).collect()}
    for k, text in enumerate(linked + alone):
        found = [text[s.start: s.end] for s in got[k].spans if s.kind == "linked"]
        assert found == ([WEAK] if k < len(linked) else []), text
    parts = got[2].credentials[0]
    assert parts.access is None and linked[2][parts.login.start: parts.login.end] == "login: maria"
    assert linked[2][parts.endpoint.start: parts.endpoint.end] == "https://db.example.org"


def test_nearest_part_among_thousands_in_one_paragraph(spark):
    lines = [f"AKIA{k:016d} {WEAK}{k}" for k in range(5000)]
    text = "\n".join(lines)
    found = scan_secrets(frame(spark, [text])).first()
    assert len(found.credentials) == 5000
    assert all(text[c.access.start: c.access.end] == f"AKIA{k:016d}" for k, c in enumerate(found.credentials))


def test_repeated_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(1, KEY_ID), (1, "nothing"), (None, "token=abcdef")], "doc_id long, text string")
    assert sorted(r.spans for r in secret_report(scan_secrets(docs)).collect()) == ["", "access:0:20", "assign:0:12"]
    assert scan_secrets(docs.limit(0)).count() == 0
