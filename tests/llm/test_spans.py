"""Secrets and personal data against the plain expressions, run one after another in Python."""

from __future__ import annotations

import random
import re

from gavel.llm import pii, secrets

# All values are made up for the test: none is a real credential or belongs to a person.
PIECES = ['password = "hunter2-hunter2"', "Token: abc", "api_key='Zz9/+=.-_'", "APIKEY=x1y2z3", "AKIA" + "Q7" * 8, "AKIA12",
          "AKIAAKIA" + "B" * 14, "0123456789abcdef" * 2, "deadbeef" * 3, "deadbeef", "secret:\x20\x20:", "me@example.org",
          "a@b@c.de.fg", "@x.y", "1.2.3.4", "1.2.3.4.5.6.7.8", "300.1.1.1", "001.2.3.255", "4111 1111 1111 1111",
          "4111-1111-1111-1112", "+49 (30) 1234567", "+1 2", "+1234567890123456789", "é", "𝒜", " ", "\n", "x", "9", ".", "-", ","]
ROWS = [(None, None), (1, ""), (1, ""), (2, "a" * 200_000 + "@" + "1." * 50_000)]


def made_up(seed: int) -> list[tuple]:
    r = random.Random(seed)
    return ROWS + [(i, r.choice(["", " "]).join(r.choice(PIECES) for _ in range(r.randint(1, 12)))) for i in range(10, 700)]


def found(pattern: str, text: str, keep, flags: int = 0) -> list[tuple[int, int]]:
    return [m.span() for m in re.finditer(pattern, text or "", flags) if keep(m)]


def test_secrets_equal_plain_search(spark):
    rows = made_up(1) + [(3, " é ".join(["0123456789abcdef" * 2, "AKIA" + "Q7" * 8, "cafe", "token=abc", "token=abcdef"] * 1_500))]
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, entry int")
    got = sorted((r["doc_id"] or 0, [(s["start"], s["kind"], s["end"]) for s in r["spans"]
                                     if s["kind"] in ("assign", "access", "hex")]) for r in secrets.find_secrets(frame).collect())
    want = []
    for key, text in rows:
        assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        spans = [(a, 0, "assign", b) for a, b in found(assign, text, lambda m: len(m[2]) >= 6, re.I | re.A)]
        spans += [(a, 1, "access", b) for a, b in found("AKIA[A-Z0-9]+", text, lambda m: len(m[0]) >= 20)]
        spans += [(a, 2, "hex", b) for a, b in found("[0-9a-f]+", text, lambda m: len(m[0]) >= 24)]
        want.append((key or 0, [(a, kind, b) for a, _, kind, b in sorted(spans)]))
    assert got == sorted(want)
    assert secrets.find_secrets(frame.limit(0)).collect() == []


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert secrets.trigram_query("(abc|xyz)+") == [frozenset({"abc"}), frozenset({"xyz"})]
    assert secrets.trigram_query("[a-f]{9}") == [frozenset()]


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_equals_plain_search(spark):
    rows = made_up(2)
    rows[3] = (2, "a" * 2_000 + "@" + "1." * 500)  # the plain search takes long
    frame = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, own int")
    got = sorted((r["doc_id"] or 0, [(s["kind"], s["start"], s["end"]) for s in r["spans"]])
                 for r in pii.find_personal_data(frame).collect())
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    want = []
    for key, text in rows:
        spans = [("email", *s) for s in found(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text, lambda m: True)]
        spans += [("ip", *s) for s in found(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text,
                                            lambda m: all(int(x) <= 255 for x in m[0].split(".")))]
        spans += [("card", *s) for s in found(r"[0-9]([\x20-]?[0-9])+", text,
                                              lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)))]
        spans += [("phone", *s) for s in found(r"\+[0-9][\x20().0-9-]+[0-9]", text, lambda m: 8 <= len(digits(m)) <= 15)]
        want.append((key or 0, spans))
    assert got == sorted(want)


def test_contexts_of_known_values_find_unknown_ones(spark):
    rows = [(i, f"write to user{i}x@mail{i}.org now") for i in range(40)]
    rows += [(100 + i, f"his mailbox user{i}x@mail{i}.org is full") for i in range(40)]
    rows += [(200, "his mailbox user7x@local is full"), (201, "see page77x@local there"), (202, None)]
    rows += [(300 + i, f"his mailbox user{i}y@host{i} is full") for i in range(3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    learned = {r["doc_id"] for r in pii.find_personal_data(frame).collect() if r["learned"]}
    assert 201 not in learned
    masked = {r["doc_id"]: r["text"] for r in pii.masked(frame).collect()}
    assert masked[3] == "write to <email> now" and masked[202] is None and len(masked) == len(rows)
    # Numbers like cards that fail the check digit are no personal data, whatever stands before them.
    cards = [(i, f"paid by card {n}") for i, n in enumerate(str(4111111111110000 + j) for j in range(400))]
    got = pii.find_personal_data(spark.createDataFrame(cards, "doc_id long, text string")).collect()
    assert sum(len(r["spans"]) for r in got) == 40 and not any(r["learned"] for r in got)


def test_contexts_of_known_values_find_values_of_other_shapes(spark):
    # All values are made up for the test.
    new = ["555-123-{0}", "{0}-45-6789 x{0}", "DE89 3704 0044 0532 0130 {0}", "Anna Schmidt{1}", "key_{1}-" + "z" * 70]
    values = [f"+49 30 123{i}" for i in range(1000, 1200)] + [
        v.format(1000 + i, "abcdefgh"[i]) for v in new for i in range(8)]
    rows = [(i, f"reach me by phone: {v} {w}") for i, (v, w) in enumerate(zip(values, "abcdefghijklmnopqrst" * 12))]
    rows += [(1000 + i, f"it was built in {1900 + i} and sold on 2024-05-{10 + i} to New York{c}") for i, c in enumerate("abcdefgh")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in pii.masked(frame).collect()}
    assert all(got[i].startswith("reach me by phone: <learned>") for i in range(200, 240))
    assert not any(v.split()[-1] in got[200 + i] for i, v in enumerate(values[200:]))
    assert all(got[k] == text for k, text in rows if k >= 1000)
