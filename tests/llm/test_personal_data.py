import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.llm import personal_data as pd

SCHEMA = "doc_id long, text string, kind string, n_chars long"


def slow_spans(text):
    """The stated patterns as plain regular expressions."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        d = [int(c) for c in digits(s)][::-1]
        return sum(d[::2] + [x * 2 - 9 * (x > 4) for x in d[1::2]]) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(s)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(k, m.start(), m.end()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]
    return sorted(found, key=lambda s: (s[1], pd.KINDS.index(s[0])))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", ".", "-", " ", "+1", "4539148803436467", "10.0.0.1", "255", "300", "0",
                                 "é", "(555)", "1234567", "_x", "%", "\n"]), max_size=14).map("".join))
def test_fixed_spans_equal_the_stated_patterns(text):
    assert pd.fixed_spans(text) == slow_spans(text)


def test_long_texts_take_linear_time():
    for text in ("a" * 400_000, "1" * 400_000, "+1" + " " * 400_000, "1." * 200_000, "a@" * 200_000):
        pd.fixed_spans(text)


def corpus(spark):
    # invented identifiers: the words "member number" stand before known cards and before one unknown code
    rows = [(i, f"his member number 453914880343{n} was noted", "k", 1) for i, n in enumerate(
        n for n in range(1000, 9999) if pd.luhn(f"453914880343{n}")) if i < 6]
    rows += [(100, "his member number XK-88213-Q was noted", "k", 1), (101, None, None, None), (102, "", "k", 1),
             (103, "write to jo@example.org or +1 (555) 010-2030, code XK-99 é", "k", 1),
             (103, "write to jo@example.org or +1 (555) 010-2030, code XK-99 é", "k", 1), (None, "1.2.3.4", "k", 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_words_around_known_data_find_more(spark):
    rows = pd.find(corpus(spark)).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == 12
    assert got[100].spans == "card:18:28" and got[100].n_learnt == 1 and got[100].n_card == 0
    assert got[103].spans == "email:9:23,phone:27:44" and got[103].n_phone == 1 and got[103].n_learnt == 0
    assert got[103].base_sha256 == hashlib.sha256(b"email:9:23,phone:27:44").hexdigest()
    assert got[101].base_sha256 == got[102].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert pd.find(corpus(spark).limit(0)).count() == 0


def test_masking(spark):
    docs = corpus(spark)
    out = pd.mask(docs)
    rows = {r.doc_id: r for r in out.collect()}
    assert out.columns == docs.columns and out.count() == 12
    assert rows[100].text == "his member number <CARD> was noted" and rows[100].n_chars == 34
    assert rows[103].text == "write to <EMAIL> or <PHONE>, code XK-99 é" and rows[101].text is None
    assert pd.masked("abcdef", [("ip", 1, 3), ("card", 2, 5)]) == "a<IP>f"


def test_learnt_data_is_found_wherever_it_stands(spark):
    # invented identifiers, as above
    cards = [f"453914880343{n}" for n in range(1000, 9999) if pd.luhn(f"453914880343{n}")][:12]
    texts = [f"his member number {c} was noted" for c in [*cards, "XK-88213-Q", "jane@intranet"]]
    texts += ["XK-88213-Q came back", "a,b,XK-88213-Q,c", "jane@intranet wrote", "see https://example.org/" + "x" * 90 + " XK-88213-Q"]
    docs = spark.createDataFrame([(i, t, "k", len(t)) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.spans for r in pd.find(docs).collect()}
    assert [got[i] for i in range(12, 18)] == ["card:18:28", "card:18:31", "card:0:10", "card:4:14", "card:0:13", "card:115:125"]
    masked = {r.doc_id: r.text for r in pd.mask(docs).collect()}
    assert masked[14] == "<CARD> came back" and masked[15] == "a,b,<CARD>,c" and masked[16] == "<CARD> wrote"


def test_discoveries_lead_to_further_ones(spark):
    """Made-up names in a chain: the patterns of a group become sure only once the group before it is known."""
    rows = [("lone", "q", None)]
    for g in range(7):
        for pattern in (f"{g}a", f"{g}b", f"{g}c"):
            rows += [(f"seed-{i}", pattern, "card") for i in range(12 if g else 15)]
            rows += [(f"{n}-{i}", pattern, None) for n in (g, g + 1) if n for i in range(3)]
    edges = spark.createDataFrame(rows, "instance string, pattern string, kind string")
    assert {tuple(r) for r in pd.learnt_instances(edges).collect()} == {(f"{g}-{i}", "card") for g in range(1, 8) for i in range(3)}
