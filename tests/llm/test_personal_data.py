"""Personal data spans against the plain patterns. All data here is made up for the tests."""

import random
import re

from facturo.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PARTS = [
    "a", "b.c", "@", ".", "x@y.fr", "é@", "1", "22", "255", "256", "1.2.3.4", " ", "-", "+", "(", ")", "+33 1 23 45 67 89", "👍",
    "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "007", "_", "%", "\n", "+1 (456) 555-0186", "me (at) site dot com",
    "call 01 23 45 67 89", "me [at] site.com", "00000000000000",
]


def valid(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [(k, m) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]
    return [f"{k}:{m.start()}:{m.end()}" for k, m in found]


def test_base_spans_equal_the_patterns(spark):
    rng = random.Random(6)
    texts = [None, "", "a" * 50_000, "1" * 50_000, "1 " * 20_000, "@" * 9000, *("".join(rng.choices(PARTS, k=rng.randint(1, 25))) for _ in range(3000))]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "p@q.de", "x"), (1, "", "x")]
    got = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "p@q.de" if r.doc_id is None else texts[r.doc_id]
        spans = plain_spans(text)
        assert r.base == ",".join(spans), text
        assert set(spans) <= set(r.spans.split(",") if r.spans else [])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]


def test_announced_loose_forms_are_found(spark):
    texts = ["mail me: jo (at) site (dot) com", "call 01 23 45 67 89 now", "phone +33 1 23 45 67 89", "mail jo@site.com", "sizes (12) 34 56 78 90 1"] * 40
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in personal_data.personal_data(rows).collect()}
    assert [got[i] for i in range(4)] == ["email:9:31", "phone:5:19", "phone:6:23", "email:5:16"]


def labelled_texts(seed, n=400):
    """Made-up texts with one unusual candidate each, and its span if it is personal data."""
    rng = random.Random(seed)

    def number(*sizes):
        return " ".join("".join(rng.choices("123456789", k=k)) for k in sizes)

    forms = [
        ("email", True, lambda: (rng.choice(["mail ", "contact ", "write to "]), f"jo{number(2)} (at) site{number(1)} (dot) {rng.choice(['com', 'fr', 'org'])}")),
        ("phone", True, lambda: (rng.choice(["phone ", "call ", "mobile "]), f"0{number(1, 2, 2, 2, 2)}")),
        ("email", False, lambda: (rng.choice(["order ", "part "]), f"bolt{number(1)} (at) shelf{number(1)}.{rng.choice(['row', 'bin4', 'upper'])}")),
        ("phone", False, lambda: (rng.choice(["invoice ", "serial ", "size "]), f"00{number(1, 2, 2, 2, 2)}")),
        ("card", False, lambda: (rng.choice(["", "order "]), f"{rng.choice('49')}{number(14)}0")),
        ("ip", False, lambda: ("version ", f"3.{rng.randint(256, 999)}.1.7")),
    ]
    for _ in range(n):
        kind, private, form = rng.choice(forms)
        before, data = form()
        start = len("so, " + before)
        usual = rng.choice(["", "; mail jo@site.com", "; phone +33 1 23 45 67 89"])
        yield "so, " + before + data + " it is" + usual, f"{kind}:{start}:{start + len(data)}", private


def test_classifier_accepts_and_refuses_unusual_forms(spark):
    texts = list(labelled_texts(1))
    rows = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(texts)], "doc_id long, text string")
    right = {True: [], False: []}
    for r in personal_data.personal_data(rows).collect():
        text, span, private = texts[r.doc_id]
        if span not in plain_spans(text):
            right[private].append((span in r.spans.split(",")) == private)
    assert min(map(len, right.values())) > 100
    assert all(sum(found) >= 0.95 * len(found) for found in right.values())


def test_candidates_inside_well_formed_data_are_left_out():
    """However many well-formed spans start between the long one and the candidate."""
    spans = personal_data.find_spans("a@b." + "1.2.3.4." * 9 + "999.999.999.999.com")
    assert len(spans) == 10 and all(s.fit == 1 for s in spans)
    assert [s.fit for s in personal_data.find_spans("1.2.3.4 999.999.999.999")] == [1, -1]


def test_masking_leaves_clean_documents_alone(spark):
    texts = [None, "", "nothing here 12.5", "mail a@b.com, ip 10.0.0.1!", "é +33 1 23 45 67 89 é"]
    rows = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    masked = personal_data.mask_personal_data(rows)
    assert masked.columns == rows.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [*texts[:3], "mail <EMAIL>, ip <IP>!", "é <PHONE> é"]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.personal_data(none).collect() == []
    assert personal_data.mask_personal_data(none).collect() == []
