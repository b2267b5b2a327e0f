"""Secret spans against Python's regular expressions; all credentials are made up for the tests."""

import hashlib
import random
import re

from shelfwise.llm.credentials import secret_spans

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
RULES = {"assign": (ASSIGN, 2, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}
SCHEMA = "doc_id long, text string, spans int, key string"


def plain(text):
    spans = [(m.start(), i, kind, m.end()) for i, (kind, (rule, group, least)) in enumerate(RULES.items())
             for m in rule.finditer(text or "") if len(m.group(group)) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(spans))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)


def test_strong_spans_equal_plain_regular_expressions(spark):
    draw = random.Random(8)
    parts = ["password", "Token", "secret", "api_key", "APIKEY", "passwd", "=", ":", " ", '"', "'", "ab12", "x", "é😀", "\n",
             "AKIA", "AKIAZZ12", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "-", "=="]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(1, 40))) for _ in range(600)]
    texts += [None, "", "secret:token:abcdefgh", texts[0], "token=" + "a1" * 40_000, "cafe " * 30_000 + "f" * 24]
    got = {r.doc_id: r for r in secret_spans(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text)
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest(), text
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(want.count(f"{k}:") for k in RULES)
        assert set(filter(None, want.split(","))) <= set(got[i].spans.split(","))


def test_weak_parts_are_reported_only_together(spark):
    random_part = "Zk3" + "qW9xLm2B" * 5
    far = " and so on" * 60
    texts = [f"login: someone then {random_part}", f"only {random_part} here", "login: someone alone",
             f"login: someone{far}{random_part}", f"see db://host.example/x with {random_part}", "see db://host.example/x",
             "login: someone, password: hunter22"]
    got = {r.doc_id: r.spans for r in secret_spans(frame(spark, texts)).collect()}
    kinds = {i: [s.split(":")[0] for s in spans.split(",") if s] for i, spans in got.items()}
    assert kinds == {0: ["account", "random"], 1: [], 2: [], 3: [], 4: ["endpoint", "random"], 5: [], 6: ["account", "assign"]}
    start = texts[0].index(random_part)
    assert got[0].endswith(f"random:{start}:{start + len(random_part)}")


def test_long_parts_and_blocks_of_settings_are_linked(spark):
    long_key = "Zk3" + "qW9xLm2B" * 50
    lines = "".join(f"option_{i} = {i}\n" for i in range(60))
    texts = [f"{long_key} login: someone", f"login: someone {long_key}", f"see db://host.example/{'x' * 700} with {long_key}",
             f"login: someone\n{lines}key_data: {long_key}\n", f"login: someone\n{lines}\n{lines}key_data: {long_key}\n",
             f"{long_key}{' and so on' * 31} login: someone"]
    got = {r.doc_id: [s.split(":")[0] for s in r.spans.split(",") if s] for r in secret_spans(frame(spark, texts)).collect()}
    assert got == {0: ["random", "account"], 1: ["account", "random"], 2: ["endpoint", "random"],
                   3: ["account", "random"], 4: [], 5: []}


def test_no_documents_give_no_rows(spark):
    assert secret_spans(frame(spark, [])).collect() == []
