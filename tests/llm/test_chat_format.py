"""Templates, reversible escaping and an exact round trip of odd conversations."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeloom.llm.chat_format import CONTROL, TEMPLATE, conversation_digests, escape, format_conversations, parse_formatted, unescape
from lakeloom.llm.templates import TemplateError, compile_template, fold, parse


@given(st.lists(st.sampled_from(["\\", "<", "/", "s", ">", "[INST]", "</s>", "a", "\n"])).map("".join))
def test_escape_is_reversible_and_hides_control_strings(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


@pytest.mark.parametrize(
    ("template", "text"),
    [
        ("a{{ 'b' ~ 1 }}{% if 1 == 2 %}x{% elif true %}y{% else %}z{% endif %}", "ab1y"),
        ("{% for x in xs %}{{ loop.index }}{{ x.n }}{% if not loop.last %}, {% endif %}{% endfor %}", "1p, 2q"),
        ("{% set y = xs[1]['n'] %}{{ y | trim }}{{ missing }}{{ ('q' == y) and \"it\\'s\" }}", "qit's"),
        ("{{ xs | length }}{{ xs[9] }}{{ 'p' in 'pq' }}", "2True"),
    ],
)
def test_templates(template, text):
    assert compile_template(template)({"xs": [{"n": "p"}, {"n": "q"}]})[0] == text


def test_constants_are_folded():
    tree = fold(parse("a{{ 'b' ~ 'c' }}{% if 1 < 2 %}d{% endif %}"), {})
    assert [(n.kind, n.value) for n in tree.children] == [("text", "abcd")]


@pytest.mark.parametrize("template", ["{% for x in %}{% endfor %}", "{% if a %}", "{{ a.b( }}", "{{ a | no_such }}", "{% import os %}", "{{ }}", "{{ a ! }}"])
def test_faulty_templates_are_refused(template):
    with pytest.raises(TemplateError):
        compile_template(template)


def test_python_attributes_are_out_of_reach():
    with pytest.raises(TemplateError):
        compile_template("{{ a.__class__ }}")({"a": "text"})


def test_conversations_round_trip(spark):
    # Made-up turns with control strings, empty and missing parts, ties and repeats.
    rows = [
        (1, 1, "assistant", "second \\ </s>"), (1, 0, "user", "first"), (2, 0, "[INST]", "<s>" * 3), (2, 1, None, None),
        (3, 0, "assistant", "a" * 300_000), (3, 0, "assistant", "a"), (3, 0, "assistant", "a"), (None, None, "assistant", "é🙂"),
    ]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, turns string")
    order = lambda conv: [(r or "", t or "") for c, _, r, t in sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] or 0, x[2] or "", x[3] or ""))]
    formatted = {r.conv_id: r for r in format_conversations(frame, TEMPLATE).collect()}
    assert set(formatted) == {1, 2, 3, None}
    for conv, row in formatted.items():
        assert parse_formatted(row.formatted) == order(conv)
        spans = [unescape(row.formatted[s.start : s.end]) for s in row.loss_spans]
        assert spans == [t for r, t in order(conv) if r == "assistant"]
    for row in conversation_digests(frame).collect():
        said = "".join(f"{r}\n{t}\n" for r, t in order(row.conv_id))
        assert row.turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert row.loss_chars == sum(len(t) for r, t in order(row.conv_id) if r == "assistant")
    assert conversation_digests(frame.limit(0)).count() == 0
