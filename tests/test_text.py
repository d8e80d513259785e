"""Cleansing, splitting and folding expressions."""

from __future__ import annotations

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.functions.text import (WHITESPACE_CHARS, WHITESPACE_CLASS, cleanse_tokens,
                                      contains_any_word, fold_to_ascii, split_whitespace,
                                      with_cleansed_tokens)

# Made-up posts for the test; the addresses and links are invented.
CLEANSE_CASES = [
    ("@ann Loving the #Sunshine!! http://t.co/x1", ["loving", "sunshine"]),
    ("<b>Great</b> fish &amp; chips", ["great", "fish", "chips"]),
    ("I don't like it, not good", ["dont", "like", "good"]),
    ("mail bob@example.com today", ["mail", "bobusertagging", "today"]),
    ("awww.so cute", ["aurl", "cute"]),
    ("i <3 well-known cafés", ["3", "wellknown", "cafés"]),
    ("@ann the www.example.com", []),
    ('<script>var t="</p>";</script><p>one</p><p>two</p>', ["onetwo"]),
    ("good good GOOD", ["good", "good", "good"]),
    ("<style>p {color: red}</style>x<!-- note -->y", ["xy"]),
    ("url URL http://", ["url", "url", "http"]),
    ("&amp;lt;3 &QUOT;hi&QUOT;", ["lt3", "hi"]),
    ("gonna wanna lemme gimme gotta", ["gon", "na", "wan", "na", "lem", "gim", "got", "ta"]),
    ("“quoted” cat’s", ["“", "quoted", "”", "cat", "’"]),
    ("tab\there\u00a0nbsp\u2003em", ["tab", "nbsp", "em"]),
    (None, []),
    ("", []),
]


@pytest.mark.parametrize("text, tokens", CLEANSE_CASES)
def test_cleanse_tokens(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(cleanse_tokens("t")).first()[0] == tokens
    assert with_cleansed_tokens(df, "t", "tok").select("tok").first()[0] == tokens


def test_placeholder_case_kept_without_final_lowering(spark):
    df = spark.createDataFrame([("mail bob@example.com awww.so",)], "t string")
    assert df.select(cleanse_tokens("t", lower_result=False)).first()[0] == [
        "mail", "bobUSERTAGGING", "aURL"]


def test_whitespace_chars_are_python_whitespace():
    assert set(WHITESPACE_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_whitespace_class_is_python_whitespace():
    python_ws = {chr(c) for c in range(0x110000) if chr(c).isspace()}
    listed = set()
    for part in WHITESPACE_CLASS.replace("\\t", "\t").replace("\\n", "\n").replace(
            "\\f", "\f").replace("\\r", "\r").split("\\x"):
        if not part:
            continue
        if part.startswith("{"):
            body, rest = part[1:].split("}", 1)
            start = int(body, 16)
            if rest.startswith("-\\x") or rest.startswith("-"):
                continue
            listed.add(chr(start))
            listed.update(rest)
        else:
            listed.update(part)
    listed.update(chr(c) for c in range(0x1C, 0x20))
    listed.update(chr(c) for c in range(0x2000, 0x200B))
    assert listed == python_ws


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab \u00e9\t\n\u00a0\u2003\u3000\x1c.")),
                        max_size=12), min_size=1, max_size=8))
def test_split_whitespace_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(split_whitespace("t")).collect()]
    assert got == [t.split() for t in texts]


def test_fold_to_ascii(spark):
    df = spark.createDataFrame([("Ærø café – “ß” œuvre ñ 日本 naïve‘s",)], "t string")
    assert df.select(fold_to_ascii("t")).first()[0] == 'AEro cafe - "ss" oeuvre n  naive\'s'


def test_keyword_as_whole_token(spark):
    rows = [("Heatwave!",), ("the heatwaves",), ("pre_heatwave",), ("big HEATWAVE now",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(contains_any_word("t", ["heatwave"])).collect()]
    assert got == [True, False, False, True, None]


def test_punctuation_list_is_ascii():
    from tidewater.functions.text import ASCII_PUNCTUATION
    assert ASCII_PUNCTUATION == string.punctuation and len(ASCII_PUNCTUATION) == 32


def test_named_entities(spark):
    from tidewater.functions.text import html_to_text
    df = spark.createDataFrame([("a&nbsp;b &copy; &hellip;&amp;rsquo; &#39;",)], "t string")
    assert df.select(html_to_text("t")).first()[0] == "a\u00a0b © …&rsquo; '"


def test_character_references_match_html_unescape(spark):
    import html
    codes = [0, 9, 13, 39, 60, 65, 127, 128, 129, 150, 159, 160, 233, 0x2019, 0xD800, 0xFDD0,
             0xFFFE, 0x1F600, 0x10FFFF, 0x110000]
    texts = [f"a&#{c};b" for c in codes] + [f"&#x{c:X}z" for c in codes]
    texts += ["&amp;#39; &#38;lt; &#0039; tail&#65", "&amp;lt; &QUOT;x&QUOT;", "none", ""]
    from tidewater.functions.text import decode_entities
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decode_entities("t")).collect()]
    assert got == [html.unescape(t) for t in texts]


def test_every_named_entity_is_decoded_as_html_does(spark):
    from html import unescape
    from html.entities import html5
    from tidewater.functions.text import decode_entities
    texts = [f"a &{name} b &amp;{name}" for name in html5 if name.endswith(";")]
    texts += ["&Eacute;t&eacute; &amp;eacute; &#233;", "&nosuchname; &amp; x;", "&eacute"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", decode_entities("t").alias("d")).collect()
    expected = {t: unescape(t) for t in texts[:-2]} | {texts[-2]: "&nosuchname; & x;", texts[-1]: "&eacute"}
    assert {r["t"]: r["d"] for r in rows} == expected
