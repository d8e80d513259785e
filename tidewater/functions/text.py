"""Column expressions for splitting and cleansing short social posts.

Everything here is a built-in Spark expression (regexp_replace, translate,
split, filter, ...), so it stays in the JVM, inside whole-stage codegen, with
no Python worker in the plan.

The cleansing order is part of the contract of the sentiment model, because
training and scoring must tokenise the same way:

1. HTML to text: script and style elements and comments vanish with their
   content; other tags ('<' then a letter, '/' or '!', through the next '>')
   go without a space; entities are decoded, '&amp;' last, so '<3' stays.
2. Lower-case.
3. 'www.', 'http://' or 'https://' plus the non-space run after it -> 'URL'.
4. '@' plus the non-space run after it -> 'USERTAGGING'.
5. '#' before a non-space character is dropped.
6. The 32 ASCII punctuation characters are deleted (no space left behind).
7. Split on white space; 'cannot', 'gimme', 'gonna', 'gotta', 'lemme' and
   'wanna' split after three letters; curly quotes become tokens.
8. Stop words and the two placeholders are dropped, order and repeats kept.
9. Lower-case again (placeholders fused to words, e.g. 'bobUSERTAGGING').

Patterns have no word boundaries on purpose: 'bob@example.com' becomes
'bobUSERTAGGING' and 'awww.so' becomes 'aURL'.
"""

from __future__ import annotations

import re
import string
import unicodedata
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space as Python's str.split() sees it: the Unicode White_Space
# characters plus the four information separators U+001C..U+001F. Written with
# \x{...} escapes, which both Java regex and RE2 accept inside a class.
WHITESPACE_CLASS = (r"\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}"
                    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")
SPACE_RUN = f"[{WHITESPACE_CLASS}]+"
NON_SPACE_RUN = f"[^{WHITESPACE_CLASS}]+"
# The same characters listed one by one, for translate().
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                    + "".join(chr(c) for c in range(0x2000, 0x200B))
                    + "\u2028\u2029\u202f\u205f\u3000")

# The 32 ASCII punctuation characters (Python's string.punctuation).
ASCII_PUNCTUATION = string.punctuation

# Placeholders put in by steps 3 and 4 and dropped again in step 8.
URL_TOKEN = "URL"
MENTION_TOKEN = "USERTAGGING"

# The named HTML entities common in posts. Text with these alone is decoded by
# plain replacement; any other reference sends it through the full table.
HTML_ENTITIES = [
    ("&quot;", '"'), ("&QUOT;", '"'), ("&apos;", "'"),
    ("&lt;", "<"), ("&LT;", "<"), ("&gt;", ">"), ("&GT;", ">"),
    ("&nbsp;", "\u00a0"), ("&copy;", "©"), ("&COPY;", "©"), ("&reg;", "®"), ("&REG;", "®"),
    ("&trade;", "™"), ("&hellip;", "…"), ("&mdash;", "—"), ("&ndash;", "–"),
    ("&lsquo;", "‘"), ("&rsquo;", "’"), ("&ldquo;", "“"), ("&rdquo;", "”"),
    ("&laquo;", "«"), ("&raquo;", "»"), ("&middot;", "·"), ("&bull;", "•"),
    ("&deg;", "°"), ("&euro;", "€"), ("&pound;", "£"),
    ("&amp;", "&"),
]

SCRIPT_ELEMENT = r"(?is)<script(?:[\s/][^>]*)?>.*?(?:</script[^>]*>|\z)"
STYLE_ELEMENT = r"(?is)<style(?:[\s/][^>]*)?>.*?(?:</style[^>]*>|\z)"
HTML_COMMENT = r"(?s)<!--.*?(?:-->|\z)"
HTML_TAG = r"<[A-Za-z/!][^>]*>"

URL_PATTERN = f"(?:www\\.|https?://){NON_SPACE_RUN}"
MENTION_PATTERN = f"@{NON_SPACE_RUN}"
HASHTAG_PATTERN = f"#({NON_SPACE_RUN})"

# Curly quotes are split off as tokens of their own.
CURLY_QUOTES = "‘’“”"

# Fused words split after their third letter: cannot, gimme, gonna, gotta,
# lemme, wanna ('wanna' only before white space or the end).
FUSED_WORDS = (r"(?U)\b(?:(can)(not)|(gim)(me)|(gon)(na)|(got)(ta)|(lem)(me))\b"
               f"|\\b(wan)(na)(?=[{WHITESPACE_CLASS}]|$)")
FUSED_WORDS_REPLACEMENT = "$1$3$5$7$9$11 $2$4$6$8$10$12"

# Runs of letters, digits and underscore: the tokens used for keyword search.
WORD_RUN = r"[\p{L}\p{N}_]+"
# Runs of two or more such characters: the terms of TF-IDF features.
TERM_RUN = r"[\p{L}\p{N}_]{2,}"


def default_stop_words() -> list[str]:
    """Spark's built-in English stop-word list (181 words)."""
    from pyspark.ml.feature import StopWordsRemover
    return list(StopWordsRemover.loadDefaultStopWords("english"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_whitespace(c: Column | str) -> Column:
    """Python-style ``str.split()``: white-space runs, no empty tokens.

    Every white-space character is first turned into a plain space, so the
    split is on a single character.
    """
    spaced = F.translate(_col(c), WHITESPACE_CHARS, " " * len(WHITESPACE_CHARS))
    return F.filter(F.split(spaced, " "), lambda t: t != "")


def strip_tags(c: Column | str) -> Column:
    """Scripts, styles and comments with their content, then other tags."""
    out = _col(c)
    for pattern in (SCRIPT_ELEMENT, STYLE_ELEMENT, HTML_COMMENT, HTML_TAG):
        out = F.regexp_replace(out, pattern, "")
    return out


def _cp1252_controls() -> list[str]:
    """What the code points 0x80..0x9F stand for in character references:
    the Windows-1252 character of that byte, or the code point itself where
    Windows-1252 leaves the byte undefined."""
    out = []
    for byte in range(0x80, 0xA0):
        try:
            out.append(bytes([byte]).decode("cp1252"))
        except UnicodeDecodeError:
            out.append(chr(byte))
    return out


# A numeric character reference (decimal or hexadecimal, ';' optional) or a
# name with its ';'.
ENTITY_REFERENCE = "&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z][A-Za-z0-9]*;)"
UNCOMMON_REFERENCE = f"&#|&(?!(?:{'|'.join(name[1:] for name, _ in HTML_ENTITIES)}))[A-Za-z][A-Za-z0-9]*;"


def _utf8_char(code: Column) -> Column:
    """The character with Unicode code point ``code`` (0 < code <= 0x10FFFF)."""
    def byte(v: Column) -> Column:
        return F.lpad(F.hex(v), 2, "0")

    def tail(shift: int) -> Column:
        return byte(F.shiftright(code, shift) % 64 + 0x80)

    hexed = (F.when(code < 0x80, byte(code))
             .when(code < 0x800, F.concat(byte(F.shiftright(code, 6) + 0xC0), tail(0)))
             .when(code < 0x10000, F.concat(byte(F.shiftright(code, 12) + 0xE0), tail(6), tail(0)))
             .otherwise(F.concat(byte(F.shiftright(code, 18) + 0xF0), tail(12), tail(6), tail(0))))
    return F.decode(F.unhex(hexed), "UTF-8")


def _numeric_reference(ref: Column) -> Column:
    """The text a numeric reference stands for, following the HTML rules:
    0 and surrogates or values past U+10FFFF give U+FFFD, 0x0D a carriage
    return, 0x80..0x9F their Windows-1252 characters, non-characters and
    most control characters nothing."""
    digits = F.regexp_extract(ref, r"^&#[xX]?0*([0-9a-fA-F]+)", 1)
    hexadecimal = ref.rlike(r"^&#[xX]")
    too_long = F.length(digits) > F.when(hexadecimal, 6).otherwise(7)
    code = F.when(hexadecimal, F.conv(digits, 16, 10)).otherwise(digits).try_cast("long")
    controls = F.array(*[F.lit(ch) for ch in _cp1252_controls()])
    removed = (code.between(0x1, 0x8) | (code == 0xB) | code.between(0xE, 0x1F)
               | code.between(0x7F, 0x9F) | code.between(0xFDD0, 0xFDEF)
               | ((code % 0x10000) >= 0xFFFE))
    return (F.when(too_long | (code > 0x10FFFF) | code.between(0xD800, 0xDFFF) | (code == 0),
                   F.lit("\ufffd"))
            .when(code == 0x0D, F.lit("\r"))
            .when(code.between(0x80, 0x9F), F.element_at(controls, (code - 0x7F).cast("int")))
            .when(removed, F.lit(""))
            .otherwise(_utf8_char(code)))


def _decode_named(c: Column) -> Column:
    """Named entities by plain replacement, '&amp;' last. Only '&amp;' yields
    an '&', so nothing it produces is decoded again: the same result as one
    left-to-right pass."""
    out = c
    for entity, text in HTML_ENTITIES:
        out = F.replace(out, F.lit(entity), F.lit(text))
    return out


def decode_entities(c: Column | str) -> Column:
    """Decodes character references as one left-to-right pass would.

    Numeric references and all names that HTML defines are replaced by the text
    they stand for, if the name ends with ';'; other names stay. What a
    reference produces is never decoded again, so '&amp;lt;' gives '&lt;' (the
    same as decoding '&amp;' last). Text with common names alone takes the
    plain-replacement path.
    """
    c = _col(c)
    return F.when(c.rlike(UNCOMMON_REFERENCE), _decode_single_pass(c)).otherwise(_decode_named(c))


def _entity_table() -> Column:
    """Names with their '&' and ';', and the text each stands for, as one constant map."""
    pairs = (f"&{name}\x02{text}" for name, text in html5.items() if name.endswith(";"))
    return F.str_to_map(F.lit("\x01".join(pairs)), F.lit("\x01"), F.lit("\x02"))


def _decode_single_pass(c: Column) -> Column:
    named = _entity_table()
    parts = F.split(c, ENTITY_REFERENCE, -1)
    refs = F.regexp_extract_all(c, F.lit(ENTITY_REFERENCE), 0)
    decoded = F.transform(refs, lambda r: F.when(r.startswith("&#"), _numeric_reference(r))
                          .otherwise(F.coalesce(F.element_at(named, r), r)))
    joined = F.aggregate(F.sequence(F.lit(1), F.size(refs)), F.element_at(parts, 1),
                         lambda acc, i: F.concat(acc, F.element_at(decoded, i),
                                                 F.element_at(parts, i + 1)))
    return F.when(F.size(refs) == 0, c).otherwise(joined)


def html_to_text(c: Column | str) -> Column:
    """Step 1: remove scripts, styles, comments and tags; decode entities."""
    return decode_entities(strip_tags(c))


def mask_urls(c: Column | str, token: str = URL_TOKEN) -> Column:
    """Step 3: links become the URL placeholder."""
    return F.regexp_replace(_col(c), URL_PATTERN, token)


def mask_mentions(c: Column | str, token: str = MENTION_TOKEN) -> Column:
    """Step 4: mentions become the USERTAGGING placeholder."""
    return F.regexp_replace(_col(c), MENTION_PATTERN, token)


def unwrap_hashtags(c: Column | str) -> Column:
    """Step 5: '#' before a non-space character is dropped."""
    return F.regexp_replace(_col(c), HASHTAG_PATTERN, "$1")


def strip_punctuation(c: Column | str) -> Column:
    """Deletes the 32 ASCII punctuation characters; other symbols stay."""
    return F.translate(_col(c), ASCII_PUNCTUATION, "")


FUSED_WORD_LIST = ["cannot", "gimme", "gonna", "gotta", "lemme", "wanna"]


def pad_quotes(c: Column | str) -> Column:
    """Puts spaces around curly quotes so they become tokens."""
    out = _col(c)
    for quote in CURLY_QUOTES:
        out = F.replace(out, F.lit(quote), F.lit(f" {quote} "))
    return out


def split_fused(c: Column | str) -> Column:
    """Splits cannot, gimme, gonna, gotta, lemme and wanna after three letters."""
    return F.regexp_replace(_col(c), FUSED_WORDS, FUSED_WORDS_REPLACEMENT)


def word_tokens(c: Column | str) -> Column:
    """Step 7: curly quotes and fused words split, then a white-space split."""
    return split_whitespace(split_fused(pad_quotes(c)))


def drop_stopwords(tokens: Column | str, stop_words: list[str] | None = None) -> Column:
    """Step 8: drop stop words and the placeholders, case-sensitively.

    Order and repeats are kept (unlike ``array_except``). The literal list
    becomes a hash set (InSet) in the optimised plan.
    """
    words = list(default_stop_words() if stop_words is None else stop_words)
    words += [URL_TOKEN, MENTION_TOKEN]
    return F.filter(_col(tokens), lambda t: ~t.isin(words))


def cleansed_text(c: Column | str) -> Column:
    """Steps 1 to 6 as one string: the text just before tokenising."""
    out = html_to_text(F.coalesce(_col(c), F.lit("")))
    out = F.lower(out)
    out = mask_urls(out)
    out = mask_mentions(out)
    out = unwrap_hashtags(out)
    return strip_punctuation(out)


def cleanse_tokens(c: Column | str, stop_words: list[str] | None = None,
                   lower_result: bool = True) -> Column:
    """Steps 1 to 9 as an array of tokens; a null text gives ``[]``.

    ``lower_result=False`` leaves out step 9, so placeholders fused to words
    keep their case (``bobUSERTAGGING``), as the presence-feature model wants.
    """
    tokens = drop_stopwords(word_tokens(cleansed_text(c)), stop_words)
    if lower_result:
        tokens = F.transform(tokens, lambda t: F.lower(t))
    return tokens


def with_cleansed_tokens(df: DataFrame, text_col: str, out: str = "tokens",
                         stop_words: list[str] | None = None,
                         lower_result: bool = True) -> DataFrame:
    """``cleanse_tokens`` as a chain of projections, for whole tables.

    Each step is its own projection over one working column, so a step can
    skip its regular expressions with a plain substring test ('<', '&',
    'www.' or 'http', '@', '#', a fused word) without repeating the steps
    before it. The result equals ``cleanse_tokens``.
    """
    w = "_cleansing"
    x = F.col(w)

    def guarded(needles: list[str], change: Column) -> Column:
        hit = x.contains(needles[0])
        for needle in needles[1:]:
            hit = hit | x.contains(needle)
        return F.when(hit, change).otherwise(x)

    steps = [
        guarded(["<"], strip_tags(x)),
        guarded(["&"], decode_entities(x)),
        F.lower(x),
        guarded(["www.", "http"], mask_urls(x)),
        guarded(["@"], mask_mentions(x)),
        guarded(["#"], unwrap_hashtags(x)),
        strip_punctuation(x),
        pad_quotes(x),
        guarded(FUSED_WORD_LIST, split_fused(x)),
    ]
    out_df = df.withColumn(w, F.coalesce(F.col(text_col), F.lit("")))
    for step in steps:
        out_df = out_df.withColumn(w, step)
    tokens = drop_stopwords(split_whitespace(x), stop_words)
    if lower_result:
        tokens = F.transform(tokens, lambda t: F.lower(t))
    return out_df.withColumn(out, tokens).drop(w)


def cleanse(c: Column | str, stop_words: list[str] | None = None) -> Column:
    """The cleansed tokens joined by single spaces."""
    return F.array_join(cleanse_tokens(c, stop_words), " ")


def ascii_only(c: Column | str) -> Column:
    """Deletes every character outside U+0000..U+007F."""
    return F.regexp_replace(_col(c), r"[^\x{00}-\x{7F}]", "")


def split_fields(c: Column | str, sep: str, names: list[str], limit: int = -1) -> list[Column]:
    """Splits on a literal separator and names the fields by position.

    Missing fields are NULL (no error on short lines); with ``limit`` the
    last field keeps any further separators.
    """
    parts = F.split(_col(c), re.escape(sep), limit)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def lower_text(c: Column | str) -> Column:
    """Lower-cases."""
    return F.lower(_col(c))


# Letters that do not decompose into an ASCII letter plus accents, and their
# usual transliterations.
SPECIAL_LETTERS = [
    ("ß", "ss"), ("æ", "ae"), ("Æ", "AE"), ("œ", "oe"), ("Œ", "OE"),
    ("ø", "o"), ("Ø", "O"), ("đ", "d"), ("Đ", "D"), ("ł", "l"), ("Ł", "L"),
    ("ħ", "h"), ("Ħ", "H"), ("ı", "i"), ("þ", "th"), ("Þ", "Th"), ("ð", "d"), ("Ð", "D"),
]
# Typographic marks folded to their ASCII look-alikes.
SINGLE_QUOTES = "‘’‚‛′"
DOUBLE_QUOTES = "“”„‟″"
DASHES = "‐‑‒–—―−"


def _accent_table() -> tuple[str, str]:
    """Latin letters with accents mapped to their base letter.

    Built from the Unicode decomposition of U+00C0..U+024F and U+1E00..U+1EFF:
    a letter whose compatibility decomposition is one ASCII letter followed
    only by combining marks maps to that letter.
    """
    src, dst = [], []
    for code in list(range(0xC0, 0x250)) + list(range(0x1E00, 0x1F00)):
        ch = chr(code)
        parts = unicodedata.normalize("NFKD", ch)
        base, marks = parts[:1], parts[1:]
        if (base.isascii() and base.isalpha() and marks
                and all(unicodedata.combining(m) for m in marks)):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


ACCENTED, ACCENT_BASES = _accent_table()


def fold_to_ascii(c: Column | str) -> Column:
    """Transliterates text to ASCII.

    Accented Latin letters lose their accents, a few letters become two
    (ß -> ss, æ -> ae, œ -> oe), curly quotes become straight, dashes become
    '-', and any other non-ASCII character is deleted.
    """
    out = _col(c)
    for letter, ascii_form in SPECIAL_LETTERS:
        out = F.replace(out, F.lit(letter), F.lit(ascii_form))
    out = F.translate(out, ACCENTED + SINGLE_QUOTES + DOUBLE_QUOTES + DASHES,
                      ACCENT_BASES + "'" * len(SINGLE_QUOTES) + '"' * len(DOUBLE_QUOTES)
                      + "-" * len(DASHES))
    return ascii_only(out)


def word_runs(c: Column | str) -> Column:
    """Lower-cased maximal runs of letters, digits and underscore."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_RUN), 0)


def contains_any_word(c: Column | str, keywords: list[str]) -> Column:
    """True when the text holds one of the keywords as a whole token, case ignored."""
    wanted = F.array(*[F.lit(k.lower()) for k in keywords])
    return F.arrays_overlap(word_runs(c), wanted)


def terms_of(c: Column | str) -> Column:
    """Runs of two or more letters, digits or underscores, in order."""
    return F.regexp_extract_all(_col(c), F.lit(TERM_RUN), 0)
