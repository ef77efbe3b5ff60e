"""List-valued text: Python list literals, comma lists and arrays of structs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One element of a Python list literal: a single- or double-quoted string (escapes allowed) or None.
# Repeats are possessive: others use up the Java stack on texts of a few thousand characters.
_ITEM = r"""'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|None"""
# A whole well-formed literal made of such elements (a trailing comma is allowed).
_LITERAL = rf"(?s)^\[\s*(?:(?:{_ITEM})(?:\s*,\s*(?:{_ITEM}))*+\s*,?)?\s*\]$"
# Pieces of a string literal's body: one escape sequence, or a run of plain characters.
_TOKEN = r"(?s)\\x[0-9a-fA-F]{2}|\\u[0-9a-fA-F]{4}|\\U[0-9a-fA-F]{8}|\\[0-7]{1,3}|\\.|[^\\]+"
# Escapes that stand for one fixed character in a Python string literal.
_SIMPLE_ESCAPES = {
    "\\\\": "\\", "\\'": "'", '\\"': '"', "\\n": "\n", "\\t": "\t", "\\r": "\r",
    "\\a": "\x07", "\\b": "\x08", "\\f": "\x0c", "\\v": "\x0b", "\\\n": "",
}
# Escape tokens that Python rejects: truncated hex escapes and names (the tokenizer leaves
# them as two characters), lone surrogates, and code points past U+10FFFF.
_BAD_ESCAPE = r"^\\[xuUN]$|^\\u[dD][89a-fA-F]|^\\U(?!0010|000[0-9a-fA-F])"


def _unescape_token(token: Column) -> Column:
    simple = F.create_map(*[F.lit(x) for pair in _SIMPLE_ESCAPES.items() for x in pair])
    octal = F.lpad(F.conv(F.substring(token, 2, 3), 8, 16), 4, "0")
    return (F.when(~token.startswith("\\"), token)
            .when(token.rlike(r"^\\x[0-9a-fA-F]{2}$"), F.decode(F.unhex(F.substring(token, 3, 2)), "ISO-8859-1"))
            .when(token.rlike(r"^\\u[0-9a-fA-F]{4}$"), F.decode(F.unhex(F.substring(token, 3, 4)), "UTF-16BE"))
            .when(token.rlike(r"^\\U[0-9a-fA-F]{8}$"), F.decode(F.unhex(F.substring(token, 3, 8)), "UTF-32"))
            .when(token.rlike(r"^\\[0-7]{1,3}$"), F.decode(F.unhex(octal), "UTF-16BE"))
            .otherwise(F.coalesce(F.try_element_at(simple, token), token)))


def _tokens(body: Column) -> Column:
    return F.regexp_extract_all(body, F.lit(_TOKEN), 0)


def has_bad_escape(body: Column) -> Column:
    """True when a Python string literal's body holds an escape that Python rejects."""
    return F.exists(_tokens(body), lambda t: t.rlike(_BAD_ESCAPE))


def unescape_string_body(body: Column) -> Column:
    """The value of a Python string literal's body (the text between its quotes).

    Handles the escapes Python writes and reads: ``\\\\``, quotes, ``\\n``-style controls,
    ``\\xhh``, ``\\uhhhh``, ``\\Uhhhhhhhh`` and octal; an unknown escape such as ``\\q`` stays
    as written. Check :func:`has_bad_escape` first: rejected escapes are not decoded.
    """
    return F.array_join(F.transform(_tokens(body), _unescape_token), "")


def parse_list_literal(text: Column) -> Column:
    """Parse the text of a Python list of strings into ``array<string>``.

    Both quote styles are accepted, escapes are decoded and ``None`` elements become null.
    Malformed text (for example a truncated literal, or an escape Python rejects) gives ``[]``
    and null stays null. The whole parse is built from JVM string functions.
    """
    bodies = F.transform(F.regexp_extract_all(text, F.lit(_ITEM), 0), lambda s: F.when(
        s != F.lit("None"), F.substring(s, 2, F.length(s) - 2)))
    bad = F.exists(bodies, lambda b: F.coalesce(has_bad_escape(b), F.lit(False)))
    items = F.transform(bodies, lambda b: F.when(b.isNotNull(), unescape_string_body(b)))
    empty = F.array().cast("array<string>")
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when(text.rlike(_LITERAL) & ~bad, items)
            .otherwise(empty))


def split_commas(text: Column) -> Column:
    """Split comma-separated text into an array without trimming (``a, b`` keeps `` b``)."""
    return F.split(text, ",", -1)


def pluck(array_of_structs: Column, field: str) -> Column:
    """The named field of every struct in an array, in order."""
    return F.transform(array_of_structs, lambda s: s[field])


def join_list(array: Column, sep: str = ", ") -> Column:
    """Array elements joined with a separator; an empty array gives ''."""
    return F.array_join(array, sep)


def ids_to_json(ids: Column) -> Column:
    """An id array as JSON text (``[1,2]``), the form id lists take in text-only stores."""
    return F.to_json(ids)


def json_to_ids(text: Column) -> Column:
    """JSON id-list text back to ``array<bigint>``; malformed text gives null."""
    return F.from_json(text, "array<bigint>")
