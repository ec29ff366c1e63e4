"""Running Python-dialect regexes on Spark's Java engine.

Rules store patterns as written for Python's ``re``. :func:`to_java_regex`
rewrites what Java reads differently:

* ``\\s`` and ``\\S`` also count the separators U+001C..U+001F as space;
* ``$`` and ``.`` know only ``\\n`` as a line end (Java's ``d`` flag), and
  ``\\Z`` is the very end of the text;
* inside ``[...]``, ``[`` and ``&&`` are plain characters;
* named groups are ``(?P<name>...)``, with underscores allowed;
* a ``{`` that starts no quantifier is a plain character, ``{,n}`` is ``{0,n}``;
* ``(?#...)`` is a comment, and ``\\N{...}`` a character by its Unicode name.

Java has nothing like ``(?(1)a|b)``, a choice by whether a group took part.
"""

from __future__ import annotations

import re
import unicodedata

# The project's default text pattern: letters, digits, underscores, spaces.
DEFAULT_TEXT_PATTERN = r"^[A-Za-z0-9_\s]*$"

_SPACE = r"\s\x1c-\x1f"
_ESCAPE = re.compile(r"\\(0[0-7]{0,2}|U[0-9A-Fa-f]{8}|N\{[^}]*\}|.)", re.DOTALL)
_GROUP = re.compile(r"\(\?P(?:<(\w+)>|=(\w+)\))")
_COMMENT = re.compile(r"\(\?#[^)]*\)")
_REPEAT = re.compile(r"\{(\d*)(,?)(\d*)\}")


def _escape(text: str, in_class: bool) -> str:
    """The Java form of one escape, given without its backslash."""
    if text == "s":
        return _SPACE if in_class else f"[{_SPACE}]"
    if text == "S":
        return f"[^{_SPACE}]"
    if text == "Z":
        return r"\z"
    if text[0] == "0":
        return rf"\x{{{int(text, 8):x}}}"
    if text[0] == "U" and len(text) > 1:
        return rf"\x{{{text[1:]}}}"
    if text[0] == "N":
        return rf"\x{{{ord(unicodedata.lookup(text[2:-1])):x}}}"
    return "\\" + text


def to_java_regex(pattern: str) -> str:
    """Translate a Python ``re`` pattern for ``rlike`` (search semantics).

    Raises ``re.error`` if Python would not accept the pattern, or if it
    chooses by whether a group took part.
    """
    names = {name: f"g{number}" for name, number in re.compile(pattern).groupindex.items()}
    out = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        taken = 1
        if ch == "\\":
            found = _ESCAPE.match(pattern, i)
            ch, taken = _escape(found[1], in_class), len(found[0])
        elif in_class:
            if ch == "]":
                in_class = False
            elif ch in "[&":
                ch = "\\" + ch
        elif ch == "[":
            in_class = True
            # A bracket right after the opening is a member of the class.
            opening = re.compile(r"\[(\^?)(\]?)").match(pattern, i)
            ch, taken = "[" + opening[1] + (r"\]" if opening[2] else ""), len(opening[0])
        elif ch == "(" and (found := _GROUP.match(pattern, i)):
            ch, taken = f"(?<{names[found[1]]}>" if found[1] else rf"\k<{names[found[2]]}>", len(found[0])
        elif ch == "(" and (found := _COMMENT.match(pattern, i)):
            ch, taken = "", len(found[0])
        elif pattern.startswith("(?(", i):
            raise re.error("choices by group, (?(...)...), are not supported", pattern, i)
        elif ch == "{":
            found = _REPEAT.match(pattern, i)
            if found and (found[1] or found[2]):
                ch, taken = f"{{{found[1] or 0}{found[2]}{found[3]}}}", len(found[0])
            else:
                ch = r"\{"
        out.append(ch)
        i += taken
    return "(?Ud)" + "".join(out)
