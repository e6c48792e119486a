"""Non-recursive extraction of leaf paths and types from arbitrarily nested JSON."""

import json
import re
import sys

from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JSON string and number tokens. Possessive quantifiers avoid a backtracking stack on long inputs.
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

MALFORMED = [("$", "malformed")]

_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_VALUE_RE = re.compile(
    rf"{_WHITESPACE_PATTERN}(?:(?P<string>{STRING})|(?P<number>{NUMBER_PATTERN})|(?P<boolean>true|false)"
    rf"|null|\{{{_WHITESPACE_PATTERN}\}}|\[{_WHITESPACE_PATTERN}\]|(?P<object>\{{)|(?P<list>\[))"
)
_KEY_RE = re.compile(rf"{_WHITESPACE_PATTERN}({STRING}){_WHITESPACE_PATTERN}:")
_DELIMITER_RE = re.compile(rf"{_WHITESPACE_PATTERN}([,\]}}]|\Z)")


def json_leaves(text: str) -> list[tuple[str, str]]:
    """Return the distinct leaf paths and types, or MALFORMED if ``text`` is not one JSON object."""
    if not text.lstrip().startswith("{"):
        return MALFORMED
    leaves, pos = set(), 0
    # Parallel stacks: the closing bracket and current path segment of each open container.
    closing_brackets, path_segments = [], []
    while value_match := _VALUE_RE.match(text, pos):
        pos = value_match.end()
        if value_match.lastgroup in ("object", "list"):
            closing_brackets.append("}" if value_match.lastgroup == "object" else "]")
            path_segments.append("[]")
        else:
            if value_match.lastgroup:
                leaves.add(("".join(path_segments)[1:], value_match.lastgroup))
            while (
                (delimiter := _DELIMITER_RE.match(text, pos))
                and closing_brackets
                and delimiter[1] == closing_brackets[-1]
            ):
                pos = delimiter.end()
                del closing_brackets[-1], path_segments[-1]
            if not delimiter or delimiter[1] != ("," if closing_brackets else ""):
                break
            if not closing_brackets:
                return sorted(leaves)
            pos = delimiter.end()
        if closing_brackets[-1] == "}":
            if not (key_match := _KEY_RE.match(text, pos)):
                break
            pos, path_segments[-1] = (
                key_match.end(),
                "." + json.loads(key_match[1]).encode(errors="replace").decode(),
            )
    return MALFORMED
