"""Chat template: turn delimiters, special token escaping, and parsing of formatted text."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BOS_TOKEN = "<s>"

# Start and end tokens for each known role. Other roles use generic tokens plus the role name.
_ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_OTHER_ROLE = "[ROLE]"
_OTHER_TEXT = "[TEXT]"
_OTHER_END = "[/TEXT]"

SPECIAL_TOKENS = (
    BOS_TOKEN,
    *(token for delimiters in _ROLE_DELIMITERS.values() for token in delimiters),
    _OTHER_ROLE,
    _OTHER_TEXT,
    _OTHER_END,
)


def _regex_alternation(strings) -> str:
    return "|".join(map(re.escape, strings))


_SPECIAL_TOKEN_LOOKAHEAD = (
    rf"(?=\\*+(?:{_regex_alternation(token[1:] for token in SPECIAL_TOKENS)}))"
)
_TURN_START_PATTERN = _regex_alternation(
    prefix for prefix, _ in _ROLE_DELIMITERS.values()
)
_TURN_END_PATTERN = _regex_alternation(
    [*(suffix for _, suffix in _ROLE_DELIMITERS.values()), _OTHER_END]
)
_TURN_PATTERN = (
    rf"(?s)(?:({_TURN_START_PATTERN})|{re.escape(_OTHER_ROLE)}(.*?){re.escape(_OTHER_TEXT)})"
    rf"(.*?)(?:{_TURN_END_PATTERN})"
)


def escape(text: Column) -> Column:
    """Escape every special token by inserting a backslash after its opening bracket.

    Tokens that are already escaped get an additional backslash, which keeps this reversible.
    """
    return F.regexp_replace(text, rf"([<\[]){_SPECIAL_TOKEN_LOOKAHEAD}", r"$1\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\{_SPECIAL_TOKEN_LOOKAHEAD}", "$1")


def turn_prefix(role: Column) -> Column:
    """Return the opening delimiter for a turn with the given role."""
    default_prefix = F.concat(F.lit(_OTHER_ROLE), escape(role), F.lit(_OTHER_TEXT))
    return _map_value(
        role,
        {name: prefix for name, (prefix, _) in _ROLE_DELIMITERS.items()},
        default_prefix,
    )


def turn_suffix(role: Column) -> Column:
    """Return the closing delimiter for a turn with the given role."""
    suffix_by_role = {name: suffix for name, (_, suffix) in _ROLE_DELIMITERS.items()}
    return _map_value(role, suffix_by_role, F.lit(_OTHER_END))


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an array of unescaped ``role, text`` structs, one per turn."""
    role_by_prefix = {prefix: name for name, (prefix, _) in _ROLE_DELIMITERS.items()}
    capture_groups = {"opener": 1, "role": 2, "text": 3}
    captures = (
        F.regexp_extract_all(formatted_text, F.lit(_TURN_PATTERN), group).alias(name)
        for name, group in capture_groups.items()
    )
    return F.transform(
        F.arrays_zip(*captures),
        lambda turn: F.struct(
            _map_value(turn["opener"], role_by_prefix, unescape(turn["role"])).alias(
                "role"
            ),
            unescape(turn["text"]).alias("text"),
        ),
    )


def _map_value(value: Column, mapping: dict[str, str], default: Column) -> Column:
    lookup = F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry))
    return F.coalesce(F.try_element_at(lookup, value), default)
