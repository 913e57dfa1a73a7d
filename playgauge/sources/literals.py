"""Line parsers for the raw dump, whose records are Python dictionary literals.

Lines are parsed, never executed. Any line containing a function call or a bare identifier is rejected.
"""

from __future__ import annotations

import ast
import json
import math
import re
import sys

from playgauge.sources.tables import REVIEW_FIELDS

TYPE_NAMES = {
    str: "text",
    int: "integer",
    float: "float",
    bool: "boolean",
    type(None): "none",
    list: "list",
    dict: "dictionary",
}

_NUMERIC_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
_CONSTANTS = {"True": True, "False": False, "None": None}
_ESCAPE = r"""\\[\\'"nrtxuU]"""
_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\0\r\n]++|{_ESCAPE})*+{quote}" for quote in "'\""
)
_SCALAR = r"True|False|None|-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?"
_FLAT_ITEM = re.compile(rf"u?'(\w+)': (?:u?({_STRING})|({_SCALAR}))(?:, |\}}\Z)")
_JSON_STRING_OR_INFINITY = re.compile(r'("(?:[^"\\]++|\\.)*+")|Infinity')
_SURROGATE = re.compile(r"[\ud800-\udfff]")


def parse_record(line: str) -> dict:
    """Parse a line as exactly one dictionary literal. Raises ValueError with the rejection reason on failure."""
    text = line.strip()
    if not text:
        raise ValueError("blank line")
    return parse_flat_record(text) or parse_any_record(text)


def parse_flat_record(text: str) -> dict | None:
    """Parse a flat record in the crawler's standard format, or return None if the text does not match.

    This regex fast path handles nearly all lines and is several times faster than building an AST.
    """
    parts = _FLAT_ITEM.split(text)
    unmatched, keys, strings, scalars = (parts[i::4] for i in range(4))
    if not keys or unmatched[0] != "{" or any(unmatched[1:]) or not text.endswith("}"):
        return None
    return {
        key: _unquote(string) if string else _parse_scalar(scalar)
        for key, string, scalar in zip(keys, strings, scalars)
    }


def _unquote(string: str) -> str:
    if "\\" not in string:
        return string[1:-1]
    return _join_surrogate_pairs(
        string[1:-1].encode("ascii", "backslashreplace").decode("unicode_escape")
    )


def _parse_scalar(token: str) -> object:
    if token in _CONSTANTS:
        return _CONSTANTS[token]
    return float(token) if "." in token else int(token)


def parse_any_record(text: str) -> dict:
    """Parse a dictionary literal from its AST, regardless of formatting."""
    try:
        node = ast.parse(text, mode="eval").body
    except SyntaxError as error:
        raise ValueError(error.msg) from None
    except (MemoryError, RecursionError):
        raise ValueError("nested too deeply") from None
    if not isinstance(node, ast.Dict) or node.end_col_offset - node.col_offset != len(
        text.encode()
    ):
        raise ValueError("not exactly one dictionary literal")
    return _eval_literal_node(node)


def _eval_literal_node(node: ast.expr | None) -> object:
    if isinstance(node, ast.Constant) and type(node.value) in TYPE_NAMES:
        return (
            _join_surrogate_pairs(node.value) if type(node.value) is str else node.value
        )
    if isinstance(node, ast.Dict):
        keys = [_eval_literal_node(key) for key in node.keys]
        if any(type(key) is not str for key in keys):
            raise ValueError("a key is not text")
        return dict(zip(keys, map(_eval_literal_node, node.values)))
    if isinstance(node, ast.List):
        return [_eval_literal_node(item) for item in node.elts]
    if isinstance(node, ast.UnaryOp) and isinstance(node.op, (ast.UAdd, ast.USub)):
        if isinstance(node.operand, ast.Constant) and type(node.operand.value) in (
            int,
            float,
        ):
            return ast.literal_eval(node)
    raise ValueError(f"holds something other than plain data ({type(node).__name__})")


def _join_surrogate_pairs(text: str) -> str:
    """Combine UTF-16 surrogate pairs into single characters, leaving lone surrogates unchanged."""
    if text.isascii() or not _SURROGATE.search(text):
        return text
    return text.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "surrogatepass"
    )


def replace_lone_surrogates(text: str) -> str:
    """Replace lone UTF-16 surrogates with U+FFFD, since a UTF-8 string column cannot store them."""
    return text if text.isascii() else _SURROGATE.sub("\ufffd", text)


def typed_fields(record: dict) -> list:
    """Return the nine review field values, with None for missing fields and type mismatches."""
    return [
        _CONVERTERS[data_type](record.get(name))
        for name, data_type in REVIEW_FIELDS.items()
    ]


def _to_finite_float(value: object) -> float | None:
    """Convert a number or a numeric string such as '7.5' to a finite float, or return None. Booleans return None."""
    if type(value) is str and _NUMERIC_TEXT.fullmatch(value.strip()):
        value = float(value.strip())
    elif type(value) is int and abs(value) <= sys.float_info.max:
        value = float(value)
    return value if type(value) is float and math.isfinite(value) else None


_CONVERTERS = {
    "string": lambda value: (
        replace_lone_surrogates(value) if type(value) is str else None
    ),
    "boolean": lambda value: value if type(value) is bool else None,
    "int": lambda value: (
        value if type(value) is int and -(2**31) <= value < 2**31 else None
    ),
    "double": _to_finite_float,
}


def to_json(record: dict) -> str:
    """Serialize a record to JSON, escaping non-ASCII characters so readers cannot mistake them for line breaks.

    JSON has no infinity literal, so infinity is written as ``1e999``, which overflows to infinity when parsed.
    """
    text = json.dumps(record)
    return (
        _JSON_STRING_OR_INFINITY.sub(lambda match: match[1] or "1e999", text)
        if "Infinity" in text
        else text
    )
