"""Expressions for parsing CSV lines, headers and fields.

These functions take and return Spark SQL strings so they can be nested in the lambdas of
higher-order array functions. Spark's built-in CSV reader is unsuitable here: it binds columns by
position across files, drops empty lines and silently replaces invalid bytes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

# Unicode whitespace plus the four ASCII separator characters.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,]*+)'


def first_line(content: str) -> str:
    """Return the bytes of binary ``content`` before its first line terminator."""
    return rf"substring_index(substring_index(string({content}), '\n', 1), '\r', 1)"


def split_lines(content: str, is_utf8: str) -> str:
    """Split binary ``content`` on LF, CRLF and CR, preserving the bytes of each line.

    Splitting would replace invalid UTF-8 bytes, so such content is round-tripped through
    Latin-1, which maps every byte to a character losslessly.
    """

    def split_on_newlines(text: str) -> str:
        return rf"split(replace(replace({text}, '\r\n', '\n'), '\r', '\n'), '\n')"

    utf8_lines = split_on_newlines(f"string({content})")
    latin1_lines = split_on_newlines(f"decode({content}, 'ISO-8859-1')")
    reencoded_lines = (
        f"transform({latin1_lines}, piece -> string(encode(piece, 'ISO-8859-1')))"
    )
    return f"IF({is_utf8}, {utf8_lines}, {reencoded_lines})"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return rf"regexp_replace({text}, r'^{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z', '')"


def is_blank(text: str) -> str:
    """Check if ``text`` is empty or all whitespace. Most values short-circuit on the first byte."""
    return rf"({text} = '' OR {text} NOT BETWEEN '!' AND '~' AND {text} RLIKE r'^{_WHITESPACE_PATTERN}++\z')"


def is_well_quoted(line: str) -> str:
    """Check that each quoted field in ``line`` ends with a quote and doubles embedded quotes."""
    return rf"""(NOT contains({line}, '"') OR {line} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z')"""


def parse_fields(line: str) -> str:
    """Split a well-quoted ``line`` into values, unquoted but otherwise unchanged."""
    # A line never contains LF, so LF can mark the start of each token: a field, or the remainder
    # of a quoted field after an escaped quote. Only the latter start with a quote and are rejoined.
    token_pattern = r',"([^"]*+)"|("[^"]*+)"|,([^,]*+)'
    delimited = rf"regexp_replace(',' || {line}, r'{token_pattern}', '\n$1$2$3')"
    unquoted = rf"""split(substr(replace({delimited}, '\n"', '"'), 2), '\n')"""
    return f"""IF(contains({line}, '"'), {unquoted}, split({line}, ','))"""


def parse_raw_header(header: str) -> str:
    """Split a header into trimmed column names, preserving case, quotes and any BOM."""
    return f"transform(split({header}, ','), name -> {strip_whitespace('name')})"


def parse_normalized_header(header: str) -> str:
    """Split a header into trimmed, lowercase column names without quotes or a BOM."""
    without_bom = rf"regexp_replace({header}, r'^\x{{FEFF}}', '')"
    names = f"IF({is_well_quoted(without_bom)}, {parse_fields(without_bom)}, split({without_bom}, ','))"
    return f"transform({names}, name -> {strip_whitespace(_to_lowercase('name'))})"


def _to_lowercase(text: str) -> str:
    # Avoid lower() for ASCII: its first call takes seconds per executor to load Unicode tables.
    ascii_lowered = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"IF(length({text}) = octet_length({text}), {ascii_lowered}, lower({text}))"
