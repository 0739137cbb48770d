"""Column expressions for decoding files, splitting paths and matching SQL text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# XML namespaces of package files and project parameter files.
DTS_NS = "www.microsoft.com/SqlServer/Dts"
SSIS_NS = "www.microsoft.com/SqlServer/SSIS"

# Patterns whose matches define report values (Java regex syntax).
# A package call: the text between PackageName tags, not crossing a line.
RE_CHILD = r"<PackageName>(.*?)</PackageName>"
# A statement that starts with EXEC, after at most one quote or space.
RE_EXEC = r'(?i)^[" ]?Exec'
# The procedure name taken from a statement: first hit, no digits, no word boundary.
RE_PROC = r"(?i)sp[a-zA-Z_]+"
# The procedure name taken from a script's file name (case-sensitive).
RE_PROC_FILE = r"sp[a-zA-Z_]+"
# The database qualifier of a reference: first dotted prefix.
RE_DB = r"([a-zA-Z0-9_\[\]]+)\."
# Table references in SQL text; C is the run of name characters after a keyword.
_C = r"[ _@A-Za-z0-9.\[\]]+"
RE_SQL = (
    r"(?i)FROM\s+" + _C + r"|join[ _A-Za-z0-9.\[\]]+|insert\s+into\s+" + _C
    + r"|declare" + _C + r"|update\s+" + _C
)
# A procedure called from inside a procedure body; group 3 is the callee.
RE_BODY_EXEC = r"(?i)\bexec(ute)?\s+(\[?dbo\]?\.)?\[?(sp[a-zA-Z_]+)"

NO_DB = "No db found"

_BOM_UTF8 = bytearray(b"\xef\xbb\xbf")
_BOM_UTF16LE = bytearray(b"\xff\xfe")
_BOM_UTF16BE = bytearray(b"\xfe\xff")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf16_odd(content: str | Column) -> Column:
    """True when bytes start with a UTF-16 mark but an odd number follow it."""
    c = _col(content)
    mark = F.substring(c, 1, 2)
    is16 = (mark == F.lit(_BOM_UTF16LE)) | (mark == F.lit(_BOM_UTF16BE))
    return is16 & ((F.length(c) - 2) % 2 == 1)


# Half a surrogate pair in UTF-16 bytes that were read as one character each.
_HALF_PAIR_LE = r"(?s)^(?:..)*?(?:.[\xD8-\xDB](?!.[\xDC-\xDF])|(?<![\xD8-\xDB]).[\xDC-\xDF])"
_HALF_PAIR_BE = r"(?s)^(?:..)*?(?:[\xD8-\xDB].(?![\xDC-\xDF])|(?<![\xD8-\xDB].)[\xDC-\xDF].)"


def decoded_text(content: str | Column) -> Column:
    """Decode raw file bytes to text.

    UTF-16 after a UTF-16 byte-order mark (NULL when the bytes after the mark
    are odd in number or hold half a surrogate pair); otherwise UTF-8 with a leading mark dropped when the
    bytes are valid UTF-8; otherwise ISO-8859-1, which accepts any byte.
    """
    c = _col(content)
    mark2 = F.substring(c, 1, 2)
    body16 = F.substring(c, 3, 2**31 - 1)
    even = (F.length(c) - 2) % 2 == 0
    units = F.decode(body16, "ISO-8859-1")
    utf8 = F.when(F.substring(c, 1, 3) == F.lit(_BOM_UTF8), F.substring(c, 4, 2**31 - 1)).otherwise(c)
    utf8_text = utf8.cast("string")
    return (
        F.when(mark2 == F.lit(_BOM_UTF16LE), F.when(even & ~units.rlike(_HALF_PAIR_LE), F.decode(body16, "UTF-16LE")))
        .when(mark2 == F.lit(_BOM_UTF16BE), F.when(even & ~units.rlike(_HALF_PAIR_BE), F.decode(body16, "UTF-16BE")))
        .when(F.is_valid_utf8(utf8_text), utf8_text)
        .otherwise(F.decode(c, "ISO-8859-1"))
    )


def path_segment(path: str | Column, index: int) -> Column:
    """Segment of a '/'-separated path; negative indexes count from the end."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(index))


def project_of(path: str | Column) -> Column:
    """Folder just above the file name."""
    return path_segment(path, -2)


def file_name_of(path: str | Column) -> Column:
    """Last path segment."""
    return path_segment(path, -1)


def folder_of(path: str | Column) -> Column:
    """Everything before the last '/'."""
    return F.regexp_extract(_col(path), r"^(.*)/[^/]*$", 1)


def strip_suffix(text: str | Column, suffix: str) -> Column:
    """Remove one trailing ``suffix`` (case-sensitive)."""
    c = _col(text)
    return F.when(c.endswith(suffix), F.left(c, F.length(c) - len(suffix))).otherwise(c)


def package_key(path: str | Column, extension: str = ".dtsx") -> Column:
    """``<project>_<file name without one trailing extension>``."""
    return F.concat(project_of(path), F.lit("_"), strip_suffix(file_name_of(path), extension))


def empty_to_null(c: str | Column) -> Column:
    """Empty strings become NULL."""
    return F.nullif(_col(c), F.lit(""))


def first_match(text: str | Column, pattern: str) -> Column:
    """First regex hit, NULL when there is none."""
    return F.regexp_substr(_col(text), F.lit(pattern))


def sql_reference_hits(text: str | Column) -> Column:
    """Array of every table-reference hit in SQL text (empty for NULL text)."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(RE_SQL), 0), F.array().cast("array<string>"))


def db_of_reference(hit: str | Column) -> Column:
    """First dotted qualifier of a reference hit, or the no-database marker."""
    return F.coalesce(F.nullif(F.regexp_extract(_col(hit), RE_DB, 1), F.lit("")), F.lit(NO_DB))


def statement_fingerprint(sql: str | Column) -> Column:
    """Normalise SQL so that statements differing only in case, spacing and literals match.

    Lower-case; quoted strings become '?'; digit runs not preceded by a name
    character become '0'; white-space runs become one space; trimmed.
    """
    s = F.lower(_col(sql))
    s = F.regexp_replace(s, r"'[^']*'", "?")
    s = F.regexp_replace(s, r"(?<![\p{L}0-9_])[0-9]+", "0")
    s = F.regexp_replace(s, r"\s+", " ")
    return F.trim(s)


def normalized_package_name(text: str | Column) -> Column:
    """Fold a hand-typed package name: trimmed, lower case, final '.dtsx' dropped,
    and each run of '/', '\\', '|', '_' or spaces turned into one '_'."""
    s = strip_suffix(F.lower(F.trim(_col(text))), ".dtsx")
    return F.regexp_replace(s, r"[/\\|_ ]+", "_")
