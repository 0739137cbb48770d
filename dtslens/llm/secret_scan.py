"""Finds secrets in texts: by their usual shape, and by decoding what could be a key or a signed token.

Three patterns find passwords and tokens that are assigned to a name, access key
ids, and long hexadecimal strings.  Encoded keys have no such shape, so every
run of base64 or hexadecimal characters that could begin one is decoded, and
reported only if its inside holds together:

* ``private_key``: DER structures (PKCS #1, PKCS #8 or an elliptic-curve key) whose
  lengths nest without a gap, or an OpenSSH private key whose fields do;
* ``signed_token``: three parts joined by dots, of which the first decodes to a JSON
  header that names its algorithm and the second to a JSON object.

The declared length of a structure says where a key ends, so text that follows it isn't
part of the finding, and a key that was cut off isn't reported.  Public keys
and certificates are no secrets.

A NULL text counts as empty and has no findings.  Repeated rows give repeated results.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from dtslens.llm.arrow import map_texts

#: All kinds, in the order in which findings at one place are listed.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
ASSIGNED = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
LEAST_ASSIGNED = 6
#: Runs are matched whole, so a least length in the pattern finds the same as a later check.
ACCESS_KEY, HEX = re.compile("AKIA[A-Z0-9]{16,}"), re.compile("[0-9a-f]{24,}")
#: Encoded keys: a DER sequence begins with the byte 0x30, so with M or 30; OpenSSH keys begin with their name.  Lines can be wrapped.
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])(?:M|b3BlbnNzaC1rZXktdjE)[A-Za-z0-9+/_-]{30,}(?:\r?\n[A-Za-z0-9+/_-]+)*={0,2}")
HEX_ENCODED = re.compile(r"(?<![0-9A-Fa-f])30(?:[0-9A-Fa-f]{2}){30,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])([A-Za-z0-9_-]{12,})\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]{20,})")
OPENSSH = b"openssh-key-v1\0"
SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06


class Finding(NamedTuple):
    kind: str
    start: int
    end: int


def element(data: bytes, at: int) -> tuple[int, int, int] | None:
    """Tag, start and end of the content of the DER element at a place; None if it doesn't fit the data."""
    if at + 2 > len(data):
        return None
    tag, length, start = data[at], data[at + 1], at + 2
    if length & 0x80:
        size = length & 0x7F
        length, start = int.from_bytes(data[start:start + size]), start + size
        if not 1 <= size <= 4 or length < 0x80:  # DER writes each length in one way only
            return None
    return (tag, start, start + length) if start + length <= len(data) else None


def elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]] | None:
    """The elements that fill a range; None if they leave a gap or reach over its end."""
    found = []
    while start < end:
        now = element(data, start)
        if now is None or now[2] > end:
            return None
        found.append(now)
        start = now[2]
    return found


def der_key_length(data: bytes) -> int | None:
    """Bytes of the DER private key that ``data`` begins with; None if there is none."""
    outer = element(data, 0)
    inside = outer and outer[0] == SEQUENCE and elements(data, *outer[1:])
    if not inside or len(inside) < 2 or inside[0][0] != INTEGER:
        return None
    version, tags = data[slice(*inside[0][1:])], [tag for tag, _, _ in inside]
    if version == b"\0" and len(tags) == 9 and set(tags) == {INTEGER}:  # RSA: version and eight numbers
        return outer[2]
    if version == b"\1" and tags[1] == OCTETS and set(tags[2:]) <= {0xA0, 0xA1} and inside[1][2] - inside[1][1] >= 16:
        return outer[2]  # elliptic curve: version, secret number, then curve and public key
    if version in (b"\0", b"\1") and tags[1:3] == [SEQUENCE, OCTETS]:  # any algorithm: its name, then the key
        names = elements(data, *inside[1][1:])
        return outer[2] if names and names[0][0] == OBJECT_ID else None
    return None


def openssh_key_length(data: bytes) -> int | None:
    """Bytes of the OpenSSH private key that ``data`` begins with: names, number of keys, public and private part."""
    at = len(OPENSSH)
    if not data.startswith(OPENSSH):
        return None
    for field in ("cipher", "derivation", "options", "count", "public", "private"):
        value, at = int.from_bytes(data[at:at + 4]), at + 4
        if field == "count":
            if value != 1:
                return None
        else:
            at += value
        if at > len(data):
            return None
    return at


def base64_bytes(text: str) -> bytes:
    """Decodes either alphabet, without padding; an incomplete last group is left out."""
    text = text.rstrip("=").translate({45: "+", 95: "/"})
    try:
        return binascii.a2b_base64(text + "=" * (-len(text) % 4) if len(text) % 4 != 1 else text[:-1])
    except binascii.Error:
        return b""


def json_object(part: str) -> dict:
    try:
        found = json.loads(base64_bytes(part))
    except (ValueError, RecursionError):
        return {}
    return found if isinstance(found, dict) else {}


def end_of_key(text: str, length: int) -> int:
    """Where the base64 characters of so many bytes end, padding included."""
    wanted = -(-length * 4 // 3)
    for at, character in enumerate(text):
        if wanted == 0:
            break
        wanted -= character not in "\r\n"
    else:
        return len(text)
    return at + len(text[at:at + -length % 3]) - len(text[at:at + -length % 3].lstrip("="))


def encoded_secrets(text: str) -> Iterator[Finding]:
    for run in ENCODED.finditer(text):
        data = base64_bytes(run[0].replace("\r", "").replace("\n", ""))
        if length := der_key_length(data) or openssh_key_length(data):
            yield Finding("private_key", run.start(), run.start() + end_of_key(run[0], length))
    for run in HEX_ENCODED.finditer(text):
        if length := der_key_length(bytes.fromhex(run[0])):
            yield Finding("private_key", run.start(), run.start() + 2 * length)
    for run in TOKEN.finditer(text):
        if isinstance(json_object(run[1]).get("alg"), str) and json_object(run[2]):
            yield Finding("signed_token", *run.span())


def secrets_in(text: str | None) -> list[Finding]:
    """All findings, by start and then by kind."""
    text = text or ""
    found = [Finding("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [Finding(kind, *m.span()) for kind, pattern in (("access", ACCESS_KEY), ("hex", HEX)) for m in pattern.finditer(text)]
    return sorted([*found, *encoded_secrets(text)], key=lambda f: (f.start, KINDS.index(f.kind)))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document, ``secrets``: kind, start and end (exclusive) of each finding, in characters."""
    secret = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    return map_texts(docs, id_column, text_column, [T.StructField("secrets", T.ArrayType(secret))],
                     lambda texts: [([f._asdict() for f in secrets_in(text)],) for text in texts])
