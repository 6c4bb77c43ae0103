"""Secret scans with structural confirmation.

Plain patterns find assignments, access keys and long hexadecimal runs.
Other long encoded runs are reported only when they decode to something that
has a secret's structure: a private key in DER, whose nested lengths must
fill their parents exactly, an OpenSSH key container, or a signed token with
a readable header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("assign", "access", "hex", "key", "jwt")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Only whole runs count, so a run of fewer characters can be passed over at once.
HEX = re.compile(r"[0-9a-f]{16,}")
# Beginning with a run and never giving back keeps long runs without a dot linear.
SIGNED_TOKEN = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+\.[A-Za-z0-9_-]{2,}\.[A-Za-z0-9_-]+")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
ARMOURED = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:[^-]|-(?!----))++)-----END [A-Z ]*PRIVATE KEY-----")
#: Escapes of strings in JSON and source code, also when escaped again.
ESCAPED = re.compile(r"\\+(?:u00([0-9A-Fa-f]{2})|([nrt/]))")
ARMOUR_HEADER = re.compile(r"([A-Za-z][A-Za-z-]*):\s*(\S+)")
#: Object identifiers of password-based encryption begin with these bytes (PKCS #5 and PKCS #12).
PASSWORD_BASED = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c01"))
SHORTEST_ENCODED = 36


def decoded(run: str) -> Iterator[bytes]:
    """What a run stands for, read as hexadecimal and as base64 in its plain and URL-safe alphabets."""
    if len(run) % 2 == 0:
        try:
            yield binascii.unhexlify(run)
        except ValueError:
            pass
    body = "".join(run.split()).rstrip("=").replace("-", "+").replace("_", "/")
    if len(body) % 4 != 1:
        try:
            yield base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
        except ValueError:
            pass


def elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements that fill ``data`` exactly, or None when the lengths don't add up."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length > 0x80:
            wide = length & 0x7F
            if wide > 4 or at + wide > len(data):
                return None
            length, at = int.from_bytes(data[at:at + wide], "big"), at + wide
        elif length == 0x80:
            return None
        if at + length > len(data):
            return None
        found.append((tag, data[at:at + length]))
        at += length
    return found


def is_private_key(data: bytes) -> bool:
    """Whether bytes are an OpenSSH container or a DER private key.

    A DER private key is one sequence that begins with a small version number
    and then holds the key itself: integers (RSA), an octet string (elliptic
    curves), or an algorithm sequence and an octet string (PKCS #8).  An
    encrypted one has no version, and its algorithm is a password-based one.
    """
    if data.startswith(b"openssh-key-v1\0"):
        return True
    top = elements(data) if data[:1] == b"\x30" else None
    if not top or len(top) != 1:
        return False
    parts = elements(top[0][1])
    if parts and [tag for tag, _ in parts] == [0x30, 0x04]:
        algorithm = elements(parts[0][1])
        return bool(algorithm) and algorithm[0][0] == 0x06 and algorithm[0][1].startswith(PASSWORD_BASED)
    if not parts or len(parts) < 2 or parts[0][0] != 0x02 or len(parts[0][1]) != 1 or parts[0][1][0] > 1:
        return False
    tags = [tag for tag, _ in parts]
    if tags[1] == 0x30:
        return len(tags) > 2 and tags[2] == 0x04 and elements(parts[1][1]) is not None
    return (tags[1] == 0x04 and len(parts[1][1]) >= 16) or (len(tags) >= 9 and set(tags[1:9]) == {0x02})


def is_armoured_key(body: str) -> bool:
    """Whether the text between a private key's BEGIN and END lines holds a key.

    Line ends may be escaped, and headers may come first.  A DEK-Info header
    means that the key is encrypted as a whole, which leaves no structure but
    full cipher blocks, each as long as the header's initial vector.
    """
    plain = ESCAPED.sub(lambda m: chr(int(m[1], 16)) if m[1] else "/" if m[2] == "/" else "\n", body)
    headers = dict(ARMOUR_HEADER.findall(plain))
    runs = decoded(ARMOUR_HEADER.sub("", plain))
    if "DEK-Info" not in headers:
        return any(map(is_private_key, runs))
    vector = headers["DEK-Info"].partition(",")[2]
    return re.fullmatch(r"(?:[0-9A-Fa-f]{16}){1,2}", vector) is not None and any(
        data and len(data) % (len(vector) // 2) == 0 for data in runs)


def is_signed_token(run: str) -> bool:
    """Whether the run's first part is a JSON header that names a signing algorithm."""
    head = run.split(".")[0]
    try:
        header = json.loads(base64.urlsafe_b64decode(head + "=" * (-len(head) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[int, int, int, bool]]:
    """Spans (start, kind number, end, base) of a text in order; a NULL text has none.

    ``base`` tells the plain patterns' spans from the confirmed ones.
    """
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end(), True) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), True) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    longest = max(map(len, text.split()), default=0)
    if longest >= 16:
        found += [(m.start(), 2, m.end(), True) for m in HEX.finditer(text)]
    if longest >= SHORTEST_ENCODED:
        found += [(m.start(), 3, m.end(), False) for m in ENCODED.finditer(text) if any(map(is_private_key, decoded(m[0])))]
        found += [(m.start(), 4, m.end(), False) for m in SIGNED_TOKEN.finditer(text) if is_signed_token(m[0])]
    if "PRIVATE KEY-----" in text:
        inside = {start for start, kind, _, _ in found if kind == 3}
        found += [(m.start(1), 3, m.end(1), False) for m in ARMOURED.finditer(text)
                  if not inside & set(range(m.start(1), m.end(1))) and is_armoured_key(m[1])]
    return sorted(found)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_())]))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of every document, as an array ``spans`` of (kind, start, end, base).

    Offsets are code points, the end exclusive.  Each row of ``docs`` gives
    one row with its doc_id; other columns than doc_id and text are left out.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": a, "end": b, "base": base} for a, k, b, base in find_secrets(text)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, SPANS)], names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", docs["text"].cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,base:boolean>>")
