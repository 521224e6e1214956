"""Search for credentials in texts: known forms, and strings that look random.

Three patterns find the usual forms. Beyond them, a long string close behind a
sensitive word is compressed with a dictionary of common identifiers and the
text around it. Names, paths and repeated values shrink to a few bytes, random
keys do not; a string that still needs most of its length is reported.
"""

from __future__ import annotations

import re

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
BASE_KINDS = ["assign", "access", "hex"]
KINDS = [*BASE_KINDS, "novel"]

#: Words behind which a random string is probably a credential.
SENSITIVE_WORDS = (
    "password", "passwd", "secret", "token", "auth", "bearer", "credential", "private", "signature", "session", "cookie", "pwd", "access", "key",
)
#: The string may stand on a later line, and go on over the lines of a key block.
#: It is only looked at, so that a sensitive word inside it counts as well.
SENSITIVE = re.compile(
    r"(?:" + "|".join(SENSITIVE_WORDS) + r")(?=.{0,24}?(?<![A-Za-z0-9+/_=-])"
    r"([A-Za-z0-9+/_=-]{20,}(?:\r?\n[A-Za-z0-9+/=]{40,})*(?:\r?\n[A-Za-z0-9+/=]+(?=\r?\n-----END))?))",
    re.IGNORECASE | re.ASCII | re.DOTALL,
)
#: Names that occur in much code, as the start of every dictionary.
IDENTIFIERS = (
    "access account address application authorization bearer certificate client configuration connection content "
    "credential database default description development document environment function identifier information "
    "integration localhost message object organization parameter password private production property public "
    "reference repository request resource response secret service session signature storage template token "
    "username version abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 https://www. "
)
AROUND = 600
#: Least share of its length that a random string needs when compressed.
NOVELTY = 0.6


def novelty(text: str, start: int, end: int) -> float:
    """Compressed bytes that ``text[start:end]`` adds, for each of its own."""
    near = text[max(0, start - AROUND) : start] + "\n" + text[end : end + AROUND]
    primed = zstandard.ZstdCompressionDict((IDENTIFIERS + near).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=19, dict_data=primed, write_content_size=False, write_checksum=False, write_dict_id=False)
    return (len(packer.compress(text[start:end].encode())) - len(packer.compress(b""))) / (end - start)


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """Start, end (exclusive) and kind of every find, in code points, by start
    and then in the order of ``KINDS``."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        found += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), 1) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    if any(word in lower for word in SENSITIVE_WORDS):
        # Candidates come by start, so each is compared with the finds that begin
        # before its end by the farthest of their ends.
        found.sort()
        known, reached, last = iter([*found, (len(text) + 1, 0, 0)]), 0, 0
        begin, stop, _ = next(known)
        for start, end in dict.fromkeys(m.span(1) for m in SENSITIVE.finditer(text)):
            while begin < end:
                reached = max(reached, stop)
                begin, stop, _ = next(known)
            if start >= max(reached, last) and novelty(text, start, end) >= NOVELTY:
                found.append((start, end, 3))
                last = end
    return [(start, end, KINDS[kind]) for start, end, kind in sorted(found, key=lambda x: (x[0], x[2]))]


def find_secrets(text: Column) -> Column:
    """All finds in each whole text as an array of ``kind, start, end``; empty
    for null and empty texts."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def find(column: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        rows = ([{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(x.as_py() or "")] for x in column)
        return pa.array(rows, kind)

    return find(text)
