"""Scan texts for credentials.

One Aho-Corasick pass over a folded copy of each text finds the keywords that a secret must
contain. Regular expressions then run only at those places, anchored to the hit. Tokens that carry
a checksum of their own are reported once it fits.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from runcost.llm.text_columns import annotate

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.IGNORECASE)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = re.compile(rb"[0-9a-f]{24,}")
_HEX_ANY_CASE = re.compile(rb"[0-9a-fA-F]+")
_CHECKED = re.compile(rb"(gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

_KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "hex": ("0" * 24,),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
#: Lower case, with every hexadecimal digit as 0, so that one pass finds words and digit runs.
_FOLD = bytes(ord("0") if chr(b).lower() in "0123456789abcdef" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_CONTINUATION = bytes(range(0x80, 0xC0))


@cache
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for kind, words in _KEYWORDS.items():
        for word in words:
            folded = word.encode().translate(_FOLD).decode("latin-1")
            found.add_word(folded, (kind, len(folded)))
    found.make_automaton()
    return found


def checksum62(body: bytes) -> bytes:
    """The CRC-32 of ``body`` as six base-62 digits, as issuers append it to their tokens."""
    value, digits = zlib.crc32(body), []
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits.append(_BASE62[digit])
    return bytes(reversed(digits))


def find_secrets(text: bytes) -> list[tuple[int, int, str]]:
    """Spans (start, end, kind) in code points, by start, then kind.

    Per kind, spans are the leftmost matches that do not overlap: ``assign`` (a credential name with
    a value of six characters or more), ``access`` (an access key id of 20 or more), ``hex`` (24 or
    more lower-case digits), and ``github`` and ``npm`` (tokens whose checksum fits).
    """
    hits = [(end - size + 1, kind) for end, (kind, size) in _automaton().iter(text.translate(_FOLD).decode("latin-1"))]
    if not hits:
        return []
    done = dict.fromkeys(_KEYWORDS, 0)
    spans = []
    for start, kind in sorted(hits):
        if start < done[kind]:
            continue
        if kind == "assign":
            if m := _ASSIGN.match(text, start):
                done[kind] = m.end()
                if len(m[2]) >= 6:
                    spans.append((start, m.end(), kind))
        elif kind == "access":
            if m := _ACCESS.match(text, start):
                done[kind] = m.end()
                if m.end() - start >= 20:
                    spans.append((start, m.end(), kind))
        elif kind == "hex":
            done[kind] = _HEX_ANY_CASE.match(text, start).end()
            spans.extend((*m.span(), kind) for m in _HEX.finditer(text, start, done[kind]))
        elif (m := _CHECKED.match(text, start)) and m[3] == checksum62(m[2]):
            done[kind] = m.end()
            spans.append((start, m.end(), "npm" if m[1] == b"npm" else "github"))
    if not text.isascii():
        points, last, count = {}, 0, 0
        for at in sorted({p for s in spans for p in s[:2]}):
            count += len(text[last:at].translate(None, _CONTINUATION))
            points[at], last = count, at
        spans = [(points[a], points[b], kind) for a, b, kind in spans]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` with the secrets of each text, one row per row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count spans by kind. ``spans`` lists all of them as
    ``kind:start:end``, joined by commas; ``base_sha256`` is the SHA-256 of that list without the
    checksum kinds. A null text counts as empty.
    """

    def scan(texts: list[bytes | None]):
        rows = []
        for body in texts:
            spans = find_secrets(body) if body else []
            kinds = [s[2] for s in spans]
            listed = [f"{kind}:{a}:{b}" for a, b, kind in spans]
            base = ",".join(x for x, kind in zip(listed, kinds, strict=True) if kind in BASE_KINDS)
            rows.append((*map(kinds.count, BASE_KINDS), hashlib.sha256(base.encode()).hexdigest(), ",".join(listed)))
        return list(zip(*rows, strict=True))

    added = [StructField(f"n_{k}", LongType()) for k in BASE_KINDS]
    added += [StructField("base_sha256", StringType()), StructField("spans", StringType())]
    return annotate(docs, text, keep, added, scan)
