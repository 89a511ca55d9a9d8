"""Secrets in texts, with multipart credentials linked by proximity.

Three patterns are strong enough to report alone: assigned passwords and
tokens, access key ids and long hexadecimal strings.  Weaker candidates (a bare
40-character key, a user name, an endpoint) are noise by themselves.  They are
reported only where a complementary part lies within reach in the same text: an
interval join between identifiers, secrets and endpoints.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KEY = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
LOGIN = re.compile(r"""(?:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.I | re.A)
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]{4,}", re.A)

# Report order of spans that start at the same place.
KINDS = ("assign", "access", "hex", "key", "login", "endpoint")
STRONG = KINDS[:3]
# What each weak kind needs near it: an identifier, a secret, or both parts of a credential.
NEEDS = {"key": (("access", "login"),), "login": (("assign", "hex", "key"),), "endpoint": (("access", "login"), ("assign", "hex", "key"))}
REACH = 300
SPANS = "array<struct<kind:string,start:bigint,stop:bigint>>"
MASK = "[secret]"


def _parts(text: str, reach: int) -> dict[str, list[tuple[int, int]]]:
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    if ":" in text or "=" in text:
        found["assign"] = [m.span() for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
        found["login"] = [m.span() for m in LOGIN.finditer(text)]
    if "://" in text:
        found["endpoint"] = [m.span() for m in ENDPOINT.finditer(text)]
    found["access"] = [m.span() for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found["hex"] = [m.span() for m in HEX.finditer(text)]
    if found["access"] or found["login"]:
        strong, logins, access = (_parts_of(found, kinds) for kinds in (STRONG, ("login",), ("access",)))
        keys = [m.span() for m in KEY.finditer(text) if not _near(m.span(), strong, 0)]
        # The value of a login is its name and no key to itself.
        found["key"] = [s for s in keys if not _near(s, logins, 0) or _near(s, access, reach)]
    return found


def _parts_of(found: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all spans of ``kinds``, ascending, and the furthest end up to each."""
    spans = np.array(sorted(s for k in kinds for s in found[k]), np.int64).reshape(-1, 2)
    return spans[:, 0], np.maximum.accumulate(spans[:, 1])


def _near(span: tuple[int, int], parts: tuple[np.ndarray, np.ndarray], reach: int) -> bool:
    """Whether one of ``parts`` comes within ``reach`` characters of ``span``."""
    starts, ends = parts
    last = np.searchsorted(starts, span[1] + reach)
    return bool(last) and int(ends[last - 1]) > span[0] - reach


def find_secrets(text: str | None, reach: int = REACH) -> list[tuple[str, int, int]]:
    """Secrets of one text as (kind, start, end), by start; offsets count code points."""
    if not text:
        return []
    found = _parts(text, reach)
    spans = [(k, *s) for k in STRONG for s in found[k]]
    for kind, needs in NEEDS.items():
        if found[kind]:
            others = [_parts_of(found, need) for need in needs]
            spans += [(kind, *s) for s in found[kind] if all(_near(s, o, reach) for o in others)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_secrets(text: str | None) -> str | None:
    """``text`` with each secret, overlapping ones together, replaced by ``[secret]``."""
    done, kept = 0, []
    for _, start, stop in find_secrets(text):
        if start >= done:
            kept += [text[done:start], MASK]
        done = max(done, stop)
    return "".join([*kept, text[done:]]) if kept else text


def secret_spans(text: Column) -> Column:
    """Array of (kind, start, stop) for each text; null and empty texts have none.

    Weak kinds (key, login, endpoint) appear only within ``REACH`` characters
    of the parts that complete them.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "stop")
        return pa.array([[dict(zip(names, s)) for s in find_secrets(t.as_py())] for t in texts], kind)

    return spans(text)


def without_secrets(text: Column) -> Column:
    """The text with every reported span masked; null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask_secrets(t.as_py()) for t in texts], pa.string())

    return masked(text)
