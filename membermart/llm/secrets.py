"""Finding credentials in texts.

Some credentials can be told by their form alone: assignments to a secret's name, access
keys and long hexadecimal strings. Others are made of parts that mean little one by one,
such as a login name, a short key and a host. Each kind of part is searched for, and an
interval join over the document links parts whose scopes meet: a weak part is reported
only when the parts that complete it lie in its scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from membermart.llm.spans import documents_with, listed, masked, of_kinds, span_column
from membermart.llm.tables import read_table

#: Characters on either side of a part in which its other parts are looked for.
SCOPE = 200
#: Kinds that stand alone.
STRONG = ("assign", "access", "hex")
#: All kinds, in the order in which spans with the same start are listed.
KINDS = (*STRONG, "login", "key", "endpoint")
#: What part of a credential each kind can be.
ROLES = {"access": "name", "login": "name", "assign": "secret", "hex": "secret", "key": "secret",
         "endpoint": "place"}
#: The roles that must be in the scope of a weak part.
NEEDS = {"login": ("secret",), "key": ("name",), "endpoint": ("name", "secret")}

ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# A name may end a longer one, as in secret_access_key or dbUser, but not a plain word such as turkey.
# A value is taken whole.
_NAME = r"(?-i:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
LOGIN = re.compile(_NAME + r"(?:user(?:name)?|login|client_?id|account)[\"']?\x20?[:=]\x20?[\"']?([A-Za-z0-9._@-]{3,})",
                   re.IGNORECASE | re.ASCII)
KEY = re.compile(_NAME + r"(?:pass|pwd|key|auth|credential)[\"']?\x20?[:=]\x20?[\"']?([A-Za-z0-9+/_.=-]{6,})",
                 re.IGNORECASE | re.ASCII)
ENDPOINT = re.compile(r"\b[a-z][a-z0-9+]{1,15}://[A-Za-z0-9._:/@-]{4,}|host[\"']?\x20?[:=]\x20?[A-Za-z0-9.-]{4,}",
                      re.ASCII)
MARKERS = (b"password", b"passwd", b"secret", b"token", b"api_key", b"apikey", b"akia")
_IS_HEX = bytes(1 if chr(b) in "0123456789abcdef" else 0 for b in range(256))


def strong_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of credentials that stand alone."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def linked_spans(text: str, strong: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Weak parts that the other parts within their scope complete."""
    weak = [(kind, *m.span()) for kind, pattern in (("login", LOGIN), ("key", KEY), ("endpoint", ENDPOINT))
            for m in pattern.finditer(text)]
    taken = _Intervals((a, b) for _, a, b in strong)
    weak = [(k, a, b) for k, a, b in weak if not taken.meet(a, b)]
    places: dict[str, list[tuple[int, int]]] = {}
    for kind, a, b in strong + weak:
        places.setdefault(ROLES[kind], []).append((a, b))
    joined = {role: _Intervals(places.get(role, [])) for role in ROLES.values()}
    return [(k, a, b) for k, a, b in weak if all(joined[role].meet(a - SCOPE, b + SCOPE) for role in NEEDS[k])]


class _Intervals:
    """Intervals in order, with the greatest end so far, to tell whether any overlaps another."""

    def __init__(self, intervals: Iterable[tuple[int, int]]):
        ordered = sorted(intervals)
        self.starts, self.ends = [a for a, _ in ordered], list(accumulate((b for _, b in ordered), max))

    def meet(self, start: int, end: int) -> bool:
        i = bisect_left(self.starts, end)
        return i > 0 and self.ends[i - 1] > start


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All spans by start, then in the order of KINDS."""
    strong = strong_spans(text)
    return sorted(strong + (linked_spans(text, strong)), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _likely(text: bytes, offsets):
    """Documents with a strong part's marker; without a strong part, a login and a key with '=' or ':'."""
    lower = text.lower()
    names = documents_with(lower, offsets, (b"user", b"login", b"client", b"account"))
    keys = documents_with(lower, offsets, (b"pass", b"pwd", b"key", b"auth", b"credential"))
    long_hex = documents_with(text.translate(_IS_HEX), offsets, (b"\1" * 24,))
    return documents_with(lower, offsets, MARKERS) | long_hex | (names & keys)


def secret_spans(text) -> F.Column:
    """Column of the secrets in a text column: array of (kind, start, end)."""
    return span_column(text, _likely, find_spans)


def without_secrets(text) -> F.Column:
    """A text column with every secret replaced by its kind in brackets."""
    return masked(text, _likely, find_spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the spans of secrets for every document; none for null and empty texts."""
    return docs.select(F.col(id_col).alias("doc_id"), secret_spans(F.col(text_col)).alias("spans"))


def secrets_report(docs: DataFrame) -> DataFrame:
    """Counts per strong kind, a checksum of the strong spans, and all spans as text."""
    spans = F.col("spans")
    count = lambda kind: F.size(of_kinds(spans, [kind])).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select("doc_id", *map(count, STRONG),
                                     F.sha2(listed(of_kinds(spans, STRONG)), 256).alias("base_sha256"),
                                     listed(spans).alias("spans"))


def secrets_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The secrets of every document."""
    return secrets_report(read_table(spark, source_dir, "documents"))
