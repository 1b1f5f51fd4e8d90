"""Find secrets in texts, linking the parts of credentials that are split over several values.

Strong patterns stand alone: an assignment to a password-like name, a cloud access key id, a
long hexadecimal string.  A random-looking value or a login name on its own proves nothing.
Such weak candidates are reported only where complementary parts meet in one scope: a value
needs a login, an access key id or an endpoint nearby, a login needs a value.  There a short
value counts too if a name such as pass or key, or its place in a URL, marks it.  The parts are
matched by an interval join over their sorted positions, so no pair is ever listed.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.tables import read

# Kinds in the order in which spans with the same start are listed.
STRONG_KINDS = ("assign", "access", "hex")
KINDS = (*STRONG_KINDS, "value", "login")
# Characters between two parts that still belong to one scope.
SCOPE = 300

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LOGIN = re.compile(r"""\b(?:user(?:name|_id)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9@._-]{3,})", re.ASCII | re.IGNORECASE)
# A scheme is only looked for at the start of a run of its characters, so long runs are read once.
ENDPOINT = re.compile(r"""(?<![a-z0-9+.-])[a-z0-9+.-]++://[^\s"'<>]+|\b(?:host|endpoint|server)["']?\x20*[:=]"""
                      r"""\x20*["']?[A-Za-z0-9.-]+""", re.ASCII | re.IGNORECASE)
NAMED = re.compile(r"""(?<![A-Za-z0-9])(?:pass(?:word|wd|phrase|code)?|pwd|pw|secret|token|(?:[a-z]+_)?key)["']?"""
                   r"""\x20*[:=]\x20*["']?([^\s"'<>,;]{4,})""", re.ASCII | re.IGNORECASE)
URL_LOGIN = re.compile(r"""://([^\s/:@"'<>]*):([^\s/@"'<>]+)@""")
VALUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}")

SPANS = "array<struct<kind:string,start:int,end:int>>"


def near(starts: list[int], start: int, end: int) -> bool:
    """Whether a part begins within the scope of the span from ``start`` to ``end``."""
    at = bisect_left(starts, start - SCOPE)
    return at < len(starts) and starts[at] <= end + SCOPE


def looks_random(value: str) -> bool:
    """Digits, small and capital letters together, as in generated keys but not in words."""
    return (any(c.isdigit() for c in value) and any(c.islower() for c in value)
            and any(c.isupper() for c in value))


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points, by start and then kind."""
    named = "=" in text or ":" in text
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    access = [m.span() for m in ACCESS.finditer(text)] if "AKIA" in text else []
    access = [(a, b) for a, b in access if b - a >= 20]
    found += [("access", a, b) for a, b in access]
    if named:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if named or access:
        urls = list(URL_LOGIN.finditer(text)) if "://" in text else []
        inside = {k for m in urls for k in range(*m.span())}
        logins = [m.span() for m in LOGIN.finditer(text) if m.start() not in inside] if named else []
        logins += [m.span(1) for m in urls if m[1]]
        ends = [m.start() for m in ENDPOINT.finditer(text)] if named else []
        partners = sorted([a for a, _ in access] + [a for a, _ in logins] + ends)
        if partners:
            taken = sorted(found, key=lambda s: s[1])
            values = []
            marked = [m.span(2) for m in urls]
            marked += [m.span(1) for m in NAMED.finditer(text) if m.start(1) not in inside] if named else []
            random = [m.span() for m in VALUE.finditer(text) if looks_random(m[0])]
            for spans in (marked, random):
                known = sorted([s[1:] for s in taken] + values)
                firsts = [a for a, _ in known]
                for a, b in spans:
                    before = bisect_left(firsts, b)
                    if not (before and known[before - 1][1] > a) and near(partners, a, b):
                        values.append((a, b))
            secrets = sorted([a for a, _ in values] + [s[1] for s in taken if s[0] != "access"])
            found += [("value", a, b) for a, b in values]
            found += [("login", a, b) for a, b in logins if near(secrets, a, b)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def redact(text: str) -> str:
    """The text with every found span replaced by its kind in angle brackets."""
    out, at = [], 0
    for kind, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def secret_spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t.as_py() or "")]
                     for t in texts], kind)


def redacted_text(texts: pa.Array) -> pa.Array:
    return pa.array([t.as_py() and redact(t.as_py()) for t in texts], pa.string())


def scan(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """Add the spans of all secrets to every row.

    Null and empty texts have no spans; repeated rows are scanned each for itself.  An input
    column named ``spans_col`` is replaced.
    """
    return docs.withColumn(spans_col, F.arrow_udf(secret_spans, SPANS)(F.col(text_col)))


def without_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with secrets in ``text_col`` replaced by their kind; null texts stay null."""
    return docs.withColumn(text_col, F.arrow_udf(redacted_text, "string")(F.col(text_col)))


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, a digest and the list of all secrets of every document."""
    spans = F.col("spans")
    listed = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    strong = F.filter(spans, lambda x: x["kind"].isin(*STRONG_KINDS))
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    return scan(read(spark, tables, "documents").select("doc_id", "text")).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in STRONG_KINDS],
        F.sha2(listed(strong).cast("binary"), 256).alias("base_sha256"), listed(spans).alias("spans"))
