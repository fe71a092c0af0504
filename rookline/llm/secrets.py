"""Secret scanning: sure patterns, and weak parts that only count together.

A password assignment, an access key or a long hexadecimal string is reported on
its own. A long random-looking token, an account name or an endpoint is not: most
are harmless. They are reported where complementary parts stand in one scope: a secret
with an account, an endpoint with a key that has a name or an account beside it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookline.llm.texts import with_text_columns
from rookline.sources import read_table

KINDS = ("assign", "access", "hex", "secret", "account", "endpoint")
#: Kinds that are masked in texts; names and addresses alone give no access.
MASKED = ("assign", "access", "hex", "secret")
MASK = "[secret]"
#: In a random token at least this share of neighbouring characters are of different classes; in joined words, fewer are.
LEAST_CHANGES = 0.4

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|account|client_id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", re.I | re.A)
ENDPOINT = re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]{4,}")
SCOPE_END = re.compile(r"\n\s*\n")
#: Every assignment holds one of these.
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCOUNT_WORDS = ("user", "login", "account", "client_id")

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Start, end and kind of the patterns that count on their own, by start, then kind."""
    lower = text.lower()
    found = []
    if any(w in lower for w in ASSIGN_WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    if _has_long_word(text):
        found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _has_long_word(text: str) -> bool:
    return max(map(len, text.split()), default=0) >= 24


def _class(c: str) -> str:
    return "0" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else "-"


def _random_looking(token: str) -> bool:
    """Whether a long token mixes digits and both letter cases as random characters do."""
    classes = "".join(map(_class, token))
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    return len(token) >= 24 and {"0", "a", "A"} <= set(classes) and changes >= LEAST_CHANGES * (len(token) - 1)


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak parts that have a complementary part in the same scope.

    Scopes are blocks between blank lines, of any length. A random-looking token needs
    an account or an access key in its scope, and an account needs a key of any kind. A link
    needs a key outside of links, and that key must have a name or an account beside it: most links
    stand next to harmless tokens. Weak parts inside a base span are left out, and so
    is a token that is itself an account's name.
    """
    lower = text.lower()
    weak = []
    if any(w in lower for w in ACCOUNT_WORDS):
        weak += [(m.start(), m.end(), "account") for m in ACCOUNT.finditer(text)]
    covered = _Covered(base + weak)
    if _has_long_word(text):
        weak += [s for m in TOKEN.finditer(text) if _random_looking(m[0]) and not covered.meets(s := (m.start(), m.end(), "secret"))]
    links = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)] if "://" in text else []
    covered = _Covered(base)
    weak = [s for s in weak + links if not covered.meets(s)]
    if not weak:
        return []
    in_link, breaks = _Covered(links), [m.start() for m in SCOPE_END.finditer(text)]
    scope = lambda span: bisect_left(breaks, span[0])
    held = defaultdict(set)
    for span in base + weak:
        kind = span[2]
        held[scope(span)].add(kind)
        if kind in ("assign", "hex", "secret"):
            held[scope(span)].add("key")
            if not in_link.meets(span):
                held[scope(span)].add("loose key")
    account = ("access", "account")
    needs = {
        "secret": lambda found: found.intersection(account),
        "account": lambda found: "key" in found,
        "endpoint": lambda found: "loose key" in found and found.intersection((*account, "assign")),
    }
    return [s for s in weak if needs[s[2]](held[scope(s)])]


class _Covered:
    """Stretches of a text that some spans cover."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends = [], []
        for start, end, _ in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, span: Span) -> bool:
        i = bisect_left(self.starts, span[1])
        return i > 0 and self.ends[i - 1] > span[0]


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secret_spans``: start, end (code points, end exclusive) and kind, by start, then kind.

    A null or empty text has none.
    """

    def start():
        def one(text: str) -> list[dict]:
            base = base_spans(text)
            found = sorted(base + linked_spans(text, base), key=lambda s: (s[0], KINDS.index(s[2])))
            return [{"start": s, "end": e, "kind": k} for s, e, k in found]

        return lambda texts: [(one(t),) for t in texts]

    return with_text_columns(docs, start, "secret_spans array<struct<start:long,end:long,kind:string>>", text)


def masked(text: str) -> str:
    """The text with every found key replaced; overlapping ones become one mask."""
    base = base_spans(text)
    out, at = [], 0
    for start, end, _ in sorted(s for s in base + linked_spans(text, base) if s[2] in MASKED):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with secrets masked in ``text``, columns in the same order; a null text stays null."""
    had_text = "_had_text"
    done = with_text_columns(docs.withColumn(had_text, F.col(text).isNotNull()), lambda: lambda texts: [(masked(t),) for t in texts], "_masked string", text)
    return done.select(*[F.when(F.col(had_text), F.col("_masked")).alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def span_text(spans: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """``kind:start:end`` of the spans of these kinds, comma-joined."""
    chosen = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spans and a digest of the sure spans of every document."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).drop("text")
    count = lambda kind: F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(span_text("secret_spans", KINDS[:3]), 256).alias("base_sha256"),
        span_text("secret_spans").alias("spans"),
    )
