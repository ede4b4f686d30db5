"""Finding secrets in text: fixed patterns, and literals assigned to telling names.

Two readers look at each text. The patterns find key formats that stand on
their own. The lexer reads source and configuration syntax into pairs of a name
and a literal, follows constants to the names that use them, and scores each
literal by the name that finally receives it.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.texts import map_column, table, text_bytes, with_length, with_other_columns

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_BYTES = re.compile(rb"[0-9a-f]{24}")

#: The kinds of span in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "literal")

#: A name, an assignment sign, and a quoted or bare value.
PAIR = re.compile(
    r"""(?<![\w.$-])["']?([A-Za-z_][\w.-]*+)["']?[ \t]*(?::=|=>|=|:)[ \t]*"""
    r"""(?:"((?:[^"\\\n]|\\.)*)"|'((?:[^'\\\n]|\\.)*)'|([^\s"',;#(){}\[\]]+))"""
)
REFERENCE = re.compile(r"\$?\{?([A-Za-z_][\w.-]*)\}?")

#: Words of a name, by signs or by capital letters.
NAME_WORDS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")

#: Parts of a name and how strongly each says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.9, "secret": 1.0,
    "token": 0.8, "apikey": 1.0, "privatekey": 1.0, "accesskey": 0.9, "signingkey": 0.9,
    "encryptionkey": 0.9, "credential": 0.8, "bearer": 0.8, "clientkey": 0.7, "auth": 0.5,
}
PLACEHOLDERS = {"changeme", "example", "password", "undefined", "required", "string", "optional"}
MIN_SCORE = 0.6
#: Names from this strength on may hold several words, as a passphrase does.
PHRASE_STRENGTH = 1.0
PEM_KEY = re.compile(r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY")

SPANS = "spans array<struct<kind:string,start:int,end:int,score:double>>"


def names_end_with(name: str, part: str) -> bool:
    """Whether a word of ``name``, with those before it, ends with ``part``.

    ``dbApiKey`` and ``tokens_old`` have one that does; ``tokenizer`` has none.
    """
    so_far = ""
    for word in NAME_WORDS.findall(name):
        so_far += word.lower()
        if so_far.endswith((part, f"{part}s")):
            return True
    return False


def literal_score(name: str, literal: str) -> float:
    """0 to 1: how likely ``literal`` is a secret, given the name that holds it.

    The text of a private key is one under any name.
    """
    if PEM_KEY.search(literal):
        return 1.0
    named = max((w for part, w in SENSITIVE.items() if names_end_with(name, part)), default=0.0)
    if not named or len(literal) < 6 or literal.lower() in PLACEHOLDERS:
        return 0.0
    if " " in literal and named < PHRASE_STRENGTH:
        return 0.0
    n = len(literal)
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    return named * min(1.0, bits / 2.5)


def assigned_literals(text: str) -> list[tuple[str, int, int, float]]:
    """Spans of literals that end up under a sensitive name.

    A bare value naming an earlier constant (``key = BASE_KEY``, ``${BASE_KEY}``)
    stands for that constant's literal, whose own span is then scored.
    """
    constants: dict[str, tuple[int, int, str]] = {}
    found: dict[tuple[int, int], float] = {}
    for match in PAIR.finditer(text):
        group = next(i for i in (2, 3, 4) if match[i] is not None)
        start, end, literal = *match.span(group), match[group]
        reference = REFERENCE.fullmatch(literal)
        if reference and reference[1] in constants:
            start, end, literal = constants[reference[1]]
        elif group == 4 and reference and not re.search(r"\d", literal):
            continue
        constants[match[1]] = (start, end, literal)
        score = literal_score(match[1], literal)
        if score >= MIN_SCORE:
            found[start, end] = max(score, found.get((start, end), 0.0))
    return [("literal", start, end, score) for (start, end), score in found.items()]


def scan(data: bytes) -> list[tuple[str, int, int, float]]:
    """All spans of one text: kind, start and end in code points, and score."""
    lower = data.lower()
    assigns = b"=" in data or b":" in data
    named = assigns and any(k in lower for k in (b"passw", b"secret", b"token", b"api"))
    access, digits = b"AKIA" in data, HEX_BYTES.search(data)
    if not (assigns or access or digits):
        return []
    text = data.decode("utf-8", "replace")
    spans = []
    if named:
        spans += [("assign", *m.span(), 1.0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if access:
        spans += [("access", *m.span(), 1.0) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if digits:
        spans += [("hex", *m.span(), 1.0) for m in HEX.finditer(text)]
    if assigns:
        # A literal inside another span is told by that span's start and the furthest end so far.
        starts = sorted(x[1] for x in spans)
        ends = list(accumulate((x[2] for x in sorted(spans, key=lambda x: x[1])), max))
        spans += [
            x for x in assigned_literals(text) if not (n := bisect_right(starts, x[1])) or ends[n - 1] < x[2]
        ]
    return sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array ordered by start.

    Null and empty texts, and texts without a finding, have an empty array.
    Repeated rows are each scanned; other columns are not read.
    """

    def prepare():
        names = ("kind", "start", "end", "score")
        return lambda texts: [([dict(zip(names, s)) for s in scan(text)],) for text in texts]

    return map_column(text_bytes(docs, id_col, text_col), "text", SPANS, prepare)


def redact(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with the text of every found span replaced by ``mask``.

    All columns stay; ``n_chars``, where there is one, is brought up to date.
    Overlapping spans are replaced together. A null text stays null, repeated rows are
    each scanned, and an empty table stays empty.
    """

    def clean(data: bytes | None) -> str | None:
        if data is None:
            return None
        text, out, at = data.decode("utf-8", "replace"), [], 0
        for _, start, end, _ in scan(data):
            if start >= at:
                out += [text[at:start], mask]
            at = max(at, end)
        return "".join([*out, text[at:]])

    def masked(rows: DataFrame) -> DataFrame:
        texts = rows.withColumn("text", F.col("text").cast("binary"))
        return map_column(texts, "text", "text string", lambda: lambda texts: [(clean(text),) for text in texts])

    return with_length(with_other_columns(docs, masked))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: findings by kind, and the spans as text and as a digest."""
    found = find_secrets(table(spark, folder, "documents"))

    def listed(spans):
        part = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(part, ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "literal")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS if kind != "literal"],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("literal").alias("n_literal"),
    )
