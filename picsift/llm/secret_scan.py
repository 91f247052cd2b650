"""Find credentials in text: known formats, and literals assigned to sensitive names.

The fixed patterns find secrets by their look. Besides, each text is read as
source or configuration: a lexer finds the names that get a value, in
whatever syntax, and reads the value behind each of them::

    name = "x"    "name": "x"    name: str = ("x")    name := x    NAME=$OTHER    --name x
    #define NAME "x"    <name>x</name>    <add key="name" value="x"/>

Assignments are followed in order, so that a name stands for the literal that
it was given last, and each literal is scored by the most sensitive name that
it reaches and by how random it looks. A name that often stands for other
things needs a literal that looks generated.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from functools import cache, lru_cache
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from picsift.llm.staging import table

#: A name, an optional quote, : or =, and a value of these characters.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
MIN_ASSIGNED = 6
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

#: Parts of names that say what their values are for, and how surely it is a secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 1.0,
    "privatekey": 1.0, "accesskey": 1.0, "apikey": 1.0, "authkey": 1.0, "token": 0.9, "bearer": 0.9, "auth": 0.6,
    "signature": 0.5, "salt": 0.5, "key": 0.4,
}
#: A literal is reported from this product of sensitivity and bits of entropy, and from this length.
MIN_SCORE, MIN_LITERAL = 2.5, 8
#: Any sensitive name's literal is reported too if it has this part of the entropy of random characters.
MIN_RANDOM = 0.85
#: Names, versions, dates and the like: words that may end in digits, and numbers.
_WORDS = re.compile(r"(?:(?:[A-Za-z]+\d{0,4}|\d+)(?:[\W_]+|\Z))+")
_ALPHABETS = ((r"[0-9]", 10), (r"[a-f]", 6), (r"[A-F]", 6), (r"[g-z]", 20), (r"[G-Z]", 20), (r"[^0-9A-Za-z]", 2))
_PLACEHOLDER = re.compile(r"[$%{<]|example|changeme|placeholder|your[_-]|x{4}|\*{3}|(.)\1*\Z", re.IGNORECASE)

#: Words with spaces between them, and words that tell a sentence from a passphrase.
_PHRASE = re.compile(r"[a-z0-9]+(?: [a-z0-9]+){3,23}")
_SENTENCE = re.compile(r"\b(?:the|an?|is|are|be|to|of|and|or|in|for|with|not|you|your|please|must|enter)\b")
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY")

#: Without one of these in a text, none of its names is sensitive.
_STEMS = re.compile("pass|pwd|secret|credential|key|token|bearer|auth|signature|salt", re.IGNORECASE)

_NAME = r"[A-Za-z_$][\w.$-]*+"
#: A name and the sign that gives it a value.
_TARGET = re.compile(
    rf"""(?<![\w.$-])-{{0,2}}({_NAME})["'\]]{{0,2}}"""
    # The type of a declaration: "name: type = literal", or "name type = literal" in Go.
    r"""(?:(?:[?!]?[ \t]*+:[ \t]*+&?(?:'\w+[ \t]+)?[\w.<>\[\]*?]+(?:[ \t]*\|[ \t]*[\w.\[\]]+)*"""
    r"""|[ \t]++\*?(?:string|\[\]byte))(?=[ \t]*=[ \t]*[("']))?"""
    r"""[ \t]*+(?:=>|:=|[:=])"""
)
#: Names that get a value without such a sign, or in another attribute.
_OTHER_TARGET = re.compile(
    rf"""\#[ \t]*+define[ \t]++({_NAME})[ \t]"""
    rf"""|(?<!\S)--({_NAME})[ \t]++(?!-)"""
    rf"""|<({_NAME})>"""
    r"""|\b(?:key|name|id)[ \t]*+=[ \t]*+["']([\w.$:-]++)["'][ \t\n]++value[ \t]*+="""
)
#: What may follow: a string of any kind or a bare value, in parentheses or a constructor or not.
_VALUE = re.compile(
    r"""[ \t]*+(?:(?:new[ \t]++)?(?:[A-Z]\w*+)?\(\s*+){0,3}(?:[bfruBFRUL@]{1,2}(?=["']))?"""
    r"""(?:\"{3}\s*+((?s:.*?))\s*\"{3}|'{3}\s*+((?s:.*?))\s*'{3}"""
    r"""|"((?:[^"\\\n]|\\.)*+)"|'((?:[^'\\\n]|\\.)*+)'|`([^`\n]*+)`"""
    r"""|(\$\{\w++\}|(?:[^\s"',;(){}\[\]<]|<(?!/))++))"""
)
_BARE = 6
#: A value that is another name: $NAME and ${NAME} also inside quotes.
_REFERENCE = re.compile(r"\$\{?([A-Za-z_]\w*+)\}?|([A-Za-z_$][\w.$]*+)")

SPANS = T.ArrayType(
    T.StructType().add("kind", "string").add("start", "long").add("end", "long").add("value_start", "long")
)


@lru_cache(100_000)
def _sensitivity(name: str) -> float:
    flat = re.sub(r"[^a-z]", "", name.lower())
    return max((weight for part, weight in SENSITIVE.items() if part in flat), default=0.0)


def _entropy(text: str) -> float:
    """Bits per character."""
    return -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())


@cache
def _random_entropy(length: int, alphabet: int) -> float:
    """Expected bits per character of so many random characters of an alphabet."""
    p = 1 / alphabet
    terms = (math.comb(length, k) * p**k * (1 - p) ** (length - k) * k * math.log2(k) for k in range(2, length + 1))
    return math.log2(length) - alphabet / length * sum(terms)


def _looks_generated(text: str) -> bool:
    """Whether characters are as mixed as random ones of the same kinds and number."""
    alphabet = sum(size for kind, size in _ALPHABETS if re.search(kind, text))
    # Longer random texts are mixed a little better still, which needn't be asked of them.
    expected = _random_entropy(min(len(text), 128), alphabet)
    return not _WORDS.fullmatch(text) and _entropy(text) >= MIN_RANDOM * expected


def _is_secret(literal: str, sensitivity: float) -> bool:
    """Whether a literal is one, given the most sensitive name that stands for it."""
    if not sensitivity or len(literal) < MIN_LITERAL or _PLACEHOLDER.match(literal):
        return False
    if re.search(r"\s", literal):
        phrase = _PHRASE.fullmatch(literal) and not _SENTENCE.search(literal)
        return sensitivity == 1 and bool(phrase or _PRIVATE_KEY.match(literal))
    return sensitivity * _entropy(literal) >= MIN_SCORE or _looks_generated(literal)


def assigned_literals(text: str) -> dict[tuple[int, int], float]:
    """Start and end of each literal that a name gets, and the highest sensitivity of the names that stand for it."""
    targets = [(m.start(), -m.end(), m[1]) for m in _TARGET.finditer(text)]
    targets += [(m.start(), -m.end(), m[m.lastindex]) for m in _OTHER_TARGET.finditer(text)]
    literals: dict[tuple[int, int], float] = {}
    known: dict[str, tuple[int, int]] = {}
    waiting: dict[str, list[str]] = {}

    def assign(name: str, literal: tuple[int, int]) -> None:
        known[name] = literal
        resolved = [name]
        while resolved:
            name = resolved.pop()
            literals[literal] = max(literals.get(literal, 0.0), _sensitivity(name))
            # Names that were set to this one before it had a value, as settings files allow.
            for earlier in waiting.pop(name, ()):
                literals[literal] = max(literals[literal], _sensitivity(earlier))
                if earlier not in known:
                    known[earlier] = literal
                    resolved.append(earlier)

    read_to = 0
    for start, end, name in sorted(targets):
        # Names inside a value that was read are part of it.
        value = _VALUE.match(text, -end) if start >= read_to else None
        if not value:
            continue
        read_to = value.end()
        span, bare = value.span(value.lastindex), value.lastindex == _BARE
        reference = _REFERENCE.fullmatch(text, *span)
        if reference and (bare or reference[1]):
            other = reference[1] or reference[2]
            literal = known.get(other) or known.get(other.rpartition(".")[2])
            if literal:
                assign(name, literal)
                continue
            waiting.setdefault(other, []).append(name)
            # A bare word with a digit can be a value itself.
            if reference[1] or not re.search(r"\d", other):
                continue
        assign(name, span)
    return literals


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Start and end of each literal in ``text`` that a sensitive name gets, directly or through other names."""
    if not _STEMS.search(text):
        return []
    return [span for span, weight in assigned_literals(text).items() if weight and _is_secret(text[slice(*span)], weight)]


def find_spans(text: str) -> list[dict]:
    """All secrets of a text by start and kind; the secret itself runs from ``value_start`` to ``end``."""
    found = [
        ("assign", m.start(), m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= MIN_ASSIGNED
    ]
    found += [("access", m.start(), m.end(), m.start()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", m.start(), m.end(), m.start()) for m in HEX_RUN.finditer(text)]
    covered = sorted((value, end) for _, _, end, value in found)
    furthest = list(accumulate((end for _, end in covered), max, initial=-1))
    for start, end in sensitive_literals(text):
        if furthest[bisect_right(covered, (start, len(text)))] < end:
            found.append(("literal", start, end, start))
    found.sort(key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
    return [dict(zip(("kind", "start", "end", "value_start"), span)) for span in found]


#: A text without any of these has no secret: said once more for a matcher that reads a whole column fast.
_WORTH_READING = r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[A-Za-z_$][\w.$-]*[\"'\]]{0,2}[ \t]*(=>|:=|[:=])[ \t]*[^\s]|#[ \t]*define|--[A-Za-z]|</"


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    """The secrets of each text; null and empty texts have none."""
    texts = pc.fill_null(texts, "")
    worth = pc.match_substring_regex(texts, _WORTH_READING)
    spans = [find_spans(text.as_py()) if read.as_py() else [] for text, read in zip(texts, worth)]
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value_start", pa.int64())]
    return pa.array(spans, pa.list_(pa.struct(fields)))


def redact(text: str, mark: str = "[SECRET]") -> str:
    """``text`` with each secret replaced by ``mark``; secrets that overlap get one mark."""
    kept, done = [], 0
    for start, end in sorted((span["value_start"], span["end"]) for span in find_spans(text)):
        if start >= done:
            kept += [text[done:start], mark]
        done = max(done, end)
    return "".join([*kept, text[done:]])


@F.arrow_udf(T.StringType())
def redacted(texts: pa.Array) -> pa.Array:
    """Each text without its secrets; null stays null."""
    worth = pc.fill_null(pc.match_substring_regex(texts, _WORTH_READING), False)
    if not pc.any(worth).as_py():
        return texts
    changed = [redact(text.as_py()) for text in texts.filter(worth)]
    return pc.replace_with_mask(texts, worth, pa.array(changed, texts.type))


def scan_documents(documents: DataFrame) -> DataFrame:
    """The rows and columns of ``documents`` with ``secrets``, an array of kind, start, end and value_start.

    Positions are code points, ends exclusive. Within a kind, matches don't
    overlap; different kinds may. A column ``secrets`` of the input is replaced.
    """
    return documents.withColumn("secrets", secret_spans("text"))


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced by a mark."""
    return documents.withColumn("text", redacted("text"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in each row of the whole ``documents`` table."""
    scanned = scan_documents(table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "secrets")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "literal")
    return scanned.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        count("literal"),
    )
