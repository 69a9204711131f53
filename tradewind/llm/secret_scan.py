"""Finding secrets in texts, with a trigram index that spares most of the matching.

Each rule is a regular expression.  From its parse tree follows which trigrams any
match must contain, as a Boolean query.  Every batch of texts gets an inverted index
of the trigrams that the rules ask for; intersecting its postings leaves the texts in
which a rule can match at all, and only those are searched.  A rule without such
trigrams searches every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import product
from re import _constants as sre
from re import _parser as sre_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FEW_STRINGS = 64
_SLICE = 1 << 22


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and how long the match or one group must be."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    @property
    def compiled(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
        any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=20),
    SecretRule("hex", r"[0-9a-f]+", least=24),
)
#: From the first line of a private key to its last one.  If that is missing, the key ends
#: with its base64 text: long pieces, or short ones that fill their line.  Line ends may be
#: written as escapes, and blanks may stand for them.
_PRIVATE_KEY = r"""-----BEGIN [A-Z ]*PRIVATE KEY-----(?:
    (?:[^-]++|-(?!----))*+-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----
    |(?:(?:[\s"'>,]|\\[nrt])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+
      (?:(?:[\s"'>,]|\\[nrt])*+(?:[A-Za-z0-9+/]{20,}+=*+(?:\x20[A-Za-z0-9+/]++=*+)?+
                                 |[A-Za-z0-9+/]++=*+(?=[\x20\t]*+(?:[\r\n"']|\\[nr]|\Z))))*+
)"""
MORE_RULES = (
    SecretRule("private_key", re.sub(r"\n\s*", "", _PRIVATE_KEY)),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]+", least=40),
    SecretRule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", least=40),
)

#: ("and" or "or", parts) with trigrams or further queries as parts; an empty "and" is always true.
Query = tuple[str, tuple]
ALWAYS: Query = ("and", ())


def _needs(strings: set[str]) -> Query:
    """True for texts that may contain one of the strings."""
    if not strings or min(map(len, strings)) < 3:
        return ALWAYS
    options = {tuple(sorted({s[i : i + 3] for i in range(len(s) - 2)})) for s in strings}
    return "or", tuple(("and", option) for option in sorted(options))


def _few_strings(op: object, value: object) -> set[str] | None:
    """All lower-case strings that a piece of a pattern matches, if they are few."""
    if op is sre.LITERAL:
        return {chr(value).lower()}
    if op is sre.IN and all(o is sre.LITERAL for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if op is sre.AT:
        return {""}
    if op is sre.SUBPATTERN:
        return _joined(value[3])
    if op is sre.BRANCH:
        parts = [_joined(part) for part in value[1]]
        return set().union(*parts) if None not in parts else None
    if op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[1] <= 2:
        part = _joined(value[2])
        repeats = range(value[0], value[1] + 1)
        return part and {"".join(s) for n in repeats for s in product(sorted(part), repeat=n)}
    return None


def _joined(sequence: Sequence) -> set[str] | None:
    strings = {""}
    for op, value in sequence:
        more = _few_strings(op, value)
        if more is None or len(strings) * len(more) > _FEW_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


def _query_of(sequence: Sequence) -> Query:
    needed, strings = [], {""}
    for op, value in sequence:
        more = _few_strings(op, value)
        if more is not None and len(strings) * len(more) <= _FEW_STRINGS:
            strings = {a + b for a in strings for b in more}
            continue
        needed.append(_needs(strings))
        strings = more or {""}
        if more is None:
            if op is sre.SUBPATTERN:
                needed.append(_query_of(value[3]))
            elif op is sre.BRANCH:
                parts = tuple(_query_of(part) for part in value[1])
                needed.append(ALWAYS if ALWAYS in parts else ("or", parts))
            elif op in (sre.MAX_REPEAT, sre.MIN_REPEAT) and value[0]:
                needed.append(_query_of(value[2]))
    needed.append(_needs(strings))
    parts = tuple(q for q in needed if q != ALWAYS)
    return parts[0] if len(parts) == 1 else ("and", parts)


def trigram_query(pattern: str) -> Query:
    """What lower-case trigrams a text must have for ``pattern`` to match in it."""
    return _query_of(sre_parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    return set().union(*({p} if isinstance(p, str) else _trigrams(p) for p in query[1]))


class SecretScanner:
    """Compiled rules with their trigram queries."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self.rules = [(r, r.compiled, trigram_query(r.pattern)) for r in rules]
        grams = sorted(set().union(*(_trigrams(q) for _, _, q in self.rules)))
        grams = [g for g in grams if g.isascii()]
        self._row = {g: i for i, g in enumerate(grams)}
        self._wanted = np.zeros(1 << 24, np.uint16)
        for gram, i in self._row.items():
            self._wanted[int.from_bytes(gram.encode(), "big")] = i + 1

    def postings(self, texts: list[bytes]) -> np.ndarray:
        """For each trigram (row), which texts (columns) have it in either case."""
        has = np.zeros((len(self._row), len(texts)), bool)
        data = b"\n".join(texts).lower()
        starts = np.cumsum([0, *(len(t) + 1 for t in texts)])[:-1]
        for begin in range(0, len(data), _SLICE):
            codes = np.frombuffer(data, np.uint8, min(_SLICE + 2, len(data) - begin), begin).astype(np.uint32)
            rows = self._wanted[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
            at = np.flatnonzero(rows)
            has[rows[at] - 1, np.searchsorted(starts, at + begin, "right") - 1] = True
        return has

    def _candidates(self, query: Query, has: np.ndarray) -> np.ndarray:
        join = np.logical_and if query[0] == "and" else np.logical_or
        parts = []
        for part in query[1]:
            if not isinstance(part, str):
                parts.append(self._candidates(part, has))
            elif part in self._row:
                parts.append(has[self._row[part]])
        return join.reduce(parts) if parts else np.ones(has.shape[1], bool)

    def scan(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """For each text its (kind, start, end), by start and then order of the rules."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        has = self.postings([t.encode() for t in texts])
        for order, (rule, compiled, query) in enumerate(self.rules):
            for i in np.flatnonzero(self._candidates(query, has)):
                for match in compiled.finditer(texts[i]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.least:
                        found[i].append((match.start(), order, match.end()))
        return [[(self.rules[o][0].kind, s, e) for s, o, e in sorted(spans)] for spans in found]


@lru_cache(maxsize=4)
def _scanner(rules: tuple[SecretRule, ...]) -> SecretScanner:
    return SecretScanner(rules)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: id and ``secrets``, an array of kind, start and end.

    Places count characters (code points), the end exclusive; spans come by start and
    then in the order of the rules.  Matches of one rule never overlap, those of
    different rules may.  A NULL text counts as empty.
    """
    rules = tuple(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(rules)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found: list[list[dict]] = []
            for start in range(0, batch.num_rows, 512):
                texts = [t.as_py() or "" for t in batch.column(1).slice(start, 512)]
                found.extend([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in scanner.scan(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "secrets"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    made = rows.mapInArrow(scan, f"id {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>")
    return made.withColumnRenamed("id", id_col)


def redact(text: str, spans: Sequence[tuple[str, int, int]]) -> str:
    """``text`` with every span, or run of overlapping ones, replaced by ``[kind]``."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES, text_col: str = "text"
) -> DataFrame:
    """``docs`` with the secrets in ``text_col`` replaced by their kind in brackets.

    All other columns, the order of columns and NULL texts stay as they are.
    """
    rules = tuple(rules)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(rules)
        for batch in batches:
            place = batch.schema.get_field_index(text_col)
            cleaned: list[str | None] = []
            for start in range(0, batch.num_rows, 512):
                texts = batch.column(place).slice(start, 512).to_pylist()
                spans = scanner.scan([t or "" for t in texts])
                cleaned.extend(t if t is None else redact(t, s) for t, s in zip(texts, spans, strict=True))
            yield batch.set_column(place, text_col, pa.array(cleaned, pa.string()))

    return docs.mapInArrow(clean, docs.schema)
