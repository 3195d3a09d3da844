"""Finding secrets in text by regular expressions, with a trigram index to skip most texts.

Any text that matches an expression must hold certain trigrams. They are derived from the
expression as a Boolean query (Cox, "Regular Expression Matching with a Trigram Index",
2012), looked up in an inverted index, and only the texts found are searched. The index
holds the trigrams that the rules ask for, not all trigrams of all texts. A rule without
mandatory trigrams, such as a long hexadecimal number, is searched for in every text.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` (0: all of it) has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=1,
    ),
    Rule("access", "AKIA[A-Z0-9]+", least=20),
    Rule("hex", "[0-9a-f]{24,}"),
)
# A private key runs to its END line, across anything but another such line. Where there is none, as in a text
# that was cut, it runs to the end of its base64: long runs, and shorter ones that fill a line. Line breaks may be
# escaped. Repeats of groups are possessive, since Java matches only those without a stack that grows with the text.
_BASE64 = "[A-Za-z0-9+/=]"
_BETWEEN = r"""(?:\\[nrt]|[\s"'>#*|\\])"""
_CLOSED = "[^-]*+(?:-{1,4}+[^-]++)*+-{5,}END [A-Z ]*PRIVATE KEY-----"
_ENCRYPTED = f"{_BETWEEN}++(?:Proc-Type: *+[0-9],ENCRYPTED|DEK-Info: *+[A-Z0-9-]++,[0-9A-Fa-f]++)"
_LONG = rf"{_BETWEEN}++{_BASE64}{{16,}}+(?:\x20{_BASE64}{{1,15}}+(?!{_BASE64}))?+"
_LINE = rf"""[ \t"']*+(?:[\r\n]|\\[nr]){_BETWEEN}*+{_BASE64}++(?=[ \t]*+(?:[\r\n"'\\]|$))"""
_PRIVATE_KEY = f"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_CLOSED}|(?:{_ENCRYPTED})*+(?:{_LONG}|{_LINE})*+)"
# Forms that are published by those who issue them.
ISSUED_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("private_key", _PRIVATE_KEY),
)
SECRET = "struct<start:int,rank:int,end:int,kind:string>"

# A query is a trigram, ("and", queries), ("or", queries), or None where any text may match.
Query = str | tuple | None


def trigram_query(pattern: str) -> Query:
    """Trigrams, in lower case, that any text matching ``pattern`` must hold."""
    return _sequence(re._parser.parse(pattern))


def _sequence(nodes) -> Query:
    """Joins short alternatives into longer strings for as long as they stay few."""
    parts, strings = [], {""}
    for node in nodes:
        own = _strings(node)
        if own is not None and len(own) * len(strings) <= 64:
            strings = {a + b for a, b in product(strings, own)}
            continue
        parts.append(_any(strings))
        strings = own or {""}
        if own is None:
            parts.append(_inside(node))
    parts = [p for p in [*parts, _any(strings)] if p is not None]
    return ("and", parts) if parts else None


def _inside(node) -> Query:
    kind, value = str(node[0]), node[1]
    if kind == "SUBPATTERN":
        return _sequence(value[3])
    if kind in ("MAX_REPEAT", "MIN_REPEAT") and value[0]:
        return _sequence(value[2])
    if kind == "BRANCH":
        choices = [_sequence(x) for x in value[1]]
        return None if None in choices else ("or", choices)
    return None


def _strings(node) -> set[str] | None:
    """All strings that a part of the pattern can match, in lower case, if they are few."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and len(value) <= 8 and all(str(op) == "LITERAL" for op, _ in value):
        return {chr(x).lower() for _, x in value}
    if kind == "BRANCH":
        choices = [_joined(x) for x in value[1]]
        return None if None in choices else set().union(*choices)
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "MAX_REPEAT" and value[1] == 1:
        own = _joined(value[2])
        return own if own is None or value[0] else own | {""}
    return None


def _joined(nodes) -> set[str] | None:
    strings = {""}
    for node in nodes:
        own = _strings(node)
        if own is None or len(own) * len(strings) > 64:
            return None
        strings = {a + b for a, b in product(strings, own)}
    return strings


def _any(strings: set[str]) -> Query:
    if any(len(s) < 3 for s in strings):
        return None
    return ("or", [("and", [s[k : k + 3] for k in range(len(s) - 2)]) for s in sorted(strings)])


def _trigrams(query: Query) -> set[str]:
    if query is None or isinstance(query, str):
        return {query} - {None}
    return set().union(*map(_trigrams, query[1]))


def _holds(query: Query, held: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(held, query)
    return reduce(Column.__and__ if query[0] == "and" else Column.__or__, (_holds(q, held) for q in query[1]))


def postings(documents: DataFrame, trigrams: set[str], id: str = "doc_id", text: str = "text") -> DataFrame:
    """The inverted index: a row (``trigram``, ``id``) for each document that holds the trigram in any case."""
    lowered = documents.select(F.col(id).alias("id"), F.lower(text).alias("text"))
    held = [F.when(F.col("text").contains(t), t) for t in sorted(trigrams)]
    return lowered.select(F.explode(F.array_compact(F.array(*held))).alias("trigram"), "id")


def find_secrets(
    documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + ISSUED_RULES, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``documents`` with ``secrets``: an array of (start, rank, end, kind) by start, then by the rules' order.

    Places count characters from 0, the end is exclusive. Matches of one rule do not overlap,
    those of different rules may. A null or empty text has none. ``id`` may repeat or be null:
    such rows are searched if any of them holds the trigrams. A column named ``secrets`` is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    asked = {kind: query for kind, query in queries.items() if query is not None}
    rows = documents.drop("secrets")
    if asked:
        index = postings(rows, set().union(*map(_trigrams, asked.values())), id, text)
        held = index.groupBy("id").agg(F.collect_set("trigram").alias("held"))
        hits = [F.when(_holds(query, F.col("held")), kind) for kind, query in asked.items()]
        found = held.select(F.col("id").alias("_id"), F.array_compact(F.array(*hits)).alias("_found")).where("size(_found) > 0")
        rows = rows.join(found, rows[id].eqNullSafe(found["_id"]), "left").drop("_id")
    spans = []
    for rank, rule in enumerate(rules):
        if rule.kind in asked:
            wanted = F.array_contains("_found", rule.kind)
        else:
            wanted = F.col(text).rlike(rule.pattern)
        spans.append(F.when(wanted, _spans(F.col(text), rule, rank)).otherwise(F.array().cast(f"array<{SECRET}>")))
    return rows.withColumn("secrets", F.array_sort(F.concat(*spans))).drop("_found")


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Places of a rule's matches, from the lengths of the matches and of the text between them."""
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        one = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(F.length(part["value"]) >= rule.least, F.concat(state["found"], F.array(one)))
        return F.struct(end.alias("at"), kept.otherwise(state["found"]).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SECRET}>").alias("found"))
    return F.aggregate(parts, nothing, step, lambda state: state["found"])


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every secret, or run of overlapping secrets, replaced by ``mark``."""

    def step(state: Column, secret: Column) -> Column:
        gap = secret["start"] - state["at"]
        before = F.when(gap >= 0, F.concat(state["text"], F.substring(text, state["at"] + 1, gap), F.lit(mark)))
        return F.struct(
            F.greatest(state["at"], secret["end"]).alias("at"), before.otherwise(state["text"]).alias("text")
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    def rest(state: Column) -> Column:
        return F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, step, rest)).otherwise(text)


def as_text(secrets: Column) -> Column:
    """``kind:start:end`` of each secret, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
