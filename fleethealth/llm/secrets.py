"""Finding credentials in documents with a trigram index of the rules' mandatory text.

Everything here is built of DataFrame functions; texts never leave the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleethealth.llm.storage import looked_up, written


@dataclass(frozen=True)
class Rule:
    """A kind of credential: its pattern, and the least length of the match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


#: Rules every scan has: an assigned secret, a cloud access key, and a long hexadecimal string.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that issuers document for their own tokens.
ISSUER_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
_MOST_STRINGS = 64
#: Matches of one text whose findings are gathered together.
_BLOCK = 256


#: The parts of a pattern: groups, alternatives, repetitions, classes, escapes and single characters.
_PART = re.compile(r"\((?:\?\w*:)?|[)|]|[?*+]|\{[\d,]+\}|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x[0-9a-fA-F]{2}|\\.|[^\\]", re.DOTALL)


def _spelled(part: str) -> set[str] | None:
    """The lower-cased characters that a class, an escape or a character allows, or None for too many to tell."""
    if part.startswith("\\x"):
        return {chr(int(part[2:], 16)).lower()}
    if part[0] == "\\":
        return None if part[1].isalnum() else {part[1]}
    if part[0] == "[" and len(part) > 1:
        listed = part[1:-1]
        return None if listed[0] == "^" or "\\" in listed or "-" in listed[1:-1] else set(listed.lower())
    return None if part in ".^$" else {part.lower()}


def _joined(runs: list[set[str] | None]) -> set[str] | None:
    """What parts spell one after the other, or None for anything or too many strings."""
    strings = {""}
    for run in runs:
        if run is None or len(strings) * len(run) > _MOST_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, run)}
    return strings


def _runs(parts: list[str]) -> list[set[str] | None]:
    """What a group's parts must spell, in order: a set of possible strings, or None for anything.

    ``parts`` are taken from the list up to the end of the group.
    """
    branches: list[list[set[str] | None]] = [[]]
    while parts and (part := parts.pop(0)) != ")":
        if part == "|":
            branches.append([])
            continue
        if part[0] == "(" and parts[:1] == ["?"]:
            raise ValueError("patterns can't look around or name groups")
        found = _runs(parts) if part[0] == "(" else [_spelled(part)]
        if parts and (parts[0] in ("?", "*", "+") or parts[0][0] == "{" and len(parts[0]) > 1):
            once = _joined(found)
            found = [once | {""} if parts.pop(0) == "?" and once is not None else None]
        branches[-1] += found
    if len(branches) == 1:
        return branches[0]
    whole = [_joined(branch) for branch in branches]
    return [None if None in whole else set().union(*whole)]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """The alternatives of which a lower-cased text must meet one to match, each a set of trigrams.

    Neighbouring parts that spell out a few strings are joined; the stretch whose shortest string
    is longest gives the query. No alternatives means that the pattern demands no trigram.
    """
    stretches: list[set[str]] = [{""}]
    for run in _runs(_PART.findall(pattern)):
        if run is None:
            stretches.append({""})
        elif len(stretches[-1]) * len(run) <= _MOST_STRINGS:
            stretches[-1] = {a + b for a, b in product(stretches[-1], run)}
        else:
            stretches.append(run)
    best = max(stretches, key=lambda strings: min(map(len, strings)))
    if min(map(len, best)) < 3:
        return []
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in best}
    return sorted((x for x in sets if not any(y < x for y in sets)), key=sorted)


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Which rules can match which documents, by intersecting the postings of the rules' trigrams.

    ``docs`` has ``row`` and ``text``. The index lists, for each trigram some rule asks for, the
    rows whose lower-cased text has it. Returns ``of`` (the row) and ``rules``, the kinds to verify.
    """
    asked = [(r.kind, k, t, len(alt)) for r in rules for k, alt in enumerate(trigram_query(r.pattern)) for t in sorted(alt)]
    queries = docs.sparkSession.createDataFrame(asked, "kind string, alternative int, trigram string, needed int")
    lower = docs.select("row", F.lower("text").alias("lower"))
    present = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in sorted({a[2] for a in asked})]))
    postings = lower.select(F.col("row").alias("of"), F.explode(present).alias("trigram"))
    return (
        postings.join(F.broadcast(queries), "trigram")
        .groupBy("of", "kind", "alternative", "needed").agg(F.count_distinct("trigram").alias("met"))
        .where("met = needed").groupBy("of").agg(F.collect_set("kind").alias("rules"))
    )


def matches(text: Column, rule: Rule, order: int) -> Column:
    """Leftmost non-overlapping matches of a rule, as structs of start, order, end and kind.

    Offsets are in characters, end exclusive. Matches that are too short take their place in the
    text, so that none is found inside them, but aren't returned.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        found = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        long_enough = F.coalesce(F.char_length(part["value"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"))

    def in_block(before: Column, block: Column) -> Column:
        """Walk over one block of matches. Its findings are kept apart, so a long list is never copied for each match."""
        walked = F.aggregate(block, F.struct(before["at"].alias("at"), none.alias("found")), step)
        return F.struct(walked["at"].alias("at"), F.concat(before["blocks"], F.array(walked["found"])).alias("blocks"))

    def walk(parts: Column) -> Column:
        """``parts`` is a variable here, so the text is searched once and not again for every block."""
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / _BLOCK).cast("int"))
        empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,order:int,end:int,kind:string>>>").alias("blocks"))
        step_over = lambda state, k: in_block(state, F.slice(parts, k * _BLOCK + 1, F.lit(_BLOCK)))
        return F.aggregate(numbers, empty, step_over, lambda state: F.flatten(state["blocks"]))

    return F.when(F.regexp(text, pattern), F.get(F.transform(F.array(parts), walk), F.lit(0))).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + ISSUER_RULES) -> DataFrame:
    """Find the credentials in every document.

    Returns ``doc_id`` and ``found``, an array of structs (start, order, end, kind) sorted by start
    and then by the order of the rules, for every row of ``docs``. Only ``doc_id`` and ``text`` are
    read; null texts count as empty. Rules without mandatory trigrams scan every text; the others
    scan only the texts that the trigram index names. Rows are known to the index by a hash of id
    and text, so rows that share an id keep their own findings. Texts are searched whole; a long one
    with many matches takes time in proportion. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    named = looked_up(rows, written(candidates(rows, rules), "secret_candidates"), F.col("row") == F.col("of"), "left")
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    spans = []
    for k, rule in enumerate(rules):
        found = matches(F.col("text"), rule, k)
        spans.append(F.when(F.array_contains("rules", rule.kind), found).otherwise(none) if trigram_query(rule.pattern) else found)
    return named.select("doc_id", F.array_sort(F.concat(*spans)).alias("found"))


def span_list(found: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
