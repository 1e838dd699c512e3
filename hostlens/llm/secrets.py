"""Secrets in texts, found through a trigram index.

A rule's regular expression can only match texts that hold certain trigrams. These are
derived from the expression as a Boolean query. Intersecting the index's postings
gives each rule its candidates, and only they are searched with the expression. A
rule that needs no trigram searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass

# Python's own reading of regular expressions; these two modules have no public name.
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlens.llm.rows import stored
from hostlens.llm.spans import find_spans, no_spans
from hostlens.workspace import new_run

#: All groups must hold; a group holds when every trigram of one of its alternatives occurs.
TrigramQuery = list[frozenset[frozenset[str]]]


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    min_chars: int = 1
    #: The group whose length counts.
    group: int = 0


_NAME = r"(?i:password|passwd|secret|token|api_?key)"
BASE_RULES = (
    Rule("assign", _NAME + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)
#: Formats that services document for their own credentials.
MORE_RULES = (
    Rule("private_key", "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("code_host", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
_MOST_STRINGS = 64


def _exact(parsed: list) -> set[str] | None:
    """All strings a parsed expression can match, if they are few."""
    strings = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            options = {chr(value)}
        elif kind is op.SUBPATTERN:
            options = _exact(value[-1])
        elif kind is op.BRANCH:
            parts = [_exact(part) for part in value[1]]
            options = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            inner = _exact(value[2])
            options = inner and inner | ({""} if value[0] == 0 else set())
        elif kind is op.IN and all(item[0] is op.LITERAL for item in value):
            options = {chr(item[1]) for item in value}
        else:
            options = None
        if options is None or len(strings) * len(options) > _MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in options}
    return strings


def trigram_query(pattern: str) -> TrigramQuery:
    """The trigrams, in lower case, that every match of ``pattern`` holds. Empty: there are none."""
    query: TrigramQuery = []
    run: set[str] = {""}

    def close() -> None:
        needed = frozenset(frozenset(s[i : i + 3].lower() for i in range(len(s) - 2)) for s in run)
        if all(needed):  # an alternative that asks for more than another adds nothing
            query.append(frozenset(n for n in needed if not any(other < n for other in needed)))

    for item in parser.parse(pattern):
        options = _exact([item])
        if options is None or len(run) * len(options) > _MOST_STRINGS or (options != {""} and "" in options and len(options) > 3):
            close()
            run = {""}
        else:
            run = {a + b for a in run for b in options}
    close()
    return query


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: ``(trigram, key)`` for every text that holds one of ``trigrams``, ignoring case."""
    lowered = docs.select("key", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), "key")


def _candidates(postings: DataFrame, queries: dict[str, TrigramQuery]) -> DataFrame:
    """``(key, kinds)``: which rules' queries hold for a text."""
    held = F.col("held")

    def holds(query: TrigramQuery) -> Column:
        result = F.lit(True)
        for group in query:
            some = F.lit(False)
            for needed in sorted(map(sorted, group)):
                some = some | (F.size(F.array_except(F.array(*map(F.lit, needed)), held)) == 0)
            result = result & some
        return result

    kinds = F.array_compact(F.array(*[F.when(holds(query), F.lit(kind)) for kind, query in queries.items()]))
    texts = postings.groupBy("key").agg(F.collect_set("trigram").alias("held"))  # as many as there are trigrams, at most
    return texts.select("key", kinds.alias("kinds")).where(F.size("kinds") > 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and one column of spans ``(start, end, match)`` for each rule, for every row of ``docs (doc_id, text)``.

    A null text has no spans. Repeated rows are searched each time. Other columns are ignored.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for group in query for needed in group for t in needed})
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("key"))
    if trigrams:
        run = new_run(docs.sparkSession, "secrets")
        found = stored(_candidates(trigram_postings(texts, trigrams), queries), run.path("candidates"))
        texts = texts.join(found, "key", "left")
    else:
        texts = texts.withColumn("kinds", F.lit(None).cast("array<string>"))

    def spans(rule: Rule) -> Column:
        def long_enough(match: Column) -> Column:
            part = F.regexp_extract(match, f"^{rule.pattern}", rule.group) if rule.group else match
            return F.length(part) >= rule.min_chars

        searched = find_spans(F.col("text"), rule.pattern, long_enough)
        if rule.kind not in queries:
            return searched
        return F.when(F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False)), searched).otherwise(no_spans())

    return texts.select("doc_id", *[spans(rule).alias(rule.kind) for rule in rules])
