"""Find credentials in texts with a trigram inverted index.

Each rule is a regular expression. From its syntax tree come strings that every match must hold; their
trigrams make a Boolean query (all trigrams of at least one string, for every group of strings). The
index lists the documents of each trigram that some query uses, the queries intersect those lists, and
only the documents left are searched with the expression itself. A rule without such strings searches
every document. All of it is DataFrame expressions.

Odd input: a null text is searched as an empty one; documents that share an id, or have none, share
their candidates, which the search itself then settles per row; overlapping findings are all listed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as ast
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASK = "[REMOVED]"


@dataclass(frozen=True)
class Rule:
    """``group`` is what must have ``least`` characters and is masked; it ends the match."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]+", 0, 16),
)
#: Published token formats: code-hosting tokens and chat tokens.
TOKEN_RULES = (
    Rule("repo_token", r"gh[oprsu]_[A-Za-z0-9]+", 0, 40),
    Rule("scoped_repo_token", r"github_pat_[A-Za-z0-9_]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
)
#: A line break as such or written as an escape, with what may stand around it in quoted or indented keys.
_BREAK = r"(?:[\s\x22',>]|\\+[nrt])"
#: A private key from its BEGIN line to its END line; without one, its header lines and all base64 lines that follow.
KEY_RULE = Rule("private_key", (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BREAK}*+[A-Z][A-Za-z-]*+: [^\r\n\\]*+)*+"
    rf"(?:{_BREAK}*+(?:[A-Za-z0-9+/=]{{40,}}+|[A-Za-z0-9+/=]++(?=[\x20\t\x22',]*+(?:[\r\n\\]|(?![\s\S])))))*+)"))
#: The key comes first: masking a part of it would hide the rest from its rule.
RULES = (KEY_RULE, *BASE_RULES, *TOKEN_RULES)

#: Choices of strings beyond this number are not followed further.
_MOST_STRINGS = 64


def required_strings(pattern: str) -> list[set[str]]:
    """Groups of lower-case strings; a match holds at least one string of every group."""
    groups: list[set[str]] = []

    def choices(tree) -> set[str] | None:
        """All texts that ``tree`` can match, or None when they are too many to list."""
        known = {""}
        for op, arg in tree:
            if op is ast.LITERAL:
                more = {chr(arg).lower()}
            elif op is ast.IN and all(o is ast.LITERAL for o, _ in arg):
                more = {chr(a).lower() for _, a in arg}
            elif op is ast.SUBPATTERN:
                more = choices(arg[-1])
            elif op is ast.BRANCH:
                parts = [choices(x) for x in arg[1]]
                more = None if None in parts else set().union(*parts)
            elif op is ast.MAX_REPEAT and arg[1] == 1:
                more = choices(arg[2])
                more = more and more | {""}
            else:
                more = None
            if more is None or len(known) * len(more) > _MOST_STRINGS:
                return None
            known = {a + b for a, b in product(known, more)}
        return known

    def walk(tree) -> None:
        run: list = []
        for item in [*tree, None]:
            longer = item and choices([*run, item])
            if longer:
                run.append(item)
                continue
            groups.append(choices(run))
            run = [item] if item and choices([item]) else []
            if item and not run:
                if item[0] is ast.SUBPATTERN:
                    walk(item[1][-1])
                elif item[0] is ast.MAX_REPEAT and item[1][0] > 0:
                    walk(item[1][2])
        groups.append(choices(run))

    walk(parser.parse(pattern))
    # a string that holds another one of its group asks for nothing more
    return [{s for s in g if not any(t != s and t in s for t in g)} for g in groups if g and min(map(len, g)) >= 3]


def trigram_queries(rules: tuple[Rule, ...]) -> list[tuple[str, int, int, str, int]]:
    """Rows (kind, group, choice, trigram, trigrams of that choice)."""
    rows = []
    for rule in rules:
        for g, strings in enumerate(required_strings(rule.pattern)):
            for c, s in enumerate(sorted(strings)):
                grams = sorted({s[i:i + 3] for i in range(len(s) - 2)})
                rows += [(rule.kind, g, c, t, len(grams)) for t in grams]
    return rows


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: one row (trigram, doc_id) for each given trigram in each document, upper case folded."""
    present = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("_folded"), t))
    return (docs.select("doc_id", F.lower("text").alias("_folded"))
            .select("doc_id", F.explode(present).alias("trigram")))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document id with the kinds whose trigram query its postings meet."""
    queries = trigram_queries(rules)
    groups = {kind: len({q[1] for q in queries if q[0] == kind}) for kind in {q[0] for q in queries}}
    spark = docs.sparkSession
    columns = ("kind", "grp", "choice", "trigram", "needed")
    terms = spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(columns, q, strict=True)]) for q in queries])))
    listed = postings(docs, sorted({q[3] for q in queries}))
    met = (listed.join(F.broadcast(terms), "trigram")
           .groupBy("doc_id", "kind", "grp", "choice", "needed").agg(F.count_distinct("trigram").alias("found"))
           .where("found = needed").groupBy("doc_id", "kind").agg(F.count_distinct("grp").alias("met")))
    needed = F.create_map(*[F.lit(x) for pair in sorted(groups.items()) for x in pair])
    return met.where(F.col("met") == needed[F.col("kind")]).groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """``docs`` with its candidate kinds, and for each kind whether its expression must be tried."""
    found = candidates(docs.select("doc_id", "text"), rules).withColumnsRenamed({"doc_id": "_id", "kinds": "_kinds"})
    joined = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    indexed = {q[0] for q in trigram_queries(rules)}
    tried = {r.kind: F.coalesce(F.array_contains("_kinds", r.kind), F.lit(False)) if r.kind in indexed
             else F.col("text").rlike(long_enough(r)) for r in rules}
    return joined, tried


def long_enough(rule: Rule) -> str:
    """For a rule that is one repeated class: the same class with its least length."""
    return rule.pattern[:-1] + f"{{{rule.least},}}" if rule.pattern.endswith("]+") and rule.pattern[0] == "[" else rule.pattern


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of the rule from left to right as (start, order, end), in code points."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("hit"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    empty = F.array().cast("array<struct<start:int,kind:int,end:int>>")

    def step(done: Column, piece: Column) -> Column:
        start = done["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end")))
        kept = F.coalesce(F.length(piece["part"]) >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(kept, F.concat(done["found"], found)).otherwise(done["found"]).alias("found"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), empty.alias("found")), step, lambda x: x["found"])


def scan(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``secrets``: array of (kind, start, end), by start and then by rule."""
    joined, tried = _with_candidates(docs.drop("secrets"), rules)
    text = F.coalesce("text", F.lit(""))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    found = F.concat(*[F.when(tried[r.kind], spans(text, r, k)).otherwise(none) for k, r in enumerate(rules)])
    names = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform(F.array_sort(found), lambda s: F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return joined.withColumn("secrets", named).drop("_kinds")


def _masker(rule: Rule, mask: str) -> Callable[[Column], Column]:
    """From a gap and the match after it: the same text, with the rule's group masked."""
    def shown(piece: Column) -> Column:
        hit, part = piece["hit"], piece["part"]
        head = F.substring(hit, F.lit(1), F.length(hit) - F.length(part))
        return F.concat(piece["gap"], F.coalesce(F.when(F.length(part) >= rule.least, F.concat(head, F.lit(mask))).otherwise(hit), F.lit("")))
    return shown


def masked(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = MASK) -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``; a null text stays null."""
    joined, tried = _with_candidates(docs, rules)
    for rule in rules:
        pattern, text = F.lit(rule.pattern), F.col("text")
        pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                              F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
                              F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))

        joined = joined.withColumn("text", F.when(tried[rule.kind], F.array_join(F.transform(pieces, _masker(rule, mask)), "")).otherwise(text))
    return joined.select(*docs.columns)
