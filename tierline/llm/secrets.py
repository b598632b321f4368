"""Secrets in all versions of all files, scanned once for each content and rule.

A ledger folder remembers which contents were scanned with which version of
which rule. Every text is addressed by its SHA-256; only contents that some
rule has not seen are searched, whatever the paths or the number of copies.
The findings are then joined back to every path and version that holds the
content. A changed rule has a new version, so it alone is run again.

Only built-in functions are used.
"""

from __future__ import annotations

import os
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierline.layers import make_dirs
from tierline.llm.text import documents, stored
from tierline.operators.hot_keys import spread_join
from tierline.session import new_work_folder


class Rule(NamedTuple):
    """Text that looks like a secret: matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with everything that decides what the rule finds."""
        return f"{self.kind}@{sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"


#: Findings that start at the same place stand in this order. Quantifiers never give back characters, which no match needs.
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", r"[0-9a-f]{24,}+"),
    Rule("private_key", r"-----BEGIN (?:[A-Z]{2,9} )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*+"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++"),
    Rule("url_login", r"://[^\s/:@]{1,256}+:[^\s/:@]{3,256}+@"),
)
_SCANNED, _FINDINGS = "content binary, rules array<string>", "content binary, rule string, start long, end long"


def _matches(text: Column, rule: Rule) -> Column:
    """For each match in order: characters since the match before, its length, and that of the rule's group."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = found if not rule.group else F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    place = lambda match, i: F.struct(
        F.lit(rule.version).alias("rule"), i.alias("i"), F.get(gaps, i).alias("gap"), F.char_length(match).alias("length"), (F.char_length(F.get(checked, i)) >= rule.least).alias("enough")
    )
    return F.when(text.rlike(rule.pattern), F.transform(found, place))


def find(contents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Search `text` with those of the rules whose version stands in `todo`: content, rule, start and end (in characters, end exclusive).

    Matches do not overlap and are found from the left; those too short are
    left out afterwards, so they still use up their characters. A content
    that stands in several rows is found once."""
    own = [F.when(F.array_contains("todo", rule.version), _matches(F.col("text"), rule)) for rule in rules]
    found = contents.select("content", F.explode(F.flatten(F.array_compact(F.array(*own)))).alias("m")).select("content", "m.*")
    upto = Window.partitionBy("content", "rule").orderBy("i")
    placed = found.distinct().withColumn("end", F.sum(F.col("gap") + F.col("length")).over(upto).cast("long"))
    return placed.where("enough").select("content", "rule", (F.col("end") - F.col("length")).alias("start"), "end")


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan the texts that the ledger's folder does not know yet.

    `versions` has a text and any other columns, such as a path and commit.
    Returns these other columns with `content`, the text's address (NULL counts
    as empty), and the findings of all these rules in the ledger. Findings are
    written before the note that a content is scanned: a run that stops in
    between is repeated, and its findings are read once. Only new contents are
    searched, from one row of each that holds them."""
    spark = versions.sparkSession
    scanned_in, findings_in = os.path.join(ledger, "scanned"), os.path.join(ledger, "findings")
    for folder in (scanned_in, findings_in):
        make_dirs(spark, folder)
    text = F.coalesce("text", F.lit(""))
    addressed = versions.withColumn("text", text).withColumn("content", F.unhex(F.sha2(text, 256))).withColumn("_row", F.xxhash64(F.lit(0), *[versions[f"`{c}`"] for c in versions.columns if c != "text"]))
    index = stored(addressed.drop("text"), "secrets")
    known = spark.read.schema(_SCANNED).parquet(scanned_in).groupBy("content").agg(F.flatten(F.collect_set("rules")).alias("known"))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    unseen = index.groupBy("content").agg(F.min("_row").alias("_row")).join(known, "content", "left")
    unseen = unseen.select("content", "_row", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>"))).alias("todo"))
    todo = stored(unseen.where(F.size("todo") > 0), "secrets")
    # Content and row name one text, or rows equal in everything; all other copies stay out of the join.
    contents = addressed.select("content", "_row", "text").join(todo, ["content", "_row"])
    find(contents, rules).write.mode("append").parquet(findings_in)
    todo.select("content", F.col("todo").alias("rules")).write.mode("append").parquet(scanned_in)
    findings = spark.read.schema(_FINDINGS).parquet(findings_in).where(F.col("rule").isin([rule.version for rule in rules])).distinct()
    return index.drop("_row"), findings


def spans(findings: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The findings of each content as one array of kind, start and end, ordered by start, then by the order of the rules."""
    place = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.version, F.struct(F.lit(i).alias("place"), F.lit(rule.kind).alias("kind")))])
    listed = findings.withColumn("of", place[F.col("rule")]).groupBy("content").agg(F.sort_array(F.collect_list(F.struct("start", "of.place", "of.kind", "end"))).alias("spans"))
    return listed.select("content", F.transform("spans", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans"))


def secrets_by_version(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of `versions` without its text, but with `content` and `spans`, the secrets in the text (NULL if there are none)."""
    index, findings = scan(versions, ledger, rules)
    return spread_join(index, spans(findings, rules), "content")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document, scanned into a new ledger."""
    found = secrets_by_version(documents(spark, folder).select("doc_id", "text"), new_work_folder(spark, "secrets"))
    spans = F.coalesce("spans", F.array().cast("array<struct<kind string, start long, end long>>"))
    basic = F.filter(spans, lambda s: s.kind.isin("assign", "access", "hex"))
    joined = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(basic), 256).alias("base_sha256"), joined(spans).alias("spans"))
