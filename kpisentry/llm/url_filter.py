"""Allow or block web pages by rules on their addresses.

A rule is a regular expression on host and path, and the words that any match
must contain. Each rule is filed under the one of its words that is rarest in
the addresses at hand; the words of an address fetch the few rules filed under
them, and only those run their expressions. All of it is one pass of built-in
functions over the addresses, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = "[^A-Za-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path; every match must contain all ``words`` as whole words.

    ``name`` is set for rules on a host and path, which outrank general patterns.
    """

    pattern: str
    words: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains, and the paths that start with ``path``."""
    # The end of the path may be part of a longer word.
    whole = re.sub("[A-Za-z0-9]+$", "", path)
    words = tuple(w for w in re.split(_BETWEEN_WORDS, f"{host}/{whole}") if w)
    pattern = rf"^(?:[^/]*\.)?{_quoted(host)}{_quoted(path)}"
    return UrlRule(pattern, words, verdict, host + path)


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for addresses with a whole word anywhere in host or path."""
    return UrlRule(rf"(?:^|[^A-Za-z0-9]){_quoted(word)}(?:[^A-Za-z0-9]|$)", (word,), verdict)


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9/])", r"\\\1", text)


SITE_RULES = (
    site_rule("allow", "org"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
# Words of addresses that sell or lure rather than inform.
SPAM_RULES = tuple(
    word_rule("block", w)
    for w in ("betting", "casino", "escort", "jackpot", "payday", "pills", "poker", "porn", "replica", "torrent", "viagra", "warez", "xxx")
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case and the path of an address; both empty where there is no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow", url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to the pages, as a struct ``judged`` beside their own columns.

    Of several site rules that fit, the longest decides and is named in
    ``rule``. Without one, ``rule`` is null and the verdict is ``block`` if a
    general pattern says so, else ``default``. Null addresses and addresses
    without ``://`` have an empty host and path, which no rule fits.
    """
    host, path = host_and_path(F.col(url_column))
    judged = pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path")))
    place = F.concat("judged.host", "judged.path")
    words = F.array_distinct(F.split(place, _BETWEEN_WORDS))

    known = sorted({w for r in rules for w in r.words})
    found = judged.select(F.explode(F.filter(words, lambda w: w.isin(known))).alias("word")).groupBy("word").count()
    counts = {r["word"]: r["count"] for r in found.collect()}  # at most one row per word of a rule
    filed: dict[str, list[UrlRule]] = {}
    for rule in rules:
        filed.setdefault(min(rule.words, key=lambda w: (counts.get(w, 0), w)), []).append(rule)

    text = lambda value: F.lit(value).cast("string")
    entry = lambda r: F.struct(
        F.lit(len(r.name or "")).alias("length"), text(r.name).alias("name"), text(r.verdict).alias("verdict"), text(r.pattern).alias("pattern")
    )
    index = F.create_map(*[x for w, own in filed.items() for x in (F.lit(w), F.array(*map(entry, own)))])
    candidates = F.flatten(F.transform(F.filter(words, lambda w: w.isin(list(filed))), lambda w: index[w]))
    fitting = F.filter(candidates, lambda r: F.rlike(place, r["pattern"]))
    # The longest site rule comes last; of general patterns, "block" comes after "allow".
    judged = judged.withColumn("best", F.array_max(F.transform(fitting, lambda r: F.struct(r["length"], r["name"], r["verdict"]))))
    best = F.struct(
        "judged.host", "judged.path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
    return judged.withColumn("judged", best).drop("best")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by its address alone."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITE_RULES + SPAM_RULES).select("page_id", "judged.*")
