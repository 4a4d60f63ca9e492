"""URL filters: many pattern rules, of which each URL tries only a few.

A rule is filed under one of its literal tokens, the one that is rarest among
the URLs at hand. A URL fetches the rules filed under its own tokens, and only
those run their regular expressions. Everything is DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A pattern over ``host/path``, the literal tokens that every match holds, and what it says."""

    name: str
    pattern: str
    tokens: tuple[str, ...]
    allow: bool
    rank: int


def site_rule(host: str, path: str, allow: bool) -> Rule:
    """Fits ``host``, all its subdomains and paths that start with ``path``; longer rules win.

    The last token of the path may go on in the URL, so it is no literal token
    unless something ends it.
    """
    whole = re.split(TOKEN, host + path.lower())
    tokens = [t for t in whole[:-1] if t]
    return Rule(host + path, rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}", tuple(tokens), allow, len(host + path))


def word_rule(word: str, allow: bool = False) -> Rule:
    """Fits URLs with ``word`` as a whole part of host or path; any site rule wins over it."""
    return Rule(word, rf"(?i)(^|[^a-z0-9]){re.escape(word)}([^a-z0-9]|$)", (word.lower(),), allow, 0)


#: Parts of a URL that mark adverts, trackers and pages without text of their own.
WORD_RULES = [word_rule(w) for w in ("adserver", "doubleclick", "banner", "tracker", "login", "signup", "cart", "checkout")]


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(target: Column) -> Column:
    return F.array_distinct(F.split(F.lower(target), TOKEN))


def filed(urls: DataFrame, rules: list[Rule]) -> dict[str, list[Rule]]:
    """Rules by their rarest token in ``urls`` (column ``target``).

    Only tokens that rules name are counted, so what reaches the driver is as
    long as the rules are.
    """
    named = sorted({t for rule in rules for t in rule.tokens})
    wanted = F.filter(_tokens(F.col("target")), lambda t: t.isin(named))
    seen = {r.token: r.n for r in urls.select(F.explode(wanted).alias("token")).groupBy("token").agg(F.count("*").alias("n")).collect()}
    files: dict[str, list[Rule]] = {}
    for rule in rules:
        files.setdefault(min(rule.tokens, key=lambda t: (seen.get(t, 0), t)), []).append(rule)
    return files


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages``.

    The fitting rule of the highest rank decides, of equals the first by name;
    a URL that no rule fits is allowed. A null URL, or one without ``://``, has
    an empty host and path. ``rule`` names the deciding site rule, if there is one.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("target", F.concat("host", "path"))
    kind = "struct<rank:int,name:string,pattern:string,allow:boolean>"
    files = F.create_map(*[part for token, own in sorted(filed(parts, rules).items()) for part in (
        F.lit(token), F.array(*[F.struct(F.lit(-r.rank).alias("rank"), F.lit(r.name).alias("name"),
                                         F.lit(r.pattern).alias("pattern"), F.lit(r.allow).alias("allow")) for r in own]))])
    fetched = F.flatten(F.transform(_tokens(F.col("target")), lambda t: F.coalesce(F.try_element_at(files, t), F.array().cast(f"array<{kind}>"))))
    fitting = F.filter(fetched, lambda r: F.rlike(F.col("target"), r["pattern"]))
    best = F.array_min(fitting)
    return parts.select("*", best.alias("best")).select(
        "page_id", "host", "path", F.when(F.col("best.rank") < 0, F.col("best.name")).alias("rule"),
        F.when(F.coalesce("best.allow", F.lit(True)), "allow").otherwise("block").alias("verdict"))
