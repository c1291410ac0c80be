"""Block and allow web addresses by long lists of pattern rules.

Every rule is stored under one of the words that any address fitting it must
contain: the one that fewest addresses have. The words of an address fetch the
rules stored under them, and only those rules run their regular expressions, so
that the work for an address hardly grows with the list. All steps are built-in
Spark expressions, and no row is shuffled.

There are two kinds of rules:

* site rules, ``example.net/en/``: a host with all its subdomains, and how the path starts;
* patterns, in which ``*`` stands for any text and ``^`` for an end of the address
  or a character other than A-Z, a-z and 0-9.

A site rule goes before all patterns, and the longest site rule before shorter ones.
Among patterns, one that allows goes before those that block. What no rule fits is allowed.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "(?:^|$|[^A-Za-z0-9])"
RULE = "struct<text: string, site: boolean, allow: boolean, regex: string, words: array<string>>"
ENTRY = "array<array<struct<word: string, text: string, site: boolean, allow: boolean, regex: string>>>"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, ``?``, ``#`` or the end, in small letters; empty without one."""
    return F.translate(_part(url, 1), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return _part(url, 2)


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)([^?#]*)", group), F.lit(""))


def _rule(text: str, verdict: str, site: bool) -> dict:
    """A rule as a regular expression over host and path, with the words that it needs.

    A word counts only if the rule also says what lies on both sides of it.
    """
    if verdict not in ("allow", "block"):
        raise ValueError(f"the verdict of {text!r} is neither allow nor block")
    if site and "/" not in text:
        raise ValueError(f"the site rule {text!r} has no slash")
    if site:
        regex, bounded = r"^(?:[^/]*\.)?" + re.escape(text), "." + text
    else:
        regex = "".join({"*": "(?s:.*)", "^": SEPARATOR}.get(c, re.escape(c)) for c in text.strip("*"))  # stars at the ends say nothing
        bounded = text
    words = re.findall(r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])", bounded)
    return {"text": text, "site": site, "allow": verdict == "allow", "regex": regex, "words": sorted(set(words))}


def _words(address: Column) -> Column:
    """The different words of an address, and the empty word, which stands for rules without any."""
    return F.array_union(F.array(F.lit("")), F.split(address, "[^A-Za-z0-9]+"))


def _index(urls: DataFrame, rules: list[dict]) -> tuple[str, int]:
    """The rules by their rarest word, as JSON lists in the order of the word's hash."""
    size = max(1, len(rules))
    table = urls.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rules)), f"array<{RULE}>")))
    needed = table.select("text", "site", F.explode(F.when(F.size("words") > 0, F.col("words")).otherwise(F.array(F.lit("")))).alias("word"))
    address = F.concat(host(F.col("url")), path(F.col("url")))
    known = F.lit(sorted({w for r in rules for w in r["words"]})).cast("array<string>")
    counts = urls.select(F.explode(F.array_intersect(_words(address), known)).alias("word")).groupBy("word").count()
    rarest = (needed.join(counts, "word", "left").groupBy("text", "site")
              .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))
    lists: list[list] = [[] for _ in range(size)]
    by_name = {(r["text"], r["site"]): r for r in rules}
    for row in rarest.withColumn("slot", F.pmod(F.xxhash64("word"), F.lit(size))).collect():
        rule = by_name[row.text, row.site]
        lists[row.slot].append({"word": row.word} | {k: rule[k] for k in ("text", "site", "allow", "regex")})
    return json.dumps(lists), size


def judge(pages: DataFrame, sites: Mapping[str, str], patterns: Mapping[str, str]) -> DataFrame:
    """The verdict on every page's ``url``: page_id, host, path, rule, verdict, pattern.

    ``sites`` and ``patterns`` give ``allow`` or ``block`` for each rule. ``rule`` is
    the site rule that decided and ``pattern`` the pattern that did; at most one is set.
    Every row of ``pages`` has one row, repeated ones and those without id too. An address
    that is null or has no ``://`` has an empty host and path. Other columns aren't read.

    The lists are sent to all tasks: they should fit into a few tens of megabytes.
    """
    rules = [_rule(t, v, True) for t, v in sites.items()] + [_rule(t, v, False) for t, v in patterns.items()]
    lists, size = _index(pages.select("url"), rules)
    index = F.from_json(F.lit(lists), ENTRY)
    parts = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    address = F.concat("host", "path")

    def stored(word: Column) -> Column:
        return F.filter(F.get(index, F.pmod(F.xxhash64(word), F.lit(size)).cast("int")),
                        lambda r: (r["word"] == word) & F.rlike(address, r["regex"]))

    def place(r: Column) -> Column:
        return F.struct(r["site"].alias("site"), F.when(r["site"], F.length(r["text"])).otherwise(0).alias("length"),
                        r["allow"].alias("allow"), r["text"].alias("text"))

    best = F.array_max(F.transform(F.flatten(F.transform(_words(address), stored)), place))
    found = parts.withColumn("best", best)
    return found.select(
        "page_id", "host", "path", F.when(F.col("best.site"), F.col("best.text")).alias("rule"),
        F.when(~F.coalesce("best.allow", F.lit(True)), F.lit("block")).otherwise(F.lit("allow")).alias("verdict"),
        F.when(~F.col("best.site"), F.col("best.text")).alias("pattern"))
