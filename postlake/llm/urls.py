"""URL filters: host rules first, then a weighted vocabulary of unwanted terms.

The vocabulary has strict terms, each enough to block a URL, and soft terms,
of which several different ones are needed. One pass of an Aho-Corasick
automaton over the lower-cased URL finds them all; a term counts only where no
letter or digit touches it.
"""

from __future__ import annotations

from collections.abc import Iterable

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host, path, verdict): a rule fits its host and all subdomains when the path starts with the rule's.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
STRICT_TERMS = tuple(
    "adult bdsm camgirl casino cialis escort hentai milf nude "
    "phishing porn porno sexcam slots spam viagra warez xxx".split()
)
SOFT_TERMS = tuple(
    "ads bet bets bonus cheap crack dating deals farm free hot jackpot keygen loan loans "
    "money naked pharma pill pills poker prize replica sex sexy torrent track win winner".split()
)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host after the first ``://`` and the path behind it; both empty without one."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: Iterable[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Name and verdict of the longest fitting rule; null when none fits."""
    name = verdict = F.lit(None).cast("string")
    for rule_host, rule_path, decision in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        verdict = F.when(fits, decision).otherwise(verdict)
    return name, verdict


def term_counts(strict: Iterable[str], soft: Iterable[str]):
    """A column function: how many different strict and soft terms a URL holds."""
    terms = {**dict.fromkeys(soft, 1), **dict.fromkeys(strict, 0)}

    @F.pandas_udf("strict int, soft int")
    def count(urls: pd.Series) -> pd.DataFrame:
        automaton = ahocorasick.Automaton()
        for term, kind in terms.items():
            automaton.add_word(term, (len(term), kind, term))
        automaton.make_automaton()
        out = []
        for url in urls.fillna("").str.lower():
            found: tuple[set, set] = set(), set()
            for end, (size, kind, term) in automaton.iter(url):
                before, after = url[end - size : end - size + 1] if end >= size else "", url[end + 1 : end + 2]
                if not before.isalnum() and not after.isalnum():
                    found[kind].add(term)
            out.append((len(found[0]), len(found[1])))
        return pd.DataFrame(out, columns=["strict", "soft"])

    return count


def judged_urls(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    rules: Iterable[tuple[str, str, str]] = RULES,
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    least_soft: int = 2,
) -> DataFrame:
    """Allow or block every URL.

    Returns the id column, ``host``, ``path``, the fitting ``rule`` (null
    without one), the ``verdict`` and the numbers of different ``strict`` and
    ``soft`` terms. The longest fitting rule decides; without one, a URL is
    blocked for one strict term or ``least_soft`` soft ones. A null URL has an
    empty host and path and is allowed. Every row is judged, repeated or not.
    """
    rows = pages.select(F.col(id_col), F.col(url_col).alias("url"))
    host, path = host_and_path(F.col("url"))
    rows = rows.withColumns({"host": host, "path": path, "terms": term_counts(strict, soft)(F.col("url"))})
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    unwanted = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= least_soft)
    verdict = F.coalesce(verdict, F.when(unwanted, "block").otherwise("allow"))
    return rows.select(
        id_col, "host", "path", rule.alias("rule"), verdict.alias("verdict"), F.col("terms.strict"), F.col("terms.soft")
    )
