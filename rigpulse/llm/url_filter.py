"""URL filtering with many pattern rules.

Every rule is a regular expression with at least one literal token (a run of letters and digits) that a matching URL
must contain. Rules are indexed by their rarest token, judged by how many of the given URLs hold it. A URL's own tokens
then fetch the few rules that may match, and only those run their expressions.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = "[a-z0-9]+"

# Everything after "://" up to "/", "?", "#" or the end; then the path up to "?", "#" or the end.
_HOST = r"(?s)^.*?://([^/?#]*)"
_PATH = r"(?s)^.*?://[^/?#]*([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is searched in ``host + path``; of the rules that match, the one with the highest ``rank`` decides."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(site: str, verdict: str) -> Rule:
    """A rule like ``example.com/en/``: the host and its subdomains, on paths that start with the given one.

    Longer rules take precedence, and any site rule over any :func:`pattern_rule`.
    """
    host, slash, path = site.partition("/")
    pattern = rf"^(?:[^/]*\.)?{re.escape(host.lower())}{re.escape(slash + path)}"
    # A token at the end of the path may go on in the URL, so it doesn't serve the index.
    whole = re.findall(TOKEN, host.lower()) + re.findall(f"{TOKEN}(?=[^A-Za-z0-9])", path.lower())
    return Rule(site, verdict, pattern, tuple(whole), 1_000_000 + len(site))


def pattern_rule(pattern: str, verdict: str, tokens: Sequence[str]) -> Rule:
    """A free expression; ``tokens`` are whole tokens that every URL it matches contains."""
    return Rule(pattern, verdict, pattern, tuple(t.lower() for t in tokens), len(pattern))


def url_host(url: Column) -> Column:
    host = F.regexp_extract(url, _HOST, 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PATH, 1), F.lit(""))


def token_counts(urls: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """How many URLs hold each token that some rule names; no larger than the rules, whatever the number of URLs."""
    named = sorted({t for r in rules for t in r.tokens})
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    counted = (
        urls.select(F.explode(F.array_intersect(tokens, F.lit(named))).alias("token")).groupBy("token").count().collect()
    )
    return {r["token"]: r["count"] for r in counted}


def rarest_token_index(rules: Sequence[Rule], counts: dict[str, int]) -> dict[str, list[Rule]]:
    index = defaultdict(list)
    for rule in rules:
        if not rule.tokens:
            raise ValueError(f"rule {rule.name!r} has no literal token")
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), -len(t), t))].append(rule)
    return dict(index)


def judge_urls(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url", otherwise: str = "allow"
) -> DataFrame:
    """Add ``host, path, rule, verdict`` to every row (replacing columns of those names).

    ``rule`` is the name of the deciding rule, NULL where none matches; the verdict is then ``otherwise``. Host and
    path of a NULL URL, or one without ``://``, are empty, and no rule matches them. The host is compared in lower
    case, the path as it is. Of rules with equal rank the first in the list decides.
    """
    parts = pages.withColumns({"host": url_host(F.col(url_col)), "path": url_path(F.col(url_col))})
    index = rarest_token_index(rules, token_counts(parts.select("host", "path"), rules))
    order = {rule: (rule.rank, -n) for n, rule in reversed(list(enumerate(rules)))}
    compiled = {rule: re.compile(rule.pattern) for rule in rules}
    find_tokens = re.compile(TOKEN).findall

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        out = []
        for h, p in zip(host, path, strict=True):
            url = h + p
            candidates = {r for t in set(find_tokens(url.lower())) for r in index.get(t, ())}
            hits = [r for r in candidates if compiled[r].search(url)]
            best = max(hits, key=order.__getitem__, default=None)
            out.append((best.name, best.verdict) if best else (None, otherwise))
        return pd.DataFrame(out, columns=["rule", "verdict"])

    return (
        parts.withColumn("__judged", judged("host", "path"))
        .withColumns({"rule": F.col("__judged.rule"), "verdict": F.col("__judged.verdict")})
        .drop("__judged")
    )
