"""Judge web addresses by pattern rules that are looked up by their rarest token.

A rule names a host with all its subdomains, and a path prefix.  Every rule is
filed under the one of its literal tokens that fewest addresses contain.  An
address then fetches the rules filed under its own tokens, and only those are
matched as regular expressions, so the work for an address hardly grows with
the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W_]+")


class Rule(NamedTuple):
    pattern: str  # host and path prefix, as in example.net/en/
    verdict: str  # allow or block


DEFAULT_RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"),
                 Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


def rule_tokens(pattern: str) -> set[str]:
    """Tokens that every address the rule fits must contain whole.

    The last token of the path counts only if a separator follows it, since a
    path prefix may end inside a longer word.
    """
    return set(TOKEN.findall(re.sub(TOKEN.pattern + "$", "", pattern)))


def compile_rule(pattern: str) -> re.Pattern:
    """A host also fits its subdomains; the path has to start as the rule's does."""
    return re.compile(r"(?:[^/]*\.)?" + re.escape(pattern))


def split_url(url: str | None) -> tuple[str, str]:
    """Host, with A-Z in lower case, and path; both are empty without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    host = re.match(r"[^/?#]*", rest)[0]
    lower = host.translate({c: c + 32 for c in range(65, 91)})
    return lower, re.match(r"[^?#]*", rest[len(host):])[0]


def _addresses(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        yield batch, [split_url(u) for u in batch.column("url").to_pylist()]


def _count_tokens(batches: Iterator[pa.RecordBatch], tokens: set[str]) -> Iterator[pa.RecordBatch]:
    counts = dict.fromkeys(tokens, 0)
    for _, addresses in _addresses(batches):
        for host, path in addresses:
            for token in tokens.intersection(TOKEN.findall(host + path)):
                counts[token] += 1
    yield pa.record_batch({"token": pa.array(counts, pa.string()),
                           "n": pa.array(counts.values(), pa.int64())})


def _judge(batches: Iterator[pa.RecordBatch], filed: dict[str, list[Rule]], default: str):
    rules = {token: [(r, compile_rule(r.pattern)) for r in own] for token, own in filed.items()}
    for batch, addresses in _addresses(batches):
        found = []
        for host, path in addresses:
            address = host + path
            fitting = [r for token in {"", *TOKEN.findall(address)} if token in rules
                       for r, compiled in rules[token] if compiled.match(address)]
            found.append(max(fitting, key=lambda r: (len(r.pattern), r.pattern.index("/")), default=None))
        hosts, paths = zip(*addresses) if addresses else ((), ())
        yield pa.record_batch({
            "page_id": batch.column("page_id"), "host": pa.array(hosts, pa.string()),
            "path": pa.array(paths, pa.string()),
            "rule": pa.array([r and r.pattern for r in found], pa.string()),
            "verdict": pa.array([r.verdict if r else default for r in found], pa.string())})


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES,
               default: str = "allow") -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, ...) by the longest rule that fits.

    Returns page_id, host, path, rule and verdict.  Where no rule fits, rule
    is null and the verdict is ``default``; a url that is null or has no
    ``://`` has an empty host and path, which no rule fits.  Of two fitting
    rules of equal length, the one with the longer host wins.  Repeated rows
    are judged alike, other columns are ignored, and an empty table gives an
    empty result.  How rare a token is, is counted over all addresses; only the
    counts of the rules' own tokens reach the driver.
    """
    if len({r.pattern for r in rules}) < len(rules) or not all("/" in r.pattern for r in rules):
        raise ValueError("rules need distinct patterns of a host, a slash and a path prefix")
    tokens = {t for r in rules for t in rule_tokens(r.pattern)}
    counts = {r.token: r.n for r in pages.select("url")
              .mapInArrow(partial(_count_tokens, tokens=tokens), "token string, n long")
              .groupBy("token").agg(F.sum("n").alias("n")).collect()}
    filed = defaultdict(list)
    for rule in rules:
        rarest = min(rule_tokens(rule.pattern), key=lambda t: (counts.get(t, 0), t), default="")
        filed[rarest].append(rule)
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url").mapInArrow(
        partial(_judge, filed=dict(filed), default=default),
        f"page_id {kind}, host string, path string, rule string, verdict string")
