"""URL allow and block lists: a trie over reversed host labels and path segments.

A rule names a host and the start of a path, such as ``example.org/en/``. It
fits its host and every subdomain, for paths that begin with the rule's path.
Of the rules that fit, the longest decides; where none fits, a default verdict
holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atelier.llm.common import read

MAX_RULE_CHARS = 200_000_000   # of all rules together: what is sent to each executor
DEMO_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"),
              ("block", "example.org", "/en/1"), ("allow", "com", "/fr/"),
              ("block", "com", "/de/"))
_PATHS = ""   # key of a host node's path trie; no label of a rule is empty
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleTrie:
    """Rules by host labels from the top-level domain down, then by path segments.

    The last segment of a rule may be cut short (``/en/1`` fits ``/en/123``), so
    each path node keeps the beginnings that rules ask of the next segment.
    """

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root: dict = {}
        for verdict, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.setdefault((label,), {})
            node = node.setdefault(_PATHS, {})
            *whole, begun = path.split("/")
            for segment in whole:
                node = node.setdefault((segment,), {})
            node.setdefault(_PATHS, {})[begun] = (host + path, verdict)

    def _fitting(self, host: str, path: str) -> Iterator[tuple[str, str]]:
        node, segments = self.root, path.split("/")
        for label in reversed(host.split(".")):
            node = node.get((label,))
            if node is None:
                return
            below = node.get(_PATHS)
            for segment in segments:
                if below is None:
                    break
                for begun, rule in below.get(_PATHS, {}).items():
                    if segment.startswith(begun):
                        yield rule
                below = below.get((segment,))

    def longest(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest fitting rule and its verdict; of equally long ones that of
        the longer host."""
        best = (None, None)
        for rule in self._fitting(host, path):
            if best[0] is None or len(rule[0]) >= len(best[0]):
                best = rule
        return best


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A to Z in lower case; empty for a null url or one without ``://``."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]],
               default: str = "allow") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page's url.

    ``rules`` holds (verdict, host, path start). They are sent to every
    executor as one trie; more than ``MAX_RULE_CHARS`` of them are refused.
    Null urls get an empty host and path and the default verdict; repeated rows
    are judged each; a rule given twice has the later verdict.
    """
    rules = list(rules)
    if sum(len(host) + len(path) for _, host, path in rules) > MAX_RULE_CHARS:
        raise ValueError(f"the rules have more than {MAX_RULE_CHARS} characters")
    shared = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    def run(batches):
        for batch in batches:
            _, hosts, paths = (column.to_pylist() for column in batch.columns)
            found = list(map(shared.value.longest, hosts, paths))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([rule for rule, _ in found], pa.string()),
                 pa.array([verdict or default for _, verdict in found], pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])

    parts = pages.select(F.col("page_id").cast("long").alias("page_id"),
                         host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    return parts.mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the url of every page by a small allow and block list."""
    return judge_urls(read(spark, data_dir, "pages"), DEMO_RULES)
