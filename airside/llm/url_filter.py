"""Allow or block pages using URL host and path rules.

Spark sorts the rules into a `DigestIndex`. Each task looks up a host and its parent domains, reads the lengths of their
rule paths from the index, and then looks up only the path prefixes of those lengths. Each page therefore costs a few
binary searches regardless of the number of rules, and the pages are not shuffled.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    max_by,
    pandas_udf,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
)

from airside.llm.digest_index import (
    DigestIndex,
    distribute_index_files,
    sorted_by_digest,
)
from airside.llm.expressions import ascii_lower, with_struct_fields
from airside.operators.skew import salted_join, unique_column_name
from airside.sources.scratch import Step

# Executor disk budget for the index, enough for about 50 million rules.
MAX_INDEX_BYTES = 2 << 30

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def with_url_verdict(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` (or null) and the ``verdict``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` of allow or block. A rule matches its host and all subdomains
    if its path is a prefix of the URL's. The longest rule takes precedence, then the longer host, then block. Unmatched
    URLs get the ``default``. Hosts are ASCII case-insensitive and include any port or user name.

    A null URL, or one without ``://``, has an empty host and path. Long URLs are not truncated, and each verdict
    depends only on the row's URL. A rule with a null path matches all paths, and one without a host or verdict is
    ignored. Either table may be empty. An index over ``max_index_bytes`` is joined instead of copied to the executors.
    """
    url = coalesce(F.col("url"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    parsed_df = pages.withColumns({"host": ascii_lower(host), "path": path})

    label_count = size(split(substring_index("key", "/", 1), r"\."))
    index = Step(
        sorted_by_digest(_build_index_entries(rules)),
        depth=coalesce(F.max(label_count), lit(1)),
    )
    if index.size_in_bytes() <= max_index_bytes:
        verdict_df = with_struct_fields(
            parsed_df,
            _lookup_rule(distribute_index_files(index.rows), index.metrics["depth"]),
        )
    else:
        verdict_df = _joined(parsed_df, index.rows, index.metrics["depth"])
    return verdict_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _build_index_entries(rules: DataFrame) -> DataFrame:
    """Build entries that map each rule key to its ``verdict`` and each host to the ``path_lengths`` of its rules."""
    normalized = rules.select(
        ascii_lower(F.col("host")).alias("host"), "path", "verdict"
    ).fillna({"path": ""})
    return (
        normalized.where(
            "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN ('allow', 'block')"
        )
        .selectExpr(
            "stack(2, host || path, verdict, NULL, host, NULL, length(path)) AS (key, verdict, path_length)"
        )
        .groupBy("key")
        .agg(
            F.max("verdict").alias("verdict"),
            collect_set("path_length").alias("path_lengths"),
        )
    )


def _lookup_rule(index_files: list[str], depth: int) -> Column:
    @pandas_udf("rule string, verdict string")
    def match_rules(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.DataFrame]:
        index = DigestIndex(index_files)
        for hosts, paths in batches:
            yield _match_best_rules(index, depth, hosts, paths)

    return match_rules.asNondeterministic()("host", "path")


def _match_best_rules(
    index: DigestIndex, depth: int, hosts: pd.Series, paths: pd.Series
) -> pd.DataFrame:
    def get_domain_suffixes(host: str) -> set[str]:
        labels = host.rsplit(".", depth)
        return {".".join(labels[-count:]) for count in range(1, depth + 1)}

    pairs = [
        (host, domain)
        for host in hosts.unique()
        for domain in get_domain_suffixes(host)
    ]
    domains = pd.DataFrame(pairs, columns=["host", "domain"])
    matched_domains = domains.merge(
        index.find(domains["domain"].unique()), left_on="domain", right_on="key"
    )
    urls = pd.DataFrame({"row": hosts.index, "host": hosts, "path": paths})
    candidates = urls.merge(
        matched_domains[["host", "domain", "path_lengths"]].explode("path_lengths")
    )
    keys = [
        domain + path[:end]
        for domain, path, end in candidates[
            ["domain", "path", "path_lengths"]
        ].to_numpy()
    ]
    candidates["key"] = pd.Series(keys, dtype=object)

    matches = candidates.merge(
        index.find(candidates["key"].unique())[["key", "verdict"]].dropna()
    )
    best = matches.sort_values(
        ["key", "domain"], key=lambda col: col.map(len)
    ).drop_duplicates("row", keep="last")
    return (
        best.set_index("row")
        .reindex(hosts.index)[["key", "verdict"]]
        .rename(columns={"key": "rule"})
    )


def _joined(pages: DataFrame, entries: DataFrame, depth: int) -> DataFrame:
    """Run the domain and path prefix lookups as salted joins, once per distinct host and path."""
    url_key = struct("host", "path")
    key_col = unique_column_name(pages, "place")
    domains = array_distinct(
        array(*[substring_index("host", ".", -count) for count in range(1, depth + 1)])
    )
    urls = pages.select("host", "path").distinct().withColumn("key", explode(domains))
    candidates = (
        salted_join(urls, entries.select("key", "path_lengths"), "key", url_key)
        .select(
            "host",
            "path",
            F.col("key").alias("domain"),
            explode("path_lengths").alias("length"),
        )
        .withColumn("key", concat("domain", left("path", "length")))
    )
    matches = salted_join(
        candidates, entries.select("key", "verdict").dropna(), "key", url_key
    )
    longest = max_by(
        struct(F.col("key").alias("rule"), "verdict"),
        struct(length("key"), length("domain")),
    )
    best = (
        matches.groupBy(url_key.alias(key_col))
        .agg(longest.alias("best"))
        .select(key_col, "best.*")
    )
    return salted_join(
        pages.drop("rule", "verdict").withColumn(key_col, url_key),
        best,
        key_col,
        "url",
        "left",
    ).drop(key_col)
