"""Allow or block web pages using host and path rule lists that may have hundreds of millions of entries.

Each rule has a ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). It matches URLs on its host or any
subdomain whose path starts with the rule's path, and the longest match wins. Rules are indexed in a ``DigestArray``.
For each page, a first lookup fetches the rule path lengths for every host suffix, and a second checks only the path
prefixes of those lengths. Pages are never shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    octet_length,
    struct,
    translate,
)

from matinee.llm.arrays import run_start_mask, parent_indices, to_struct_array
from matinee.llm.digest_array import DigestArray
from matinee.llm.tasks import make_text_udf

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://(?P<host>[^/?#]*)(?P<path>[^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return each page's ``page_id``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and ``verdict``.

    The host spans from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters lowercased. The path
    spans from there to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule
    matches, ``rule`` is null and the verdict is ``default``.

    Ties on rule length go to the longer host, and a rule listed with both verdicts blocks. A null rule path is
    treated as empty and matches every path. Rules with a null host or verdict are ignored. An unknown verdict or a
    non-empty path without a leading slash is an error. Rows are classified independently; other columns are ignored.
    """
    return pages.select(
        "page_id", _verdict_column(rules, default).alias("judged")
    ).select("page_id", "judged.*")


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, with all columns unchanged."""
    return pages.filter(_verdict_column(rules, default)["verdict"] == ALLOW)


def _verdict_column(rules: DataFrame, default: str) -> Column:
    rules = rules.dropna(subset=["host", "verdict"]).select(
        translate("host", _CAPITALS, _CAPITALS.lower()).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("path").rlike(r"\A(/|\z)")
        & ~col("host").contains("/")
    )
    invalid_count, longest_host = rules.agg(
        count_if(~is_valid), F.max(octet_length("host"))
    ).first()
    if invalid_count or default not in (ALLOW, BLOCK):
        raise ValueError(
            "Verdicts must be allow or block, and a slash must begin each path and be in no host."
        )
    # The key prefix distinguishes host entries ("h") from rule entries ("r").
    host_entries = rules.groupBy(concat(lit("h"), "host").alias("key")).agg(
        collect_set(octet_length("path")).alias("path_sizes")
    )
    rule_entries = rules.groupBy(concat(lit("r"), "host", "path").alias("key")).agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    entries = host_entries.unionByName(rule_entries, allowMissingColumns=True)
    index = DigestArray(
        entries.select("key", struct("path_sizes", "blocks").alias("value"))
    )
    return_type = "host string, path string, rule string, verdict string"
    return make_text_udf(
        partial(_apply_url_rules, index, longest_host or 0, default), return_type
    )(col("url").cast("string"))


def _apply_url_rules(
    index: DigestArray, longest_host: int, default: str, urls: pa.Array
) -> pa.StructArray:
    hosts, paths = (
        part.fill_null("") for part in pc.extract_regex(urls, _HOST_AND_PATH).flatten()
    )
    hosts = pc.ascii_lower(hosts)

    encoded_hosts = hosts.cast(pa.binary()).dictionary_encode()
    domains = [
        _domain_suffixes(host, longest_host)
        for host in encoded_hosts.dictionary.to_pylist()
    ]
    domains = pa.array(domains, pa.list_(pa.binary()))
    domain_names = domains.values.to_pylist()
    path_sizes = pc.struct_field(
        index.lookup([b"h" + name for name in domain_names]), "path_sizes"
    )

    # Build one lookup key per combination of row, host suffix and rule path length for that suffix.
    row_domains = pa.ListArray.from_arrays(
        domains.offsets, np.arange(len(domain_names))
    ).take(encoded_hosts.indices)
    prefix_sizes = path_sizes.take(row_domains.values)
    parents = parent_indices(prefix_sizes.value_lengths().fill_null(0).to_numpy())
    rows = row_domains.value_parent_indices().to_numpy()[parents]
    domain_ids = row_domains.values.to_numpy()[parents]
    path_bytes = paths.cast(pa.binary()).to_pylist()
    probes = zip(rows.tolist(), domain_ids.tolist(), prefix_sizes.flatten().to_pylist())
    rules = [
        domain_names[domain_id] + path_bytes[row][:size]
        for row, domain_id, size in probes
    ]
    is_blocked = pc.struct_field(
        index.lookup([b"r" + rule for rule in rules]), "blocks"
    )

    # Longer domains come first, so a stable sort by descending rule length puts each row's best match first.
    matches = np.flatnonzero(is_blocked.is_valid())
    matches = matches[
        np.lexsort(([-len(rules[probe].decode()) for probe in matches], rows[matches]))
    ]
    matches = matches[run_start_mask(rows[matches])]
    best_matches = np.full(len(urls), -1)
    best_matches[rows[matches]] = matches
    best_matches = pa.array(best_matches, mask=best_matches < 0)
    verdicts = pc.if_else(
        is_blocked.take(best_matches).fill_null(default == BLOCK), BLOCK, ALLOW
    )
    return to_struct_array(
        host=hosts,
        path=paths,
        rule=pa.array(rules, pa.binary()).take(best_matches),
        verdict=verdicts,
    )


def _domain_suffixes(host: bytes, max_length: int) -> list[bytes]:
    """Return the host and its parent domains, longest first, skipping any longer than ``max_length`` bytes."""
    suffixes = [host] if len(host) <= max_length else []
    dot = host.find(b".", max(len(host) - max_length - 1, 0))
    while dot >= 0:
        suffixes.append(host[dot + 1 :])
        dot = host.find(b".", dot + 1)
    return suffixes
