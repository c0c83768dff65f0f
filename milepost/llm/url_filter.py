"""Allow or block URLs using a small rule set and a blocklist of any size, with DataFrame functions only.

Most pages are not on the blocklist, and a blocked Bloom filter rules them out map-side (Putze, Sanders and Singler,
"Cache-, hash- and space-efficient Bloom filters", 2007). Only candidate matches are shuffled for an exact join with the
blocklist, so the filter size affects cost but never the result.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.llm.frames import wrap_row, unwrap_row, stored

ALLOW, BLOCK = "allow", "block"
BITS_PER_URL = 16
MAX_FILTER_BYTES = 64 << 20

# A block is one cache line of eight 64-bit words, and a URL sets one bit in each word of one block.
_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))
_BLOCK_BYTES = 8 * len(_WORD_COLUMNS)
# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """Allow or block rule that matches a ``path`` prefix on a lowercase ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(f"a rule needs a host and the verdict {ALLOW} or {BLOCK}")

    @property
    def name(self) -> str:
        """The rule as it is reported, such as ``example.org/es/``."""
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, repeated and trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = F.regexp_replace(url_path(url), "/(?=/|$)", "")
    params = F.split(F.regexp_extract(url, r"://[^?#]*\??([^#]*)", 1), "&")
    non_tracking_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
    )
    query = F.nullif(F.array_join(F.sort_array(non_tracking_params), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


@dataclass(frozen=True)
class BlockList:
    """Canonical URLs and their Bloom filter, stored as a table of at most ``block_count`` rows."""

    urls: DataFrame
    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls,
        listed: DataFrame,
        url_column: str = "url",
        bits_per_url: int = BITS_PER_URL,
        max_filter_bytes: int = MAX_FILTER_BYTES,
    ) -> "BlockList":
        """Materialize a blocklist and its Bloom filter, dropping duplicates, nulls and URLs without a host.

        The default false positive rate is about 0.1%. The filter is broadcast, so its size is capped at
        ``max_filter_bytes``; beyond that, more false positives reach the join.
        """
        canonical = listed.select(
            canonicalize_url(F.col(url_column)).alias("canonical")
        )
        urls = stored(canonical.distinct(), "listed-urls").dropna()
        target_bytes = math.ceil(urls.count() * bits_per_url / 8)
        block_count = max(1, min(target_bytes, max_filter_bytes) // _BLOCK_BYTES)
        words = (
            F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks().items()
        )
        blocks = _with_bloom_hashes(urls, block_count).groupBy("block").agg(*words)
        return cls(urls, stored(blocks, "url-filter"), block_count)

    def screen(self, df: DataFrame) -> DataFrame:
        """Probe the Bloom filter on ``canonical`` and add ``possible``, true for listed URLs and false positives."""
        probed = _with_bloom_hashes(df, self.block_count).join(
            F.broadcast(self.blocks), "block", "left"
        )
        is_hit = F.least(
            *(
                F.col(word).bitwiseAND(mask) != 0
                for word, mask in _bloom_bit_masks().items()
            )
        )
        return probed.select(
            *df.columns,
            (F.col("canonical").isNotNull() & is_hit.eqNullSafe(True)).alias(
                "possible"
            ),
        )

    def look_up(self, df: DataFrame) -> DataFrame:
        """Add ``listed``, an exact blocklist membership flag for the ``canonical`` URL.

        The input is scanned twice so that rows ruled out by the Bloom filter avoid the shuffle. The join is last in its
        stage, which lets adaptive query execution split a skewed URL's rows across several tasks.
        """
        probed = self.screen(df)
        entries = self.urls.withColumn("listed", F.lit(True)).hint("shuffle_hash")
        checked = probed.filter("possible").join(entries, "canonical", "left")
        combined = checked.unionByName(
            probed.filter("NOT possible"), allowMissingColumns=True
        )
        return combined.select(*df.columns, F.col("listed").isNotNull().alias("listed"))


def classify_urls(
    pages: DataFrame,
    block_list: BlockList,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, ``verdict`` and ``listed`` flag.

    The longest matching rule takes precedence, with ties going to the first. If no rule matches, a URL is blocked when
    its canonical form is on the blocklist. A null URL or one without ``://`` has an empty host and path and is allowed.
    Every row is classified independently, including duplicates, and URLs are compared without truncation.
    """
    url = F.col(url_column)
    flagged = block_list.look_up(
        wrap_row(
            pages,
            host=url_host(url),
            path=url_path(url),
            canonical=canonicalize_url(url),
        )
    )
    host = F.col("host")
    path = F.col("path")
    listed = F.col("listed")

    matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    with_rule = flagged.withColumn(
        "rule",
        F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>")),
    )
    verdict = F.coalesce("rule.verdict", F.when(listed, BLOCK).otherwise(ALLOW))
    output_columns = {
        "host": host,
        "path": path,
        "rule": F.col("rule.name"),
        "verdict": verdict,
        "listed": listed,
    }
    return unwrap_row(with_rule, output_columns)


def _with_bloom_hashes(df: DataFrame, block_count: int) -> DataFrame:
    block = F.pmod(F.xxhash64("canonical"), F.lit(block_count))
    return df.withColumns(
        {"block": block, "bit_hash": F.xxhash64(F.lit(1), "canonical")}
    )


def _bloom_bit_masks() -> dict[str, Column]:
    return {
        word: F.expr(f"shiftleft(1L, int((bit_hash >> {6 * i}) & 63))")
        for i, word in enumerate(_WORD_COLUMNS)
    }
