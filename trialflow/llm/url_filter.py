"""Allow and block decisions for URLs from lists of hosts and path prefixes.

A listed entry covers a host with all its subdomains, and paths that start with its own.
Each URL therefore has several canonical forms that might be listed: every parent of its
host with every prefix of its path that is as long as some listed path.  A blocked Bloom
filter passes those that may be listed: all bits of a form lie in one 64-bit word, so a test
is a single look-up.  An exact hash join with the list then removes the false positives, and
the longest entry left decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialflow.llm.tables import cut

FILTER_WORDS = 1 << 20
BITS_PER_KEY = 5
UNLISTED = "allow"


def _word_and_bits(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter word of each hash and the bits set in it."""
    values = hashes.view(np.uint64)
    bits = np.zeros(len(values), np.uint64)
    for i in range(BITS_PER_KEY):
        bits |= np.uint64(1) << ((values >> np.uint64(6 * i)) & np.uint64(63))
    return ((values >> np.uint64(32)) % np.uint64(words)).astype(np.int64), bits


def build_filter(listed: DataFrame) -> np.ndarray:
    """A filter over the column ``key`` of ``listed``, 16 bits an entry and 8 MB at most.

    Longer lists only make it less selective.  Words are put together by Spark, so that the driver
    receives at most one row per word.
    """
    words = int(min(FILTER_WORDS, max(64, listed.count() // 4)))

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            word, bits = _word_and_bits(rows["hash"].to_numpy(np.int64), words)
            yield pd.DataFrame({"word": word, "bits": bits.view(np.int64)})

    rows = listed.select(F.xxhash64("key").alias("hash")).mapInPandas(partial, "word long, bits long")
    found = rows.groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(words, np.uint64)
    table[found["word"]] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return table


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _canonical_forms(host: Column, path: Column, lengths: Column) -> Column:
    """Every parent of the host, itself included, with every path prefix of a listed length."""
    labels = F.split(host, r"\.")
    parents = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    prefixes = F.transform(F.filter(lengths, lambda n: n <= F.length(path)), lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(parents, lambda h: F.transform(prefixes, lambda p: F.concat(h, F.lit("\n"), p))))


def filter_urls(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """The verdict for the ``url`` of every page.

    ``listed`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).  Returns ``page_id``,
    ``host``, ``path``, ``rule`` (the deciding entry, host and path together, else null) and
    ``verdict``; what is not listed is allowed.

    - The longest entry wins; of equally long ones the one with the longer host.
    - Null URLs and those without ``://`` have an empty host and path and match nothing.
    - Of repeated entries with different verdicts, ``block`` holds.
    - Repeated pages give repeated results; an empty table or list is fine; other columns are ignored.
    """
    listed = cut(
        listed.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .withColumn("key", F.concat("host", F.lit("\n"), "path"))
    )
    lengths = F.array(*[F.lit(r[0]) for r in listed.select(F.length("path")).distinct().sort("length(path)").collect()])
    shared = pages.sparkSession.sparkContext.broadcast(build_filter(listed))

    @F.pandas_udf("boolean")
    def may_be_listed(hashes: pd.Series) -> pd.Series:
        word, bits = _word_and_bits(hashes.to_numpy(np.int64), len(shared.value))
        return pd.Series(shared.value[word] & bits == bits)

    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    forms = urls.where("host <> ''").select("host", "path").distinct().withColumn(
        "key", F.explode(_canonical_forms(F.col("host"), F.col("path"), lengths.cast("array<int>")))
    )
    passed = forms.where(may_be_listed(F.xxhash64("key")))
    entry = F.struct(F.length("entry"), F.length("entry_host"), "entry", "entry_verdict")
    exact = listed.select(
        "key", F.col("host").alias("entry_host"), F.concat("host", "path").alias("entry"), F.col("verdict").alias("entry_verdict")
    )
    decided = passed.join(exact, "key").groupBy("host", "path").agg(F.max(entry).alias("best"))
    return urls.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.entry").alias("rule"),
        F.coalesce("best.entry_verdict", F.lit(UNLISTED)).alias("verdict"),
    )
