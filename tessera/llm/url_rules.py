"""URL allow and block rules in a memory-mapped, sorted array of 64-bit digests.

A rule is a host, a path prefix and a verdict.  It fits the host and all its
subdomains when the URL's path starts with the rule's path; the longest rule, host
and path together, wins, and of equally long ones the one with the longer host.  The rules' strings are kept beside their digests,
so two strings with the same digest are never mistaken for each other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import run_dir

# host up to / ? # or the end, then the path up to ? # or the end
URL_PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
# Lower-case the 26 ASCII capitals only
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
# The index is copied once to every executor's disk; a longer list is refused.
MAX_INDEX_BYTES = 2**30


def split_url(url: str | None) -> tuple[str, str]:
    """Host in ASCII lower case and path; both empty without ``://``."""
    parts = URL_PARTS.search(url) if url else None
    return (parts[1].translate(LOWER), parts[2]) if parts else ("", "")


def pack_rules(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The index file: counts, sorted digests, string ends, verdicts, path lengths, strings.

    ``rules`` are (host, path, 'allow' or 'block'); a repeated host and path keeps
    its first verdict."""
    verdicts: dict[bytes, str] = {}
    lengths = set()
    for host, path, verdict in rules:
        if verdict not in ("allow", "block"):
            raise ValueError(f"a rule's verdict is allow or block, not {verdict!r}")
        verdicts.setdefault((host.translate(LOWER) + path).encode(), verdict)
        lengths.add(len(path))
    keyed = sorted((xxhash.xxh64_intdigest(text), text) for text in verdicts)
    texts = [text for _, text in keyed]
    header = np.array([len(keyed), len(lengths)], "<u8")
    arrays = [
        np.array([digest for digest, _ in keyed], "<u8"),
        np.cumsum([len(text) for text in texts], dtype="<u8"),
        np.array(sorted(lengths, reverse=True), "<u8"),
        np.array([verdicts[text] == "block" for text in texts], "u1"),
    ]
    packed = b"".join([header.tobytes(), *(a.tobytes() for a in arrays), *texts])
    if len(packed) > MAX_INDEX_BYTES:
        raise ValueError(f"the rule index takes {len(packed)} bytes, more than {MAX_INDEX_BYTES}")
    return packed


class RuleIndex:
    """A packed index file, memory-mapped: workers on one machine share its pages."""

    def __init__(self, path: str):
        raw = np.memmap(path, dtype="u1", mode="r")
        n, n_lengths = (int(x) for x in raw[:16].view("<u8"))
        self.digests = raw[16 : 16 + 8 * n].view("<u8")
        self.ends = raw[16 + 8 * n : 16 + 16 * n].view("<u8")
        at = 16 + 16 * n + 8 * n_lengths
        self.lengths = raw[16 + 16 * n : at].view("<u8").tolist()
        self.blocks = raw[at : at + n]
        self.texts = raw[at + n :]

    def _text(self, i: int) -> bytes:
        start = int(self.ends[i - 1]) if i else 0
        return self.texts[start : int(self.ends[i])].tobytes()

    def longest(self, parts: list[tuple[str, str]]) -> list[tuple[str, str] | None]:
        """Per (host, path), the rule that wins as (text, verdict), or None."""
        probes, owner = [], []
        for i, (host, path) in enumerate(parts):
            labels = host.split(".")
            hosts = [".".join(labels[k:]) for k in range(len(labels))]
            fitting = sorted((h + path[:n] for h in hosts for n in self.lengths if n <= len(path)), key=len, reverse=True)
            probes += [rule.encode("utf-8", "surrogatepass") for rule in fitting]
            owner += [i] * len(fitting)
        found: list[tuple[str, str] | None] = [None] * len(parts)
        if not probes or not len(self.digests):
            return found
        keys = np.fromiter((xxhash.xxh64_intdigest(p) for p in probes), "<u8", len(probes))
        first = np.searchsorted(self.digests, keys)
        hits = np.flatnonzero((first < len(self.digests)) & (self.digests[np.minimum(first, len(self.digests) - 1)] == keys))
        for j in hits.tolist():  # probes of one URL come longest first
            i, at = owner[j], int(first[j])
            while found[i] is None and at < len(self.digests) and self.digests[at] == keys[j]:
                if self._text(at) == probes[j]:
                    found[i] = (probes[j].decode("utf-8", "surrogatepass"), "block" if self.blocks[at] else "allow")
                at += 1
        return found


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``id_col``, host, path, rule and verdict of every row of ``pages``.

    A NULL URL or one without ``://`` has an empty host and path.  Where no rule
    fits, ``rule`` is NULL and the verdict is ``otherwise``: an URL that the list
    doesn't hold.  Repeated rows each get their row; other columns are not read.
    The pages are never shuffled."""
    sc = pages.sparkSession.sparkContext
    target = f"{run_dir(pages.sparkSession, 'url-rules')}.idx"
    path = sc._jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(pack_rules(rules)))
    out.close()
    sc.addFile(target)
    name = target.rsplit("/", 1)[-1]
    id_field = pages.schema[id_col]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = RuleIndex(SparkFiles.get(name))
        for batch in batches:
            parts = [split_url(url) for url in batch.column(1).to_pylist()]
            found = index.longest(parts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([host for host, _ in parts], pa.string()),
                    pa.array([p for _, p in parts], pa.string()),
                    pa.array([hit and hit[0] for hit in found], pa.string()),
                    pa.array([hit[1] if hit else otherwise for hit in found], pa.string()),
                ],
                names=[id_col, "host", "path", "rule", "verdict"],
            )

    schema = f"`{id_col}` {id_field.dataType.simpleString()}, host string, path string, rule string, verdict string"
    return pages.select(id_col, F.col(url_col).cast("string")).mapInArrow(judge, schema)
