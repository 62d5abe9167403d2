"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint has 64 bits, each set by a majority vote over the hashes of the
text's word shingles.  Equal fingerprints are merged first, so a group of
copies of any size costs one entry.  The distinct fingerprints are dealt into
shards: with bits cut into ``max_bits + 1`` bands, two fingerprints within
``max_bits`` agree on at least one whole band, so for every band there are
shards of fingerprints that agree on it.  Where those would be large, the bits
are cut into more bands, and shards agree on two or more.  Each shard is a BK-tree,
whose children are keyed by their Hamming distance to the parent, and a search
follows only the edges within the radius.  A shard reports a spanning set of
its links, never all pairs, and connected components merge them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldrec.operators.clusters import components
from goldrec.sinks.work import saved

BITS = 64
# Hashes voted on, and tree visits made, at a time: bounds the memory of a task.
VOTES, VISITS = 1 << 16, 1 << 21
# Fingerprints gathered before their shards are searched.
GATHER = 200_000
# A shard of evenly spread fingerprints holds no more than this on average.
SHARD_CODES = 4096


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of a UTF-8 text, A-Z lower-cased; 0 if it has no word.

    Each run of ``shingle`` words, joined by single spaces, votes with its
    XXH64 (seed 42); a shorter text votes as one run.  A bit is set if more
    than half of the votes have it.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), runs), ">u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), VOTES):
        part = hashes[i : i + VOTES]
        votes += np.unpackbits(part.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">u8")[0])


def _fingerprints(shingle: int):
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_py(), shingle) for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return of


def _flatten(parent: np.ndarray) -> None:
    while not np.array_equal(up := parent[parent], parent):
        parent[:] = up


def _merge(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of a[i] and b[i]; ``parent`` stays flat, roots are smallest."""
    while True:
        ra, rb = parent[a], parent[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(parent, np.maximum(ra, rb), np.minimum(ra, rb))
        _flatten(parent)


def plant(codes: np.ndarray, shard: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """BK-trees of all shards at once, one level at a time.

    ``shard`` numbers the trees from 0 and is sorted.  Returns the root of each
    tree, and the edges as sorted keys (parent * 65 + distance) with their
    child.  Nodes are positions in ``codes``.
    """
    rest = np.arange(len(codes))
    group, roots, keys, children = shard.astype(np.int64), None, [], []
    while len(rest):
        first = np.r_[True, group[1:] != group[:-1]]
        node = rest[first]
        if roots is None:
            roots = node
        else:
            keys.append(group[first])
            children.append(node)
        above = node[np.cumsum(first) - 1][~first]
        rest = rest[~first]
        group = above * (BITS + 1) + np.bitwise_count(codes[rest] ^ codes[above])
        order = np.argsort(group, kind="stable")
        rest, group = rest[order], group[order]
    keys = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    children = np.concatenate(children) if children else np.zeros(0, np.int64)
    order = np.argsort(keys)
    return roots, keys[order], children[order]


def near_roots(codes: np.ndarray, shard: np.ndarray, radius: int) -> np.ndarray:
    """For each code the smallest position it is linked to, directly or not, in its shard."""
    parent = np.arange(len(codes))
    roots, keys, children = plant(codes, shard)
    todo = [(np.arange(len(codes)), roots[shard])]
    while todo:
        query, node = todo.pop()
        if len(query) > VISITS:
            half = len(query) // 2
            todo += [(query[:half], node[:half]), (query[half:], node[half:])]
            continue
        apart = np.bitwise_count(codes[query] ^ codes[node]).astype(np.int64)
        near = apart <= radius
        _merge(parent, query[near], node[near])
        for step in range(-radius, radius + 1):
            edge = apart + step
            key = node * (BITS + 1) + edge
            at = np.searchsorted(keys, key)
            found = (edge >= 0) & (edge <= BITS) & (at < len(keys))
            found[found] = keys[at[found]] == key[found]
            if found.any():
                todo.append((query[found], children[at[found]]))
    return parent


def _bands(radius: int, codes: int) -> list[int]:
    """Masks of the bits that shards agree on, so many that shards of ``codes`` fingerprints stay small.

    Cut into ``radius + n`` bands, fingerprints within the radius agree on at least n.
    """
    most = BITS - radius
    shared = next((n for n in range(1, most) if codes >> (BITS * n // (radius + n)) <= SHARD_CODES), most)
    edges = [round(i * BITS / (radius + shared)) for i in range(radius + shared + 1)]
    bands = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [sum(some) for some in combinations(bands, shared)]


def _search(radius: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def links(mask: np.ndarray, part: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
        new = np.r_[True, (mask[1:] != mask[:-1]) | (part[1:] != part[:-1])]
        parent = near_roots(code.view(np.uint64), np.cumsum(new) - 1, radius)
        linked = parent != np.arange(len(parent))
        return pa.record_batch([pa.array(code[linked]), pa.array(code[parent[linked]])], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by shard; only whole shards are searched."""
        held: list[list[np.ndarray]] = []
        size = 0
        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            size += batch.num_rows
            if size >= GATHER:
                mask, part, code = (np.concatenate(x) for x in zip(*held))
                cut = np.flatnonzero((mask != mask[-1]) | (part != part[-1]))
                cut = cut[-1] + 1 if len(cut) else 0
                if cut:
                    yield links(mask[:cut], part[:cut], code[:cut])
                held = [[mask[cut:], part[cut:], code[cut:]]]
                size = len(mask) - cut
        if size:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return run


def linked_fingerprints(codes: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``radius`` bits.

    ``codes``: column ``code``, distinct.
    """
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("code").bitwiseAND(F.lit(m - (m >> 63 << 64))).alias("part"))
        for i, m in enumerate(_bands(radius, codes.count()))
    ]))
    dealt = codes.select("code", shards.alias("s")).select("s.mask", "s.part", "code")
    return dealt.repartition("mask", "part").sortWithinPartitions("mask", "part").mapInArrow(_search(radius), "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each row.

    ``component_id`` is the smallest id reachable over links of ``max_bits`` or
    fewer differing bits.  Texts without words, null ones included, have
    fingerprint zero and are linked like any other.  A null id is never a
    component's id unless all its ids are null.
    """
    code = _fingerprints(shingle)(F.col(text_col).cast("binary")).alias("code")
    marked = saved(docs.select(F.col(id_col).alias("doc_id"), code), "fingerprints")
    firsts = saved(marked.groupBy("code").agg(F.min("doc_id").alias("first")), "fingerprints")
    found = components(linked_fingerprints(firsts.select("code"), max_bits)).withColumnRenamed("node", "code")
    linked = firsts.join(found, "code")
    lowest = linked.groupBy("cluster_id").agg(F.min("first").alias("lowest"))
    lowest = linked.join(lowest, "cluster_id").select("code", "lowest")
    named = firsts.join(lowest, "code", "left").select("code", F.coalesce("lowest", "first").alias("component_id"))
    return marked.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
