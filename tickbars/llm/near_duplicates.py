"""Documents that share most of their word n-grams, found exactly by a prefix-tree join.

1. Every text becomes its set of n-gram hashes; equal sets are one set from here on.
2. The hashes are dealt by value, and those that several sets hold return to their sets. A hash
   that only one set holds can be in no intersection, so a set whose other hashes are too few for
   the similarity asked for is done. Both ways, a task packs what goes to one other task in a row.
3. The hashes of the remaining sets get a global order, rarest first. Two similar sets share one
   of their first few hashes, so sets that are not connected through those are in separate groups.
4. Each group's sets go into a tree of their ordered hashes; a set meets all others in one
   traversal that shares the overlap of common beginnings and leaves subtrees that can no longer
   reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import batch_of, map_batches, map_groups, stored
from tickbars.llm.graph import components
from tickbars.llm.spans import BASE, byte_chunks, find_words, lower_ascii, mixed, not_blank, shingle_hashes

#: Text per range of hash values (a set's id is sent once for each range it has hashes in), and smallest and largest block that a large group is dealt into.
RANGE_BYTES, BLOCK, MOST_BLOCK = 24 << 20, 100, 4000
DEALT = "part int, doc_id long, n long, set_id long, keys binary, sets binary, counts binary"
HELD = "part int, source int, doc_id long, n long, set_id long, keys binary, sets binary, counts binary, holders binary"
SETS = "doc_id long, n long, set_id long, elements array<long>, prefix int"
LINKS = "a long, b long"


def _sets(units: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, text of each, size of each text's set, 64-bit id of each set) with every hash once per text."""
    words = find_words(lower_ascii()[units], offsets, not_blank())
    hashes, begin = shingle_hashes(words.hashes(), words.first, n)
    owner = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    hashes, owner = hashes[order], owner[order]
    once = np.ones(len(hashes), bool)
    once[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[once], owner[once]
    sizes = np.bincount(owner, minlength=len(offsets) - 1)
    first = np.concatenate(([0], np.cumsum(sizes)))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(BASE)))))
    ids = mixed(total[first[1:]] - total[first[:-1]] + sizes.astype(np.uint64)).view(np.int64)
    return hashes, owner, sizes, ids


def _sets_of_texts(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``_sets`` of all texts, found for a few at a time, since a text's words need many times its own memory."""
    found = []
    for row, _, units, offsets in byte_chunks(texts):
        hashes, owner, sizes, ids = _sets(units, offsets, n)
        found.append((hashes, owner + row, sizes, ids))
    return tuple(np.concatenate(x) for x in zip(*found))


def _home(ids: np.ndarray, parts: int) -> np.ndarray:
    """The part in which a set's shared hashes come together."""
    return (ids.view(np.uint64) % np.uint64(parts)).astype(np.int64)


def _dealt_hashes(docs: DataFrame, n: int, parts: int) -> DataFrame:
    """A row for each document, and for each range of hash values the hashes of some sets.

    The first row that a task has of each set goes to the set's own part, all others anywhere.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for row, end, _, _ in byte_chunks(batch["text"], 4 << 20):
                doc_ids = batch["doc_id"].slice(row, end - row)
                hashes, owner, sizes, ids = _sets_of_texts(batch["text"].slice(row, end - row), n)
                empty = [None] * len(ids)
                new = np.zeros(len(ids), bool)
                for i, x in enumerate(ids.tolist()):  # equal sets of this task are dealt once
                    if sizes[i] and x not in seen:
                        seen.add(x)
                        new[i] = True
                home = np.where(new, _home(ids, parts), (np.arange(len(ids)) + row) % parts).astype(np.int32)
                yield batch_of(DEALT, (home, doc_ids, sizes, pa.array(ids, mask=sizes == 0), empty, empty, empty))
                hashes, owner = hashes[new[owner]], owner[new[owner]]
                part = (hashes % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")  # within a part, sets stay together
                part, owner = part[order], owner[order]
                keys = (hashes[order] // np.uint64(parts)).astype("<u4")
                cuts = np.searchsorted(part, np.arange(parts + 1))
                rows = []
                for p in np.flatnonzero(np.diff(cuts)).tolist():
                    a, b = cuts[p], cuts[p + 1]
                    held, counts = np.unique(owner[a:b], return_counts=True)
                    rows.append((p, keys[a:b].tobytes(), ids[held].tobytes(), counts.astype("<u4").tobytes()))
                if rows:
                    p, k, s, c = zip(*rows)
                    none = [None] * len(p)
                    yield batch_of(DEALT, (p, none, none, none, k, s, c))

    return map_batches(docs.select("doc_id", "text"), deal, DEALT)


def _shared_hashes(dealt: DataFrame, parts: int) -> DataFrame:
    """The document rows, and for each part the hashes of its sets that other sets hold too, with how many do."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sets, part = [], [], 0
        for batch in batches:
            docs = batch.filter(pa.compute.is_valid(batch["n"]))
            if docs.num_rows:
                none = [None] * docs.num_rows
                yield batch_of(HELD, (docs["part"], none, docs["doc_id"], docs["n"], docs["set_id"], none, none, none, none))
            for p, k, s, c in zip(*(batch[x].to_pylist() for x in ("part", "keys", "sets", "counts"))):
                if k is not None:
                    part = p
                    keys.append(np.frombuffer(k, "<u4"))
                    sets.append(np.repeat(np.frombuffer(s, np.int64), np.frombuffer(c, "<u4")))
        if not keys:
            return
        key, held = np.concatenate(keys), np.concatenate(sets)
        keys, sets = [], []
        order = np.argsort(key, kind="stable")
        key, held = key[order], held[order]
        same = np.zeros(len(key) + 1, bool)
        same[1:-1] = key[1:] == key[:-1]
        several = same[1:] | same[:-1]
        key, held = key[several], held[several]
        order = np.lexsort((held, key))
        key, held = key[order], held[order]
        first = np.ones(len(key), bool)
        first[1:] = (key[1:] != key[:-1]) | (held[1:] != held[:-1])  # a set that several tasks dealt
        key, held = key[first], held[first]
        _, number, count = np.unique(key, return_inverse=True, return_counts=True)
        count = count[number]
        key, held, count = key[count > 1], held[count > 1], count[count > 1]
        home = _home(held, parts)
        order = np.lexsort((held, home))
        key, held, count = key[order], held[order], count[order].astype("<u4")
        cuts = np.searchsorted(home[order], np.arange(parts + 1))
        rows = []
        for p in np.flatnonzero(np.diff(cuts)).tolist():
            a, b = cuts[p], cuts[p + 1]
            ids, counts = np.unique(held[a:b], return_counts=True)
            rows.append((p, part, None, None, None, key[a:b].tobytes(), ids.tobytes(), counts.astype("<u4").tobytes(), count[a:b].tobytes()))
        if rows:
            yield batch_of(HELD, list(zip(*rows)))

    return map_batches(dealt.repartitionById(parts, F.col("part")), meet, HELD)


def _candidates(shared: DataFrame, parts: int, percent: int) -> DataFrame:
    """The document rows, and the sets that share enough elements with any others.

    ``elements`` are the shared ones, rarest first. Similar sets have one of their first ``prefix`` in common.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes, keys, sets, holders = [], [], [], [], []
        for batch in batches:
            docs = batch.filter(pa.compute.is_valid(batch["n"]))
            if docs.num_rows:
                none = [None] * docs.num_rows
                yield batch_of(SETS, (docs["doc_id"], docs["n"], docs["set_id"], none, none))
                filled = docs.filter(pa.compute.is_valid(docs["set_id"]))
                name, first = np.unique(filled["set_id"].to_numpy(), return_index=True)
                names.append(name)
                sizes.append(filled["n"].to_numpy()[first])
            for source, k, s, c, h in zip(*(batch[x].to_pylist() for x in ("source", "keys", "sets", "counts", "holders"))):
                if k is not None:
                    keys.append(np.frombuffer(k, "<u4").astype(np.int64) * parts + source)
                    sets.append(np.repeat(np.frombuffer(s, np.int64), np.frombuffer(c, "<u4")))
                    holders.append(np.frombuffer(h, "<u4"))
        if not keys:
            return
        key, held, count = np.concatenate(keys), np.concatenate(sets), np.concatenate(holders)
        keys, sets, holders = [], [], []
        name, first = np.unique(np.concatenate(names), return_index=True)
        size = np.concatenate(sizes)[first]
        ids, number, own = np.unique(held, return_inverse=True, return_counts=True)
        n = size[np.searchsorted(name, ids)]
        enough = own * 100 >= n * percent
        kept = enough[number]
        key, number, count = key[kept], number[kept], count[kept]
        key = key[np.lexsort((key, count, number))]
        ids, n, own = ids[enough], n[enough], own[enough]
        prefix, ends = own + 1 - -(-n * percent // 100), np.concatenate(([0], np.cumsum(own)))
        for i in range(0, len(ids), 1000):
            cut = ends[i : i + 1001]
            elements = pa.ListArray.from_arrays(pa.array(cut - cut[0], pa.int32()), pa.array(key[cut[0] : cut[-1]]))
            yield batch_of(SETS, ([None] * len(elements), n[i : i + 1000], ids[i : i + 1000], elements, prefix[i : i + 1000].astype(np.int32)))

    return map_batches(shared.repartitionById(parts, F.col("part")), gather, SETS)


class Tree:
    """Sets as paths of a tree, in arrays: node i holds an element for the sets low[i] to high[i]."""

    #: Levels that a traversal handles between two looks at its bounds.
    BAND = 64

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        element, low, high, depth = [], [], np.zeros(sum(map(len, sets)), np.int64), []
        open_nodes, made, last = np.zeros(max(map(len, sets)), np.int64), 0, np.zeros(0, np.int64)
        for place, i in enumerate(self.order):
            new = sets[i]
            both = min(len(new), len(last))
            differ = np.flatnonzero(new[:both] != last[:both])
            shared = int(differ[0]) if len(differ) else both
            high[open_nodes[shared : len(last)]] = place
            open_nodes[shared : len(new)] = made + np.arange(len(new) - shared)
            made += len(new) - shared
            element.append(new[shared:])
            low.append(np.full(len(new) - shared, place))
            depth.append(np.arange(shared, len(new)))
            last = new
        high[open_nodes[: len(last)]] = len(sets)
        element, low, depth = (np.concatenate(x) for x in (element, low, depth))
        bands = np.argsort(depth // self.BAND, kind="stable")
        self.element, self.low, self.high = element[bands], low[bands], high[:made][bands]
        self.bands = np.searchsorted(depth[bands] // self.BAND, np.arange(depth.max() // self.BAND + 2))

    def overlaps(self, has: np.ndarray, size: int, need: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Elements that each set shares with the one marked in ``has``; -1 where it can't reach ``need``."""
        shared, alive = np.zeros(len(lengths), np.int64), need <= np.minimum(size, lengths)
        for band, (a, b) in enumerate(zip(self.bands[:-1], self.bands[1:])):
            if not alive.any():
                break
            hit = np.flatnonzero(has[self.element[a:b]]) + a
            steps = np.bincount(self.low[hit], minlength=len(lengths) + 1) - np.bincount(self.high[hit], minlength=len(lengths) + 1)
            shared += np.cumsum(steps)[:-1]
            left = np.minimum(size - shared, np.maximum(lengths - (band + 1) * self.BAND, 0))
            alive &= shared + left >= need
        return np.where(alive, shared, -1)


def similar_sets(sizes: np.ndarray, sets: list[np.ndarray], group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links (i, j) that connect all sets connected by similarity, beyond those that ``group`` already joins.

    ``sizes`` counts all elements of a set, ``sets`` holds those that may occur in another one,
    as ascending numbers.
    """
    tree = Tree(sets)
    order = np.array(tree.order)
    lengths, sizes = np.array([len(sets[i]) for i in order]), sizes[order]
    names, group, members = np.unique(group[order], return_inverse=True, return_counts=True)
    has = np.zeros(max(int(s[-1]) for s in sets) + 1, bool)
    links = []
    # A link between two groups has an end outside the largest one, so those members meet all others.
    for i in np.flatnonzero(group != np.argmax(members)).tolist():
        if (group == group[0]).all():
            break
        own = sets[order[i]]
        has[own] = True
        need = -(-percent * (sizes + sizes[i]) // (100 + percent))
        similar = (tree.overlaps(has, lengths[i], need, lengths) >= need) & (group != group[i])
        has[own] = False
        for other in np.unique(group[similar]).tolist():
            links.append((int(order[i]), int(order[np.flatnonzero(similar & (group == other))[0]])))
            group[group == other] = group[i]
    return links


def _links(groups: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links (a, b) between similar sets of each group of (set_id, n, elements, label); equal labels count as linked."""

    def join(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["set_id"].to_numpy(), return_index=True)
        if len(ids) < 2:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        table = table.take(pa.array(first)).combine_chunks()
        elements = table["elements"].chunk(0)
        offsets = elements.offsets.to_numpy()
        # Common elements come first in the tree: similar sets then share long paths.
        distinct, number, counts = np.unique(elements.values.to_numpy(), return_inverse=True, return_counts=True)
        rank = np.empty(len(distinct), np.int64)
        rank[np.argsort(-counts, kind="stable")] = np.arange(len(distinct))
        sets = [np.sort(rank[number[a:b]]) for a, b in zip(offsets[:-1], offsets[1:])]
        found = np.array(similar_sets(table["n"].to_numpy(), sets, table["label"].to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[found[:, 0]], "b": ids[found[:, 1]]})

    return map_groups(groups.select(*keys, "set_id", "n", "elements", "label"), keys, join, LINKS)


def similar_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the sets that are similar to another one, directly or through others.

    ``sets`` has set_id, n, elements and prefix of each candidate, and is read several times.
    """
    # Similar sets share one of their rarest elements: parts of this graph can be joined apart.
    first = stored(sets.select("set_id", F.explode(F.slice("elements", 1, F.col("prefix"))).alias("key")))
    heads = stored(first.groupBy("key").agg(F.min("set_id").alias("b"), F.count("*").alias("k")).where("k > 1").drop("k"))
    apart = components(first.join(heads, "key").select(F.col("set_id").alias("a"), "b")).withColumnRenamed("node", "set_id")
    # A large part is dealt into blocks twice, so that links within blocks join most of it.
    size = F.greatest(F.lit(BLOCK), F.least(F.lit(MOST_BLOCK), F.col("members") / 20))
    large = stored(apart.groupBy("component").agg(F.count("*").alias("members")).where(F.col("members") > BLOCK)
                        .select("component", size.alias("size"), F.ceil(F.col("members") / size).alias("blocks")))
    parts = stored(sets.drop("prefix").join(apart, "set_id").join(large, "component", "left"))
    dealt = parts.withColumn("deal", F.explode(F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    block = lambda n, *salt: F.pmod(F.xxhash64("set_id", *salt), n)
    dealt = dealt.withColumn("block", F.coalesce(block(F.col("blocks"), "deal"), F.lit(0))).withColumn("label", F.col("set_id"))
    found = components(_links(dealt, ["component", "deal", "block"], percent))
    if large.isEmpty():
        return found
    # What is still outside the main body of a large part meets all of that part, block by block.
    found = stored(found)
    inside = parts.where("blocks > 1").join(found.select(F.col("node").alias("set_id"), F.col("component").alias("label")), "set_id", "left")
    inside = stored(inside.withColumn("label", F.coalesce("label", "set_id")))
    body = inside.groupBy("component", "label").agg(F.count("*").alias("k")).groupBy("component").agg(
        F.max_by("label", "k").alias("main"), (F.sum("k") - F.max("k")).alias("outside")).where("outside > 0")
    rest = stored(inside.join(body, "component").withColumn("rows", F.ceil(F.col("outside") / F.col("size"))))
    each = lambda n: F.explode(F.sequence(F.lit(0), n.cast("int") - 1))
    probes = rest.where("label != main").withColumn("row", block(F.col("rows"))).withColumn("column", each(F.col("blocks")))
    others = rest.withColumn("row", each(F.col("rows"))).withColumn("column", block(F.col("blocks")))
    more = _links(probes.unionByName(others), ["component", "row", "column"], percent)
    return components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id of each document.

    Words are parted by white space, A-Z count as a-z. Two documents are linked if their sets of
    distinct n-grams have a Jaccard similarity of ``percent`` / 100 or more; a text of fewer than
    n words is one n-gram. component_id is the smallest doc_id reachable by links, its own for a
    text without words, which is linked with nothing. Repeated rows are equal documents; a null
    doc_id never names a component that has others. Other columns are ignored.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    shared = _shared_hashes(_dealt_hashes(docs, n, parts), parts)
    found = stored(_candidates(shared, parts, percent), "shingles")
    rows = found.where("elements IS NULL").select("doc_id", "n", "set_id")
    sets = stored(rows.where("n > 0").groupBy("set_id").agg(F.min("doc_id").alias("first")))
    groups = similar_groups(found.where("elements IS NOT NULL").drop("doc_id"), percent)
    named = stored(sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
                        .select("set_id", "first", F.coalesce("component", "set_id").alias("label")))
    firsts = stored(named.groupBy("label").agg(F.min("first").alias("component_id")))
    placed = stored(named.join(firsts, "label").select("set_id", "component_id"))
    return rows.join(placed, "set_id", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
