"""Hard negatives of embeddings: rows of another label that score almost as high as an anchor's own kind.

Anchors with similar directions form clusters. For a batch of rows and a cluster, one list is
sorted by an upper bound of the inner product that any of the cluster's anchors can reach: the
row's length times the cosine of its angle to the cluster's centre less the cluster's width. All
anchors of the cluster walk this list from the top; each stops as soon as the bound certifies
that nothing further down can enter its result.

All rows are dealt into slices and meet the anchors in blocks of bounded size. A first pass finds
the anchors' positives, a second one the negatives below them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.batches import batch_of, map_batches, stored

#: Clusters of anchors, and anchors that their centres are learned from.
CLUSTERS, SAMPLE = 16, 4096
#: Anchors that a task holds, and slices that the rows are dealt into for each block of anchors.
BLOCK, SLICES = 8192, 32
#: Components become whole numbers of this fraction.
SCALE = 256
#: Scores beyond this are no longer exact in doubles and are computed with Python's numbers.
EXACT = 2.0**52
LONGEST = 2**63 - 1
FOUND = "anchor_id long, places array<long>, scores array<long>, ids array<long>"


def _vectors(column: pa.Array, width: int) -> np.ndarray:
    """Whole numbers floor(SCALE * x) of each row, as doubles; shorter rows end with zeros."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    sizes = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def _scores(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact inner products; one that does not fit a long becomes the nearest that does."""
    if largest < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -LONGEST, LONGEST).astype(np.int64)


def learn_centres(vectors: np.ndarray, clusters: int = CLUSTERS, rounds: int = 8) -> np.ndarray:
    """Unit vectors that the directions of ``vectors`` gather around."""
    units = vectors / np.maximum(_lengths(vectors), 1e-300)[:, None]
    centres = units[:clusters]
    for _ in range(rounds if len(units) > clusters else 0):
        own = (units @ centres.T).argmax(1)
        sums = np.stack([units[own == i].sum(0) for i in range(len(centres))])
        size = _lengths(sums)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-300)[:, None], centres)
    return centres


class Best:
    """The first ``k`` (score descending, id ascending) of each of several groups; equal entries count once."""

    def __init__(self, groups: int, k: int):
        self.k = k
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(groups, -np.inf)  # what a further entry must reach

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(x) for x in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        group, score, ids = group[new], score[new], ids[new]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        self.group, self.score, self.id = group[rank < self.k], score[rank < self.k], ids[rank < self.k]
        last = np.flatnonzero(rank == self.k - 1)
        self.least[group[last]] = score[last]


class Cluster:
    """Anchors around one centre and the best rows found for them so far.

    ``upper`` and ``lower`` hold, for each anchor and place, the scores that count; without them
    the places are the anchor's own kind: rows of the same label and any score.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, centre: np.ndarray, k: int,
                 upper: np.ndarray | None = None, lower: np.ndarray | None = None):
        self.ids, self.labels, self.vectors, self.centre = ids, labels, vectors, centre
        self.upper, self.lower = upper, lower
        self.places = 1 if upper is None else upper.shape[1]
        self.lengths = _lengths(vectors)
        self.width = np.arccos(np.clip(vectors @ centre / np.maximum(self.lengths, 1e-300), -1, 1)).max()
        self.best = Best(len(ids) * self.places, k)

    def _floor(self) -> np.ndarray:
        """The lowest score that can still enter a result of each anchor."""
        least = self.best.least.reshape(len(self.ids), self.places)
        return least[:, 0] if self.lower is None else np.maximum(least, self.lower).min(1)

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Let every anchor walk the rows from the highest bound down, until it is certain to miss nothing."""
        with np.errstate(over="ignore", invalid="ignore"):
            angle = np.arccos(np.clip(vectors @ self.centre / np.maximum(lengths, 1e-300), -1, 1))
            bound = np.nan_to_num(lengths * np.cos(np.maximum(angle - self.width, 0)), nan=np.inf)
            slack = 1e-6 * lengths.max(initial=0)  # more than rounding can take away
        order = np.argsort(-bound)
        open_anchors, start, step = np.arange(len(self.ids)), 0, 256
        while start < len(order):
            reach = self.lengths[open_anchors] * (bound[order[start]] + slack) + 1
            open_anchors = open_anchors[reach >= self._floor()[open_anchors]]
            if not len(open_anchors):
                break
            part = order[start : start + step]
            largest = self.lengths[open_anchors].max() * lengths[part].max()
            self._take(open_anchors, _scores(self.vectors[open_anchors], vectors[part], largest), ids[part], labels[part])
            start, step = start + step, min(2 * step, 2048)

    def _take(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        same = self.labels[anchors][:, None] == labels
        least = self.best.least.reshape(len(self.ids), self.places)[anchors]
        for place in range(self.places):
            if self.lower is None:
                fits = same & (self.ids[anchors][:, None] != ids)
            else:
                fits = ~same & (scores <= self.upper[anchors, place][:, None]) & (scores >= self.lower[anchors, place][:, None])
            a, b = np.nonzero(fits & (scores >= least[:, place][:, None]))
            self.best.add(anchors[a] * self.places + place, scores[a, b], ids[b])

    def found(self) -> pa.RecordBatch:
        best = self.best
        owner = best.group // self.places
        cuts = pa.array(np.searchsorted(owner, np.arange(len(self.ids) + 1)), pa.int32())
        lists = [pa.ListArray.from_arrays(cuts, pa.array(x)) for x in (best.group % self.places, best.score, best.id)]
        return batch_of(FOUND, (self.ids, *lists))


def _search(anchors: DataFrame, rows: DataFrame, centres: np.ndarray, width: int, blocks: int, k: int, least_percent: int) -> DataFrame:
    """What each slice of ``rows`` holds for each anchor; with ``targets``, scores that negatives are sought below."""
    slices, every = F.pmod(F.xxhash64("vec_id"), F.lit(SLICES)).cast("int"), lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = anchors.withColumn("slice", every(SLICES)).withColumn("row", F.lit(False))
    met = rows.withColumn("slice", slices).withColumn("block", every(blocks)).withColumn("row", F.lit(True))
    met = met.withColumns({"cluster": F.lit(None).cast("int"), "targets": F.lit(None).cast("array<bigint>")})
    columns = ["part", "row", "vec_id", "label", "embedding", "cluster", "targets"]
    both = held.unionByName(met).withColumn("part", (F.col("block") * SLICES + F.col("slice")).cast("int")).select(*columns)
    dealt = both.repartitionById(blocks * SLICES, F.col("part")).sortWithinPartitions("part", "row")

    def gathered(batches: list[pa.RecordBatch]) -> list[Cluster]:
        table = pa.Table.from_batches(batches).combine_chunks()
        vectors = np.concatenate([_vectors(b["embedding"], width) for b in batches])
        ids, labels, cluster = (table[c].to_numpy() for c in ("vec_id", "label", "cluster"))
        upper = lower = None
        if table["targets"].null_count == 0:
            places = max(map(len, targets := table["targets"].to_pylist()))
            upper = np.array([t + [-1] * (places - len(t)) for t in targets], np.int64)
            # No score is at most a negative one and at least a part of it.
            low = [[-(-x * least_percent // 100) if x >= 0 else np.inf for x in t] for t in upper.tolist()]
            lower = np.array(low, float) if upper.max(initial=0) < EXACT else np.array(low, object)
        pick = lambda x, i: None if x is None else x[i]
        members = [(c, np.flatnonzero(cluster == c)) for c in np.unique(cluster)]
        return [Cluster(ids[i], labels[i], vectors[i], centres[c], k, pick(upper, i), pick(lower, i)) for c, i in members]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, clusters = None, [], []
        for batch in batches:
            number = batch["part"].to_numpy() * 2 + batch["row"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), len(number)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                piece = batch.slice(a, b - a)
                if number[a] // 2 != part:
                    yield from (c.found() for c in clusters)
                    part, waiting, clusters = number[a] // 2, [], []
                if number[a] % 2 == 0:
                    waiting.append(piece)
                    continue
                if waiting:
                    clusters, waiting = gathered(waiting), []
                vectors = _vectors(piece["embedding"], width)
                lengths = _lengths(vectors)
                for cluster in clusters:
                    cluster.walk(piece["vec_id"].to_numpy(), piece["label"].to_numpy(), vectors, lengths)
        yield from (c.found() for c in clusters)

    return map_batches(dealt, search, FOUND).where(F.size("ids") > 0)


def _first(entries: Column, k: int) -> Column:
    """The ``k`` entries with the highest scores, ties by id, as structs of (minus score, id)."""
    return F.slice(F.array_sort(F.transform(entries, lambda e: F.struct((-e["scores"]).alias("minus"), e["ids"].alias("id")))), 1, k)


def _numbered_anchors(anchors: DataFrame, width: int, count: int) -> tuple[DataFrame, np.ndarray, int]:
    """(anchors with their cluster and block, centres, number of blocks); a block holds about BLOCK anchors."""
    share = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    drawn = anchors.where(share < SAMPLE / max(count, 1)).select("vec_id", "embedding").orderBy("vec_id").toArrow()
    if not drawn.num_rows:
        drawn = anchors.limit(1).select("vec_id", "embedding").toArrow()
    centres = learn_centres(_vectors(drawn["embedding"].combine_chunks(), width))
    schema = "vec_id long, label long, embedding array<double>, cluster int"

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = (_vectors(batch["embedding"], width) @ centres.T).argmax(1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest)], names=["vec_id", "label", "embedding", "cluster"])

    placed = stored(map_batches(anchors.select("vec_id", "label", "embedding"), assign, schema), "anchors")
    sizes = dict(placed.groupBy("cluster").count().collect())  # at most CLUSTERS rows
    size = [sizes.get(i, 0) for i in range(len(centres))]
    before = np.concatenate(([0], np.cumsum(size)))[:-1].tolist()
    at = lambda values: F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("cluster") + 1)
    # Clusters lie one after another, and so stay together in as few blocks as they need.
    return placed.withColumn("block", F.floor((at(before) + share * at(size)) / BLOCK).cast("int")), centres, -(-count // BLOCK)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score of ``rows`` (vec_id, label, embedding).

    Components count as floor(256 * x); a score is the inner product of these whole numbers.
    Higher scores come first, ties by vec_id. An anchor's positives are the first rows of its
    label, and their negatives the first rows of other labels that score at most as high as the
    positive and at least ``least_percent`` of it, fewer where there are fewer.

    Rows with a null id or label, or a null, NaN or infinite component take no part; nor does an
    anchor without positives. A vector shorter than others counts as ending with zeros. Rows that
    repeat an id count once per score; of different anchors with one id the smallest label
    counts. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.withColumn("_anchor", F.coalesce(is_anchor, F.lit(False))).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    usable = usable.select("_anchor", F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    width, count = usable.agg(F.max(F.size("embedding")), F.count_if("_anchor")).first()
    rows, anchors = usable.drop("_anchor"), usable.where("_anchor").groupBy("vec_id").agg(F.min(F.struct("label", F.col("embedding").cast("array<double>").alias("embedding"))).alias("row"))
    if not count:
        return rows.sparkSession.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    anchors, centres, blocks = _numbered_anchors(anchors.select("vec_id", "row.*"), width, count)
    search: Callable = lambda a, k: _search(a, rows, centres, width, blocks, k, least_percent)
    merged = lambda found: found.groupBy("anchor_id").agg(F.flatten(F.collect_list(F.arrays_zip("places", "scores", "ids"))).alias("all"))
    own = stored(merged(search(anchors.withColumn("targets", F.lit(None).cast("array<bigint>")), positives))
                 .select("anchor_id", _first(F.col("all"), positives).alias("positives")), "positives")
    targets = own.select(F.col("anchor_id").alias("vec_id"), F.transform("positives", lambda p: -p["minus"]).alias("targets"))
    below = merged(search(anchors.join(targets, "vec_id"), negatives)).join(own, "anchor_id")
    each = below.select("anchor_id", "all", F.posexplode("positives").alias("place", "positive"))
    mine = _first(F.filter("all", lambda e: e["places"] == F.col("place")), negatives)
    ranked = each.select("anchor_id", "positive", F.posexplode(mine).alias("rank", "negative"))
    return ranked.select("anchor_id", F.col("positive.id").alias("positive_id"), (F.col("rank") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                         (-F.col("positive.minus")).alias("positive_score"), (-F.col("negative.minus")).alias("negative_score"))
