"""How the words of each source differ from those of the other sources of its language.

Every text is lower-cased and parted into terms by one translation of its bytes, and counted by
itself. The counts are merged within a task, then by Spark, and stay sparse: a source has rows
only for terms it uses. Frequencies are whole billionths, so that results are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbars.llm.batches import batch_of, map_batches, map_groups, stored

#: Byte by byte: letters in lower case, any byte of other alphabets as it is, everything else blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: (document, term) counts that a task merges at once.
HELD = 1_000_000
#: Terms and sources of a language that are compared in one group.
TERMS, SOURCES = 2048, 128
COUNTS = "lang string, source string, term string, n long, docs long"
APART = "lang string, source string, item string, value long"


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """lang, source, term, n (occurrences) and lang_n (those in the whole language) of terms in at least ``least_docs`` of its documents.

    Each source also has a row with an empty term.
    """

    def merged(groups: list[tuple[str, str]], owner: list[int], sizes: list[int], terms: list[bytes], counts: list[int]) -> pa.RecordBatch:
        table = pa.table({"group": np.repeat(owner, sizes), "term": pa.array(terms, pa.binary()), "n": pa.array(counts, pa.int64())})
        sums = table.group_by(["group", "term"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
        names = [pa.array(x, pa.string()).take(pa.concat_arrays(sums["group"].chunks)) for x in zip(*groups)]
        return batch_of(COUNTS, (*names, *(pa.concat_arrays(c.chunks) for c in (sums["term"].cast(pa.string()), sums["n_sum"], sums["n_count"]))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, str], int] = {}
        owner, sizes, terms, counts = [], [], [], []
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                group = (lang, source)
                if group not in numbers:
                    numbers[group] = len(numbers)
                    yield batch_of(COUNTS, ([lang], [source], [""], [0], [0]))
                tally = Counter(text.as_py().translate(LETTERS).split())
                owner.append(numbers[group])
                sizes.append(len(tally))
                terms.extend(tally)
                counts.extend(tally.values())
                if len(terms) >= HELD:
                    yield merged(list(numbers), owner, sizes, terms, counts)
                    owner, sizes, terms, counts = [], [], [], []
        if terms:
            yield merged(list(numbers), owner, sizes, terms, counts)

    texts = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # Tasks have merged their counts, so one shuffle by term serves the sums of sources and of languages.
    counts = map_batches(texts, count, COUNTS).repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"lang_n": F.sum("n").over(term), "docs": F.sum("docs").over(term)})
    return counts.where((F.col("term") == "") | (F.col("docs") >= least_docs)).drop("docs")


def _chance(count: Column, total: Column, terms: Column) -> Column:
    """1 + the billionths that ``count`` has of ``total``, when five are added to each of ``terms`` counts."""
    part = F.when(terms > 0, F.call_function("div", (count + 5).cast("decimal(20,0)") * F.lit(10**9).cast("decimal(10,0)"), (total + terms * 5).cast("decimal(20,0)")))
    return F.coalesce(part, F.lit(0)) + 1


def _compare(table: pa.Table) -> pa.Table:
    """Distances of two blocks of sources over a group of terms.

    Rows without a term give each source's frequency of terms it lacks. The first group of a
    language adds these frequencies' distance for all terms, and each group corrects its own.
    """
    table = table.combine_chunks()
    number = lambda t, c: t[c].to_numpy(zero_copy_only=False)
    plain = table["term"].is_null()
    sources, found = table.filter(plain), table.filter(pa.compute.invert(plain))
    place = number(sources, "number")
    order = np.argsort(place)
    place, none, names = place[order], number(sources, "p")[order], sources["source"].take(order).combine_chunks()
    terms = found["term"].combine_chunks().dictionary_encode() if found.num_rows else None
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    width = len(terms.dictionary) if found.num_rows else 0
    matrix = np.repeat(none[:, None], width, 1)
    if width:
        matrix[np.searchsorted(place, number(found, "number")), terms.indices.to_numpy()] = number(found, "p")
    first, second = table["first"][0].as_py(), table["second"][0].as_py()
    inside = number(sources, "own")[order]
    rest = (number(sources, "terms")[0] if table["part"][0].as_py() == 0 else 0) - width
    a, b, value = [], [], []
    for i in np.flatnonzero(inside == first).tolist():
        others = np.flatnonzero((inside == second) & (place > place[i]))
        a.append(np.full(len(others), i))
        b.append(others)
        value.append(np.abs(matrix[others] - matrix[i]).sum(1) + rest * np.abs(none[others] - none[i]))
    a, b, value = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b, value))
    lang = pa.array([table["lang"][0].as_py()] * len(a), pa.string())
    return pa.Table.from_batches([batch_of(APART, (lang, names.take(pa.array(a, pa.int64())), names.take(pa.array(b, pa.int64())), value))])


def _distances(kept: DataFrame, sources: DataFrame) -> DataFrame:
    """Summed differences of every two sources of a language: lang, source, item, value, in both directions."""
    numbered = sources.withColumns({
        "number": F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1,
        "parts": F.greatest(F.ceil(F.col("terms") / TERMS), F.lit(1)),
        "blocks": F.floor((F.count("*").over(Window.partitionBy("lang")) - 1) / SOURCES)})
    numbered = stored(numbered, "sources")
    plain = numbered.withColumns({"part": F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), "term": F.lit(None).cast("string"), "p": F.col("none")})
    used = kept.join(numbered.select("lang", "source", "number", "parts", "blocks", "terms"), ["lang", "source"])
    used = used.withColumn("part", F.pmod(F.xxhash64("term"), F.col("parts")))
    columns = ["lang", "part", "source", "number", "term", "p", "terms", "blocks"]
    own, other = F.col("own"), F.col("other")
    met = plain.select(*columns).unionByName(used.select(*columns)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks"))))
    met = met.withColumn("own", F.floor(F.col("number") / SOURCES))
    met = met.withColumns({"first": F.least(own, other), "second": F.greatest(own, other)}).drop("blocks", "other")
    sums = map_groups(met, ["lang", "part", "first", "second"], _compare, APART).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ways = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    return sums.select("lang", F.explode(ways).alias("way"), "value").select("lang", "way.source", "way.item", "value")


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """lang, source, part, item, value and rank: how far sources are apart, and which terms mark them.

    Terms are runs of letters (A-Z as a-z) and of characters beyond ASCII; those in at least
    ``least_docs`` documents of a language count. A term's frequency in a source, or in the whole
    language, is 1 + floor(10**9 * (count + 5) / (all counts + 5 * number of terms)). Part
    ``pair`` has the summed differences from each other source of the language, part ``term`` the
    ``top`` terms that the source uses and more often than the language does, by their difference.
    Ranks go by value, then by item.

    Null texts, languages and sources count as ''. A source without terms is compared all the same,
    and in a language without any counted term all distances are 0. Repeated rows count each. Other
    columns are ignored; no rows give no result.
    """
    counts = stored(term_counts(docs, least_docs), "terms")
    kept = counts.where("term != ''")
    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    sources = stored(sources.withColumn("none", _chance(F.lit(0), F.col("total"), F.col("terms"))), "sources")
    kept = kept.join(sources, ["lang", "source"]).withColumns({
        "p": _chance(F.col("n"), F.col("total"), F.col("terms")), "q": _chance(F.col("lang_n"), F.col("lang_total"), F.col("terms"))})
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    marks = kept.where("n > 0 AND p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    pairs = _distances(kept.select("lang", "source", "term", "p"), sources)
    return ranked(pairs, "pair").unionByName(ranked(marks, "term").where(F.col("rank") <= top))
