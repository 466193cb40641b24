"""I-Match fingerprints: hashes of the terms of medium rarity that a text holds.

Terms that hardly any or very many documents use say little about what a text is; the rest form
the lexicon. Several randomised series of ever smaller subsets of the lexicon are drawn by a hash
of the term. In each series a text is represented by the smallest subset in which it still has
several terms: the hash of those distinct terms, sorted. Small edits change few of these hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Share of documents that a term must occur in, from and to. The lower one bounds the lexicon:
#: it has at most (mean number of distinct terms of a text) / LEAST terms, however many documents there are.
LEAST, MOST = 0.002, 0.2
#: Series of subsets, and terms of a text that a hash covers at the least and, about, on average.
SERIES, TERMS, MEAN_TERMS = 32, 3, 4
SLOTS = 1 << 15


def text_terms(text: Column) -> Column:
    """Distinct words (hashed) of a text, lower-cased and parted by anything but letters and digits."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def lexicon(docs: DataFrame, least: float = LEAST, most: float = MOST) -> Column:
    """All terms of medium rarity, as an array of SLOTS places that holds each term at its hash modulo SLOTS.

    Counts every term of every text.
    """
    total = docs.where("text IS NOT NULL").count()
    terms = docs.select(F.explode(text_terms(F.col("text"))).alias("term"))
    used = terms.groupBy("term").count().where(F.col("count").between(least * total, most * total))
    places = used.groupBy(F.pmod("term", F.lit(SLOTS)).cast("int").alias("place")).agg(F.concat_ws(",", F.collect_list(F.col("term").cast("string"))).alias("terms"))
    held = dict(places.collect())  # bounded as said at LEAST
    return F.from_json(F.lit("[" + ",".join(f"[{held.get(i, '')}]" for i in range(SLOTS)) + "]"), "array<array<bigint>>")


def _draw(term: Column, series: Column) -> Column:
    """A random number from 0 to 2**63 - 1 for a term, another one in each series."""
    return F.shiftrightunsigned(F.xxhash64(term, series), 1)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def _subset_hash(draws: Column) -> Column:
    """The hash of a text's terms in the smallest subset that has TERMS of them, from its sorted draws.

    Subsets end at powers of two, so this one ends at the next power above the last draw needed.
    """
    last = F.get(draws, F.least(F.size(draws), F.lit(TERMS)) - 1)
    end = F.pow(F.lit(2.0), F.floor(F.log2(last + F.lit(1.0))) + 1)
    return _once(end, lambda e: F.xxhash64(F.filter(draws, lambda x: x < e)))


def with_fingerprint(df: DataFrame, text: str, terms: Column, name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array of SERIES hashes; ``terms`` is a lexicon.

    Equal texts have equal fingerprints. A text with fewer than TERMS lexicon terms is represented by
    all its terms, one without any term by itself; null counts as empty.
    """
    df = df.withColumn("_all", text_terms(F.col(text)))
    df = df.withColumn("_kept", F.filter("_all", lambda t: F.array_contains(F.element_at(terms, (F.pmod(t, F.lit(SLOTS)) + 1).cast("int")), t)))
    own = F.array(F.xxhash64(F.coalesce(F.col(text), F.lit(""))))
    df = df.withColumn("_kept", F.when(F.size("_kept") >= TERMS, F.col("_kept")).when(F.size("_all") > 0, F.col("_all")).otherwise(own))
    series = F.array(*[F.lit(i) for i in range(SERIES)])
    draws = lambda kept, s: F.sort_array(F.transform(kept, lambda t: _draw(t, s)))
    # Without _once, the optimizer moves the search for a text's terms into the function of each series.
    hashes = _once(F.col("_kept"), lambda kept: F.transform(series, lambda s: _once(draws(kept, s), _subset_hash)))
    return df.withColumn(name, hashes).drop("_all", "_kept")


def likeness(a: str, b: str) -> Column:
    """About the share of terms that two texts have in common, by their fingerprints: 1 if these are equal, 0 if no hash is.

    Two hashes agree if all the terms they cover do, so the share of equal hashes is about the
    share of common terms to the power of MEAN_TERMS.
    """
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.pow(same / F.lit(float(SERIES)), F.lit(1 / MEAN_TERMS))


def as_text(fingerprint: str) -> Column:
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), "-")


def _order():
    return Window.partitionBy("range").orderBy("copy", "doc_id", "text")


def beside_next(docs: DataFrame, columns: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``columns`` to rows (doc_id, text, next_text) in ascending doc_id; the last row's next is the first.

    ``columns`` may use the window ``_order()`` to look at the next row's results. Ids are cut into
    ranges of about equal size; each range is followed by a copy of the next one's first row.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    bounds = F.lit(",".join(str(int(x)) for x in cuts) or None)
    place = F.coalesce(F.size(F.filter(F.split(bounds, ",").cast("array<bigint>"), lambda x: x <= F.col("doc_id"))), F.lit(0))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("range", F.greatest(place, F.lit(0)))
    heads = rows.groupBy("range").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    heads = heads.select("doc_id", F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(Window.partitionBy())).alias("before"))
    copies = rows.join(F.broadcast(heads), "doc_id").select("doc_id", "text", F.col("before").alias("range"), F.lit(1).alias("copy"))
    both = rows.withColumn("copy", F.lit(0)).unionByName(copies)
    done = columns(both.withColumn("next_text", F.coalesce(F.lead("text").over(_order()), F.lit(""))))
    return done.where("copy = 0").drop("copy", "range")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of each text and of an edited one, whose last quarter is replaced by the next document's beginning.

    Returns doc_id, n_chars, edited_sha256, both fingerprints as text, and how alike the
    document's is to the edited text's (near_edited) and to the next document's (near_next).
    A null text is empty. Repeated rows each count as a document and follow one another; rows
    without an id come first. Other columns are ignored.
    """
    terms = lexicon(docs)

    def compare(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("n_chars", F.char_length("text").cast("long"))
        cut = F.floor(F.col("n_chars") / 4).cast("int")
        edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut), F.substring("next_text", F.lit(1), cut))
        rows = rows.withColumn("edited", edited).drop("next_text")
        rows = with_fingerprint(with_fingerprint(rows, "text", terms, "own"), "edited", terms, "changed")
        return rows.withColumn("next", F.lead("own").over(_order()))

    return beside_next(docs, compare).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("own").alias("fingerprint"),
        as_text("changed").alias("edited_fingerprint"), likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"))
