"""Order MinHash fingerprints, sensitive to edits and word order, in DataFrame expressions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoledger.llm.words import materialize

#: Letters are words, cut every 16 characters so that texts without white space have many too.
LETTER_PATTERN = r"([^\x20\x09-\x0D]{1,16})"
POSITION_BITS = 27
#: Rows of a bucket of neighbours, and ranges of ids of which each has its own bucket borders.
BUCKET_ROWS = 4000
RANGES = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def order_minhash(text: Column, k: int = 2, bins: int = 64) -> Column:
    """Array of up to `bins` components, six hex digits each: the bin, then the hash of its tuple.

    Each k-mer of words is numbered by its occurrence and hashed, which puts it into one of `bins`
    bins, a power of two. The two least of every bin, in the order in which they stand in the
    text, make up a component. Bins without k-mers have none. Texts without words give an empty
    array, texts of fewer than k words one component.
    """
    low = (1 << POSITION_BITS) - 1
    shift = 64 - (bins - 1).bit_length()

    def packed(h: Column, position: Column) -> Column:
        return h.bitwiseAND(F.lit(~low)).bitwiseOR(position.cast("long").bitwiseAND(F.lit(low)))

    def kmers(words: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(words) - k, F.lit(0)))
        made = F.transform(at, lambda i: packed(F.xxhash64(*[F.get(words, i + j) for j in range(k)]), i))
        return F.sort_array(F.when(F.size(words) > 0, made).otherwise(F.array().cast("array<long>")))

    def starts(s: Column) -> Column:
        """Where runs of equal k-mers begin in their sorted list."""
        return F.filter(F.transform(s, lambda x, i: F.when(
            (i == 0) | (F.shiftright(x, POSITION_BITS) != F.shiftright(F.get(s, i - 1), POSITION_BITS)), i)),
            lambda i: i.isNotNull())

    def occurrences(s: Column, first: Column) -> Column:
        return F.flatten(F.transform(first, lambda a, j: F.sequence(
            F.lit(0), F.coalesce(F.get(first, j + 1), F.size(s)) - a - 1)))

    def numbered(s: Column) -> Column:
        return _let(_let(starts(s), lambda first: occurrences(s, first)), lambda number: F.sort_array(
            F.transform(s, lambda x, i: packed(F.xxhash64(F.shiftright(x, POSITION_BITS), F.get(number, i)),
                                               x.bitwiseAND(F.lit(low))))))

    def bin_of(x: Column) -> Column:
        return F.shiftrightunsigned(x, shift)

    def component(t: Column, x: Column, i: Column) -> Column:
        """Of the first k-mer of a bin, with the next one if that is in the same bin."""
        other = F.get(t, i + 1)
        other = F.when(bin_of(other) == bin_of(x), other)
        swapped = other.bitwiseAND(F.lit(low)) < x.bitwiseAND(F.lit(low))
        a, b = F.shiftright(x, POSITION_BITS), F.shiftright(other, POSITION_BITS)
        pair = F.when(swapped, F.xxhash64(b, a)).otherwise(F.xxhash64(a, b))
        return F.lpad(F.hex(F.shiftleft(bin_of(x), 16).bitwiseOR(pair.bitwiseAND(F.lit(0xFFFF)))), 6, "0")

    def components(t: Column) -> Column:
        return F.filter(F.transform(t, lambda x, i: F.when(
            (i == 0) | (bin_of(x) != bin_of(F.get(t, i - 1))), component(t, x, i))), lambda c: c.isNotNull())

    words = F.regexp_extract_all(text, F.lit(LETTER_PATTERN), 1)
    return F.array_sort(_let(_let(_let(words, kmers), numbered), components))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal components among the bins that either fingerprint fills; 1 if both are empty."""
    def bins(c: Column) -> Column:
        return F.transform(c, lambda x: F.substring(x, 1, 2))
    either = F.size(F.array_union(bins(a), bins(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def _in_buckets(docs: DataFrame) -> DataFrame:
    """`docs` with their order (`place`, `tie`, then text) and a `bucket` that follows it.

    Borders are quantiles of the ids, first of all rows and then within each range between two of these,
    so outlying ids don't widen any bucket. An id, or null, that fills whole buckets is split by its texts' hashes.
    """
    least = F.lit(-1 << 63)
    docs = docs.withColumns({"place": F.bitwise_not(F.coalesce(F.col("doc_id").cast("long"), least)),
                             "tie": F.shiftrightunsigned(F.xxhash64("text"), 33)})
    n = docs.count()
    ranges = max(1, min(RANGES, n // BUCKET_ROWS))
    parts = max(1, n // (ranges * BUCKET_ROWS))

    def quantiles(count: int) -> Column:
        return F.percentile_approx("place", [i / count for i in range(count)], 100 * count)

    def passed(borders: Column) -> Column:
        return F.size(F.filter(borders, lambda b: b <= F.col("place")))

    def equal(borders: Column) -> Column:
        return F.size(F.filter(borders, lambda b: b == F.col("place")))

    outer = F.array(*map(F.lit, docs.agg(quantiles(ranges)).first()[0] or [0]))
    docs = docs.withColumn("range", passed(outer))
    borders = materialize(docs.groupBy("range").agg(quantiles(parts).alias("borders")), "bucket-borders")
    times = F.greatest(F.lit(1), equal(outer)) * F.greatest(F.lit(1), equal(F.col("borders")))
    beyond = (equal(outer) == 0) & (equal(F.col("borders")) == 0)
    return docs.join(borders, "range").select("doc_id", "text", "place", "tie", F.struct(
        "range", passed(F.col("borders")).alias("part"), beyond.alias("beyond_border"),
        F.shiftright(F.col("tie") * times, 31).alias("split")).alias("bucket"))


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows by descending id in buckets, the first row of the bucket after it copied into each."""
    docs = _in_buckets(docs)
    firsts = docs.groupBy("bucket").agg(F.min(F.struct("place", "tie")).alias("first"))
    before = F.lag("bucket").over(Window.orderBy("bucket"))
    firsts = materialize(firsts.select(F.col("bucket").alias("from"), "first.*", F.coalesce(
        before, F.max("bucket").over(Window.partitionBy())).alias("to")).withColumnsRenamed(
        {"place": "first_place", "tie": "first_tie"}), "bucket-firsts")
    copied = docs.join(firsts, (F.col("bucket") == F.col("from")) & (F.col("place") == F.col("first_place"))
                       & (F.col("tie") == F.col("first_tie")))
    columns = ["doc_id", "text", "place", "tie"]
    return docs.select(*columns, "bucket", F.lit(False).alias("copied")).union(
        copied.select(*columns, "to", F.lit(True)))


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form, with their likeness.

    The edited text has its last third replaced by the beginning of the next document, by
    descending id (a whole number); after the last comes the first. Rows of equal id follow each
    other in an order set by their texts, null ids come last, null texts count as empty, and an empty table gives an
    empty result. Texts move once: neighbours share a bucket of ids, and only each bucket's first
    row is copied to the bucket before it.
    """
    rows = _with_next(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")))
    order = Window.partitionBy("bucket").orderBy("copied", "place", "tie", "text")
    rows = rows.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit("")))
    n = F.char_length("text")
    replaced = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - replaced), F.substring("next_text", F.lit(1), replaced))
    rows = rows.withColumns({"n_chars": n.cast("long"), "edited": edited})
    rows = rows.select("doc_id", "bucket", "copied", "place", "tie", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "text",
                       order_minhash(F.col("text")).alias("own"), order_minhash(F.col("edited")).alias("changed"))
    rows = rows.withColumn("following", F.lead("own").over(order)).where("NOT copied")
    return rows.select("doc_id", "n_chars", "edited_sha256", F.array_join("own", "").alias("fingerprint"),
                       F.array_join("changed", "").alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("following")).alias("near_next"))
