"""Document fingerprints by Order MinHash, in Spark's own functions.

A text's k-mers are pairs of neighbouring words, numbered by occurrence so that repeats
count, and hashed. One component of a signature takes the two smallest k-mers in the order
in which they stand in the text. Two texts agree on it only if they share those k-mers and
their order, so moving text about lowers the likeness, as it raises the edit distance.

What is smallest differs by component: each flips other upper bits of the hashes. The upper
bits deal the k-mers into slots, and as no component can take more than the two smallest of
a slot, only those are kept. In a long text every component has a slot of its own; in a
short one it takes k-mers from further slots, so it has two whenever the text has two.

A text's k-mers stay together in one array of numbers, so no row is made for a k-mer and
nothing is shuffled for a signature.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoenrich.storage import cut_lineage

#: Components of a signature, each with its own value of so many upper bits of a hash.
COMPONENT_BITS = 5
COMPONENTS = 1 << COMPONENT_BITS
#: Bits of a packed k-mer that hold its place; those above hold its hash.
PLACE_BITS = 24
_PLACE = (1 << PLACE_BITS) - 1
#: Neighbouring ids are handled together, in groups of two to this power.
GROUP_BITS = 8
_EMPTY = "-" * 8


def _hash(packed: Column) -> Column:
    return F.shiftrightunsigned(packed, PLACE_BITS)


def _pack(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(~_PLACE).bitwiseOR(place.cast("long").bitwiseAND(_PLACE))


def with_signature(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``: the signature of the column ``text``, which may not be null.

    A component is 8 hex digits, or dashes in a text without words.
    """
    words = F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")
    following = F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1)))
    kmers = F.zip_with("_words", following, lambda a, b: F.xxhash64(a, b))
    sorted_kmers = F.sort_array(F.transform(kmers, _pack))

    # Equal k-mers stand side by side, in text order; strides of halving length find the first.
    strides = F.array(*[F.lit(1 << k) for k in reversed(range(PLACE_BITS))])

    def same(kmer: Column, at: Column) -> Column:
        return (at >= 0) & (_hash(F.get("_kmers", at)) == _hash(kmer))

    def numbered(kmer: Column, at: Column) -> Column:
        first = F.aggregate(strides, at, lambda to, stride: F.when(same(kmer, to - stride), to - stride).otherwise(to))
        earlier = F.when(same(kmer, at - 1), at - first).otherwise(0)
        return _pack(F.xxhash64(_hash(kmer), earlier), kmer)

    def slot(kmer: Column) -> Column:
        return F.shiftrightunsigned(kmer, 64 - COMPONENT_BITS)

    least = F.filter("_numbered", lambda k, at: (at < 2) | (slot(F.get("_numbered", at - 2)) != slot(k)))

    def component(flipped: Column) -> Column:
        smallest = F.slice(F.sort_array(F.transform("_least", lambda k: k.bitwiseXOR(flipped))), 1, 2)
        in_text_order = F.array_sort(F.transform(smallest, lambda k: F.struct(k.bitwiseAND(_PLACE).alias("place"), _hash(k.bitwiseXOR(flipped)).alias("hash"))))
        digits = F.substring(F.lpad(F.hex(F.xxhash64(F.transform(in_text_order, lambda k: k["hash"]))), 16, "0"), 9, 8)
        return F.when(F.size("_least") == 0, _EMPTY).otherwise(F.lower(digits))

    flips = F.array(*[F.shiftleft(F.lit(c).cast("long"), 64 - COMPONENT_BITS) for c in range(COMPONENTS)])
    return (
        texts.withColumn("_words", words)
        .withColumn("_kmers", sorted_kmers)
        .drop("_words")
        .withColumn("_numbered", F.sort_array(F.transform("_kmers", numbered)))
        .drop("_kmers")
        .withColumn("_least", least)
        .drop("_numbered")
        .withColumn(name, F.array_join(F.transform(flips, component), ""))
        .drop("_least")
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of the components that two fingerprints agree on, of those that either has."""
    cut = [(F.substring(a, at, 8), F.substring(b, at, 8)) for at in range(1, 8 * COMPONENTS, 8)]
    same = reduce(Column.__add__, [F.when((x == y) & (x != _EMPTY), 1).otherwise(0) for x, y in cut])
    either = reduce(Column.__add__, [F.when((x != _EMPTY) | (y != _EMPTY), 1).otherwise(0) for x, y in cut])
    return F.when(either == 0, 1.0).otherwise(same / either)


def _with_previous(groups: DataFrame) -> DataFrame:
    """Each distinct value of ``group`` with the next smaller one as ``host``; the largest comes before the smallest.

    Values are ordered range by range, each in a task of its own. Only the last value of every
    range is handled in one place.
    """
    ranged = groups.distinct().repartitionByRange("group").withColumn("range", F.spark_partition_id())
    ranged = cut_lineage(ranged)  # ranges are sampled, so a second run could draw other borders
    whole = Window.orderBy("range")
    all_ranges = whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = ranged.groupBy("range").agg(F.max("group").alias("last"))
    before = last.select("range", F.coalesce(F.lag("last").over(whole), F.last("last").over(all_ranges)).alias("before"))
    inside = F.lag("group").over(Window.partitionBy("range").orderBy("group"))
    return ranged.join(F.broadcast(before), "range").select("group", F.coalesce(inside, "before").alias("host"))


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it, and measure how near the next one is.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. The edited text has
    its last half replaced by as many characters from the start of the next document's
    (in order of ``doc_id``; the first follows the last). Returns ``doc_id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and
    ``near_next``. Null texts are empty, and two texts without words are alike. Repeated
    rows of one document follow each other; rows without ``doc_id`` come first.
    """
    group = F.shiftright(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1).cast("long")), GROUP_BITS)
    source = docs.select(group.alias("group"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    partitions = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = with_signature(source, "text", "fingerprint").repartition(partitions, "group")
    in_order = Window.partitionBy("group").orderBy(F.col("doc_id").asc_nulls_first(), F.xxhash64("text"))
    rows = dealt.select(
        "*", F.row_number().over(in_order).alias("row"), F.lead("text").over(in_order).alias("next_text"), F.lead("fingerprint").over(in_order).alias("next")
    )

    # The last row of a group is followed by the first row of the next group.
    first = rows.where(F.col("row") == 1).select("group", F.col("text").alias("first_text"), F.col("fingerprint").alias("first"))
    guests = first.join(_with_previous(source.select("group")), "group").drop("group")
    followed = rows.join(guests, (F.col("group") == F.col("host")) & F.col("next").isNull(), "left")

    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring(F.coalesce("next_text", "first_text"), F.lit(1), half))
    texts = followed.select("doc_id", n_chars.cast("long").alias("n_chars"), "fingerprint", F.coalesce("next", "first").alias("next"), edited.alias("edited"))
    return with_signature(texts, "edited", "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )
