"""Document fingerprints that follow edit distance: Order MinHash.

A text's k-mers are its runs of ``WORDS`` words, and repeated ones are told
apart by their occurrence number. A random hash deals them into ``SKETCHES``
independent samples. The ``CHOSEN`` smallest of each sample are put back in the
order in which they stand in the text, and the ordered tuple is hashed. Two
texts agree in a sample only if they share these k-mers in the same order, so
moved text lowers the likeness as well as changed text does. In short texts a
sample may get fewer k-mers; it is then filled up with the next sample's, so that
order counts there too.

Everything here is a Spark SQL expression on one row. Hash and position share
one 64-bit number, so that samples are drawn by sorting plain numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlens.llm.common import id_and_text, read_documents, stored

WORDS = 5
SKETCHES = 64  # a power of two
CHOSEN = 2
_PLACE_BITS = 30  # a text holds fewer than 2^30 words
_PLACE = (1 << _PLACE_BITS) - 1
_SKETCH_SHIFT = 64 - (SKETCHES - 1).bit_length()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _high(x: Column) -> Column:
    return F.shiftright(x, _PLACE_BITS)


def _sketch(x: Column) -> Column:
    return F.shiftrightunsigned(x, _SKETCH_SHIFT)


def _with_place(value: Column, place: Column) -> Column:
    return value.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(place.cast("bigint"))


def _kmers(text: Column) -> Column:
    """Sorted numbers of all k-mers: hash above, position in the text below."""
    words = F.split(F.btrim(text, F.lit(" \t\n\x0b\f\r")), "[ \\t-\\r]+")

    def kmers(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (WORDS - 1), F.lit(1)))
        return F.transform(starts, lambda first, i: _with_place(
            F.xxhash64(first, *(F.get(w, i + j) for j in range(1, WORDS))), i))

    return F.sort_array(_let(words, kmers))


def _numbered(kmers: Column) -> Column:
    """The k-mers hashed together with their occurrence numbers.

    Sorting has put equal ones side by side in text order.
    """
    def again(x: Column, number: Column) -> Column:
        return _with_place(F.xxhash64(_high(x), number), x.bitwiseAND(F.lit(_PLACE)))

    def runs(k: Column) -> Column:
        firsts = F.filter(F.transform(k, lambda x, i: F.when(
            (i == 0) | (_high(F.get(k, i - 1)) != _high(x)), i)), lambda i: i.isNotNull())

        def number(f: Column) -> Column:
            each = F.transform(f, lambda start, j: F.transform(
                F.slice(k, start + 1, F.coalesce(F.get(f, j + 1), F.size(k)) - start), again))
            return F.when(F.size(f) == F.size(k), F.transform(k, lambda x: again(x, F.lit(0)))
                          ).otherwise(F.flatten(each))

        return _let(firsts, number)

    return _let(kmers, runs)


def fingerprint(text: Column) -> Column:
    """One number for each sample that has k-mers: the sample above, the hash of
    its ordered tuple below. An empty text has none."""
    def smallest(k: Column) -> Column:
        return F.filter(k, lambda x, i: (i < CHOSEN) | (_sketch(F.get(k, i - CHOSEN)) != _sketch(x)))

    def ring(k: Column) -> Column:
        return F.concat(k, F.slice(k, 1, CHOSEN - 1))

    def tuples(k: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            ordered = F.sort_array(F.transform(F.slice(k, i + 1, F.lit(CHOSEN)), lambda y: F.struct(
                y.bitwiseAND(F.lit(_PLACE)).alias("place"), _high(y).alias("hash"))))
            joined = F.xxhash64(F.transform(ordered, lambda y: y["hash"]))
            begins = (i == 0) | (_sketch(F.get(k, i - 1)) != _sketch(x))
            return F.when(begins & (i <= F.size(k) - CHOSEN),
                          F.shiftleft(_sketch(x), 32).bitwiseOR(F.shiftrightunsigned(joined, 32)))

        return F.filter(F.transform(k, one), lambda x: x.isNotNull())

    # Numbers sort as signed ones; the samples still stand together.
    chosen = _let(_let(_let(F.sort_array(_numbered(_kmers(text))), smallest), ring), tuples)
    return F.when(F.btrim(text, F.lit(" \t\n\x0b\f\r")) == "", F.array().cast("array<bigint>")).otherwise(chosen)


def likeness(a: Column, b: Column) -> Column:
    """Share of the samples with k-mers in either text in which both agree;
    1 for two texts without words."""
    def samples(x: Column) -> Column:
        return F.transform(x, lambda v: F.shiftright(v, 32))

    either = F.size(a) + F.size(b) - F.size(F.array_intersect(samples(a), samples(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(x: Column) -> Column:
    """A fingerprint as hexadecimal text, ten digits for each sample."""
    return F.array_join(F.transform(x, lambda v: F.lpad(F.lower(F.hex(v)), 10, "0")), "")


def following(ids: DataFrame) -> DataFrame:
    """``next_id`` for every ``doc_id``: the next in ascending order, and for the
    last the first. Ids are dealt out by range; only the first id of each range
    is looked up across ranges."""
    ranged = stored(ids.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()),
                    "ranged_ids")
    firsts = ranged.groupBy("part").agg(F.min("doc_id").alias("first"))
    order = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(
        F.lead("first").over(order), F.min("first").over(Window.partitionBy())).alias("beyond"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy("doc_id"))
    return (ranged.withColumn("next_id", inside).join(firsts, "part")
            .withColumn("next_id", F.coalesce("next_id", "beyond")).drop("part", "beyond"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last half is
    replaced by the beginning of the next document, with their likeness.

    Columns: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` (text and edited text) and
    ``near_next`` (text and next document). A null text is read as empty. Every
    row gives one row. Rows that share a doc_id are followed by the same document;
    where several texts share the next doc_id, that with the smallest hash counts.
    """
    texts = id_and_text(docs)
    half = F.floor(F.length("text") / 2).cast("int")
    after = stored(following(texts.groupBy("doc_id").agg(F.max(half).alias("half"))), "next_ids")
    prints = texts.select("doc_id", "text", fingerprint(F.col("text")).alias("own"))
    heads = prints.join(after.withColumnsRenamed({"doc_id": "id", "next_id": "doc_id"}), "doc_id")
    following_text = F.struct(F.expr("left(text, half)").alias("head"), F.col("own").alias("next"))
    heads = (heads.select(F.col("id").alias("doc_id"), F.xxhash64("text").alias("key"), following_text.alias("after"))
             .groupBy("doc_id").agg(F.min_by("after", "key").alias("after")).select("doc_id", "after.*"))
    both = prints.join(heads, "doc_id").withColumn("half", half).withColumn(
        "edited", F.concat(F.expr("left(text, length(text) - half)"), F.expr("left(head, half)")))
    both = both.withColumn("changed", fingerprint(F.col("edited")))
    return both.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return edited_fingerprints(read_documents(spark, data_dir))
