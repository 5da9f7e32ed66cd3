"""Fingerprints of documents whose likeness follows that of their texts.

A text's terms are its words, weighted by how often they occur. Consistent
weighted sampling draws a number for each term and coordinate from hashes that
follow gamma distributions, and each coordinate keeps the smallest draw of all
terms. Two texts draw the same with a chance that equals their generalised
Jaccard similarity, so the share of equal coordinates estimates it.

All of it is built from column functions and runs inside Spark's executors
without Python. The texts are shuffled once; all grouping by document then
happens where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Coordinates of a fingerprint: the likeness has a standard error of 0.0625 at most.
SAMPLES = 64
_BITS = 21  # of a hash that make one number between 0 and 1


def term_draw(term: Column, log_weight: Column, sample: int) -> Column:
    """What a term (a 64-bit hash) draws for one coordinate at this weight."""
    h = F.xxhash64(term, F.lit(sample))
    again = F.xxhash64(h)
    part = lambda h, k: F.shiftrightunsigned(h, _BITS * k).bitwiseAND(F.lit(2**_BITS - 1)) + 1
    gamma = lambda a, b: F.lit(2 * _BITS * 0.6931471805599453 + 1e-9) - F.ln(a * b)
    r, c, shift = gamma(part(h, 0), part(h, 1)), gamma(part(h, 2), part(again, 0)), part(again, 1) / F.lit(2.0**_BITS)
    return F.ln(c) - r * (F.floor(log_weight / r + shift) - shift + 1)


def signatures(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and the signatures of ``text`` and ``edited``: for each coordinate, 16 bits of the smallest draw's hash."""
    both = texts.select(*keys, F.posexplode(F.array("text", "edited")).alias("which", "t"))
    words = both.select(*keys, "which", F.explode_outer(F.array_remove(F.split(F.translate("t", "\n\r\t", "   "), " "), "")).alias("word"))
    terms = words.groupBy(*keys, "which", F.xxhash64("word").alias("term")).agg(F.ln(F.count("*")).alias("log_weight"))
    least = terms.groupBy(*keys, "which").agg(*(F.min(term_draw(F.col("term"), F.col("log_weight"), k)).alias(f"draw_{k}") for k in range(SAMPLES)))
    marks = F.array(*(F.xxhash64(f"draw_{k}").bitwiseAND(F.lit(65535)).cast("int") for k in range(SAMPLES)))
    of = lambda which: F.first(F.when(F.col("which") == which, marks), ignorenulls=True)
    return least.groupBy(*keys).agg(of(0).alias("signature"), of(1).alias("edited_signature"))


def as_text(signature: Column) -> Column:
    """Four hexadecimal digits for each coordinate."""
    return F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s), 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of coordinates in which two signatures agree."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / SAMPLES


def with_next(docs: DataFrame, rows_in_bucket: int = 50, most_buckets: int = 10_000) -> DataFrame:
    """Documents (doc_id, text) with ``next_text`` of the next by descending doc_id; the last has the first as its next.

    The ids' quantiles cut the table into buckets, each ordered by itself. A
    document at a bucket's upper end also goes to the bucket above, whose last
    document it follows, as a ``guest``, so no row needs a global order.
    ``place`` numbers the rows of a ``bucket``. Documents without an id come
    last; if none has one, the last document's next is null.
    """
    n, top = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    buckets = max(1, min(most_buckets, n // rows_in_bucket))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / buckets for k in range(1, buckets)] or [0.5], 4 * most_buckets)).first()[0] if n > rows_in_bucket else []
    bounds = sorted({*cuts, top} - {None})
    if not bounds:
        bounds = [0]
    array = F.split(F.lit(",".join(map(str, bounds))), ",").cast("array<bigint>")
    steps = F.lit([2**k for k in reversed(range(len(bounds).bit_length()))])
    below = F.coalesce(F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(array, at + step - 1) < F.col("doc_id"), at + step).otherwise(at)), F.lit(0))
    placed = docs.withColumn("bucket", below)
    is_bound = F.coalesce(F.get(array, F.col("bucket")) == F.col("doc_id"), F.lit(False))
    also = F.when(is_bound, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    sent = placed.withColumn("guest", F.explode(also)).withColumn("bucket", F.when(F.col("guest"), (F.col("bucket") + 1) % len(bounds)).otherwise(F.col("bucket")))
    order = Window.partitionBy("bucket").orderBy("guest", F.col("doc_id").desc_nulls_last(), "text")
    return sent.withColumns({"place": F.row_number().over(order), "next_text": F.lead("text").over(order)})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document (doc_id, text) and of its edited text, and how alike they are.

    In the edited text, the last half of the characters (rounded down) gives
    way to as many from the start of the next document by descending doc_id,
    or all that it has. ``near_edited`` and ``near_next`` compare the
    fingerprint with that of the edited text and that of the next document.
    A null text counts as empty; texts without words are like each other and
    nothing else. The time for a text grows with its number of different words.
    Repeated rows each get a row, one the next of
    the other.
    """
    texts = with_next(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.when(~F.col("guest"), F.concat(F.substring("text", F.lit(1), length - half), F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half)))
    keys = ["bucket", "place"]
    texts = texts.select(*keys, "guest", "doc_id", "text", edited.alias("edited"))
    about = texts.select(*keys, "guest", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    order = Window.partitionBy("bucket").orderBy("place")
    signed = about.join(signatures(texts, keys), keys).withColumn("next_signature", F.lead("signature").over(order)).where(~F.col("guest"))
    return signed.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("signature")).alias("fingerprint"), as_text(F.col("edited_signature")).alias("edited_fingerprint"),
                         likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
                         F.coalesce(likeness(F.col("signature"), F.col("next_signature")), F.lit(0.0)).alias("near_next"))
