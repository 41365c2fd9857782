"""Fingerprints of documents from the words around their function words.

Function words (articles, prepositions, auxiliary verbs) are spread evenly over running text and
rare in menus and tables.  Each one is an anchor, and the next two content words after it form
its signature.  So that menus, tables and other languages are fingerprinted throughout as well, every
word whose checksum is divisible by four is an anchor too, in all texts alike.  A fingerprint is the set of a text's signatures, and two texts are as alike as
their sets are by Jaccard similarity.  Everything here is column expressions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Common function words of English, French, German and Spanish.
ANCHORS = (
    "a an and are as at be by for from has in is it of on or that the this to was with "
    "au dans de des du en est et la le les ou par pas pour que qui sur un une "
    "das dem den der die ein eine ist mit nicht und von zu "
    "con del el los las no para por se su y"
).split()
ANCHOR_EVERY = 4  # one in so many of all distinct words is an anchor by its checksum
PER_BUCKET = 1000
MOST_BUCKETS = 1_000_000
PIECES = 500


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signatures(text: Column) -> Column:
    """The sorted distinct signatures of a text, as 32-bit numbers; none without content words.  The
    beginning of a text counts as an anchor, so that every text with a content word has a signature."""
    words = F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "), lambda w: w != "")
    # Each content word with all function words right before it, however many: "^at^the^big", "house".
    ends = F.transform(words, lambda w: F.concat(w, F.when(w.isin(ANCHORS), "^").otherwise(" ")))
    groups = F.transform(F.split(F.concat(F.lit("^"), F.array_join(ends, "")), " "), lambda g: F.split(g, r"\^"))
    content = lambda group: F.element_at(group, -1)

    def chains(groups: Column, group: Column, i: Column) -> Column:
        following = F.concat_ws(" ", content(group), content(F.get(groups, i + 1)))
        before = content(F.get(groups, i - 1))
        anchors = F.concat(F.array_distinct(F.slice(group, 1, F.size(group) - 1)), F.when(F.crc32(before) % ANCHOR_EVERY == 0, F.array(before)).otherwise(F.array().cast("array<string>")))
        return F.transform(anchors, lambda a: (F.crc32(F.concat_ws(" ", a, following)) - F.lit(1 << 31)).cast("int"))

    found = _once(F.filter(groups, lambda g: content(g) != ""), lambda gs: F.flatten(F.transform(gs, lambda g, i: chains(gs, g, i))))
    return F.sort_array(F.array_distinct(found))


def as_text(signatures: Column) -> Column:
    """A signature set as one string of 8 hex digits per signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.lower(F.hex(s.cast("bigint") + F.lit(1 << 31))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The Jaccard similarity of two signature sets; 1 for two empty ones."""
    both = F.size(F.array_intersect(a, b))
    return F.when(a == b, F.lit(1.0)).otherwise(both / (F.size(a) + F.size(b) - both))


def with_next(rows: DataFrame, id_col: str, columns: list[str], prepare: Callable[[DataFrame], DataFrame] = lambda df: df) -> DataFrame:
    """``prepare`` the rows and add ``next_<column>`` from the row with the next smaller id; the smallest id is followed by the largest.

    Ids are numbers.  Rows are cut into buckets of about a thousand neighbouring ids, and each bucket also gets the first row
    of the one that follows, so no task sorts more than a bucket.  Quantiles of the ids are cut evenly, so that ids far from all others
    don't widen the buckets of the rest.  ``prepare`` runs after rows have moved, so what it adds does not move.
    """
    ids = rows.select(F.col(id_col).alias("id"))
    shares = [i / PIECES for i in range(PIECES + 1)]
    n, high, cuts = ids.agg(F.count("id"), F.max("id"), F.percentile_approx("id", shares, 10 * PIECES)).first()
    pieces = max(1, min(n // PER_BUCKET, PIECES))
    cuts = sorted({cuts[i * PIECES // pieces] for i in range(pieces)}) if n else [0]
    each = max(1, min(n // PER_BUCKET, MOST_BUCKETS) // len(cuts))
    piece = F.greatest(F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("id"))), F.lit(1)) - 1
    ends = F.array(*map(F.lit, [*cuts, (high or 0) + 1]))
    low, above = F.get(ends, piece), F.get(ends, piece + 1)
    bucket = piece * each + F.least(F.floor((F.col("id") - low) / (above - low) * each), F.lit(each - 1))
    tops = ids.groupBy(bucket.alias("bucket")).agg(F.max("id").alias("top"))
    follows = F.coalesce(F.lead("top").over(Window.orderBy(F.desc_nulls_last("bucket"))), F.lit(high))
    guests = tops.select(F.col("bucket").alias("host"), follows.alias("id"))
    own = rows.withColumn("id", F.col(id_col)).withColumn("host", bucket).withColumn("guest", F.lit(False))
    visiting = rows.withColumn("id", F.col(id_col)).join(guests, "id").withColumn("guest", F.lit(True))
    order = Window.partitionBy("host").orderBy("guest", F.desc_nulls_last("id"), *columns)
    together = prepare(own.unionByName(visiting).repartition("host"))
    both = together.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
    return both.where(~F.col("guest")).drop("id", "host", "guest")


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the text with its last third replaced by the start of the next document
    (by descending id; after the last the first), to show how far an edit moves a fingerprint.

    ``(doc_id, n_chars, edited, signatures, edited_signatures, next_signatures)``.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    rows = with_next(rows, "doc_id", ["text", "signatures"], lambda df: df.withColumn("signatures", signatures(F.col("text"))))
    n, cut = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 3) as int))"), F.substring("next_text", F.lit(1), cut))
    staged = rows.select("doc_id", n.cast("bigint").alias("n_chars"), edited.alias("edited"), "signatures", F.col("next_signatures"))
    return staged.withColumn("edited_signatures", signatures(F.col("edited")))
