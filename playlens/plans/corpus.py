"""Review-text jobs: segmentation, tokenisation, word counts, TF-IDF and vocabulary size.

Documents are the review texts of the catalog games (keyed by ``file_no`` and ``id``) or
the user reviews.  Tokens come from :mod:`playlens.functions.text`; counting is
``explode`` followed by a grouped count, which Spark partially aggregates in every map
task, so a very frequent word or a huge genre costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.text import collect_lexicon, explode_tokens, segment_text, segmentation_pattern, tokenize_text
from playlens.operators.lookup import salted_join
from playlens.operators.topk import top_k


def lexicon_pattern(lexicon: DataFrame) -> str:
    """Compile the lexicon table into the segmentation pattern (size-checked)."""
    return segmentation_pattern(collect_lexicon(lexicon))


def segment_reviews(reviews: DataFrame, pattern: str) -> DataFrame:
    """One row per review row (repeats kept): its id and ordered dictionary tokens."""
    return reviews.select("content_id", segment_text("content", pattern).alias("tokens"))


def tokenize_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review row: its id and letter-and-digit runs of the normalised text."""
    return reviews.select("content_id", tokenize_text("content").alias("tokens"))


def word_counts(tokens: DataFrame, by: list[str] | None = None, col: str = "tokens") -> DataFrame:
    """Occurrences of every token, optionally per ``by`` group."""
    keys = list(by or [])
    return (
        explode_tokens(tokens, col, keys)
        .groupBy(*keys, "word")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    )


def user_review_word_count(reviews: DataFrame, pattern: str) -> DataFrame:
    """Word frequencies over the distinct review rows (a review scraped twice counts once)."""
    return word_counts(reviews.distinct().select(segment_text("content", pattern).alias("tokens")))


def with_count_line(counts: DataFrame) -> DataFrame:
    """Adds ``line``: the count rendered as ``(word,n)``."""
    return counts.withColumn("line", F.format_string("(%s,%d)", F.col("word"), F.col("n")))


def corpus_tokens(corpus: DataFrame, pattern: str) -> DataFrame:
    """``(file_no, id, tokens)`` for a ``(file_no, id, content)`` corpus; null text is empty."""
    return corpus.select("file_no", "id", segment_text("content", pattern).alias("tokens"))


def review_word_count(corpus: DataFrame, pattern: str) -> DataFrame:
    """Every segmented word of the catalog review corpus with its count and text line."""
    return with_count_line(word_counts(corpus_tokens(corpus, pattern)))


def genre_top_words(corpus: DataFrame, genres: DataFrame, pattern: str, k: int = 20) -> DataFrame:
    """Per genre file, the ``k`` most frequent words (ties by word), ranked from 1."""
    counts = word_counts(corpus_tokens(corpus, pattern), by=["file_no"])
    ranked = top_k(counts, ["file_no"], [F.col("n").desc(), F.col("word").asc()], k)
    labels = genres.groupBy("file_no").agg(F.min_by("label", "genre_id").alias("label"))
    return ranked.join(labels, on="file_no", how="left").select(
        "file_no", "label", F.col("rank").cast("int"), "word", "n"
    )


def term_frequency(index: DataFrame, corpus: DataFrame, pattern: str) -> DataFrame:
    """``(doc_id, term, n)``: each segmented term's count in each indexed document."""
    docs = index.join(corpus.select("file_no", "id", "content"), on=["file_no", "id"], how="inner")
    tokens = docs.select("doc_id", segment_text("content", pattern).alias("tokens"))
    return word_counts(tokens, by=["doc_id"]).select("doc_id", F.col("word").alias("term"), "n")


def tf_idf(tf: DataFrame, n_docs: int) -> DataFrame:
    """Weights ``n * ln((N + 1) / (df + 1))`` with ``N`` documents and ``df`` the documents
    holding the term (no minimum document frequency).  A term of nearly every document spreads over several tasks."""
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log((F.lit(float(n_docs)) + 1.0) / (F.col("df") + 1.0))
    return salted_join(tf, df, "term", ["doc_id"]).select(
        "doc_id", "term", "n", idf.alias("idf"), (F.col("n") * idf).alias("weight")
    )


def approx_vocabulary_size(corpus: DataFrame, pattern: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct words per genre file and (``file_no`` null) over the whole
    corpus, with exact token counts.

    HyperLogLog++ sketches (``approx_count_distinct``) merge across tasks in constant
    memory; one ``rollup`` produces the per-file rows and the corpus row together.
    """
    # An outer explode keeps documents without words, so that a genre of such documents has a row.
    words = corpus_tokens(corpus, pattern).select("file_no", F.explode_outer("tokens").alias("word"))
    rolled = words.rollup("file_no").agg(
        F.approx_count_distinct("word", rsd).alias("n_words"),
        F.count("word").alias("n_tokens"),
        F.grouping_id().alias("g"),
    )
    return rolled.select("file_no", F.col("n_words").cast("bigint"), F.col("n_tokens").cast("bigint"))


def approx_top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words (ties by word), ranked from 1.

    Counts are exact - a distributed grouped count with map-side combining - so every
    reported count has zero error; the global top-k is a ``TakeOrderedAndProject``.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc())).cast("int").alias("rank"), "word", "n")


def keywords(docs: DataFrame, by: str, k: int = 20, tokens: str = "tokens") -> DataFrame:
    """``(by, rank, word, n, score)``: per group of documents the ``k`` words that set it apart most from all others.

    ``score`` is the log-likelihood ratio of a word's count in the group and outside it against what the group's share of all
    tokens would give.  Only words that are more frequent inside than outside qualify; ties go by word.  Everything follows from one
    table of counts per group and word, so a frequent word costs a row per group.
    """
    counts = word_counts(docs, [by], tokens)
    sizes = counts.groupBy(by).agg(F.sum("n").alias("inside"))  # a row per group
    total = F.lit(float(sizes.agg(F.sum("inside")).first()[0] or 0))
    words = counts.groupBy("word").agg(F.sum("n").alias("all"), F.collect_list(F.struct(by, "n")).alias("groups"))
    each = words.select("word", "all", F.inline("groups")).join(F.broadcast(sizes), by)
    a, b, c = F.col("n").cast("double"), (F.col("all") - F.col("n")).cast("double"), F.col("inside").cast("double")
    d = total - c
    term = lambda seen, size: F.when(seen > 0, seen * F.log(seen * total / (size * F.col("all")))).otherwise(0.0)
    more = F.col("n").cast("decimal(19, 0)") * d.cast("decimal(19, 0)") > (F.col("all") - F.col("n")).cast("decimal(19, 0)") * F.col("inside").cast("decimal(19, 0)")
    scored = each.where(more).select(by, "word", "n", (2.0 * (term(a, c) + term(b, d))).alias("score"))
    return top_k(scored, [by], [F.desc("score"), F.asc("word")], k).select(by, F.col("rank").cast("int"), "word", "n", "score")


def review_length_profile(corpus: DataFrame, genres: DataFrame, pattern: str) -> DataFrame:
    """Per genre file the number of its reviews and their tokens, and the mean and approximate quartiles of a review's length
    (lengths that occur, within a thousandth of the rank).  Null texts are no reviews."""
    lengths = corpus.where("content is not null").select("file_no", F.size(segment_text("content", pattern)).cast("bigint").alias("n"))
    quartiles = F.percentile_approx("n", [0.25, 0.5, 0.75], 10_000)
    profile = lengths.groupBy("file_no").agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("n").alias("n_tokens"), F.avg("n").alias("mean_tokens"), quartiles.alias("q"))
    return genres.select("file_no", "label").join(profile, "file_no", "left").select(
        "file_no", "label", F.coalesce("n_reviews", F.lit(0)).alias("n_reviews"), F.coalesce("n_tokens", F.lit(0)).alias("n_tokens"), "mean_tokens",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
    )
