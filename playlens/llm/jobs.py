"""The corpus operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.llm import bpe, exact, jaccard, licenses, mixing, passages, phrases, pseudonyms, quality, repeats, sharding, spotsigs, urls
from playlens.sources.tables import read_table

QUALITY_THRESHOLD = 0.7
TRAINING_DOCUMENTS = 3000  # the largest number of labelled documents that train the quality model
SHARDS = {f"shard-{i:03}": 1 for i in range(256)}
LANGUAGE_TARGETS = {"en": 0.55, "fr": 0.15, "de": 0.15, "es": 0.15}
TOKENIZER = "word_bpe_49k.json"
# Host, path prefix and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
# Pseudonyms can be undone by whoever knows the key.  Without one of your own, each process draws one at random, so that pseudonyms
# stay linked within a run and can't be undone after it.
PSEUDONYM_KEY = os.environ.get("PSEUDONYM_KEY", "").encode() or secrets.token_bytes(32)


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "documents")


def license_report(spark: SparkSession, tables: str) -> DataFrame:
    """Licence wording per document.  ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    plain phrases; ``labels`` adds the notices; ``score`` is the share of the words up to
    twelve that the longest match covers, so a full notice scores 1."""
    found = licenses.scan(_documents(spark, tables), [*licenses.PHRASES, *licenses.NOTICES])
    base = F.filter("matches", lambda m: m["template"] < len(licenses.PHRASES))
    starts = F.transform(base, lambda m: m["start"])
    names = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
    longest = F.array_max(F.transform("matches", lambda m: m["n_words"]))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"),
        names(F.col("matches")).alias("labels"),
        F.least(F.coalesce(longest, F.lit(0)) / 12, F.lit(1.0)).alias("score"),
    )


def shard_placement(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign(_documents(spark, tables), SHARDS)


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_model(spark: SparkSession, tables: str) -> quality.AttentionModel:
    """Trained on labelled documents outside the held-out quarter."""
    labels = read_table(spark, tables, "labels").where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    # The sample is drawn before texts are looked up, so that only its texts move.
    sample = labels.where("label is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    texts = _documents(spark, tables).select("doc_id", "text")
    return quality.train(texts.join(F.broadcast(sample), "doc_id"), TRAINING_DOCUMENTS)


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score and verdict of every document; the held-out quarter never trains the model."""
    score = quality.scorer(quality_model(spark, tables), spark)
    scored = _documents(spark, tables).select("doc_id", score.alias("score"))
    verdict = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select("doc_id", _held_out().alias("held_out"), "score", verdict.alias("predicted"))


def language_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often to read each document so that the languages reach their target shares of tokens."""
    docs = _documents(spark, tables)
    return mixing.domain_rates(docs, docs, LANGUAGE_TARGETS, domain_col="lang")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 35 and more words that occur elsewhere too."""
    done = repeats.remove_repeats(_documents(spark, tables), window=35)
    return done.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """What removing repeated passages would take away: every passage of 50 and more words with the number of its places and documents."""
    return passages.repeated_passages(_documents(spark, tables), least=50)


def tokenizer() -> str:
    """The production vocabulary, from the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def token_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document."""
    vocabulary = tokenizer()
    coded = bpe.decode(bpe.encode(_documents(spark, tables), vocabulary), vocabulary)
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def pseudonymized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with pseudonyms in place of personal data, and the places where they stand."""
    return pseudonyms.pseudonymize(_documents(spark, tables), PSEUDONYM_KEY)


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which one stays."""
    docs = _documents(spark, tables)
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    digests = docs.select(F.col("doc_id").alias("id"), exact.text_version().alias("of"), digest.alias("text_sha256")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of"))
    return exact.versioned_groups(docs).join(digests, same).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents grouped by links between sets of three-word shingles that are 90 % alike."""
    return jaccard.similar_groups(_documents(spark, tables), n=3, percent=90)


def spot_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with how alike they are."""
    done = spotsigs.fingerprint_edits(_documents(spark, tables))
    own, edited = F.col("signatures"), F.col("edited_signatures")
    return done.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        spotsigs.as_text(own).alias("fingerprint"),
        spotsigs.as_text(edited).alias("edited_fingerprint"),
        spotsigs.likeness(own, edited).alias("near_edited"),
        spotsigs.likeness(own, F.col("next_signatures")).alias("near_next"),
    )


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the URL rules let each page in."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(read_table(spark, tables, "pages"), rules).drop("url")


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(_documents(spark, tables), least=30, top=2000, covered=80)
