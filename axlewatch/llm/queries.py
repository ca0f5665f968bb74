"""Run the corpus operators with production settings on the tables in a data directory.

The directory contains `documents.parquet` (`doc_id`, `text`, `lang`, `source`) and `labels.parquet`
(`doc_id`, `quality`, `toxic`). Models that are evaluated hold out one fold of the documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, format_string, length, sha2, size

from axlewatch.llm.decision_list import DecisionList
from axlewatch.llm.exact_dedup import exact_groups
from axlewatch.llm.language_id import fit_language_model
from axlewatch.llm.lm_scoring import score_documents
from axlewatch.llm.mixing import Mix, plan_mix
from axlewatch.llm.packing import pack_by_length
from axlewatch.llm.quality import fit_quality_rules, classify_quality
from axlewatch.llm.simhash import simhash_groups
from axlewatch.llm.substring_dedup import remove_repeats
from axlewatch.llm.text import ascii_lower, in_fold, text_or_empty
from axlewatch.llm.token_store import TokenStore
from axlewatch.llm.tokenizer import TextEncoder, vocabulary_file
from axlewatch.llm.toxicity import fit_toxicity
from axlewatch.runtime import default_settings, new_scratch_dir

VOCABULARY = "byte_bpe_50k.json"
END_ID = 2
TOXICITY_THRESHOLD = 0.3
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2

# Keep Arrow batches small: sending one to Python holds several copies in off-heap memory.
_TEXT_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def context_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under models trained on 80% of the corpus."""
    held_out = in_fold(1, 5)
    scores = score_documents(documents(spark, data_dir), learn_from=~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its duplicate group's canonical document and its text digest."""
    digest = sha2(ascii_lower(text_or_empty()), 256)
    return exact_groups(documents(spark, data_dir), carry={"text_sha256": digest})


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch, slot and padding of every document chunk."""
    return token_batches(documents(spark, data_dir))


def toxic_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity and locate toxic passages, training on 75% of the labels."""
    docs = documents(spark, data_dir)
    held_out = in_fold(2, 4)
    model = fit_toxicity(docs, labels(spark, data_dir).where(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence", "passages"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the corpus."""
    docs = documents(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = fit_language_model(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = simhash_groups(documents(spark, data_dir))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and assigned shards."""
    return weighted_mix(documents(spark, data_dir)).report()


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    return classify_quality(documents(spark, data_dir), quality_rules(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; report each document's removals and output digest."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to a new store and read back each document's location and checksum."""
    store = TokenStore(spark, new_scratch_dir(spark, "token-ids"))
    store.write(documents(spark, data_dir), text_encoder(spark))
    return store.read(as_bytes=True).select(
        "doc_id",
        "start",
        expr("length(ids) DIV 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def text_encoder(spark: SparkSession) -> TextEncoder:
    return TextEncoder(spark, vocabulary_file(VOCABULARY), END_ID)


def quality_rules(spark: SparkSession, data_dir: str) -> DecisionList:
    return fit_quality_rules(documents(spark, data_dir), labels(spark, data_dir))


def weighted_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 150% of the word count, with cyclic weights 5, 2, 1 and at most two epochs."""
    return plan_mix(docs, SOURCE_WEIGHTS, MIX_VOLUME, MAX_EPOCHS)


def token_batches(docs: DataFrame) -> DataFrame:
    """Assign each chunk a batch and slot. Eagerly reads the texts and counts their tokens."""
    with default_settings(docs.sparkSession, _TEXT_BATCHES):
        return pack_by_length(text_encoder(docs.sparkSession).count_tokens(docs))
