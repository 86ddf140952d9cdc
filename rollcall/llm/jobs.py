"""Jobs that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import (
    curriculum,
    decontamination,
    divergence,
    html_text,
    infilling,
    language,
    repeats,
    sharding,
    simhash,
    token_counts,
    toxicity,
)
from rollcall.llm.frames import utf8_bytes
from rollcall.llm.url_filter import apply_url_rules

URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)
SHARDS = 16

# Weights start equal and diverge linearly during training, giving mean weights of 3, 1 and 2.
SCHEDULES = curriculum.round_robin_schedules([(2, 4), (2, 0), (2, 2)])
MIX_BUDGET, MAX_PASSES = 1.5, 2

# Hold out a quarter of the labels for model evaluation.
HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"
# Hold out a third of the documents to evaluate language identification.
LANGUAGE_HELD_OUT = "coalesce(crc32(binary(string(doc_id))) % 3 = 1, false)"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    return toxicity.train(
        docs, read(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    )


def mix_plan(docs: DataFrame) -> DataFrame:
    return curriculum.plan_mix(
        docs, SCHEDULES, budget=MIX_BUDGET, max_passes=MAX_PASSES
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    values_sql = ", ".join(f"('{rule}', '{verdict}')" for rule, verdict in URL_RULES)
    rules_df = spark.sql(f"VALUES {values_sql} AS rules(rule, verdict)")
    return apply_url_rules(read(spark, data_dir, "pages"), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of near-equal byte size, and include a checksum of each text."""
    docs = read(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(utf8_bytes())
    )
    return sharding.assign_shards(docs, shards=SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes seen in earlier documents; return removal counts and a digest of the rest."""
    return repeats.remove_repeats(
        read(spark, data_dir, "documents"), min_length=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and offending sentences."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.score_documents(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.DEFAULT_THRESHOLD}D) AS predicted",
        "offending",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, verbatim or with different values, one row per item."""
    return decontamination.find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate cluster."""
    clusters_df = simhash.simhash_classes(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "class_id AS component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the training mix, ordered by first use."""
    plan_df = mix_plan(read(spark, data_dir, "documents")).withColumn(
        "repeat", F.expr("explode(sequence(1, repeats))")
    )
    sorted_df = plan_df.orderBy(F.get("positions", 0).asc_nulls_last(), "doc_id")
    return sorted_df.select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of document lengths in tokens, with the quantile and truncated total at each length."""
    return token_counts.length_histogram(read(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions whose margin is too small to be reliable."""
    docs = read(spark, data_dir, "documents")
    model = language.train(docs.filter(f"NOT {LANGUAGE_HELD_OUT}"))
    return language.identify_languages(docs.select("doc_id", "text"), model).selectExpr(
        "doc_id",
        f"{LANGUAGE_HELD_OUT} AS held_out",
        "best_language AS lang_pred",
        "score",
        "margin",
        "language != best_language AS rejected",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, rank the other sources by divergence and list its ten most distinctive terms."""
    return divergence.audit_sources(read(spark, data_dir, "documents"))


def infilled_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the restored text."""
    infilled_df = infilling.fill_in_middle(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return infilled_df.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restore_text(), 256).alias("restored_sha256"),
    )
