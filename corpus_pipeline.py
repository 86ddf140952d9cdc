"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing, sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels`` and ``benchmark``, and its output
is materialized before the next stage reads it. Extra columns are passed through. Null texts are treated as empty,
and empty input produces empty output. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import curriculum, decontamination, jobs, sharding, simhash, toxicity
from rollcall.llm.frames import unique_column_name
from rollcall.session import RollingCheckpoint, temporary_stages


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the document labels and keep documents that score below 0.3.

    Each row is scored on its own text, regardless of id. If there are no toxic labels, all rows are kept.
    """
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Clusters are connected components of 3-word-shingle SimHashes within a Hamming distance of 3. Texts with
    no words form one cluster. At most one row is kept per id, including the null id.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows sharing an id, including null, are dropped together."""
    return decontamination.drop_leaks(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero, one or two times according to the mix plan.

    Null is treated as a regular source, and duplicate rows are sampled identically. A source with no words
    contributes no rows.
    """
    position_col = unique_column_name(docs, "position")
    return curriculum.mix_documents(docs, jobs.mix_plan(docs), position_col).drop(
        position_col
    )


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, overwriting any existing columns with those names.

    Identical texts go to the same shard, and every row gets its own slot, including duplicates. Slots follow
    the input row order, whether or not the input is materialized, so each shard preserves the training order.
    """
    return sharding.assign_shards_in_order(docs, shards=jobs.SHARDS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Only the latest stage's checkpoint is retained in the shared directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint("corpus")
    for _, stage_fn in STAGES:
        with temporary_stages():
            docs = checkpoint.stage(stage_fn(spark, docs, sf_dir))
    return docs
