"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, and all of them
accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.feeds import FeedReader
from footfall.llm.contamination import decontaminate
from footfall.llm.lines import remove_boilerplate
from footfall.llm.mixing import cyclic_weights, mix_documents
from footfall.llm.near_duplicates import drop_near_duplicates
from footfall.llm.quality import fit_log_ratios, evaluate_quality
from footfall.llm.queries import SOURCE_WEIGHTS, read_trusted_ids
from footfall.llm.steps import materialize
from footfall.schemas import make_unique_name
from footfall.sources import files
from footfall.sources.scratch import new_scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents whose text is null, empty, short, repetitive or dissimilar to those labelled good."""
    evaluated_df = evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, sf_dir))
    )
    return evaluated_df.filter("kept").select("document.*")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in at least ten documents, updating ``n_chars`` if that column exists.

    No rows are dropped, and documents without boilerplate are unchanged.
    """
    cleaned = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.size("dropped_lines") > 0, cleaned).otherwise(F.col("document"))
    return remove_boilerplate(docs).select(F.inline(F.array(document)))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate rows and keep the lowest id in each near-duplicate cluster. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return decontaminate(docs, FeedReader(spark, sf_dir).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled document copy, shuffled within its ``shard``, with ``epoch`` and ``shuffle_key``.

    Documents with no words are excluded, and a null source is treated as its own source. An added column gets an
    underscore suffix if its name collides with an input column.
    """
    mix_cols = [
        F.col(name).alias(make_unique_name(name, docs.columns))
        for name in ("shard", "epoch", "shuffle_key")
    ]
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS)).select(
        "document.*", *mix_cols
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = FeedReader(spark, sf_dir).read("documents")
    previous_path = None
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), output_path)
        if previous_path is not None:
            files.remove_if_owned(spark, previous_path)
        previous_path = output_path
    return docs
