"""From raw documents to training tokens: toxicity, near duplicates, benchmark leaks, mixing
and token output, one after another.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet and read back as the next stage's ``docs``.  All stages but the last return the
columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, simhash_dedup, source_mixing, token_blocks, toxicity
from tripflow.llm.storage import new_table_path, stored
from tripflow.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that score as toxic.  The model is trained on the labelled ones."""
    model = toxicity.fold_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest ``doc_id``.

    Repeated rows of that document count as copies of it.  Rows without a ``doc_id`` can't be
    told apart by it; of those, one for each text stays."""
    groups = simhash_dedup.near_duplicate_groups(docs)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights and the documents into training order.  A
    document that the mix uses twice has two rows."""
    return source_mixing.mix_documents(docs)


def write_training_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents as token blocks, in the order in which ``docs`` lie in their files,
    and return where each one is: ``doc_id, start, n_tokens, ids_crc32``."""
    path = new_table_path(spark)
    # Files are numbered by the task that wrote them, with at least five digits, so their names
    # alone sort wrongly from the hundred thousandth on.
    name = F.col("_metadata.file_name")
    task = F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("long")
    ordered = docs.select("doc_id", "text", task.alias("task"), name.alias("file"), F.col("_metadata.row_index").alias("row"))
    token_blocks.write_tokens(ordered, path, token_blocks.default_tokenizer(), order=("task", "file", "row"))
    return token_blocks.token_index(token_blocks.read_tokens(spark, path))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", write_training_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
