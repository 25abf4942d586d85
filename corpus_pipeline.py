"""Build a shuffled training mix from the documents in a data directory, in five stages.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last
preserve the input columns. See the operators in ``scanlens.llm`` for how nulls, empty text, duplicate rows
and empty tables are handled.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scanlens import build_session
from scanlens.llm.decontamination import drop_contaminated
from scanlens.llm.frames import read_documents, read_table
from scanlens.llm.line_templates import drop_recurring_lines
from scanlens.llm.mixing import mix_sources
from scanlens.llm.queries import toxicity_model
from scanlens.llm.simhash import drop_near_duplicates
from scanlens.llm.toxicity import drop_toxic
from scanlens.storage import write_scratch_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    All documents are kept if there are no toxic labels. The full text is scored, and null or empty text is treated as
    having no in-vocabulary words. Scores equal to the threshold pass, and duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, and recompute ``n_chars``.

    Near-duplicates share most of their lines, so dropping every occurrence would lose the content entirely.
    No rows are dropped; documents left empty are deduplicated by the next stage. Null text stays null, exact
    duplicates keep or lose the same lines, and ties on id are broken by the text hash.
    """
    return drop_recurring_lines(docs, keep_first=True).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the smallest id in each cluster. Null and empty texts form one cluster.

    Documents with lines removed are also compared by their original text, to catch fragments of near-duplicates.
    """
    return drop_near_duplicates(
        docs, shingle_words=4, max_distance=4, originals=read_documents(spark, sf_dir)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose current or original text contains an item from the benchmark in ``sf_dir``.

    Null and empty texts never match.
    """
    return drop_contaminated(
        docs,
        read_table(spark, sf_dir, "benchmark"),
        originals=read_documents(spark, sf_dir),
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one shuffled epoch, weighting each source (including null) by the square root of its size.

    Adds or overwrites the ``copy_no`` and ``shuffle_key`` columns.
    """
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to the documents in ``sf_dir``, materializing intermediate results to shared storage."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, read_documents(spark, sf_dir), sf_dir)
    for _, stage in remaining_stages:
        docs = stage(spark, write_scratch_table(docs), sf_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder",
        help="holds documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output_folder", help="a new folder for the mix, as Parquet")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_folder).write.parquet(arguments.output_folder)
