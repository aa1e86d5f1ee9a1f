"""From raw documents to packed training sequences, in five stages of ``flightlag.llm``.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.

    spark-submit corpus_pipeline.py tables/ out/sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlag.llm.jaccard_join import drop_near_duplicates
from flightlag.llm.line_dedup import deduplicate_lines
from flightlag.llm.mixing import cyclic_weights, build_mixed_corpus
from flightlag.llm.packing import assemble_sequences
from flightlag.llm.quality_rules import clean_documents
from flightlag.llm.queries import SOURCE_WEIGHTS, build_packed_chunks, read_table
from flightlag.llm.workspace import materialize_result, workspace
from flightlag.session import build_session
from flightlag.storage.files import publish_table, require_path_absent


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop documents that are short, repetitive or have too little text left."""
    return _refresh_n_chars(clean_documents(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines across documents, keeping each line only in the first document that contains it."""
    return _refresh_n_chars(deduplicate_lines(docs))


def jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target source weights."""
    return build_mixed_corpus(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into chunks that pack into 1,024-token sequences."""
    return build_packed_chunks(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("jaccard_join", jaccard_join),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with workspace(spark, "corpus-pipeline") as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize_result(STAGES[-1][1](spark, docs, sf_dir), "packed-corpus")


def main() -> None:
    """Run the pipeline and publish the training sequences."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new Parquet folder for the sequences")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    require_path_absent(spark, args.output)
    sequences = publish_table(
        assemble_sequences(run(spark, args.data_dir)), args.output
    )
    print(f"{sequences.count()} sequences written to {args.output}")


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, if the column is present."""
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    main()
