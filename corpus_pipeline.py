"""From raw documents to packed training sequences, one stage after another.

    python corpus_pipeline.py FOLDER OUTPUT

Each stage takes the session, the documents left by the stage before and the folder of the tables,
and returns a DataFrame. Stages are written as Parquet and read again, so a lost executor repeats
part of one stage at most.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenscope.llm.decontaminate import drop_leaks
from tokenscope.llm.near_dedup import drop_near_duplicates
from tokenscope.llm.packing import pack_documents
from tokenscope.llm.repetition import drop_repetitive
from tokenscope.llm.substring_dedup import remove_repeated
from tokenscope.llm.tables import materialize, read
from tokenscope.session import build_session


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that aren't too short or repetitive; those without text go too. Repeated rows are judged alike."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, which share four fifths of their shingles or more.

    Of repeated rows one stays. Texts without words have no copies but repeated rows.
    """
    return drop_near_duplicates(docs, percent=80)


def shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that occur more than once. Null texts stay null; ``n_chars``, if there is one, follows the text."""
    left = remove_repeated(docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "doc_id", "text"))
    row = {c: F.col("row")[c] for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in row:
        row["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return left.select(*[row[c].alias(c) for c in docs.columns])


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark question. Null and empty texts hold none."""
    return drop_leaks(docs, read(spark, folder, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the bytes of each piece of a document, and its place. An empty text is an end mark only."""
    return pack_documents(docs, contents=True)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("shared_passages", shared_passages),
    ("benchmark_leaks", benchmark_leaks),
    ("sequences", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder: the pieces of the training sequences, with their contents.

    Any columns beside ``doc_id`` and ``text`` are kept until the last stage. An empty table gives an empty table.
    """
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
